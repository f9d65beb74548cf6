"""Flat RDF/XML node elements to the statement rows of the N-Triples parser.

Covers node elements (``rdf:Description`` by default) identified by
``rdf:about`` or ``rdf:nodeID``, whose property elements carry a literal
(with optional ``xml:lang`` or ``rdf:datatype``), an ``rdf:resource`` or an
``rdf:nodeID``.

``parse_documents`` takes whole documents, whatever prefixes each declares. It
also reads what the other short forms state: a node element's own name as its
type, and its attributes as literals.
``read_rdfxml`` is for files too large for that: Spark's XML source splits
them into node elements, and a fixed ``namespaces`` map expands the names.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping
from xml.parsers import expat

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StructType

RDF = "http://www.w3.org/1999/02/22-rdf-syntax-ns#"
XML = "http://www.w3.org/XML/1998/namespace"
XML_LANG = f"{XML} lang"
STATEMENT = ("subject", "predicate", "object", "lang", "datatype", "object_kind")
_PROPERTY = "struct<value:string,resource:string,node:string,lang:string,datatype:string>"
_ATTRS = {"value": "_VALUE", "resource": "_rdf:resource", "node": "_rdf:nodeID", "lang": "_xml:lang",
          "datatype": "_rdf:datatype"}


def _property(value: Column, data_type) -> Column:
    """One property element as struct(value, resource, node, lang, datatype)."""
    if isinstance(data_type, StructType):
        names = set(data_type.fieldNames())
        fields = [(value[src] if src in names else F.lit(None).cast("string")).alias(dst) for dst, src in _ATTRS.items()]
        return F.struct(*fields)
    nulls = [F.lit(None).cast("string").alias(k) for k in ("resource", "node", "lang", "datatype")]
    return F.struct(value.cast("string").alias("value"), *nulls)


def _as_property(element_type):
    return lambda e: _property(e, element_type)


def _with_predicate(iri: Column):
    return lambda p: F.struct(iri.alias("predicate"), p.alias("p"))


def _expand(qname: str, namespaces: Mapping[str, str]) -> str:
    prefix, _, local = qname.partition(":")
    if not local or prefix not in namespaces:
        raise ValueError(f"no namespace for {qname}")
    return f"<{namespaces[prefix]}{local}>"


def read_rdfxml(spark: SparkSession, path: str, namespaces: Mapping[str, str],
                row_tag: str = "rdf:Description") -> DataFrame:
    """Statements (subject, predicate, object, lang, datatype, object_kind)
    of the RDF/XML files under ``path``."""
    nodes = spark.read.format("xml").option("rowTag", row_tag).option("inferSchema", "false") \
        .option("ignoreSurroundingSpaces", "false").load(path)
    props = []
    for field in nodes.schema.fields:
        if field.name.startswith("_") or ":" not in field.name:
            continue  # attributes of the node element, or folder partition columns
        iri = F.lit(_expand(field.name, namespaces))
        col = F.col(f"`{field.name}`")
        empty = F.array_compact(F.array(F.lit(None).cast(_PROPERTY)))
        if isinstance(field.dataType, ArrayType):
            items = F.when(col.isNull(), empty).otherwise(F.transform(col, _as_property(field.dataType.elementType)))
        else:
            items = F.when(col.isNull(), empty).otherwise(F.array(_property(col, field.dataType)))
        props.append(F.transform(items, _with_predicate(iri)))
    names = set(nodes.schema.fieldNames())
    about = F.col("`_rdf:about`") if "_rdf:about" in names else F.lit(None).cast("string")
    node_id = F.col("`_rdf:nodeID`") if "_rdf:nodeID" in names else F.lit(None).cast("string")
    subject = F.when(about.isNotNull(), F.concat(F.lit("<"), about, F.lit(">"))) \
        .otherwise(F.concat(F.lit("_:"), node_id))
    rows = nodes.select(subject.alias("subject"), F.explode(F.flatten(F.array(*props))).alias("s"))
    p = F.col("s.p")
    kind = F.when(p["resource"].isNotNull(), "iri").when(p["node"].isNotNull(), "blank").otherwise("literal")
    obj = F.when(p["resource"].isNotNull(), F.concat(F.lit("<"), p["resource"], F.lit(">"))) \
        .when(p["node"].isNotNull(), F.concat(F.lit("_:"), p["node"])).otherwise(F.coalesce(p["value"], F.lit("")))
    literal = kind == "literal"
    return rows.where(F.col("subject").isNotNull()).select(
        "subject", F.col("s.predicate").alias("predicate"), obj.alias("object"),
        F.when(literal, p["lang"]).alias("lang"),
        F.when(literal & p["datatype"].isNotNull(), F.concat(F.lit("<"), p["datatype"], F.lit(">"))).alias("datatype"),
        kind.alias("object_kind"))


def _reference(attributes: Mapping[str, str], iri_name: str) -> str | None:
    """The IRI or blank node that an element's attributes name."""
    if f"{RDF} {iri_name}" in attributes:
        return f"<{attributes[f'{RDF} {iri_name}']}>"
    node = attributes.get(f"{RDF} nodeID")
    return f"_:{node}" if node else None


def statements_in(document: str | None) -> list[tuple]:
    """The statements of one document, in order; none if its XML is at fault
    anywhere, for instance cut off."""
    found: list[tuple] = []
    langs: list[str | None] = [None]  # one for each open element: 2 at the root, 3 in a node, 4 in a property
    subject: str | None = None
    attributes: Mapping[str, str] | None = None
    text: list[str] = []

    def iri(name: str) -> str:
        return f"<{name.replace(' ', '')}>"

    def start(name: str, given: dict[str, str]) -> None:
        nonlocal subject, attributes
        langs.append(given.get(XML_LANG, langs[-1]))
        if len(langs) == 3:
            subject = _reference(given, "about")
            if subject and name != f"{RDF} Description":
                found.append((subject, f"<{RDF}type>", iri(name), None, None, "iri"))
            if subject:
                found.extend((subject, iri(a), value, langs[-1] or None, None, "literal") for a, value in given.items()
                             if " " in a and a.split(" ")[0] not in (RDF, XML))
        elif len(langs) == 4:
            attributes = given
            text.clear()
        elif len(langs) > 4:  # nested nodes are no flat RDF/XML
            attributes = None

    def end(name: str) -> None:
        lang = langs.pop() or None
        if len(langs) == 3 and subject and attributes is not None:
            target, datatype = _reference(attributes, "resource"), attributes.get(f"{RDF} datatype")
            if target:
                found.append((subject, iri(name), target, None, None, "blank" if target.startswith("_:") else "iri"))
            elif datatype:
                found.append((subject, iri(name), "".join(text), None, f"<{datatype}>", "literal"))
            else:
                found.append((subject, iri(name), "".join(text), lang, None, "literal"))

    parser = expat.ParserCreate(namespace_separator=" ")  # names become their namespace, a space and the local name
    parser.StartElementHandler, parser.EndElementHandler, parser.CharacterDataHandler = start, end, text.append
    try:
        parser.Parse(document or "", True)
    except expat.ExpatError:
        return []
    return found


def parse_documents(documents: DataFrame, column: str = "document") -> DataFrame:
    """The statements of whole RDF/XML documents, one document to a row.
    Literals keep their spaces, blank nodes their names. Null, empty and
    malformed documents, nested nodes and nodes without a name give no row."""
    schema = pa.schema([(name, pa.string()) for name in STATEMENT])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for document in batch.column(0):
                columns = list(zip(*statements_in(document.as_py())))
                if columns:
                    yield pa.record_batch([pa.array(c, pa.string()) for c in columns], schema=schema)

    return documents.select(column).mapInArrow(run, ", ".join(f"{name} string" for name in STATEMENT))
