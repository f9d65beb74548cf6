import xml.etree.ElementTree as ET
from collections import Counter

from officina.plans import rdf
from officina.sources.rdfxml import RDF, parse_documents, read_rdfxml
from tests import bruteforce as bf

HEAD = f'<rdf:RDF xmlns:rdf="{RDF}" xmlns:x="http://x.example.org/">'


def by_element_tree(document: str) -> list[tuple]:
    try:
        root = ET.fromstring(document)
    except ET.ParseError:
        return []
    iri = lambda tag: "<" + tag[1:].replace("}", "") + ">"
    out = []
    for node in root:
        about = node.get(f"{{{RDF}}}about")
        subject = f"<{about}>" if about else "_:" + node.get(f"{{{RDF}}}nodeID")
        if node.tag != f"{{{RDF}}}Description":
            out.append((subject, f"<{RDF}type>", iri(node.tag), None, None, "iri"))
        for p in node:
            resource, blank, datatype = (p.get(f"{{{RDF}}}{n}") for n in ("resource", "nodeID", "datatype"))
            lang = p.get("{http://www.w3.org/XML/1998/namespace}lang")
            if resource:
                out.append((subject, iri(p.tag), f"<{resource}>", None, None, "iri"))
            elif blank:
                out.append((subject, iri(p.tag), f"_:{blank}", None, None, "blank"))
            else:
                out.append((subject, iri(p.tag), p.text or "", lang, datatype and f"<{datatype}>", "literal"))
    return out


def test_statements_equal_element_tree(spark, data_dir):
    want = Counter(s for row in bf.load(data_dir, "rdfxml_documents") for s in by_element_tree(row["document"]))
    got = rdf.rdfxml_statements(spark, data_dir)
    assert got.columns == rdf.statements(spark, data_dir).columns
    assert Counter(bf.rows_of(got)) == want


def test_odd_documents(spark):
    # Made-up documents: other prefixes, inherited language, markup within text, a nested node, a typed node with attributes, faults.
    documents = [
        f'<r:RDF xmlns:r="{RDF}" xmlns="http://x.example.org/" xml:lang="fr"><r:Description r:about="a"><p> é &amp; <![CDATA[<b>]]><!-- no --> </p><q xml:lang=""/></r:Description></r:RDF>',
        HEAD + '<rdf:Description rdf:nodeID="n"><x:p rdf:resource="b"/><x:q><rdf:Description rdf:about="c"/></x:q></rdf:Description></rdf:RDF>',
        HEAD + '<x:T rdf:about="t" x:a="1" xml:lang="en" plain="2"><x:p rdf:datatype="d">3</x:p></x:T></rdf:RDF>',
        HEAD + '<rdf:Description rdf:about="a"><x:p rdf:resource="b"/><x:r>cut',
        HEAD + '<rdf:Description><x:p>nameless</x:p></rdf:Description></rdf:RDF>',
        "no markup", "", None]
    got = bf.rows_of(parse_documents(spark.createDataFrame([(d, 1) for d in documents], "document string, subject int")))
    p = "<http://x.example.org/p>"
    assert Counter(got) == Counter([
        ("<a>", p, " é & <b> ", "fr", None, "literal"), ("<a>", "<http://x.example.org/q>", "", None, None, "literal"), ("_:n", p, "<b>", None, None, "iri"),
        ("<t>", f"<{RDF}type>", "<http://x.example.org/T>", None, None, "iri"), ("<t>", "<http://x.example.org/a>", "1", "en", None, "literal"),
        ("<t>", p, "3", None, "<d>", "literal")])


def test_split_files_give_the_same_statements(spark, tmp_path):
    nodes = "\n".join(
        f'<rdf:Description rdf:about="s{i}"><x:p>value {i}</x:p><x:p xml:lang="fr">é</x:p><x:q rdf:resource="o{i}"/></rdf:Description>' for i in range(50))
    document = f"{HEAD}\n{nodes}\n</rdf:RDF>"
    (tmp_path / "nodes.xml").write_text(document, "utf-8")
    got = read_rdfxml(spark, str(tmp_path), {"rdf": RDF, "x": "http://x.example.org/"})
    assert Counter(bf.rows_of(got)) == Counter(by_element_tree(document))
