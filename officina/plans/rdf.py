"""First job: the N-Triples package dump, parsed once and pivoted into a wide
package table, plus profiles and walks of the graph.

Every function taking ``(spark, data_dir)`` reads the project tables in
``data_dir`` and returns a DataFrame.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

from officina.functions.dates import parse_date
from officina.operators import rdf
from officina.operators.graphs import SIDE, graph_difference
from officina.plans import spec
from officina.workspace import run_dir
from officina.sources.files import table, write_parquet
from officina.sources.ntriples import parse_ntriples
from officina.sources.rdfxml import parse_documents


LINES_PER_TASK = 250_000  # when statements are deduplicated

# DuckDB statements for the queries that need only subjects and predicates,
# over a view rdf_lines(line); a statement line must match the whole N-Triples
# grammar (object term included) to count.
_STATEMENT_RE = (r'^(<[^<>\s]*>|_:\S+)[ \t]+(<[^<>\s]*>)[ \t]+(<[^<>\s]*>|_:\S+|"(?:[^"\\]|\\.)*"'
                 r'(?:@[A-Za-z]+(?:-[A-Za-z0-9]+)*|\^\^<[^<>\s]*>)?)[ \t]+\.$')
STATEMENTS_SQL = f"""
SELECT regexp_extract(t, '{_STATEMENT_RE}', 1) AS subject,
       regexp_extract(t, '{_STATEMENT_RE}', 2) AS predicate
FROM (SELECT trim(line, ' \t') AS t FROM rdf_lines)
WHERE regexp_matches(t, '{_STATEMENT_RE}')
"""
HUB_SUBJECTS_SQL = f"""
WITH s AS ({STATEMENTS_SQL}),
per AS (SELECT subject, count(*) AS statements, count(DISTINCT predicate) AS predicates FROM s GROUP BY subject)
SELECT CAST(row_number() OVER (ORDER BY statements DESC, subject) AS INTEGER) AS rank, subject, statements,
       predicates, statements / (SELECT count(*) FROM s) AS share
FROM per ORDER BY rank LIMIT 20
"""
SUBJECT_KEY_CONFLICTS_SQL = f"""
WITH s AS ({STATEMENTS_SQL}),
k AS (SELECT TRY_CAST(NULLIF(regexp_extract(subject, '[0-9]{{7,13}}'), '') AS BIGINT) AS cip13, subject FROM s)
SELECT cip13, count(DISTINCT subject) AS subjects, count(*) AS statements, min(subject) AS first_subject,
       max(subject) AS last_subject
FROM k WHERE cip13 IS NOT NULL GROUP BY cip13 HAVING count(DISTINCT subject) >= 2
"""
KEY_OVERLAP_SQL = f"""
WITH s AS ({STATEMENTS_SQL}),
k AS (SELECT TRY_CAST(NULLIF(regexp_extract(subject, '[0-9]{{7,13}}'), '') AS BIGINT) AS key, predicate FROM s),
l AS (SELECT DISTINCT key FROM k WHERE key IS NOT NULL AND predicate = '<http://vocab.example.org/ucd#ephMRA>'),
r AS (SELECT DISTINCT key FROM k WHERE key IS NOT NULL AND predicate = '<http://vocab.example.org/skos#notation>')
SELECT (SELECT count(*) FROM l WHERE key NOT IN (SELECT key FROM r)) AS left_only,
       (SELECT count(*) FROM r WHERE key NOT IN (SELECT key FROM l)) AS right_only,
       (SELECT count(*) FROM l WHERE key IN (SELECT key FROM r)) AS shared
"""


def statements(spark: SparkSession, data_dir: str) -> DataFrame:
    return parse_ntriples(table(spark, data_dir, "rdf_lines"))


def rdfxml_statements(spark: SparkSession, data_dir: str) -> DataFrame:
    """The statements of the RDF/XML documents, in the shape of ``statements``."""
    return parse_documents(table(spark, data_dir, "rdfxml_documents"))


def parsed(spark: SparkSession, data_dir: str) -> DataFrame:
    return statements(spark, data_dir)


def entities(stmts: DataFrame) -> DataFrame:
    """The wide package table (cip13, nom, labo, ephMRA, ucd13)."""
    return rdf.pivot_predicates(stmts, spec.ENTITY_PREDICATES, spec.ENTITY_ID_COLUMNS)


def package_entities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whole first job: parse the dump, pivot, write the entity table as
    Parquet (failing if it exists) and return it read back."""
    path = f"{run_dir(spark, 'rdf-entities')}/entities"
    write_parquet(entities(statements(spark, data_dir)), path, mode="error")
    return spark.read.parquet(path)


def holder_values(spark: SparkSession, data_dir: str) -> DataFrame:
    return rdf.select_predicate(statements(spark, data_dir), spec.PRED_HOLDER, "value")


def key_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    return rdf.key_overlap(statements(spark, data_dir), spec.PRED_EPHMRA, spec.PRED_NOTATION)


def predicate_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    return rdf.predicate_profile(statements(spark, data_dir))


def hub_subjects(spark: SparkSession, data_dir: str) -> DataFrame:
    return rdf.top_subjects(statements(spark, data_dir), 20)


def subject_key_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    return rdf.subject_key_conflicts(statements(spark, data_dir))


def distinct_statements_write(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicated statement table with occurrence counts, written as Parquet."""
    path = f"{run_dir(spark, 'rdf-statements')}/statements"
    lines = table(spark, data_dir, "rdf_lines")
    write_parquet(rdf.distinct_statements(parse_ntriples(lines), lines.count() // LINES_PER_TASK + 1), path)
    return spark.read.parquet(path)


def price_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dated price entries reached through price-history blank nodes."""
    obj = F.col("object")
    amount = F.when(obj.rlike(r"^-?[0-9]+(\.[0-9]+)?\z"), obj.try_cast(DecimalType(18, 2)))
    props = {
        "effective_date": (spec.PRED_EFFECTIVE_DATE, parse_date(obj, "yyyy-MM-dd")),
        "amount": (spec.PRED_AMOUNT, amount),
        "rate": (spec.PRED_RATE, obj),
    }
    return rdf.linked_properties(statements(spark, data_dir), spec.PRED_PRICE_HISTORY, props)


def approx_subjects(spark: SparkSession, data_dir: str, rsd: float = 0.01) -> DataFrame:
    """Exact statements and HyperLogLog++ distinct subjects per predicate."""
    return statements(spark, data_dir).groupBy("predicate").agg(
        F.count(F.lit(1)).alias("statements"), F.approx_count_distinct("subject", rsd).alias("approx_subjects"))


def package_substances(spark: SparkSession, data_dir: str) -> DataFrame:
    """Package -> dispensing unit -> substance walk, flagged by whether the
    composition table lists that active substance for the package's product."""
    from officina.plans import pricelist

    pairs = rdf.two_hop(statements(spark, data_dir), spec.PRED_COMPOSED_BY, spec.PRED_CONTAINS)
    pairs = pairs.select("cip13", F.regexp_extract("target", r"/([0-9]+)>$", 1).try_cast("int").alias("codeSub")) \
        .where(F.col("codeSub").isNotNull()).distinct()
    products = pricelist.typed_scan(spark, data_dir).select("cip13", F.col("cis").cast("long").alias("cis")).where(
        F.col("cip13").isNotNull() & F.col("cis").isNotNull()).distinct()
    active = table(spark, data_dir, "compositions").where(F.col("nature") == spec.ACTIVE_SUBSTANCE) \
        .select("cis", "codeSub").distinct()
    listed = products.join(active, "cis").select("cip13", "codeSub").distinct() \
        .withColumn("in_compositions", F.lit(True))
    return pairs.join(listed, ["cip13", "codeSub"], "left").select(
        "cip13", "codeSub", F.coalesce("in_compositions", F.lit(False)).alias("in_compositions"))


def conversion_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Statements that only the RDF/XML documents or only the N-Triples dump
    holds, whatever their blank nodes are called."""
    sides = {"rdfxml": rdfxml_statements(spark, data_dir), "ntriples": statements(spark, data_dir)}
    documents, dump = [rows.withColumn(SIDE, F.lit(side)) for side, rows in sides.items()]
    return graph_difference(documents.union(dump))
