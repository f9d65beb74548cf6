"""Operators over parsed RDF statements (subject, predicate, object, lang,
datatype, object_kind).

The entity pivot is built so that hot subjects never land whole in one task:
statements are first reduced to distinct values with a multiplicity (combined
map-side), the per-predicate sides are joined on the key, and the row
multiplicities are expanded last in bounded chunks.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from officina.functions.ids import extract_id
from officina.operators.relational import where_computed
from officina.workspace import materialize, run_dir

KEY = "cip13"
_CHUNK = 4096


def with_key(statements: DataFrame, key: str = KEY) -> DataFrame:
    """Adds the numeric id taken from the subject (first 7-13 digit run);
    statements without one are dropped."""
    return where_computed(statements.withColumn(key, extract_id("subject")), F.col(key).isNotNull())


def select_predicate(statements: DataFrame, iri: str, name: str = "value", key: str = KEY) -> DataFrame:
    """One predicate's statements as (id, value) pairs, repeats kept."""
    rows = statements.where(F.col("predicate") == F.lit(iri))
    return with_key(rows, key).select(key, F.col("object").alias(name))


def expand_by_count(df: DataFrame, count_col: str) -> DataFrame:
    """Repeats each row ``count_col`` times. The repetition is generated in
    chunks of at most 4096, so no single row builds a large array."""
    n = F.col(count_col)
    chunks = df.withColumn("_chunk", F.explode(F.sequence(F.lit(0), F.floor((n - 1) / _CHUNK).cast("int"))))
    size = F.least(F.lit(_CHUNK), n - F.col("_chunk") * _CHUNK).cast("int")
    return chunks.withColumn("_rep", F.explode(F.array_repeat(F.lit(True), size))).drop("_chunk", "_rep", count_col)


def count_values(statements: DataFrame, predicates: Mapping[str, str], key: str = KEY) -> DataFrame:
    """(key, _column, _value, _n): distinct values of the chosen predicates per
    key with their number of statements, combined map-side."""
    names = list(predicates.items())
    column_of = F.when(F.col("predicate") == F.lit(names[0][1]), F.lit(names[0][0]))
    for name, iri in names[1:]:
        column_of = column_of.when(F.col("predicate") == F.lit(iri), F.lit(name))
    relevant = with_key(statements.where(F.col("predicate").isin([iri for _, iri in names])), key)
    return relevant.groupBy(key, column_of.alias("_column"), F.col("object").alias("_value")).agg(
        F.count(F.lit(1)).alias("_n"))


def pivot_counts(counted: DataFrame, predicates: Mapping[str, str] | Sequence[str], id_columns: Sequence[str] = (),
                 key: str = KEY) -> DataFrame:
    """Wide rows from value counts: the per-column sides are joined on the key
    and each combination is repeated by the product of its counts."""
    sides = []
    for name in predicates:
        side = counted.where(F.col("_column") == F.lit(name))
        value = extract_id("_value") if name in id_columns else F.col("_value")
        sides.append(side.select(key, value.alias(name), F.col("_n").alias(f"_n_{name}")))
    joined = reduce(lambda a, b: a.join(b, key), sides)
    product = reduce(lambda a, b: a * b, [F.col(f"_n_{name}") for name in predicates])
    joined = joined.withColumn("_n", product).drop(*[f"_n_{name}" for name in predicates])
    return expand_by_count(joined, "_n").select(key, *predicates)


def pivot_predicates(statements: DataFrame, predicates: Mapping[str, str], id_columns: Sequence[str] = (),
                     key: str = KEY) -> DataFrame:
    """Wide table: for each key, one row per combination of one statement of
    each predicate (a cross product over statements, repeats multiplying
    rows); a key missing any predicate gives no row. ``id_columns`` hold the
    id extracted from the value instead of the value itself.

    Plan: one scan, one aggregation to (key, column, value, count) combined
    map-side and staged in the shared work folder, inner joins of the
    per-column sides on the key (adaptive execution splits skewed keys), then
    expansion by the product of counts. Runs the staging job when called."""
    counted = count_values(statements, predicates, key)
    # Written once, partitioned by column: otherwise each side's filter is
    # pushed below the aggregation and the dump is scanned once per column.
    spark = statements.sparkSession
    staged = f"{run_dir(spark, 'pivot')}/values"
    counted.write.partitionBy("_column").parquet(staged)
    return pivot_counts(spark.read.parquet(staged), predicates, id_columns, key)


def key_overlap(statements: DataFrame, left_iri: str, right_iri: str, key: str = KEY) -> DataFrame:
    """Distinct keys having the left predicate only, the right only, or both;
    values are never compared. One grouping by key answers all three."""
    rows = with_key(statements.where(F.col("predicate").isin(left_iri, right_iri)), key)
    per_key = rows.groupBy(key).agg(F.max(F.col("predicate") == left_iri).alias("l"),
                                    F.max(F.col("predicate") == right_iri).alias("r"))
    return per_key.agg(F.count_if(F.col("l") & ~F.col("r")).alias("left_only"),
                       F.count_if(~F.col("l") & F.col("r")).alias("right_only"),
                       F.count_if(F.col("l") & F.col("r")).alias("shared"))


def predicate_profile(statements: DataFrame) -> DataFrame:
    """Per predicate: statements, distinct statements, distinct subjects,
    distinct objects, literal statements and subjects with several distinct
    objects. Built from two-level aggregations instead of several COUNT
    DISTINCTs, so each level combines map-side."""
    obj = ["object", "lang", "datatype"]
    distinct = statements.groupBy("predicate", "subject", *obj).agg(
        F.count(F.lit(1)).alias("n"), F.count_if(F.col("object_kind") == "literal").alias("lit"))
    per_subject = distinct.groupBy("predicate", "subject").agg(
        F.sum("n").alias("n"), F.count(F.lit(1)).alias("objs"), F.sum("lit").alias("lit"))
    by_subject = per_subject.groupBy("predicate").agg(
        F.sum("n").alias("statements"), F.sum("objs").alias("distinct_statements"),
        F.count(F.lit(1)).alias("subjects"), F.sum("lit").alias("literal_statements"),
        F.count_if(F.col("objs") >= 2).alias("multi_subjects"))
    by_object = distinct.select("predicate", *obj).distinct().groupBy("predicate").agg(
        F.count(F.lit(1)).alias("objects"))
    return by_subject.join(by_object, "predicate").select(
        "predicate", "statements", "distinct_statements", "subjects", "objects", "literal_statements",
        "multi_subjects")


def top_subjects(statements: DataFrame, n: int = 20) -> DataFrame:
    """The ``n`` subjects with most statements (ties by subject), with their
    distinct predicates and share of all statements. The total is a scalar
    subquery; the top-n is a per-partition top-n merged once."""
    from pyspark.sql.window import Window

    per_pair = statements.groupBy("subject", "predicate").agg(F.count(F.lit(1)).alias("n"))
    per_subject = per_pair.groupBy("subject").agg(F.sum("n").alias("statements"),
                                                  F.count(F.lit(1)).alias("predicates"))
    per_subject = materialize(per_subject)
    order = [F.col("statements").desc(), F.col("subject").asc()]
    top = per_subject.orderBy(*order).limit(n)
    total = per_subject.agg(F.sum("statements")).scalar()
    return top.select(F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"), "subject",
                      "statements", "predicates", (F.col("statements") / total).alias("share"))


def subject_key_conflicts(statements: DataFrame, key: str = KEY) -> DataFrame:
    """Ids shared by several distinct subject strings, which a pivot on the
    id merges: their number, statements, and smallest and largest subject."""
    per_subject = with_key(statements, key).groupBy(key, "subject").agg(F.count(F.lit(1)).alias("n"))
    per_key = per_subject.groupBy(key).agg(
        F.count(F.lit(1)).alias("subjects"), F.sum("n").alias("statements"),
        F.min("subject").alias("first_subject"), F.max("subject").alias("last_subject"))
    return per_key.where(F.col("subjects") >= 2)


def distinct_statements(statements: DataFrame, parts: int, count_col: str = "occurrences") -> DataFrame:
    """Deduplicated statements with their number of occurrences. They are dealt
    to ``parts`` tasks before they are counted, so that no task holds more of
    them in memory than its share, however large the files are."""
    cols = ["subject", "predicate", "object", "lang", "datatype", "object_kind"]
    return statements.repartition(parts, *cols).groupBy(*cols).agg(F.count(F.lit(1)).alias(count_col))


def linked_properties(statements: DataFrame, link_iri: str, properties: Mapping[str, tuple[str, Column]],
                      key: str = KEY, entry: str = "entry") -> DataFrame:
    """Follows ``link_iri`` from keyed subjects to blank nodes and gathers
    each node's properties, from statements staged once: ``properties`` maps an output column to (predicate,
    expression over ``object`` giving the typed value). Several values keep
    the smallest; a missing or unparseable one gives NULL."""
    iris = [iri for iri, _ in properties.values()]
    statements = materialize(statements.where(F.col("predicate").isin(link_iri, *iris)).select(
        "subject", "predicate", "object", "object_kind"))
    links = with_key(statements.where((F.col("predicate") == link_iri) & (F.col("object_kind") == "blank")), key)
    links = links.select(key, F.col("object").alias(entry)).distinct()
    props = statements.where(F.col("predicate").isin(iris) & F.col("subject").startswith("_:"))
    aggs = [F.min(F.when(F.col("predicate") == iri, expr)).alias(name) for name, (iri, expr) in properties.items()]
    values = props.groupBy(F.col("subject").alias(entry)).agg(*aggs)
    return links.join(values, entry, "left").select(key, entry, *properties)


def two_hop(statements: DataFrame, first_iri: str, second_iri: str, key: str = KEY) -> DataFrame:
    """Distinct (key, target) pairs reached from keyed subjects through
    ``first_iri`` to an intermediate IRI, then through ``second_iri``. Both
    hops are deduplicated before the join, so repeated links from a hub
    subject cost one row each. The statements of both are staged once."""
    statements = materialize(statements.where(F.col("predicate").isin(first_iri, second_iri)).select(
        "subject", "predicate", "object"))
    hop1 = with_key(statements.where(F.col("predicate") == first_iri), key) \
        .select(key, F.col("object").alias("_via")).distinct()
    hop2 = statements.where(F.col("predicate") == second_iri) \
        .select(F.col("subject").alias("_via"), F.col("object").alias("target")).distinct()
    return hop1.join(hop2, "_via").select(key, "target").distinct()
