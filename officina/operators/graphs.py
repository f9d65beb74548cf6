"""Comparing RDF graphs whose blank nodes have other names."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from officina.workspace import run_dir

SIDE, PARTS = "side", ("subject", "predicate", "object", "lang", "datatype", "object_kind")


def _hashes(*values: Column | str) -> Column:
    """128 bits, so that different values stay apart in very large graphs."""
    return F.struct(F.xxhash64(*values).alias("a"), F.xxhash64(F.lit(1), *values).alias("b"))


def _text(*columns: str) -> list[Column]:
    """Values for a hash in which NULL differs from every text."""
    return [x for c in columns for x in (F.col(c), F.col(c).isNull())]


def blank_node_colours(statements: DataFrame) -> DataFrame:
    """``node`` and ``colour`` for every described blank node of every
    ``side``. Two nodes have the same colour if their descriptions are alike:
    the same statements, with blank objects of the same colour.

    All nodes begin with one colour. Each pass colours a node by its
    statements and the colours of the blank nodes they lead to, which splits
    colours but never joins them; it ends when their number stays the same."""
    own = statements.where(F.col("subject").startswith("_:")).distinct()
    is_blank = F.col("object_kind") == "blank"
    own = own.select(SIDE, F.col("subject").alias("node"), F.when(is_blank, F.col("object")).alias("leads_to"), _hashes(
        *_text("predicate", "lang", "datatype", "object_kind"), F.when(is_blank, F.lit("")).otherwise(F.col("object"))).alias("statement")).checkpoint()
    final, leading = own.where("leads_to is null").drop("leads_to"), own.where("leads_to is not null")
    colours, count, before = own.select(SIDE, "node").distinct().withColumn("colour", F.struct(F.lit(0).cast("long").alias("a"), F.lit(0).cast("long").alias("b"))), 1, 0
    while count > before:
        ahead = colours.select(SIDE, F.col("node").alias("leads_to"), F.col("colour").alias("next"))
        led = leading.join(ahead, [SIDE, "leads_to"], "left").select(SIDE, "node", _hashes("statement", "next", F.col("next").isNull()).alias("statement"))
        # A set of statements, whatever their order and repeats: distinct hashes are combined with XOR.
        colours = final.union(led).distinct().groupBy(SIDE, "node").agg(
            F.struct(F.bit_xor("statement.a").alias("a"), F.bit_xor("statement.b").alias("b")).alias("colour")).checkpoint()
        before, count = count, colours.select("colour").distinct().count()
    return colours


def graph_difference(statements: DataFrame) -> DataFrame:
    """The distinct statements (``side`` and the columns of the N-Triples
    parser) that have no equal on any other side. Blank nodes are equal if they
    are described alike, whatever their names; nodes without a description are
    all equal. Repeated statements don't matter."""
    path = run_dir(statements.sparkSession, "graphs")
    statements.select(SIDE, *PARTS).write.parquet(path)
    statements = statements.sparkSession.read.parquet(path)
    colours = blank_node_colours(statements)

    def with_colour(df: DataFrame, column: str, is_blank: Column) -> DataFrame:
        # Only blank nodes have colours, so that other rows needn't be shuffled for them.
        known = colours.select(SIDE, F.col("node").alias(column), F.col("colour").alias(f"{column}_colour"))
        others = df.where(~F.coalesce(is_blank, F.lit(False))).withColumn(f"{column}_colour", F.lit(None).cast(known.schema[f"{column}_colour"].dataType))
        return df.where(is_blank).join(known, [SIDE, column], "left").unionByName(others)

    def term(column: str, is_blank: Column) -> list[Column]:
        return [F.when(is_blank, F.lit("")).otherwise(F.col(column)), is_blank, F.col(f"{column}_colour.a"), F.col(f"{column}_colour.b")]

    # A literal may read like a blank node.
    blank_subject, blank_object = F.col("subject").startswith("_:"), F.col("object_kind") == "blank"
    keyed = with_colour(with_colour(statements, "subject", blank_subject), "object", blank_object).select(SIDE, *PARTS, _hashes(
        *term("subject", blank_subject), *term("object", blank_object), *_text("predicate", "lang", "datatype", "object_kind")).alias("key"))
    # Equal statements have one key: one shuffle by it finds those of a single side and drops repeats.
    equal = Window.partitionBy("key")
    alone = keyed.select("*", F.min(SIDE).over(equal).alias("first"), F.max(SIDE).over(equal).alias("last")).where("first = last")
    return alone.select("key", SIDE, *PARTS).distinct().select(SIDE, *PARTS)
