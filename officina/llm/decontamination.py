"""Benchmark decontamination by templates.

Numbers, units and names are replaced by typed placeholders, so a question
that was given other values still reads the same. Documents and benchmark
items are joined on hashes of five-word windows of these templates. Windows
that lie in one line (same shift between document and item) must replace each
value of the item by one value, and different ones by different ones.

A capital at the start of a text, line or sentence may begin a name or any
other word. Windows over such words are hashed both ways.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from officina.llm import text as T

WIDTH = 5
COVERED = 0.6
# Marks from Unicode's private area that begin a name, a number, a unit, and a word that may be a name.
NAME, NUMBER, UNIT, START, END = "\ue001", "\ue002", "\ue003", "\ue004", "\ue005"
UNITS = ("kilometers kilometres kilograms centimeters centimetres meters metres grams liters litres miles feet inches pounds dollars euros "
         "percent hours hour minutes minute seconds second days day weeks week months month years year km kg cm mm mg ml lb ft m g l s h").split()
FIGURE = r"\d+(?:[.,:/]\d+)*"


def template_words(text: Column) -> Column:
    """Lower-case words without punctuation; names, numbers and units begin
    with their mark. A capital after a small letter or comma starts a name, any
    other capitalised word may be one."""
    marked = F.regexp_replace(text, r"(?<=[\p{Ll},] )(?=\p{Lu}\p{Ll})", NAME)
    marked = F.regexp_replace(marked, rf"(?<!\S)(?=[^\p{{L}}\p{{N}}\s{NAME}]*\p{{Lu}}\p{{Ll}})", START)
    marked = F.regexp_replace(marked, rf"(?<![\p{{L}}\p{{N}}])({FIGURE})\s?({'|'.join(UNITS)})(?![\p{{L}}\p{{N}}])", f"{NUMBER}$1 {UNIT}$2")
    marked = F.regexp_replace(marked, rf"(?<![\p{{L}}\p{{N}}{NUMBER}.,:/]){FIGURE}", f"{NUMBER}$0")
    return T.words(F.regexp_replace(F.lower(marked), rf"[^\p{{L}}\p{{N}}{NAME}-{START}\x20\x09-\x0D]+", ""))


def is_slot(x: Column) -> Column:
    return (x >= NAME) & (x < END)


def is_start(x: Column) -> Column:
    return (x >= START) & (x < END)


def windows(rows: DataFrame, *keys: str) -> DataFrame:
    """One row per template window: ``keys``, the text's number of words ``n``,
    the window's position ``at`` and its hash ``h``. Windows with words that
    may be names have a second row, ``loose``, in which these are placeholders
    as well."""
    def template(w: Column, start: Callable[[Column], Column]) -> Column:
        return T.window_hashes(F.transform(w, lambda x: F.when(is_start(x), start(x)).when(is_slot(x), F.substring(x, 1, 1)).otherwise(x)), WIDTH)

    def hashes(w: Column) -> Column:
        plain = template(w, lambda x: F.substring(x, 2, 1_000_000_000))
        loose = F.zip_with(plain, template(w, lambda x: F.lit(NAME)), lambda a, b: F.when(a != b, b))
        return F.when(F.exists(w, is_start), F.concat(plain, loose)).otherwise(plain)

    prepared = rows.select(*keys, T.bound(template_words(T.text_or_empty("text")), lambda w: F.struct(F.size(w).alias("n"), hashes(w).alias("hs"))).alias("t"))
    # The second rows follow the first ones; they are null where they would be the same.
    count = F.greatest(F.col("n") - WIDTH + 1, F.lit(1))
    return prepared.select(*keys, "t.n", F.posexplode("t.hs").alias("place", "h")).where("h is not null").select(
        *keys, "n", (F.col("place") % count).alias("at"), (F.col("place") >= count).alias("loose"), "h")


def slots(rows: DataFrame, *keys: str) -> DataFrame:
    """One row per value in a template's slot: ``keys``, its position ``i``, the
    value ``x`` and whether it ``may`` only be a name."""
    words = rows.select(*keys, F.posexplode(template_words(T.text_or_empty("text"))).alias("i", "x"))
    value = F.when(is_start(F.col("x")), F.concat(F.lit(NAME), F.substring("x", 2, 1_000_000_000))).otherwise(F.col("x"))
    return words.where(is_slot(F.col("x"))).select(*keys, "i", value.alias("x"), is_start(F.col("x")).alias("may"))


def leaks(documents: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Pairs ``doc_id``, ``item_id`` where the document holds at least 60 % of
    the item's words in matching windows, with the ``covered`` share and
    whether values were ``changed``.

    Items of fewer than five words match only documents that consist of them.
    Null and empty texts match nothing; repeated rows count once; other
    columns are ignored.
    """
    documents = documents.select("doc_id", "text", F.xxhash64("text").alias("text_id"))
    of_items = windows(benchmark, "item_id").select("item_id", "n", F.col("at").alias("item_at"), F.col("loose").alias("item_loose"), "h")
    hits = windows(documents, "doc_id", "text_id").drop("n").join(of_items, "h").drop("h").withColumn("shift", F.col("at") - F.col("item_at")).distinct().checkpoint()
    line = ["doc_id", "text_id", "item_id", "shift"]

    # Values are needed only for texts with matching windows. Each word of a window meets the value at the same place.
    found = documents.join(hits.select("doc_id", "text_id").distinct(), ["doc_id", "text_id"], "left_semi").dropDuplicates(["doc_id", "text_id"])
    places = hits.select(*line, "loose", "item_loose", F.explode(F.sequence("at", F.col("at") + WIDTH - 1)).alias("i")).distinct().withColumn("item_i", F.col("i") - F.col("shift"))
    item_slots = slots(benchmark, "item_id").select("item_id", F.col("i").alias("item_i"), F.col("x").alias("a"), F.col("may").alias("item_may"))
    pairs = places.join(item_slots, ["item_id", "item_i"]).where("item_loose or not item_may").join(slots(found, "doc_id", "text_id"), ["doc_id", "text_id", "i"]).where("loose or not may")

    sure = ~(F.col("loose") | F.col("item_loose"))

    def sets(value: Column | str, name: str) -> list[Column]:
        return [F.collect_set(value).alias(f"all_{name}"), F.collect_set(F.when(sure, value)).alias(f"sure_{name}")]

    pair = F.struct("a", F.col("x").alias("b"))
    lines = hits.groupBy(*line, "n").agg(*sets(F.col("item_at"), "starts")).join(pairs.groupBy(*line).agg(*sets(pair, "pairs")), line, "left")

    def consistent(pairs: Column) -> Column:
        return pairs.isNull() | (F.size(F.array_distinct(pairs["a"])) == F.size(pairs)) & (F.size(F.array_distinct(pairs["b"])) == F.size(pairs))

    def kept(name: str) -> Column:
        return F.struct(F.col(f"{name}_starts").alias("starts"), F.col(f"{name}_pairs").alias("pairs"))

    # Words that only may be names count where they fit the other values; else the line stands without them.
    fitting = lines.select("doc_id", "item_id", "n", F.when(consistent(F.col("all_pairs")), kept("all")).when(consistent(F.col("sure_pairs")), kept("sure")).alias("line"))
    covered = F.flatten(F.transform("line.starts", lambda s: F.sequence(s, F.least(s + WIDTH, F.col("n")) - 1)))
    changed = F.coalesce(F.exists("line.pairs", lambda p: p["a"] != p["b"]), F.lit(False))
    counted = fitting.select("doc_id", "item_id", "n", F.explode(F.array_distinct(covered)).alias("place"), changed.alias("changed")).groupBy(
        "doc_id", "item_id", "n").agg(F.count_distinct("place").alias("places"), F.min("changed").alias("changed"))
    return counted.withColumn("covered", F.col("places") / F.col("n")).where(F.col("covered") >= COVERED).groupBy("doc_id", "item_id").agg(
        F.max("covered").alias("covered"), F.min("changed").alias("changed"))


def without_leaks(documents: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The documents that hold no benchmark item. Rows without an id stay."""
    return documents.join(leaks(documents, benchmark).select("doc_id").distinct(), "doc_id", "left_anti")
