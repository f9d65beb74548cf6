"""Similarity join of short texts by the words they share."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def _total(words: Column) -> Column:
    return F.aggregate(words, F.lit(0.0), lambda total, w: total + w["weight"])


def similar_texts(rows: DataFrame, key: str, text: str, least: float) -> DataFrame:
    """Pairs of rows whose texts have a similarity of at least ``least``:
    ``<key>_a``, ``<key>_b`` (the larger one) and ``similarity``.

    A text's words are its distinct runs between spaces, in lower case. A word
    weighs ``ln(rows / rows with it)``, and the similarity is the weight of the
    shared words over that of all words of both texts.

    Texts are joined on their rarest words only (prefix filtering): the words
    left out weigh less than ``least`` of the text together, so two similar
    texts share one of the others. Texts of the same words are compared once."""
    words = F.array_distinct(F.array_remove(F.split(F.lower(F.coalesce(text, F.lit(""))), " "), ""))
    rows = rows.select(key, F.array_sort(words).alias("words"))
    total = rows.count()
    rows = rows.where(F.size("words") > 0)
    texts = rows.groupBy("words").agg(F.min(key).alias("text"), F.count(F.lit(1)).alias("rows")).checkpoint()
    exploded = texts.select("text", "rows", F.explode("words").alias("word"))
    weights = exploded.groupBy("word").agg(F.log(F.lit(float(total)) / F.sum("rows")).alias("weight")).where("weight > 0")
    weighed = exploded.drop("rows").join(weights, "word").groupBy("text").agg(
        F.sort_array(F.collect_list(F.struct("weight", "word")), asc=False).alias("words")).withColumn("total", _total(F.col("words"))).checkpoint()

    # Rarest first, a word counts while it and those after it weigh enough. A little slack absorbs rounding.
    rarest_first = Window.partitionBy("text").orderBy(F.desc("w.weight"), F.desc("w.word")).rowsBetween(Window.currentRow, Window.unboundedFollowing)
    prefixes = weighed.select("text", "total", F.explode("words").alias("w")).withColumn("left", F.sum("w.weight").over(rarest_first)).where(
        F.col("left") >= F.col("total") * (least - 1e-9)).select("text", "total", F.col("w.word").alias("word"))
    other = prefixes.select(F.col("text").alias("other"), F.col("total").alias("other_total"), "word")
    fits = F.least("total", "other_total") >= F.greatest("total", "other_total") * (least - 1e-9)
    candidates = prefixes.join(other, "word").where((F.col("text") < F.col("other")) & fits).select("text", "other").distinct()

    left = weighed.select("text", "words", "total")
    right = weighed.select(F.col("text").alias("other"), F.col("words").alias("other_words"), F.col("total").alias("other_total"))
    shared = _total(F.array_intersect("words", "other_words"))
    similarity = F.col("shared") / (F.col("total") + F.col("other_total") - F.col("shared"))
    near = candidates.join(left, "text").join(right, "other").withColumn("shared", shared).select("text", "other", similarity.alias("similarity")).where(F.col("similarity") >= least)
    same = weighed.select("text", F.col("text").alias("other"), F.lit(1.0).alias("similarity"))
    members = rows.join(texts.select("words", "text"), "words").select("text", key)
    pairs = near.union(same).join(members.select("text", F.col(key).alias("_a")), "text").join(members.select(F.col("text").alias("other"), F.col(key).alias("_b")), "other")
    # Pairs of one text come twice, once each way.
    return pairs.where((F.col("text") != F.col("other")) | (F.col("_a") < F.col("_b"))).select(
        F.least("_a", "_b").alias(f"{key}_a"), F.greatest("_a", "_b").alias(f"{key}_b"), "similarity")
