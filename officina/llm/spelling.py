"""Spelling variants: words of a corpus that differ by one letter from a far
more frequent one.

Near words are found by asymmetric q-chunks. Of two words one edit apart, one
is cut into two disjoint chunks, its halves. The edit leaves one half whole,
and the other word holds it as a gram at the same place or one letter beside
it. Thousands of words can share a half, so the half with the edit is cut in
two again, and the chunk of it that stays whole is part of the join key too:
two joined words share about three quarters of their letters. The distance of
every joined pair is then computed.
"""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

BETWEEN_WORDS = "[^A-Za-zÀ-ÿ]+"


def word_counts(documents: DataFrame, least_letters: int, least_count: int) -> DataFrame:
    """``word`` and ``n``: the runs of Latin letters in all texts, lower-cased
    in A-Z, that are long and frequent enough. Null texts have none."""
    runs = documents.select(F.explode(F.split("text", BETWEEN_WORDS)).alias("run")).where(F.char_length("run") >= least_letters)
    word = F.translate("run", string.ascii_uppercase, string.ascii_lowercase)
    return runs.groupBy("run").agg(F.count("*").alias("n")).groupBy(word.alias("word")).agg(F.sum("n").alias("n")).where(F.col("n") >= least_count)


def chunk_keys(word: Column, longer: int) -> Column:
    """The keys under which a word meets words with ``longer`` letters more,
    whose chunks decide where the cuts are. Each key holds the half without
    the edit and the whole chunk of the other half, and where they belong."""
    length = F.char_length(word) + longer
    half = F.floor(length / 2)
    cuts = [F.lit(0), F.floor(half / 2), half, half + F.floor((length - half) / 2), length]
    return F.array(*[F.xxhash64(length, F.lit(i), F.substring(word, F.lit(1), a), F.substring(word, b + 1 - longer, length)) for i, (a, b) in enumerate(zip(cuts, cuts[1:]))])


def near_words(words: DataFrame) -> DataFrame:
    """Each ``word`` with each ``near`` one that one inserted, deleted or
    replaced letter makes of it, and the counts ``n`` and ``near_n``."""
    chunks = words.select("word", "n", F.explode(chunk_keys(F.col("word"), 0)).alias("key"))
    grams = words.select(F.col("word").alias("near"), F.col("n").alias("near_n"), F.explode(F.concat(chunk_keys(F.col("word"), 0), chunk_keys(F.col("word"), 1))).alias("key"))
    # Words of equal length meet under the chunks of both; the smaller one's are enough.
    once = (F.char_length("word") > F.char_length("near")) | (F.col("word") < F.col("near"))
    pairs = chunks.join(grams, "key").where(once & (F.levenshtein("word", "near", 1) == 1)).drop("key").distinct()
    turned = F.struct(F.col("near").alias("word"), F.col("near_n").alias("n"), F.col("word").alias("near"), F.col("n").alias("near_n"))
    return pairs.select(F.inline(F.array(F.struct("word", "n", "near", "near_n"), turned)))


def last_forms(forms: DataFrame) -> DataFrame:
    """``word`` and ``root``, the end of the chain of forms that starts at it.
    Every pass doubles the part of each chain that is behind it."""
    roots = forms.select("word", F.col("form").alias("root")).checkpoint()
    while True:
        ahead = roots.select(F.col("word").alias("root"), F.col("root").alias("next"))
        moved = roots.join(ahead, "root", "left").select("word", F.coalesce("next", "root").alias("root"), F.col("next").isNotNull().alias("moved")).checkpoint()
        roots = moved.drop("moved")
        if moved.where("moved").isEmpty():
            return roots


def spelling_variants(documents: DataFrame, least_letters: int = 6, least_count: int = 5, ratio: int = 5) -> DataFrame:
    """Every word of the corpus with the more frequent word it is a variant of.

    ``form`` is the near word with the largest count, if that is at least
    ``ratio`` times the word's own; of equally frequent ones the smallest in
    code-point order. ``root`` follows the forms to the last, which for words
    without a form is the word itself. ``n``, ``n_near`` and ``form_n`` count
    the word, its near words and its form. Repeated rows count as often as
    they occur; null and empty texts add nothing; other columns are ignored.
    Words must have six letters or more, so that every chunk has one at least.
    """
    if least_letters < 6:
        raise ValueError("words of fewer than six letters have empty chunks")
    words = word_counts(documents, least_letters, least_count).checkpoint()
    best = near_words(words).groupBy("word", "n").agg(F.count("*").alias("n_near"), F.min(F.struct((-F.col("near_n")).alias("less"), "near")).alias("best"))
    is_form = -F.col("best.less") >= ratio * F.col("n")
    judged = best.select("word", "n_near", F.when(is_form, F.col("best.near")).alias("form"), F.when(is_form, -F.col("best.less")).alias("form_n")).checkpoint()
    roots = last_forms(judged.where("form is not null"))
    return words.join(judged, "word", "left").join(roots, "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"), "form_n")
