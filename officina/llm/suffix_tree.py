"""Language-model scores from a probabilistic suffix tree over words.

Runs of up to three words that occur at least ``LEAST_COUNT`` times are counted
exactly. All but the last word of a run are a context. A context becomes a
state of the tree if the words that follow it differ from those that follow the
context one word shorter, by a likelihood-ratio test. Each word is predicted
from the longest state that its text ends with. Distributions are smoothed
towards that of the next shorter state, and in the end towards single words,
the more so the more rare words have followed.

The logarithm of a text's probability is a sum over its runs: a run adds what it
changes in the logarithm for its last word, and in that for the word after it.
So the tree is a table of runs, as large as the corpus makes it, and joined with
the runs of the texts. To shuffle less, its most common runs are sent to every
task and added up there; this has no influence on the scores.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from itertools import repeat
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from officina.workspace import run_dir

LONGEST = 3
LEAST_COUNT = 5
COMMON_SHARE = 500  # runs are common from sqrt(tokens) / COMMON_SHARE occurrences on
END = b"\n"
CHUNK_TOKENS = 300_000  # of six bytes
FILTER_BITS = 1 << 27
PART_TOKENS = 500_000


def tokens(texts: list[bytes]) -> tuple[pa.DictionaryArray, np.ndarray]:
    """The words of each text, lower-cased in A-Z, and one end, and where each
    text begins. No word is a line break."""
    data = np.frombuffer((END.join(texts) + END).lower(), np.uint8)
    ends = np.cumsum([len(t) + 1 for t in texts]) - 1
    inside = (data != 32) & ((data < 9) | (data > 13))
    begin = inside & ~np.r_[False, inside[:-1]]
    inside[ends] = begin[ends] = True
    letters = data[inside]
    places = np.flatnonzero(begin[inside])
    limits = np.r_[places, len(letters)].astype(np.int32)
    words = pa.Array.from_buffers(pa.binary(), len(places), [None, pa.py_buffer(limits), pa.py_buffer(letters)])
    return words.dictionary_encode(), np.r_[0, np.flatnonzero(letters[places] == END[0])[:-1] + 1]


def chunks(texts: pa.Array) -> Iterator[tuple[int, pa.DictionaryArray, np.ndarray]]:
    """The tokens of several texts in a row, the number of the first text and
    where each begins. Long columns come in parts, to bound memory."""
    first, size, some = 0, 0, []
    for i, text in enumerate(texts):
        some.append(text.as_py() or b"")
        size += len(some[-1]) // 6 + 1
        if size >= CHUNK_TOKENS or i == len(texts) - 1:
            yield first, *tokens(some)
            first, size, some = i + 1, 0, []


def key_order(keys: np.ndarray) -> np.ndarray:
    """An order of ``keys`` by all but their last bits, which sorts faster than
    by all. Equal keys are side by side unless others share those bits."""
    bits = len(keys).bit_length()
    return np.sort(keys >> bits << bits | np.arange(len(keys))) & (1 << bits) - 1


def find(keys: np.ndarray, wanted: np.ndarray) -> np.ndarray:
    """Where ``wanted`` stand in the sorted ``keys``, or -1."""
    if not len(keys):
        return np.full(len(wanted), -1)
    order = key_order(wanted)  # searches in order stay in the processor's cache
    ordered = wanted[order]
    at = np.minimum(np.searchsorted(keys, ordered), len(keys) - 1)
    found = np.empty(len(wanted), np.int64)
    found[order] = np.where(keys[at] == ordered, at, -1)
    return found


def distinct(ordered: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where each distinct value of ``ordered`` begins, and how often it occurs."""
    begin = np.flatnonzero(np.r_[True, ordered[1:] != ordered[:-1]][:len(ordered)])
    return begin, np.diff(np.r_[begin, len(ordered)])


def lists(part: np.ndarray, *values: np.ndarray) -> list[pa.Array]:
    """Each value of the ordered ``part`` once, and lists of its ``values``."""
    begin, _ = distinct(part)
    limits = pa.array(np.r_[begin, len(part)].astype(np.int32))
    return [pa.array(part[begin]), *(pa.ListArray.from_arrays(limits, pa.array(x)) for x in values)]


def flat(table: pa.Table, names: list[str]) -> list[np.ndarray]:
    """The values of columns of lists."""
    return [table[c].combine_chunks().flatten().to_numpy() for c in names]


def word_ids(hashes: np.ndarray, common: np.ndarray) -> np.ndarray:
    """Small numbers for the words whose hashes are ``common``, which take
    little room in a shuffle; negative hashes for all others."""
    at = find(common, hashes)
    return np.where(at >= 0, at + 1, hashes | np.iinfo(np.int64).min)


def run_key(before: np.ndarray, word: np.ndarray) -> np.ndarray:
    """A 64-bit key for the run ``before``, itself a key, and one more word."""
    x = before.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15) + word.astype(np.uint64)
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return (x ^ (x >> np.uint64(31))).astype(np.int64)


def run_keys(words: pa.DictionaryArray, starts: np.ndarray, common: np.ndarray, longest: int = LONGEST) -> tuple[list[np.ndarray], np.ndarray]:
    """The keys of the runs of each length up to ``longest`` that end at each
    place, and how many words of the same text stand before it. The key of a
    word is its id."""
    different = words.dictionary.to_numpy(zero_copy_only=False)
    hashes = np.fromiter(map(xxhash.xxh64_intdigest, different, repeat(42)), np.uint64, len(different)).astype(np.int64)
    keys = [word_ids(hashes, common)[words.indices.to_numpy()]]
    while len(keys) < longest:
        keys.append(run_key(np.r_[0, keys[-1][:-1]], keys[0]))
    return keys, np.arange(len(words)) - np.repeat(starts, np.diff(np.r_[starts, len(words)]))


def columns(first: int, last: int) -> list[str]:
    return [f"w{i}" for i in range(first, last + 1)]


def key_filter(runs: DataFrame) -> Callable[[np.ndarray], np.ndarray]:
    """A test that holds for every key in ``run``, and for few others unless
    there are very many keys. Its size is fixed."""
    bit = F.pmod("run", F.lit(FILTER_BITS))
    parts = runs.groupBy(F.shiftright(bit, 5).alias("at")).agg(F.bit_or(F.call_function("shiftleft", F.lit(1).cast("long"), (bit % 32).cast("int"))).alias("bits")).toArrow()
    bits = np.zeros(FILTER_BITS // 32, np.uint32)
    bits[parts["at"].to_numpy()] = parts["bits"].to_numpy()

    def may_hold(keys: np.ndarray) -> np.ndarray:
        at = keys & (FILTER_BITS - 1)
        return (bits[at >> 5] >> (at & 31).astype(np.uint32) & 1).astype(bool)

    return may_hold


def count_words(training: DataFrame) -> DataFrame:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [pa.table([words.dictionary, np.bincount(words.indices)], ["word", "n"]) for _, words, _ in chunks(batch.column(0))]
            if found:
                yield from pa.concat_tables(found).group_by("word", use_threads=False).aggregate([("n", "sum")]).rename_columns(["word", "n"]).to_batches()

    return training.select(F.col("text").cast("binary")).mapInArrow(run, "word binary, n long").groupBy("word").agg(F.sum("n").alias("n"))


def count_runs(training: DataFrame, length: int, common: np.ndarray, may_be_frequent: Callable[[np.ndarray], np.ndarray], parts: int) -> DataFrame:
    """The frequent runs of ``length`` words: their key ``run``, the ids ``w1``,
    ``w2``... of their words and how often they occur. ``may_be_frequent`` tests
    the keys of runs one word shorter. The runs are counted in ``parts`` by
    their keys."""
    names = [*columns(1, length), "n"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for _, words, starts in chunks(batch.column(0)):
                keys, before = run_keys(words, starts, common, length)
                # A run can only be frequent if it is without its first and without its last word.
                shorter = may_be_frequent(keys[length - 2])
                ends = np.flatnonzero((before >= length - 1) & shorter & np.r_[False, shorter[:-1]])
                key = keys[length - 1][ends]
                order = key_order(key)
                first, n = distinct(key[order])
                part, ids = key[order[first]] % parts, [keys[0][ends[order[first]] - i] for i in reversed(range(length))]
                order = np.argsort((part << 40) + (ids[0] & (1 << 40) - 1))  # equal first words side by side compress well
                yield pa.RecordBatch.from_arrays(lists(part[order], *(x[order] for x in (*ids, n))), ["part", *names])

    def add_up(part: pa.Table) -> pa.Table:
        *ids, n = flat(part, names)
        key = ids[0]
        for word in ids[1:]:
            key = run_key(key, word)
        _, first, same = np.unique(key, return_index=True, return_inverse=True)
        n = np.bincount(same, n, len(first)).astype(np.int64)
        frequent = n >= LEAST_COUNT
        return pa.table([*(pa.array(x[first[frequent]]) for x in (key, *ids)), pa.array(n[frequent])], ["run", *names])

    found = training.select(F.col("text").cast("binary")).mapInArrow(run, "part long, " + ", ".join(f"{c} array<long>" for c in names))
    return found.groupBy("part").applyInArrow(add_up, ", ".join(f"{c} long" for c in ["run", *names]))


def with_chances(runs: DataFrame, shorter: DataFrame, length: int) -> DataFrame:
    """Decides which contexts of ``runs`` are states.

    Both tables have a run's words and count ``n``, the ``share`` of its last
    word in what follows the others, and the logarithm ``chance`` of that
    word's smoothed probability. ``runs`` also gets ``change``, by which this
    differs from the chance without the run, and if its context is a state,
    the logarithm ``fallback`` of the shorter state's share in it."""
    context, suffix = columns(1, length - 1), columns(2, length)
    before = shorter.select(*context, F.col("n").alias("n_before"))
    after = shorter.select(*(F.col(c).alias(s) for c, s in zip(context, suffix)), F.col("share").alias("share_after"), F.col("chance").alias("chance_after"))
    runs = runs.join(after, suffix).join(before, context).withColumn("share", F.col("n") / F.col("n_before"))
    # Shares of the next words after the context, and after the one a word shorter; words of no frequent run are one cell.
    all_next = Window.partitionBy(*context)
    rest, rest_after = (F.greatest(F.lit(1e-12), 1 - F.sum(c).over(all_next)) for c in ("share", "share_after"))
    runs = runs.withColumns({"kinds": F.count("*").over(all_next), "rest": rest, "rest_after": rest_after,
                             "gain": F.sum(F.col("n") * F.log(F.col("share") / F.col("share_after"))).over(all_next)})
    gain = 2 * (F.col("gain") + F.col("n_before") * F.col("rest") * F.log(F.col("rest") / F.col("rest_after")))
    left, size = F.col("n_before") * F.col("rest") + F.col("kinds"), F.col("n_before") + F.col("kinds")
    is_state = gain > 10 * (F.col("kinds") + 1)
    smoothed = F.log((F.col("n") + left * F.exp("chance_after")) / size)
    runs = runs.withColumn("fallback", F.when(is_state, F.log(left / size))).withColumn("chance", F.when(is_state, smoothed).otherwise(F.col("chance_after")))
    change = F.col("chance") - F.coalesce("fallback", F.lit(0.0)) - F.col("chance_after")
    return runs.select("run", *columns(1, length), "n", "share", "chance", change.alias("change"), "fallback")


class Tree(NamedTuple):
    """``runs`` has the key ``run`` of every word, and of every longer run that
    changes a chance, with its ``length``, its count ``n`` and what it adds to
    the logarithms of a text's probability: ``base`` by single words, and
    ``score`` by the tree."""
    runs: DataFrame
    total: int
    size: int  # by which single words' counts are divided
    common_from: int
    common_words: np.ndarray  # sorted hashes


def learn(training: DataFrame) -> Tree:
    """The tree of the texts in ``training``. Each length takes one pass over
    the texts."""
    spark = training.sparkSession
    path = run_dir(spark, "suffix-tree")

    def stored(df: DataFrame, name: str) -> DataFrame:
        df.write.parquet(f"{path}/{name}")
        return spark.read.parquet(f"{path}/{name}")

    counts = stored(count_words(training).select(F.xxhash64("word").alias("hash"), "n"), "words")
    total, distinct = counts.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count("*")).first()
    common_from, size = max(LEAST_COUNT, math.ceil(math.sqrt(total) / COMMON_SHARE)), total + distinct + 1
    common = np.sort(counts.where(F.col("n") >= common_from).select("hash").toArrow()["hash"].to_numpy())

    def identify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.RecordBatch.from_arrays([pa.array(word_ids(batch.column(0).to_numpy(), common)), batch.column(1)], ["w1", "n"])

    chance = F.log((F.col("n") + 1) / F.lit(float(size)))
    words = stored(counts.mapInArrow(identify, "w1 long, n long"), "runs-1").select(
        F.col("w1").alias("run"), "w1", "n", (F.col("n") / F.lit(float(max(total, 1)))).alias("share"), chance.alias("chance"), chance.alias("change"))
    levels, tables = [words], []
    for length in range(2, LONGEST + 1):
        shorter = levels[-1].where(F.col("n") >= LEAST_COUNT)
        found = count_runs(training, length, common, key_filter(shorter), total // PART_TOKENS + 1)
        runs = stored(with_chances(stored(found, f"counts-{length}"), shorter, length), f"runs-{length}")
        context = columns(1, length - 1)
        states = runs.where("fallback is not null").select(*context, "fallback").dropDuplicates(context)
        levels.append(runs.drop("fallback"))
        tables.append(levels[-2].join(states, context, "left").withColumn("score", F.col("change") + F.coalesce("fallback", F.lit(0.0))))
    tables.append(levels[-1].withColumn("score", F.col("change")))
    keyed = [t.where((F.lit(length) == 1) | (F.col("score") != 0)).select(
        "run", F.lit(length).alias("length"), "n", F.when(F.lit(length) == 1, F.col("change")).otherwise(0.0).alias("base"), "score")
        for length, t in enumerate(tables, 1)]
    return Tree(stored(keyed[0].union(keyed[1]).union(keyed[2]), "tree"), total, size, common_from, common)


def with_tree_scores(documents: DataFrame, tree: Tree) -> DataFrame:
    """Sums for each ``row`` of ``documents``, to be added up: its tokens, the
    known ones among them, and the logarithms ``base`` and ``score``.

    Common runs are added up where the text is. All others are looked up in
    parts by their keys, each with its part of the tree."""
    sums = ["n_tokens", "n_known", "base", "score"]
    top = tree.runs.where(F.col("n") >= tree.common_from).select("run", (F.col("length") == 1).alias("is_word"), "base", "score").toArrow().sort_by("run")
    words, longer = top.filter(top["is_word"]), top.filter(pc.invert(top["is_word"]))
    word_base, word_score = (np.r_[0, words[c].to_numpy()] for c in ("base", "score"))  # common words are numbered from 1
    common, score = longer["run"].to_numpy(), np.r_[longer["score"].to_numpy(), 0]  # the last for what is not found
    common_words = tree.common_words
    may_matter = key_filter(tree.runs.where(F.col("length") > 1))
    parts, unseen = tree.total // PART_TOKENS + 1, -math.log(tree.size)
    schema = pa.schema([("part", pa.int64()), ("rows", pa.list_(pa.int64())), ("words", pa.list_(pa.int64())), ("runs", pa.list_(pa.int64())),
                        *((c, pa.list_(pa.int64() if c.startswith("n_") else pa.float64())) for c in sums)])

    def batch_of(**columns: pa.Array) -> pa.RecordBatch:
        n = len(columns["part"])
        return pa.record_batch([columns.get(f.name, pa.nulls(n, f.type)) for f in schema], schema=schema)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = batch.column(0).to_numpy()
            for first, text, starts in chunks(batch.column(1)):
                keys, before = run_keys(text, starts, common_words)
                own = rows[first:first + len(starts)]
                holder = np.repeat(own, np.diff(np.r_[starts, len(text)]))
                number = np.maximum(keys[0], 0)
                total = word_score[number]
                for length, key in enumerate(keys, 1):
                    if length == 1:
                        place = np.flatnonzero(number == 0)
                    else:
                        place = np.flatnonzero((before >= length - 1) & may_matter(key))
                        at = find(common, key[place])
                        total[place] += score[at]
                        place = place[at < 0]
                    part = key[place] % parts
                    order = np.argsort(part.astype(np.min_scalar_type(parts)), kind="stable")
                    place = place[order]
                    part, texts, others = lists(part[order], holder[place], key[place])
                    yield batch_of(part=part, rows=texts, **{"words" if length == 1 else "runs": others})
                counted = np.diff(np.r_[starts, len(text)]), *(np.add.reduceat(x, starts) for x in ((number > 0).astype(np.int64), word_base[number], total))
                part, *values = lists(np.repeat(run_key(own[:1], own[:1]) % parts, len(own)), own, *counted)
                yield batch_of(part=part, **dict(zip(["rows", *sums], values)))

    def look_up(found: pa.Table, runs: pa.Table) -> pa.Table:
        runs = runs.sort_by("run")
        keys = runs["run"].to_numpy()
        added = [pa.table(flat(found.filter(pc.is_valid(found["n_tokens"])), ["rows", *sums]), ["row", *sums])]
        for kind, missing in (("words", unseen), ("runs", 0.0)):
            rows, wanted = flat(found.filter(pc.is_valid(found[kind])), ["rows", kind])
            at = find(keys, wanted)
            if kind == "runs":
                rows, at = rows[at >= 0], at[at >= 0]
            if len(rows):
                begin, _ = distinct(rows)
                known = (at >= 0).astype(np.int64) if kind == "words" else np.zeros(len(at), np.int64)
                values = [known, *(np.r_[runs[c].to_numpy(), missing][at] for c in ("base", "score"))]
                added.append(pa.table([rows[begin], np.zeros(len(begin), np.int64), *(np.add.reduceat(x, begin) for x in values)], ["row", *sums]))
        return pa.concat_tables(added)

    found = documents.select("row", F.col("text").cast("binary")).mapInArrow(
        run, "part long, rows array<long>, words array<long>, runs array<long>, n_tokens array<long>, n_known array<long>, base array<double>, score array<double>")
    rare = tree.runs.where(F.col("n") < tree.common_from).select(F.pmod("run", F.lit(parts)).alias("part"), "run", "base", "score")
    return found.groupBy("part").cogroup(rare.groupBy("part")).applyInArrow(look_up, "row long, n_tokens long, n_known long, base double, score double")


def score(documents: DataFrame, held_out: Column) -> DataFrame:
    """Scores every document with a tree learned from those not ``held_out``,
    a condition on ``doc_id``.

    Returns ``doc_id``, ``held_out``, ``n_tokens``, ``n_known``,
    ``train_tokens``, ``base_score`` (single words, add-one smoothed) and
    ``score``, both as log10 of the text's probability. Null and empty texts
    consist of their end alone. Rows that repeat an id are one document, whose
    texts are scored one by one and added up; rows without an id are left out.
    """
    rows = documents.where("doc_id is not null").select(F.col("doc_id").alias("row"), held_out.alias("held_out"), "text")
    tree = learn(rows.where("not held_out"))

    sums = with_tree_scores(rows, tree).groupBy(F.col("row").alias("doc_id")).agg(
        F.sum("n_tokens").alias("n_tokens"), F.sum("n_known").alias("n_known"), *((F.sum(c) / math.log(10)).alias(c) for c in ("base", "score")))
    return sums.select("doc_id", held_out.alias("held_out"), "n_tokens", "n_known", F.lit(tree.total).cast("long").alias("train_tokens"),
                       F.col("base").alias("base_score"), "score")
