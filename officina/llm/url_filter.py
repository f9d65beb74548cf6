"""URL filters that decide listed or not without a join.

A cascade of Bloom filters stores which keys are listed. The first level
encodes the listed keys; the second encodes the other keys of the corpus that
the first wrongly contains; the third the listed keys that the second
contains; and so on until a level errs on nothing. Over the corpus it was
built for the answer is then exact. Keys stand for a host, or any domain
above it, with a beginning of the path, and are compared by 64-bit hashes.

The first level's error rate follows the ratio of listed to other keys, so
the cascade's size is bounded by the listed keys times the logarithm of that
ratio, and it can be sent to every task.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from string import ascii_lowercase, ascii_uppercase

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

Level = tuple[int, np.ndarray]  # number of probes, bits in words of 64


def places(keys: np.ndarray, level: int, probes: int, size: int) -> np.ndarray:
    """The ``probes`` bits of each key at a level of ``size`` bits."""
    x = keys.astype(np.uint64) + np.uint64((level + 1) * 0x9E3779B97F4A7C15 % 2**64)
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    step = (x >> np.uint64(32)) | np.uint64(1)
    return (x[:, None] + np.arange(probes, dtype=np.uint64) * step[:, None]) % np.uint64(size)


def holds(keys: np.ndarray, number: int, level: Level) -> np.ndarray:
    probes, bits = level
    at = places(keys, number, probes, 64 * len(bits))
    return ((bits[at >> np.uint64(6)] >> (at & np.uint64(63))) & np.uint64(1)).all(axis=1)


def listed(keys: np.ndarray, cascade: list[Level]) -> np.ndarray:
    """Whether each key is listed: so if the levels that hold it in a row are odd in number."""
    inside, answer = np.ones(len(keys), bool), np.zeros(len(keys), bool)
    for number, level in enumerate(cascade):
        inside = inside & holds(keys, number, level)
        answer ^= inside
    return answer


def _encode(keys: DataFrame, number: int, probes: int, words: int) -> Level:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            at = np.unique(places(batch.column(0).to_numpy().view(np.uint64), number, probes, 64 * words))
            yield pa.RecordBatch.from_arrays([pa.array((at >> np.uint64(6)).view(np.int64)), pa.array((np.uint64(1) << (at & np.uint64(63))).view(np.int64))], ["word", "bits"])

    filled = keys.select("key").mapInArrow(run, "word long, bits long").groupBy("word").agg(F.bit_or("bits").alias("bits")).toPandas()
    bits = np.zeros(words, np.int64)
    bits[filled["word"].to_numpy(np.int64)] = filled["bits"].to_numpy(np.int64)
    return probes, bits.view(np.uint64)


def build_cascade(listed_keys: DataFrame, universe: DataFrame) -> list[Level]:
    """The cascade for ``listed_keys`` over all keys of ``universe``; both
    hold hashes in ``key``, the universe each only once. It is read twice, so
    it should be stored. Without listed keys the cascade is empty and lists
    nothing."""
    def held(keys: DataFrame, number: int, level: Level) -> DataFrame:
        test = F.arrow_udf(lambda k: pa.array(holds(k.to_numpy(zero_copy_only=False).view(np.uint64), number, level)), "boolean")
        return keys.where(test("key")).checkpoint()

    inside = listed_keys.select("key").distinct().checkpoint()
    outside = universe.select("key").join(inside, "key", "left_anti")
    cascade: list[Level] = []
    while n := inside.count():
        # The first level lets through about as many other keys as there are listed ones; later ones half.
        rate = 0.5 if cascade else min(0.5, n / max(universe.count(), 1))
        probes = max(1, math.ceil(-math.log2(rate)))
        cascade.append(_encode(inside, len(cascade), probes, n * probes * 3 // 128 + 1))
        inside, outside = held(outside, len(cascade) - 1, cascade[-1]), inside
    return cascade


def host_and_path(url: Column) -> tuple[Column, Column]:
    """What follows the first ``://``: the host, lower-cased in A-Z, and the
    path up to a query or fragment; both empty without ``://``."""
    pattern = r"(?s)^.*?://([^/?#]*)([^?#]*)"
    host, path = (F.coalesce(F.regexp_extract(url, pattern, i), F.lit("")) for i in (1, 2))
    return F.translate(host, ascii_uppercase, ascii_lowercase), path


def judge(pages: DataFrame, rules: dict[str, str], blocked_domains: list[str]) -> DataFrame:
    """Adds ``host``, ``path``, ``rule`` and ``verdict`` to the pages.

    ``rules`` map a host with a beginning of the path (``example.org/en/``) to
    ``allow`` or ``block`` for that host and its subdomains; the longest that
    fits decides. Where none fits, a page is blocked if its host or a domain
    above it is among ``blocked_domains``, else allowed. Null urls have an
    empty host and path and are allowed. Columns with the added names are
    replaced; repeated rows stay.
    """
    host, path = host_and_path(F.col("url"))
    located = pages.drop("host", "path", "rule", "verdict").withColumns({"host": host, "path": path})
    labels = F.split("host", r"\.")
    domains = F.transform(F.sequence(F.lit(1), F.size(labels)), lambda i: F.array_join(F.slice(labels, i, F.size(labels)), "."))
    lengths = sorted({len(r) - r.index("/") for r in rules}, reverse=True)
    # From the longest host to the shortest, and for each from the longest path to none.
    starts = F.array(*[F.when(F.length("path") >= n, F.substring("path", 1, n)) for n in lengths], F.lit(""))
    keys = F.flatten(F.transform(domains, lambda d: F.transform(F.filter(starts, lambda s: s.isNotNull()), lambda s: F.concat(d, s))))
    keyed = located.withColumn("_keys", F.transform(keys, lambda k: F.struct(k.alias("name"), F.xxhash64(k).alias("key"))))
    universe = keyed.select(F.explode("_keys.key").alias("key")).distinct().checkpoint()

    def cascade(names: list[str]) -> list[Level]:
        given = pages.sparkSession.createDataFrame([(n,) for n in names], "name string")
        return build_cascade(given.select(F.xxhash64("name").alias("key")), universe)

    allow, block = (cascade([r for r, v in rules.items() if v == verdict]) for verdict in ("allow", "block"))
    domain = cascade(blocked_domains)

    def run(hashes: pa.Array) -> pa.Array:
        flat = hashes.flatten().to_numpy(zero_copy_only=False).view(np.uint64)
        kinds = np.select([listed(flat, allow), listed(flat, block), listed(flat, domain)], [1, 2, 3], 0).astype(np.int32)
        lists = np.cumsum([0, *(len(x) for x in hashes)], dtype=np.int32)
        return pa.ListArray.from_arrays(pa.array(lists), pa.array(kinds))

    found = F.arrow_udf(run, "array<int>")(F.col("_keys.key"))
    named = keyed.withColumn("_kinds", found).withColumn("_found", F.zip_with("_keys", "_kinds", lambda k, v: F.struct(F.length(k["name"]).alias("n"), k["name"].alias("name"), v.alias("kind"))))
    best = F.array_max(F.filter("_found", lambda f: f["kind"].isin(1, 2)))
    return named.withColumn("_best", best).withColumns({
        "rule": F.col("_best.name"),
        "verdict": F.when(F.col("_best.kind") == 1, "allow").when(F.col("_best.kind") == 2, "block").when(F.exists("_found", lambda f: f["kind"] == 3), "block").otherwise("allow"),
    }).drop("_keys", "_kinds", "_found", "_best")
