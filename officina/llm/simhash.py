"""SimHash near-duplicates: documents whose fingerprints differ in few bits.

A fingerprint takes, bit by bit, the majority of the hashes of the text's
word shingles. Fingerprints are cut into seven blocks; two that differ in up
to four bits agree in at least three blocks, so joining on every choice of
three blocks finds every close pair, which is then verified bit by bit. Equal
fingerprints are compared once. Within one join key the comparison is split
into cells of bounded size, and a cell returns only the edges that hold its
groups together, never all pairs.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from officina.llm.components import components

SEED = 42
# First bit and width of each block of a 64-bit fingerprint.
BLOCKS = [(0, 9), (9, 9), (18, 9), (27, 9), (36, 9), (45, 9), (54, 10)]
CELL_ROWS = 1024


def fingerprint(text: bytes | None, width: int) -> int:
    """The SimHash of a UTF-8 text, lower-cased in A-Z; 0 if it has no words."""
    words = (text or b"").lower().split()
    if not words:
        return 0
    hashes = np.fromiter(
        (xxhash.xxh64_intdigest(b" ".join(words[i:i + width]), SEED) for i in range(max(1, len(words) - width + 1))), np.uint64)
    ones = np.zeros(64, np.int64)
    for start in range(0, len(hashes), 65_536):  # long texts in pieces, to bound memory
        ones += np.unpackbits(hashes[start:start + 65_536].astype(">u8").view(np.uint8).reshape(-1, 8), axis=1).sum(0, dtype=np.int64)
    return int.from_bytes(np.packbits(ones * 2 > len(hashes)).tobytes(), "big")


def with_fingerprint(documents: DataFrame, width: int) -> DataFrame:
    """``doc_id`` and the fingerprint of each text as a signed long."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            prints = np.array([fingerprint(t.as_py(), width) for t in batch.column(1)], np.uint64)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(prints.view(np.int64))], ["doc_id", "fp"])

    return documents.select(F.col("doc_id").cast("long"), F.col("text").cast("binary")).mapInArrow(run, "doc_id long, fp long")


def forest(prints: np.ndarray, distance: int) -> list[tuple[int, int]]:
    """Edges that connect exactly the groups that links of at most
    ``distance`` bits connect: from the first of a group to each other one."""
    edges, left = [], np.arange(len(prints))
    while len(left) > 1:
        root, left = left[0], left[1:]
        frontier = [root]
        while frontier and len(left):
            near = np.bitwise_count(prints[left] ^ prints[frontier.pop()]) <= distance
            edges += [(int(prints[root]), int(prints[x])) for x in left[near]]
            frontier += left[near].tolist()
            left = left[~near]
    return edges


def close_edges(prints: DataFrame, distance: int) -> DataFrame:
    """Edges (``a``, ``b``) that connect distinct fingerprints ``fp`` as their
    links do. ``distance`` may be up to four bits."""
    if not 0 <= distance <= 4:
        raise ValueError("three of seven blocks agree only up to a distance of 4 bits")
    keys = []
    for n, chosen in enumerate(combinations(BLOCKS, 3)):
        mask = sum(((1 << width) - 1) << start for start, width in chosen)
        mask -= (mask >> 63) << 64
        keys.append(F.struct(F.lit(n).alias("n"), F.col("fp").bitwiseAND(F.lit(mask)).alias("bits")))
    keyed = prints.select("fp", F.inline(F.array(*keys)))
    # Fingerprints of a full key are dealt to parts; each pair of parts is one cell.
    parts = keyed.groupBy("n", "bits").agg(F.count("*").alias("rows")).where("rows > 1").select(
        "n", "bits", F.ceil(F.col("rows") / CELL_ROWS).cast("int").alias("parts"))
    part = F.pmod(F.xxhash64("fp"), F.col("parts")).cast("int")
    cells = keyed.join(parts, ["n", "bits"]).withColumn("part", part).select(
        "n", "bits", "fp", "part", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)).alias("other"))
    grouped = cells.groupBy("n", "bits", F.least("part", "other").alias("p"), F.greatest("part", "other").alias("q")).agg(
        F.collect_list("fp").alias("fps")).where(F.size("fps") > 1)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            edges = [e for fps in batch.column(0) for e in forest(fps.values.to_numpy().view(np.uint64), distance)]
            pairs = np.array(edges, np.uint64).reshape(-1, 2).view(np.int64)
            yield pa.RecordBatch.from_arrays([pa.array(pairs[:, 0]), pa.array(pairs[:, 1])], ["a", "b"])

    return grouped.select("fps").mapInArrow(run, "a long, b long").distinct()


def near_duplicates(documents: DataFrame, width: int = 4, distance: int = 4) -> DataFrame:
    """``doc_id``, ``fingerprint`` (16 hex digits) and ``component_id``: the
    smallest id that can be reached over links.

    Null and empty texts have fingerprint zero and are linked like any other.
    Repeated rows come back repeated; rows without an id are left out, for
    they can't be named. Other columns are ignored.
    """
    prints = with_fingerprint(documents.where("doc_id is not null"), width).checkpoint()
    distinct = prints.groupBy("fp").agg(F.min("doc_id").alias("first")).checkpoint()
    groups = components(close_edges(distinct, distance))
    smallest = groups.join(distinct, groups.node == distinct.fp).groupBy("component").agg(F.min("first").alias("smallest"))
    linked = groups.join(smallest, "component").select(F.col("node").alias("fp"), "smallest")
    named = distinct.join(linked, "fp", "left").select("fp", F.coalesce("smallest", "first").alias("component_id"))
    return prints.join(named, "fp").select("doc_id", F.lower(F.lpad(F.hex("fp"), 16, "0")).alias("fingerprint"), "component_id")


def keep_one(documents: DataFrame, width: int = 4, distance: int = 4) -> DataFrame:
    """The documents with one of each group left: the one with the smallest
    id. Rows that repeat an id are one document and leave one row; rows
    without an id stay."""
    kept = near_duplicates(documents, width, distance).where("doc_id = component_id").select("doc_id").distinct()
    named = documents.where("doc_id is not null").join(kept, "doc_id", "left_semi")
    return named.dropDuplicates(["doc_id"]).unionByName(documents.where("doc_id is null"))
