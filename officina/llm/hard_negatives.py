"""Hard negatives for contrastive training: for each anchor and each of its
best rows of the same label, the best rows of other labels whose score lies
within a window below the positive's.

Scores are inner products. Every row gets one more component that brings all
to the same norm, which the anchors have as zero; then a larger inner product
is a smaller distance, and a cover tree finds it. A node of the tree bounds
the inner products of all rows below it by its centre and covering radius.
The search goes down level by level, leaves nodes outside the window behind,
and computes exact scores in the order of the bounds until none can be better.

Rows and anchors are dealt to blocks of bounded size by their ids, and every
block of rows is searched for every block of anchors.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

BLOCK_ROWS = 2048
BLOCK_SEARCHES = 2048
LEVELS = 4
STEP = 64


class Level(NamedTuple):
    """Nodes by the row in their centre, with their parents in the level above
    and the distance to the farthest row below them."""
    centres: np.ndarray
    parents: np.ndarray
    radii: np.ndarray


class CoverTree:
    """Rows of at least one, as whole numbers in floats. Centres of a level
    are farther apart than its reach, which halves from level to level, and
    every row is within reach of a centre."""

    def __init__(self, rows: np.ndarray):
        self.rows, squares = rows, (rows * rows).sum(1)
        self.square = squares.max()
        lift = np.sqrt(self.square - squares)
        apart = np.sqrt(np.maximum(0, 2 * (self.square - rows @ rows.T - np.outer(lift, lift))))
        # Farthest-first order: the centres of each level come before those that only lower levels have.
        order, gaps, nearest = [0], [np.inf], apart[0].copy()
        while len(order) < len(rows):
            farthest = int(nearest.argmax())
            if nearest[farthest] <= apart[0].max() / 2 ** LEVELS:
                break
            order.append(farthest)
            gaps.append(nearest[farthest])
            nearest = np.minimum(nearest, apart[farthest])
        self.levels, above = [], np.array([0])
        for level in range(LEVELS + 1):
            centres = np.array(order)[np.array(gaps) > apart[0].max() / 2 ** level]
            self.levels.append(Level(centres, apart[np.ix_(centres, above)].argmin(1), np.zeros(len(centres))))
            above = centres
        self.leaf = apart[:, above].argmin(1)
        node = self.leaf
        for centres, parents, radii in reversed(self.levels):
            np.maximum.at(radii, node, apart[np.arange(len(rows)), centres[node]])
            node = parents[node]

    def bounds(self, queries: np.ndarray, low: np.ndarray, high: np.ndarray) -> np.ndarray:
        """For each query and leaf the highest score below ``high`` that a row
        there can have; minus infinity where all lie outside the window."""
        squares = (queries * queries).sum(1)[:, None]
        slack = 0.5 + 1e-6 * np.sqrt(squares * self.square)
        inside = np.ones((len(queries), 1), bool)
        for centres, parents, radii in self.levels:
            away = np.sqrt(np.maximum(0, squares + self.square - 2 * queries @ self.rows[centres].T))
            most = (squares + self.square - np.maximum(0, away - radii) ** 2) / 2 + slack
            least = (squares + self.square - (away + radii) ** 2) / 2 - slack
            inside = inside[:, parents] & (most >= low[:, None]) & (least <= high[:, None])
        return np.where(inside, np.minimum(most, high[:, None]), -np.inf)

    def best(self, queries: np.ndarray, low: np.ndarray, high: np.ndarray, eligible: np.ndarray, ids: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
        """Scores and ids of the ``k`` best ``eligible`` rows (a mask by query
        and row) in the window of each query; minus infinity where there are
        fewer. Of equal scores the smaller id comes first."""
        bound = np.where(eligible, self.bounds(queries, low, high)[:, self.leaf], -np.inf)
        order = np.argsort(-bound, axis=1)
        bound = np.take_along_axis(bound, order, 1)
        scores, found = np.full((len(queries), k), -np.inf), np.zeros((len(queries), k), np.int64)
        for at in range(0, len(ids), STEP):
            open_ = np.flatnonzero((bound[:, at] > -np.inf) & (bound[:, at] >= scores[:, -1]))
            if not len(open_):
                break
            rows = order[open_, at:at + STEP]
            exact = np.matmul(self.rows[rows], queries[open_][:, :, None])[:, :, 0]
            fits = (bound[open_, at:at + STEP] > -np.inf) & (exact >= low[open_, None]) & (exact <= high[open_, None])
            both = np.hstack([scores[open_], np.where(fits, exact, -np.inf)]), np.hstack([found[open_], ids[rows]])
            first = np.lexsort((both[1], -both[0]), axis=1)[:, :k]
            scores[open_], found[open_] = (np.take_along_axis(x, first, 1) for x in both)
        return scores, found


def matrix(column: pa.ChunkedArray) -> np.ndarray:
    return column.combine_chunks().flatten().to_numpy(zero_copy_only=False).astype(float).reshape(len(column), -1)


def search(rows: DataFrame, searches: DataFrame, same_label: bool, k: int) -> DataFrame:
    """The ``k`` best of ``rows`` (``id``, ``label``, ``vector``) for each of
    ``searches``, which have the same columns, and a ``tag`` and the window
    ``low`` to ``high``. Returns the searches' ``id`` and ``tag`` with
    ``found``, ``score`` and ``rank``."""
    def blocks(df: DataFrame, size: int) -> int:
        return max(1, -(-df.count() // size))

    n_rows, n_searches = blocks(rows, BLOCK_ROWS), blocks(searches, BLOCK_SEARCHES)

    def dealt(df: DataFrame, own: str, n_own: int, other: str, n_other: int) -> DataFrame:
        block = F.pmod(F.xxhash64("id", F.lit(own)), F.lit(n_own)).cast("int")
        # New names for the columns, as both sides come from the same rows.
        return df.toDF(*df.columns).select("*", block.alias(own), F.explode(F.sequence(F.lit(0), F.lit(n_other - 1))).alias(other)).groupBy("row_block", "search_block")

    def run(left: pa.Table, right: pa.Table) -> pa.Table:
        parts = []
        if len(left) and len(right):
            tree = CoverTree(matrix(left["vector"]))
            ids, labels = left["id"].to_numpy(), left["label"].to_numpy()
            for at in range(0, len(right), 256):
                part = right.slice(at, 256)
                asking = part["id"].to_numpy()
                eligible = ((part["label"].to_numpy()[:, None] == labels) == same_label) & (asking[:, None] != ids)
                low, high = (part[c].to_numpy().astype(float) for c in ("low", "high"))
                scores, found = tree.best(matrix(part["vector"]), low, high, eligible, ids, k)
                who, place = np.nonzero(scores > -np.inf)
                parts.append((asking[who], part["tag"].to_numpy()[who], found[who, place], scores[who, place].astype(np.int64)))
        columns = [np.concatenate(c) for c in zip(*parts)] if parts else [np.zeros(0, np.int64)] * 4
        return pa.table(dict(zip(("id", "tag", "found", "score"), columns)))

    found = dealt(rows, "row_block", n_rows, "search_block", n_searches).cogroup(
        dealt(searches, "search_block", n_searches, "row_block", n_rows)).applyInArrow(run, "id long, tag long, found long, score long")
    rank = F.row_number().over(Window.partitionBy("id", "tag").orderBy(F.desc("score"), "found"))
    return found.select("*", rank.alias("rank")).where(F.col("rank") <= k)


def hard_negatives(vectors: DataFrame, anchor: Column, scale: int = 256, positives: int = 5, negatives: int = 10, window: tuple[int, int] = (30, 90)) -> DataFrame:
    """Negatives for the rows of ``vectors`` (``vec_id``, ``label``,
    ``embedding``) that ``anchor`` chooses by their id.

    Components become whole numbers, ``floor(scale * x)``, so that scores are
    exact. An anchor's positives are its best other rows with its label. For
    each of them the best rows of other labels follow whose score is within
    ``window`` per cent of the positive's, with their ``rank`` from 1. Equal
    scores are ordered by id.

    Rows without an id, label or vector, or with a component that is null or
    not finite, take no part. Rows that repeat an id are one: that with the
    smallest label and vector. Vectors must have the same length. An anchor
    without positives and a positive without negatives have no row.
    """
    sound = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    whole = F.transform("embedding", lambda x: F.floor(x.cast("double") * scale).cast("long"))
    rows = vectors.where("vec_id is not null and label is not null").where(sound).select(F.col("vec_id").cast("long").alias("id"), F.struct(F.col("label").cast("long").alias("label"), whole.alias("vector")).alias("row"))
    rows = rows.groupBy("id").agg(F.min("row").alias("row")).select("id", "row.*").checkpoint()
    anchors = rows.withColumnRenamed("id", "vec_id").where(anchor).withColumnRenamed("vec_id", "id")
    least, most = -(2 ** 62), 2 ** 62
    best = search(rows, anchors.selectExpr("*", "0L as tag", f"{least}L as low", f"{most}L as high"), True, positives)
    pairs = best.select("id", F.col("found").alias("tag"), F.col("score").alias("positive_score")).checkpoint()
    low, high = (F.col("positive_score") * share for share in window)
    windows = anchors.join(pairs, "id").select("id", "label", "vector", "tag", F.ceil(low / 100).alias("low"), F.floor(high / 100).alias("high"))
    return search(rows, windows, False, negatives).join(pairs, ["id", "tag"]).select(
        F.col("id").alias("anchor_id"), F.col("tag").alias("positive_id"), F.col("rank").cast("int").alias("rank"), F.col("found").alias("negative_id"), "positive_score", F.col("score").alias("negative_score"))
