"""Splitting ordered series into runs that keep about the same value."""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from heapq import heappush, heappushpop
from itertools import groupby

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


class Run:
    """Values with their lower median and the sum of their distances to it,
    kept up to date as values are added."""

    def __init__(self) -> None:
        self.low: list[int] = []  # the lower half, negated: its largest value comes first
        self.high: list[int] = []
        self.low_sum = self.high_sum = 0

    def add(self, value: int) -> None:
        if len(self.low) == len(self.high):
            moved = heappushpop(self.high, value)
            heappush(self.low, -moved)
            self.low_sum, self.high_sum = self.low_sum + moved, self.high_sum + value - moved
        else:
            moved = -heappushpop(self.low, -value)
            heappush(self.high, moved)
            self.low_sum, self.high_sum = self.low_sum + value - moved, self.high_sum + moved

    @property
    def level(self) -> int:
        return -self.low[0]

    @property
    def cost(self) -> int:
        return self.high_sum - self.low_sum + self.level * (len(self.low) - len(self.high))


def best_runs(values: Sequence[int], penalty_percent: int) -> list[tuple[int, int, int]]:
    """Start, end and level of each run of the cheapest cut of ``values``: the
    distances to the levels, and for each run ``penalty_percent`` of the whole
    series' median. Ties go to fewer runs, then to the earlier first cut.

    Works from the end. A later cut is given up as soon as cutting here is no
    worse, because it never becomes better for longer runs either."""
    whole = Run()
    for value in values:
        whole.add(value)
    penalty = whole.level * penalty_percent
    # Cost in hundredths and number of runs from each place on, and where the first run ends.
    rest: list[tuple[int, int, int]] = [(0, 0, 0)] * (len(values) + 1)
    ends: dict[int, Run] = {}
    for i in range(len(values) - 1, -1, -1):
        ends[i + 1] = Run()
        for run in ends.values():
            run.add(values[i])
        through = {end: (100 * run.cost + rest[end][0], rest[end][1]) for end, run in ends.items()}
        rest[i] = min((cost + penalty, runs + 1, end) for end, (cost, runs) in through.items())
        ends = {end: run for end, run in ends.items() if through[end] < rest[i][:2]}
    runs, start = [], 0
    while start < len(values):
        end, run = rest[start][2], Run()
        for value in values[start:end]:
            run.add(value)
        runs.append((start, end, run.level))
        start = end
    return runs


def lasting_levels(series: DataFrame, key: str, order: Sequence[str], value: str, penalty_percent: int) -> DataFrame:
    """The runs of every series: ``key``, ``level_no`` from 1, the first column
    of ``order`` where the run starts, its ``level`` and its ``entries``.

    ``value`` holds whole numbers. Series are dealt by key and sorted by Spark;
    a task keeps one series at a time."""
    first = order[0]
    schema = pa.schema([(key, pa.int64()), ("level_no", pa.int32()), (first, pa.date32()), ("level", pa.int64()), ("entries", pa.int64())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (row for batch in batches for row in zip(*(column.to_pylist() for column in batch.columns)))
        found: list[tuple] = []
        for k, group in groupby(rows, key=lambda row: row[0]):
            entries = list(group)
            found += [(k, n, entries[start][1], level, end - start) for n, (start, end, level) in enumerate(best_runs([e[2] for e in entries], penalty_percent), 1)]
            if len(found) > 10_000:
                yield pa.record_batch([pa.array(c, t) for c, t in zip(zip(*found), schema.types)], schema=schema)
                found = []
        if found:
            yield pa.record_batch([pa.array(c, t) for c, t in zip(zip(*found), schema.types)], schema=schema)

    ordered = series.repartition(F.col(key)).sortWithinPartitions(key, *order)
    return ordered.select(key, first, value).mapInArrow(run, f"{key} long, level_no int, {first} date, level long, entries long")
