"""Mixing sources to target weights, for documents that may lie in several.

Documents are aggregated by the set of sources they belong to. From these
patterns a flow of words runs to the sources' quotas. A pattern's first copy
costs nothing and each further copy more than the one before, so repetition
is spread as evenly as the quotas allow. Documents are then taken in a
seeded order until a pattern's words are reached.
"""

from __future__ import annotations

from collections import Counter, deque
from collections.abc import Callable, Hashable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

MAX_PATTERNS = 100_000
SLICES = 4096


def fair_targets(sizes: dict[Hashable, int], weights: dict[Hashable, float], total: float, max_repeats: int) -> dict[Hashable, float]:
    """Shares ``total`` by weight; what exceeds ``max_repeats`` times a
    source's size is shared anew among the others until none exceeds it."""
    targets: dict[Hashable, float] = {}
    open_, left = set(sizes), total
    while open_:
        unit = left / sum(weights[s] for s in open_)
        full = {s for s in open_ if unit * weights[s] > max_repeats * sizes[s]}
        if not full:
            return targets | {s: unit * weights[s] for s in open_}
        targets |= {s: float(max_repeats * sizes[s]) for s in full}
        left -= sum(targets[s] for s in full)
        open_ -= full
    return targets


def route(patterns: dict[tuple, int], quotas: dict[Hashable, int], max_repeats: int) -> dict[tuple, int]:
    """Words to take from each pattern so that the quotas are filled as far as
    possible at the least cost of repetition.

    Costs stand only on the patterns' copies and rise with each, so filling
    the quotas copy by copy along augmenting paths gives the cheapest flow.
    """
    flow: dict[tuple, dict[Hashable, int]] = {p: {} for p in patterns}
    users: dict[Hashable, set[tuple]] = {s: set() for s in quotas}
    open_quota = dict(quotas)
    closed: set[Hashable] = set()  # sources from which no words can reach a quota with room any more

    def augment(start: tuple, spare: int) -> int:
        """Moves up to ``spare`` words from ``start`` to a source with room,
        if need be by moving other patterns' words between their sources."""
        came: dict[Hashable, tuple] = {}
        seen, queue = {start}, deque([start])
        while queue:
            pattern = queue.popleft()
            for source in pattern:
                if source in came or source in closed:
                    continue
                came[source] = pattern
                if open_quota[source] > 0:
                    path, at = [], source
                    while True:
                        path.append((came[at], at))
                        if came[at] == start:
                            break
                        at = moved_from[came[at]]
                    steps = [flow[p][moved_from[p]] for p, _ in path if p != start]
                    words = min([spare, open_quota[source], *steps])
                    for p, s in path:
                        flow[p][s] = flow[p].get(s, 0) + words
                        users[s].add(p)
                        if p != start:
                            flow[p][moved_from[p]] -= words
                            if not flow[p][moved_from[p]]:
                                users[moved_from[p]].discard(p)
                    open_quota[source] -= words
                    return words
                for other in sorted(users[source] - seen, key=repr):
                    seen.add(other)
                    moved_from[other] = source
                    queue.append(other)
        closed.update(came)
        return 0

    for _ in range(max_repeats):
        for pattern, size in patterns.items():
            spare = size
            while spare:
                moved_from: dict[tuple, Hashable] = {}
                words = augment(pattern, spare)
                if not words:
                    break
                spare -= words
    return {p: sum(f.values()) for p, f in flow.items()}


def mix(documents: DataFrame, sources: Column, size: Column, weigh: Callable[[list], dict[Hashable, float]], share: float = 1.5,
        max_repeats: int = 2, seed: int = 0) -> DataFrame:
    """Adds ``size``, ``source_size``, ``target`` and ``taken`` to the documents.

    ``sources`` is the array of a document's sources (null is a source of its
    own), ``size`` its number of words, and ``weigh`` gives the weights of the
    sorted sources, null last. The mix has ``share`` times all words.
    ``taken`` counts the words the mix takes from a document, repeats
    included; only the last document taken from a pattern is cut. For a
    document in several sources, ``source_size`` and ``target`` are sums.

    The sets of sources that occur are planned on the driver and broadcast:
    more than ``MAX_PATTERNS`` of them are refused. Rows that repeat the id at
    which a pattern is cut are cut alike. Columns with the names of the added
    ones are replaced.
    """
    rows = documents.withColumns({"size": size.cast("long"), "_in": F.to_json(F.sort_array(F.array_distinct(sources), asc=False), {"ignoreNullFields": "false"})})
    order = F.xxhash64(F.col("doc_id").cast("string"), F.lit(seed))
    sized = rows.select("_in", F.array_distinct(sources).alias("sources"), "size", order.alias("_order"), "doc_id",
                        F.shiftrightunsigned(order, 52).cast("int").alias("slice")).checkpoint()
    patterns = sized.groupBy("_in").agg(F.first("sources").alias("sources"), F.sum("size").alias("size")).limit(MAX_PATTERNS + 1).collect()
    if len(patterns) > MAX_PATTERNS:
        raise ValueError(f"documents lie in more than {MAX_PATTERNS} different sets of sources")
    members = {r["_in"]: tuple(r["sources"]) for r in patterns}
    words = {members[r["_in"]]: r["size"] for r in sorted(patterns, key=lambda r: r["_in"])}
    sizes: Counter = Counter()
    for pattern, n in words.items():
        sizes.update(dict.fromkeys(pattern, n))
    names = sorted(sizes, key=lambda s: (s is None, s or ""))
    targets = fair_targets(sizes, weigh(names), share * sum(words.values()), max_repeats)
    taken = route(words, {s: round(t) for s, t in targets.items()}, max_repeats)

    spark = documents.sparkSession
    plan = spark.createDataFrame(
        [(key, float(sum(targets[s] for s in p)), sum(sizes[s] for s in p), *divmod(taken[p], max(words[p], 1))) for key, p in members.items()],
        "_in string, target double, source_size long, _copies long, _rest long")
    # The document at which a pattern's rest ends: first its slice of the order, then the place within that slice.
    by_slice = Window.partitionBy("_in").orderBy("slice")
    slices = sized.groupBy("_in", "slice").agg(F.sum("size").alias("words")).withColumn("before", F.sum("words").over(by_slice) - F.col("words"))
    last = slices.join(F.broadcast(plan), "_in").where("before < _rest and _rest <= before + words").select("_in", "slice", "before", "_rest")
    within = Window.partitionBy("_in").orderBy("_order", "doc_id", "size").rowsBetween(Window.unboundedPreceding, 0)
    ends = sized.join(F.broadcast(last), ["_in", "slice"]).withColumn("upto", F.col("before") + F.sum("size").over(within)).where(
        "_rest > upto - size and _rest <= upto").select("_in", F.col("_order").alias("_end"), F.col("doc_id").alias("_end_id"), (F.col("size") + F.col("_rest") - F.col("upto")).alias("_cut"))
    planned = plan.join(ends, "_in", "left")

    # The order compares slices as unsigned numbers, hashes within a slice as signed ones.
    place, end = (F.struct(F.shiftrightunsigned(o, 52), o, i) for o, i in ((order, F.col("doc_id")), (F.col("_end"), F.col("_end_id"))))
    extra = F.when(F.col("_end").isNull(), 0).when(place < end, F.col("size")).when(place == end, F.least("_cut", "size")).otherwise(0)
    return rows.drop("target", "source_size", "taken").join(F.broadcast(planned), "_in").withColumn(
        "taken", (F.col("_copies") * F.col("size") + extra).cast("long")).drop("_in", "_copies", "_rest", "_end", "_end_id", "_cut")
