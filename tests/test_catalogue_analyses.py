"""Prices in force, price levels, price indexes, similar names, combinations,
dependencies, release spans and graph differences against plain Python."""

import datetime as dt
import math
import random
import re
from collections import Counter, defaultdict
from decimal import Decimal
from itertools import combinations
from statistics import median_low

from officina.operators import graphs, itemsets, segments, similarity
from officina.plans import packages, pricehistory, rdf, spec
from tests import bruteforce as bf
from tests.test_packages import full_rows


def price_entries(data_dir):
    """(first day, last day, rank, amount) of every entry by package."""
    def day(text):
        try:
            return dt.date.fromisoformat(text) if re.fullmatch(r"\d{4}-\d\d-\d\d", text) else None
        except ValueError:
            return None

    readers = {spec.PRED_EFFECTIVE_DATE: day, spec.PRED_END_DATE: day, spec.PRED_RANK: lambda t: int(t) if re.fullmatch(r"[+-]?\d+", t) else None,
               spec.PRED_AMOUNT: lambda t: Decimal(t) if re.fullmatch(r"-?\d+(\.\d+)?", t) else None}
    values, links = defaultdict(lambda: defaultdict(list)), set()
    for row in bf.load(data_dir, "price_period_lines"):
        s, p, o, _, _, kind = bf.parse_ntriple(row["line"]) or [None] * 6
        if p == spec.PRED_PRICE_HISTORY and kind == "blank" and bf.first_id(s):
            links.add((bf.first_id(s), o))
        elif p in readers and (value := readers[p](o)) is not None:
            values[s][p].append(value)
    entries = defaultdict(list)
    for key, node in links:
        entry = [min(values[node][p], default=None) for p in readers]
        if entry[0]:
            entries[key].append(entry)
    return entries


def test_price_in_force(spark, data_dir):
    want = set()
    entries = price_entries(data_dir)
    for release, key in {(r["release"], r["cip13"]) for r in full_rows(data_dir) if r["cip13"]}:
        day = dt.date.fromisoformat(release + "-01")
        covering = [e for e in entries[key] if e[0] <= day <= (e[1] or dt.date.max)]
        if covering:
            best = max(covering, key=lambda e: (e[0], -math.inf if e[2] is None else e[2], -math.inf if e[3] is None else -e[3]))
            want.add((release, key, best[3], best[0], len(covering)))
    assert want
    got = pricehistory.price_in_force(spark, data_dir)
    assert got.columns == ["release", "cip13", "amount", "effective_date", "in_force"]
    assert sorted(map(str, bf.rows_of(got))) == sorted(map(str, want))


def cheapest_cut(values):
    """All cuts of a short series, by the stated order of preference."""
    penalty = median_low(values) * 5
    best = None
    for n in range(len(values)):
        for cuts in combinations(range(1, len(values)), n):
            starts = [0, *cuts]
            runs = [(a, b, median_low(values[a:b])) for a, b in zip(starts, [*cuts, len(values)])]
            cost = sum(100 * abs(v - level) for a, b, level in runs for v in values[a:b]) + penalty * len(runs)
            best = min(best or (cost, len(runs), starts, runs), (cost, len(runs), starts, runs))
    return best[3]


def test_runs_equal_an_exhaustive_search():
    rng = random.Random(1)
    for _ in range(1500):
        values = [rng.choice([0, 95, 100, 100, 105, 120, 200, -50]) for _ in range(rng.randint(1, 9))]
        assert segments.best_runs(values, 5) == cheapest_cut(values), values
    assert segments.best_runs([100] * 50_000 + [300] * 50_000, 5) == [(0, 50_000, 100), (50_000, 100_000, 300)]


def test_lasting_price_levels(spark, data_dir):
    want = []
    for key, entries in price_entries(data_dir).items():
        series = sorted((e for e in entries if e[3] is not None), key=lambda e: (e[0], -math.inf if e[2] is None else e[2], e[3]))
        runs = segments.best_runs([int(round(e[3] * 100)) for e in series], 5)
        want += [(key, n, series[a][0], Decimal(level) / 100, b - a) for n, (a, b, level) in enumerate(runs, 1)]
    assert max(w[1] for w in want) > 1
    assert bf.multiset(bf.rows_of(pricehistory.lasting_price_levels(spark, data_dir))) == bf.multiset(want)


def names_alike(names):
    words = {k: {w for w in (v or "").lower().split(" ") if w} for k, v in names}
    counts = Counter(w for ws in words.values() for w in ws)
    weigh = lambda ws: math.fsum(math.log(len(names) / counts[w]) for w in ws)
    for a, b in combinations(sorted(words), 2):
        either = weigh(words[a] | words[b])
        if either > 0 and words[a] & words[b] and (s := weigh(words[a] & words[b]) / either) >= 0.8:
            yield a, b, s


def test_similar_names(spark, data_dir):
    names = [(r["cis"], r["product"]) for r in bf.load(data_dir, "products")]
    got = packages.similar_product_names(spark, data_dir)
    assert got.columns == ["cis_a", "cis_b", "similarity"]
    assert bf.multiset(bf.rows_of(got)) == bf.multiset(names_alike(names))


def test_similar_names_of_odd_texts(spark):
    rng = random.Random(4)
    names = [(i, " ".join(rng.choices(["Ab", "ab", "x", "y", "z", "5", "mg,", "é"], k=rng.randint(0, 7)))) for i in range(150)] + [(200, None), (201, "  "), (202, "X  y x")]
    want = bf.multiset(names_alike(names))
    assert want and bf.multiset(bf.rows_of(similarity.similar_texts(spark.createDataFrame(names, "cis long, product string"), "cis", "product", 0.8))) == want


def test_substance_combinations(spark, data_dir):
    baskets = defaultdict(set)
    for r in bf.load(data_dir, "compositions"):
        if r["nature"] == "SA":
            baskets[r["cis"]].add(r["codeSub"])
    total, counts = len(baskets), Counter(s for b in baskets.values() for n in range(1, len(b) + 1) for s in combinations(sorted(b), n))
    want = []
    for items, n in counts.items():
        if len(items) > 1 and n >= 2 and n * 1000 >= total:
            for item in items:
                others = tuple(i for i in items if i != item)
                want.append((",".join(map(str, others)), item, n, n / total, n / counts[others], n / counts[others] / (counts[item,] / total)))
    assert want
    assert bf.multiset(bf.rows_of(packages.substance_combinations(spark, data_dir))) == bf.multiset(want)
    assert itemsets.combination_rules(spark.createDataFrame([], "codes array<int>"), "codes", 2, 0.001).collect() == []


def determined(rows, columns):
    found = set()
    for size in (1, 2, 3):
        for chosen in combinations(columns, size):
            for a in set(columns) - set(chosen):
                if any((part, a) in found for n in range(1, size) for part in combinations(chosen, n)):
                    continue
                seen = {}
                if all(seen.setdefault(tuple(r[c] for c in chosen), r[a]) == r[a] for r in rows if None not in [r[c] for c in chosen]):
                    found.add((chosen, a))
    return {(",".join(chosen), a, sum(None not in [r[c] for c in chosen] for r in rows)) for chosen, a in found}


def graph_only(sides):
    """Statements of one side without an equal, by comparing blank nodes pair
    by pair until no more pairs turn out different."""
    nodes = [(s, n) for s, rows in sides.items() for n in {t for r in rows for t, blank in ((r[0], r[0].startswith("_:")), (r[2], r[5] == "blank")) if blank}]
    own = {(s, n): [r for r in set(sides[s]) if r[0] == n] for s, n in nodes}
    colour = dict.fromkeys(nodes, 0)

    def known(side, r, with_subject):
        subject = (colour[side, r[0]] if r[0].startswith("_:") else r[0]) if with_subject else None
        return subject, r[1], colour[side, r[2]] if r[5] == "blank" else r[2], r[3:]

    while True:
        kinds = {n: frozenset(known(n[0], r, False) for r in own[n]) for n in nodes}
        numbers = {k: i for i, k in enumerate(dict.fromkeys(kinds.values()))}
        if len(numbers) == len(set(colour.values())):
            break
        colour = {n: numbers[kinds[n]] for n in nodes}
    all_known = {s: {known(s, r, True) for r in rows} for s, rows in sides.items()}
    return {(s, *r) for s, rows in sides.items() for r in rows for other in sides if other != s and known(s, r, True) not in all_known[other]}


COLUMNS = "side string, subject string, predicate string, object string, lang string, datatype string, object_kind string"


def test_graph_difference(spark):
    def chain(names, end):
        return [(a, "<p>", b, None, None, "blank") for a, b in zip(names, names[1:])] + [(names[-1], "<v>", end, None, None, "literal")]

    left = chain(["_:a", "_:b", "_:c"], "1") + [("_:r", "<p>", "_:r", None, None, "blank"), ("<s>", "<q>", "_:r", None, None, "blank"), ("<s>", "<q>", "_:none", None, None, "blank"), ("<s>", "<q>", "_:a", None, None, "literal")]
    right = chain(["_:x", "_:y", "_:z"], "1") + chain(["_:k", "_:l", "_:m"], "2") + [
        ("_:t", "<p>", "_:u", None, None, "blank"), ("_:u", "<p>", "_:t", None, None, "blank"), ("<s>", "<q>", "_:u", None, None, "blank"), ("<s>", "<q>", "_:else", None, None, "blank"), ("<s>", "<q>", "1", "fr", None, "literal")]
    for sides in ({"left": left, "right": right}, {"left": chain(["_:a", "_:b", "_:c"], "1")[:2], "right": chain(["_:a", "_:b", "_:c"], "1")[:1]}):
        df = spark.createDataFrame([(s, *r) for s, rows in sides.items() for r in [*rows, rows[0]]], COLUMNS)
        got = bf.rows_of(graphs.graph_difference(df))
        assert len(got) == len(set(got)) and set(got) == graph_only(sides)


def test_graph_difference_shuffles_whole_statements_once(spark):
    rows = [("left", "_:a", "<p>", "_:b", None, None, "blank"), ("right", "<s>", "<q>", "text", "en", None, "literal")]
    plan = graphs.graph_difference(spark.createDataFrame(rows, COLUMNS))._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange hashpartitioning(key#") == 1


def test_conversion_check(spark, small_dir):
    sides = {"rdfxml": bf.rows_of(rdf.rdfxml_statements(spark, small_dir)), "ntriples": bf.statements(small_dir)}
    assert set(bf.rows_of(rdf.conversion_check(spark, small_dir))) == graph_only(sides)


def test_other_names_of_blank_nodes_make_no_difference(spark, small_dir):
    rows = bf.statements(small_dir)
    renamed = [("_:other" + s[2:] if s.startswith("_:") else s, p, "_:other" + o[2:] if k == "blank" else o, l, d, k) for s, p, o, l, d, k in rows]
    df = spark.createDataFrame([("a", *r) for r in rows] + [("b", *r) for r in renamed], COLUMNS)
    assert graphs.graph_difference(df).count() == 0
