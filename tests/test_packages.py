"""Full lists, price periods and package reports against plain Python."""

import datetime as dt
import os
import re
import struct
from collections import Counter, defaultdict
from decimal import ROUND_HALF_UP, Decimal

from officina.plans import packages, pricehistory, spec
from tests import bruteforce as bf

NAMES = bf.FIELDS


def _float(text):
    if text is None or not re.fullmatch(r"-?[0-9]+(\.[0-9]+)?", text):
        return None
    return struct.unpack("f", struct.pack("f", float(text)))[0]


def full_rows(data_dir):
    out = []
    for r in bf.load(data_dir, "full_list_lines"):
        text = bf.strip_break(r["line"].decode("iso8859-15"))
        if r["line_no"] <= 1 or not text:
            continue
        parts = text.split("\t")
        row = {n: (parts[i] if i < len(parts) and parts[i] else None) for i, n in enumerate(NAMES)}
        for c in ("cis", "cip7", "cip13"):
            row[c] = bf._digits(row[c], bf.LONG_MAX)
        for c in ("prix_de_base", "prix_final", "taxe"):
            row[c] = _float(row[c])
        out.append({**row, "date": bf._date(row["date"]), **{k: r[k] for k in ("file", "release", "line_no")}})
    return out


def active_current(data_dir):
    return bf.active(bf.merged_catalogue(bf.audited(bf.typed_lines(data_dir))[0]).values())


def test_holder_class_mix(spark, data_dir):
    holders, classes = defaultdict(set), defaultdict(set)
    for s, p, o, *_ in bf.statements(data_dir):
        if p == spec.PRED_HOLDER and bf.first_id(s) is not None:
            holders[bf.first_id(s)].add(o)
    for cip7, cls in bf.class_rows(data_dir):
        if cip7 is not None and cls is not None:
            classes[cip7].add(cls)
    counts, totals = Counter(), Counter()
    for r in active_current(data_dir):
        for labo in holders[r["cip13"]]:
            totals[labo] += bool(classes[r["cip7"]])
            counts.update((labo, c) for c in classes[r["cip7"]])
    want = {(labo, c, n, round(n / totals[labo], 6)) for (labo, c), n in counts.items()}
    assert want
    assert set(bf.multiset(bf.rows_of(packages.holder_class_mix(spark, data_dir)))) == want


def test_generic_alternatives(spark, data_dir):
    links, quantities = defaultdict(set), defaultdict(set)
    for s, p, o, *_ in bf.statements(data_dir):
        if p == spec.PRED_PACKAGING and bf.first_id(s) is not None:
            links[bf.first_id(s)].add(o)
        elif p == spec.PRED_QUANTITY and re.fullmatch("[0-9]+", o) and int(o) > 0:
            quantities[s].add(int(o))
    sets = defaultdict(set)
    for c in bf.load(data_dir, "compositions"):
        if c["nature"] == "SA":
            sets[c["cis"]].add((c["codeSub"], *[None if c[k] is None else c[k].strip(" ").lower() for k in ("dosage", "forme")]))
    groups = defaultdict(list)
    for r in active_current(data_dir):
        units = min((q for n in links[r["cip13"]] for q in quantities[n]), default=None)
        parts = sets[r["cis"]]
        if units and r["prix_final"] is not None and parts and not any(None in p for p in parts):
            price = (Decimal(str(r["prix_final"])) / units).quantize(Decimal("0.0001"), ROUND_HALF_UP)
            groups[frozenset(parts)].append((price, r["cip13"], units))
    want = [(key, units, price, len(g), min(g)[1], price - min(g)[0]) for g in groups.values() for price, key, units in g]
    assert want
    assert bf.multiset(bf.rows_of(packages.generic_alternatives(spark, data_dir))) == bf.multiset(want)


def test_missing_classes(spark, small_dir):
    larger = os.path.join(os.path.dirname(small_dir), "sf0.01")  # the smallest table leaves no package out
    known = {cip7 for cip7, cls in bf.class_rows(larger) if cls is not None}
    comps = defaultdict(set)
    for c in bf.load(larger, "compositions"):
        if c["nature"] == "SA" and c["ref"] and c["forme"] and not any(k in c["ref"] or k in c["forme"] for k in spec.ROUTE_KEYWORDS):
            comps[c["cis"]].add(c["codeSub"])
    want = {r["cip7"] for r in active_current(larger) if comps[r["cis"]] and r["cip7"] not in known}
    rows = packages.missing_class_prediction(spark, larger).collect()
    assert want and sorted(r.cip7 for r in rows) == sorted(want)
    assert all(r.predicted_class is not None for r in rows)


def test_missing_class_votes(spark):
    # Made-up packages: substance 1 is always class 10, substance 2 mostly 20, substance 3 unseen.
    active = [(cip, cip, cip, "x", "x", "x", 1.0, "x") for cip in range(1, 9)]
    packs = spark.createDataFrame(active, "cis long, cip7 long, cip13 long, libelle string, statut_admin string, amm string, prix_final double, taux_de_remboursement string")
    subs = [(1, 1), (2, 1), (3, 2), (4, 2), (5, 2), (6, 1), (6, 2), (7, 3), (8, 2)]
    comps = spark.createDataFrame([(cis, code, "f", "r", "SA", "s", "d") for cis, code in subs],
                                  "cis long, codeSub int, forme string, ref string, nature string, substance string, dosage string")
    products = spark.createDataFrame([(cis, "p") for cis in range(1, 9)], "cis long, product string")
    classes = spark.createDataFrame([(1, 10), (2, 10), (3, 20), (4, 20), (5, 30), (8, None)], "cip7 long, idclass long")
    got = {r.cip7: r.predicted_class for r in packages.predict_missing_classes(packs, comps, products, classes).collect()}
    assert got == {6: 10, 7: 10, 8: 20}
    assert packages.predict_missing_classes(packs, comps, products, classes.limit(0)).count() == 0


def test_price_history_gaps(spark, data_dir):
    day = lambda v: dt.date.fromisoformat(v) if re.fullmatch(r"\d{4}-\d\d-\d\d", v) and _valid(v) else None
    props, links = defaultdict(lambda: defaultdict(list)), set()
    for line in bf.load(data_dir, "price_period_lines"):
        t = bf.parse_ntriple(line["line"])
        if t:
            s, p, o, _, _, kind = t
            if p == spec.PRED_PRICE_HISTORY and kind == "blank" and bf.first_id(s) is not None:
                links.add((bf.first_id(s), o))
            value = int(o) if p == spec.PRED_RANK and re.fullmatch(r"[+-]?\d+", o) else day(o) if p in (spec.PRED_EFFECTIVE_DATE, spec.PRED_END_DATE) else None
            if value is not None:
                props[s][p].append(value)
    entries = defaultdict(list)
    for key, node in links:
        start, end, rank = (min(props[node][p], default=None) for p in (spec.PRED_EFFECTIVE_DATE, spec.PRED_END_DATE, spec.PRED_RANK))
        if start:
            entries[key].append((start, end or dt.date.max, rank))
    want = set()
    for key, rows in entries.items():
        overlaps = sum(any(i != j and max(a[0], b[0]) <= min(a[1], b[1]) for j, b in enumerate(rows)) for i, a in enumerate(rows))
        disorder = sum(a[2] is not None and any(b[2] is not None and b[2] < a[2] and a[0] < b[0] for b in rows) for a in rows)
        if overlaps or disorder:
            want.add((key, len(rows), overlaps, disorder))
    assert want
    assert {tuple(r) for r in pricehistory.price_history_gaps(spark, data_dir).collect()} == want


def _valid(text):
    try:
        return bool(dt.date.fromisoformat(text))
    except ValueError:
        return False
