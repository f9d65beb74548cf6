"""Reports on the price list and the package dump against plain-Python results."""

from collections import Counter, defaultdict
from decimal import ROUND_HALF_UP, Decimal

import pytest

from officina.plans import enrichment, pricelist, rdf, spec
from tests import bruteforce as bf


def active_packages(data_dir):
    """Active rows whose reimbursement rate still has its percent sign."""
    clean, _ = bf.audited(bf.typed_lines(data_dir))
    return [r for r in clean if (r["statut_admin"], r["amm"]) == tuple(spec.ACTIVE_STATUS.values())]


def test_rate_distribution(spark, data_dir):
    rates = Counter(r["taux_de_remboursement"] for r in active_packages(data_dir))
    want = [(rate, rate and rate.replace("%", ""), n, n / rates.total()) for rate, n in rates.items()]
    assert bf.multiset(bf.rows_of(pricelist.rate_distribution(spark, data_dir))) == bf.multiset(want)


def test_duplicate_package_lines(spark, data_dir):
    texts = defaultdict(list)
    for r in bf.typed_lines(data_dir):
        if r["cip13"] is not None:
            texts[r["release"], r["cip13"]].append(r["text"])
    want = {(*key, len(t), len(set(t))) for key, t in texts.items() if len(t) > 1}
    got = bf.rows_of(pricelist.duplicate_package_lines(spark, data_dir))
    assert len(got) == len(want) and set(got) == want


def test_subjects_per_predicate(spark, data_dir):
    subjects = defaultdict(list)
    for s, p, *_ in bf.statements(data_dir):
        subjects[p].append(s)
    got = {r.predicate: r for r in rdf.approx_subjects(spark, data_dir).collect()}
    assert {p: r.statements for p, r in got.items()} == {p: len(s) for p, s in subjects.items()}
    assert all(r.approx_subjects == pytest.approx(len(set(subjects[p])), rel=0.05) for p, r in got.items())


def test_holder_summary(spark, data_dir):
    prices = defaultdict(list)
    for r in active_packages(data_dir):
        prices[r["cip13"]] += [] if r["prix_final"] is None else [r["prix_final"]]
    packages = defaultdict(set)
    for s, p, labo, *_ in bf.statements(data_dir):
        if p == spec.PRED_HOLDER and bf.first_id(s) in prices:
            packages[labo].add(bf.first_id(s))
    want = []
    for labo, ids in packages.items():
        top = [max(prices[i]) for i in ids if prices[i]]
        want.append((labo, len(ids), len(top), sum(top) / len(top) if top else None))
    got = {r[0]: r[1:] for r in bf.rows_of(enrichment.holder_summary(spark, data_dir))}
    assert got == {labo: (n, priced, None if mean is None else pytest.approx(mean)) for labo, n, priced, mean in want}


def test_price_reconciliation(spark, data_dir):
    stated = defaultdict(list)
    for s, p, value, *_ in bf.statements(data_dir):
        if p == spec.PRED_PRICE and bf.first_id(s) is not None and "," not in value and bf.plain_decimal(value) is not None:
            stated[bf.first_id(s)].append(bf.plain_decimal(value))
    clean, _ = bf.audited(bf.typed_lines(data_dir))
    want = {}
    for cip13, row in bf.merged_catalogue(clean).items():
        if cip13 in stated and row["prix_de_base"] is not None:
            low, listed = min(stated[cip13]), row["prix_de_base"]
            same = low.quantize(Decimal("0.01"), ROUND_HALF_UP) == Decimal(str(listed)).quantize(Decimal("0.01"), ROUND_HALF_UP)
            want[cip13] = pytest.approx(float(low)), listed, pytest.approx(listed - float(low), abs=1e-9), "equal" if same else "different"
    got = bf.rows_of(enrichment.price_reconciliation(spark, data_dir))
    assert len(got) == len(want) and {r[0]: r[1:] for r in got} == want
