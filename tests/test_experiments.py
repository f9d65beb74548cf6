"""The class-prediction jobs and their profiles against plain-Python results."""

import hashlib
from collections import Counter, defaultdict
from functools import lru_cache

import pytest

from officina.plans import experiments, spec, training
from tests import bruteforce as bf

CLOSE = 0.03  # how far a tree may lie from the majority rule


@lru_cache
def selected(data_dir: str, question: int = 9) -> list[tuple]:
    """(cip7, codeSub, idclass, bucket) of the rows of one experiment."""
    classes, substances = spec.EXPERIMENTS[question]
    return [row for row in every_row(data_dir) if row[2] in classes and row[1] in substances]


@lru_cache
def every_row(data_dir: str) -> list[tuple]:
    return [(cip7, code, cls, int(hashlib.md5(f"42|{cip7}".encode()).hexdigest()[:8], 16) % 100)
            for _, cip7, _, cls, code in bf.training_rows(data_dir)]


def parts(rows: list[tuple]) -> tuple[list[tuple], list[tuple]]:
    return [r for r in rows if r[3] < 70], [r for r in rows if r[3] >= 70]


def majority(rows: list[tuple]) -> dict[int, int]:
    counts: dict[int, Counter] = defaultdict(Counter)
    for _, code, cls, _ in rows:
        counts[code][cls] += 1
    return {code: min(c, key=lambda k: (-c[k], k)) for code, c in counts.items()}


def share_right(rule: dict[int, int], rows: list[tuple]) -> float:
    return sum(rule.get(code) == cls for _, code, cls, _ in rows) / len(rows)


def test_subset_and_encodings(spark, small_dir):
    rows = selected(small_dir)
    train, _ = parts(rows)
    assert rows and Counter(bf.rows_of(training.experiment_subset(spark, small_dir))) == Counter(r[:3] for r in rows)

    counts = Counter(r[2] for r in train)
    order = sorted(counts, key=lambda c: (-counts[c], str(c)))
    assert set(bf.rows_of(experiments.label_index(spark, small_dir))) == {(c, counts[c], i) for i, c in enumerate(order)}

    size = max(r[1] for r in train)
    want = {(c, size, c if c < size else None, c <= size) for c in {r[1] for r in rows}}
    slots = bf.rows_of(experiments.one_hot_slots(spark, small_dir))
    assert len(slots) == len(want) and set(slots) == want

    back = experiments.libsvm_roundtrip(spark, small_dir)
    assert Counter((r.codeSub, r.idclass) for r in back.collect()) == Counter(r[1:3] for r in rows)


def test_class_profiles(spark, small_dir):
    rows = every_row(small_dir)
    want = [(c, len(of), len({r[0] for r in of}), len({r[1] for r in of}), len(of) / len(rows))
            for c in {r[2] for r in rows} for of in [[r for r in rows if r[2] == c]]]
    assert bf.multiset(bf.rows_of(training.class_distribution(spark, small_dir))) == bf.multiset(want)

    classes, substances = spec.EXPERIMENTS[9]
    counts = Counter(r[1:3] for r in rows)
    linked = {c for s, c in counts if s in substances}
    alone = {s for s, n in Counter(s for s, _ in counts).items() if n == 1}
    candidates = {(s, c, n) for (s, c), n in counts.items() if s in alone - set(substances) and (c in classes or c not in linked)}
    assert candidates and set(bf.rows_of(training.safe_candidates(spark, small_dir))) == candidates


def test_stage_counts(spark, data_dir):
    comps = bf.load(data_dir, "compositions")
    passed = [c for c in comps if c["ref"] is not None and c["forme"] is not None and not any(k in c["ref"] or k in c["forme"] for k in spec.ROUTE_KEYWORDS)]
    active = Counter(c["cis"] for c in passed if c["nature"] == "SA")
    products = Counter(p["cis"] for p in bf.load(data_dir, "products"))
    clean, _ = bf.audited(bf.typed_lines(data_dir))
    packages = Counter(p["cis"] for p in bf.active(list(bf.merged_catalogue(clean).values())))
    classes = bf.class_rows(data_dir)
    want = [len(comps), len(passed), active.total(), sum(n * products[c] for c, n in active.items()), sum(n * products[c] * packages[c] for c, n in active.items()),
            len(classes), sum(None not in c for c in classes), len(bf.training_rows(data_dir))]
    got = bf.rows_of(training.stage_row_counts(spark, data_dir))
    assert [r[0] for r in got] == list(range(1, 9)) and [r[2] for r in got] == want


def test_orphan_keys(spark, data_dir):
    comps, products = ({r["cis"] for r in bf.load(data_dir, t)} for t in ("compositions", "products"))
    lines, classes = bf.typed_lines(data_dir), bf.class_rows(data_dir)
    cis, cip7 = ({r[c] for r in lines} - {None} for c in ("cis", "cip7"))
    want = {"composition_without_product": comps - products, "product_without_package": products - cis,
            "class_without_package": {c for c, _ in classes} - {None} - cip7, "package_without_class": cip7 - {c for c, k in classes if k is not None}}
    got = bf.rows_of(training.orphan_keys(spark, data_dir))
    assert len(got) == len(set(got)) and set(got) == {(check, i) for check, ids in want.items() for i in ids}


def test_experiments_keep_to_the_majority_rule(spark, small_dir):
    got = {r.question: r for r in experiments.experiments(spark, small_dir).collect()}
    assert set(got) == set(spec.EXPERIMENTS)
    for question, row in got.items():
        train, test = parts(selected(small_dir, question))
        rule = majority(train)
        assert (row.train_rows, row.test_rows) == (len(train), len(test))
        assert row.train_accuracy == pytest.approx(share_right(rule, train), abs=CLOSE)
        assert row.test_accuracy == pytest.approx(share_right(rule, test), abs=CLOSE)


def test_confusion_and_class_metrics(spark, small_dir):
    train, test = parts(selected(small_dir))
    rule = majority(train)
    cells = {(r.actual_class, r.predicted_class): r.rows for r in experiments.confusion_matrix(spark, small_dir).collect()}
    per_class: Counter = Counter()
    for (actual, _), n in cells.items():
        per_class[actual] += n
    assert per_class == Counter(r[2] for r in test)
    assert sum(n for (a, p), n in cells.items() if a == p) == pytest.approx(share_right(rule, test) * len(test), abs=CLOSE * len(test))

    metrics = {r.idclass: r for r in experiments.per_class_metrics(spark, small_dir).collect()}
    assert set(metrics) == {c for cell in cells for c in cell}
    for c, row in metrics.items():
        right, predicted = cells.get((c, c), 0), sum(n for (_, p), n in cells.items() if p == c)
        precision, recall = (right / n if n else None for n in (predicted, per_class[c]))
        f1 = None if precision is None or recall is None else 2 * right / (predicted + per_class[c])
        assert (row.support, row.precision, row.recall, row.f1) == (per_class[c], *(None if x is None else pytest.approx(x) for x in (precision, recall, f1)))


def test_depth_curve_and_folds(spark, small_dir):
    train, test = parts(selected(small_dir, 11))
    best = share_right(majority(train), test)
    curve = {r.max_depth: r.test_accuracy for r in experiments.depth_curve(spark, small_dir).collect()}
    assert sorted(curve) == list(range(1, 11))
    assert all(a <= best + CLOSE and (depth < 6 or a >= best - CLOSE) for depth, a in curve.items())

    rows = selected(small_dir)
    folds = {r.fold: r for r in experiments.kfold(spark, small_dir).collect()}
    assert sorted(folds) == list(range(5))
    for k, row in folds.items():
        held = [r for r in rows if r[3] % 5 == k]
        assert row.test_rows == len(held)
        assert row.accuracy == pytest.approx(share_right(majority([r for r in rows if r[3] % 5 != k]), held), abs=CLOSE)


def test_tree_on_all_substances(spark, small_dir):
    train, test = parts(every_row(small_dir))
    row = experiments.all_substances(spark, small_dir).first()
    classes = Counter(r[2] for r in train)
    assert (row.train_rows, row.test_rows, row.classes) == (len(train), len(test), len(classes))
    most = max(classes.values())
    least = min(sum(r[2] == c for r in test) for c, n in classes.items() if n == most) / len(test)
    assert least <= row.test_accuracy <= share_right(majority(train), test) + CLOSE


def test_saved_model_scores_packages(spark, small_dir):
    rule = majority(parts(selected(small_dir))[0])
    got = bf.rows_of(experiments.save_and_batch_score(spark, small_dir))
    assert Counter(r[:2] for r in got) == Counter({r[:2] for r in every_row(small_dir) if r[1] in spec.EXPERIMENTS[9][1]})
    assert sum(rule.get(code) == cls for _, code, cls in got) >= 0.97 * len(got)


def test_tree_nodes_describe_the_training_rows(spark, small_dir):
    train, _ = parts(selected(small_dir))
    nodes = {r.node_id: r for r in experiments.node_table(spark, small_dir).collect()}
    reached = {0: train}
    for i, node in sorted(nodes.items()):
        rows = reached[i]
        counts = Counter(r[2] for r in rows)
        assert node.rows == len(rows) and counts[node.predicted_class] == max(counts.values())
        assert node.impurity == pytest.approx(1 - sum((n / len(rows)) ** 2 for n in counts.values()))
        if not node.is_leaf:
            codes = set(node.left_codes.split(","))
            for child in (n for n in nodes.values() if n.parent_id == i):
                reached[child.node_id] = [r for r in rows if (str(r[1]) in codes) == (child.side == "left")]


def test_vector_slots_count_their_values(spark, small_dir):
    train, _ = parts(selected(small_dir))
    slots = {r.source: r for r in experiments.vector_index(spark, small_dir).collect()}
    codes = {r[1] for r in train}
    assert slots["raw codeSub"].distinct_values == len(codes)
    for code in codes:
        assert slots[f"codeSub={code}"].distinct_values == len({r[1] == code for r in train})
    for row in slots.values():
        assert row.categorical == (row.distinct_values <= 4) and row.categories == (row.distinct_values if row.categorical else None)
