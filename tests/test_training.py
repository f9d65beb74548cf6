from collections import Counter

import duckdb
from pyspark.sql import functions as F

from officina.plans import experiments, spec, training
from officina.plans.training import CLASS_CONFLICTS_SQL, CLASS_LINES_SQL, DUPLICATE_ROWS_SQL, HEAVY_SUBSTANCES_SQL, ROUTE_FILTER_SQL, SUBSTANCE_TOP_SQL
from tests import bruteforce as bf


def duck(data_dir, sql):
    con = duckdb.connect()
    for name in ("compositions", "products", "class_lines"):
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{data_dir}/{name}.parquet')")
    return con.execute(sql).fetchall()


def test_composition_queries_match_sql(spark, data_dir):
    assert bf.multiset(bf.rows_of(training.route_filter(spark, data_dir))) == bf.multiset(duck(data_dir, ROUTE_FILTER_SQL))
    assert bf.multiset(bf.rows_of(training.duplicate_compositions(spark, data_dir))) == \
        bf.multiset(duck(data_dir, DUPLICATE_ROWS_SQL))
    assert sorted(bf.rows_of(training.substance_product_top(spark, data_dir))) == sorted(duck(data_dir, SUBSTANCE_TOP_SQL))
    assert bf.multiset(bf.rows_of(training.heavy_substances(spark, data_dir))) == \
        bf.multiset(duck(data_dir, HEAVY_SUBSTANCES_SQL))


def test_route_filter_nulls_and_case(spark):
    # Made-up composition rows: NULL route columns fail, matching is case-sensitive.
    rows = [(1, "comprimé", "un comprimé", "SA"), (2, "Solution Injectable", "une dose", "SA"),
            (3, "solution injectable", "une dose", "SA"), (4, None, "un comprimé", "SA"),
            (5, "gélule", "un comprimé", "FT")]
    df = spark.createDataFrame(rows, "cis long, forme string, ref string, nature string")
    assert [r.cis for r in training.route_filtered(df).orderBy("cis").collect()] == [1, 2]


def test_class_lines_parse(spark, data_dir):
    got = bf.multiset(bf.rows_of(training.class_lines(spark, data_dir)))
    assert got == bf.multiset(bf.class_rows(data_dir))
    assert got == bf.multiset(duck(data_dir, CLASS_LINES_SQL))
    assert bf.multiset(bf.rows_of(training.class_conflicts(spark, data_dir))) == \
        bf.multiset(duck(data_dir, CLASS_CONFLICTS_SQL))


def test_training_table_matches_python_join(spark, small_dir):
    want = bf.multiset(bf.training_rows(small_dir))
    got = training.training_table(spark, small_dir)
    assert got.columns == training.TRAINING_COLUMNS
    assert bf.multiset(bf.rows_of(got.select("cis", "cip7", "cip13", "idclass", "codeSub"))) == want
    stages = {r.stage: r.rows for r in training.stage_row_counts(spark, small_dir).collect()}
    assert stages["training"] == sum(want.values())


def test_profiles_against_python(spark, small_dir):
    rows = bf.training_rows(small_dir)
    pairs = Counter((r[4], r[3]) for r in rows)
    assert {tuple(r) for r in training.pairs(spark, small_dir).collect()} == set(pairs)
    got = {(r.codeSub, r.idclass): r.rows for r in training.pair_counts(spark, small_dir).collect()}
    assert got == dict(pairs)
    by_code = {}
    for (code, cls), n in pairs.items():
        by_code.setdefault(code, {})[cls] = n
    want_amb = {}
    for code, cls in by_code.items():
        if len(cls) >= 2:
            best = max(cls.items(), key=lambda kv: (kv[1], -kv[0]))
            total = sum(cls.values())
            want_amb[code] = (len(cls), total, best[0], best[1], total - best[1])
    got_amb = {r.codeSub: (r.classes, r.rows, r.majority_class, r.majority_rows, r.minority_rows)
               for r in training.ambiguous_substances(spark, small_dir).collect()}
    assert got_amb == want_amb


def test_split_is_partition_independent(spark, small_dir):
    rows = training.split_rows(spark, small_dir)
    a = bf.multiset(bf.rows_of(rows))
    b = bf.multiset(bf.rows_of(rows.repartition(7)))
    assert a == b
    import hashlib

    for r in rows.collect():
        h = int(hashlib.md5(f"42|{r.cip7}".encode()).hexdigest()[:8], 16) % 100
        assert r.bucket == h and r.is_train == (h < 70)


def test_majority_rule_and_tree_agree(spark, small_dir):
    rule = {r.codeSub: r.predicted_class for r in experiments.majority_rule(spark, small_dir).collect()}
    preds = experiments.tree_predictions(spark, small_dir).collect()
    seen = [p for p in preds if p.codeSub in rule]
    agree = sum(1 for p in seen if p.predicted_class == rule[p.codeSub])
    assert agree >= 0.97 * len(seen)
    acc = {r.side: r.accuracy for r in experiments.majority_accuracy(spark, small_dir).collect()}
    tree_acc = sum(1 for p in preds if p.correct) / len(preds)
    assert abs(tree_acc - acc["test"]) <= 0.03


def test_label_index_ties_in_string_order(spark):
    from officina.ml.classifier import index_labels

    df = spark.createDataFrame([(7,), (7,), (9,), (10,)], "idclass long")
    model = index_labels(df, "idclass")
    assert list(model.labels) == ["7", "10", "9"]
