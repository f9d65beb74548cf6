import re
from collections import Counter
from datetime import date
from decimal import ROUND_HALF_UP, Decimal

from officina.operators import rdf as operators
from officina.plans import enrichment, pricelist, rdf, spec
from officina.sources.ntriples import parse_ntriples
from tests import bruteforce as bf


def test_parse_matches_python_parser(spark, data_dir):
    got = bf.multiset(bf.rows_of(rdf.statements(spark, data_dir)))
    assert got == bf.multiset(bf.statements(data_dir))


def test_parse_edge_cases(spark):
    # Made-up statements covering escapes, tags, types, tabs and bad lines.
    lines = [
        '<http://e/s> <http://e/p> "a b" .',
        '<http://e/s> <http://e/p> "a b"@fr .',
        '<http://e/s>\t<http://e/p>\t"123"^^<http://e/int> .  ',
        '<http://e/s> <http://e/p> "q\\"uote \\\\ caf\\u00E9" .',
        r'<http://e/s> <http://e/p> "p\\U00001234 \U0001F600 \U000000E9" .',
        '_:b1 <http://e/p> _:b2 .',
        '# a comment',
        '',
        '<http://e/s> <http://e/p> "no dot"',
        '<http://e/s> <http://e/p> <http://e/o>.',
    ]
    df = spark.createDataFrame([(x,) for x in lines], "line string")
    got = [tuple(r) for r in parse_ntriples(df).collect()]
    assert got == [
        ("<http://e/s>", "<http://e/p>", "a b", None, None, "literal"),
        ("<http://e/s>", "<http://e/p>", "a b", "fr", None, "literal"),
        ("<http://e/s>", "<http://e/p>", "123", None, "<http://e/int>", "literal"),
        ("<http://e/s>", "<http://e/p>", 'q"uote \\ café', None, None, "literal"),
        ("<http://e/s>", "<http://e/p>", "p\\U00001234 \U0001F600 é", None, None, "literal"),
        ("_:b1", "<http://e/p>", "_:b2", None, None, "blank"),
    ]


def test_entity_pivot_is_the_cross_product(spark, data_dir):
    stmts = bf.statements(data_dir)
    want = bf.multiset(bf.pivot(stmts, spec.ENTITY_PREDICATES))
    got = bf.multiset(bf.rows_of(rdf.package_entities(spark, data_dir)))
    assert got == want


def test_pivot_scans_once_and_has_no_python(spark, small_dir):
    raw = f"{small_dir}/rdf_lines.parquet"
    plan = rdf.entities(rdf.statements(spark, small_dir))._jdf.queryExecution().executedPlan().toString()
    # The wide table reads only the staged values; the dump was scanned once to stage them.
    assert raw not in plan
    assert "PythonUDF" not in plan and "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan


def test_predicate_values_and_overlap(spark, data_dir):
    stmts = bf.statements(data_dir)
    want = Counter((bf.first_id(s), o) for s, p, o, *_ in stmts if p == spec.PRED_HOLDER and bf.first_id(s) is not None)
    assert bf.multiset(bf.rows_of(rdf.holder_values(spark, data_dir))) == want
    left = {bf.first_id(s) for s, p, *_ in stmts if p == spec.PRED_EPHMRA} - {None}
    right = {bf.first_id(s) for s, p, *_ in stmts if p == spec.PRED_NOTATION} - {None}
    row = rdf.key_overlap(spark, data_dir).first()
    assert (row.left_only, row.right_only, row.shared) == (len(left - right), len(right - left), len(left & right))


def test_profile_hubs_conflicts(spark, data_dir):
    stmts = bf.statements(data_dir)
    prof = {r.predicate: tuple(r)[1:] for r in rdf.predicate_profile(spark, data_dir).collect()}
    by_pred = {}
    for s, p, o, lang, dt, kind in stmts:
        by_pred.setdefault(p, []).append((s, o, lang, dt, kind))
    assert set(prof) == set(by_pred)
    for p, rows in by_pred.items():
        objs_per_subject = {}
        for s, o, lang, dt, _ in rows:
            objs_per_subject.setdefault(s, set()).add((o, lang, dt))
        want = (len(rows), len({r[:4] for r in rows}), len(objs_per_subject), len({r[1:4] for r in rows}),
                sum(1 for r in rows if r[4] == "literal"), sum(1 for v in objs_per_subject.values() if len(v) >= 2))
        assert prof[p] == want
    counts = Counter(s for s, *_ in stmts)
    preds = {}
    for s, p, *_ in stmts:
        preds.setdefault(s, set()).add(p)
    top = sorted(counts.items(), key=lambda kv: (-kv[1], kv[0].encode()))[:20]
    got = [(r.rank, r.subject, r.statements, r.predicates, round(r.share, 9))
           for r in rdf.hub_subjects(spark, data_dir).orderBy("rank").collect()]
    assert got == [(i + 1, s, n, len(preds[s]), round(n / len(stmts), 9)) for i, (s, n) in enumerate(top)]
    by_key = {}
    for s, *_ in stmts:
        k = bf.first_id(s)
        if k is not None:
            by_key.setdefault(k, Counter())[s] += 1
    want_conf = {(k, len(c), sum(c.values()), min(c), max(c)) for k, c in by_key.items() if len(c) >= 2}
    assert {tuple(r) for r in rdf.subject_key_conflicts(spark, data_dir).collect()} == want_conf


def test_statements_are_dealt_out_before_they_are_counted(spark):
    rows = [(f"<s{i % 50}>", "<p>", "x", None, None, "literal") for i in range(1000)]
    df = spark.createDataFrame(rows, "subject string, predicate string, object string, lang string, datatype string, object_kind string")
    got = operators.distinct_statements(df, 7)
    assert got.rdd.getNumPartitions() == 7
    assert {r.subject: r.occurrences for r in got.collect()} == {f"<s{i}>": 20 for i in range(50)}


def test_distinct_statements_and_history(spark, data_dir):
    stmts = bf.statements(data_dir)
    got = {tuple(r[:6]): r[6] for r in rdf.distinct_statements_write(spark, data_dir).collect()}
    assert got == dict(Counter(stmts))
    hist = {(r.cip13, r.entry): (r.effective_date, r.amount, r.rate) for r in rdf.price_history(spark, data_dir).collect()}
    links = {(bf.first_id(s), o) for s, p, o, *_, k in stmts
             if p == spec.PRED_PRICE_HISTORY and k == "blank" and bf.first_id(s) is not None}
    assert set(hist) == links
    # Each entry has the smallest valid value of each of its properties.
    values = {}
    for s, p, o, *_ in stmts:
        values.setdefault((s, p), []).append(o)

    def smallest(entry, predicate, read):
        return min((v for v in map(read, values.get((entry, predicate), [])) if v is not None), default=None)

    def day(text):
        return date.fromisoformat(text) if re.fullmatch(r"\d{4}-\d\d-\d\d", text) else None

    def amount(text):
        return Decimal(text).quantize(Decimal("0.01"), ROUND_HALF_UP) if re.fullmatch(r"-?[0-9]+(\.[0-9]+)?", text) else None

    assert hist == {(k, e): (smallest(e, spec.PRED_EFFECTIVE_DATE, day), smallest(e, spec.PRED_AMOUNT, amount), smallest(e, spec.PRED_RATE, str)) for k, e in links}


def codes_of(active):
    codes = {}
    for cis, code in active:
        codes.setdefault(cis, set()).add(code)
    return codes


def test_package_substances_walk(spark, small_dir):
    stmts = bf.statements(small_dir)
    units = {}
    for s, p, o, *_ in stmts:
        if p == spec.PRED_COMPOSED_BY and bf.first_id(s) is not None:
            units.setdefault(o, set()).add(bf.first_id(s))
    want = set()
    for s, p, o, *_ in stmts:
        if p == spec.PRED_CONTAINS and s in units and o.rstrip(">").rsplit("/", 1)[-1].isdigit():
            code = int(o.rstrip(">").rsplit("/", 1)[-1])
            want |= {(k, code) for k in units[s]}
    got = {(r.cip13, r.codeSub): r.in_compositions for r in rdf.package_substances(spark, small_dir).collect()}
    assert set(got) == want
    product_of = {(r["cip13"], r["cis"]) for r in bf.typed_lines(small_dir)}
    active = {(r["cis"], r["codeSub"]) for r in bf.load(small_dir, "compositions") if r["nature"] == spec.ACTIVE_SUBSTANCE}
    listed = {(cip13, code) for cip13, cis in product_of for code in codes_of(active).get(cis, ())}
    assert got == {pair: pair in listed for pair in want}


def test_enrichment_keeps_unmatched_rows_once(spark, small_dir):
    clean, _ = bf.audited(bf.typed_lines(small_dir))
    act = bf.active(clean)
    ents = bf.pivot(bf.statements(small_dir), spec.ENTITY_PREDICATES)
    by_key = {}
    for e in ents:
        by_key.setdefault(e[0], []).append(e[1:])
    want = []
    for r in act:
        for e in by_key.get(r["cip13"], [(None, None, None, None)]):
            want.append((r["file"], r["line_no"], r["cip13"], r["cip7"], r["libelle"], r["prix_final"], *e))
    assert bf.multiset(bf.rows_of(enrichment.package_enrichment(spark, small_dir))) == bf.multiset(want)


def test_substance_price_summary(spark, small_dir):
    clean, _ = bf.audited(bf.typed_lines(small_dir))
    act = bf.active(clean)
    subs = {(c["cis"], c["codeSub"]) for c in bf.load(small_dir, "compositions") if c["nature"] == "SA"}
    prices = {}
    for r in act:
        for cis, code in subs:
            if cis == r["cis"]:
                key = (code, r["cip13"])
                old = prices.get(key)
                if key not in prices or (r["prix_final"] is not None and (old is None or r["prix_final"] > old)):
                    prices[key] = r["prix_final"]
    per_code = {}
    for (code, _), p in prices.items():
        per_code.setdefault(code, []).append(p)
    got = {r.codeSub: r for r in enrichment.substance_price_summary(spark, small_dir).collect()}
    assert set(got) == set(per_code)
    for code, ps in per_code.items():
        priced = sorted(p for p in ps if p is not None)
        r = got[code]
        assert (r.packages, r.priced) == (len(ps), len(priced))
        if priced:
            assert (r.min_price, r.max_price) == (priced[0], priced[-1])
            assert r.median_price in priced


def test_subject_queries_match_sql(spark, data_dir):
    import duckdb

    con = duckdb.connect()
    con.execute(f"CREATE VIEW rdf_lines AS SELECT * FROM read_parquet('{data_dir}/rdf_lines.parquet')")

    def norm(rows):
        return [tuple(round(v, 9) if isinstance(v, float) else v for v in r) for r in rows]

    hub = norm(bf.rows_of(rdf.hub_subjects(spark, data_dir).orderBy("rank")))
    assert hub == norm(con.execute(rdf.HUB_SUBJECTS_SQL).fetchall())
    conflicts = set(bf.rows_of(rdf.subject_key_conflicts(spark, data_dir)))
    assert conflicts == set(con.execute(rdf.SUBJECT_KEY_CONFLICTS_SQL).fetchall())
    assert bf.rows_of(rdf.key_overlap(spark, data_dir)) == con.execute(rdf.KEY_OVERLAP_SQL).fetchall()
