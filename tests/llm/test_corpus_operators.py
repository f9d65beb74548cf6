"""The corpus operators against plain Python on small tables with odd rows."""

import hashlib
import math
import re
import time
from collections import Counter
from datetime import datetime

import numpy as np
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from officina.llm import (decontamination, main_text, mixing, quality_rules, queries, revisits, secrets, simhash,
                          suffix_tree, toxicity, url_filter)

# Null and empty texts, repeated rows, only spaces, one long text, and an extra column named like a result.
TEXT = "one two three four five six seven eight nine ten eleven twelve"
ROWS = [(1, None, "a"), (2, "", "a"), (3, TEXT, None), (3, TEXT, None), (4, " \t\n", "b"), (5, TEXT + " end", "b"),
        (6, "again and again we say the same words here " * 300, "b"), (7, "É\x85x\xa0y", "a")]


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame(ROWS, "doc_id long, text string, source string").withColumn("score", F.lit("x"))


def words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def test_statistics_match_a_plain_count(docs):
    def repeated(ws):
        seen = Counter(tuple(ws[i:i + 8]) for i in range(len(ws) - 7))
        return len({j for i in range(len(ws) - 7) if seen[tuple(ws[i:i + 8])] > 1 for j in range(i, i + 8)})

    def repeated_lines(text):
        lines = [line for line in (text or "").split("\n") if words(line)]
        return len(lines) - len(set(lines))

    docs = docs.unionByName(docs.limit(0).sparkSession.createDataFrame([(9, "a b\na b\n \n \n# $5 a a a <b>", None, "x"), (10, "x " * 20, None, "x")], docs.schema))
    got = quality_rules.text_statistics(docs).select("*", quality_rules.base_failed().alias("failed")).collect()
    assert len(got) == len(ROWS) + 2
    for r in got:
        ws = words(r.text)
        assert (r.n_words, r.word_chars, r.n_repeat_words) == (len(ws), sum(map(len, ws)), repeated(ws))
        assert (r.n_symbols, r.n_dup_lines) == (len(re.findall("[#*$%&|<>]", r.text or "")), repeated_lines(r.text))
        assert r.n_echoes == sum(a == b for a, b in zip(ws, ws[1:])) and r.failed == (len(ws) < 20 or 100 * repeated(ws) > 30 * len(ws))


def test_rules_find_the_marked_documents(spark):
    rows = [(i, " ".join(["###" if i % 3 == 0 else "word"] + [f"w{i}{k}" for k in range(30)]) * 1, i % 3 != 0) for i in range(300)]
    df = spark.createDataFrame([(i, t * (1 if good else 1), int(good)) for i, t, good in rows], "doc_id long, text string, quality int")
    rules = quality_rules.fit_rules(df.drop("quality"), df.drop("text"))
    kept = quality_rules.judge(df, rules)
    assert kept.where("kept <> (quality = 1)").count() == 0
    assert quality_rules.fit_rules(df.drop("quality"), df.drop("text").limit(0)) == []


def test_near_copies_equal_all_pairs(spark, small_dir, docs):
    table = spark.read.parquet(f"{small_dir}/documents.parquet").select("doc_id", "text").union(docs.selectExpr("doc_id + 100000", "text"))
    got = {r.doc_id: (int(r.fingerprint, 16), r.component_id) for r in simhash.near_duplicates(table).collect()}
    ids = sorted(got)
    group = {i: i for i in ids}
    changed = True
    while changed:
        changed = False
        for a in ids:
            for b in ids:
                if (got[a][0] ^ got[b][0]).bit_count() <= 4 and group[b] < group[a]:
                    group[a], changed = group[b], True
    assert {i: c for i, (_, c) in got.items()} == group
    assert simhash.near_duplicates(table.limit(0)).count() == 0


def test_forest_connects_what_links_connect():
    rng = np.random.default_rng(1)
    prints = np.unique(rng.integers(0, 4096, 200).astype(np.uint64))
    parent = {int(p): int(p) for p in prints}

    def top(x):
        while parent[x] != x:
            x = parent[x]
        return x

    for a, b in simhash.forest(prints, 2):
        parent[top(b)] = top(a)
    for a in prints:
        for b in prints:
            if int(a ^ b).bit_count() <= 2:
                assert top(int(a)) == top(int(b))


def test_leaks_survive_other_names_and_numbers(spark):
    item = "Then Alice bought 12 kg of apples and gave Bob 12 kg while Carol kept 3 of them"
    texts = {1: f"Some text before it. {item}. And after.", 2: item.replace("Alice", "Maria").replace("12", "40"),
             3: item.replace("12 kg", "40 kg", 1), 4: "Nothing of the kind is said in here at all", 5: None, 6: ""}
    docs = spark.createDataFrame(list(texts.items()), "doc_id long, text string")
    benchmark = spark.createDataFrame([(9, item), (10, None), (11, "too short")], "item_id long, text string")
    got = {(r.doc_id, r.item_id): r.changed for r in decontamination.leaks(docs, benchmark).collect()}
    assert got[1, 9] is False and got[2, 9] is True and set(got) <= {(1, 9), (2, 9), (3, 9)}
    assert {r.doc_id for r in decontamination.without_leaks(docs, benchmark).collect()} >= {4, 5, 6}


def test_leaks_survive_other_names_at_sentence_starts(spark):
    item = "Tom has 12 red apples. Anna has 5 green pears. Max eats 3 of them. How many are left?"
    renamed = "Jim has 40 red apples. Eve has 7 green pears. Ben eats 2 of them. How many are left?"
    texts = {1: renamed, 2: f"A question:\n{renamed}", 3: item.lower(), 4: renamed.replace("Eve", "Jim").replace("Ben", "Jim"), 5: f"So, {renamed}"}
    docs = spark.createDataFrame(list(texts.items()), "doc_id long, text string")
    got = {r.doc_id: (r.covered, r.changed) for r in decontamination.leaks(docs, spark.createDataFrame([(9, item)], "item_id long, text string")).collect()}
    assert got == {1: (1.0, True), 2: (1.0, True), 3: (1.0, False), 5: (1.0, True)}  # one name for three is another question


def test_long_rows_of_numbers_are_compared_quickly(spark):
    numbers = " ".join(str(i * 7 % 1000) for i in range(100_000))
    item = "Continue the row: 3 5 8 13 21 34 55 89 144 233 and say why"
    docs = spark.createDataFrame([(1, numbers), (2, f"{numbers} {item}"), (3, item)], "doc_id long, text string")
    started = time.monotonic()
    got = decontamination.leaks(docs, spark.createDataFrame([(9, item)], "item_id long, text string")).collect()
    assert {r.doc_id: r.covered for r in got if r.covered == 1} == {2: 1.0, 3: 1.0}
    assert time.monotonic() - started < 240


def test_whole_items_are_found_in_a_whole_table(spark, data_dir):
    texts = spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text").collect()
    items = [(r.item_id, r.text) for r in spark.read.parquet(f"{data_dir}/benchmark.parquet").select("item_id", "text").collect() if r.text]
    want = {(r.doc_id, i) for r in texts for i, text in items if len(words(text)) >= 5 and text in (r.text or "")}
    got = {(r.doc_id, r.item_id) for r in queries.benchmark_leaks(spark, data_dir).collect() if r.covered == 1 and not r.changed}
    assert want and want <= got


def test_secrets_reach_sensitive_names_through_constants(spark):
    # Made-up credentials.
    text = 'part = "Zx81qPw2Lk"\ndb_secret_key = part + "9s"\nname = "Zx81qPw2LkAb"\ntoken: abcdefgh\nnote: see AKIA0000000000001 ' + "0af" * 12
    found = secrets.secrets_in(text)
    assert [text[v:e] for k, _, e, v in found] == ["Zx81qPw2Lk", "9s", "abcdefgh", "AKIA0000000000001", "0af" * 12]
    docs = spark.createDataFrame([(1, text), (2, None), (3, ""), (4, "The token of the day: none.")], "doc_id long, text string")
    masked = {r.doc_id: r.text for r in secrets.mask_secrets(docs).collect()}
    assert masked[2] is None and masked[3] == "" and masked[4] == "The token of the day: none."
    assert secrets.secrets_in(masked[1]) == [] and "Zx81qPw2LkAb" in masked[1]


def test_sensitive_names_hold_passphrases_and_long_sums():
    # Made-up credentials.
    def values(text):
        return [text[v:e] for _, _, e, v in secrets.secrets_in(text)]

    assert values('smtp_pwd = "abcdefghijklmnop"') == ["abcdefghijklmnop"]
    assert values("vault_passphrase: 'correct horse battery staple'") == ["correct horse battery staple"]
    assert values('smtp_pwd = "your_password"\nsmtp_pwd = "<your own>"\nsmtp_pwd = get_from_vault\ntitle = "correct horse battery"') == []
    pieces = [f"q{i}Z" for i in range(300)]
    text = 'k = ""\n' + "".join(f'k = k + "{p}"\n' for p in pieces) + "k = k + k\n" * 60 + "db_pwd = k\n"
    assert values(text) == pieces


@pytest.mark.parametrize("text", [  # made-up credentials
    '$smtp_pwd = "{}"', "$config['db_pwd'] = '{}';", 'const dbPwd: string = "{}"', 'smtp_pwd = """{}"""', 'smtp_pwd = f("{}")', '#define DB_PWD "{}"',
    'smtp_pwd =\n    "{}"', 'db_pwd: Optional[str] = "{}"', '$part = "{}";\n$db_pwd = $part;'])
def test_assignments_of_many_languages_are_read(text):
    for value in ("hunter-seven-x", "Zx81qPw2Lk77"):
        code = "x = 1\n" + text.format(value) + "\ny = 2\n"
        assert [code[v:e] for _, _, e, v in secrets.secrets_in(code)] == [value]


def test_prose_and_lookups_are_no_secrets():
    text = 'Token: "The Lord of the Rings"\nThe secret: "we are many people here"\ndb_pwd = os.getenv("DATABASE_PWD_MAIN")\nsmtp_pwd = read_from("mail/smtp/main")\nHe said: "wait".'
    assert secrets.secrets_in(text) == []
    started = time.monotonic()
    for part in ('pwd = "', "pwd = \"\"\"", "a: b ", "pwd = f(", "x+", "#define A "):
        secrets.secrets_in(part * 30_000)
    assert time.monotonic() - started < 60


def test_secrets_of_a_whole_table(spark, data_dir):
    texts = {r.doc_id: r.text or "" for r in spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text").collect()}
    kinds = {"assign": (r"""(?:[Pp][Aa][Ss][Ss][Ww][Oo][Rr][Dd]|[Pp][Aa][Ss][Ss][Ww][Dd]|[Ss][Ee][Cc][Rr][Ee][Tt]|[Tt][Oo][Kk][Ee][Nn]|[Aa][Pp][Ii]_?[Kk][Ee][Yy])["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 8),
             "access": ("(AKIA[A-Z0-9]+)", 16), "hex": ("([0-9a-f]+)", 32)}
    for r in queries.secret_spans(spark, data_dir).collect():
        want = sorted(((m.start(), i, f"{k}:{m.start()}:{m.end()}") for i, (k, (p, least)) in enumerate(kinds.items()) for m in re.finditer(p, texts[r.doc_id]) if len(m[1]) >= least))
        assert r.base_sha256 == hashlib.sha256(",".join(w[2] for w in want).encode()).hexdigest()
        assert (r.n_assign, r.n_access, r.n_hex) == tuple(sum(w[1] == i for w in want) for i in range(3))


def test_secret_digest_has_code_point_spans(spark, tmp_path):
    text = "é token=abcdefgh"  # made up
    spark.createDataFrame([(1, text), (2, None)], "doc_id long, text string").write.parquet(str(tmp_path / "documents.parquet"))
    got = {r.doc_id: r for r in queries.secret_spans(spark, str(tmp_path)).collect()}
    assert got[1].spans == "assign:2:16" and got[1].base_sha256 == hashlib.sha256(b"assign:2:16").hexdigest()
    assert (got[2].n_assign, got[2].spans) == (0, "")


def test_mix_meets_targets(spark, docs):
    rows = docs.union(spark.range(100, 400).selectExpr("id", "repeat('w ', int(id % 50))", "concat('s', id % 4)", "'x'"))
    mixed = queries.mixed(rows).collect()
    assert len(mixed) == len(ROWS) + 300 and all(0 <= r.taken <= 2 * r.size for r in mixed)
    for source in {r.source for r in mixed} - {None}:
        inside = [r for r in mixed if r.source == source]
        assert abs(sum(r.taken for r in inside) - inside[0].target) <= 1
    assert sorted(map(str, mixed)) == sorted(map(str, queries.mixed(rows.repartition(3)).collect()))


def test_mix_stage_drops_what_the_mix_leaves_out(spark):
    docs = spark.range(300).selectExpr("id as doc_id", "repeat('w ', 10) as text", "concat('s', id % 3) as source")
    got = corpus_pipeline.mix_sources(spark, docs, "").collect()
    counts = Counter(r.source for r in got)
    assert all(r.taken > 0 for r in got) and (counts["s0"], counts["s2"]) == (100, 100)
    assert counts["s1"] == 84  # its target is 833 of 1,000 words
    assert queries.mixed(docs).count() == 300


def test_flow_moves_words_between_overlapping_sources():
    taken = mixing.route({("a",): 10, ("a", "b"): 10}, {"a": 10, "b": 10}, 2)
    assert taken == {("a",): 10, ("a", "b"): 10}  # nothing is repeated
    assert mixing.route({("a", "b"): 5, ("a",): 5}, {"a": 5, "b": 5}, 2) == {("a", "b"): 5, ("a",): 5}


def test_targets_are_shared_by_weight(spark, docs):
    rows = docs.union(spark.range(100, 400).selectExpr("id", "repeat('w ', int(id % 50))", "concat('s', id * id % 7)", "'x'"))
    mixed = queries.mixed(rows).collect()
    sizes = Counter()
    for r in mixed:
        assert r.size == len(words(r.text))
        sizes[r.source] += r.size
    weights = {s: (3, 1, 2)[i % 3] for i, s in enumerate(sorted(sizes, key=lambda s: (s is None, s or "")))}
    # The level at which targets of weight times level, cut at twice the size, add up to 150 % of all words.
    low, high = 0.0, 1e6
    for _ in range(200):
        level = (low + high) / 2
        low, high = (level, high) if sum(min(2 * sizes[s], level * w) for s, w in weights.items()) < 1.5 * sizes.total() else (low, level)
    for r in mixed:
        assert r.source_size == sizes[r.source] and abs(r.target - min(2 * sizes[r.source], level * weights[r.source])) < 1e-3


def test_many_sources_are_planned_quickly():
    started = time.monotonic()
    sizes = {i: 10 + i % 7 for i in range(100_000)}
    targets = mixing.fair_targets(sizes, {i: (3.0, 1.0, 2.0)[i % 3] for i in sizes}, 1.5 * sum(sizes.values()), 2)
    taken = mixing.route({(i,): n for i, n in sizes.items()}, {i: round(t) for i, t in targets.items()}, 2)
    assert all(taken[(i,)] == round(t) for i, t in targets.items())
    # A chain of overlapping sources whose quotas are soon filled.
    chain = mixing.route({(i, i + 1): 10 for i in range(20_000)}, {i: 5 for i in range(20_001)}, 2)
    assert sum(chain.values()) == 5 * 20_001
    assert time.monotonic() - started < 60


def test_main_text_leaves_side_matter_out(spark):
    page = ('<html><head><title>x</title></head><body><nav><a>Home</a> <a>About</a></nav><article><h1>Tea &amp; cake</h1><p>First  <b>pa</b>ra'
            '<p>Second<br>line</p><div class="ad">buy</div><form>mail</form><script>var a="</p>"</script></article><footer>made by us</footer></body></html>')
    pages = spark.createDataFrame([(1, page), (2, None), (3, ""), (4, "just text")], "page_id long, html string")
    weights = main_text.learn_weights(pages)
    got = {r.page_id: r.t for r in pages.select("page_id", main_text.extract(F.col("html"), weights).alias("t")).collect()}
    assert got == {1: "Tea & cake\nFirst para\nSecond line", 2: "", 3: "", 4: "just text"}


MENU = '<div class="c1"><ul><li><a href="/">Home</a></li><li><a href="/a">About us</a></li><li><a href="/b">Contact</a></li></ul></div>'
STORY = "<div class=c2><h2>A quiet day</h2><p>Nothing much happened today in the old town by the sea.</p><p>People went home early, as <a href=x>we said</a>.</p></div>"


def test_the_scan_finds_articles_without_telling_names(spark, monkeypatch):
    marked = "<body><nav><ul>" + "<li><a>Start</a></li>" * 5 + "</ul></nav><div>Short words here</div><article><h2>One</h2><p>Two three four five.</p></article><footer>By us</footer></body>"
    weights = main_text.learn_weights(spark.createDataFrame([(marked,)] * 20, "html string"))
    page = f"<html><body>{MENU}{STORY}{MENU}</body></html>"
    story = "A quiet day\nNothing much happened today in the old town by the sea.\nPeople went home early, as we said."
    assert main_text.main_text(page, weights) == story
    monkeypatch.setattr(main_text, "best_region", lambda items, weights: slice(None))
    assert main_text.main_text(page, weights) != story


def test_quotes_and_names_that_only_look_like_side_matter():
    def text(page):
        return main_text.main_text(page, {})

    assert text("<article><p title=don't>First text here. It's fine.</p><p title='a > b'>Second</p></article>") == "First text here. It's fine.\nSecond"
    assert text('<article><section class="share-price">Shares rose.</section><div class="share-buttons">Share</div></article>') == "Shares rose."
    assert text('<article><p>a < b and <3</p><p>end</article>') == "a < b and <3\nend"
    started = time.monotonic()
    for part in ("<a ", '<a b="', "<!", "</", "<!--", "<script ", "<p class='x"):
        text(part * (1_000_000 // len(part)))
        text(part * (1_000_000 // len(part)) + ">")
    assert time.monotonic() - started < 60


def test_side_matter_ends_without_a_closing_tag():
    def shown(page):
        return " ".join("".join(t for _, side, _, t in main_text.pieces(page) if t and not side).split())

    assert shown('<article><p class="notice">skip <b>this</b><p>First.</p><p>Second.</p></article>') == "First.Second."
    assert shown('<article><div><p class="notice">skip</div>First.</article>') == "First."
    assert shown('<ul><li class="ad">skip<ul><li>skip<li>skip</ul>skip<li>First.</ul>Second.') == "First.Second."
    assert shown('<ul><li class="ad"><p>skip<p>skip</ul>First.') == "First."
    assert shown('<div class="ad">skip<p>skip</div><p>First.') == "First."


def test_cascade_is_exact_over_its_keys(spark):
    universe = spark.range(20_000).selectExpr("xxhash64(id) as key", "id")
    cascade = url_filter.build_cascade(universe.where("id % 40 = 0"), universe)
    rows = universe.toPandas()
    assert (url_filter.listed(rows["key"].to_numpy().view(np.uint64), cascade) == (rows["id"] % 40 == 0)).all()


def test_every_url_is_judged_as_by_plain_rules(spark, data_dir):
    def judged(url):
        host, path = re.match(r"([^/?#]*)([^?#]*)", url.split("://", 1)[1]).groups() if "://" in (url or "") else ("", "")
        host = re.sub("[A-Z]", lambda m: m[0].lower(), host)
        fits = [r for r in queries.URL_RULES if ("." + host).endswith("." + r[:r.index("/")]) and path.startswith(r[r.index("/"):])]
        rule = max(fits, key=len, default=None)
        listed = any(("." + host).endswith("." + d) for d in queries.BLOCKED_DOMAINS)
        return host, path, rule, queries.URL_RULES[rule] if rule else "block" if listed else "allow"

    urls = Counter((r.page_id, *judged(r.url)) for r in spark.read.parquet(f"{data_dir}/pages.parquet").select("page_id", "url").collect())
    assert Counter(map(tuple, queries.url_verdicts(spark, data_dir).collect())) == urls


def test_longest_url_rule_decides(spark):
    urls = {"https://a.example.org/es/1": ("example.org/es/", "block"), "http://X.ORG/": ("org/", "allow"), "http://bad.net/x?y": (None, "block"),
            "http://notbad.net/": (None, "allow"), None: (None, "allow"), "no url": (None, "allow")}
    pages = spark.createDataFrame([(u, "x") for u in urls], "url string, host string")
    got = url_filter.judge(pages, {"org/": "allow", "example.org/es/": "block"}, ["bad.net"]).collect()
    assert {r.url: (r.rule, r.verdict) for r in got} == urls


def test_revisits_take_the_latest_earlier_response(spark):
    at = lambda d, h=0: datetime(2024, 1, d, h)
    rows = [(1, "http://A.org", at(1), 200, {"ETag": "x", "Length": "9"}), (2, "http://a.org/#f", at(3), 304, {"etag": "W/x", "length": "0", "date": "d"}),
            (3, "http://a.org/", at(3), 200, {"etag": "y"}), (4, "http://a.org/", at(3, 1), 304, {"etag": "x"}), (5, "http://b.org/", at(1), 304, None), (6, None, None, 304, None)]
    captures = spark.createDataFrame(rows, "record_id long, url string, captured_at timestamp, status int, headers map<string,string>")
    got = {r.record_id: r for r in revisits.resolve_revisits(captures).collect()}
    assert {k: (r.original_id, r.outcome) for k, r in got.items()} == {2: (1, "resolved"), 4: (3, "changed"), 5: (None, "no_response"), 6: (None, "no_response")}
    assert got[2].headers == {"length": "9", "etag": "W/x", "date": "d"}


def test_base_score_matches_a_plain_count(docs):
    got = {r.doc_id: r for r in suffix_tree.score(docs, F.col("doc_id") == 5).collect()}
    texts = {}
    for i, t, _ in ROWS:
        texts.setdefault(i, []).extend([w.lower() if w.isascii() else w for w in words(t)] + ["\n"])
    known = Counter(w for i, ws in texts.items() if i != 5 for w in ws)
    for i, ws in texts.items():
        base = sum(math.log10((known[w] + 1) / (known.total() + len(known) + 1)) for w in ws)
        assert (got[i].n_tokens, got[i].n_known) == (len(ws), sum(known[w] > 0 for w in ws)) and abs(got[i].base_score - base) < 1e-6 and got[i].score < 0


def test_toxic_words_are_learned_and_located(spark):
    rows = [(i, f"some plain words number{i} " + ("you vile creature" if i % 4 == 0 else "you kind person"), int(i % 4 == 0)) for i in range(400)]
    df = spark.createDataFrame([*rows, (900, None, 0), (901, "", 0)], "doc_id long, text string, toxic int")
    field = toxicity.fit(df.where("doc_id % 5 > 0").drop("toxic"), df.select("doc_id", "toxic"))
    got = df.select("text", "toxic", toxicity.judge(F.col("text"), field).alias("j")).collect()
    assert all((r.j.score >= 0.5) == bool(r.toxic) for r in got)
    assert {r.text[s.start:s.end] for r in got for s in r.j.spans} == {"vile", "creature"}


def test_toxic_words_are_located_behind_long_capitals():
    field = toxicity.ToxicField({"vile$": 0}, np.array([9.0]))
    text = "In İstanbul you vile man said so"
    assert [toxicity.WORD.findall(text)[i] for i, _ in field.hits(text)] == ["vile"]


def test_short_toxic_words_are_found(spark):
    rows = [(i, f"some plain words number{i} " + ("you zog" if i % 4 == 0 else "you kind person"), int(i % 4 == 0)) for i in range(400)]
    df = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    field = toxicity.fit(df.where("doc_id % 5 > 0").drop("toxic"), df.select("doc_id", "toxic"))
    got = df.select("text", "toxic", toxicity.judge(F.col("text"), field).alias("j")).collect()
    assert all((r.j.score >= 0.5) == bool(r.toxic) for r in got)
    assert {r.text[s.start:s.end] for r in got for s in r.j.spans} == {"zog"}


def test_marginals_equal_all_labellings():
    field = toxicity.ToxicField({"a": 0, "b": 1}, np.array([3.0, -1.0]))
    hits = [(1, 0), (3, 1), (4, 0)]
    total, toxic = 0.0, Counter()
    for labels in np.ndindex(*[2] * 5):
        weight, before = 1.0, 0
        for i, y in enumerate(labels):
            unary = math.exp(field.weights[dict(hits)[i]]) if i in dict(hits) else field.plain
            weight, before = weight * field.step[before][y] * (unary if y else 1), y
        total += weight
        toxic.update({i: weight for i, y in enumerate(labels) if y})
    assert np.allclose(field.marginals(hits), [toxic[i] / total for i, _ in hits])
    # All documents at once give the same, also beside documents without a hit or with far ones.
    documents = [[], hits, [(0, 1)], [], [(5, 0), (500, 1), (501, 1), (502, 0)]]
    flat = np.array([h for d in documents for h in d])
    together = toxicity.Examples(np.array([len(d) for d in documents]), flat[:, 0], flat[:, 1])
    chances = together.marginals(field)
    for k, document in enumerate(documents):
        assert np.allclose(chances[together.document == k], field.marginals(document))
    assert np.allclose(together.evidence(chances)[:, 2], [max(field.marginals(d), default=0) for d in documents])
    flat = np.array(hits)
    assert np.isclose(toxicity.Examples(np.array([3]), flat[:, 0], flat[:, 1]).log_total(field), math.log(total))


def test_links_between_words_are_learned():
    def learned(positions):
        field = toxicity.ToxicField({"a": 0}, np.array([1.0]))
        toxic = np.array([k % 4 < 3 for k in range(len(positions))] * 200, int)
        examples = toxicity.Examples(np.full(200, len(positions)), np.array(positions * 200), np.zeros(200 * len(positions), int))
        examples.fit_links(field, toxic[np.lexsort((np.arange(len(toxic)) // len(positions), np.arange(len(toxic)) % len(positions)))])
        return field

    together, apart = learned([5, 6, 7, 8, 20, 21, 22, 23]), learned([5, 9, 13, 17, 21, 25, 29, 33])
    assert together.stay > 0.4 > 0.2 > apart.stay and together.enter < 0.2
    nothing = toxicity.ToxicField({}, np.zeros(0))
    toxicity.Examples(np.zeros(3, int), np.zeros(0, int), np.zeros(0, int)).fit_links(nothing, np.zeros(0, int))
    assert nothing.score(nothing.marginals([])) < 0.5
