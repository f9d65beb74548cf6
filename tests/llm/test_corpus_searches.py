"""Personal data, spelling variants and hard negatives against plain Python."""

import math
import random
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from officina.llm import hard_negatives, personal_data, queries, spelling

BASE = {"email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
        "card": r"[0-9]([\x20-]?[0-9])+", "phone": r"\+[0-9][\x20().0-9-]+[0-9]"}


def base_spans(text):
    found = []
    for kind, pattern in BASE.items():
        for m in re.finditer(pattern, text or ""):
            digits = re.sub("[^0-9]", "", m[0])
            if kind == "email" or kind == "ip" and all(int(p) < 256 for p in m[0].split(".")) or kind == "phone" and 10 <= len(digits) <= 15 \
                    or kind == "card" and 14 <= len(digits) <= 19 and sum(sum(map(int, str(int(d) * (1 + i % 2)))) for i, d in enumerate(digits[::-1])) % 10 == 0:
                found.append((kind, *m.span()))
    return sorted(found, key=lambda x: (x[1], list(BASE).index(x[0])))


def base_found(text):
    return [s for s in personal_data.personal_data(text, personal_data.anchors()) if s[0] in BASE]


def test_anchors_find_what_the_patterns_find():
    letters = random.Random(5)
    for _ in range(20_000):
        text = "".join(letters.choices("ab1234567890255..@@++-- ()%é", k=letters.randint(0, 40)))
        assert base_found(text) == base_spans(text), text


def test_personal_data_of_a_whole_table(spark, data_dir):
    texts = {r.doc_id: r.text for r in spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text").collect()}
    got = queries.personal_data_spans(spark, data_dir).collect()
    assert len(got) == spark.read.parquet(f"{data_dir}/documents.parquet").count()
    for r in got:
        want = base_spans(texts[r.doc_id])
        assert [s for s in r.spans.split(",") if s.split(":")[0] in BASE] == [":".join(map(str, s)) for s in want]
        assert (r.n_email, r.n_ip, r.n_card, r.n_phone) == tuple(sum(s[0] == k for s in want) for k in BASE)


@pytest.mark.parametrize("text, kind, value", [  # all made up
    ("write to jürgen@müller.example now", "address", "jürgen@müller.example"),
    ("+1 (578) 555-6437 4918187128635271 end", "telephone", "+1 (578) 555-6437"),
    ("+1 (578) 555-6437 4918187128635271 end", "account", "4918187128635271"),
    ("pay DE89 3704 0044 0532 0130 00 today", "account", "DE89 3704 0044 0532 0130 00"),
    ("SSN: 123-45-6789.", "account", "123-45-6789"),
    ("see ftp://anna:pw@files.example/x", "login", "anna:pw"),
])
def test_parsers_add_what_the_patterns_miss(text, kind, value):
    assert (kind, value) in [(k, text[a:b]) for k, a, b in personal_data.personal_data(text, personal_data.anchors())]


def test_plain_text_and_long_rows_of_anchors():
    assert base_found(None) == base_found("") == []
    assert personal_data.personal_data("In 2024, 12 of 30 accounts rose by 3.5 % (see p. 4-5) @ 10 + 2.", personal_data.anchors()) == []
    assert len(base_found("1.1.1.1." * 50_000)) == 50_000


def near(a, b):
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    a, b = sorted((a, b), key=len)
    return len(b) == len(a) + 1 and any(b[:i] + b[i + 1:] == a for i in range(len(b)))


def test_spelling_variants_equal_all_pairs(spark):
    letters = random.Random(3)
    stems = ["".join(letters.choices("abcé", k=letters.randint(6, 9))) for _ in range(60)]
    words = [*stems, *(s[:i] + letters.choice("abcé") + s[i + k:] for s in stems for k in (0, 1) for i in range(0, 6, 2)), *(s[1:] for s in stems)]
    counts = Counter({w: 0 for w in words if len(w) >= 6})
    rows = []
    for i, w in enumerate(counts):
        counts[w] = letters.choice([4, 5, 6, 25, 30, 130, 650])
        rows += [(i, " ".join([w.capitalize() if w[0] != "é" else w] + ["short"] + [w] * (counts[w] - 1)) + "."), (i, None), (i, "")]
    docs = spark.createDataFrame(rows, "doc_id long, text string").withColumn("n", F.lit("x"))
    counts = {w: n for w, n in counts.items() if n >= 5}
    got = {r.word: r for r in spelling.spelling_variants(docs).collect()}
    assert set(got) == set(counts)
    forms = {}
    for w, n in counts.items():
        others = sorted((x for x in counts if near(w, x)), key=lambda x: (-counts[x], x.encode()))
        forms[w] = others[0] if others and counts[others[0]] >= 5 * n else None
        assert (got[w].n, got[w].n_near, got[w].form, got[w].form_n) == (n, len(others), forms[w], counts.get(forms[w])), w
    assert max(counts.values()) == 650 and any(forms[f] for f in forms.values() if f)  # some chains have two forms
    for w in counts:
        root = w
        while forms[root]:
            root = forms[root]
        assert got[w].root == root
    assert spelling.spelling_variants(docs.limit(0)).collect() == []


def mined(rows, anchor):
    """The negatives by comparing each anchor with every row."""
    vectors = {}
    for i, label, v in rows:
        if None not in (i, label, v) and all(x is not None and math.isfinite(x) for x in v):
            row = (label, [math.floor(256 * x) for x in v])
            vectors[i] = min(row, vectors.get(i, row))
    for a in filter(anchor, vectors):
        label, query = vectors[a]
        ranked = sorted((-int(np.dot(query, v)), i, other == label) for i, (other, v) in vectors.items() if i != a)
        for s, p, _ in [r for r in ranked if r[2]][:5]:
            inside = [(t, i) for t, i, same in ranked if not same and 30 * -s <= 100 * -t <= 90 * -s][:10]
            yield from ((a, p, k, i, -s, -t) for k, (t, i) in enumerate(inside, 1))


@pytest.mark.parametrize("block", [16, 2048])
def test_hard_negatives_equal_a_full_search(spark, monkeypatch, block):
    monkeypatch.setattr(hard_negatives, "BLOCK_ROWS", block)
    monkeypatch.setattr(hard_negatives, "BLOCK_SEARCHES", block)
    rng = np.random.default_rng(7)
    centres = rng.normal(size=(6, 5))
    rows = [(i, int(rng.integers(3)), (centres[i % 6] + rng.normal(size=5) * (0.02 if i % 2 else 0.6)).tolist()) for i in range(150)]
    rows += [(200 + i, i % 3, [0.5] * 5) for i in range(30)]  # one vector many times
    rows += [(300, None, [1.0] * 5), (301, 1, None), (302, 1, [1.0, None, 1.0, 1.0, 1.0]), (303, 1, [math.nan] * 5), (304, 1, [math.inf] * 5),
             (None, 1, [1.0] * 5), (10, 2, [0.1] * 5), rows[20], (400, 9, [0.0] * 5)]
    vectors = spark.createDataFrame(rows, "vec_id long, label int, embedding array<float>").withColumn("id", F.lit("x"))
    rows = [(i, label, None if v is None else [None if x is None else float(np.float32(x)) for x in v]) for i, label, v in rows]
    got = hard_negatives.hard_negatives(vectors, F.col("vec_id") % 10 == 0)
    assert sorted(map(tuple, got.collect())) == sorted(mined(rows, lambda i: i % 10 == 0))
    assert hard_negatives.hard_negatives(vectors.limit(0), F.col("vec_id") % 10 == 0).collect() == []
