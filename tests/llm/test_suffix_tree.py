"""Suffix-tree scores against a tree of plain dictionaries."""

import math
import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
import xxhash
from pyspark.sql import functions as F

from officina.llm import suffix_tree


class PlainTree:
    def __init__(self, texts):
        self.runs = Counter(tuple(t[i:i + n]) for t in texts for n in (1, 2, 3) for i in range(len(t) - n + 1))
        self.words = {r[0]: n for r, n in self.runs.items() if len(r) == 1}
        self.total = sum(self.words.values())
        self.runs = {r: n for r, n in self.runs.items() if n >= 5}
        self.next = {}
        for r in self.runs:
            self.next.setdefault(r[:-1], []).append(r[-1])

    def share(self, context, word):
        return self.runs[*context, word] / (self.runs[context] if context else self.total)

    def is_state(self, context):
        n, after = self.runs.get(context, 0), self.next.get(context, [])
        pairs = [(self.share(context, w), self.share(context[1:], w)) for w in after]
        rest, rest_shorter = (max(1e-12, 1 - sum(p[i] for p in pairs)) for i in (0, 1))
        return bool(after) and 2 * n * (sum(a * math.log(a / b) for a, b in pairs) + rest * math.log(rest / rest_shorter)) > 10 * (len(after) + 1)

    def chance(self, context, word):
        if not context:
            return (self.words.get(word, 0) + 1) / (self.total + len(self.words) + 1)
        shorter = self.chance(context[1:], word)
        if not self.is_state(context):
            return shorter
        n, after = self.runs[context], self.next[context]
        rest = n - sum(self.runs[*context, w] for w in after) + len(after)
        return (self.runs.get((*context, word), 0) + rest * shorter) / (n + len(after))

    def score(self, text):
        return sum(math.log10(self.chance(tuple(text[max(0, i - 2):i]), w)) for i, w in enumerate(text))


@pytest.fixture(scope="module")
def corpus():
    rng = random.Random(2)
    words, texts = "the cat sat on a mat and ate its red fish".split(), {}
    for i in range(120):
        places = [0, rng.randrange(10)]
        while len(places) < 60:  # most words follow from the two before them
            places.append((places[-1] * 3 + places[-2] // 5) % 10 if rng.random() < 0.7 else rng.randrange(10))
        texts[i] = " ".join(words[p] if rng.random() < 0.95 else f"rare{rng.randint(0, 40)}" for p in places)
    return texts | {200: None, 201: "", 202: "never seen words here"}


def test_scores_equal_a_plain_tree(spark, corpus, monkeypatch):
    monkeypatch.setattr(suffix_tree, "CHUNK_TOKENS", 500)
    docs = spark.createDataFrame(list(corpus.items()), "doc_id long, text string").withColumn("score", F.lit("x"))
    held_out = F.col("doc_id") % 5 == 2
    tokens = {i: [*(t or "").split(), "\n"] for i, t in corpus.items()}
    tree = PlainTree([t for i, t in tokens.items() if i % 5 != 2])
    assert {len(c) for c in tree.next if c and tree.is_state(c)} == {1, 2}
    got = {r.doc_id: r for r in suffix_tree.score(docs, held_out).collect()}
    for i, text in tokens.items():
        assert got[i].held_out == (i % 5 == 2) and got[i].n_tokens == len(text) and got[i].n_known == sum(w in tree.words for w in text)
        assert math.isclose(got[i].score, tree.score(text), abs_tol=1e-9), i
    assert sum(r.score for r in got.values()) > sum(r.base_score for r in got.values())
    other = {r.doc_id: r for r in suffix_tree.score(docs.repartition(11), held_out).collect()}
    assert all(math.isclose(other[i].score, got[i].score, abs_tol=1e-9) for i in got)


def test_more_text_makes_no_run_rare(spark, corpus, monkeypatch):
    filler = {1000 + i: " ".join(f"filler{(i * 40 + k) % 9000}" for k in range(40)) for i in range(1000)}
    once = {3000 + i: f"seldom{i % 8} follows{i % 8} often{i % 8}" for i in range(40)}
    texts = {i: t for i, t in (corpus | filler | once).items() if t}
    tree = PlainTree([[*t.split(), "\n"] for t in texts.values()])
    assert tree.runs["seldom1", "follows1"] == 5 and tree.is_state(("seldom1",))
    docs = spark.createDataFrame(list(texts.items()), "doc_id long, text string")
    for share in (500, 5):  # which runs are common must not matter
        monkeypatch.setattr(suffix_tree, "COMMON_SHARE", share)
        got = {r.doc_id: r.score for r in suffix_tree.score(docs, F.lit(False)).collect()}
        assert all(math.isclose(got[i], tree.score([*texts[i].split(), "\n"]), abs_tol=1e-9) for i in [*once, *[*texts][::9]])


def test_chances_of_all_next_words_add_up_to_one(corpus):
    tree = PlainTree([[*(t or "").split(), "\n"] for t in corpus.values()])
    for context in [c for c in tree.next if c and tree.is_state(c)]:
        assert math.isclose(sum(tree.chance(context, w) for w in [*tree.words, "unseen"]), 1)


def test_equal_words_are_hashed_once(monkeypatch):
    texts, hashed, digest = ["a rose is a Rose is a rose", "is it", None], [], xxhash.xxh64_intdigest
    monkeypatch.setattr(xxhash, "xxh64_intdigest", lambda word, seed: hashed.append(word) or digest(word, seed))
    [(_, words, starts)] = suffix_tree.chunks(pa.array(texts, pa.binary()))
    keys, before = suffix_tree.run_keys(words, starts, np.array([], np.int64))
    assert sorted(hashed) == [b"\n", b"a", b"is", b"it", b"rose"]
    assert list(before) == [*range(9), *range(3), 0]
    assert len({*keys[0]}) == 5 and keys[1][1] == keys[1][4] == keys[1][7] != keys[1][2] and keys[2][2] == keys[2][5] != keys[2][3]


def test_words_end_at_spaces_and_texts(monkeypatch):
    monkeypatch.setattr(suffix_tree, "CHUNK_TOKENS", 4)
    # Separators and odd bytes made up for the test.
    texts = [b"end", b"Start\x0b\x0cb", None, b"", b" \t\r\n ", b"\x00 \x08x\x0e \x1c\x85\xa0Y", "É ÉA ".encode(), b"last" * 30, b"z\nz"]
    got = []
    for first, words, starts in suffix_tree.chunks(pa.array(texts, pa.binary())):
        assert first == len(got)
        got += [part.tolist() for part in np.split(np.array(words.to_pylist(), object), starts[1:])]
    assert got == [[*(t or b"").lower().split(), b"\n"] for t in texts]
