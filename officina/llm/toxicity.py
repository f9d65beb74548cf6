"""Toxic spans and document scores from a linear-chain conditional random field.

Labels say only which documents are toxic. Words, and beginnings of words,
that occur far more often in toxic documents mark the tokens that the field
is trained on; more specific forms that clean documents use too get weights
of their own. Each token is clean or toxic. Tokens without a weighted form
all have the same potentials, so runs of them are passed in one step with a
power of one matrix, which keeps forward-backward exact and quick. A
document's score follows from the marginals of its toxic tokens.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from officina.llm.text import labelled_sample

WORD = re.compile(r"\w+")
SHORTEST, LONGEST = 4, 8
MAX_FORMS = 20_000
LEAST_DOCUMENTS = 5
LEAST_LOG_RATIO = 2.0
FAR = 64  # powers of the background matrix beyond this one no longer differ

Hit = tuple[int, int]  # position of the word and its form


def lower_words(text: str) -> list[str]:
    """The lower-case words, as many as ``text`` has. Some capitals become two
    characters, which would part a word if the whole text were lower-cased."""
    lower = text.lower()
    return WORD.findall(lower) if len(lower) == len(text) else [w.lower() for w in WORD.findall(text)]


def forms(word: str) -> Iterator[str]:
    """The whole word, then its beginnings, longest first. Only beginnings
    have a least length."""
    yield word + "$"
    for n in range(min(LONGEST, len(word)), SHORTEST - 1, -1):
        yield word[:n]


@dataclass
class ToxicField:
    ids: dict[str, int]
    weights: np.ndarray
    # Where training starts from:
    stay: float = 0.2     # chance that a toxic token follows a toxic one
    enter: float = 0.005  # and that one follows a clean one
    plain: float = 0.05   # potential of a toxic token without a weighted form
    scale: tuple[float, ...] = (-5.0, 0.0, 0.0)

    def __post_init__(self) -> None:
        self.heads = {f[:SHORTEST] for f in self.ids}
        self.link(self.stay, self.enter, self.plain)

    def link(self, stay: float, enter: float, plain: float) -> None:
        """Sets what neighbouring tokens have to do with each other."""
        self.stay, self.enter, self.plain = stay, enter, plain
        self.step = np.array([[1 - enter, enter], [1 - stay, stay]])
        power, self.gaps = np.eye(2), []
        for _ in range(FAR + 1):
            self.gaps.append((power @ self.step).tolist())
            power = power @ self.step @ np.diag([1.0, plain])

    def hits(self, text: str) -> list[Hit]:
        found = []
        for i, word in enumerate(lower_words(text)):
            if (word + "$")[:SHORTEST] in self.heads:
                form = next((f for f in forms(word) if f in self.ids), None)
                if form:
                    found.append((i, self.ids[form]))
        return found

    def marginals(self, hits: list[Hit]) -> list[float]:
        """The chance that each hit is toxic, by forward-backward."""
        moves = [self.gaps[min(b - a - 1, FAR)] for a, b in zip([-1, *(i for i, _ in hits)], (i for i, _ in hits))]
        toxic = [math.exp(min(30.0, max(-30.0, self.weights[f]))) for _, f in hits]
        forward, a, b = [], 1.0, 0.0
        for m, t in zip(moves, toxic):
            a, b = a * m[0][0] + b * m[1][0], (a * m[0][1] + b * m[1][1]) * t
            a, b = a / (a + b), b / (a + b)
            forward.append((a, b))
        out, c, d = [], 1.0, 1.0
        for k in range(len(hits) - 1, -1, -1):
            a, b = forward[k]
            out.append(b * d / (a * c + b * d))
            m, t = moves[k], toxic[k]
            c, d = m[0][0] * c + m[0][1] * t * d, m[1][0] * c + m[1][1] * t * d
            c, d = c / (c + d), d / (c + d)
        return out[::-1]

    def score(self, chances: list[float]) -> float:
        evidence = 1.0, math.log1p(sum(chances)), max(chances, default=0.0)
        x = sum(a * b for a, b in zip(self.scale, evidence))
        return 1 / (1 + math.exp(-min(30.0, max(-30.0, x))))


class Examples:
    """The hits of all training documents, laid out so that forward-backward
    takes one step in every document at once: first hits, then second hits,
    and so on, longest documents first."""

    def __init__(self, counts: np.ndarray, positions: np.ndarray, forms: np.ndarray) -> None:
        self.documents = len(counts)
        document = np.repeat(np.arange(len(counts)), counts)
        nth = np.arange(len(positions)) - np.repeat(np.cumsum(counts) - counts, counts)
        gaps = positions - np.where(nth > 0, np.roll(positions, 1), -1) - 1
        place = np.argsort(np.argsort(-counts, kind="stable"))
        # A document keeps its place in every step, so the first n states are those with an nth hit.
        order = np.lexsort((place[document], nth))
        self.document, self.forms, self.gaps = document[order], forms[order], np.minimum(gaps, FAR)[order]
        widths = np.bincount(nth)
        self.steps = [(int(w), slice(int(e - w), int(e))) for w, e in zip(widths, np.cumsum(widths))]

    def fit_links(self, field: ToxicField, toxic: np.ndarray) -> None:
        """Moves the field's links by gradient ascent on the likelihood of the
        labels: ``toxic`` hits, and clean words between all hits."""
        before, state = np.zeros(len(toxic), int), np.zeros(self.documents, int)
        for n, step in self.steps:
            before[step] = state[:n]
            state[:n] = toxic[step]
        # The labelled way over a gap: clean words, if there are any.
        ways, taken = np.unique(np.column_stack([self.gaps, before, toxic]), axis=0, return_counts=True)
        gaps, first, last = ways.T
        between = gaps > 0

        def likelihood(links: np.ndarray) -> float:
            field.link(*(1 / (1 + np.exp(-links))))
            log = np.log(field.step)
            labelled = np.where(between, log[first, 0] + (gaps - 1) * log[0, 0] + log[0, last], log[first, last])
            return taken @ labelled - self.log_total(field) - 0.05 * links @ links

        odds = np.array([field.stay, field.enter, field.plain])
        links, squares, width = np.log(odds / (1 - odds)), np.full(3, 1e-6), 1e-3
        for _ in range(10):
            slope = np.array([likelihood(links + d) - likelihood(links - d) for d in width * np.eye(3)]) / (2 * width)
            squares += slope ** 2
            links = links + slope / np.sqrt(squares)
        likelihood(links)

    def log_total(self, field: ToxicField) -> float:
        """The logarithm of the sum over all labellings of all documents."""
        return self._forward(field)[1]

    def _potentials(self, field: ToxicField) -> np.ndarray:
        return np.column_stack([np.ones(len(self.forms)), np.exp(np.clip(field.weights[self.forms], -30, 30))])

    def _forward(self, field: ToxicField) -> tuple[np.ndarray, float]:
        moves, potentials = np.array(field.gaps), self._potentials(field)
        forward, state, total = np.empty_like(potentials), np.tile([1.0, 0.0], (self.documents, 1)), 0.0
        for n, step in self.steps:
            reached = np.einsum("ni,nij->nj", state[:n], moves[self.gaps[step]]) * potentials[step]
            sums = reached.sum(1, keepdims=True)
            state[:n] = forward[step] = reached / sums
            total += float(np.log(sums).sum())
        return forward, total

    def marginals(self, field: ToxicField) -> np.ndarray:
        """The same chances as ``ToxicField.marginals``, for all documents."""
        moves, potentials, (forward, _) = np.array(field.gaps), self._potentials(field), self._forward(field)
        chances, state = np.empty(len(self.forms)), np.ones((self.documents, 2))
        for n, step in reversed(self.steps):
            both = forward[step] * state[:n]
            chances[step] = both[:, 1] / both.sum(1)
            reached = np.einsum("nij,nj->ni", moves[self.gaps[step]], potentials[step] * state[:n])
            state[:n] = reached / reached.sum(1, keepdims=True)
        return chances

    def evidence(self, chances: np.ndarray) -> np.ndarray:
        top = np.zeros(self.documents)
        np.maximum.at(top, self.document, chances)
        total = np.bincount(self.document, chances, self.documents)
        return np.column_stack([np.ones(self.documents), np.log1p(total), top])


def _form_counts(sample: DataFrame) -> DataFrame:
    """In how many toxic and clean documents each form occurs."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found: dict[bool, Counter] = {True: Counter(), False: Counter()}
            for text, toxic in zip(*(c.to_pylist() for c in batch.columns)):
                found[toxic].update({f for w in set(lower_words(text or "")) for f in forms(w)})
            for toxic, counts in found.items():
                yield pa.RecordBatch.from_arrays([pa.array(list(counts), pa.string()), pa.array([toxic] * len(counts)), pa.array(list(counts.values()), pa.int64())], ["form", "toxic", "n"])

    counted = sample.select("text", (F.col("toxic") == 1).alias("toxic")).mapInArrow(run, "form string, toxic boolean, n long")
    return counted.groupBy("form").agg(*[F.sum(F.when(F.col("toxic") == t, F.col("n")).otherwise(0)).alias(n) for t, n in ((True, "a"), (False, "z"))]).where(F.col("a") + F.col("z") >= LEAST_DOCUMENTS)


def fit(documents: DataFrame, labels: DataFrame, max_rows: int = 20_000) -> ToxicField:
    """Fits the field on at most ``max_rows`` labelled documents. Without any,
    or with one class only, no text scores as toxic."""
    sample = labelled_sample(documents.select("doc_id", "text"), labels, "toxic", max_rows).checkpoint()
    sizes = {r["toxic"]: r["count"] for r in sample.groupBy("toxic").count().collect()}
    toxic, clean = sizes.get(1, 0), sizes.get(0, 0)
    if not toxic or not clean:
        return ToxicField({}, np.zeros(0))
    counts = _form_counts(sample).withColumn("ratio", F.log((F.col("a") + 0.5) / (toxic + 1)) - F.log((F.col("z") + 0.5) / (clean + 1))).checkpoint()
    strong = counts.where((F.col("ratio") >= LEAST_LOG_RATIO) & (F.col("a") >= LEAST_DOCUMENTS)).orderBy(F.desc(F.col("a") * F.col("ratio")), "form").limit(MAX_FORMS // 10)
    heads = strong.select(F.substring("form", 1, SHORTEST).alias("head")).distinct()
    rows = counts.withColumn("head", F.substring("form", 1, SHORTEST)).join(F.broadcast(heads), "head").orderBy(F.desc(F.col("a") + F.col("z")), "form").limit(MAX_FORMS).collect()
    ratios = np.array([r["ratio"] for r in rows])
    field = ToxicField({r["form"]: i for i, r in enumerate(rows)}, ratios + 3.0)

    def found(texts: pa.Array) -> pa.Array:
        return pa.array([[x for hit in field.hits(t or "") for x in hit] for t in texts.to_pylist()], pa.list_(pa.int32()))

    learned = sample.select(F.arrow_udf(found, "array<int>")("text").alias("hits"), "toxic").toArrow()
    hits = np.concatenate([c.flatten().to_numpy() for c in learned["hits"].chunks]).astype(np.int64).reshape(-1, 2)
    counts = pc.list_value_length(learned["hits"]).to_numpy().astype(np.int64) // 2
    marked = learned["toxic"].to_numpy() == 1
    examples = Examples(counts, hits[:, 0], hits[:, 1])
    expected = marked[examples.document] & (ratios[examples.forms] >= LEAST_LOG_RATIO)
    # Gradient ascent: labels less marginals, with steps that shrink by form.
    squares = np.full(len(rows), 1e-6)
    for _ in range(10):
        slope = np.bincount(examples.forms, expected - examples.marginals(field), len(rows)) - 0.1 * field.weights
        squares += slope ** 2
        field.weights = field.weights + slope / np.sqrt(squares)
    examples.fit_links(field, expected.astype(int))
    x, y = examples.evidence(examples.marginals(field)), marked.astype(float)
    scale = np.zeros(3)
    for _ in range(25):  # logistic regression by Newton's method
        p = 1 / (1 + np.exp(-np.clip(x @ scale, -30, 30)))
        scale += np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x + 0.1 * np.eye(3), x.T @ (y - p) - 0.1 * scale)
    field.scale = tuple(scale.tolist())
    return field


def judge(text: Column, field: ToxicField) -> Column:
    """``score`` (0 to 1) and ``spans``: start and end of each toxic word in
    code points. Null and empty texts are scored like texts without a hit."""
    def run(texts: pa.Array) -> pa.Array:
        out = []
        for t in texts.to_pylist():
            hits = field.hits(t or "")
            chances = field.marginals(hits)
            toxic = {i for (i, _), chance in zip(hits, chances) if chance >= 0.5}
            spans = [{"start": m.start(), "end": m.end()} for i, m in enumerate(WORD.finditer(t)) if i in toxic] if toxic else []
            out.append({"score": field.score(chances), "spans": spans})
        span = pa.struct([("start", pa.int32()), ("end", pa.int32())])
        return pa.array(out, pa.struct([("score", pa.float64()), ("spans", pa.list_(span))]))

    return F.arrow_udf(run, "struct<score:double,spans:array<struct<start:int,end:int>>>")(text)
