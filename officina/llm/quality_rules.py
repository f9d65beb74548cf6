"""Quality rules: base checks and a decision list learned from labels.

The list is learned by sequential covering. A rule is a conjunction of
thresholds on text statistics that marks bad documents. It grows condition
by condition on one part of the labelled documents and is pruned on the
other part; the documents it covers are then set aside and the next rule is
learned. The learned list becomes one ordered conditional expression that
Spark evaluates on every document.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from officina.llm import text as T

REPEAT_WIDTH = 8
SYMBOLS = "[#*$%&|<>]"

# Shares and means the rules may test, from the measured statistics.
FEATURES = {
    "symbol_share": "n_symbols / greatest(word_chars, 1)",
    "upper_share": "n_upper / greatest(word_chars, 1)",
    "shout_share": "n_marks / greatest(n_words, 1)",
    "duplicate_lines": "n_dup_lines / greatest(n_lines, 1)",
    "repeat_share": "n_repeat_words / greatest(n_words, 1)",
    "echo_share": "n_echoes / greatest(n_words, 1)",
    "word_length": "word_chars / greatest(n_words, 1)",
}


@dataclass(frozen=True)
class Condition:
    feature: str
    above: bool
    threshold: float

    def column(self) -> Column:
        value = F.expr(FEATURES[self.feature])
        return value > self.threshold if self.above else value <= self.threshold

    def __str__(self) -> str:
        return f"{self.feature} {'>' if self.above else '<='} {self.threshold:.4g}"


Rule = tuple[Condition, ...]


def repeated_words(words: Column) -> Column:
    """How many words lie in a run of eight that the text holds twice or more."""
    def covered(hashes: Column) -> Column:
        placed = F.sort_array(F.transform(hashes, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
        again = T.bound(placed, lambda s: F.filter(
            s, lambda x, k: F.coalesce((F.get(s, k - 1)["h"] == x["h"]) | (F.get(s, k + 1)["h"] == x["h"]),
                                       F.get(s, k - 1)["h"] == x["h"], F.get(s, k + 1)["h"] == x["h"], F.lit(False))))
        starts = F.sort_array(F.transform(again, lambda x: x["i"]))
        return F.aggregate(
            starts, F.struct(F.lit(0).alias("n"), F.lit(0).alias("end")),
            lambda a, i: F.struct((a["n"] + i + REPEAT_WIDTH - F.greatest(a["end"], i)).alias("n"), (i + REPEAT_WIDTH).alias("end")),
            lambda a: a["n"])

    # Most texts repeat nothing, and the distinct hashes tell so without a sort.
    return T.bound(T.window_hashes(words, REPEAT_WIDTH), lambda h: F.when(F.size(F.array_distinct(h)) == F.size(h), 0).otherwise(covered(h)))


def text_statistics(documents: DataFrame) -> DataFrame:
    """Adds counts over the whole text: words, their characters, symbols,
    upper-case letters, exclamation marks, lines, repeated lines, words in
    repeated runs, and words equal to the one before. A null text counts as
    empty."""
    text = T.text_or_empty("text")
    lines = F.filter(F.split(text, "\n"), lambda line: F.btrim(line, F.lit(T.SPACES)) != "")
    counts = ["n_words", "word_chars", "n_symbols", "n_upper", "n_marks", "n_lines", "n_dup_lines", "n_repeat_words", "n_echoes"]
    by_words = T.bound(T.words(text), lambda w: F.struct(F.size(w).alias("n_words"), repeated_words(w).alias("n_repeat_words"),
                                                             F.size(F.filter(w, lambda x, i: x == F.get(w, i - 1))).alias("n_echoes")))
    by_lines = T.bound(lines, lambda x: F.struct(F.size(x).alias("n_lines"), (F.size(x) - F.size(F.array_distinct(x))).alias("n_dup_lines")))
    measured = documents.drop(*counts).withColumns({
        "_w": by_words,
        "_l": by_lines,
        "word_chars": F.length(text) - T.n_matches(text, T.SPACE_PATTERN),
        "n_symbols": T.n_matches(text, SYMBOLS),
        "n_upper": T.n_matches(text, r"\p{Lu}"),
        "n_marks": T.n_matches(text, "!"),
    })
    return measured.withColumns({
        **{c: F.col(f"_w.{c}").cast("long") for c in ("n_words", "n_repeat_words", "n_echoes")},
        **{c: F.col(f"_l.{c}").cast("long") for c in ("n_lines", "n_dup_lines")},
    }).drop("_w", "_l")


def base_failed() -> Column:
    """Too short to judge, or mostly made of repeated passages."""
    return (F.col("n_words") < 20) | (100 * F.col("n_repeat_words") > 30 * F.col("n_words"))


# --- learning ---------------------------------------------------------------

# A cell stands for the labelled documents whose features fall into the same
# bins: (bins, bad and good documents to grow on, bad and good ones to prune on).
Cell = tuple[tuple[int, ...], tuple[int, int, int, int]]


def labelled_cells(measured: DataFrame, quantiles: int = 8) -> tuple[dict[str, list[float]], list[Cell]]:
    """Thresholds for each feature and the counts of labelled documents per
    cell. Thresholds lie halfway between neighbouring quantiles of the bad and
    the good documents, so they keep a distance from either."""
    names = list(FEATURES)
    points = [i / quantiles for i in range(quantiles)] + [0.98, 1.0]
    rows = measured.groupBy("quality").agg(*[F.percentile_approx(F.expr(FEATURES[f]), points, 10_000).alias(f) for f in names]).collect()
    seen = {f: sorted({float(x) for r in rows for x in (r[f] or []) if x is not None}) for f in names}
    cuts = {f: [(a + b) / 2 for a, b in zip(seen[f], seen[f][1:])] for f in names}
    bins = [sum((F.when(F.expr(FEATURES[f]) > c, 1).otherwise(0) for c in cuts[f]), F.lit(0)).alias(f) for f in names]
    part = F.pmod(F.xxhash64("doc_id", F.lit("prune")), F.lit(3)) == 0
    bad = F.col("quality") == 0
    counted = measured.select(*bins, part.alias("_p"), bad.alias("_bad")).groupBy(*names).agg(
        *[F.count_if(x) for x in (~F.col("_p") & F.col("_bad"), ~F.col("_p") & ~F.col("_bad"), F.col("_p") & F.col("_bad"), F.col("_p") & ~F.col("_bad"))])
    return cuts, [(tuple(r[: len(names)]), tuple(r[len(names):])) for r in counted.collect()]


def learn_rules(cuts: dict[str, list[float]], cells: list[Cell], min_precision: float = 0.95, min_bad: int = 5, max_conditions: int = 4) -> list[Rule]:
    """Sequential covering over the cells; the rules mark bad documents.

    A rule is kept if at least ``min_bad`` documents it covers are bad and
    they make up ``min_precision`` of those it covers. Learning ends with the
    first rule that does not reach this. Ties go to the earlier feature and
    the lower threshold, so the same counts always give the same list.
    """
    names = list(FEATURES)

    def covers(c: Condition, bins: tuple[int, ...]) -> bool:
        return (bins[names.index(c.feature)] > cuts[c.feature].index(c.threshold)) == c.above

    def counts(rule: Rule, of: list[Cell]) -> list[int]:
        inside = [n for bins, n in of if all(covers(c, bins) for c in rule)]
        return [sum(n[k] for n in inside) for k in range(4)]

    def worth(bad: int, good: int) -> float:
        return (bad + 0.5) / (bad + good + 1)

    def grown(of: list[Cell]) -> Rule:
        rule: Rule = ()
        left = of
        while len(rule) < max_conditions:
            bad, good = (sum(n[k] for _, n in left) for k in (0, 1))
            if not bad or not good:
                break
            best, gain = None, 1e-9
            for f, name in enumerate(names):
                by_bin: dict[int, list[int]] = {}
                for bins, n in left:
                    held = by_bin.setdefault(bins[f], [0, 0])
                    held[0] += n[0]
                    held[1] += n[1]
                for k, cut in enumerate(cuts[name]):
                    b = sum(v[0] for x, v in by_bin.items() if x > k)
                    g = sum(v[1] for x, v in by_bin.items() if x > k)
                    for above, (p, q) in ((True, (b, g)), (False, (bad - b, good - g))):
                        found = p * (worth(p, q) - worth(bad, good))
                        if p and found > gain:
                            best, gain = Condition(name, above, cut), found
            if best is None:
                break
            rule += (best,)
            left = [c for c in left if covers(best, c[0])]
        return rule

    rules: list[Rule] = []
    left = cells
    while rule := grown(left):
        # Pruning drops final conditions while that doesn't lower the worth on the other part.
        options = [rule[:k] for k in range(len(rule), 0, -1)]
        rule = max(options, key=lambda r: (worth(*counts(r, left)[2:]), -len(r)))
        grow_bad, grow_good, prune_bad, prune_good = counts(rule, left)
        bad, good = grow_bad + prune_bad, grow_good + prune_good
        if bad < min_bad or bad < min_precision * (bad + good):
            break
        rules.append(rule)
        left = [c for c in left if not all(covers(x, c[0]) for x in rule)]
    return rules


def fit_rules(documents: DataFrame, labels: DataFrame, max_rows: int = 20_000) -> list[Rule]:
    """Learns the decision list from at most ``max_rows`` labelled documents,
    of which those that fail the base checks need no rule. Without labels the
    list is empty and every document passes it."""
    measured = text_statistics(T.labelled_sample(documents.select("doc_id", "text"), labels, "quality", max_rows)).drop("text")
    cuts, cells = labelled_cells(measured.where(~base_failed()).checkpoint())
    return learn_rules(cuts, cells)


def verdict(rules: list[Rule]) -> Column:
    """The text of the first rule that a document falls under, null if none does."""
    chosen = F.lit(None).cast("string")
    for rule in reversed(rules):
        holds = rule[0].column()
        for condition in rule[1:]:
            holds = holds & condition.column()
        chosen = F.when(holds, F.lit(" and ".join(map(str, rule)))).otherwise(chosen)
    return chosen


def judge(documents: DataFrame, rules: list[Rule]) -> DataFrame:
    """Adds the text statistics, ``base_failed``, the ``rule`` that rejects a
    document and ``kept``. Columns of these names are replaced; all others,
    and repeated rows, stay as they are."""
    judged = text_statistics(documents.drop("base_failed", "rule", "kept"))
    return judged.withColumns({"base_failed": base_failed(), "rule": verdict(rules)}).withColumn(
        "kept", ~F.col("base_failed") & F.col("rule").isNull())
