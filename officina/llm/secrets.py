"""Secret scans: known shapes of credentials, and values assigned to names
that sound sensitive.

Base patterns find assignments to a few well-known names, access-key ids and
long hexadecimal strings. Beyond them, assignments in source code and
configuration files are read as pairs of a name and an expression. Constants
are carried forward to where they are used, and the literals that reach a
sensitive name are scored by that name and by how random they look. Under the
most sensitive names any quoted literal counts, so that passphrases and
passwords of letters alone are found too.
"""

from __future__ import annotations

import math
import re
from collections import Counter

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Kind, pattern, group that holds the value, least length of the value.
BASE = (
    ("assign", re.compile(r"""(?ai:(?:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?)([A-Za-z0-9+/_.=-]+)"""), 1, 8),
    ("access", re.compile(r"AKIA[A-Z0-9]+"), 0, 16),
    ("hex", re.compile(r"[0-9a-f]{32,}"), 0, 32),
)
KINDS = ("assign", "access", "hex", "literal")

TERM = r"""(?:\"""(?:[^"\\]|\\.|"(?!""))*+\"""|'''(?:[^'\\]|\\.|'(?!''))*+'''|"(?:[^"\\\n]|\\.)*+"|'(?:[^'\\\n]|\\.)*+'|[^\s"'+;,(){}\[\]<>=:#]+)"""
# A value may be an argument, and a quoted one may stand on the line below its name.
CALLED = r"(?:[A-Za-z_][\w.]{0,99}\([ \t]*){0,3}"
SUM = rf"""(?:\\?\r?\n[ \t]*(?=["']))?({CALLED}{TERM}(?:\)*[ \t]*\+[ \t]*{CALLED}{TERM})*)"""
TYPED = r":[ \t]*[A-Za-z_][\w.]{0,99}(?:[\[<][\w., ]{0,99}[\]>])?[ \t]*=(?![=>])"
ASSIGNMENT = re.compile(rf"""(?s)(?<![\w.-])(["']?)([A-Za-z_][\w.-]{{0,99}})\1\]?[ \t]*(?:{TYPED}|:=|=>|=(?!=)|:)[ \t]*{SUM}""")
DEFINITION = re.compile(rf"""(?s)#[ \t]*(define)[ \t]+([A-Za-z_]\w{{0,99}})[ \t]+{SUM}""")
ONE_TERM = re.compile(rf"(?s){TERM}")
# Functions that take the name of a value, not the value.
LOOKUP = re.compile(r"(?i)get|env|read|load|fetch|find|look|input|prompt|vault|param|config|setting")

# Parts of a name and how strongly they say that its value is a secret.
NAME_WEIGHTS = {
    "password": 1.0, "passwd": 1.0, "pwd": 1.0, "passphrase": 1.0, "secret": 1.0, "apikey": 1.0, "privatekey": 1.0,
    "accesskey": 0.9, "secretkey": 1.0, "token": 0.9, "credential": 0.9, "credentials": 0.9, "bearer": 0.9,
    "auth": 0.7, "authorization": 0.7, "signature": 0.6, "key": 0.6, "salt": 0.6, "pass": 0.8,
}
PLACEHOLDER = re.compile(r"(?i)^(?:x+|\*+|\.+|-+|\[.*\])$|changeme|example|placeholder|your[_-]|<.*>|\$\{|\{\{|%\(")
THRESHOLD = 0.5
SURE_NAME = 0.8  # from this weight on, quoted literals need not look random
PHRASE_NAME = re.compile(r"(?i)pass|pwd")  # values of other names have no spaces
SHORTEST = 8


def name_weight(name: str) -> float:
    parts = [p.lower() for p in re.findall(r"[A-Z]+(?![a-z])|[A-Z]?[a-z]+", name)]
    return max((NAME_WEIGHTS.get(p, 0.0) for p in [*parts, *(a + b for a, b in zip(parts, parts[1:]))]), default=0.0)


def randomness(value: str) -> float:
    """0 for short values, placeholders and plain words, up to 1 for random strings."""
    if len(value) < SHORTEST or PLACEHOLDER.search(value) or re.search(r"\s", value):
        return 0.0
    kinds = sum(bool(re.search(p, value)) for p in ("[a-z]", "[A-Z]", "[0-9]", "[^A-Za-z0-9]"))
    entropy = -sum(n / len(value) * math.log2(n / len(value)) for n in Counter(value).values())
    return min(1.0, entropy / 3.5) if kinds > 1 and re.search("[0-9]", value) else 0.0


def literals(value: list) -> tuple[list[tuple[int, int]], bool]:
    """The spans a value is built from, each once and in order, and whether
    some of it is known as a secret."""
    spans: dict[tuple[int, int], None] = {}
    seen, waiting, known = set(), [value], False
    while waiting:
        part = waiting.pop()
        if part is None:
            known = True
        elif isinstance(part, tuple):
            spans[part] = None
        elif id(part) not in seen:
            seen.add(id(part))
            waiting.extend(reversed(part))
    return list(spans), known


def assigned_secrets(text: str) -> set[tuple[int, int]]:
    """Spans of the literals that reach a sensitive name."""
    # A value lists spans and, by reference, the values of constants. None stands for spans that were found.
    constants: dict[str, list] = {}
    found: set[tuple[int, int]] = set()
    for pair in sorted((*ASSIGNMENT.finditer(text), *DEFINITION.finditer(text)), key=lambda m: m.start()):
        value: list = []
        looked_up = False
        for term in ONE_TERM.finditer(text, *pair.span(3)):
            word, (start, end) = term[0], term.span()
            if text[end:end + 1] == "(":
                looked_up = bool(LOOKUP.search(word))
            elif word[0] in "\"'":
                quotes = 3 if len(word) > 5 and word[:3] == word[0] * 3 else 1
                value += [] if looked_up else [(start + quotes, end - quotes)]
            else:
                value.append(constants.get(word.lstrip("$"), (start, end)))
        constants[pair[2]] = value
        weight = name_weight(pair[2])
        if weight >= THRESHOLD:
            spans, known = literals(value)
            quoted = [(a, b) for a, b in spans if text[a - 1] in "\"'"]
            whole, literal = ("".join(text[a:b] for a, b in s) for s in (spans, quoted))
            if not known and weight * randomness(whole) < THRESHOLD:
                phrase = re.search(r"\s", literal.strip()) and not PHRASE_NAME.search(pair[2])
                if weight < SURE_NAME or len(literal.strip()) < SHORTEST or PLACEHOLDER.search(whole) or phrase:
                    value[:] = spans  # no longer a chain of references, which the next use would follow again
                    continue
                spans = quoted
            found.update(s for s in spans if s[1] > s[0])
            value[:] = [None]
    return found


def secrets_in(text: str | None) -> list[tuple[str, int, int, int]]:
    """Kind, start, end and start of the secret value for each finding, in
    code points and in order. Literals inside a base finding add nothing."""
    text = text or ""
    found = [(kind, *m.span(), m.start(group)) for kind, pattern, group, least in BASE
             for m in pattern.finditer(text) if len(m[group]) >= least]
    if "=" in text or ":" in text:
        found += [("literal", a, b, a) for a, b in assigned_secrets(text) if not any(s <= a and b <= e for _, s, e, _ in found)]
    return sorted(found, key=lambda x: (x[1], KINDS.index(x[0])))


FOUND = "array<struct<kind:string,start:int,end:int,value:int>>"


def find_secrets(text: Column) -> Column:
    """The secrets of each text, in order: kind, start, end (exclusive) and
    where the secret value begins. Null and empty texts have none."""
    def run(texts: pa.Array) -> pa.Array:
        fields = [("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32()), ("value", pa.int32())]
        found = [[dict(zip(("kind", "start", "end", "value"), x)) for x in secrets_in(t.as_py())] for t in texts]
        return pa.array(found, pa.list_(pa.struct(fields)))

    return F.arrow_udf(run, FOUND)(text)


def mask_secrets(documents: DataFrame, mask: str = "[secret]") -> DataFrame:
    """The documents with every secret value replaced by ``mask``. All rows
    and columns stay; null texts stay null."""
    def run(texts: pa.Array) -> pa.Array:
        masked = []
        for text in texts.to_pylist():
            if text is not None:
                pieces, at = [], 0
                for _, _, end, value in secrets_in(text):
                    if end > at:
                        pieces += [text[at:max(at, value)], mask if value >= at else ""]
                        at = end
                text = "".join([*pieces, text[at:]])
            masked.append(text)
        return pa.array(masked, pa.string())

    return documents.withColumn("text", F.arrow_udf(run, "string")("text"))
