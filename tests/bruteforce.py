"""Plain-Python versions of the jobs, written independently of the Spark
code, used to check Spark results row for row on small tables."""

from __future__ import annotations

import datetime as dt
import json
import re
from collections import Counter, defaultdict
from decimal import ROUND_HALF_UP, Decimal
from functools import lru_cache
from itertools import product

import pyarrow.parquet as pq

from officina.plans import spec

INT_MAX = 2**31 - 1
LONG_MAX = 2**63 - 1


def load(data_dir: str, name: str) -> list[dict]:
    return pq.read_table(f"{data_dir}/{name}.parquet").to_pylist()


def rows_of(df) -> list[tuple]:
    return [tuple(r) for r in df.collect()]


def multiset(rows) -> Counter:
    def norm(v):
        if isinstance(v, float):
            return round(v, 6)
        if isinstance(v, Decimal):
            return round(float(v), 6)
        return v

    return Counter(tuple(norm(v) for v in r) for r in rows)


# -- N-Triples ------------------------------------------------------------------

_LANG = re.compile(r"[A-Za-z]+(-[A-Za-z0-9]+)*")
_ESC = {'"': '"', "\\": "\\", "n": "\n", "t": "\t", "r": "\r", "b": "\b", "f": "\f", "'": "'", "/": "/"}


def _term(s: str, i: int):
    """Reads one term at s[i]; returns (kind, text, lang, datatype, next index) or None."""
    if i >= len(s):
        return None
    if s[i] == "<":
        j = s.find(">", i)
        if j < 0 or any(c in " \t<" for c in s[i + 1:j]):
            return None
        return "iri", s[i:j + 1], None, None, j + 1
    if s.startswith("_:", i):
        j = i + 2
        while j < len(s) and s[j] not in " \t":
            j += 1
        if j == i + 2:
            return None
        return "blank", s[i:j], None, None, j
    if s[i] == '"':
        out, j = [], i + 1
        while j < len(s) and s[j] != '"':
            if s[j] == "\\":
                if j + 1 >= len(s):
                    return None
                c = s[j + 1]
                if c == "u":
                    out.append(chr(int(s[j + 2:j + 6], 16)))
                    j += 6
                    continue
                if c == "U":
                    out.append(chr(int(s[j + 2:j + 10], 16)))
                    j += 10
                    continue
                out.append(_ESC.get(c, c))
                j += 2
                continue
            out.append(s[j])
            j += 1
        if j >= len(s):
            return None
        j += 1
        lang = datatype = None
        if s.startswith("@", j):
            m = _LANG.match(s, j + 1)
            if not m:
                return None
            lang, j = m.group(0), m.end()
        elif s.startswith("^^<", j):
            k = s.find(">", j + 3)
            if k < 0:
                return None
            datatype, j = s[j + 2:k + 1], k + 1
        return "literal", "".join(out), lang, datatype, j
    return None


def parse_ntriple(line: str):
    s = line.strip(" \t")
    if not s or s.startswith("#"):
        return None
    terms = []
    i = 0
    for _ in range(3):
        t = _term(s, i)
        if t is None:
            return None
        terms.append(t)
        i = t[4]
        ws = i
        while i < len(s) and s[i] in " \t":
            i += 1
        if i == ws:
            return None
    if s[i:] != ".":
        return None
    (sk, st, *_), (pk, pt, *_), (ok, ot, ol, od, _) = terms
    if sk == "literal" or pk != "iri":
        return None
    return st, pt, ot, ol, od, ok


def statements(data_dir: str) -> list[tuple]:
    return [t for t in (parse_ntriple(r["line"]) for r in load(data_dir, "rdf_lines")) if t]


def first_id(text: str | None):
    if text is None:
        return None
    m = re.search(r"[0-9]{7,13}", text)
    return int(m.group(0)) if m else None


def pivot(stmts: list[tuple], predicates: dict[str, str], id_columns=("ucd13",)) -> list[tuple]:
    by_key = defaultdict(lambda: defaultdict(list))
    cols = list(predicates)
    for s, p, o, *_ in stmts:
        k = first_id(s)
        if k is None:
            continue
        for c, iri in predicates.items():
            if p == iri:
                by_key[k][c].append(first_id(o) if c in id_columns else o)
    out = []
    for k, vals in by_key.items():
        if all(vals[c] for c in cols):
            for combo in product(*[vals[c] for c in cols]):
                out.append((k, *combo))
    return out


# -- price list ------------------------------------------------------------------

def decode_1252(b: bytes) -> str:
    return "".join(bytes([x]).decode("cp1252") if x not in (0x81, 0x8D, 0x8F, 0x90, 0x9D) else chr(x) for x in b)


def strip_break(s: str) -> str:
    if s.endswith("\r\n"):
        return s[:-2]
    if s.endswith("\n"):
        return s[:-1]
    return s


def _digits(v, limit):
    if v is None or not re.fullmatch(r"[0-9]+", v):
        return None
    n = int(v)
    return n if n <= limit else None


def _date(v):
    if v is None or not re.fullmatch(r"[0-9]{2}/[0-9]{2}/[0-9]{4}", v):
        return None
    try:
        return dt.datetime.strptime(v, "%d/%m/%Y").date()
    except ValueError:
        return None


FIELDS = ["cis", "cip7", "libelle", "statut_admin", "amm", "date", "cip13", "collectivites",
          "taux_de_remboursement", "prix_de_base", "prix_final", "taxe", "info"]


def typed_lines(data_dir: str, with_meta: bool = False) -> list[dict]:
    out = []
    for r in load(data_dir, "presentation_lines"):
        text = strip_break(decode_1252(r["line"]))
        if r["line_no"] <= 1 or text == "":
            continue
        raw = text.split("\t")
        f = [(raw[i] if i < len(raw) and raw[i] != "" else None) for i in range(13)]
        row = dict(zip(FIELDS, f))
        row["cis"], row["cip7"] = _digits(f[0], INT_MAX), _digits(f[1], INT_MAX)
        row["date"], row["cip13"] = _date(f[5]), _digits(f[6], LONG_MAX)
        row.update(file=r["file"], line_no=r["line_no"], release=r["release"], received_at=r["received_at"],
                   text=text, nfields=len(raw), raw=f)
        out.append(row)
    return out


def plain_decimal(v):
    if v is None:
        return None
    t = v.replace(",", ".")
    if not re.fullmatch(r"-?[0-9]+(\.[0-9]+)?", t):
        return None
    return Decimal(t)


def audited(rows: list[dict]) -> tuple[list[dict], list[tuple]]:
    """(clean rows, [(row, failed rule)])."""
    clean, rejected = [], []
    for r in rows:
        amounts = {c: (Decimal(0) if r[c] is None else plain_decimal(r[c])) for c in ("prix_de_base", "taxe", "prix_final")}
        rule = None
        for name, c in (("CIS", "cis"), ("CIP7", "cip7"), ("CIP13", "cip13")):
            if r[c] is None:
                rule = name
                break
        if rule is None:
            for name, c in (("base", "prix_de_base"), ("tax", "taxe"), ("final", "prix_final")):
                if amounts[c] is not None and amounts[c] < 0:
                    rule = name
                    break
        if rule:
            rejected.append((r, rule))
            continue
        base, tax = amounts["prix_de_base"], amounts["taxe"]
        out = dict(r)
        out["prix_de_base"] = None if base is None else float(base)
        out["taxe"] = None if tax is None else float(tax)
        final = None
        if base is not None and tax is not None and base > 0 and tax > 0:
            final = float((base + tax).quantize(Decimal("0.01"), rounding=ROUND_HALF_UP))
        out["prix_final"] = final
        clean.append(out)
    return clean, rejected


def conforming(r: dict) -> str | None:
    """First failing layout check of a typed line, or None."""
    if r["nfields"] != 13:
        return "field_count"
    raw = r["raw"]
    for name, i, value in (("CIS", 0, r["cis"]), ("CIP7", 1, r["cip7"]), ("Date", 5, r["date"]), ("CIP13", 6, r["cip13"])):
        if raw[i] is not None and value is None:
            return name
    return None


def strict(rows: list[dict]) -> list[dict]:
    out = []
    for r in rows:
        if conforming(r):
            continue
        base, tax = plain_decimal(r["prix_de_base"]), plain_decimal(r["taxe"])
        final = None if base is None or tax is None else base + tax
        vals = {"prix_de_base": base, "taxe": tax, "prix_final": final}
        vals = {k: (v if v is not None and v >= 0 else None) for k, v in vals.items()}
        row = dict(r)
        row.update({k: (None if v is None else float(v)) for k, v in vals.items()})
        if all(row[c] is not None for c in FIELDS):
            out.append(row)
    return out


def active(clean: list[dict]) -> list[dict]:
    out = []
    for r in clean:
        if r["statut_admin"] == "Présentation active" and r["amm"] == "Déclaration de commercialisation":
            row = dict(r)
            row["taux_de_remboursement"] = None if r["taux_de_remboursement"] is None else r["taux_de_remboursement"].replace("%", "")
            out.append(row)
    return out


def merged_catalogue(clean: list[dict]) -> dict[int, dict]:
    """Sequential merge of files in arrival order; newer (release, file, line_no) wins."""
    files = sorted({(r["received_at"], r["file"]) for r in clean})
    target: dict[int, dict] = {}
    for _, f in files:
        for r in (x for x in clean if x["file"] == f):
            cur = target.get(r["cip13"])
            if cur is None or (r["release"], r["file"], r["line_no"]) > (cur["release"], cur["file"], cur["line_no"]):
                target[r["cip13"]] = r
    return target


# -- class lines -------------------------------------------------------------------

def class_rows(data_dir: str) -> list[tuple]:
    out = []
    for r in load(data_dir, "class_lines"):
        try:
            obj = json.loads(r["line"])
        except ValueError:
            continue
        if not isinstance(obj, dict):
            continue

        def as_id(v):
            if isinstance(v, bool):
                return None
            if isinstance(v, int):
                return v if -LONG_MAX - 1 <= v <= LONG_MAX else None
            if isinstance(v, str) and re.fullmatch(r"[0-9]+", v) and int(v) <= LONG_MAX:
                return int(v)
            return None

        out.append((as_id(obj.get("cip")), as_id(obj.get("idclass"))))
    return out


# -- training table -----------------------------------------------------------------

@lru_cache
def training_rows(data_dir: str) -> list[tuple]:
    """(cis, cip7, cip13, idclass, codeSub) of the joined training table."""
    clean, _ = audited(typed_lines(data_dir))
    current = [r for r in merged_catalogue(clean).values()]
    cat = active(current)
    comps = [c for c in load(data_dir, "compositions")
             if c["nature"] == "SA" and c["ref"] is not None and c["forme"] is not None
             and not any(k in c["ref"] or k in c["forme"] for k in spec.ROUTE_KEYWORDS)]
    products = load(data_dir, "products")
    classes = [c for c in class_rows(data_dir) if c[0] is not None and c[1] is not None]
    out = []
    for c in comps:
        for p in (p for p in products if p["cis"] == c["cis"]):
            for a in (a for a in cat if a["cis"] == c["cis"]):
                for cl in (x for x in classes if x[0] == a["cip7"]):
                    out.append((c["cis"], a["cip7"], a["cip13"], cl[1], c["codeSub"]))
    return out
