"""Personal data in texts: addresses, telephone numbers and accounts.

One Aho-Corasick pass finds anchors: at-signs, plus signs, url schemes,
digits, and words that announce an identifier. From each anchor a small
parser reads outwards to where the address or number ends and checks it, so
text without anchors costs nothing more than the pass.

Four base kinds follow fixed patterns: ``email``, ``ip``, ``card`` and
``phone``. What these patterns miss, the parsers add: ``address`` (e-mail
addresses with letters outside A-Z), ``telephone`` (numbers that other figures
follow directly), ``account`` (IBANs, cards within a row of figures, announced
identifiers) and ``login`` (user names in urls).
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import ahocorasick
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

BASE_KINDS = ("email", "ip", "card", "phone")
KINDS = (*BASE_KINDS, "address", "telephone", "account", "login")

CUES = ("account", "acct", "customer id", "iban", "passport", "social security", "ssn", "tax id", "konto", "compte", "cuenta")
MAILBOX = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-"
DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
ANY_MAILBOX = re.compile(r"[\w.%+-]{1,64}\Z")
ANY_DOMAIN = re.compile(r"(?:[^\W_](?:[\w-]*[^\W_])?\.)+[^\W\d_]{2,}")
DOTTED = re.compile(r"[0-9]+(?:\.[0-9]+)*+")
FIGURES = re.compile(r"[0-9]+(?:[\x20-][0-9]+)*+")
DIALLED = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")
GROUP = re.compile("[0-9]+")
CARD_GROUPS = re.compile(r"(?<![0-9])[3-6](?:[0-9]{13,18}|[0-9]{3}([\x20-])[0-9]{4}\1[0-9]{4}\1[0-9]{4}|[0-9]{3}([\x20-])[0-9]{6}\2[0-9]{5})(?![0-9])")
IBAN = re.compile(r"[A-Z]{2}[0-9]{2}(?:\x20?[A-Z0-9]{4}){2,7}(?:\x20?[A-Z0-9]{1,3})?(?![A-Za-z0-9])")
ANNOUNCED = re.compile(r"(?i:\s*(?:no\.?|nr\.?|number|code|#)?\s*[:=#]\s*|\s+(?:no\.?|nr\.?|number)\s+)([A-Z]{0,3}[0-9](?:[\x20-]?[0-9]){5,19})(?![A-Za-z0-9])")
LOGIN = re.compile(r"[^\s/?#@\"'<>]{1,255}@(?=[\w\[])")

Span = tuple[str, int, int]


def anchors() -> ahocorasick.Automaton:
    """An automaton that says of each anchor which parser it calls."""
    automaton = ahocorasick.Automaton()
    for word, parser in [("@", "at"), ("+", "plus"), ("://", "scheme"), *((str(d), "digit") for d in range(10))]:
        automaton.add_word(word, parser)
    for cue in CUES:
        for form in (cue, cue.upper(), cue.capitalize()):
            automaton.add_word(form, "cue")
    automaton.make_automaton()
    return automaton


def luhn(digits: str) -> bool:
    return sum(sum(divmod(int(d) * (1 + i % 2), 10)) for i, d in enumerate(reversed(digits))) % 10 == 0


def ip_addresses(chain: re.Match) -> Iterator[Span]:
    """Each four numbers of a chain joined by dots, if none is above 255."""
    groups = list(GROUP.finditer(chain.string, *chain.span()))
    for i in range(0, len(groups) - 3, 4):
        parts = [g[0].lstrip("0") for g in groups[i:i + 4]]
        if all(len(p) < 3 or len(p) == 3 and p <= "255" for p in parts):
            yield "ip", groups[i].start(), groups[i + 3].end()


def is_iban(text: str) -> bool:
    figures = text.replace(" ", "")
    return 15 <= len(figures) <= 34 and int("".join(str(int(c, 36)) for c in figures[4:] + figures[:4])) % 97 == 1


def telephone(text: str, start: int, end: int, others: list[int]) -> Span | None:
    """The number at a plus sign whose figures run on into something else. It
    ends with a whole group, before any other finding and after ten to fifteen
    digits; numbers of country code 1 have eleven."""
    most, n, last = 11 if text[start + 1:start + 2] == "1" else 15, 0, None
    stop = min((o for o in others if start < o < end), default=end)
    for group in GROUP.finditer(text, start, stop):
        n += len(group[0])
        if n > most:
            break
        last = group.end() if n >= 10 else None
    return ("telephone", start, last) if last else None


def personal_data(text: str | None, automaton: ahocorasick.Automaton) -> list[Span]:
    """Kind, start and end (exclusive, in code points) of each finding, by
    start and then in the order of ``KINDS``."""
    text = text or ""
    found: list[Span] = []
    more: list[Span] = []  # beyond the base kinds
    rows: list[tuple[int, int]] = []  # plus signs whose figures aren't one telephone number
    mail_end = dotted_end = figures_end = at_before = 0
    for at, parser in automaton.iter(text):
        if parser == "digit":
            if at >= dotted_end:
                chain = DOTTED.match(text, at)
                dotted_end = chain.end()
                found += ip_addresses(chain)
            if at >= figures_end:
                chain = FIGURES.match(text, at)
                figures_end = chain.end()
                digits = chain[0].replace(" ", "").replace("-", "")
                if 14 <= len(digits) <= 19 and luhn(digits):
                    found.append(("card", at, figures_end))
                elif len(digits) > 13:
                    more += [("account", *m.span()) for m in CARD_GROUPS.finditer(text, at, figures_end) if luhn(re.sub("[ -]", "", m[0]))]
                if at >= 2 and (iban := IBAN.match(text, at - 2)) and not text[at - 3:at - 2].isalnum() and is_iban(iban[0]):
                    more.append(("account", *iban.span()))
        elif parser == "at":
            mailbox = text[max(mail_end, at_before):at]
            start = at - len(mailbox) + len(mailbox.rstrip(MAILBOX))
            domain = DOMAIN.match(text, at + 1)
            if start < at and domain:
                mail_end = domain.end()
                found.append(("email", start, mail_end))
            elif (box := ANY_MAILBOX.search(mailbox[-64:])) and (domain := ANY_DOMAIN.match(text, at + 1)):
                more.append(("address", at - len(box[0]), domain.end()))
            at_before = at + 1
        elif parser == "plus":
            if row := DIALLED.match(text, at):
                digits = sum(len(g) for g in GROUP.findall(row[0]))
                if 10 <= digits <= 15:
                    found.append(("phone", *row.span()))
                elif digits > 15:
                    rows.append(row.span())
        elif parser == "scheme":
            if login := LOGIN.match(text, at + 1):
                more.append(("login", at + 1, login.end() - 1))
        elif identifier := ANNOUNCED.match(text, at + 1):
            more.append(("account", *identifier.span(1)))
    if rows:
        others = sorted(s for k, s, _ in found + more if k != "phone")
        more += filter(None, (telephone(text, *row, others) for row in rows))
    known = {(s, e) for _, s, e in found}
    return sorted({*found, *(m for m in more if m[1:] not in known)}, key=lambda x: (x[1], KINDS.index(x[0]), x[2]))


def find_personal_data(text: Column) -> Column:
    """The findings in each text, in order: ``kind``, ``start`` and ``end``.
    Null and empty texts have none."""
    fields = [("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32())]

    def run(texts: pa.Array) -> pa.Array:
        automaton = anchors()
        return pa.array([[dict(zip(("kind", "start", "end"), x)) for x in personal_data(t.as_py(), automaton)] for t in texts], pa.list_(pa.struct(fields)))

    return F.arrow_udf(run, "array<struct<kind:string,start:int,end:int>>")(text)
