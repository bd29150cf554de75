"""Find and mask personal data and secrets in texts.

Regular expressions propose spans, checks confirm them (the Luhn digit of
payment cards, the mod-97 remainder of bank account numbers, octets of
addresses), and words standing nearby raise a span's score.  Everything works
on whole texts in time linear in their length, one text at a time, without
moving rows between tasks.

A NULL text has no spans.  Repeated rows are scanned each on its own.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType, LongType, StringType, StructType

SPANS = ArrayType(
    StructType().add("kind", StringType()).add("start", LongType()).add("end", LongType()).add("score", DoubleType())
)

#: Kinds that are always reported once confirmed, in report order.
BASE_KINDS = ("email", "ip", "card", "phone")
#: Kinds reported when their score, context included, reaches ``MIN_SCORE``.
SCORED_KINDS = ("iban", "secret")
MIN_SCORE = 0.5
_CONTEXT_CHARS = 40
_CONTEXT_BONUS = 0.3

#: Score of a confirmed span without context, and the words that add to it.
_SCORES = {
    "email": (0.7, "mail|contact|write|address"),
    "ip": (0.5, "ip|host|server|address|login"),
    "card": (0.6, "card|credit|visa|mastercard|payment|account"),
    "phone": (0.6, "phone|tel|call|mobile|fax|contact"),
    "iban": (0.6, "iban|bank|account|transfer|konto|compte|cuenta"),
    "secret": (0.3, "password|passwd|pwd|secret|token|key|credential"),
}
_NEARBY = {kind: re.compile(rf"(?<![a-z])(?:{words})", re.I) for kind, (_, words) in _SCORES.items()}

_LOCAL_PART_END = re.compile(r"[A-Za-z0-9._%+-]*\Z")
_DOMAIN = re.compile(r"@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
_IP = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])++")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_IBAN = re.compile(r"(?<![A-Za-z0-9])[A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]){11,30}(?![A-Za-z0-9])")
_SECRET = re.compile(
    r"(?<![A-Za-z0-9])(?:(?P<known>AKIA[A-Z0-9]{16})|[A-Za-z0-9_+/-]{16,}+)(?![A-Za-z0-9])"
)
_DIGITS = str.maketrans("", "", " -().+")


def luhn(digits: str) -> bool:
    """Whether the last digit is the Luhn check digit of the others."""
    doubled = (sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])
    return (sum(map(int, digits[-1::-2])) + sum(doubled)) % 10 == 0


def mod97(account: str) -> bool:
    """Whether an international bank account number has remainder 1."""
    moved = account[4:] + account[:4]
    return int("".join(str(int(c, 36)) for c in moved)) % 97 == 1


def _emails(text: str) -> Iterator[tuple[int, int]]:
    """Anchored at each @, so that long runs of letters cost nothing."""
    done, at = 0, text.find("@")
    while at >= 0:
        start = at
        while start > done:  # widen in steps: most local parts are short
            step = max(done, start - 64)
            run = _LOCAL_PART_END.search(text, step, start)
            if run is None or run.start() == start:
                break
            start = run.start()
            if start > step:
                break
        found = _DOMAIN.match(text, at) if start < at else None
        if found:
            yield start, found.end()
            done = found.end()
        at = text.find("@", max(at + 1, done))


def _proposed(text: str) -> Iterator[tuple[str, int, int, float]]:
    for start, end in _emails(text):
        yield "email", start, end, 0.0
    for m in _IP.finditer(text):
        if all(len(part.lstrip("0")) <= 3 and int(part[-3:]) <= 255 for part in m[0].split(".")):
            yield "ip", m.start(), m.end(), 0.0
    for m in _CARD.finditer(text):
        if m.end() - m.start() >= 16:
            digits = m[0].translate(_DIGITS)
            if 16 <= len(digits) <= 19 and luhn(digits):
                yield "card", m.start(), m.end(), 0.0
    for m in _PHONE.finditer(text):
        if 8 <= len(m[0].translate(_DIGITS)) <= 15:
            yield "phone", m.start(), m.end(), 0.0
    for m in _IBAN.finditer(text):
        # Words in capitals may follow the number: try its possible ends.
        for cut in range(m.end(), m.start() + 14, -1):
            account = text[m.start() : cut].replace(" ", "")
            if text[cut - 1] != " " and (cut == m.end() or text[cut] == " ") and mod97(account):
                yield "iban", m.start(), cut, 0.0
                break
    for m in _SECRET.finditer(text):
        if m["known"]:
            yield "secret", m.start(), m.end(), 0.5
        elif re.search("[0-9]", m[0]) and re.search("[A-Za-z]", m[0]):
            yield "secret", m.start(), m.end(), 0.0


def find_spans(text: str | None) -> list[dict]:
    """Spans of one text by kind, then start; offsets count code points and
    the end is exclusive."""
    out = []
    for kind, start, end, bonus in _proposed(text or ""):
        score = _SCORES[kind][0] + bonus
        if _NEARBY[kind].search(text, max(0, start - _CONTEXT_CHARS), start):
            score += _CONTEXT_BONUS
        if kind in BASE_KINDS or score >= MIN_SCORE:
            out.append({"kind": kind, "start": start, "end": end, "score": round(min(score, 1.0), 2)})
    return out


def masked(text: str | None, spans: list[dict]) -> str | None:
    """The text with ``<KIND>`` in place of each span; of overlapping spans,
    the first one names the whole stretch."""
    if text is None:
        return None
    out, done = [], 0
    for span in sorted(spans, key=lambda s: (s["start"], -s["end"])):
        if span["start"] >= done:
            out += [text[done : span["start"]], f"<{span['kind'].upper()}>"]
        done = max(done, span["end"])
    return "".join([*out, text[done:]])


@F.pandas_udf(SPANS)
def _spans(texts: pd.Series) -> pd.Series:
    return texts.map(find_spans)


@F.pandas_udf(StringType())
def _masked(texts: pd.Series) -> pd.Series:
    return texts.map(lambda text: masked(text, find_spans(text)))


def personal_data(docs: DataFrame, text: str = "text") -> DataFrame:
    """``docs`` with their ``spans``: kind, start, end and score."""
    return docs.withColumn("spans", _spans(F.col(text)))


def mask_personal_data(docs: DataFrame, text: str = "text") -> DataFrame:
    """``docs`` with every span in the text masked by its kind."""
    return docs.withColumn(text, _masked(F.col(text)))


def spans_text(spans: Column, kinds: tuple[str, ...] = BASE_KINDS + SCORED_KINDS) -> Column:
    """``kind:start:end`` of the spans of these kinds, comma-joined."""
    return F.array_join(
        F.transform(
            F.filter(spans, lambda s: s["kind"].isin(*kinds)),
            lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"]),
        ),
        ",",
    )
