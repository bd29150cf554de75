"""Text predicates and normal forms for the crash labels.

Label tests are exact and case-sensitive unless a function says otherwise;
a NULL label never matches, following SQL three-valued logic.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

# Body-style tests that define "a car": any style containing this text, or
# exactly this style.
CAR_SUBSTRING = "CAR"
SUV_STYLE = "SPORT UTILITY VEHICLE"


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def any_contains(cols: Iterable[str | Column], text: str) -> Column:
    """True when any column contains ``text``; an OR of ``contains`` so that
    Spark can push each test into a Parquet scan."""
    tests = [_col(c).contains(text) for c in cols]
    out = tests[0]
    for t in tests[1:]:
        out = out | t
    return out


def is_car(body_style: str | Column = "VEH_BODY_STYL_ID") -> Column:
    """A body style that contains ``CAR`` (so ``CARGO VAN`` counts too) or is
    exactly ``SPORT UTILITY VEHICLE``."""
    b = _col(body_style)
    return b.contains(CAR_SUBSTRING) | (b == SUV_STYLE)


def damage_level(label: str | Column) -> Column:
    """The first run of ASCII digits in a damage label as an int; NULL when
    there is none, the label is NULL or the number does not fit."""
    digits = F.regexp_extract(_col(label), r"([0-9]+)", 1)
    return digits.try_cast("int")


def normal_text(text: str | Column) -> Column:
    """Surrounding white space removed, inner runs of white space made one
    space, upper-cased: the form in which free-text charges are compared."""
    stripped = F.regexp_replace(_col(text), r"^\s+|\s+$", "")
    return F.upper(F.regexp_replace(stripped, r"\s+", " "))


def normal_label(text: str | Column) -> Column:
    """Surrounding white space removed, then upper-cased: the form in which
    spelling variants of a code label are grouped."""
    return F.upper(F.regexp_replace(_col(text), r"^\s+|\s+$", ""))


def clean_zip(zip_code: str | Column) -> Column:
    """Five-digit ZIP: five ASCII digits stay, ZIP+4 keeps its first five,
    anything else (and ``00000``) is NULL.  Leading zeros are kept."""
    z = F.regexp_replace(_col(zip_code), r"^\s+|\s+$", "")
    five = F.when(z.rlike(r"^[0-9]{5}$"), z).when(
        z.rlike(r"^[0-9]{5}-[0-9]{4}$"), F.substring(z, 1, 5)
    )
    return F.when(five != "00000", five)


# Offence categories of a normalised charge text, tried in this order.
CHARGE_CATEGORY_RULES = (
    ("SPEED", ("SPEED",), ()),
    ("DWI", ("INTOXICATED",), ("DWI",)),
    ("LICENSE", ("LICENSE",), ()),
    ("INSURANCE", ("INSURANCE", "FINANCIAL RESPONSIBILITY"), ()),
    ("YIELD", ("YIELD",), ()),
)
OTHER_CATEGORY = "OTHER"


def charge_category(charge_norm: str | Column) -> Column:
    """Offence category of a normalised charge: the first rule whose words
    the text contains (or starts with) wins; other text is ``OTHER`` and a
    NULL charge has a NULL category."""
    c = _col(charge_norm)
    out = None
    for name, contained, prefixes in CHARGE_CATEGORY_RULES:
        tests = [c.contains(w) for w in contained] + [c.startswith(p) for p in prefixes]
        test = tests[0]
        for t in tests[1:]:
            test = test | t
        out = F.when(test, name) if out is None else out.when(test, name)
    return F.when(c.isNotNull(), out.otherwise(OTHER_CATEGORY))
