"""Column helpers for long texts."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body(value)`` with ``value`` computed once for each row, however
    often the body names it, also inside lambda functions.

    Without it, the optimiser may put the whole expression in place of each
    use, and a lambda would split a text again for every word in it."""
    return F.get(F.transform(F.array(value), body), F.lit(0))
