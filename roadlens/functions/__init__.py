"""Reusable column expressions.  All are built-in Spark expressions, so they
stay inside whole-stage code generation and push down where Spark can."""

from roadlens.functions.text import (
    any_contains,
    charge_category,
    clean_zip,
    damage_level,
    is_car,
    normal_label,
    normal_text,
)
from roadlens.functions.time import iso_weekday, month_start, utc_date, utc_hour, utc_year

__all__ = [
    "any_contains",
    "charge_category",
    "clean_zip",
    "damage_level",
    "is_car",
    "iso_weekday",
    "month_start",
    "normal_label",
    "normal_text",
    "utc_date",
    "utc_hour",
    "utc_year",
]
