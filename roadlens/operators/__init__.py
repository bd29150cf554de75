"""Deterministic ranking and de-duplication operators on DataFrames."""

from roadlens.operators.latest import latest_per_key
from roadlens.operators.ranking import (
    at_max,
    keep_top_values,
    numbered_slice,
    rank_slice,
    ranked_order,
    top_k,
    top_values,
    top_with_ties,
)

__all__ = [
    "at_max",
    "keep_top_values",
    "latest_per_key",
    "numbered_slice",
    "rank_slice",
    "ranked_order",
    "top_k",
    "top_values",
    "top_with_ties",
]
