"""Helpers for building small array columns."""

import json
from collections.abc import Mapping, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F


def array_literal(values: Sequence, element_type: str) -> Column:
    """Build an array literal that is typed even when empty, sent as one JSON string to avoid per-element calls."""
    return F.from_json(F.lit(json.dumps(list(values))), f"array<{element_type}>")


def matching_condition_names(conditions: Mapping[str, Column]) -> Column:
    """Return an array of the names whose condition is true, in input order. Never null."""
    return F.array_compact(
        F.array(*(F.when(condition, name) for name, condition in conditions.items()))
    )
