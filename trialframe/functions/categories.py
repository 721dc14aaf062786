"""Classification of values into labelled and ordered categories."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from typing import Any

from pyspark.sql import Column
from pyspark.sql.functions import create_map, isnan, lit, try_element_at, upper, when

from trialframe.functions import ColumnOrName, as_column

# Inclusive lower and upper bounds of the middle age group.
AGE_LIMITS = (18, 50)
SCREEN_FAILURE = "SCREEN FAILURE"


def recode(col: ColumnOrName, mapping: Mapping[Any, Any]) -> Column:
    """Look up each value in ``mapping``, returning null for unmapped values."""
    return try_element_at(
        create_map(*(lit(item) for pair in mapping.items() for item in pair)),
        as_column(col),
    )


def level_index(col: ColumnOrName, levels: Sequence[Any]) -> Column:
    """Return the 1-based index of the value in ``levels``, or null if it is not found."""
    return recode(col, {level: index for index, level in enumerate(levels, 1)})


def restrict_to_levels(col: ColumnOrName, levels: Sequence[Any]) -> Column:
    """Replace values that are not in ``levels`` with null."""
    col = as_column(col)
    return when(col.isin(*levels), col)


def yes_no(condition: Column) -> Column:
    """Return ``Y`` if the condition is true, and ``N`` if it is false or null."""
    return when(condition, "Y").otherwise("N")


def age_group_number(age: ColumnOrName, limits: Sequence[float] = AGE_LIMITS) -> Column:
    """Bucket age as 1 (below ``limits``), 2 (within, inclusive) or 3 (above). Return null for null or NaN."""
    age = as_column(age)
    low, high = limits
    return when(age < low, 1).when(age <= high, 2).when((age > high) & ~isnan(age), 3)


def age_group(age: ColumnOrName, limits: Sequence[float] = AGE_LIMITS) -> Column:
    """Return the label for ``age_group_number``: ``<18``, ``18-50`` or ``>50`` by default."""
    low, high = limits
    return recode(
        age_group_number(age, limits), {1: f"<{low}", 2: f"{low}-{high}", 3: f">{high}"}
    )


def is_intent_to_treat(arm: ColumnOrName, ignore_case: bool = False) -> Column:
    """Whether an arm was planned and is not ``SCREEN FAILURE``. By default ``Screen Failure`` passes as an arm."""
    arm = as_column(arm)
    return arm.isNotNull() & ((upper(arm) if ignore_case else arm) != SCREEN_FAILURE)
