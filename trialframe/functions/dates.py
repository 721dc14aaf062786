"""Helpers for the ISO 8601 date and time strings in SDTM domains, which may be partial or invalid.

These functions never raise on malformed input and do not depend on the session time zone.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    coalesce,
    concat,
    date_sub,
    datediff,
    lit,
    regexp_substr,
    substr,
    substring,
    when,
)

from trialframe.functions import ColumnOrName, as_column

START_OF_DAY = "00:00:00"
END_OF_DAY = "23:59:59"

_DATE_PATTERN = r"\d{4}-\d\d-\d\d"
_TIME_PATTERN = r"T([01]\d|2[0-3])(:[0-5]\d){0,2}"
_NOT_YEAR_ZERO = "(?!0000)"


def _parse_date_prefix(text: ColumnOrName, suffix_pattern: str) -> Column:
    # Validate the format first, since a plain cast would parse '2021-07' as July 1.
    text = as_column(text)
    return when(
        text.rlike(f"^{_NOT_YEAR_ZERO}{_DATE_PATTERN}{suffix_pattern}"),
        substring(text, 1, 10).try_cast("date"),
    )


def parse_iso_date(text: ColumnOrName) -> Column:
    """Parse the first ten characters as a date, ignoring any suffix. Return null for partial or invalid dates."""
    return _parse_date_prefix(text, "")


def parse_date_only(text: ColumnOrName) -> Column:
    """Parse an exact ``YYYY-MM-DD`` string as a date. Return null for anything else, including datetimes."""
    return _parse_date_prefix(text, r"\z")


def extract_date_prefix(text: ColumnOrName) -> Column:
    """Return the longest ``YYYY-MM-DD``, ``YYYY-MM`` or ``YYYY`` prefix without validating it, or null if absent."""
    return regexp_substr(as_column(text), lit(r"^\d{4}(-\d\d){0,2}"))


def partial_date_bounds(text: ColumnOrName) -> tuple[Column, Column]:
    """Return the earliest and latest dates for a value with day, month or year precision, or nulls if invalid."""
    prefix = extract_date_prefix(text)
    earliest = when(prefix >= "0001", prefix.try_cast("date"))
    months = when(F.length(prefix) == len("YYYY"), 12).when(
        F.length(prefix) == len("YYYY-MM"), 1
    )
    return earliest, coalesce(date_sub(add_months(earliest, months), 1), earliest)


def classify_date(text: ColumnOrName) -> Column:
    """Classify a date string as ``missing``, ``complete``, ``impossible``, ``timed``, ``partial`` or ``other``."""
    text = as_column(text)
    return (
        when(text.isNull() | (text == ""), "missing")
        .when(parse_date_only(text).isNotNull(), "complete")
        .when(text.rlike(f"^{_DATE_PATTERN}T"), "timed")
        .when(text.rlike(rf"^{_DATE_PATTERN}\z"), "impossible")
        .when(text.rlike(r"^\d{4}(-\d\d|---\d\d)?\z"), "partial")
        .otherwise("other")
    )


def _is_datetime(text: ColumnOrName) -> Column:
    return _parse_date_prefix(text, rf"({_TIME_PATTERN})?\z").isNotNull()


def impute_time(text: ColumnOrName, default_time: str) -> Column:
    """Impute missing time components from ``default_time``. Return null for partial dates or invalid input.

    The resulting ``YYYY-MM-DDThh:mm:ss`` string sorts chronologically and can be cast to ``timestamp_ntz``.
    """
    imputed_suffix = substr(lit(f"YYYY-MM-DDT{default_time}"), F.length(text) + 1)
    return when(_is_datetime(text), concat(text, imputed_suffix))


def time_imputation_flag(text: ColumnOrName, flag_seconds: bool = True) -> Column:
    """Return the largest component imputed by ``impute_time`` (``H``, ``M`` or ``S``), or null if there is none."""
    length = F.length(text)
    flag = when(length == len("YYYY-MM-DD"), "H").when(
        length == len("YYYY-MM-DDThh"), "M"
    )
    if flag_seconds:
        flag = flag.when(length == len("YYYY-MM-DDThh:mm"), "S")
    return when(_is_datetime(text), flag)


def study_day(date: ColumnOrName, reference_date: ColumnOrName) -> Column:
    """Return the study day, with ``reference_date`` as day 1. The previous day is -1; there is no day 0."""
    days = datediff(date, reference_date)
    return when(days >= 0, days + 1).otherwise(days)


def inclusive_day_count(start_date: ColumnOrName, end_date: ColumnOrName) -> Column:
    """Count the days from ``start_date`` to ``end_date``, inclusive."""
    return datediff(end_date, start_date) + 1
