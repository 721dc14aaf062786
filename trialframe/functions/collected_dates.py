"""Conversion of site-entered dates and times to ISO 8601 strings, without imputing unknown components.

A layout lists the components ``y m d`` or ``H M`` in input order, along with their separators:
``m-d-y``, ``d/m/y``, ``H:M``.
"""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql.functions import concat, lit, regexp_replace, rtrim, when, year

from trialframe.functions import ColumnOrName, as_column
from trialframe.functions.text import empty_to_null

DATE_LAYOUT = "m-d-y"
TIME_LAYOUT = "H:M"

# Patterns for each component's valid values, and for the placeholders that sites enter when one is unknown.
_COMPONENT_PATTERNS = {
    "y": r"\d{4}",
    "m": r"0?[1-9]|1[0-2]",
    "d": r"0?[1-9]|[12]\d|3[01]",
    "H": r"[01]?\d|2[0-3]",
    "M": r"[0-5]?\d",
}
_UNKNOWN_PATTERN = "UNK|UN"
_ISO_DATE = "${y}-${m}-${d}"
_ISO_TIME = "T${H}:${M}"


def _layout_to_regex(layout: str) -> str:
    parts = (
        (
            f"(?<{char}>{_COMPONENT_PATTERNS[char]}|{_UNKNOWN_PATTERN})"
            if char in _COMPONENT_PATTERNS
            else re.escape(char)
        )
        for char in layout
    )
    return rf"^{''.join(parts)}\z"


def layout_pieces(layout: str) -> str:
    """Return the layout's component letters, sorted: ``dmy`` for a date and ``HM`` for a time."""
    return "".join(sorted(char for char in layout if char in _COMPONENT_PATTERNS))


def matches_layout(text: ColumnOrName, layout: str) -> Column:
    """Check whether the string matches the layout, with every component in range or marked unknown."""
    return as_column(text).rlike(_layout_to_regex(layout))


def _reformat(text: Column, layout: str, replacement: str) -> Column:
    pattern = _layout_to_regex(layout)
    return when(text.rlike(pattern), regexp_replace(text, pattern, replacement))


def collected_to_iso(
    date: ColumnOrName,
    time: ColumnOrName | None = None,
    date_layout: str = DATE_LAYOUT,
    time_layout: str = TIME_LAYOUT,
) -> Column:
    """Convert a collected date and optional time to a full or partial ``YYYY-MM-DDThh:mm`` string.

    Trailing unknown components are dropped and any others become a dash: ``7-UN-2021`` gives ``2021-07`` and
    ``UN-02-2021`` gives ``2021---02``. The result is null if all components are unknown, or if the date or time is
    malformed or out of range. Components are validated independently, so February 30 is accepted.
    """
    iso_text = _reformat(as_column(date), date_layout, _ISO_DATE)
    if time is not None:
        time = as_column(time)
        iso_text = concat(
            iso_text,
            when(time != "", _reformat(time, time_layout, _ISO_TIME)).otherwise(""),
        )
    padded = regexp_replace(iso_text, r"(?<!\d)\d(?!\d)", "0$0")
    return empty_to_null(
        rtrim(regexp_replace(padded, _UNKNOWN_PATTERN, "-"), lit("-T:"))
    )


def is_invalid_date(date: ColumnOrName, layout: str = DATE_LAYOUT) -> Column:
    """Flag non-empty values that do not match the layout, or are complete but not valid calendar dates."""
    date = as_column(date)
    is_calendar_date = (
        year(_reformat(date, layout, _ISO_DATE).try_cast("date")) > 0
    ).eqNullSafe(True)
    is_valid = when(
        date.rlike(_UNKNOWN_PATTERN), date.rlike(_layout_to_regex(layout))
    ).otherwise(is_calendar_date)
    return when(date != "", ~is_valid).otherwise(False)


def is_invalid_time(time: ColumnOrName, layout: str = TIME_LAYOUT) -> Column:
    """Flag non-empty values that do not match the layout."""
    time = as_column(time)
    return when(time != "", ~time.rlike(_layout_to_regex(layout))).otherwise(False)
