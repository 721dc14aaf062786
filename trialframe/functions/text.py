"""Cleaning functions for collected text, where missing values are null, empty or the string ``NA``."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    coalesce,
    length,
    lit,
    nullif,
    regexp_extract_all,
    regexp_replace,
    trim,
    upper,
    when,
)

from trialframe.functions import ColumnOrName, as_column

NOT_AVAILABLE = "NA"


def non_empty(text: ColumnOrName) -> Column:
    """Check that a string is neither null nor empty, in a form that supports Parquet predicate pushdown."""
    return as_column(text) != ""


def empty_to_null(text: ColumnOrName) -> Column:
    """Replace empty strings with null. Whitespace-only strings are preserved."""
    return nullif(as_column(text), lit(""))


def is_blank(text: ColumnOrName) -> Column:
    """Check whether a string is null, empty or only Unicode whitespace."""
    return ~coalesce(as_column(text).rlike(r"(?U)\S"), lit(False))


def squish(text: ColumnOrName) -> Column:
    """Trim a string and collapse each run of Unicode whitespace to a single space."""
    return trim(regexp_replace(text, r"(?U)\s+", " "))


def normalize(text: ColumnOrName) -> Column:
    """Trim, collapse whitespace and uppercase a string so that comparisons ignore case and extra spacing."""
    return upper(squish(text))


def coalesce_other_specify(answer: ColumnOrName, other_text: ColumnOrName) -> Column:
    """Fall back to non-empty "other, specify" text when the answer is missing, and uppercase the result."""
    answer = as_column(answer)
    is_missing = coalesce(answer, lit("")).isin("", NOT_AVAILABLE)
    return upper(
        when(is_missing & non_empty(other_text), as_column(other_text)).otherwise(
            answer
        )
    )


def split_text(text: ColumnOrName, width: int) -> Column:
    """Split a string losslessly into chunks of at most ``width`` characters, breaking after a space if possible."""
    text = as_column(text)
    chunk_pattern = rf"(?s).{{1,{width}}}\z|.{{0,{width - 1}}} |.{{{width}}}"
    return when(length(text) <= width, array(text)).otherwise(
        regexp_extract_all(text, lit(chunk_pattern), 0)
    )
