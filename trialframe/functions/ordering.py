"""Aggregate functions that select one row per group by an explicit sort order.

Partial aggregation reduces each group before the shuffle, so skewed groups add no extra cost. A sort order is a list
of columns compared left to right, ascending, with nulls first unless wrapped in ``nulls_last``.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql.functions import expr, isnull, max_by, min_by, struct, when

from trialframe.functions import ColumnOrName, as_column


def nulls_last(*columns: ColumnOrName) -> list[ColumnOrName]:
    """Return sort keys that order each column with nulls last."""
    return [key for col in columns for key in (isnull(col), col)]


def descending_time_key(timestamp: ColumnOrName) -> Column:
    """Return a sort key that orders a ``timestamp_ntz`` column from latest to earliest."""
    return expr("TIMESTAMP_NTZ '1970-01-01 00:00:00'") - as_column(timestamp)


def first_by(
    order_by: Sequence[ColumnOrName],
    *columns: ColumnOrName,
    where: Column | None = None,
) -> Column:
    """Return a struct of ``columns`` from the group's first row matching ``where``, sorted by ``order_by``."""
    return min_by(struct(*columns), _sort_key(order_by, where))


def last_by(
    order_by: Sequence[ColumnOrName],
    *columns: ColumnOrName,
    where: Column | None = None,
) -> Column:
    """Return a struct of ``columns`` from the group's last row matching ``where``, sorted by ``order_by``."""
    return max_by(struct(*columns), _sort_key(order_by, where))


def _sort_key(order_by: Sequence[ColumnOrName], where: Column | None) -> Column:
    key = struct(
        *(as_column(col).alias(f"_{index}") for index, col in enumerate(order_by))
    )
    return key if where is None else when(where, key)
