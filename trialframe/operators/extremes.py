"""Select the first or last record per key: within one table, joined onto another, or across several sources.

Sort orders follow ``trialframe.functions.ordering``. Ties are broken by the remaining columns, so the result never
depends on partitioning.

By default, rows are pre-aggregated before the shuffle, which makes each task sort its entire input. That does not help
on a large table with few rows per key. In that case pass ``hot``, the hot keys of some or all key columns: the other
rows are then shuffled first, into partitions of bounded size, and come out clustered by those columns.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, struct, xxhash64

from trialframe.functions import ColumnOrName, alias_columns
from trialframe.operators.groups import GroupedRows
from trialframe.operators.joins import null_safe_join, union_by_name
from trialframe.operators.skew import HotKeys


def first_per_key(
    rows: DataFrame,
    by: Sequence[str],
    order: Sequence[ColumnOrName],
    hot: HotKeys | None = None,
    **aggregates: Column,
) -> DataFrame:
    """Return the first row for each key, along with any additional per-key ``aggregates``."""
    return _select_one_per_key(rows, by, order, F.min, hot, aggregates)


def last_per_key(
    rows: DataFrame,
    by: Sequence[str],
    order: Sequence[ColumnOrName],
    hot: HotKeys | None = None,
    **aggregates: Column,
) -> DataFrame:
    """Return the last row for each key, along with any additional per-key ``aggregates``."""
    return _select_one_per_key(rows, by, order, F.max, hot, aggregates)


def _select_one_per_key(
    rows: DataFrame,
    by: Sequence[str],
    order: Sequence[ColumnOrName],
    min_or_max: Callable[[Column], Column],
    hot: HotKeys | None,
    aggregates: Mapping[str, Column],
) -> DataFrame:
    # One struct serves as both sort key and payload, so a column named in the sort order is shuffled only once.
    value_cols = [name for name in rows.columns if name not in by]
    fields = {
        column if isinstance(column, str) else f"_{index}": column
        for index, column in enumerate([*order, *value_cols])
    }
    # Spark uses a sort-based aggregate here and compares eight-byte key prefixes first. Study and subject ids share
    # a prefix, so a leading hash avoids most full comparisons.
    key_hash = xxhash64(*(hot.by if hot else by))

    def select_rows(df: DataFrame) -> DataFrame:
        aggregated = df.groupBy(key_hash, *by).agg(
            *alias_columns(
                _row=min_or_max(struct(*alias_columns(**fields))), **aggregates
            )
        )
        return aggregated.select(
            *by, *(col("_row")[name].alias(name) for name in value_cols), *aggregates
        )

    return (
        GroupedRows.of(rows, hot.by, hot).reduced(select_rows).rows()
        if hot
        else select_rows(rows)
    )


def join_first_child(
    parents: DataFrame,
    children: DataFrame,
    by: Sequence[str],
    order: Sequence[ColumnOrName],
) -> DataFrame:
    """Left join each parent to its first child. Child columns are null for a parent without children."""
    return null_safe_join(parents, first_per_key(children, by, order), by)


def join_last_child(
    parents: DataFrame,
    children: DataFrame,
    by: Sequence[str],
    order: Sequence[ColumnOrName],
) -> DataFrame:
    """Left join each parent to its last child. Child columns are null for a parent without children."""
    return null_safe_join(parents, last_per_key(children, by, order), by)


@dataclass(frozen=True)
class EventSource:
    """A source table with an optional event filter and a column mapping to the shared event schema."""

    name: str
    rows: DataFrame
    values: Mapping[str, ColumnOrName]
    condition: Column | None = None


def union_event_sources(sources: Sequence[EventSource], by: Sequence[str]) -> DataFrame:
    """Union the events of all sources, tagging each with its ``source`` name and ``source_number``."""
    return union_by_name(
        (
            source.rows
            if source.condition is None
            else source.rows.filter(source.condition)
        ).select(
            *by,
            *alias_columns(
                **source.values, source=lit(source.name), source_number=lit(number)
            ),
        )
        for number, source in enumerate(sources, 1)
    )
