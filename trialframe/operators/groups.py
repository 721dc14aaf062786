"""Window functions that scale to heavily skewed groups.

A plain window sorts each group in a single task. Here only ordinary groups take that path, sharing one shuffle across
any number of steps. Oversized groups are range partitioned; each partition is processed by its own task and then
offset by the totals of the preceding partitions. Both paths produce the same values, and both scale the partition
count with the row count, so that per-task memory does not grow with the table.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    broadcast,
    col,
    count,
    dense_rank,
    lead,
    lit,
    monotonically_increasing_id,
    row_number,
    spark_partition_id,
    struct,
    when,
)

from trialframe.functions import ColumnOrName, alias_columns
from trialframe.operators.joins import null_safe_join, lookup
from trialframe.operators.skew import SPLITS_PER_TASK, HotKeys
from trialframe.runtime import (
    checkpoint,
    repartition_evenly,
    spread,
    estimate_num_partitions,
)

Order = Sequence[ColumnOrName]
Step = Callable[[DataFrame], DataFrame]


@dataclass(frozen=True)
class GroupedRows:
    """A DataFrame grouped by ``by``. Chain any number of steps, then call ``rows`` to get the result::

        GroupedRows.of(events, ["usubjid"]).numbered("row_num", ["day", "id"]).totals(first_day=F.min("day")).rows()

    Every ``order`` must be unique within a group, so that results do not depend on partitioning.
    Detecting oversized groups eagerly runs a Spark job, and so does each step if there are any.
    """

    by: Sequence[str]
    ordinary: DataFrame
    oversized: DataFrame | None
    n_oversized: int = 0  # estimated initial row count of the oversized groups
    cheap_to_reread: bool = (
        False  # whether the oversized rows come from a checkpoint with no subsequent shuffle
    )

    @classmethod
    def of(
        cls, df: DataFrame, by: Sequence[str], hot: HotKeys | None = None
    ) -> GroupedRows:
        """Group ``df``, detecting hot keys unless ``hot`` already provides them for the same columns."""
        hot = hot or HotKeys(df, by)
        if not hot.exist():
            return cls(by, spread(df, by, hot.n_rows()), None)
        ordinary = spread(df.filter(~hot.is_hot()), by, hot.n_rows() - hot.n_hot_rows())
        return cls(by, ordinary, df.filter(hot.is_hot()), hot.n_hot_rows())

    def rows(self) -> DataFrame:
        return (
            self.ordinary
            if self.oversized is None
            else self.ordinary.unionByName(self.oversized)
        )

    def reduced(self, step: Step) -> GroupedRows:
        """Apply an aggregation or join whose key includes ``by``. Ordinary groups need no additional shuffle."""
        oversized = None if self.oversized is None else step(self.oversized)
        return GroupedRows(self.by, step(self.ordinary), oversized, self.n_oversized)

    def distinct(self) -> GroupedRows:
        """Drop duplicate rows."""
        return self.reduced(lambda df: df.distinct())

    def numbered(self, output_col: str, order: Order) -> GroupedRows:
        """Add a 1-based row number within each group."""
        return self._step(
            lambda df: df.withColumn(
                output_col, row_number().over(self._window(order)).cast("long")
            ),
            lambda df: _range_partitioned_row_number(
                df, self.by, order, output_col, self.n_oversized
            ),
            cheap_to_reread=True,
        )

    def running_sums(self, order: Order, **amounts: Column) -> GroupedRows:
        """Add a running sum of each non-null amount within the group, up to and including the current row."""
        return self._step(
            lambda df: _add_running_sums(df, self._window(order), amounts),
            lambda df: _range_partitioned_running_sums(
                df, self.by, order, amounts, self.n_oversized
            ),
        )

    def totals(self, within: Sequence[str] = (), **aggregates: Column) -> GroupedRows:
        """Add aggregates to each row, computed over its whole group or over the subgroup defined by ``within``."""
        key_cols = [*self.by, *within]
        windowed = {
            name: value.over(Window.partitionBy(*key_cols))
            for name, value in aggregates.items()
        }

        def join_totals(df: DataFrame) -> DataFrame:
            totals = df.groupBy(*key_cols).agg(*alias_columns(**aggregates))
            # Whole-group totals are safe to broadcast: one row per oversized group, so at most MAX_HOT_KEYS rows.
            return (
                lookup(df, totals, key_cols)
                if within
                else null_safe_join(df, broadcast(totals), key_cols)
            )

        return self._scattered()._step(
            lambda df: df.withColumns(windowed), join_totals, cheap_to_reread=not within
        )

    def dense_ranked(self, output_col: str, value_col: str) -> GroupedRows:
        """Add the 1-based dense rank of ``value_col`` within each group. Null values get a null rank."""
        is_not_null = col(value_col).isNotNull()
        key_cols = [*self.by, value_col]
        rank = when(
            is_not_null,
            dense_rank().over(self._window([asc_nulls_last(value_col)])).cast("long"),
        )

        def rank_distinct_values(df: DataFrame) -> DataFrame:
            ranks = _range_partitioned_row_number(
                df.filter(is_not_null).select(key_cols).distinct(),
                self.by,
                [value_col],
                output_col,
            )
            return lookup(df, ranks, key_cols)

        return self._step(
            lambda df: df.withColumn(output_col, rank), rank_distinct_values
        )

    def shifted(
        self, row_number_col: str, offset: int, **values: ColumnOrName
    ) -> GroupedRows:
        """Add values that lead by ``offset`` rows (lag, if negative), using row numbers from ``numbered``."""
        window = self._window([row_number_col])

        def join_shifted_rows(df: DataFrame) -> DataFrame:
            shifted_df = df.select(
                *self.by,
                (col(row_number_col) - offset).alias(row_number_col),
                *alias_columns(**values),
            )
            return null_safe_join(
                df, shifted_df, [*self.by, row_number_col], about_rows=self.n_oversized
            )

        lead_cols = {
            name: lead(value, offset).over(window) for name, value in values.items()
        }
        return self._step(lambda df: df.withColumns(lead_cols), join_shifted_rows)

    def _window(self, order: Order) -> WindowSpec:
        return Window.partitionBy(*self.by).orderBy(*order)

    def _scattered(self) -> GroupedRows:
        """Split oversized groups into small partitions: an aggregate may sort a whole one, and a lookup won't split it."""
        if self.oversized is None or self.cheap_to_reread:
            return self
        return replace(
            self,
            oversized=repartition_evenly(
                self.oversized, SPLITS_PER_TASK * self.n_oversized
            ),
        )

    def _step(
        self, ordinary_step: Step, oversized_step: Step, cheap_to_reread: bool = False
    ) -> GroupedRows:
        oversized = self.oversized
        if oversized is not None:
            # Checkpoint if needed, because every step reads the oversized groups at least twice.
            oversized = oversized_step(
                oversized if self.cheap_to_reread else checkpoint(oversized)
            )
        return GroupedRows(
            self.by,
            ordinary_step(self.ordinary),
            oversized,
            self.n_oversized,
            cheap_to_reread,
        )


def add_row_numbers(df: DataFrame, output_col: str, order: Order) -> DataFrame:
    """Add consecutive 1-based global row numbers, using one range shuffle instead of a single-partition window."""
    return _range_partitioned_row_number(
        df.withColumn("_table", lit(0)), ["_table"], order, output_col
    ).drop("_table")


def _range_partition(
    df: DataFrame, by: Sequence[str], order: Order, about_rows: int
) -> DataFrame:
    """Range partition ``df``, adding the partition id as ``_slice`` and an ``_ordinal`` that is consecutive within it.

    Spark resamples range boundaries whenever a plan runs, so the result is checkpointed to keep repeated reads stable.
    """
    n_partitions = estimate_num_partitions(df.sparkSession, about_rows)
    partitioned = (
        df.repartitionByRange(n_partitions, *by, *order)
        if n_partitions
        else df.repartitionByRange(*by, *order)
    )
    partitioned = partitioned.sortWithinPartitions(*by, *order)
    return checkpoint(
        partitioned.withColumns(
            {"_slice": spark_partition_id(), "_ordinal": monotonically_increasing_id()}
        )
    )


def _partition_offset(total: Column, by: Sequence[str]) -> Column:
    return F.sum(total).over(Window.partitionBy(*by).orderBy("_slice")) - total


def _join_offsets(df: DataFrame, offsets: DataFrame, by: Sequence[str]) -> DataFrame:
    # Safe to broadcast: ranges are contiguous, so there are fewer offsets than shuffle partitions plus MAX_HOT_KEYS.
    return null_safe_join(df, broadcast(offsets), [*by, "_slice"]).drop("_slice")


def _range_partitioned_row_number(
    df: DataFrame, by: Sequence[str], order: Order, output_col: str, about_rows: int = 0
) -> DataFrame:
    partitioned = _range_partition(df, by, order, about_rows)
    sizes = partitioned.groupBy(*by, "_slice").agg(
        *alias_columns(_size=count("*"), _first=F.min("_ordinal"))
    )
    offsets = sizes.select(
        *by,
        "_slice",
        (_partition_offset(col("_size"), by) + 1 - col("_first")).alias("_offset"),
    )
    numbered = _join_offsets(partitioned, offsets, by).withColumn(
        output_col, col("_ordinal") + col("_offset")
    )
    return numbered.drop("_ordinal", "_offset")


def _add_running_sums(
    df: DataFrame, window: WindowSpec, amounts: Mapping[str, Column]
) -> DataFrame:
    cumulative_window = window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return df.withColumns(
        {
            name: F.sum(amount).over(cumulative_window)
            for name, amount in amounts.items()
        }
    )


def _range_partitioned_running_sums(
    df: DataFrame,
    by: Sequence[str],
    order: Order,
    amounts: Mapping[str, Column],
    about_rows: int,
) -> DataFrame:
    partitioned = _range_partition(df, by, order, about_rows)
    totals = partitioned.groupBy(*by, "_slice").agg(
        *(F.sum(amount).alias(name) for name, amount in amounts.items())
    )
    offsets = struct(
        *(_partition_offset(col(name), by).alias(name) for name in amounts)
    )
    local_sums = _add_running_sums(
        partitioned, Window.partitionBy(*by, "_slice").orderBy("_ordinal"), amounts
    )
    joined = _join_offsets(
        local_sums, totals.select(*by, "_slice", offsets.alias("_offset")), by
    )
    summed = joined.withColumns(
        {name: col(name) + col("_offset")[name] for name in amounts}
    )
    return summed.drop("_ordinal", "_offset")
