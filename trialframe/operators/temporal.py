"""As-of joins, range joins and interval merging that avoid a per-key Cartesian product.

Hot keys are pre-aggregated to one row per day and series before window functions are applied. Window partition size
is therefore bounded by the date range, regardless of how many records a key has.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    asc_nulls_last,
    call_function,
    coalesce,
    col,
    collect_set,
    concat,
    count_if,
    datediff,
    explode,
    expr,
    greatest,
    inline,
    isnotnull,
    isnull,
    last,
    least,
    lit,
    pmod,
    sequence,
    struct,
    when,
)

from trialframe.functions import ColumnOrName, alias_columns
from trialframe.operators.extremes import last_per_key
from trialframe.operators.joins import lookup, union_by_name
from trialframe.operators.skew import PreaggregationHotKeys, HotKeys
from trialframe.runtime import scratch_table, spread

# For keys with up to this many intervals, a direct join is cheaper than splitting the intervals into blocks.
SMALL_INTERVAL_COUNT = 32

# Weight of a history row when sizing partitions. An as-of task holds two sorts at once: history and lookups.
_AS_OF_WEIGHT = 4

# Calendar blocks grow eightfold from one level to the next. Two top-level blocks span years 1 to 9999.
_BLOCK_BITS = 3
_BLOCK_SHIFTS = list(range(0, 22, _BLOCK_BITS))
_CALENDAR_DAYS = 2 << _BLOCK_SHIFTS[-1]


def get_latest_as_of(
    dates: DataFrame,
    history: DataFrame,
    by: Sequence[str],
    date_col: str,
    effective_date_col: str,
    series: Sequence[str] = (),
    ties: Sequence[ColumnOrName] = (),
    hot: HotKeys | None = None,
) -> DataFrame:
    """Return the latest history row effective on or before each distinct key and ``date_col`` in ``dates``.

    If ``series`` is given, each series of a key is matched separately. ``ties`` orders rows with the same
    ``effective_date_col``, and the last is selected. Dates with no matching history are omitted.

    The history is shuffled once by key, and only hot keys are pre-aggregated to one row per day and series. Hot keys
    are detected eagerly unless ``hot`` is provided.
    """
    series_key = [*by, *series]
    value_cols = history.drop(*series_key).columns
    hot = hot or PreaggregationHotKeys(history, by)
    is_hot = hot.is_hot() if hot.exist() else lit(False)
    daily_latest = last_per_key(
        history.filter(is_hot), [*series_key, effective_date_col], ties
    )
    lookups = (
        dates.select(*by, col(date_col).alias(effective_date_col))
        .distinct()
        .withColumn("_asked", lit(True))
    )
    df = spread(
        union_by_name([history.filter(~is_hot), daily_latest, lookups]),
        by,
        _AS_OF_WEIGHT * hot.n_rows(),
    )
    is_lookup = isnotnull("_asked")
    if series:
        df = _expand_lookups_by_series(df, by, series, effective_date_col, is_lookup)

    # Tie-breakers come first in the struct, so it also orders rows within a date. Lookups have a null and sort last.
    fields = {
        column if isinstance(column, str) else f"_{index}": column
        for index, column in enumerate([*ties, *value_cols])
    }
    df = df.select(
        *series_key,
        col(effective_date_col).alias(date_col),
        when(~is_lookup, struct(*alias_columns(**fields))).alias("_row"),
    )
    date_window = Window.partitionBy(*series_key).orderBy(
        date_col, asc_nulls_last("_row")
    )
    running_window = date_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    return (
        df.withColumn("_answer", last("_row", ignorenulls=True).over(running_window))
        .filter(isnull("_row") & isnotnull("_answer"))
        .select(
            *series_key,
            date_col,
            *(col("_answer")[name].alias(name) for name in value_cols),
        )
    )


def _expand_lookups_by_series(
    df: DataFrame,
    by: Sequence[str],
    series: Sequence[str],
    date_col: str,
    is_lookup: Column,
) -> DataFrame:
    """Replicate each lookup row for every series of its key, and drop history after the key's last lookup date."""
    other_cols = df.drop(*series).columns
    key_window = Window.partitionBy(*by)
    key_aggregates = alias_columns(
        _all_series=collect_set("_series").over(key_window),
        _last_asked=F.max(when(is_lookup, col(date_col))).over(key_window),
    )
    return (
        df.select(*other_cols, when(~is_lookup, struct(*series)).alias("_series"))
        .select("*", *key_aggregates)
        .filter(col(date_col) <= col("_last_asked"))
        .select(
            *other_cols,
            inline(when(is_lookup, col("_all_series")).otherwise(array("_series"))),
        )
    )


def find_best_covering_interval(
    dates: DataFrame,
    intervals: DataFrame,
    by: list[str],
    date_col: str,
    start: str,
    end: str,
    order_by: Sequence[ColumnOrName],
) -> DataFrame:
    """Return the last covering interval by ``order_by`` for each distinct key and ``date_col`` in ``dates``.

    Bounds are inclusive and a null ``end`` is open-ended. Dates with no covering interval are omitted. Each date is
    joined to at most ``SMALL_INTERVAL_COUNT`` candidates: keys with up to that many intervals are joined directly,
    and the rest are joined on calendar blocks.
    """
    dates = dates.select(*by, date_col).distinct()
    covers_date = col(date_col).between(col(start), coalesce(end, date_col))
    hot_keys = scratch_table(
        intervals.groupBy(*by)
        .count()
        .filter(col("count") > SMALL_INTERVAL_COUNT)
        .select(*by)
    )
    if hot_keys.isEmpty():
        return last_per_key(
            dates.join(intervals, by).filter(covers_date), [*by, date_col], order_by
        )
    direct_matches = dates.join(
        lookup(intervals, hot_keys, by, "left_anti"), by
    ).filter(covers_date)
    dates, intervals = (
        lookup(df, hot_keys, by, "left_semi") for df in (dates, intervals)
    )
    block_matches = _find_candidate_intervals(
        dates,
        last_per_key(intervals, [*by, start, end], order_by),
        by,
        date_col,
        start,
        end,
        order_by,
    )
    return last_per_key(
        direct_matches.unionByName(block_matches), [*by, date_col], order_by
    )


def _find_candidate_intervals(
    dates: DataFrame,
    intervals: DataFrame,
    by: list[str],
    date_col: str,
    start: str,
    end: str,
    order_by: Sequence[ColumnOrName],
) -> DataFrame:
    """Return at most eight candidates per date, including its best covering interval, regardless of how many overlap.

    Each interval is split into a few aligned calendar blocks, and only the best interval per block is kept. A date
    falls in exactly one block at each level.
    """
    end_exclusive = coalesce(_day_number(end) + 1, lit(_CALENDAR_DAYS))
    exploded_shifts = explode(lit(_BLOCK_SHIFTS))
    shift = col("_shift")
    exploded_blocks = explode(_blocks_within(_day_number(start), end_exclusive, shift))
    interval_blocks = intervals.withColumn("_shift", exploded_shifts).withColumn(
        "_block", exploded_blocks
    )
    lookups = dates.withColumn("_shift", exploded_shifts).withColumn(
        "_block", _block_index(_day_number(date_col), shift)
    )
    join_keys = [*by, "_shift", "_block"]
    # Force a sort-merge join: size estimates ignore the explode on both sides and could trigger an unsafe broadcast.
    return (
        lookups.hint("merge")
        .join(last_per_key(interval_blocks, join_keys, order_by), join_keys)
        .drop("_shift", "_block")
    )


def _day_number(date_col: str) -> Column:
    return datediff(date_col, expr("DATE '0001-01-01'"))


def _block_index(day_number: Column, shift: Column) -> Column:
    return call_function("shiftright", day_number, shift)


def _blocks_within(start: Column, end_exclusive: Column, shift: Column) -> Column:
    """Return the blocks at one level that fit within days ``[start, end_exclusive)`` but whose parent blocks do not."""

    def build_range(low: Column, high: Column) -> Column:
        return when(low < high, sequence(low, high - 1)).otherwise(array())

    fan_out = 1 << _BLOCK_BITS
    low = _block_index(start - 1, shift) + 1
    high = _block_index(end_exclusive, shift)
    parent_start = least(low + pmod(-low, lit(fan_out)), high)
    parent_end = greatest(high - high % fan_out, parent_start)
    return when(
        low < high,
        concat(build_range(low, parent_start), build_range(parent_end, high)),
    )


def merge_intervals(
    intervals: DataFrame, by: Sequence[str], start: str, end: str, **amounts: Column
) -> DataFrame:
    """Merge each key's overlapping, nested and adjacent date intervals into continuous episodes.

    Returns the key, ``episode`` (numbered chronologically from 1), its ``start`` and ``end``, the ``gap_days`` before
    it, and each of ``amounts`` summed over the episode's intervals. Intervals must not end before they start.
    """
    daily_df = intervals.groupBy(*by, start).agg(
        F.max(end).alias(end),
        *(F.sum(amount).alias(name) for name, amount in amounts.items()),
    )
    date_window = Window.partitionBy(*by).orderBy(start)
    previous_max_end = F.max(end).over(
        date_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    is_new_episode = col("gap_days").isNull() | (col("gap_days") > 0)
    numbered_df = daily_df.withColumn(
        "gap_days", datediff(start, previous_max_end) - 1
    ).withColumn(
        "episode",
        count_if(is_new_episode)
        .over(date_window.rowsBetween(Window.unboundedPreceding, 0))
        .cast("int"),
    )
    return numbered_df.groupBy(*by, "episode").agg(
        F.min(start).alias(start),
        F.max(end).alias(end),
        F.max(when(is_new_episode, col("gap_days"))).alias("gap_days"),
        *(F.sum(name).alias(name) for name in amounts),
    )
