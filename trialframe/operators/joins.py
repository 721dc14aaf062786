"""Null-safe joins, with salting to distribute skewed keys across tasks."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    broadcast,
    col,
    explode,
    lit,
    sequence,
    spark_partition_id,
    struct,
)

from trialframe.operators.skew import HotKeys
from trialframe.runtime import spread, estimate_num_partitions

# Hot keys cannot be detected ahead of time in a stream, so every key is salted into this many buckets.
STREAM_SALTS = 32


def union_by_name(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def null_safe_join(
    left: DataFrame,
    right: DataFrame,
    by: Sequence[str],
    how: str = "left",
    about_rows: int = 0,
) -> DataFrame:
    """Perform a null-safe inner, left, semi or anti join on ``by``. The join keys appear once in the result.

    If there are no hot keys, pass the larger side's estimated row count as ``about_rows`` to bound each task's sort.
    """
    if estimate_num_partitions(left.sparkSession, about_rows):
        # eqNullSafe would trigger another shuffle. Inside a struct, plain equality is already null-safe.
        left, right = (
            spread(side.withColumn("_key", struct(*by)), ["_key"], about_rows)
            for side in (left, right)
        )
        return left.join(right.drop(*by), "_key", how).drop("_key")
    right_aliases = {name: f"_right_{name}" for name in by}
    conditions = [
        col(name).eqNullSafe(col(alias)) for name, alias in right_aliases.items()
    ]
    return left.join(right.withColumnsRenamed(right_aliases), conditions, how).drop(
        *right_aliases.values()
    )


def lookup(
    records: DataFrame,
    lookup_df: DataFrame,
    by: Sequence[str],
    how: str = "left",
    hot: HotKeys | None = None,
) -> DataFrame:
    """Join large, possibly skewed ``records`` to a lookup table with few rows per key, using ``null_safe_join``.

    A lookup table within Spark's broadcast threshold is broadcast, so the records are not shuffled. Otherwise, the
    records of a hot key are salted by source partition id, which also separates exact duplicates, and only that key's
    lookup rows are replicated for each salt. Hot keys are detected from the records unless ``hot`` is given. Detection
    also counts the records, which determines the number of partitions for the join.
    """
    if _fits_broadcast(lookup_df):
        return null_safe_join(records, broadcast(lookup_df), by, how)
    hot = hot or HotKeys(records, by)
    if records.isStreaming:
        n_salts, about_rows = lit(STREAM_SALTS), 0
    elif hot.exist():
        n_salts, about_rows = hot.n_pieces(), hot.n_rows()
    else:
        return null_safe_join(records, lookup_df, by, how, hot.n_rows())
    salted = records.withColumn("_salt", spark_partition_id() % n_salts)
    replicated = lookup_df.withColumn("_salt", explode(sequence(lit(0), n_salts - 1)))
    return null_safe_join(salted, replicated, [*by, "_salt"], how, about_rows).drop(
        "_salt"
    )


def _fits_broadcast(rows: DataFrame) -> bool:
    """Return whether Spark's size estimate, based on the input files, is within its broadcast threshold."""
    threshold = (
        rows.sparkSession._jsparkSession.sessionState()
        .conf()
        .autoBroadcastJoinThreshold()
    )
    return rows._jdf.queryExecution().optimizedPlan().stats().sizeInBytes() <= threshold
