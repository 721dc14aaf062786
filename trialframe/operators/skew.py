"""Data skew detection: finding hot keys that have too many rows for a single task."""

from __future__ import annotations

from collections.abc import Sequence
from functools import cached_property

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, expr, when

from trialframe.runtime import get_shuffle_partitions, estimate_num_partitions

MAX_GROUP_ROWS_SETTING = "spark.trialframe.maxGroupRows"
DEFAULT_MAX_GROUP_ROWS = 200_000

# Any key outside the top 4096 has less than 1/4096 of the rows, which is a normal load for one task.
MAX_HOT_KEYS = 4096
# Several splits of a key can be assigned to the same task, so splits are sized for this many to fit.
SPLITS_PER_TASK = 4
# A key with up to this many rows uses only a small fraction of a task's capacity.
PREAGGREGATION_THRESHOLD_ROWS = 10_000


class HotKeys:
    """Lazily detects values of the key ``by`` that have more rows than ``spark.trialframe.maxGroupRows``.

    Only the key columns are read, and only a bounded list of key hashes is collected. Detection affects a group's
    execution strategy but never its results, so a hash collision or a missed key can only hurt performance.

    The result is also valid for any subset of the rows and any composite key that includes these columns, so one
    cheap scan of an unfiltered input can be reused by several downstream steps.
    """

    def __init__(self, rows: DataFrame, by: Sequence[str]):
        self._rows, self.by = rows, by
        # Use a SQL string, because building thousands of literals individually would cost one JVM call each.
        self._hash = f"xxhash64({', '.join(f'`{name}`' for name in by)})"

    def exist(self) -> bool:
        return bool(self._pieces)

    def is_hot(self) -> Column:
        return expr(
            f"{self._hash} IN ({', '.join(f'{key_hash}L' for key_hash in self._pieces)})"
        )

    def n_pieces(self) -> Column:
        """Return the number of splits for each row's key, which is 1 unless the key is hot."""
        map_entries = ", ".join(
            f"{key_hash}L, {n_splits}" for key_hash, n_splits in self._pieces.items()
        )
        return when(self.is_hot(), expr(f"map({map_entries})[{self._hash}]")).otherwise(
            1
        )

    def n_rows(self) -> int:
        """Return the total number of input rows."""
        return self._sizes.get(None, 0)

    def n_hot_rows(self) -> int:
        """Return the number of input rows with a hot key."""
        return sum(self._sizes[key_hash] for key_hash in self._pieces)

    @cached_property
    def _pieces(self) -> dict[int, int]:
        spark = self._rows.sparkSession

        def compute_num_splits(row_count: int) -> int:
            max_splits = estimate_num_partitions(
                spark, SPLITS_PER_TASK * row_count
            ) or get_shuffle_partitions(spark)
            return min(SPLITS_PER_TASK * row_count // self._limit, max_splits)

        return {
            key_hash: compute_num_splits(row_count)
            for key_hash, row_count in self._sizes.items()
            if key_hash is not None
        }

    @cached_property
    def _limit(self) -> int:
        return int(
            self._rows.sparkSession.conf.get(
                MAX_GROUP_ROWS_SETTING, str(DEFAULT_MAX_GROUP_ROWS)
            )
        )

    @cached_property
    def _sizes(self) -> dict[int | None, int]:
        """Row counts by hot key hash, with the table's total row count stored under ``None``."""
        key_counts = (
            self._rows.selectExpr(f"{self._hash} AS key").groupBy("key").count()
        )
        rollup_expr = (
            f"explode(if(count > {self._limit}, array(NULL, key), array(NULL))) AS key"
        )
        totals = (
            key_counts.selectExpr(rollup_expr, "count")
            .groupBy("key")
            .agg(F.sum("count").alias("size"))
        )
        return dict(totals.orderBy(desc("size")).limit(1 + MAX_HOT_KEYS).collect())


class PreaggregationHotKeys(HotKeys):
    """Also flags keys above ``PREAGGREGATION_THRESHOLD_ROWS``, for steps that aggregate cheaply before a shuffle."""

    def __init__(self, rows: DataFrame, by: Sequence[str]):
        super().__init__(rows, by)
        self._limit = min(self._limit, PREAGGREGATION_THRESHOLD_ROWS)


class PrecountedHotKeys(HotKeys):
    """Detects hot keys from the precomputed key counts of a table with ``n_rows`` rows, avoiding a second shuffle.

    ``counts`` has one row per key, with the ``by`` columns and ``count``. It may omit keys too rare to be hot.
    """

    def __init__(self, counts: DataFrame, by: Sequence[str], n_rows: int):
        super().__init__(counts, by)
        self._n_rows = n_rows

    @cached_property
    def _sizes(self) -> dict[int | None, int]:
        hot_key_counts = self._rows.filter(col("count") > self._limit).selectExpr(
            f"{self._hash} AS key", "count"
        )
        return {
            None: self._n_rows,
            **dict(hot_key_counts.orderBy(desc("count")).limit(MAX_HOT_KEYS).collect()),
        }
