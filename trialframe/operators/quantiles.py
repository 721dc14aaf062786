"""Exact medians computed without collecting a group's values in a single task."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col

from trialframe.operators.groups import GroupedRows
from trialframe.runtime import checkpoint


def compute_medians(
    df: DataFrame, by: Sequence[str], value_col: str, output_col: str
) -> DataFrame:
    """Compute the median of each group's non-null values, averaging the two middle values if the count is even.

    Values are first aggregated into frequencies, then a cumulative count locates the middle values.
    """
    frequencies = checkpoint(
        df.filter(col(value_col).isNotNull()).groupBy(*by, value_col).count()
    )
    with_counts = (
        GroupedRows.of(frequencies, by)
        .running_sums([value_col], _up_to=col("count"))
        .totals(_size=F.sum("count"))
    )
    running_count = col("_up_to")
    group_size = col("_size")
    middle_df = with_counts.rows().filter(
        (2 * running_count >= group_size)
        & (2 * (running_count - col("count")) <= group_size)
    )
    return middle_df.groupBy(*by).agg(avg(value_col).alias(output_col))
