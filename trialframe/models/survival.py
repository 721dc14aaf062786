"""Time-to-event curves."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count_if,
    desc,
    product,
    sqrt,
    try_divide,
    zeroifnull,
)


def kaplan_meier(
    subjects: DataFrame, by: Sequence[str], day_col: str, event_col: str
) -> DataFrame:
    """Compute the Kaplan-Meier estimate for each group on every day that a subject's follow-up ends.

    Returns ``n_at_risk``, ``n_events``, ``n_censored``, ``survival`` and Greenwood's ``se``, which is 0 once survival
    reaches 0. Subjects are aggregated by day first, so window size is bounded by the length of follow-up.
    """
    events = col("n_events")
    at_risk = col("n_at_risk")
    daily_counts = subjects.groupBy(*by, day_col).agg(
        count_if(event_col).alias("n_events"),
        count_if(~col(event_col)).alias("n_censored"),
    )
    group_window = Window.partitionBy(*by)
    cumulative_window = group_window.orderBy(day_col)
    variance = F.sum(try_divide(events / at_risk, at_risk - events)).over(
        cumulative_window
    )
    return (
        daily_counts.withColumn(
            "n_at_risk",
            F.sum(events + col("n_censored")).over(group_window.orderBy(desc(day_col))),
        )
        .withColumn("survival", product(1 - events / at_risk).over(cumulative_window))
        .withColumn("se", col("survival") * sqrt(zeroifnull(variance)))
    )
