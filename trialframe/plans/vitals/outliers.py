"""Within-subject outlier detection, using median-based statistics to avoid outlier masking."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, try_divide, when

from trialframe.operators.groups import GroupedRows
from trialframe.operators.joins import lookup
from trialframe.operators.quantiles import compute_medians
from trialframe.plans.vitals.values import (
    RECORD_KEY,
    has_record_key,
    get_latest_versions,
    filter_valid_measurements,
)
from trialframe.runtime import scratch_table
from trialframe.sources.tables import read_table

# Scale factor from median absolute deviation (MAD) to standard deviation for normally distributed data.
_MAD_TO_SD = 1.4826
_MIN_READINGS = 3


def with_series_medians(vitals: DataFrame) -> DataFrame:
    """Return each record's latest reading, with the reading count and median (``expected``) for its subject and test.

    All steps share one shuffle by subject. Skewed subjects with very many readings are ranked in slices instead.
    """
    by_subject = GroupedRows.of(vitals.filter(has_record_key()), ["studyid", "usubjid"])
    readings = by_subject.reduced(
        lambda df: filter_valid_measurements(get_latest_versions(df)).select(
            *RECORD_KEY, "vstestcd", "aval"
        )
    )
    ranked = readings.numbered("place", ["vstestcd", "aval", "vsseq"])
    with_counts = ranked.totals(
        ["vstestcd"], n_readings=count("*"), first=F.min("place")
    )
    is_median_row = (
        F.abs(2 * (col("place") - col("first")) + 1 - col("n_readings")) <= 1
    )
    return (
        with_counts.totals(["vstestcd"], expected=avg(when(is_median_row, col("aval"))))
        .rows()
        .drop("place", "first")
    )


def vitals_outlier_review(
    spark: SparkSession, input_dir: str, *, threshold: float = 5.0
) -> DataFrame:
    """Find readings far from the subject's median, such as misplaced decimal points, for site review.

    A reading is an outlier if it deviates by more than ``threshold`` times its test's ``spread``, a robust
    within-subject standard deviation pooled across studies. ``score`` is the deviation divided by ``spread``, or null
    if that is 0. Records are deduplicated to their latest version; series with fewer than three readings are excluded.
    """
    with_medians = with_series_medians(read_table(spark, input_dir, "sdtm_vs"))
    readings = scratch_table(with_medians.filter(col("n_readings") >= _MIN_READINGS))
    deviation = col("aval") - col("expected")
    spread = col("spread")
    mad_by_test = compute_medians(
        readings.withColumn("distance", F.abs(deviation)),
        ["vstestcd"],
        "distance",
        "spread",
    )
    spreads = scratch_table(mad_by_test.withColumn("spread", _MAD_TO_SD * spread))
    outliers = lookup(readings, spreads, ["vstestcd"], "inner").filter(
        F.abs(deviation) > threshold * spread
    )
    score = try_divide(deviation, spread).alias("score")
    return outliers.select(
        *RECORD_KEY, "vstestcd", "aval", "expected", "spread", score, "n_readings"
    )
