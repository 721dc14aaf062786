"""Vital signs by visit: summary statistics, percentiles and last observation carried forward (LOCF)."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    collect_set,
    count,
    explode,
    isnull,
    kll_merge_agg_double,
    kll_sketch_agg_double,
    kll_sketch_get_quantile_double,
    lead,
    lit,
    map_from_arrays,
    stddev,
    when,
)

from trialframe.functions import alias_columns
from trialframe.functions.numbers import snap_to_zero
from trialframe.functions.text import empty_to_null, non_empty
from trialframe.operators.groups import GroupedRows
from trialframe.operators.joins import lookup
from trialframe.operators.quantiles import compute_medians
from trialframe.operators.skew import HotKeys
from trialframe.plans.safety.population import treated
from trialframe.plans.vitals.values import (
    BASELINE_VISIT,
    get_latest_values,
    filter_valid_measurements,
    get_scheduled_readings,
)
from trialframe.runtime import checkpoint, sketch_salt
from trialframe.sources.tables import read_table, read_tables

# A KLL sketch of this size has a normalized rank error below 1/2,000, with 99% confidence.
SKETCH_SIZE = 8192


def vitals_visit_summary(spark: SparkSession, input_dir: str) -> DataFrame:
    """Summarise vital signs and their mean change from baseline by arm, test and visit, with one value per subject."""
    vitals, subjects = read_tables(spark, input_dir, "sdtm_vs", "adsl")
    group_cols = ["trt01a", "vstestcd", "visit"]
    per_visit = (
        GroupedRows.of(
            filter_valid_measurements(vitals).filter(non_empty("visit")),
            ["usubjid"],
            HotKeys(vitals, ["usubjid"]),
        )
        .reduced(
            lambda readings: get_latest_values(
                readings, ["usubjid", "vstestcd", "visit"]
            )
        )
        .totals(
            ["vstestcd"], base=F.max(when(col("visit") == BASELINE_VISIT, col("aval")))
        )
        .reduced(lambda visits: visits.join(treated(subjects), "usubjid"))
        .rows()
    )
    values = checkpoint(per_visit.select(*group_cols, "aval", "base"))
    summary = (
        values.groupBy(*group_cols)
        .agg(
            *alias_columns(
                n=count("*"), mean_value=avg("aval"), sd_value=stddev("aval")
            ),
            *alias_columns(min_value=F.min("aval"), max_value=F.max("aval")),
            *alias_columns(
                n_change=count("base"), mean_change=avg(col("aval") - col("base"))
            ),
        )
        .join(compute_medians(values, group_cols, "aval", "median_value"), group_cols)
    )
    stat_cols = ["mean_value", "sd_value", "median_value", "min_value", "max_value"]
    cleaned = summary.withColumns(
        {name: snap_to_zero(name) for name in [*stat_cols, "mean_change"]}
    )
    return cleaned.select(*group_cols, "n", *stat_cols, "n_change", "mean_change")


def vitals_carried_forward(spark: SparkSession, input_dir: str) -> DataFrame:
    """Forward-fill each subject's missed visits (LOCF) through the end of their study's schedule.

    A study's schedule is its observed weeks. Week numbers have at most three digits, bounding schedule and window size.
    """
    series_key = ["studyid", "usubjid", "vstestcd"]
    vitals = read_table(spark, input_dir, "sdtm_vs")
    readings = get_scheduled_readings(vitals).filter(
        non_empty("studyid") & non_empty("usubjid")
    )
    schedules = readings.groupBy("studyid").agg(
        collect_set("week_number").alias("schedule")
    )
    latest = get_latest_values(
        readings, [*series_key, "week_number"], HotKeys(vitals, ["usubjid"])
    )
    observed = latest.withColumnRenamed("week_number", "source_week")
    intervals = observed.withColumn(
        "until",
        lead("source_week").over(
            Window.partitionBy(*series_key).orderBy("source_week")
        ),
    )
    covered_weeks = F.filter(
        "schedule",
        lambda week: (week >= col("source_week"))
        & (isnull("until") | (week < col("until"))),
    )
    return (
        lookup(intervals, schedules, ["studyid"], "inner", HotKeys(vitals, ["studyid"]))
        .select(
            *series_key,
            explode(covered_weeks).alias("week_number"),
            "aval",
            "source_week",
        )
        .withColumn("carried", col("source_week") < col("week_number"))
    )


def approx_vitals_quantiles(
    spark: SparkSession,
    input_dir: str,
    *,
    percentiles: Sequence[int] = (1, 5, 25, 50, 75, 95, 99),
) -> DataFrame:
    """Estimate percentiles per vital sign and visit across all studies, using mergeable, bounded-size KLL sketches."""
    measurements = filter_valid_measurements(read_table(spark, input_dir, "sdtm_vs"))
    ranks = lit([percentile / 100 for percentile in percentiles])
    estimates = kll_sketch_get_quantile_double(
        kll_merge_agg_double("sketch", SKETCH_SIZE), ranks
    )
    return (
        measurements.select(
            "vstestcd", empty_to_null("visit").alias("visit"), "aval", sketch_salt()
        )
        .groupBy("vstestcd", "visit", "salt")
        .agg(
            *alias_columns(
                n=count("*"), sketch=kll_sketch_agg_double("aval", SKETCH_SIZE)
            )
        )
        .groupBy("vstestcd", "visit")
        .agg(
            *alias_columns(
                n=F.sum("n"),
                estimates=map_from_arrays(lit(list(percentiles)), estimates),
            )
        )
        .select("*", explode("estimates").alias("percentile", "estimate"))
        .select("vstestcd", "visit", "percentile", "n", "estimate")
    )
