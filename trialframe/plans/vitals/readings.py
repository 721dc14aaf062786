"""Single vital-sign readings placed against randomization, first dose and adverse events.

One continuously monitored subject can hold much of this table. Subjects' dates therefore reach the readings by
salted lookups, and windows leave such a subject to several tasks.
"""

from __future__ import annotations

import itertools
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    datediff,
    isnotnull,
    lit,
    try_divide,
    when,
)

from trialframe.functions import alias_columns
from trialframe.functions.categories import recode
from trialframe.functions.dates import parse_iso_date, study_day
from trialframe.functions.ordering import last_by
from trialframe.functions.text import non_empty
from trialframe.operators.extremes import last_per_key
from trialframe.operators.groups import GroupedRows
from trialframe.operators.joins import lookup, union_by_name
from trialframe.operators.skew import PreaggregationHotKeys, HotKeys
from trialframe.operators.temporal import get_latest_as_of
from trialframe.plans.exposure.doses import get_dosing_spans
from trialframe.plans.exposure.events import ONSET_KEY, get_event_onsets
from trialframe.plans.safety.population import treated
from trialframe.plans.tabulation.disposition import (
    RANDOMIZED,
    map_forms,
    randomization_date,
)
from trialframe.plans.vitals.values import LATEST_VALUE_ORDER, get_dated_readings
from trialframe.sources.tables import read_tables

# Typical adult normal ranges (inclusive), in mmHg, beats per minute and degrees Celsius.
NORMAL_RANGES = {
    "SYSBP": (90, 140),
    "DIABP": (60, 90),
    "PULSE": (60, 100),
    "TEMP": (36, 37.5),
}
PLANNED_WEEKS = (2, 4, 8, 12, 16, 24, 36, 52)


def vitals_study_days(spark: SparkSession, input_dir: str) -> DataFrame:
    """Derive each reading's study day from the subject's randomization date in the disposition domain or raw forms."""
    vitals, disposition, forms = read_tables(
        spark, input_dir, "sdtm_vs", "sdtm_ds", "ds_raw"
    )
    reference_dates = (
        union_by_name(
            df.select("usubjid", "dsdecod", "dsstdtc")
            for df in (disposition, map_forms(forms))
        )
        .filter(non_empty("usubjid") & (col("dsdecod") == RANDOMIZED))
        .groupBy("usubjid")
        .agg(randomization_date().alias("rfstdt"))
    )
    joined = lookup(
        vitals.select("usubjid", "vsseq", "vsdtc"), reference_dates, ["usubjid"]
    )
    return joined.withColumn("vsdy", study_day(parse_iso_date("vsdtc"), "rfstdt"))


def add_change_from_baseline(vitals: DataFrame, exposure: DataFrame) -> DataFrame:
    """Return dated readings with ``base``, ``chg``, ``pchg`` and the ``first_dose`` date added.

    Baseline is the test's last value on or before that date; changes are computed only after it. First doses are
    unioned with the readings as null-valued rows, so the readings need only one shuffle and no join.
    """
    combined = union_by_name(
        [
            get_dated_readings(vitals),
            get_dosing_spans(exposure).select("usubjid", "first_start"),
        ]
    )
    baseline = last_by(
        ["adt", *LATEST_VALUE_ORDER], "aval", where=col("adt") <= col("first_dose")
    )
    by_subject = GroupedRows.of(combined, ["usubjid"], HotKeys(vitals, ["usubjid"]))
    with_baseline = (
        by_subject.totals(first_dose=F.max("first_start"))
        .totals(["vstestcd"], base=baseline)
        .rows()
    )
    with_baseline = (
        with_baseline.filter(isnotnull("aval"))
        .withColumn("base", col("base.aval"))
        .drop("first_start")
    )
    change = when(col("adt") > col("first_dose"), col("aval") - col("base"))
    return with_baseline.withColumns(
        {"chg": change, "pchg": try_divide(100 * change, "base")}
    )


def vitals_change_from_baseline(spark: SparkSession, input_dir: str) -> DataFrame:
    """Derive each reading's baseline (the last value on or before first dose) and its absolute and percent change."""
    vitals, exposure = read_tables(spark, input_dir, "sdtm_vs", "sdtm_ex")
    projected = vitals.select(
        "usubjid", "vstestcd", "vsseq", "vsstresn", "vsdtc", "loaded_at"
    )
    changes = add_change_from_baseline(projected, exposure)
    return changes.select(
        "usubjid", "vstestcd", "vsseq", "adt", "aval", "base", "chg", "pchg"
    )


def vitals_shift_table(
    spark: SparkSession,
    input_dir: str,
    *,
    normal_ranges: Mapping[str, Sequence[float]] = NORMAL_RANGES,
) -> DataFrame:
    """Count subjects per arm and test by normal-range category at baseline and on treatment.

    ``on_treatment`` is ``LOW``, ``HIGH``, ``LOW AND HIGH`` or ``NORMAL``, based on all readings after the first dose.
    """
    vitals, exposure, subjects = read_tables(
        spark, input_dir, "sdtm_vs", "sdtm_ex", "adsl"
    )
    changes = add_change_from_baseline(
        vitals.filter(col("vstestcd").isin(list(normal_ranges))), exposure
    )
    series = changes.filter(isnotnull("chg")).groupBy("usubjid", "vstestcd", "base")
    extremes = series.agg(*alias_columns(lowest=F.min("aval"), highest=F.max("aval")))
    low, high = (
        recode(
            "vstestcd",
            {test: float(bounds[i]) for test, bounds in normal_ranges.items()},
        )
        for i in (0, 1)
    )

    def classify_range(min_col: str, max_col: str) -> Column:
        is_low = col(min_col) < low
        is_high = col(max_col) > high
        return (
            when(is_low & is_high, "LOW AND HIGH")
            .when(is_low, "LOW")
            .when(is_high, "HIGH")
            .otherwise("NORMAL")
        )

    group_cols = ["trt01a", "vstestcd"]
    return (
        extremes.join(treated(subjects), "usubjid")
        .groupBy(
            *group_cols,
            *alias_columns(
                at_baseline=classify_range("base", "base"),
                on_treatment=classify_range("lowest", "highest"),
            ),
        )
        .agg(count("*").alias("n"))
        .withColumn("total_n", F.sum("n").over(Window.partitionBy(*group_cols)))
        .withColumn("proportion", col("n") / col("total_n"))
    )


def vitals_analysis_visits(
    spark: SparkSession, input_dir: str, *, weeks: Sequence[int] = PLANNED_WEEKS
) -> DataFrame:
    """Select one reading per subject, test and planned week using date-based visit windows, regardless of visit name.

    Each reading after the first dose is assigned to the nearest planned week (the earlier on a tie). The reading
    closest to the week's target day is selected (the later on a tie), so unscheduled visits can replace missed ones.
    """
    vitals, exposure = read_tables(spark, input_dir, "sdtm_vs", "sdtm_ex")
    hot_keys = HotKeys(vitals, ["usubjid"])
    dosed = lookup(
        get_dated_readings(vitals),
        get_dosing_spans(exposure),
        ["usubjid"],
        "inner",
        hot_keys,
    )
    elapsed_days, weeks = datediff("adt", "first_start"), sorted(weeks)
    week_cases = (
        when(2 * elapsed_days <= 7 * (week + next_week), week)
        for week, next_week in itertools.pairwise(weeks)
    )
    week = coalesce(*week_cases, lit(weeks[-1]))
    timing_cols = alias_columns(
        week_number=week,
        ady=study_day("adt", "first_start"),
        days_from_target=elapsed_days - 7 * week,
    )
    candidates = dosed.filter(elapsed_days > 0).select(
        "usubjid", "vstestcd", "visit", "adt", *timing_cols, *LATEST_VALUE_ORDER
    )
    order = [-F.abs("days_from_target"), "adt", *LATEST_VALUE_ORDER, "visit"]
    selected = last_per_key(
        candidates,
        ["usubjid", "vstestcd", "week_number"],
        order,
        hot_keys,
        n_readings=count("*"),
    )
    return selected.drop("loaded_at")


def vitals_before_ae(spark: SparkSession, input_dir: str) -> DataFrame:
    """Attach to each adverse event the subject's most recent reading of every vital sign, however old."""
    events, vitals = read_tables(spark, input_dir, "sdtm_ae", "sdtm_vs")
    onsets = get_event_onsets(events)
    readings = get_dated_readings(vitals).select(
        "usubjid", "vstestcd", "adt", *LATEST_VALUE_ORDER
    )
    hot_keys = PreaggregationHotKeys(vitals, ["usubjid"])
    latest = get_latest_as_of(
        onsets,
        readings,
        hot_keys.by,
        "onset",
        "adt",
        series=["vstestcd"],
        ties=LATEST_VALUE_ORDER,
        hot=hot_keys,
    )
    reading_cols = alias_columns(
        reading_date="adt", aval="aval", days_before=datediff("onset", "adt")
    )
    matched = lookup(
        onsets.distinct(), latest, ONSET_KEY, "inner", HotKeys(onsets, ONSET_KEY)
    )
    return matched.select(*onsets.columns, "vstestcd", *reading_cols)
