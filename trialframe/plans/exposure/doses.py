"""Dose validity rules and per-subject treatment periods, dosing episodes and cumulative exposure."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    greatest,
    isnan,
    isnotnull,
    isnull,
    lit,
    when,
)

from trialframe.functions import alias_columns
from trialframe.functions.dates import (
    END_OF_DAY,
    START_OF_DAY,
    inclusive_day_count,
    impute_time,
    parse_iso_date,
    time_imputation_flag,
)
from trialframe.functions.ordering import first_by, last_by, nulls_last
from trialframe.functions.text import non_empty
from trialframe.operators.groups import GroupedRows
from trialframe.operators.temporal import merge_intervals
from trialframe.sources.tables import read_table

PLACEBO_PRODUCT = "PLACEBO"


def is_valid_dose() -> Column:
    """Return whether an exposure record has a positive dose or a zero placebo dose. Other zeros are interruptions."""
    dose = col("exdose")
    return ((dose > 0) & ~isnan(dose)) | (
        (dose == 0) & col("extrt").contains(PLACEBO_PRODUCT)
    )


def impute_dose_times(exposure: DataFrame) -> DataFrame:
    """Add imputed start and end datetimes, their imputation flags, and ``valid_dose``, which also requires a valid start.

    Missing time components default to the start of the day for starts and the end of the day for ends. Imputing only
    the seconds of a start time is not flagged.
    """
    imputed = exposure.withColumns(
        {
            "exstdtm": impute_time("exstdtc", START_OF_DAY),
            "exsttmf": time_imputation_flag("exstdtc", flag_seconds=False),
            "exendtm": impute_time("exendtc", END_OF_DAY),
            "exentmf": time_imputation_flag("exendtc"),
        }
    )
    return imputed.withColumn(
        "valid_dose", is_valid_dose().eqNullSafe(True) & isnotnull("exstdtm")
    )


def get_dated_doses(exposure: DataFrame) -> DataFrame:
    """Return valid doses with a parsed ``dose_start`` date and a nullable ``dose_end``. Supports streaming input."""
    date_cols = {
        "dose_start": parse_iso_date("exstdtc"),
        "dose_end": parse_iso_date("exendtc"),
    }
    return (
        exposure.filter(is_valid_dose())
        .withColumns(date_cols)
        .filter(isnotnull("dose_start"))
    )


def get_dosing_spans(exposure: DataFrame) -> DataFrame:
    """Return each dosed subject's ``first_start``, ``last_end``, latest dosing date and whether any dose is open-ended."""
    return (
        get_dated_doses(exposure)
        .groupBy("usubjid")
        .agg(
            F.min("dose_start").alias("first_start"),
            F.max("dose_end").alias("last_end"),
            greatest(F.max("dose_start"), F.max("dose_end")).alias("last_date"),
            bool_or(isnull("dose_end")).alias("open_ended"),
        )
    )


def _read_exposure(spark: SparkSession, input_dir: str) -> DataFrame:
    return read_table(spark, input_dir, "sdtm_ex").filter(non_empty("usubjid"))


def _get_dose_intervals(exposure: DataFrame) -> DataFrame:
    """Convert doses to date intervals. A dose whose end is missing or before its start is open and covers one day."""
    end = greatest("dose_start", "dose_end")
    interval_cols = alias_columns(
        start_date="dose_start", end_date=end, is_open=~end.eqNullSafe(col("dose_end"))
    )
    return get_dated_doses(exposure).select("usubjid", "exdose", *interval_cols)


def exposure_datetimes(spark: SparkSession, input_dir: str) -> DataFrame:
    """Impute missing dose start and end times, add imputation flags and mark the valid doses."""
    imputed = impute_dose_times(read_table(spark, input_dir, "sdtm_ex"))
    return imputed.select(
        "studyid",
        "usubjid",
        "exseq",
        "exstdtm",
        "exsttmf",
        "exendtm",
        "exentmf",
        "valid_dose",
    )


def treatment_period(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return each dosed subject's treatment start, last known end and duration, even if some doses are open-ended."""
    doses = impute_dose_times(_read_exposure(spark, input_dir)).filter("valid_dose")
    first = first_by(
        ["exstdtm", *nulls_last("exseq"), "exstdtc"],
        *alias_columns(trtsdtm="exstdtm", trtstmf="exsttmf"),
    )
    last = last_by(
        ["exendtm", *nulls_last("exseq"), "exendtc"],
        *alias_columns(trtedtm="exendtm", trtetmf="exentmf"),
    )
    periods = doses.groupBy("usubjid").agg(
        *alias_columns(first=first, last=last, open_ended=bool_or(isnull("exendtm")))
    )
    duration = inclusive_day_count(
        parse_iso_date("first.trtsdtm"), parse_iso_date("last.trtedtm")
    )
    return periods.select(
        "usubjid",
        "first.*",
        "last.*",
        "open_ended",
        when(duration >= 1, duration).alias("trtdurd"),
    )


def dosing_episodes(spark: SparkSession, input_dir: str) -> DataFrame:
    """Merge each subject's doses into continuous episodes and compute the gap in days before each."""
    doses = _get_dose_intervals(_read_exposure(spark, input_dir))
    duration = inclusive_day_count("start_date", "end_date").alias("n_days")
    episodes = merge_intervals(doses, ["usubjid"], "start_date", "end_date")
    return episodes.select(
        "usubjid", "episode", "start_date", "end_date", duration, "gap_days"
    )


def exposure_summary(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return each subject's days on treatment and cumulative dose, using the latest version of each dosing record.

    A day covered by overlapping doses is counted once, but their amounts are summed.
    """
    by_subject = GroupedRows.of(
        _read_exposure(spark, input_dir), ["usubjid"]
    ).distinct()
    latest_records = (
        by_subject.totals(["exseq"], latest=F.max("loaded_at"))
        .rows()
        .filter("loaded_at = latest")
    )
    episodes = merge_intervals(
        _get_dose_intervals(latest_records),
        ["usubjid"],
        "start_date",
        "end_date",
        n_doses=lit(1),
        n_open=col("is_open").cast("int"),
        amount=col("exdose") * inclusive_day_count("start_date", "end_date"),
    )
    days_dosed = F.sum(inclusive_day_count("start_date", "end_date"))
    total_dose = F.sum("amount")
    return episodes.groupBy("usubjid").agg(
        F.sum("n_doses").alias("n_doses"),
        F.sum("n_open").alias("n_open"),
        F.min("start_date").alias("first_date"),
        F.max("end_date").alias("last_date"),
        *alias_columns(
            days_dosed=days_dosed,
            cumulative_dose=total_dose,
            mean_daily_dose=total_dose / days_dosed,
        ),
    )
