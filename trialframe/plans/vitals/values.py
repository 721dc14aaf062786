"""Validity filters and deduplication rules for vital-sign records."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, isnotnull, substring, when

from trialframe.functions.dates import parse_iso_date
from trialframe.functions.numbers import is_finite
from trialframe.functions.ordering import descending_time_key, nulls_last
from trialframe.functions.text import non_empty
from trialframe.operators.extremes import first_per_key, last_per_key
from trialframe.operators.skew import HotKeys

RECORD_KEY = ("studyid", "usubjid", "vsseq")
BASELINE_VISIT = "BASELINE"
# Sort order for deduplication: keep the most recently loaded value, breaking ties by the larger value.
LATEST_VALUE_ORDER = ("loaded_at", "aval")


def has_record_key() -> Column:
    """Return a predicate for rows with every ``RECORD_KEY`` column populated."""
    return non_empty("studyid") & non_empty("usubjid") & isnotnull("vsseq")


def get_latest_versions(
    vitals: DataFrame, hot_keys: HotKeys | None = None, **aggregates: Column
) -> DataFrame:
    """Return each record's last loaded version (smallest values on a tie), with ``aggregates`` over its versions."""
    order = [
        descending_time_key("loaded_at"),
        *nulls_last("vstestcd", "visit", "vsstresc", "vsstresn", "vsdtc"),
    ]
    return first_per_key(vitals, RECORD_KEY, order, hot_keys, **aggregates)


def has_result() -> Column:
    """Return a predicate for rows with both a text and a numeric result, indicating that the subject was examined."""
    return non_empty("vsstresc") & isnotnull("vsstresn")


def filter_valid_measurements(vitals: DataFrame) -> DataFrame:
    """Keep rows with a test code and a finite result, renaming the result to the analysis value ``aval``."""
    return vitals.filter(
        non_empty("vstestcd") & is_finite("vsstresn")
    ).withColumnRenamed("vsstresn", "aval")


def get_dated_readings(vitals: DataFrame) -> DataFrame:
    """Return valid measurements with a subject ID and a parseable date, added as the analysis date ``adt``."""
    return (
        filter_valid_measurements(vitals)
        .filter(non_empty("usubjid"))
        .withColumn("adt", parse_iso_date("vsdtc"))
        .filter(isnotnull("adt"))
    )


def get_scheduled_readings(vitals: DataFrame) -> DataFrame:
    """Return valid measurements from baseline and ``WEEK n`` visits, with their ``week_number``; baseline is week 0."""
    visit = col("visit")
    week = when(visit == BASELINE_VISIT, 0).otherwise(
        substring(visit, len("WEEK ") + 1, 3).try_cast("int")
    )
    return (
        filter_valid_measurements(vitals)
        .filter(visit.rlike(rf"^({BASELINE_VISIT}|WEEK \d{{1,3}})\z"))
        .withColumn("week_number", week)
    )


def get_latest_values(
    readings: DataFrame, key_cols: Sequence[str], hot_keys: HotKeys | None = None
) -> DataFrame:
    """Return the latest ``aval`` per key, so corrections supersede earlier values and repeats add no extra weight."""
    return last_per_key(
        readings.select(*key_cols, *LATEST_VALUE_ORDER),
        key_cols,
        LATEST_VALUE_ORDER,
        hot_keys,
    ).drop("loaded_at")
