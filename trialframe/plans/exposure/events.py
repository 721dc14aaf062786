"""Adverse event derivations based on each subject's dosing history."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    datediff,
    isnotnull,
    isnull,
    least,
    month,
    when,
)

from trialframe.functions import alias_columns
from trialframe.functions.categories import yes_no
from trialframe.functions.dates import (
    inclusive_day_count,
    parse_iso_date,
    partial_date_bounds,
    study_day,
)
from trialframe.functions.intervals import normal_limits
from trialframe.functions.text import non_empty
from trialframe.models.survival import kaplan_meier
from trialframe.operators.joins import lookup
from trialframe.operators.records import blanks_to_null
from trialframe.operators.skew import HotKeys
from trialframe.operators.temporal import find_best_covering_interval
from trialframe.plans.exposure.doses import get_dosing_spans
from trialframe.plans.safety.population import (
    filter_emergent,
    count_events_per_subject,
    treated,
)
from trialframe.runtime import checkpoint
from trialframe.sources.tables import read_tables

DAYS_PER_YEAR = 365.25
ONSET_KEY = ["usubjid", "onset"]


def get_event_onsets(events: DataFrame) -> DataFrame:
    """Return the subject ID, ``aeseq`` and ``onset`` of SDTM events with a valid onset date. Supports streaming input."""
    onsets = events.filter(non_empty("usubjid")).select(
        "usubjid", "aeseq", parse_iso_date("aestdtc").alias("onset")
    )
    return onsets.filter(isnotnull("onset"))


def emergent_flag(follow_up_days: int) -> Column:
    """Flag whether ``astdt`` is between ``trtsdt`` and ``follow_up_days`` after ``trtedt``, if set; null without an onset."""
    is_after_follow_up = (datediff("astdt", "trtedt") > follow_up_days).eqNullSafe(True)
    return when(
        isnotnull("astdt"),
        yes_no((col("astdt") >= col("trtsdt")) & ~is_after_follow_up),
    )


def flag_emergent(
    events: DataFrame,
    exposure: DataFrame,
    subjects: DataFrame,
    follow_up_days: int = 30,
) -> DataFrame:
    """Enrich SDTM adverse events with the arm, treatment dates, study day and ``trtemfl``.

    An event is treatment-emergent if it starts between the first dose and ``follow_up_days`` after the last. There is
    no upper bound if any dose is open-ended. The flag is null without a complete onset date.
    """
    end = when(~col("open_ended"), col("last_end"))
    periods = get_dosing_spans(exposure).select(
        "usubjid", *alias_columns(trtsdt="first_start", trtedt=end)
    )
    treatment = subjects.select("usubjid", "trt01a").join(periods, "usubjid", "full")
    event_cols = ["usubjid", "aeseq", "aedecod", "aesev"]
    records = blanks_to_null(
        events.filter(non_empty("usubjid")).select(
            *event_cols, parse_iso_date("aestdtc").alias("astdt")
        )
    )
    derived_cols = alias_columns(
        astdy=study_day("astdt", "trtsdt"), trtemfl=emergent_flag(follow_up_days)
    )
    return lookup(records, treatment, ["usubjid"]).select(
        *event_cols, "trt01a", "trtsdt", "trtedt", "astdt", *derived_cols
    )


def derive_treatment_emergent(
    spark: SparkSession, input_dir: str, *, follow_up_days: int = 30
) -> DataFrame:
    """Prepare tabulated adverse events for the safety summaries, flagging those that emerged on treatment."""
    return flag_emergent(
        *read_tables(spark, input_dir, "sdtm_ae", "sdtm_ex", "adsl"), follow_up_days
    )


def impute_ae_onsets(spark: SparkSession, input_dir: str) -> DataFrame:
    """Give adverse events with a partial onset an analysis date, so that they are not lost to the safety summaries.

    The onset becomes the day of first dose if it could have been that day and the event had not certainly ended by
    then, and otherwise the earliest day it can mean. So an event that may have begun on treatment counts as such.
    ``astdtf`` is ``D`` where the day was imputed and ``M`` where the month was too.
    """
    events, exposure = read_tables(spark, input_dir, "sdtm_ae", "sdtm_ex")
    earliest, latest = partial_date_bounds("aestdtc")
    event_cols = ["usubjid", "aeseq", "aestdtc"]
    date_bounds = alias_columns(
        earliest=earliest, latest=latest, latest_end=partial_date_bounds("aeendtc")[1]
    )
    records = events.filter(non_empty("usubjid")).select(*event_cols, *date_bounds)
    first_doses = get_dosing_spans(exposure).select(
        "usubjid", *alias_columns(trtsdt="first_start")
    )
    earliest, latest, first_dose = map(col, ("earliest", "latest", "trtsdt"))
    onset = when(
        first_dose.between(earliest, least(latest, "latest_end")), first_dose
    ).otherwise(earliest)
    imputation_flag = when(month(earliest) < month(latest), "M").when(
        earliest < latest, "D"
    )
    imputed_cols = alias_columns(
        astdt=onset, astdtf=imputation_flag, astdy=study_day(onset, first_dose)
    )
    return lookup(records, first_doses, ["usubjid"]).select(
        *event_cols, "trtsdt", *imputed_cols
    )


def dose_at_ae_onset(spark: SparkSession, input_dir: str) -> DataFrame:
    """Find the dosing record in force when each adverse event began, pauses included.

    Of several that cover the onset, the latest to start wins, then the latest sent. One without an end runs on.
    """
    events, exposure = read_tables(spark, input_dir, "sdtm_ae", "sdtm_ex")
    onsets = get_event_onsets(events)
    date_cols = alias_columns(
        start=parse_iso_date("exstdtc"), end=parse_iso_date("exendtc")
    )
    intervals = exposure.filter(non_empty("usubjid")).select(
        "usubjid", "exseq", "exdose", "loaded_at", *date_cols
    )
    order_by = ["start", "loaded_at", "exseq", "exdose"]
    active_doses = find_best_covering_interval(
        onsets, intervals, ["usubjid"], "onset", "start", "end", order_by
    )
    joined = lookup(
        onsets.distinct(), active_doses, ONSET_KEY, hot=HotKeys(onsets, ONSET_KEY)
    )
    return joined.select(
        *onsets.columns,
        "exseq",
        "exdose",
        datediff("onset", "start").alias("days_since_start"),
    )


def derive_first_event_times(
    subjects: DataFrame, events: DataFrame, exposure: DataFrame
) -> DataFrame:
    """Compute each treated subject's days from first dose to first emergent event, censored at their last dosing date."""
    dosed = (
        treated(subjects)
        .select("usubjid", "trt01a")
        .join(get_dosing_spans(exposure), "usubjid")
    )
    onsets = filter_emergent(events, "astdt").select("usubjid", "astdt").distinct()
    first_onset = F.min(when(col("astdt") >= col("first_start"), col("astdt"))).alias(
        "onset"
    )
    end_date = coalesce("onset", "last_date")
    time_to_event_cols = alias_columns(
        startdt="first_start",
        adt=end_date,
        n_days=inclusive_day_count("first_start", end_date),
        censored=isnull("onset"),
    )
    joined = dosed.join(onsets, "usubjid", "left")
    first_events = joined.groupBy("usubjid", "trt01a", "first_start", "last_date").agg(
        first_onset
    )
    return first_events.select("usubjid", "trt01a", *time_to_event_cols)


def time_to_first_ae(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return each treated subject's time from first dose to first treatment-emergent event, or to censoring."""
    return derive_first_event_times(
        *read_tables(spark, input_dir, "adsl", "adae", "sdtm_ex")
    )


def ae_cumulative_incidence(spark: SparkSession, input_dir: str) -> DataFrame:
    """Estimate the Kaplan-Meier cumulative incidence of a first treatment-emergent event by arm and study day."""
    event_times = time_to_first_ae(spark, input_dir).select(
        "trt01a", *alias_columns(study_day="n_days", had_event=~col("censored"))
    )
    curves = kaplan_meier(event_times, ["trt01a"], "study_day", "had_event").withColumn(
        "incidence", 1 - col("survival")
    )
    ci_limits = normal_limits("incidence", "se", 0.0, 1.0)
    return curves.select(
        "trt01a",
        "study_day",
        "n_at_risk",
        "n_events",
        "n_censored",
        "incidence",
        "se",
        *ci_limits,
    )


def exposure_adjusted_ae_rates(spark: SparkSession, input_dir: str) -> DataFrame:
    """Compute treatment-emergent events per 100 subject-years by arm and term, to adjust for unequal exposure."""
    subjects, events, exposure = read_tables(
        spark, input_dir, "adsl", "adae", "sdtm_ex"
    )
    spans = treated(subjects).join(get_dosing_spans(exposure), "usubjid")
    dosed = checkpoint(
        spans.select(
            "usubjid",
            "trt01a",
            inclusive_day_count("first_start", "last_date").alias("days"),
        )
    )
    subject_years = F.sum("days") / DAYS_PER_YEAR
    return (
        count_events_per_subject(events, "aedecod")
        .join(dosed, "usubjid")
        .groupBy("trt01a", "aedecod")
        .agg(F.sum("count").alias("n_events"))
        .join(
            dosed.groupBy("trt01a").agg(subject_years.alias("subject_years")), "trt01a"
        )
        .withColumn("rate", 100 * col("n_events") / col("subject_years"))
    )
