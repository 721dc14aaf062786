"""Study progress: enrolment, completion, early discontinuation and survival."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    coalesce,
    col,
    count,
    explode,
    greatest,
    isnotnull,
    isnull,
    lead,
    lit,
    months_between,
    sequence,
    trunc,
    when,
    zeroifnull,
)

from trialframe.functions import alias_columns
from trialframe.functions.dates import inclusive_day_count, parse_iso_date
from trialframe.functions.numbers import is_finite
from trialframe.functions.ordering import nulls_last
from trialframe.functions.text import empty_to_null, non_empty
from trialframe.models.regression import fit_cox_regression, build_ratio_table
from trialframe.models.survival import kaplan_meier
from trialframe.operators.extremes import first_per_key
from trialframe.operators.joins import union_by_name
from trialframe.plans.safety.population import (
    CONTROL_ARM,
    build_baseline_design,
    treated,
)
from trialframe.plans.tabulation.disposition import (
    COMPLETED,
    DEATH,
    RANDOMIZED,
    is_exit,
    randomization_date,
)
from trialframe.plans.vitals.values import has_result
from trialframe.sources.tables import read_table, read_tables


def disposition_summary(spark: SparkSession, input_dir: str) -> DataFrame:
    """Count the treated subjects who completed, discontinued or are ongoing, by arm and first exit reason.

    Subjects with no disposition record are excluded because their status is unknown.
    """
    subjects, disposition = read_tables(spark, input_dir, "adsl", "sdtm_ds")
    records = disposition.select(
        "usubjid",
        "dsseq",
        *alias_columns(
            reason=when(is_exit(), col("dsdecod")), date=empty_to_null("dsstdtc")
        ),
    )
    first_exits = first_per_key(
        records, ["usubjid"], [isnull("reason"), *nulls_last("date", "dsseq"), "reason"]
    )
    reason = col("reason")
    status = (
        when(reason.isNull(), "ONGOING")
        .when(reason == COMPLETED, COMPLETED)
        .otherwise("DISCONTINUED")
    )
    counts = (
        treated(subjects)
        .join(first_exits, "usubjid")
        .groupBy("trt01a", "reason")
        .agg(count("*").alias("n"))
    )
    return (
        counts.select("trt01a", status.alias("status"), "reason", "n")
        .join(counts.groupBy("trt01a").agg(F.sum("n").alias("total_n")), "trt01a")
        .withColumn("proportion", col("n") / col("total_n"))
    )


def enrolment_by_month(spark: SparkSession, input_dir: str) -> DataFrame:
    """Count randomizations per study and month with running totals, filling missing months with zero."""
    records = read_table(spark, input_dir, "sdtm_ds")
    randomized = (
        records.filter(
            non_empty("studyid") & non_empty("usubjid") & (col("dsdecod") == RANDOMIZED)
        )
        .groupBy("studyid", "usubjid")
        .agg(trunc(randomization_date(), "month").alias("month"))
        .dropna()
    )
    # Window partitions hold at most one row per month. Each row is then exploded to fill the gap before the next.
    study_window = Window.partitionBy("studyid")
    ordered_window = study_window.orderBy("month")
    monthly_counts = randomized.groupBy("studyid", "month").count()
    running_totals = monthly_counts.withColumns(
        {
            "n_cumulative": F.sum("count").over(ordered_window),
            "final": F.sum("count").over(study_window),
            "empty_after": months_between(
                lead("month").over(ordered_window), "month"
            ).cast("int")
            - 1,
        }
    )
    return running_totals.withColumn(
        "ahead", explode(sequence(lit(0), zeroifnull("empty_after")))
    ).select(
        "studyid",
        add_months("month", "ahead").alias("month_start"),
        when(col("ahead") == 0, col("count")).otherwise(0).alias("n_randomized"),
        "n_cumulative",
        (col("n_cumulative") / col("final")).alias("share"),
    )


def _derive_follow_up(disposition: DataFrame, is_event: Column) -> DataFrame:
    """Return the ``origin``, first ``event_date`` (if any) and ``last_seen`` date for each randomized subject."""
    record_date = parse_iso_date("dsstdtc")
    date_aggs = alias_columns(
        origin=randomization_date(),
        event_date=F.min(when(is_event, record_date)),
        last_seen=F.max(record_date),
    )
    return disposition.groupBy("usubjid").agg(*date_aggs).filter(isnotnull("origin"))


def _derive_time_to_event(follow_up: DataFrame) -> DataFrame:
    duration_days = greatest(
        inclusive_day_count("origin", coalesce("event_date", "last_seen")), lit(1)
    )
    return follow_up.select(
        "usubjid",
        *alias_columns(study_day=duration_days, had_event=isnotnull("event_date")),
    )


def overall_survival(spark: SparkSession, input_dir: str) -> DataFrame:
    """Estimate survival per arm from randomization (Kaplan-Meier), censoring at the last known alive date."""
    subjects, disposition, vitals, events = read_tables(
        spark, input_dir, "adsl", "sdtm_ds", "sdtm_vs", "sdtm_ae"
    )
    contacts = [
        disposition.select("usubjid", "dsdecod", "dsstdtc"),
        vitals.filter(has_result()).select("usubjid", col("vsdtc").alias("dsstdtc")),
        events.select("usubjid", col("aestdtc").alias("dsstdtc")),
    ]
    time_to_event = _derive_time_to_event(
        _derive_follow_up(union_by_name(contacts), col("dsdecod") == DEATH)
    )
    curves = kaplan_meier(
        treated(subjects).join(time_to_event, "usubjid"),
        ["trt01a"],
        "study_day",
        "had_event",
    )
    return curves.select(
        "trt01a",
        "study_day",
        "n_at_risk",
        col("n_events").alias("n_deaths"),
        "n_censored",
        "survival",
    )


def discontinuation_hazard_model(
    spark: SparkSession, input_dir: str, *, control: str = CONTROL_ARM
) -> DataFrame:
    """Estimate hazard ratios of early discontinuation for arm, age and sex (Cox regression, Breslow ties)."""
    subjects, disposition = read_tables(spark, input_dir, "adsl", "sdtm_ds")
    time_to_event = _derive_time_to_event(
        _derive_follow_up(disposition, is_exit() & (col("dsdecod") != COMPLETED))
    )
    population = (
        treated(subjects).filter(is_finite("age")).join(time_to_event, "usubjid")
    )
    design = build_baseline_design(population, col("had_event"), control, "study_day")
    return build_ratio_table(
        design, fit_cox_regression(design, "study_day"), "hazard_ratio"
    )
