"""Streaming jobs for disposition records, subject status and last known alive dates."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, greatest, isnotnull, struct, when

from trialframe.functions import alias_columns
from trialframe.functions.dates import parse_date_only, parse_iso_date, study_day
from trialframe.functions.text import non_empty
from trialframe.operators.extremes import EventSource, union_event_sources
from trialframe.operators.terminology import code_terms
from trialframe.plans.subjects.subject_level import SUBJECT_KEY
from trialframe.plans.tabulation.disposition import (
    is_exit,
    map_forms,
    randomization_date,
)
from trialframe.plans.vitals.values import has_result
from trialframe.sources.codelists import REASONS_CODELIST
from trialframe.sources.tables import read_table, stream_table
from trialframe.streaming.sinks import append_stream, upsert_stream


def stream_disposition_coding(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    *,
    codelist: str = REASONS_CODELIST,
) -> DataFrame:
    """Map incoming raw forms to disposition records, add each reason's standard term, and append them to a table."""
    forms_df = stream_table(spark, input_dir, "ds_raw")
    terminology_df = read_table(spark, input_dir, "study_ct")
    mapped_df = map_forms(code_terms(forms_df, "it_dsdecod", terminology_df, codelist))
    ds_columns = [
        "studyid",
        "usubjid",
        "dsterm",
        "dsdecod",
        "dscat",
        "visit",
        "dsdtc",
        "dsstdtc",
    ]
    coded_df = mapped_df.select(
        "record_id", *ds_columns, col("term_value").alias("standard_term")
    )
    return append_stream(coded_df, output_dir, "stream_disposition_coding")


def stream_subject_status(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Update each subject's randomization date, first study exit and status as disposition events arrive."""
    ds_df = stream_table(spark, input_dir, "sdtm_ds").filter(non_empty("usubjid"))
    ds_date = parse_iso_date("dsstdtc")
    first_exit = F.min(
        when(
            is_exit() & ds_date.isNotNull(),
            struct(*alias_columns(exit_date=ds_date, reason="dsdecod")),
        )
    )
    status = (
        when(isnotnull("exit"), "OFF STUDY")
        .when(isnotnull("randdt"), "ON STUDY")
        .otherwise("SCREENING")
    )
    status_df = (
        ds_df.groupBy("usubjid")
        .agg(*alias_columns(randdt=randomization_date(), exit=first_exit))
        .select("usubjid", status.alias("status"), "randdt", "exit.*")
        .withColumn("exit_day", study_day("exit_date", "randdt"))
    )
    return upsert_stream(status_df, output_dir, "stream_subject_status", ["usubjid"])


def stream_last_known_alive(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Keep each subject's last known alive date current from arriving vital signs, adverse events and disposition."""
    vs_df, ae_df, ds_df = (
        stream_table(spark, input_dir, table)
        for table in ("sdtm_vs", "sdtm_ae", "sdtm_ds")
    )
    sources = [
        EventSource("VS", vs_df, {"last_vs": parse_date_only("vsdtc")}, has_result()),
        EventSource("AE", ae_df, {"last_ae": parse_date_only("aestdtc")}),
        EventSource("DS", ds_df, {"last_ds": parse_date_only("dsstdtc")}),
    ]
    date_columns = ["last_vs", "last_ae", "last_ds"]
    last_alive_df = (
        union_event_sources(sources, SUBJECT_KEY)
        .filter(non_empty("studyid") & non_empty("usubjid"))
        .groupBy(*SUBJECT_KEY)
        .agg(*(F.max(name).alias(name) for name in date_columns))
        .withColumn("lstavldt", greatest(*date_columns))
        .filter(isnotnull("lstavldt"))
    )
    return upsert_stream(
        last_alive_df, output_dir, "stream_last_known_alive", SUBJECT_KEY
    )
