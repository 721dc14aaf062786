"""Streaming jobs that monitor data ingestion."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, datediff, isnull, trunc

from trialframe.functions import alias_columns
from trialframe.functions.dates import parse_iso_date
from trialframe.functions.text import empty_to_null
from trialframe.sources.tables import stream_table
from trialframe.streaming.sinks import upsert_stream


def stream_vitals_intake(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    *,
    late_after_days: int = 30,
) -> DataFrame:
    """Monitor weekly vital signs ingestion per study: row counts, missing results and dates, and late records."""
    load_date = col("loaded_at").cast("date")
    weekly_metrics_df = (
        stream_table(spark, input_dir, "sdtm_vs")
        .withColumn("lag", datediff(load_date, parse_iso_date("vsdtc")))
        .groupBy(
            *alias_columns(
                studyid=empty_to_null("studyid"), week_start=trunc(load_date, "week")
            )
        )
        .agg(
            count("*").alias("n_rows"),
            count_if(isnull("vsstresn")).alias("n_no_result"),
            count_if(isnull("lag")).alias("n_undated"),
            count_if(col("lag") > late_after_days).alias("n_late"),
            F.max("lag").alias("max_lag_days"),
        )
    )
    return upsert_stream(
        weekly_metrics_df, output_dir, "stream_vitals_intake", ["studyid", "week_start"]
    )
