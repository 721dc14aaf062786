"""Data-quality reports on the event domains."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    isnotnull,
    isnull,
    lit,
    when,
    xxhash64,
)

from trialframe.functions import alias_columns
from trialframe.functions.dates import classify_date, parse_iso_date
from trialframe.functions.ordering import nulls_last
from trialframe.functions.text import empty_to_null, non_empty
from trialframe.operators.joins import lookup, union_by_name
from trialframe.operators.records import blanks_to_null
from trialframe.plans.tabulation.disposition import DEATH
from trialframe.sources.schemas import EVENT_DOMAINS, EventDomain
from trialframe.sources.tables import read_event_domains, read_table

DATE_CATEGORIES = ("missing", "complete", "impossible", "timed", "partial", "other")


def _extract_record_keys(domain: EventDomain, rows: DataFrame) -> DataFrame:
    """Select each row's key, an end-before-start flag, and a 64-bit content hash that replaces its long free text."""
    content_cols = rows.drop("studyid", "usubjid", domain.sequence, "loaded_at").columns
    return blanks_to_null(rows).select(
        lit(domain.table).alias("table_name"),
        "studyid",
        "usubjid",
        col(domain.sequence).alias("sequence"),
        xxhash64(*nulls_last(*content_cols)).alias("digest"),
        (
            parse_iso_date(domain.end) < parse_iso_date(domain.start)
            if domain.end
            else lit(False)
        ).alias("reversed"),
    )


def _sum_if(condition: Column, value: Column) -> Column:
    return F.sum(when(condition, value).otherwise(0))


def sdtm_record_checks(spark: SparkSession, input_dir: str) -> DataFrame:
    """Count missing, duplicate and conflicting keys, unknown subjects and reversed dates per domain and study.

    Rows with an incomplete key count as missing a key and are excluded from all other checks except reversed dates.
    """
    subject_key = ["studyid", "usubjid"]
    enrolled = (
        read_table(spark, input_dir, "sdtm_dm")
        .select(*subject_key)
        .distinct()
        .withColumn("enrolled", lit(True))
    )
    records = union_by_name(
        map(_extract_record_keys, EVENT_DOMAINS, read_event_domains(spark, input_dir))
    )
    key_stats = records.groupBy("table_name", *subject_key, "sequence").agg(
        *alias_columns(
            rows=count("*"),
            conflicting=F.min("digest") != F.max("digest"),
            reversed=count_if("reversed"),
        )
    )
    row_count = col("rows")
    has_key = isnotnull("studyid") & isnotnull("usubjid") & isnotnull("sequence")
    subject_stats = key_stats.groupBy("table_name", *subject_key).agg(
        F.sum(row_count).alias("n_rows"),
        _sum_if(~has_key, row_count).alias("n_no_key"),
        _sum_if(has_key, row_count - 1).alias("n_repeated"),
        count_if(has_key & col("conflicting")).alias("n_conflicting"),
        F.sum("reversed").alias("n_reversed"),
    )
    return (
        subject_stats.join(enrolled, subject_key, "left")
        .groupBy("table_name", "studyid")
        .agg(
            *(
                F.sum(name).alias(name)
                for name in ("n_rows", "n_no_key", "n_repeated", "n_conflicting")
            ),
            _sum_if(isnull("enrolled"), col("n_rows") - col("n_no_key")).alias(
                "n_unknown_subject"
            ),
            F.sum("n_reversed").alias("n_reversed"),
        )
    )


def _classify_dates(domain: EventDomain, rows: DataFrame) -> DataFrame:
    classified_df = rows.select(
        *alias_columns(
            studyid=empty_to_null("studyid"),
            **{name: classify_date(name) for name in domain.dates},
        )
    )
    return classified_df.unpivot("studyid", domain.dates, "variable", "shape")


def date_completeness(spark: SparkSession, input_dir: str) -> DataFrame:
    """Count complete, timed, partial and unusable values per study and date variable.

    Only complete dates count towards the last known alive date, so ``complete_share`` is the fraction eligible for it.
    """
    classified_df = union_by_name(
        map(_classify_dates, EVENT_DOMAINS, read_event_domains(spark, input_dir))
    )
    counts = {
        f"n_{category}": count_if(col("shape") == category)
        for category in DATE_CATEGORIES
    }
    return classified_df.groupBy("variable", "studyid").agg(
        *alias_columns(**counts, complete_share=counts["n_complete"] / count("*"))
    )


def _unpivot_dates(domain: EventDomain, rows: DataFrame) -> DataFrame:
    parsed_df = rows.select(
        "usubjid", *(parse_iso_date(name).alias(name) for name in domain.dates)
    )
    return parsed_df.unpivot("usubjid", domain.dates, "variable", "day").withColumn(
        "table_name", lit(domain.table)
    )


def records_after_death(spark: SparkSession, input_dir: str) -> DataFrame:
    """Find subjects with records that start or end after their death, per date variable, for sites to correct.

    If left uncorrected, these records would put a subject's last known alive date after their death date.
    """
    death_records = read_table(spark, input_dir, "sdtm_ds").filter(
        non_empty("usubjid") & (col("dsdecod") == DEATH)
    )
    death_dates = death_records.groupBy("usubjid").agg(
        F.min(parse_iso_date("dsstdtc")).alias("death_date")
    )
    records = union_by_name(
        map(_unpivot_dates, EVENT_DOMAINS, read_event_domains(spark, input_dir))
    )
    return (
        lookup(records, death_dates, ["usubjid"], "inner")
        .filter(col("day") > col("death_date"))
        .groupBy("usubjid", "death_date", "table_name", "variable")
        .agg(
            *alias_columns(
                n_records=count("*"), first_date=F.min("day"), last_date=F.max("day")
            )
        )
    )
