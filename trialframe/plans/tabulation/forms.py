"""Preprocessing of raw forms before tabulation: lineage columns, date conversion, validation and CSV exchange."""

from __future__ import annotations

import operator
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, lit, split

from trialframe.functions import alias_columns
from trialframe.functions.collected_dates import (
    DATE_LAYOUT,
    TIME_LAYOUT,
    collected_to_iso,
    is_invalid_date,
    is_invalid_time,
)
from trialframe.functions.text import NOT_AVAILABLE, is_blank
from trialframe.operators.records import concat_matching_names, add_lineage_columns
from trialframe.runtime import checkpoint, resolve_output_dir
from trialframe.sources.csv_files import read_csv, write_csv
from trialframe.sources.tables import read_table, write_tables


def raw_record_ids(spark: SparkSession, input_dir: str) -> DataFrame:
    """Add lineage columns (consecutive id, source, patient number) to raw forms so derived values can be traced."""
    forms = read_table(spark, input_dir, "ds_raw").select("record_id", "patnum")
    return add_lineage_columns(forms, "ds_raw", "patnum", ["record_id"]).drop("patnum")


def raw_dates_to_iso(
    spark: SparkSession,
    input_dir: str,
    *,
    date_layout: str = DATE_LAYOUT,
    time_layout: str = TIME_LAYOUT,
) -> DataFrame:
    """Convert each form's collection time and event date to ISO 8601 strings without imputing unknown components."""
    return read_table(spark, input_dir, "ds_raw").select(
        "record_id",
        collected_to_iso("dsdtcol", "dstmcol", date_layout, time_layout).alias("dsdtc"),
        collected_to_iso("it_dsstdat", date_layout=date_layout).alias("dsstdtc"),
    )


def validate_forms(
    forms: DataFrame, date_layout: str = DATE_LAYOUT, time_layout: str = TIME_LAYOUT
) -> DataFrame:
    """Add a ``rules`` column listing each form's failed rules. ``repeat`` flags a duplicate of an earlier form."""
    # Join back on the unique id rather than the content columns to avoid skew when a form has many duplicates.
    content_columns = forms.drop("record_id", "loaded_at").columns
    originals = forms.groupBy(*content_columns).agg(
        *alias_columns(record_id=F.min("record_id"), is_original=lit(True))
    )
    missing_term_checks = [
        is_blank(name) | (col(name) == NOT_AVAILABLE)
        for name in ("it_dsterm", "it_dsdecod", "othersp")
    ]
    failed_rules = concat_matching_names(
        no_study=is_blank("study"),
        no_patient=is_blank("patnum"),
        no_term=reduce(operator.and_, missing_term_checks),
        bad_date=is_invalid_date("dsdtcol", date_layout)
        | is_invalid_date("it_dsstdat", date_layout),
        bad_time=is_invalid_time("dstmcol", time_layout),
        repeat=col("is_original").isNull(),
    )
    return forms.join(originals.drop(*content_columns), "record_id", "left").select(
        *forms.columns, failed_rules.alias("rules")
    )


def raw_form_validation(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    *,
    date_layout: str = DATE_LAYOUT,
    time_layout: str = TIME_LAYOUT,
) -> DataFrame:
    """Store valid raw forms, quarantine invalid ones for sites to correct, and return one row per rule violation."""
    validated = checkpoint(
        validate_forms(
            read_table(spark, input_dir, "ds_raw", undeclared=True),
            date_layout,
            time_layout,
        )
    )
    is_valid = col("rules") == ""
    outputs = {
        "accepted": validated.filter(is_valid).drop("rules"),
        "quarantine": validated.filter(~is_valid),
    }
    stored = write_tables(
        outputs, f"{resolve_output_dir(spark, output_dir)}/raw_form_validation"
    )
    return stored["quarantine"].select(
        "record_id", explode(split("rules", ",")).alias("rule")
    )


def raw_forms_csv_exchange(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Export raw forms as CSV with the data capture system's column names, and read the files back.

    Free text is preserved in the round trip, except that empty strings and ``NA`` are read back as null.
    """
    forms = read_table(spark, input_dir, "ds_raw").drop("loaded_at")
    path = f"{resolve_output_dir(spark, output_dir)}/raw_forms_csv_exchange"
    write_csv(forms, path)
    return read_csv(spark, path, forms.schema)
