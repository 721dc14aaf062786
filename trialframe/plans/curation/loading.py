"""Jobs that write copies of the tabulation domains: cleaned, deduplicated to the latest version, or cut off at a date.

The outputs preserve all source columns, including those not declared in a schema.
"""

from __future__ import annotations

import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    expr,
    inline,
    lit,
    struct,
    when,
)

from trialframe.functions import alias_columns
from trialframe.functions.dates import extract_date_prefix
from trialframe.functions.text import empty_to_null
from trialframe.operators.joins import union_by_name
from trialframe.operators.records import blanks_to_null, get_string_columns
from trialframe.operators.skew import HotKeys
from trialframe.plans.vitals.values import has_record_key, get_latest_versions
from trialframe.runtime import resolve_output_dir
from trialframe.sources.schemas import DOMAIN_TABLES, EVENT_DOMAINS
from trialframe.sources.tables import (
    read_event_domains,
    read_table,
    read_tables,
    write_tables,
)


def _profile_string_columns(table: str, df: DataFrame, **metrics: str) -> DataFrame:
    """Compute the SQL aggregates in ``metrics`` in a single scan, returning one row per string column."""

    def profile_column(column: str) -> Column:
        fields = {
            name: expr(sql_template.format(column=f"`{column}`"))
            for name, sql_template in metrics.items()
        }
        return struct(*alias_columns(column_name=lit(column), **fields))

    profiles = map(profile_column, get_string_columns(df))
    return df.agg(array(*profiles).alias("profiles")).select(
        lit(table).alias("table_name"), inline("profiles")
    )


def sdtm_domain_load(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the five domains partitioned by study with empty strings as null, and reconcile every string column.

    ``n_blanked`` is computed on the input and the other metrics on the output, to show that nothing else changed.
    """
    source_tables = dict(
        zip(
            DOMAIN_TABLES,
            read_tables(spark, input_dir, *DOMAIN_TABLES, undeclared=True),
        )
    )
    cleaned_tables = {table: blanks_to_null(df) for table, df in source_tables.items()}
    output_tables = write_tables(
        cleaned_tables,
        f"{resolve_output_dir(spark, output_dir)}/sdtm_domain_load",
        partition_by=["studyid"],
    )
    source_profile = union_by_name(
        _profile_string_columns(table, df, n_blanked="count_if({column} = '')")
        for table, df in source_tables.items()
    )
    output_profile = union_by_name(
        _profile_string_columns(
            table,
            df,
            n_rows="count(*)",
            n_null="count_if({column} IS NULL)",
            n_chars="coalesce(sum(length({column})), 0)",
        )
        for table, df in output_tables.items()
    )
    join_keys = ["table_name", "column_name"]
    return output_profile.join(source_profile, join_keys).select(
        *join_keys, "n_rows", "n_blanked", "n_null", "n_chars"
    )


def vitals_latest_version(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the latest version of each vital-sign record as a whole row, and quarantine rows with an incomplete key."""
    vitals = read_table(spark, input_dir, "sdtm_vs", undeclared=True)
    has_key = has_record_key()
    output_tables = {
        "cleaned": get_latest_versions(
            vitals.filter(has_key), HotKeys(vitals, ["usubjid"]), n_versions=count("*")
        ),
        "quarantine": vitals.filter(~has_key.eqNullSafe(True)),
    }
    return write_tables(
        output_tables, f"{resolve_output_dir(spark, output_dir)}/vitals_latest_version"
    )["cleaned"]


def is_within_cutoff(date_col: str, cutoff: str) -> Column:
    """Check whether a date could be on or before ``cutoff``. Partial dates compare by prefix; missing dates pass."""
    return coalesce(extract_date_prefix(date_col) <= cutoff, lit(True))


def interim_data_cut(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    *,
    cutoff: str = "2022-06-30",
) -> DataFrame:
    """Write a snapshot of the event domains up to ``cutoff``, and count the kept and dropped rows per study."""
    cutoff = datetime.date.fromisoformat(cutoff).isoformat()
    snapshot, audit_dfs = {}, []
    for domain, df in zip(
        EVENT_DOMAINS, read_event_domains(spark, input_dir, undeclared=True)
    ):
        within_cutoff = is_within_cutoff(domain.start, cutoff)
        snapshot[domain.table] = df.filter(within_cutoff)
        audit_cols = alias_columns(
            table_name=lit(domain.table),
            kept=within_cutoff,
            undated=extract_date_prefix(domain.start).isNull(),
        )
        audit_dfs.append(df.select("studyid", "usubjid", *audit_cols))
    write_tables(
        snapshot, f"{resolve_output_dir(spark, output_dir)}/interim_data_cut/{cutoff}"
    )
    return (
        union_by_name(audit_dfs)
        .groupBy("table_name", empty_to_null("studyid").alias("studyid"))
        .agg(
            count_if("kept").alias("n_kept"),
            count_if(~col("kept")).alias("n_dropped"),
            count_if("undated").alias("n_undated"),
            count_distinct(when(col("kept"), empty_to_null("usubjid"))).alias(
                "n_subjects"
            ),
        )
    )
