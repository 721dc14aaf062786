"""Regulatory submission of the domains, with non-standard columns and overflow text in supplemental tables."""

from __future__ import annotations

from collections.abc import Collection, Mapping, Sequence

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql.functions import count, isnotnull, lit, shiftright, xxhash64

from trialframe.functions.ordering import descending_time_key, nulls_last
from trialframe.operators.extremes import first_per_key
from trialframe.operators.records import blanks_to_null
from trialframe.operators.skew import HotKeys
from trialframe.operators.supplements import (
    fingerprint,
    fingerprint_aggregates,
    serialise_complex_columns,
    merge_supplement,
    split_supplement,
)
from trialframe.runtime import (
    run_concurrently,
    discarding_scratch,
    resolve_output_dir,
    scratch_table,
)
from trialframe.sources.folders import publishing
from trialframe.sources.schemas import DOMAIN_TABLES, EVENT_DOMAINS, SCHEMAS
from trialframe.sources.tables import read_table

SUBMITTED_COLUMNS = {
    table: [
        name for name in SCHEMAS[table].names if name not in ("prevsubj", "loaded_at")
    ]
    for table in DOMAIN_TABLES
}
_SEQUENCES = {
    "sdtm_dm": "record_id",
    **{domain.table: domain.sequence for domain in EVENT_DOMAINS},
}
_SUPPLEMENT = "table_name string, studyid string, usubjid string, seq long, qnam string, piece int, qval string"
# The round-trip merge buckets each subject's records into blocks of up to 1,024 consecutive sequence numbers.
_BLOCK_BITS = 10


class LossySubmissionError(RuntimeError):
    """Raised when merging the written parent and supplemental tables does not reproduce the source records."""


def _write_domain(
    table: str, rows: DataFrame, declared: Collection[str], width: int, output_dir: str
) -> None:
    """Write a domain's parent, supplemental and quarantine tables, and validate the first two with a round-trip merge.

    The row counts and digest used for validation are observed during the writes, which avoids an extra scan.
    """
    spark = rows.sparkSession
    seq_col = _SEQUENCES[table]
    rows = blanks_to_null(serialise_complex_columns(rows))
    key_cols = ["studyid", "usubjid", seq_col]
    has_key = isnotnull("studyid") & isnotnull("usubjid") & isnotnull(seq_col)
    order_by = [
        descending_time_key("loaded_at"),
        *nulls_last(*rows.drop(*key_cols, "loaded_at").columns),
    ]
    latest = first_per_key(
        rows.filter(has_key), key_cols, order_by, HotKeys(rows, ["usubjid"])
    )
    record_metrics = Observation()
    supp_metrics = Observation()
    records = scratch_table(
        latest.select(*rows.columns).observe(
            record_metrics, *fingerprint_aggregates(rows.schema)
        )
    )

    parent, supp = split_supplement(records, key_cols, declared, width)
    labelled_supp = supp.select(lit(table).alias("table_name"), "*").withColumnRenamed(
        seq_col, "seq"
    )
    parent.write.parquet(f"{output_dir}/parent/{table}")
    labelled_supp.observe(supp_metrics, count("*").alias("n_rows")).write.parquet(
        f"{output_dir}/supplemental/{table}"
    )
    rows.filter(~has_key).write.parquet(f"{output_dir}/quarantine/{table}")
    n_records = record_metrics.get["n_rows"]
    digest = record_metrics.get["digest"]
    n_supp_rows = supp_metrics.get["n_rows"]

    stored_parent = spark.read.schema(parent.schema).parquet(
        f"{output_dir}/parent/{table}"
    )
    stored_supp = spark.read.schema(_SUPPLEMENT).parquet(
        f"{output_dir}/supplemental/{table}"
    )
    stored_supp = stored_supp.withColumnRenamed("seq", seq_col)
    block_key = xxhash64("studyid", "usubjid", shiftright(seq_col, _BLOCK_BITS))
    merged = merge_supplement(
        stored_parent,
        stored_supp,
        key_cols,
        records.schema,
        block_key,
        n_records + n_supp_rows,
    )
    if fingerprint(merged) != (n_records, digest):
        raise LossySubmissionError(
            f"The tables written for {table} in {output_dir} do not merge back to its records."
        )


def supplemental_qualifiers(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    *,
    declared: Mapping[str, Sequence[str]] | None = None,
    width: int = 200,
) -> DataFrame:
    """Prepare the domains for submission without loss, moving undeclared columns and long text to supplemental tables.

    Records are deduplicated to their latest version, and rows with an incomplete key are quarantined. ``declared``
    overrides ``SUBMITTED_COLUMNS`` per table with the columns to keep in the parent. Text is split after a space into
    chunks of at most ``width`` characters. Nothing is published unless every domain passes round-trip validation.
    """
    declared, root = SUBMITTED_COLUMNS | dict(declared or {}), resolve_output_dir(
        spark, output_dir
    )
    with publishing(spark, f"{root}/supplemental_qualifiers") as staging_dir:

        def stage_domain(table: str) -> None:
            df = read_table(spark, input_dir, table, undeclared=True)
            with discarding_scratch():
                _write_domain(table, df, declared[table], width, str(staging_dir))

        run_concurrently(spark, stage_domain, DOMAIN_TABLES)
    supp_paths = (
        f"{root}/supplemental_qualifiers/supplemental/{table}"
        for table in DOMAIN_TABLES
    )
    return spark.read.schema(_SUPPLEMENT).parquet(*supp_paths)
