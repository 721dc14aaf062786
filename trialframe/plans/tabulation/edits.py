"""Apply and audit site edits (inserts, corrections and deletions), and report their downstream impact.

Edits can arrive late, duplicated or out of order. Stored tables therefore keep each record's version (the timestamp
and id of its latest edit) and retain deleted records as tombstones, so an older edit never overwrites a newer one.
Raw forms are only used for the initial load; after that, new forms arrive as edits and only new audit trail files
are read.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, struct, when

from trialframe.functions import alias_columns
from trialframe.operators.extremes import last_per_key
from trialframe.operators.groups import GroupedRows
from trialframe.operators.joins import lookup, union_by_name
from trialframe.operators.records import compare_tables, concat_matching_names
from trialframe.operators.skew import HotKeys
from trialframe.plans.tabulation.disposition import (
    DOMAIN_COLUMNS,
    build_disposition,
    code_forms,
    derive_within_subject,
)
from trialframe.runtime import checkpoint, run_concurrently, resolve_output_dir
from trialframe.sources.deliveries import Delivery, read_new_delivery
from trialframe.sources.keyed_table import KeyedTable
from trialframe.sources.schemas import FORM_COLUMNS
from trialframe.sources.tables import read_table, read_tables

DELETE = "delete"


def add_default_edit_columns(forms: DataFrame) -> DataFrame:
    """Align raw forms with the schema of ``get_latest_edits``, using a null version that is older than any edit."""
    version_columns = alias_columns(
        edited_at=lit(None).cast("timestamp_ntz"), last_edit_id=lit(None).cast("long")
    )
    return forms.select(
        "record_id", *FORM_COLUMNS, *version_columns, lit(False).alias("deleted")
    )


def get_latest_edits(edits: DataFrame) -> DataFrame:
    """Return the latest edit for each record, with its timestamp, edit id and a ``deleted`` flag."""
    edit_columns = alias_columns(
        last_edit_id="edit_id", deleted=col("edit_type") == DELETE
    )
    versions = edits.select("record_id", *FORM_COLUMNS, "edited_at", *edit_columns)
    return last_per_key(versions, ["record_id"], ["edited_at", "last_edit_id"])


def get_unapplied_edits(edits: DataFrame, stored: DataFrame) -> DataFrame:
    """Return the latest edit for each record, unless the stored version is the same or newer."""
    version = struct("edited_at", "last_edit_id")
    applied = stored.dropna(subset="last_edit_id").select(
        *alias_columns(applied_to="record_id", applied=version)
    )
    is_superseded = (col("record_id") == col("applied_to")) & (
        version <= col("applied")
    )
    return get_latest_edits(edits).join(applied, is_superseded, "left_anti")


def _get_affected_subjects(
    records: DataFrame, changes: DataFrame, subject_column: str
) -> DataFrame:
    """Return the distinct subjects with an added, removed or updated record."""
    old_records = records.join(changes.select("record_id"), "record_id", "left_semi")
    return (
        old_records.select(subject_column)
        .union(changes.filter(~col("deleted")).select(subject_column))
        .distinct()
    )


def _get_records_before_and_after(
    records: DataFrame, changes: DataFrame, affected_subjects: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Return all records of ``affected_subjects`` before and after applying ``changes``."""
    before = checkpoint(
        lookup(records, affected_subjects, affected_subjects.columns, "left_semi")
    )
    unchanged = before.join(changes.select("record_id"), "record_id", "left_anti")
    return before, union_by_name([unchanged, changes.filter(~col("deleted"))])


def _read_new_edits(
    spark: SparkSession, input_dir: str, table: KeyedTable
) -> Delivery | None:
    return read_new_delivery(
        spark, input_dir, ["ds_edits"], table.progress().get("ledger", ())
    )


def _read_edited_records(
    table: KeyedTable, edits: DataFrame, *extra_columns: str
) -> DataFrame:
    """Read the edit metadata and ``extra_columns`` of the stored records in ``edits``, in one column-pruned scan.

    Files are sorted by id, so filtering on the edited id range skips most files when edits are few or recent.
    """
    min_id, max_id = edits.agg(F.min("record_id"), F.max("record_id")).first()
    stored = table.read().filter(col("record_id").between(min_id, max_id))
    edit_metadata = stored.select(
        "record_id", "edited_at", "last_edit_id", "deleted", *extra_columns
    )
    return edit_metadata.join(
        edits.select("record_id").distinct(), "record_id", "left_semi"
    )


def raw_edits_upsert(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Merge inserts, corrections and deletions into the stored table of raw forms, and return the non-deleted forms."""
    table = KeyedTable(
        spark,
        f"{resolve_output_dir(spark, output_dir)}/raw_edits_upsert",
        ["record_id"],
    )
    if not table.exists():
        table.upsert(
            add_default_edit_columns(
                read_table(spark, input_dir, "ds_raw")
            ).sortWithinPartitions("record_id")
        )
    if delivery := _read_new_edits(spark, input_dir, table):
        (edits,), ledger = delivery
        table.upsert(
            get_unapplied_edits(edits, _read_edited_records(table, edits)),
            ledger=ledger,
        )
    return (
        table.read()
        .filter(~col("deleted"))
        .select("record_id", *FORM_COLUMNS, "last_edit_id")
    )


def build_upsert_records(
    table: KeyedTable, edits: DataFrame, terminology: DataFrame
) -> DataFrame:
    """Build the rows to upsert into a stored domain by recomputing all records of the subjects affected by ``edits``.

    Only the buckets of those subjects are read in full.
    """
    is_active = ~col("deleted")
    edited_records = checkpoint(_read_edited_records(table, edits, "usubjid"))
    changes = checkpoint(
        code_forms(get_unapplied_edits(edits, edited_records), terminology)
    )
    affected_subjects = checkpoint(
        _get_affected_subjects(edited_records.filter(is_active), changes, "usubjid")
    )
    _, records = _get_records_before_and_after(
        table.read(near=affected_subjects).filter(is_active), changes, affected_subjects
    )
    return union_by_name(
        [derive_within_subject(records), changes.filter("deleted")]
    ).withColumn("refreshed", lit(True))


def disposition_incremental_refresh(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Apply new form edits to the stored disposition domain; ``refreshed`` flags the recomputed rows."""
    terminology = read_table(spark, input_dir, "study_ct")
    path = f"{resolve_output_dir(spark, output_dir)}/disposition_incremental_refresh"
    table = KeyedTable(spark, path, ["record_id"], bucket_by=["usubjid"])
    if not table.exists():
        domain = build_disposition(
            add_default_edit_columns(read_table(spark, input_dir, "ds_raw")),
            terminology,
        )
        table.upsert(domain.withColumn("refreshed", lit(False)))
    if delivery := _read_new_edits(spark, input_dir, table):
        table.upsert(
            build_upsert_records(table, *delivery.tables, terminology),
            ledger=delivery.ledger,
        )
    return (
        table.read()
        .filter(~col("deleted"))
        .select("record_id", *DOMAIN_COLUMNS, "refreshed")
    )


def disposition_version_compare(spark: SparkSession, input_dir: str) -> DataFrame:
    """Compare disposition values before and after the edits, including indirect changes to unedited forms.

    No variable depends on another subject's forms, so only affected subjects are built and compared.
    """
    forms, edits, terminology = read_tables(
        spark, input_dir, "ds_raw", "ds_edits", "study_ct"
    )

    def build_domain(snapshot: DataFrame) -> DataFrame:
        return build_disposition(snapshot, terminology).select(
            "record_id", *DOMAIN_COLUMNS
        )

    changes = checkpoint(get_latest_edits(edits))
    affected_subjects = _get_affected_subjects(forms, changes, "patnum")
    old_domain, new_domain = run_concurrently(
        spark,
        build_domain,
        _get_records_before_and_after(forms, changes, affected_subjects),
    )
    return compare_tables(old_domain, new_domain, ["record_id"])


def build_form_versions(forms: DataFrame, edits: DataFrame) -> DataFrame:
    """Return one row per form version: the original first, then the deduplicated edits in chronological order."""
    form_struct = struct(*FORM_COLUMNS).alias("form")
    originals = forms.select(
        "record_id",
        form_struct,
        *alias_columns(edit_type=lit("original"), valid_from="loaded_at"),
    )
    distinct_edits = edits.select(
        "record_id",
        form_struct,
        "edit_id",
        "edit_type",
        col("edited_at").alias("valid_from"),
    ).distinct()
    versions = (
        GroupedRows.of(
            union_by_name([originals, distinct_edits]),
            ["record_id"],
            HotKeys(edits, ["record_id"]),
        )
        .numbered("version", [col("edit_id").isNotNull(), "valid_from", "edit_id"])
        .shifted("version", -1, previous="form")
        .shifted("version", 1, valid_to="valid_from")
        .rows()
    )
    changed_columns = concat_matching_names(
        **{
            name: ~col("form")[name].eqNullSafe(col("previous")[name])
            for name in FORM_COLUMNS
        }
    )
    return versions.select(
        "record_id",
        col("version").cast("int"),
        "edit_id",
        "edit_type",
        "valid_from",
        "valid_to",
        (col("valid_to").isNull() & (col("edit_type") != DELETE)).alias("is_current"),
        when(col("version") > 1, changed_columns).alias("changed_columns"),
    )


def raw_form_history(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return the audit history (SCD type 2) of raw forms, with each version's validity period and changed fields."""
    return build_form_versions(*read_tables(spark, input_dir, "ds_raw", "ds_edits"))
