"""Incremental refresh of the stored subject-level table as new domain rows arrive."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from trialframe.operators.joins import null_safe_join, union_by_name
from trialframe.plans.subjects.subject_level import (
    SUBJECT_KEY,
    Domains,
    merge_facts,
    build_subject_facts,
    derive_subject_variables,
)
from trialframe.runtime import checkpoint, resolve_output_dir
from trialframe.sources.deliveries import read_new_delivery
from trialframe.sources.keyed_table import KeyedTable
from trialframe.sources.schemas import DOMAIN_TABLES


def upsert_delivery(
    table: KeyedTable, delivery: Domains, ledger: Sequence[int] = ()
) -> None:
    """Merge new domain rows into the affected subjects' stored facts and record the ``ledger`` of processed files.

    Only the affected subjects' buckets are read. Facts are also stored for subjects not yet in demographics, so their
    records are included once the demographics row arrives. The merge is idempotent.
    """
    facts = build_subject_facts(delivery)
    if table.exists():
        facts = checkpoint(facts)
        existing_facts = null_safe_join(
            table.read(near=facts), facts.select(*SUBJECT_KEY), SUBJECT_KEY, "left_semi"
        )
        facts = merge_facts(union_by_name([existing_facts, facts]))
    table.upsert(facts, ledger=ledger)


def subject_level_incremental_refresh(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    *,
    first_build_before: str = "2023-01-01",
) -> DataFrame:
    """Upsert unprocessed domain files into the stored subject-level table.

    The first run builds the table from the rows loaded before ``first_build_before``, and then merges in the rest.
    Later runs do not filter on ``loaded_at``, so deliveries may be split and ordered in any way.
    """
    path = f"{resolve_output_dir(spark, output_dir)}/subject_level_incremental_refresh"
    table = KeyedTable(spark, path, SUBJECT_KEY, bucket_by=SUBJECT_KEY)
    if delivery := read_new_delivery(
        spark, input_dir, DOMAIN_TABLES, table.progress().get("ledger", ())
    ):
        domains = delivery.tables
        if not table.exists():
            is_initial_load = (
                col("loaded_at") < lit(first_build_before).cast("timestamp_ntz")
            ).eqNullSafe(True)
            upsert_delivery(
                table, Domains(*(df.filter(is_initial_load) for df in domains))
            )
            domains = [df.filter(~is_initial_load) for df in domains]
        upsert_delivery(table, Domains(*domains), delivery.ledger)
    return derive_subject_variables(table.read(), extra=["last_loaded_at"])
