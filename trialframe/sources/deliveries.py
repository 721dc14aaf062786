"""Detect input files that an incremental refresh has not merged yet.

Row timestamps are not a reliable watermark: late deliveries may contain old rows, and a bad timestamp may be in the
future. Instead, the target table tracks processed files, recording them in the same commit that merges them.
"""

from __future__ import annotations

from collections.abc import Collection, Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from trialframe.runtime import run_concurrently
from trialframe.sources.folders import FileSystemPath
from trialframe.sources.tables import read_table, resolve_table_path


class Delivery(NamedTuple):
    """The rows from each table's new files, and the processed-file ledger updated to include those files."""

    tables: list[DataFrame]
    ledger: list[int]


def read_new_delivery(
    spark: SparkSession, input_dir: str, tables: Sequence[str], ledger: Collection[int]
) -> Delivery | None:
    """Read the files not yet in ``ledger``, or return None if there are none. A rewritten file counts as new."""
    processed = set(ledger)

    def list_new_files(table: str) -> dict[str, int]:
        all_files = (
            FileSystemPath(spark, resolve_table_path(spark, input_dir, table))
            .files()
            .collect()
        )
        return {
            path: fingerprint
            for path, fingerprint in all_files
            if fingerprint not in processed
        }

    new_files = dict(zip(tables, run_concurrently(spark, list_new_files, tables)))
    if not any(new_files.values()):
        return None
    dfs = run_concurrently(
        spark,
        lambda table: read_table(spark, input_dir, table, files=list(new_files[table])),
        tables,
    )
    return Delivery(
        dfs,
        sorted(
            processed.union(
                *(fingerprints.values() for fingerprints in new_files.values())
            )
        ),
    )
