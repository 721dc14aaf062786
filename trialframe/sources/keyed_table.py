"""Upserts on plain Parquet, for tables maintained by incremental refresh and streaming jobs."""

from __future__ import annotations

import json
from collections.abc import Sequence
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, lit, pmod, xxhash64
from pyspark.sql.types import StructType

from trialframe.operators.extremes import last_per_key
from trialframe.operators.joins import null_safe_join, union_by_name
from trialframe.runtime import get_shuffle_partitions
from trialframe.sources.folders import FileSystemPath, publishing

# Readers open every delta directory, so after this many the next upsert compacts the table into a new snapshot.
MAX_PENDING_CHANGES = 16
_NOTES, _BUCKET = "_notes.json", "key_bucket"


class KeyedTable:
    """A merge-on-read table with one row per key, stored as a full snapshot followed by numbered deltas.

    An upsert writes only the changed rows and commits them with a single rename, so an interruption at any point
    leaves either the old or the new version intact. Each commit includes the caller's metadata on how much of the
    input has been merged, which keeps that progress consistent with the data.

    With ``bucket_by``, snapshots are partitioned by a hash of those columns and sorted by key within each bucket,
    so that a refresh can prune the buckets of unchanged subjects.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        key: list[str],
        bucket_by: Sequence[str] = (),
    ):
        self._spark = spark
        self._folder = FileSystemPath(spark, path)
        self._key = key
        self._bucket_by = bucket_by

    def exists(self) -> bool:
        return bool(self._commits())

    def progress(self) -> dict[str, Any]:
        """Return the input progress recorded by the latest commit, or an empty dict if there are no commits."""
        commits = self._commits()
        return self._notes(commits[-1])["progress"] if commits else {}

    def read(self, near: DataFrame | None = None) -> DataFrame:
        """Read the current rows, optionally pruned to the buckets that the rows of ``near`` hash to.

        The snapshot is not shuffled as long as the set of changed keys is small enough to broadcast.
        """
        commits = self._commits()
        if not commits:
            raise FileNotFoundError(f"No table has been stored in {self._folder}.")
        metadata = self._notes(commits[-1])
        schema = StructType.fromJson(metadata["schema"])
        base_df, *deltas = [
            self._spark.read.schema(schema).parquet(f"{self._folder}/{commit}")
            for commit in commits
        ]
        bucket_filter = lit(True)
        if near is not None and _BUCKET in base_df.columns:
            bucket = self._bucket(metadata["buckets"])
            bucket_ids = [
                bucket_id for (bucket_id,) in near.select(bucket).distinct().collect()
            ]
            base_df = base_df.filter(col(_BUCKET).isin(bucket_ids))
            bucket_filter = bucket.isin(bucket_ids)
        if len(deltas) > 1:
            versioned_df = union_by_name(
                df.withColumn("_commit", lit(index)) for index, df in enumerate(deltas)
            )
            deltas = [
                last_per_key(versioned_df, self._key, ["_commit"]).drop("_commit")
            ]
        return (
            self._overlay(base_df.drop(_BUCKET), deltas[0]).filter(bucket_filter)
            if deltas
            else base_df.drop(_BUCKET)
        )

    def upsert(self, rows: DataFrame, **progress: Any) -> None:
        """Insert or replace ``rows``, which must be unique by key. The first call creates the table."""
        commits = self._commits()
        version = int(commits[-1].partition("-")[0]) + 1 if commits else 0
        is_snapshot = not commits or len(commits) > MAX_PENDING_CHANGES
        if commits and is_snapshot:
            rows = self._overlay(self.read(), rows)
        num_buckets = (
            get_shuffle_partitions(self._spark)
            if is_snapshot
            else self._notes(commits[-1]).get("buckets")
        )
        metadata = {
            "schema": rows.schema.jsonValue(),
            "buckets": num_buckets,
            "progress": progress,
        }
        with publishing(
            self._spark,
            f"{self._folder}/{version:010d}-{'full' if is_snapshot else 'changes'}",
        ) as staging_path:
            if is_snapshot and self._bucket_by:
                # Rebalancing splits a bucket skewed by one large subject across several tasks.
                rows = rows.withColumn(_BUCKET, self._bucket(num_buckets)).hint(
                    "rebalance", _BUCKET
                )
                rows.sortWithinPartitions(_BUCKET, *self._key).write.partitionBy(
                    _BUCKET
                ).parquet(str(staging_path))
            else:
                rows.write.parquet(str(staging_path))
            (staging_path / _NOTES).write_text(json.dumps(metadata))

    def _bucket(self, buckets: int) -> Column:
        return pmod(xxhash64(*self._bucket_by), lit(buckets)).cast("int")

    def _overlay(self, rows: DataFrame, delta_df: DataFrame) -> DataFrame:
        return null_safe_join(
            rows, delta_df.select(*self._key), self._key, "left_anti"
        ).unionByName(delta_df)

    def _commits(self) -> list[str]:
        """Return the directory names of the latest snapshot and subsequent deltas, oldest first."""
        names = [
            name
            for name in self._folder.names()
            if name.endswith(("-full", "-changes"))
        ]
        snapshot_index = max(
            (index for index, name in enumerate(names) if name.endswith("-full")),
            default=0,
        )
        return names[snapshot_index:]

    def _notes(self, commit: str) -> dict[str, Any]:
        return json.loads((self._folder / f"{commit}/{_NOTES}").read_text())
