"""An incremental index of the lines in a corpus, stored as an LSM tree of sorted runs (O'Neil et al., 1996).

A run is a Parquet table of line hashes, bucketed and sorted by hash. All runs in an index use the same bucketing, so
Spark can sort-merge join them bucket by bucket and ingest a new batch without shuffling existing data.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from functools import reduce
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_distinct, greatest, zeroifnull

from trialframe.functions import alias_columns
from trialframe.runtime import get_shuffle_partitions
from trialframe.sources.folders import FileSystemPath, publishing

_ENTRIES_SCHEMA = "hash binary, n_docs long, keeper long"


class IndexRun(NamedTuple):
    """A sorted run covering batches ``first`` to ``last`` that has been compacted ``level`` times."""

    first: int
    last: int
    level: int

    @property
    def name(self) -> str:
        return f"run-{self.first}-{self.last}-{self.level}"


class LineIndex:
    """Tracks each line hash's document count (exact up to at least ``min_docs``) and highest document id.

    Runs are immutable and published atomically, so an interrupted job can reopen the folder and resume. Runs
    superseded by compaction are ignored and left to the folder's retention policy. Only one writer is supported.
    The bucket count is fixed at creation: ``buckets`` if given, otherwise the number of shuffle partitions.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        *,
        min_docs: int = 3,
        buckets: int | None = None,
    ):
        self._spark = spark
        self._folder = FileSystemPath(spark, folder)
        self._min_docs = min_docs
        layout_path = self._folder / "layout.json"
        if not layout_path.exists():
            with publishing(spark, str(layout_path)) as staging_path:
                staging_path.write_text(
                    json.dumps(
                        {
                            "buckets": buckets or get_shuffle_partitions(spark),
                            "min_docs": min_docs,
                        }
                    )
                )
        layout = json.loads(layout_path.read_text())
        if layout["min_docs"] != min_docs:
            raise ValueError(
                f"The index in {folder} was built with min_docs={layout['min_docs']}."
            )
        self._buckets = int(layout["buckets"])

    def runs(self) -> list[IndexRun]:
        """Return the active runs, oldest first."""
        all_runs = [
            IndexRun(*map(int, name.split("-")[1:]))
            for name in self._folder.names()
            if name.startswith("run-")
        ]
        active_runs: list[IndexRun] = []
        for run in sorted(all_runs, key=lambda run: (run.first, -run.last)):
            if not active_runs or run.first > active_runs[-1].last:
                active_runs.append(run)
        return active_runs

    def add(self, batch_id: int, lines: DataFrame) -> None:
        """Ingest a batch of ``hash`` and ``doc`` rows. A document must not span multiple batches.

        Batch ids increase from 0, and an id at or below the highest stored id is treated as already ingested. The
        batch is anti-joined with every run to skip hashes that are already frequent with an equal or higher ``keeper``,
        so boilerplate is not stored repeatedly. Two runs at the same level are then compacted into one at the next.
        """
        runs = self.runs()
        if not runs or batch_id > runs[-1].last:
            entries = lines.groupBy("hash").agg(
                *alias_columns(n_docs=count_distinct("doc"), keeper=F.max("doc"))
            )
            entries = entries.repartition(self._buckets, "hash")
            for run in runs:
                frequent = (
                    self._read(run)
                    .filter(col("n_docs") >= self._min_docs)
                    .toDF("seen", "_", "seen_keeper")
                )
                is_redundant = (col("hash") == col("seen")) & (
                    col("keeper") <= col("seen_keeper")
                )
                entries = entries.join(
                    frequent.hint("merge"), is_redundant, "left_anti"
                )
            runs.append(self._write(IndexRun(batch_id, batch_id, 0), entries))
        while len(runs) > 1 and runs[-2].level <= runs[-1].level:
            runs[-2:] = [self._compact(*runs[-2:])]

    def frequent(self) -> DataFrame:
        """Return the ``hash`` and ``keeper`` of every line that occurs in at least ``min_docs`` documents."""
        runs = [self._read(run) for run in self.runs()] or [
            self._spark.createDataFrame([], _ENTRIES_SCHEMA)
        ]
        return (
            reduce(_merge_runs, runs)
            .filter(col("n_docs") >= self._min_docs)
            .drop("n_docs")
        )

    def _compact(self, older: IndexRun, newer: IndexRun) -> IndexRun:
        return self._write(
            IndexRun(older.first, newer.last, newer.level + 1),
            _merge_runs(self._read(older), self._read(newer)),
        )

    def _write(self, run: IndexRun, entries: DataFrame) -> IndexRun:
        with publishing(
            self._spark, str(self._folder / run.name)
        ) as staging_path, self._table_name() as table:
            writer = (
                entries.write.format("parquet")
                .bucketBy(self._buckets, "hash")
                .sortBy("hash")
            )
            writer.saveAsTable(table, path=str(staging_path))
        return run

    def _read(self, run: IndexRun) -> DataFrame:
        path = str(self._folder / run.name).replace("\\", "\\\\").replace("'", "\\'")
        with self._table_name() as table:
            self._spark.sql(
                f"CREATE TABLE {table} ({_ENTRIES_SCHEMA}) USING parquet "
                f"CLUSTERED BY (hash) SORTED BY (hash) INTO {self._buckets} BUCKETS LOCATION '{path}'"
            )
            return self._spark.table(table)

    @contextmanager
    def _table_name(self) -> Iterator[str]:
        """Yield a temporary table name and drop the table on exit.

        Spark only tracks bucketing in its catalog. The table is external, so dropping it preserves the files.
        """
        table = f"line_run_{uuid.uuid4().hex}"
        try:
            yield table
        finally:
            self._spark.sql(f"DROP TABLE IF EXISTS {table}")


def _merge_runs(older: DataFrame, newer: DataFrame) -> DataFrame:
    """Merge two runs with a bucketed join, because grouping a union of bucketed scans misses matches in Spark 4.1."""
    joined = older.join(
        newer.toDF("hash", "more", "other").hint("merge"), "hash", "full"
    )
    merged_cols = alias_columns(
        n_docs=zeroifnull("n_docs") + zeroifnull("more"),
        keeper=greatest("keeper", "other"),
    )
    return joined.select("hash", *merged_cols)
