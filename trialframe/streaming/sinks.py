"""Streaming table sinks with exactly-once semantics across interruptions and restarts."""

from __future__ import annotations

import threading
from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter

from trialframe.runtime import resolve_output_dir
from trialframe.sources.keyed_table import KeyedTable

_STATE_PROVIDER_SETTING = "spark.sql.streaming.stateStore.providerClass"
_ROCKSDB_PROVIDER = (
    "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
)
_JOIN_STATE_FORMAT_SETTING = "spark.sql.streaming.join.stateFormatVersion"

# State holds a row per subject or per subject and term and never expires, so it would outgrow the JVM heap.
STATE_SETTINGS = {
    _STATE_PROVIDER_SETTING: _ROCKSDB_PROVIDER,
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    # With this format, a join opens one state store per partition instead of four. Only RocksDB supports it.
    _JOIN_STATE_FORMAT_SETTING: "3",
}
_QUERY_START_LOCK = threading.Lock()


def append_stream(stream_df: DataFrame, output_dir: str | None, name: str) -> DataFrame:
    """Append all available rows to a Parquet table and return it. Readers see committed batches only."""
    spark = stream_df.sparkSession
    sink_dir = f"{resolve_output_dir(spark, output_dir)}/{name}"
    _run_until_caught_up(
        spark,
        stream_df.writeStream.format("parquet").option("path", f"{sink_dir}/table"),
        sink_dir,
    )
    return spark.read.schema(stream_df.schema).parquet(f"{sink_dir}/table")


def upsert_stream(
    aggregated_df: DataFrame,
    output_dir: str | None,
    name: str,
    key_columns: list[str],
    transform_batch: Callable[
        [DataFrame, KeyedTable], DataFrame
    ] = lambda batch_df, table: batch_df,
) -> DataFrame:
    """Upsert the groups updated by each micro-batch of a streaming aggregation, and return the resulting table.

    ``transform_batch`` converts the updated groups into table rows. Each commit records its batch ID, so writes are
    idempotent when Spark replays a batch after a restart.
    """
    spark = aggregated_df.sparkSession
    sink_dir = f"{resolve_output_dir(spark, output_dir)}/{name}"
    table = KeyedTable(spark, f"{sink_dir}/table", key_columns)

    def upsert_batch(batch_df: DataFrame, batch_id: int) -> None:
        query_id = batch_df.sparkSession.sparkContext.getLocalProperty(
            "sql.streaming.queryId"
        )
        progress = table.progress() or {"stream": query_id, "batch": -1}
        if progress["stream"] != query_id:
            raise RuntimeError(
                f"The table in {sink_dir} was filled from another checkpoint; use a new output folder."
            )
        if batch_id > progress["batch"]:
            table.upsert(
                transform_batch(batch_df, table), stream=query_id, batch=batch_id
            )
        else:
            # A replayed batch must still be evaluated for the aggregation state to advance.
            batch_df.write.format("noop").mode("append").save()

    _run_until_caught_up(
        spark,
        aggregated_df.writeStream.outputMode("update").foreachBatch(upsert_batch),
        sink_dir,
    )
    return table.read()


@contextmanager
def _use_state_store_defaults(spark: SparkSession) -> Iterator[None]:
    """Temporarily apply the ``STATE_SETTINGS`` not already set on the session. A query copies them at startup."""
    with _QUERY_START_LOCK:
        keys_to_set = [
            key for key in STATE_SETTINGS if spark.conf.get(key, None) is None
        ]
        if (
            spark.conf.get(_STATE_PROVIDER_SETTING, _ROCKSDB_PROVIDER)
            != _ROCKSDB_PROVIDER
        ):
            keys_to_set = [
                key for key in keys_to_set if key != _JOIN_STATE_FORMAT_SETTING
            ]
        for key in keys_to_set:
            spark.conf.set(key, STATE_SETTINGS[key])
        try:
            yield
        finally:
            for key in keys_to_set:
                spark.conf.unset(key)


def _run_until_caught_up(
    spark: SparkSession, writer: DataStreamWriter, sink_dir: str
) -> None:
    with _use_state_store_defaults(spark):
        query = (
            writer.option("checkpointLocation", f"{sink_dir}/checkpoint")
            .trigger(availableNow=True)
            .start()
        )
    try:
        query.awaitTermination()
    finally:
        query.stop()
