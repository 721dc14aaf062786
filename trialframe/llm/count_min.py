"""A distributed count-min sketch (Cormode and Muthukrishnan, 2005) that scales with the input.

A fixed-size sketch saturates on a large corpus and stops filtering, so this one allocates a fixed number of counters
per key. It is split into shards of bounded size, with all counters for a key in the same shard.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, lit, pmod, xxhash64

from trialframe.llm.tasks import (
    coalesce_batches,
    pack_ragged_array,
    find_run_starts,
    unpack_ragged_array,
)
from trialframe.llm.words import mix64
from trialframe.runtime import get_shuffle_partitions

_MAX_KEYS_PER_SHARD = 1 << 18
_KEYS_PER_BATCH = 1 << 19
_MAX_COUNT = np.iinfo(np.uint8).max


@dataclass(frozen=True)
class CountMinSketch:
    """The dimensions of a sketch over a ``key`` column of uniformly distributed 64-bit hashes."""

    n_shards: int
    width: int
    depth: int = 2

    @classmethod
    def sized_for(cls, df: DataFrame, counters_per_key: float) -> CountMinSketch:
        """Create a sketch whose total width across shards is ``counters_per_key`` times the row count."""
        n_keys = df.count()
        n_shards = max(
            math.ceil(n_keys / _MAX_KEYS_PER_SHARD),
            4 * get_shuffle_partitions(df.sparkSession),
        )
        return cls(n_shards, max(1, math.ceil(counters_per_key * n_keys / n_shards)))

    def partition_sketches(self, df: DataFrame) -> DataFrame:
        """Build sparse per-partition sketches holding the non-zero ``cells`` of each ``shard`` and their ``counts``."""
        return df.select("key").mapInArrow(
            self._sketch, "shard long, cells binary, counts binary"
        )

    def estimated_repeated(self, df: DataFrame) -> DataFrame:
        """The rows, less their key, whose key the merged sketch counts more than once: all repeats and a few more.

        A key that repeats within a partition needs no look-up, so a very common key never crowds its shard.
        """
        probes = df.mapInArrow(_mask_local_duplicates, df.schema.toNullable())
        probes = probes.withColumn(
            "shard", pmod(coalesce("key", xxhash64("*")), lit(self.n_shards))
        )
        shards = probes.groupBy("shard").cogroup(
            self.partition_sketches(df).groupBy("shard")
        )
        return shards.applyInArrow(
            lambda shard_probes, sketches: self._answer(shard_probes, sketches),
            df.drop("key").schema,
        )

    def _cells(self, keys: np.ndarray) -> np.ndarray:
        """Return each key's counter index in every row of its shard."""
        rows = np.arange(self.depth, dtype=np.uint64)[:, None]
        return (
            mix64(keys.view(np.uint64) + rows) % self.width + rows * self.width
        ).astype(np.int64)

    def _sketch(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shard_size = self.depth * self.width
        for batch in coalesce_batches(batches, _KEYS_PER_BATCH):
            keys = batch["key"].to_numpy()
            global_cells, counts = np.unique(
                keys % self.n_shards * shard_size + self._cells(keys),
                return_counts=True,
            )
            shards, cells = np.divmod(global_cells, shard_size)
            bounds = np.append(find_run_starts(shards), len(shards))
            cells = cells.astype(np.uint32)
            counts = np.minimum(counts, _MAX_COUNT).astype(np.uint8)
            yield pa.record_batch(
                {
                    "shard": shards[bounds[:-1]],
                    "cells": pack_ragged_array(cells, bounds),
                    "counts": pack_ragged_array(counts, bounds),
                }
            )

    def _answer(self, probes: pa.Table, sketches: pa.Table) -> pa.Table:
        """Merge one shard's partition sketches, and keep known duplicates and probes whose estimate exceeds one."""
        cells, _ = unpack_ragged_array(sketches["cells"].combine_chunks(), np.uint32)
        counts, _ = unpack_ragged_array(sketches["counts"].combine_chunks(), np.uint8)
        counters = np.bincount(cells, counts, self.depth * self.width)
        keys = probes["key"]
        estimates = counters[self._cells(keys.fill_null(0).to_numpy())].min(axis=0)
        return probes.filter(keys.is_null().to_numpy() | (estimates > 1)).drop_columns(
            ["key", "shard"]
        )


def _mask_local_duplicates(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for batch in coalesce_batches(batches, _KEYS_PER_BATCH):
        codes = batch["key"].dictionary_encode().indices.to_numpy()
        masked_keys = pa.array(
            batch["key"].to_numpy(), mask=np.bincount(codes)[codes] > 1
        )
        yield batch.set_column(batch.schema.get_field_index("key"), "key", masked_keys)
