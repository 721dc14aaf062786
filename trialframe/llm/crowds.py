"""Exact search for similar pairs that the trees missed among members of oversized nodes.

Two groups can only be linked by shingles that occur in both. When these are sorted globally by ascending frequency,
any two similar sets have overlapping prefixes (prefix filtering; Xiao, Wang, Lin and Yu, 2008). Near-duplicates have
almost identical prefixes, so documents are assigned to blocks and matched block by block. Matches that involve only
one group are skipped. The cost is quadratic only for documents that remain unlinked even though nearly all their
shingles are shared.
"""

from __future__ import annotations

from collections.abc import Iterator
from fractions import Fraction
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_min,
    array_sort,
    array_union,
    bool_or,
    ceil,
    col,
    collect_list,
    collect_set,
    count,
    expr,
    greatest,
    least,
    pmod,
    posexplode,
    size,
    sort_array,
    struct,
    when,
    xxhash64,
)

from trialframe.functions import alias_columns
from trialframe.llm.chosen_paths import member_size
from trialframe.llm.shingles import compute_shingle_sets
from trialframe.llm.tasks import sizes_to_bounds, split_batches, bounds_to_row_indices
from trialframe.operators.groups import GroupedRows
from trialframe.operators.joins import lookup
from trialframe.operators.skew import PrecountedHotKeys
from trialframe.runtime import Store, scratch_table

_DOC_SHINGLES_SCHEMA = (
    "doc_id long, version long, group long, n_shingles long, shingle long"
)


def find_prefix_candidates(
    members: DataFrame, width: int, threshold: Fraction, list_size: int, store: Store
) -> DataFrame:
    """Return candidate lists of ``doc_ids`` covering every cross-group pair that meets the similarity ``threshold``.

    ``members`` has ``doc_id``, ``text`` and the current ``group``. Each list holds up to about ``list_size`` documents.
    """
    members = members.select(
        "doc_id", xxhash64("text").alias("version"), "group", "text"
    )
    doc_shingles = scratch_table(
        members.mapInArrow(
            partial(_explode_shingles, width=width), _DOC_SHINGLES_SCHEMA
        )
    )
    blocks = store(
        _assign_blocks(
            store(_compute_prefixes(doc_shingles, threshold, store)),
            max(1, list_size // 2),
        )
    )
    block_docs = store(blocks.groupBy("block").agg(collect_set("doc_id").alias("ids")))
    pairs = (
        _find_block_pairs(blocks, store)
        .join(block_docs, "block")
        .join(block_docs.toDF("other", "other_ids"), "other")
    )
    return store(
        pairs.select(
            array_sort(array_union("ids", "other_ids")).alias("doc_ids")
        ).distinct()
    )


def _explode_shingles(
    batches: Iterator[pa.RecordBatch], width: int
) -> Iterator[pa.RecordBatch]:
    for chunk in split_batches(batches):
        shingle_sets = compute_shingle_sets(chunk["text"], width)
        sizes = np.array([len(shingles) for shingles in shingle_sets], np.int64)
        row_indices = bounds_to_row_indices(sizes_to_bounds(sizes))
        exploded = (
            chunk.drop_columns("text")
            .take(row_indices)
            .append_column("n_shingles", pa.array(sizes[row_indices]))
        )
        yield exploded.append_column(
            "shingle", pa.array(np.concatenate(shingle_sets).view(np.int64))
        )


def _compute_prefixes(
    doc_shingles: DataFrame, threshold: Fraction, store: Store
) -> DataFrame:
    """Compute the ``prefix`` of each document that shares enough shingles with other groups to possibly match one.

    The rarest common shingle of a matching pair is in both prefixes, and in the smaller document's first ``n_leading``.
    """
    counts = doc_shingles.groupBy("shingle").agg(
        *alias_columns(count=count("*"), mixed=F.min("group") != F.max("group"))
    )
    counts = store(counts.filter(col("count") > 1))
    hot_keys = PrecountedHotKeys(counts, ["shingle"], doc_shingles.count())
    shared = lookup(
        doc_shingles,
        store(counts.filter("mixed").drop("mixed")),
        ["shingle"],
        "inner",
        hot_keys,
    )
    sorted_shingles = sort_array(collect_list(struct("count", "shingle")))["shingle"]
    docs = shared.groupBy("doc_id", "version", "group", "n_shingles").agg(
        sorted_shingles.alias("shared")
    )

    def prefix_length(ratio: Fraction) -> Column:
        min_overlap = expr(
            f"(n_shingles * {ratio.numerator} + {ratio.denominator - 1}) div {ratio.denominator}"
        )
        return (size("shared") - min_overlap + 1).cast("int")

    prefix = F.slice("shared", 1, prefix_length(threshold))
    n_leading = prefix_length(2 * threshold / (1 + threshold))
    prefix_cols = alias_columns(
        size=member_size(),
        least=array_min("shared"),
        prefix=prefix,
        n_leading=n_leading,
    )
    return docs.filter(prefix_length(threshold) > 0).select(
        "doc_id", "version", "group", *prefix_cols
    )


def _assign_blocks(prefixes: DataFrame, block_size: int) -> DataFrame:
    """Assign each document a salted ``block``, keyed by its group if large, otherwise by its minimum shared shingle."""
    docs = GroupedRows.of(prefixes, ["group"]).totals(group_size=F.sum("size")).rows()
    blocking_key = when(col("group_size") > block_size, col("group")).otherwise(
        col("least")
    )
    docs = (
        GroupedRows.of(docs.withColumn("family", blocking_key), ["family"])
        .totals(family_size=F.sum("size"))
        .rows()
    )
    salt = pmod(xxhash64("doc_id", "version"), ceil(col("family_size") / block_size))
    return docs.select(
        "doc_id",
        "group",
        "prefix",
        "n_leading",
        xxhash64("family", salt).alias("block"),
    )


def _find_block_pairs(blocks: DataFrame, store: Store) -> DataFrame:
    """Find (``block``, ``other``) pairs, including self-pairs, in which different groups share a prefix shingle."""
    postings = blocks.select(
        "block", "group", "n_leading", posexplode("prefix").alias("place", "shingle")
    )
    aggs = alias_columns(
        low=F.min("group"),
        high=F.max("group"),
        leads=bool_or(col("place") < col("n_leading")),
    )
    postings = store(postings.groupBy("shingle", "block").agg(*aggs))
    leading = postings.filter("leads").select(
        "shingle", *alias_columns(other="block", other_low="low", other_high="high")
    )
    matches = lookup(postings, leading, ["shingle"], "inner")
    cross_group = matches.filter(
        least("low", "other_low") != greatest("high", "other_high")
    )
    return cross_group.select(
        *alias_columns(block=least("block", "other"), other=greatest("block", "other"))
    ).distinct()
