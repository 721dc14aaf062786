"""Near-duplicate document clustering using a Chosen Path similarity join on MinHash tokens.

Documents are first deduplicated by shingle set, so exact duplicates never share a node. The ``chosen_paths`` trees
then bucket similar sets into small candidate groups, in which all pairs are verified on their full shingle sets. Each
group emits only enough edges to connect its members, never all pairs. Members of oversized nodes also go through the
exact search in ``crowds``, so a pair that shares a first-level node is found regardless of the node's size.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from fractions import Fraction
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    array_min,
    array_sort,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    first,
    struct,
    xxhash64,
)

from trialframe.functions import alias_columns
from trialframe.llm.chosen_paths import Forest, signature_matrix
from trialframe.llm.corpus import null_to_empty
from trialframe.llm.crowds import find_prefix_candidates
from trialframe.llm.shingles import (
    SIGNATURE_SIZE,
    cluster_similar_sets,
    compute_minhashes,
    compute_shingle_sets,
)
from trialframe.llm.tasks import (
    MEGABYTE,
    sizes_to_bounds,
    split_batches,
    pack_ragged_array,
    slice_by_size,
    row_sums,
)
from trialframe.operators.components import connected_components
from trialframe.operators.joins import lookup
from trialframe.runtime import Store, scratch_table

_SIGNATURES_SCHEMA = (
    "doc_id long, n_shingles long, set_hash binary, signature binary, nodes array<long>"
)
# The first pass over these trees finds most edges, so the remaining trees only need texts for unresolved candidates.
_FIRST_PASS_TREES = 3
_LINKS_PER_TASK = 500_000


def find_near_duplicate_groups(
    docs: DataFrame,
    *,
    threshold: float = 0.8,
    width: int = 5,
    recall: float = 0.9999,
    node_size: int = 256,
) -> DataFrame:
    """Return each row's ``doc_id``, ``n_shingles``, ``component_id`` and a ``kept`` flag for group representatives.

    Two documents are linked if the Jaccard similarity of their ``width``-word shingle sets is at least ``threshold``.
    A group is a connected component, identified by its minimum id. Every edge is verified on the full sets. A pair
    exactly at the threshold is found with probability ``recall``, and more similar pairs with higher probability.
    This also holds for nodes with more than ``node_size`` similar texts, which fall back to an exact search.

    Texts are never truncated. A text that is null or has no words has no shingles and matches nothing. Rows with the
    same id are returned separately but share one group. Rows with a null id belong to no group and are kept.
    """
    if not (0 < threshold <= 1 and 0 < recall < 1):
        raise ValueError("The threshold must lie in (0, 1] and the recall in (0, 1).")
    forest = Forest(threshold, recall, node_size)
    texts = docs.select(col("doc_id").cast("long"), null_to_empty().alias("text"))
    signatures = scratch_table(
        texts.mapInArrow(
            partial(_compute_signatures, forest=forest, width=width), _SIGNATURES_SCHEMA
        )
    )
    store = partial(scratch_table, about_rows=signatures.count())
    eligible_docs = signatures.filter(
        col("doc_id").isNotNull() & (col("n_shingles") > 0)
    )
    set_aggs = {name: first(name) for name in ("n_shingles", "signature", "nodes")}
    distinct_sets = store(
        eligible_docs.groupBy("set_hash").agg(
            *alias_columns(doc_id=F.min("doc_id"), copies=count("*"), **set_aggs)
        )
    )
    representatives = distinct_sets.filter(col("copies") > 1).select(
        "set_hash", col("doc_id").alias("other")
    )
    edges = lookup(
        eligible_docs.select("set_hash", "doc_id"),
        representatives,
        ["set_hash"],
        "inner",
    ).drop("set_hash")

    leaves, pairs, oversized_node_docs = forest.grow(distinct_sets, store)
    candidate_ids = leaves.select("doc_id").union(oversized_node_docs).distinct()
    texts = store(texts.join(store(candidate_ids), "doc_id", "left_semi").distinct())
    threshold_fraction = Fraction(threshold).limit_denominator(10**6)
    verify = partial(_verify_candidates, width=width, threshold=threshold_fraction)
    groups = None
    for tree_filter in (
        col("tree") < _FIRST_PASS_TREES,
        col("tree") >= _FIRST_PASS_TREES,
    ):
        candidates = _find_unresolved_candidates(
            leaves.filter(tree_filter),
            pairs.filter(tree_filter),
            groups,
            forest.min_agreement,
        )
        verified_edges = _with_texts(candidates, texts).mapInArrow(
            verify, "doc_id long, other long"
        )
        edges = groups = _assign_components(edges.union(verified_edges), store)

    component_id = coalesce("component_id", "doc_id")
    if not oversized_node_docs.isEmpty():
        members = texts.join(
            oversized_node_docs.distinct(), "doc_id", "left_semi"
        ).join(groups, "doc_id", "left")
        candidates = find_prefix_candidates(
            store(members.withColumn("group", component_id)),
            width,
            threshold_fraction,
            node_size,
            store,
        )
        if not candidates.isEmpty():
            verified_edges = _with_texts(candidates, texts).mapInArrow(
                verify, "doc_id long, other long"
            )
            groups = _assign_components(groups.union(verified_edges), store)

    return signatures.join(groups, "doc_id", "left").select(
        "doc_id",
        "n_shingles",
        *alias_columns(
            component_id=component_id, kept=component_id.eqNullSafe(col("doc_id"))
        ),
    )


def drop_near_duplicates(docs: DataFrame, **options: float) -> DataFrame:
    """Keep the document with the minimum id in each near-duplicate group, and deduplicate rows by id and text."""
    duplicate_ids = (
        find_near_duplicate_groups(docs, **options)
        .filter(~col("kept"))
        .select("doc_id")
    )
    deduplicated = docs.join(
        scratch_table(duplicate_ids), "doc_id", "left_anti"
    ).dropDuplicates(["doc_id", "text"])
    return deduplicated.to(docs.schema)


def _compute_signatures(
    batches: Iterator[pa.RecordBatch], forest: Forest, width: int
) -> Iterator[pa.RecordBatch]:
    for chunk in split_batches(batches, limit=MEGABYTE // 2):
        shingle_sets = compute_shingle_sets(chunk["text"], width)
        minhashes = compute_minhashes(shingle_sets)
        row_bounds = np.arange(len(shingle_sets) + 1)
        columns = {
            "doc_id": chunk["doc_id"],
            "n_shingles": pa.array(
                [len(shingles) for shingles in shingle_sets], pa.int64()
            ),
            "set_hash": pa.array(
                [xxhash.xxh3_128_digest(shingles) for shingles in shingle_sets],
                pa.binary(),
            ),
            "signature": pack_ragged_array(
                minhashes.astype(np.uint8).ravel(), row_bounds * SIGNATURE_SIZE
            ),
            "nodes": pa.ListArray.from_arrays(
                row_bounds * forest.n_trees, forest.first_nodes(minhashes).ravel()
            ),
        }
        yield pa.record_batch(columns)


def _find_unresolved_candidates(
    leaves: DataFrame, pairs: DataFrame, groups: DataFrame | None, min_agreement: int
) -> DataFrame:
    """Return the distinct candidate ``doc_ids`` lists that could still merge two of the ``groups``."""

    def with_group(df: DataFrame, id_column: str, group_column: str) -> DataFrame:
        if groups is None:
            return df.withColumn(group_column, col(id_column))
        return df.join(
            groups.toDF(id_column, group_column), id_column, "left"
        ).withColumn(group_column, coalesce(group_column, id_column))

    members = collect_list(struct("doc_id", "group", "signature")).alias("members")
    nodes = with_group(leaves, "doc_id", "group").groupBy("node").agg(members)
    multi_group_nodes = nodes.filter(
        array_min("members.group") != array_max("members.group")
    ).select("members")
    leaf_candidates = multi_group_nodes.mapInArrow(
        partial(_find_similar_members, min_agreement=min_agreement),
        "doc_ids array<long>",
    )

    pairs = with_group(
        with_group(pairs.drop("tree").distinct(), "doc_id", "group"),
        "pivot",
        "pivot_group",
    )
    pair_candidates = pairs.filter(col("group") != col("pivot_group")).select(
        array_sort(array("doc_id", "pivot"))
    )
    return leaf_candidates.union(pair_candidates).distinct()


def _find_similar_members(
    batches: Iterator[pa.RecordBatch], min_agreement: int
) -> Iterator[pa.RecordBatch]:
    """For each node, find the members whose signature is similar to that of a member of another group."""
    for batch in batches:
        members = batch["members"].flatten()
        candidate_lists = []
        doc_ids = members.field("doc_id").to_numpy()
        groups = members.field("group").to_numpy()
        signatures = signature_matrix(members.field("signature"))
        for start, end in pairwise(
            sizes_to_bounds(batch["members"].value_lengths().to_numpy())
        ):
            node_signatures = signatures[start:end]
            node_groups = groups[start:end]
            is_candidate = (
                (node_signatures[:, None] == node_signatures).sum(
                    axis=2, dtype=np.int16
                )
                >= min_agreement
            ) & (node_groups[:, None] != node_groups)
            if is_candidate.any():
                candidate_lists.append(
                    sorted(set(doc_ids[start:end][is_candidate.any(axis=1)].tolist()))
                )
        yield pa.record_batch(
            {"doc_ids": pa.array(candidate_lists, pa.list_(pa.int64()))}
        )


def _with_texts(candidates: DataFrame, texts: DataFrame) -> DataFrame:
    """Join each candidate id list to its texts. A hash collision only causes two lists to be verified together."""
    members = candidates.select(
        xxhash64("doc_ids").alias("list"), explode("doc_ids").alias("doc_id")
    )
    grouped_docs = members.join(texts, "doc_id").groupBy("list")
    return grouped_docs.agg(
        collect_list(struct("doc_id", "text")).alias("members")
    ).drop("list")


def _verify_candidates(
    batches: Iterator[pa.RecordBatch], width: int, threshold: Fraction
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        candidate_lists = batch["members"]
        text_lengths = pc.binary_length(
            candidate_lists.flatten().field("text")
        ).to_numpy()
        for row_slice in slice_by_size(
            row_sums(
                text_lengths,
                sizes_to_bounds(candidate_lists.value_lengths().to_numpy()),
            ),
            MEGABYTE,
        ):
            members, bounds = candidate_lists[row_slice].flatten(), sizes_to_bounds(
                candidate_lists[row_slice].value_lengths().to_numpy()
            )
            doc_ids, shingle_sets = members.field(
                "doc_id"
            ).to_numpy(), compute_shingle_sets(members.field("text"), width)
            representative_indices = np.concatenate(
                [
                    start + cluster_similar_sets(shingle_sets[start:end], threshold)
                    for start, end in pairwise(bounds)
                ]
            )
            is_duplicate = doc_ids != doc_ids[representative_indices]
            yield pa.record_batch(
                {
                    "doc_id": doc_ids[is_duplicate],
                    "other": doc_ids[representative_indices][is_duplicate],
                }
            )


def _assign_components(edges: DataFrame, store: Store) -> DataFrame:
    """Map each linked ``doc_id`` to its ``component_id``, the minimum id in its connected component."""
    edges = store(edges)
    # Coalesce because connected components converges in fewer iterations when each task sees more edges.
    members = connected_components(
        edges.coalesce(max(1, math.ceil(edges.count() / _LINKS_PER_TASK))), store
    )
    component_ids = members.groupBy("component").agg(
        F.min("node").alias("component_id")
    )
    labeled_members = lookup(members, store(component_ids), ["component"], "inner")
    return store(labeled_members.select(col("node").alias("doc_id"), "component_id"))
