"""Connected components of an undirected graph, in a number of passes logarithmic in its size."""

from __future__ import annotations

import itertools
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, greatest, least, lit, min_by, xxhash64

from trialframe.functions import alias_columns
from trialframe.operators.joins import lookup
from trialframe.operators.skew import HotKeys
from trialframe.runtime import Store, scratch_table

# Number of Arrow batches of edges that a task merges at a time, which bounds its memory use.
_BATCHES_PER_MERGE = 100


def connected_components(
    edges: DataFrame, materialise: Store = scratch_table
) -> DataFrame:
    """Label each ``node`` of a two-column edge list with its ``component``, identified by one of its member nodes.

    Each pass assigns new node ranks, merges each node into the lowest-ranked node connected to it within a
    partition, and continues on the contracted graph (Lacki, Mirrokni and Wlodarczyk, 2018). A pass removes a
    constant fraction of the nodes on average, so long chains are as cheap as dense clusters.
    """
    edges = edges.toDF("node", "root")
    levels = []
    for iteration in itertools.count():
        ranks = {
            f"{endpoint}_rank": xxhash64(lit(iteration), endpoint)
            for endpoint in ("node", "root")
        }
        star_edges = materialise(
            edges.withColumns(ranks).mapInArrow(_merge_within_partition, edges.schema)
        )
        assignments = materialise(
            star_edges.groupBy("node").agg(
                *alias_columns(
                    component=min_by("root", ranks["root_rank"]),
                    torn=F.min("root") != F.max("root"),
                )
            )
        )
        levels.append(assignments.drop("torn"))
        if assignments.filter("torn").isEmpty():
            break
        edges = _contract_edges(star_edges, levels[-1])

    components = levels.pop()
    for level in reversed(levels):
        relabelled = lookup(level, components.toDF("component", "final"), ["component"])
        components = relabelled.select(
            "node", coalesce("final", "component").alias("component")
        )
    return components


def _contract_edges(star_edges: DataFrame, assignments: DataFrame) -> DataFrame:
    component_roots = (
        star_edges.join(assignments, "node").select("component", "root").distinct()
    )
    relabelled = lookup(
        component_roots,
        assignments.toDF("root", "other"),
        ["root"],
        hot=HotKeys(star_edges, ["root"]),
    )
    cross_edges = relabelled.filter(col("component") != col("other"))
    return cross_edges.select(
        *alias_columns(
            node=greatest("component", "other"), root=least("component", "other")
        )
    ).distinct()


def _merge_within_partition(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Replace a partition's edges with an edge from each node to the lowest-ranked node in its local component."""
    while chunk := list(itertools.islice(batches, _BATCHES_PER_MERGE)):
        endpoints = pa.chunked_array(
            [batch[endpoint] for endpoint in ("node", "root") for batch in chunk]
        )
        ranks = np.concatenate(
            [
                batch[rank_col]
                for rank_col in ("node_rank", "root_rank")
                for batch in chunk
            ]
        )
        nodes = endpoints.take(np.argsort(ranks)).unique()
        left, right = pc.index_in(endpoints, nodes).to_numpy().reshape(2, -1)
        parent = np.arange(len(nodes))
        while np.any(left != right):
            np.minimum.at(parent, np.maximum(left, right), np.minimum(left, right))
            while np.any(parent != parent[parent]):
                parent = parent[parent]
            left, right = parent[left], parent[right]
        yield pa.record_batch({"node": nodes, "root": nodes.take(parent)})
