"""Build the trees of the chosen-path similarity join (Christiani, Pagh and Sivertsen, 2018) level by level on Spark.

Each node splits its documents by their MinHash token at a position selected by the node's hash. At each split, two
documents land in the same child with probability equal to their similarity. Splitting continues until a node is
small enough for one task to compare all its members.

A large cluster of near-duplicates would take hundreds of levels to split. Instead, one Spark iteration follows the
full path of an oversized node's most central member, its *pivot*, and every other member branches off at its first
mismatch. Members similar to the pivot are also compared with it, which links most of a cluster in linear time.
Similar pairs that do not include the pivot are often separated, and are left to the exact search in ``crowds``.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    bitwise_not,
    col,
    collect_list,
    count,
    desc,
    floor,
    inline,
    posexplode,
    struct,
    when,
    xxhash64,
)

from trialframe.functions import alias_columns
from trialframe.llm.shingles import SIGNATURE_SIZE
from trialframe.llm.tasks import unpack_ragged_array
from trialframe.llm.words import mix64
from trialframe.operators.joins import lookup, union_by_name
from trialframe.operators.skew import PrecountedHotKeys, HotKeys
from trialframe.runtime import Store

# Number of shingles for which a document adds one extra unit to its node's size.
_SHINGLES_PER_UNIT = 8192
# A pair is still compared if its estimated similarity is at most this many standard deviations below the threshold.
_ESTIMATE_MARGIN = 5


@dataclass(frozen=True)
class Forest:
    """Enough independent trees for a pair with similarity ``threshold`` to collide with probability ``recall``."""

    threshold: float
    recall: float
    node_size: int

    @property
    def first_depth(self) -> int:
        """Number of splits before node sizes are checked. A pair at the threshold stays together half the time."""
        return max(1, round(math.log(0.5) / math.log(min(self.threshold, 0.95))))

    @property
    def n_trees(self) -> int:
        """Number of trees for the target recall, assuming pairs need two more splits to reach a leaf."""
        collision_prob = min(self.threshold, 0.95) ** (self.first_depth + 2)
        return math.ceil(math.log(1 - self.recall) / math.log(1 - collision_prob))

    @property
    def min_agreement(self) -> int:
        """Minimum number of matching signature positions for a pair to plausibly reach the threshold."""
        stddev = math.sqrt(SIGNATURE_SIZE * self.threshold * (1 - self.threshold))
        return math.floor(SIGNATURE_SIZE * self.threshold - _ESTIMATE_MARGIN * stddev)

    def first_nodes(self, tokens: np.ndarray) -> np.ndarray:
        """Map each row of MinHash tokens to its node in every tree after the initial splits."""
        rng = np.random.default_rng(0)
        n_positions = self.first_depth * self.n_trees
        positions = np.concatenate(
            [
                rng.permutation(SIGNATURE_SIZE)
                for _ in range(0, n_positions, SIGNATURE_SIZE)
            ]
        )
        nodes = mix64(np.arange(1, self.n_trees + 1, dtype=np.uint64))
        for level_positions in positions[:n_positions].reshape(
            self.first_depth, self.n_trees
        ):
            nodes = mix64(nodes + tokens[:, level_positions])
        return np.ascontiguousarray(nodes).view(np.int64)

    def grow(
        self, docs: DataFrame, store: Store
    ) -> tuple[DataFrame, DataFrame, DataFrame]:
        """Build the trees and return leaf members, (``doc_id``, ``pivot``) candidate pairs and oversized-node members.

        ``docs`` has ``doc_id``, ``n_shingles``, ``signature`` and the initial ``nodes``. The third result holds the
        ``doc_id`` of every member of an oversized node and may contain duplicates.
        """
        members = _drop_singleton_nodes(docs, self.n_trees, store)
        leaves = []
        pairs = [
            members.select("tree", "doc_id", col("doc_id").alias("pivot")).limit(0)
        ]
        oversized_doc_ids = [members.select("doc_id").limit(0)]
        while True:
            members = store(members)
            pivots = store(self._pivots(members))
            if pivots.isEmpty():
                return (
                    union_by_name([*leaves, members]),
                    union_by_name(pairs),
                    union_by_name(oversized_doc_ids),
                )
            hot_keys = HotKeys(members, ["node"])
            leaves.append(
                lookup(members, pivots.select("node"), ["node"], "left_anti", hot_keys)
            )
            divergence_udf = arrow_udf(
                _find_pivot_divergence, "agreement int, depth int, token int"
            )
            oversized = lookup(members, pivots, ["node"], "inner", hot_keys)
            oversized = oversized.withColumn(
                "parting", divergence_udf("node", "signature", "pivot_signature")
            )
            oversized = store(oversized.select(*members.columns, "pivot", "parting.*"))
            is_candidate = (col("agreement") >= self.min_agreement) & (
                col("doc_id") != col("pivot")
            )
            pairs.append(
                oversized.filter(is_candidate).select("tree", "doc_id", "pivot")
            )
            oversized_doc_ids.append(oversized.select("doc_id"))
            members = self._children(oversized, hot_keys).select(*members.columns)

    def _pivots(self, members: DataFrame) -> DataFrame:
        """Select the member with the highest centrality in each oversized node."""
        pivot = F.max(
            struct(
                "centrality",
                bitwise_not("doc_id").alias("lowest"),
                "doc_id",
                "signature",
            )
        )
        nodes = members.groupBy("node").agg(
            *alias_columns(n_members=count("*"), size=F.sum("size"), central=pivot)
        )
        oversized = nodes.filter(
            (col("size") > self.node_size) & (col("n_members") > 2)
        )
        return oversized.select(
            "node",
            *alias_columns(pivot="central.doc_id", pivot_signature="central.signature"),
        )

    def _children(self, members: DataFrame, hot_keys: HotKeys) -> DataFrame:
        """Reassign members to the node where they leave the pivot's path, or to the first small enough node on it.

        Any remaining member has the same signature as the pivot. No tree can separate the two, so it is dropped.
        """
        remaining_size = F.sum(F.sum("size")).over(
            Window.partitionBy("node").orderBy(desc("depth"))
        )
        sizes = members.groupBy("node", "depth").agg(remaining_size.alias("size"))
        leaf_depths = (
            sizes.filter(col("size") <= self.node_size)
            .groupBy("node")
            .agg(F.min("depth").alias("end"))
        )
        child = when(col("depth") >= col("end"), xxhash64("node"))
        child = child.when(
            col("depth") < SIGNATURE_SIZE, xxhash64("node", "depth", "token")
        )
        return (
            lookup(members, leaf_depths, ["node"], hot=hot_keys)
            .withColumn("node", child)
            .filter(col("node").isNotNull())
        )


def signature_matrix(signatures: pa.Array) -> np.ndarray:
    """Unpack signatures into a matrix with one row per signature and one byte per MinHash token."""
    return unpack_ragged_array(signatures, np.uint8)[0].reshape(-1, SIGNATURE_SIZE)


def member_size() -> Column:
    """Return a document's contribution to its node's size, based on ``n_shingles``."""
    return 1 + floor(col("n_shingles") / _SHINGLES_PER_UNIT)


def _drop_singleton_nodes(docs: DataFrame, n_trees: int, store: Store) -> DataFrame:
    """Return the members of non-singleton initial nodes. Most documents are singletons, so few signatures are copied."""
    assignments = docs.select("doc_id", posexplode("nodes").alias("tree", "node"))
    shared_nodes = store(assignments.groupBy("node").count().filter(col("count") > 1))
    hot_keys = PrecountedHotKeys(shared_nodes, ["node"], docs.count() * n_trees)
    per_document = lookup(
        assignments, shared_nodes, ["node"], "inner", hot_keys
    ).groupBy("doc_id")
    per_document = per_document.agg(
        *alias_columns(
            centrality=F.sum("count"), places=collect_list(struct("tree", "node"))
        )
    )
    return (
        per_document.hint("merge")
        .join(docs, "doc_id")
        .select(
            inline("places"),
            "doc_id",
            "centrality",
            member_size().alias("size"),
            "signature",
        )
    )


def _find_pivot_divergence(
    nodes: pa.Array, signatures: pa.Array, pivots: pa.Array
) -> pa.Array:
    """Count each member's matches with its pivot, and find the first mismatch's depth and token in node-seeded order."""
    seeds = nodes.to_numpy()[:, None]
    # An odd stride visits each of the 256 positions once because uint8 arithmetic wraps around.
    order = seeds.astype(np.uint8) + (seeds >> 8 | 1).astype(np.uint8) * np.arange(
        SIGNATURE_SIZE, dtype=np.uint8
    )
    tokens = signature_matrix(signatures)
    row_indices = np.arange(len(nodes))
    matches = np.take_along_axis(tokens == signature_matrix(pivots), order, axis=1)
    first_mismatch = matches.argmin(axis=1)
    divergence = {
        "agreement": matches.sum(axis=1),
        "depth": np.where(matches.all(axis=1), SIGNATURE_SIZE, first_mismatch),
        "token": tokens[row_indices, order[row_indices, first_mismatch]],
    }
    return pa.record_batch(
        {name: values.astype(np.int32) for name, values in divergence.items()}
    ).to_struct_array()
