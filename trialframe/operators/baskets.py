"""Frequent itemset mining and co-occurrence counts. The input has one row per distinct ``owner`` and ``item``."""

from __future__ import annotations

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_intersect,
    array_size,
    ceil,
    coalesce,
    col,
    collect_list,
    desc,
    explode,
    greatest,
    least,
    lit,
    pmod,
    size,
    sort_array,
    xxhash64,
    zeroifnull,
)

from trialframe.functions import alias_columns
from trialframe.operators.joins import lookup
from trialframe.runtime import checkpoint, scratch_table, get_shuffle_partitions

# Longer baskets are split into blocks of about this size, so that no single task processes a whole long basket.
BLOCK_ITEMS = 256
# Each item stores a list of the deferred baskets containing it, so their number is capped. The rest are counted in blocks.
MAX_LONG_BASKETS = 16


def find_frequent_items(owner_items: DataFrame, min_owners: int) -> DataFrame:
    """Return items with at least ``min_owners`` owners, and their ``count``. Only these can form frequent itemsets."""
    return owner_items.groupBy("item").count().filter(col("count") >= min_owners)


def find_frequent_pairs(
    owner_items: DataFrame, min_owners: int, block_items: int = BLOCK_ITEMS
) -> DataFrame:
    """Return pairs ``item_a < item_b`` with at least ``min_owners`` owners, and their ``n_both``, ``n_a`` and ``n_b``.

    Infrequent items are pruned first. The longest baskets, fewer than ``min_owners`` of them, are deferred and never
    exploded into pairs: a frequent pair must also occur in another basket, so they only add to existing pair counts.
    """
    owner_items = checkpoint(owner_items)
    frequent_items = scratch_table(find_frequent_items(owner_items, min_owners))
    pruned = lookup(owner_items, frequent_items.select("item"), ["item"], "left_semi")
    long_baskets = scratch_table(
        pruned.groupBy("owner").count().filter(col("count") > block_items)
    )
    n_deferred = max(min(long_baskets.count(), min_owners - 1, MAX_LONG_BASKETS), 0)
    deferred_owners = (
        long_baskets.orderBy(desc("count"), "owner").limit(n_deferred).select("owner")
    )

    partial_counts = _count_pairs(
        lookup(pruned, deferred_owners, ["owner"], "left_anti"),
        long_baskets,
        block_items,
    )
    candidates = partial_counts.filter(col("n_both") + n_deferred >= min_owners)
    deferred_by_item = (
        lookup(pruned, deferred_owners, ["owner"], "left_semi")
        .groupBy("item")
        .agg(collect_list("owner"))
    )
    for side in ("a", "b"):
        item_stats = frequent_items.join(deferred_by_item, "item", "left").toDF(
            f"item_{side}", f"n_{side}", f"aside_{side}"
        )
        candidates = candidates.join(item_stats, f"item_{side}")
    deferred_support = zeroifnull(array_size(array_intersect("aside_a", "aside_b")))
    pair_counts = candidates.select(
        "item_a",
        "item_b",
        (col("n_both") + deferred_support).alias("n_both"),
        "n_a",
        "n_b",
    )
    return pair_counts.filter(col("n_both") >= min_owners)


def _count_pairs(
    owner_items: DataFrame, long_baskets: DataFrame, block_items: int
) -> DataFrame:
    """Compute the strict upper triangle of the sparse item co-occurrence matrix.

    Identical baskets are deduplicated and weighted by their count, and each task pre-aggregates its own baskets. The
    shuffle therefore holds one count per distinct pair and task, rather than one row per pair and owner.
    """
    n_blocks = coalesce(ceil(col("count") / block_items), lit(1))
    blocks = checkpoint(
        lookup(owner_items, long_baskets, ["owner"])
        .groupBy(
            "owner",
            *alias_columns(block=pmod(xxhash64("item"), n_blocks), is_cut=n_blocks > 1),
        )
        .agg(sort_array(collect_list("item")).alias("items"))
    )
    split_blocks = blocks.filter("is_cut")
    across_blocks = (
        split_blocks.join(
            split_blocks.select(
                "owner", *alias_columns(other_block="block", partners="items")
            ),
            "owner",
        )
        .filter(col("block") < col("other_block"))
        .select("items", "partners")
    )
    within_blocks = blocks.filter(size("items") > 1).select(
        "items", col("items").alias("partners")
    )
    # Block pairs are small but expensive to explode, so repartition explicitly to prevent size-based coalescing.
    block_pairs = (
        within_blocks.unionByName(across_blocks).groupBy("items", "partners").count()
    )
    return (
        block_pairs.repartition(
            get_shuffle_partitions(owner_items.sparkSession), "items", "partners"
        )
        .withColumn("across", col("items") != col("partners"))
        .select("count", "across", "partners", explode("items").alias("one"))
        .select("count", "across", "one", explode("partners").alias("other"))
        .filter(col("across") | (col("one") < col("other")))
        .groupBy(
            *alias_columns(
                item_a=least("one", "other"), item_b=greatest("one", "other")
            )
        )
        .agg(F.sum("count").alias("n_both"))
    )


def find_frequent_itemsets(owner_items: DataFrame, min_owners: int) -> DataFrame:
    """Return itemsets of any size with at least ``min_owners`` owners, as sorted ``items`` and support count ``n``.

    Infrequent items are pruned before the baskets are built. The baskets are then mined with parallel FP-growth.
    """
    spark = owner_items.sparkSession
    owner_items = checkpoint(owner_items)
    pruned = lookup(
        owner_items,
        find_frequent_items(owner_items, min_owners).select("item"),
        ["item"],
        "left_semi",
    )
    baskets = checkpoint(
        pruned.groupBy("owner").agg(collect_list("item").alias("items")).select("items")
    )
    n_baskets = baskets.count()
    if n_baskets == 0:
        return baskets.withColumn("n", lit(0).cast("long"))
    # FPGrowth uses ceil(minSupport * n_baskets); subtract 0.5 so that floating-point error cannot shift the threshold.
    fp_growth = FPGrowth(
        minSupport=(min_owners - 0.5) / n_baskets,
        numPartitions=get_shuffle_partitions(spark),
    )
    return fp_growth.fit(baskets).freqItemsets.select(
        *alias_columns(items=sort_array("items"), n="freq")
    )
