"""Test the generic operators against plain Python reference implementations on skewed inputs."""

import itertools
import random
import statistics
from collections import Counter
from datetime import date, timedelta

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, desc, spark_partition_id, zeroifnull

from tests.support import LARGE_SCALE_CONF, settings, to_sorted_tuples
from trialframe.operators.baskets import find_frequent_pairs, find_frequent_itemsets
from trialframe.operators.components import connected_components
from trialframe.operators.groups import GroupedRows, add_row_numbers
from trialframe.operators.joins import lookup
from trialframe.operators.quantiles import compute_medians
from trialframe.operators.records import compare_tables
from trialframe.operators.skew import (
    PREAGGREGATION_THRESHOLD_ROWS,
    MAX_GROUP_ROWS_SETTING,
    PreaggregationHotKeys,
    HotKeys,
)
from trialframe.operators.temporal import find_best_covering_interval, get_latest_as_of

MANY_PARTITIONS_CONF = {
    **LARGE_SCALE_CONF,
    MAX_GROUP_ROWS_SETTING: "1000",
    "spark.sql.shuffle.partitions": "32",
}


@pytest.fixture(params=[{}, LARGE_SCALE_CONF], ids=["plain", "as if huge"])
def either_path(spark, request):
    with settings(spark, request.param):
        yield


def skewed(spark):
    """Return a skewed DataFrame in which a third of the rows have a null key and all other keys have a few rows."""
    return spark.range(60_000, numPartitions=32).selectExpr(
        "id", "if(id % 3 = 0, NULL, id div 5) AS key"
    )


def largest_task_share(df):
    partition_sizes = Counter(
        partition_id
        for partition_id, _ in df.select(spark_partition_id(), F.hash("*")).collect()
    )
    return max(partition_sizes.values()) / sum(partition_sizes.values())


@pytest.mark.usefixtures("either_path")
def test_grouped_operations_match_python_reference(spark):
    rng = random.Random(1)
    rows = [
        (rng.choice([None, "hot", str(i % 40)]), i, rng.choice([None, 1, 2, 5]))
        for i in range(300)
    ]
    expected = []
    for key in {row[0] for row in rows}:
        group_rows = [row for row in reversed(rows) if row[0] == key]
        values = [row[2] for row in group_rows]
        ranks = {
            value: rank for rank, value in enumerate(sorted(set(values) - {None}), 1)
        }
        for row_number, row in enumerate(group_rows, 1):
            running_sum = sum(filter(None, values[:row_number]))
            lag_lead = [None, *values, None][row_number - 1 : row_number + 2 : 2]
            expected.append(
                (
                    *row,
                    row_number,
                    running_sum,
                    len(group_rows),
                    values.count(row[2]),
                    ranks.get(row[2]),
                    *lag_lead,
                )
            )

    groups = (
        GroupedRows.of(
            spark.createDataFrame(rows, "key string, id int, value int"), ["key"]
        )
        .numbered("place", [desc("id")])
        .running_sums(["place"], so_far=zeroifnull("value"))
        .totals(size=count("*"))
        .totals(["value"], alike=count("*"))
        .dense_ranked("rank", "value")
        .shifted("place", -1, before="value")
        .shifted("place", 1, after="value")
    )
    assert Counter(to_sorted_tuples(groups.rows())) == Counter(expected)


@pytest.mark.parametrize(
    "step",
    [
        lambda df: GroupedRows.of(df, ["key"])
        .numbered("place", ["id"])
        .shifted("place", -1, before="id")
        .rows(),
        lambda df: GroupedRows.of(df, ["key"])
        .running_sums(["id"], so_far=col("id"))
        .rows(),
        lambda df: lookup(df, df.groupBy("key").count(), ["key"]),
        lambda df: add_row_numbers(df, "place", ["key", "id"]),
    ],
    ids=["numbering", "running sum", "lookup", "whole table"],
)
def test_hot_key_is_split_across_partitions(spark, step):
    with settings(spark, MANY_PARTITIONS_CONF):
        assert largest_task_share(skewed(spark).repartition("key")) > 1 / 3
        assert largest_task_share(step(skewed(spark))) < 0.1


def test_add_row_numbers_supports_file_order(spark, tmp_path):
    spark.range(20, 0, -1, numPartitions=3).write.parquet(str(tmp_path / "forms"))
    forms_df = spark.read.parquet(str(tmp_path / "forms")).select(
        "*", "_metadata.file_path", "_metadata.row_index"
    )
    numbered_df = add_row_numbers(forms_df, "record_id", ["file_path", "row_index"])
    assert to_sorted_tuples(numbered_df.select("record_id", "id")) == list(
        enumerate(range(20, 0, -1), 1)
    )


def test_only_keys_above_row_threshold_are_hot(spark):
    df = skewed(spark)
    assert not HotKeys(df, ["key"]).exist()
    with settings(spark, MANY_PARTITIONS_CONF):
        assert to_sorted_tuples(
            df.filter(HotKeys(df, ["key"]).is_hot()).select("key").distinct()
        ) == [(None,)]


@pytest.mark.usefixtures("either_path")
def test_medians_are_exact(spark):
    rng = random.Random(2)
    groups = {
        size: [float(rng.randrange(size)) for _ in range(size)]
        for size in (1, 2, 3, 4, 6, 50, 51)
    }
    rows = [
        (size, value) for size, values in groups.items() for value in (*values, None)
    ]
    result_df = compute_medians(
        spark.createDataFrame(rows, "size int, value double"),
        ["size"],
        "value",
        "median",
    )
    assert dict(to_sorted_tuples(result_df)) == {
        size: statistics.median(values) for size, values in groups.items()
    }


def test_best_covering_interval_matches_brute_force_over_full_date_range(spark):
    rng = random.Random(3)

    def random_date():
        return date(2020, 1, 1) + timedelta(
            round(rng.choice([-1, 1]) * 10 ** rng.uniform(0, 5.5))
        )

    starts = [random_date() for _ in range(400)]
    lengths = [round(10 ** rng.uniform(0, 5)) - 3 for _ in starts]
    keys = rng.choices(["crowded", "a", "b"], [30, 1, 1], k=len(starts))
    intervals = [
        (key, -length, start, start + timedelta(length))
        for key, start, length in zip(keys, starts, lengths)
    ]
    for key in ("crowded", "a"):
        intervals += [
            (key, -(10**7), date.min, None),
            (key, -(10**6), date(2500, 1, 1), None),
            (key, 9, None, date.max),
        ]
    lookups = {
        (key, day)
        for key in ("crowded", "a", "b", "c")
        for day in (date.min, date.max, *(random_date() for _ in range(99)))
    }
    lookups |= {
        (key, bound + timedelta(offset))
        for key, _, *bounds in intervals[:400]
        for bound in bounds
        for offset in (-1, 0, 1)
    }
    expected = []
    for key, day in sorted(lookups):
        if covering := [
            row
            for row in intervals
            if row[0] == key and row[2] and row[2] <= day <= (row[3] or date.max)
        ]:
            expected.append((key, day, *max(covering)[1:]))

    lookups_df = spark.createDataFrame(list(lookups), "key string, day date")
    intervals_df = spark.createDataFrame(
        intervals, "key string, priority int, start date, end date"
    )
    assert (
        to_sorted_tuples(
            find_best_covering_interval(
                lookups_df,
                intervals_df,
                ["key"],
                "day",
                "start",
                "end",
                ["priority", "start"],
            )
        )
        == expected
    )


def test_as_of_join_includes_same_day_and_excludes_later_records(spark):
    jan1, jan2, jan3, jan4 = (date(2020, 1, day) for day in (1, 2, 3, 4))
    history_df = spark.createDataFrame(
        [("a", jan2, 1), ("a", jan2, 2), ("a", jan4, None)],
        "key string, since date, value int",
    )
    lookups_df = spark.createDataFrame(
        [(key, day) for key in "aab" for day in (jan1, jan2, jan3, jan4)],
        "key string, day date",
    )
    assert to_sorted_tuples(
        get_latest_as_of(
            lookups_df, history_df, ["key"], "day", "since", ties=["value"]
        )
    ) == [
        ("a", jan2, jan2, 2),
        ("a", jan3, jan2, 2),
        ("a", jan4, jan4, None),
    ]


@pytest.mark.usefixtures("either_path")
def test_as_of_join_handles_nulls_ties_and_duplicates_per_series(spark):
    choice = random.Random(5).choice
    dates = [None, *(date(2020, 1, day) for day in range(1, 8))]
    keys = [None] * 30 + ["many"] * 60 + ["few"] * 3 + ["never asked"]
    history = 2 * [
        (
            key,
            choice([None, "x", "y"]),
            choice(dates),
            choice([None, 1, 2]),
            choice([1, 2]),
        )
        for key in keys
    ]
    lookups = [
        (key, day) for key in (None, "many", "few", "no history") for day in dates[:-1]
    ]
    expected = {}
    for key, test, since, value, rank in sorted(
        history, key=lambda row: (row[2] or date.min, -row[4], row[3] or 0)
    ):
        matching_days = [
            day
            for lookup_key, day in lookups
            if lookup_key == key and day and since and since <= day
        ]
        expected |= {(key, test, day): (since, value, rank) for day in matching_days}

    history_df = spark.createDataFrame(
        history, "key string, test string, since date, value int, rank int"
    )
    lookups_df = spark.createDataFrame(2 * lookups, "key string, day date")
    result_df = get_latest_as_of(
        lookups_df,
        history_df,
        ["key"],
        "day",
        "since",
        series=["test"],
        ties=[-col("rank")],
    )
    assert Counter(to_sorted_tuples(result_df)) == Counter(
        (*row_key, *row_values) for row_key, row_values in expected.items()
    )


def test_preaggregation_threshold_is_below_hot_key_threshold(spark):
    df = spark.range(2 * PREAGGREGATION_THRESHOLD_ROWS + 1).selectExpr("id % 2 AS key")
    assert [
        hot_keys_cls(df, ["key"]).n_hot_rows()
        for hot_keys_cls in (HotKeys, PreaggregationHotKeys)
    ] == [0, PREAGGREGATION_THRESHOLD_ROWS + 1]


@pytest.mark.usefixtures("either_path")
def test_connected_components_handles_chains_stars_and_cycles_across_partitions(spark):
    chain = [(node, node + 1) for node in range(999)]
    star = [(1000, node) for node in range(1001, 1500)]
    edges = [
        *chain,
        *star,
        (2000, 2001),
        (2001, 2002),
        (2002, 2000),
        (2002, 2000),
        (3000, 3000),
    ]
    random.Random(4).shuffle(edges)
    components_df = connected_components(spark.createDataFrame(edges, "a long, b long"))
    result_df = (
        components_df.groupBy("component")
        .agg(F.min("node"), F.max("node"), count("*"))
        .drop("component")
    )
    assert to_sorted_tuples(result_df) == [
        (0, 999, 1000),
        (1000, 1499, 500),
        (2000, 2002, 3),
        (3000, 3000, 1),
    ]


@pytest.fixture(scope="module")
def baskets():
    rng = random.Random(5)
    samples = [
        sorted(rng.sample("abcdefghijkl", rng.choice([1, 2, 2, 3, 5, 11])))
        for _ in range(40)
    ]
    return [*samples, *samples, ["z"]]


def holdings(spark, baskets):
    return spark.createDataFrame(
        [
            (basket_id, item)
            for basket_id, items in enumerate(baskets)
            for item in items
        ],
        "owner int, item string",
    )


@pytest.mark.parametrize("block_items", [3, 256])
def test_frequent_pairs_does_not_truncate_large_baskets(spark, baskets, block_items):
    item_counts = Counter(itertools.chain(*baskets))
    pair_counts = Counter(
        pair for items in baskets for pair in itertools.combinations(items, 2)
    )
    result_df = find_frequent_pairs(holdings(spark, baskets), 12, block_items).select(
        "item_a", "item_b", "n_both", "n_a", "n_b"
    )
    assert (
        to_sorted_tuples(result_df)
        == sorted(
            (a, b, n, item_counts[a], item_counts[b])
            for (a, b), n in pair_counts.items()
            if n >= 12
        )
        != []
    )


def test_oversized_basket_counts_toward_support_without_pair_explosion(spark):
    large_basket_df = spark.range(200_000).selectExpr("-1L AS owner", "id AS item")
    two_item_baskets_df = spark.range(200_000).selectExpr(
        "id div 2 AS owner", "id AS item"
    )
    pairs_df = find_frequent_pairs(large_basket_df.union(two_item_baskets_df), 2)
    assert to_sorted_tuples(
        pairs_df.groupBy(pairs_df.item_b - pairs_df.item_a, "n_both").count()
    ) == [(1, 2, 100_000)]


def test_frequent_itemsets_have_no_size_limit(spark, baskets):
    itemset_counts = Counter(
        itemset
        for items in baskets
        for size in range(1, 13)
        for itemset in itertools.combinations(items, size)
    )
    assert to_sorted_tuples(
        find_frequent_itemsets(holdings(spark, baskets), 4)
    ) == sorted((list(s), n) for s, n in itemset_counts.items() if n >= 4)


def test_compare_tables_distinguishes_null_from_empty_string(spark):
    schema = "key int, text string, number int"
    old_df = spark.createDataFrame(
        [(1, None, 1), (2, None, None), (3, None, None), (None, "a", 1)], schema
    )
    new_df = spark.createDataFrame(
        [(1, "", 2), (2, None, None), (4, None, None), (None, "a", None)], schema
    )
    assert to_sorted_tuples(compare_tables(old_df, new_df, ["key"])) == [
        (1, "number", "changed", "1", "2"),
        (1, "text", "changed", None, ""),
        (3, None, "removed", None, None),
        (4, None, "added", None, None),
        (None, "number", "changed", "1", None),
    ]
