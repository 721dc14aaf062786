"""The free-text wordings of adverse events, as help for the people who code them."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    coalesce,
    col,
    count,
    desc,
    inline,
    isnotnull,
    length,
    lit,
    monotonically_increasing_id,
    zeroifnull,
)

from trialframe.functions import alias_columns
from trialframe.functions.numbers import uniform_draw
from trialframe.functions.text import empty_to_null, is_blank, normalize
from trialframe.models.text_classifier import fit_rules, predict, extract_text_features
from trialframe.operators.components import connected_components
from trialframe.operators.extremes import first_per_key
from trialframe.operators.joins import lookup, union_by_name
from trialframe.operators.similarity import find_single_edit_edges
from trialframe.operators.skew import HotKeys
from trialframe.runtime import (
    checkpoint,
    scratch_table,
    get_shuffle_partitions,
    sketch_salt,
)
from trialframe.sources.tables import read_table

# Training weight of a coded term's own name, equivalent to a wording with four records.
TERM_NAME_WEIGHT = 3


def with_wording(events: DataFrame) -> DataFrame:
    """Filter to events with a non-blank reported term and add the normalised term as ``wording``."""
    return events.filter(~is_blank("aeterm")).withColumn("wording", normalize("aeterm"))


def _with_ids(wordings: DataFrame) -> DataFrame:
    """Add a surrogate key ``id`` to shuffle instead of the wording text. Checkpointing keeps the ids stable.

    Each wording fans out into many rows downstream, so use more partitions than the table size alone would warrant.
    """
    repartitioned = wordings.repartition(
        get_shuffle_partitions(wordings.sparkSession), "wording"
    )
    return checkpoint(repartitioned.withColumn("id", monotonically_increasing_id()))


def cluster_wordings(events: DataFrame) -> DataFrame:
    """Cluster wordings connected by chains of single edits, labelling each cluster with its most frequent wording."""
    wordings = _with_ids(
        with_wording(events).groupBy("wording").agg(count("*").alias("n_records"))
    )
    components = connected_components(
        find_single_edit_edges(wordings, "id", "wording")
    ).toDF("id", "group")
    members = (
        wordings.join(components, "id", "left")
        .withColumn("group", coalesce("group", "id"))
        .drop("id")
    )
    canonical_wordings = first_per_key(
        members, ["group"], [-col("n_records"), "wording"], group_size=count("*")
    )
    groups = canonical_wordings.select(
        "group", col("wording").alias("group_wording"), "group_size"
    )
    return lookup(members, groups, ["group"], hot=HotKeys(components, ["group"])).drop(
        "group"
    )


def reported_term_groups(spark: SparkSession, input_dir: str) -> DataFrame:
    """Group adverse event wordings that differ only by typos, so that each group can be coded once."""
    return cluster_wordings(read_table(spark, input_dir, "sdtm_ae"))


def approx_frequent_reported_terms(
    spark: SparkSession, input_dir: str, *, min_share: float = 0.002
) -> DataFrame:
    """Find the wordings that make up at least ``min_share`` of all records, to decide which synonyms to code first.

    Each task keeps a fixed-size frequent-items sketch, so the long tail of one-off wordings is never shuffled.
    The count error is at most ``min_share / 4`` of the total records: no frequent wording is missed, and none with
    a share below ``min_share / 2`` is returned.
    """
    # The sketch's error bound is 3.5 / max_items_tracked of the total records.
    max_items_tracked = math.ceil(14 / min_share)
    k = math.ceil(2 / min_share)
    wordings = with_wording(read_table(spark, input_dir, "sdtm_ae")).select(
        "wording", sketch_salt()
    )
    sketch = call_function(
        "approx_top_k_accumulate", col("wording"), lit(max_items_tracked)
    )
    merged_sketch = call_function(
        "approx_top_k_combine", col("sketch"), lit(max_items_tracked)
    )
    top_k = call_function("approx_top_k_estimate", merged_sketch, lit(k))
    partial_sketches = wordings.groupBy("salt").agg(
        *alias_columns(sketch=sketch, records=count("*"))
    )
    # Group by a constant key so that tasks with no sketches emit no rows; Spark cannot serialise an empty merge buffer.
    estimates = partial_sketches.groupBy(lit("all")).agg(
        *alias_columns(leaders=top_k, total_records=F.sum("records"))
    )
    counts = estimates.select(
        inline("leaders").alias("wording", "approx_records"), "total_records"
    )
    return counts.filter(
        col("approx_records") >= 0.75 * min_share * col("total_records")
    )


def suggest_codes(
    events: DataFrame, held_out_share: float = 0.2, seed: int = 1
) -> DataFrame:
    """Predict a coded term for every wording, training on the labelled wordings that are not ``held_out``.

    The name of each term in the training set is also used as a training example, which helps with the many rare terms.
    A wording that shares no features with the training set falls back to the most common term, with confidence 0.
    """
    label_counts = checkpoint(
        with_wording(events)
        .groupBy("wording", empty_to_null("aedecod").alias("label"))
        .count()
    )
    wordings = _with_ids(
        label_counts.groupBy("wording")
        .agg(*alias_columns(n_records=F.sum("count"), labelled=count("label") > 0))
        .withColumn(
            "held_out",
            col("labelled") & (uniform_draw(seed, "wording") < held_out_share),
        )
    )
    # Weight each wording by the log of its record count, so that spelling variety matters more than repetition.
    train_labels = (
        label_counts.filter(isnotnull("label"))
        .join(wordings.filter(~col("held_out")), "wording")
        .select("id", "label", length(F.bin("count")).alias("weight"))
    )
    # Materialise the features, or Spark would estimate them to be no larger than the wordings and might broadcast them.
    features = scratch_table(extract_text_features(wordings, "id", "wording"))
    term_features = extract_text_features(
        train_labels.select("label", normalize("label").alias("name")).distinct(),
        "label",
        "name",
    )
    rules = fit_rules(
        union_by_name(
            [
                features.join(train_labels, "id"),
                term_features.withColumn("weight", lit(TERM_NAME_WEIGHT)),
            ]
        )
    )
    predictions = predict(features, "id", rules)
    most_common_label = (
        train_labels.groupBy("label")
        .count()
        .orderBy(desc("count"), "label")
        .limit(1)
        .select("label")
        .scalar()
    )
    suggestion_cols = alias_columns(
        suggested=coalesce("label", most_common_label),
        confidence=zeroifnull("confidence"),
    )
    return wordings.join(predictions, "id", "left").select(
        *wordings.drop("id").columns, *suggestion_cols
    )


def ae_term_autocoder(
    spark: SparkSession, input_dir: str, *, held_out_share: float = 0.2, seed: int = 1
) -> DataFrame:
    """Learn from coded adverse events to suggest a term for new and uncoded wordings; held-out ones show how well."""
    return suggest_codes(read_table(spark, input_dir, "adae"), held_out_share, seed)
