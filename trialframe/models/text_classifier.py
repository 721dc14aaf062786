"""A classifier for short free text with thousands of labels, trained and applied with joins and aggregations.

The model is a weighted decision list: one rule per text feature, holding its most frequent label and a reliability
score. Prediction joins each feature to at most one rule, so the cost is linear in the length of the texts
regardless of the number of labels.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    ceil,
    col,
    concat,
    concat_ws,
    explode,
    greatest,
    least,
    lit,
    regexp_extract_all,
    regexp_replace,
    size,
    xxhash64,
    zip_with,
)

from trialframe.functions import alias_columns
from trialframe.operators.extremes import first_per_key
from trialframe.operators.joins import lookup

CHAR_NGRAM_LENGTHS = (5, 10)
STEM_LENGTH = 5
# Votes are reliabilities raised to this power, so that one highly predictive feature outweighs many weak ones.
RELIABILITY_EXPONENT = 4


def extract_text_features(texts: DataFrame, key_col: str, text_col: str) -> DataFrame:
    """Return one row per key and distinct hashed ``feature`` of its full text.

    Character n-grams across word boundaries are robust to typos, stems to abbreviations, and unordered pairs of
    adjacent stems to inverted word order ("rash, itchy").
    """
    word_chars = regexp_replace(text_col, r"(?U)\W+", "")
    char_ngrams = [
        regexp_extract_all(word_chars, lit(f"(?=(.{{{length}}}))"))
        for length in CHAR_NGRAM_LENGTHS
    ]
    stems = regexp_extract_all(text_col, lit(rf"(?U)(\w{{1,{STEM_LENGTH}}})\w*"))
    next_stems = F.slice("stems", 2, size("stems"))
    stem_pairs = zip_with(
        "stems", next_stems, lambda a, b: concat_ws(" ", least(a, b), greatest(a, b))
    )
    features = explode(array_distinct(concat(*char_ngrams, "stems", stem_pairs))).alias(
        "feature"
    )
    return (
        texts.withColumn("stems", stems)
        .select(key_col, features)
        .withColumn("feature", xxhash64("feature"))
    )


def fit_rules(examples: DataFrame) -> DataFrame:
    """Return each feature's top ``label`` and ``reliability``, given rows of ``feature``, ``label`` and ``weight``."""
    label_weights = examples.groupBy("feature", "label").agg(
        F.sum("weight").alias("weight")
    )
    top_labels = first_per_key(
        label_weights, ["feature"], [-col("weight"), "label"], total=F.sum("weight")
    )
    # The 0.5 pseudocount accounts for unseen counterexamples, which discounts rare features.
    return top_labels.select(
        "feature", "label", (col("weight") / (col("total") + 0.5)).alias("reliability")
    )


def predict(features: DataFrame, key_col: str, rules: DataFrame) -> DataFrame:
    """Return the top-voted ``label`` for each key that has a known feature, with a ``confidence`` from 0 to 1."""
    # Integer sums do not depend on evaluation order, so tie-breaking is deterministic.
    vote = ceil(1e9 * col("reliability") ** RELIABILITY_EXPONENT)
    votes = lookup(features, rules, ["feature"], "inner").groupBy(key_col, "label")
    vote_totals = votes.agg(
        *alias_columns(votes=F.sum(vote), reliability=F.max("reliability"))
    )
    top_labels = first_per_key(
        vote_totals, [key_col], [-col("votes"), "label"], all_votes=F.sum("votes")
    )
    return top_labels.select(
        key_col,
        "label",
        (col("votes") / col("all_votes") * col("reliability")).alias("confidence"),
    )
