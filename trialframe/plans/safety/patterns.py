"""Co-occurrence of treatment-emergent terms within subjects."""

from __future__ import annotations

import math
from fractions import Fraction

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array_join, col, lit, size, try_divide

from trialframe.functions import alias_columns
from trialframe.operators.baskets import find_frequent_pairs, find_frequent_itemsets
from trialframe.plans.safety.population import get_subject_terms, treated
from trialframe.sources.tables import read_tables


def _load_subject_terms_and_count(
    spark: SparkSession, input_dir: str
) -> tuple[DataFrame, int]:
    events, subjects = read_tables(spark, input_dir, "adae", "adsl")
    population = treated(subjects)
    return (
        get_subject_terms(events, population).select(
            *alias_columns(owner="usubjid", item="aedecod")
        ),
        population.count(),
    )


def ae_term_pairs(
    spark: SparkSession, input_dir: str, *, min_subjects: int = 5
) -> DataFrame:
    """Find pairs of treatment-emergent terms that co-occur in subjects, with their lift and Jaccard similarity."""
    subject_terms, n_subjects = _load_subject_terms_and_count(spark, input_dir)
    n_both, n_a, n_b = (col(name).cast("double") for name in ("n_both", "n_a", "n_b"))
    metric_cols = alias_columns(
        lift=n_both * n_subjects / (n_a * n_b), jaccard=n_both / (n_a + n_b - n_both)
    )
    pairs = find_frequent_pairs(subject_terms, min_subjects)
    return pairs.select(
        *alias_columns(term_a="item_a", term_b="item_b"),
        "n_both",
        "n_a",
        "n_b",
        *metric_cols,
    )


def ae_frequent_term_sets(
    spark: SparkSession,
    input_dir: str,
    *,
    min_subjects: int = 5,
    min_share: float = 0.005,
) -> DataFrame:
    """Find all frequent itemsets of treatment-emergent terms across subjects, as candidate syndromes."""
    subject_terms, n_subjects = _load_subject_terms_and_count(spark, input_dir)
    min_support_count = max(
        min_subjects, math.ceil(Fraction(str(min_share)) * n_subjects), 1
    )
    itemset_cols = alias_columns(
        terms=array_join("items", " | "), n_terms=size("items")
    )
    return find_frequent_itemsets(subject_terms, min_support_count).select(
        *itemset_cols, "n", try_divide("n", lit(n_subjects)).alias("support")
    )
