"""Population filters, event filters and aggregations shared by the safety analyses."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    count_if,
    explode,
    isnotnull,
    lit,
    map_from_entries,
    struct,
    try_element_at,
    zeroifnull,
)

from trialframe.functions import alias_columns
from trialframe.models.regression import RegressionDesign
from trialframe.operators.joins import null_safe_join
from trialframe.runtime import checkpoint

CONTROL_ARM = "Placebo"
SEVERITIES = ("MILD", "MODERATE", "SEVERE")


def treated(subjects: DataFrame, *required_cols: str) -> DataFrame:
    """Return the safety population: treated subjects with no nulls in ``required_cols``."""
    for name in ("trt01a", *required_cols):
        subjects = subjects.filter(isnotnull(name))
    return subjects


def filter_emergent(events: DataFrame, *required_cols: str) -> DataFrame:
    """Return treatment-emergent events with no nulls in ``required_cols``. Supports streaming DataFrames."""
    for name in required_cols:
        events = events.filter(isnotnull(name))
    return events.filter(col("trtemfl") == "Y")


def count_subjects_per_arm(
    population: DataFrame, group_cols: Sequence[str] = ()
) -> DataFrame:
    """Count subjects by ``group_cols`` and arm as ``total_n``, including subjects with no events."""
    return population.groupBy(*group_cols, "trt01a").agg(count("*").alias("total_n"))


def count_events_per_subject(events: DataFrame, *group_cols: str) -> DataFrame:
    """Count treatment-emergent events by subject and non-null ``group_cols``, deduplicating resubmitted events."""
    return (
        filter_emergent(events, *group_cols)
        .select("usubjid", *group_cols, "aeseq")
        .distinct()
        .groupBy("usubjid", *group_cols)
        .count()
    )


def get_subject_terms(
    events: DataFrame, population: DataFrame, term_col: str = "aedecod"
) -> DataFrame:
    """Return one row per subject in ``population`` and treatment-emergent term, deduplicating before the join."""
    return (
        filter_emergent(events, term_col)
        .select("usubjid", term_col)
        .distinct()
        .join(population, "usubjid")
    )


def cases(
    events: DataFrame,
    population: DataFrame,
    group_cols: Sequence[str] = (),
    term_col: str = "aedecod",
) -> DataFrame:
    """Count subjects by ``group_cols``, arm and treatment-emergent term as ``n``, omitting groups with no cases."""
    return (
        get_subject_terms(events, population, term_col)
        .groupBy(*group_cols, "trt01a", term_col)
        .agg(count("*").alias("n"))
    )


def with_proportion(counts: DataFrame, sizes: DataFrame) -> DataFrame:
    """Join ``counts`` to the ``sizes`` from ``count_subjects_per_arm`` and add ``proportion`` as ``n / total_n``."""
    return null_safe_join(counts, sizes, sizes.drop("total_n").columns).withColumn(
        "proportion", col("n") / col("total_n")
    )


def collect_arm_counts(count_col: str) -> Column:
    """Aggregate rows into a map from arm to ``count_col``. Expects one row per arm."""
    return map_from_entries(collect_list(struct("trt01a", count_col)))


def get_arm_count(counts: str, arm: Column) -> Column:
    """Look up an arm's count in a ``collect_arm_counts`` map, defaulting to 0."""
    return zeroifnull(try_element_at(counts, arm))


def in_every_arm(
    counts: DataFrame, sizes: DataFrame, control: str | None = None
) -> DataFrame:
    """Compute proportions like ``with_proportion`` for each term in every arm, zero-filling rows absent from ``counts``.

    If ``control`` is given, each row also includes that arm's ``control_n`` and ``control_total_n``.
    """
    term_counts = counts.groupBy("aedecod").agg(collect_arm_counts("n").alias("cases"))
    # Spark inlines a subquery at every reference, so checkpoint its single row first.
    counts_with_sizes = term_counts.withColumn(
        "sizes",
        checkpoint(sizes.agg(collect_arm_counts("total_n").alias("sizes"))).scalar(),
    )
    n = get_arm_count("cases", col("trt01a"))
    columns = alias_columns(n=n, total_n="total_n", proportion=n / col("total_n"))
    if control is not None:
        columns += alias_columns(
            control_n=get_arm_count("cases", lit(control)),
            control_total_n=get_arm_count("sizes", lit(control)),
        )
    return counts_with_sizes.select(
        "*", explode("sizes").alias("trt01a", "total_n")
    ).select("trt01a", "aedecod", *columns)


def build_baseline_design(
    population: DataFrame,
    is_case: Column,
    control: str,
    *group_cols: str,
    **extra_terms: Column,
) -> RegressionDesign:
    """Build a regression design from ``extra_terms``, age in decades centred at 50, female sex and each non-control arm."""
    grouped = population.groupBy(
        "trt01a", "age", col("sex").eqNullSafe("F").alias("female"), *group_cols
    )
    cell_counts = checkpoint(
        grouped.agg(*alias_columns(n_subjects=count("*"), n_cases=count_if(is_case)))
    )
    arms = sorted(
        arm
        for (arm,) in cell_counts.select("trt01a").distinct().collect()
        if arm != control
    )
    return RegressionDesign(
        cell_counts,
        {**extra_terms, "age": (col("age") - 50) / 10, "female": col("female")},
        arms,
    )
