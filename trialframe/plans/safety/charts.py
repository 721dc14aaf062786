"""Chart data for a stacked bar chart of severity by arm and a forest plot of the most frequent terms.

By default, the arm comes from the event records and only subjects with at least one event are counted.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    collect_list,
    count_distinct,
    desc,
    explode,
    isnotnull,
    isnull,
    lit,
    posexplode,
    row_number,
    sequence,
    sort_array,
    struct,
    when,
)

from trialframe.functions import alias_columns
from trialframe.functions.categories import level_index, recode, restrict_to_levels
from trialframe.functions.intervals import exact_limits, proportion_se, wald_limits
from trialframe.functions.numbers import format_percent
from trialframe.operators.joins import null_safe_join
from trialframe.plans.safety.population import (
    SEVERITIES,
    count_subjects_per_arm,
    cases,
    filter_emergent,
    in_every_arm,
    treated,
    with_proportion,
)
from trialframe.runtime import checkpoint
from trialframe.sources.csv_files import export_csv
from trialframe.sources.tables import read_inputs, read_table, read_tables

# Fill colour per severity, and the forest plot's axis range as proportions.
SEVERITY_COLOURS = {"MILD": "#F8766D", "MODERATE": "#00BA38", "SEVERE": "#619CFF"}
FOREST_AXIS = (0.10, 0.30)

SEVERITY_INPUTS = {"adae": ("trt01a", "trtemfl", "aedecod", "aesev")}
FOREST_INPUTS = {"adae": ("usubjid", "trt01a", "trtemfl", "aedecod")}
LIMIT_METHODS = {"wald": wald_limits, "exact": exact_limits}


def get_graded_events(events: DataFrame) -> DataFrame:
    """Return treatment-emergent events with an arm, term and severity. Unrecognized severities are kept as null."""
    return filter_emergent(events, "trt01a", "aesev", "aedecod").withColumn(
        "aesev", restrict_to_levels("aesev", SEVERITIES)
    )


def severity_bars(events: DataFrame, fill_zero: bool = False) -> DataFrame:
    """Compute event counts and within-arm proportions by arm and severity, stacked with the mildest grade on top."""
    counts = get_graded_events(events).groupBy("trt01a", "aesev").count()
    if fill_zero:
        zero_counts = counts.select("trt01a", explode(lit(list(SEVERITIES))), lit(0))
        counts = (
            counts.union(zero_counts)
            .groupBy("trt01a", "aesev")
            .agg(F.sum("count").alias("count"))
        )
    arm_window = Window.partitionBy("trt01a")
    count = col("count")
    level = level_index("aesev", SEVERITIES)
    running_total = F.sum(count).over(arm_window.orderBy(level.desc_nulls_first()))
    segment_cols = alias_columns(
        level=level,
        ymin=running_total - count,
        ymax=running_total,
        fill=recode("aesev", SEVERITY_COLOURS),
    )
    return counts.select(
        "*", (count / F.sum(count).over(arm_window)).alias("percent"), *segment_cols
    )


def ae_severity_distribution(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    *,
    fill_zero: bool = False,
) -> DataFrame:
    """Count treatment-emergent events by arm and severity, and export them as CSV for a stacked bar chart."""
    bars = severity_bars(*read_inputs(spark, input_dir, SEVERITY_INPUTS), fill_zero)
    return export_csv(bars, output_dir, "ae_severity_distribution")


def _rank_top_terms(counts: DataFrame, top: int) -> DataFrame:
    """Select the ``top`` terms by total subject count and rank them in ascending order. Both steps break ties by name."""
    top_terms = (
        counts.groupBy("aedecod")
        .agg(F.sum("n").alias("total"))
        .orderBy(desc("total"), "aedecod")
        .limit(top)
    )
    sorted_terms = top_terms.agg(
        sort_array(collect_list(struct("total", "aedecod")))["aedecod"].alias("terms")
    )
    return sorted_terms.select(posexplode("terms")).select(
        *alias_columns(aedecod="col", position=col("pos") + 1)
    )


def _count_subjects(events: DataFrame) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Count distinct subjects per arm and treatment-emergent term, per arm, and overall in a single scan."""
    arm, level = col("trt01a"), col("level")
    term = when(col("trtemfl") == "Y", col("aedecod"))
    max_level = when(arm.isNull(), 0).when(term.isNull(), 1).otherwise(2)
    exploded = events.filter(isnotnull("usubjid")).withColumn(
        "level", explode(sequence(lit(0), max_level))
    )
    subject_groups = exploded.select(
        "usubjid",
        *alias_columns(trt01a=when(level > 0, arm), aedecod=when(level > 1, term)),
    )
    counts = checkpoint(
        subject_groups.distinct()
        .groupBy("trt01a", "aedecod")
        .agg(F.count("*").alias("n"))
    )
    arm_sizes = (
        treated(counts)
        .filter(isnull("aedecod"))
        .select("trt01a", col("n").alias("total_n"))
    )
    return (
        counts.filter(isnotnull("aedecod")),
        arm_sizes,
        counts.filter(arm.isNull()).select("n"),
    )


def forest_points(
    events: DataFrame,
    subjects: DataFrame | None = None,
    top: int = 10,
    method: str = "wald",
    fill_zero: bool = False,
    axis: Sequence[float] = FOREST_AXIS,
) -> DataFrame:
    """Compute incidence, 95% CI, axis position and label per arm for the ``top`` treatment-emergent terms.

    Without ``subjects``, the denominators exclude subjects with no events, which overstates incidence.
    ``in_view`` indicates whether a point is within the ``axis`` range.
    """
    if method not in LIMIT_METHODS:
        raise ValueError(
            f"Unknown method {method!r}; choose from {', '.join(LIMIT_METHODS)}."
        )
    if subjects is None:
        counts, arm_sizes, overall_count = _count_subjects(events)
    else:
        population = treated(subjects)
        counts = checkpoint(cases(events, population))
        arm_sizes = count_subjects_per_arm(population)
        overall_count = population.agg(F.count("usubjid"))
    incidence = (in_every_arm if fill_zero else with_proportion)(counts, arm_sizes)
    return null_safe_join(
        incidence, broadcast(_rank_top_terms(counts, top)), ["aedecod"], "inner"
    ).select(
        "trt01a",
        "aedecod",
        "n",
        "total_n",
        "proportion",
        proportion_se("n", "total_n").alias("se"),
        *LIMIT_METHODS[method]("n", "total_n"),
        "position",
        format_percent("proportion").alias("label"),
        overall_count.scalar().alias("overall_n"),
        col("proportion").between(*axis).alias("in_view"),
    )


def top_ae_forest_data(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    *,
    top: int = 10,
    method: str = "wald",
    fill_zero: bool = False,
    axis: Sequence[float] = FOREST_AXIS,
) -> DataFrame:
    """Export forest plot data as CSV: incidence and CI per arm for the most frequent treatment-emergent terms."""
    points = forest_points(
        *read_inputs(spark, input_dir, FOREST_INPUTS),
        None,
        top,
        method,
        fill_zero,
        axis,
    )
    return export_csv(points, output_dir, "top_ae_forest_data")


def top_ae_forest_exact(
    spark: SparkSession, input_dir: str, output_dir: str | None = None, *, top: int = 10
) -> DataFrame:
    """Export forest plot data for the full safety population, with exact CIs and a point for every arm."""
    points = forest_points(
        *read_tables(spark, input_dir, "adae", "adsl"),
        top,
        method="exact",
        fill_zero=True,
    )
    return export_csv(points, output_dir, "top_ae_forest_exact")


def top_terms_per_study(
    spark: SparkSession, input_dir: str, *, top: int = 10
) -> DataFrame:
    """Rank the most frequent treatment-emergent terms within each study, counting subjects as the forest plot does."""
    events = read_table(spark, input_dir, "adae")
    subject_count = count_distinct("usubjid", "trt01a")
    counts = (
        filter_emergent(events, "usubjid", "trt01a", "aedecod")
        .groupBy("studyid", "aedecod")
        .agg(subject_count.alias("n"))
    )
    # Spark applies the top-N limit per task before the shuffle, so no task receives all terms of a large study.
    position = row_number().over(
        Window.partitionBy("studyid").orderBy(desc("n"), "aedecod")
    )
    top_terms = counts.select(
        "studyid", position.alias("position"), "aedecod", "n"
    ).filter(col("position") <= top)
    return with_proportion(
        top_terms, events.groupBy("studyid").agg(subject_count.alias("total_n"))
    )
