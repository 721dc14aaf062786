"""Treatment-emergent adverse event (TEAE) summary: any event, system organ class and term, per arm and in total."""

from __future__ import annotations

import re
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    coalesce,
    col,
    concat,
    count,
    desc,
    explode,
    lit,
    struct,
    when,
)

from trialframe.functions import alias_columns
from trialframe.functions.numbers import format_count_with_percent
from trialframe.operators.groups import add_row_numbers
from trialframe.operators.joins import null_safe_join, union_by_name
from trialframe.plans.safety.population import (
    count_subjects_per_arm,
    filter_emergent,
    treated,
    with_proportion,
)
from trialframe.runtime import checkpoint, resolve_output_dir
from trialframe.sources.csv_files import export_csv, write_csv
from trialframe.sources.tables import read_inputs

SUMMARY_INPUTS = {
    "adae": ("usubjid", "trtemfl", "aesoc", "aedecod"),
    "adsl": ("usubjid", "trt01a"),
}
ANY_EVENT, ORGAN_CLASS, TERM = 0, 1, 2
LINE_KEY = ["level", "aesoc", "aedecod"]
REPORT_ARMS = ("Placebo", "Low Dose", "High Dose", "Comparator")


def count_subjects_per_line(events: DataFrame, population: DataFrame) -> DataFrame:
    """Count distinct subjects as ``n`` per summary line and arm. Uncoded events are counted on separate lines."""
    level = col("level")
    lines = (
        filter_emergent(events)
        .withColumn("level", explode(lit([ANY_EVENT, ORGAN_CLASS, TERM])))
        .withColumn("aesoc", when(level >= ORGAN_CLASS, col("aesoc")))
        .withColumn("aedecod", when(level == TERM, col("aedecod")))
    )
    affected_subjects = (
        lines.select("usubjid", *LINE_KEY).distinct().join(population, "usubjid")
    )
    return affected_subjects.groupBy(*LINE_KEY, "trt01a").agg(count("*").alias("n"))


def _add_total_arm(
    arm_counts: DataFrame, group_cols: Sequence[str], count_col: str
) -> DataFrame:
    """Add a ``Total`` arm that sums all arms. Distinct counts are additive because each subject is in only one arm."""
    exploded = arm_counts.withColumn("is_total", explode(lit([False, True])))
    arm = when(col("is_total"), "Total").otherwise(col("trt01a"))
    return exploded.groupBy(*group_cols, arm.alias("trt01a"), "is_total").agg(
        F.sum(count_col).alias(count_col)
    )


def summarise_emergent(events: DataFrame, subjects: DataFrame) -> DataFrame:
    """Return subject counts and proportions per summary line, by arm and in total. Zero counts are omitted."""
    population = treated(subjects)
    counts = _add_total_arm(count_subjects_per_line(events, population), LINE_KEY, "n")
    return with_proportion(
        counts, _add_total_arm(count_subjects_per_arm(population), [], "total_n")
    )


def teae_summary(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Count subjects with TEAEs overall, by system organ class and by term, and export the result as CSV."""
    return export_csv(
        summarise_emergent(*read_inputs(spark, input_dir, SUMMARY_INPUTS)),
        output_dir,
        "teae_summary",
    )


def format_summary(
    events: DataFrame, subjects: DataFrame, arms: Sequence[str] = REPORT_ARMS
) -> DataFrame:
    """Pivot the summary to one row per line, with an ``n (x.x%)`` cell for each of ``arms`` and the overall total.

    Rows are in display order: the any-event line first, then each system organ class followed by its terms. Classes
    and terms are sorted by descending frequency.
    """
    arm_filters = {
        re.sub(r"\W+", "_", arm.lower()): col("trt01a") == arm for arm in arms
    } | {"total": lit(True)}
    if len(arm_filters) != len(arms) + 1:
        raise ValueError(
            f"The arms {list(arms)} and the total do not all give different column names."
        )

    def sum_by_arm(count_col: str) -> Column:
        return struct(
            *(
                F.sum(when(predicate, col(count_col))).alias(name)
                for name, predicate in arm_filters.items()
            )
        )

    population = treated(subjects)
    any_event_row = events.sparkSession.range(1).select(
        *alias_columns(level=lit(ANY_EVENT), n=lit(0))
    )
    lines = checkpoint(
        union_by_name([count_subjects_per_line(events, population), any_event_row])
        .groupBy(*LINE_KEY)
        .agg(sum_by_arm("n").alias("n"))
    )
    level = col("level")
    class_counts = lines.filter(level == ORGAN_CLASS).select(
        "aesoc", col("n.total").alias("class_n")
    )
    order_by = [level != ANY_EVENT, desc("class_n"), asc_nulls_last("aesoc")]
    order_by += [level, desc("n.total"), asc_nulls_last("aedecod")]
    label = (
        when(level == ANY_EVENT, "Any treatment-emergent adverse event")
        .when(level == ORGAN_CLASS, coalesce("aesoc", lit("Not classified")))
        .otherwise(concat(lit("  "), coalesce("aedecod", lit("Not coded"))))
    )
    cells = [
        format_count_with_percent(col("n")[name], col("sizes")[name]).alias(name)
        for name in arm_filters
    ]
    return (
        add_row_numbers(
            null_safe_join(lines, class_counts, ["aesoc"]), "position", order_by
        )
        .withColumn(
            "sizes",
            count_subjects_per_arm(population).agg(sum_by_arm("total_n")).scalar(),
        )
        .select(col("position").cast("int"), *LINE_KEY, label.alias("label"), *cells)
    )


def teae_summary_report(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    *,
    arms: Sequence[str] = REPORT_ARMS,
) -> DataFrame:
    """Format the TEAE summary as a report with one column per arm, and write it as CSV in display order."""
    report = format_summary(*read_inputs(spark, input_dir, SUMMARY_INPUTS), arms)
    # Row numbering already materialised the rows in display order, so no further sort or checkpoint is needed.
    write_csv(report, f"{resolve_output_dir(spark, output_dir)}/teae_summary_report")
    return report
