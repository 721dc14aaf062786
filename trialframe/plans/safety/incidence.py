"""Incidence tables for the safety population, and the serious adverse event listing."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    asc_nulls_last,
    bool_or,
    col,
    count,
    count_if,
    create_map,
    explode,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    isnull,
    lit,
    struct,
    trunc,
    xxhash64,
    year,
    zeroifnull,
)

from trialframe.functions import alias_columns
from trialframe.functions.categories import age_group, level_index
from trialframe.functions.intervals import exact_limits, wald_limits
from trialframe.operators.groups import GroupedRows
from trialframe.operators.joins import lookup
from trialframe.operators.skew import HotKeys
from trialframe.plans.safety.population import (
    SEVERITIES,
    count_subjects_per_arm,
    cases,
    filter_emergent,
    in_every_arm,
    treated,
    with_proportion,
)
from trialframe.runtime import checkpoint, resolve_output_dir
from trialframe.sources.csv_files import export_csv
from trialframe.sources.tables import read_table, read_tables, write_table

# A HyperLogLog (HLL) sketch with 2**14 registers takes at most 16 KB and has a standard error of 0.8%.
SKETCH_BITS = 14


def ae_exact_intervals(spark: SparkSession, input_dir: str) -> DataFrame:
    """Compute incidence per treatment-emergent term and arm with exact 95% CIs, which remain valid at zero cases."""
    events, subjects = read_tables(spark, input_dir, "adae", "adsl")
    population = treated(subjects)
    return in_every_arm(
        cases(events, population), count_subjects_per_arm(population)
    ).select("*", *exact_limits("n", "total_n"))


def ae_overview(spark: SparkSession, input_dir: str) -> DataFrame:
    """Count subjects and events per study and arm for any, serious and severe treatment-emergent events."""
    events, subjects = read_tables(spark, input_dir, "adae", "adsl")
    categories = {
        "any": lit(True),
        "serious": col("aeser") == "Y",
        "severe": col("aesev") == "SEVERE",
    }
    counts_per_subject = (
        filter_emergent(events)
        .groupBy("usubjid", "aeseq")
        .agg(
            *(bool_or(condition).alias(name) for name, condition in categories.items())
        )
        .groupBy("usubjid")
        .agg(*(count_if(name).alias(name) for name in categories))
    )
    category_structs = [
        struct(
            *alias_columns(
                category=lit(name),
                n=count_if(col(name) > 0),
                n_events=zeroifnull(F.sum(name)),
            )
        )
        for name in categories
    ]
    return (
        treated(subjects)
        .join(counts_per_subject, "usubjid", "left")
        .groupBy("studyid", "trt01a")
        .agg(*alias_columns(lines=array(*category_structs), total_n=count("*")))
        .select("studyid", "trt01a", inline("lines"), "total_n")
        .withColumn("proportion", col("n") / col("total_n"))
    )


def ae_worst_severity(spark: SparkSession, input_dir: str) -> DataFrame:
    """Count subjects by maximum severity for each arm and treatment-emergent term."""
    events, subjects = read_tables(spark, input_dir, "adae", "adsl")
    population = treated(subjects)
    max_grade = F.max(level_index("aesev", SEVERITIES)).alias("grade")
    worst_grades = (
        filter_emergent(events, "aedecod").groupBy("usubjid", "aedecod").agg(max_grade)
    )
    grade_counts = {
        f"n_{name.lower()}": count_if(col("grade") == grade)
        for grade, name in enumerate(SEVERITIES, 1)
    }
    return (
        worst_grades.join(population, "usubjid")
        .groupBy("trt01a", "aedecod")
        .agg(*alias_columns(**grade_counts, n_ungraded=count_if(isnull("grade"))))
        .join(count_subjects_per_arm(population), "trt01a")
    )


def ae_incidence_by_subgroup(spark: SparkSession, input_dir: str) -> DataFrame:
    """Compute incidence with 95% Wald CIs per treatment-emergent term and arm, separately by age group and by sex."""
    events, subjects = read_tables(spark, input_dir, "adae", "adsl")
    group_cols = ["factor", "subgroup"]
    subgroups = create_map(lit("age"), age_group("age"), lit("sex"), "sex")
    population = treated(subjects).select(
        "usubjid", "trt01a", explode(subgroups).alias(*group_cols)
    )
    return with_proportion(
        cases(events, population, group_cols),
        count_subjects_per_arm(population, group_cols),
    ).select("*", *wald_limits("n", "total_n"))


def serious_ae_listing(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Export a CSV listing of serious treatment-emergent events with subject details, numbered within each study."""
    events, subjects = read_tables(spark, input_dir, "adae", "adsl")
    event_cols = ["aeseq", "astdt", "aedecod", "aeterm", "aesev"]
    serious_events = (
        filter_emergent(events)
        .filter(col("aeser") == "Y")
        .select("usubjid", *event_cols)
    )
    enriched_events = checkpoint(
        lookup(
            serious_events.distinct(),
            treated(subjects),
            ["usubjid"],
            "inner",
            HotKeys(serious_events, ["usubjid"]),
        )
    )
    sort_cols = map(
        asc_nulls_last,
        ("trt01a", "usubjid", "astdt", "aeseq", "aedecod", "aeterm", "aesev"),
    )
    numbered_events = (
        GroupedRows.of(enriched_events, ["studyid"])
        .numbered("line", list(sort_cols))
        .rows()
    )
    listing = numbered_events.select(
        "studyid", "line", "trt01a", "usubjid", "siteid", "age", "sex", *event_cols
    )
    return export_csv(
        listing, output_dir, "serious_ae_listing", order=["studyid", "line"]
    )


def build_monthly_sketches(events: DataFrame) -> DataFrame:
    """Build treatment-emergent event counts and mergeable HLL subject sketches per arm, organ class and onset month."""
    valid_events = filter_emergent(events, "usubjid", "trt01a", "aesoc", "astdt")
    # Hash the ID first because the sketch ignores empty strings.
    aggregates = alias_columns(
        n_events=count("*"), subjects=hll_sketch_agg(xxhash64("usubjid"), SKETCH_BITS)
    )
    return valid_events.groupBy(
        "trt01a", "aesoc", trunc("astdt", "month").alias("onset_month")
    ).agg(*aggregates)


def roll_up_sketches(sketches: DataFrame) -> DataFrame:
    """Roll up event counts and approximate distinct subjects by (arm, organ class, year), (arm, organ class) and arm."""
    group_cols = ["trt01a", "aesoc", "onset_year"]
    aggregates = alias_columns(
        n_events=F.sum("n_events"),
        approx_subjects=hll_sketch_estimate(hll_union_agg("subjects")),
    )
    return (
        sketches.withColumn("onset_year", year("onset_month"))
        .groupingSets([group_cols, group_cols[:2], group_cols[:1]], *group_cols)
        .agg(*aggregates)
    )


def approx_subject_counts(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Store monthly sketches of the subjects with adverse events, and estimate wider counts from those alone."""
    sketches = build_monthly_sketches(read_table(spark, input_dir, "adae"))
    return roll_up_sketches(
        write_table(
            sketches, f"{resolve_output_dir(spark, output_dir)}/approx_subject_counts"
        )
    )
