"""Treatment-versus-control comparisons and pooled estimates across studies."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, explode, hypot, isnotnull, lit

from trialframe.functions import alias_columns
from trialframe.functions.intervals import normal_limits, proportion_se
from trialframe.functions.numbers import is_finite
from trialframe.models.pooling import (
    bootstrap_mean,
    mantel_haenszel,
    random_effects_proportion,
)
from trialframe.models.regression import fit_logistic_regression, build_ratio_table
from trialframe.operators.joins import union_by_name
from trialframe.plans.safety.population import (
    CONTROL_ARM,
    count_subjects_per_arm,
    build_baseline_design,
    collect_arm_counts,
    cases,
    filter_emergent,
    count_events_per_subject,
    get_arm_count,
    in_every_arm,
    treated,
)
from trialframe.runtime import checkpoint
from trialframe.sources.tables import read_tables


def ae_risk_difference(
    spark: SparkSession, input_dir: str, *, control: str = CONTROL_ARM
) -> DataFrame:
    """Compute the risk difference versus control, with 95% CI, for each arm and treatment-emergent term."""
    events, subjects = read_tables(spark, input_dir, "adae", "adsl")
    population = treated(subjects)
    risks = in_every_arm(
        cases(events, population), count_subjects_per_arm(population), control
    )
    comparisons = risks.filter(col("trt01a") != control).filter(
        "control_total_n > 0 AND n + control_n > 0"
    )
    difference = col("proportion") - col("control_n") / col("control_total_n")
    se = hypot(
        proportion_se("n", "total_n"), proportion_se("control_n", "control_total_n")
    )
    estimate_cols = [
        *alias_columns(difference=difference, se=se),
        *normal_limits(difference, se, -1.0, 1.0),
    ]
    return comparisons.select(
        "trt01a",
        "aedecod",
        "n",
        "total_n",
        "control_n",
        "control_total_n",
        *estimate_cols,
    )


def ae_pooled_risk_ratio(
    spark: SparkSession, input_dir: str, *, control: str = CONTROL_ARM
) -> DataFrame:
    """Compute each term's Mantel-Haenszel risk ratio versus control, pooled across studies.

    Comparisons are stratified by study, so unequal allocation between studies cannot bias the ratio.
    """
    events, subjects = read_tables(spark, input_dir, "adae", "adsl")
    population = treated(subjects, "studyid")
    arm_sizes = (
        count_subjects_per_arm(population, ["studyid"])
        .groupBy("studyid")
        .agg(collect_arm_counts("total_n").alias("sizes"))
    )
    case_counts = (
        cases(events, population, ["studyid"])
        .groupBy("studyid", "aedecod")
        .agg(collect_arm_counts("n").alias("cases"))
    )
    strata = (
        case_counts.join(arm_sizes, "studyid")
        .withColumns(
            {
                "control_cases": get_arm_count("cases", lit(control)),
                "control_size": get_arm_count("sizes", lit(control)),
            }
        )
        .select("*", explode("sizes").alias("trt01a", "size"))
        .withColumn("arm_cases", get_arm_count("cases", col("trt01a")))
        .filter(col("trt01a") != control)
        .filter("control_size > 0 AND arm_cases + control_cases > 0")
    )
    return strata.groupBy("trt01a", "aedecod").agg(
        *alias_columns(
            n_studies=count("*"), n=F.sum("arm_cases"), control_n=F.sum("control_cases")
        ),
        *mantel_haenszel("arm_cases", "size", "control_cases", "control_size"),
    )


def ae_random_effects_incidence(spark: SparkSession, input_dir: str) -> DataFrame:
    """Pool incidence per arm and organ class across studies, with random effects for between-study heterogeneity."""
    events, subjects = read_tables(spark, input_dir, "adae", "adsl")
    population = treated(subjects, "studyid")
    group_cols = ["trt01a", "aesoc"]
    study_count = count("*").alias("studies")
    arm_sizes = checkpoint(count_subjects_per_arm(population, ["studyid"]))
    case_counts = cases(events, population, ["studyid"], "aesoc").join(
        arm_sizes, ["studyid", "trt01a"]
    )
    with_cases = checkpoint(
        case_counts.groupBy(*group_cols, "total_n", "n").agg(study_count)
    )

    # Count zero-case studies per arm size as all studies minus those with cases, to avoid enumerating them.
    studies_by_size = (
        with_cases.select(*group_cols)
        .distinct()
        .join(arm_sizes.groupBy("trt01a", "total_n").agg(study_count), "trt01a")
    )
    without_cases = (
        union_by_name(
            [studies_by_size, with_cases.withColumn("studies", -col("studies"))]
        )
        .groupBy(*group_cols, "total_n")
        .agg(*alias_columns(n=lit(0), studies=F.sum("studies")))
    )
    pooled = random_effects_proportion(
        union_by_name([with_cases, without_cases]), group_cols
    )
    studies_per_arm = arm_sizes.groupBy("trt01a").agg(count("*").alias("n_studies"))
    return pooled.join(studies_per_arm, "trt01a").select(
        *group_cols, "n_studies", *pooled.drop(*group_cols).columns
    )


def bootstrap_ae_burden(
    spark: SparkSession, input_dir: str, *, resamples: int = 2000, seed: int = 1
) -> DataFrame:
    """Estimate mean treatment-emergent events per subject by arm and organ class, with subject-level bootstrap CIs.

    Events are clustered within subjects, so intervals that assumed independent events would be too narrow.
    """
    events, subjects = read_tables(spark, input_dir, "adae", "adsl")
    population = treated(subjects)
    group_cols = ["trt01a", "aesoc"]
    event_counts = count_events_per_subject(events, "aesoc")
    grouped = event_counts.join(population, "usubjid").groupBy(
        *group_cols, col("count").alias("value")
    )
    arm_sizes = count_subjects_per_arm(population)
    means = bootstrap_mean(
        grouped.agg(count("*").alias("subjects")).join(arm_sizes, "trt01a"),
        group_cols,
        resamples,
        seed,
    )
    return means.join(arm_sizes, "trt01a").select(
        *group_cols, "total_n", col("mean").alias("mean_events"), "se", "lower", "upper"
    )


def severe_ae_odds_model(
    spark: SparkSession, input_dir: str, *, control: str = CONTROL_ARM
) -> DataFrame:
    """Estimate odds ratios of a severe treatment-emergent event for arm, age and sex using logistic regression."""
    events, subjects = read_tables(spark, input_dir, "adae", "adsl")
    severe_cases = (
        filter_emergent(events)
        .filter(col("aesev") == "SEVERE")
        .select("usubjid", "aesev")
        .distinct()
    )
    population = (
        treated(subjects).filter(is_finite("age")).join(severe_cases, "usubjid", "left")
    )
    design = build_baseline_design(
        population, isnotnull("aesev"), control, intercept=lit(1)
    )
    return build_ratio_table(design, fit_logistic_regression(design), "odds_ratio")
