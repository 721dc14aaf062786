"""Who was enrolled: analysis populations, demographics and people who enrolled more than once."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    explode,
    lit,
    stddev,
    struct,
    when,
)

from trialframe.functions import alias_columns
from trialframe.functions.categories import age_group_number, is_intent_to_treat
from trialframe.functions.numbers import is_finite
from trialframe.functions.text import non_empty
from trialframe.operators.components import connected_components
from trialframe.operators.extremes import first_per_key
from trialframe.operators.joins import null_safe_join, lookup
from trialframe.operators.quantiles import compute_medians
from trialframe.operators.records import blanks_to_null
from trialframe.operators.skew import HotKeys
from trialframe.plans.exposure.doses import get_dosing_spans
from trialframe.plans.safety.population import treated
from trialframe.runtime import checkpoint
from trialframe.sources.tables import read_table, read_tables


def analysis_populations(spark: SparkSession, input_dir: str) -> DataFrame:
    """Count each study's enrolled, intent-to-treat and dosed subjects, and those with conflicting demographics.

    ``n_itt`` minus ``n_itt_any_case`` is the number of screen failures missed by the case-sensitive check.
    """
    demographics, exposure = read_tables(spark, input_dir, "sdtm_dm", "sdtm_ex")
    attributes = struct("age", "sex", "arm")
    records = demographics.filter(non_empty("usubjid")).select(
        "usubjid", "record_id", "studyid", "age", "sex", "arm"
    )
    subjects = first_per_key(
        blanks_to_null(records),
        ["usubjid"],
        ["record_id"],
        disputed=F.min(attributes) != F.max(attributes),
    )
    return (
        subjects.join(get_dosing_spans(exposure), "usubjid", "left")
        .groupBy("studyid")
        .agg(
            count("*").alias("n_subjects"),
            count_if(is_intent_to_treat("arm")).alias("n_itt"),
            count_if(is_intent_to_treat("arm", ignore_case=True)).alias(
                "n_itt_any_case"
            ),
            count("first_start").alias("n_dosed"),
            count_if("disputed").alias("n_conflicting"),
        )
    )


def demographics_summary(spark: SparkSession, input_dir: str) -> DataFrame:
    """Summarise age, age group and sex of treated subjects per arm, by study and pooled across studies."""
    group_cols = ["pooled", "studyid", "trt01a"]
    subjects = (
        treated(read_table(spark, input_dir, "adsl"))
        .withColumns(
            {
                "pooled": explode(lit([False, True])),
                "age": when(is_finite("age"), col("age")),
            }
        )
        .withColumn("studyid", when(~col("pooled"), col("studyid")))
    )
    age_groups = {"n_under_18": 1, "n_18_to_50": 2, "n_over_50": 3}
    count_aggs = {
        "n": count("*"),
        "n_female": count_if(col("sex") == "F"),
        "n_male": count_if(col("sex") == "M"),
        **{
            name: count_if(age_group_number("age") == number)
            for name, number in age_groups.items()
        },
    }
    age_aggs = alias_columns(
        age_mean=avg("age"),
        age_sd=stddev("age"),
        age_min=F.min("age"),
        age_max=F.max("age"),
    )
    summary = null_safe_join(
        subjects.groupBy(*group_cols).agg(*alias_columns(**count_aggs), *age_aggs),
        compute_medians(subjects, group_cols, "age", "age_median"),
        group_cols,
    )
    return summary.select(
        *group_cols,
        *count_aggs,
        "age_mean",
        "age_sd",
        "age_median",
        "age_min",
        "age_max",
    )


def link_enrolments(demographics: DataFrame) -> DataFrame:
    """Assign a shared ``person_id`` to all enrolments linked directly or transitively by ``prevsubj``.

    An id that appears only in ``prevsubj`` links other ids but is not counted as an enrolment.
    """
    records = blanks_to_null(demographics.filter(non_empty("usubjid")))
    components = connected_components(
        records.select("usubjid", "prevsubj").dropna()
    ).toDF("usubjid", "person")
    enrolments = checkpoint(
        records.select("usubjid", "studyid")
        .distinct()
        .join(components, "usubjid", "left")
        .withColumn("person", coalesce("person", "usubjid"))
    )
    persons = enrolments.groupBy("person").agg(
        F.min("usubjid").alias("person_id"),
        count_distinct("usubjid").alias("n_enrolments"),
        count_distinct("studyid").alias("n_studies"),
    )
    subjects = enrolments.drop("studyid").distinct()
    return lookup(
        subjects, persons, ["person"], hot=HotKeys(enrolments, ["person"])
    ).drop("person")


def repeat_enrolment_groups(spark: SparkSession, input_dir: str) -> DataFrame:
    """Link repeat enrolments of the same person, so that pooled analyses can count each person once."""
    return link_enrolments(read_table(spark, input_dir, "sdtm_dm"))
