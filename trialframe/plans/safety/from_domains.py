"""End-to-end job from SDTM domains to chart data, persisting the subject-level and adverse event tables."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, count, desc, greatest, isnotnull, lit

from trialframe.functions import alias_columns
from trialframe.functions.categories import yes_no
from trialframe.functions.dates import inclusive_day_count, parse_iso_date
from trialframe.functions.intervals import wald_limits
from trialframe.operators.joins import null_safe_join, lookup
from trialframe.operators.records import blanks_to_null, rename_conflicting_columns
from trialframe.plans.exposure.events import emergent_flag
from trialframe.plans.safety.population import filter_emergent
from trialframe.plans.subjects.subject_level import (
    SUBJECT_KEY,
    SUBJECT_LEVEL_INPUTS,
    Domains,
    DerivationRules,
    build_subject_facts,
    derive_subject_variables,
)
from trialframe.runtime import checkpoint, resolve_output_dir
from trialframe.sources.csv_files import export_csv
from trialframe.sources.tables import read_inputs, write_table

_INPUTS = {**SUBJECT_LEVEL_INPUTS, "sdtm_ae": (*SUBJECT_KEY, "aedecod", "aestdtc")}
_PANEL_KEY = ["agegr9", "arm"]


def build_subjects_with_demographics(
    domains: Domains, rules: DerivationRules
) -> DataFrame:
    """Build the subject-level table joined to each subject's first demographics record, excluding ``domain``.

    Source columns whose names conflict with derived columns are prefixed with ``dm_``.
    """
    derived = derive_subject_variables(
        build_subject_facts(domains, rules), rules, ["enrolment.record_id"]
    ).drop(*SUBJECT_KEY)
    demographics = rename_conflicting_columns(
        blanks_to_null(domains.dm).drop("domain"),
        derived.drop("record_id").columns,
        "dm_",
    )
    return demographics.join(derived, "record_id")


def _select_treatment_variables(subjects: DataFrame) -> DataFrame:
    """Select each subject's arm, treatment dates and population flag ``popfl`` (has an ID, randomized and dosed)."""
    in_population = isnotnull("usubjid") & (col("ittfl") == "Y") & isnotnull("trtsdtm")
    derived_cols = alias_columns(
        trtsdt=parse_iso_date("trtsdtm"),
        trtedt=parse_iso_date("trtedtm"),
        popfl=yes_no(in_population),
    )
    return subjects.select(*SUBJECT_KEY, *_PANEL_KEY, "lstavldt", *derived_cols)


def build_analysis_events(
    events: DataFrame, subjects: DataFrame, follow_up_days: int = 30
) -> DataFrame:
    """Enrich each SDTM event with its onset date, the subject's arm and treatment dates, and ``trtemfl``.

    Source columns whose names conflict with added columns are prefixed with ``ae_``.
    """
    treatments = _select_treatment_variables(subjects).drop("lstavldt")
    events = rename_conflicting_columns(
        blanks_to_null(events),
        [*treatments.drop(*SUBJECT_KEY).columns, "astdt", "trtemfl"],
        "ae_",
    )
    enriched_events = lookup(events, treatments, SUBJECT_KEY).withColumn(
        "astdt", parse_iso_date("aestdtc")
    )
    return enriched_events.withColumn("trtemfl", emergent_flag(follow_up_days))


def compute_incidence_by_age(
    events: DataFrame, subjects: DataFrame, top: int, axis: Sequence[float]
) -> DataFrame:
    """Compute incidence, 95% CI and follow-up days for the ``top`` treatment-emergent terms by age group and arm.

    Combinations with no cases are omitted.
    """
    in_population = col("popfl") == "Y"
    follow_up_days = greatest(inclusive_day_count("trtsdt", "lstavldt"), lit(0))
    group_sizes = (
        _select_treatment_variables(subjects).filter(in_population).groupBy(*_PANEL_KEY)
    )
    group_sizes = group_sizes.agg(
        *alias_columns(total_n=count("*"), followup_days=F.sum(follow_up_days))
    )
    cases = (
        filter_emergent(events.filter(in_population), "aedecod")
        .select(*SUBJECT_KEY, *_PANEL_KEY, "aedecod")
        .distinct()
    )
    counts = checkpoint(
        cases.groupBy(*_PANEL_KEY, "aedecod").agg(count("*").alias("n"))
    )
    top_terms = (
        counts.groupBy("aedecod")
        .agg(F.sum("n").alias("total"))
        .orderBy(desc("total"), "aedecod")
        .limit(top)
    )
    proportion = col("n") / col("total_n")
    return null_safe_join(
        counts.join(broadcast(top_terms), "aedecod", "semi"), group_sizes, _PANEL_KEY
    ).select(
        *_PANEL_KEY,
        "aedecod",
        "n",
        "total_n",
        "followup_days",
        proportion.alias("proportion"),
        *wald_limits("n", "total_n"),
        proportion.between(*axis).alias("in_view"),
    )


def sdtm_to_safety_report(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    *,
    age_limits: Sequence[float] = (18, 64),
    vitals_condition: str = "vstestcd = 'PULSE' AND vsstresn IS NOT NULL",
    axis: Sequence[float] = (0.05, 0.25),
    top: int = 10,
    follow_up_days: int = 30,
    ids_from_row_order: bool = False,
) -> DataFrame:
    """Derive and write both analysis tables with study-specific settings, then export forest plot data by age group.

    See ``DerivationRules`` for ``age_limits`` and ``vitals_condition``. With ``ids_from_row_order``, demographics
    need no ``record_id`` and each subject's first stored row is used. Each step reads the previous step's
    persisted output.
    """
    report_dir = f"{resolve_output_dir(spark, output_dir)}/sdtm_to_safety_report"
    domains = Domains(
        *read_inputs(
            spark,
            input_dir,
            _INPUTS,
            undeclared=True,
            ids_from_row_order=ids_from_row_order,
        )
    )
    rules = DerivationRules(age_limits=age_limits, vitals_condition=vitals_condition)
    subjects = write_table(
        build_subjects_with_demographics(domains, rules), f"{report_dir}/subject_level"
    )
    events = write_table(
        build_analysis_events(domains.ae, subjects, follow_up_days),
        f"{report_dir}/adverse_events",
    )
    return export_csv(
        compute_incidence_by_age(events, subjects, top, axis), report_dir, "chart_data"
    )
