"""The subject-level analysis table (ADSL): age group, treatment period, intent-to-treat flag, last known alive date.

Every variable is derived from a few per-subject min/max aggregates, called *facts*. The five domains can therefore be
unioned and aggregated without a join, and merging facts from separate deliveries is order-independent and idempotent.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, greatest, isnotnull, isnull, struct, when

from trialframe.functions import alias_columns
from trialframe.functions.categories import (
    AGE_LIMITS,
    age_group,
    age_group_number,
    is_intent_to_treat,
    yes_no,
)
from trialframe.functions.dates import parse_date_only, parse_iso_date
from trialframe.operators.joins import null_safe_join, union_by_name
from trialframe.operators.records import blanks_to_null, compare_tables
from trialframe.plans.exposure.doses import impute_dose_times
from trialframe.plans.tabulation.disposition import (
    build_disposition,
    randomization_date,
)
from trialframe.plans.vitals.values import has_result
from trialframe.runtime import checkpoint, resolve_output_dir
from trialframe.sources.csv_files import export_csv
from trialframe.sources.schemas import DOMAIN_TABLES
from trialframe.sources.tables import read_inputs, read_tables, write_table

SUBJECT_KEY = ["studyid", "usubjid"]
SUBJECT_LEVEL_INPUTS = {
    "sdtm_dm": (*SUBJECT_KEY, "record_id", "age", "arm"),
    "sdtm_ex": (*SUBJECT_KEY, "exseq", "extrt", "exdose", "exstdtc", "exendtc"),
    "sdtm_vs": (*SUBJECT_KEY, "vsstresc", "vsstresn", "vsdtc"),
    "sdtm_ae": (*SUBJECT_KEY, "aestdtc"),
    "sdtm_ds": (*SUBJECT_KEY, "dsstdtc"),
}
# These facts are merged with min; all others are merged with max.
_EARLIEST_FACTS = ("enrolment", "first_dose")


class Domains(NamedTuple):
    """Demographics, exposure, vital signs, adverse events and disposition."""

    dm: DataFrame
    ex: DataFrame
    vs: DataFrame
    ae: DataFrame
    ds: DataFrame

    @classmethod
    def read(cls, spark: SparkSession, input_dir: str) -> Domains:
        return cls(*read_tables(spark, input_dir, *DOMAIN_TABLES))


@dataclass(frozen=True)
class DerivationRules:
    """Derivation options that vary between analysis plans. The defaults are strict."""

    ignore_case: bool = False
    """Match the arm case-insensitively when excluding screen failures from the intent-to-treat population."""
    require_end: bool = False
    """Use the latest non-null dose end as the treatment end. By default any open-ended dose makes it null."""
    allow_time: bool = False
    """Count dates with a time component, including the treatment end, towards the last known alive date."""
    age_limits: Sequence[float] = AGE_LIMITS
    """Inclusive lower and upper bounds of the middle age group."""
    vitals_condition: str = ""
    """SQL predicate selecting vital signs for the last known alive date. By default both results must be present."""


def merge_facts(facts: DataFrame) -> DataFrame:
    """Aggregate facts to one row per subject."""
    aggregations = (
        (F.min if name in _EARLIEST_FACTS else F.max)(name).alias(name)
        for name in facts.drop(*SUBJECT_KEY).columns
    )
    return facts.groupBy(*SUBJECT_KEY).agg(*aggregations)


def _select_facts(records: DataFrame, **facts: Column) -> DataFrame:
    load_time_columns = (
        alias_columns(last_loaded_at="loaded_at")
        if "loaded_at" in records.columns
        else []
    )
    return records.select(*SUBJECT_KEY, *load_time_columns, *alias_columns(**facts))


def build_subject_facts(
    domains: Domains, rules: DerivationRules = DerivationRules()
) -> DataFrame:
    """Return one row of facts per subject in any domain, enrolled or not.

    Empty strings are treated as null, and null keys are grouped together.
    """
    dm, ex, vs, ae, ds = map(blanks_to_null, domains)
    is_valid_dose = col("valid_dose")
    dose_order = ["exstdtm", isnull("exseq").alias("unnumbered"), "exseq", "exstdtc"]
    enrolments = _select_facts(dm, enrolment=struct("record_id", "age", "arm"))
    doses = _select_facts(
        impute_dose_times(ex),
        first_dose=when(is_valid_dose, struct(*dose_order, "exsttmf")),
        last_end=when(is_valid_dose, col("exendtm")),
        open_ended=when(is_valid_dose, isnull("exendtm")),
    )
    vitals_filter = (
        expr(rules.vitals_condition) if rules.vitals_condition else has_result()
    )
    date_sources = [
        (vs, when(vitals_filter, col("vsdtc"))),
        (ae, "aestdtc"),
        (ds, "dsstdtc"),
    ]
    alive_dates = union_by_name(
        _select_facts(
            df, last_bare_date=parse_date_only(column), last_date=parse_iso_date(column)
        )
        for df, column in date_sources
    )
    # Alive dates are most of the rows and have only fixed-width facts, so a hash aggregate reduces them before any sort.
    return merge_facts(union_by_name([enrolments, doses, merge_facts(alive_dates)]))


def derive_subject_variables(
    facts: DataFrame,
    rules: DerivationRules = DerivationRules(),
    extra: Sequence[str] = (),
) -> DataFrame:
    """Return the analysis variables for each enrolled subject, followed by the ``extra`` columns of ``facts``."""
    treatment_end = (
        col("last_end")
        if rules.require_end
        else when(~col("open_ended"), col("last_end"))
    )
    variables = alias_columns(
        agegr9=age_group("enrolment.age", rules.age_limits),
        agegr9n=age_group_number("enrolment.age", rules.age_limits),
        trtsdtm="first_dose.exstdtm",
        trtstmf="first_dose.exsttmf",
        ittfl=yes_no(is_intent_to_treat("enrolment.arm", rules.ignore_case)),
        trtedtm=treatment_end,
        lstavldt=(
            greatest("last_date", parse_iso_date(treatment_end))
            if rules.allow_time
            else "last_bare_date"
        ),
    )
    return facts.filter(isnotnull("enrolment")).select(*SUBJECT_KEY, *variables, *extra)


def build_subject_level(
    domains: Domains, rules: DerivationRules = DerivationRules()
) -> DataFrame:
    """Return one row per subject in demographics, using each subject's first demographics record."""
    return derive_subject_variables(build_subject_facts(domains, rules), rules)


def subject_level_dataset(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    *,
    ignore_case: bool = False,
    require_end: bool = False,
    allow_time: bool = False,
    age_limits: Sequence[float] = AGE_LIMITS,
    vitals_condition: str = "",
    ids_from_row_order: bool = False,
) -> DataFrame:
    """Build the subject-level analysis table from the five domains and export it as CSV.

    With ``ids_from_row_order``, demographics need no ``record_id`` and each subject's first stored row is used.
    See ``DerivationRules`` for the other options.
    """
    read_options = {
        "undeclared": bool(vitals_condition),
        "ids_from_row_order": ids_from_row_order,
    }
    domains = Domains(
        *read_inputs(spark, input_dir, SUBJECT_LEVEL_INPUTS, **read_options)
    )
    subject_level = build_subject_level(
        domains,
        DerivationRules(
            ignore_case, require_end, allow_time, age_limits, vitals_condition
        ),
    )
    return export_csv(subject_level, output_dir, "subject_level_dataset")


def raw_to_subject_level(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Tabulate the raw forms, union them with the input disposition domain and derive the subject-level table.

    The pooled domain is written as an intermediate table and also provides each subject's randomization date.
    """
    base_path = f"{resolve_output_dir(spark, output_dir)}/raw_to_subject_level"
    domains = Domains.read(spark, input_dir)
    tabulated = build_disposition(*read_tables(spark, input_dir, "ds_raw", "study_ct"))
    pooled = write_table(
        union_by_name([domains.ds, tabulated.select(*domains.ds.columns)]),
        f"{base_path}/pooled_disposition",
    )
    randomization_dates = (
        blanks_to_null(pooled)
        .groupBy(*SUBJECT_KEY)
        .agg(randomization_date().alias("randdt"))
    )
    subject_level = null_safe_join(
        build_subject_level(domains._replace(ds=pooled)),
        randomization_dates,
        SUBJECT_KEY,
    )
    return write_table(subject_level, f"{base_path}/subject_level")


def subject_level_rule_impact(spark: SparkSession, input_dir: str) -> DataFrame:
    """List the subject-level values that differ between strict and lenient ``DerivationRules``."""
    facts = checkpoint(build_subject_facts(Domains.read(spark, input_dir)))
    lenient_rules = DerivationRules(ignore_case=True, require_end=True, allow_time=True)
    changes = compare_tables(
        derive_subject_variables(facts),
        derive_subject_variables(facts, lenient_rules),
        SUBJECT_KEY,
    )
    return changes.select(
        *SUBJECT_KEY,
        "variable",
        *alias_columns(strict_value="old_value", lenient_value="new_value"),
    )
