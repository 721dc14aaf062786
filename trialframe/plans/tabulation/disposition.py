"""The disposition (DS) domain: one standard record for each collected form."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, concat, lit, when

from trialframe.functions.collected_dates import (
    DATE_LAYOUT,
    TIME_LAYOUT,
    collected_to_iso,
)
from trialframe.functions.dates import parse_iso_date, study_day
from trialframe.functions.text import (
    NOT_AVAILABLE,
    empty_to_null,
    non_empty,
    normalize,
    coalesce_other_specify,
)
from trialframe.operators.groups import GroupedRows
from trialframe.operators.skew import HotKeys
from trialframe.operators.terminology import code_terms
from trialframe.plans.tabulation.visits import (
    classify_visits,
    sequence_visits,
    visit_number,
)
from trialframe.sources.codelists import REASONS_CODELIST, build_standard_terminology
from trialframe.sources.csv_files import export_csv
from trialframe.sources.schemas import FORM_COLUMNS
from trialframe.sources.tables import read_table

# Standard terms and categories used in the derivations.
RANDOMIZED = "RANDOMIZED"
COMPLETED = "COMPLETED"
DEATH = "DEATH"
MILESTONE = "PROTOCOL MILESTONE"
DISPOSITION_EVENT = "DISPOSITION EVENT"
OTHER_EVENT = "OTHER EVENT"
SUBJECT_PREFIX = "01-"

DISPOSITION_INPUTS = {"ds_raw": ("record_id", *FORM_COLUMNS), "study_ct": None}
DOMAIN_COLUMNS = (
    "studyid",
    "domain",
    "usubjid",
    "dsseq",
    "dsterm",
    "dsdecod",
    "dscat",
    "visitnum",
    "visit",
    "dsdtc",
    "dsstdtc",
    "dsstdy",
)


@dataclass(frozen=True)
class FormConventions:
    """Study-specific data entry conventions for raw forms."""

    subject_prefix: str = SUBJECT_PREFIX
    """Prefix added to the patient number to form the subject id."""
    date_layout: str = DATE_LAYOUT
    time_layout: str = TIME_LAYOUT
    """Date and time formats (component order and separators); see ``collected_dates``."""
    codelist: str = REASONS_CODELIST
    """Codelist code for disposition reasons."""


def randomization_date() -> Column:
    """Return an aggregate expression for the earliest valid randomization date in the disposition records."""
    return F.min(when(col("dsdecod") == RANDOMIZED, parse_iso_date("dsstdtc")))


def is_exit() -> Column:
    """Return whether a disposition record is a study exit (completion or discontinuation)."""
    return (col("dscat") == DISPOSITION_EVENT) & non_empty("dsdecod")


def subject_id(prefix: str) -> Column:
    """Return a form's unique subject id, or null if the patient number is null."""
    return concat(lit(prefix), "patnum")


def map_forms(
    forms: DataFrame,
    conventions: FormConventions = FormConventions(),
    decoded: Column | None = None,
) -> DataFrame:
    """Replace the form fields with the row-level domain variables. ``forms`` may be a streaming DataFrame.

    ``decoded`` is the normalised reason and defaults to the collected one. Both it and the reported term fall back to
    the "other, specify" text. Any value in that field except null or ``NA``, even an empty string, categorises the
    form as ``OTHER_EVENT``.
    """
    category = (
        when(col("othersp") != NOT_AVAILABLE, OTHER_EVENT)
        .when(col("dsdecod") == RANDOMIZED, MILESTONE)
        .otherwise(DISPOSITION_EVENT)
    )
    variables = {
        "studyid": col("study"),
        "domain": lit("DS"),
        "usubjid": subject_id(conventions.subject_prefix),
        "dsterm": coalesce_other_specify("it_dsterm", "othersp"),
        "dsdecod": coalesce_other_specify("dsdecod", "othersp"),
        "visit": col("instance"),
        "dsdtc": collected_to_iso(
            "dsdtcol", "dstmcol", conventions.date_layout, conventions.time_layout
        ),
        "dsstdtc": collected_to_iso("it_dsstdat", date_layout=conventions.date_layout),
    }
    normalized_forms = forms.withColumn(
        "dsdecod",
        empty_to_null(normalize("it_dsdecod") if decoded is None else decoded),
    )
    return (
        normalized_forms.withColumns(variables)
        .withColumn("dscat", category)
        .drop(*FORM_COLUMNS)
    )


def code_forms(
    forms: DataFrame,
    terminology: DataFrame,
    match_synonyms: bool = False,
    conventions: FormConventions = FormConventions(),
) -> DataFrame:
    """Code the collected reason against the codelist, then apply ``map_forms``. Unmatched reasons pass through.

    By default only standard terms are matched. ``match_synonyms`` also matches collected values and synonyms.
    """
    coded = code_terms(
        forms, "it_dsdecod", terminology, conventions.codelist, match_synonyms
    )
    # For a direct term match, ``wording`` already holds the normalised term.
    decoded = coalesce(
        when(col("matched_on") != "term", normalize("term_value")), "wording"
    )
    mapped = map_forms(coded, conventions, decoded)
    return mapped.drop("wording", "term_code", "term_value", "matched_on")


def derive_within_subject(
    records: DataFrame, count_other_only: bool = False, hot_keys: HotKeys | None = None
) -> DataFrame:
    """Add ``dsseq``, ``visitnum`` and ``dsstdy``, which depend on all of a subject's mapped records."""
    subject_groups = GroupedRows.of(
        classify_visits(records, "visit"), ["usubjid"], hot_keys
    )
    derived_columns = {
        "dsseq": col("position").cast("int"),
        "visitnum": visit_number(count_other_only),
        "dsstdy": study_day(parse_iso_date("dsstdtc"), "randomized"),
    }
    sequenced = sequence_visits(subject_groups, randomized=randomization_date())
    return sequenced.withColumns(derived_columns).select(
        *records.drop(*derived_columns).columns, *derived_columns
    )


def build_disposition(
    forms: DataFrame,
    terminology: DataFrame,
    match_synonyms: bool = False,
    count_other_only: bool = False,
    conventions: FormConventions = FormConventions(),
) -> DataFrame:
    """Derive the twelve domain variables for each form, preserving ``record_id`` and any other non-form columns."""
    hot_keys = HotKeys(
        forms.select(subject_id(conventions.subject_prefix).alias("usubjid")),
        ["usubjid"],
    )
    return derive_within_subject(
        code_forms(forms, terminology, match_synonyms, conventions),
        count_other_only,
        hot_keys,
    )


def disposition_domain(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    *,
    built_in_terms: bool = False,
    match_synonyms: bool = False,
    count_other_only: bool = False,
    subject_prefix: str = SUBJECT_PREFIX,
    date_layout: str = DATE_LAYOUT,
    time_layout: str = TIME_LAYOUT,
    codelist: str = REASONS_CODELIST,
    ids_from_row_order: bool = False,
) -> DataFrame:
    """Build the disposition domain from raw forms and export it as CSV, sorted by subject and sequence.

    With ``built_in_terms``, the standard codelist is used instead of the ``study_ct`` table. With
    ``ids_from_row_order``, the forms need no ``record_id``. See ``FormConventions`` for the string options.
    """
    forms = read_table(
        spark,
        input_dir,
        "ds_raw",
        DISPOSITION_INPUTS["ds_raw"],
        ids_from_row_order=ids_from_row_order,
    )
    terminology = (
        build_standard_terminology(spark)
        if built_in_terms
        else read_table(spark, input_dir, "study_ct")
    )
    conventions = FormConventions(subject_prefix, date_layout, time_layout, codelist)
    domain = build_disposition(
        forms, terminology, match_synonyms, count_other_only, conventions
    )
    return export_csv(
        domain.select(*DOMAIN_COLUMNS),
        output_dir,
        "disposition_domain",
        order=["usubjid", "dsseq"],
    )
