"""Mapping of collected disposition reasons to controlled terminology, with coverage reports and suggestions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    count,
    count_distinct,
    lit,
    when,
)

from trialframe.functions import alias_columns
from trialframe.functions.text import empty_to_null, non_empty, normalize
from trialframe.operators.extremes import join_first_child
from trialframe.operators.similarity import fuzzy_join
from trialframe.operators.terminology import (
    code_terms,
    build_codelist_lookup,
    build_term_lookup,
)
from trialframe.runtime import checkpoint
from trialframe.sources.codelists import REASONS_CODELIST
from trialframe.sources.tables import read_tables


def codelist_mapping(
    spark: SparkSession, input_dir: str, *, codelist: str = REASONS_CODELIST
) -> DataFrame:
    """Map each form's reason to its standard term, matching on terms, collected values and synonyms."""
    forms, terminology = read_tables(spark, input_dir, "ds_raw", "study_ct")
    decoded = coalesce("term_value", empty_to_null("wording")).alias("dsdecod")
    return code_terms(forms, "it_dsdecod", terminology, codelist).select(
        "record_id", decoded, "term_code", "matched_on"
    )


def codelist_coverage(
    spark: SparkSession, input_dir: str, *, codelist: str = REASONS_CODELIST
) -> DataFrame:
    """Classify each study's collected reasons as standard, mappable, from another codelist or unknown."""
    forms, terminology = read_tables(spark, input_dir, "ds_raw", "study_ct")
    in_codelist = col("codelist_code") == codelist
    is_term = col("matched_on") == "term"
    status = (
        when(bool_or(in_codelist & is_term), "standard")
        .when(bool_or(in_codelist), "mappable")
        .when(bool_or(is_term), "other_codelist")
    )
    status_lookup = (
        build_term_lookup(terminology)
        .groupBy(col("wording").alias("raw_term"))
        .agg(status.alias("status"))
    )
    counts = {
        "n_records": count("*"),
        "n_subjects": count_distinct(empty_to_null("patnum")),
        "n_spellings": count_distinct("it_dsdecod"),
    }
    term_usage = forms.groupBy("study", normalize("it_dsdecod").alias("raw_term")).agg(
        *alias_columns(**counts)
    )
    return (
        term_usage.filter(non_empty("raw_term"))
        .join(status_lookup, "raw_term", "left")
        .select(
            "study",
            "raw_term",
            coalesce("status", lit("unknown")).alias("status"),
            *counts,
        )
    )


def codelist_suggestions(
    spark: SparkSession,
    input_dir: str,
    *,
    codelist: str = REASONS_CODELIST,
    max_edits: int = 3,
) -> DataFrame:
    """Suggest the closest standard term, within edit distance ``max_edits``, for each reason not in the codelist."""
    forms, terminology = read_tables(spark, input_dir, "ds_raw", "study_ct")
    term_lookup = build_codelist_lookup(terminology, codelist).select(
        *alias_columns(nearest_key="wording", suggested_term="term_value")
    )
    term_counts = forms.groupBy(normalize("it_dsdecod").alias("raw_term")).agg(
        count("*").alias("n_records")
    )
    unmatched = checkpoint(term_counts).filter(non_empty("raw_term"))
    unmatched = unmatched.join(
        term_lookup, col("raw_term") == col("nearest_key"), "left_anti"
    )
    candidates = fuzzy_join(
        unmatched.select("raw_term"), "raw_term", term_lookup, "nearest_key", max_edits
    )
    return join_first_child(
        unmatched,
        candidates,
        ["raw_term"],
        ["distance", "nearest_key", "suggested_term"],
    )
