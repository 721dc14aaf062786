"""Controlled terminology: mapping collected values to the standard terms of a codelist."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat,
    least,
    lit,
    posexplode,
    split,
)

from trialframe.functions import ColumnOrName, alias_columns
from trialframe.functions.categories import level_index
from trialframe.functions.text import non_empty, normalize
from trialframe.operators.extremes import first_per_key
from trialframe.operators.joins import lookup

# The ways a value can match a term, highest priority first.
MATCH_KINDS = ("term", "collected", "synonym")


def build_term_lookup(terminology: DataFrame) -> DataFrame:
    """Build a lookup table of every normalised ``wording`` of each term, with its match type in ``matched_on``."""
    synonyms = split(coalesce("term_synonyms", lit("")), ";")
    variants = posexplode(
        concat(array("term_value", "collected_value"), synonyms)
    ).alias("place", "spelling")
    match_kind = lit(list(MATCH_KINDS))[least(col("place"), lit(2))]
    return (
        terminology.select("*", variants)
        .select(
            "codelist_code",
            "term_code",
            "term_value",
            *alias_columns(wording=normalize("spelling"), matched_on=match_kind),
        )
        .filter(non_empty("wording"))
    )


def build_codelist_lookup(terminology: DataFrame, codelist: str) -> DataFrame:
    """Build the term lookup table for a single codelist. See ``build_term_lookup``."""
    return build_term_lookup(terminology.filter(col("codelist_code") == codelist)).drop(
        "codelist_code"
    )


def code_terms(
    df: DataFrame,
    collected_col: ColumnOrName,
    terminology: DataFrame,
    codelist: str,
    match_synonyms: bool = True,
) -> DataFrame:
    """Add the normalised ``wording`` of ``collected_col`` and its ``term_code``, ``term_value`` and ``matched_on``.

    The last three are null for values not found in the codelist. If a value matches several terms, one is chosen by
    match priority and then by lowest code and term, so the join never duplicates rows. ``df`` may be a stream.
    """
    term_lookup = build_codelist_lookup(terminology, codelist)
    if not match_synonyms:
        term_lookup = term_lookup.filter(col("matched_on") == "term")
    best_matches = first_per_key(
        term_lookup,
        ["wording"],
        [level_index("matched_on", MATCH_KINDS), "term_code", "term_value"],
    )
    return lookup(
        df.withColumn("wording", normalize(collected_col)), best_matches, ["wording"]
    )
