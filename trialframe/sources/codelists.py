"""The default codelist of completion and discontinuation reasons, for studies that supply no controlled terminology."""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from trialframe.sources.schemas import get_declared_schema

REASONS_CODELIST = "C66727"

# CDISC controlled terminology, completion or reason for non-completion: code, standard term, collected value, synonyms.
STANDARD_REASONS = (
    ("C41331", "ADVERSE EVENT", "Adverse Event", "ADVERSE EVENT"),
    ("C25250", "COMPLETED", "Complete", "COMPLETE"),
    ("C28554", "DEATH", "Dead", "Death"),
    ("C48226", "LACK OF EFFICACY", "Lack of Efficacy", None),
    ("C48227", "LOST TO FOLLOW-UP", "Lost To Follow-Up", None),
    ("C48250", "PHYSICIAN DECISION", "Physician Decision", None),
    ("C142185", "PROTOCOL VIOLATION", "Protocol Violation", None),
    ("C49628", "SCREEN FAILURE", "Trial Screen Failure", None),
    ("C49632", "STUDY TERMINATED BY SPONSOR", "Study Terminated By Sponsor", None),
    (
        "C49634",
        "WITHDRAWAL BY SUBJECT",
        "Withdrawal by Subject",
        "Discontinued Participation",
    ),
)


def build_standard_terminology(spark: SparkSession) -> DataFrame:
    """Return ``STANDARD_REASONS`` as a DataFrame with the ``study_ct`` columns."""
    columns = get_declared_schema("study_ct").names
    terms = [dict(zip(columns, (REASONS_CODELIST, *term))) for term in STANDARD_REASONS]
    return spark.createDataFrame(pa.Table.from_pylist(terms))
