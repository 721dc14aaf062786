"""Reconciliation of the delivered ADaM tables against the SDTM domains and each other."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, struct, when

from trialframe.functions import alias_columns
from trialframe.functions.dates import parse_iso_date
from trialframe.functions.text import non_empty
from trialframe.operators.joins import union_by_name
from trialframe.operators.records import blanks_to_null
from trialframe.plans.exposure.doses import is_valid_dose
from trialframe.sources.tables import read_inputs

_SHARED_COLUMNS = ("studyid", "age", "sex")
_INPUTS = {
    "adsl": ("usubjid", *_SHARED_COLUMNS, "trt01a"),
    "adae": ("usubjid", "trt01a", "trtemfl", "astdt"),
    "sdtm_dm": ("usubjid", "record_id", *_SHARED_COLUMNS, "arm"),
    "sdtm_ex": ("usubjid", "extrt", "exdose", "exstdtc"),
}


def _combine_subject_sources(
    subjects: DataFrame, demographics: DataFrame, exposure: DataFrame
) -> DataFrame:
    """Combine the sources into one row per subject, with ``adsl`` and ``dm`` structs and the ``first_dose`` date."""
    first_dose = F.min(when(is_valid_dose(), parse_iso_date("exstdtc"))).alias(
        "first_dose"
    )
    sources = [
        subjects.select("usubjid", struct(*_SHARED_COLUMNS, "trt01a").alias("adsl")),
        demographics.select(
            "usubjid", struct("record_id", *_SHARED_COLUMNS, "arm").alias("dm")
        ),
        exposure.groupBy("usubjid").agg(first_dose),
    ]
    return (
        union_by_name(sources)
        .groupBy("usubjid")
        .agg(*(F.min(name).alias(name) for name in ("adsl", "dm", "first_dose")))
    )


def _finding_aggregates() -> dict[str, Column]:
    """Map each finding to an aggregate expression that counts a subject's affected records."""
    adsl, dm, arm, first_dose = map(col, ("adsl", "dm", "adsl.trt01a", "first_dose"))
    subject_checks = {
        "not_in_dm": dm.isNull(),
        **{
            name: dm.isNotNull() & ~dm[name].eqNullSafe(adsl[name])
            for name in _SHARED_COLUMNS
        },
        "arm": dm.isNotNull() & arm.isNotNull() & ~dm["arm"].eqNullSafe(arm),
        "treated": arm.isNull() != first_dose.isNull(),
    }
    event_checks = {
        "event_arm": ~col("trt01a").eqNullSafe(arm),
        "emergent_before_dose": col("onset") < first_dose,
    }
    return {
        "not_in_adsl": F.max(adsl.isNull().cast("long")),
        **{
            name: F.max((adsl.isNotNull() & condition).cast("long"))
            for name, condition in subject_checks.items()
        },
        **{
            name: F.sum(when(adsl.isNotNull() & condition, col("count")))
            for name, condition in event_checks.items()
        },
    }


def analysis_data_reconciliation(spark: SparkSession, input_dir: str) -> DataFrame:
    """List per-subject discrepancies between the ADaM tables and the SDTM domains, as a check before reporting.

    A subject missing from ADSL is reported only as ``not_in_adsl``. The other subject-level findings are ``not_in_dm``;
    a ``studyid``, ``age``, ``sex`` or ``arm`` mismatch with the first demographics record; and ``treated``, for an arm
    without doses or doses without an arm. ``event_arm`` counts adverse events recorded under a different arm, and
    ``emergent_before_dose`` counts those flagged treatment-emergent with an onset before the first dose.
    Empty strings are treated as null, and null differs from any non-null value.
    """
    tables = (
        blanks_to_null(df.filter(non_empty("usubjid")))
        for df in read_inputs(spark, input_dir, _INPUTS)
    )
    subjects, events, demographics, exposure = tables
    # Pre-aggregate events to limit skew: at most one row per subject, arm and onset date reaches the join.
    onset = when(col("trtemfl") == "Y", col("astdt")).alias("onset")
    event_counts = events.groupBy("usubjid", "trt01a", onset).count()
    joined = _combine_subject_sources(subjects, demographics, exposure).join(
        event_counts, "usubjid", "full"
    )
    finding_counts = joined.groupBy("usubjid").agg(
        *alias_columns(**_finding_aggregates())
    )
    return finding_counts.unpivot("usubjid", None, "finding", "n_records").filter(
        col("n_records") > 0
    )
