"""Derive visit numbers from site-entered visit names.

Screening is 0, baseline 1 and unscheduled 99. ``WEEK n`` is offset from baseline by its rank among the subject's weeks.
All other visits are numbered after the subject's last week, using a running count of the subject's records.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    col,
    lit,
    regexp_extract,
    when,
    zeroifnull,
)

from trialframe.functions import alias_columns
from trialframe.functions.collected_dates import collected_to_iso
from trialframe.functions.text import empty_to_null, normalize
from trialframe.operators.groups import GroupedRows
from trialframe.operators.joins import lookup
from trialframe.operators.skew import HotKeys
from trialframe.runtime import checkpoint
from trialframe.sources.tables import read_table

SCREENING_NUMBER = 0
BASELINE_NUMBER = 1
UNSCHEDULED_NUMBER = 99


def classify_visits(df: DataFrame, visit_col: str) -> DataFrame:
    """Add ``week``, parsed from the visit name if present, and ``visit_kind``, which is null if the name is missing."""
    name = col("visit_name")
    kind = (
        when(name.startswith("SCREENING"), "screening")
        .when(name == "BASELINE", "baseline")
        .when(col("week").isNotNull(), "week")
        .when(name.startswith("UNSCHEDULED"), "unscheduled")
        .when(name.isNotNull(), "other")
    )
    return (
        df.withColumn("visit_name", normalize(visit_col))
        .withColumn(
            "week",
            empty_to_null(regexp_extract(name, r"^WEEK ?(\d+)", 1)).cast("double"),
        )
        .withColumn("visit_kind", kind)
        .drop("visit_name")
    )


def sequence_visits(by_subject: GroupedRows, **aggregates: Column) -> DataFrame:
    """Add each classified record's ``position`` by date within its subject, and the inputs to ``visit_number``.

    Null dates sort last and ties are broken by entry order. ``aggregates`` are additional per-subject aggregates.
    """
    kind = col("visit_kind")
    ranked = by_subject.dense_ranked("week_rank", "week").totals(
        n_weeks=F.max("week_rank"), **aggregates
    )
    return ranked.running_sums(
        [asc_nulls_last("dsstdtc"), "record_id"],
        position=lit(1),
        unnamed_so_far=kind.isNull().cast("int"),
        after_screening_so_far=(~kind.eqNullSafe("screening")).cast("int"),
        other_so_far=kind.eqNullSafe("other").cast("int"),
    ).rows()


def visit_number(count_other_only: bool = False) -> Column:
    """Return the visit number expression for the output of ``sequence_visits``.

    By default, "other" visits are numbered by a running count of all non-screening records, which leaves gaps;
    ``count_other_only`` counts only "other" visits. The count is null from the first record with no visit name onward.
    """
    kind = col("visit_kind")
    running_count = col(
        "other_so_far" if count_other_only else "after_screening_so_far"
    )
    return (
        when(kind == "screening", SCREENING_NUMBER)
        .when(kind == "baseline", BASELINE_NUMBER)
        .when(kind == "week", BASELINE_NUMBER + col("week_rank"))
        .when(kind == "unscheduled", UNSCHEDULED_NUMBER)
        .when(
            col("unnamed_so_far") == 0,
            BASELINE_NUMBER + zeroifnull("n_weeks") + running_count,
        )
        .cast("int")
    )


def add_visit_numbers(forms: DataFrame) -> DataFrame:
    """Return each form's visit number under both counting rules, plus a study-wide number based on its week."""
    dated = forms.withColumn("dsstdtc", collected_to_iso("it_dsstdat"))
    visits = classify_visits(dated, "instance").select(
        "record_id", "study", "patnum", "dsstdtc", "week", "visit_kind"
    )
    weeks = checkpoint(visits.select("study", "week").distinct().dropna(subset="week"))
    schedule = GroupedRows.of(weeks, ["study"]).numbered("study_rank", ["week"]).rows()
    sequenced = sequence_visits(GroupedRows.of(visits, ["patnum"]))
    return lookup(
        sequenced, schedule, ["study", "week"], hot=HotKeys(forms, ["study"])
    ).select(
        "record_id",
        *alias_columns(
            visitnum=visit_number(),
            visitnum_other_only=visit_number(count_other_only=True),
            visitnum_study=(BASELINE_NUMBER + col("study_rank")).cast("int"),
        ),
    )


def visit_numbering(spark: SparkSession, input_dir: str) -> DataFrame:
    """Number visits in three ways: by the disposition domain's rule, by that rule without gaps, and study-wide."""
    return add_visit_numbers(read_table(spark, input_dir, "ds_raw"))
