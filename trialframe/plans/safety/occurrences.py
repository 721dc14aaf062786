"""First-occurrence flags and episode grouping for repeated adverse event records."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    coalesce,
    col,
    greatest,
    isnotnull,
    isnull,
    lit,
    struct,
    when,
)

from trialframe.functions.dates import inclusive_day_count, parse_iso_date
from trialframe.functions.text import non_empty
from trialframe.operators.extremes import last_per_key
from trialframe.operators.groups import GroupedRows
from trialframe.operators.joins import lookup
from trialframe.operators.skew import HotKeys
from trialframe.operators.temporal import merge_intervals
from trialframe.plans.safety.population import SEVERITIES, filter_emergent, treated
from trialframe.sources.tables import read_table, read_tables

# Each flag marks a subject's first event within each group defined by these columns.
OCCURRENCE_FLAGS = {"aoccfl": [], "aoccsfl": ["aesoc"], "aoccpfl": ["aesoc", "aedecod"]}


def ae_occurrence_flags(spark: SparkSession, input_dir: str) -> DataFrame:
    """Flag each subject's first treatment-emergent event overall, per organ class and per term.

    Only treated subjects are included, with their arm taken from ``adsl``. Counting the flags per arm therefore
    reproduces each cell of the summary table, making it traceable to records. Events with no onset date sort last,
    and resubmitted events are deduplicated.
    """
    events, subjects = read_tables(spark, input_dir, "adae", "adsl")
    sort_cols = ["astdt", "aeseq", "aesoc", "aedecod"]
    hot_keys = HotKeys(events, ["usubjid"])
    subject_events = GroupedRows.of(
        filter_emergent(events, "usubjid").select("usubjid", *sort_cols),
        ["usubjid"],
        hot_keys,
    ).distinct()
    subject_events = subject_events.numbered(
        "place", [asc_nulls_last(name) for name in sort_cols]
    )
    for flag, group_cols in OCCURRENCE_FLAGS.items():
        subject_events = subject_events.totals(group_cols, **{flag: F.min("place")})
    flags = {flag: when(col(flag) == col("place"), "Y") for flag in OCCURRENCE_FLAGS}
    flagged_events = subject_events.rows().withColumns(flags).drop("place")
    return lookup(
        flagged_events,
        treated(subjects).select("usubjid", "trt01a"),
        ["usubjid"],
        "inner",
        hot_keys,
    )


def ae_episodes(spark: SparkSession, input_dir: str) -> DataFrame:
    """Merge overlapping and adjacent records for the same subject and coded term into episodes.

    Sites open a new record when an event worsens or is observed again, so counting records overstates how often it
    occurred. If the end date is missing or precedes the onset, the record covers only its onset date.

    A subject's rows with the same ``aeseq`` are deduplicated to the most recently loaded version. Rows with a null
    ``aeseq`` are deduplicated by content.
    """
    content_cols = ["aedecod", "aestdtc", "aeendtc", "aesev", "aeser"]
    raw_events = read_table(
        spark, input_dir, "sdtm_ae", ["usubjid", "aeseq", *content_cols, "loaded_at"]
    )
    raw_events = raw_events.filter(non_empty("usubjid")).withColumn(
        "unnumbered", when(isnull("aeseq"), struct(*content_cols))
    )
    events = last_per_key(
        raw_events, ["usubjid", "aeseq", "unnumbered"], ["loaded_at", *content_cols]
    ).filter(non_empty("aedecod"))
    dated_events = events.withColumn("start_date", parse_iso_date("aestdtc")).filter(
        isnotnull("start_date")
    )
    intervals = dated_events.withColumn(
        "end_date", greatest("start_date", parse_iso_date("aeendtc"))
    )
    count_exprs = {
        grade: col("aesev").eqNullSafe(grade).cast("int") for grade in SEVERITIES
    }
    count_exprs |= {
        "n_records": lit(1),
        "n_serious": col("aeser").eqNullSafe("Y").cast("int"),
    }
    group_cols = ["usubjid", "aedecod"]
    return merge_intervals(
        intervals, group_cols, "start_date", "end_date", **count_exprs
    ).select(
        *group_cols,
        "episode",
        "start_date",
        "end_date",
        inclusive_day_count("start_date", "end_date").alias("n_days"),
        "n_records",
        coalesce(
            *(when(col(grade) > 0, grade) for grade in reversed(SEVERITIES))
        ).alias("worst_severity"),
        (col("n_serious") > 0).alias("serious"),
    )
