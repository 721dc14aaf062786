"""Subject timelines and last known alive dates, derived from dated records across all domains."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    coalesce,
    col,
    datediff,
    isnotnull,
    lit,
    max_by,
    unix_date,
    when,
)

from trialframe.functions import alias_columns
from trialframe.functions.dates import parse_iso_date
from trialframe.functions.ordering import nulls_last
from trialframe.functions.text import non_empty
from trialframe.operators.extremes import (
    EventSource,
    join_last_child,
    union_event_sources,
)
from trialframe.operators.groups import GroupedRows
from trialframe.operators.skew import HotKeys
from trialframe.plans.exposure.doses import get_dosing_spans
from trialframe.plans.subjects.subject_level import Domains
from trialframe.plans.vitals.values import has_result
from trialframe.sources.tables import read_event_domains


def subject_timeline(spark: SparkSession, input_dir: str) -> DataFrame:
    """Union the dated records of all domains into one numbered timeline per subject, for patient profiles."""
    ex, vs, ae, ds = read_event_domains(spark, input_dir)
    sources = [
        EventSource("VS", vs, {"event_date": parse_iso_date("vsdtc"), "seq": "vsseq"}),
        EventSource(
            "AE", ae, {"event_date": parse_iso_date("aestdtc"), "seq": "aeseq"}
        ),
        EventSource(
            "DS", ds, {"event_date": parse_iso_date("dsstdtc"), "seq": "dsseq"}
        ),
        EventSource(
            "EX", ex, {"event_date": parse_iso_date("exstdtc"), "seq": "exseq"}
        ),
    ]
    records = union_event_sources(sources, ["usubjid"]).filter(non_empty("usubjid"))
    timeline = (
        GroupedRows.of(
            records.filter(isnotnull("event_date")),
            ["usubjid"],
            HotKeys(records, ["usubjid"]),
        )
        .distinct()
        .numbered("position", ["event_date", "source_number", asc_nulls_last("seq")])
        .shifted("position", -1, previous_date="event_date")
        .rows()
    )
    days_since_previous = datediff("event_date", "previous_date").alias(
        "days_since_previous"
    )
    return timeline.select(
        "usubjid", "position", "event_date", "source", "seq", days_since_previous
    )


def _get_latest_vitals(vitals: DataFrame) -> DataFrame:
    """Return each subject's latest vital signs record with a result, ordered by ``day`` and ``vsseq``.

    The sort key is packed into one long so that a hash aggregate reduces the largest table before any sort.
    Each ``vsseq`` that overflows an int cannot be packed and is returned as an additional row.
    """
    dated_vitals = vitals.filter(has_result()).select(
        "usubjid", "vsseq", parse_iso_date("vsdtc").alias("day")
    )
    seq_int = col("vsseq").try_cast("int")
    sort_key = unix_date("day").cast("long") * 2**33 + coalesce(seq_int, lit(2**32))
    grouped = dated_vitals.groupBy("usubjid", when(seq_int.isNull(), col("vsseq")))
    return grouped.agg(
        *alias_columns(day=F.max("day"), vsseq=max_by("vsseq", sort_key))
    )


def last_known_alive_traced(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return each subject's last known alive date and its source record, including datetimes and treatment end."""
    dm, ex, vs, ae, ds = Domains.read(spark, input_dir)
    sources = [
        EventSource("VS", _get_latest_vitals(vs), {"lstavldt": "day", "seq": "vsseq"}),
        EventSource("AE", ae, {"lstavldt": parse_iso_date("aestdtc"), "seq": "aeseq"}),
        EventSource("DS", ds, {"lstavldt": parse_iso_date("dsstdtc"), "seq": "dsseq"}),
        EventSource(
            "TRT", get_dosing_spans(ex), {"lstavldt": "last_end", "seq": lit(0)}
        ),
    ]
    candidates = union_event_sources(sources, ["usubjid"]).filter(isnotnull("lstavldt"))
    subjects = dm.filter(non_empty("usubjid")).select("usubjid").distinct()
    last_alive = join_last_child(
        subjects,
        candidates,
        ["usubjid"],
        ["lstavldt", *nulls_last("seq"), "source_number"],
    )
    return last_alive.select("usubjid", "lstavldt", "source", "seq")
