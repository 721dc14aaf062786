"""DuckDB SQL queries that independently derive the curation results for quality control."""

from trialframe.plans.qc_sql import DOSES, SAFETY_SET, parse_date_sql
from trialframe.sources.schemas import (
    DOMAIN_TABLES,
    EVENT_DOMAINS,
    SCHEMAS,
    TEXT,
    EventDomain,
)

SDTM_DOMAIN_LOAD = " UNION ALL ".join(
    f"""SELECT '{table}' AS table_name, '{field.name}' AS column_name, count(*) AS n_rows,
        count(*) FILTER ({field.name} = '') AS n_blanked, count(*) - count(nullif({field.name}, '')) AS n_null,
        coalesce(sum(length({field.name})), 0)::BIGINT AS n_chars
    FROM {table}"""
    for table in DOMAIN_TABLES
    for field in SCHEMAS[table]
    if field.dataType == TEXT
)

VITALS_LATEST_VERSION = """
SELECT studyid, usubjid, vsseq, vstestcd, visit, vsstresc, vsstresn, vsdtc, loaded_at,
    count(*) OVER (PARTITION BY studyid, usubjid, vsseq) AS n_versions
FROM sdtm_vs WHERE studyid <> '' AND usubjid <> '' AND vsseq IS NOT NULL
QUALIFY 1 = row_number() OVER (
    PARTITION BY studyid, usubjid, vsseq ORDER BY loaded_at DESC, vstestcd, visit, vsstresc, vsstresn, vsdtc)"""

INTERIM_DATA_CUT = " UNION ALL ".join(
    rf"""SELECT '{domain.table}' AS table_name, nullif(studyid, '') AS studyid,
        count(*) FILTER (known <= '2022-06-30') AS n_kept, count(*) FILTER (known > '2022-06-30') AS n_dropped,
        count(*) FILTER (known = '') AS n_undated,
        count(DISTINCT usubjid) FILTER (known <= '2022-06-30' AND usubjid <> '') AS n_subjects
    FROM (SELECT *, regexp_extract(coalesce({domain.start}, ''), '^\d{{4}}(-\d\d(-\d\d)?)?') AS known
        FROM {domain.table})
    GROUP BY 2""" for domain in EVENT_DOMAINS
)


def _record_checks_sql(domain: EventDomain) -> str:
    fields = [field for field in SCHEMAS[domain.table] if field.name != "loaded_at"]
    values_sql = ", ".join(
        f"nullif({field.name}, '')" if field.dataType == TEXT else field.name
        for field in fields
    )
    ends_before_start = (
        f"{parse_date_sql(domain.end)} < {parse_date_sql(domain.start)}"
        if domain.end
        else "false"
    )
    return f"""
SELECT '{domain.table}' AS table_name, nullif(study, '') AS studyid, sum(n)::BIGINT AS n_rows,
    sum(CASE WHEN keyed THEN 0 ELSE n END)::BIGINT AS n_no_key,
    sum(CASE WHEN keyed THEN n - 1 ELSE 0 END)::BIGINT AS n_repeated,
    count(*) FILTER (keyed AND versions > 1) AS n_conflicting,
    sum(CASE WHEN keyed AND NOT EXISTS (FROM sdtm_dm WHERE studyid = study AND usubjid = subject) THEN n ELSE 0
        END)::BIGINT AS n_unknown_subject,
    sum(backwards)::BIGINT AS n_reversed
FROM (
    SELECT studyid AS study, usubjid AS subject,
        studyid <> '' AND usubjid <> '' AND {domain.sequence} IS NOT NULL AS keyed,
        count(*) AS n, count(DISTINCT row({values_sql})) AS versions, count(*) FILTER ({ends_before_start}) AS backwards
    FROM {domain.table} GROUP BY studyid, usubjid, {domain.sequence})
GROUP BY 2"""


SDTM_RECORD_CHECKS = " UNION ALL ".join(map(_record_checks_sql, EVENT_DOMAINS))

_DATE_TEXTS = " UNION ALL ".join(
    f"SELECT '{name}' AS variable, nullif(studyid, '') AS studyid, coalesce({name}, '') AS text FROM {domain.table}"
    for domain in EVENT_DOMAINS
    for name in (domain.start, domain.end)
    if name
)
DATE_COMPLETENESS = rf"""
SELECT variable, studyid, count(*) FILTER (text = '') AS n_missing,
    count({parse_date_sql("text")}) FILTER (length(text) = 10) AS n_complete,
    count(*) FILTER (regexp_full_match(text, '\d{{4}}-\d\d-\d\d')) - n_complete AS n_impossible,
    count(*) FILTER (regexp_matches(text, '^\d{{4}}-\d\d-\d\dT')) AS n_timed,
    count(*) FILTER (regexp_full_match(text, '\d{{4}}|\d{{4}}-\d\d|\d{{4}}---\d\d')) AS n_partial,
    count(*) - n_missing - n_complete - n_impossible - n_timed - n_partial AS n_other,
    n_complete / count(*) AS complete_share
FROM ({_DATE_TEXTS}) GROUP BY variable, studyid"""

SITE_AE_REPORTING = f"""
WITH {SAFETY_SET},
sites AS (
    SELECT studyid, siteid, count(DISTINCT usubjid) AS n_subjects, count(*) FILTER (reported IS NULL) AS n_silent,
        count(reported) AS n_events
    FROM population LEFT JOIN (SELECT DISTINCT usubjid, aeseq, true AS reported FROM emergent) USING (usubjid)
    WHERE studyid IS NOT NULL AND siteid IS NOT NULL GROUP BY studyid, siteid)
SELECT *, n_subjects * sum(n_events) OVER study / sum(n_subjects) OVER study AS expected,
    n_events / nullif(expected, 0) AS ratio
FROM sites WINDOW study AS (PARTITION BY studyid)"""

_DATED_RECORDS = " UNION ALL ".join(
    f"SELECT usubjid, '{domain.table}' AS table_name, '{name}' AS variable, {parse_date_sql(name)} AS day FROM {domain.table}"
    for domain in EVENT_DOMAINS
    for name in domain.dates
)
RECORDS_AFTER_DEATH = f"""
WITH deaths AS (
    SELECT usubjid, min({parse_date_sql("dsstdtc")}) AS death_date FROM sdtm_ds WHERE dsdecod = 'DEATH' GROUP BY usubjid)
SELECT usubjid, death_date, table_name, variable, count(*) AS n_records, min(day) AS first_date, max(day) AS last_date
FROM ({_DATED_RECORDS}) JOIN deaths USING (usubjid) WHERE usubjid <> '' AND day > death_date GROUP BY ALL"""


def _submitted_texts_sql(table: str, seq_col: str) -> str:
    """Build SQL that unpivots the string columns and ``loaded_at`` of each record's latest version."""
    fields = [
        field
        for field in SCHEMAS[table]
        if field.name not in ("studyid", "usubjid", seq_col)
    ]
    value_exprs = {
        field.name: (
            f"nullif({field.name}, '')" if field.dataType == TEXT else field.name
        )
        for field in fields
    }
    text_exprs = {
        field.name: value_exprs[field.name]
        for field in fields
        if field.dataType == TEXT
    }
    text_exprs["loaded_at"] = "strftime(loaded_at, '%Y-%m-%dT%H:%M:%S.%f')"
    return f"""SELECT '{table}' AS table_name, studyid, usubjid, {seq_col} AS seq,
        upper(unnest({list(text_exprs)})) AS qnam, unnest([{", ".join(text_exprs.values())}]) AS rest
    FROM (FROM {table} WHERE studyid <> '' AND usubjid <> '' AND {seq_col} IS NOT NULL
        QUALIFY 1 = row_number() OVER (
            PARTITION BY studyid, usubjid, {seq_col} ORDER BY loaded_at DESC, {", ".join(value_exprs.values())}))"""


_SEQUENCE_COLUMNS = [
    ("sdtm_dm", "record_id"),
    *((domain.table, domain.sequence) for domain in EVENT_DOMAINS),
]
SUPPLEMENTAL_QUALIFIERS = f"""
WITH RECURSIVE texts AS ({" UNION ALL ".join(_submitted_texts_sql(*table_and_seq) for table_and_seq in _SEQUENCE_COLUMNS)}),
cut AS (
    SELECT table_name, studyid, usubjid, seq, qnam, -1 AS piece, '' AS qval, rest FROM texts
    UNION ALL
    SELECT table_name, studyid, usubjid, seq, qnam, piece + 1, head, substr(rest, length(head) + 1) FROM (
        SELECT *, CASE WHEN length(rest) > 200 AND contains(left(rest, 200), ' ')
            THEN regexp_replace(left(rest, 200), '[^ ]*$', '') ELSE left(rest, 200) END AS head
        FROM cut WHERE rest <> ''))
SELECT * EXCLUDE (rest) FROM cut WHERE piece > 0 OR piece = 0 AND qnam IN ('PREVSUBJ', 'LOADED_AT')"""

ANALYSIS_DATA_RECONCILIATION = f"""
WITH {DOSES},
dm AS (FROM sdtm_dm QUALIFY record_id = min(record_id) OVER (PARTITION BY usubjid)),
subjects AS (
    SELECT *, nullif(trt01a, '') AS given, (SELECT min(dose_start) FROM doses d WHERE d.usubjid = a.usubjid) AS dosed
    FROM adsl a WHERE usubjid <> ''),
findings AS (
    SELECT usubjid, 'not_in_adsl' AS finding FROM (
        SELECT usubjid FROM sdtm_dm UNION SELECT usubjid FROM sdtm_ex UNION SELECT usubjid FROM adae
        EXCEPT SELECT usubjid FROM adsl) WHERE usubjid <> ''
    UNION ALL SELECT usubjid, 'not_in_dm' FROM subjects ANTI JOIN dm USING (usubjid)
    UNION ALL SELECT usubjid, 'treated' FROM subjects WHERE (given IS NULL) <> (dosed IS NULL)
    UNION ALL SELECT usubjid, unnest([
            if(coalesce(s.studyid, '') <> coalesce(dm.studyid, ''), 'studyid', NULL),
            if(coalesce(s.sex, '') <> coalesce(dm.sex, ''), 'sex', NULL),
            if(s.age IS DISTINCT FROM dm.age, 'age', NULL), if(given <> coalesce(arm, ''), 'arm', NULL)])
        FROM subjects s JOIN dm USING (usubjid)
    UNION ALL SELECT usubjid, unnest([
            if(nullif(e.trt01a, '') IS DISTINCT FROM given, 'event_arm', NULL),
            if(trtemfl = 'Y' AND astdt < dosed, 'emergent_before_dose', NULL)])
        FROM subjects JOIN adae e USING (usubjid))
SELECT usubjid, finding, count(*) AS n_records FROM findings WHERE finding IS NOT NULL GROUP BY ALL"""
