"""DuckDB SQL reference queries for quality control (QC) of the tabulation results."""

from trialframe.plans.qc_sql import (
    WHITE_SPACE,
    parse_date_sql,
    normalise_sql,
    study_day_sql,
)
from trialframe.plans.tabulation.disposition import DOMAIN_COLUMNS
from trialframe.sources.schemas import FORM_COLUMNS

_FORM_COLUMNS_SQL = ", ".join(FORM_COLUMNS)
_DOMAIN_COLUMNS_SQL = ", ".join(DOMAIN_COLUMNS)


def _number(expr: str, separator: str, position: int) -> str:
    return f"try_cast(split_part({expr}, '{separator}', {position}) AS INT)"


def _matches_date_format_sql(date: str) -> str:
    return rf"""(regexp_full_match({date}, '(\d\d?|UNK?)-(\d\d?|UNK?)-(\d{{4}}|UNK?)')
        AND coalesce({_number(date, "-", 1)}, 1) BETWEEN 1 AND 12
        AND coalesce({_number(date, "-", 2)}, 1) BETWEEN 1 AND 31)"""


def _matches_time_format_sql(time: str) -> str:
    return rf"""(regexp_full_match({time}, '(\d\d?|UNK?):(\d\d?|UNK?)')
        AND coalesce({_number(time, ":", 1)}, 0) < 24 AND coalesce({_number(time, ":", 2)}, 0) < 60)"""


def _to_iso_sql(date: str, time: str = "''") -> str:
    year, month, day = (_number(date, "-", position) for position in (3, 1, 2))
    hour, minute = (_number(time, ":", position) for position in (1, 2))
    components = [
        ("", year, 4),
        ("-", month, 2),
        ("-", day, 2),
        ("T", hour, 2),
        (":", minute, 2),
    ]
    iso_expr = " || ".join(
        f"'{separator}' || coalesce(lpad({component}::VARCHAR, {width}, '0'), '-')"
        for separator, component, width in components
    )
    return rf"""CASE WHEN {_matches_date_format_sql(date)} AND (coalesce({time}, '') = '' OR {_matches_time_format_sql(time)})
        THEN nullif(regexp_replace({iso_expr}, '\D+$', ''), '') END"""


def _answer_or_other_sql(answer: str) -> str:
    return f"upper(CASE WHEN coalesce({answer}, '') IN ('', 'NA') AND othersp <> '' THEN othersp ELSE {answer} END)"


def tabulate_sql(forms_table: str) -> str:
    """Return a query that derives all domain variables and visit numbers for the forms in ``forms_table``."""
    return rf"""
WITH mapped AS (
    SELECT record_id, study AS studyid, 'DS' AS domain, '01-' || patnum AS usubjid, instance AS visit,
        {_answer_or_other_sql("it_dsterm")} AS dsterm,
        nullif({normalise_sql("it_dsdecod")}, '') AS collected, {_answer_or_other_sql("collected")} AS dsdecod,
        CASE WHEN othersp <> 'NA' THEN 'OTHER EVENT' WHEN dsdecod = 'RANDOMIZED' THEN 'PROTOCOL MILESTONE'
            ELSE 'DISPOSITION EVENT' END AS dscat,
        {_to_iso_sql("dsdtcol", "dstmcol")} AS dsdtc, {_to_iso_sql("it_dsstdat")} AS dsstdtc,
        {normalise_sql("instance")} AS name, try_cast(regexp_extract(name, '^WEEK ?(\d+)', 1) AS HUGEINT) AS week
    FROM {forms_table}),
ranked AS (
    SELECT *, row_number() OVER so_far::INT AS dsseq, {parse_date_sql("dsstdtc")} AS day,
        min(CASE WHEN dsdecod = 'RANDOMIZED' THEN {parse_date_sql("dsstdtc")} END) OVER subject AS origin,
        CASE WHEN name LIKE 'SCREENING%' THEN 0 WHEN name = 'BASELINE' THEN 1
            WHEN week IS NOT NULL THEN 1 + dense_rank() OVER (PARTITION BY usubjid ORDER BY week NULLS LAST)
            WHEN name LIKE 'UNSCHEDULED%' THEN 99 END AS fixed_number,
        CASE WHEN bool_and(name IS NOT NULL) OVER so_far THEN 1 + count(DISTINCT week) OVER subject END AS last_week,
        CASE WHEN week IS NOT NULL THEN 1 + dense_rank() OVER (PARTITION BY studyid ORDER BY week NULLS LAST)
            END::INT AS visitnum_study
    FROM mapped
    WINDOW subject AS (PARTITION BY usubjid), so_far AS (PARTITION BY usubjid ORDER BY dsstdtc NULLS LAST, record_id))
SELECT *, {study_day_sql("day", "origin")} AS dsstdy,
    coalesce(fixed_number, last_week + count(*) FILTER (name NOT LIKE 'SCREENING%') OVER so_far)::INT AS visitnum,
    coalesce(fixed_number, last_week + count(*) FILTER (fixed_number IS NULL) OVER so_far)::INT AS visitnum_other_only
FROM ranked WINDOW so_far AS (PARTITION BY usubjid ORDER BY dsseq)"""


DISPOSITION_DOMAIN = f"SELECT {_DOMAIN_COLUMNS_SQL} FROM ({tabulate_sql('ds_raw')})"

VISIT_NUMBERING = f"SELECT record_id, visitnum, visitnum_other_only, visitnum_study FROM ({tabulate_sql('ds_raw')})"

RAW_DATES_TO_ISO = f"""
SELECT record_id, {_to_iso_sql('dsdtcol', 'dstmcol')} AS dsdtc, {_to_iso_sql('it_dsstdat')} AS dsstdtc FROM ds_raw"""

RAW_RECORD_IDS = """
SELECT record_id, row_number() OVER (ORDER BY record_id) AS raw_id, 'ds_raw' AS raw_source, patnum AS patient_number
FROM ds_raw"""

_CSV_ROUND_TRIP_COLUMNS = ", ".join(
    f"nullif(nullif({name}, ''), 'NA') AS {name}" for name in FORM_COLUMNS
)
RAW_FORMS_CSV_EXCHANGE = f"SELECT record_id, {_CSV_ROUND_TRIP_COLUMNS} FROM ds_raw"


def _is_blank_sql(expr: str) -> str:
    return f"regexp_full_match(coalesce({expr}, ''), '{WHITE_SPACE}*')"


def _is_invalid_date_sql(date: str) -> str:
    month, day, year = (_number(date, "-", position) for position in (1, 2, 3))
    return f"""({date} <> '' AND (NOT {_matches_date_format_sql(date)} OR {date} NOT LIKE '%UN%'
        AND ({year} = 0 OR try_cast(printf('%04d-%d-%d', {year}, {month}, {day}) AS DATE) IS NULL)))"""


_NO_TERM = " AND ".join(
    f"({_is_blank_sql(name)} OR {name} = 'NA')"
    for name in ("it_dsterm", "it_dsdecod", "othersp")
)
RAW_FORM_VALIDATION = f"""
SELECT record_id, 'no_study' AS rule FROM ds_raw WHERE {_is_blank_sql("study")}
UNION ALL SELECT record_id, 'no_patient' FROM ds_raw WHERE {_is_blank_sql("patnum")}
UNION ALL SELECT record_id, 'no_term' FROM ds_raw WHERE {_NO_TERM}
UNION ALL SELECT record_id, 'bad_date' FROM ds_raw WHERE {_is_invalid_date_sql("dsdtcol")} OR {_is_invalid_date_sql("it_dsstdat")}
UNION ALL SELECT record_id, 'bad_time' FROM ds_raw WHERE dstmcol <> '' AND NOT {_matches_time_format_sql("dstmcol")}
UNION ALL SELECT record_id, 'repeat' FROM ds_raw QUALIFY record_id > min(record_id) OVER (PARTITION BY {_FORM_COLUMNS_SQL})"""

_TERM_LOOKUP_CTES = f"""spellings AS (
    SELECT *, term_value AS spelling, 1 AS strength FROM study_ct
    UNION ALL SELECT *, collected_value, 2 FROM study_ct
    UNION ALL SELECT *, unnest(string_split(term_synonyms, ';')), 3 FROM study_ct),
codelist AS (
    SELECT *, {normalise_sql("spelling")} AS wording, ['term', 'collected', 'synonym'][strength] AS matched_on
    FROM spellings WHERE codelist_code = 'C66727' AND wording <> ''),
collected AS (SELECT *, nullif({normalise_sql("it_dsdecod")}, '') AS raw_term FROM ds_raw)"""

CODELIST_MAPPING = f"""
WITH {_TERM_LOOKUP_CTES}
SELECT record_id, coalesce(term_value, raw_term) AS dsdecod, term_code, matched_on
FROM collected LEFT JOIN codelist ON raw_term = wording
QUALIFY row_number() OVER (PARTITION BY record_id ORDER BY strength, term_code, term_value) = 1"""

CODELIST_COVERAGE = f"""
WITH {_TERM_LOOKUP_CTES},
counted AS (
    SELECT study, raw_term, count(*) AS n_records, count(DISTINCT nullif(patnum, '')) AS n_subjects,
        count(DISTINCT it_dsdecod) AS n_spellings
    FROM collected WHERE raw_term IS NOT NULL GROUP BY ALL)
SELECT study, raw_term,
    CASE WHEN raw_term IN (SELECT wording FROM codelist WHERE strength = 1) THEN 'standard'
        WHEN raw_term IN (SELECT wording FROM codelist) THEN 'mappable'
        WHEN raw_term IN (SELECT {normalise_sql("term_value")} FROM study_ct) THEN 'other_codelist'
        ELSE 'unknown' END AS status,
    n_records, n_subjects, n_spellings
FROM counted"""

# DuckDB computes Levenshtein distance on bytes, so each pair is first re-encoded with a single-byte code for each
# character in the key and one shared code for all other characters.
CODELIST_SUGGESTIONS = f"""
WITH {_TERM_LOOKUP_CTES},
unmatched AS (
    SELECT raw_term, count(*) AS n_records FROM collected
    WHERE raw_term IS NOT NULL AND raw_term NOT IN (SELECT wording FROM codelist) GROUP BY ALL),
measured AS (
    SELECT raw_term, wording AS nearest_key, term_value AS suggested_term, levenshtein(
        array_to_string([chr(1 + instr(wording, letter)::INT) FOR letter IN string_split(raw_term, '')], ''),
        array_to_string([chr(1 + instr(wording, letter)::INT) FOR letter IN string_split(wording, '')], '')
    )::INT AS distance
    FROM unmatched JOIN codelist ON abs(length(raw_term) - length(wording)) <= 3)
SELECT raw_term, n_records, nearest_key, suggested_term, distance
FROM unmatched LEFT JOIN (FROM measured WHERE distance <= 3) USING (raw_term)
QUALIFY row_number() OVER (PARTITION BY raw_term ORDER BY distance, nearest_key, suggested_term) = 1"""

RAW_EDITS_UPSERT = f"""
WITH deciding AS (
    FROM ds_edits QUALIFY row_number() OVER (PARTITION BY record_id ORDER BY edited_at DESC, edit_id DESC) = 1)
SELECT record_id, {_FORM_COLUMNS_SQL}, edit_id AS last_edit_id FROM deciding WHERE edit_type <> 'delete'
UNION ALL SELECT record_id, {_FORM_COLUMNS_SQL}, NULL FROM ds_raw WHERE record_id NOT IN (SELECT record_id FROM ds_edits)"""

_VERSIONS = f"""edited AS ({RAW_EDITS_UPSERT}),
earlier AS (SELECT record_id, {_DOMAIN_COLUMNS_SQL} FROM ({tabulate_sql("ds_raw")})),
later AS (SELECT record_id, {_DOMAIN_COLUMNS_SQL} FROM ({tabulate_sql("edited")}))"""

DISPOSITION_INCREMENTAL_REFRESH = f"""
WITH {_VERSIONS},
touched AS (
    SELECT usubjid AS subject FROM (FROM earlier UNION ALL FROM later)
    WHERE record_id IN (SELECT record_id FROM ds_edits))
SELECT *, EXISTS (FROM touched WHERE subject IS NOT DISTINCT FROM usubjid) AS refreshed FROM later"""

_CHANGED_VALUES = " UNION ALL ".join(
    f"""SELECT record_id, '{name}', 'changed', earlier.{name}::VARCHAR, later.{name}::VARCHAR
    FROM earlier JOIN later USING (record_id) WHERE earlier.{name} IS DISTINCT FROM later.{name}"""
    for name in DOMAIN_COLUMNS
)
DISPOSITION_VERSION_COMPARE = f"""
WITH {_VERSIONS}
SELECT record_id, NULL::VARCHAR AS variable, 'added' AS change, NULL::VARCHAR AS old_value, NULL::VARCHAR AS new_value
FROM later ANTI JOIN earlier USING (record_id)
UNION ALL SELECT record_id, NULL, 'removed', NULL, NULL FROM earlier ANTI JOIN later USING (record_id)
UNION ALL {_CHANGED_VALUES}"""

_CHANGED_FIELDS = ", ".join(
    f"CASE WHEN {name} IS DISTINCT FROM lag({name}) OVER history THEN '{name}' END"
    for name in FORM_COLUMNS
)
RAW_FORM_HISTORY = f"""
WITH versions AS (
    SELECT record_id, edit_id, edit_type, edited_at AS valid_from, {_FORM_COLUMNS_SQL} FROM ds_edits
    UNION SELECT record_id, NULL, 'original', loaded_at, {_FORM_COLUMNS_SQL} FROM ds_raw)
SELECT record_id, row_number() OVER history::INT AS version, edit_id, edit_type, valid_from,
    lead(valid_from) OVER history AS valid_to, valid_to IS NULL AND edit_type <> 'delete' AS is_current,
    CASE WHEN version > 1 THEN concat_ws(',', {_CHANGED_FIELDS}) END AS changed_columns
FROM versions WINDOW history AS (PARTITION BY record_id ORDER BY edit_id IS NOT NULL, valid_from, edit_id)"""


def _standard_term_sql(codelist: str) -> str:
    return f"""(SELECT first(term_value ORDER BY strength, term_code, term_value) FROM spellings
        WHERE codelist_code = '{codelist}' AND {normalise_sql("spelling")} = collected)"""


MAPPING_SPEC_TABULATION = rf"""
WITH spellings AS (
    SELECT *, term_value AS spelling, 1 AS strength FROM study_ct UNION ALL SELECT *, collected_value, 2 FROM study_ct
    UNION ALL SELECT *, unnest(string_split(term_synonyms, ';')), 3 FROM study_ct),
reordered AS (
    SELECT *, row_number() OVER (ORDER BY loaded_at, {_FORM_COLUMNS_SQL}) AS raw_id,
        nullif({normalise_sql("it_dsdecod")}, '') AS collected,
        regexp_replace(it_dsstdat, '^(\w+)-(\w+)-', '\2-\1-') AS day_first,
        regexp_replace(it_dsstdat, '^(\w+)/(\w+)/(\w+)$', '\2-\3-\1') AS year_first
    FROM ds_raw),
fitted AS (
    SELECT *, CASE WHEN {_matches_date_format_sql("it_dsstdat")} THEN 'm-d-y' WHEN {_matches_date_format_sql("day_first")} THEN 'd-m-y'
            WHEN {_matches_date_format_sql("year_first")} THEN 'y/m/d' END AS layout,
        CASE layout WHEN 'm-d-y' THEN it_dsstdat WHEN 'd-m-y' THEN day_first WHEN 'y/m/d' THEN year_first END AS typed
    FROM reordered)
SELECT raw_id, study AS studyid, 'DS' AS domain, '01-' || patnum AS usubjid, {_standard_term_sql("C66727")} AS reason,
    {_standard_term_sql("L2001")} AS milestone, {_to_iso_sql("typed")} AS dsstdtc, layout,
    instance, it_dsterm, othersp, dsdtcol, dstmcol, loaded_at
FROM fitted"""
