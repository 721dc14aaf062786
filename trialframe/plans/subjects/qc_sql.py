"""Independent DuckDB SQL implementations of the subject outputs, used for QC."""

from trialframe.plans.qc_sql import (
    DOSES,
    HAS_RESULT,
    IS_EXIT,
    TIMED_EXPOSURE,
    age_group_sql,
    parse_date_only_sql,
    parse_date_sql,
)
from trialframe.plans.tabulation.qc_sql import DISPOSITION_DOMAIN
from trialframe.sources.schemas import DOMAIN_TABLES

# Null-safe join key: null and empty values are treated as equal.
_SUBJECT_KEY = "[coalesce(studyid, ''), coalesce(usubjid, '')] AS subject"


def _contacts_sql(disposition_table: str = "sdtm_ds") -> str:
    return f"""contacts AS (
    SELECT studyid, usubjid, vsdtc AS text, vsseq AS seq, 'VS' AS source, 1 AS place FROM sdtm_vs WHERE {HAS_RESULT}
    UNION ALL SELECT studyid, usubjid, aestdtc, aeseq, 'AE', 2 FROM sdtm_ae
    UNION ALL SELECT studyid, usubjid, dsstdtc, dsseq, 'DS', 3 FROM {disposition_table})"""


def _subject_level_sql(
    disposition_table: str = "sdtm_ds", lenient: bool = False
) -> str:
    return f"""
WITH {TIMED_EXPOSURE}, {_contacts_sql(disposition_table)},
enrolled AS (SELECT {_SUBJECT_KEY}, * FROM sdtm_dm QUALIFY record_id = min(record_id) OVER (PARTITION BY subject)),
dosing AS (
    SELECT {_SUBJECT_KEY}, min(exstdtm) AS trtsdtm, first(exsttmf ORDER BY exstdtm, exseq NULLS LAST, exstdtc) AS trtstmf,
        CASE WHEN {lenient} OR count(exendtm) = count(*) THEN max(exendtm) END AS trtedtm
    FROM timed_exposure WHERE valid_dose GROUP BY subject),
alive AS (SELECT {_SUBJECT_KEY}, max({parse_date_only_sql("text")}) AS untimed, max({parse_date_sql("text")}) AS timed FROM contacts GROUP BY 1)
SELECT subject, nullif(studyid, '') AS studyid, nullif(usubjid, '') AS usubjid, {age_group_sql("age")} AS agegr9,
    {age_group_sql("age", ("1", "2", "3"))} AS agegr9n, trtsdtm, trtstmf,
    CASE WHEN if({lenient}, upper(arm), arm) NOT IN ('', 'SCREEN FAILURE') THEN 'Y' ELSE 'N' END AS ittfl, trtedtm,
    if({lenient}, greatest(timed, trtedtm[:10]::DATE), untimed) AS lstavldt
FROM enrolled LEFT JOIN dosing USING (subject) LEFT JOIN alive USING (subject)"""


SUBJECT_LEVEL_DATASET = f"SELECT * EXCLUDE (subject) FROM ({_subject_level_sql()})"

RAW_TO_SUBJECT_LEVEL = f"""
WITH pooled AS (FROM sdtm_ds UNION ALL BY NAME FROM ({DISPOSITION_DOMAIN})),
randomized AS (SELECT {_SUBJECT_KEY}, min({parse_date_sql("dsstdtc")}) AS randdt FROM pooled WHERE dsdecod = 'RANDOMIZED' GROUP BY 1)
SELECT * EXCLUDE (subject) FROM ({_subject_level_sql("pooled")}) LEFT JOIN randomized USING (subject)"""

_LOAD_TIMES = " UNION ALL ".join(
    f"SELECT {_SUBJECT_KEY}, loaded_at FROM {table}" for table in DOMAIN_TABLES
)
SUBJECT_LEVEL_INCREMENTAL_REFRESH = f"""
SELECT * EXCLUDE (subject) FROM ({_subject_level_sql()})
JOIN (SELECT subject, max(loaded_at) AS last_loaded_at FROM ({_LOAD_TIMES}) GROUP BY subject) USING (subject)"""

_RULE_CHANGES = " UNION ALL ".join(
    f"""SELECT s.studyid, s.usubjid, '{name}' AS variable, s.{name}::VARCHAR AS strict_value,
        l.{name}::VARCHAR AS lenient_value
    FROM strictly s JOIN leniently l USING (subject) WHERE s.{name} IS DISTINCT FROM l.{name}"""
    for name in ("ittfl", "trtedtm", "lstavldt")
)
SUBJECT_LEVEL_RULE_IMPACT = f"""
WITH strictly AS ({_subject_level_sql()}), leniently AS ({_subject_level_sql(lenient=True)}) {_RULE_CHANGES}"""

SUBJECT_TIMELINE = f"""
WITH records AS (
    SELECT usubjid, {parse_date_sql("vsdtc")} AS event_date, vsseq AS seq, 'VS' AS source, 1 AS place FROM sdtm_vs
    UNION SELECT usubjid, {parse_date_sql("aestdtc")}, aeseq, 'AE', 2 FROM sdtm_ae
    UNION SELECT usubjid, {parse_date_sql("dsstdtc")}, dsseq, 'DS', 3 FROM sdtm_ds
    UNION SELECT usubjid, {parse_date_sql("exstdtc")}, exseq, 'EX', 4 FROM sdtm_ex)
SELECT usubjid, row_number() OVER history AS position, event_date, source, seq,
    (event_date - lag(event_date) OVER history)::INT AS days_since_previous
FROM records WHERE usubjid <> '' AND event_date IS NOT NULL
WINDOW history AS (PARTITION BY usubjid ORDER BY event_date, place, seq NULLS LAST)"""

LAST_KNOWN_ALIVE_TRACED = f"""
WITH {DOSES}, {_contacts_sql()},
candidates AS (
    SELECT usubjid, {parse_date_sql("text")} AS lstavldt, seq, source, place FROM contacts
    UNION ALL SELECT usubjid, dose_end, 0, 'TRT', 4 FROM doses)
SELECT usubjid, lstavldt, source, seq
FROM sdtm_dm LEFT JOIN (FROM candidates WHERE lstavldt IS NOT NULL) USING (usubjid) WHERE usubjid <> ''
QUALIFY row_number() OVER (PARTITION BY usubjid ORDER BY lstavldt DESC, seq DESC NULLS FIRST, place DESC) = 1"""

ANALYSIS_POPULATIONS = f"""
WITH {DOSES},
subjects AS (
    SELECT usubjid, first(nullif(studyid, '') ORDER BY record_id) AS studyid, first(arm ORDER BY record_id) AS planned,
        count(DISTINCT row(age, nullif(sex, ''), nullif(arm, ''))) AS versions
    FROM sdtm_dm WHERE usubjid <> '' GROUP BY usubjid)
SELECT studyid, count(*) AS n_subjects, count(*) FILTER (planned NOT IN ('', 'SCREEN FAILURE')) AS n_itt,
    count(*) FILTER (upper(planned) NOT IN ('', 'SCREEN FAILURE')) AS n_itt_any_case,
    count(*) FILTER (usubjid IN (SELECT usubjid FROM doses)) AS n_dosed, count(*) FILTER (versions > 1) AS n_conflicting
FROM subjects GROUP BY studyid"""

DEMOGRAPHICS_SUMMARY = """
SELECT grouping(studyid) = 1 AS pooled, studyid, trt01a, count(*) AS n,
    count(*) FILTER (sex = 'F') AS n_female, count(*) FILTER (sex = 'M') AS n_male,
    count(*) FILTER (age < 18) AS n_under_18, count(*) FILTER (age BETWEEN 18 AND 50) AS n_18_to_50,
    count(*) FILTER (age > 50) AS n_over_50, avg(age) AS age_mean, stddev_samp(age) AS age_sd,
    median(age) AS age_median, min(age) AS age_min, max(age) AS age_max
FROM (SELECT * REPLACE (CASE WHEN isfinite(age) THEN age END AS age) FROM adsl WHERE trt01a IS NOT NULL)
GROUP BY GROUPING SETS ((studyid, trt01a), (trt01a))"""

REPEAT_ENROLMENT_GROUPS = """
WITH RECURSIVE links AS (
    SELECT unnest([usubjid, prevsubj]) AS one, unnest([prevsubj, usubjid]) AS other
    FROM sdtm_dm WHERE usubjid <> '' AND prevsubj <> ''),
reached AS (
    SELECT usubjid AS origin, usubjid AS one FROM sdtm_dm WHERE usubjid <> ''
    UNION SELECT origin, other FROM reached JOIN links USING (one))
SELECT origin AS usubjid, min(one) AS person_id, count(DISTINCT one) AS n_enrolments,
    count(DISTINCT nullif(studyid, '')) AS n_studies
FROM reached JOIN sdtm_dm ON one = sdtm_dm.usubjid GROUP BY origin"""

DISPOSITION_SUMMARY = f"""
WITH exits AS (
    SELECT usubjid, first(dsdecod ORDER BY nullif(dsstdtc, ''), dsseq, dsdecod) FILTER ({IS_EXIT}) AS reason
    FROM sdtm_ds GROUP BY usubjid)
SELECT trt01a,
    CASE WHEN reason IS NULL THEN 'ONGOING' WHEN reason = 'COMPLETED' THEN reason ELSE 'DISCONTINUED' END AS status,
    reason, count(*) AS n, sum(count(*)) OVER (PARTITION BY trt01a)::BIGINT AS total_n, n / total_n AS proportion
FROM adsl JOIN exits USING (usubjid) WHERE trt01a IS NOT NULL GROUP BY trt01a, reason"""

ENROLMENT_BY_MONTH = f"""
WITH randomized AS (
    SELECT studyid, usubjid, date_trunc('month', min({parse_date_sql("dsstdtc")}))::DATE AS month_start
    FROM sdtm_ds WHERE studyid <> '' AND usubjid <> '' AND dsdecod = 'RANDOMIZED' GROUP BY studyid, usubjid),
calendar AS (
    SELECT studyid, unnest(generate_series(min(month_start), max(month_start), INTERVAL 1 MONTH))::DATE AS month_start
    FROM randomized GROUP BY studyid)
SELECT studyid, month_start, count(usubjid) AS n_randomized,
    sum(count(usubjid)) OVER (PARTITION BY studyid ORDER BY month_start)::BIGINT AS n_cumulative,
    n_cumulative / sum(count(usubjid)) OVER (PARTITION BY studyid) AS share
FROM calendar LEFT JOIN randomized USING (studyid, month_start) GROUP BY studyid, month_start"""

OVERALL_SURVIVAL = f"""
WITH {_contacts_sql()},
milestones AS (
    SELECT usubjid, min({parse_date_sql("dsstdtc")}) FILTER (dsdecod = 'RANDOMIZED') AS origin,
        min({parse_date_sql("dsstdtc")}) FILTER (dsdecod = 'DEATH') AS died
    FROM sdtm_ds GROUP BY usubjid),
alive AS (SELECT usubjid, max({parse_date_sql("text")}) AS seen FROM contacts GROUP BY usubjid),
daily AS (
    SELECT trt01a, greatest(coalesce(died, seen) - origin + 1, 1)::INT AS study_day,
        sum(count(*)) OVER (PARTITION BY trt01a ORDER BY study_day DESC)::BIGINT AS n_at_risk,
        count(died) AS n_deaths, count(*) - count(died) AS n_censored
    FROM adsl JOIN milestones USING (usubjid) JOIN alive USING (usubjid)
    WHERE trt01a IS NOT NULL AND origin IS NOT NULL GROUP BY trt01a, study_day)
SELECT *, product(1 - n_deaths / n_at_risk) OVER (PARTITION BY trt01a ORDER BY study_day) AS survival FROM daily"""
