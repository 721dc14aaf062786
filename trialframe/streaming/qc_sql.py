"""DuckDB SQL queries for the expected output of each streaming job once all input has been processed."""

from trialframe.plans.qc_sql import (
    DOSES,
    HAS_RESULT,
    IS_EXIT,
    SAFETY_SET,
    WALD_LIMITS,
    parse_date_only_sql,
    parse_date_sql,
    study_day_sql,
)
from trialframe.plans.safety.qc_sql import GRADED_EVENTS
from trialframe.plans.tabulation.qc_sql import CODELIST_MAPPING, tabulate_sql

STREAM_DISPOSITION_CODING = f"""
SELECT record_id, studyid, usubjid, dsterm, d.dsdecod, dscat, visit, dsdtc, dsstdtc,
    CASE WHEN matched_on IS NOT NULL THEN c.dsdecod END AS standard_term
FROM ({tabulate_sql("ds_raw")}) d JOIN ({CODELIST_MAPPING}) c USING (record_id)"""

STREAM_SUBJECT_STATUS = f"""
WITH subjects AS (
    SELECT usubjid, min(day) FILTER (dsdecod = 'RANDOMIZED') AS randdt, min(day) FILTER ({IS_EXIT}) AS exit_date,
        first(dsdecod ORDER BY day, dsdecod) FILTER ({IS_EXIT} AND day IS NOT NULL) AS reason
    FROM (SELECT *, {parse_date_sql("dsstdtc")} AS day FROM sdtm_ds) WHERE usubjid <> '' GROUP BY usubjid)
SELECT usubjid,
    CASE WHEN exit_date IS NOT NULL THEN 'OFF STUDY' WHEN randdt IS NOT NULL THEN 'ON STUDY'
        ELSE 'SCREENING' END AS status,
    randdt, exit_date, reason, {study_day_sql("exit_date", "randdt")} AS exit_day
FROM subjects"""

STREAM_LAST_KNOWN_ALIVE = f"""
WITH candidates AS (
    SELECT studyid, usubjid, 'VS' AS source, {parse_date_only_sql("vsdtc")} AS day FROM sdtm_vs WHERE {HAS_RESULT}
    UNION ALL SELECT studyid, usubjid, 'AE', {parse_date_only_sql("aestdtc")} FROM sdtm_ae
    UNION ALL SELECT studyid, usubjid, 'DS', {parse_date_only_sql("dsstdtc")} FROM sdtm_ds)
SELECT studyid, usubjid, max(day) FILTER (source = 'VS') AS last_vs, max(day) FILTER (source = 'AE') AS last_ae,
    max(day) FILTER (source = 'DS') AS last_ds, max(day) AS lstavldt
FROM candidates WHERE studyid <> '' AND usubjid <> '' AND day IS NOT NULL GROUP BY studyid, usubjid"""

STREAM_SEVERITY_DISTRIBUTION = f"""
WITH {GRADED_EVENTS}
SELECT studyid, trt01a, aesev, count(*) AS count,
    count(*) / sum(count(*)) OVER (PARTITION BY studyid, trt01a) AS percent
FROM graded GROUP BY studyid, trt01a, aesev"""

STREAM_AE_INCIDENCE = f"""
WITH {SAFETY_SET}
SELECT trt01a, aedecod, count(DISTINCT usubjid) AS n, total_n, n / total_n AS proportion, {WALD_LIMITS},
    min(loaded_at) AS first_loaded_at
FROM emergent JOIN arms USING (trt01a) WHERE aedecod IS NOT NULL GROUP BY trt01a, aedecod, total_n"""

STREAM_VITALS_INTAKE = f"""
SELECT nullif(studyid, '') AS studyid, date_trunc('week', loaded_at)::DATE AS week_start, count(*) AS n_rows,
    count(*) - count(vsstresn) AS n_no_result, count(*) - count(delay) AS n_undated,
    count(*) FILTER (delay > 30) AS n_late, max(delay)::INT AS max_lag_days
FROM (SELECT *, loaded_at::DATE - {parse_date_sql("vsdtc")} AS delay FROM sdtm_vs) GROUP BY 1, 2"""

STREAM_SERIOUS_AE_AFTER_DOSE = f"""
WITH {DOSES}
SELECT DISTINCT usubjid, aeseq, {parse_date_sql("aestdtc")} AS onset, exseq, dose_start, (onset - dose_start)::INT AS days_after
FROM sdtm_ae JOIN doses USING (usubjid) WHERE usubjid <> '' AND aeser = 'Y' AND days_after BETWEEN 0 AND 7"""
