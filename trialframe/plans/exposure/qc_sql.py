"""DuckDB SQL queries that independently derive the exposure results for quality control."""

from trialframe.plans.qc_sql import (
    DOSES,
    ONSETS,
    SAFETY_SET,
    TIMED_EXPOSURE,
    parse_date_sql,
    study_day_sql,
)

EXPOSURE_DATETIMES = f"""
WITH {TIMED_EXPOSURE}
SELECT studyid, usubjid, exseq, exstdtm, exsttmf, exendtm, exentmf, valid_dose FROM timed_exposure"""

TREATMENT_PERIOD = f"""
WITH {TIMED_EXPOSURE},
periods AS (
    SELECT usubjid, min(exstdtm) AS trtsdtm, first(exsttmf ORDER BY exstdtm, exseq NULLS LAST, exstdtc) AS trtstmf,
        max(exendtm) AS trtedtm, last(exentmf ORDER BY exendtm NULLS FIRST, exseq NULLS LAST, exendtc) AS trtetmf,
        count(exendtm) < count(*) AS open_ended
    FROM timed_exposure WHERE valid_dose AND usubjid <> '' GROUP BY usubjid)
SELECT *, nullif(greatest(trtedtm[:10]::DATE - trtsdtm[:10]::DATE + 1, 0), 0)::INT AS trtdurd FROM periods"""

_DOSE_DAYS = "dose_start + unnest(range(greatest(dose_end - dose_start, 0) + 1))::INT"

DOSING_EPISODES = f"""
WITH {DOSES},
covered AS (SELECT DISTINCT usubjid, {_DOSE_DAYS} AS day FROM doses WHERE usubjid <> ''),
runs AS (SELECT *, day - row_number() OVER (PARTITION BY usubjid ORDER BY day)::INT AS run FROM covered)
SELECT usubjid, row_number() OVER history::INT AS episode, min(day) AS start_date, max(day) AS end_date,
    count(*)::INT AS n_days, (min(day) - lag(max(day)) OVER history - 1)::INT AS gap_days
FROM runs GROUP BY usubjid, run WINDOW history AS (PARTITION BY usubjid ORDER BY run)"""

EXPOSURE_SUMMARY = f"""
WITH {DOSES},
counting AS (
    SELECT DISTINCT * FROM doses d WHERE usubjid <> '' AND NOT EXISTS (
        FROM sdtm_ex e
        WHERE e.usubjid = d.usubjid AND e.exseq IS NOT DISTINCT FROM d.exseq AND e.loaded_at > d.loaded_at))
SELECT usubjid, count(*) FILTER (day = dose_start) AS n_doses,
    count(*) FILTER (dose_end IS NULL OR dose_end < dose_start) AS n_open,
    min(day) AS first_date, max(day) AS last_date, count(DISTINCT day) AS days_dosed,
    sum(exdose) AS cumulative_dose, cumulative_dose / days_dosed AS mean_daily_dose
FROM (SELECT *, {_DOSE_DAYS} AS day FROM counting) GROUP BY usubjid"""

DERIVE_TREATMENT_EMERGENT = f"""
WITH {DOSES},
periods AS (
    SELECT usubjid, min(dose_start) AS trtsdt, CASE WHEN count(dose_end) = count(*) THEN max(dose_end) END AS trtedt
    FROM doses GROUP BY usubjid)
SELECT usubjid, aeseq, nullif(aedecod, '') AS aedecod, nullif(aesev, '') AS aesev, trt01a, trtsdt, trtedt,
    {parse_date_sql("aestdtc")} AS astdt, {study_day_sql("astdt", "trtsdt")} AS astdy,
    CASE WHEN astdt IS NULL THEN NULL WHEN astdt >= trtsdt AND (trtedt IS NULL OR astdt <= trtedt + 30) THEN 'Y'
        ELSE 'N' END AS trtemfl
FROM sdtm_ae LEFT JOIN adsl USING (usubjid) LEFT JOIN periods USING (usubjid) WHERE usubjid <> ''"""

DOSE_AT_AE_ONSET = f"""
WITH {ONSETS},
intervals AS (SELECT *, {parse_date_sql("exstdtc")} AS first_day, {parse_date_sql("exendtc")} AS last_day FROM sdtm_ex)
SELECT o.usubjid, aeseq, onset, exseq, exdose, (onset - first_day)::INT AS days_since_start
FROM onsets o LEFT JOIN intervals i
    ON o.usubjid = i.usubjid AND onset BETWEEN first_day AND coalesce(last_day, DATE '9999-12-31')
QUALIFY 1 = row_number() OVER (
    PARTITION BY o.usubjid, aeseq, onset ORDER BY first_day DESC, loaded_at DESC, exseq DESC, exdose DESC)"""

_DOSED = f"""{SAFETY_SET}, {DOSES},
dosed AS (
    SELECT usubjid, trt01a, min(dose_start) AS startdt, max(greatest(dose_start, dose_end)) AS last_date
    FROM population JOIN doses USING (usubjid) GROUP BY ALL)"""

TIME_TO_FIRST_AE = f"""
WITH {_DOSED},
firsts AS (
    SELECT *, (SELECT min(astdt) FROM emergent e WHERE e.usubjid = d.usubjid AND astdt >= startdt) AS onset
    FROM dosed d)
SELECT usubjid, trt01a, startdt, coalesce(onset, last_date) AS adt, (adt - startdt + 1)::INT AS n_days,
    onset IS NULL AS censored
FROM firsts"""

EXPOSURE_ADJUSTED_AE_RATES = f"""
WITH {_DOSED},
exposure AS (SELECT trt01a, sum(last_date - startdt + 1) / 365.25::DOUBLE AS subject_years FROM dosed GROUP BY trt01a)
SELECT trt01a, aedecod, count(DISTINCT row(usubjid, aeseq)) AS n_events, subject_years,
    100 * n_events / subject_years AS rate
FROM emergent JOIN exposure USING (trt01a)
WHERE aedecod IS NOT NULL AND usubjid IN (SELECT usubjid FROM dosed) GROUP BY trt01a, aedecod, subject_years"""

AE_CUMULATIVE_INCIDENCE = f"""
WITH daily AS (
    SELECT trt01a, n_days AS study_day,
        sum(count(*)) OVER (PARTITION BY trt01a ORDER BY n_days DESC)::BIGINT AS n_at_risk,
        count(*) FILTER (NOT censored) AS n_events, count(*) FILTER (censored) AS n_censored
    FROM ({TIME_TO_FIRST_AE}) GROUP BY trt01a, n_days)
SELECT *, 1 - product(1 - n_events / n_at_risk) OVER so_far AS incidence,
    (1 - incidence) * sqrt(sum(n_events / n_at_risk / greatest(n_at_risk - n_events, 1)) OVER so_far) AS se,
    greatest(0, incidence - 1.96 * se) AS lower, least(1, incidence + 1.96 * se) AS upper
FROM daily WINDOW so_far AS (PARTITION BY trt01a ORDER BY study_day)"""

IMPUTE_AE_ONSETS = rf"""
WITH {DOSES},
events AS (
    SELECT *, regexp_extract(aestdtc, '^\d{{4}}(-\d\d(-\d\d)?)?') AS known, known || '-01-01' AS padded,
        {parse_date_sql("padded")} AS earliest, regexp_extract(aeendtc, '^\d{{4}}(-\d\d(-\d\d)?)?') AS known_end,
        known_end || '-01-01' AS padded_end, {parse_date_sql("padded_end")} IS NULL AS endless
    FROM sdtm_ae WHERE usubjid <> '')
SELECT usubjid, aeseq, aestdtc, trtsdt,
    CASE WHEN known <> '' AND starts_with(trtsdt::VARCHAR, known)
        AND (endless OR known_end >= left(trtsdt::VARCHAR, length(known_end))) THEN trtsdt ELSE earliest END AS astdt,
    CASE WHEN earliest IS NULL THEN NULL WHEN length(known) = 4 THEN 'M' WHEN length(known) = 7 THEN 'D' END AS astdtf,
    {study_day_sql("astdt", "trtsdt")} AS astdy
FROM events LEFT JOIN (SELECT usubjid, min(dose_start) AS trtsdt FROM doses GROUP BY usubjid) USING (usubjid)"""
