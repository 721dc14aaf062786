"""DuckDB SQL reference queries for independent QC of the vital-sign results."""

from trialframe.plans.curation.qc_sql import VITALS_LATEST_VERSION
from trialframe.plans.qc_sql import DOSES, ONSETS, parse_date_sql, study_day_sql
from trialframe.plans.tabulation.qc_sql import DISPOSITION_DOMAIN

_VALID_MEASUREMENT_FILTER = "vstestcd <> '' AND isfinite(vsstresn)"
_READINGS_CTE = f"""readings AS (
    SELECT *, vsstresn AS aval, {parse_date_sql("vsdtc")} AS adt
    FROM sdtm_vs WHERE usubjid <> '' AND {_VALID_MEASUREMENT_FILTER} AND adt IS NOT NULL)"""
_VISIT_VALUES_CTE = f"""latest AS (
    SELECT usubjid, vstestcd, visit, last(vsstresn ORDER BY loaded_at, vsstresn) AS aval
    FROM sdtm_vs WHERE {_VALID_MEASUREMENT_FILTER} AND visit <> '' GROUP BY ALL),
visit_values AS (
    SELECT *, max(CASE WHEN visit = 'BASELINE' THEN aval END) OVER (PARTITION BY usubjid, vstestcd) AS base
    FROM latest JOIN adsl USING (usubjid) WHERE trt01a IS NOT NULL)"""


def _snap_to_zero(expr: str) -> str:
    return f"CASE WHEN abs({expr}) < 1e-9 THEN 0 ELSE {expr} END"


VITALS_STUDY_DAYS = f"""
WITH origins AS (
    SELECT usubjid, min({parse_date_sql("dsstdtc")}) AS rfstdt FROM (FROM sdtm_ds UNION ALL BY NAME FROM ({DISPOSITION_DOMAIN}))
    WHERE dsdecod = 'RANDOMIZED' AND usubjid <> '' GROUP BY usubjid)
SELECT usubjid, vsseq, vsdtc, rfstdt, {study_day_sql(parse_date_sql("vsdtc"), "rfstdt")} AS vsdy
FROM sdtm_vs LEFT JOIN origins USING (usubjid)"""

VITALS_CHANGE_FROM_BASELINE = f"""
WITH {DOSES}, {_READINGS_CTE},
dosed AS (
    FROM readings LEFT JOIN (SELECT usubjid, min(dose_start) AS first_dose FROM doses GROUP BY 1) USING (usubjid)),
baselines AS (
    SELECT usubjid, vstestcd, last(aval ORDER BY adt, loaded_at, aval) AS base
    FROM dosed WHERE adt <= first_dose GROUP BY ALL)
SELECT usubjid, vstestcd, vsseq, adt, aval, base, CASE WHEN adt > first_dose THEN aval - base END AS chg,
    100 * chg / nullif(base, 0) AS pchg
FROM dosed LEFT JOIN baselines USING (usubjid, vstestcd)"""

VITALS_BEFORE_AE = f"""
WITH {ONSETS}, {_READINGS_CTE}
SELECT usubjid, aeseq, onset, vstestcd, adt AS reading_date, aval, (onset - adt)::INT AS days_before
FROM onsets JOIN readings USING (usubjid) WHERE adt <= onset
QUALIFY 1 = row_number() OVER (
    PARTITION BY usubjid, aeseq, onset, vstestcd ORDER BY adt DESC, loaded_at DESC, aval DESC)"""

VITALS_VISIT_SUMMARY = f"""
WITH {_VISIT_VALUES_CTE}
SELECT trt01a, vstestcd, visit, count(*) AS n, {_snap_to_zero("avg(aval)")} AS mean_value,
    {_snap_to_zero("stddev_samp(aval)")} AS sd_value, {_snap_to_zero("median(aval)")} AS median_value,
    {_snap_to_zero("min(aval)")} AS min_value, {_snap_to_zero("max(aval)")} AS max_value,
    count(base) AS n_change, {_snap_to_zero("avg(aval - base)")} AS mean_change
FROM visit_values GROUP BY trt01a, vstestcd, visit"""

VITALS_CARRIED_FORWARD = rf"""
WITH observed AS (
    SELECT *, coalesce(try_cast(visit[6:] AS INT), 0) AS source_week FROM sdtm_vs
    WHERE studyid <> '' AND usubjid <> '' AND {_VALID_MEASUREMENT_FILTER} AND regexp_full_match(visit, 'BASELINE|WEEK \d{{1,3}}'))
SELECT studyid, usubjid, vstestcd, week_number, vsstresn AS aval, source_week, source_week < week_number AS carried
FROM observed JOIN (SELECT DISTINCT studyid, source_week AS week_number FROM observed) USING (studyid)
WHERE source_week <= week_number
QUALIFY 1 = row_number() OVER (
    PARTITION BY studyid, usubjid, vstestcd, week_number ORDER BY source_week DESC, loaded_at DESC, vsstresn DESC)"""

VITALS_TREATMENT_EFFECT = f"""
WITH {_VISIT_VALUES_CTE},
centred AS (
    SELECT studyid, vstestcd, trt01a, base, aval - base AS change, base > min(base) OVER arm AS varies,
        base - avg(base) OVER arm AS x, aval - base - avg(aval - base) OVER arm AS y
    FROM visit_values WHERE visit = 'WEEK 12' AND base IS NOT NULL AND studyid IS NOT NULL
    WINDOW arm AS (PARTITION BY studyid, vstestcd, trt01a)),
slopes AS (
    SELECT studyid, vstestcd, count(*) AS n, n - count(DISTINCT trt01a) - 1 AS freedom, sum(x * x) AS sxx,
        sum(x * y) / sxx AS slope
    FROM centred GROUP BY studyid, vstestcd HAVING bool_or(varies) AND freedom > 0),
arms AS (
    SELECT studyid, vstestcd, trt01a, n, sxx, count(*) AS size, avg(base) AS mean_base,
        avg(change - slope * base) AS intercept,
        sum(sum((y - slope * x) ** 2)) OVER (PARTITION BY studyid, vstestcd) / freedom AS noise
    FROM centred JOIN slopes USING (studyid, vstestcd) GROUP BY studyid, vstestcd, trt01a, n, sxx, freedom)
SELECT studyid, vstestcd, a.trt01a, a.n, {_snap_to_zero("a.intercept - c.intercept")} AS estimate,
    {_snap_to_zero("sqrt(a.noise * (1 / a.size + 1 / c.size + (a.mean_base - c.mean_base) ** 2 / a.sxx))")} AS se
FROM arms a JOIN arms c USING (studyid, vstestcd) WHERE a.trt01a <> 'Placebo' AND c.trt01a = 'Placebo'"""

VITALS_SHIFT_TABLE = f"""
WITH ranges(vstestcd, low, high) AS (
    VALUES ('SYSBP', 90, 140), ('DIABP', 60, 90), ('PULSE', 60, 100), ('TEMP', 36, 37.5)),
shifts AS (
    SELECT usubjid, vstestcd,
        CASE WHEN base < low THEN 'LOW' WHEN base > high THEN 'HIGH' ELSE 'NORMAL' END AS at_baseline,
        ['NORMAL', 'LOW', 'HIGH', 'LOW AND HIGH'][1 + bool_or(aval < low)::INT + 2 * bool_or(aval > high)::INT]
            AS on_treatment
    FROM ({VITALS_CHANGE_FROM_BASELINE}) JOIN ranges USING (vstestcd) WHERE chg IS NOT NULL GROUP BY 1, 2, 3)
SELECT trt01a, vstestcd, at_baseline, on_treatment, count(*) AS n,
    sum(count(*)) OVER (PARTITION BY trt01a, vstestcd)::BIGINT AS total_n, n / total_n AS proportion
FROM shifts JOIN adsl USING (usubjid) WHERE trt01a IS NOT NULL GROUP BY 1, 2, 3, 4"""

VITALS_ANALYSIS_VISITS = f"""
WITH {DOSES}, {_READINGS_CTE},
timed AS (
    SELECT *, (adt - first_dose + 1)::INT AS ady,
        list_min([[abs(ady - 1 - 7 * planned), planned] FOR planned IN [2, 4, 8, 12, 16, 24, 36, 52]])[2] AS week_number
    FROM readings JOIN (SELECT usubjid, min(dose_start) AS first_dose FROM doses GROUP BY 1) USING (usubjid)
    WHERE adt > first_dose)
SELECT usubjid, vstestcd, week_number, visit, adt, ady, ady - 1 - 7 * week_number AS days_from_target, aval,
    count(*) OVER (PARTITION BY usubjid, vstestcd, week_number) AS n_readings
FROM timed
QUALIFY 1 = row_number() OVER (
    PARTITION BY usubjid, vstestcd, week_number
    ORDER BY abs(days_from_target), adt DESC, loaded_at DESC, aval DESC, visit DESC)"""

VITALS_OUTLIER_REVIEW = f"""
WITH readings AS (
    SELECT studyid, usubjid, vsseq, vstestcd, vsstresn AS aval, median(vsstresn) OVER series AS expected,
        count(*) OVER series AS n_readings
    FROM ({VITALS_LATEST_VERSION}) WHERE {_VALID_MEASUREMENT_FILTER} WINDOW series AS (PARTITION BY studyid, usubjid, vstestcd)),
scaled AS (
    SELECT *, 1.4826 * median(abs(aval - expected)) OVER (PARTITION BY vstestcd) AS spread
    FROM readings WHERE n_readings >= 3)
SELECT * EXCLUDE (n_readings), (aval - expected) / nullif(spread, 0) AS score, n_readings
FROM scaled WHERE abs(aval - expected) > 5 * spread"""
