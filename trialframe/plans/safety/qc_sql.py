"""Independent DuckDB SQL implementations of the safety outputs, used for QC."""

from trialframe.plans.qc_sql import (
    SAFETY_SET,
    WALD_LIMITS,
    WALD_SE,
    age_group_sql,
    parse_date_only_sql,
    parse_date_sql,
)
from trialframe.plans.subjects.qc_sql import SUBJECT_LEVEL_DATASET

GRADED_EVENTS = """graded AS (
    SELECT studyid, trt01a, list_position(['MILD', 'MODERATE', 'SEVERE'], aesev)::INT AS level,
        CASE WHEN level IS NOT NULL THEN aesev END AS aesev
    FROM adae WHERE trtemfl = 'Y' AND trt01a IS NOT NULL AND adae.aesev IS NOT NULL AND aedecod IS NOT NULL)"""

AE_SEVERITY_DISTRIBUTION = f"""
WITH {GRADED_EVENTS},
counted AS (SELECT trt01a, aesev, level, count(*) AS count FROM graded GROUP BY ALL)
SELECT trt01a, aesev, count, count / sum(count) OVER (PARTITION BY trt01a) AS percent, level,
    (sum(count) OVER bar - count)::BIGINT AS ymin, sum(count) OVER bar::BIGINT AS ymax,
    ['#F8766D', '#00BA38', '#619CFF'][level] AS fill
FROM counted WINDOW bar AS (PARTITION BY trt01a ORDER BY level DESC NULLS FIRST)"""

_REPORTED = "reported AS (FROM adae WHERE usubjid IS NOT NULL AND trt01a IS NOT NULL)"

TOP_AE_FOREST_DATA = f"""
WITH {_REPORTED},
counts AS (
    SELECT trt01a, aedecod, count(DISTINCT usubjid) AS n,
        (SELECT count(DISTINCT usubjid) FROM reported r WHERE r.trt01a = e.trt01a) AS total_n
    FROM reported e WHERE trtemfl = 'Y' AND aedecod IS NOT NULL GROUP BY trt01a, aedecod),
leaders AS (SELECT aedecod, sum(n) AS total FROM counts GROUP BY aedecod ORDER BY total DESC, aedecod LIMIT 10)
SELECT trt01a, aedecod, n, total_n, n / total_n AS proportion, {WALD_SE} AS se, {WALD_LIMITS},
    dense_rank() OVER (ORDER BY total, aedecod)::INT AS position, printf('%.0f%%', proportion * 100) AS label,
    (SELECT count(DISTINCT usubjid) FROM adae) AS overall_n, proportion BETWEEN 0.1 AND 0.3 AS in_view
FROM counts JOIN leaders USING (aedecod)"""

TOP_TERMS_PER_STUDY = f"""
WITH {_REPORTED},
counts AS (
    SELECT studyid, aedecod, count(DISTINCT row(usubjid, trt01a)) AS n,
        (SELECT count(DISTINCT row(usubjid, trt01a)) FROM reported r
            WHERE r.studyid IS NOT DISTINCT FROM e.studyid) AS total_n
    FROM reported e WHERE trtemfl = 'Y' AND aedecod IS NOT NULL GROUP BY studyid, aedecod)
SELECT studyid, row_number() OVER (PARTITION BY studyid ORDER BY n DESC, aedecod)::INT AS position, aedecod, n, total_n,
    n / total_n AS proportion
FROM counts QUALIFY position <= 10"""

_LINES = """lines AS (
    SELECT 0 AS level, NULL AS aesoc, NULL AS aedecod, trt01a, usubjid FROM emergent
    UNION SELECT 1, aesoc, NULL, trt01a, usubjid FROM emergent
    UNION SELECT 2, aesoc, aedecod, trt01a, usubjid FROM emergent)"""

TEAE_SUMMARY = f"""
WITH {SAFETY_SET}, {_LINES}
SELECT *, n / total_n AS proportion FROM (
    SELECT level, aesoc, aedecod, trt01a, false AS is_total, count(*) AS n, total_n
    FROM lines JOIN arms USING (trt01a) GROUP BY ALL
    UNION ALL SELECT level, aesoc, aedecod, 'Total', true, count(*), (SELECT count(*) FROM population)
    FROM lines GROUP BY level, aesoc, aedecod)"""


def _format_cell_sql(predicate: str) -> str:
    n = f"count(usubjid) FILTER ({predicate})"
    total_n = f"(SELECT greatest(count(*), 1) FROM population WHERE {predicate})"
    return f"printf('%d (%.1f%%)', {n}, round_even(1000 * {n} / {total_n}, 0) / 10)"


_CELLS = ", ".join(
    _format_cell_sql(f"trt01a = '{arm}'") + f" AS {arm.lower().replace(' ', '_')}"
    for arm in ("Placebo", "Low Dose", "High Dose", "Comparator")
)
TEAE_SUMMARY_REPORT = f"""
WITH {SAFETY_SET}, {_LINES},
cells AS (
    SELECT level, aesoc, aedecod, count(usubjid) AS n, {_CELLS}, {_format_cell_sql("true")} AS total,
        max(count(usubjid)) OVER (PARTITION BY level = 0, aesoc) AS class_n
    FROM (FROM lines UNION ALL BY NAME SELECT 0 AS level) GROUP BY level, aesoc, aedecod)
SELECT row_number() OVER (ORDER BY level > 0, class_n DESC, aesoc, level, n DESC, aedecod)::INT AS position,
    level, aesoc, aedecod,
    CASE level WHEN 0 THEN 'Any treatment-emergent adverse event' WHEN 1 THEN coalesce(aesoc, 'Not classified')
        ELSE '  ' || coalesce(aedecod, 'Not coded') END AS label,
    placebo, low_dose, high_dose, comparator, total
FROM cells"""

AE_OVERVIEW = f"""
WITH {SAFETY_SET},
lines AS (SELECT *, unnest(['any', 'serious', 'severe']) AS category FROM population),
kinds AS (
    SELECT DISTINCT usubjid, aeseq, true AS occurred,
        unnest(['any', CASE WHEN aeser = 'Y' THEN 'serious' END, CASE WHEN aesev = 'SEVERE' THEN 'severe' END])
            AS category
    FROM emergent)
SELECT studyid, trt01a, category, count(DISTINCT usubjid) FILTER (occurred) AS n, count(occurred) AS n_events,
    count(DISTINCT usubjid) AS total_n, n / total_n AS proportion
FROM lines LEFT JOIN kinds USING (usubjid, category) GROUP BY studyid, trt01a, category"""

AE_WORST_SEVERITY = f"""
WITH {SAFETY_SET},
worst AS (
    SELECT trt01a, aedecod, usubjid, max(list_position(['MILD', 'MODERATE', 'SEVERE'], aesev)) AS grade
    FROM emergent WHERE aedecod IS NOT NULL GROUP BY ALL)
SELECT trt01a, aedecod, count(*) FILTER (grade = 1) AS n_mild, count(*) FILTER (grade = 2) AS n_moderate,
    count(*) FILTER (grade = 3) AS n_severe, count(*) - count(grade) AS n_ungraded, total_n
FROM worst JOIN arms USING (trt01a) GROUP BY trt01a, aedecod, total_n"""

AE_INCIDENCE_BY_SUBGROUP = f"""
WITH {SAFETY_SET},
members AS (
    SELECT *, count(*) OVER (PARTITION BY factor, subgroup, trt01a) AS total_n FROM (
        SELECT usubjid, trt01a, 'age' AS factor, {age_group_sql("age")} AS subgroup FROM population
        UNION ALL SELECT usubjid, trt01a, 'sex', sex FROM population))
SELECT *, n / total_n AS proportion, {WALD_LIMITS} FROM (
    SELECT factor, subgroup, trt01a, aedecod, count(DISTINCT usubjid) AS n, total_n
    FROM members JOIN emergent USING (usubjid, trt01a) WHERE aedecod IS NOT NULL GROUP BY ALL)"""

SERIOUS_AE_LISTING = f"""
WITH {SAFETY_SET}
SELECT studyid,
    row_number() OVER (PARTITION BY studyid ORDER BY trt01a, usubjid, astdt, aeseq, aedecod, aeterm, aesev) AS line,
    * EXCLUDE (studyid)
FROM (
    SELECT DISTINCT studyid, trt01a, usubjid, siteid, age, sex, aeseq, astdt, aedecod, aeterm, aesev
    FROM emergent WHERE aeser = 'Y')"""

_SUBJECT_TERMS = "holdings AS (SELECT DISTINCT studyid, trt01a, usubjid, aedecod FROM emergent WHERE aedecod IS NOT NULL)"

AE_RISK_DIFFERENCE = f"""
WITH {SAFETY_SET}, {_SUBJECT_TERMS},
counts AS (
    SELECT a.trt01a, aedecod, count(*) FILTER (h.trt01a = a.trt01a) AS n, total_n, count(*) - n AS control_n,
        (SELECT total_n FROM arms WHERE trt01a = 'Placebo') AS control_total_n
    FROM arms a JOIN holdings h ON h.trt01a IN (a.trt01a, 'Placebo')
    WHERE a.trt01a <> 'Placebo' GROUP BY a.trt01a, aedecod, total_n)
SELECT * EXCLUDE (p, q), p - q AS difference, sqrt(p * (1 - p) / total_n + q * (1 - q) / control_total_n) AS se,
    greatest(-1, difference - 1.96 * se) AS lower, least(1, difference + 1.96 * se) AS upper
FROM (SELECT *, n / total_n AS p, control_n / control_total_n AS q FROM counts) WHERE control_total_n > 0"""

AE_POOLED_RISK_RATIO = f"""
WITH {SAFETY_SET}, {_SUBJECT_TERMS},
designs AS (
    SELECT studyid, trt01a AS arm, count(*)::DOUBLE AS s,
        sum(count(*) FILTER (trt01a = 'Placebo')) OVER (PARTITION BY studyid)::DOUBLE AS t
    FROM population GROUP BY studyid, trt01a),
strata AS (
    SELECT studyid, arm, aedecod, s, t, count(*) FILTER (trt01a = arm) AS a, count(*) FILTER (trt01a <> arm) AS c
    FROM designs JOIN holdings USING (studyid)
    WHERE arm <> 'Placebo' AND t > 0 AND trt01a IN (arm, 'Placebo') GROUP BY ALL),
pooled AS (
    SELECT arm, aedecod, count(*) AS n_studies, sum(a)::BIGINT AS n, sum(c)::BIGINT AS control_n,
        nullif(sum(a * t / (s + t)), 0) AS above, nullif(sum(c * s / (s + t)), 0) AS below,
        exp(1.96 * sqrt(sum((s * t * (a + c) - a * c * (s + t)) / (s + t) ** 2) / (above * below))) AS factor
    FROM strata GROUP BY arm, aedecod)
SELECT arm AS trt01a, aedecod, n_studies, n, control_n, above / below AS risk_ratio, risk_ratio / factor AS lower,
    risk_ratio * factor AS upper
FROM pooled"""

# Estimate the between-study variance by bisection, one bit per iteration starting from the most significant.
AE_RANDOM_EFFECTS_INCIDENCE = f"""
WITH RECURSIVE {SAFETY_SET},
sizes AS (SELECT studyid, trt01a, count(*) AS size FROM population WHERE studyid IS NOT NULL GROUP BY ALL),
counts AS (
    SELECT studyid, trt01a, aesoc, count(DISTINCT usubjid) AS n
    FROM emergent WHERE studyid IS NOT NULL AND aesoc IS NOT NULL GROUP BY ALL),
studies AS MATERIALIZED (
    SELECT trt01a, aesoc, coalesce(n, 0) + 0.5 AS a, size + 1 - a AS b, ln(a / b) AS y, 1 / a + 1 / b AS v
    FROM (SELECT DISTINCT trt01a, aesoc FROM counts) JOIN sizes USING (trt01a)
    LEFT JOIN counts USING (studyid, trt01a, aesoc)),
bisection AS (
    SELECT DISTINCT trt01a, aesoc, 0::DOUBLE AS tau2, 12 AS digit FROM studies
    UNION ALL
    SELECT trt01a, aesoc,
        if(count(*) > 1 AND sum(w * y * y) - sum(w * y) ** 2 / sum(w) > count(*) - 1, tau2 + 2 ** digit, tau2),
        digit - 1
    FROM (SELECT *, 1 / (v + tau2 + 2 ** digit) AS w FROM bisection JOIN studies USING (trt01a, aesoc))
    WHERE digit > -48 GROUP BY trt01a, aesoc, tau2, digit),
pooled AS (
    SELECT trt01a, aesoc, count(*) AS n_studies, tau2, sum(y / (v + tau2)) / sum(1 / (v + tau2)) AS m,
        1.96 / sqrt(sum(1 / (v + tau2))) AS margin
    FROM bisection JOIN studies USING (trt01a, aesoc) WHERE digit = -48 GROUP BY trt01a, aesoc, tau2)
SELECT trt01a, aesoc, n_studies, tau2, 1 / (1 + exp(-m)) AS proportion, 1 / (1 + exp(margin - m)) AS lower,
    1 / (1 + exp(-margin - m)) AS upper
FROM pooled"""

AE_TERM_PAIRS = f"""
WITH {SAFETY_SET}, {_SUBJECT_TERMS},
counted AS (SELECT usubjid, aedecod, count(*) OVER (PARTITION BY aedecod) AS n FROM holdings)
SELECT a.aedecod AS term_a, b.aedecod AS term_b, count(*) AS n_both, a.n AS n_a, b.n AS n_b,
    n_both * (SELECT count(*) FROM population) / (a.n * b.n) AS lift, n_both / (a.n + b.n - n_both) AS jaccard
FROM counted a JOIN counted b USING (usubjid) WHERE a.aedecod < b.aedecod
GROUP BY a.aedecod, b.aedecod, a.n, b.n HAVING n_both >= 5"""

AE_FREQUENT_TERM_SETS = f"""
WITH RECURSIVE {SAFETY_SET}, {_SUBJECT_TERMS},
everyone AS (SELECT *, count(*) OVER () AS size FROM population),
grown AS (
    SELECT usubjid, size, []::VARCHAR[] AS items FROM everyone
    UNION ALL
    SELECT usubjid, size, list_append(items, aedecod) FROM grown JOIN holdings USING (usubjid)
    WHERE len(items) = 0 OR aedecod > items[-1]
    QUALIFY count(*) OVER (PARTITION BY items, aedecod) >= greatest(5, size / 200))
SELECT list_aggregate(items, 'string_agg', ' | ') AS terms, len(items)::INT AS n_terms, count(*) AS n,
    n / size AS support
FROM grown WHERE len(items) > 0 GROUP BY items, size"""

_OCCURRENCE_ORDER = "ORDER BY astdt, aeseq, aesoc, aedecod"
AE_OCCURRENCE_FLAGS = f"""
WITH {SAFETY_SET}
SELECT * EXCLUDE trt01a, CASE row_number() OVER (PARTITION BY usubjid {_OCCURRENCE_ORDER}) WHEN 1 THEN 'Y' END AS aoccfl,
    CASE row_number() OVER (PARTITION BY usubjid, aesoc {_OCCURRENCE_ORDER}) WHEN 1 THEN 'Y' END AS aoccsfl,
    CASE row_number() OVER (PARTITION BY usubjid, aesoc, aedecod {_OCCURRENCE_ORDER}) WHEN 1 THEN 'Y' END AS aoccpfl, trt01a
FROM (SELECT DISTINCT usubjid, astdt, aeseq, aesoc, aedecod, trt01a FROM emergent)"""

AE_EPISODES = f"""
WITH latest AS (
    SELECT DISTINCT usubjid, aeseq, aedecod, aestdtc, aeendtc, aesev, aeser FROM sdtm_ae
    QUALIFY aeseq IS NULL OR 1 = row_number() OVER (PARTITION BY usubjid, aeseq
        ORDER BY loaded_at DESC, aedecod DESC, aestdtc DESC, aeendtc DESC, aesev DESC, aeser DESC)),
dated AS (
    SELECT *, {parse_date_sql("aestdtc")} AS onset, {parse_date_sql("aeendtc")} AS ended
    FROM latest WHERE usubjid <> '' AND aedecod <> '' AND onset IS NOT NULL),
covered AS (SELECT *, onset + unnest(range(greatest(ended - onset, 0) + 1))::INT AS day FROM dated),
runs AS (SELECT *, day - dense_rank() OVER (PARTITION BY usubjid, aedecod ORDER BY day)::INT AS run FROM covered)
SELECT usubjid, aedecod, row_number() OVER (PARTITION BY usubjid, aedecod ORDER BY run)::INT AS episode,
    min(day) AS start_date, max(day) AS end_date, count(DISTINCT day)::INT AS n_days,
    count(*) FILTER (day = onset) AS n_records,
    max(aesev) FILTER (aesev IN ('MILD', 'MODERATE', 'SEVERE')) AS worst_severity,
    count(*) FILTER (aeser = 'Y') > 0 AS serious
FROM runs GROUP BY usubjid, aedecod, run"""

_SUBJECT_KEY = "[coalesce(studyid, ''), coalesce(usubjid, '')] AS subject"
SDTM_TO_SAFETY_REPORT = f"""
WITH dm AS (SELECT {_SUBJECT_KEY}, age, arm FROM sdtm_dm QUALIFY record_id = min(record_id) OVER (PARTITION BY subject)),
alive AS (
    SELECT subject, max({parse_date_only_sql("text")}) AS last_alive FROM (
        SELECT {_SUBJECT_KEY}, vsdtc AS text FROM sdtm_vs WHERE vstestcd = 'PULSE' AND vsstresn IS NOT NULL
        UNION ALL SELECT {_SUBJECT_KEY}, aestdtc FROM sdtm_ae UNION ALL SELECT {_SUBJECT_KEY}, dsstdtc FROM sdtm_ds)
    GROUP BY subject),
population AS (
    SELECT subject, arm, trtsdtm[:10]::DATE AS first_day, trtedtm[:10]::DATE AS last_day, last_alive,
        CASE WHEN age < 18 THEN '<18' WHEN age <= 64 THEN '18-64' WHEN NOT isnan(age) THEN '>64' END AS agegr9
    FROM (SELECT {_SUBJECT_KEY}, * FROM ({SUBJECT_LEVEL_DATASET})) JOIN dm USING (subject) LEFT JOIN alive USING (subject)
    WHERE usubjid IS NOT NULL AND ittfl = 'Y' AND trtsdtm IS NOT NULL),
sized AS (
    SELECT *, count(*) OVER panel AS total_n,
        sum(if(last_alive >= first_day, last_alive - first_day + 1, 0)) OVER panel::BIGINT AS followup_days
    FROM population WINDOW panel AS (PARTITION BY agegr9, arm)),
cases AS (
    FROM (SELECT {_SUBJECT_KEY}, aedecod, {parse_date_sql("aestdtc")} AS onset FROM sdtm_ae) JOIN sized USING (subject)
    WHERE aedecod <> '' AND onset >= first_day AND coalesce(onset - last_day, 0) <= 30),
leaders AS (SELECT aedecod FROM cases GROUP BY aedecod ORDER BY count(DISTINCT subject) DESC, aedecod LIMIT 10)
SELECT *, n / total_n AS proportion, {WALD_LIMITS}, n / total_n BETWEEN 0.05 AND 0.25 AS in_view FROM (
    SELECT agegr9, arm, aedecod, count(DISTINCT subject) AS n, total_n, followup_days
    FROM cases SEMI JOIN leaders USING (aedecod) GROUP BY ALL)"""
