"""SQL fragments shared by the quality-control queries of all jobs.

Trial results are double programmed: each is derived again independently and the two outputs are compared. The QC
derivation uses plain DuckDB SQL over the input tables and favours clarity over scalability.
"""

WHITE_SPACE = r"[\t-\r\x{85}\pZ]"


def normalise_sql(expr: str) -> str:
    return f"upper(trim(regexp_replace({expr}, '{WHITE_SPACE}+', ' ', 'g'), ' '))"


def parse_date_sql(expr: str) -> str:
    """Build SQL that parses the first ten characters as an ISO date, yielding NULL if they are not a valid date."""
    return rf"""CASE WHEN regexp_matches({expr}, '^\d{{4}}-\d\d-\d\d') AND {expr} >= '0001'
        THEN try_cast(left({expr}, 10) AS DATE) END"""


def parse_date_only_sql(expr: str) -> str:
    return f"CASE WHEN length({expr}) = 10 THEN {parse_date_sql(expr)} END"


def impute_time_sql(expr: str, hour: str, minute: str) -> str:
    """Build SQL that imputes a missing hour, minute and second. ``minute`` is also the default for seconds."""
    return rf"""CASE WHEN regexp_full_match({expr}, '.{{10}}(T\d\d(:\d\d(:\d\d)?)?)?') AND {parse_date_sql(expr)} IS NOT NULL
            AND {expr}[12:13] < '24' AND {expr}[15:16] < '60' AND {expr}[18:19] < '60'
        THEN {expr} || CASE length({expr}) WHEN 10 THEN 'T{hour}:{minute}:{minute}' WHEN 13 THEN ':{minute}:{minute}'
            WHEN 16 THEN ':{minute}' ELSE '' END END"""


def study_day_sql(date: str, reference_date: str) -> str:
    return f"({date} - {reference_date} + ({date} >= {reference_date})::INT)::INT"


def age_group_sql(
    age: str, labels: tuple[str, str, str] = ("'<18'", "'18-50'", "'>50'")
) -> str:
    low_label, mid_label, high_label = labels
    return f"""CASE WHEN isnan({age}) THEN NULL WHEN {age} < 18 THEN {low_label} WHEN {age} <= 50 THEN {mid_label}
        WHEN {age} > 50 THEN {high_label} END"""


IS_VALID_DOSE = (
    "(exdose > 0 AND NOT isnan(exdose) OR exdose = 0 AND contains(extrt, 'PLACEBO'))"
)
HAS_RESULT = "vsstresc <> '' AND vsstresn IS NOT NULL"
IS_EXIT = "dscat = 'DISPOSITION EVENT' AND dsdecod <> ''"

DOSES = f"""doses AS (
    SELECT *, {parse_date_sql("exstdtc")} AS dose_start, {parse_date_sql("exendtc")} AS dose_end
    FROM sdtm_ex WHERE {IS_VALID_DOSE} AND dose_start IS NOT NULL)"""

TIMED_EXPOSURE = f"""timed_exposure AS (
    SELECT *, {impute_time_sql("exstdtc", "00", "00")} AS exstdtm, {impute_time_sql("exendtc", "23", "59")} AS exendtm,
        CASE length(exstdtm) - length(exstdtc) WHEN 9 THEN 'H' WHEN 6 THEN 'M' END AS exsttmf,
        CASE length(exendtm) - length(exendtc) WHEN 9 THEN 'H' WHEN 6 THEN 'M' WHEN 3 THEN 'S' END AS exentmf,
        coalesce({IS_VALID_DOSE}, false) AND exstdtm IS NOT NULL AS valid_dose
    FROM sdtm_ex)"""

ONSETS = f"""onsets AS (
    SELECT DISTINCT usubjid, aeseq, {parse_date_sql("aestdtc")} AS onset
    FROM sdtm_ae WHERE usubjid <> '' AND onset IS NOT NULL)"""

SAFETY_SET = """population AS (SELECT * FROM adsl WHERE trt01a IS NOT NULL),
arms AS (SELECT trt01a, count(*) AS total_n FROM population GROUP BY trt01a),
emergent AS (
    SELECT p.*, e.* EXCLUDE (usubjid, studyid, trt01a)
    FROM adae e JOIN population p ON e.usubjid = p.usubjid WHERE trtemfl = 'Y')"""

WALD_SE = "sqrt(n / total_n * (1 - n / total_n) / total_n)"
WALD_LIMITS = f"greatest(0, n / total_n - 1.96 * {WALD_SE}) AS lower, least(1, n / total_n + 1.96 * {WALD_SE}) AS upper"
