"""Small input tables in which almost every row is an edge case.

All data is synthetic, and much of the text is deliberately malformed. Values are drawn from short lists, so ties,
duplicates and conflicts are common. The data is skewed: one subject accounts for about a third of the rows.
"""

import math
import random
from datetime import date, datetime, timedelta

STUDIES = ["S1"] * 8 + ["S2", "S2", "s/3 =x", "007", " ", "", None]
ARMS = ["Placebo"] * 4 + ["Low Dose"] * 3 + ["High Dose"] * 3 + ["Total", "", None]
TERMS = (
    ["RASH"] * 4
    + ["ITCH"] * 3
    + ["NAUSEA", "rash", "ÉCZEMA", "\U0001f912", "￮", "A | B", "", None]
)
TERMS += [f"TERM {i}" for i in range(6)]
NOTES = [
    "Rash",
    " rash ",
    "RASH",
    "rsh",
    "rasch",
    "rach",
    "r\U0001f912sh",
    "itchy rash",
    "itchy  rush",
    "a",
    "b",
    "NA",
]
NOTES += [
    'said "no", left\\',
    "two\nlines",
    "two\r\nlines\r",
    "#1",
    "long " * 300,
    "long " * 299 + "song",
    " ",
    "",
    None,
]
REASONS = ["Randomized"] * 5 + [
    " randomized\t",
    "Completed",
    "complete",
    "COMPLETD",
    "Dead",
    "déath",
    "deat",
    "Left",
]
REASONS += [
    "side   effect",
    "Side Efect x",
    "Mild",
    "ab",
    "x",
    "na",
    "NA",
    " ",
    "",
    None,
]
VISIT_NAMES = [
    "Screening 1",
    "screening",
    "Baseline",
    "Baseline 2",
    "Week 2",
    "week02",
    "WEEK 12 b",
    "Week 100",
    "Week",
]
VISIT_NAMES += [
    "Week ٣",
    "Unscheduled 4.1",
    "Retrieval",
    "Retrieval",
    "Safety Call",
    "",
]
VISITS = (
    ["BASELINE"] * 4
    + ["WEEK 12"] * 4
    + [
        "WEEK 2",
        "WEEK 02",
        "WEEK 0",
        "WEEK 1000",
        "WEEK 4\n",
        "week 4",
        "",
        None,
    ]
)
AGES = [
    17.0,
    17.9,
    18.0,
    25.0,
    33.0,
    50.0,
    50.5,
    61.0,
    61.0,
    74.0,
    88.0,
    -1.0,
    math.nan,
    math.inf,
    None,
]
RESULTS = [
    0.0,
    36.6,
    60.0,
    72.5,
    80.0,
    80.0,
    95.0,
    120.0,
    133.0,
    1200.0,
    -3.0,
    math.nan,
    math.inf,
    -math.inf,
    None,
]
EDGE_CASE_ISO_DATES = [
    "2022-07",
    "2022",
    "2023",
    "2022---02",
    "2022-13",
    "2021-02-30",
    "2021-02-30T10",
    "0000-01-01",
    "2022-7-1",
]
EDGE_CASE_ISO_DATES += [
    "07/02/2021",
    " 2022-06-30",
    "2022-06-30\n",
    "٢٠٢٢-06-30",
    "2020-02-29",
    "2022-03-13T02:30",
    "20220",
    " ",
    "",
    None,
]
ISO_TIMES = [""] * 12 + [
    "T00",
    "T00:00",
    "T00:00:00",
    "T08:30",
    "T23",
    "T23:59",
    "T23:59:59",
    "T25",
    "T10:00:60",
    "T",
    " x",
]
EDGE_CASE_COLLECTED_DATES = [
    "7-UN-2022",
    "UN-02-2022",
    "03-15-UNK",
    "UNK-UN-UNK",
    "UN-UN-2022",
    "02-30-2022",
    "1-1-0000",
    "13-01-2022",
]
EDGE_CASE_COLLECTED_DATES += [
    "00-10-2022",
    "6-32-2022",
    "un-02-2022",
    "6-1-22",
    " 6-1-2022",
    "6-1-2022\n",
    "2022-06-01",
    "NA",
    "",
    None,
]
COLLECTED_TIMES = [
    "9:05",
    "09:5",
    "23:59",
    "00:00",
    "UN:30",
    "8:UNK",
    "UN:UN",
    "24:00",
    "10:60",
    "10",
    " ",
    "",
    None,
    None,
    None,
]

TERMINOLOGY = [
    ("C66727", "T2", "COMPLETED", "Complete", "Done; Left;"),
    ("C66727", "T2", "COMPLETED", "Complete", "Done; Left;"),
    ("C66727", "T10", "DEATH", "Dead", "left; ;Completed"),
    ("C66727", "T3", "Side  Effect", None, "Dead;AE"),
    ("C66727", "T3", "ADVERSE EVENT", "", "ae"),
    ("L1", "T4", "RANDOMIZED", "x", None),
    ("L1", "T5", "MILD", "Complete", ""),
]


def make_edge_case_tables(seed):
    rng = random.Random(seed)
    choice = rng.choice
    patients = [str(i) for i in range(40)] + ["é", " ", ""]
    subjects = [f"01-{patient}" for patient in patients] + [""]
    study_by_subject = {subject: choice(STUDIES) for subject in [*subjects, None]}

    def random_date():
        return date(2022, 6, 1) + timedelta(
            choice([rng.randrange(45)] * 4 + [rng.randrange(-400, 400)])
        )

    def random_timestamp():
        return choice(
            [
                datetime(2022, 3, 13, 2, 30),
                datetime(2022, 7, 3, 23, 59, 59, 999999),
                datetime(2022, 7, 4),
                datetime(2022, 12, 31, 12),
                datetime(2023, 1, 1),
                datetime(2024, 2, 29, 8),
            ]
        )

    def random_iso_date():
        return (
            choice(EDGE_CASE_ISO_DATES)
            if rng.random() < 0.2
            else random_date().isoformat() + choice(ISO_TIMES)
        )

    def random_collected_date():
        dt = random_date()
        return choice(
            [
                choice(EDGE_CASE_COLLECTED_DATES),
                f"{dt:%m-%d-%Y}",
                f"{dt.month}-{dt.day}-{dt.year}",
            ]
        )

    def make_base_record(sequence_column):
        subject = subjects[0] if rng.random() < 0.3 else choice([*subjects, None])
        study = study_by_subject[subject] if rng.random() < 0.9 else choice(STUDIES)
        return {
            "studyid": study,
            "usubjid": subject,
            sequence_column: choice([0, 1, 2, 3, 4, 5, -1, None]),
            "loaded_at": random_timestamp(),
        }

    def make_raw_disposition():
        return {
            "study": choice(STUDIES),
            "patnum": (
                patients[0] if rng.random() < 0.3 else choice([*patients, None, None])
            ),
            "instance": None if rng.random() < 0.02 else choice(VISIT_NAMES),
            "it_dsterm": choice(NOTES),
            "it_dsdecod": choice(REASONS),
            "othersp": choice(
                [None] * 6 + ["", " ", "NA", "Phone  call", "randomized"]
            ),
            "dsdtcol": random_collected_date(),
            "dstmcol": choice(COLLECTED_TIMES),
            "it_dsstdat": random_collected_date(),
            "loaded_at": random_timestamp(),
        }

    def make_adverse_event():
        severity = choice(
            ["MILD"] * 4 + ["MODERATE", "MODERATE", "SEVERE", "mild", "", None]
        )
        terms = {"aeterm": choice(NOTES), "aedecod": choice(TERMS)}
        return {
            **make_base_record("aeseq"),
            **terms,
            "aesev": severity,
            "aeser": choice(["Y", "N", "y", "", None]),
        }

    def make_demographics():
        arm = choice([*ARMS, "SCREEN FAILURE", "Screen Failure"])
        previous_subject = choice(
            [
                choice(subjects),
                choice(["01-gone", "00-gone", ""]),
                None,
                None,
                None,
                None,
            ]
        )
        return {
            **make_base_record("record_id"),
            "age": choice(AGES),
            "sex": choice(["F", "M", "", None]),
            "arm": arm,
            "prevsubj": previous_subject,
        }

    def make_exposure():
        dose = choice([10.0, 10.0, 37.5, 0.0, 0.0, -5.0, math.nan, None])
        treatment = choice(["DRUG", "MATCHING PLACEBO", "Placebo", "", None])
        return {
            **make_base_record("exseq"),
            "extrt": treatment,
            "exdose": dose,
            "exstdtc": random_iso_date(),
            "exendtc": random_iso_date(),
        }

    def make_vital_sign():
        test_code = choice(
            ["SYSBP", "SYSBP", "DIABP", "PULSE", "WEIGHT"] * 2 + ["pulse", "", None]
        )
        result = {
            "vsstresc": choice(["1", "1", "1", " ", "", None]),
            "vsstresn": choice(RESULTS),
        }
        return {
            **make_base_record("vsseq"),
            "vstestcd": test_code,
            "visit": choice(VISITS),
            **result,
            "vsdtc": random_iso_date(),
        }

    def make_disposition():
        coded_term = choice(
            ["RANDOMIZED"] * 4
            + ["COMPLETED", "COMPLETED", "DEATH", "MOVED", "Randomized", "", None]
        )
        category = choice(
            ["DISPOSITION EVENT", "PROTOCOL MILESTONE", "OTHER EVENT", None]
        )
        return {
            **make_base_record("dsseq"),
            "dsdecod": coded_term,
            "dscat": category,
            "dsstdtc": random_iso_date(),
        }

    def make_adae_record():
        treatment_fields = {
            "trt01a": choice(ARMS),
            "trtemfl": choice(["Y"] * 9 + ["N", "y", "", None]),
        }
        return {
            **make_adverse_event(),
            **treatment_fields,
            "aesoc": choice(["SKIN", "SKIN", "GUT", "", None]),
            "astdt": choice([random_date(), random_date(), None]),
        }

    def make_edit(edit_id):
        edit_type = choice(["insert", "update", "update", "delete", "DELETE"])
        record_id = choice(
            [3, 3 * rng.randrange(40), 3 * rng.randrange(40), rng.randrange(5000, 5005)]
        )
        payload = (
            {"loaded_at": random_timestamp()}
            if edit_type == "delete"
            else make_raw_disposition()
        )
        return {
            **payload,
            "edit_id": edit_id,
            "record_id": record_id,
            "edit_type": edit_type,
            "edited_at": random_timestamp(),
        }

    def generate_with_duplicates(make_row, n_rows):
        rows = [make_row() for _ in range(n_rows)]
        rows += rng.sample(rows, n_rows // 10)
        rows += [
            {**row, "loaded_at": random_timestamp()}
            for row in rng.sample(rows, n_rows // 10)
        ]
        return rng.sample(rows, len(rows))

    def assign_record_ids(rows):
        return rng.sample(
            [{**row, "record_id": 3 * i - 6} for i, row in enumerate(rows)], len(rows)
        )

    edits = [make_edit(edit_id) for edit_id in range(30)]
    terminology_columns = (
        "codelist_code",
        "term_code",
        "term_value",
        "collected_value",
        "term_synonyms",
    )
    return {
        "ds_raw": assign_record_ids(
            generate_with_duplicates(make_raw_disposition, 350)
        ),
        "ds_edits": rng.sample(edits, len(edits)) + edits[:6],
        "study_ct": [dict(zip(terminology_columns, row)) for row in TERMINOLOGY],
        "sdtm_dm": assign_record_ids(generate_with_duplicates(make_demographics, 80)),
        "sdtm_ex": generate_with_duplicates(make_exposure, 350),
        "sdtm_vs": generate_with_duplicates(make_vital_sign, 2500),
        "sdtm_ae": generate_with_duplicates(
            lambda: {
                **make_adverse_event(),
                "aestdtc": random_iso_date(),
                "aeendtc": random_iso_date(),
            },
            300,
        ),
        "sdtm_ds": generate_with_duplicates(make_disposition, 300),
        "adae": generate_with_duplicates(make_adae_record, 500),
        "adsl": [
            {
                "usubjid": subject,
                "studyid": study_by_subject[subject],
                "siteid": choice(["A", "A", "B", "", None]),
                "trt01a": choice(ARMS),
            }
            | {"age": choice(AGES), "sex": choice(["F", "F", "M", "M", "", None])}
            for subject in subjects[:1] + subjects[3:]
        ],
    }
