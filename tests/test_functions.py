"""Test column expressions on boundary values. The malformed strings are synthetic."""

from datetime import date

import pytest
from hypothesis import given
from hypothesis import settings as hypothesis_settings
from hypothesis import strategies as st
from pyspark.sql.functions import avg, corr, kurtosis, stddev

from tests.support import settings
from trialframe.functions.categories import age_group, level_index, recode
from trialframe.functions.collected_dates import collected_to_iso, is_invalid_date
from trialframe.functions.dates import (
    END_OF_DAY,
    START_OF_DAY,
    parse_date_only,
    impute_time,
    parse_iso_date,
    partial_date_bounds,
    study_day,
    time_imputation_flag,
)
from trialframe.functions.numbers import (
    clamp,
    format_count_with_percent,
    normal_draw,
    format_percent,
)
from trialframe.functions.text import normalize, coalesce_other_specify


def evaluate(spark, schema, inputs, *columns):
    """Map each input to the result of the column expression, or to a tuple of results if there are several."""
    df = spark.createDataFrame(
        [value if isinstance(value, tuple) else (value,) for value in inputs], schema
    )
    return {
        value: tuple(row) if len(row) > 1 else row[0]
        for value, row in zip(inputs, df.select(*columns).collect())
    }


def test_normalize_handles_unicode_whitespace(spark):
    expected = {
        " a\t b\n": "A B",
        " \u0085": "",
        "straße": "STRASSE",
        "a​b": "A​B",
        None: None,
    }
    assert evaluate(spark, "text string", expected, normalize("text")) == expected


def test_other_specify_fills_only_missing_answers(spark):
    expected = {
        ("a", "b"): "A",
        ("NA", "b  c"): "B  C",
        ("", "b"): "B",
        (None, ""): None,
        ("NA", None): "NA",
        (" ", "b"): " ",
    }
    assert (
        evaluate(
            spark,
            "answer string, other string",
            expected,
            coalesce_other_specify("answer", "other"),
        )
        == expected
    )


def test_collected_dates_preserve_unknown_components(spark):
    expected = {
        ("7-2-2021", "9:5"): "2021-07-02T09:05",
        ("7-UN-2021", None): "2021-07",
        ("UN-02-2021", ""): "2021---02",
        ("03-15-UNK", "UN:UN"): "--03-15",
        ("07-UN-2021", "9:05"): "2021-07--T09:05",
        ("UN-UN-UNK", "UN:30"): "-----T-:30",
        ("02-30-2021", "8:UNK"): "2021-02-30T08",
        ("UN-UN-UNK", None): None,
        ("13-01-2021", None): None,
        ("07-02-2021", "24:00"): None,
        ("07-02-2021\n", None): None,
        (None, "10:00"): None,
    }
    assert (
        evaluate(
            spark,
            "date string, time string",
            expected,
            collected_to_iso("date", "time"),
        )
        == expected
    )


def test_collected_dates_support_custom_formats(spark):
    expected = {
        ("13.1.2021", "7h30"): ("2021-01-13T07:30", False),
        ("29.2.2021", None): ("2021-02-29", True),
        ("31.UN.2021", None): ("2021---31", False),
        ("13x1x2021", None): (None, True),
    }
    columns = collected_to_iso("date", "time", "d.m.y", "HhM"), is_invalid_date(
        "date", "d.m.y"
    )
    assert evaluate(spark, "date string, time string", expected, *columns) == expected


@pytest.mark.parametrize("zone", ["UTC", "America/New_York"])
def test_times_are_imputed_even_in_a_daylight_saving_gap(spark, zone):
    day = date(2014, 3, 9)
    expected = {
        f"{day}": (day, day, f"{day}T00:00:00", f"{day}T23:59:59", "H"),
        f"{day}T02": (None, day, f"{day}T02:00:00", f"{day}T02:59:59", "M"),
        f"{day}T02:30": (None, day, f"{day}T02:30:00", f"{day}T02:30:59", "S"),
        f"{day}T02:30:15": (None, day, f"{day}T02:30:15", f"{day}T02:30:15", None),
        **dict.fromkeys(
            [f"{day}T02:30:60", f"{day}T24", f"{day}\n"], (None, day, None, None, None)
        ),
        **dict.fromkeys(
            ["2014-03", "2014", "2014---09", "2014-02-30", "0000-01-01", "", None],
            (None,) * 5,
        ),
    }
    time_columns = (
        impute_time("text", START_OF_DAY),
        impute_time("text", END_OF_DAY),
        time_imputation_flag("text"),
    )
    with settings(spark, {"spark.sql.session.timeZone": zone}):
        assert (
            evaluate(
                spark,
                "text string",
                expected,
                parse_date_only("text"),
                parse_iso_date("text"),
                *time_columns,
            )
            == expected
        )


def test_partial_date_bounds_span_month_or_year(spark):
    expected = {
        "2020-02": (date(2020, 2, 1), date(2020, 2, 29)),
        "2021---15": (date(2021, 1, 1), date(2021, 12, 31)),
        "2021-03-04T10": (date(2021, 3, 4), date(2021, 3, 4)),
        **dict.fromkeys(["2021-13", "2021-02-30", "0000", "x", None], (None, None)),
    }
    assert (
        evaluate(spark, "text string", expected, *partial_date_bounds("text"))
        == expected
    )


@hypothesis_settings(max_examples=5, deadline=None, database=None, derandomize=True)
@given(st.lists(st.tuples(st.dates(), st.dates()), min_size=30, max_size=60))
def test_collected_dates_round_trip_and_study_day_is_never_zero(spark, date_pairs):
    expected = {
        (f"{day.month}-{day.day}-{day.year:04d}", origin): (
            day,
            (day - origin).days + (day >= origin),
        )
        for day, other_day in date_pairs
        for origin in (day, other_day)
    }
    parsed = parse_iso_date(collected_to_iso("typed"))
    assert (
        evaluate(
            spark,
            "typed string, origin date",
            expected,
            parsed,
            study_day(parsed, "origin"),
        )
        == expected
    )


def test_categories_return_null_for_unmapped_values(spark):
    expected = {
        ("b", 64.9): (2, None, "<65"),
        ("a", 75.0): (1, "x", "65-75"),
        ("c", float("nan")): (None, None, None),
    }
    columns = (
        level_index("text", ["a", "b"]),
        recode("text", {"a": "x"}),
        age_group("age", (65, 75)),
    )
    assert evaluate(spark, "text string, age double", expected, *columns) == expected


def test_percentages_round_half_to_even(spark):
    cells = {
        (1, 16): "1 (6.2%)",
        (3, 16): "3 (18.8%)",
        (1, 2000): "1 (0.0%)",
        (3, 2000): "3 (0.2%)",
        (7, 7): "7 (100.0%)",
    }
    cells |= {(None, 5): "0 (0.0%)", (0, 0): "0 (0.0%)", (2, 3): "2 (66.7%)"}
    assert (
        evaluate(
            spark, "n long, total long", cells, format_count_with_percent("n", "total")
        )
        == cells
    )
    labels = {0.125: ("12%", 0.2), 0.375: ("38%", 0.3), None: (None, None)}
    assert (
        evaluate(
            spark,
            "share double",
            labels,
            format_percent("share"),
            clamp("share", 0.2, 0.3),
        )
        == labels
    )


def test_draws_are_standard_normal_and_independent_across_seeds(spark):
    draws_df = spark.range(100_000).select(
        normal_draw(1, "id").alias("a"), normal_draw(2, "id").alias("b")
    )
    moments = draws_df.agg(avg("a"), stddev("a"), kurtosis("a"), corr("a", "b")).first()
    assert tuple(moments) == pytest.approx((0, 1, 0, 0), abs=0.05)
