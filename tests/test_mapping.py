"""Test tabulation from a mapping specification against hand-computed results."""

import pytest

from tests.support import records, to_sorted_tuples, write_inputs
from trialframe.operators.mapping import SpecificationError, tabulate
from trialframe.plans.tabulation.specified import mapping_spec_tabulation


def test_applies_first_matching_date_format_and_each_codelist(spark, tmp_path):
    raw_rows = [
        ("1", "25-03-2021", "died"),
        ("2", "02-03-2021", " randomized"),
        (None, "2021/3/UN", "?"),
    ]
    raw_rows += [("3", "UN-UN-UNK", None), ("4", "31-13-2021", ""), raw_rows[0]]
    terms = [("C66727", "1", "DEATH", "Died"), ("L2001", "2", "RANDOMIZED", None)]
    input_path = write_inputs(
        tmp_path,
        ds_raw=records("patnum it_dsstdat it_dsdecod", *raw_rows, study="S"),
        study_ct=records("codelist_code term_code term_value collected_value", *terms),
    )
    assert [
        row[:8] for row in to_sorted_tuples(mapping_spec_tabulation(spark, input_path))
    ] == [
        (1, "S", "DS", "01-1", "DEATH", None, "2021-03-25", "d-m-y"),
        (2, "S", "DS", "01-1", "DEATH", None, "2021-03-25", "d-m-y"),
        (3, "S", "DS", "01-2", None, "RANDOMIZED", "2021-02-03", "m-d-y"),
        (4, "S", "DS", "01-3", None, None, None, "m-d-y"),
        (5, "S", "DS", "01-4", None, None, None, None),
        (6, "S", "DS", None, None, None, "2021-03", "y/m/d"),
    ]


def test_tabulates_custom_form_from_specification(spark, tmp_path):
    input_path = write_inputs(tmp_path)
    (tmp_path / "labs.csv").write_text(
        "FORM,DAY,CLOCK,LBDTC,RAW_ID\nb,1.2.2021,9:05,x,7\na,UN.2.2021,,y,8\n"
    )
    date_rule = {
        "variable": "lbdtc",
        "rule": "date",
        "source": "day",
        "layouts": ["d.m.y"],
        "time_source": "clock",
    }
    result_df = mapping_spec_tabulation(
        spark, input_path, form="labs", specification=[date_rule]
    )
    assert result_df.columns == ["raw_id", "lbdtc", "form", "raw_lbdtc", "raw_raw_id"]
    assert to_sorted_tuples(result_df) == [
        (1, "2021-02", "a", "y", "8"),
        (2, "2021-02-01T09:05", "b", "x", "7"),
    ]


@pytest.mark.parametrize(
    ("fields", "message"),
    [
        ({"rule": "guess"}, "unknown rule 'guess'"),
        ({"rule": "copy", "source": "absent"}, "no column absent"),
        ({"rule": "codelist", "source": "id"}, "needs codelist"),
        ({"rule": "copy", "source": "id", "suffix": "!"}, "takes no suffix"),
        ({"rule": "date", "source": "id", "layouts": ["m-y"]}, "y, m and d"),
        ({"variable": "raw_id", "rule": "copy", "source": "id"}, "more than once"),
    ],
)
def test_invalid_specification_raises_descriptive_error(spark, fields, message):
    with pytest.raises(SpecificationError, match=message):
        tabulate(spark.range(1), [{"variable": "x", **fields}], spark.range(0))
