"""Tabulation of any raw form from a mapping specification; ``trialframe.operators.mapping`` describes the rules."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from trialframe.operators.mapping import tabulate
from trialframe.runtime import resolve_output_dir
from trialframe.sources.schemas import get_declared_schema
from trialframe.sources.tables import read_table, write_table

_DATE_FORMATS = ("m-d-y", "d-m-y", "y/m/d")
DISPOSITION_MAPPING = (
    {"variable": "studyid", "rule": "copy", "source": "study"},
    {"variable": "domain", "rule": "constant", "value": "DS"},
    {"variable": "usubjid", "rule": "copy", "source": "patnum", "prefix": "01-"},
    {
        "variable": "reason",
        "rule": "codelist",
        "source": "it_dsdecod",
        "codelist": "C66727",
    },
    {
        "variable": "milestone",
        "rule": "codelist",
        "source": "it_dsdecod",
        "codelist": "L2001",
    },
    {
        "variable": "dsstdtc",
        "rule": "date",
        "source": "it_dsstdat",
        "layouts": _DATE_FORMATS,
    },
    {
        "variable": "layout",
        "rule": "date_layout",
        "source": "it_dsstdat",
        "layouts": _DATE_FORMATS,
    },
)


def mapping_spec_tabulation(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    *,
    form: str = "ds_raw",
    specification: Sequence[Mapping[str, Any]] = DISPOSITION_MAPPING,
) -> DataFrame:
    """Tabulate and store any raw form using a specification of each variable's source, codelist or date formats.

    ``form`` is the name of a table in ``input_dir``; it needs no declared schema or ``record_id``. Rows are
    renumbered in order of ``loaded_at``, if that column exists, and then by their content.
    """
    forms = read_table(spark, input_dir, form, (), undeclared=True).drop("record_id")
    sort_columns = [
        name
        for name in ("loaded_at", *get_declared_schema(form).names)
        if name in forms.columns
    ]
    tabulated = tabulate(
        forms, specification, read_table(spark, input_dir, "study_ct"), sort_columns
    )
    return write_table(
        tabulated,
        f"{resolve_output_dir(spark, output_dir)}/mapping_spec_tabulation/{form}",
    )
