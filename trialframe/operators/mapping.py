"""Specification-driven tabulation of raw forms, so that adding a form requires configuration rather than code.

A specification is a JSON-style list of entries. Each defines a ``variable``, a ``rule`` and the rule's settings:

- ``constant``: the string literal ``value``.
- ``copy``: the ``source`` column with an optional ``prefix``. Nulls are preserved.
- ``codelist``: the standard term in ``codelist`` that matches ``source``, or null if there is no match.
- ``date``: ``source`` as an ISO 8601 string, parsed with the first matching layout in ``layouts``. An optional
  ``time_source`` adds the time of day, parsed with ``time_layout``.
- ``date_layout``: the first layout in ``layouts`` that matches ``source``, or null if there is no match.
"""

from __future__ import annotations

from collections.abc import Collection, Mapping, Sequence
from dataclasses import dataclass
from typing import Any

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    lit,
    spark_partition_id,
    struct,
    to_json,
    when,
)

from trialframe.functions import alias_columns
from trialframe.functions.collected_dates import (
    TIME_LAYOUT,
    collected_to_iso,
    matches_layout,
    layout_pieces,
)
from trialframe.operators.groups import add_row_numbers
from trialframe.operators.records import rename_conflicting_columns
from trialframe.operators.terminology import code_terms

ROW_ID = "raw_id"

# The (required, optional) settings for each rule.
_RULE_SETTINGS = {
    "constant": ({"value"}, set()),
    "copy": ({"source"}, {"prefix"}),
    "codelist": ({"source", "codelist"}, set()),
    "date": ({"source", "layouts"}, {"time_source", "time_layout"}),
    "date_layout": ({"source", "layouts"}, set()),
}


class SpecificationError(ValueError):
    """Raised when a mapping specification is malformed or does not match the form's schema."""


@dataclass(frozen=True)
class VariableMapping:
    """The rule and settings used to derive one variable."""

    variable: str
    rule: str
    source: str | None = None
    value: str | None = None
    prefix: str = ""
    codelist: str = ""
    layouts: Sequence[str] = ()
    time_source: str | None = None
    time_layout: str = TIME_LAYOUT

    @classmethod
    def parse(
        cls, fields: Mapping[str, Any], columns: Collection[str]
    ) -> VariableMapping:
        """Parse a specification entry, validating it against its rule and the form's ``columns``."""
        variable = fields.get("variable")
        rule = fields.get("rule")
        provided = set(fields) - {"variable", "rule"}
        if not variable:
            raise SpecificationError(f"The entry {dict(fields)} names no variable.")
        if rule not in _RULE_SETTINGS:
            raise SpecificationError(
                f"{variable}: unknown rule {rule!r}; choose from {', '.join(_RULE_SETTINGS)}."
            )
        required, optional = _RULE_SETTINGS[rule]
        if missing_settings := sorted(
            name for name in required if fields.get(name) is None
        ):
            raise SpecificationError(
                f"{variable}: the rule {rule} needs {', '.join(missing_settings)}."
            )
        if unexpected_settings := sorted(provided - required - optional):
            raise SpecificationError(
                f"{variable}: the rule {rule} takes no {', '.join(unexpected_settings)}."
            )
        mapping = cls(**fields)
        if missing_cols := [name for name in mapping.sources if name not in columns]:
            raise SpecificationError(
                f"{variable}: the form has no column {missing_cols[0]}; it has {', '.join(columns)}."
            )
        if "layouts" in required and set(map(layout_pieces, mapping.layouts)) != {
            "dmy"
        }:
            raise SpecificationError(
                f"{variable}: give a list of layouts that each name y, m and d once."
            )
        if layout_pieces(mapping.time_layout) != "HM":
            raise SpecificationError(
                f"{variable}: the time layout must name H and M once."
            )
        return mapping

    @property
    def sources(self) -> list[str]:
        return [name for name in (self.source, self.time_source) if name is not None]

    def derived_from(self, form: Column) -> Column:
        """Build the variable's expression from a struct of the form's columns. Does not handle ``codelist`` rules."""
        if self.rule == "constant":
            return lit(self.value)
        source = form[self.source]
        if self.rule == "copy":
            return (
                concat(lit(self.prefix), source.cast("string"))
                if self.prefix
                else source
            )
        date = source.cast("string")
        time = form[self.time_source] if self.time_source else None

        def derive_for_layout(layout: str) -> Column:
            return (
                collected_to_iso(date, time, layout, self.time_layout)
                if self.rule == "date"
                else lit(layout)
            )

        return coalesce(
            *(
                when(matches_layout(date, layout), derive_for_layout(layout))
                for layout in self.layouts
            )
        )


def tabulate(
    forms: DataFrame,
    specification: Sequence[Mapping[str, Any]],
    terminology: DataFrame,
    order_by: Sequence[str] = (),
) -> DataFrame:
    """Return ``raw_id``, the mapped variables and all unmapped columns for each form, including duplicates.

    ``raw_id`` starts at 1 and is ordered by ``order_by`` and then by all other columns, nulls last, so it does not
    depend on how the forms are stored. A passthrough column whose name conflicts with a variable is prefixed with
    ``raw_``. An invalid specification raises ``SpecificationError`` before any data is read.
    """
    mappings = [
        VariableMapping.parse(fields, forms.columns) for fields in specification
    ]
    variables = [ROW_ID, *(mapping.variable.lower() for mapping in mappings)]
    if duplicates := sorted({name for name in variables if variables.count(name) > 1}):
        raise SpecificationError(f"{', '.join(duplicates)}: defined more than once.")

    # Pack the form into a struct so that its column names cannot collide with intermediate columns.
    df = _add_row_ids(forms, order_by)
    form = col("form")
    derived_cols = {}
    for index, mapping in enumerate(mappings):
        if mapping.rule == "codelist":
            derived_cols[mapping.variable] = f"term_{index}"
            coded_df = code_terms(
                df, form[mapping.source], terminology, mapping.codelist
            )
            df = coded_df.select(
                *df.columns, col("term_value").alias(derived_cols[mapping.variable])
            )
        else:
            derived_cols[mapping.variable] = mapping.derived_from(form)
    unmapped_df = forms.drop(
        *(name for mapping in mappings for name in mapping.sources)
    )
    passthrough_cols = (
        form[old].alias(new)
        for old, new in zip(
            unmapped_df.columns,
            rename_conflicting_columns(unmapped_df, variables, "raw_").columns,
        )
    )
    return df.select(ROW_ID, *alias_columns(**derived_cols), *passthrough_cols)


def _add_row_ids(forms: DataFrame, order_by: Sequence[str]) -> DataFrame:
    form, dtypes = col("form"), dict(forms.dtypes)
    sort_cols = dict.fromkeys([*order_by, *forms.columns])
    sort_keys = [
        (to_json(form[name]) if "map<" in dtypes[name] else form[name]).asc_nulls_last()
        for name in sort_cols
    ]
    # Exact duplicates can be numbered in any order. Sorting by source partition ID lets large runs of them be split.
    packed_df = forms.select(
        *alias_columns(form=struct("*"), origin=spark_partition_id())
    )
    return add_row_numbers(packed_df, ROW_ID, [*sort_keys, "origin"]).drop("origin")
