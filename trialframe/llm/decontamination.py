"""Detect training documents that contain benchmark passages."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    collect_set,
    greatest,
    lit,
    size,
    sort_array,
    struct,
)

from trialframe.functions import alias_columns
from trialframe.llm.corpus import KEY_COLUMNS, join_results
from trialframe.llm.postings import find_passages, get_indexed_documents, write_index
from trialframe.operators.joins import union_by_name
from trialframe.runtime import create_scratch_dir


def flag_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    *,
    width: int = 10,
    slop: int = 0,
    index: DataFrame | None = None,
) -> DataFrame:
    """Flag documents that contain ``width`` consecutive words of a ``benchmark`` item, or all of a shorter item.

    Matching ignores ASCII case and punctuation; see ``find_passages`` for ``slop``. Adds ``n_words``, ``n_hit`` (words
    covered by any match), ``hit_spans`` (half-open word ranges), ``item_ids`` (sorted strings) and ``contaminated``.
    Pass the documents' ``index`` from ``write_index`` to reuse it across benchmarks.

    Returns one row per input row, each evaluated independently on its full text. Null text has no words, and items
    without words never match. Items with the same ``item_id`` count as one, and a null id is treated as empty.
    """
    if index is None:
        index = write_index(docs, f"{create_scratch_dir(docs.sparkSession)}/index")
    matches = find_passages(index, benchmark, width=width, slop=slop)
    docs_and_matches = union_by_name(
        [
            get_indexed_documents(index),
            matches.withColumn("span", struct("start", "end")),
        ]
    )
    per_document = docs_and_matches.groupBy(*KEY_COLUMNS).agg(
        *alias_columns(
            n_words=F.max("n_words"),
            spans=sort_array(collect_set("span")),
            item_ids=sort_array(collect_set("item_id")),
        )
    )
    return join_results(docs, per_document, _contamination_columns)


def _contamination_columns(found: Column) -> dict[str, Column]:
    def merge_span(acc: Column, span: Column) -> Column:
        max_end = greatest(acc["reach"], span["end"])
        n_covered = acc["words"] + max_end - greatest(acc["reach"], span["start"])
        return struct(*alias_columns(words=n_covered, reach=max_end))

    coverage = aggregate(
        found["spans"], struct(*alias_columns(words=lit(0), reach=lit(0))), merge_span
    )
    return {
        "n_words": found["n_words"],
        "n_hit": coverage["words"].cast("long"),
        "hit_spans": found["spans"],
        "item_ids": found["item_ids"],
        "contaminated": size(found["spans"]) > 0,
    }
