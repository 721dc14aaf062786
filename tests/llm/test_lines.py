"""Test line deduplication against a brute-force reference, and the lifecycle of the line index."""

from collections import defaultdict

import pyarrow.parquet as pq
import pytest

from tests.llm.support import (
    assert_rows,
    documents,
    ascii_lower,
    generate_text,
    run_corpus_sql,
    with_edge_case_rows,
)
from tests.support import (
    LARGE_SCALE_CONF,
    assert_same_table,
    settings,
    to_sorted_tuples,
)
from trialframe.llm.corpus import WHITE_SPACE
from trialframe.llm.line_index import LineIndex, IndexRun
from trialframe.llm.lines import drop_shared_lines
from trialframe.llm.qc_sql import SHARED_LINE_REPORT
from trialframe.llm.reports import shared_line_report


def brute_force(rows):
    def normalize(line):
        return ascii_lower(line).strip(WHITE_SPACE)

    doc_ids_by_line = defaultdict(set)
    for doc_id, text in rows:
        for line in (text or "").split("\n"):
            doc_ids_by_line[normalize(line)].add(-1 if doc_id is None else doc_id)
    owner_by_line = {
        line: max(ids)
        for line, ids in doc_ids_by_line.items()
        if len(line) >= 20 and len(ids) >= 3
    }
    for doc_id, text in rows:
        lines = (text or "").split("\n")
        retained_lines = [
            line
            for line in lines
            if owner_by_line.get(normalize(line), doc_id) == doc_id
        ]
        yield doc_id, len(lines), len(lines) - len(retained_lines), "\n".join(
            retained_lines
        )


def test_keeps_shared_lines_only_in_document_with_max_id(spark):
    banner = "Welcome to this little site"
    infrequent = "found in two documents only"
    short = "é" * 19
    accented = "É" * 20
    texts = [
        f"{banner}\n{infrequent}\n{short}\n{banner}",
        f" \t{banner.upper()}\r\n\n{infrequent}\n{short}\n{accented}",
        f"{short}\n{accented.lower()}\n{banner} ",
        "\n".join(
            [
                *(generate_text(i, 6) for i in range(20_000)),
                *[banner] * 20_000,
                accented,
            ]
        ),
        f"{banner}\n{generate_text(1, 30)}\n{banner}\n{accented}\n",
    ]
    rows = [*with_edge_case_rows(texts), (None, banner)]
    with settings(spark, LARGE_SCALE_CONF):
        deduplicated = drop_shared_lines(documents(spark, rows), batches=4)
        assert_rows(deduplicated, "doc_id n_lines n_dropped text", brute_force(rows))


def test_empty_input_returns_no_rows(spark):
    assert drop_shared_lines(documents(spark, [])).isEmpty()


def test_index_compacts_skips_redundant_entries_and_resumes(spark, tmp_path):
    def make_batch(**doc_ids_by_line):
        rows = [
            (line.encode(), doc_id)
            for line, doc_ids in doc_ids_by_line.items()
            for doc_id in doc_ids
        ]
        return spark.createDataFrame(rows, "hash binary, doc long")

    index = LineIndex(spark, str(tmp_path))
    index.add(0, make_batch(a=[50, 51, 52], b=[50, 50], c=[50, 51, 52]))
    index.add(1, make_batch(b=[40], d=[40, 41]))
    assert index.runs() == [IndexRun(0, 1, 1)]

    reopened = LineIndex(spark, str(tmp_path))
    reopened.add(1, make_batch(b=[40], d=[40, 41]))
    reopened.add(2, make_batch(a=[30], b=[30], c=[60]))
    assert reopened.runs() == [IndexRun(0, 1, 1), IndexRun(2, 2, 0)]
    assert sorted(pq.read_table(tmp_path / "run-2-2-0")["hash"].to_pylist()) == [
        b"b",
        b"c",
    ]
    assert to_sorted_tuples(reopened.frequent()) == [(b"a", 52), (b"b", 50), (b"c", 60)]
    for file in tmp_path.glob("run-*/*.parquet"):
        assert (hashes := pq.read_table(file)["hash"].to_pylist()) == sorted(hashes)
    assert not spark.catalog.listTables(pattern="line_run_*")
    with pytest.raises(ValueError, match="min_docs=3"):
        LineIndex(spark, str(tmp_path), min_docs=2)


def test_report_matches_reference_sql(spark, sample_dir):
    assert_same_table(
        shared_line_report(spark, sample_dir),
        run_corpus_sql(sample_dir, SHARED_LINE_REPORT),
    )
