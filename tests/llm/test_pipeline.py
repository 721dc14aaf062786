"""Test the pipeline end to end on a synthetic corpus with a case targeting each stage."""

from collections import Counter

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from tests.llm.support import CONFLICTING_COLUMNS, EDGE_CASE_TEXTS, generate_text
from tests.support import records
from trialframe.llm.packing import ID_TYPE

BANNER = "This line stands on top of many pages."
ITEM = generate_text("item", 20)
MENU = "Home | News | Shop"
CLEAN_TEXTS = {doc_id: generate_text(doc_id, 120) for doc_id in range(1, 9)} | {
    9: generate_text(9, 30_000),
    None: generate_text("no id", 40),
}
INPUT_ROWS = [
    *((doc_id, CLEAN_TEXTS[doc_id]) for doc_id in (1, 2, 2, 9, None)),
    (3, f"{MENU}\n{CLEAN_TEXTS[3]}"),
    *((doc_id, f"{BANNER}\n{CLEAN_TEXTS[doc_id]}") for doc_id in (4, 5, 6)),
    (7, f"{CLEAN_TEXTS[7]} {ITEM.upper()}"),
    (20, f"{CLEAN_TEXTS[1]} Two more."),
    *((doc_id, CLEAN_TEXTS[8]) for doc_id in (30, 31, 32)),
    (40, CLEAN_TEXTS[2].replace(" ", "$$$ ")),
    *enumerate(EDGE_CASE_TEXTS, 50),
]
EXPECTED_TEXTS = {
    doc_id: CLEAN_TEXTS[doc_id] for doc_id in (1, 2, 3, 4, 5, 9, None)
} | {6: f"{BANNER}\n{CLEAN_TEXTS[6]}", 32: CLEAN_TEXTS[8]}


def write_corpus(corpus_dir, rows):
    schema = pa.schema(
        {
            "doc_id": "int64",
            "text": "string",
            "n_chars": "int64",
            **dict.fromkeys(CONFLICTING_COLUMNS, "string"),
        }
    )
    docs = records(
        "doc_id text n_chars",
        *((doc_id, text, len(text or "")) for doc_id, text in rows),
        kept="theirs",
    )
    pq.write_table(pa.Table.from_pylist(docs, schema), corpus_dir / "documents.parquet")
    pq.write_table(
        pa.table({"item_id": [1], "text": [ITEM]}), corpus_dir / "benchmark.parquet"
    )
    return str(corpus_dir)


@pytest.mark.parametrize(
    ("rows", "survivors"),
    [(INPUT_ROWS, EXPECTED_TEXTS), ([], {})],
    ids=["planted", "empty"],
)
def test_pipeline_filters_corpus_and_packs_clean_documents(
    spark, tmp_path, tokenizer, rows, survivors
):
    packed = corpus_pipeline.run(spark, write_corpus(tmp_path, rows))
    chunks = packed.orderBy("start").collect()
    staging_dir = packed.inputFiles()[0].rsplit("/", 2)[0]
    stage_outputs = [
        spark.read.parquet(f"{staging_dir}/{name}")
        for name, _ in corpus_pipeline.STAGES[:-1]
    ]

    assert all(
        docs.schema == spark.read.parquet(f"{tmp_path}/documents.parquet").schema
        for docs in stage_outputs
    )
    actual = Counter(
        (row.doc_id, row.text, row.n_chars, row.kept)
        for row in stage_outputs[-1].collect()
    )
    assert actual == Counter(
        (doc_id, text, len(text), "theirs") for doc_id, text in survivors.items()
    )
    assert {chunk.doc_id for chunk in chunks} == set(survivors)
    for doc_id, text in survivors.items():
        token_ids = np.frombuffer(
            b"".join(chunk.ids for chunk in chunks if chunk.doc_id == doc_id), ID_TYPE
        )
        assert token_ids.tolist() == [*tokenizer.encode(text).ids, 0]
