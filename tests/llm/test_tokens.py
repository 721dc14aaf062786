"""Test token counts, subword ids and sequence packing against the tokenizers library."""

import json
import zlib
from collections import Counter
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.support import assert_rows, documents, generate_text, with_edge_case_rows
from tests.support import to_sorted_tuples
from trialframe.llm.packing import ID_TYPE, assemble_sequences, pack_documents
from trialframe.llm.reports import packing_report, token_count_report
from trialframe.llm.subwords import Encoder, Vocabulary
from trialframe.llm.token_counts import TokenCounter, count_tokens

FRAGMENTS = [
    " ",
    " ",
    "\n",
    "\t",
    " ",
    "　",
    "\x1c",
    "'s",
    "'",
    "the",
    "aaaa",
    "42",
    "?!",
    "<|endoftext|>",
    "<|",
]
TEXTS = st.lists(st.sampled_from(FRAGMENTS) | st.text(max_size=3), max_size=12).map(
    "".join
)


@pytest.fixture(scope="module")
def encoder():
    return Encoder(Vocabulary.load())


@pytest.fixture(scope="module")
def counter():
    return TokenCounter(Vocabulary.load())


def reference_token_ids(tokenizer, text):
    return tokenizer.encode(text or "", add_special_tokens=False).ids


def assert_matches_tokenizer(encoder, tokenizer, texts):
    ids, bounds = encoder.encode(pa.array(texts, pa.string()))
    assert [ids[start:end].tolist() for start, end in pairwise(bounds)] == [
        reference_token_ids(tokenizer, text) for text in texts
    ]


@settings(max_examples=300, deadline=None, derandomize=True)
@given(st.lists(TEXTS, min_size=1, max_size=5))
def test_ids_and_counts_match_reference_for_arbitrary_text(
    encoder, counter, tokenizer, texts
):
    assert_matches_tokenizer(encoder, tokenizer, texts)
    assert counter.count(pa.array(texts)).tolist() == [
        len(reference_token_ids(tokenizer, text)) for text in texts
    ]


def test_encoding_matches_reference_for_vocabulary_and_unicode_characters(
    encoder, tokenizer
):
    tokens = [
        tokenizer.decode([token_id]) for token_id in range(tokenizer.get_vocab_size())
    ]
    characters = [
        f"{chr(code_point)}'s"
        for code_point in (*range(0xD800), *range(0xE000, 0x20000))
    ]
    assert_matches_tokenizer(
        encoder, tokenizer, ["\n".join(tokens), " ".join(characters)]
    )


def test_cache_eviction_does_not_change_results(
    encoder, counter, tokenizer, monkeypatch
):
    monkeypatch.setattr("trialframe.llm.subwords._REMEMBERED_BYTES", 500)
    for text in (generate_text(i % 4, 30 + i) for i in range(30)):
        assert_matches_tokenizer(encoder, tokenizer, [text])
        assert counter.count(pa.array([text])) == len(
            reference_token_ids(tokenizer, text)
        )


def test_rejects_unsupported_tokenizer_type(tmp_path):
    definition = {
        "model": {"type": "WordPiece"},
        "normalizer": None,
        "pre_tokenizer": None,
        "added_tokens": [],
    }
    (tmp_path / "other.json").write_text(json.dumps(definition))
    with pytest.raises(ValueError, match="byte-level BPE"):
        Vocabulary.load(str(tmp_path / "other.json"))


def test_token_counts_for_edge_cases_and_long_documents(spark, tokenizer):
    rows = with_edge_case_rows(
        [generate_text(0, 30_000), " a" * 512, " a" * 513, "ab" * 50_000]
    )
    counts = [
        (doc_id, len((text or "").encode()), len(reference_token_ids(tokenizer, text)))
        for doc_id, text in rows
    ]
    expected = [(*row, row[-1] > 512) for row in counts]
    assert_rows(
        count_tokens(documents(spark, rows)),
        "doc_id n_bytes n_tokens over_limit",
        expected,
    )


def test_packing_fills_sequences_and_round_trips_documents(spark, tokenizer):
    rows = with_edge_case_rows(
        [generate_text(i, 7 * i) for i in range(12)]
        + [" a" * 63, generate_text("long", 20_000)]
    )
    segments_df = pack_documents(documents(spark, rows), length=64)
    sequences = (
        assemble_sequences(segments_df, length=64, pad_id=7)
        .orderBy("sequence_id")
        .collect()
    )
    assert [row.sequence_id for row in sequences] == list(range(len(sequences)))
    assert {row.n_tokens for row in sequences[:-1]} == {64}

    unpacked = []
    for row in sequences:
        ids = np.frombuffer(row.ids, ID_TYPE).tolist()
        assert ids[row.n_tokens :] == [7] * (64 - row.n_tokens)
        for offset, length, doc_id, start in row.boundaries:
            if start == 0:
                unpacked.append((doc_id, []))
            assert (unpacked[-1][0], len(unpacked[-1][1])) == (doc_id, start)
            unpacked[-1][1].extend(ids[offset : offset + length])
    expected = Counter(
        (doc_id, *reference_token_ids(tokenizer, text), 0) for doc_id, text in rows
    )
    assert Counter((doc_id, *ids) for doc_id, ids in unpacked) == expected


def test_empty_input_returns_no_rows(spark):
    assert (
        count_tokens(documents(spark, [])).isEmpty()
        and pack_documents(documents(spark, [])).isEmpty()
    )


def test_reports_match_reference_tokenizer(spark, sample_dir, tokenizer):
    texts = dict(
        to_sorted_tuples(
            pq.read_table(f"{sample_dir}/documents.parquet", columns=["doc_id", "text"])
        )
    )
    ids_by_doc = {
        doc_id: np.array([*reference_token_ids(tokenizer, text), 0], ID_TYPE)
        for doc_id, text in texts.items()
    }
    counts_df = token_count_report(spark, sample_dir).select("doc_id", "n_tokens")
    assert to_sorted_tuples(counts_df) == [
        (doc_id, len(token_ids) - 1) for doc_id, token_ids in ids_by_doc.items()
    ]

    global_offset = 0
    for segment in (
        packing_report(spark, sample_dir).orderBy("sequence_id", "offset").collect()
    ):
        token_ids = ids_by_doc[segment.doc_id]
        assert (segment.sequence_id, segment.offset, segment.doc_tokens) == (
            *divmod(global_offset, 1024),
            len(token_ids),
        )
        assert segment.ids_crc32 == zlib.crc32(
            token_ids[segment.start : segment.start + segment.length]
        )
        global_offset += segment.length
    assert global_offset == sum(map(len, ids_by_doc.values()))
