"""Test phrase and proximity search against a brute-force scan of every position in every document."""

import random

import pytest

from tests.llm.support import (
    assert_rows,
    documents,
    ascii_lower,
    generate_text,
    run_corpus_sql,
    word_ngrams,
    with_edge_case_rows,
    split_words,
)
from tests.support import assert_same_table, to_sorted_tuples
from trialframe.llm.decontamination import flag_contamination
from trialframe.llm.postings import find_passages, write_index
from trialframe.llm.qc_sql import CONTAMINATION_REPORT
from trialframe.llm.reports import contamination_report

ITEMS_SCHEMA = "item_id long, text string"


def terms(text):
    return split_words(ascii_lower(text), r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def match_at(words, start, ngram, slop):
    """Return the word positions spanned by an n-gram anchored at ``start``, or ``()`` if it does not match.

    Each later term matches its earliest occurrence within ``slop`` of its expected position.
    """
    positions = [start]
    for offset, term in enumerate(ngram[1:], 1):
        candidates = range(
            max(start + offset - slop, 0), min(start + offset + slop + 1, len(words))
        )
        positions.append(next((pos for pos in candidates if words[pos] == term), None))
    return () if None in positions else range(min(positions), max(positions) + 1)


def brute_force(rows, items, width, slop):
    item_ngrams = [
        ("" if item_id is None else str(item_id), ngram)
        for item_id, text in items
        for ngram in word_ngrams(terms(text), min(len(terms(text)), width) or 1)
    ]
    for doc_id, text in rows:
        words, matched_positions, matched_item_ids = terms(text), set(), set()
        for item_id, ngram in item_ngrams:
            for start in (pos for pos, word in enumerate(words) if word == ngram[0]):
                if span := match_at(words, start, ngram, slop):
                    matched_positions.update(span)
                    matched_item_ids.add(item_id)
        yield doc_id, len(words), len(matched_positions), sorted(
            matched_item_ids
        ), bool(matched_positions)


def assert_matches_brute_force(spark, rows, items, width=10, slop=0):
    flagged = flag_contamination(
        documents(spark, rows),
        spark.createDataFrame(items, ITEMS_SCHEMA),
        width=width,
        slop=slop,
    )
    assert_rows(
        flagged,
        "doc_id n_words n_hit item_ids contaminated",
        brute_force(rows, items, width, slop),
    )


def test_matching_ignores_case_and_punctuation(spark):
    words = generate_text("item", 25).split()
    items = [
        (9, " ".join(words)),
        (10, " ".join(words[5:20])),
        (10, "Élan vital"),
        (None, "one"),
        (3, None),
        (4, "?!"),
    ]
    texts = [
        f"{generate_text(0, 20)} {' -- '.join(words).upper()}",
        " ".join(words[:9]),
        " ".join(words[9:18]),
        " ".join([*words[:10], "gap", *words[12:22]]),
        "élan vital, ÉLAN_VITAL",
        f"{generate_text(1, 60_000)} {' '.join(words[-10:])}",
    ]
    assert_matches_brute_force(spark, with_edge_case_rows(texts), [*items, items[0]])


@pytest.mark.parametrize("slop", [0, 2])
def test_search_handles_high_frequency_terms(spark, slop):
    rng = random.Random(slop)

    def random_text(word_limit):
        return " ".join(rng.choices("abcdefg", k=rng.randrange(2, word_limit)))

    items = [(item_id, random_text(9)) for item_id in range(12)]
    assert_matches_brute_force(
        spark,
        [(doc_id, random_text(40)) for doc_id in range(150)],
        items,
        width=4,
        slop=slop,
    )


def test_persisted_index_finds_matches_with_small_segments_and_blocks(spark, tmp_path):
    docs = documents(
        spark,
        [(doc_id, f"x y {generate_text(doc_id % 3, 12)} z") for doc_id in range(9)],
    )
    write_index(docs, str(tmp_path / "index"), segment_bytes=150)
    items = spark.createDataFrame(
        [(item_id, generate_text(item_id, 12)) for item_id in range(3)], ITEMS_SCHEMA
    )
    matches = find_passages(
        spark.read.parquet(str(tmp_path / "index")), items, block_bytes=150
    )
    assert to_sorted_tuples(matches.drop("version")) == [
        (doc_id, str(doc_id % 3), 2, 14) for doc_id in range(9)
    ]


@pytest.mark.parametrize(
    ("rows", "items"), [([], [(1, "text")]), ([(1, "text"), (2, None)], [])]
)
def test_empty_tables(spark, rows, items):
    assert_matches_brute_force(spark, rows, items)


def test_report_matches_reference_sql(spark, sample_dir):
    assert_same_table(
        contamination_report(spark, sample_dir),
        run_corpus_sql(sample_dir, CONTAMINATION_REPORT),
    )
