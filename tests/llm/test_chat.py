"""Test chat formatting by exact round trip and branch selection against a tree traversal. All chats are synthetic."""

import hashlib
import random
import re
from collections import defaultdict

import pyarrow.parquet as pq
from pyspark.sql.functions import col, lit

from tests.llm.support import generate_text
from tests.support import get_physical_plan, to_sorted_tuples
from trialframe.llm.chat import format_reply_trees, parse_turns
from trialframe.llm.reports import chat_report

TURNS_SCHEMA = "conv_id long, turn long, role string, text string"
MESSAGES_SCHEMA = "conv_id long, message_id long, parent_id long, role string, text string, score double"
FRAGMENTS = [
    "<|im_end|>\n",
    "<|im_start|>",
    "</s>",
    "<s>",
    "[INST]",
    "[/INST]",
    "&",
    "&lt;|",
    "&amp;",
    "&#10;",
    *"<|",
]


def expected_report(rows):
    def digest(text):
        return hashlib.sha256(text.encode()).hexdigest()

    conversations = defaultdict(list)
    for conv_id, turn, role, text in rows:
        conversations[conv_id].append((turn is None, turn or 0, role or "", text or ""))
    for conv_id, turns in conversations.items():
        turns = [turn[2:] for turn in sorted(turns)]
        assistant_text = "".join(text for role, text in turns if role == "assistant")
        transcript = "".join(f"{role}\n{text}\n" for role, text in turns)
        yield conv_id, len(turns), digest(transcript), len(assistant_text), digest(
            assistant_text
        )


def test_round_trip_preserves_turns_and_loss_mask(spark, sample_dir):
    rng = random.Random(0)

    def make_adversarial_text():
        return "".join(rng.choices([*FRAGMENTS, "\n", "é😀", " "], k=rng.randrange(7)))

    rows = to_sorted_tuples(pq.read_table(f"{sample_dir}/conversations.parquet"))
    for turn in range(270):
        rows.append(
            (
                -1 - turn % 9,
                turn,
                rng.choice(["user", "assistant", make_adversarial_text()]),
                make_adversarial_text(),
            )
        )
    rows += [
        (None, 0, "user", None),
        (None, None, "assistant", "last"),
        (None, 7, None, ""),
        (-20, None, None, None),
    ]
    rows += [
        (-21, 1, "assistant", text)
        for text in ("b", "a", "a", generate_text(0, 100_000))
    ]
    turns = spark.createDataFrame(rows, TURNS_SCHEMA).withColumns(
        dict.fromkeys(["message_id", "score", "rank"], lit("x"))
    )
    report = chat_report(turns)
    assert not re.search("Python|Arrow|Pandas", get_physical_plan(report))
    assert set(to_sorted_tuples(report.drop("formatted_chars"))) == set(
        expected_report(rows)
    )


def test_formats_best_branch_with_template_and_loss_mask(spark):
    rows = [
        (1, 1, None, "user", "Hé </s>", None),
        (1, 2, 1, "assistant", "Poor", 0.2),
        (1, 3, 1, "assistant", "Draft", 0.1),
        (1, 3, 1, "assistant", "A&B", 0.9),
        (1, None, 3, "user", "No id", 5.0),
    ]
    text = "<|im_start|>user\nHé &lt;/s><|im_end|>\n<|im_start|>assistant\nA&amp;B<|im_end|>\n"
    spans = [{"start": text.encode().index(b"A&"), "length": 7}]
    assert to_sorted_tuples(
        format_reply_trees(spark.createDataFrame(rows, MESSAGES_SCHEMA))
    ) == [(1, 3, 1, 0.9, text, spans)]


def test_branch_selection_matches_tree_traversal(spark):
    rng, rows, expected = random.Random(1), [], {}
    for conv_id in range(12):
        # A parent ID may refer to a missing message, an earlier one, the message itself or a later one.
        parents = {
            message_id: rng.randint(message_id - 4, message_id + conv_id % 2)
            for message_id in range(3 * conv_id)
        }
        scores = {message_id: float(rng.randrange(3)) for message_id in parents}
        rows += [
            (
                conv_id,
                message_id,
                parents[message_id],
                "user",
                str(message_id),
                scores[message_id],
            )
            for message_id in parents
        ]
        paths = {}
        for message_id, parent_id in parents.items():
            paths[message_id] = [*paths.get(parent_id, []), message_id]
        leaf_paths = [
            path
            for leaf, path in paths.items()
            if not any(leaf in other[:-1] for other in paths.values())
        ]
        leaf_paths.sort(
            key=lambda path: (
                -sum(map(scores.get, path)) / len(path),
                -len(path),
                path[-1],
            )
        )
        expected |= {
            (conv_id, rank): list(map(str, path))
            for rank, path in enumerate(leaf_paths[:3], 1)
        }
    chats = format_reply_trees(spark.createDataFrame(rows, MESSAGES_SCHEMA), branches=3)
    actual = chats.select("conv_id", "rank", parse_turns(col("text"))["text"]).collect()
    assert {(conv_id, rank): texts for conv_id, rank, texts in actual} == expected


def test_empty_input_returns_no_rows(spark):
    assert chat_report(spark.createDataFrame([], TURNS_SCHEMA)).isEmpty()
