"""Format reply trees as training conversations with a loss mask, using only DataFrame operations.

Each turn uses the template ``<|im_start|>role\\ntext<|im_end|>\\n``. ``ESCAPES`` is applied to roles and texts to escape
strings that a chat tokenizer could parse as control tokens, so a message cannot end its turn early or inject another.
"""

from __future__ import annotations

from functools import partial, reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    array_join,
    array_remove,
    asc_nulls_last,
    avg,
    col,
    collect_list,
    concat,
    count,
    desc,
    desc_nulls_last,
    lit,
    octet_length,
    replace,
    row_number,
    sort_array,
    split,
    struct,
    substring,
    transform,
    when,
)

from trialframe.functions import let, alias_columns
from trialframe.llm.corpus import null_to_empty
from trialframe.operators.groups import GroupedRows
from trialframe.operators.joins import null_safe_join, union_by_name
from trialframe.runtime import Store, run_concurrently, scratch_table

TURN_START = "<|im_start|>"
TURN_END = "<|im_end|>\n"
BRANCH_COLUMNS = ("conv_id", "leaf_id", "rank", "score")

# Applied in order and undone in reverse order. Escaping the ampersand first makes the round trip lossless.
ESCAPES = (
    ("&", "&amp;"),
    ("<|", "&lt;|"),
    ("<s>", "&lt;s>"),
    ("</s>", "&lt;/s>"),
    ("[INST]", "&#91;INST]"),
    ("[/INST]", "&#91;/INST]"),
)
_ROLE_ESCAPES = (*ESCAPES, ("\n", "&#10;"))


def turns_to_messages(turns: DataFrame) -> DataFrame:
    """Convert a flat log to ``format_reply_trees`` input, linking each ``turn`` of a ``conv_id`` to the previous one.

    All rows are preserved. Ties on ``turn`` are ordered by ``role`` and ``text``, and null turns sort last.
    """
    df = turns.select(
        "conv_id",
        "turn",
        *alias_columns(role=null_to_empty("role"), text=null_to_empty()),
    )
    numbered = (
        GroupedRows.of(df, ["conv_id"])
        .numbered("message_id", [asc_nulls_last("turn"), "role", "text"])
        .rows()
    )
    reply_cols = alias_columns(
        parent_id=col("message_id") - 1, score=lit(None).cast("double")
    )
    return numbered.select("conv_id", "message_id", *reply_cols, "role", "text")


def format_reply_trees(
    messages: DataFrame, *, branches: int = 1, trained_role: str = "assistant"
) -> DataFrame:
    """Return one row per branch selected by ``format_turns``, with its full ``text`` and ``loss_spans``.

    Each span holds the ``start`` and ``length``, in UTF-8 bytes, of a text written by ``trained_role``. Use
    ``format_turns`` directly for branches too long to fit in one row.
    """
    running_window = (
        Window.partitionBy(*BRANCH_COLUMNS)
        .orderBy("message_id")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    end = F.sum(octet_length("text")).over(running_window) - len(TURN_END)
    length = col("loss_bytes")
    span = when(
        length.isNotNull(),
        struct(*alias_columns(start=(end - length).cast("int"), length=length)),
    )
    turns = format_turns(
        messages, branches=branches, trained_role=trained_role
    ).withColumn("span", span)
    sorted_turns = sort_array(collect_list(struct("message_id", "text", "span")))
    output_cols = alias_columns(
        text=array_join("turns.text", ""), loss_spans=array_compact("turns.span")
    )
    return (
        turns.groupBy(*BRANCH_COLUMNS)
        .agg(sorted_turns.alias("turns"))
        .select(*BRANCH_COLUMNS, *output_cols)
    )


def format_turns(
    messages: DataFrame, *, branches: int = 1, trained_role: str = "assistant"
) -> DataFrame:
    """Format the turns of each conversation's top ``branches`` root-to-leaf paths.

    Each message has a ``conv_id``, an integer ``message_id``, a ``parent_id`` referencing an earlier message, a
    ``role``, a ``text`` and a ``score``. Branches are ranked by mean score, then length, then lowest leaf id.
    Each output row has the ``BRANCH_COLUMNS``, ``message_id`` and formatted ``text``. For ``trained_role`` turns, the
    loss mask covers the last ``loss_bytes`` bytes before the end marker. No task collects an entire conversation.

    Null roles and texts are treated as empty, null scores are ignored, and null is a valid ``conv_id``. Messages
    without an id are dropped. A message whose parent is null, missing or not earlier becomes a root, which prevents
    cycles. Messages are deduplicated by their ids, keeping the highest score. Texts are never truncated, and other
    columns are ignored.
    """
    store = partial(scratch_table, about_rows=messages.count())
    content = struct(
        "score",
        "parent_id",
        *alias_columns(role=null_to_empty("role"), text=null_to_empty()),
    )
    grouped = messages.filter(col("message_id").isNotNull()).groupBy(
        "conv_id", "message_id"
    )
    messages = store(
        grouped.agg(F.max(content).alias("best")).select(
            "conv_id", "message_id", "best.*"
        )
    )
    paths = _build_leaf_paths(messages, store)

    scored = null_safe_join(
        paths,
        messages.select("conv_id", "message_id", "score"),
        ["conv_id", "message_id"],
        "inner",
    )
    branch_stats = scored.groupBy("conv_id", "leaf_id").agg(
        *alias_columns(score=avg("score"), length=count("*"))
    )
    rank_window = Window.partitionBy("conv_id").orderBy(
        desc_nulls_last("score"), desc("length"), "leaf_id"
    )
    top_branches = (
        branch_stats.withColumn("rank", row_number().over(rank_window))
        .filter(col("rank") <= branches)
        .drop("length")
    )

    turns = null_safe_join(paths, top_branches, ["conv_id", "leaf_id"], "inner")
    turns = null_safe_join(
        turns, messages.drop("score"), ["conv_id", "message_id"], "inner"
    )
    text = concat(
        lit(TURN_START),
        _escape(col("role"), _ROLE_ESCAPES),
        lit("\n"),
        "text",
        lit(TURN_END),
    )
    turn_cols = alias_columns(
        text=text, loss_bytes=when(col("role") == trained_role, octet_length("text"))
    )
    return turns.withColumn("text", _escape(col("text"), ESCAPES)).select(
        *BRANCH_COLUMNS, "message_id", *turn_cols
    )


def parse_turns(formatted: Column) -> Column:
    """Parse a formatted conversation into the original ``role`` and ``text`` of each turn."""

    def to_turn_struct(parts: Column) -> Column:
        return struct(
            *alias_columns(
                role=_unescape(parts[0], _ROLE_ESCAPES),
                text=_unescape(parts[1], ESCAPES),
            )
        )

    turns = array_remove(
        split(replace(formatted, lit(TURN_END)), rf"\Q{TURN_START}\E"), ""
    )
    return transform(
        transform(turns, lambda turn: split(turn, "\n", 2)), to_turn_struct
    )


def extract_loss_texts(formatted: Column, loss_spans: Column) -> Column:
    """Extract and unescape the texts covered by the loss mask."""

    def extract_spans(encoded: Column) -> Column:
        texts = transform(
            loss_spans,
            lambda span: substring(encoded, span["start"] + 1, span["length"]),
        )
        return transform(texts, lambda text: _unescape(text.cast("string"), ESCAPES))

    return let(formatted.cast("binary"), extract_spans)


def _build_leaf_paths(messages: DataFrame, store: Store) -> DataFrame:
    """Return every ``message_id`` on the path from a root message to each ``leaf_id``.

    Uses pointer jumping: each self-join doubles both the jump distance and the resolved part of every path. The
    number of iterations is logarithmic in the maximum depth, and each step of a path is emitted once.
    """
    join_keys = ["conv_id", "message_id"]
    ids = messages.select(join_keys)
    replies = messages.filter(col("parent_id") < col("message_id")).select(
        *join_keys, "parent_id"
    )
    ancestors = store(
        null_safe_join(
            replies,
            ids.toDF("conv_id", "parent_id"),
            ["conv_id", "parent_id"],
            "left_semi",
        )
    )
    leaves = null_safe_join(
        ids,
        ancestors.select("conv_id", "parent_id").distinct().toDF(*join_keys),
        join_keys,
        "left_anti",
    )
    paths = [
        store(
            leaves.select("conv_id", col("message_id").alias("leaf_id"), "message_id")
        )
    ]

    def jump_to_ancestors(df: DataFrame) -> DataFrame:
        joined = null_safe_join(
            df.toDF("conv_id", "origin", "message_id"), ancestors, join_keys, "inner"
        )
        return store(joined.select("conv_id", "origin", "parent_id").toDF(*df.columns))

    while not ancestors.isEmpty():
        new_steps, ancestors = run_concurrently(
            messages.sparkSession, jump_to_ancestors, [union_by_name(paths), ancestors]
        )
        paths.append(new_steps)
    return union_by_name(paths)


def _escape(text: Column, escapes: tuple[tuple[str, str], ...]) -> Column:
    return reduce(lambda acc, escape: replace(acc, *map(lit, escape)), escapes, text)


def _unescape(text: Column, escapes: tuple[tuple[str, str], ...]) -> Column:
    return _escape(text, tuple((escaped, raw) for raw, escaped in reversed(escapes)))
