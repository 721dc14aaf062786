"""Exact edit-distance matching of whole strings using equi-joins. Distances are measured in Unicode code points."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat_ws,
    count,
    explode,
    greatest,
    least,
    left,
    length,
    levenshtein,
    lit,
    md5,
    right,
    sequence,
    sqrt,
    substr,
    when,
    xxhash64,
)

from trialframe.functions import alias_columns
from trialframe.functions.numbers import integer_divide
from trialframe.operators.groups import GroupedRows
from trialframe.operators.joins import lookup
from trialframe.runtime import checkpoint

# Strings up to this length are matched as one block. Longer ones are split into blocks of at least this size.
MIN_BLOCK_LENGTH = 64


def fuzzy_join(
    df: DataFrame, text_col: str, dictionary: DataFrame, entry_col: str, max_edits: int
) -> DataFrame:
    """Return the distinct pairs of input and dictionary rows within ``max_edits`` edits, with their ``distance``.

    Each dictionary entry is split into ``max_edits + 1`` segments. At least one segment must be unedited, so a
    matching string contains it at nearly the same position (Li, Deng, Wang and Feng, "Pass-Join", 2011). The
    distance is computed only for these candidate pairs.
    """
    n_segments = max_edits + 1

    def extract_segment(column: str, offset: Column | int) -> Column:
        start, stop = (
            integer_divide((col("_number") + boundary) * col("_length"), n_segments)
            for boundary in (0, 1)
        )
        return when(
            start + offset >= 0, substr(column, start + offset + 1, stop - start)
        )

    segments = (
        dictionary.withColumn("_length", length(entry_col))
        .withColumn("_number", explode(lit(list(range(n_segments)))))
        .withColumn("_piece", extract_segment(entry_col, 0))
    )
    # The first intact segment is preceded by at most as many edits as segments. The remaining edits follow it.
    alignments = [
        [length_diff, segment_index, offset]
        for length_diff in range(-max_edits, max_edits + 1)
        for segment_index in range(n_segments)
        for offset in range(-segment_index, segment_index + 1)
        if abs(length_diff - offset) <= max_edits - segment_index
    ]
    length_diff, segment_index, offset = (
        col("_placement")[index] for index in range(3)
    )
    probes = (
        df.withColumn("_placement", explode(lit(alignments)))
        .withColumns(
            {"_length": length(text_col) - length_diff, "_number": segment_index}
        )
        .withColumn("_piece", extract_segment(text_col, offset))
    )
    matches = lookup(probes, segments, ["_length", "_number", "_piece"], "inner")
    candidates = matches.select(*df.columns, *dictionary.columns)
    scored_df = candidates.withColumn(
        "distance", levenshtein(text_col, entry_col, max_edits)
    )
    return scored_df.filter(col("distance") >= 0).distinct()


def find_single_edit_edges(df: DataFrame, key_col: str, text_col: str) -> DataFrame:
    """Return edges between keys that connect distinct strings if and only if a chain of single edits links them.

    Each string is expanded into patterns by replacing one character with a wildcard or inserting a wildcard. Two
    strings are one edit apart exactly when they share a pattern, so each is linked to the pattern's minimum key
    without generating all pairs. Strings that share a pattern differ in one character, so the alphabet size bounds
    their number.

    Long strings are expanded only within blocks whose prefix and suffix match those of another string.
    """
    # Inserting a wildcard makes the pattern one character longer than the string.
    variants = df.select(
        *alias_columns(key=key_col, text=text_col, inserted=explode(lit([0, 1])))
    )
    variants = variants.withColumn("size", length("text") + col("inserted"))
    is_short = col("size") <= MIN_BLOCK_LENGTH
    single_blocks = variants.filter(is_short).select(
        "key", "inserted", *alias_columns(block="text", context=lit(""))
    )
    context_groups = GroupedRows.of(
        checkpoint(_split_into_blocks(variants.filter(~is_short))), ["context"]
    ).totals(sharers=count("*"))
    blocks = single_blocks.unionByName(
        context_groups.rows().filter("sharers > 1").drop("sharers")
    )

    position = col("place")
    inserted = col("inserted")
    pattern_parts = [
        "context",
        left("block", position),
        substr("block", position + 2 - inserted),
    ]
    patterns = blocks.withColumn(
        "place", explode(sequence(lit(0), length("block") + inserted - 1))
    ).select(
        "key",
        *alias_columns(
            high=xxhash64(lit(1), *pattern_parts), low=xxhash64(lit(2), *pattern_parts)
        ),
    )
    edges = patterns.select(
        "key", F.min("key").over(Window.partitionBy("high", "low")).alias("hub")
    )
    return edges.filter(col("key") != col("hub")).distinct()


def _split_into_blocks(variants: DataFrame) -> DataFrame:
    """Split pattern positions into blocks, each with its substring (``block``) and a hash of the rest (``context``).

    Block boundaries depend only on the pattern length, so two strings that share a pattern have the same context for
    the block containing the wildcard. Block size grows with the square root of that length, which balances the number
    of context hashes against the number of patterns.
    """
    pattern_length = col("size")
    start = col("start")
    block_size = greatest(sqrt(pattern_length).cast("int"), lit(MIN_BLOCK_LENGTH))
    stop = least(start + block_size, pattern_length)
    context_hash = md5(
        concat_ws(
            " ",
            pattern_length,
            start,
            left("text", start),
            right("text", pattern_length - stop),
        )
    )
    block = substr("text", start + 1, stop - start - col("inserted"))
    block_starts = variants.withColumn(
        "start", explode(sequence(lit(0), pattern_length - 1, block_size))
    )
    return block_starts.select(
        "key", "inserted", *alias_columns(block=block, context=context_hash)
    )
