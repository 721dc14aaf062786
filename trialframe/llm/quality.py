"""Heuristic quality filtering: remove non-prose lines, then reject documents that lose too much text as a result.

The rules follow those published for C4 (Raffel et al., 2020) and RefinedWeb (Penedo et al., 2023). All logic uses
row-level column expressions, so there is no shuffle and no Python runs on the executors.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_distinct,
    array_join,
    array_remove,
    col,
    get,
    least,
    length,
    lit,
    ltrim,
    regexp_count,
    sequence,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
)

from trialframe.functions import let, alias_columns
from trialframe.llm.corpus import WHITE_SPACE, null_to_empty, expand_struct

RULES = ("navigation", "boilerplate", "punctuation")

# Patterns that identify a short line as site boilerplate rather than content.
BOILERPLATE = (
    "accept (all )?cookies",
    "all rights reserved",
    "click here",
    "cookie (policy|settings)",
    "enable javascript",
    "javascript (is|must be) (disabled|enabled|required)",
    "lorem ipsum",
    "privacy policy",
    "share (this )?on (facebook|twitter)",
    "subscribe to our newsletter",
    "terms of (service|use)",
    "uses? cookies",
)
# Patterns for link and button labels, matched against the whole line.
NAVIGATION = (
    "back to top",
    "home",
    "log ?(in|out)",
    "menu",
    "(next|previous)( page| post)?",
    "read more",
    "search",
    "sign (in|out|up)",
    "skip to (main )?content",
)

_SPACE = r"[\x20\x09-\x0D]"
_SYMBOL = "[#*$%&|<>]"
_SYMBOL_OR_EXCLAMATION = "[#*$%&|<>!]"
_MENU_SEPARATOR = " [|>»›·•] "
# Punctuation that ends a sentence or introduces a list in Latin, Arabic, Indic and East Asian scripts.
_SENTENCE_MARK = "[.!?:…؟۔।。！？：]"


@dataclass(frozen=True)
class QualityRules:
    """Thresholds for the line-level and document-level quality rules."""

    # Line level: a menu has at least two separators and entries of at most this many characters on average.
    max_menu_entry_chars: int = 25
    # Line level: only lines up to this length are matched against the boilerplate and navigation patterns.
    max_notice_chars: int = 200
    # Line level: maximum fraction of characters that are symbols or exclamation marks, ignoring the first three.
    max_symbol_share: float = 0.1
    # Document level: maximum fraction of characters in removed lines.
    max_removed_share: float = 0.4
    # Document level: minimum word count, n-gram size, and maximum percentage of words in repeated n-grams.
    min_words: int = 20
    repeat_width: int = 8
    max_repeat_percent: int = 30


def evaluate_quality(
    docs: DataFrame, rules: QualityRules = QualityRules()
) -> DataFrame:
    """Remove lines that violate a rule from ``text``, and flag whether each document should be ``kept``.

    A line is removed if it is navigation (a menu or standalone link), boilerplate (a short notice), or badly punctuated
    (no sentence punctuation, or too many symbols). ``removed_lines`` counts these lines by the first rule violated,
    and ``removed_share`` is their fraction of the characters. Blank lines are preserved.

    Metrics are also computed on the original text: ``n_words``, ``word_chars``, ``n_symbols``, ``n_dup_lines``
    (duplicates of an earlier line) and ``n_repeat_words`` (words in a repeated n-gram). ``base_failed`` is true if the
    text is too short or too repetitive. A document is kept unless that is true or ``removed_share`` is too high.

    Each input row produces one output row, based only on its own untruncated text. A null text is treated as empty,
    so it fails the minimum word count.
    """
    with_metrics = expand_struct(
        docs,
        let(
            split(null_to_empty(), _SPACE),
            lambda parts: _compute_text_metrics(parts, rules),
        ),
    )
    too_repetitive = 100 * col("n_repeat_words") > rules.max_repeat_percent * col(
        "n_words"
    )
    with_metrics = with_metrics.withColumn(
        "base_failed", (col("n_words") < rules.min_words) | too_repetitive
    )
    lines = transform(
        split(null_to_empty(), "\n"),
        lambda line: struct(
            *alias_columns(text=line, rule=_first_violated_rule(line, rules))
        ),
    )
    cleaned = expand_struct(with_metrics, let(lines, _drop_failed_lines))
    return cleaned.withColumn(
        "kept", ~col("base_failed") & (col("removed_share") <= rules.max_removed_share)
    )


def _first_violated_rule(line: Column, rules: QualityRules) -> Column:
    """Return the first of the ``RULES`` that the line violates, or null if there is none."""
    line_length = length(line)
    is_menu = let(
        regexp_count(line, lit(_MENU_SEPARATOR)),
        lambda n_separators: (n_separators >= 2)
        & (line_length <= rules.max_menu_entry_chars * (n_separators.cast("long") + 1)),
    )
    is_short = line_length <= rules.max_notice_chars
    is_link = is_short & line.rlike(rf"(?i)^\W*({'|'.join(NAVIGATION)})\W*$")
    is_boilerplate = is_short & line.rlike(rf"(?i)\b({'|'.join(BOILERPLATE)})\b")
    too_many_symbols = (
        _count_matches(line, _SYMBOL_OR_EXCLAMATION) - 3
        > rules.max_symbol_share * line_length
    )
    return (
        when(_is_blank(line), lit(None))
        .when(is_menu | is_link, "navigation")
        .when(is_boilerplate, "boilerplate")
        .when(~line.rlike(_SENTENCE_MARK) | too_many_symbols, "punctuation")
    )


def _drop_failed_lines(lines: Column) -> Column:
    def count_violations(rule: str) -> Column:
        return (
            size(F.filter(lines, lambda line: line["rule"] == rule))
            .cast("long")
            .alias(rule)
        )

    def count_chars(selected_lines: Column) -> Column:
        return aggregate(
            selected_lines, lit(0), lambda acc, line: acc + length(line["text"])
        )

    failed_lines = F.filter(lines, lambda line: line["rule"].isNotNull())
    fields = alias_columns(
        text=array_join(
            F.filter(lines, lambda line: line["rule"].isNull())["text"], "\n"
        ),
        removed_lines=struct(*map(count_violations, RULES)),
        removed_share=when(
            size(failed_lines) > 0, count_chars(failed_lines) / count_chars(lines)
        ).otherwise(0.0),
    )
    return struct(*fields)


def _compute_text_metrics(parts: Column, rules: QualityRules) -> Column:
    """Return a struct of text metrics, where ``parts`` is the text split on each whitespace character."""
    text = null_to_empty()
    words = array_remove(parts, "")
    lines = F.filter(split(text, "\n"), lambda line: ~_is_blank(line))
    counts = {
        "n_words": size(words),
        "word_chars": length(text) - size(parts) + 1,
        "n_symbols": _count_matches(text, _SYMBOL),
        "n_dup_lines": let(
            lines,
            lambda non_blank_lines: size(non_blank_lines)
            - size(array_distinct(non_blank_lines)),
        ),
        "n_repeat_words": let(
            words,
            lambda word_array: _count_repeated_words(word_array, rules.repeat_width),
        ),
    }
    return struct(*(count.cast("long").alias(name) for name, count in counts.items()))


def _count_repeated_words(words: Column, width: int) -> Column:
    """Count the words covered by a repeated n-gram. Sorting makes duplicate n-grams adjacent in ``O(n log n)``."""

    def find_duplicate_starts(sorted_ngrams: Column) -> Column:
        def is_duplicate(entry: Column, index: Column) -> Column:
            prev_ngram, next_ngram = (
                get(sorted_ngrams, index + offset)["window"] for offset in (-1, 1)
            )
            return (entry["window"] == prev_ngram) | (entry["window"] == next_ngram)

        return sort_array(F.filter(sorted_ngrams, is_duplicate)["start"])

    def count_covered_words(starts: Column) -> Column:
        increments = transform(
            starts,
            lambda start, index: least(start - get(starts, index - 1), lit(width)),
        )
        return aggregate(increments, lit(0), lambda acc, increment: acc + increment)

    def count_words_in_duplicates(ngrams: Column) -> Column:
        sorted_ngrams = sort_array(
            transform(
                ngrams,
                lambda ngram, start: struct(*alias_columns(window=ngram, start=start)),
            )
        )
        all_distinct = size(array_distinct(ngrams)) == size(ngrams)
        return when(all_distinct, 0).otherwise(
            let(let(sorted_ngrams, find_duplicate_starts), count_covered_words)
        )

    starts = sequence(lit(1), size(words) - width + 1)
    ngrams = transform(
        starts, lambda start: array_join(F.slice(words, start, width), " ")
    )
    return when(size(words) > width, let(ngrams, count_words_in_duplicates)).otherwise(
        0
    )


def _is_blank(line: Column) -> Column:
    return ltrim(line, lit(WHITE_SPACE)) == ""


def _count_matches(text: Column, pattern: str) -> Column:
    return regexp_count(text, lit(pattern))
