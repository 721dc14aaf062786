"""Report jobs that apply one operator to an entire input table and return a compact summary of every row.

Texts and token ids are replaced with hashes, so two runs can be compared without storing the corpus twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array_join,
    btrim,
    col,
    concat,
    crc32,
    length,
    lit,
    regexp_replace,
    sha2,
    size,
    transform,
)

from trialframe.functions import alias_columns
from trialframe.llm.chat import (
    format_reply_trees,
    extract_loss_texts,
    parse_turns,
    turns_to_messages,
)
from trialframe.llm.corpus import WHITE_SPACE
from trialframe.llm.decontamination import flag_contamination
from trialframe.llm.extraction import extract_main_text
from trialframe.llm.lines import drop_shared_lines
from trialframe.llm.near_duplicates import find_near_duplicate_groups
from trialframe.llm.packing import pack_documents
from trialframe.llm.quality import evaluate_quality
from trialframe.llm.scoring import score_documents
from trialframe.llm.substrings import remove_repeated_passages
from trialframe.llm.token_counts import count_tokens


def read_corpus_table(spark: SparkSession, input_dir: str, table: str) -> DataFrame:
    """Read the ``documents``, ``pages``, ``conversations`` or ``benchmark`` table from Parquet."""
    return spark.read.parquet(f"{input_dir}/{table}.parquet")


def repeated_passage_report(spark: SparkSession, input_dir: str) -> DataFrame:
    """Count each document's words in repeated 35-word passages, and hash the remaining words."""
    deduplicated = remove_repeated_passages(
        _read_document_texts(spark, input_dir), width=35
    )
    normalized_text = regexp_replace(
        btrim("text", lit(WHITE_SPACE)), r"[\x09-\x0D]\s*| \s+", " "
    )
    return deduplicated.select(
        "doc_id",
        "n_words",
        "n_removed",
        sha2(normalized_text, 256).alias("kept_sha256"),
    )


def shared_line_report(spark: SparkSession, input_dir: str) -> DataFrame:
    """Count each document's lines dropped for appearing in three or more documents, and hash the remaining text."""
    deduplicated = drop_shared_lines(
        _read_document_texts(spark, input_dir), min_chars=20, min_docs=3
    )
    return deduplicated.select(
        "doc_id", "n_lines", "n_dropped", sha2("text", 256).alias("kept_sha256")
    )


def near_duplicate_report(spark: SparkSession, input_dir: str) -> DataFrame:
    """Group documents by Jaccard similarity of at least 0.85 on five-word shingles, and flag the one to keep."""
    return find_near_duplicate_groups(
        _read_document_texts(spark, input_dir), threshold=0.85, width=5
    )


def language_model_report(spark: SparkSession, input_dir: str) -> DataFrame:
    """Score every document with models trained on 80% of the corpus, holding out the other 20% for evaluation."""
    is_held_out = crc32(col("doc_id").cast("string")) % 5 == 1
    scored = score_documents(_read_document_texts(spark, input_dir), is_held_out)
    baseline_columns = ("n_tokens", "n_known", "train_tokens", "base_score")
    return scored.select("doc_id", "held_out", *baseline_columns, "score", "n_subwords")


def token_count_report(spark: SparkSession, input_dir: str) -> DataFrame:
    """Count each document's bytes and tokens, and flag documents that exceed a 512-token context window."""
    return count_tokens(_read_document_texts(spark, input_dir), limit=512).drop("text")


def quality_report(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return each document's quality metrics, whether it is kept, and the fraction removed by line-level rules."""
    metric_columns = (
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    )
    return evaluate_quality(_read_document_texts(spark, input_dir)).select(
        "doc_id", *metric_columns, "base_failed", "kept", "removed_share"
    )


def chat_report(turns: DataFrame) -> DataFrame:
    """Format turns into conversations, then parse each one back and hash its turns and the text in its loss spans."""
    chats = format_reply_trees(turns_to_messages(turns))
    text = col("text")
    chats = chats.withColumns(
        {
            "turns": parse_turns(text),
            "trained": array_join(extract_loss_texts(text, col("loss_spans")), ""),
        }
    )
    serialized_turns = transform(
        "turns", lambda turn: concat(turn["role"], lit("\n"), turn["text"], lit("\n"))
    )
    summary_columns = alias_columns(
        n_turns=size("turns").cast("long"),
        turns_sha256=sha2(array_join(serialized_turns, ""), 256),
        loss_chars=length("trained").cast("long"),
        loss_sha256=sha2("trained", 256),
        formatted_chars=length(text).cast("long"),
    )
    return chats.select("conv_id", *summary_columns)


def formatted_chats(spark: SparkSession, input_dir: str) -> DataFrame:
    """Format every conversation for training, including its loss mask spans."""
    return format_reply_trees(
        turns_to_messages(read_corpus_table(spark, input_dir, "conversations"))
    )


def packing_report(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return each document piece's position in the packed 1,024-token sequences, with a checksum of its token ids."""
    pieces = pack_documents(
        _read_document_texts(spark, input_dir), length=1024, end_id=0
    )
    checksum = crc32("ids").alias("ids_crc32")
    return pieces.select(
        "doc_id", "start", "length", checksum, "doc_tokens", "sequence_id", "offset"
    )


def main_text_report(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return the extracted main text of every web page and its length."""
    pages = extract_main_text(read_corpus_table(spark, input_dir, "pages"))
    return pages.select(
        "page_id", "url", "text", length("text").cast("long").alias("n_chars")
    )


def contamination_report(spark: SparkSession, input_dir: str) -> DataFrame:
    """Count each document's words covered by benchmark 10-grams, and the benchmark items they match."""
    flagged = flag_contamination(
        _read_document_texts(spark, input_dir),
        read_corpus_table(spark, input_dir, "benchmark"),
        width=10,
    )
    item_columns = alias_columns(
        n_items=size("item_ids").cast("long"),
        items_sha256=sha2(array_join("item_ids", ","), 256),
    )
    return flagged.select("doc_id", "n_words", "n_hit", *item_columns, "contaminated")


def _read_document_texts(spark: SparkSession, input_dir: str) -> DataFrame:
    return read_corpus_table(spark, input_dir, "documents").select("doc_id", "text")
