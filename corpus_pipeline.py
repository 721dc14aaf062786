"""From raw documents to packed training sequences: clean, deduplicate, decontaminate and pack.

Each stage takes a Spark session, the previous stage's output and the input directory. Every stage except the last
preserves its input columns and updates ``n_chars`` where the text has changed. The first stage filters out null and
empty texts; other edge cases are documented on the operator that each stage calls. Empty input produces an empty
result.
"""

from __future__ import annotations

import argparse
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, crc32, length, octet_length, when

from trialframe.llm.decontamination import flag_contamination
from trialframe.llm.lines import drop_shared_lines
from trialframe.llm.near_duplicates import drop_near_duplicates
from trialframe.llm.packing import pack_documents
from trialframe.llm.quality import evaluate_quality
from trialframe.llm.reports import read_corpus_table
from trialframe.runtime import build_session, discarding_scratch, create_scratch_dir
from trialframe.sources.tables import write_table


def apply_quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove non-prose lines and drop documents that are too short, repetitive or mostly non-prose."""
    return _apply_text_operator(docs, lambda df: evaluate_quality(df).filter("kept"))


def deduplicate_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep each line shared by three or more documents in only one of them, and drop documents left blank."""
    is_emptied = (col("n_dropped") > 0) & ~col("text").rlike(r"\S")
    return _apply_text_operator(
        docs, lambda df: drop_shared_lines(df).filter(~is_emptied)
    )


def deduplicate_documents(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep one document per near-duplicate cluster, using an 80% similarity threshold on five-word shingles."""
    return drop_near_duplicates(docs, threshold=0.8, width=5)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that share a ten-word n-gram with a benchmark item."""
    benchmark = read_corpus_table(spark, sf_dir, "benchmark")
    return _apply_text_operator(
        docs, lambda df: flag_contamination(df, benchmark).filter(~col("contaminated"))
    )


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Split tokenized documents into chunks packed into 1,024-token sequences."""
    return pack_documents(docs).withColumn("ids_crc32", crc32("ids"))


STAGES = [
    ("quality_rules", apply_quality_rules),
    ("line_dedup", deduplicate_lines),
    ("near_dedup", deduplicate_documents),
    ("decontamination", decontaminate),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run ``STAGES`` on the documents in ``sf_dir``, materializing each output as Parquet for the next stage."""
    docs = read_corpus_table(spark, sf_dir, "documents")
    scratch_dir = create_scratch_dir(spark)
    for name, stage in STAGES:
        with discarding_scratch():
            stage(spark, docs, sf_dir).write.parquet(f"{scratch_dir}/{name}")
        docs = spark.read.parquet(f"{scratch_dir}/{name}")
    return docs


def _apply_text_operator(
    docs: DataFrame, operator: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Apply an operator that may drop rows or modify text, aliasing passthrough columns to avoid name collisions."""
    core_columns = ("doc_id", "text", "n_chars")
    aliases = [
        name if name in core_columns else f"carried_{index}"
        for index, name in enumerate(docs.columns)
    ]
    result_df = operator(
        docs.toDF(*aliases).withColumn("bytes_before", octet_length("text"))
    )
    if "n_chars" in aliases:
        length_changed = octet_length("text") != col("bytes_before")
        n_chars = length("text").cast(docs.schema["n_chars"].dataType)
        result_df = result_df.withColumn(
            "n_chars", when(length_changed, n_chars).otherwise(col("n_chars"))
        )
    return result_df.select(aliases).toDF(*docs.columns)


if __name__ == "__main__":
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument(
        "--input", required=True, help="the folder that holds documents and benchmark"
    )
    parser.add_argument(
        "--output", required=True, help="the folder to write the packed pieces to"
    )
    folders = parser.parse_args()
    write_table(run(build_session(), folders.input), folders.output)
