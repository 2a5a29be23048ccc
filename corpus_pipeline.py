"""From raw documents to a training mix: filter, de-duplicate, decontaminate and resample.

    spark-submit corpus_pipeline.py DATA_DIR OUTPUT

Each stage takes the session, the previous stage's output and the data directory. All stages except the last
preserve the input schema. In every stage, empty input produces empty output, texts are processed without
truncation, and extra columns pass through regardless of their names or null values.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length, struct, when

from crashline.llm.decontamination import decontaminate
from crashline.llm.line_dedup import dedup_lines
from crashline.llm.mixing import mix_sources
from crashline.llm.near_dedup import drop_near_duplicates
from crashline.llm.quality_rules import filter_passing_documents
from crashline.llm.tables import read_documents, read_table
from crashline.llm.text import WORD_PATTERN
from crashline.session import start_session
from crashline.sinks.scratch import materialize, shuffle_cleanup


def filter_by_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail a quality rule, including null and empty texts. Duplicate rows get the same result."""
    return filter_passing_documents(docs)


def remove_repeated_lines(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate three-line windows, keeping the first occurrence, and drop documents this leaves with no words.

    `n_chars` is recomputed for modified texts. Null and empty texts are kept, and duplicate rows get the same result.
    """
    deduped = dedup_lines(docs.select("doc_id", "text", struct("*").alias("row")))
    is_unchanged = col("removed_lines") == 0
    updated_row = (
        col("row")
        .withField("text", col("text"))
        .withField("n_chars", length("text").cast("bigint"))
    )
    filtered = deduped.filter(is_unchanged | col("text").rlike(WORD_PATTERN))
    return filtered.select(
        when(is_unchanged, col("row")).otherwise(updated_row).alias("row")
    ).select("row.*")


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the lowest id in each cluster of documents linked by a five-word shingle similarity of at least 0.8.

    Rows with no words or no id are kept. Rows that share an id are kept or dropped together.
    """
    return drop_near_duplicates(docs)


def remove_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents containing a benchmark item. Null and empty texts are kept; duplicate rows get the same result."""
    return decontaminate(docs, read_table(spark, sf_dir, "benchmark"))


def mix_to_target(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample sources towards equal weights, with the input token count as the budget. Return one row per sample.

    Texts with no words are dropped, a null source is treated as its own source, and duplicate rows count
    separately. Columns added by `mix_sources` overwrite input columns with the same name.
    """
    return mix_sources(docs)


STAGES = [
    ("quality_rules", filter_by_rules),
    ("line_dedup", remove_repeated_lines),
    ("near_dedup", remove_near_duplicates),
    ("decontamination", remove_benchmark_leaks),
    ("mixing", mix_to_target),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Build the training mix from `documents`, materializing each stage's output in the shared directory."""
    docs = read_documents(spark, sf_dir)
    with shuffle_cleanup(spark):
        for name, stage in STAGES:
            docs = materialize(stage(spark, docs, sf_dir), name)
    return docs


if __name__ == "__main__":
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument(
        "data_dir", help="a folder with documents.parquet and benchmark.parquet"
    )
    parser.add_argument("output", help="a new folder for the mix")
    arguments = parser.parse_args()
    run(start_session(), arguments.data_dir).write.parquet(arguments.output)
