"""Queries that run each corpus operator with production settings on the full text tables in a data directory."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, crc32, exists, length

from crashline.llm.decontamination import find_leaks
from crashline.llm.html_extraction import extract_main_text
from crashline.llm.licenses import scan_licenses, train_license_model
from crashline.llm.line_dedup import dedup_lines
from crashline.llm.mixing import mix_sources
from crashline.llm.near_dedup import MinHash, near_duplicate_components
from crashline.llm.quality_model import score_quality, train_quality_model
from crashline.llm.quality_rules import RATIOS, apply_rules
from crashline.llm.substring_dedup import dedup_passages
from crashline.llm.tables import read_documents, read_table
from crashline.llm.token_counts import (
    Tokenizer,
    TokenRollup,
    count_tokens,
    build_insert_deltas,
)
from crashline.sinks.scratch import create_scratch_dir

TOKENIZER_FILES = ("byte_bpe_50k.tiktoken", "byte_bpe_multi_50k.tiktoken")


def temperature_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resample documents to roughly balance their sources, returning one row per sampled copy."""
    return mix_sources(read_documents(spark, data_dir))


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a quality model and score each document. Labels for a third of the IDs are held out from training."""
    docs = read_documents(spark, data_dir)
    held_out = crc32(col("doc_id").cast("string")) % 3 == 1
    model = train_quality_model(
        docs, read_table(spark, data_dir, "labels").filter(~held_out)
    )
    return score_quality(docs, model).select(
        "doc_id", held_out.alias("held_out"), "score", "predicted"
    )


def license_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect each document's license and the paragraphs containing license notices."""
    docs = read_documents(spark, data_dir)
    return scan_licenses(docs, train_license_model(docs)).select(
        "doc_id", "license", "licenses", "notices"
    )


def token_totals(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Build a new rollup and return its document and token counts by source, language and tokenizer version."""
    tokenizers = [Tokenizer(name, tokenizer_dir) for name in TOKENIZER_FILES]
    rollup = TokenRollup(spark, create_scratch_dir(spark, "token-totals"))
    rollup.commit(
        "load",
        build_insert_deltas(count_tokens(read_documents(spark, data_dir), tokenizers)),
    )
    return rollup.totals()


def rule_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's counts, ratios and failed quality rules."""
    evaluated = apply_rules(read_documents(spark, data_dir))
    short_or_repetitive = exists(
        "failed_rules", lambda name: name.isin("too_short", "repeated_words")
    )
    count_cols = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
    return evaluated.select(
        "doc_id",
        *count_cols,
        short_or_repetitive.alias("base_failed"),
        "kept",
        "failed_rules",
        *RATIOS
    )


def without_repeated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove from each document the three-line windows that occur earlier in the corpus."""
    return dedup_lines(read_documents(spark, data_dir).select("doc_id", "text"))


def main_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The article of each web page as plain text."""
    extracted = extract_main_text(read_table(spark, data_dir, "pages"))
    return extracted.select(
        "page_id",
        "url",
        "text",
        length("text").cast("bigint").alias("n_chars"),
        "content_path",
    )


def without_repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove passages of 50 or more words that occur in an earlier document, and report their sources."""
    deduped = dedup_passages(read_documents(spark, data_dir).select("doc_id", "text"))
    sources_expr = "array_distinct(passages.source_doc_id) AS source_doc_ids"
    return deduped.selectExpr(
        "doc_id",
        "removed_words > 0 AS has_repeats",
        "removed_words",
        sources_expr,
        "passages",
        "text",
    )


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag benchmark contamination in each document, listing the matched items and their edit counts."""
    scanned = find_leaks(
        read_documents(spark, data_dir), read_table(spark, data_dir, "benchmark")
    )
    return scanned.selectExpr(
        "doc_id",
        "size(leaks) > 0 AS contaminated",
        "leaks.item_id AS item_ids",
        "leaks",
    )


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster near-duplicate documents using four-word shingles and a minimum similarity of 0.8."""
    return near_duplicate_components(
        read_documents(spark, data_dir), MinHash(shingle_words=4)
    )
