"""Queries that run each operator on a full table of a data folder and return verifiable output."""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keelwatch.llm.decontamination import find_contamination
from keelwatch.llm.html_extraction import extract_main_text
from keelwatch.llm.jaccard_join import cluster_documents
from keelwatch.llm.line_dedup import dedup_lines
from keelwatch.llm.quality_rules import apply_quality_rules
from keelwatch.llm.sharding import assign_shards
from keelwatch.llm.toxicity import fit_toxicity, score_toxicity
from keelwatch.llm.warc import read_records, write_archives
from keelwatch.runtime import materialize, get_checkpoint_dir
from keelwatch.sources.files import Location

NUM_SHARDS = 16
TOKENIZER_FILE = "word_bpe_49k.json"
TOXICITY_THRESHOLD = 0.3


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read the Parquet table `name` from a data folder."""
    return spark.read.parquet(f"{folder}/{name}.parquet")


def deduplicated_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's text with exact and near duplicates of earlier lines removed."""
    deduped_df = dedup_lines(read_table(spark, folder, "documents"))
    return deduped_df.select("doc_id", "text", "n_removed_lines")


def near_duplicate_components(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's five-word shingle count and near-duplicate cluster id."""
    clustered_df = cluster_documents(read_table(spark, folder, "documents"))
    return clustered_df.select("doc_id", "n_shingles", "component_id")


def balanced_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Assign each document a shard and slot across 16 shards balanced by byte size."""
    return assign_shards(read_table(spark, folder, "documents"), NUM_SHARDS).select(
        "doc_id",
        "size",
        F.crc32(F.coalesce("text", F.lit(""))).alias("text_crc32"),
        F.lit("bytes").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )


def warc_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Write the pages to temporary WARC archives and read each page's record back."""
    pages_df = read_table(spark, folder, "pages")
    with Location(spark, get_checkpoint_dir(spark)).temporary_folder() as temp_dir:
        index_df = write_archives(
            pages_df, temp_dir.path, captured_at=datetime.now(timezone.utc)
        )
        return materialize(
            read_records(index_df, temp_dir.path).select(
                "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"
            )
        )


def build_packing_report(sequences_df: DataFrame, with_ids: bool = False) -> DataFrame:
    """Return one row per packed piece with a checksum of its token ids; `with_ids` adds the ids."""
    token_ids = F.expr("substring(ids, int(4 * offset + 1), int(4 * length))")
    return sequences_df.select("sequence_id", "ids", F.inline("pieces")).select(
        "doc_id",
        "start",
        "length",
        F.crc32(token_ids).alias("ids_crc32"),
        "doc_tokens",
        "sequence_id",
        "offset",
        *([token_ids.alias("ids")] if with_ids else []),
    )


def benchmark_overlap(spark: SparkSession, folder: str) -> DataFrame:
    """Report each document's count of contaminated words and a digest of the matched items."""
    docs_df, benchmark_df = (
        read_table(spark, folder, name) for name in ("documents", "benchmark")
    )
    return find_contamination(docs_df, benchmark_df).select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("item_ids").cast("long").alias("n_items"),
        F.sha2(F.array_join("item_ids", ","), 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"),
    )


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Score each document's toxicity with a model trained with a quarter of the labels held out."""
    docs_df, labels_df = (
        read_table(spark, folder, name) for name in ("documents", "labels")
    )
    is_held_out = (F.crc32(F.col("doc_id").cast("string")) % 4).eqNullSafe(2)
    return score_toxicity(
        docs_df, fit_toxicity(docs_df, labels_df.filter(~is_held_out))
    ).select(
        "doc_id",
        is_held_out.alias("held_out"),
        "score",
        (F.col("score") >= TOXICITY_THRESHOLD).cast("int").alias("predicted"),
    )


def main_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Extract the main content of each page as plain text."""
    extracted_df = extract_main_text(read_table(spark, folder, "pages"))
    return extracted_df.select("page_id", "url", "text", "n_chars")


def quality_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's quality metrics and whether it passes without host boilerplate."""
    return apply_quality_rules(read_table(spark, folder, "documents")).select(
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        "base_failed",
        "kept",
        "n_removed_lines",
    )
