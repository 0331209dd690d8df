"""Quality rules: per-text metrics, and boilerplate detection by cross-document line frequency.

Everything here is built from Spark SQL functions; no Python runs on the executors.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from keelwatch.llm.frames import (
    enrich_documents,
    eval_once,
    row_key,
    scratch_tables,
    unique_column_name,
    remove_lines,
)
from keelwatch.operators.joins import skew_safe_join
from keelwatch.runtime import materialize

_WORD_PATTERN = r"[^\x20\x09-\x0D]+"
_SYMBOL_PATTERN = r"[#*$%&|<>]"
_IRREGULAR_SPACE_PATTERN = r"[\x20\x09-\x0D]{2,}|[\x09-\x0D]"


@dataclass(frozen=True)
class QualityRules:
    """Thresholds for removing lines and rejecting documents."""

    min_words: int = 50
    max_repeat_pct: int = 50
    # A line is boilerplate on a host if it appears in more than this many of the host's documents,
    max_line_documents: int = 20
    # or in more than this percentage of them and in at least `min_line_documents`.
    max_line_pct: float = 2.0
    min_line_documents: int = 5
    # Count identical texts as one document, so that a heavily duplicated text is not stripped as
    # boilerplate and deduplication can keep one copy of it.
    copies_count_once: bool = True
    # Reject a document if less than this percentage of its characters remains after line removal.
    min_left_pct: int = 30


def apply_quality_rules(
    docs: DataFrame, rules: QualityRules = QualityRules(), host: str = "source"
) -> DataFrame:
    """Remove each host's boilerplate lines and flag the documents that pass the quality rules.

    Returns every row of `docs` with `text` cleaned, the `add_text_metrics` columns for the
    original text, and:
    - `n_removed_lines`: number of lines removed as boilerplate. Lines are compared lowercased,
      with whitespace collapsed and every number replaced by 0; blank lines are kept.
    - `base_failed`: the text is too short or too repetitive.
    - `kept`: `base_failed` is false and enough text remains after line removal.

    Existing columns with these names are overwritten. A null text stays null and is not kept. Null
    hosts are treated as one host. Rows with the same host and text get the same result, and a
    duplicate row never counts twice; rows that only share an id, or have a null id, are evaluated
    independently. Empty input gives empty output.
    """
    key = row_key(docs, host, "text")
    with scratch_tables(docs.sparkSession) as checkpoint:
        document_key = F.xxhash64("text") if rules.copies_count_once else key
        lines = checkpoint(_hash_lines(docs, key, document_key, host))
        frequent_lines = _find_frequent_lines(lines, rules)
        removals = materialize(
            _aggregate_removals(
                skew_safe_join(lines, frequent_lines, ["host", "line"], "left_semi")
            )
        )

    n_words = F.col("n_words")
    n_repeat_words = F.col("n_repeat_words")
    base_failed = (n_words < rules.min_words) | (
        100 * n_repeat_words > rules.max_repeat_pct * n_words
    )
    # Compute length and key before the join, so the text is not shuffled unless the caller needs it.
    length_col = unique_column_name(docs, "length")
    key_col = unique_column_name(docs, "key")
    docs_with_metrics = add_text_metrics(docs).withColumns(
        {
            "base_failed": base_failed,
            length_col: F.length("text").cast("long"),
            key_col: key,
        }
    )

    def build_output_columns(removal: Column) -> dict[str, Column]:
        remaining_chars = F.col(length_col) - removal["chars"]
        too_much_removed = F.coalesce(
            100 * remaining_chars < rules.min_left_pct * F.col(length_col), F.lit(False)
        )
        return {
            "text": remove_lines(F.col("text"), removal["numbers"]),
            "n_removed_lines": F.coalesce(
                F.array_size(removal["numbers"]), F.lit(0)
            ).cast("long"),
            "kept": ~F.col("base_failed") & ~too_much_removed,
        }

    return enrich_documents(
        docs_with_metrics, F.col(key_col), removals, build_output_columns
    ).drop(length_col, key_col)


def add_text_metrics(docs: DataFrame) -> DataFrame:
    """Add metrics for each full text, all 0 for a null text. Words are split on ASCII whitespace.

    - `n_words` and `word_chars`: number of words, and total code points in them.
    - `n_symbols`: number of characters among `#*$%&|<>`.
    - `n_dup_lines`: number of non-blank lines that duplicate an earlier line.
    - `n_repeat_words`: number of words covered by a trigram that occurs more than once in the text.
    """
    text = F.coalesce("text", F.lit(""))
    metrics_col = unique_column_name(docs, "measures")
    non_blank_lines = F.filter(
        F.split(text, "\n"), lambda line: line.rlike(_WORD_PATTERN)
    )
    word_metrics = eval_once(
        F.regexp_extract_all(text, F.lit(_WORD_PATTERN), 0),
        lambda words: F.array(
            F.size(words),
            F.length(F.concat_ws("", words)),
            _count_repeated_trigram_words(words),
        ),
    )
    metrics = {
        "n_words": F.col(metrics_col)[0],
        "word_chars": F.col(metrics_col)[1],
        "n_symbols": F.regexp_count(text, F.lit(_SYMBOL_PATTERN)),
        "n_dup_lines": eval_once(
            non_blank_lines,
            lambda lines: F.size(lines) - F.size(F.array_distinct(lines)),
        ),
        "n_repeat_words": F.col(metrics_col)[2],
    }
    # The explode stops a later filter on one metric from being pushed down and recomputing them all.
    return (
        docs.withColumn(metrics_col, F.explode_outer(F.array(word_metrics)))
        .withColumns({name: value.cast("long") for name, value in metrics.items()})
        .drop(metrics_col)
    )


def _count_repeated_trigram_words(words: Column) -> Column:
    """Count the words covered by a repeated trigram. Sorting makes duplicate trigrams adjacent."""

    def count_covered_words(sorted_trigrams: Column) -> Column:
        def is_repeated(trigram: Column, i: Column) -> Column:
            previous = F.get(sorted_trigrams, i - 1)
            following = F.get(sorted_trigrams, i + 1)
            return (trigram["hash"] == previous["hash"]) | (
                trigram["hash"] == following["hash"]
            )

        word_positions = F.transform(
            F.filter(sorted_trigrams, is_repeated),
            lambda trigram: F.sequence(trigram["at"], trigram["at"] + 2),
        )
        return F.size(F.array_distinct(F.flatten(word_positions)))

    def count_from_hashes(hashes: Column) -> Column:
        trigrams = F.transform(
            hashes, lambda h, i: F.struct(h.alias("hash"), i.alias("at"))
        )
        all_distinct = F.size(F.array_distinct(hashes)) == F.size(hashes)
        return F.when(all_distinct, 0).otherwise(
            eval_once(F.sort_array(trigrams), count_covered_words)
        )

    trigram_hashes = F.transform(
        F.sequence(F.lit(0), F.size(words) - 3),
        lambda i: F.xxhash64(words[i], words[i + 1], words[i + 2]),
    )
    return F.when(F.size(words) < 3, 0).otherwise(
        eval_once(trigram_hashes, count_from_hashes)
    )


def _hash_lines(
    docs: DataFrame, key: Column, document_key: Column, host: str
) -> DataFrame:
    """Return one narrow row per non-blank line, with the line normalised and hashed."""
    lines = docs.select(
        key.alias("key"),
        document_key.alias("document"),
        F.xxhash64(host).alias("host"),
        F.split("text", "\n").alias("lines"),
    ).select("key", "document", "host", F.posexplode("lines").alias("number", "line"))
    normalised = F.trim(
        F.regexp_replace(F.lower("line"), _IRREGULAR_SPACE_PATTERN, " ")
    )
    return lines.filter(F.col("line").rlike(_WORD_PATTERN)).select(
        "key",
        "document",
        "host",
        "number",
        (F.length("line") + 1).alias("chars"),
        F.xxhash64(F.regexp_replace(normalised, "[0-9]+", "0")).alias("line"),
    )


def _find_frequent_lines(lines: DataFrame, rules: QualityRules) -> DataFrame:
    """Find (host, line) pairs above the thresholds. Distinct counts spread hot keys by document."""
    host_counts = lines.groupBy("host").agg(
        F.count_distinct("document").alias("host_documents")
    )
    line_counts = lines.groupBy("host", "line").agg(
        F.count_distinct("document").alias("documents")
    )
    doc_count = F.col("documents")
    exceeds_max_count = doc_count > rules.max_line_documents
    meets_min_count = doc_count >= rules.min_line_documents
    exceeds_max_pct = 100 * doc_count > rules.max_line_pct * F.col("host_documents")
    candidates = skew_safe_join(
        line_counts.filter(exceeds_max_count | meets_min_count),
        host_counts,
        ["host"],
        "inner",
    )
    return candidates.filter(exceeds_max_count | exceeds_max_pct).select("host", "line")


def _aggregate_removals(lines: DataFrame) -> DataFrame:
    """Collect, per document, the line numbers to remove and their total character count."""
    distinct_lines = lines.select("key", "number", "chars").distinct()
    return distinct_lines.groupBy("key").agg(
        F.collect_list("number").alias("numbers"), F.sum("chars").alias("chars")
    )
