"""Benchmark decontamination with a broadcast hash set of normalised test n-grams.

The corpus is only scanned, never shuffled. Each word n-gram of a document is looked up by its
hash, and every match is verified against the benchmark's words to rule out hash collisions.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type

from keelwatch.llm.arrays import (
    find,
    lengths_to_run_ids,
    concat_ranges,
    slice_by_size,
    get_text_sizes,
    find_true_spans,
    to_utf8_bytes,
)
from keelwatch.llm.frames import eval_once, limit_arrow_batches, unique_column_name
from keelwatch.llm.words import ASCII_NON_ALPHANUMERICS, TokenizedTexts, hash_windows
from keelwatch.runtime import materialize

_SPAN_TYPE = pa.struct(
    [(name, pa.int32()) for name in ("start", "end", "first_word", "end_word")]
)
_SCAN_RESULT_TYPE = pa.struct(
    [
        ("n_words", pa.int64()),
        ("n_hit", pa.int64()),
        ("item_ids", pa.list_(pa.string())),
        ("spans", pa.list_(_SPAN_TYPE)),
    ]
)
# A prefilter on the hashes' leading bits rejects most n-grams before the binary search.
_FILTER_BITS = 24


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    ngram_size: int = 10,
    max_benchmark_bytes: int = 16 * 2**20,
) -> DataFrame:
    """Flag the words of each document that match an n-gram of a benchmark item (item_id, text).

    Words are runs of digits, letters and non-ASCII characters, with A-Z lower-cased. An n-gram is
    `ngram_size` consecutive words of an item; a shorter item is a single n-gram. Adds or replaces:
    - `n_words` and `n_hit`: the total word count and the number of words in any matching n-gram.
    - `item_ids`: the ids of the matching items, as sorted strings.
    - `spans`: each run of matched words, as UTF-8 byte offsets and word indices, end-exclusive.

    The benchmark size is computed first. A benchmark above `max_benchmark_bytes` is broadcast in
    chunks of about that size, with one corpus scan per chunk. Chunking does not change the result.

    Documents and items whose text is null or has no words match nothing. An item with a null id
    still flags words but is left out of `item_ids`. Rows are processed independently, so ids may be
    null or duplicated. An empty benchmark matches nothing, and an empty corpus returns no rows.
    """
    limit_arrow_batches(docs.sparkSession)
    result_col = unique_column_name(docs, "findings")
    scanned_df = docs.withColumn(
        result_col, F.lit(None).cast(from_arrow_type(_SCAN_RESULT_TYPE))
    )
    for chunk_id, items in enumerate(_chunk_benchmark(benchmark, max_benchmark_bytes)):
        broadcast_index = docs.sparkSession.sparkContext.broadcast(
            _build_ngram_index(items, ngram_size)
        )
        previous_df = materialize(scanned_df) if chunk_id else scanned_df
        scanned_df = previous_df.withColumn(
            result_col, _scan_text(broadcast_index, F.col("text"), F.col(result_col))
        )
    output_columns = {
        field.name: F.col(result_col)[field.name] for field in _SCAN_RESULT_TYPE
    }
    return scanned_df.withColumns(output_columns).drop(result_col)


def drop_contaminated(flagged_df: DataFrame, max_hit_pct: float = 0) -> DataFrame:
    """Keep the `find_contamination` rows in which at most `max_hit_pct` percent of words match."""
    return flagged_df.where(100 * F.col("n_hit") <= max_hit_pct * F.col("n_words"))


def cut_contaminated_spans(flagged_df: DataFrame) -> DataFrame:
    """Replace each span flagged by `find_contamination` with a line break in `text`."""
    spans = F.col("spans")

    def join_clean_segments(text_bytes: Column) -> Column:
        starts = F.concat(F.array(F.lit(0)), spans["end"])
        ends = F.concat(spans["start"], F.array(F.length(text_bytes)))
        segments = F.zip_with(
            starts,
            ends,
            lambda start, end: text_bytes.substr(start + 1, end - start).cast("string"),
        )
        return F.array_join(segments, "\n")

    clean_text = eval_once(F.col("text").cast("binary"), join_clean_segments)
    return flagged_df.withColumn(
        "text", F.when(F.size(spans) > 0, clean_text).otherwise(F.col("text"))
    )


def _chunk_benchmark(benchmark: DataFrame, max_bytes: int) -> Iterator[pa.Table]:
    """Yield the deduplicated items, hash-partitioned into chunks of up to about `max_bytes`."""
    items = benchmark.select(F.col("item_id").cast("string"), "text").distinct()
    (total_bytes,) = items.select(
        F.sum(F.octet_length(F.concat_ws(" ", "item_id", "text")))
    ).first()
    num_chunks = (total_bytes or 0) // max_bytes + 1
    for chunk_id in range(num_chunks):
        yield items.where(
            F.pmod(F.xxhash64("item_id", "text"), F.lit(num_chunks)) == chunk_id
        ).toArrow()


def _leading_bits(hashes: np.ndarray) -> np.ndarray:
    return (hashes >> np.uint64(64 - _FILTER_BITS)).view(np.int64)


def _build_ngram_index(items: pa.Table, ngram_size: int) -> dict:
    """Build an index of sorted n-gram hashes, with the item and byte range of each n-gram."""
    words = TokenizedTexts(to_utf8_bytes(items["text"]), ASCII_NON_ALPHANUMERICS)
    hashes = words.ngram_hashes(ngram_size)
    counts = words.ngram_counts(ngram_size)
    order = np.argsort(hashes)
    item_indices = lengths_to_run_ids(counts)[order]
    first_words = concat_ranges(words.bounds[:-1], counts)[order]
    widths = np.minimum(words.counts, ngram_size)[item_indices]
    prefilter = np.zeros(2**_FILTER_BITS, bool)
    prefilter[_leading_bits(hashes)] = True
    return {
        "occupied": prefilter,
        "hashes": hashes[order],
        "widths": np.unique(widths).tolist(),
        "windows": np.column_stack(
            (
                item_indices,
                words.starts[first_words],
                words.ends[first_words + widths - 1],
            )
        ),
        "data": words.data,
        "item_ids": items["item_id"].to_pylist(),
    }


def _scan_text(
    broadcast_index: Broadcast, text: Column, previous_result: Column
) -> Column:
    """Scan `text` against one benchmark chunk and merge the matches into `previous_result`."""

    @F.arrow_udf(from_arrow_type(_SCAN_RESULT_TYPE))
    def scan_windows(texts: pa.Array, previous_results: pa.Array) -> pa.Array:
        results = []
        for rows in slice_by_size(get_text_sizes(texts)):
            words = TokenizedTexts(to_utf8_bytes(texts[rows]), ASCII_NON_ALPHANUMERICS)
            results += _build_scan_results(
                words, broadcast_index.value, previous_results[rows].to_pylist()
            )
        return pa.array(results, _SCAN_RESULT_TYPE)

    # Mark the UDF nondeterministic so that filter pushdown does not evaluate it a second time.
    return scan_windows.asNondeterministic()(text, previous_result)


def _find_verified_hits(
    words: TokenizedTexts, index: dict
) -> Iterator[tuple[int, slice, frozenset]]:
    """Yield the text index, word slice and item ids of each occurrence of a benchmark n-gram."""
    word_hashes = words.hashes()
    item_ids_by_ngram = {}
    for width in index["widths"]:
        hashes = hash_windows(word_hashes, width)
        candidates = np.flatnonzero(index["occupied"][_leading_bits(hashes)])
        found, index_starts = find(index["hashes"], hashes[candidates])
        first_words = candidates[found]
        index_ends = np.searchsorted(index["hashes"], hashes[first_words], "right")
        text_indices = np.searchsorted(words.bounds, first_words, "right") - 1
        in_bounds = first_words + width <= words.bounds[text_indices + 1]
        for text_idx, first_word, lo, hi in np.column_stack(
            (text_indices, first_words, index_starts, index_ends)
        )[in_bounds]:
            ngram = tuple(
                words.data[
                    words.starts[first_word] : words.ends[first_word + width - 1]
                ].split()
            )
            if ngram not in item_ids_by_ngram:
                item_ids_by_ngram[ngram] = frozenset(
                    index["item_ids"][item_idx]
                    for item_idx, start, stop in index["windows"][lo:hi]
                    if tuple(index["data"][start:stop].split()) == ngram
                )
            if item_ids_by_ngram[ngram]:
                yield text_idx, slice(
                    first_word, first_word + width
                ), item_ids_by_ngram[ngram]


def _build_scan_results(
    words: TokenizedTexts, index: dict, previous_results: list[dict | None]
) -> list[dict]:
    """Return one scan result per text in `words`, merged with its previous result."""
    results = [
        previous or {"n_words": count, "n_hit": 0, "item_ids": [], "spans": []}
        for previous, count in zip(previous_results, words.counts.tolist())
    ]
    hit_mask = np.zeros(len(words.starts), bool)
    id_sets_by_text = {}
    for text_idx, word_slice, item_ids in _find_verified_hits(words, index):
        hit_mask[word_slice] = True
        id_sets_by_text.setdefault(text_idx, set()).add(item_ids)
    for text_idx, id_sets in id_sets_by_text.items():
        result, word_offset, byte_offset = (
            results[text_idx],
            words.bounds[text_idx],
            words.origins[text_idx],
        )
        text_hits = hit_mask[word_offset : words.bounds[text_idx + 1]]
        for span in result["spans"]:
            text_hits[span["first_word"] : span["end_word"]] = True
        result["n_hit"] = int(text_hits.sum())
        result["item_ids"] = sorted(set(result["item_ids"]).union(*id_sets) - {None})
        result["spans"] = [
            {
                "start": words.starts[word_offset + first_word] - byte_offset,
                "end": words.ends[word_offset + end_word - 1] - byte_offset,
                "first_word": first_word,
                "end_word": end_word,
            }
            for first_word, end_word in zip(*find_true_spans(text_hits))
        ]
    return results
