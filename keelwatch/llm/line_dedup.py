"""Fuzzy deduplication of lines across a corpus, using MinHash LSH.

Exact duplicates are collapsed first. Distinct lines that share a signature band become candidates,
are verified by exact Jaccard similarity of their character shingles, and are merged into connected
components by distributed union-find. One line per component is kept.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from keelwatch.llm.arrays import (
    to_bitset,
    to_binary_array,
    lengths_to_offsets,
    from_binary_array,
    slice_text_batches,
    to_utf8_bytes,
)
from keelwatch.llm.components import with_roots
from keelwatch.llm.frames import (
    enrich_documents,
    eval_once,
    limit_arrow_batches,
    row_key,
    scratch_tables,
    unique_column_name,
    remove_lines,
)
from keelwatch.llm.linking import BlockingConfig, UnionFind, cluster_within_groups
from keelwatch.llm.minhash import LSHConfig, MinHasher, hash_shingles
from keelwatch.llm.shared_keys import KeySets, find_shared_keys
from keelwatch.llm.words import WHITE_SPACE
from keelwatch.runtime import materialize

_NON_BLANK_PATTERN = r"[^\x20\x09-\x0D]"
_WHITESPACE_TO_SPACE = bytes.maketrans(WHITE_SPACE, b" " * len(WHITE_SPACE))
# Signatures need several arrays of 8 bytes per character; at this size they fit in the CPU cache.
_SIGNATURE_BATCH_BYTES = 2**17


def dedup_lines(
    docs: DataFrame,
    min_pct: int = 80,
    banding: LSHConfig = LSHConfig(),
    blocking: BlockingConfig = BlockingConfig(),
) -> DataFrame:
    """Remove all but the first line of each component from `text`, and add `n_removed_lines`.

    Lines are lowercased, have ASCII whitespace collapsed and trimmed, and are identified by a
    64-bit hash. Two lines match if their shingles have 100 * intersection >= `min_pct` * union; the
    default banding has 99.8% recall at 80% similarity, and more above that. The first line is chosen
    by smallest doc_id, then by line number. Blank lines are neither compared nor removed.

    Every row is returned, even if it has no lines left. An existing `n_removed_lines` column is
    overwritten, and a null text stays null. Null ids sort last, texts that share an id are ordered
    by hash, and rows with the same id and text keep the same lines. Empty input gives empty output.
    """
    limit_arrow_batches(docs.sparkSession)
    key = row_key(docs, "text")
    rank = F.coalesce(F.col("doc_id").cast("long"), F.lit(2**63 - 1)).alias("rank")
    with scratch_tables(docs.sparkSession) as checkpoint:
        hashed_lines = docs.select(rank, key.alias("key"), "text").mapInArrow(
            partial(_compute_line_signatures, banding),
            "rank long, key long, number int, id long, size long, bands binary",
        )
        distinct_lines = checkpoint(
            hashed_lines.groupBy("id").agg(
                F.min(F.struct("rank", "key", "number")).alias("first"),
                F.any_value("size").alias("size"),
                F.any_value("bands").alias("bands"),
            )
        )
        signatures = distinct_lines.select("id", "bands")
        extract_keys = partial(_extract_band_keys, banding.bands)
        band_keys = find_shared_keys(
            signatures, extract_keys, checkpoint, blocking.hot_holders
        )
        buckets = band_keys.shared.select(
            "id", F.col("leader").alias("group")
        ).distinct()
        members = checkpoint(
            buckets.join(distinct_lines.drop("bands"), "id").withColumn(
                "anchor", F.lit(True)
            )
        )
        candidates = checkpoint(
            _fetch_lines(docs.select(key.alias("key"), "text"), members)
        )
        link_fn = partial(_cluster_cell, banding.width, min_pct)
        components = cluster_within_groups(
            members.drop("first"), candidates, link_fn, checkpoint, blocking
        )
        kept_lines = materialize(
            with_roots(distinct_lines.select("id", "first"), components)
            .groupBy("root")
            .agg(F.min("first").alias("first"))
            .groupBy("first.key")
            .agg(F.collect_list("first.number").alias("numbers"))
        )

    removed_col = unique_column_name(docs, "removed")
    flagged = enrich_documents(
        docs,
        key,
        kept_lines,
        lambda match: {removed_col: _get_removed_line_numbers(match["numbers"])},
    )
    output_columns = {
        "text": remove_lines(F.col("text"), F.col(removed_col)),
        "n_removed_lines": F.coalesce(F.array_size(removed_col), F.lit(0)).cast("long"),
    }
    return flagged.withColumns(output_columns).drop(removed_col)


def drop_emptied_documents(deduped: DataFrame) -> DataFrame:
    """Drop the rows from which `dedup_lines` removed every non-blank line."""
    return deduped.filter(
        (F.col("n_removed_lines") == 0) | F.col("text").rlike(_NON_BLANK_PATTERN)
    )


def _get_removed_line_numbers(kept_numbers: Column) -> Column:
    """Return the numbers of the non-blank lines of `text` that are not in `kept_numbers`."""
    lines = F.split("text", "\n")
    non_blank_numbers = F.array_compact(
        F.transform(lines, lambda line, i: F.when(line.rlike(_NON_BLANK_PATTERN), i))
    )
    return F.array_except(non_blank_numbers, F.coalesce(kept_numbers, F.array()))


def _normalise_line(line: bytes) -> str:
    cleaned = line.translate(_WHITESPACE_TO_SPACE).strip()
    if b"  " in cleaned:
        cleaned = b" ".join(cleaned.split())
    return cleaned.decode(errors="replace").lower()


def _compute_line_signatures(
    banding: LSHConfig, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    hasher = MinHasher(banding)
    for batch in slice_text_batches(batches, _SIGNATURE_BATCH_BYTES):
        records = [
            (row_idx, line_number, normalised)
            for row_idx, text in enumerate(to_utf8_bytes(batch["text"]))
            for line_number, line in enumerate(text.split(b"\n"))
            if (normalised := _normalise_line(line))
        ]
        if records:
            row_indices, line_numbers, lines = zip(*records)
            ids = np.array(
                [xxhash.xxh3_64_intdigest(line.encode()) for line in lines], np.uint64
            )
            band_keys = hasher.band_keys(lines).ravel()
            yield pa.record_batch(
                {
                    "rank": batch["rank"].take(list(row_indices)),
                    "key": batch["key"].take(list(row_indices)),
                    "number": pa.array(line_numbers, pa.int32()),
                    "id": ids.view(np.int64),
                    "size": pa.array([len(line) for line in lines], pa.int64()),
                    "bands": to_binary_array(
                        band_keys, np.full(len(lines), banding.bands)
                    ),
                }
            )


def _extract_band_keys(
    bands: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[KeySets]:
    for batch in batches:
        keys = from_binary_array(batch["bands"], np.int64)
        yield KeySets(batch["id"].to_numpy(), np.full(len(batch), bands), keys)


def _fetch_lines(texts: DataFrame, members: DataFrame) -> DataFrame:
    """Return (id, line) for each candidate, read from the document where it first occurs."""
    refs_by_doc = members.groupBy("first.key").agg(
        F.collect_set(F.struct("id", "first.number")).alias("lines")
    )

    def select_lines(line_refs: Column, lines: Column) -> Column:
        def with_text(line_ref: Column) -> Column:
            line = lines[line_ref["number"]].cast("binary")
            return F.struct(line_ref["id"].alias("id"), line.alias("line"))

        return F.transform(line_refs, with_text)

    texts_with_refs = enrich_documents(
        texts, F.col("key"), refs_by_doc, lambda match: {"wanted": match["lines"]}
    )
    selected_lines = eval_once(
        F.split("text", "\n"), partial(select_lines, F.col("wanted"))
    )
    return texts_with_refs.filter("wanted IS NOT NULL").select(
        F.inline_outer(selected_lines)
    )


def _cluster_cell(
    width: int, min_pct: int, rows: list[dict], clusters: UnionFind
) -> None:
    """Compare each probe with every other cluster of stored lines, merging on its first match."""
    shingles, counts = hash_shingles(
        [_normalise_line(row["line"]) for row in rows], width
    )
    vocabulary, shingle_ids = np.unique(shingles, return_inverse=True)
    spans = pairwise(lengths_to_offsets(counts).tolist())
    bitsets = [
        to_bitset(shingle_ids[start:end], len(vocabulary)) for start, end in spans
    ]

    def is_similar(left: tuple[int, int], right: tuple[int, int]) -> bool:
        n_shared = (left[0] & right[0]).bit_count()
        return 100 * n_shared >= min_pct * (left[1] + right[1] - n_shared)

    stored_by_root: dict[int, list[tuple[int, int]]] = {}
    for row, bitset in zip(rows, bitsets):
        line, root = (bitset, bitset.bit_count()), clusters.find(row["root"])
        cluster = stored_by_root.pop(root, [])
        for other_root in list(stored_by_root) if row["probing"] else ():
            if any(is_similar(line, member) for member in stored_by_root[other_root]):
                clusters.unite(root, other_root)
                cluster += stored_by_root.pop(other_root)
        if row["stored"]:
            cluster.append(line)
        if cluster:
            stored_by_root[clusters.find(root)] = cluster
