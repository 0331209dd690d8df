"""Exact Jaccard self-join of documents on word n-grams, using a prefix tree.

1. Compute each n-gram's document frequency over the corpus and sort every set from its rarest
   n-gram to its most frequent. N-grams that occur in the same documents become one weighted token.
2. Deduplicate identical sets. Two distinct sets can only match if their prefixes overlap, so each
   is assigned to the tries of its prefix tokens. Tokens with the same leader (the smallest id among
   the documents containing the token) share a trie.
3. Traverse each trie once per set, reusing partial overlaps and pruning subtrees by remaining
   length (`set_trie`). Large tries are split into blocks (`linking`).

Words are split on ASCII whitespace, with A-Z lowercased. A document's set contains its distinct
n-grams, compared by 64-bit hash. A document with fewer than `width` words forms a single n-gram.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from keelwatch.llm.arrays import (
    to_bitset,
    lengths_to_offsets,
    lengths_to_run_ids,
    concat_ranges,
    find_runs,
    slice_text_batches,
    to_utf8_bytes,
)
from keelwatch.llm.components import with_roots
from keelwatch.llm.frames import (
    CheckpointFn,
    enrich_documents,
    row_key,
    scratch_tables,
    unique_column_name,
)
from keelwatch.llm.linking import (
    BlockingConfig,
    UnionFind,
    compare_groups,
    cluster_within_groups,
)
from keelwatch.llm.set_trie import OrderedSet, SetTrie
from keelwatch.llm.shared_keys import KeySets, find_shared_keys
from keelwatch.llm.words import TokenizedTexts
from keelwatch.operators.joins import skew_safe_join
from keelwatch.runtime import materialize

_PAIR_SCHEMA = pa.schema(
    [(name, pa.int64()) for name in ("left", "right", "n_shared", "n_union")]
)


class SimilarPairs(NamedTuple):
    """Result of the similarity join, excluding pairs of documents with identical sets.

    `members` is the input with a `set_id` column, shared by documents with identical sets. `pairs`
    has one row per matching pair of sets: left < right, n_shared and n_union.
    """

    pairs: DataFrame
    members: DataFrame


class _OrderedSets(NamedTuple):
    # (key, size, id): maps each document to the representative of its set.
    documents: DataFrame
    # (id, size, tokens): the distinct sets with enough shared n-grams to reach the threshold.
    sets: DataFrame
    # (group, id, size, anchor): the tries that each of those sets is assigned to.
    members: DataFrame


def cluster_documents(
    docs: DataFrame,
    width: int = 5,
    min_pct: int = 80,
    blocking: BlockingConfig = BlockingConfig(),
) -> DataFrame:
    """Cluster near-duplicate documents, adding `n_shingles` (the set size) and `component_id`.

    Two documents match if 100 * intersection >= `min_pct` * union. `component_id` is the smallest
    doc_id in the document's connected component, including its own.

    Existing columns with these names are overwritten. A text that is null or has no words has an
    empty set and matches nothing. Rows with a null or duplicate id are each compared by their own
    text; a component with only null ids gets a null id. Empty input gives empty output.
    """
    key = row_key(docs, "text")
    with scratch_tables(docs.sparkSession) as checkpoint:
        clustered = _assign_components(docs, key, width, min_pct, blocking, checkpoint)
        component_ids = clustered.groupBy("root").agg(
            F.min("doc_id").alias("component")
        )
        lookup = materialize(
            skew_safe_join(clustered, component_ids, ["root"]).select(
                "key", "size", "component"
            )
        )
    return enrich_documents(
        docs,
        key,
        lookup,
        lambda match: {"n_shingles": match["size"], "component_id": match["component"]},
    )


def drop_near_duplicates(
    docs: DataFrame,
    width: int = 5,
    min_pct: int = 80,
    blocking: BlockingConfig = BlockingConfig(),
) -> DataFrame:
    """Keep the row with the smallest doc_id in each component found by `cluster_documents`.

    Null ids sort last, and ties are broken by a hash of the text. Rows with the same id and text
    are deduplicated. Documents without words match nothing, so they are all kept.
    """
    key = row_key(docs, "text")
    dropped_col = unique_column_name(docs, "dropped")
    with scratch_tables(docs.sparkSession) as checkpoint:
        clustered = _assign_components(docs, key, width, min_pct, blocking, checkpoint)
        sort_key = F.struct(F.isnull("doc_id").alias("unnamed"), "doc_id", "key")
        representatives = clustered.groupBy("root").agg(
            F.min(sort_key)["key"].alias("keeper")
        )
        duplicates = skew_safe_join(clustered, representatives, ["root"]).filter(
            "key != keeper"
        )
        lookup = materialize(duplicates.select("key", "keeper"))
        has_duplicate_rows = not clustered.filter("repeats > 1").isEmpty()
    flagged = enrich_documents(
        docs, key, lookup, lambda match: {dropped_col: match.isNotNull()}
    )
    deduped = flagged.filter(~F.col(dropped_col)).drop(dropped_col)
    return deduped.dropDuplicates(["doc_id", "text"]) if has_duplicate_rows else deduped


def find_similar_pairs(
    docs: DataFrame,
    width: int = 5,
    min_pct: int = 80,
    blocking: BlockingConfig = BlockingConfig(),
) -> SimilarPairs:
    """Find all matching pairs of distinct sets. Edge cases are handled as in `cluster_documents`.

    A cluster of n near duplicates has about n * n / 2 pairs; `cluster_documents` avoids listing them.
    """
    key = row_key(docs, "text")
    with scratch_tables(docs.sparkSession) as checkpoint:
        documents, sets, members = _build_ordered_sets(
            docs, key, width, min_pct, blocking, checkpoint
        )
        raw_pairs = compare_groups(
            members, sets, partial(_find_cell_pairs, min_pct), _PAIR_SCHEMA, blocking
        )
        pairs = materialize(raw_pairs.distinct())
        lookup = materialize(documents.select("key", "id"))
    return SimilarPairs(
        pairs,
        enrich_documents(docs, key, lookup, lambda match: {"set_id": match["id"]}),
    )


def _assign_components(
    docs: DataFrame,
    key: Column,
    width: int,
    min_pct: int,
    blocking: BlockingConfig,
    checkpoint: CheckpointFn,
) -> DataFrame:
    """Return one row per key with doc_id, repeats (the key's row count), size and component root."""
    documents, sets, members = _build_ordered_sets(
        docs, key, width, min_pct, blocking, checkpoint
    )
    components = cluster_within_groups(
        members, sets, partial(_cluster_cell, min_pct), checkpoint, blocking
    )
    key_counts = docs.groupBy(key.alias("key"), "doc_id").agg(
        F.count("*").alias("repeats")
    )
    return checkpoint(
        key_counts.join(with_roots(documents, components).drop("id"), "key")
    )


def _build_ordered_sets(
    docs: DataFrame,
    key: Column,
    width: int,
    min_pct: int,
    blocking: BlockingConfig,
    checkpoint: CheckpointFn,
) -> _OrderedSets:
    if not 0 < min_pct <= 100:
        raise ValueError("min_pct must be above 0 and at most 100")
    texts = docs.select(key.alias("id"), "text")
    sizes, shared_ngrams = find_shared_keys(
        texts, partial(_extract_ngram_sets, width), checkpoint, blocking.hot_holders
    )
    token = F.struct("holders", "token", "weight", "leader")
    # A set with a unique n-gram cannot equal another set, so its digest includes its id.
    id_if_unique = F.when(F.col("shared") < F.col("size"), F.col("id"))
    candidates = checkpoint(
        shared_ngrams.groupBy("id", "holders", "token", "leader")
        .agg(F.count("*").alias("weight"))
        .groupBy("id")
        .agg(
            F.sort_array(F.collect_list(token)).alias("tokens"),
            F.sum("weight").alias("shared"),
        )
        .join(sizes, "id")
        .filter(100 * F.col("shared") >= min_pct * F.col("size"))
        .withColumn(
            "digest",
            F.md5(F.to_json(F.struct(id_if_unique.alias("id"), "tokens.token"))),
        )
    )
    representatives = candidates.groupBy("digest").agg(F.min("id").alias("first"))
    id_mapping = checkpoint(
        skew_safe_join(
            candidates.select("id", "digest"), representatives, ["digest"]
        ).drop("digest")
    )
    sets = checkpoint(
        candidates.join(id_mapping.filter("id = first"), "id").drop("digest", "first")
    )
    documents = sizes.join(id_mapping, "id", "left").select(
        F.col("id").alias("key"), "size", F.coalesce("first", "id").alias("id")
    )
    # The overlap covers a larger fraction of the smaller set in a pair, so its prefix is shorter.
    members = sets.select(
        "id",
        "size",
        _get_prefix_leaders(min_pct, 100).alias("groups"),
        _get_prefix_leaders(2 * min_pct, 100 + min_pct).alias("anchored"),
    ).selectExpr(
        "id",
        "size",
        "size(anchored) AS anchored",
        "posexplode(groups) AS (place, group)",
    )
    members = members.selectExpr("group", "id", "size", "place < anchored AS anchor")
    return _OrderedSets(documents, sets.select("id", "size", "tokens"), members)


def _get_prefix_leaders(numerator: int, denominator: int) -> Column:
    """Return the distinct leaders of the set's prefix tokens, in order.

    A token is in the prefix if it and the tokens after it make up at least
    `numerator / denominator` of the set.
    """

    def accumulate(acc: Column, token: Column) -> Column:
        in_prefix = denominator * acc[0] >= numerator * F.col("size")
        return F.array(acc[0] - token["weight"], acc[1] + in_prefix.cast("long"))

    prefix_length = F.aggregate(
        "tokens", F.array("shared", F.lit(0).cast("long")), accumulate
    )[1]
    return F.array_distinct(F.slice("tokens.leader", 1, prefix_length.cast("int")))


def _extract_ngram_sets(
    width: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[KeySets]:
    for batch in slice_text_batches(batches):
        words = TokenizedTexts(to_utf8_bytes(batch["text"]))
        hashes = words.ngram_hashes(width).view(np.int64)
        counts = words.ngram_counts(width)
        for text_hashes in np.split(hashes, lengths_to_offsets(counts)[1:-1]):
            text_hashes.sort()
        text_ids = lengths_to_run_ids(counts)
        distinct_idx, _ = find_runs(text_ids, hashes)
        sizes = np.bincount(text_ids[distinct_idx], minlength=len(batch))
        yield KeySets(batch["id"].to_numpy().copy(), sizes, hashes[distinct_idx])


def _build_trie_and_probes(rows: list[dict]) -> tuple[SetTrie | None, list[OrderedSet]]:
    """Build the trie of a cell's stored sets and the list of probe sets, each labelled by its root."""
    weights = {
        (t["holders"], t["token"]): t["weight"] for row in rows for t in row["tokens"]
    }
    sorted_tokens = sorted(weights)
    offsets = lengths_to_offsets([weights[token] for token in sorted_tokens])
    first_bit = dict(zip(sorted_tokens, offsets.tolist()))

    def to_ordered_set(row: dict) -> OrderedSet:
        spans = [
            (first_bit[t["holders"], t["token"]], t["weight"]) for t in row["tokens"]
        ]
        return OrderedSet(
            row["root"],
            row["size"],
            to_bitset(concat_ranges(*np.array(spans).T), offsets[-1]),
        )

    sets = [to_ordered_set(row) for row in rows]
    stored = [ordered_set for ordered_set, row in zip(sets, rows) if row["stored"]]
    probes = [ordered_set for ordered_set, row in zip(sets, rows) if row["probing"]]
    return (SetTrie(stored), probes) if stored else (None, [])


def _cluster_cell(min_pct: int, rows: list[dict], clusters: UnionFind) -> None:
    trie, probes = _build_trie_and_probes(rows)
    for probe in probes:
        for match, _ in trie.similar(probe, min_pct, clusters.find):
            clusters.unite(probe.label, match.label)


def _find_cell_pairs(min_pct: int, rows: list[dict]) -> Iterator[dict]:
    trie, probes = _build_trie_and_probes(rows)
    for probe in probes:
        for match, n_shared in trie.similar(probe, min_pct):
            if match.label != probe.label:
                left, right = sorted((probe.label, match.label))
                n_union = probe.size + match.size - n_shared
                yield {
                    "left": left,
                    "right": right,
                    "n_shared": n_shared,
                    "n_union": n_union,
                }
