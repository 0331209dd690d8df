"""Tests for n-gram hashing, count aggregation, scratch tables and connected components."""

from __future__ import annotations

from random import Random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from keelwatch.llm.components import connected_components
from keelwatch.llm.frames import aggregate_text_counts, scratch_tables
from keelwatch.llm.words import TokenizedTexts
from keelwatch.sources.files import Location
from tests.llm import brute_force
from tests.llm.support import make_documents, table
from tests.support import simulate_cluster


@settings(deadline=None, database=None)
@given(st.lists(st.text("aAbÉé\0 \n\xa0", max_size=40), max_size=6), st.integers(1, 4))
def test_ngram_hashes_are_equal_iff_ngrams_are_equal(texts, width):
    hashes = (
        TokenizedTexts([text.encode() for text in texts]).ngram_hashes(width).tolist()
    )
    ngrams = [
        tuple(words[start : start + width])
        for words in map(brute_force.tokenize, texts)
        for start in range(max(len(words) - width + 1, bool(words)))
    ]
    assert len(hashes) == len(ngrams)
    assert len(set(hashes)) == len(set(ngrams)) == len(set(zip(hashes, ngrams)))


def test_sums_counters_across_tasks(spark):
    def count_lengths(counters, texts):
        np.add.at(counters, [len(text or "") for text in texts.to_pylist()], 1)

    docs = make_documents(spark, [(n, "x" * (n % 300) or None) for n in range(900)])
    assert aggregate_text_counts(docs, 301, count_lengths).tolist() == [3] * 300 + [0]


def test_scratch_tables_use_checkpoint_dir_and_are_deleted_on_failure(spark):
    with pytest.raises(ZeroDivisionError), scratch_tables(spark) as materialize:
        path = materialize(spark.range(3)).inputFiles()[0]
        assert (
            spark.conf.get("spark.checkpoint.dir") in path
            and Location(spark, path).exists()
        )
        raise ZeroDivisionError
    assert not Location(spark, path).exists()


def test_connected_components_resolves_long_chain_and_hub_across_partitions(spark):
    chain = Random(1).sample(range(-100, 100), 200)
    edges = [
        *zip(chain, chain[1:]),
        *((5000, n) for n in range(1000, 1300)),
        (7000, 7000),
    ] * 2
    with simulate_cluster(spark), scratch_tables(spark) as materialize:
        components_df = connected_components(
            table(spark, "a long, b long", edges).repartition(8), materialize
        )
        roots = sorted(components_df.collect())
    expected = brute_force.components({node for edge in edges for node in edge}, edges)
    assert roots == sorted(
        (node, root) for node, root in expected.items() if node != root
    )


def test_edge_duplicated_across_partitions_converges_without_shuffle_join(spark):
    edges = spark.range(8, numPartitions=8).selectExpr("2L", "1L")
    with scratch_tables(spark) as materialize:
        allowed_writes = iter([materialize] * 4)
        assert connected_components(
            edges, lambda df: next(allowed_writes)(df)
        ).collect() == [(2, 1)]
