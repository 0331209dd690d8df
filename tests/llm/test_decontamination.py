"""Tests that decontamination flags exactly the same words as a brute-force n-gram search."""

from __future__ import annotations

import hashlib
from unittest import mock

import numpy as np
import pyarrow as pa
import pytest

from keelwatch.llm import decontamination, queries
from keelwatch.llm.decontamination import (
    cut_contaminated_spans,
    drop_contaminated,
    find_contamination,
)
from keelwatch.llm.words import TokenizedTexts
from tests.llm import brute_force
from tests.llm.support import (
    collect_and_check_passthrough,
    read_column_by_id,
    make_documents,
    random_text,
    table,
)
from tests.support import physical_plan

QUESTION = random_text(1, 25).split()
BENCHMARK_ITEMS = {
    2: " ".join(QUESTION),
    10: ", ".join(QUESTION[10:]),
    3: "What is 2+2?",
    4: "Über",
    5: "?!",
    6: None,
}
TEXTS = {
    1: None,
    2: "",
    3: f"é before: {'-'.join(QUESTION[:12])}; between. WHAT is 2 2, after",
    4: " ".join(QUESTION[:9]),
    5: " ".join(QUESTION[9:]),
    6: "what is 2",
    7: "2 über Über",
    8: f"{random_text(2, 150_000)} {' '.join(QUESTION)}",
}


def make_benchmark(spark, items):
    return table(spark, "item_id long, text string", items)


def collect_contamination(flagged_df) -> dict:
    return {
        row.doc_id: (row.n_words, row.n_hit, row.item_ids)
        for row in collect_and_check_passthrough(flagged_df)
    }


def test_sample_documents_match_brute_force_without_shuffle(
    spark, sample_data, sample_texts
):
    items = read_column_by_id(sample_data, "benchmark", "item_id", "text")
    result = queries.benchmark_overlap(spark, sample_data)
    assert "Exchange" not in physical_plan(result)
    assert sorted(result.collect()) == [
        (
            doc_id,
            n_words,
            n_hit,
            len(ids),
            hashlib.sha256(",".join(ids).encode()).hexdigest(),
            n_hit > 0,
        )
        for doc_id, (n_words, n_hit, ids) in sorted(
            brute_force.compute_contamination(sample_texts, items).items()
        )
    ]


@pytest.mark.parametrize(
    "max_bytes", [10**6, 150], ids=["one broadcast", "several broadcasts"]
)
def test_edge_case_texts_and_benchmark_items(spark, max_bytes):
    docs = make_documents(spark, TEXTS.items()).coalesce(1)
    benchmark_df = make_benchmark(spark, [*BENCHMARK_ITEMS.items()] * 2)
    flagged_df = find_contamination(docs, benchmark_df, max_benchmark_bytes=max_bytes)
    assert collect_contamination(flagged_df) == brute_force.compute_contamination(
        TEXTS, BENCHMARK_ITEMS
    )
    assert collect_contamination(flagged_df)[5][2] == ["10", "2"]
    assert {row.doc_id for row in drop_contaminated(flagged_df).collect()} == {
        1,
        2,
        4,
        6,
    }
    assert {row.doc_id for row in drop_contaminated(flagged_df, 1).collect()} == {
        1,
        2,
        4,
        6,
        8,
    }
    cleaned_texts = {
        row.doc_id: row.text for row in cut_contaminated_spans(flagged_df).collect()
    }
    assert [cleaned_texts[doc_id] for doc_id in (1, 3, 6)] == [
        None,
        "é before: \n; between. \n, after",
        TEXTS[6],
    ]


def test_hash_collisions_do_not_cause_false_positives():
    items = pa.table({"item_id": ["1", "2"], "text": ["one two", "three four"]})
    tokenized = TokenizedTexts([b"one four", b"and one  two"])
    with mock.patch.object(
        TokenizedTexts, "hashes", lambda self: np.ones(len(self.starts), np.uint64)
    ):
        results = decontamination._build_scan_results(
            tokenized, decontamination._build_ngram_index(items, 10), [None] * 2
        )
    assert [(result["n_hit"], result["item_ids"]) for result in results] == [
        (0, []),
        (2, ["1"]),
    ]


def test_null_and_duplicate_ids(spark):
    docs = make_documents(spark, [(None, "a b"), (1, "a"), (1, "a"), (1, "c")])
    rows = find_contamination(docs, make_benchmark(spark, [(None, "a")])).collect()
    assert [(row.n_hit, row.item_ids) for row in rows] == [
        (1, []),
        (1, []),
        (1, []),
        (0, []),
    ]


def test_empty_tables(spark):
    assert (
        find_contamination(
            make_documents(spark, []), make_benchmark(spark, BENCHMARK_ITEMS.items())
        ).collect()
        == []
    )
    uncontaminated_df = find_contamination(
        make_documents(spark, [(1, "a b")]), make_benchmark(spark, [])
    )
    assert collect_contamination(uncontaminated_df) == {1: (2, 0, [])}
