"""Tests that queries with exact results match their reference SQL on sample and edge-case data."""

from __future__ import annotations

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from keelwatch.llm import queries
from keelwatch.llm.plain_sql import load_sql
from tests.llm.support import replace_random_words, random_text
from tests.support import assert_same_rows, run_sql

QUERIES_WITH_REFERENCE_SQL = [
    "near_duplicate_components",
    "warc_round_trip",
    "benchmark_overlap",
    "quality_verdicts",
]


@pytest.fixture(scope="module")
def odd_corpus(tmp_path_factory) -> str:
    """Write synthetic texts with nulls, blanks, (near) duplicates, boilerplate and contamination."""
    texts = [
        None,
        "",
        " \n\t",
        "One two",
        "one\vTWO",
        "É é\xa0x #",
        "la la la " * 40,
        "a\na\n\na",
    ]
    texts += [
        replace_random_words(random_text(1, 80), seed, seed % 4)
        for seed in range(2, 14)
    ]
    texts += [
        f"Page {n}  of {random_text(20, 30)}\n{random_text(n, 4 * n - 110)}"
        for n in range(30, 46)
    ]
    ids = range(len(texts), 0, -1)
    items = [
        None,
        "...",
        "ONE, two!",
        random_text(1, 12),
        random_text(31, 10),
        "la " * 11,
    ]
    tables = {
        "documents": {
            "doc_id": ids,
            "text": texts,
            "source": [[None, "a"][n % 2] for n in ids],
        },
        "pages": {
            "page_id": ids,
            "url": [f"https://example.com/{n}" for n in ids],
            "html": texts,
        },
        "benchmark": {"item_id": [1, 2, 10, 9, None, 9], "text": items},
    }
    data_dir = tmp_path_factory.mktemp("corpus")
    for name, columns in tables.items():
        pq.write_table(pa.table(columns), data_dir / f"{name}.parquet")
    return str(data_dir)


@pytest.mark.parametrize("tables", ["sample_data", "odd_corpus"])
@pytest.mark.parametrize("name", QUERIES_WITH_REFERENCE_SQL)
def test_query_matches_reference_sql(spark, request, name, tables):
    data_dir = request.getfixturevalue(tables)
    assert_same_rows(
        getattr(queries, name)(spark, data_dir), run_sql(data_dir, load_sql(name))
    )
