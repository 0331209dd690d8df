"""Tests that quality metrics match the reference and that boilerplate is removed per host."""

from __future__ import annotations

import re
from random import Random

import pytest

from keelwatch.llm import queries
from keelwatch.llm.quality_rules import QualityRules, apply_quality_rules
from tests.llm import brute_force
from tests.llm.support import (
    PYTHON_NODE_PATTERN,
    collect_and_check_passthrough,
    read_column_by_id,
    make_documents,
    random_text,
)
from tests.support import physical_plan, capture_write_plans

METRIC_COLUMNS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")


def test_evaluates_sample_documents_without_python_udfs(
    spark, sample_data, sample_texts
):
    with capture_write_plans(spark) as plans:
        result = queries.quality_verdicts(spark, sample_data)
    assert not re.search(PYTHON_NODE_PATTERN, "".join([*plans, physical_plan(result)]))
    rows = result.collect()
    quality_labels = read_column_by_id(sample_data, "labels", "doc_id", "quality")
    assert len(rows) == len(sample_texts)
    for row in rows:
        assert row[1:6] == brute_force.compute_quality_metrics(sample_texts[row.doc_id])
        assert row.base_failed == (
            row.n_words < 50 or 2 * row.n_repeat_words > row.n_words
        )
        assert row.kept != row.base_failed or not (
            row.kept or quality_labels.get(row.doc_id)
        )


def test_removes_lines_above_per_host_frequency_thresholds(spark):
    def make_page(doc_id: int, host: str | None, *lines: str) -> tuple:
        return doc_id, "\n".join([random_text(doc_id, 50), "", *lines]), host

    footers = ["Page 1  of ten", "PAGE 12 of\tten ", "page 3 of ten"]
    rows = [make_page(n, "big", footers[n % 3]) for n in range(5)]
    rows += [make_page(n, "big", "four times", "four times") for n in range(10, 14)]
    rows += [make_page(n, "big") for n in range(20, 40)]
    rows += [make_page(n, None, "on all three") for n in range(50, 53)]
    rows += [make_page(n, "small", footers[0]) for n in (60, 61)] + [
        make_page(70, "small", "one row")
    ] * 9
    rules = QualityRules(max_line_documents=4, max_line_pct=50, min_line_documents=3)
    actual = collect_and_check_passthrough(
        apply_quality_rules(make_documents(spark, rows), rules)
    )
    cleaned_ids = {*range(5), *range(50, 53)}
    expected = [
        (n, make_page(n, host)[1] if n in cleaned_ids else text)
        for n, text, host in rows
    ]
    assert sorted((row.doc_id, row.text) for row in actual) == expected
    assert all(
        row.kept and row.n_removed_lines == (row.doc_id in cleaned_ids)
        for row in actual
    )


def test_rejects_documents_that_are_mostly_boilerplate(spark):
    boilerplate = random_text(0, 100)
    rows = [
        (n, f"{boilerplate}\n{random_text(n, 100 if n > 3 else 10 * n)}", "host")
        for n in range(1, 9)
    ]
    actual = apply_quality_rules(make_documents(spark, rows)).collect()
    assert not any(row.base_failed for row in actual)
    assert {row.doc_id for row in actual if not row.kept} == {1, 2, 3}


@pytest.mark.parametrize("once", [True, False])
def test_duplicate_documents_count_as_boilerplate_only_when_configured(spark, once):
    docs = make_documents(spark, [(n, random_text(1, 60), "host") for n in range(30)])
    result = apply_quality_rules(docs, QualityRules(copies_count_once=once))
    assert [row.kept for row in result.collect()] == [once] * 30


def test_edge_case_rows(spark):
    texts = [
        None,
        "",
        " \n \n",
        "a a",
        "a a a a",
        "x\nx\nX\nx \n\n",
        "#😀\xa0<b>",
        random_text(1, 40_000),
    ]
    texts += ["".join(Random(n).choices("ab# \n\r", k=300)) for n in range(20)]
    texts += [random_text(2, 49), random_text(3, 50), "same " * 40_000]
    rows = [(n % 2 or None, text, str(n)) for n, text in enumerate(texts)]
    actual = collect_and_check_passthrough(
        apply_quality_rules(make_documents(spark, rows))
    )
    actual.sort(key=lambda row: int(row.source))
    assert [row.text for row in actual] == texts
    metrics = [tuple(row[name] for name in METRIC_COLUMNS) for row in actual]
    assert metrics == list(map(brute_force.compute_quality_metrics, texts))
    assert [row.kept for row in actual[:1] + actual[-3:]] == [False, False, True, False]


def test_empty_input(spark):
    assert apply_quality_rules(make_documents(spark, [])).collect() == []
