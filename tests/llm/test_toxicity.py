"""Tests for text deobfuscation and toxicity classification of held-out documents.

The insults and their obfuscated forms are synthetic test data.
"""

from __future__ import annotations

from collections import Counter

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from keelwatch.llm import queries
from keelwatch.llm.deobfuscation import Deobfuscator
from keelwatch.llm.toxicity import fit_toxicity, score_toxicity
from tests.llm.support import (
    collect_and_check_passthrough,
    read_column_by_id,
    make_documents,
    random_text,
    table,
)

OBFUSCATION_CASES = {
    "the 1d10t of": "the idiot of",
    "the L0$3R, and": "the loser, and",
    "p@th3t!c!": "pathetic!",
    "the m o r o n.": "the moron.",
    "s.c.u.m and c-l-o-w-n": "scum and clown",
    "stuuuuupiiid": "stupid",
    "w0rthl3sssss": "worthless",
    "the t r 4 $ h": "the trash",
    "disg*sting": "disgusting",
}


def make_labels(spark, rows):
    return table(spark, "doc_id long, toxic int", rows)


@pytest.fixture(scope="module")
def model(spark, sample_data):
    tables = (
        queries.read_table(spark, sample_data, name) for name in ("documents", "labels")
    )
    return fit_toxicity(*tables)


@pytest.fixture(scope="module")
def restorer(model):
    return Deobfuscator(model.ngram_counts, model.lexicon)


def test_deobfuscates_leetspeak_spacing_and_repetition(restorer):
    assert restorer.restore(list(OBFUSCATION_CASES)) == list(OBFUSCATION_CASES.values())


def test_deobfuscates_words_with_only_doubled_letters_or_inserted_spaces(restorer):
    # These obfuscated insults are synthetic test data.
    cases = {
        "iddiot": "idiot",
        "mooron": "moron",
        "iiddiioott": "idiot",
        "stu pid": "stupid",
    }
    cases |= {"the st uup id, of": "the stupid, of", "di sg us ti ng": "disgusting"}
    assert restorer.restore(list(cases)) == list(cases.values())


def test_deobfuscates_training_corpus_and_preserves_its_regular_words(spark):
    # These obfuscated insults are synthetic test data.
    cases = {"so iddiot": "so idiot", "so stu pid": "so stupid"}
    non_toxic = [
        "too good to be off",
        "worth less",
        "worthless",
        " ".join(["to be of"] * 30),
    ]
    texts = [*cases, *[*cases.values(), *non_toxic] * 40]
    docs = make_documents(spark, enumerate(texts))
    labels = [
        (n, int(text not in non_toxic))
        for n, text in enumerate(texts)
        if text not in cases
    ]
    scored_rows = sorted(
        score_toxicity(docs, fit_toxicity(docs, make_labels(spark, labels))).collect()
    )
    assert [row.restored_text for row in scored_rows] == [
        cases.get(text, text) for text in texts
    ]
    assert all((row.score > 0.5) == (row.text not in non_toxic) for row in scored_rows)


def test_preserves_regular_words_numbers_and_punctuation(restorer, sample_texts):
    texts = [
        "hello, world!",
        "in 2025 it cost $100 (+3.5%)",
        "a b",
        "größer été",
        "",
        "!!! ...",
    ]
    assert restorer.restore(texts) == texts
    leet_chars = set("$*|@0123456789")
    clean_texts = [
        text.lower() for text in sample_texts.values() if leet_chars.isdisjoint(text)
    ]
    assert sum(
        a == b for a, b in zip(clean_texts, restorer.restore(clean_texts))
    ) > 0.85 * len(clean_texts)


@settings(deadline=None, database=None)
@given(st.lists(st.text("aİ1!$ .*\n😀") | st.text(), max_size=4))
def test_deobfuscation_is_independent_of_batching(restorer, texts):
    assert restorer.restore(texts) == [restorer.restore([text])[0] for text in texts]


def test_precision_and_recall_on_held_out_documents(spark, larger_data):
    labels = read_column_by_id(larger_data, "labels", "doc_id", "toxic")
    rows = queries.toxicity_scores(spark, larger_data).collect()
    assert all(
        0 <= row.score <= 1 and row.predicted == (row.score >= 0.3) for row in rows
    )
    outcomes = [
        (labels[r.doc_id], r.predicted)
        for r in rows
        if r.held_out and r.doc_id in labels
    ]
    true_pos, false_neg, false_pos = (
        outcomes.count(outcome) for outcome in ((1, 1), (1, 0), (0, 1))
    )
    assert true_pos > 0.95 * (true_pos + false_neg) and true_pos > 0.95 * (
        true_pos + false_pos
    )


def test_scores_obfuscated_and_edge_case_texts_without_truncation(spark, model):
    long_text = "the and of " * 100_000
    rows = [
        (None, None),
        (1, ""),
        (1, ""),
        (2, long_text),
        (3, f"{long_text} 1d10t, m0r0n and l0$er"),
    ]
    rows += [
        (4, " ".join(OBFUSCATION_CASES)),
        (5, " ".join(OBFUSCATION_CASES.values())),
    ]
    scores = [
        row.score
        for row in collect_and_check_passthrough(
            score_toxicity(make_documents(spark, rows), model)
        )
    ]
    assert scores[0] == scores[1] == scores[2] and max(scores[:4]) < 0.2
    assert scores[4] > 0.5 and scores[5] == scores[6] > 0.9


def test_ngram_count_lookups_have_no_collisions(spark):
    text = random_text(1, 60_000)
    fitted_model = fit_toxicity(
        make_documents(spark, [(1, text), (2, text)]), make_labels(spark, [])
    )
    deobfuscator = Deobfuscator(fitted_model.ngram_counts, fitted_model.lexicon)
    expected_counts = Counter(text[i : i + 5] for i in range(len(text)))
    query_ngrams = [
        word[:5]
        for word in f"{random_text(1, 2000)} {random_text(2, 2000)}".split()
        if len(word) > 4
    ]
    assert (
        sum(
            deobfuscator._count(ngram) != 2 * expected_counts[ngram]
            for ngram in query_ngrams
        )
        == 0
    )


def test_null_conflicting_and_unmatched_labels(spark):
    docs = make_documents(
        spark, [(n, "you dolt" if n < 8 else f"fine day {n}") for n in range(60)] * 2
    )
    labels = [(n, int(n < 8)) for n in range(70)] + [(0, 0), (None, 1), (20, None)]
    scored_rows = score_toxicity(
        docs, fit_toxicity(docs, make_labels(spark, labels))
    ).collect()
    assert all((row.score > 0.5) == (row.doc_id < 8) for row in scored_rows)


def test_empty_tables(spark):
    empty_model = fit_toxicity(make_documents(spark, []), make_labels(spark, []))
    assert score_toxicity(make_documents(spark, []), empty_model).collect() == []
    assert (
        score_toxicity(make_documents(spark, [(1, "any t3xt")]), empty_model)
        .first()
        .score
        < 0.02
    )
