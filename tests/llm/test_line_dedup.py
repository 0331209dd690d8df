"""Tests that line deduplication matches a brute-force all-pairs comparison."""

from __future__ import annotations

from keelwatch.llm import queries
from keelwatch.llm.line_dedup import dedup_lines, drop_emptied_documents
from keelwatch.llm.minhash import LSHConfig, MinHasher
from tests.llm import brute_force
from tests.llm.support import (
    TINY_BLOCKS,
    collect_and_check_passthrough,
    make_documents,
    replace_random_words,
    random_text,
)
from tests.support import simulate_cluster

SHINGLE_WIDTH = LSHConfig().width


def jaccard_similarity(left: str, right: str) -> float:
    a, b = (brute_force.ngrams(line, SHINGLE_WIDTH) for line in (left, right))
    return len(a & b) / len(a | b)


def test_lsh_banding_has_high_recall_at_threshold_and_no_unrelated_candidates():
    lines = [random_text(seed, 4 + seed % 40) for seed in range(1500)]
    suffixes = [random_text(seed, 20) for seed in range(2000, 3500)]
    sizes = [len(brute_force.ngrams(line, SHINGLE_WIDTH)) for line in lines]
    extended_lines = [
        line + suffix[: size // 4] for line, suffix, size in zip(lines, suffixes, sizes)
    ]
    assert all(
        0.8 <= jaccard_similarity(*pair) < 0.87 for pair in zip(lines, extended_lines)
    )
    keys, extended_keys = map(MinHasher(LSHConfig()).band_keys, (lines, extended_lines))
    assert (keys == extended_keys).any(axis=1).mean() > 0.99 and LSHConfig().recall(
        0.8
    ) > 0.998
    assert len(set(keys.ravel())) == keys.size


def test_keeps_one_line_per_component_with_hot_bands_and_split_buckets(spark):
    base = random_text(1, 40)
    chain = [random_text(2, 30)]
    for step in range(15):
        chain.append(replace_random_words(chain[-1], step, 1))
    texts = {
        n: f"{replace_random_words(base, n, n % 4 + 1)}\nShare this!\n\n{random_text(50 + n, 9)}\n{chain[n % 16]}"
        for n in range(70, 0, -1)
    }
    with simulate_cluster(spark):
        rows = dedup_lines(
            make_documents(spark, texts.items()), blocking=TINY_BLOCKS
        ).collect()
    assert {row.doc_id: row.text for row in rows} == brute_force.deduplicate_lines(
        texts, SHINGLE_WIDTH
    )
    assert all(row.n_removed_lines == 4 - row.text.count("\n") for row in rows)


def test_removes_duplicate_lines_from_sample_documents(
    spark, sample_data, sample_texts
):
    deduped_texts = dict(
        queries.deduplicated_lines(spark, sample_data)
        .select("doc_id", "text")
        .collect()
    )
    output_lines = [
        line
        for text in deduped_texts.values()
        for line in text.split("\n")
        if line.strip()
    ]
    distinct_lines = {
        line for text in sample_texts.values() for line in text.split("\n")
    }
    assert (
        deduped_texts.keys() == sample_texts.keys()
        and set(output_lines) <= distinct_lines
    )
    assert (
        0.95 * len(distinct_lines)
        < len(output_lines)
        == len(set(output_lines))
        < len(distinct_lines)
    )


def test_lines_differing_by_one_character_are_duplicates_from_length_49(spark):
    lines = {
        length: random_text(length, 30).replace(" ", "")[:length]
        for length in range(48, 69)
    }
    rows = [
        (length, f"{line}\n{line[:24]}#{line[25:]}") for length, line in lines.items()
    ]
    deduped_rows = dedup_lines(make_documents(spark, rows)).collect()
    assert {row.doc_id for row in deduped_rows if row.text == lines[row.doc_id]} == set(
        range(49, 69)
    )


def test_edge_case_rows(spark):
    long_text = random_text(3, 40_000)
    cases = [
        (1, None, None, 0),
        (2, "", "", 0),
        (3, " \n\t\n", " \n\t\n", 0),
        (4, "ab\n\nAB\n ab\r\nabc", "ab\n\nabc", 2),
        (5, "Ab", "", 1),
        (6, long_text, long_text, 0),
        (7, f"Él\n{replace_random_words(long_text, 1, 30)}\nél", "Él", 2),
    ]
    deduped_df = dedup_lines(make_documents(spark, [case[:2] for case in cases]))
    actual = sorted(
        (row.doc_id, row.text, row.n_removed_lines)
        for row in collect_and_check_passthrough(deduped_df)
    )
    assert actual == [(doc_id, text, n_removed) for doc_id, _, text, n_removed in cases]
    assert sorted(
        row.doc_id for row in drop_emptied_documents(deduped_df).collect()
    ) == [1, 2, 3, 4, 6, 7]


def test_null_and_duplicate_ids(spark):
    rows = [(1, "twice"), (1, "twice"), (1, "own\ncommon"), (None, "common\nmine")]
    texts = [row.text for row in dedup_lines(make_documents(spark, rows)).collect()]
    assert sorted("\n".join(texts).split()) == [
        "common",
        "mine",
        "own",
        "twice",
        "twice",
    ]


def test_empty_input(spark):
    assert dedup_lines(make_documents(spark, [])).collect() == []
