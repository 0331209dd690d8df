"""Tests that the trie-based Jaccard join matches a brute-force all-pairs comparison."""

from __future__ import annotations

from hypothesis import given, settings
from hypothesis import strategies as st

from keelwatch.llm import queries
from keelwatch.llm.jaccard_join import (
    drop_near_duplicates,
    cluster_documents,
    find_similar_pairs,
)
from keelwatch.llm.set_trie import OrderedSet, SetTrie
from tests.llm import brute_force
from tests.llm.support import (
    TINY_BLOCKS,
    collect_and_check_passthrough,
    make_documents,
    replace_random_words,
    random_text,
)
from tests.support import simulate_cluster


def make_near_duplicate_corpus() -> dict[int, str]:
    """Build near-threshold variants, a chain of edits, a shared passage and exact duplicates."""
    base = random_text(1, 100)
    passage = random_text(2, 84)
    chain = [random_text(3, 70)]
    for step in range(12):
        chain.append(replace_random_words(chain[-1], step, 1))
    texts = (
        [replace_random_words(base, 100 + n, n % 3 + 1) for n in range(45)]
        + chain
        + [base.upper(), base]
    )
    texts += [f"{passage} {random_text(200 + n, 8 + n % 14)}" for n in range(30)] + [
        random_text(4, 30)
    ] * 40
    return dict(zip(range(1000, 0, -7), texts))


@settings(deadline=None, database=None)
@given(
    st.lists(st.tuples(st.integers(1, 1023), st.integers(0, 2)), min_size=1),
    st.integers(1, 100),
)
def test_trie_pruning_keeps_all_similar_sets(set_specs, min_pct):
    sets = [
        OrderedSet(n, bits.bit_count() + n_unique, bits)
        for n, (bits, n_unique) in enumerate(set_specs)
    ]
    trie = SetTrie(sets)
    for probe in sets:
        overlaps = (
            (candidate, (candidate.bits & probe.bits).bit_count()) for candidate in sets
        )
        assert set(trie.similar(probe, min_pct)) == {
            (candidate, n)
            for candidate, n in overlaps
            if 100 * n >= min_pct * (candidate.size + probe.size - n)
        }


def test_sample_documents_match_brute_force(spark, sample_data, sample_texts):
    rows = queries.near_duplicate_components(spark, sample_data).collect()
    assert {row[0]: row[1:] for row in rows} == brute_force.document_components(
        sample_texts
    )


def test_clusters_match_brute_force_with_hot_ngrams_and_split_tries(spark):
    texts = make_near_duplicate_corpus()
    with simulate_cluster(spark):
        rows = cluster_documents(
            make_documents(spark, texts.items()), blocking=TINY_BLOCKS
        ).collect()
    expected = brute_force.document_components(texts)
    assert {row.doc_id: (row.n_shingles, row.component_id) for row in rows} == expected
    assert 20 < len({root for _, root in expected.values()}) < 80


def test_returns_each_similar_pair_of_distinct_sets_once(spark):
    texts = make_near_duplicate_corpus()
    pairs_df, members_df = find_similar_pairs(
        make_documents(spark, texts.items()), 3, 75, TINY_BLOCKS
    )
    sets = {
        key: frozenset(brute_force.ngrams(brute_force.tokenize(texts[key]), 3))
        for key in texts
    }
    min_id_by_set = {sets[key]: key for key in sorted(sets, reverse=True)}
    set_ids = {row.doc_id: row.set_id for row in members_df.collect()}
    assert set_ids == {key: min_id_by_set[sets[key]] for key in sets}
    expected_pairs = brute_force.links(
        {key: sets[key] for key in min_id_by_set.values()}, 75
    )
    assert sorted(pairs_df.collect()) == sorted(
        (a, b, len(sets[a] & sets[b]), len(sets[a] | sets[b]))
        for a, b in expected_pairs
    )


def test_edge_case_rows(spark):
    long_text = random_text(5, 60_000)
    eight_words = random_text(6, 8)
    cases = [
        (1, None, 0, 1),
        (2, "", 0, 2),
        (3, " \t\n", 0, 3),
        (4, "Two words", 1, 4),
        (5, "two\nWORDS", 1, 4),
        (6, "É", 1, 6),
        (7, "é", 1, 7),
        (8, eight_words, 4, 8),
        (9, f"{eight_words} exactly", 5, 8),
        (10, f"just {eight_words} under", 6, 10),
        (11, long_text, 59_996, 11),
        (12, replace_random_words(long_text, 1, 50), 59_996, 11),
        (12, "another text under that id", 1, 12),
        (13, "two words", 1, 4),
        (13, "two words", 1, 4),
        (None, "two words", 1, 4),
        (None, "without any id", 1, None),
    ]
    docs = make_documents(spark, [case[:2] for case in cases])
    clustered_rows = collect_and_check_passthrough(cluster_documents(docs))
    actual = [
        (row.doc_id, row.text, row.n_shingles, row.component_id)
        for row in clustered_rows
    ]
    assert sorted(actual, key=repr) == sorted(cases, key=repr)
    deduped_rows = collect_and_check_passthrough(
        drop_near_duplicates(docs.union(docs.filter("doc_id = 6")))
    )
    assert sorted(row.doc_id or 0 for row in deduped_rows) == [
        0,
        1,
        2,
        3,
        4,
        6,
        7,
        8,
        10,
        11,
        12,
    ]


def test_empty_input(spark):
    assert cluster_documents(make_documents(spark, [])).collect() == []
