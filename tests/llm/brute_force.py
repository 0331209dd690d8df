"""Brute-force Python reference implementations of the operators."""

from __future__ import annotations

import re
from collections import Counter, defaultdict
from itertools import combinations

WORD_PATTERN = r"[^\x20\x09-\x0D]+"
ALPHANUMERIC_WORD_PATTERN = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"


def tokenize(text: str | None, pattern: str = WORD_PATTERN) -> list[str]:
    return re.findall(pattern, (text or "").encode().lower().decode())


def ngrams(sequence, width: int) -> set[tuple]:
    starts = range(max(len(sequence) - width + 1, min(len(sequence), 1)))
    return {tuple(sequence[start : start + width]) for start in starts}


def links(sets: dict, min_pct: int) -> set[tuple]:
    """Return key pairs with Jaccard similarity >= `min_pct`%, comparing only intersecting sets."""
    inverted_index = defaultdict(list)
    for key in sorted(sets):
        for element in sets[key]:
            inverted_index[element].append(key)
    overlaps = Counter(
        pair for keys in inverted_index.values() for pair in combinations(keys, 2)
    )
    return {
        (left, right)
        for (left, right), count in overlaps.items()
        if 100 * count >= min_pct * (len(sets[left]) + len(sets[right]) - count)
    }


def components(nodes, edges) -> dict:
    """Map each node to the smallest node in its connected component."""
    neighbours, roots = defaultdict(list), {}
    for src, dst in edges:
        neighbours[src].append(dst)
        neighbours[dst].append(src)
    for root in sorted(nodes):
        stack = [root]
        while stack:
            if (node := stack.pop()) not in roots:
                roots[node] = root
                stack += neighbours[node]
    return roots


def document_components(texts: dict, width: int = 5, min_pct: int = 80) -> dict:
    """Return the distinct shingle count and component id of each document."""
    sets = {key: ngrams(tokenize(text), width) for key, text in texts.items()}
    roots = components(sets, links(sets, min_pct))
    return {key: (len(sets[key]), roots[key]) for key in sets}


def deduplicate_lines(texts: dict, width: int = 5, min_pct: int = 80) -> dict:
    """Deduplicate lines across texts, keeping blank lines and the first line of each component."""
    sets = {
        (key, line_no): ngrams(" ".join(tokenize(line)).lower(), width)
        for key, text in texts.items()
        for line_no, line in enumerate(text.split("\n"))
    }
    roots = components(sets, links(sets, min_pct))
    return {
        key: "\n".join(
            line for i, line in enumerate(text.split("\n")) if roots[key, i] == (key, i)
        )
        for key, text in texts.items()
    }


def compute_contamination(texts: dict, items: dict, width: int = 10) -> dict:
    """Return each text's word count, contaminated word count and sorted matching item ids."""
    ngram_index = defaultdict(set)
    for item_id, item in items.items():
        for ngram in ngrams(tokenize(item, ALPHANUMERIC_WORD_PATTERN), width):
            ngram_index[ngram].add(str(item_id))
    lengths = {len(ngram) for ngram in ngram_index}
    results = {}
    for key, text in texts.items():
        words = tokenize(text, ALPHANUMERIC_WORD_PATTERN)
        hit_positions = set()
        item_ids = set()
        for length in lengths:
            for start in range(len(words) - length + 1):
                if (ngram := tuple(words[start : start + length])) in ngram_index:
                    hit_positions.update(range(start, start + length))
                    item_ids |= ngram_index[ngram]
        results[key] = len(words), len(hit_positions), sorted(item_ids)
    return results


def compute_quality_metrics(text: str | None) -> tuple[int, ...]:
    """Count words, word characters, symbols, duplicate lines and words in repeated trigrams."""
    words = re.findall(WORD_PATTERN, text or "")
    lines = [line for line in (text or "").split("\n") if re.search(WORD_PATTERN, line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    counts = Counter(trigrams)
    repeated = {
        i + offset
        for i, trigram in enumerate(trigrams)
        if counts[trigram] > 1
        for offset in range(3)
    }
    n_symbols = len(re.findall(r"[#*$%&|<>]", text or ""))
    return (
        len(words),
        sum(map(len, words)),
        n_symbols,
        len(lines) - len(set(lines)),
        len(repeated),
    )
