"""Corpus word frequencies, used to find spans of plain letters that may be obfuscated words.

Doubled letters and spaces also occur in normal spelling, and a character model alone would turn
"hello" into "helo". A span is therefore only corrected to a word that is far more frequent than the
span's rarest part, and never if all of its parts are common words themselves.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

from keelwatch.llm.arrays import (
    GOLDEN_RATIO_64,
    lengths_to_offsets,
    to_code_points,
    find,
    concat_ranges,
    slice_by_size,
    get_text_sizes,
)

# A word is restored only if it occurs more than this many times as often as its obfuscated form.
MIN_ODDS_RATIO = 20
# A word is common if its count exceeds both `MIN_ODDS_RATIO` and this fraction of all words.
_COMMON_WORD_FREQUENCY = 1e-6
_HASH_BASE_INVERSE = np.uint64(pow(int(GOLDEN_RATIO_64), -1, 2**64))


class _RollingHash:
    """Computes position-independent hashes of arbitrary spans of a code point array."""

    def __init__(self, codes: np.ndarray):
        self._sums = np.zeros(len(codes) + 1, np.uint64)
        np.cumsum(
            np.cumprod(np.full(len(codes), GOLDEN_RATIO_64)) * codes, out=self._sums[1:]
        )
        self._shifts = np.cumprod(np.full(len(codes), _HASH_BASE_INVERSE))

    def __call__(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        return (self._sums[ends] - self._sums[starts]) * self._shifts[starts]


class _PackedWords:
    """Concatenated words. Their outline is the text with each run of a letter collapsed to one."""

    def __init__(self, letters: np.ndarray, lengths: np.ndarray):
        offsets = lengths_to_offsets(lengths)
        is_run_start = np.append(True, letters[1:] != letters[:-1])
        self.hashes = _RollingHash(letters)(offsets[:-1], offsets[1:])
        self.outline = _RollingHash(letters[is_run_start])
        run_numbers = np.cumsum(is_run_start)
        self.starts = run_numbers[offsets[:-1]] - 1
        self.ends = run_numbers[offsets[1:] - 1]


class Lexicon:
    """Word frequency lookup built from a (word, count) table. Unknown words have a count of 1."""

    def __init__(self, word_counts: pa.Table):
        counts = word_counts["count"].to_numpy().astype(np.float32)
        self._common = max(
            MIN_ODDS_RATIO, _COMMON_WORD_FREQUENCY * counts.sum(dtype=float)
        )
        hashes = [np.empty(0, np.uint64)]
        prefixes = [np.empty(0, np.uint64)]
        terminal_counts = [counts[:0]]
        for chunk in slice_by_size(get_text_sizes(word_counts["word"])):
            words = _pack_words(word_counts["word"][chunk].to_pylist())
            is_frequent = counts[chunk] > MIN_ODDS_RATIO
            starts = words.starts[is_frequent]
            sizes = (words.ends - words.starts)[is_frequent]
            hashes.append(words.hashes)
            prefixes.append(
                words.outline(
                    np.repeat(starts, sizes), concat_ranges(starts + 1, sizes)
                )
            )
            terminal_counts.append(np.zeros(sizes.sum(), np.float32))
            terminal_counts[-1][np.cumsum(sizes) - 1] = counts[chunk][is_frequent]
        self._words, indices = np.unique(np.concatenate(hashes), return_index=True)
        self._counts = counts[indices]
        # For each outline prefix, store the count of the most frequent word whose outline ends there.
        self._prefixes, indices = np.unique(
            np.concatenate(prefixes), return_inverse=True
        )
        self._best = np.zeros(len(self._prefixes), np.float32)
        np.maximum.at(self._best, indices, np.concatenate(terminal_counts))

    def counts(self, words: list[str]) -> np.ndarray:
        """Return the corpus count of each word. Words must be non-empty."""
        return self._look_up(_pack_words(words).hashes) if words else np.empty(0)

    def stretches(
        self, codes: np.ndarray, starts: np.ndarray, ends: np.ndarray
    ) -> Iterator[tuple[int, int, float]]:
        """Yield (start, end, count threshold) for each span that may be an obfuscated word.

        A span is one or more of the words `codes[start:end]` separated by single spaces. A
        correction must exceed the threshold, and a span is only yielded if some word could do so.
        """
        if not len(starts):
            return
        words = _PackedWords(codes[concat_ranges(starts, ends - starts)], ends - starts)
        joins_next = np.append(starts[1:] - ends[:-1] == 1, False) & (
            codes[ends] == ord(" ")
        )
        first_idx = last_idx = np.arange(len(starts))
        counts = min_counts = self._look_up(words.hashes)
        while len(first_idx):
            outlines = words.outline(words.starts[first_idx], words.ends[last_idx])
            found, positions = _sorted_lookup(self._prefixes, outlines)
            first_idx = first_idx[found]
            last_idx = last_idx[found]
            min_counts = min_counts[found]
            is_candidate = (min_counts <= self._common) & (
                self._best[positions] > MIN_ODDS_RATIO * min_counts
            )
            columns = (
                starts[first_idx[is_candidate]],
                ends[last_idx[is_candidate]],
                MIN_ODDS_RATIO * min_counts[is_candidate],
            )
            yield from zip(*(column.tolist() for column in columns))
            can_extend = joins_next[last_idx]
            first_idx = first_idx[can_extend]
            last_idx = last_idx[can_extend] + 1
            min_counts = np.minimum(min_counts[can_extend], counts[last_idx])

    def _look_up(self, hashes: np.ndarray) -> np.ndarray:
        counts, (found, positions) = np.ones(len(hashes)), _sorted_lookup(
            self._words, hashes
        )
        counts[found] = self._counts[positions]
        return counts


def _pack_words(words: list[str]) -> _PackedWords:
    return _PackedWords(
        to_code_points("".join(words)), np.fromiter(map(len, words), np.int64)
    )


def _sorted_lookup(
    sorted_keys: np.ndarray, keys: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Like `find`, but search in ascending key order for CPU cache locality on large tables."""
    order = np.argsort(keys)
    found, positions = find(sorted_keys, keys[order])
    return order[found], positions
