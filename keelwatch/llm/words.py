"""Vectorized tokenization of text batches into word offsets and 64-bit word and n-gram hashes."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np

from keelwatch.llm.arrays import (
    GOLDEN_RATIO_64,
    lengths_to_offsets,
    mix64,
    concat_ranges,
    find_true_spans,
)

WHITE_SPACE = b" \t\n\v\f\r"
ASCII_NON_ALPHANUMERICS = bytes(code for code in range(128) if not chr(code).isalnum())

_LOW_BYTE_MASKS = np.array([2 ** (8 * count) - 1 for count in range(9)], np.uint64)


def hash_spans(data: bytes, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Hash each `data[start:end]` span, reading it in 8-byte chunks."""
    uint64_view = np.ndarray(len(data) + 1, "<u8", data + bytes(8), strides=(1,))

    def hash_chunks(offsets: np.ndarray, remaining_bytes: np.ndarray) -> np.ndarray:
        chunks = uint64_view[offsets] & _LOW_BYTE_MASKS.take(
            remaining_bytes, mode="clip"
        )
        return mix64(chunks + remaining_bytes.view(np.uint64) * GOLDEN_RATIO_64)

    lengths = ends - starts
    hashes = hash_chunks(starts, lengths)
    long_spans = np.flatnonzero(lengths > 8)
    tail_counts = (lengths[long_spans] - 1) >> 3
    tail_offsets = np.repeat(starts[long_spans], tail_counts) + 8 * concat_ranges(
        1, tail_counts
    )
    tail_hashes = hash_chunks(
        tail_offsets, np.repeat(ends[long_spans], tail_counts) - tail_offsets
    )
    hashes[long_spans] += np.add.reduceat(
        tail_hashes, lengths_to_offsets(tail_counts)[:-1]
    )
    return hashes


def hash_windows(hashes: np.ndarray, width: int) -> np.ndarray:
    """Hash every complete sliding window `hashes[i : i + width]`."""
    count = max(len(hashes) - width + 1, 0)
    windows = hashes[:count].copy()
    for offset in range(1, width):
        windows *= GOLDEN_RATIO_64
        windows += hashes[offset : offset + count]
    return windows


class TokenizedTexts:
    """A batch of texts split into words.

    `data` holds the concatenated texts, with A-Z lowercased and separators replaced by spaces.
    Text `t` starts at byte offset `origins[t]` and covers word indices `bounds[t]` to
    `bounds[t + 1]` (exclusive). Word `w` is `data[starts[w] : ends[w]]`.
    """

    def __init__(self, texts: Sequence[bytes], separators: bytes = WHITE_SPACE):
        translation_table = bytes.maketrans(separators, b" " * len(separators)).lower()
        self.data = b" ".join(texts).translate(translation_table)
        self.origins = lengths_to_offsets(
            np.array([len(text) + 1 for text in texts], np.int64)
        )
        self.starts, self.ends = find_true_spans(
            np.frombuffer(self.data, np.uint8) != ord(" ")
        )
        self.bounds = np.searchsorted(self.starts, self.origins)
        self.counts = np.diff(self.bounds)

    def hashes(self) -> np.ndarray:
        """Return the hash of each word."""
        return hash_spans(self.data, self.starts, self.ends)

    def ngram_counts(self, width: int) -> np.ndarray:
        """Count the n-grams in each text. A text with 1 to `width - 1` words has one n-gram."""
        return np.maximum(self.counts - width + 1, np.minimum(self.counts, 1))

    def ngram_hashes(self, width: int) -> np.ndarray:
        """Return the hash of each n-gram, ordered by text and then by position."""
        word_hashes = self.hashes()
        counts = self.ngram_counts(width)
        padded = np.concatenate((word_hashes, np.zeros(width, np.uint64)))
        window_hashes = hash_windows(padded, width)
        for text_index in np.flatnonzero((counts > 0) & (self.counts < width)):
            start, end = self.bounds[text_index : text_index + 2]
            window_hashes[start] = hash_windows(word_hashes[start:end], end - start)[0]
        return window_hashes[concat_ranges(self.bounds[:-1], counts)]
