"""MinHash LSH band keys for strings, computed over character shingles.

Each shingle is hashed once to fill the signature's bins (one-permutation hashing). Empty bins are
densified by copying from another bin, each using its own probe order (Shrivastava, 2017).
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np

from keelwatch.llm.arrays import (
    GOLDEN_RATIO_64,
    lengths_to_offsets,
    to_code_points,
    mix64,
    concat_ranges,
)
from keelwatch.llm.words import hash_windows

_EMPTY_HASH = np.iinfo(np.uint64).max
_HALF_WORD_BITS = np.uint64(32)


@dataclass(frozen=True)
class LSHConfig:
    """LSH parameters: shingles of `width` characters, and `bands` bands of `rows` values each.

    The width also determines which lines count as similar. To reduce bucket collisions between
    unrelated lines, increase `rows`, and increase `bands` to maintain recall.
    """

    width: int = 5
    bands: int = 27
    rows: int = 7

    def recall(self, similarity: float) -> float:
        """Return the probability that two strings with this Jaccard similarity share a band."""
        return 1 - (1 - similarity**self.rows) ** self.bands


def hash_shingles(strings: Sequence[str], width: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the 64-bit hashes of all `width`-character shingles, and the shingle count per string.

    A string shorter than `width` is padded to form a single shingle.
    """
    padded = [string.ljust(width, "\n") for string in strings]
    lengths = np.fromiter(map(len, padded), np.int64, len(padded))
    counts = lengths - (width - 1)
    window_hashes = hash_windows(
        to_code_points("".join(padded)).astype(np.uint64), width
    )
    return (
        window_hashes[concat_ranges(lengths_to_offsets(lengths)[:-1], counts)],
        counts,
    )


class MinHasher:
    """Computes MinHash band keys for a given LSH configuration."""

    def __init__(self, banding: LSHConfig):
        self._banding = banding
        self._bins = banding.bands * banding.rows
        random_keys = mix64(np.arange(1, self._bins**2 + 1)).reshape(
            self._bins, self._bins
        )
        self._lenders = np.argsort(random_keys, axis=0)

    def band_keys(self, strings: Sequence[str]) -> np.ndarray:
        """Return one row of int64 band keys per string, computed from its shingles."""
        bands = self._banding.bands
        rows = self._banding.rows
        signatures = self._densify(self._minima(strings)).reshape(
            len(strings), bands, rows
        )
        keys = np.arange(bands, dtype=np.uint64)
        for row in range(rows):
            keys = keys * GOLDEN_RATIO_64 + signatures[:, :, row]
        return keys.view(np.int64)

    def _minima(self, strings: Sequence[str]) -> np.ndarray:
        shingles, counts = hash_shingles(strings, self._banding.width)
        hashes = mix64(shingles)
        bin_idx = (
            (hashes >> _HALF_WORD_BITS) * np.uint64(self._bins) >> _HALF_WORD_BITS
        ).view(np.int64)
        bin_idx += np.repeat(np.arange(len(strings)) * self._bins, counts)
        minima = np.full(len(strings) * self._bins, _EMPTY_HASH, np.uint64)
        np.minimum.at(minima, bin_idx, hashes)
        return minima

    def _densify(self, minima: np.ndarray) -> np.ndarray:
        densified = minima.copy()
        empty_idx = np.flatnonzero(minima == _EMPTY_HASH)
        bins = empty_idx % self._bins
        for source_bins in self._lenders:
            if not len(empty_idx):
                break
            densified[empty_idx] = fill_values = minima[
                empty_idx - bins + source_bins[bins]
            ]
            still_empty = fill_values == _EMPTY_HASH
            empty_idx = empty_idx[still_empty]
            bins = bins[still_empty]
        return densified
