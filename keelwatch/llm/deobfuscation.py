"""Noisy-channel decoding of words obfuscated by leetspeak, spacing or repetition.

The source model is a character n-gram model trained on the whole corpus. The channel model maps
each run of observed characters to candidate originals and their costs. The Viterbi algorithm finds
the best path through that lattice. Words can also be obfuscated without symbols, by doubled letters
or inserted spaces; these are decoded wherever the result could be a likely word in `lexicon`.
"""

from __future__ import annotations

import math
from bisect import bisect_left
from collections import Counter
from collections.abc import Iterable, Iterator, Sequence
from functools import lru_cache
from itertools import groupby
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from keelwatch.llm.arrays import (
    GOLDEN_RATIO_64,
    lengths_to_offsets,
    to_code_points,
    concat_ranges,
    find_runs,
    to_strings,
    slice_text_batches,
    find_true_spans,
)
from keelwatch.llm.frames import limit_arrow_batches
from keelwatch.llm.lexicon import MIN_ODDS_RATIO, Lexicon

# The letters that each leetspeak symbol can stand for, and the characters used to space a word out.
HOMOGLYPHS = {
    "0": "o",
    "1": "il",
    "2": "z",
    "3": "e",
    "4": "a",
    "5": "s",
    "6": "gb",
    "7": "tl",
    "8": "b",
    "9": "g",
    "!": "il",
    "$": "s",
    "*": "aeiou",
    "+": "t",
    "@": "a",
    "|": "il",
    "€": "e",
}
SEPARATORS = " *-./_~\N{ZERO WIDTH SPACE}"

# Channel costs, as negative log probabilities (natural log).
_SUBSTITUTED = 1.5
_LITERAL_SYMBOL = 5.0
_STRETCHED = 1.5
_DOUBLED = 3.0
_SPACED_OUT, _SPLIT = 0.2, 5.0
# Prune paths whose cost exceeds the best at the same position by more than this.
_BEAM_THRESHOLD = 12.0

_ORDER, _SMOOTHING, _UNSEEN = 5, 4.0, 0.01
_CACHE_SIZE = 2**17
# A task flushes its partial counts once it holds more than this many distinct words or n-grams.
_HELD_WORDS, _HELD_NGRAMS = 2**18, 2**20
_MAX_CODE_POINT = 0xFFFF


def _build_char_mask(chars: str) -> np.ndarray:
    return np.isin(np.arange(_MAX_CODE_POINT + 1), to_code_points(chars))


_IS_LETTER = np.array([chr(code).isalpha() for code in range(_MAX_CODE_POINT + 1)])
_IS_SYMBOL = _build_char_mask("".join(set(HOMOGLYPHS) - set(SEPARATORS)))
_IS_SEPARATOR = _build_char_mask(SEPARATORS)


class NgramCounts(NamedTuple):
    """Sorted 64-bit hashes of all observed n-grams, and their counts."""

    keys: np.ndarray
    counts: np.ndarray


def count_character_ngrams(docs: DataFrame) -> NgramCounts:
    """Count character 0- to 5-grams after lower-casing and replacing non-letters with spaces."""
    limit_arrow_batches(docs.sparkSession)
    partial_counts = docs.select("text").mapInArrow(
        _count_partition_ngrams, "key long, count long"
    )
    totals = (
        partial_counts.groupBy("key")
        .agg(F.sum("count").cast("float").alias("count"))
        .toArrow()
    )
    keys = totals["key"].to_numpy().view(np.uint64)
    order = np.argsort(keys)
    return NgramCounts(keys[order], totals["count"].to_numpy()[order])


def count_words(docs: DataFrame) -> Lexicon:
    """Build a lexicon of the words (lower-cased runs of letters) that occur more than once."""
    limit_arrow_batches(docs.sparkSession)
    partial_counts = docs.select("text").mapInArrow(
        _count_partition_words, "word string, count long"
    )
    totals = partial_counts.groupBy("word").agg(F.sum("count").alias("count"))
    return Lexicon(totals.filter("count > 1").toArrow())


def _count_partition_words(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    counts: Counter[str] = Counter()
    for batch in slice_text_batches(batches):
        counts.update(
            _to_letter_codes(batch["text"]).tobytes().decode("utf-32-le").split()
        )
        if len(counts) > _HELD_WORDS:
            yield pa.record_batch(
                {"word": list(counts), "count": list(counts.values())}
            )
            counts.clear()
    if counts:
        yield pa.record_batch({"word": list(counts), "count": list(counts.values())})


def _to_letter_codes(texts: pa.Array) -> np.ndarray:
    codes = to_code_points(" ".join(["", *to_strings(texts), ""]).lower())
    return np.where(_IS_LETTER.take(codes, mode="clip"), codes, np.uint32(ord(" ")))


def _count_partition_ngrams(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    keys = counts = np.empty(0, np.int64)
    for batch in slice_text_batches(batches):
        keys, counts = map(
            np.concatenate, zip((keys, counts), *_iter_ngram_counts(batch["text"]))
        )
        order = np.argsort(keys, kind="stable")
        starts, _ = find_runs(keys[order])
        keys = keys[order[starts]]
        counts = np.add.reduceat(counts[order], starts)
        if len(keys) > _HELD_NGRAMS:
            yield pa.record_batch({"key": keys, "count": counts})
            keys = counts = np.empty(0, np.int64)
    yield pa.record_batch({"key": keys, "count": counts})


def _iter_ngram_counts(texts: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the distinct keys and their counts per n-gram order; the empty n-gram's key is 0."""
    codes = _to_letter_codes(texts).astype(np.uint64)
    hashes = np.zeros(len(codes) + 1, np.uint64)
    yield np.array([0]), np.array([len(codes)])
    for order in range(min(_ORDER, len(codes))):
        hashes = (hashes[:-1] + codes[order:]) * GOLDEN_RATIO_64
        yield np.unique(hashes.view(np.int64), return_counts=True)


class Deobfuscator:
    """Decodes obfuscated text using the output of `count_character_ngrams` and `count_words`."""

    def __init__(self, ngram_counts: NgramCounts, lexicon: Lexicon):
        self._keys = memoryview(ngram_counts.keys)
        self._counts = ngram_counts.counts
        self._lexicon = lexicon
        self._multiplier = int(GOLDEN_RATIO_64)
        memoize = lru_cache(_CACHE_SIZE)
        self._chance, self._decode = memoize(self._chance), memoize(self._decode)

    def restore(self, texts: Sequence[str]) -> list[str]:
        """Lower-case each text and decode its obfuscated words."""
        texts = [text.lower() for text in texts]
        offsets = lengths_to_offsets([len(text) + 1 for text in texts])
        spans = self._disguised_spans("\n".join([*texts, ""]))
        text_indices = np.searchsorted(offsets, spans[:, 0], "right") - 1
        indexed_spans = zip(
            text_indices.tolist(), (spans - offsets[text_indices, None]).tolist()
        )
        for text_idx, text_spans in groupby(indexed_spans, lambda pair: pair[0]):
            text, segments, cursor = texts[text_idx], [], 0
            for _, (start, end) in text_spans:
                if start >= cursor:
                    segments += text[cursor:start], self._decode(text[start:end])[0]
                    cursor = end
            texts[text_idx] = "".join(segments) + text[cursor:]
        return texts

    def _disguised_spans(self, text: str) -> np.ndarray:
        """Return the (start, end) spans to decode, by start and longest first; they may overlap."""
        codes = to_code_points(text)
        suspicious_spans = _find_suspicious_spans(codes)
        is_letter = _IS_LETTER.take(codes, mode="clip")
        is_letter[
            concat_ranges(
                suspicious_spans[:, 0], suspicious_spans[:, 1] - suspicious_spans[:, 0]
            )
        ] = False
        candidates = self._lexicon.stretches(codes, *find_true_spans(is_letter))
        decodable = [
            span
            for span in candidates
            if self._reads_otherwise(text[span[0] : span[1]])
        ]
        counts = self._lexicon.counts(
            [self._decode(text[start:end])[0] for start, end, _ in decodable]
        )
        lexicon_spans = [
            span
            for (*span, threshold), count in zip(decodable, counts)
            if count > threshold
        ]
        spans = np.vstack(
            (suspicious_spans, np.array(lexicon_spans, np.int64).reshape(-1, 2))
        )
        return spans[np.lexsort((-spans[:, 1], spans[:, 0]))]

    def _reads_otherwise(self, observed: str) -> bool:
        """Return whether the best decoding beats the literal text by more than `MIN_ODDS_RATIO`."""
        return self._extend(" ", observed + " ")[1] - self._decode(observed)[
            1
        ] > math.log(MIN_ODDS_RATIO)

    def _count(self, ngram: str) -> float:
        key = 0
        for character in ngram:
            key = (key + ord(character)) * self._multiplier % 2**64
        idx = bisect_left(self._keys, key)
        found = idx < len(self._keys) and self._keys[idx] == key
        return self._counts.item(idx) if found else 0.0

    def _chance(self, ngram: str) -> float:
        """Return P(last character | context), smoothed towards the lower-order estimate.

        Counts are leave-one-out, so an obfuscated word in the corpus does not boost its own score.
        """
        lower_order_prob = self._chance(ngram[1:]) if len(ngram) > 1 else _UNSEEN
        context_count = max(self._count(ngram[:-1]) - 1, 0)
        ngram_count = (
            min(max(self._count(ngram) - 1, 0), context_count) if context_count else 0
        )
        return (ngram_count + _SMOOTHING * lower_order_prob) / (
            context_count + _SMOOTHING
        )

    def _extend(self, context: str, text: str) -> tuple[str, float]:
        """Return the new context and the cost of appending `text`. Non-letters end a word."""
        cost = 0.0
        for character in text:
            if character.isalpha():
                cost -= math.log(self._chance(context + character))
                context = (context + character)[1 - _ORDER :]
            elif context != " ":
                cost -= math.log(self._chance(context + " "))
                context = " "
        return context, cost

    def _decode(self, observed: str) -> tuple[str, float]:
        """Return the best decoding of `observed` and its cost.

        Uses Viterbi beam search. Each state is an n-gram context and keeps its lowest-cost path.
        """
        is_spaced_out = 3 * sum(
            character in SEPARATORS for character in observed
        ) > len(observed)
        beam: dict[str, tuple[float, tuple]] = {" ": (0.0, ())}
        for character, run in groupby(observed):
            arcs, next_beam = (
                _get_lattice_arcs(character, len(list(run)), is_spaced_out),
                {},
            )
            for context, (path_cost, path) in beam.items():
                for segment, channel_cost in arcs:
                    next_context, cost = self._extend(context, segment)
                    cost += path_cost + channel_cost
                    if (
                        next_context not in next_beam
                        or cost < next_beam[next_context][0]
                    ):
                        next_beam[next_context] = cost, (path, segment)
            max_cost = min(cost for cost, _ in next_beam.values()) + _BEAM_THRESHOLD
            beam = {
                context: best
                for context, best in next_beam.items()
                if best[0] <= max_cost
            }
        final_costs = {
            context: beam[context][0] + self._extend(context, " ")[1]
            for context in beam
        }
        best_context = min(final_costs, key=final_costs.get)
        path, backtrace = beam[best_context][1], []
        while path:
            path, segment = path
            backtrace.append(segment)
        return "".join(reversed(backtrace)), final_costs[best_context]


def _get_lattice_arcs(
    character: str, run_length: int, is_spaced_out: bool
) -> list[tuple[str, float]]:
    """Return the lattice arcs for a run of one character, as (decoded text, channel cost) pairs."""
    if character.isalpha():
        letters, cost, arcs = character, 0.0, []
    else:
        letters, cost = HOMOGLYPHS.get(character, ""), _SUBSTITUTED
        arcs = [
            (
                character * run_length,
                0.0 if character in SEPARATORS else _LITERAL_SYMBOL,
            )
        ]
        if character in SEPARATORS:
            arcs.append(("", _SPACED_OUT if is_spaced_out else _SPLIT))
    for count in range(1, min(run_length, 3) + 1):
        repeat_cost = (
            0.0 if count == run_length else _DOUBLED if run_length == 2 else _STRETCHED
        )
        arcs += [(letter * count, cost + repeat_cost) for letter in letters]
    return arcs


def _find_suspicious_spans(codes: np.ndarray) -> np.ndarray:
    """Return the (start, end) spans that are always decoded, without a lexicon check.

    A span is a chain of tokens with at least one letter, plus a symbol, a tripled letter or a
    separator. Spaces only link single-character tokens, and only in runs of three or more.
    """
    is_letter = _IS_LETTER.take(codes, mode="clip")
    is_symbol = _IS_SYMBOL.take(codes, mode="clip")
    # Treat an exclamation mark as punctuation unless the word continues after it.
    exclamations = np.flatnonzero(codes == ord("!"))
    is_symbol[exclamations] = False
    is_symbol[exclamations] = is_letter[exclamations + 1] | is_symbol[exclamations + 1]
    starts, ends = find_true_spans(is_letter | is_symbol)
    if not len(starts):
        return np.empty((0, 2), np.int64)

    gap_codes = codes[ends[:-1]]
    is_single_char = ends - starts == 1
    is_separator = (starts[1:] - ends[:-1] == 1) & _IS_SEPARATOR.take(
        gap_codes, mode="clip"
    )
    is_spelled_out = np.pad(is_separator & is_single_char[:-1] & is_single_char[1:], 1)
    is_chained = (is_separator & (gap_codes != ord(" "))) | (
        is_spelled_out[1:-1] & (is_spelled_out[:-2] | is_spelled_out[2:])
    )
    first_tokens = np.flatnonzero(np.concatenate(([True], ~is_chained)))
    last_tokens = np.append(first_tokens[1:], len(starts)) - 1

    is_symbol[:-2] |= (
        is_letter[:-2] & (codes[:-2] == codes[1:-1]) & (codes[:-2] == codes[2:])
    )
    is_suspicious = last_tokens > first_tokens
    is_suspicious[
        np.searchsorted(starts[first_tokens], np.flatnonzero(is_symbol), "right") - 1
    ] = True
    spans = np.column_stack(
        (starts[first_tokens[is_suspicious]], ends[last_tokens[is_suspicious]])
    )
    return spans[np.logical_or.reduceat(is_letter, spans.ravel())[::2]]
