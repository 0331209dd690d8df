"""Toxicity scoring of texts after restoring their obfuscated words (see `deobfuscation`).

The model is a sparse logistic regression on text length and cues: words and word stems that are
significantly overrepresented in texts labelled toxic. Cue weights are non-negative.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from keelwatch.llm.arrays import (
    find,
    to_list_array,
    lengths_to_run_ids,
    find_runs,
    slice_by_size,
    to_strings,
    get_text_sizes,
    slice_text_batches,
)
from keelwatch.llm.deobfuscation import (
    NgramCounts,
    Deobfuscator,
    count_character_ngrams,
    count_words,
)
from keelwatch.llm.frames import (
    CheckpointFn,
    limit_arrow_batches,
    scratch_tables,
    unique_column_name,
)
from keelwatch.llm.lexicon import Lexicon
from keelwatch.llm.words import ASCII_NON_ALPHANUMERICS, TokenizedTexts, hash_spans

_STEM_LENGTHS = range(4, 10)
# Cap each cue's term frequency so that repetition alone does not make a text look toxic.
_TF_SATURATION = 3
# Feature selection thresholds: log-likelihood ratio, and toxic fraction of the texts with the cue.
_MIN_EVIDENCE, _MIN_TOXIC_SHARE = 3.0, 0.3
_L1 = 0.1
_L2 = 0.02
_FIRST_BIAS = -4.0
_STEPS = 300
# Longer texts contain more cues by chance. The length feature is clipped to this word count range
# so that padding cannot mask toxic content.
_SHORT_TEXT, _LONG_TEXT = 30, 300


@dataclass(frozen=True)
class ToxicityModel:
    """N-gram and word counts, sorted cue hashes, and weights for the cues, length and bias."""

    ngram_counts: NgramCounts
    lexicon: Lexicon
    cues: np.ndarray
    weights: np.ndarray


def fit_toxicity(
    docs_df: DataFrame,
    labels_df: DataFrame,
    max_training_rows: int = 20_000,
    max_cues: int = 20_000,
) -> ToxicityModel:
    """Fit the character model on all of `docs_df` and learn cues from `labels_df` (doc_id, toxic).

    The classifier is trained on at most `max_training_rows` labelled documents, sampled by id hash,
    using the top `max_cues` cues by log-likelihood ratio. Null ids and labels are ignored,
    conflicting labels resolve to toxic, and duplicate ids use the first text in sort order.
    If there are no toxic examples, every score is near 0.
    """
    corpus_stats = {
        "ngram_counts": count_character_ngrams(docs_df),
        "lexicon": count_words(docs_df),
    }
    stats_broadcast = docs_df.sparkSession.sparkContext.broadcast(corpus_stats)
    sampled_labels_df = (
        labels_df.filter("doc_id IS NOT NULL AND toxic IS NOT NULL")
        .groupBy("doc_id")
        .agg(F.max(F.col("toxic").cast("boolean")).alias("toxic"))
        .orderBy(F.xxhash64("doc_id"))
        .limit(max_training_rows)
    )
    examples_df = (
        docs_df.select("doc_id", "text")
        .join(F.broadcast(sampled_labels_df), "doc_id")
        .groupBy("doc_id", "toxic")
        .agg(F.min("text").alias("text"))
        .drop("doc_id")
    )

    def deobfuscate_examples(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in slice_text_batches(batches):
            texts = _get_deobfuscator(stats_broadcast).restore(
                to_strings(batch["text"])
            )
            yield batch.set_column(1, "text", pa.array(texts, pa.string()))

    with scratch_tables(docs_df.sparkSession) as checkpoint:
        deobfuscated_df = checkpoint(
            examples_df.mapInArrow(deobfuscate_examples, "toxic boolean, text string")
        )
        cues = _select_features(deobfuscated_df, checkpoint, max_cues)
        features_df = deobfuscated_df.mapInArrow(
            partial(_vectorize_examples, cues),
            "cues array<long>, counts array<long>, length double, toxic boolean",
        )
        weights = _fit_weights(features_df.toArrow(), len(cues))
        return ToxicityModel(**corpus_stats, cues=cues, weights=weights)


def score_toxicity(docs_df: DataFrame, model: ToxicityModel) -> DataFrame:
    """Add `restored_text` (lowercased and deobfuscated) and `score` (from 0 to 1).

    The score depends only on the full `text`. Existing columns with the output names are
    overwritten. A null text is treated as empty and scores like any short text with no cues. Rows
    are scored independently, so ids may be null or duplicated. Empty input gives empty output.
    """
    limit_arrow_batches(docs_df.sparkSession)
    model_broadcast = docs_df.sparkSession.sparkContext.broadcast(vars(model))

    @F.arrow_udf("restored_text string, score double")
    def deobfuscate_and_score(texts: pa.Array) -> pa.Array:
        restored_texts, scores = [], np.zeros(len(texts))
        for rows in slice_by_size(get_text_sizes(texts)):
            restored_texts += (
                chunk_texts := _get_deobfuscator(model_broadcast).restore(
                    to_strings(texts[rows])
                )
            )
            matrix = _FeatureMatrix(
                _vectorize_texts(chunk_texts, model_broadcast.value["cues"])
            )
            scores[rows] = matrix.scores(model_broadcast.value["weights"])
        columns = [pa.array(restored_texts, pa.string()), pa.array(scores)]
        return pa.StructArray.from_arrays(columns, ["restored_text", "score"])

    result_col = unique_column_name(docs_df, "verdict")
    scored_df = docs_df.withColumn(
        result_col, deobfuscate_and_score.asNondeterministic()("text")
    )
    output_columns = {
        name: F.col(result_col)[name] for name in ("restored_text", "score")
    }
    return scored_df.withColumns(output_columns).drop(result_col)


def _get_deobfuscator(broadcast: Broadcast) -> Deobfuscator:
    """Return the deobfuscator, stored in the broadcast value so its caches survive across tasks."""
    if "restorer" not in broadcast.value:
        broadcast.value["restorer"] = Deobfuscator(
            broadcast.value["ngram_counts"], broadcast.value["lexicon"]
        )
    return broadcast.value["restorer"]


def _extract_features(
    texts: Sequence[str],
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the text index and hash of every word and stem, and the word count of each text."""
    words = TokenizedTexts([text.encode() for text in texts], ASCII_NON_ALPHANUMERICS)
    text_idx = [lengths_to_run_ids(words.counts)]
    hashes = [words.hashes()]
    for length in _STEM_LENGTHS:
        long_word_idx = np.flatnonzero(words.ends - words.starts > length)
        text_idx.append(text_idx[0][long_word_idx])
        hashes.append(
            ~hash_spans(
                words.data,
                words.starts[long_word_idx],
                words.starts[long_word_idx] + length,
            )
        )
    return np.concatenate(text_idx), np.concatenate(hashes).view(np.int64), words.counts


def _count_document_frequencies(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Yield each feature's total and toxic document frequency for each slice of examples."""
    for batch in slice_text_batches(batches):
        text_idx, features, _ = _extract_features(batch["text"].to_pylist())
        order = np.lexsort((text_idx, features))
        unique_idx = order[find_runs(features[order], text_idx[order])[0]]
        starts, doc_counts = find_runs(features[unique_idx])
        toxic_counts = np.add.reduceat(
            batch["toxic"].cast(pa.int64()).to_numpy()[text_idx[unique_idx]], starts
        )
        columns = {
            "feature": features[unique_idx[starts]],
            "holders": doc_counts,
            "toxic": toxic_counts,
        }
        yield pa.record_batch(columns)


def _select_features(
    examples_df: DataFrame, checkpoint: CheckpointFn, max_cues: int
) -> np.ndarray:
    counts_df = checkpoint(
        examples_df.mapInArrow(
            _count_document_frequencies, "feature long, holders long, toxic long"
        )
        .groupBy("feature")
        .agg(F.sum("holders").alias("holders"), F.sum("toxic").alias("toxic"))
    )
    toxic_count = F.col("toxic")
    doc_count = F.col("holders")
    base_rate = (
        counts_df.select((F.sum(toxic_count) + 1) / (F.sum(doc_count) + 2)).first()[0]
        or 0.5
    )

    def llr_term(observed: Column, expected_rate: float) -> Column:
        return F.when(
            observed > 0, observed * F.log(observed / (doc_count * expected_rate))
        ).otherwise(0.0)

    llr = llr_term(toxic_count, base_rate) + llr_term(
        doc_count - toxic_count, 1 - base_rate
    )
    is_predictive = (toxic_count > max(base_rate, _MIN_TOXIC_SHARE) * doc_count) & (
        llr >= _MIN_EVIDENCE
    )
    top_features_df = (
        counts_df.filter(is_predictive).orderBy(llr.desc(), "feature").limit(max_cues)
    )
    return np.sort(top_features_df.toArrow()["feature"].to_numpy())


def _vectorize_texts(texts: Sequence[str], cues: np.ndarray) -> pa.Table:
    """Build the classifier inputs for each text: cue indices, cue counts and log length."""
    text_idx, features, word_counts = _extract_features(texts)
    is_cue, cue_idx = find(cues, features)
    (row_idx, col_idx), counts = np.unique(
        [text_idx[is_cue], cue_idx], axis=1, return_counts=True
    )
    cues_per_text = np.bincount(row_idx, minlength=len(texts))
    return pa.table(
        {
            "cues": to_list_array(col_idx, cues_per_text),
            "counts": to_list_array(np.minimum(counts, _TF_SATURATION), cues_per_text),
            "length": np.log(
                np.clip(word_counts, _SHORT_TEXT, _LONG_TEXT) / _SHORT_TEXT
            ),
        }
    )


def _vectorize_examples(
    cues: np.ndarray, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in slice_text_batches(batches):
        features = _vectorize_texts(batch["text"].to_pylist(), cues)
        yield from features.append_column("toxic", batch["toxic"]).to_batches()


class _FeatureMatrix:
    """A sparse matrix of vectorized texts, with columns for each cue, the length and the bias."""

    def __init__(self, features: pa.Table):
        cues, counts = (features[name].combine_chunks() for name in ("cues", "counts"))
        self._texts = lengths_to_run_ids(cues.value_lengths().to_numpy())
        self._cues = cues.flatten().to_numpy()
        self._counts = counts.flatten().to_numpy()
        self._lengths = features["length"].to_numpy()

    def scores(self, weights: np.ndarray) -> np.ndarray:
        """Return the sigmoid of each text's weighted feature sum."""
        cue_logits = np.bincount(
            self._texts, weights[self._cues] * self._counts, len(self._lengths)
        )
        return (
            1 + np.tanh((cue_logits + weights[-2] * self._lengths + weights[-1]) / 2)
        ) / 2

    def gradient(self, weights: np.ndarray, labels: np.ndarray) -> np.ndarray:
        """Return the gradient of the log loss, summed over all texts."""
        errors = self.scores(weights) - labels
        cue_gradient = np.bincount(
            self._cues, errors[self._texts] * self._counts, len(weights) - 2
        )
        return np.concatenate((cue_gradient, [errors @ self._lengths, errors.sum()]))


def _fit_weights(examples: pa.Table, cues: int) -> np.ndarray:
    """Fit a regularized logistic regression with AdaGrad, keeping cue weights non-negative."""
    matrix = _FeatureMatrix(examples)
    labels = examples["toxic"].to_numpy()
    weights = np.append(np.zeros(cues + 1), _FIRST_BIAS)
    squared_grad_sum = np.full(cues + 2, 1e-8)
    for _ in range(_STEPS):
        gradient = matrix.gradient(weights, labels)
        gradient[:-1] += _L2 * weights[:-1]
        gradient[:cues] += _L1
        squared_grad_sum += gradient**2
        weights -= gradient / np.sqrt(squared_grad_sum)
        weights[:cues] = np.maximum(weights[:cues], 0)
    return weights
