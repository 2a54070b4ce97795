"""Logistic regression on hashed word n-grams, trained with FTRL-Proximal (McMahan et al., 2013).

In each epoch, every shard of examples is trained in its own task, starting from the same state. Spark then averages
the shard deltas per feature. The model has one weight per hash bucket, and scoring uses a sparse dot product.
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardpulse.llm.frames import sanitize_text, with_struct_fields
from cardpulse.llm.labels import MAX_EXAMPLES, sample_training_examples
from cardpulse.llm.words import (
    TokenizedTexts,
    build_byte_classes,
    rolling_hashes,
    split_words,
    slice_texts,
    text_udf,
)
from cardpulse.session import cached
from cardpulse.sources.tables import read_table, write_table

# Treat runs of punctuation as separate tokens.
_TOKEN_BYTE_CLASSES = build_byte_classes(rb"[0-9A-Za-z\x80-\xFF]", rb"[!-~]")
# Odd multiplier that mixes all bits of a hash into the high bits.
_HASH_MULTIPLIER = np.uint64(0xD6E8FEB86659FD93)


@dataclass(frozen=True)
class FtrlSettings:
    """Model size and training hyperparameters.

    Training uses at most ``max_examples`` labelled documents, in shards of about ``shard_examples``. The per-weight
    learning rate is ``alpha / (beta + sqrt(sum of squared gradients))``. ``l1`` keeps rare n-gram weights at exactly 0.
    """

    hash_bits: int = 18
    max_examples: int = MAX_EXAMPLES
    shard_examples: int = 2_500
    epochs: int = 4
    alpha: float = 1.0
    beta: float = 0.1
    l1: float = 0.02
    l2: float = 0.1


class _SparseRows(NamedTuple):
    """CSR matrix: row ``i`` is the slice ``bounds[i]:bounds[i + 1]`` of ``features`` and ``values``."""

    bounds: np.ndarray
    features: np.ndarray
    values: np.ndarray


def _compute_word_shapes(words: TokenizedTexts) -> np.ndarray:
    """Encode each word's case and whether it repeats the previous word. These shapes generalise to unseen words."""
    vocabulary = words.distinct.cast(pa.large_string())
    checks = (
        pc.utf8_is_lower,
        pc.utf8_is_title,
        pc.utf8_is_upper,
        pc.utf8_is_digit,
        pc.utf8_is_alnum,
    )
    shapes = np.select(
        [check(vocabulary).to_numpy(zero_copy_only=False) for check in checks],
        range(2, 2 + len(checks)),
        1,
    )
    is_repeat = (np.diff(words.codes, prepend=-1) == 0) & (
        np.diff(words.owners, prepend=-1) == 0
    )
    return (2 * shapes[words.codes] + is_repeat).astype(np.uint64)


def _hash_ngrams(texts: pa.Array, hash_bits: int) -> _SparseRows:
    """Hash word and shape unigrams and bigrams into sqrt-frequency features. Feature 0 is the bias, always 1."""
    words = split_words(texts, _TOKEN_BYTE_CLASSES)
    packed_keys = []
    for sequence in (words.hashes()[0], _compute_word_shapes(words)):
        for width in (1, 2):
            starts = words.window_starts(width)
            buckets = (
                rolling_hashes(sequence, starts, starts + width) * _HASH_MULTIPLIER
            ) >> np.uint64(64 - hash_bits)
            packed_keys.append(
                words.owners[starts] << hash_bits
                | np.maximum(buckets.view(np.int64), 1)
            )
    keys, counts = np.unique(
        np.concatenate([np.arange(len(texts)) << hash_bits, *packed_keys]),
        return_counts=True,
    )
    rows = keys >> hash_bits
    features = keys & (2**hash_bits - 1)
    values = np.where(
        features == 0, 1.0, np.sqrt(counts / np.maximum(words.counts, 1)[rows])
    )
    return _SparseRows(
        np.searchsorted(rows, np.arange(len(texts) + 1)), features, values
    )


def _sigmoid(margin: np.ndarray) -> np.ndarray:
    return (1 + np.tanh(margin / 2)) / 2


def _compute_ftrl_weights(
    z: np.ndarray, n: np.ndarray, settings: FtrlSettings
) -> np.ndarray:
    """Return the weights that minimise the cumulative linearised loss plus the regularisation terms."""
    thresholded = np.sign(z) * np.maximum(np.abs(z) - settings.l1, 0)
    return -thresholded / ((settings.beta + np.sqrt(n)) / settings.alpha + settings.l2)


def _train_shard(shard: pa.Table, state: Broadcast, settings: FtrlSettings) -> pa.Table:
    """Apply one FTRL update per example, in deterministic order, and return the state deltas."""
    shard, (z, n) = (
        shard.sort_by([("family", "ascending"), ("label", "ascending")]),
        state.value.copy(),
    )
    for batch_slice in slice_texts(shard["text"]):
        rows = _hash_ngrams(shard["text"][batch_slice], settings.hash_bits)
        for start, end, label in zip(
            rows.bounds, rows.bounds[1:], shard["label"][batch_slice].to_pylist()
        ):
            features = rows.features[start:end]
            values = rows.values[start:end]
            sum_sq = n[features]
            weights = _compute_ftrl_weights(z[features], sum_sq, settings)
            gradient = (_sigmoid(weights @ values) - label) * values
            z[features] += (
                gradient
                - (np.sqrt(sum_sq + gradient**2) - np.sqrt(sum_sq))
                / settings.alpha
                * weights
            )
            n[features] += gradient**2
    changed = np.flatnonzero(n != state.value[1])
    z_delta, n_delta = (np.stack([z, n]) - state.value)[:, changed].astype(np.float32)
    return pa.table(
        {"feature": changed.astype(np.int32), "z": z_delta.copy(), "n": n_delta.copy()}
    )


def _train_epoch(
    examples: DataFrame, n_shards: int, state: np.ndarray, settings: FtrlSettings
) -> np.ndarray:
    """Run one epoch and return the updated state. The driver collects at most one row per hash bucket."""
    broadcast_state = examples.sparkSession.sparkContext.broadcast(state)
    deltas = examples.groupBy("shard").applyInArrow(
        lambda shard: _train_shard(shard, broadcast_state, settings),
        "feature int, z float, n float",
    )
    sums = (
        deltas.groupBy("feature")
        .agg(F.sum("z").alias("z"), F.sum("n").alias("n"))
        .toArrow()
    )
    broadcast_state.destroy()
    updated = state.copy()
    updated[:, sums["feature"].to_numpy()] += (
        np.stack([sums["z"].to_numpy(), sums["n"].to_numpy()]) / n_shards
    )
    return updated


def _score_texts(texts: pa.Array, weights: Broadcast) -> pa.Array:
    rows = _hash_ngrams(texts, len(weights.value).bit_length() - 1)
    return pa.array(
        _sigmoid(
            np.add.reduceat(
                weights.value[rows.features] * rows.values, rows.bounds[:-1]
            )
        )
    )


@dataclass(frozen=True, eq=False)
class QualityClassifier:
    """A fitted model with one weight per hash bucket."""

    weights: np.ndarray

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        labels: DataFrame,
        label_col: str = "quality",
        settings: FtrlSettings = FtrlSettings(),
    ) -> QualityClassifier:
        """Train a model to predict the 0/1 column ``label_col`` from text features only.

        Null and conflicting labels are ignored, and duplicate rows count once. With no examples, every score is 0.5.
        """
        state = np.zeros((2, 2**settings.hash_bits))
        with cached(
            sample_training_examples(docs, labels, label_col, settings.max_examples)
        ) as examples:
            n_shards = max(1, math.ceil(examples.count() / settings.shard_examples))
            sharded = examples.withColumn(
                "shard", F.pmod(F.xxhash64("family"), n_shards).cast("int")
            )
            with cached(sharded.repartitionById(n_shards, "shard")) as partitioned:
                for _ in range(settings.epochs):
                    state = _train_epoch(partitioned, n_shards, state, settings)
        return cls(_compute_ftrl_weights(*state, settings))

    def score(self, docs: DataFrame) -> DataFrame:
        """Add ``score``, the probability of label 1, computed from the full text. Requires no shuffle.

        Null or empty text is scored on the bias term alone. Identical texts get identical scores regardless of id.
        An existing ``score`` column is overwritten. Empty input returns an empty DataFrame.
        """
        weights = docs.sparkSession.sparkContext.broadcast(self.weights)
        score_udf = text_udf(partial(_score_texts, weights=weights), pa.float64())
        return with_struct_fields(
            docs, F.struct(score_udf(sanitize_text()).alias("score"))
        )

    def save(self, spark: SparkSession, model_dir: str) -> None:
        """Write the model to the ``weights`` table in ``model_dir``."""
        table = pa.table(
            {"feature": np.arange(len(self.weights)), "weight": self.weights}
        )
        write_table(spark.createDataFrame(table), model_dir, "weights")

    @classmethod
    def load(cls, spark: SparkSession, model_dir: str) -> QualityClassifier:
        """Load a model written by ``save``."""
        table = read_table(
            spark, model_dir, "weights", "feature bigint, weight double"
        ).toArrow()
        return cls(table.sort_by("feature")["weight"].to_numpy())
