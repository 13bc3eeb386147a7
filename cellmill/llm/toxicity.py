"""Toxicity scoring with logistic regression over hashed word n-grams and skip-grams.

The model is trained with FTRL-proximal (McMahan et al., "Ad Click Prediction: a View from the Trenches").
Per-coordinate learning rates let the weights of rare words adapt quickly, and L1 regularization keeps
most weights at exactly zero. Only the non-zero weights are stored and broadcast.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    explode,
    lit,
    octet_length,
    pmod,
    sequence,
    when,
    xxhash64,
)

from cellmill.llm.batches import (
    batch_udf,
    slice_by_size,
    flatten_text_bytes,
    splitmix64,
    sizes_to_offsets,
    offsets_to_parent_indices,
    get_sizes,
    sorted_unique,
    split_words,
)
from cellmill.llm.frames import safe_lower
from cellmill.operators.joins import broadcast_if_small
from cellmill.workspace import materialize

_WORD_BYTE_PATTERN = rb"[0-9A-Za-z\x80-\xff]"
_ROW_OVERHEAD_BYTES = 64


@dataclass(frozen=True)
class FeatureConfig:
    """Feature hashing settings. Each binary feature is a word combination at the offsets of one of the `patterns`.

    The defaults are unigrams, bigrams, and skip-grams that skip one or two words. Each word also emits its
    stems (prefixes of each of `stem_lengths`), so that unseen inflections of an insult are recognized.
    A stem that occurs more than once in a text adds another feature, since a single use may come from a benign word.
    """

    patterns: tuple[tuple[int, ...], ...] = ((0,), (0, 1), (0, 2), (0, 3))
    stem_lengths: tuple[int, ...] = (3, 4, 5, 6, 7)
    bits: int = 22

    def __post_init__(self) -> None:
        if not 1 <= self.bits <= 24:
            raise ValueError(
                "Use 1 to 24 hash bits, which keeps even a dense model below 150 MB."
            )

    def of(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return distinct (text index, hash slot) pairs, sorted by text. Unigrams use the lower half of the slots."""
        words = split_words(texts, _WORD_BYTE_PATTERN)
        hashes = _hash_words(words.distinct)[words.ids]
        text_ids = offsets_to_parent_indices(words.offsets)
        half = 1 << (self.bits - 1)
        feature_keys = []
        for stem_hashes in _hash_stems(words.distinct, self.stem_lengths):
            stem_keys = np.sort(
                text_ids << self.bits
                | (stem_hashes.view(np.int64) & (half - 1))[words.ids]
            )
            # Map repeat occurrences of a stem to a second slot by flipping the hash bits.
            feature_keys.append(
                stem_keys ^ (half - 1) * (np.diff(stem_keys, prepend=-1) == 0)
            )
        for pattern in self.patterns:
            count = max(0, len(hashes) - pattern[-1])
            ngram_hashes = hashes[:count]
            for offset in pattern[1:]:
                ngram_hashes = splitmix64(
                    ngram_hashes * np.uint64(2 * offset + 1)
                    + hashes[offset : offset + count]
                )
            slots = ngram_hashes.view(np.int64) & (half - 1) | half * (len(pattern) > 1)
            feature_keys.append(
                (text_ids[:count] << self.bits | slots)[
                    text_ids[:count] == text_ids[pattern[-1] :]
                ]
            )
        pairs = sorted_unique(np.concatenate(feature_keys))
        return pairs >> self.bits, pairs & (2 * half - 1)


@dataclass(frozen=True)
class TrainingConfig:
    """FTRL-proximal hyperparameters. The per-coordinate learning rate is `alpha / (beta + cumulative gradient norm)`.

    The per-coordinate L1 penalty is `l1` plus `noise_l1` times that norm. The gradients of an irrelevant word
    sum to roughly their norm by chance, so frequent words need more evidence than rare ones.
    With `monotone`, feature weights are non-negative, so padding a text with benign words cannot lower its score.

    Updates are sequential, so training runs in a single task on a sample of untruncated labeled texts, capped at
    roughly `max_training_bytes`. Each class gets half of that budget, plus whatever the other class leaves unused.
    """

    alpha: float = 4.0
    beta: float = 1.0
    l1: float = 1.0
    noise_l1: float = 2.0
    l2: float = 0.0
    monotone: bool = True
    epochs: int = 5
    max_training_bytes: int = 64 * 2**20


@dataclass(frozen=True)
class ToxicityModel:
    """A sparse logistic regression model that stores its non-zero weights by hash slot."""

    features: FeatureConfig
    bias: float
    slots: np.ndarray
    weights: np.ndarray

    def score(self, docs: DataFrame) -> DataFrame:
        """Add `score`, the probability that the full text is toxic. Texts without words are scored by the bias alone.

        Rows are scored independently, empty input gives empty output, and any existing `score` column is replaced.
        """
        features, bias = self.features, self.bias
        broadcast_weights = docs.sparkSession.sparkContext.broadcast(
            (self.slots, self.weights)
        )

        def predict_proba(texts: pa.Array) -> pa.Array:
            weights = np.zeros(1 << features.bits, np.float32)
            weights.put(*broadcast_weights.value)
            margins = []
            for rows in slice_by_size(get_sizes(texts), 2**18):
                text_ids, slots = features.of(texts[rows])
                margins.append(
                    np.bincount(text_ids, weights[slots], rows.stop - rows.start)
                )
            return pa.array(_sigmoid(bias + np.concatenate(margins)))

        return docs.withColumn(
            "score", batch_udf(predict_proba, "double", 2**24)(safe_lower("text"))
        )


def fit_toxicity_model(
    docs: DataFrame,
    labels: DataFrame,
    features: FeatureConfig = FeatureConfig(),
    training: TrainingConfig = TrainingConfig(),
) -> ToxicityModel:
    """Train a model on the documents that have a non-null `toxic` value in `labels`.

    A document with conflicting labels is treated as toxic. Without any labels, the model scores everything 0.5.
    Sampling and ordering are hash-based, so the model does not depend on partitioning.
    Duplicate rows count as separate examples.
    """
    examples = _sample_training_data(docs, labels, training.max_training_bytes)
    epoch_examples = examples.withColumn(
        "epoch", explode(sequence(lit(1), lit(training.epochs)))
    )
    ordered = epoch_examples.sortWithinPartitions(
        "epoch", xxhash64("doc_id", "epoch", "text")
    )
    train = partial(_train_ftrl, features=features, training=training)
    weights_df = ordered.select(safe_lower("text").alias("text"), "toxic").mapInArrow(
        train, "slot int, weight float"
    )
    slots, weights = (column.to_numpy() for column in weights_df.toArrow().columns)
    is_bias = slots == 1 << features.bits
    return ToxicityModel(
        features, float(weights[is_bias].sum()), slots[~is_bias], weights[~is_bias]
    )


def _sample_training_data(
    docs: DataFrame, labels: DataFrame, max_bytes: int
) -> DataFrame:
    """Return the labeled texts in one partition, with each class uniformly downsampled to its share of `max_bytes`.

    Sampling uses only IDs and sizes, so only the sampled texts are shuffled.
    """
    valid_labels = labels.where(col("toxic").isNotNull())
    doc_labels = valid_labels.groupBy("doc_id").agg(
        F.max(col("toxic").cast("boolean")).alias("toxic")
    )
    sizes = docs.select(
        "doc_id",
        (coalesce(octet_length("text"), lit(0)) + _ROW_OVERHEAD_BYTES).alias("size"),
    )
    labeled = materialize(sizes.join(doc_labels, "doc_id"))
    totals = {False: 1, True: 1} | dict(labeled.groupBy("toxic").sum("size").collect())
    fractions = {
        label: max(max_bytes / 2, max_bytes - totals[not label]) / total
        for label, total in totals.items()
    }
    uniform_hash = pmod(xxhash64("doc_id"), lit(2**40)) / 2**40
    sampled = labeled.where(
        uniform_hash < when(col("toxic"), fractions[True]).otherwise(fractions[False])
    )
    sampled_labels = broadcast_if_small(
        sampled.select("doc_id", "toxic").distinct(), sampled.count()
    )
    return docs.select("doc_id", "text").join(sampled_labels, "doc_id").repartition(1)


def _hash_words(words: pa.Array) -> np.ndarray:
    values = words.cast(pa.large_binary()).to_numpy(zero_copy_only=False)
    return np.fromiter(map(xxhash.xxh64_intdigest, values), np.uint64, len(values))


def _hash_stems(words: pa.Array, lengths: tuple[int, ...]) -> Iterator[np.ndarray]:
    """For each length, yield the hash of every word's prefix of that many characters. Shorter words are hashed whole."""
    code_points = np.frombuffer(
        flatten_text_bytes(words)[0].tobytes().decode().encode("utf-32-le"), "<u4"
    )
    sizes = pc.utf8_length(words.cast(pa.string())).to_numpy()
    starts = sizes_to_offsets(sizes)
    hashes = np.zeros(len(words), np.uint64)
    for position in range(max(lengths, default=0)):
        active = np.flatnonzero(sizes > position)
        hashes[active] = splitmix64(
            hashes[active] + code_points[starts[active] + position]
        )
        if position + 1 in lengths:
            yield hashes.copy()


def _sigmoid(margins: np.ndarray | float) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(0.5 * margins)


def _train_ftrl(
    batches: Iterator[pa.RecordBatch], features: FeatureConfig, training: TrainingConfig
) -> Iterator[pa.RecordBatch]:
    """Run one FTRL update per example. The extra last slot is the bias, which has no L1 penalty or sign constraint."""
    bias_slot = 1 << features.bits
    z_sums, squared_grad_sums = np.zeros((2, bias_slot + 1), np.float32)

    def compute_weights(z: np.ndarray, norm: np.ndarray) -> np.ndarray:
        """Compute the closed-form weights for a subset of features. The last element is the bias."""
        magnitude = -z if training.monotone else np.abs(z)
        thresholded = np.maximum(
            magnitude - (training.l1 + training.noise_l1 * norm), 0
        )
        thresholded[-1] = abs(z[-1])
        return -np.copysign(thresholded, z) / (
            (training.beta + norm) / training.alpha + training.l2
        )

    for batch in batches:
        for rows in slice_by_size(get_sizes(batch["text"]), 2**18):
            text_ids, all_slots = features.of(batch["text"][rows])
            split_points = np.searchsorted(
                text_ids, np.arange(1, rows.stop - rows.start)
            )
            for active_slots, label in zip(
                np.split(all_slots, split_points), batch["toxic"][rows].to_pylist()
            ):
                slots = np.append(active_slots, bias_slot)
                z, squared_norm = z_sums[slots], squared_grad_sums[slots]
                norm = np.sqrt(squared_norm)
                weights = compute_weights(z, norm)
                gradient = _sigmoid(weights.sum()) - label
                squared_grad_sums[slots] = squared_norm = squared_norm + gradient**2
                z_sums[slots] = (
                    z
                    + gradient
                    - (np.sqrt(squared_norm) - norm) / training.alpha * weights
                )

    slots = np.append(
        np.flatnonzero(np.abs(z_sums[:-1]) > training.l1), bias_slot
    ).astype(np.int32)
    weights = compute_weights(z_sums[slots], np.sqrt(squared_grad_sums[slots]))
    yield pa.record_batch({"slot": slots, "weight": weights}).filter(weights != 0)
