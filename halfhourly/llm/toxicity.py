"""A toxicity classifier: logistic regression over hashed word n-grams and skip-grams.

The model is trained with FTRL-proximal (McMahan et al., "Ad Click Prediction: a View from the
Trenches", 2013). Each feature has its own learning rate, and L1 regularization keeps nearly all
weights at exactly zero, so the model broadcast to the executors is small.

Each feature is first scaled by its log-count ratio between toxic and non-toxic rows (Wang and
Manning, "Baselines and Bigrams", 2012), so a few discriminative words outweigh many common ones.

Long texts are scored by their highest-scoring sliding window, since the small weights of benign
features would otherwise accumulate without bound. That window's odds are divided by the text's
length in windows to correct for multiple comparisons: with many windows, one is likely to score
high by chance.
"""

import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from halfhourly.llm.arrays import (
    HashSet,
    deduplicate_per_row,
    rebatch_by_bytes,
    lengths_to_offsets,
    slice_by_bytes,
    concat_ranges,
)
from halfhourly.llm.frames import stored
from halfhourly.llm.words import Words

_MAX_BATCH_BYTES = 1 << 19
# Scale of one feature occurrence relative to the regularization penalties.
_OCCURRENCE_SCALE = 0.6
# Downweight non-toxic evidence: toxic content makes a text toxic regardless of what surrounds it.
_NON_TOXIC_SCALE = 0.25


@dataclass(frozen=True)
class Features:
    """Feature hashing configuration. Each feature's occurrence count is capped at ``max_count``.

    ``shapes`` holds the word offsets of each n-gram or skip-gram. Words are also truncated to each
    length in ``stem_bytes``, so that inflections of a word share weights in any language.
    """

    shapes: tuple[tuple[int, ...], ...] = ((0,), (0, 1), (0, 2), (0, 3))
    stem_bytes: tuple[int, ...] = (4, 5, 6, 7)
    max_count: int = 2

    @property
    def per_word(self) -> int:
        return len(self.shapes) + len(self.stem_bytes)

    def of(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated 32-bit feature hashes and each text's offset into them."""
        words = Words.without_punctuation(texts)
        hashes_by_type = [
            *map(words.grams, self.shapes),
            *map(words.stems, self.stem_bytes),
        ]
        features = np.empty((len(words.hashes), len(hashes_by_type)), np.uint32)
        for type_index, hashes in enumerate(hashes_by_type):
            features[:, type_index] = hashes >> 32
            features[:, type_index] += type_index
        return features.ravel(), words.offsets * len(hashes_by_type)


@dataclass(frozen=True)
class Settings:
    """Training hyperparameters and sampling limits.

    Training uses at most ``max_rows`` labelled rows of up to ``max_row_bytes`` each, sampled by
    hash. Sampling stops once the texts total ``max_bytes``, which bounds memory usage and model
    size. Features must appear in at least ``min_rows`` sampled rows. Small samples get extra epochs
    to approach ``min_steps`` updates. ``smoothing`` is the pseudocount added to both classes when
    computing feature scales.
    """

    features: Features = Features()
    alpha: float = 1.0
    beta: float = 1.0
    l1: float = 0.3
    l2: float = 0.01
    smoothing: float = 30.0
    epochs: int = 8
    min_steps: int = 20_000
    min_rows: int = 2
    max_rows: int = 16_000
    max_row_bytes: int = 2 << 20
    max_bytes: int = 32 << 20


@dataclass(frozen=True)
class Model:
    """Sparse model holding the non-zero weights, sorted by ascending feature hash."""

    features: Features
    hashes: np.ndarray
    weights: np.ndarray
    bias: float


def fit(
    documents: DataFrame, labels: DataFrame, settings: Settings = Settings()
) -> Model:
    """Train a model on ``documents`` (``doc_id``, ``text``) and ``labels`` (``doc_id``, ``toxic``).

    Labels other than 0 and 1, and labels without a matching document, are ignored. A document with
    both labels is treated as toxic. Documents are deduplicated. With no training data, the model
    gives every text the same low score.
    """
    examples = _sample_training_rows(documents, labels, settings).mapInArrow(
        partial(_extract_features, features=settings.features),
        "draw long, toxic int, hashes array<int>",
    )
    sorted_examples = examples.repartition(1).sortWithinPartitions("draw")
    model_df = sorted_examples.mapInArrow(
        partial(_train, settings=settings), "hashes binary, weights binary, bias double"
    )
    hashes, weights, bias = stored(model_df, "toxicity-model").first() or (
        b"",
        b"",
        _prior_log_odds(0, 0),
    )
    return Model(
        settings.features,
        np.frombuffer(hashes, np.uint32),
        np.frombuffer(weights),
        bias,
    )


def with_toxicity(
    documents: DataFrame, model: Model, threshold: float = 0.3, window_words: int = 512
) -> DataFrame:
    """Add ``score``, the probability that the whole ``text`` is toxic, and ``predicted`` (0 or 1).

    Texts longer than ``window_words`` are scored in full using sliding windows with 50% overlap, so
    length alone does not make a text toxic. Rows are scored without shuffling or deduplication.
    Null or empty texts have no features and are scored by the bias alone. Empty input produces no
    rows. Existing ``score`` and ``predicted`` columns are overwritten, and all others are kept.
    """
    features, bias = model.features, model.bias
    broadcast_model = documents.sparkSession.sparkContext.broadcast(
        (model.hashes, model.weights)
    )

    @F.arrow_udf("double")
    def score(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        vocabulary = HashSet(broadcast_model.value[0])
        weights = broadcast_model.value[1]
        for texts in batches:
            for rows in slice_by_bytes(texts, _MAX_BATCH_BYTES):
                log_odds = _max_window_log_odds(
                    texts[rows], features, vocabulary, weights, window_words
                )
                yield pa.array(0.5 + 0.5 * np.tanh((bias + log_odds) / 2))

    # Mark the UDF nondeterministic so that filtering on the score does not evaluate it twice.
    scored = documents.withColumn(
        "score", score.asNondeterministic()(F.make_valid_utf8("text"))
    )
    return scored.withColumn("predicted", (F.col("score") >= threshold).cast("int"))


def _max_window_log_odds(
    texts: pa.Array,
    features: Features,
    vocabulary: HashSet,
    weights: np.ndarray,
    window_words: int,
) -> np.ndarray:
    """Return each text's maximum window log odds, adjusted for length and excluding the bias.

    The last window is aligned to the end of the text.
    """
    hashes, offsets = features.of(texts)
    width, stride = (
        features.per_word * n for n in (window_words, -(-window_words // 2))
    )
    excess_lengths = np.maximum(np.diff(offsets) - width, 0)
    n_windows = 1 - (-excess_lengths // stride)
    text_indices = np.repeat(np.arange(len(texts)), n_windows)
    starts = offsets[text_indices] + np.minimum(
        stride * concat_ranges(0, n_windows), excess_lengths[text_indices]
    )

    match_positions, feature_indices = vocabulary.find(hashes)
    first, end = np.searchsorted(
        match_positions, [starts, np.minimum(starts + width, offsets[text_indices + 1])]
    )
    window_features = feature_indices[
        concat_ranges(first, end - first)
    ], lengths_to_offsets(end - first)
    feature_indices, window_offsets = deduplicate_per_row(
        *window_features, features.max_count
    )
    window_indices = np.repeat(np.arange(len(starts)), np.diff(window_offsets))
    window_sums = np.bincount(window_indices, weights[feature_indices], len(starts))
    return np.maximum.reduceat(
        window_sums, lengths_to_offsets(n_windows)[:-1]
    ) - np.log1p(excess_lengths / width)


def _sample_training_rows(
    documents: DataFrame, labels: DataFrame, settings: Settings
) -> DataFrame:
    """Return a bounded training sample with ``text``, ``toxic`` and the hash sort key ``draw``."""
    sampled_labels = (
        labels.where(F.col("toxic").isin(0, 1))
        .groupBy("doc_id")
        .agg(F.max("toxic").cast("int").alias("toxic"))
        .join(documents.select("doc_id"), "doc_id", "semi")
        .withColumn("draw", F.xxhash64("doc_id"))
        .orderBy("draw")
        .limit(settings.max_rows)
    )
    texts = documents.select("doc_id", F.make_valid_utf8("text").alias("text"))
    text_bytes = F.zeroifnull(F.octet_length("text"))
    sample = texts.where(text_bytes <= settings.max_row_bytes).join(
        F.broadcast(sampled_labels), "doc_id"
    )
    sample = stored(sample.distinct(), "toxicity-sample")
    # This unpartitioned window only processes the sizes of the sampled rows.
    preceding_bytes = F.sum("size").over(Window.orderBy("draw")) - F.col("size")
    sizes = sample.select("draw", text_bytes.alias("size")).withColumn(
        "before", preceding_bytes
    )
    cutoff_hash = (
        sizes.where(F.col("before") < settings.max_bytes).agg(F.max("draw")).first()[0]
    )
    return sample.where(F.col("draw") <= F.lit(cutoff_hash))


def _extract_features(
    batches: Iterable[pa.RecordBatch], features: Features
) -> Iterator[pa.RecordBatch]:
    for batch in rebatch_by_bytes(batches, "text", _MAX_BATCH_BYTES):
        hashes, offsets = deduplicate_per_row(
            *features.of(batch["text"]), features.max_count
        )
        hash_lists = pa.ListArray.from_arrays(offsets, hashes.view(np.int32))
        yield pa.record_batch(
            {"draw": batch["draw"], "toxic": batch["toxic"], "hashes": hash_lists}
        )


def _train(
    batches: Iterable[pa.RecordBatch], settings: Settings
) -> Iterator[pa.RecordBatch]:
    rows, labels = [], []
    for batch in batches:
        labels += batch["toxic"].to_pylist()
        for hash_list in batch["hashes"]:
            hashes, counts = np.unique(
                hash_list.values.to_numpy().view(np.uint32), return_counts=True
            )
            rows.append((hashes, counts.astype(np.uint8)))
    vocabulary = HashSet(
        _find_frequent_hashes([hashes for hashes, _ in rows], settings.min_rows)
    )
    for row_index, (hashes, counts) in enumerate(rows):
        match_positions, feature_indices = vocabulary.find(hashes)
        rows[row_index] = feature_indices.astype(np.int32), counts[match_positions]
    scales = _compute_feature_scales(
        rows, labels, len(vocabulary.hashes), settings.smoothing
    )
    weights, bias = _ftrl_proximal(rows, labels, scales, settings)
    nonzero_indices = np.flatnonzero(weights)
    model_fields = [
        vocabulary.hashes[nonzero_indices].tobytes(),
        (scales * weights)[nonzero_indices].tobytes(),
        bias,
    ]
    yield pa.record_batch(
        [[field] for field in model_fields], ["hashes", "weights", "bias"]
    )


def _find_frequent_hashes(rows: list[np.ndarray], min_rows: int) -> np.ndarray:
    """Return hashes present in at least ``min_rows`` rows, counting eight hash buckets in turn."""
    frequent_hashes = []
    for bucket in range(8):
        bucket_hashes = [
            np.empty(0, np.uint32),
            *(hashes[hashes >> 29 == bucket] for hashes in rows),
        ]
        unique_hashes, counts = np.unique(
            np.concatenate(bucket_hashes), return_counts=True
        )
        frequent_hashes.append(unique_hashes[counts >= min_rows])
    return np.concatenate(frequent_hashes)


def _prior_log_odds(n_toxic: int, n_rows: int) -> float:
    """Return the log odds of a toxic row, smoothed towards a 10% prior."""
    return math.log((n_toxic + 1) / (n_rows - n_toxic + 9))


def _compute_feature_scales(
    rows: list[tuple], labels: list[int], n_features: int, smoothing: float
) -> np.ndarray:
    """Compute each feature's scale from the log ratio of its per-class document frequencies."""
    counts = np.zeros((2, n_features))
    for (feature_indices, _), label in zip(rows, labels, strict=True):
        counts[label, feature_indices] += 1
    totals = counts.sum(axis=1, keepdims=True) + 1
    log_non_toxic, log_toxic = np.log(counts * (totals.sum() / totals) + smoothing)
    return _OCCURRENCE_SCALE * np.maximum(
        log_toxic - log_non_toxic, _NON_TOXIC_SCALE * (log_non_toxic - log_toxic)
    )


def _ftrl_proximal(
    rows: list[tuple], labels: list[int], scales: np.ndarray, settings: Settings
) -> tuple[np.ndarray, float]:
    """Fit weights and a bias to rows of feature indices and counts.

    Regularization penalties accumulate once per epoch to match the loss.
    """
    alpha, beta = settings.alpha, settings.beta
    z = np.zeros(len(scales))
    grad_norms = np.zeros(len(scales))
    bias = _prior_log_odds(sum(labels), len(labels))
    bias_grad_sq_sum = 0.0

    def compute_weights(
        z: np.ndarray, grad_norms: np.ndarray, epoch: int
    ) -> np.ndarray:
        l1, l2 = epoch * settings.l1, epoch * settings.l2
        return (z.clip(-l1, l1) - z) / ((beta + grad_norms) / alpha + l2)

    rng = np.random.default_rng(0)
    n_epochs = max(settings.epochs, settings.min_steps // max(len(rows), 100))
    for epoch in range(1, n_epochs + 1):
        for row_index in rng.permutation(len(rows)):
            indices = rows[row_index][0].astype(np.intp)
            x = scales[indices] * rows[row_index][1]
            row_z = z[indices]
            row_norms = grad_norms[indices]
            weights = compute_weights(row_z, row_norms, epoch)
            error = 0.5 + 0.5 * math.tanh((bias + weights @ x) / 2) - labels[row_index]
            gradient = error * x
            updated_norms = np.sqrt(row_norms * row_norms + gradient * gradient)
            z[indices] = (
                row_z + gradient - (updated_norms - row_norms) / alpha * weights
            )
            grad_norms[indices] = updated_norms
            bias_grad_sq_sum += error * error
            bias -= alpha * error / (beta + math.sqrt(bias_grad_sq_sum))
    return compute_weights(z, grad_norms, n_epochs), bias
