"""A quality classifier: regularised quadratic discriminant analysis of document statistics.

Each class is modelled as a Gaussian over a few transformed text statistics. Its covariance is
shrunk towards the pooled covariance and a spherical one (Friedman, "Regularized Discriminant
Analysis", 1989), with weights chosen by cross-validation. A text is scored by the difference of its
two log densities, computed from Mahalanobis distances using precomputed Cholesky factors.

Training needs only sums of products, which each task accumulates independently, so it uses every
labelled row without sampling.
"""

import json
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import partial
from itertools import product

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from halfhourly.llm.frames import stored, to_utf8_bytes
from halfhourly.llm.text_statistics import STATISTICS, compute_statistics
from halfhourly.storage.folder import Folder

# A class's moment matrix is the sum of outer products of [1, *statistics].
_MOMENT_MATRIX_SIZE = 1 + len(STATISTICS)
# Added to every variance so the covariance stays invertible when a statistic is constant.
_MIN_VARIANCE = 1e-6
_MODEL_FILE = "model.json"


@dataclass(frozen=True)
class QualitySettings:
    """The grid of shrinkage weights searched by ``n_folds``-fold cross-validation.

    ``pooling`` weights the pooled covariance, and ``sphering`` weights the spherical covariance.
    """

    pooling: tuple[float, ...] = (0.0, 0.1, 0.3, 0.6, 0.9)
    sphering: tuple[float, ...] = (0.001, 0.01, 0.1, 0.3, 0.6)
    n_folds: int = 5

    def __post_init__(self):
        weights = (*self.pooling, *self.sphering)
        if self.n_folds < 2 or not all(0 <= weight <= 1 for weight in weights):
            raise ValueError(
                "there must be two folds, and shrinkage lies between 0 and 1"
            )


class Gaussian:
    """A multivariate normal that stores its covariance's Cholesky factor and caches the inverse."""

    def __init__(self, mean: np.ndarray, factor: np.ndarray):
        self.mean = mean
        self.factor = factor
        self._whitening = np.linalg.inv(factor).T
        self._log_spread = np.log(factor.diagonal()).sum()

    def log_density(self, points: np.ndarray) -> np.ndarray:
        """Return the log density, up to a constant that depends only on the dimension."""
        squared_distances = np.square((points - self.mean) @ self._whitening).sum(
            axis=1
        )
        return -squared_distances / 2 - self._log_spread

    def distance_terms(self, points: np.ndarray) -> np.ndarray:
        """Decompose the squared Mahalanobis distance by statistic, splitting cross terms evenly."""
        centred = points - self.mean
        return centred * (centred @ self._whitening @ self._whitening.T)


@dataclass(frozen=True)
class Model:
    """The two class distributions, the prior log odds of a good text, and the shrinkage weights."""

    poor: Gaussian
    good: Gaussian
    prior: float
    pooling: float
    sphering: float

    @classmethod
    def from_moments(
        cls, moments: np.ndarray, pooling: float, sphering: float
    ) -> "Model":
        """Build a model from the poor and good class moments. An empty class uses their sum."""
        n_poor, n_good = moments[:, 0, 0]
        total_moments = moments.sum(axis=0)
        class_params = [
            _mean_and_covariance(m if m[0, 0] else total_moments) for m in moments
        ]
        pooled = np.average(
            [cov for _, cov in class_params], 0, [n_poor + 1, n_good + 1]
        )
        # The target is spherical in standardised units, so shrinkage is scale-invariant.
        variances = _mean_and_covariance(total_moments)[1].diagonal()

        def shrink(mean: np.ndarray, covariance: np.ndarray) -> Gaussian:
            covariance = (1 - pooling) * covariance + pooling * pooled
            spherical = np.diag(variances) * np.mean(covariance.diagonal() / variances)
            covariance = (1 - sphering) * covariance + sphering * spherical
            return Gaussian(mean, np.linalg.cholesky(covariance))

        prior = float(np.log((n_good + 1) / (n_poor + 1)))
        return cls(
            shrink(*class_params[0]), shrink(*class_params[1]), prior, pooling, sphering
        )

    @classmethod
    def read(cls, spark: SparkSession, path: str) -> "Model":
        """A stored model. One that was fitted to other statistics than today's is refused."""
        payload = json.loads(Folder(spark, path).read_text(_MODEL_FILE))
        if tuple(payload.pop("statistics")) != STATISTICS:
            raise ValueError(f"the model at {path} was fitted to other statistics")
        return cls(
            *(Gaussian(*map(np.array, args)) for args in payload.pop("classes")),
            **payload,
        )

    def write(self, spark: SparkSession, path: str) -> None:
        """Save the model with its Cholesky factors, so batch and streaming scores stay consistent."""
        classes = [
            (dist.mean.tolist(), dist.factor.tolist())
            for dist in (self.poor, self.good)
        ]
        params = {
            "prior": self.prior,
            "pooling": self.pooling,
            "sphering": self.sphering,
        }
        payload = {"statistics": STATISTICS, "classes": classes, **params}
        Folder(spark, path).publish_text(_MODEL_FILE, json.dumps(payload))

    def objections(self, points: np.ndarray) -> np.ndarray:
        """Return how much each statistic lowers each row's log odds of being good."""
        return (self.good.distance_terms(points) - self.poor.distance_terms(points)) / 2

    def scores(self, points: np.ndarray) -> np.ndarray:
        """Return the probability of the good class for each row of statistics."""
        log_odds = (
            self.prior + self.good.log_density(points) - self.poor.log_density(points)
        )
        return np.exp(-np.logaddexp(0, -log_odds))


def with_statistics(documents: DataFrame) -> DataFrame:
    """Add ``statistics``, the values of ``STATISTICS`` computed over the whole ``text``.

    Null or empty texts get all zeros. Length is capped at about a page, so a book has the features
    of its average page. Rows are neither shuffled nor deduplicated, and empty input gives empty
    output. Other columns are preserved; an existing ``statistics`` column is replaced.
    """

    @F.arrow_udf("array<double>")
    def statistics(texts: pa.Array) -> pa.Array:
        offsets = np.arange(len(texts) + 1) * len(STATISTICS)
        return pa.ListArray.from_arrays(offsets, compute_statistics(texts).ravel())

    return documents.withColumn("statistics", statistics(to_utf8_bytes("text")))


def fit(
    features: DataFrame,
    labels: DataFrame,
    settings: QualitySettings = QualitySettings(),
) -> Model:
    """Train on ``features`` (``doc_id``, ``statistics``) and ``labels`` (``doc_id``, ``quality``).

    Labels other than 0 and 1, null ids and unmatched labels are ignored. A document with
    conflicting labels counts as poor, and examples are deduplicated. If either class is empty,
    every text gets the same score: the smoothed fraction of good rows, or 0.5 with no rows at all.
    """
    labels_by_doc = labels.where(F.col("quality").isin(0, 1)).groupBy("doc_id")
    examples = (
        features.select("doc_id", "statistics")
        .join(labels_by_doc.agg(F.min("quality").cast("int").alias("label")), "doc_id")
        .distinct()
        .select(
            "statistics",
            "label",
            F.pmod(F.xxhash64("doc_id"), settings.n_folds).alias("fold"),
        )
    )
    examples = stored(examples, "quality-examples")
    fold_moments = _sum_over_partitions(
        examples, partial(_compute_moments, n_folds=settings.n_folds)
    )
    moments = fold_moments.sum(axis=0)

    grid = list(product(settings.pooling, settings.sphering))
    trials = [
        [Model.from_moments(moments - held_out, *params) for params in grid]
        for held_out in fold_moments
    ]
    losses = _sum_over_partitions(
        examples, partial(_compute_squared_errors, trials=trials)
    )
    return Model.from_moments(moments, *grid[np.argmin(losses.round(6))])


def with_quality_score(
    features: DataFrame, model: Model, threshold: float = 0.3
) -> DataFrame:
    """Add ``score``, the probability that a row of ``with_statistics`` is good, and ``predicted``.

    Every row gets a score from 0 to 1, even without text, and identical texts score the same. Empty
    input gives empty output. Existing columns with these names are replaced; others are preserved.
    """

    @F.arrow_udf("double")
    def score(statistics: pa.Array) -> pa.Array:
        return pa.array(model.scores(_to_feature_matrix(statistics)))

    # Mark the UDF nondeterministic so a filter on the score does not make Spark evaluate it twice.
    scored = features.withColumn("score", score.asNondeterministic()("statistics"))
    return scored.withColumn("predicted", (F.col("score") >= threshold).cast("int"))


def with_reason(features: DataFrame, model: Model) -> DataFrame:
    """Add ``reason``, the name of the statistic that lowers a row's score the most.

    Counting the reasons for rejected rows, e.g. by source, shows what a filter actually removes.
    It is null if no statistic lowers the score. Edge cases behave as in ``with_quality_score``.
    """

    @F.arrow_udf("string")
    def reason(statistics: pa.Array) -> pa.Array:
        penalties = model.objections(_to_feature_matrix(statistics))
        top_indices = pa.array(
            penalties.argmax(axis=1), mask=penalties.max(axis=1) <= 0
        )
        return pa.array(STATISTICS).take(top_indices)

    return features.withColumn("reason", reason("statistics"))


def _to_feature_matrix(statistics: pa.Array) -> np.ndarray:
    return statistics.flatten().to_numpy().reshape(-1, len(STATISTICS))


def _sum_over_partitions(examples: DataFrame, batch_fn) -> np.ndarray:
    """Sum the arrays from ``batch_fn(points, labels, folds)`` per partition, then globally."""
    zeros = batch_fn(np.empty((0, len(STATISTICS))), np.empty(0), np.empty(0))

    def sum_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = zeros.copy()
        for batch in batches:
            labels = batch["label"].to_numpy()
            folds = batch["fold"].to_numpy()
            total += batch_fn(_to_feature_matrix(batch["statistics"]), labels, folds)
        indices = np.flatnonzero(total)
        yield pa.record_batch({"cell": indices, "part": total.ravel()[indices]})

    sums = (
        examples.mapInArrow(sum_partition, "cell long, part double")
        .groupBy("cell")
        .sum("part")
    )
    total = zeros.copy()
    for index, value in sums.collect():
        total.flat[index] = value
    return total


def _compute_moments(
    points: np.ndarray, labels: np.ndarray, folds: np.ndarray, n_folds: int
) -> np.ndarray:
    design_matrix = np.column_stack([np.ones(len(points)), points])
    moments = np.zeros((n_folds, 2, _MOMENT_MATRIX_SIZE, _MOMENT_MATRIX_SIZE))
    for fold, label in np.ndindex(n_folds, 2):
        subset = design_matrix[(folds == fold) & (labels == label)]
        moments[fold, label] = subset.T @ subset
    return moments


def _compute_squared_errors(
    points: np.ndarray, labels: np.ndarray, folds: np.ndarray, trials: list[list[Model]]
) -> np.ndarray:
    """Return the out-of-fold sum of squared errors for each shrinkage setting."""
    errors = np.zeros(len(trials[0]))
    for fold, models in enumerate(trials):
        fold_points, fold_labels = points[folds == fold], labels[folds == fold]
        errors += [
            np.square(model.scores(fold_points) - fold_labels).sum() for model in models
        ]
    return errors


def _mean_and_covariance(moments: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    averages = moments / max(moments[0, 0], 1)
    mean = averages[0, 1:]
    return mean, averages[1:, 1:] - np.outer(mean, mean) + _MIN_VARIANCE * np.eye(
        len(mean)
    )
