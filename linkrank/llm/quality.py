"""A quality classifier trained by positive-unlabeled (PU) learning from trusted documents.

The corpus is a mixture of high-quality (positive) text, with proportion ``prior``, and low-quality
(negative) text. The loss on negatives is therefore the loss on the corpus minus ``prior`` times
the loss on trusted text. Its estimate can fall below zero only through overfitting, so it is
clipped at zero (Kiryo et al., 2017):

    pos_risk = prior * loss(trusted as positive)
    neg_risk = loss(corpus as negative) - prior * loss(trusted as negative)
    risk = pos_risk + max(0, neg_risk)

Texts are read once. Each Newton step is then one aggregation over a few statistics per text, so
training and prior estimation use every document without sampling.
"""

import logging
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass, replace
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.ml.functions import array_to_vector
from pyspark.ml.stat import Summarizer
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit

from linkrank.llm import text_statistics
from linkrank.llm.batches import chunked_udf, map_batches, map_texts, to_numpy_columns
from linkrank.llm.corpus import text_or_empty
from linkrank.llm.ragged import Ragged, matrix_to_ragged
from linkrank.scratch import stage

logger = logging.getLogger(__name__)

# The first fit only has to rank documents, so it is safe to underestimate the prior.
INITIAL_PRIOR = 0.5

# Lower bound on the scale used to standardize each statistic against trusted text.
MIN_FEATURE_SCALE = 0.02

# L2 regularization strength, relative to the loss of one trusted document.
RIDGE_PENALTY = 3.0

# Newton's method stops once the expected decrease in risk falls below this.
TOLERANCE = 2e-4

LOGIT_BINS = np.linspace(-12, 12, 481)


@dataclass(frozen=True)
class QualityModel:
    """Logistic regression on the deviations of a text's statistics from those of trusted text."""

    center: np.ndarray
    spread: np.ndarray
    weights: np.ndarray
    prior: float

    def score(self) -> Column:
        """Return the probability that column ``text`` is high quality; 0 for null or no words."""
        return self._scorer(text_statistics.measure)(text_or_empty())

    def score_measured(self) -> Column:
        """Compute ``score`` from the ``statistics`` column of ``compute_document_statistics``."""
        return self._scorer(_to_matrix)(col("statistics"))

    def logits(self, statistics: np.ndarray) -> np.ndarray:
        # Unlike a matrix product, this makes rounding independent of a row's position in its batch.
        return (self.inputs(statistics) * self.weights).sum(axis=1)

    def inputs(self, statistics: np.ndarray) -> np.ndarray:
        """Build features: an intercept and each z-score's log-scaled excess beyond +1 and -1."""
        z_scores = (statistics - self.center) / self.spread
        excess = np.maximum(np.hstack([z_scores, -z_scores]) - 1, 0)
        return np.column_stack([np.ones(len(statistics)), np.log1p(excess)])

    def _scorer(
        self, get_statistics: Callable[[Ragged], np.ndarray]
    ) -> Callable[[Column], Column]:
        def score_rows(rows: Ragged) -> pa.Array:
            statistics = get_statistics(rows)
            has_words = statistics[:, text_statistics.NAMES.index("log_words")] > 0
            return pa.array(_sigmoid(self.logits(statistics)) * has_words)

        return chunked_udf(score_rows, "double")


def compute_document_statistics(docs: DataFrame, trusted_ids: DataFrame) -> DataFrame:
    """Compute and stage ``doc_id, statistics, trusted`` for each row.

    ``trusted_ids`` lists the known high-quality documents. Null texts are treated as empty, rows
    with a null id are unlabeled, and duplicate rows are kept. Other columns are ignored, and empty
    input gives an empty result.
    """

    def measure_chunk(chunk: pa.RecordBatch) -> pa.RecordBatch:
        statistics = matrix_to_ragged(
            text_statistics.measure(Ragged.from_arrow(chunk["text"]))
        )
        return pa.record_batch(
            {"doc_id": chunk["doc_id"], "statistics": statistics.to_lists()}
        )

    texts = docs.select(col("doc_id").cast("long"), text_or_empty())
    doc_stats = map_texts(texts, measure_chunk, "doc_id long, statistics array<float>")
    labels = trusted_ids.select("doc_id", lit(True).alias("trusted")).distinct()
    return stage(doc_stats.join(labels, "doc_id", "left").fillna({"trusted": False}))


def fit(doc_stats: DataFrame) -> QualityModel:
    """Estimate the class prior and minimize the non-negative PU risk.

    ``doc_stats`` is the output of ``compute_document_statistics``. Without trusted documents there
    is nothing to learn, and every text with words scores 0.5.
    """
    size = len(text_statistics.NAMES)
    model = QualityModel(
        np.zeros(size), np.ones(size), np.zeros(2 * size + 1), INITIAL_PRIOR
    )
    trusted = doc_stats.where("trusted")
    if trusted.isEmpty():
        return model
    power_sums = _sum_over_batches(
        trusted, lambda stats, _: [(stats**k).sum(axis=0) for k in range(3)]
    )
    n_trusted, sums, sum_squares = power_sums.reshape(3, size)
    center = sums / n_trusted
    spread = np.sqrt(sum_squares / n_trusted - center**2 + MIN_FEATURE_SCALE**2)

    ranking_model = _minimize_risk(
        doc_stats, replace(model, center=center, spread=spread)
    )
    prior = _estimate_prior(doc_stats, ranking_model)
    logger.info(
        "%d trusted documents; about %.3f of the corpus is good", n_trusted[0], prior
    )
    return _minimize_risk(doc_stats, replace(ranking_model, prior=prior))


class _Quadratic(NamedTuple):
    """A second-order approximation of a function around the current weights."""

    value: float
    gradient: np.ndarray
    hessian: np.ndarray

    def plus(self, factor: float, other: "_Quadratic") -> "_Quadratic":
        return _Quadratic(*(left + factor * right for left, right in zip(self, other)))

    def minimum(self) -> tuple[float, np.ndarray]:
        """Return the minimum value and the Newton step that reaches it."""
        step = -np.linalg.solve(self.hessian, self.gradient)
        return self.value + self.gradient @ step / 2, step


def _minimize_risk(doc_stats: DataFrame, model: QualityModel) -> QualityModel:
    """Minimize the risk with Newton's method, halving any step that does not lower it.

    The risk is the maximum of the convex functions ``pos_risk + alpha * neg_risk`` for ``alpha``
    in [0, 1], so each step targets the largest of their minima.
    """
    best_risk = np.inf
    step = np.zeros_like(model.weights)
    gain = np.inf
    while gain > TOLERANCE:
        candidate = replace(model, weights=model.weights + step)
        pos_risk, neg_risk = _compute_risk_terms(doc_stats, candidate)
        risk = pos_risk.value + max(0.0, neg_risk.value)
        if risk < best_risk:
            minima = (
                pos_risk.plus(alpha, neg_risk).minimum()
                for alpha in np.linspace(0, 1, 101)
            )
            expected_risk, step = max(minima, key=lambda minimum: minimum[0])
            model = candidate
            best_risk = risk
            gain = risk - expected_risk
        else:
            step, gain = step / 2, gain / 2
    return model


def _compute_risk_terms(
    doc_stats: DataFrame, model: QualityModel
) -> tuple[_Quadratic, _Quadratic]:
    """Return the positive-class risk with the L2 penalty, and the unclipped negative-class risk."""

    def compute_losses(statistics: np.ndarray, trusted: np.ndarray) -> list[np.ndarray]:
        inputs = model.inputs(statistics)
        return [
            _loss_sums(x, model.weights)
            for x in (-inputs[trusted], inputs[trusted], inputs)
        ]

    size = len(model.weights)
    sums = _sum_over_batches(doc_stats, compute_losses).reshape(3, -1)
    trusted_pos_loss, trusted_neg_loss, corpus_neg_loss = (
        _Quadratic(mean[1], mean[2 : size + 2], mean[size + 2 :].reshape(size, size))
        for mean in sums / sums[:, :1]
    )
    ridge = RIDGE_PENALTY / sums[0, 0] * np.eye(size)
    penalty = _Quadratic(
        model.weights @ ridge @ model.weights / 2, ridge @ model.weights, ridge
    )
    return (
        penalty.plus(model.prior, trusted_pos_loss),
        corpus_neg_loss.plus(-model.prior, trusted_neg_loss),
    )


def _loss_sums(inputs: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """Return the row count and the negative-class logistic loss with its gradient and Hessian."""
    logits = inputs @ weights
    probs = _sigmoid(logits)
    hessian = inputs.T * (probs * (1 - probs)) @ inputs
    loss = np.logaddexp(0, logits).sum()
    return np.concatenate([[len(inputs), loss], probs @ inputs, hessian.ravel()])


def _estimate_prior(doc_stats: DataFrame, model: QualityModel) -> float:
    """Estimate the class prior by best-bin estimation (Garg et al., 2021).

    Above a high enough score all documents are positive, so the prior is the fraction of the corpus
    above it divided by the fraction of trusted documents above it. The threshold with the lowest
    upper confidence bound is used.
    """

    def compute_histograms(
        statistics: np.ndarray, trusted: np.ndarray
    ) -> list[np.ndarray]:
        bins = np.searchsorted(LOGIT_BINS, -model.logits(statistics))
        return [
            np.bincount(rows, minlength=len(LOGIT_BINS) + 1)
            for rows in (bins[trusted], bins)
        ]

    cum_counts = (
        _sum_over_batches(doc_stats, compute_histograms).reshape(2, -1).cumsum(axis=1)
    )
    cum_counts, totals = cum_counts[:, cum_counts[0] > 0], cum_counts[:, -1:]
    trusted_fraction, corpus_fraction = cum_counts / totals
    best_bin = np.argmin(
        (corpus_fraction + np.sqrt(2 / totals).sum()) / trusted_fraction
    )
    return float(corpus_fraction[best_bin] / trusted_fraction[best_bin])


def _sum_over_batches(
    doc_stats: DataFrame,
    summarize: Callable[[np.ndarray, np.ndarray], list[np.ndarray]],
) -> np.ndarray:
    """Sum the fixed-length vectors from ``summarize`` over all batches. Input must be non-empty."""

    def sum_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = 0.0
        for batch in batches:
            statistics = _to_matrix(Ragged.from_arrow(batch["statistics"]))
            total = total + np.concatenate(
                summarize(statistics, *to_numpy_columns(batch, "trusted"))
            )
        if np.ndim(total):
            yield pa.record_batch({"total": [total]})

    partial_sums = map_batches(
        doc_stats.drop("doc_id"), sum_partition, "total array<double>"
    )
    return (
        partial_sums.agg(Summarizer.sum(array_to_vector(col("total"))))
        .first()[0]
        .toArray()
    )


def _to_matrix(rows: Ragged) -> np.ndarray:
    return rows.values.reshape(len(rows), -1).astype(np.float64)


def _sigmoid(logits: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -logits))
