"""A quality classifier: logistic regression on hashed word n-grams, fitted by FTRL-Proximal.

The update follows McMahan et al., "Ad Click Prediction: a View from the Trenches" (2013). Its
L1 term leaves most weights at exactly zero. A score is one sparse dot product, so scoring a corpus
is a single pass without a shuffle.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pagewright.llm.documents import BATCH_BYTES, doc_id, map_column, text
from pagewright.llm.ragged import Ragged, chunk_bounds
from pagewright.llm.sampling import SampleLimit, draw_sample, fit_on_executor
from pagewright.llm.words import Words, byte_class_table, ngram_hashes

DEFAULT_SAMPLE_LIMIT = SampleLimit(rows=10_000, bytes=32 * 2**20)

# Words, punctuation runs and newlines are all tokens. Case is preserved, as all-caps is a signal.
_TOKEN_BYTE_CLASSES = byte_class_table(rb"[0-9A-Za-z\x80-\xFF]", rb"\n", rb"\S")

# Bucket 0 is the intercept. Bucket n holds the text's n-gram repetition feature.
_INTERCEPT_INDEX = 0


@dataclass(frozen=True)
class NgramFeatures:
    """Hashes n-grams of one to ``longest`` tokens into ``2 ** bits`` feature buckets."""

    longest: int = 2
    bits: int = 20

    def __post_init__(self) -> None:
        if self.longest < 1 or not 8 <= self.bits <= 24:
            raise ValueError("longest must be positive and bits from 8 to 24")

    def of(self, texts: Ragged) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """Yield the sparse feature matrix in COO chunks of ``(text index, bucket, value)``.

        An n-gram's value is the square root of its relative frequency, to normalise for length.
        """
        tokens = Words.split(texts, _TOKEN_BYTE_CLASSES).hashes()
        all_rows = np.arange(len(texts))
        yield all_rows, np.full(len(texts), _INTERCEPT_INDEX), np.ones(len(texts))
        for n in range(1, self.longest + 1):
            ngrams = ngram_hashes(tokens, n)
            buckets = (ngrams.values >> np.uint64(64 - self.bits)).view(np.int64)
            keys = ngrams.owners() << self.bits | np.maximum(buckets, self.longest + 1)
            keys, counts = np.unique(keys, return_counts=True)
            row_indices = keys >> self.bits
            totals = np.maximum(ngrams.lengths, 1)
            yield row_indices, keys & (2**self.bits - 1), np.sqrt(
                counts / totals[row_indices]
            )
            n_distinct = np.maximum(np.bincount(row_indices, minlength=len(texts)), 1)
            yield all_rows, np.full(len(texts), n), np.log(totals / n_distinct)

    def vectors(self, texts: Ragged) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield each text's sparse vector as its distinct buckets and their values."""
        for start, stop in chunk_bounds(texts.offsets, BATCH_BYTES):
            chunks = self.of(texts.part(start, stop))
            row_indices, buckets, values = map(np.concatenate, zip(*chunks))
            keys, inverse = np.unique(
                row_indices << self.bits | buckets, return_inverse=True
            )
            offsets = np.searchsorted(keys >> self.bits, np.arange(stop - start + 1))
            rows = Ragged((keys & (2**self.bits - 1)).astype(np.int32), offsets)
            yield from zip(
                rows, rows.holding(np.bincount(inverse, values).astype(np.float32))
            )


def _sigmoid(margins):
    return 0.5 + 0.5 * np.tanh(0.5 * margins)


@dataclass(frozen=True)
class FtrlOptimiser:
    """FTRL-Proximal with per-weight learning rate ``alpha / (beta + sqrt(sum(gradient ** 2)))``."""

    alpha: float = 2.0
    beta: float = 0.1
    l1: float = 0.02
    l2: float = 0.01
    epochs: int = 4

    def _leaders(self, linear_terms: np.ndarray, grad_norms: np.ndarray) -> np.ndarray:
        """Compute the weights that minimise the cumulative regularised loss, in closed form."""
        thresholded = np.clip(linear_terms, -self.l1, self.l1) - linear_terms
        return thresholded / ((self.beta + grad_norms) / self.alpha + self.l2)

    def fit(
        self,
        vectors: Sequence[tuple[np.ndarray, np.ndarray]],
        labels: Sequence[int],
        n_features: int,
    ) -> np.ndarray:
        """Fit and return ``n_features`` weights, with one update per example per epoch."""
        linear_terms = np.zeros(n_features)
        grad_norms = np.zeros(n_features)
        for _ in range(self.epochs):
            for (buckets, values), label in zip(vectors, labels):
                linear = linear_terms[buckets]
                norm = grad_norms[buckets]
                weights = self._leaders(linear, norm)
                gradient = (_sigmoid((weights * values).sum()) - label) * values
                grad_norms[buckets] = new_norm = np.sqrt(norm**2 + gradient**2)
                linear_terms[buckets] = (
                    linear + gradient - (new_norm - norm) / self.alpha * weights
                )
        return self._leaders(linear_terms, grad_norms).astype(np.float32)


@dataclass(frozen=True)
class QualityModel:
    """A linear model with one weight per bucket: 4 MB by default, regardless of corpus size."""

    features: NgramFeatures
    weights: np.ndarray

    def probabilities(self, texts: Ragged) -> np.ndarray:
        """Return the predicted probability of label 1 for each text."""
        margins = np.zeros(len(texts))
        for row_indices, buckets, values in self.features.of(texts):
            margins += np.bincount(
                row_indices, self.weights[buckets] * values, len(texts)
            )
        return _sigmoid(margins)


def fit_quality_model(
    examples: DataFrame,
    label_column: str = "quality",
    sample_limit: SampleLimit = DEFAULT_SAMPLE_LIMIT,
    features: NgramFeatures = NgramFeatures(),
    optimiser: FtrlOptimiser = FtrlOptimiser(),
) -> QualityModel:
    """Train a model on a bounded sample of the rows whose ``label_column`` is 0 or 1.

    Features come from ``text`` only. If there are no labelled rows, every score is 0.5.
    """
    labelled = examples.select(F.col(label_column).cast("int").alias("label"), text())
    sample = draw_sample(
        labelled.where(F.col("label").isin(0, 1)), sample_limit, balanced=False
    )
    n_features = 2**features.bits
    weights = fit_on_executor(
        sample,
        lambda labels, texts: optimiser.fit(
            list(features.vectors(texts)), labels, n_features
        ),
    )
    return QualityModel(
        features, np.zeros(n_features, np.float32) if weights is None else weights
    )


def score_quality(docs: DataFrame, model: QualityModel) -> DataFrame:
    """Return ``doc_id, score`` for every row. A text without tokens is scored by the intercept."""
    broadcast_model = docs.sparkSession.sparkContext.broadcast(model)
    return map_column(
        docs.select(doc_id(), text()),
        "text",
        lambda texts: {"score": broadcast_model.value.probabilities(texts)},
        "score double",
    )
