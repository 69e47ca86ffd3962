"""Score toxicity with a factorization machine over hashed terms (Rendle, "Factorization Machines", ICDM 2010).

Each term has a weight and a latent vector, and every pair of terms in a text contributes the dot product of their
vectors. An insult combined with a group mention can therefore score higher than the two do separately, which a
linear model cannot express. Features are binary presence indicators, so a long text does not dilute them.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame

from adtally.llm.batches import map_texts
from adtally.llm.learning import Adam, prior_logit, sigmoid
from adtally.llm.ragged import RaggedArray
from adtally.llm.sampling import sample_labelled_docs
from adtally.llm.words import split_alphanumeric

# Length of the word prefix used as an extra term, so the model generalizes across inflections.
STEM_BYTES = 5

# Training texts with the same label are treated as near-duplicates if this many of their lowest term hashes match.
SKETCH_TERMS = 8

# Pseudo-count of texts used to smooth each term's toxicity rate toward the base rate.
PRIOR_TEXTS = 10

# Number of top-ranked terms exempt from rank decay. Beyond them, the learning rate falls with the rank.
LEADING_TERMS = 50

# L2 penalty on a term's latent vector, scaled by the term's document frequency.
VECTOR_DECAY = 0.01


def hash_terms(texts: pa.Array) -> RaggedArray:
    """Hash the words and stems of each text into 2**32 buckets."""
    words = split_alphanumeric(texts)
    term_hashes = np.stack(
        [words.hashes().values, words.hashes(STEM_BYTES).values], axis=1
    )
    return RaggedArray(term_hashes.astype(np.int32).ravel(), 2 * words.offsets)


@dataclass(frozen=True)
class FactorizationMachine:
    """A model with one row of ``weights`` and ``factors`` per entry in ``buckets``. All other buckets are zero."""

    buckets: pd.Index
    bias: np.ndarray
    weights: np.ndarray
    factors: np.ndarray

    def features(self, terms: RaggedArray) -> RaggedArray:
        """Map each text's terms to distinct feature indices, dropping unknown terms."""
        indices = self.buckets.get_indexer(terms.values)
        return RaggedArray(indices, terms.offsets).where(indices >= 0).distinct()

    def logits(self, features: RaggedArray) -> tuple[np.ndarray, np.ndarray]:
        """Return each text's logit and latent vector sum, whose square gives pairwise interactions in linear time."""
        factor_sums = features.sum(self.factors.take(features.values, axis=0))
        adjusted_weights = self.weights - 0.5 * np.square(self.factors).sum(axis=1)
        return (
            self.bias
            + features.sum(adjusted_weights[features.values])
            + 0.5 * np.square(factor_sums).sum(axis=1),
            factor_sums,
        )

    def gradients(self, features: RaggedArray, labels: np.ndarray) -> list[np.ndarray]:
        """Compute the gradients of the summed log loss with respect to the bias, weights and factors."""
        logits, factor_sums = self.logits(features)
        errors = sigmoid(logits) - labels

        def sum_by_feature(text_values: np.ndarray) -> np.ndarray:
            return np.bincount(
                features.values,
                np.repeat(text_values, features.sizes),
                len(self.buckets),
            ).astype(float)

        weight_grad = sum_by_feature(errors)
        weighted_sums = np.transpose(
            [sum_by_feature(errors * column) for column in factor_sums.T]
        ).reshape(self.factors.shape)
        return [
            errors.sum(keepdims=True),
            weight_grad,
            weighted_sums - weight_grad[:, None] * self.factors,
        ]

    def predict(self, texts: pa.Array) -> pa.Array:
        """Return the probability that each text is toxic."""
        return pa.array(sigmoid(self.logits(self.features(hash_terms(texts)))[0]))


def fit(
    docs: DataFrame,
    labels: DataFrame,
    max_rows: int = 20_000,
    max_bytes: int = 80_000_000,
    **settings: float,
) -> FactorizationMachine:
    """Fit on a sample of at most ``max_rows`` labelled documents and ``max_bytes`` of text.

    See :func:`~adtally.llm.sampling.sample_labelled_docs` for the inputs and :func:`train` for the settings. If there
    are no labelled documents, every text scores 0.5.
    """
    terms = map_texts(
        lambda texts: hash_terms(texts).distinct().to_lists(), "array<int>", "text"
    )
    sample = sample_labelled_docs(docs, labels, max_rows, max_bytes).select(
        "draw", "label", terms.alias("terms")
    )
    sample = sample.toArrow().sort_by("draw")
    return train(
        RaggedArray.of_lists(sample["terms"]), sample["label"].to_numpy(), **settings
    )


def toxicity_score(model: FactorizationMachine, text: Column | str = "text") -> Column:
    """Return the probability that the full, untruncated text is toxic, independent of other columns and rows.

    A null or empty text gets the same score as any text with no known terms.
    """
    return map_texts(model.predict, "double", text)


def train(
    terms: RaggedArray,
    labels: np.ndarray,
    rank: int = 8,
    max_terms: int = 2048,
    sparsity: float = 2.5,
    dropout: float = 0.6,
    steps: int = 300,
) -> FactorizationMachine:
    """Minimize the log loss over sorted term sets, with latent vectors of size ``rank``. Training is deterministic.

    The thousands of benign terms in a long text must have no net effect on its score. Near-duplicates are therefore
    removed, and only the top ``max_terms`` terms by evidence get parameters, with lower learning rates for the weaker
    ones. Each weight and vector has a lasso penalty, scaled by ``sparsity``, that increases with its term's document
    frequency and decreases with its evidence. Each step drops a fraction ``dropout`` of the terms in about half of
    the texts, to prevent co-adaptation between terms that often occur together.
    """
    row_by_sketch = {
        (label, terms[row][:SKETCH_TERMS].tobytes()): row
        for row, label in enumerate(labels)
    }
    unique_rows = np.fromiter(row_by_sketch.values(), np.int64)
    terms, labels = terms.take(unique_rows), labels[unique_rows]

    buckets, evidence, effect_size = _select_informative_terms(terms, labels, max_terms)
    rng = np.random.default_rng(0)
    params = [
        np.array([prior_logit(labels)]),
        np.zeros(len(buckets)),
        rng.normal(0, 0.01, (len(buckets), rank)),
    ]
    model = FactorizationMachine(buckets, *params)
    features = model.features(terms)
    lr_scale = effect_size * np.minimum(
        1, LEADING_TERMS / np.arange(1, len(buckets) + 1)
    )
    optimizer = Adam(params, 0.2, steps, paces=[1, lr_scale, lr_scale[:, None]])
    doc_freq = np.bincount(features.values, minlength=len(buckets))
    penalty = sparsity * np.sqrt(doc_freq) / evidence
    for _ in range(steps if len(labels) else 0):
        dropout_rates = np.repeat(
            dropout * rng.integers(2, size=len(labels)), features.sizes
        )
        bias_grad, weight_grad, factor_grad = model.gradients(
            features.where(rng.random(len(dropout_rates)) >= dropout_rates), labels
        )
        weight_grad += penalty * _norm_gradient(model.weights[:, None])[:, 0]
        factor_grad += (
            penalty[:, None] * _norm_gradient(model.factors)
            + VECTOR_DECAY * doc_freq[:, None] * model.factors
        )
        optimizer.step([bias_grad, weight_grad, factor_grad])
    return model


def _norm_gradient(vectors: np.ndarray) -> np.ndarray:
    """Return the gradient of each vector's L2 norm, smoothed near zero."""
    return vectors / np.sqrt(np.square(vectors).sum(axis=1, keepdims=True) + 1e-4)


def _select_informative_terms(
    terms: RaggedArray, labels: np.ndarray, max_terms: int
) -> tuple[pd.Index, np.ndarray, np.ndarray]:
    """Return the top ``max_terms`` terms by evidence, with their evidence scores and effect sizes.

    Effect size is the absolute shift in the label's log odds, capped at 1. Evidence is the effect size times the
    likelihood-ratio statistic, so a word does not score highly just for being common in some language.
    """
    buckets, doc_freq = np.unique(terms.values, return_counts=True)
    buckets = buckets[doc_freq > 1]
    doc_freq = doc_freq[doc_freq > 1]
    toxic_doc_terms = np.sort(terms.take(np.flatnonzero(labels)).values)
    toxic_counts = np.searchsorted(toxic_doc_terms, buckets, "right") - np.searchsorted(
        toxic_doc_terms, buckets
    )

    toxic_rate = (toxic_counts + PRIOR_TEXTS * sigmoid(prior_logit(labels))) / (
        doc_freq + PRIOR_TEXTS
    )
    effect_size = np.minimum(
        1, np.abs(np.log(toxic_rate / (1 - toxic_rate)) - prior_logit(labels))
    )
    split_log_likelihood = _log_likelihood(toxic_counts, doc_freq) + _log_likelihood(
        labels.sum() - toxic_counts, len(labels) - doc_freq
    )
    evidence = np.maximum(
        2
        * effect_size
        * (split_log_likelihood - _log_likelihood(labels.sum(), len(labels))),
        1e-3,
    )
    top_indices = np.argsort(-evidence, kind="stable")[:max_terms]
    return (
        pd.Index(buckets[top_indices]),
        evidence[top_indices],
        effect_size[top_indices],
    )


def _log_likelihood(n_positive: np.ndarray, n_total: np.ndarray) -> np.ndarray:
    return sum(
        count * np.log(np.maximum(count, 1) / np.maximum(n_total, 1))
        for count in (n_positive, n_total - n_positive)
    )
