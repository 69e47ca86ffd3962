"""Detect licence statements: a paragraph classifier predicts the licence family, and template matching confirms it.

The classifier is a multinomial logistic regression over binary word n-gram features. It is trained on augmented
copies of the texts in :mod:`.licence_wordings` and on ordinary paragraphs from the corpus. It has one class per
family, one for ordinary text and one for unknown licences. The temperature and the bias of the unknown class are
calibrated on held-out examples.
"""

from __future__ import annotations

import random
import string
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from adtally.llm.batches import map_texts
from adtally.llm.learning import Adam, softmax
from adtally.llm.licence_wordings import (
    LICENCE_FAMILIES,
    GRANT_TEMPLATES,
    NON_LICENCE_MENTIONS,
    OTHER_LICENCES,
    LicenceFamily,
)
from adtally.llm.ragged import RaggedArray, sizes_to_offsets
from adtally.llm.sampling import bottom_k_sample
from adtally.llm.words import split_alphanumeric, hash_shingles

# Labels of the first two classes. The licence families take the remaining labels.
ORDINARY, UNKNOWN = 0, 1

MAX_NGRAM_SIZE = 3

# Corpus paragraphs matching this pattern are excluded from the ordinary-text examples.
LEGAL_KEYWORD_PATTERN = r"(?i)licen[cs]|copyright|rights|permission|redistribut|public domain|creative commons"

FINDINGS_SCHEMA = (
    "array<struct<paragraph: long, family: string, probability: double, template: string, similarity: double, "
    "confirmed: boolean>>"
)


@dataclass(frozen=True)
class LicenceModel:
    """Licence classifier. ``weights`` has one row per entry in ``ngrams`` and one column per entry in ``classes``."""

    classes: list[str | None]
    ngrams: pd.Index
    weights: np.ndarray
    bias: np.ndarray
    templates: list[list[str]]
    template_pairs: list[RaggedArray]

    def features(self, words: RaggedArray) -> RaggedArray:
        """Return the indices of the distinct in-vocabulary n-grams in each paragraph."""
        keys = []
        for ngrams in _extract_ngrams(words):
            vocab_indices = self.ngrams.get_indexer(ngrams.values)
            in_vocab = RaggedArray(vocab_indices, ngrams.offsets).where(
                vocab_indices >= 0
            )
            keys.append(in_vocab.rows * len(self.ngrams) + in_vocab.values)
        rows, columns = np.divmod(
            np.sort(pd.unique(np.concatenate(keys))), len(self.ngrams)
        )
        return RaggedArray(columns, np.searchsorted(rows, np.arange(len(words) + 1)))

    def logits(self, features: RaggedArray) -> np.ndarray:
        """Return the class logits for each paragraph."""
        return features.sum(self.weights.take(features.values, axis=0)) + self.bias

    def closest_template(
        self, label: int, words: np.ndarray
    ) -> tuple[str | None, float]:
        """Return the class template with the highest fraction of its bigrams in the paragraph, and that fraction."""
        template_bigrams = self.template_pairs[label]
        paragraph_bigrams = hash_shingles(
            RaggedArray(words, np.array([0, len(words)])), 2
        ).values
        if not len(template_bigrams):
            return None, 0.0
        containment = (
            template_bigrams.where(
                np.isin(template_bigrams.values, paragraph_bigrams)
            ).sizes
            / template_bigrams.sizes
        )
        best_index = np.lexsort((template_bigrams.sizes, containment))[-1]
        return self.templates[label][best_index], float(containment[best_index])

    def findings(
        self,
        texts: pa.Array,
        separator: str,
        min_probability: float,
        min_similarity: float,
    ) -> pa.Array:
        """For each text, return a finding for every paragraph whose probability of being ordinary is below 0.5."""
        paragraphs = pc.split_pattern(texts.fill_null(""), separator)
        words = split_alphanumeric(paragraphs.flatten()).hashes()
        text_offsets = sizes_to_offsets(paragraphs.value_lengths().to_numpy())
        probabilities = softmax(self.logits(self.features(words)))
        candidates = np.flatnonzero(probabilities[:, ORDINARY] < 0.5)
        positions = (
            candidates
            - text_offsets[np.searchsorted(text_offsets, candidates, "right") - 1]
        )

        records = []
        for candidate, position in zip(candidates, positions):
            class_probs = probabilities[candidate]
            label = UNKNOWN + int(class_probs[UNKNOWN:].argmax())
            label = label if class_probs[label] >= min_probability else UNKNOWN
            template, similarity = self.closest_template(label, words[candidate])
            confirmed = label != UNKNOWN and similarity >= min_similarity
            records.append(
                (
                    position,
                    self.classes[label],
                    class_probs[label],
                    template,
                    similarity,
                    confirmed,
                )
            )
        field_types = (
            pa.int64(),
            pa.string(),
            pa.float64(),
            pa.string(),
            pa.float64(),
            pa.bool_(),
        )
        struct_type = pa.struct(
            zip(
                (
                    "paragraph",
                    "family",
                    "probability",
                    "template",
                    "similarity",
                    "confirmed",
                ),
                field_types,
            )
        )
        return pa.ListArray.from_arrays(
            np.searchsorted(candidates, text_offsets), pa.array(records, struct_type)
        )


def fit(
    docs: DataFrame,
    max_paragraphs: int = 2_000,
    families: Mapping[str, LicenceFamily] = LICENCE_FAMILIES,
) -> LicenceModel:
    """Train the classifier, using up to ``max_paragraphs`` lines of ``text`` as ordinary-text examples.

    Documents are sampled by hash, as is one line from each. A line is used if it is non-empty, under 1,000 characters
    and free of legal keywords. If there are no documents, only the built-in examples are used.
    """
    lines = F.split(F.col("text").cast("string"), "\n")
    line = F.get(lines, F.pmod(F.hash("text"), F.size(lines)))
    ordinary_line = F.when(
        F.length(line).between(1, 999) & ~line.rlike(LEGAL_KEYWORD_PATTERN), line
    )
    candidates = docs.select(
        F.xxhash64("text").alias("draw"), ordinary_line.alias("line")
    )
    sample = (
        bottom_k_sample(candidates, max_paragraphs, docs.count()).dropna().collect()
    )
    return train(sorted({row.line for row in sample}), families)


def with_licences(
    docs: DataFrame,
    model: LicenceModel,
    separator: str = "\n",
    min_probability: float = 0.6,
    min_similarity: float = 0.7,
) -> DataFrame:
    """Add ``findings`` from all paragraphs of ``text``, and ``licences``, the confirmed families sorted by name.

    Paragraphs are split on ``separator``; pass a blank line for hard-wrapped text. Each finding has a zero-based
    paragraph index, a ``family`` and its ``probability``. The family is ``unknown`` unless a known family reaches
    ``min_probability``. A finding is ``confirmed`` if the paragraph contains at least ``min_similarity`` of the word
    bigrams in a ``template`` of that family. Rows are processed independently and the row count is preserved. Null or
    empty texts have no findings. Existing ``findings`` and ``licences`` columns are replaced.
    """
    settings = separator, min_probability, min_similarity
    findings = map_texts(
        lambda texts: model.findings(texts, *settings), FINDINGS_SCHEMA, "text"
    )
    confirmed = F.filter("findings", lambda finding: finding["confirmed"])["family"]
    return docs.withColumn("findings", findings).withColumn(
        "licences", F.sort_array(F.array_distinct(confirmed))
    )


def train(
    ordinary: Sequence[str],
    families: Mapping[str, LicenceFamily] = LICENCE_FAMILIES,
    examples_per_class: int = 150,
    steps: int = 120,
) -> LicenceModel:
    """Fit deterministically on ``examples_per_class`` per family, then calibrate on a holdout a third that size."""
    templates = [
        [],
        [],
        *(
            [*_format_grants(family.names), *family.notices]
            for family in families.values()
        ),
    ]
    word_hashes = _hash_words(
        [
            *(text for texts in templates for text in texts),
            *_format_grants(OTHER_LICENCES),
            *NON_LICENCE_MENTIONS,
        ]
    )
    vocab = np.unique(
        np.concatenate([ngrams.values for ngrams in _extract_ngrams(word_hashes)])
    )
    weights = np.zeros((len(vocab), len(templates)))
    bias = np.zeros(len(templates))
    template_bigrams = [
        hash_shingles(_hash_words(texts), 2).distinct() for texts in templates
    ]
    model = LicenceModel(
        [None, "unknown", *families],
        pd.Index(vocab),
        weights,
        bias,
        templates,
        template_bigrams,
    )

    def build_dataset(
        ordinary_texts: Sequence[str], count: int, seed: int
    ) -> tuple[RaggedArray, np.ndarray]:
        texts, labels = zip(
            *generate_examples(
                list(families.values()), ordinary_texts, count, random.Random(seed)
            )
        )
        return model.features(_hash_words(texts)), np.eye(len(templates))[list(labels)]

    features, targets = build_dataset(
        [line for i, line in enumerate(ordinary) if i % 4], examples_per_class, seed=0
    )
    ngram_order = np.argsort(features.values, kind="stable")
    inverted_index = RaggedArray(
        features.rows[ngram_order],
        sizes_to_offsets(np.bincount(features.values, minlength=len(vocab))),
    )
    optimizer = Adam([weights, bias], 0.3, steps)
    for _ in range(steps):
        logit_grads = softmax(model.logits(features)) - targets
        optimizer.step(
            [
                inverted_index.sum(logit_grads.take(inverted_index.values, axis=0))
                + 0.2 * weights,
                logit_grads.sum(axis=0),
            ]
        )

    features, targets = build_dataset(ordinary[::4], examples_per_class // 3, seed=1)
    logit_scale, unknown_bias = _fit_calibration(model.logits(features), targets)
    weights *= logit_scale
    bias *= logit_scale
    bias[UNKNOWN] += unknown_bias
    return model


def _hash_words(texts: Sequence[str]) -> RaggedArray:
    return split_alphanumeric(pa.array(texts, pa.string())).hashes()


def _extract_ngrams(words: RaggedArray) -> list[RaggedArray]:
    """Return n-gram hashes by length. A start-of-paragraph token distinguishes "License: ..." from a mention."""
    with_start_token = RaggedArray(
        np.insert(words.values, words.offsets[:-1], 1),
        sizes_to_offsets(words.sizes + 1),
    )
    return [
        words,
        *(
            hash_shingles(with_start_token, size)
            for size in range(2, MAX_NGRAM_SIZE + 1)
        ),
    ]


def _format_grants(names: Sequence[str]) -> list[str]:
    return [grant.format(name) for name in names for grant in GRANT_TEMPLATES]


def generate_examples(
    families: list[LicenceFamily],
    ordinary_texts: Sequence[str],
    count: int,
    rng: random.Random,
) -> Iterator[tuple]:
    """Yield ``(text, label)`` pairs, randomly augmented with word dropout and surrounding sentences."""

    def add_context(text: str) -> str:
        before, after = (
            rng.choice(
                rng.choice(
                    [ordinary_texts or [""], NON_LICENCE_MENTIONS, [""], [""], [""]]
                )
            )
            for _ in range(2)
        )
        return f"{before} {text} {after}"

    def drop_words(text: str) -> str:
        return " ".join(
            word for word in text.split() if "{}" in word or rng.random() > 0.05
        )

    for label, family in enumerate(families, UNKNOWN + 1):
        for _ in range(count):
            if family.notices and (not family.names or rng.random() < 0.25):
                yield add_context(drop_words(rng.choice(family.notices))), label
            else:
                yield add_context(
                    drop_words(rng.choice(GRANT_TEMPLATES)).format(
                        rng.choice(family.names)
                    )
                ), label
    for _ in range(3 * count):
        name = rng.choice(OTHER_LICENCES).format(
            "".join(rng.choices(string.ascii_lowercase, k=6))
        )
        yield add_context(rng.choice(GRANT_TEMPLATES).format(name)), UNKNOWN
        yield add_context(drop_words(rng.choice(NON_LICENCE_MENTIONS))), ORDINARY
    yield from ((text, ORDINARY) for text in [*ordinary_texts, *[""] * count])


def _fit_calibration(logits: np.ndarray, targets: np.ndarray) -> tuple[float, float]:
    """Grid-search the logit scale (inverse temperature) and unknown-class bias that minimize log loss."""

    def log_loss(params: tuple[float, float]) -> float:
        calibrated_logits = params[0] * logits + params[1] * (
            np.arange(targets.shape[1]) == UNKNOWN
        )
        return -np.log((softmax(calibrated_logits) * targets).sum(axis=1) + 1e-12).sum()

    return min(
        (
            (scale, bias)
            for scale in np.geomspace(0.5, 2, 13)
            for bias in np.linspace(-2, 2, 17)
        ),
        key=log_loss,
    )
