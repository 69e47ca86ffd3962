"""Tests for the quality CNN, the toxicity factorization machine and training data sampling. All insults are made up."""

import random
import zlib

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest
from numpy.lib.stride_tricks import sliding_window_view

from adtally.llm import byte_cnn, queries, toxicity
from adtally.llm.sampling import sample_labelled_docs
from adtally.llm.tables import read_labels
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    labels,
    generate_text,
    with_conflicting_columns,
)
from tests.support import values


def log_loss(model, texts, y_true):
    scores = model.predict(texts).to_numpy()
    return -np.log(np.where(y_true, scores, 1 - scores)).sum()


def assert_gradients(loss_fn, parameters, gradients):
    """Check each gradient against a finite difference of the loss along a random direction."""
    rng = np.random.default_rng(0)
    for parameter, gradient in zip(parameters, gradients, strict=True):
        perturbation = rng.normal(0, 1e-8, parameter.shape)
        base_loss = loss_fn()
        parameter += perturbation
        assert loss_fn() - base_loss == pytest.approx(
            (gradient * perturbation).sum(), rel=1e-3, abs=1e-14
        )


def random_network(num_filters=6):
    shapes = (
        (byte_cnn.PADDING + 1, 4),
        (byte_cnn.KERNEL_SIZE * 4, num_filters),
        num_filters,
        2 * num_filters,
        1,
    )
    return byte_cnn.ByteCNN(
        *(
            np.random.default_rng(seed).normal(0, 0.3, shape)
            for seed, shape in enumerate(shapes)
        )
    )


def test_cnn_gradients_match_finite_differences():
    model = random_network()
    texts = pa.array([generate_text(1, 100), "é🔥 short", ""])
    y_true = np.array([1, 0, 1])
    gradients = model.gradients(byte_cnn.chunked(texts), y_true)
    assert_gradients(
        lambda: log_loss(model, texts, y_true) / len(y_true), model, gradients
    )


def test_chunking_covers_each_convolution_window_exactly_once():
    texts = [generate_text(1, 400)[:size] for size in (0, 1, 127, 128, 129, 1000)]
    chunks = byte_cnn.chunked(pa.array(texts))
    for row, text in enumerate(texts):
        windows = sliding_window_view(
            chunks[row], byte_cnn.KERNEL_SIZE, axis=1
        ).reshape(-1, byte_cnn.KERNEL_SIZE)
        unpadded = [
            bytes(int(value) % 256 for value in window if value != byte_cnn.PADDING)
            for window in windows
        ]
        assert list(filter(None, unpadded)) == [
            text[i : i + byte_cnn.KERNEL_SIZE].encode() for i in range(len(text))
        ]


def test_cnn_score_uses_end_of_long_text_and_is_independent_of_batching():
    model = random_network()
    long_text = generate_text(1, 30_000)
    unbatched_scores = [
        model.predict(pa.array([text]))[0].as_py()
        for text in (long_text, f"{long_text} ###")
    ]
    assert unbatched_scores[0] != unbatched_scores[1]
    assert model.predict(
        pa.array([long_text, f"{long_text} ###"])
    ).to_pylist() == pytest.approx(unbatched_scores, rel=1e-12)


def test_factorization_machine_sums_pairwise_interactions_and_passes_gradient_check():
    texts = pa.array(["a b c a", "b d", "", "c"])
    y_true = np.array([1, 0, 1, 0])
    rng = np.random.default_rng(1)
    buckets = pd.Index(pd.unique(toxicity.hash_terms(texts).values))
    parameters = rng.normal(size=1), rng.normal(size=4), rng.normal(size=(4, 3))
    (bias, weights, factors), model = parameters, toxicity.FactorizationMachine(
        buckets, *parameters
    )
    features = model.features(toxicity.hash_terms(texts))
    interactions = (
        factors[0] @ factors[1] + factors[0] @ factors[2] + factors[1] @ factors[2]
    )
    assert model.logits(features)[0][0] == pytest.approx(
        bias[0] + weights[:3].sum() + interactions
    )
    assert_gradients(
        lambda: log_loss(model, texts, y_true),
        parameters,
        model.gradients(features, y_true),
    )


def test_factorization_machine_learns_insult_group_interactions_unlike_linear_model():
    rng = random.Random(2)
    index_pairs = [(rng.randrange(3), rng.randrange(3)) for _ in range(1500)]
    insults = ("blorg", "snarf", "")
    groups = ("zibs", "quons", "")
    texts = pa.array(
        [
            f"{insults[i]} {generate_text(seed, 30)} {groups[g]}"
            for seed, (i, g) in enumerate(index_pairs)
        ]
    )
    y_true = np.array([insult == group < 2 for insult, group in index_pairs], int)
    terms = toxicity.hash_terms(texts[:1000]).distinct()

    def evaluate_accuracy(rank):
        scores = (
            toxicity.train(terms, y_true[:1000], rank=rank)
            .predict(texts[1000:])
            .to_numpy()
        )
        return np.mean((scores >= 0.7) == y_true[1000:])

    assert evaluate_accuracy(rank=8) > 0.98 and evaluate_accuracy(rank=0) < 0.9


def test_toxicity_model_is_robust_to_text_length_language_bias_and_duplicates():
    rng = random.Random(3)

    def make_text(seed, is_toxic):
        base_text = generate_text(seed, int(20 * 150 ** rng.random()))
        localized_text = (
            base_text
            if rng.random() < (0.7 if is_toxic else 0.5)
            else base_text.replace(" ", " x")
        )
        return f"{localized_text} {f'blorg{rng.randrange(20)}' * is_toxic}"

    y_true = np.array([1] * 200 + [rng.random() < 0.1 for _ in range(5000)], int)
    near_duplicates = [f"{generate_text(0, 400)} blorg0 copy{i}" for i in range(200)]
    texts = pa.array(
        [
            *near_duplicates,
            *(
                make_text(seed, is_toxic)
                for seed, is_toxic in enumerate(y_true[200:], 1)
            ),
        ]
    )
    model = toxicity.train(toxicity.hash_terms(texts[:4200]).distinct(), y_true[:4200])
    assert ((model.predict(texts[4200:]).to_numpy() >= 0.7) == y_true[4200:]).all()


def test_sampling_respects_limits_and_is_independent_of_partitioning(spark):
    docs = documents(spark, [*["ten bytes."] * 100, "x" * 500, None])
    labels_df = labels(
        spark,
        [
            *((doc_id, 0) for doc_id in range(1, 102)),
            (101, 1),
            (0, None),
            (None, 1),
            (999, 1),
        ],
    )
    byte_limited_sample = values(
        sample_labelled_docs(docs, labels_df, max_rows=200, max_bytes=105),
        "text",
        "label",
    )
    assert byte_limited_sample == [(None, 1), *[("ten bytes.", 0)] * 10]
    samples = [
        values(sample_labelled_docs(df, labels_df, 20, 10**6), "draw")
        for df in (docs, docs.coalesce(1))
    ]
    assert samples[0] == samples[1] and len(samples[0]) in (19, 20)


@pytest.mark.parametrize(
    "fit, score",
    [(byte_cnn.fit, byte_cnn.quality_score), (toxicity.fit, toxicity.toxicity_score)],
)
def test_scores_edge_case_rows_and_defaults_to_half_without_labels(spark, fit, score):
    texts = [*EDGE_CASE_TEXTS, "one", generate_text(1, 200_000)]
    docs = with_conflicting_columns(
        documents(spark, texts, doc_id=[0, 1, 2, 3, 4, 5, 6, 7, 3, None]),
        "label",
        "draw",
        "terms",
    )
    model = fit(
        docs, labels(spark, [(doc_id, doc_id % 2) for doc_id in range(7)]), steps=10
    )
    scores = values(docs.select("text", score(model).alias("score")), "text", "score")
    assert len(scores) == len(texts) and all(0 <= value <= 1 for _, value in scores)
    assert dict(scores)[None] == pytest.approx(dict(scores)[""])

    untrained_model = fit(docs, labels(spark, []))
    assert values(docs.select(score(untrained_model).alias("score")), "score") == [
        0.5
    ] * len(texts)
    assert documents(spark, []).select(score(untrained_model)).collect() == []


@pytest.mark.parametrize(
    "query, column, folds, fold, least_accuracy",
    [
        (queries.quality_scores, "quality", 4, 2, 0.97),
        (queries.toxicity_scores, "toxic", 3, 1, 0.93),
    ],
)
def test_accuracy_on_held_out_documents(
    spark, data_dirs, query, column, folds, fold, least_accuracy
):
    scored_pdf = query(spark, data_dirs["sf0.01"]).toArrow().to_pandas()
    assert scored_pdf.held_out.tolist() == [
        zlib.crc32(str(doc_id).encode()) % folds == fold for doc_id in scored_pdf.doc_id
    ]
    assert (scored_pdf.predicted == (scored_pdf.score >= 0.7)).all()
    held_out_pdf = scored_pdf[scored_pdf.held_out].merge(
        read_labels(spark, data_dirs["sf0.01"], column).toArrow().to_pandas()
    )
    assert (held_out_pdf.predicted == held_out_pdf.label).mean() >= least_accuracy
