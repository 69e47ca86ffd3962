"""Tests for licence classification on wordings not seen in training. The statements and their owners are fictional."""

import random

import numpy as np
import pyarrow as pa
import pytest

from adtally.llm import licences, queries
from adtally.llm.learning import softmax
from adtally.llm.licence_wordings import LICENCE_FAMILIES
from adtally.llm.tables import read_table
from adtally.llm.words import split_alphanumeric
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    generate_text,
    with_conflicting_columns,
)
from tests.support import values


@pytest.fixture(scope="module")
def model():
    return licences.train([generate_text(seed, 40) for seed in range(200)])


def get_licence_findings(model, text):
    [findings] = model.findings(pa.array([text]), "\n", 0.6, 0.7).to_pylist()
    return [(finding["family"], finding["confirmed"]) for finding in findings]


@pytest.mark.parametrize(
    "family, text",
    [
        ("mit", "# Widgets is released under the MIT licence, see the file."),
        ("apache", " * LICENSED UNDER THE APACHE LICENSE, VERSION 2.0"),
        ("bsd", "// SPDX-License-Identifier: BSD-3-Clause"),
        (
            "gpl",
            "The tool is distributed under the terms of the GNU General Public License v2.0 only.",
        ),
        (
            "lgpl",
            "This library is licensed under the GNU Lesser General Public License, version 2.1.",
        ),
        ("agpl", "Server code: licensed under the GNU AGPLv3."),
        ("cc-by", "Photo by A. Person, licensed under CC BY 4.0."),
        (
            "cc-by-sa",
            "Text is available under the Creative Commons Attribution-ShareAlike License; terms apply.",
        ),
        ("cc-by-nc", "These notes are licensed under CC BY-NC-SA 3.0"),
        ("proprietary", "Copyright © 2020 Example Ltd. All rights reserved."),
        (
            "public-domain",
            f"{generate_text(1, 80)}. This is free and unencumbered software released into the public domain.",
        ),
    ],
)
def test_families_are_recognized_and_confirmed(model, family, text):
    assert get_licence_findings(model, text) == [(family, True)]


@pytest.mark.parametrize(
    "text",
    [
        "Licensed under the Frobnitz Public License, version 3.",
        "Released under the WTFPL.",
        "License: Zlib",
    ],
)
def test_unsupported_licences_are_classified_as_unknown(model, text):
    assert get_licence_findings(model, text) == [("unknown", False)]


@pytest.mark.parametrize(
    "text",
    [
        "MIT and Apache are places.",
        "Sie kommt mit dem Zug.",
        "We reserved all tables.",
        "By the way, cc me.",
    ],
)
def test_incidental_keyword_matches_are_not_confirmed(model, text):
    assert not any(confirmed for _, confirmed in get_licence_findings(model, text))


def test_probabilities_are_calibrated_on_held_out_examples(model):
    background_texts = [generate_text(seed, 30) for seed in range(500, 600)]
    texts, labels = zip(
        *licences.generate_examples(
            list(LICENCE_FAMILIES.values()), background_texts, 100, random.Random(99)
        )
    )
    probabilities = softmax(
        model.logits(model.features(split_alphanumeric(pa.array(texts)).hashes()))
    )
    accuracy = np.mean(probabilities.argmax(axis=1) == labels)
    assert accuracy > 0.97 and probabilities.max(axis=1).mean() == pytest.approx(
        accuracy, abs=0.015
    )
    assert probabilities[:, licences.UNKNOWN].sum() == pytest.approx(
        labels.count(licences.UNKNOWN), rel=0.05
    )


def test_scans_full_text_of_every_row(spark):
    long_text = "\n".join(
        [
            *(generate_text(seed, 50) for seed in range(3000)),
            "All rights reserved.",
            "",
            "License: MIT",
        ]
    )
    texts = [long_text, long_text, *EDGE_CASE_TEXTS]
    ids = [1, 1, *[None] * len(EDGE_CASE_TEXTS)]
    template_only_model = licences.fit(documents(spark, []))
    docs_df = with_conflicting_columns(
        documents(spark, texts, doc_id=ids), "findings", "line"
    )
    assert values(
        licences.with_licences(docs_df, template_only_model),
        "doc_id",
        "licences",
        "findings.paragraph",
    ) == [
        *[(None, [], [])] * len(EDGE_CASE_TEXTS),
        *[(1, ["mit", "proprietary"], [3000, 3002])] * 2,
    ]
    assert (
        licences.with_licences(documents(spark, []), template_only_model).collect()
        == []
    )


def test_query_detects_licences_named_in_documents(spark, data_dirs):
    keywords = {
        "apache": "Apache",
        "cc-by-nc": "BY-NC",
        "gpl": "GNU",
        "mit": "MIT License",
        "proprietary": "All rights",
    }
    rows = (
        read_table(spark, data_dirs["sf0.01"], "documents")
        .select("doc_id", "text")
        .collect()
    )
    expected = {
        doc_id: [family for family, keyword in keywords.items() if keyword in text]
        for doc_id, text in rows
    }
    assert (
        dict(
            values(
                queries.licence_scan(spark, data_dirs["sf0.01"]), "doc_id", "licences"
            )
        )
        == expected
    )
