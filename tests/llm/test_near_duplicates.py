"""Tests that near-duplicate groups match a brute-force pairwise comparison."""

import itertools
import random

import numpy as np
import pyarrow as pa
import pytest

from adtally.llm import near_duplicates, queries
from adtally.llm.near_duplicates import (
    NearDuplicateMatcher,
    drop_near_duplicates,
    group_near_duplicates,
    posterior_above,
)
from adtally.llm.tables import read_table
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    generate_text,
    with_conflicting_columns,
    split_words,
)
from tests.support import values


def reference_duplicate_groups(
    texts: dict[int, str | None], threshold_pct: int
) -> list[tuple]:
    words = {doc_id: split_words(text) for doc_id, text in texts.items()}
    shingles = {
        doc_id: {tuple(row[i : i + 5]) for i in range(max(len(row) - 4, bool(row)))}
        for doc_id, row in words.items()
    }
    roots = {doc_id: doc_id for doc_id in texts}
    for (left_id, left), (right_id, right) in itertools.combinations(
        shingles.items(), 2
    ):
        if left and 100 * min(len(left), len(right)) >= threshold_pct * max(
            len(left), len(right)
        ):
            overlap = len(left & right)
            if roots[left_id] != roots[right_id] and 100 * overlap >= threshold_pct * (
                len(left) + len(right) - overlap
            ):
                min_root, max_root = sorted((roots[left_id], roots[right_id]))
                roots = {
                    doc_id: min_root if root == max_root else root
                    for doc_id, root in roots.items()
                }
    return [
        (doc_id, len(shingles[doc_id]), roots[doc_id], roots[doc_id] == doc_id)
        for doc_id in sorted(texts)
    ]


def apply_random_edits(text: str, num_edits: int, rng: random.Random) -> str:
    words = text.split()
    for position in rng.sample(range(len(words)), num_edits):
        words[position] = f"edit{rng.random()}"
    return " ".join(words)


def test_groups_match_reference_for_dense_clusters_chains_and_near_misses(
    spark, monkeypatch
):
    monkeypatch.setattr(near_duplicates, "SIDE_WEIGHT", 60_000)
    rng = random.Random(1)
    shared_prefix = generate_text(3, 120)
    texts = [
        *(
            apply_random_edits(generate_text(1, 150), rng.randrange(4), rng)
            for _ in range(150)
        ),
        *(
            apply_random_edits(generate_text(2, 150), rng.randrange(1, 4), rng)
            for _ in range(60)
        ),
        *itertools.accumulate(
            range(30),
            lambda text, _: apply_random_edits(text, 2, rng),
            initial=generate_text(4, 150),
        ),
        *(
            f"{shared_prefix} {generate_text(seed, rng.randrange(5, 40))}"
            for seed in range(100, 180)
        ),
        *EDGE_CASE_TEXTS * 2,
        generate_text(5, 60_000),
        apply_random_edits(generate_text(5, 60_000), 500, rng).upper(),
    ]
    rng.shuffle(texts)
    groups_df = group_near_duplicates(
        with_conflicting_columns(documents(spark, texts), "node", "kept", "size"),
        NearDuplicateMatcher(0.85),
    )
    assert values(groups_df, *groups_df.columns) == reference_duplicate_groups(
        dict(enumerate(texts)), 85
    )


def fill_template(template: str, word_prefix: object, num_words: int) -> str:
    """Return the template followed by `num_words` words unique to `word_prefix`."""
    return " ".join([template, *(f"{word_prefix}-{i}" for i in range(num_words))])


def test_templated_pages_scale_linearly_without_missing_duplicates(spark, monkeypatch):
    monkeypatch.setattr(near_duplicates, "SIDE_WEIGHT", 60_000)
    row_counts = []
    original_compare = near_duplicates._compare

    def compare_spy(df, *args):
        row_counts.append(df.count())
        return original_compare(df, *args)

    monkeypatch.setattr(near_duplicates, "_compare", compare_spy)
    template = fill_template("page", "template", 150)
    texts = [fill_template(template, page, 15) for page in range(900)]
    texts += [
        fill_template(template, page, 12) + " and three others"
        for page in range(0, 900, 90)
    ]
    groups_df = group_near_duplicates(
        documents(spark, texts), NearDuplicateMatcher(0.85)
    )
    assert values(groups_df, *groups_df.columns) == reference_duplicate_groups(
        dict(enumerate(texts)), 85
    )
    assert groups_df.where("NOT kept").count() == 10 and sum(row_counts) < 4 * len(
        texts
    )


def test_group_pruning_keeps_pair_at_threshold_and_checks_each_text_of_duplicate_id(
    spark, monkeypatch, tmp_path
):
    monkeypatch.setattr(near_duplicates, "SIDE_WEIGHT", 5_000)
    # The template has 85 shingles, so only the texts that add 7 and 8 words reach a Jaccard similarity of 85/100.
    suffix_lengths = [7, 8, 30, 9, 40]
    texts = [
        fill_template(fill_template("page", "template", 88), num_words, num_words)
        for num_words in suffix_lengths
    ]
    candidates_df = documents(spark, texts, doc_id=[0, 1, 1, 2, 3]).selectExpr(
        "doc_id AS node",
        "text",
        "length(text) AS size",
        "bigint(size(split(text, ' ')) - 4) AS n_shingles",
    )
    group_pairs_df = candidates_df.selectExpr(
        "node", "size", "0 AS group", "0 AS other"
    )
    remaining_df = near_duplicates._prune_group_pairs(
        group_pairs_df, candidates_df, NearDuplicateMatcher(0.85), str(tmp_path)
    )
    assert set(values(remaining_df, "node")) == {0, 1}


def test_groups_pairs_at_threshold_but_not_just_below(spark):
    texts = [
        " ".join(f"{prefix}{i}" for i in range(n + 4))
        for prefix, n in zip("aabb", (85, 100, 849, 1000))
    ]
    assert values(
        group_near_duplicates(documents(spark, texts), NearDuplicateMatcher(0.85)),
        "component_id",
    ) == [0, 0, 2, 3]


def test_query_matches_reference_groups(spark, data_dirs):
    texts = dict(
        read_table(spark, data_dirs["sf0.01"], "documents")
        .select("doc_id", "text")
        .collect()
    )
    groups_df = queries.near_duplicate_groups(spark, data_dirs["sf0.01"])
    assert values(
        groups_df, "doc_id", "n_shingles", "component_id", "kept"
    ) == reference_duplicate_groups(texts, 85)


def test_deduplication_keeps_one_row_per_group_and_preserves_columns(spark):
    duplicate_text = generate_text(1, 50)
    unique_text = generate_text(2, 50)
    docs_df = documents(
        spark,
        [
            duplicate_text,
            duplicate_text,
            duplicate_text,
            duplicate_text,
            unique_text,
            None,
            None,
        ],
        doc_id=[5, 5, 6, None, 7, 8, 9],
    )
    deduplicated_df = drop_near_duplicates(
        with_conflicting_columns(docs_df, "document", "kept", "first_of_id")
    )
    assert deduplicated_df.columns == [
        *docs_df.columns,
        "document",
        "kept",
        "first_of_id",
    ]
    assert values(deduplicated_df, "doc_id", "kept") == [
        (doc_id, "mine") for doc_id in (None, 5, 7, 8, 9)
    ]


def test_posterior_matches_beta_distribution_tail():
    grid = (np.arange(200_000) + 0.5) / 200_000
    for matches in (15, 26, 32):
        density = grid**matches * (1 - grid) ** (32 - matches)
        assert posterior_above(0.8, 32)[matches] == pytest.approx(
            density[grid > 0.8].sum() / density.sum(), rel=1e-5
        )


@pytest.mark.parametrize("shingles, share_surviving", [(170, 1), (100, 0)])
def test_signature_pruning_keeps_pairs_at_threshold_and_drops_dissimilar_pairs(
    shingles, share_surviving
):
    matcher = NearDuplicateMatcher(0.85)
    num_pairs = 1000
    texts = [
        " ".join(f"{pair}-{i}" for i in range(n + 4))
        for pair in range(num_pairs)
        for n in (200, shingles)
    ]
    signature_bytes = b"".join(
        matcher.sketch(pa.array(texts)).field("signature").to_pylist()
    )
    signatures = np.frombuffer(signature_bytes, np.uint16).reshape(len(texts), -1)
    num_retained = sum(
        len(matcher.survivors(signatures, 2 * pair, np.array([2 * pair + 1])))
        for pair in range(num_pairs)
    )
    assert num_retained == num_pairs * share_surviving

    estimates = (signatures[::2] == signatures[1::2]).mean(axis=1)
    similarity = shingles / 200
    assert estimates.mean() == pytest.approx(similarity, abs=0.005)
    assert estimates.var() == pytest.approx(
        similarity * (1 - similarity) / matcher.hashes, rel=0.15
    )


def test_lsh_band_size_depends_on_threshold_and_miss_probability():
    matchers = (
        NearDuplicateMatcher(0.8),
        NearDuplicateMatcher(0.85),
        NearDuplicateMatcher(0.85, miss_probability=0.01),
    )
    assert [matcher.band_rows for matcher in matchers] == [6, 7, 10]
    with pytest.raises(ValueError, match="too few"):
        NearDuplicateMatcher(0.01)
