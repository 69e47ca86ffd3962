"""Tests that decontamination detects benchmark items at any position, without false positives."""

import math
import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from adtally.llm import queries
from adtally.llm.decontamination import LeakCriteria, HammingIndex, with_leaks
from adtally.llm.tables import read_table
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    generate_text,
    table,
    with_conflicting_columns,
)
from tests.support import values

ITEMS = [generate_text(1000 + item_id, 14 + item_id) for item_id in range(50)]


def benchmark(spark, rows):
    return table(spark, {"item_id": pa.int64(), "text": pa.string()}, rows)


@pytest.mark.parametrize("radius", [0, 3, 7, 11])
def test_hamming_index_matches_brute_force_search(radius):
    rng = np.random.default_rng(radius)
    fingerprints = rng.integers(2**64, size=300, dtype=np.uint64)
    flip_masks = [
        sum(1 << int(bit) for bit in rng.permutation(64)[:num_bits])
        for num_bits in rng.integers(radius + 3, size=5000)
    ]
    probes = rng.choice(fingerprints, 5000) ^ np.array(flip_masks, np.uint64)
    probe_indices, match_indices, _ = HammingIndex(fingerprints, radius).search(probes)
    assert set(zip(probe_indices, match_indices)) == set(
        zip(*np.nonzero(np.bitwise_count(probes[:, None] ^ fingerprints) <= radius))
    )


@pytest.mark.parametrize("tolerance, pass_bytes", [(0.1, 10**9), (0, 250_000)])
def test_detects_every_item_at_correct_offset(spark, tolerance, pass_bytes):
    long_item = generate_text(9, 3000)
    texts = [
        f"{generate_text(n, 97 * n)}\n{item.title()}! {generate_text(n, n % 3)}"
        for n, item in enumerate(ITEMS)
    ]
    texts.append(
        f"{generate_text(7, 120_000)} {long_item} {', '.join(ITEMS[3].split())} {ITEMS[3]}"
    )
    rows = [*enumerate([*ITEMS, long_item, None, "", "too short"]), (0, ITEMS[0])]
    result_df = with_leaks(
        documents(spark, texts),
        benchmark(spark, rows),
        LeakCriteria(size_tolerance=tolerance),
        pass_bytes,
    )
    assert [
        [tuple(leak) for leak in leaks]
        for _, leaks in values(result_df, "doc_id", "leaks")
    ] == [
        *([(item_id, 97 * item_id, 14 + item_id, 0, 1.0)] for item_id in range(50)),
        [(3, 123_000, 17, 0, 1.0), (50, 120_000, 3000, 0, 1.0)],
    ]


def test_scores_edited_items_by_weighted_similarity_and_ignores_weak_matches(spark):
    words = ITEMS[45].split()
    edited_words = [*words[:30], "changed", *words[31:]]
    halves = [" ".join(words[:30]), " ".join(words[30:])]
    texts = [
        " ".join(edited_words),
        " ".join(sorted(words)),
        *halves,
        "too short",
        *EDGE_CASE_TEXTS,
    ]
    docs_df = with_conflicting_columns(
        documents(spark, texts).orderBy("doc_id").coalesce(1), "leaks", "pass"
    )
    (_, [leak]), *other_rows = values(
        with_leaks(docs_df, benchmark(spark, enumerate(ITEMS))), "doc_id", "leaks"
    )
    assert all(leaks == [] for _, leaks in other_rows)

    doc_freq = Counter(word for item in ITEMS for word in set(item.split()))
    idf = {
        word: 1 + int(math.log2(len(ITEMS) / max(doc_freq[word], 1)))
        for word in words + edited_words
    }
    item_shingles, edited_shingles = (
        {tuple(row[i : i + 5]) for i in range(len(row) - 4)}
        for row in (words, edited_words)
    )
    overlap_weight, *set_weights = (
        sum(idf[word] for shingle in shingles for word in shingle)
        for shingles in (
            item_shingles & edited_shingles,
            item_shingles,
            edited_shingles,
        )
    )
    assert (leak.item_id, leak.similarity) == (
        45,
        pytest.approx(2 * overlap_weight / sum(set_weights)),
    )


def test_detects_items_truncated_at_document_boundary_regardless_of_partitioning(spark):
    words = ITEMS[45].split()
    truncated = [
        words[1:],
        words[:-1],
        words[1:-1],
        [*generate_text(1, 40).split(), *words[:-2]],
    ]
    docs_df = documents(spark, map(" ".join, truncated))
    benchmark_df = benchmark(spark, enumerate(ITEMS))
    single_partition_rows = values(
        with_leaks(docs_df.coalesce(1), benchmark_df), "doc_id", "leaks"
    )
    # In the last text, the windows starting at words 38 to 40 overlap the item equally, so the first is reported.
    assert [leak[:3] for _, [leak] in single_partition_rows] == [
        (45, 0, 58),
        (45, 0, 58),
        (45, 0, 57),
        (45, 38, 59),
    ]
    assert all(0.9 < leak.similarity < 1 for _, [leak] in single_partition_rows)
    assert (
        values(
            with_leaks(docs_df.repartitionByRange(4, "doc_id"), benchmark_df),
            "doc_id",
            "leaks",
        )
        == single_partition_rows
    )


def test_handles_null_ids_duplicate_ids_and_empty_benchmarks(spark):
    docs_df = documents(spark, [ITEMS[0]] * 3, doc_id=[None, 4, 4])
    result_df = with_leaks(docs_df, benchmark(spark, [(None, ITEMS[0])]))
    assert values(result_df, "doc_id", "leaks.item_id") == [
        (None, [None]),
        (4, [None]),
        (4, [None]),
    ]
    assert values(with_leaks(docs_df, benchmark(spark, [])), "leaks") == [[]] * 3
    assert values(with_leaks(docs_df, benchmark(spark, [(1, "")])), "leaks") == [[]] * 3


def test_query_flags_documents_containing_benchmark_items(spark, data_dirs):
    def load_normalized_texts(table_name, id_col):
        rows = (
            read_table(spark, data_dirs["sf0.01"], table_name)
            .select(id_col, "text")
            .collect()
        )
        return {
            row_id: f" {' '.join(re.findall(r'[^\W_]+', text.lower()))} "
            for row_id, text in rows
        }

    texts = load_normalized_texts("documents", "doc_id")
    items = load_normalized_texts("benchmark", "item_id")
    results = queries.benchmark_leaks(spark, data_dirs["sf0.01"]).collect()
    exact_matches = {
        (row.doc_id, leak.item_id)
        for row in results
        for leak in row.leaks
        if leak.similarity == 1
    }
    assert exact_matches == {
        (doc_id, item_id)
        for doc_id, text in texts.items()
        for item_id, item_text in items.items()
        if item_text in text
    }
    assert len(results) == len(texts) and sum(
        row.contaminated for row in results
    ) < 1.2 * len(exact_matches)
