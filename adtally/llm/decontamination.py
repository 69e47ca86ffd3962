"""Detect benchmark contamination using sliding-window SimHash, a Hamming index and exact verification.

At every word position, a 64-bit weighted SimHash (Charikar, STOC 2002) is computed for windows matching the benchmark
item lengths, all from one prefix sum. Multi-index hashing (Norouzi, Punjani and Fleet, CVPR 2012) finds every item
fingerprint within the Hamming radius: one of the four 16-bit blocks must differ by at most a quarter of the radius,
so each item is indexed under all such block values. The benchmark is shipped to the tasks to avoid shuffling documents.
"""

from __future__ import annotations

from functools import cached_property
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from adtally.llm.batches import map_texts, slice_by_size
from adtally.llm.ragged import RaggedArray, sizes_to_offsets, concat_ranges, run_offsets
from adtally.llm.words import split_alphanumeric, mix64, hash_shingles
from adtally.operators.running import with_running_totals
from adtally.workspace import stored

BLOCKS, BLOCK_VALUES = 4, 1 << 16

# Cap on the IDF-style word weights. A word in every item has weight 1, plus 1 for each halving of its frequency.
# Unseen words are weighted as if they occurred in one item.
MAX_WEIGHT = 8

# At most this many of the benchmark's most frequent words are down-weighted relative to rare words.
MAX_WEIGHTED_WORDS = 100_000

# Estimated index size per item in a pass: a fixed overhead in bytes, plus a cost per byte of text.
ITEM_BYTES, INDEX_BYTES_PER_BYTE = 2_500, 40

# Batch sizes for summing SimHash votes (words), index lookups (fingerprints) and exact comparison (words).
VOTE_BATCH_SIZE = 2048
FINGERPRINT_BATCH_SIZE = 500_000
COMPARISON_BATCH_SIZE = 200_000

LEAKS_SCHEMA = "array<struct<item_id: long, start: long, words: long, distance: long, similarity: double>>"


class LeakCriteria(NamedTuple):
    """Thresholds for reporting a window as a leak of a benchmark item.

    The fingerprints must differ in at most ``radius`` bits, and the sets of ``shingle_words``-word shingles must have
    a weighted Dice coefficient (twice the shared weight over the sum of both weights) of at least ``min_similarity``.
    A shingle's weight is the sum of its word weights. Items shorter than a shingle are not distinctive and are skipped.

    Cost grows with the number of window sizes. An item that is longer than another by a fraction of at most
    ``size_tolerance`` is fingerprinted by all its windows of the shorter size, but still verified at full length.
    """

    radius: int = 11
    shingle_words: int = 5
    min_similarity: float = 0.8
    size_tolerance: float = 0.1


class WordWeights(NamedTuple):
    """Word weight lookup. Words ``common`` to many items, as in a question template, weigh less than ``rare`` ones."""

    common: pd.Index
    weights: np.ndarray
    rare: int

    def of(self, words: np.ndarray) -> np.ndarray:
        """Return the weight of each word."""
        return np.append(self.weights, self.rare)[self.common.get_indexer(words)]


class HammingIndex:
    """Multi-index hash table that stores each fingerprint under all values near any of its blocks."""

    # Bitmask in which byte b has only bit b set.
    OWN_BLOCK = np.uint32(0x08040201)

    def __init__(self, fingerprints: np.ndarray, radius: int):
        self.prints, self.radius = fingerprints, radius
        flip_masks = np.flatnonzero(
            np.bitwise_count(np.arange(BLOCK_VALUES)) <= radius // BLOCKS
        )
        block_values = fingerprints.view(np.uint16).reshape(-1, BLOCKS, 1) ^ flip_masks
        self.blocks_with = np.zeros(BLOCK_VALUES, np.uint8)
        for block in range(BLOCKS):
            self.blocks_with[block_values[:, block]] |= 1 << block
        entries = (
            np.argsort(block_values, axis=None) // (BLOCKS * len(flip_masks))
        ).astype(np.int32)
        self.entries = RaggedArray(
            entries,
            sizes_to_offsets(
                np.bincount(block_values.ravel(), minlength=BLOCK_VALUES)
            ).astype(np.int32),
        )

    def search(self, queries: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the query index, entry index and distance of every pair within the radius. Pairs may repeat."""
        block_values = queries.view(np.uint16)
        hit_flags = (
            self.blocks_with.take(block_values, mode="wrap").view(np.uint32)
            & self.OWN_BLOCK
        )
        hits = np.flatnonzero(hit_flags.view(np.uint8) != 0)
        entries = self.entries.take(block_values[hits].astype(np.intp))
        query_indices = np.repeat(hits // BLOCKS, entries.sizes)
        distances = np.bitwise_count(
            queries[query_indices] ^ self.prints.take(entries.values)
        )
        matches = np.flatnonzero(distances <= self.radius)
        return query_indices[matches], entries.values[matches], distances[matches]


class BenchmarkIndex:
    """Index over a subset of benchmark items, sorted by length. Lookup tables are built lazily where first used."""

    def __init__(self, items: pa.Table, weights: WordWeights, criteria: LeakCriteria):
        words = split_alphanumeric(items["text"].combine_chunks()).hashes()
        order = np.argsort(words.sizes, kind="stable")
        order = order[words.sizes[order] >= criteria.shingle_words]
        self.ids = items["item_id"].combine_chunks().take(order)
        self.words = words.take(order)
        self.weights, self.criteria = weights, criteria

    def running_votes(self, words: np.ndarray) -> np.ndarray:
        """Return exclusive prefix sums of each bit's SimHash votes: +weight if a word has the bit set, else -weight.

        Common words are hashed with the next word. Otherwise they would give all long windows the same fingerprint.
        """
        dtype = np.int16 if len(words) * MAX_WEIGHT < 2**15 else np.int32
        weights = self.weights.of(words[:-1]).astype(dtype)
        feature_hashes = np.where(
            weights < self.weights.rare, mix64(words[:-1]) ^ words[1:], words[:-1]
        )
        votes = np.zeros((len(words), 64), dtype)
        np.multiply(
            np.unpackbits(feature_hashes.view(np.uint8)).reshape(-1, 64),
            2 * weights[:, None],
            out=votes[1:],
        )
        # No counter can overflow into the next, so several can be summed at once as a packed uint64.
        np.cumsum(votes.view(np.uint64), axis=0, out=votes.view(np.uint64))
        votes[1:] -= np.cumsum(weights, dtype=dtype)[:, None]
        return votes

    def fingerprints(
        self, words: np.ndarray, window_sizes: list[int], max_windows: int
    ) -> list[np.ndarray]:
        """Return the SimHashes of the first ``max_windows`` windows of each size. Sizes must be in ascending order."""
        batches_by_size = [[np.zeros(0, np.uint8)] for _ in window_sizes]
        for offset in range(0, min(max_windows, len(words)), VOTE_BATCH_SIZE):
            votes = self.running_votes(
                words[offset : offset + VOTE_BATCH_SIZE + window_sizes[-1] - 1]
            )
            for size, batches in zip(window_sizes, batches_by_size):
                end_votes = votes[size - 1 :][
                    : min(VOTE_BATCH_SIZE, max_windows - offset)
                ]
                batches.append(np.packbits(end_votes > votes[: len(end_votes)]))
        return [np.concatenate(batches).view(np.uint64) for batches in batches_by_size]

    @cached_property
    def tables(self) -> dict[int, tuple[HammingIndex, np.ndarray, np.ndarray]]:
        """Lookup tables by window size: the fingerprint index, and each window's item and offset within that item."""
        tables = {}
        first_item = 0
        sizes = self.words.sizes
        while first_item < len(sizes):
            size = int(sizes[first_item])
            items = np.arange(
                first_item,
                np.searchsorted(
                    sizes, size * (1 + self.criteria.size_tolerance), "right"
                ),
            )
            fingerprints = [
                self.fingerprints(self.words[item], [size], sizes[item])[0]
                for item in items
            ]
            table = HammingIndex(np.concatenate(fingerprints), self.criteria.radius)
            window_counts = sizes[items] - size + 1
            tables[size], first_item = (
                table,
                np.repeat(items, window_counts),
                concat_ranges(0, window_counts),
            ), items[-1] + 1
        return tables

    def candidates(self, words: np.ndarray) -> np.ndarray:
        """Return candidate matches as three rows: start position, item index and minimum Hamming distance."""
        matches = [np.zeros((3, 0), np.int64)]
        window_sizes = list(self.tables)
        batch_size = FINGERPRINT_BATCH_SIZE // (len(window_sizes) + 1)
        for offset in range(0, len(words) if window_sizes else 0, batch_size):
            for size, fingerprints in zip(
                window_sizes,
                self.fingerprints(words[offset:], window_sizes, batch_size),
            ):
                table, items, window_offsets = self.tables[size]
                positions, entries, distances = table.search(fingerprints)
                matches.append(
                    np.stack(
                        [
                            offset + positions - window_offsets[entries],
                            items[entries],
                            distances,
                        ]
                    )
                )
        matches = np.unique(np.concatenate(matches, axis=1), axis=1)
        return matches[:, run_offsets(*matches[:2])[:-1]]

    def similarity(self, windows: RaggedArray, items: RaggedArray) -> np.ndarray:
        """Return the exact weighted Dice similarity between each window and the item in the same row."""
        shingle_sets = []
        for words in (windows, items):
            hashes = hash_shingles(words, self.criteria.shingle_words)
            prefix_sums = sizes_to_offsets(self.weights.of(words.values))
            keys, first_indices = np.unique(
                mix64(hashes.values + hashes.rows.astype(np.uint64)), return_index=True
            )
            starts = concat_ranges(words.offsets[:-1], hashes.sizes)[first_indices]
            shingle_sets.append(
                (
                    keys,
                    hashes.rows[first_indices],
                    prefix_sums[starts + self.criteria.shingle_words]
                    - prefix_sums[starts],
                )
            )
        (keys, rows, weights), (item_keys, item_rows, item_weights) = shingle_sets
        shared_weight = np.bincount(
            rows, weights * np.isin(keys, item_keys, assume_unique=True)
        )
        return (
            2
            * shared_weight
            / (np.bincount(rows, weights) + np.bincount(item_rows, item_weights))
        )

    def with_margins(self, words: RaggedArray) -> tuple[RaggedArray, np.ndarray]:
        """Pad both ends of each text with out-of-vocabulary words. Return the padded texts and the padding per side.

        Padding lets a window extend past the text, which is needed to match items that are truncated or longer than it.
        """
        max_item_sizes = np.minimum(2 * words.sizes, self.words.sizes.max(initial=0))
        pad_widths = np.ceil(
            (1 - self.criteria.min_similarity) * max_item_sizes
        ).astype(np.int64)
        padded_sizes = words.sizes + 2 * pad_widths
        padded = RaggedArray(
            mix64(concat_ranges(1, padded_sizes).view(np.uint64)),
            sizes_to_offsets(padded_sizes),
        )
        padded.values[concat_ranges(padded.offsets[:-1] + pad_widths, words.sizes)] = (
            words.values
        )
        return padded, pad_widths

    def leaks(self, texts: pa.Array) -> pa.Array:
        """Return the best-matching window for each item leaked in each text, breaking ties by earliest position."""
        unpadded = split_alphanumeric(texts).hashes()
        words, pad_widths = self.with_margins(unpadded)
        start, item, distance = self.candidates(words.values)
        row, size = (
            np.searchsorted(words.offsets, start, "right") - 1,
            self.words.sizes[item],
        )
        in_bounds = start + size <= words.offsets[row + 1]
        start, item, distance, row, size = (
            column[in_bounds] for column in (start, item, distance, row, size)
        )
        similarity = np.zeros(len(start))
        for batch in slice_by_size(size, COMPARISON_BATCH_SIZE):
            windows = RaggedArray(
                words.values[concat_ranges(start[batch], size[batch])],
                sizes_to_offsets(size[batch]),
            )
            similarity[batch] = self.similarity(windows, self.words.take(item[batch]))

        matches = np.flatnonzero(similarity >= self.criteria.min_similarity)
        matches = matches[
            np.lexsort(
                (start[matches], -similarity[matches], item[matches], row[matches])
            )
        ]
        best_matches = matches[run_offsets(row[matches], item[matches])[:-1]]
        span_start, span_end = np.clip(
            [start, start + size] - words.offsets[row] - pad_widths[row],
            0,
            unpadded.sizes[row],
        )
        columns = {
            "start": span_start,
            "words": span_end - span_start,
            "distance": distance,
            "similarity": similarity,
        }
        records = (
            pa.record_batch({"item_id": self.ids.take(item), **columns})
            .take(best_matches)
            .to_struct_array()
        )
        return pa.ListArray.from_arrays(
            np.searchsorted(row[best_matches], np.arange(len(words) + 1)), records
        )


def with_leaks(
    docs: DataFrame,
    benchmark: DataFrame,
    criteria: LeakCriteria = LeakCriteria(),
    pass_bytes: int = 32_000_000,
) -> DataFrame:
    """Add a ``leaks`` column listing the ``benchmark`` items (``item_id``, ``text``) found anywhere in ``text``.

    Each leak has the item ID, the window's start and length in words, the Hamming distance and the similarity. Case
    and punctuation are ignored. If an item is truncated by the start or end of a text, the missing words count as
    mismatches. Rows are processed independently and the row count is preserved. Null or empty texts have no leaks, and
    an existing ``leaks`` column is replaced. Benchmark items are deduplicated. If the estimated index size exceeds
    ``pass_bytes``, the documents are scanned in multiple passes, with the same result.
    """
    items = benchmark.select(
        F.col("item_id").cast("long"), F.col("text").cast("string")
    ).dropna(subset="text")
    items = stored(_assign_passes(items.distinct(), pass_bytes))
    weights = _compute_word_weights(items)
    pass_ids = sorted(row["pass"] for row in items.select("pass").distinct().collect())

    result = docs.withColumn("leaks", F.array().cast(LEAKS_SCHEMA))
    for pass_id in pass_ids:
        index = BenchmarkIndex(
            items.where(F.col("pass") == pass_id).toArrow(), weights, criteria
        )
        pass_leaks = map_texts(index.leaks, LEAKS_SCHEMA, "text")
        result = result.withColumn("leaks", F.sort_array(F.concat("leaks", pass_leaks)))
        result = result if pass_id == pass_ids[-1] else stored(result)
    return result


def _assign_passes(items: DataFrame, pass_bytes: int) -> DataFrame:
    with_sizes = items.withColumn(
        "size", F.octet_length("text").cast("long") * INDEX_BYTES_PER_BYTE + ITEM_BYTES
    )
    with_offsets = with_running_totals(
        with_sizes,
        [],
        F.pmod(F.xxhash64("item_id", "text"), 1024),
        ["item_id", "text"],
        ["size"],
    )
    return with_offsets.selectExpr(
        "item_id", "text", f"size_before DIV {int(pass_bytes)} AS pass"
    )


def _compute_word_weights(items: DataFrame) -> WordWeights:
    def hash_distinct_words(texts: pa.Array) -> pa.Array:
        words = split_alphanumeric(texts).hashes().distinct()
        return RaggedArray(words.values.view(np.int64), words.offsets).to_lists()

    grouped_by_word = items.select(
        F.explode(map_texts(hash_distinct_words, "array<long>", "text")).alias("word")
    ).groupBy("word")
    num_items = items.count()
    rare_weight = min(MAX_WEIGHT, num_items.bit_length())
    word_weights = grouped_by_word.agg(
        F.length(F.bin(F.expr(f"{num_items} DIV count(*)"))).alias("weight")
    )
    common = (
        word_weights.where(F.col("weight") < rare_weight)
        .orderBy("weight", "word")
        .limit(MAX_WEIGHTED_WORDS)
        .toArrow()
    )
    return WordWeights(
        pd.Index(common["word"].to_numpy().view(np.uint64)),
        common["weight"].to_numpy(),
        rare_weight,
    )
