"""Pack documents into training windows that all have the same source mixture.

Each source is a queue of tokens. Deficit round-robin (Shreedhar and Varghese, SIGCOMM 1995) fills one window per
round: every queue is credited its share of the window, contributes as many whole tokens as that credit covers, and
carries the remainder, its deficit, over to the next window.

Windows are scheduled in segments (the ``stretch`` column), each in its own task. The tokens consumed from each queue
before a segment, and therefore its starting deficit, can be derived from the queue sizes alone. Scheduling thus needs
only document lengths, and token ids are shuffled just once, to be split into pieces.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from adtally.llm.batches import slice_by_size, iter_text_slices
from adtally.llm.ragged import RaggedArray, sizes_to_offsets, concat_ranges, run_offsets
from adtally.llm.tables import compute_num_tasks, count_text_bytes
from adtally.llm.tokenizing import BpeEncoder
from adtally.operators.running import with_running_totals
from adtally.workspace import stored

# Bytes of text per tokenization task and per encode call. A task gets faster the more words it has seen.
TASK_BYTES = 80_000_000
ENCODE_BATCH_BYTES = 2_000_000

# Windows scheduled per task, and tokens per task when sorting a queue's documents.
WINDOWS_PER_SEGMENT = 256
TOKENS_PER_BATCH = 250_000

SPLITS_SCHEMA = (
    "array<struct<start: long, length: long, sequence_id: long, offset: long>>"
)
PIECE_SCHEMA = "doc_id long, source string, doc_tokens long, start long, length long, sequence_id long, offset long, ids binary"


class SourceMixture(NamedTuple):
    """Token counts and weights of the source queues, in the order they are exhausted."""

    sizes: np.ndarray
    weights: np.ndarray
    window: int

    def given(self, window_counts: np.ndarray, whole: bool) -> np.ndarray:
        """Return each queue's cumulative token allocation after each window count, rounded to integers if ``whole``.

        An exhausted queue's share is redistributed to the others. Both exact and rounded totals are non-decreasing.
        """
        remaining = np.minimum(window_counts * self.window, self.sizes.sum()).astype(
            np.float64
        )
        allocations = np.empty((len(window_counts), len(self.sizes)))
        for queue, size in enumerate(self.sizes):
            quota = remaining * (self.weights[queue] / self.weights[queue:].sum())
            min_tokens = remaining - self.sizes[queue + 1 :].sum()
            allocations[:, queue] = np.clip(
                np.floor(quota + 0.5) if whole else quota, min_tokens, size
            )
            remaining = remaining - allocations[:, queue]
        return allocations.astype(np.int64) if whole else allocations

    def stretch_of(self, queues: np.ndarray, positions: np.ndarray) -> np.ndarray:
        """Find the segment containing the token at each queue position, using binary search."""
        segments = np.zeros(len(positions), np.int64)
        for bit in reversed(
            range(
                int(
                    self.sizes.sum() // (self.window * WINDOWS_PER_SEGMENT)
                ).bit_length()
            )
        ):
            candidates = segments | 1 << bit
            tokens_before = self.given(candidates * WINDOWS_PER_SEGMENT, whole=True)[
                np.arange(len(positions)), queues
            ]
            segments = np.where(tokens_before <= positions, candidates, segments)
        return segments

    def round_robin(self, segment: int) -> tuple[np.ndarray, np.ndarray]:
        """Return each queue's position at the start of the segment and its token count in each of the segment's windows."""
        window_counts = segment * WINDOWS_PER_SEGMENT + np.arange(
            WINDOWS_PER_SEGMENT + 1
        )
        quotas, (queue_starts, queue_ends) = self.given(
            window_counts, whole=False
        ), self.given(window_counts[[0, -1]], whole=True)
        deficits = quotas[0] - queue_starts
        remaining = queue_ends - queue_starts
        shares = np.zeros((WINDOWS_PER_SEGMENT, len(self.sizes)), np.int64)
        for share, quantum in zip(shares, np.diff(quotas, axis=0)):
            deficits += quantum
            share[:] = np.clip(deficits, 0, remaining)
            # Rounding can underfill or overfill the window. Adjust the queues with the largest or smallest deficits, respectively.
            while shortfall := min(self.window, remaining.sum()) - share.sum():
                eligible = np.flatnonzero(
                    share < remaining if shortfall > 0 else share > 0
                )
                priority = (deficits - share)[eligible] * np.sign(shortfall)
                share[
                    eligible[np.argsort(-priority, kind="stable")[: abs(shortfall)]]
                ] += np.sign(shortfall)
            deficits -= share
            remaining -= share
        return queue_starts, shares


def pack_documents(
    docs: DataFrame,
    encoder: BpeEncoder | None = None,
    window: int = 2048,
    weights: Mapping[str, float] | None = None,
    end_id: int = 1,
    max_queues: int = 64,
) -> DataFrame:
    """Split rows of ``doc_id``, ``source`` and ``text`` into pieces that fill windows; only the last window may be short.

    Each document is tokenized and terminated with ``end_id``, so a null or empty text is one token. Each token is in
    exactly one piece, and every row is packed, even if its id is null or duplicated. A piece has its document's
    ``doc_id``, ``source`` and ``doc_tokens``, its ``start`` in the document and ``length``, its ``sequence_id`` and
    ``offset`` in that sequence, and its ``ids`` as little-endian unsigned 32-bit integers. Other columns are ignored.

    By default every window matches the corpus's source proportions, and the ``max_queues`` largest sources each get a
    queue. With ``weights``, the named sources get the queues instead and fill their part of a window in those
    proportions until exhausted. All other sources, including null, share one extra queue that keeps its corpus share.
    Queues are ordered by document hash, so the result does not depend on how the input is partitioned.
    """
    if window < 1 or any(weight <= 0 for weight in (weights or {}).values()):
        raise ValueError("the window and all weights must be positive")
    encoder = encoder or BpeEncoder()
    id_dtype = "<u2" if max(encoder.size - 1, end_id) < 2**16 else "<u4"
    texts = docs.select(
        F.col("doc_id").cast("long"),
        F.col("source").cast("string"),
        F.make_valid_utf8("text"),
    )
    texts = texts.toDF("doc_id", "source", "text")
    tokenized = texts.coalesce(
        compute_num_tasks(texts, count_text_bytes(docs), TASK_BYTES)
    ).mapInArrow(
        partial(_tokenize, encoder, end_id, id_dtype),
        "doc_id long, source string, doc_tokens long, ids binary",
    )
    keyed = tokenized.withColumns(
        {"draw": F.xxhash64("doc_id", "ids"), "row": F.monotonically_increasing_id()}
    )
    tokenized = stored(keyed)

    sources, mixture = _build_mixture(tokenized, window, weights, max_queues)
    splits = _assign_segments(tokenized, sources, mixture).groupBy("stretch")
    splits = splits.applyInArrow(
        lambda segment_docs: _plan_splits(mixture, segment_docs),
        f"row long, cuts {SPLITS_SCHEMA}",
    )
    return (
        tokenized.drop("draw")
        .join(splits, "row")
        .mapInArrow(partial(_split_documents, id_dtype), PIECE_SCHEMA)
    )


def assemble_sequences(
    pieces: DataFrame, window: int = 2048, pad_id: int = 0
) -> DataFrame:
    """Return one row per sequence with ``n_tokens``, ``ids`` and the ``offsets`` at which attention should reset.

    A short sequence is padded to ``window``, unless its length is a power of two.
    """
    sequences = pieces.groupBy("sequence_id").agg(
        F.sum("length").alias("n_tokens"),
        F.sort_array(F.collect_list(F.struct("offset", "ids"))).alias("pieces"),
    )
    ids = F.aggregate("pieces.ids", F.lit(b""), lambda acc, piece: F.concat(acc, piece))
    padded = F.rpad(ids, 4 * window, F.lit(pad_id.to_bytes(4, "little")))
    ids = F.when(F.bit_count("n_tokens") == 1, ids).otherwise(padded)
    return sequences.select(
        "sequence_id",
        "n_tokens",
        ids.alias("ids"),
        F.col("pieces.offset").alias("offsets"),
    )


def _tokenize(
    encoder: BpeEncoder, end_id: int, kind: str, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        row_offset = 0
        for texts in iter_text_slices(batch["text"], ENCODE_BATCH_BYTES):
            ids = encoder.encode(texts)
            ids = RaggedArray(
                np.insert(ids.values.astype(kind), ids.offsets[1:], end_id),
                sizes_to_offsets(ids.sizes + 1),
            )
            rows = batch.slice(row_offset, len(texts)).select(["doc_id", "source"])
            yield rows.append_column("doc_tokens", pa.array(ids.sizes)).append_column(
                "ids", ids.to_binary()
            )
            row_offset += len(texts)


def _build_mixture(
    tokenized: DataFrame,
    window: int,
    weights: Mapping[str, float] | None,
    max_queues: int,
) -> tuple[list[str | None], SourceMixture]:
    """Return each queue's source name (None for the catch-all queue) and the source mixture."""
    by_source = tokenized.groupBy("source").agg(F.sum("doc_tokens").alias("tokens"))
    if weights:
        selected_sources = by_source.where(F.col("source").isin(list(weights)))
    else:
        selected_sources = (
            by_source.dropna().orderBy(F.desc("tokens"), "source").limit(max_queues)
        )
    sizes = dict(sorted(selected_sources.collect()))
    scale = (
        sum(sizes.values()) / sum(weights[name] for name in sizes)
        if weights and sizes
        else 1
    )
    targets = {
        name: weights[name] * scale if weights else size for name, size in sizes.items()
    }
    if other_tokens := (tokenized.agg(F.sum("doc_tokens")).first()[0] or 0) - sum(
        sizes.values()
    ):
        sizes[None] = targets[None] = other_tokens
    sources = sorted(sizes, key=lambda name: (sizes[name] / targets[name], sizes[name]))
    return sources, SourceMixture(
        np.array([sizes[s] for s in sources], np.int64),
        np.array([targets[s] for s in sources]),
        window,
    )


def _assign_segments(
    tokenized: DataFrame, sources: list[str | None], mixture: SourceMixture
) -> DataFrame:
    """Return each document's ``queue`` and start position (``place``), with one row per segment it may overlap."""
    source_position = F.array_position(
        F.lit(sources).cast("array<string>"), F.col("source")
    )
    queue = (
        F.when(source_position > 0, source_position - 1)
        .otherwise(sources.index(None) if None in sources else 0)
        .cast("int")
    )
    with_queue = tokenized.select("row", "draw", "doc_tokens", queue.alias("queue"))
    num_buckets = F.lit((1 + mixture.sizes // TOKENS_PER_BATCH).tolist()).cast(
        "array<long>"
    )[F.col("queue")]
    with_totals = with_running_totals(
        with_queue,
        ["queue"],
        F.pmod("draw", num_buckets),
        ["draw", "row"],
        ["doc_tokens"],
    )

    def find_segments(queues: pa.Array, positions: pa.Array) -> pa.Array:
        return pa.array(mixture.stretch_of(queues.to_numpy(), positions.to_numpy()))

    segment_udf = F.arrow_udf(find_segments, "long")
    doc_start = F.col("doc_tokens_before")
    segments = F.sequence(
        segment_udf("queue", doc_start),
        segment_udf("queue", doc_start + F.col("doc_tokens") - 1),
    )
    return with_totals.select(
        "row",
        "queue",
        "doc_tokens",
        doc_start.alias("place"),
        F.explode(segments).alias("stretch"),
    )


def _plan_splits(mixture: SourceMixture, docs: pa.Table) -> pa.Table:
    """Split each queue at document and window boundaries, and return the splits grouped by document."""
    segment, docs = docs["stretch"][0].as_py(), docs.sort_by("place")
    row_ids, queues, positions = (
        docs[name].to_numpy() for name in ("row", "queue", "place")
    )
    queue_starts, shares = mixture.round_robin(segment)
    share_offsets = np.cumsum(shares, axis=1) - shares
    split_tables = []
    for queue in np.unique(queues):
        doc_starts, share_starts = positions[queues == queue], queue_starts[
            queue
        ] + sizes_to_offsets(shares[:, queue])
        boundaries = np.union1d(
            np.clip(doc_starts, share_starts[0], share_starts[-1]), share_starts
        )
        doc_idx, window_idx = (
            np.searchsorted(starts, boundaries[:-1], "right") - 1
            for starts in (doc_starts, share_starts)
        )
        splits = {
            "start": boundaries[:-1] - doc_starts[doc_idx],
            "length": np.diff(boundaries),
            "sequence_id": segment * WINDOWS_PER_SEGMENT + window_idx,
            "offset": share_offsets[window_idx, queue]
            + boundaries[:-1]
            - share_starts[window_idx],
        }
        doc_offsets = run_offsets(doc_idx)
        splits_by_doc = pa.ListArray.from_arrays(
            doc_offsets, pa.record_batch(splits).to_struct_array()
        )
        split_tables.append(
            pa.table(
                {
                    "row": row_ids[queues == queue][doc_idx[doc_offsets[:-1]]],
                    "cuts": splits_by_doc,
                }
            )
        )
    return pa.concat_tables(split_tables)


def _split_documents(
    kind: str, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for docs in (
            batch[row_slice]
            for row_slice in slice_by_size(
                batch["doc_tokens"].to_numpy(), TOKENS_PER_BATCH
            )
        ):
            ids = RaggedArray.of_bytes(docs["ids"])
            splits = pa.RecordBatch.from_struct_array(docs["cuts"].flatten())
            doc_idx = np.repeat(np.arange(len(docs)), docs["cuts"].value_lengths())
            lengths = splits["length"].to_numpy()
            starts = (
                ids.offsets[doc_idx] // np.dtype(kind).itemsize
                + splits["start"].to_numpy()
            )
            pieces = RaggedArray(
                ids.values.view(kind)[concat_ranges(starts, lengths)].astype("<u4"),
                sizes_to_offsets(lengths),
            )
            doc_metadata = docs.select(["doc_id", "source", "doc_tokens"]).take(doc_idx)
            column_names = [*doc_metadata.column_names, *splits.column_names, "ids"]
            yield pa.record_batch(
                [*doc_metadata.columns, *splits.columns, pieces.to_binary()],
                column_names,
            )
