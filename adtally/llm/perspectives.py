"""Convert multi-speaker conversations into chat training examples, one from each speaker's perspective.

In a speaker's example, their own turns get the assistant role and everyone else is a named user. Loss is computed
only on the speaker's own content and the end token of each of their turns.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from adtally.llm.batches import iter_text_slices
from adtally.llm.ragged import RaggedArray, sizes_to_offsets
from adtally.llm.tokenizing import BpeEncoder
from adtally.operators.running import with_running_totals
from adtally.workspace import stored

START, END = "<|im_start|>", "<|im_end|>"
SYSTEM, UNKNOWN_SPEAKER = "system", "unknown"

# Turn numbers per bucket when computing a conversation's running turn count.
TURNS_PER_BUCKET = 65_536

ENCODE_BATCH_BYTES = 2_000_000
TOKENS_SCHEMA = "struct<input_ids: array<int>, loss_mask: array<boolean>>"


def build_perspective_examples(
    turns: DataFrame, speaker_col: str = "role", max_turns: int = 512
) -> DataFrame:
    """Build one example per conversation and participant from ``conv_id``, ``turn``, ``speaker_col`` and ``text``.

    An example has its ``perspective``, the ``messages`` (role, name, content), the rendered ``text``, and the
    ``loss_spans`` (start, end) of the characters to train on. The ``system`` speaker keeps that role and gets no
    example. Special tokens inside a turn or a name are escaped to prevent speaker impersonation.

    Turns are ordered by number, nulls last, then by speaker and text. Rows are deduplicated on all four columns.
    A null speaker becomes ``unknown``, a null text becomes empty, and rows with a null id form one conversation. Other
    columns are ignored. A conversation longer than ``max_turns`` is never collected whole: it is split into parts of
    about that many turns, numbered by ``part``, and each part has one example per participant in it.
    """
    normalized_turns = turns.select(
        "conv_id",
        F.coalesce(F.col("turn").cast("long"), F.lit(2**63 - 1)).alias("turn"),
        F.coalesce(F.col(speaker_col).cast("string"), F.lit(UNKNOWN_SPEAKER)).alias(
            "speaker"
        ),
        F.coalesce(
            _escape_special_tokens(F.col("text").cast("string")), F.lit("")
        ).alias("content"),
    )
    conversations = _with_conversation_parts(normalized_turns, max_turns).groupBy(
        "conv_id", "part"
    )
    conversations = conversations.agg(
        F.sort_array(F.collect_set(F.struct("turn", "speaker", "content"))).alias(
            "turns"
        )
    )
    participants = F.array_remove(F.array_distinct("turns.speaker"), SYSTEM)
    return (
        conversations.withColumn("perspective", F.explode(participants))
        .select(
            "conv_id",
            "part",
            "perspective",
            F.transform("turns", _to_message).alias("messages"),
        )
        .withColumn("text", F.array_join(F.transform("messages", _render_message), ""))
        .withColumn("loss_spans", _compute_loss_spans(F.col("messages")))
    )


def with_token_masks(
    examples: DataFrame, encoder: BpeEncoder | None = None
) -> DataFrame:
    """Add the ``input_ids`` of each rendered ``text`` and a ``loss_mask`` over them.

    The start and end tokens get the first two ids after the vocabulary. Headers and contents are encoded separately,
    so no token crosses a mask boundary.
    """
    encode = partial(_encode, encoder or BpeEncoder())

    def encode_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        return (
            encode(text_slice)
            for texts in batches
            for text_slice in iter_text_slices(texts, ENCODE_BATCH_BYTES)
        )

    tokens = F.arrow_udf(encode_batches, TOKENS_SCHEMA)(F.make_valid_utf8("text"))
    return examples.withColumns(
        {"input_ids": tokens["input_ids"], "loss_mask": tokens["loss_mask"]}
    )


def _escape_special_tokens(text: Column) -> Column:
    return F.regexp_replace(text, r"<\|(im_start|im_end)\|>", "< |$1| >")


def _with_conversation_parts(turns: DataFrame, max_turns: int) -> DataFrame:
    """Add ``part`` by numbering turns without shuffling their text, joining back only those past the first part.

    Rows sharing a turn number are distributed over its positions by hash, so ties cannot skew a single part.
    """
    turns = turns.withColumn("tie", F.xxhash64("speaker", "content"))
    turn_counts = turns.groupBy("conv_id", "turn").agg(
        F.count_distinct("tie").alias("rows")
    )
    with_totals = with_running_totals(
        turn_counts,
        ["conv_id"],
        F.floor(F.col("turn") / TURNS_PER_BUCKET),
        ["turn"],
        ["rows"],
    )
    overflow_turns = with_totals.where(F.col("rows_before") + F.col("rows") > max_turns)
    overflow_turns = stored(
        overflow_turns.select(
            F.struct("conv_id", "turn").alias("number"), "rows_before", "rows"
        )
    )
    part = F.expr(f"nvl((rows_before + pmod(tie, rows)) DIV {int(max_turns)}, 0)")
    return (
        turns.withColumn("number", F.struct("conv_id", "turn"))
        .join(overflow_turns, "number", "left")
        .withColumn("part", part)
    )


def _to_message(turn: Column) -> Column:
    speaker = turn["speaker"]
    role = (
        F.when(speaker == F.col("perspective"), "assistant")
        .when(speaker == SYSTEM, SYSTEM)
        .otherwise("user")
    )
    return F.struct(
        role.alias("role"),
        F.when(role == "user", speaker).alias("name"),
        turn["content"].alias("content"),
    )


def _render_header(message: Column) -> Column:
    name = F.regexp_replace(_escape_special_tokens(message["name"]), r"\s", "_")
    return F.concat(
        F.lit(START), F.concat_ws(" name=", message["role"], name), F.lit("\n")
    )


def _render_message(message: Column) -> Column:
    return F.concat(_render_header(message), message["content"], F.lit(f"{END}\n"))


def _compute_loss_spans(messages: Column) -> Column:
    def accumulate_spans(acc: Column, message: Column) -> Column:
        start = acc["length"] + F.length(_render_header(message))
        end = start + F.length(message["content"]) + len(END)
        extended_spans = F.array_append(
            acc["spans"], F.struct(start.alias("start"), end.alias("end"))
        )
        spans = F.when(message["role"] == "assistant", extended_spans).otherwise(
            acc["spans"]
        )
        return F.struct((end + 1).alias("length"), spans.alias("spans"))

    initial_state = F.expr(
        "named_struct('length', 0, 'spans', CAST(array() AS array<struct<start: int, `end`: int>>))"
    )
    return F.aggregate(
        messages, initial_state, accumulate_spans, lambda acc: acc["spans"]
    )


def _encode(encoder: BpeEncoder, texts: pa.Array) -> pa.Array:
    """Return token ids and loss masks, encoding each message as start token, header, newline, content, end token, newline."""
    messages = pc.list_slice(pc.split_pattern(texts, START), 1)
    header_content_pairs = pc.split_pattern(
        pc.utf8_slice_codeunits(messages.flatten(), 0, -len(END) - 1),
        "\n",
        max_splits=1,
    )
    headers = pc.list_element(header_content_pairs, 0)
    contents = pc.list_element(header_content_pairs, 1)
    (newline_id,), num_messages = encoder.encode(pa.array(["\n"]))[0], len(headers)
    delimiters = RaggedArray(
        np.array([encoder.size, newline_id, encoder.size + 1]), np.arange(4)
    )

    header_indices = 3 + np.arange(num_messages)
    part_indices = np.stack(
        np.broadcast_arrays(0, header_indices, 1, header_indices + num_messages, 2, 1),
        axis=1,
    )
    parts = RaggedArray.stack(
        [delimiters, encoder.encode(headers), encoder.encode(contents)]
    ).take(part_indices.ravel())
    part_loss_mask = np.outer(
        pc.equal(headers, "assistant"), [False, False, False, True, True, False]
    )
    text_offsets = parts.offsets[
        part_indices.shape[1] * sizes_to_offsets(messages.value_lengths().to_numpy())
    ]
    columns = parts.values.astype(np.int32), np.repeat(
        part_loss_mask.ravel(), parts.sizes
    )
    return pa.StructArray.from_arrays(
        [RaggedArray(c, text_offsets).to_lists() for c in columns],
        ["input_ids", "loss_mask"],
    )
