"""Convert batches of texts to token ids, caching the encoding of each distinct word."""

from __future__ import annotations

import json
import os
from functools import cached_property
from itertools import chain
from pathlib import Path

import numpy as np
import pandas as pd
import pyarrow as pa
from tokenizers import Tokenizer

from adtally.llm.ragged import RaggedArray, sizes_to_offsets
from adtally.llm.words import SPACE, WordSpans

DEFAULT_TOKENIZER = "byte_bpe_50k.json"

# A task clears its encoding cache once it exceeds this many words or token ids.
REMEMBERED_WORDS = 1_500_000
MAX_CACHED_IDS = 8_000_000

# Maximum number of uncached words concatenated into one tokenizer call.
WORDS_PER_CALL = 256


class BpeEncoder:
    """Caching encoder for a byte-level BPE ``tokenizers`` file, by default the one in ``$TOKENIZER_DIR``.

    The file is read on the driver and serialized with the tasks. This kind of tokenizer never merges a word with the
    next word or with its punctuation, so texts are split at those boundaries and only uncached pieces are encoded.
    The ids are identical to those from encoding the whole text. Special token strings are treated as ordinary text.
    """

    def __init__(self, path: str | None = None):
        self.definition = Path(
            path or Path(os.environ["TOKENIZER_DIR"], DEFAULT_TOKENIZER)
        ).read_text(encoding="utf-8")
        config = json.loads(self.definition)
        pre_tokenizer = config["pre_tokenizer"] or {}
        splits_words = pre_tokenizer.get("type") == "ByteLevel" and pre_tokenizer.get(
            "use_regex", True
        )
        if (
            config["normalizer"]
            or not splits_words
            or pre_tokenizer["add_prefix_space"]
        ):
            raise ValueError(
                "the tokenizer must be a byte-level BPE that neither normalizes nor adds a prefix space"
            )
        self.size = 1 + max(
            chain(
                config["model"]["vocab"].values(),
                (t["id"] for t in config["added_tokens"]),
            )
        )
        self._forget()

    def __getstate__(self) -> tuple[str, int]:
        return self.definition, self.size

    def __setstate__(self, state: tuple[str, int]) -> None:
        self.definition, self.size = state
        self._forget()

    def _forget(self) -> None:
        self.known = pd.Index([], np.uint64)
        self.known_ids = RaggedArray(np.zeros(0, np.uint32), np.zeros(1, np.int64))

    @cached_property
    def tokenizer(self) -> Tokenizer:
        """The tokenizer, single-threaded by default because Spark already runs one task per core."""
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        tokenizer = Tokenizer.from_str(self.definition)
        tokenizer.encode_special_tokens = True
        tokenizer.no_padding()
        tokenizer.no_truncation()
        return tokenizer

    @cached_property
    def token_bytes(self) -> np.ndarray:
        """The byte length of each token, indexed by token id."""
        return np.array(
            [
                len(self.tokenizer.id_to_token(token_id) or "")
                for token_id in range(self.size)
            ]
        )

    def encode(self, texts: pa.Array) -> RaggedArray:
        """Return the token ids of each text, which must be valid UTF-8. A null text yields no ids."""
        if (
            len(self.known) > REMEMBERED_WORDS
            or len(self.known_ids.values) > MAX_CACHED_IDS
        ):
            self._forget()
        data = RaggedArray.of_bytes(texts)
        whitespace_splits, punctuation_splits = _find_safe_split_points(data)
        split_mask = whitespace_splits | punctuation_splits
        split_mask[data.offsets] = True
        pieces = RaggedArray(data.values, np.flatnonzero(split_mask))

        text_offsets = np.searchsorted(pieces.offsets, data.offsets)
        hashes = (
            WordSpans(
                data.values.tobytes(), pieces.offsets[:-1], pieces.sizes, text_offsets
            )
            .hashes()
            .values
        )
        cache_indices = self.known.get_indexer(hashes)
        cache_misses = np.flatnonzero(cache_indices < 0)
        new_hashes, first_indices, codes = np.unique(
            hashes[cache_misses], return_index=True, return_inverse=True
        )
        cache_indices[cache_misses] = len(self.known) + codes
        if len(new_hashes):
            new_ids = self._encode_pieces(
                pieces.take(cache_misses[first_indices]),
                whitespace_splits[pieces.offsets[cache_misses[first_indices]]],
            )
            self.known, self.known_ids = self.known.append(
                pd.Index(new_hashes)
            ), RaggedArray.stack([self.known_ids, new_ids])
        ids = self.known_ids.take(cache_indices)
        return RaggedArray(ids.values, ids.offsets[text_offsets])

    def _encode_pieces(
        self, pieces: RaggedArray, can_concat: np.ndarray
    ) -> RaggedArray:
        """Append whitespace-prefixed pieces to the preceding ones, encode, then split the ids by byte offset."""
        is_chunk_start = ~can_concat | (np.arange(len(pieces)) % WORDS_PER_CALL == 0)
        chunks = (
            RaggedArray(pieces.values, pieces.offsets[np.append(is_chunk_start, True)])
            .to_binary()
            .cast(pa.string())
        )
        encoded = (
            self.tokenizer.encode_batch_fast([chunk], add_special_tokens=False)
            for chunk in chunks.to_pylist()
        )
        ids = np.fromiter(
            chain.from_iterable(encoding.ids for (encoding,) in encoded), np.uint32
        )
        return RaggedArray(
            ids,
            np.searchsorted(sizes_to_offsets(self.token_bytes[ids]), pieces.offsets),
        )


def _find_safe_split_points(texts: RaggedArray) -> tuple[np.ndarray, np.ndarray]:
    """Return masks for a space or newline just before a visible character, and ASCII punctuation after an ASCII letter.

    Non-ASCII whitespace starts with the byte C2, E1, E2 or E3, so those bytes do not count as visible.
    """
    current_bytes = texts.values[:-1]
    next_bytes = texts.values[1:]
    whitespace_splits, punctuation_splits = np.zeros((2, len(texts.values) + 1), bool)
    is_visible = (
        (next_bytes > SPACE) & (next_bytes != 0xC2) & ~_between(next_bytes, 0xE1, 0xE3)
    )
    whitespace_splits[:-2] = (
        (current_bytes == SPACE) | (current_bytes == ord("\n"))
    ) & is_visible
    whitespace_splits[texts.offsets - 1] = False
    is_punctuation = _between(next_bytes, *b"!/") | _between(next_bytes, *b":@")
    punctuation_splits[1:-1] = _between(current_bytes | 0x20, *b"az") & is_punctuation
    return whitespace_splits, punctuation_splits


def _between(values: np.ndarray, low: int, high: int) -> np.ndarray:
    return (values >= low) & (values <= high)
