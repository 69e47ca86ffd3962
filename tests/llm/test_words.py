"""Tests that the batch text helpers match pure-Python equivalents on arbitrary input."""

import pickle

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from adtally.llm import tokenizing
from adtally.llm.batches import map_texts, iter_sorted_groups, iter_text_slices
from adtally.llm.words import split_alphanumeric, hash_shingles, split_on_whitespace
from tests.llm.corpus import EDGE_CASE_TEXTS, generate_text, split_words

EDGE_CASE_FRAGMENTS = [
    *"aAsz09 \n\t\r\x0b\x1c\x00.,'@-é漢🔥\x85\xa0 　",
    "'ll",
    "longerthaneight",
    "<|endoftext|>",
]
TEXTS = st.lists(
    st.none()
    | st.lists(st.sampled_from(EDGE_CASE_FRAGMENTS), max_size=25).map("".join),
    max_size=6,
)
DETERMINISTIC_SETTINGS = settings(
    deadline=None, database=None, derandomize=True, max_examples=300
)


def assert_one_to_one(hashed, expected):
    assert hashed.sizes.tolist() == [len(row) for row in expected]
    hashes = hashed.values.tolist()
    originals = [item for row in expected for item in row]
    assert len(set(zip(hashes, originals))) == len(set(hashes)) == len(set(originals))


@DETERMINISTIC_SETTINGS
@given(TEXTS)
def test_words_and_shingles_map_one_to_one_to_hashes(texts):
    hashed = split_on_whitespace(pa.array(["cut off", *texts])[1:]).hashes()
    words = [split_words(text) for text in texts]
    assert_one_to_one(hashed, words)
    shingles = [
        [tuple(row[i : i + 3]) for i in range(max(len(row) - 2, bool(row)))]
        for row in words
    ]
    assert_one_to_one(hash_shingles(hashed, 3), shingles)
    assert hash_shingles(hashed, 3).distinct().sizes.tolist() == [
        len(set(row)) for row in shingles
    ]


def test_split_alphanumeric_ignores_unicode_case_and_punctuation():
    word_hashes = split_alphanumeric(
        pa.array(["“Été”—n°5, ПРИВЕТ!", "été n 5 привет"])
    ).hashes()
    assert word_hashes[0].tolist() == word_hashes[1].tolist()


def test_slices_preserve_texts_and_order():
    slices = list(iter_text_slices(pa.array(EDGE_CASE_TEXTS * 2), limit=40))
    assert (
        len(slices) > 2 and pa.concat_arrays(slices).to_pylist() == EDGE_CASE_TEXTS * 2
    )


def test_invalid_utf8_does_not_fail_job(spark):
    # The 0xFF byte is inserted deliberately to make the input invalid UTF-8.
    word_count_col = map_texts(
        lambda texts: pa.array(split_alphanumeric(texts).hashes().sizes), "long", "text"
    )
    assert (
        spark.sql("SELECT string(X'61FF62') AS text").select(word_count_col).first()[0]
        == 2
    )


def test_sorted_groups_can_span_batches():
    batches = [
        pa.record_batch({"key": pa.array(keys, pa.int64())})
        for keys in ([1, 2], [], [2], [2, 3])
    ]
    assert [sum(map(len, group)) for group in iter_sorted_groups(batches, "key")] == [
        1,
        3,
        1,
    ]


@pytest.fixture(scope="module")
def encoder():
    return tokenizing.BpeEncoder()


@pytest.fixture(scope="module")
def whole_text_ids(encoder):
    tokenizer = Tokenizer.from_str(encoder.definition)
    tokenizer.encode_special_tokens = True
    return lambda texts: [
        tokenizer.encode(text or "", add_special_tokens=False).ids for text in texts
    ]


@DETERMINISTIC_SETTINGS
@given(TEXTS)
def test_per_word_encoding_matches_whole_text_encoding(encoder, whole_text_ids, texts):
    token_ids = encoder.encode(pa.array(texts, pa.string()))
    assert token_ids.to_lists().to_pylist() == whole_text_ids(texts)


def test_cache_eviction_does_not_change_token_ids(encoder, whole_text_ids, monkeypatch):
    monkeypatch.setattr(tokenizing, "REMEMBERED_WORDS", 100)
    for texts in ([generate_text(0, 2000)], EDGE_CASE_TEXTS, [generate_text(1, 50)]):
        assert encoder.encode(pa.array(texts)).to_lists().to_pylist() == whole_text_ids(
            texts
        )
    assert len(encoder.known) < 100


def test_unpickled_encoder_starts_with_empty_cache(encoder, whole_text_ids):
    encoder.encode(pa.array(["used"]))
    unpickled = pickle.loads(pickle.dumps(encoder))
    texts = ["<|endoftext|>"]
    assert len(unpickled.known) == 0 and unpickled.encode(
        pa.array(texts)
    ).to_lists().to_pylist() == whole_text_ids(texts)


def test_rejects_tokenizer_incompatible_with_per_word_encoding(encoder, tmp_path):
    tokenizer = Tokenizer.from_str(encoder.definition)
    tokenizer.pre_tokenizer.add_prefix_space = True
    tokenizer.save(str(tmp_path / "other.json"))
    with pytest.raises(ValueError, match="byte-level"):
        tokenizing.BpeEncoder(str(tmp_path / "other.json"))
