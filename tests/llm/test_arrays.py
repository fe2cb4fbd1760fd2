"""Test integer shingle IDs against reference sets of word tuples."""

import random

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from kerbwatch.llm.arrays import exact_shingles
from kerbwatch.llm.near_duplicates import TensoredMinHash

BYTE_FRAGMENTS = [b"a", b"A", b"b", b"a ", b"b ", b" ", b"\n", b"\0", b"\xff"]
TEXTS = st.lists(st.sampled_from(BYTE_FRAGMENTS), max_size=30).map(b"".join)


def get_word_shingles(text: bytes, width: int) -> set:
    words = [word for word in text.split(b" ") if word]
    return set(zip(*(words[offset:] for offset in range(width))))


def assert_same_overlaps(texts: list[bytes], width: int) -> None:
    actual = [ids.tolist() for ids in exact_shingles(texts, width)]
    expected = [get_word_shingles(text, width) for text in texts]
    assert all(ids == sorted(set(ids)) for ids in actual)
    overlaps = [len(set(left) & set(right)) for left in actual for right in actual]
    assert overlaps == [len(left & right) for left in expected for right in expected]


@settings(deadline=None, max_examples=300)
@given(st.lists(TEXTS, min_size=1, max_size=4), st.integers(1, 5))
def test_shingle_ids_match_iff_words_match(texts, width):
    assert_same_overlaps(texts, width)


@pytest.mark.parametrize("width", [5, 13])
def test_handles_shingle_space_larger_than_64_bits(width):
    words = [
        b"%d" % number for number in random.Random(1).choices(range(30_000), k=40_000)
    ]
    assert_same_overlaps([b" ".join(words[:30_000]), b" ".join(words[20_000:])], width)


@settings(deadline=None, max_examples=300)
@given(TEXTS, TEXTS, TEXTS)
def test_is_link_applies_jaccard_threshold_to_short_and_blank_texts(
    prefix, left_suffix, right_suffix
):
    def get_shingles(text: bytes) -> set:
        words = text.lower().split()
        return get_word_shingles(b" ".join(words), min(3, len(words)))

    left = get_shingles(prefix + left_suffix)
    right = get_shingles(prefix + right_suffix)
    expected = bool(left) and 2 * len(left & right) >= len(left | right)
    minhash = TensoredMinHash(shingle_words=3, similarity=0.5)
    assert minhash.is_link(prefix + left_suffix, prefix + right_suffix) == expected
