"""Test the vectorized hashing and batching helpers against pure Python."""

import numpy as np
import pyarrow as pa
from hypothesis import given
from hypothesis import strategies as st

from rowfold.llm.hashing import digest_ranges, hash_words, rebatch_by_size, rehash

BYTE_FRAGMENTS = st.sampled_from(
    [b"a", b"b", b"\0", b"\xff", b"abcdefgh", b" ", b"\t", b"\r", b"\x1c"]
)


def assert_one_to_one(keys, hashes):
    assert (
        len(set(keys)) == len(set(hashes)) == len(set(zip(keys, hashes, strict=True)))
    )


@given(st.lists(st.lists(BYTE_FRAGMENTS, max_size=60).map(b"".join), max_size=5))
def test_hashes_match_iff_words_are_equal(texts):
    hashes = hash_words(texts)
    assert list(map(len, hashes)) == [len(text.split()) for text in texts]
    assert_one_to_one(
        b" ".join(texts).split(),
        [value for word_hashes in hashes for value in word_hashes],
    )


@given(st.lists(st.integers(0, 50), min_size=1, max_size=12, unique=True))
def test_digests_match_iff_ranges_are_equal(tokens):
    tokens += tokens[::-1][1:2] + tokens
    starts = np.arange(len(tokens) - 1)
    digests = digest_ranges(rehash(np.array(tokens, np.uint64), 1), starts, starts + 2)
    assert_one_to_one(
        [tuple(tokens[start : start + 2]) for start in starts], digests.tolist()
    )


def test_rebatch_preserves_rows_and_splits_after_long_text():
    batch = pa.record_batch({"text": [b"ab", None, b"long" * 9, b"", b"c"]})
    chunks = rebatch_by_size([batch.slice(0, 0), batch], size=10)
    assert [len(chunk) for chunk in chunks] == [3, 2]
