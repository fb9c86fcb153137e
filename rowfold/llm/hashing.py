"""Helpers for tasks that work on texts with numpy.

Texts reach Python as UTF-8 bytes. Words are runs of anything but ASCII white space, and on bytes
`lower()` changes only A to Z.
"""

from collections.abc import Iterable, Iterator, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

# The column `text` as it is sent to Python.
TEXT_AS_BINARY = "CAST(nvl(text, '') AS BINARY) AS text"

# Odd multipliers of the SplitMix64 generator.
_GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)
_MIX_MULTIPLIERS = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)


def get_doc_id_type(docs: DataFrame) -> str:
    """The type of `doc_id`, for the schema of a task that hands it through."""
    return docs.schema["doc_id"].dataType.simpleString()


def rebatch_by_size(
    batches: Iterable[pa.RecordBatch], size: int = 1 << 20
) -> Iterator[pa.RecordBatch]:
    """All rows, in batches with about `size` bytes of `text`, so working arrays stay small."""
    for batch in batches:
        lengths = pc.binary_length(batch["text"]).fill_null(0).to_numpy()
        chunk = (np.cumsum(lengths, dtype=np.int64) - lengths) // size
        starts = np.flatnonzero(np.diff(chunk, prepend=-1))
        for start, end in pairwise([*starts, len(batch)]):
            yield batch.slice(start, end - start)


def find_true_runs(flags: np.ndarray) -> np.ndarray:
    """The start and exclusive end of each run of true flags."""
    return np.flatnonzero(np.diff(flags, prepend=False, append=False)).reshape(-1, 2)


def expand_ranges(
    starts: np.ndarray, ends: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Every integer from each start up to its end, and the number of the range that it is in."""
    lengths = ends - starts
    owner = np.repeat(np.arange(len(lengths)), lengths)
    return np.arange(len(owner)) + (ends - np.cumsum(lengths))[owner], owner


def word_spans(text: bytes) -> np.ndarray:
    """The first byte of each word, and the byte after it."""
    codes = np.frombuffer(text, np.uint8)
    return find_true_runs(
        (codes != ord(" ")) & ((codes < ord("\t")) | (codes > ord("\r")))
    )


def hash_words(texts: Sequence[bytes]) -> list[np.ndarray]:
    """For each text, a 64-bit hash of each of its words.

    All texts are worked on at once. A word is read eight bytes at a time, and each piece is hashed
    with its distance from the word's end, so no word ever becomes a Python object.
    """
    joined = b" ".join([*texts, b" " * 8])
    starts, ends = word_spans(joined).T
    eight_bytes = np.ndarray(len(joined) - 7, "<u8", joined, strides=1)

    def hash_pieces(at: np.ndarray, word_ends: np.ndarray) -> np.ndarray:
        left = (word_ends - at).view(np.uint64)
        return rehash(
            (eight_bytes[at] << (64 - 8 * np.minimum(left, 8))) + left * _GOLDEN_GAMMA,
            0,
        )

    hashes = hash_pieces(starts, ends)
    longer = np.flatnonzero(ends - starts > 8)
    piece, owner = expand_ranges(np.int64(1), (ends[longer] - starts[longer] + 7) // 8)
    word = longer[owner]
    np.add.at(hashes, word, hash_pieces(starts[word] + 8 * piece, ends[word]))
    bounds = np.searchsorted(starts, np.cumsum([0, *(len(text) + 1 for text in texts)]))
    return [hashes[start:end] for start, end in pairwise(bounds.tolist())]


def rehash(values: np.ndarray, salt: int) -> np.ndarray:
    """A permutation of the 64-bit values that looks independent for each salt."""
    mixed = values + np.uint64(salt * int(_GOLDEN_GAMMA) % 2**64)
    for multiplier in _MIX_MULTIPLIERS:
        mixed ^= mixed >> np.uint64(31)
        mixed *= multiplier
    return mixed


def hash_ngrams(hashes: np.ndarray, length: int) -> np.ndarray:
    """A hash of each run of `length` neighbouring hashes; none if there are fewer."""
    count = max(len(hashes) - length + 1, 0)
    runs = hashes[:count] * _GOLDEN_GAMMA
    for offset in range(1, length):
        runs += hashes[offset : offset + count]
        runs *= _GOLDEN_GAMMA
    return runs


def digest_ranges(
    hashes: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> np.ndarray:
    """A signed 64-bit digest of the well-mixed hashes in each range, whatever its length.

    Sums of prefix sums weigh each hash by its place in the range, so that order counts.
    """
    sums = np.zeros(len(hashes) + 1, np.int64)
    np.cumsum(hashes.view(np.int64), out=sums[1:])
    weighted = np.cumsum(sums)
    return weighted[ends] - weighted[starts] - (ends - starts) * sums[starts]
