"""Compact windows: all passages of a text, grouped by the token that determines their min-hash.

In the Cartesian tree of a text's token hashes, the root is the first token with the minimum hash,
and the ranges to its left and right are its subtrees. Every passage that contains a node and lies
within that node's subtree has the node's hash as its min-hash. Subtrees shorter than a passage are
never built, so n tokens yield about 2n / width windows instead of n passages (Feng and Deng, 2021).
"""

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from rowfold.llm.hashing import (
    TEXT_AS_BINARY,
    digest_ranges,
    hash_ngrams,
    hash_words,
    get_doc_id_type,
    rebatch_by_size,
    rehash,
    expand_ranges,
)

# A token's rank packs the high 32 bits of its hash above its position, so the minimum rank also
# identifies its token.
_POSITION_MASK = np.uint64(2**32 - 1)


def shingle_tokens(texts: Iterable[bytes], shingle_words: int) -> list[np.ndarray]:
    """Hash every shingle of `shingle_words` words in each text, after lowercasing ASCII letters."""
    return [
        hash_ngrams(words, shingle_words)
        for words in hash_words([t.lower() for t in texts])
    ]


def cartesian_nodes(hashes: np.ndarray, bounds: np.ndarray, width: int) -> np.ndarray:
    """Find the Cartesian tree nodes whose subtree has at least `width` tokens.

    The texts are concatenated: text i spans tokens `bounds[i]` up to `bounds[i + 1]`. Returns five
    rows: each node's text index, subtree start, own position, next tied position, and exclusive
    subtree end. The tied position defaults to the subtree end when there is no tie.

    All trees are built together, level by level. Tokens tied for a subtree's minimum hash form a
    chain of right children, which is built in one step, so repetitive texts take no longer.
    """
    ranks = (hashes & ~_POSITION_MASK) | np.arange(len(hashes), dtype=np.uint64)
    sorted_ranks = np.sort(ranks)
    padded_ranks = np.append(ranks, _POSITION_MASK)
    subtrees = np.column_stack([np.arange(len(bounds) - 1), bounds[:-1], bounds[1:]])
    levels = [np.empty((5, 0), np.int64)]
    while len(subtrees := subtrees[subtrees[:, 2] - subtrees[:, 1] >= width]):
        min_rank = np.minimum.reduceat(padded_ranks, subtrees[:, 1:].ravel())[::2]
        end_rank = (min_rank & ~_POSITION_MASK) | subtrees[:, 2].astype(np.uint64)
        tied_idx, subtree_idx = expand_ranges(
            *np.searchsorted(sorted_ranks, [min_rank, end_rank])
        )
        root = (sorted_ranks[tied_idx] & _POSITION_MASK).astype(np.int64)
        text_idx, low, high = subtrees[subtree_idx].T
        is_chain_start = np.diff(subtree_idx, prepend=-1) > 0
        is_chain_end = np.roll(is_chain_start, -1)
        low = np.where(is_chain_start, low, np.roll(root, 1) + 1)
        next_tie = np.where(is_chain_end, high, np.roll(root, -1))
        levels.append(
            np.stack([text_idx, low, root, next_tie, high])[:, high - low >= width]
        )
        right_end = np.where(is_chain_end, high, root + 1)
        subtrees = np.column_stack(
            [text_idx, low, root, text_idx, root + 1, right_end]
        ).reshape(-1, 3)
    return np.hstack(levels)


def compact_windows(
    docs: DataFrame, shingle_words: int, width: int, num_hashes: int
) -> DataFrame:
    """Build windows over all passages of `width` shingles, for each of `num_hashes` hash functions.

    In document `doc_id`, the passages starting at words `first` to `last` share `min_hash` under
    hash function `hash_no`, taken from the shingle at `pivot`. `content` is a digest of these
    passages; `before` and `after` are digests of the half passage on each side of the pivot.

    A window is `tied` if any of its passages contains the pivot shingle twice. Adjacent windows in
    which all passages do are merged; otherwise a repetitive text would produce one window per word.

    Texts are processed in chunks. `recurs` flags windows that share a min-hash with another window
    in the same chunk, and `leads` flags one representative window per chunk and min-hash.
    """

    def build_windows(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in rebatch_by_size(batches):
            shingles = shingle_tokens(chunk["text"].to_pylist(), shingle_words)
            bounds = np.cumsum([0, *map(len, shingles)])
            tokens = np.concatenate(shingles)
            for hash_no in range(num_hashes):
                text_idx, columns = _window_columns(
                    rehash(tokens, hash_no), bounds, width
                )
                columns["hash_no"] = np.full(len(text_idx), hash_no, np.int32)
                yield pa.record_batch(
                    {"doc_id": chunk["doc_id"].take(text_idx), **columns}
                )

    schema = (
        f"doc_id {get_doc_id_type(docs)}, min_hash bigint, pivot int, first int, last int,"
        " before int, after int, content bigint, tied boolean, recurs boolean, leads boolean,"
        " hash_no int"
    )
    return docs.selectExpr("doc_id", TEXT_AS_BINARY).mapInArrow(build_windows, schema)


def _window_columns(
    hashes: np.ndarray, bounds: np.ndarray, width: int
) -> tuple[np.ndarray, dict[str, np.ndarray]]:
    text_idx, low, root, next_tie, high = cartesian_nodes(hashes, bounds, width)
    first = np.maximum(low, root - width + 1)
    last = np.minimum(root, high - width)

    all_tied = next_tie < first + width
    is_run_start = ~(all_tied & np.roll(all_tied, 1) & (np.roll(next_tie, 1) == root))
    last = last[np.roll(is_run_start, -1)]
    text_idx = text_idx[is_run_start]
    first = first[is_run_start]
    root = root[is_run_start]
    next_tie = next_tie[is_run_start]

    start = bounds[text_idx]
    end = bounds[text_idx + 1]
    half_width = width // 2
    before, after, content = digest_ranges(
        hashes,
        np.stack([np.maximum(root - half_width, start), root + 1, first]),
        np.stack([root, np.minimum(root + 1 + half_width, end), last + width]),
    )
    int32_columns = {
        "pivot": root - start,
        "first": first - start,
        "last": last - start,
        "before": before >> 32,
        "after": after >> 32,
    }
    _, unique_idx, inverse_idx, counts = np.unique_all(hashes[root])
    return text_idx, {
        "min_hash": hashes[root].view(np.int64),
        **{name: values.astype(np.int32) for name, values in int32_columns.items()},
        "content": content,
        "tied": next_tie < last + width,
        "recurs": counts[inverse_idx] > 1,
        "leads": unique_idx[inverse_idx] == np.arange(len(root)),
    }
