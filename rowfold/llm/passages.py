"""Remove passages that are exact or near duplicates of a passage in an earlier document.

Compact MinHash windows only generate candidates; every match is verified before removal. Exact
duplicates are always found and are confirmed by a 64-bit content digest. For the remaining
candidates, the source's shingles are fetched and every passage along the alignment is verified by
its Jaccard similarity. Candidate generation for near duplicates is probabilistic: recall is above
90% for an isolated passage right at the similarity threshold. Other documents that share the same
MinHash values, such as partial quotes, do not mask its source.
"""

from collections.abc import Iterable, Iterator
from operator import itemgetter
from typing import Any

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from rowfold.functions.sql import named
from rowfold.llm.alignments import (
    BLOCK_SIZE,
    PassageSearchConfig,
    find_duplicate_passages,
    group_links_by_block,
    materialize_step,
)
from rowfold.llm.compact_windows import shingle_tokens
from rowfold.llm.hashing import (
    get_doc_id_type,
    rebatch_by_size,
    expand_ranges,
    find_true_runs,
    word_spans,
)
from rowfold.llm.partners import find_similar_passages
from rowfold.operators.frames import union_by_name
from rowfold.operators.keyed import join_many_to_one

# Number of alignments concatenated and verified in one batch.
_ALIGNMENT_BATCH_SIZE = 64


def remove_duplicate_passages(
    docs: DataFrame, config: PassageSearchConfig = PassageSearchConfig()
) -> DataFrame:
    """Remove passages from `docs` (`doc_id`, `text`) that also occur in a document with a lower id.

    For each row, returns `doc_id`, the remaining `text`, the `removed_words` count and the removed
    `passages`. Each passage has `start` and `end` word offsets into the original text (zero-based,
    end exclusive) and the `source_id` of a document that contains its beginning.

    Repetition within a document is kept, and duplicate rows get the same result. Null, empty and
    short texts pass through unchanged and are never used as sources. The same applies to rows whose
    id is null or is shared with a different text. Empty input produces empty output.
    """
    texts = docs.select("doc_id", "text")
    valid_docs = _filter_unambiguous_ids(texts)
    exact_matches, links, contested = find_duplicate_passages(valid_docs, config)
    candidates = group_links_by_block(
        union_by_name([links, *find_similar_passages(contested, valid_docs, config)])
    )
    match_dfs = [
        exact_matches.selectExpr("doc_id", "struct(start, end, source_id) AS exact"),
        _with_source_tokens(candidates, valid_docs, config),
    ]
    # The collected lists are bounded by the document's length, not by how often it is copied.
    agg_exprs = named(exact="collect_list(exact)", candidates="collect_list(candidate)")
    matches_by_doc = materialize_step(
        union_by_name(match_dfs).groupBy("doc_id").agg(*agg_exprs), "passage-evidence"
    )
    return _verify_and_remove(
        join_many_to_one(texts, matches_by_doc, ["doc_id"], "left"), config
    )


def _filter_unambiguous_ids(texts: DataFrame) -> DataFrame:
    """Return the non-null rows whose id maps to exactly one distinct text."""
    ids = texts.groupBy("doc_id").agg(
        *named(several="min(xxhash64(text)) < max(xxhash64(text))")
    )
    ambiguous_ids = materialize_step(ids.where("several"), "ambiguous-ids")
    return join_many_to_one(texts.dropna(), ambiguous_ids, ["doc_id"], "anti")


def _with_source_tokens(
    candidates: DataFrame, docs: DataFrame, config: PassageSearchConfig
) -> DataFrame:
    """Attach the source block's tokens to each `candidate`, extracting each block only once."""

    def extract_blocks(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in rebatch_by_size(batches):
            block_tokens = []
            doc_tokens = _shingle_hashes_32(batch["text"].to_pylist(), config)
            for tokens, block_ids in zip(
                doc_tokens, batch["blocks"].to_pylist(), strict=True
            ):
                block_tokens += [
                    tokens[b * BLOCK_SIZE :][: BLOCK_SIZE + config.width - 1]
                    for b in block_ids
                ]
            row_indices = np.repeat(
                np.arange(len(batch)), batch["blocks"].value_lengths()
            )
            yield pa.record_batch(
                {
                    "source_id": batch["doc_id"].take(row_indices),
                    "block": batch["blocks"].flatten(),
                    "tokens": pa.array(
                        [block.tobytes() for block in block_tokens], pa.binary()
                    ),
                }
            )

    required_blocks = candidates.groupBy(*named(doc_id="source_id")).agg(
        *named(blocks="collect_set(block)")
    )
    sources = join_many_to_one(docs, required_blocks, ["doc_id"])
    blocks = sources.selectExpr("doc_id", "binary(text) AS text", "blocks").mapInArrow(
        extract_blocks,
        f"source_id {get_doc_id_type(docs)}, block bigint, tokens binary",
    )
    blocks = blocks.groupBy("source_id", "block").agg(*named(tokens="min(tokens)"))
    return join_many_to_one(candidates, blocks, ["source_id", "block"]).selectExpr(
        "doc_id", "struct(source_id, block, shifts, tokens) AS candidate"
    )


def _verify_and_remove(docs: DataFrame, config: PassageSearchConfig) -> DataFrame:
    schema = StructType.fromDDL(
        f"doc_id {get_doc_id_type(docs)}, text string, removed_words bigint,"
        f" passages array<struct<start: int, end: int, source_id: {get_doc_id_type(docs)}>>"
    )
    arrow_schema = to_arrow_schema(schema)

    def clean_row(row: dict, similar_spans: list[tuple[int, int, Any]]) -> dict:
        passages = _merged(
            [*(tuple(span.values()) for span in row["exact"] or ()), *similar_spans]
        )
        return {
            "doc_id": row["doc_id"],
            "text": (
                _remove_passages(row["text"], passages) if passages else row["text"]
            ),
            "removed_words": sum(
                passage["end"] - passage["start"] for passage in passages
            ),
            "passages": passages,
        }

    def clean_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in rebatch_by_size(batches):
            rows = batch.select(["doc_id", "text", "exact"]).to_pylist()
            similar_spans = _verified_spans(
                [row["text"] for row in rows], batch["candidates"], config
            )
            yield pa.RecordBatch.from_pylist(
                list(map(clean_row, rows, similar_spans)), arrow_schema
            )

    return docs.withColumn("text", docs.text.cast("binary")).mapInArrow(
        clean_batches, schema
    )


def _shingle_hashes_32(
    texts: Iterable[bytes], config: PassageSearchConfig
) -> list[np.ndarray]:
    """Return 32-bit shingle hashes, which are wide enough for comparing two passages."""
    return [
        (tokens >> 32).astype("<u4")
        for tokens in shingle_tokens(texts, config.shingle_words)
    ]


def _verified_spans(
    texts: list[bytes], candidates: pa.ListArray, config: PassageSearchConfig
) -> list[list[tuple[int, int, Any]]]:
    """For each text, return the word span and source id of each similar run in its alignments."""
    spans: list[list] = [[] for _ in texts]
    counts = candidates.value_lengths().fill_null(0).to_numpy()
    if not counts.any():
        return spans
    tokens_by_doc = _shingle_hashes_32(
        (text if count else b"" for text, count in zip(texts, counts)), config
    )
    source_ids, block_ids, shifts, block_tokens = candidates.flatten().flatten()
    doc_tokens = np.concatenate(tokens_by_doc)
    source_tokens = np.frombuffer(b"".join(block_tokens.to_pylist()), "<u4")
    doc_sizes = np.array(list(map(len, tokens_by_doc)))
    block_sizes = pc.binary_length(block_tokens).to_numpy() // 4

    candidate_idx = np.repeat(np.arange(len(block_tokens)), shifts.value_lengths())
    doc_idx = np.repeat(np.arange(len(texts)), counts)[candidate_idx]
    offset = (
        block_ids.to_numpy()[candidate_idx] * BLOCK_SIZE - shifts.flatten().to_numpy()
    )
    start = np.maximum(offset, 0)
    end = np.minimum(offset + block_sizes[candidate_idx], doc_sizes[doc_idx])
    doc_base = (np.cumsum(doc_sizes) - doc_sizes)[doc_idx]
    source_base = (np.cumsum(block_sizes) - block_sizes)[candidate_idx] - offset

    long_enough = np.flatnonzero(end - start >= config.width)
    for batch_start in range(0, len(long_enough), _ALIGNMENT_BATCH_SIZE):
        batch = long_enough[batch_start : batch_start + _ALIGNMENT_BATCH_SIZE]
        word_idx, range_idx = expand_ranges(start[batch], end[batch])
        alignment_ids = batch[range_idx]
        aligned_tokens = (
            doc_tokens[doc_base[alignment_ids] + word_idx],
            source_tokens[source_base[alignment_ids] + word_idx],
        )
        for first, last in _find_similar_runs(*aligned_tokens, alignment_ids, config):
            alignment_id = alignment_ids[first]
            word_range = (
                int(word_idx[first]),
                int(word_idx[last]) + config.shingle_words,
            )
            spans[doc_idx[alignment_id]].append(
                (*word_range, source_ids[candidate_idx[alignment_id]].as_py())
            )
    return spans


def _find_similar_runs(
    doc_tokens: np.ndarray,
    source_tokens: np.ndarray,
    alignment_ids: np.ndarray,
    config: PassageSearchConfig,
) -> Iterator[tuple[int, int]]:
    """Yield the first and last shared token index of each similar run within an alignment."""
    is_similar = (
        sliding_jaccard(doc_tokens, source_tokens, config.width) >= config.similarity
    )
    is_similar &= alignment_ids[: len(is_similar)] == alignment_ids[config.width - 1 :]
    for first, end in find_true_runs(is_similar).tolist():
        run = slice(first, end + config.width - 1)
        tokens, source_set = doc_tokens[run].tolist(), set(source_tokens[run].tolist())
        left_trim, right_trim = (
            next(i for i, token in enumerate(ordered_tokens) if token in source_set)
            for ordered_tokens in (tokens, reversed(tokens))
        )
        yield first + left_trim, run.stop - 1 - right_trim


def sliding_jaccard(left: np.ndarray, right: np.ndarray, width: int) -> np.ndarray:
    """Compute the Jaccard similarity of each pair of aligned windows of `width` 32-bit tokens."""
    length = len(left)
    positions = np.arange(length, dtype=np.int64)
    left_packed, right_packed = (
        (side.astype(np.int64) << 31) | positions for side in (left, right)
    )

    def count_duplicates(entries: np.ndarray) -> np.ndarray:
        """Count the tokens in each window whose previous occurrence is in the same window."""
        entries = np.sort(entries)
        pair_idx = np.flatnonzero(entries[1:] - entries[:-1] < width)
        prev_pos = entries[pair_idx] & (2**31 - 1)
        pos = entries[pair_idx + 1] & (2**31 - 1)
        start_counts = np.bincount(np.maximum(pos - width + 1, 0), minlength=length + 1)
        end_counts = np.bincount(prev_pos + 1, minlength=length + 1)
        return np.cumsum(start_counts - end_counts)[: length - width + 1]

    is_mismatch = left != right
    mismatch_cumsum = np.append(0, np.cumsum(is_mismatch))
    entry_counts = width + mismatch_cumsum[width:] - mismatch_cumsum[:-width]
    union_sizes = entry_counts - count_duplicates(
        np.append(left_packed, right_packed[is_mismatch])
    )
    return (
        2 * width
        - count_duplicates(left_packed)
        - count_duplicates(right_packed)
        - union_sizes
    ) / union_sizes


def _merged(spans: Iterable[tuple[int, int, Any]]) -> list[dict]:
    passages: list[dict] = []
    for start, end, source_id in sorted(spans, key=itemgetter(0, 2)):
        if passages and start <= passages[-1]["end"]:
            passages[-1]["end"] = max(passages[-1]["end"], end)
        else:
            passages.append({"start": start, "end": end, "source_id": source_id})
    return passages


def _remove_passages(text: bytes, passages: list[dict]) -> bytes:
    """Remove each passage's words and their trailing whitespace from the text."""
    offsets = np.append(word_spans(text)[:, 0], len(text))
    bounds = [
        0,
        *(offsets[p[key]] for p in passages for key in ("start", "end")),
        len(text),
    ]
    return b"".join(text[start:end] for start, end in zip(bounds[::2], bounds[1::2]))
