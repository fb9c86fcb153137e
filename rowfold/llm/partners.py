"""Match each passage in the given document ranges to a similar earlier passage, if one exists.

A similar passage can miss only a few of a passage's shingles, so it must contain one of the rarest
few (the prefix filter of Chaudhuri, Ganti and Kaushik, 2006). Only chunks containing those shingles
are candidates. A passage that barely overlaps common boilerplate has enough unique shingles to
produce no candidates.

Candidates are checked in rounds: the earliest first, then in growing batches. A passage is dropped
once it has a match or no candidates remain, which avoids comparing all pairs of near-duplicates
without missing any.
"""

from collections.abc import Callable, Iterable, Iterator
from functools import cache
from itertools import count, islice, pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from rowfold.functions.sql import named
from rowfold.llm.alignments import BLOCK_SIZE, PassageSearchConfig, materialize_step
from rowfold.llm.compact_windows import shingle_tokens
from rowfold.llm.hashing import (
    TEXT_AS_BINARY,
    get_doc_id_type,
    rebatch_by_size,
    find_true_runs,
)
from rowfold.operators.frames import with_columns_computed_once
from rowfold.operators.keyed import join_many_to_one

# The number of candidates checked per shingle grows by roughly this factor each round.
_GROWTH_FACTOR = 32

_CHUNK_KEY = ["doc_id", "start"]

# Bitmask columns marking the passages in a chunk that are still unmatched.
_PENDING_MASK_COLUMNS = [f"open_{i}" for i in range(BLOCK_SIZE // 64)]


def find_similar_passages(
    ranges: DataFrame, docs: DataFrame, config: PassageSearchConfig
) -> Iterator[DataFrame]:
    """Yield DataFrames of links between passages starting at words `first` to `last` of `doc_id`.

    Each passage similar to one in an earlier document gets a single `source_id` and `shift`.
    """
    chunks = materialize_step(
        _split_into_chunks(ranges, docs, config), "contested-pieces"
    )
    postings = materialize_step(_build_shingle_index(chunks, config), "shingle-holders")
    shingle_aggs = named(earliest="min(doc_id)", holders="count(*)")
    shared_shingles = materialize_step(
        postings.groupBy("shingle").agg(*shingle_aggs).where("holders > 1"),
        "shingle-counts",
    )
    postings = materialize_step(
        join_many_to_one(postings, shared_shingles, ["shingle"]), "shared-shingles"
    )

    group_key = ["shingle", "size"]
    groups = postings.groupBy(*group_key).agg(
        *named(leader="min(doc_id)", members="count(*)")
    )
    probes = _build_prefix_probes(
        chunks, postings.where("earliest < doc_id"), config
    ).join(groups, "shingle")
    probes = probes.where("leader < doc_id").selectExpr(
        *_CHUNK_KEY,
        *group_key,
        "leader",
        "members",
        "filter(open, (p, i) -> size <= most[i]) AS open",
    )
    initial_masks = {
        c: f"aggregate(open, 0L, (bits, p) -> bits | {bit})"
        for c, bit in _passage_bitmasks("p").items()
    }
    probes = with_columns_computed_once(probes, **initial_masks).drop("open")
    postings = postings.selectExpr(
        *group_key, "doc_id AS source_id", "start AS source_start"
    )
    matched_masks = {
        f"done_{c}": f"bit_or({bit})"
        for c, bit in _passage_bitmasks("first - start").items()
    }
    pending_masks = {c: f"{c} & ~nvl(done_{c}, 0L)" for c in _PENDING_MASK_COLUMNS}
    for round_index in count():
        probes = materialize_step(
            probes.where(f"({' | '.join(_PENDING_MASK_COLUMNS)}) != 0"), "open-passages"
        )
        if probes.isEmpty():
            return
        links = materialize_step(
            _verify_candidate_pairs(
                _find_candidate_pairs(probes, postings, round_index), chunks, config
            ),
            "partners",
        )
        yield links.drop("start")
        matched = links.groupBy(*_CHUNK_KEY).agg(*named(**matched_masks))
        remaining_probes = probes.where(f"members > {_GROWTH_FACTOR**round_index}")
        probes = join_many_to_one(remaining_probes, matched, _CHUNK_KEY, "left").select(
            *_CHUNK_KEY, *group_key, "leader", "members", *named(**pending_masks)
        )


def _passage_bitmasks(passage: str) -> dict[str, str]:
    """Map each of `_PENDING_MASK_COLUMNS` to an expression for the passage's bit in it, or 0."""
    return {
        column: f"IF(shiftright({passage}, 6) = {i}, shiftleft(1L, ({passage}) & 63), 0L)"
        for i, column in enumerate(_PENDING_MASK_COLUMNS)
    }


def _split_into_chunks(
    ranges: DataFrame, docs: DataFrame, config: PassageSearchConfig
) -> DataFrame:
    """Split ranges into chunks of up to `BLOCK_SIZE` passages, with `tokens` from word `start`."""

    def generate_chunks(batch: pa.RecordBatch) -> Iterator[tuple]:
        for sub_batch in rebatch_by_size([batch]):
            ids, texts, spans = sub_batch.to_pydict().values()
            for doc_id, tokens, doc_spans in zip(
                ids, shingle_tokens(texts, config.shingle_words), spans
            ):
                in_range = np.zeros(len(tokens) - config.width + 1, bool)
                for span in doc_spans:
                    in_range[span["first"] : span["last"] + 1] = True
                for first, end in find_true_runs(in_range).tolist():
                    for start in range(first, end, BLOCK_SIZE):
                        stop = min(start + BLOCK_SIZE, end) + config.width - 1
                        yield doc_id, start, tokens[start:stop].tobytes()

    spans = ranges.groupBy("doc_id").agg(
        *named(spans="collect_set(struct(first, last))")
    )
    texts = join_many_to_one(docs, spans, ["doc_id"]).selectExpr(
        "doc_id", TEXT_AS_BINARY, "spans"
    )
    return _flat_map_rows(texts, generate_chunks, "start int, tokens binary").distinct()


def _build_shingle_index(chunks: DataFrame, config: PassageSearchConfig) -> DataFrame:
    """Return each `shingle` per chunk, with the minimum set `size` of a passage containing it."""

    def extract_shingles(batch: pa.RecordBatch) -> Iterator[tuple]:
        for chunk in batch.to_pylist():
            shingles, membership = _shingle_sets(chunk["tokens"], config.width)
            min_sizes = np.where(
                membership, membership.sum(1, np.int32, keepdims=True), config.width
            ).min(0)
            yield chunk["doc_id"], chunk["start"], shingles, min_sizes

    shingle_arrays = _flat_map_rows(
        chunks, extract_shingles, "start int, shingle array<bigint>, size array<int>"
    )
    return shingle_arrays.selectExpr(*_CHUNK_KEY, "inline(arrays_zip(shingle, size))")


def _build_prefix_probes(
    chunks: DataFrame, seen_postings: DataFrame, config: PassageSearchConfig
) -> DataFrame:
    """Return each prefix `shingle` per chunk, with the passages (`open`) whose prefix includes it.

    A passage's prefix is its rarest shingles; those absent from earlier documents rank as rarest.
    `most` is the maximum set size of a match, assuming this is the rarest shingle the two share.
    """

    def generate_probes(batch: pa.RecordBatch) -> Iterator[tuple]:
        for row_index, chunk in enumerate(
            batch.select([*_CHUNK_KEY, "tokens"]).to_pylist()
        ):
            shingles, membership = _shingle_sets(chunk["tokens"], config.width)
            seen, counts = (
                field.to_numpy() for field in batch["known"][row_index].values.flatten()
            )
            frequencies = np.zeros(len(shingles), np.int64)
            frequencies[np.searchsorted(shingles, seen)] = counts
            order = np.argsort(frequencies, kind="stable")
            shingles = shingles[order]
            frequencies = frequencies[order]
            membership = membership[:, order]
            ranks = membership.cumsum(1, np.int32)
            in_prefix = (
                membership
                & (frequencies > 0)
                & (ranks <= int(config.width * (1 - config.similarity)) + 2)
            )
            shingle_indices, starts = np.nonzero(in_prefix.T)
            num_missing = ranks[starts, shingle_indices] - 1
            max_overlap = ranks[starts, -1] - num_missing
            max_sizes = (max_overlap / config.similarity + 1e-9 - num_missing).astype(
                np.int32
            )
            shingle_indices, starts, max_sizes = np.array(
                [shingle_indices, starts, max_sizes], np.int32
            )[:, max_sizes >= max_overlap]
            bounds = np.flatnonzero(
                np.diff(shingle_indices, prepend=-1, append=-1)
            ).tolist()
            for low, high in pairwise(bounds):
                shingle = int(shingles[shingle_indices[low]])
                yield chunk["doc_id"], chunk["start"], shingle, starts[
                    low:high
                ], max_sizes[low:high]

    counts = seen_postings.groupBy(*_CHUNK_KEY).agg(
        *named(known="collect_list(struct(shingle, holders))", smallest="min(size)")
    )
    counts = counts.where(f"size(known) / smallest >= {config.similarity}D")
    columns_ddl = "start int, shingle bigint, open array<int>, most array<int>"
    return _flat_map_rows(
        join_many_to_one(chunks, counts, _CHUNK_KEY), generate_probes, columns_ddl
    )


def _find_candidate_pairs(
    probes: DataFrame, postings: DataFrame, round_index: int
) -> DataFrame:
    """Pair each chunk with this round's earlier chunks, with bitmasks of the passages to check."""
    group_key = ["shingle", "size"]
    probed_groups = probes.select(*group_key, "leader", "members").distinct()
    bucket = "IF(source_id = leader, 0, 1 + pmod(xxhash64(source_id), members - 1))"
    candidates = join_many_to_one(postings, probed_groups, group_key).where(
        f"{bucket} BETWEEN {_GROWTH_FACTOR**round_index // _GROWTH_FACTOR} AND {_GROWTH_FACTOR**round_index - 1}"
    )
    return (
        probes.join(candidates.select(*postings.columns), group_key)
        .where("source_id < doc_id")
        .groupBy(*_CHUNK_KEY, "source_id", "source_start")
        .agg(
            *named(**{column: f"bit_or({column})" for column in _PENDING_MASK_COLUMNS})
        )
    )


def _verify_candidate_pairs(
    pairs: DataFrame, chunks: DataFrame, config: PassageSearchConfig
) -> DataFrame:
    """Link each pending passage to its best Jaccard match in the first chunk that has a match."""

    def find_matches(batch: pa.RecordBatch) -> Iterator[tuple]:
        masks = np.column_stack(
            [batch[column].to_numpy() for column in _PENDING_MASK_COLUMNS]
        ).astype("<i8")
        for pair, mask in zip(
            batch.drop_columns(_PENDING_MASK_COLUMNS).to_pylist(), masks.view(np.uint8)
        ):
            (shingles, membership), (source_shingles, source_membership) = (
                _shingle_sets(pair[side], config.width)
                for side in ("tokens", "source_tokens")
            )
            source_indices = np.minimum(
                np.searchsorted(source_shingles, shingles), len(source_shingles) - 1
            )
            is_shared = source_shingles[source_indices] == shingles
            starts = np.flatnonzero(np.unpackbits(mask, bitorder="little"))
            sizes = membership[starts].sum(1)
            membership = membership[:, is_shared][starts]
            # Overlap with the whole source chunk is an upper bound for any of its passages.
            is_candidate = membership.sum(1) / sizes >= config.similarity
            if not is_candidate.any():
                continue
            starts = starts[is_candidate]
            sizes = sizes[is_candidate]
            membership = membership[is_candidate]
            overlap = (
                membership.astype(np.float32)
                @ source_membership[:, source_indices[is_shared]].astype(np.float32).T
            )
            jaccard = overlap / (
                sizes[:, None] + source_membership.sum(1, np.int32) - overlap
            )
            has_match = jaccard.max(1) >= config.similarity
            first = pair["start"] + starts[has_match]
            shift = pair["source_start"] + jaccard.argmax(1)[has_match] - first
            yield pair["doc_id"], pair["start"], pair[
                "source_id"
            ], first.tolist(), shift.tolist()

    sources = chunks.toDF("source_id", "source_start", "source_tokens")
    pairs = join_many_to_one(
        join_many_to_one(pairs, sources, ["source_id", "source_start"]),
        chunks,
        _CHUNK_KEY,
    )
    columns_ddl = f"start int, source_id {get_doc_id_type(chunks)}, first array<int>, shift array<int>"
    return (
        _flat_map_rows(pairs, find_matches, columns_ddl)
        .selectExpr(*_CHUNK_KEY, "source_id", "inline(arrays_zip(first, shift))")
        .groupBy(*_CHUNK_KEY, "first")
        .agg(*named(link="min(struct(source_id, shift))"))
        .selectExpr(*_CHUNK_KEY, "first", "first AS last", "link.*")
    )


def _shingle_sets(tokens: bytes, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Return a chunk's sorted distinct shingles and a passage-by-shingle membership matrix."""
    shingles = np.frombuffer(tokens, np.int64)
    order = shingles.argsort()
    shingles = shingles[order]
    membership = _coverage_matrix(width)[order, : len(order) - width + 1]
    if (is_new := shingles[1:] != shingles[:-1]).all():
        return shingles, membership.T
    first_indices = np.flatnonzero(np.append(True, is_new))
    merged = np.bitwise_or.reduceat(np.packbits(membership, axis=1), first_indices)
    return (
        shingles[first_indices],
        np.unpackbits(merged, axis=1, count=membership.shape[1]).view(bool).T,
    )


@cache
def _coverage_matrix(width: int) -> np.ndarray:
    """Return a boolean matrix marking which passages cover each position in a chunk."""
    distance = np.arange(BLOCK_SIZE + width - 1)[:, None] - np.arange(BLOCK_SIZE)
    return (distance >= 0) & (distance < width)


def _flat_map_rows(
    df: DataFrame, func: Callable[[pa.RecordBatch], Iterator[tuple]], columns_ddl: str
) -> DataFrame:
    """Apply `func` to each Arrow batch and emit the resulting tuples in small batches.

    The output schema is `doc_id` followed by `columns_ddl`.
    """
    schema = StructType.fromDDL(f"doc_id {get_doc_id_type(df)}, {columns_ddl}")
    arrow_schema = to_arrow_schema(schema)

    def map_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        output_rows = (row for batch in batches for row in func(batch))
        while batch_rows := list(islice(output_rows, 2048)):
            yield pa.record_batch(
                list(map(list, zip(*batch_rows))), schema=arrow_schema
            )

    return df.mapInArrow(map_batches, schema)
