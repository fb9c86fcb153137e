"""Find exact and candidate near-duplicate passages across documents using compact windows.

Windows are grouped by min-hash. A single group can hold a third of the corpus, so all-pairs
comparison within a group is avoided:

1. A window with the same content as an earlier one is linked to the earliest occurrence and needs
   no further processing.
2. Any other windows that contain identical passages either match on the half passage before or
   after the pivot, or are both tied. They are exploded into passages, which are matched
   individually, so no exact duplicate is missed.
3. For near duplicates, the groups are split by each combination of `votes` hash functions, and each
   member is linked to the earliest. The earliest may contain only part of a passage, so a group
   with more than two members is ambiguous: all its passages are returned for further matching.
"""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from rowfold.functions.sql import named
from rowfold.llm.compact_windows import compact_windows, shingle_tokens
from rowfold.llm.hashing import (
    TEXT_AS_BINARY,
    digest_ranges,
    get_doc_id_type,
    rebatch_by_size,
    rehash,
    expand_ranges,
)
from rowfold.operators.frames import union_by_name
from rowfold.operators.keyed import join_many_to_one
from rowfold.workspace import materialize

# Number of passage start positions per block when comparing against a source document.
BLOCK_SIZE = 128

_SPAN_COLUMNS = ["doc_id", "first", "last"]

_STEP_SPARK_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    # Use a shuffled hash join, avoiding a sort, when every partition of one side fits this size.
    "spark.sql.adaptive.maxShuffledHashJoinLocalMapThreshold": "64m",
}


@dataclass(frozen=True)
class PassageSearchConfig:
    """Match criteria and search parameters for duplicate passage detection.

    Attributes:
        passage_words: Passage length in words. Longer duplicates span consecutive passages.
        shingle_words: Shingle length in words. Passages are compared as sets of shingles.
        similarity: Minimum Jaccard similarity for a passage to count as a duplicate.
        hashes: Number of hash functions.
        votes: Number of hash functions that must agree before a near duplicate is verified.
    """

    passage_words: int = 50
    shingle_words: int = 5
    similarity: float = 0.8
    hashes: int = 4
    votes: int = 2

    @property
    def width(self) -> int:
        """Number of shingles per passage."""
        return self.passage_words - self.shingle_words + 1


def find_duplicate_passages(
    docs: DataFrame, config: PassageSearchConfig
) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Return exact duplicates, links to group representatives, and ambiguous spans per `doc_id`.

    An exact duplicate of an earlier `source_id` covers words `start` to `end`. Links and ambiguous
    spans cover the passages starting at words `first` to `last`. A link aligns word i of the
    document with word i + `shift` of `source_id`.
    """
    colliding = _find_colliding_windows(docs, config).withColumnRenamed(
        "content", "key"
    )
    colliding = materialize_step(colliding, "shared-windows")

    # Each passage is in one window per hash function, so one function finds all exact duplicates.
    is_duplicate = "(source_id < doc_id) IS TRUE"
    by_content = _join_earliest_source(colliding, "left").filter(
        f"hash_no = 0 OR NOT {is_duplicate}"
    )
    by_content = materialize_step(by_content.drop("key"), "window-copies")
    distinct_windows = by_content.filter(f"NOT {is_duplicate}")

    join_keys = """array(xxhash64(min_hash, 1, before), xxhash64(min_hash, 2, after),
        IF(tied, xxhash64(min_hash, 3), NULL))"""
    half_matches = distinct_windows.filter("hash_no = 0").selectExpr(
        *_SPAN_COLUMNS, f"explode({join_keys}) AS key"
    )
    half_matches = materialize_step(
        _join_earliest_source(half_matches.filter("key IS NOT NULL")).select(
            *_SPAN_COLUMNS
        ),
        "window-halves",
    )
    passage_matches = _join_earliest_source(
        materialize_step(
            _explode_passages(half_matches, docs, config), "opened-windows"
        )
    )
    duplicates = union_by_name(
        [by_content, passage_matches.selectExpr("*", "first AS last")]
    ).filter(is_duplicate)
    exact_duplicates = materialize_step(
        _merge_overlapping_passages(duplicates, config), "exact-repeats"
    )

    overlaps = materialize_step(
        _find_window_overlaps(distinct_windows, config), "window-overlaps"
    )
    groups = overlaps.groupBy("key").agg(
        *named(
            earliest="min(struct(doc_id, pivots))",
            latest="max(doc_id)",
            members="count(*)",
        )
    )
    group_members = join_many_to_one(
        overlaps, groups.filter("earliest.doc_id < latest"), ["key"]
    )
    group_members = materialize_step(
        group_members.drop("key", "latest"), "window-groups"
    )
    shifts = ", ".join(
        f"earliest.pivots[{n}] - pivots[{n}]" for n in range(config.votes)
    )
    links = group_members.filter("earliest.doc_id < doc_id").selectExpr(
        *_SPAN_COLUMNS,
        "earliest.doc_id AS source_id",
        f"explode(array_distinct(array({shifts}))) AS shift",
    )
    return (
        exact_duplicates,
        links,
        group_members.filter("members > 2").select(*_SPAN_COLUMNS),
    )


def group_links_by_block(links: DataFrame) -> DataFrame:
    """Collect the distinct `shifts` per `doc_id`, `source_id` and linked source `block`."""
    first_block, last_block = (
        f"greatest({bound} + shift, 0) DIV {BLOCK_SIZE}" for bound in ("first", "last")
    )
    candidates = (
        links.selectExpr(
            "*", f"explode(sequence({first_block}, {last_block})) AS block"
        )
        .groupBy("doc_id", "source_id", "block")
        .agg(*named(shifts="collect_set(shift)"))
    )
    return materialize_step(candidates, "passage-candidates")


def materialize_step(rows: DataFrame, step_name: str) -> DataFrame:
    """Materialize a step and eagerly free its shuffle files, which are as large as the corpus."""
    conf = rows.sparkSession.conf
    original_conf = {name: conf.get(name) for name in _STEP_SPARK_CONF}
    try:
        for name, value in _STEP_SPARK_CONF.items():
            conf.set(name, value)
        return materialize(rows, step_name)
    finally:
        for name, value in original_conf.items():
            conf.set(name, value)


def _find_colliding_windows(docs: DataFrame, config: PassageSearchConfig) -> DataFrame:
    """Find the windows that share a min-hash with another window, in one pass over the texts.

    Only one window per chunk and min-hash is partitioned by that min-hash. The rest are salted, so
    a frequent min-hash causes no skew. Sorting ensures that a retried task builds the same chunks.
    """
    sorted_docs = docs.sortWithinPartitions("doc_id")
    return (
        compact_windows(sorted_docs, config.shingle_words, config.width, config.hashes)
        .selectExpr(
            "*", "IF(leads, min_hash, xxhash64(min_hash, doc_id, pivot)) AS meeting"
        )
        .selectExpr("*", "count(*) OVER (PARTITION BY meeting) AS met")
        .filter("recurs OR met > 1")
        .drop("recurs", "leads", "meeting", "met")
    )


def _join_earliest_source(windows: DataFrame, how: str = "inner") -> DataFrame:
    """Add the earliest `doc_id` as `source_id` for each `key` shared by multiple documents."""
    groups = windows.groupBy("key").agg(
        *named(source_id="min(doc_id)", latest="max(doc_id)")
    )
    return join_many_to_one(
        windows, groups.filter("source_id < latest").drop("latest"), ["key"], how
    )


def _find_window_overlaps(windows: DataFrame, config: PassageSearchConfig) -> DataFrame:
    """Find where windows of `votes` hash functions overlap, hashing their min-hashes into `key`.

    Passages `first` to `last` cover the overlap and all other passages that contain its `pivots`.
    This is a sweep-line interval join: a window overlaps the latest window of another hash function
    if that window has not yet ended.
    """
    hash_nos = range(config.hashes)
    over_clause = (
        "OVER (PARTITION BY doc_id ORDER BY first, hash_no ROWS UNBOUNDED PRECEDING)"
    )
    latest_exprs = (
        f"last(IF(hash_no = {n}, {column}, NULL), true) {over_clause} AS {column}_{n}"
        for n in hash_nos
        for column in ("min_hash", "pivot", "last")
    )
    active_mask = " + ".join(f"IF(last_{n} >= first, {1 << n}L, 0L)" for n in hash_nos)
    combos_by_mask = {
        sum(1 << n for n in combo): combo
        for combo in combinations(hash_nos, config.votes)
    }
    all_masks = f"CAST(array({', '.join(map(str, combos_by_mask))}) AS ARRAY<BIGINT>)"

    def build_voter_exprs(column: str) -> list[str]:
        def build_case_expr(voter: int) -> str:
            cases = (
                f"WHEN {mask} THEN {column}_{combo[voter]}"
                for mask, combo in combos_by_mask.items()
            )
            return (
                f"CASE voters {' '.join(cases)} END"
                if combos_by_mask
                else f"{column}_0"
            )

        return list(map(build_case_expr, range(config.votes)))

    pivots, last_starts = (
        f"array({', '.join(build_voter_exprs(column))})" for column in ("pivot", "last")
    )
    return (
        windows.selectExpr("doc_id", "hash_no", "first", *latest_exprs)
        .selectExpr("*", f"{active_mask} AS running")
        .filter(f"bit_count(running) >= {config.votes}")
        .selectExpr("*", f"explode({all_masks}) AS voters")
        .filter("(voters & running) = voters AND bit_get(voters, hash_no) = 1")
        .selectExpr("*", f"{pivots} AS pivots")
        .selectExpr(
            "doc_id",
            f"xxhash64({', '.join(build_voter_exprs('min_hash'))}) AS key",
            "pivots",
            f"least(first, greatest(array_max(pivots) - {config.width - 1}, 0)) AS first",
            f"greatest(array_min({last_starts}), array_min(pivots)) AS last",
        )
    )


def _merge_overlapping_passages(
    copies: DataFrame, config: PassageSearchConfig
) -> DataFrame:
    """Merge overlapping passages into word spans, each with the source of its first passage."""
    window_spec = "PARTITION BY doc_id ORDER BY first"
    prev_max_last = f"max(last) OVER ({window_spec} ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)"
    span_aggs = named(
        start="min(first)",
        end=f"max(last) + {config.passage_words}",
        source_id="min_by(source_id, first)",
    )
    return (
        copies.selectExpr(
            "*", f"first > {prev_max_last} + {config.passage_words} AS apart"
        )
        .selectExpr("*", f"count_if(apart) OVER ({window_spec}) AS stretch")
        .groupBy("doc_id", "stretch")
        .agg(*span_aggs)
        .drop("stretch")
    )


def _explode_passages(
    windows: DataFrame, docs: DataFrame, config: PassageSearchConfig
) -> DataFrame:
    """Explode windows into passages, each with its `first` word offset and content hash `key`."""

    def hash_passages(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in rebatch_by_size(batches):
            shingles = shingle_tokens(chunk["text"].to_pylist(), config.shingle_words)
            spans = chunk["spans"].flatten()
            starts, span_idx = expand_ranges(
                *(spans.field(field_idx).to_numpy() for field_idx in (0, 1))
            )
            text_idx = np.repeat(np.arange(len(chunk)), chunk["spans"].value_lengths())[
                span_idx
            ]
            offsets = np.cumsum([0, *map(len, shingles)])[text_idx] + starts
            keys = digest_ranges(
                rehash(np.concatenate(shingles), 0), offsets, offsets + config.width
            )
            columns = [chunk["doc_id"].take(text_idx), starts.astype(np.int32), keys]
            yield pa.record_batch(columns, ["doc_id", "first", "key"])

    spans = windows.groupBy("doc_id").agg(
        *named(spans="collect_set(struct(first, last + 1))")
    )
    texts = join_many_to_one(docs, spans, ["doc_id"]).selectExpr(
        "doc_id", TEXT_AS_BINARY, "spans"
    )
    return texts.mapInArrow(
        hash_passages, f"doc_id {get_doc_id_type(docs)}, first int, key bigint"
    )
