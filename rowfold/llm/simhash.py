"""Group near-duplicate documents by their SimHash fingerprints (Charikar, 2002).

Texts are read once. Fingerprints are deduplicated before the search, so a group of copies costs
the same whether it has two members or makes up a third of the corpus.
"""

from collections.abc import Iterable, Iterator
from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from xxhash import xxh64_intdigest

from rowfold.functions.sql import named
from rowfold.llm.hashing import TEXT_AS_BINARY, rebatch_by_size
from rowfold.llm.identity import with_surrogate_key, join_verdicts
from rowfold.llm.vantage import find_spanning_edges
from rowfold.operators.components import connected_components
from rowfold.operators.keyed import first_per_key, join_many_to_one
from rowfold.workspace import materialize

_SEED = 42
# Maximum shingles per batch when counting bits, so the 16-bit counters cannot overflow.
_COUNT_BATCH_SIZE = 2**16 - 1


def find_near_duplicate_groups(
    docs: DataFrame,
    shingle_words: int = 3,
    max_distance: int = 3,
    shard_size: int = 20_000,
    sample_size: int = 250_000,
) -> DataFrame:
    """Return `doc_id`, `fingerprint` and `component_id` for each row of `docs` (`doc_id`, `text`).

    Fingerprints within Hamming distance `max_distance` are connected, with no false negatives.
    `component_id` is the lowest id in the row's connected component, including its own.
    `shard_size` and `sample_size` only affect performance; see `find_spanning_edges`.

    Null and empty texts have fingerprint 0 and are matched like any other. Rows that share an id
    are each grouped by their own text. `component_id` is null only if every id in the component is
    null. Empty input produces empty output.
    """
    doc_fingerprints = materialize(fingerprints(docs, shingle_words), "fingerprints")
    vertices = doc_fingerprints.groupBy("fingerprint").agg(
        *named(first_id="min(doc_id)")
    )
    vertices = materialize(vertices, "distinct-fingerprints")
    roots = connected_components(
        find_spanning_edges(vertices, max_distance, shard_size, sample_size)
    )

    members = roots.toDF("fingerprint", "root").union(
        roots.select("component", "component")
    )
    members = vertices.join(members.distinct(), "fingerprint")
    min_ids = members.groupBy("root").agg(*named(lowest_id="min(first_id)"))
    member_min_ids = join_many_to_one(members, min_ids, ["root"]).select(
        "fingerprint", "lowest_id"
    )
    components = vertices.join(member_min_ids, "fingerprint", "left").selectExpr(
        "fingerprint", "nvl(lowest_id, first_id) AS component_id"
    )
    doc_components = join_many_to_one(doc_fingerprints, components, ["fingerprint"])
    return doc_components.select("doc_id", "fingerprint", "component_id")


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 3, max_distance: int = 3
) -> DataFrame:
    """Keep exactly one row, with all its columns, per group from `find_near_duplicate_groups`.

    The row with the lowest id is kept, with nulls ordered last. Ties are broken by a hash of the
    text, then by a hash of all columns.
    """
    groups = find_near_duplicate_groups(
        with_surrogate_key(docs), shingle_words, max_distance
    )
    decisions = groups.groupBy("doc_id").agg(
        *named(stays="bool_and(doc_id = component_id)", copies="count(*)")
    )
    duplicates = materialize(
        decisions.filter("NOT stays OR copies > 1"), "near-duplicates"
    )
    deduplicated = join_verdicts(docs, duplicates, "anti")
    if not (tied_keys := duplicates.filter("stays")).isEmpty():
        tied_rows = join_verdicts(docs, tied_keys, "semi")
        deduplicated = deduplicated.unionByName(
            first_per_key(tied_rows, ["doc_id"], "xxhash64(string(doc))")
        )
    return deduplicated.select("doc.*")


def fingerprints(docs: DataFrame, shingle_words: int = 3) -> DataFrame:
    """Return each row's `doc_id` and SimHash `fingerprint` as a signed 64-bit integer.

    A bit is 1 if it is set in the XXH64 of more than half of the shingles, counting duplicates; a
    tie gives 0. Only ASCII letters are lowercased, and a text with too few words is one shingle.
    """

    def fingerprint_batches(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in rebatch_by_size(batches):
            bits = [
                _majority_bits(text, shingle_words)
                for text in batch["text"].to_pylist()
            ]
            simhashes = np.packbits(bits).view(np.int64)
            yield pa.record_batch(
                [batch["doc_id"], simhashes], ["doc_id", "fingerprint"]
            )

    schema = (
        f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, fingerprint bigint"
    )
    return docs.selectExpr("doc_id", TEXT_AS_BINARY).mapInArrow(
        fingerprint_batches, schema
    )


def _majority_bits(text: bytes, shingle_words: int) -> np.ndarray:
    words = text.lower().split()
    shingles = zip(
        *(words[offset:] for offset in range(min(shingle_words, len(words))))
    )
    hashes = np.fromiter(
        map(xxh64_intdigest, map(b" ".join, shingles), repeat(_SEED)), np.uint64
    )
    bit_counts = np.zeros(64, np.int64)
    for start in range(0, len(hashes), _COUNT_BATCH_SIZE):
        bits = np.unpackbits(hashes[start : start + _COUNT_BATCH_SIZE].view(np.uint8))
        bit_counts += bits.reshape(-1, 64).sum(axis=0, dtype=np.uint16)
    return 2 * bit_counts > len(hashes)
