"""Surrogate keys for joining results back to rows whose ids may be duplicated or null."""

from pyspark.sql import DataFrame

from rowfold.operators.keyed import join_many_to_one

# Rows with the same id and text share a key. Keys sort by id, nulls last.
_SURROGATE_KEY = "struct(doc_id IS NULL AS nameless, doc_id, xxhash64(text) AS content)"


def with_surrogate_key(docs: DataFrame) -> DataFrame:
    """Return `text` with a non-null surrogate key as `doc_id`, shared only by duplicate rows."""
    return docs.selectExpr(f"{_SURROGATE_KEY} AS doc_id", "text")


def join_verdicts(docs: DataFrame, verdicts: DataFrame, how: str) -> DataFrame:
    """Join rows, packed as the struct `doc`, to `verdicts` with a unique surrogate `doc_id`."""
    keyed_docs = docs.selectExpr(f"{_SURROGATE_KEY} AS doc_id", "struct(*) AS doc")
    return join_many_to_one(keyed_docs, verdicts, ["doc_id"], how)
