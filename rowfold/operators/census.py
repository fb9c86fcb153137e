"""Profile the observed schema of JSON strings: every path and type, with counts.

No built-in function handles arbitrary nesting, so the traversal is in Python. It runs once per
line, and each Arrow batch is pre-aggregated to its distinct paths before the shuffle.
"""

import json
from collections import Counter
from collections.abc import Iterator
from typing import Any

import pyarrow as pa
from pyspark.sql import DataFrame

from rowfold.functions.sql import named
from rowfold.functions.unbounded import fold_json

_JSON_TYPES = {
    dict: "object",
    list: "array",
    str: "string",
    bool: "boolean",
    type(None): "null",
    int: "integer",
    float: "float",
}
_PARTIAL_SCHEMA = (
    "path string, json_type string, occurrences bigint, lines bigint, first_line bigint"
)


def profile_json_fields(lines: DataFrame, line_id_col: str, json_col: str) -> DataFrame:
    """Return `occurrences`, `line_count` and `first_line_id` for each `path` and `json_type`.

    Paths have the form `$.items[].sku`. Lines that are not exactly one JSON value are skipped.
    """

    def profile_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        decoder = json.JSONDecoder(parse_int=len, parse_constant=_reject_constant)
        for batch in batches:
            field_stats = {}
            for line_id, text in zip(
                *(column.to_pylist() for column in batch.columns), strict=True
            ):
                for field, count in Counter(_iter_path_types(text, decoder)).items():
                    occurrences, line_count, first_line_id = field_stats.get(
                        field, (0, 0, line_id)
                    )
                    field_stats[field] = (
                        occurrences + count,
                        line_count + 1,
                        min(first_line_id, line_id),
                    )
            rows = [
                (path.encode(errors="replace").decode(), json_type, *stats)
                for (path, json_type), stats in field_stats.items()
            ]
            if rows:
                names = ["path", "json_type", "occurrences", "lines", "first_line"]
                yield pa.record_batch(
                    [list(column) for column in zip(*rows, strict=True)], names
                )

    aggregates = named(
        occurrences="sum(occurrences)",
        line_count="sum(lines)",
        first_line_id="min(first_line)",
    )
    json_lines = lines.select(line_id_col, json_col).dropna(subset=[json_col])
    return (
        json_lines.mapInArrow(profile_batches, _PARTIAL_SCHEMA)
        .groupBy("path", "json_type")
        .agg(*aggregates)
    )


def _reject_constant(constant: str) -> None:
    raise ValueError(f"{constant} is not JSON")


def _decode(text: str, decoder: json.JSONDecoder) -> Any:
    try:
        return decoder.decode(text)
    except RecursionError:
        return fold_json(text, decoder.decode, lambda members, depth: members)


def _iter_path_types(text: str, decoder: json.JSONDecoder) -> Iterator[tuple[str, str]]:
    try:
        stack = [("$", _decode(text, decoder))]
    except ValueError:
        return
    while stack:
        path, value = stack.pop()
        yield path, _JSON_TYPES[type(value)]
        if isinstance(value, dict):
            stack += [(f"{path}.{key}", member) for key, member in value.items()]
        elif isinstance(value, list):
            stack += [(f"{path}[]", element) for element in value]
