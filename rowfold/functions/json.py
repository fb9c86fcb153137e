"""Strict parsing of untrusted JSON, and canonical serialization.

Parsing uses Spark's variant type, which distinguishes between `4`, `4.0` and `"4"`. The extractors
return null for any value that is not of the requested type.
"""

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from rowfold.functions.sql import let
from rowfold.functions.unbounded import (
    INTEGER,
    ESCAPE_MARKER,
    MAX_NESTING_DEPTH,
    STRING,
    normalize_for_variant,
)
from rowfold.operators.frames import with_columns_computed_once

# A variant cannot distinguish integers beyond 64 bits from decimals, and rounds very long ones.
_LONG_INTEGER_PATTERN = r"""r'(?<![\d."])(?:9|[1-8]\d)\d{18,}+(?![.eE"])'"""


def with_parsed_json(df: DataFrame, json_col: str, output_col: str) -> DataFrame:
    """Parse `json_col` into `output_col` for `extract_json`; null unless exactly one JSON value.

    Spark parses most input natively. It ignores content after the first value, so the input is
    parsed as the first element of an array whose second element must equal the input's hash.

    Only input that Spark rejects or would misparse falls back to a Python UDF: malformed JSON,
    duplicate keys, deep nesting, long numbers, or text containing `ESCAPE_MARKER`.
    """
    needs_fallback = (
        rf"({json_col} RLIKE r'\d{{19}}' AND {json_col} RLIKE {_LONG_INTEGER_PATTERN})"
        f" OR {_may_exceed_max_depth(json_col)} OR contains({json_col}, '{ESCAPE_MARKER}')"
        rf" OR (contains({json_col}, r'\u') AND {json_col} RLIKE r'(?i)\\u{ord(ESCAPE_MARKER):x}')"
    )
    native_expr = let(
        "pair",
        f"try_parse_json(concat('[', {json_col}, ',', xxhash64({json_col}), ']'))",
        f"IF(try_variant_get(pair, '$[1]', 'bigint') = xxhash64({json_col}), pair, NULL)",
    )
    parsed_df = with_columns_computed_once(
        df, _ordinary=f"IF({needs_fallback}, NULL, {native_expr})"
    )
    parsed_df = parsed_df.withColumn(
        "_unusual", _respelled(F.expr(f"IF(_ordinary IS NULL, {json_col}, NULL)"))
    )
    coalesced_expr = "nvl(_ordinary, parse_json('[' || _unusual || ']'))"
    return with_columns_computed_once(parsed_df, **{output_col: coalesced_expr}).drop(
        "_ordinary", "_unusual"
    )


def _may_exceed_max_depth(text: str) -> str:
    """Check without recursion whether the JSON may be nested deeper than `MAX_NESTING_DEPTH`.

    Input with enough brackets is wrapped in extra arrays up to the parser's limit of 1,000 levels
    and then scanned, which fails if it is nested any deeper.
    """
    bracket_count = (
        f"octet_length({text}) - octet_length(replace(replace({text}, '['), '{{'))"
    )
    padded = f"repeat('[', {1000 - MAX_NESTING_DEPTH}) || {text} || repeat(']', {1000 - MAX_NESTING_DEPTH})"
    return f"({bracket_count} > {MAX_NESTING_DEPTH} AND json_array_length({padded}) IS NULL)"


@F.arrow_udf(StringType())
def _respelled(texts: pa.Array) -> pa.Array:
    normalized = [
        normalize_for_variant(text) if text else None for text in texts.to_pylist()
    ]
    # Most batches have nothing to normalize, and building an array from a list imports pandas.
    return (
        pa.array(normalized, pa.string())
        if any(normalized)
        else pa.nulls(len(texts), pa.string())
    )


def extract_json(parsed: str, field: str | None = None, shape: str = "variant") -> str:
    """Extract a parsed value or one of its fields as a variant, or structs and arrays of variants.

    Any part that does not match the schema in `shape` becomes null.
    """
    return f"try_variant_get({parsed}, '$[0]{f'.{field}' if field else ''}', '{shape}')"


def _extract_scalar(value: str, integer: bool, string: bool) -> str:
    text = f"try_cast({value} AS STRING)"
    type_tags = ", ".join(f"'{tag}'" for tag in INTEGER * integer + STRING * string)
    return f"""CASE schema_of_variant({value})
        WHEN 'BIGINT' THEN {text if integer else "NULL"}
        WHEN 'STRING' THEN CASE
            WHEN NOT startswith({text}, '{ESCAPE_MARKER}') THEN {text if string else "NULL"}
            WHEN substr({text}, 2, 1) IN ({type_tags}) THEN substr({text}, 3)
        END
    END"""


def json_string(value: str) -> str:
    """Extract the value of a JSON string."""
    return _extract_scalar(value, integer=False, string=True)


def json_digits(value: str) -> str:
    """Extract the digits of a JSON integer (a number with no fraction or exponent) of any size."""
    return _extract_scalar(value, integer=True, string=False)


def json_integer(value: str, sql_type: str = "BIGINT") -> str:
    """Extract a JSON integer as `sql_type`, or null if it overflows."""
    return f"try_cast({json_digits(value)} AS {sql_type})"


def json_money(value: str) -> str:
    """Extract a money string from a JSON string or integer. Floats are rejected as inexact."""
    return _extract_scalar(value, integer=True, string=True)


def compact_json(value: str) -> str:
    """Serialize to JSON without whitespace, preserving struct field order and null fields."""
    return f"to_json({value}, map('ignoreNullFields', 'false'))"


def ascii_json(value: str) -> str:
    """Serialize to compact JSON in printable ASCII, escaping other characters as lowercase hex."""
    options = (
        "map('ignoreNullFields', 'false', 'writeNonAsciiCharacterAsCodePoint', 'true')"
    )
    # Temporarily replace escaped backslashes with U+0001 so each remaining `\u` starts an escape.
    segments = r"split(replace(json, r'\\', chr(1)), r'\\u')"
    lowercased = (
        f"transform({segments}, (p, i) -> IF(i = 0, p, {_lowercase_hex_escape('p')}))"
    )
    rejoined = rf"replace(array_join({lowercased}, r'\u'), chr(1), r'\\')"
    escaped = (
        rf"replace(IF(contains(json, r'\u'), {rejoined}, json), chr(127), r'\u007f')"
    )
    return let("json", f"to_json({value}, {options})", escaped)


def _lowercase_hex_escape(segment: str) -> str:
    return f"concat(translate(substr({segment}, 1, 4), 'ABCDEF', 'abcdef'), substr({segment}, 5))"
