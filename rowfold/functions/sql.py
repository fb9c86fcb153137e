"""Helpers for composing SQL expressions."""

from collections.abc import Iterable, Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F


def named(**expressions: str) -> list[Column]:
    """Build columns for `select` or `agg`, each aliased to its keyword."""
    return [F.expr(f"{sql} AS `{name}`") for name, sql in expressions.items()]


def quoted(text: str) -> str:
    """Quote and escape `text` as a SQL string literal."""
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


def struct_of(**fields: str) -> str:
    """Build a struct with the given fields, in order."""
    return f"named_struct({', '.join(f'{quoted(name)}, {sql}' for name, sql in fields.items())})"


def any_null(columns: Iterable[str]) -> str:
    """Check whether any of the columns is null."""
    return f"({' OR '.join(f'{column} IS NULL' for column in columns)})"


def first_matching_label(
    conditions: Mapping[str, str], default: str | None = None
) -> str:
    """Return the label of the first true condition, or `default` if none is true."""
    cases = " ".join(
        f"WHEN {sql} THEN {quoted(label)}" for label, sql in conditions.items()
    )
    return f"CASE {cases} ELSE {'NULL' if default is None else quoted(default)} END"


def all_matching_labels(conditions: Mapping[str, str]) -> str:
    """Return the comma-separated labels of all true conditions."""
    labels = ", ".join(
        f"IF({sql}, {quoted(label)}, NULL)" for label, sql in conditions.items()
    )
    return f"concat_ws(',', {labels})"


def one_if(condition: str) -> str:
    """Return 1 if the condition is true, or 0 if it is false or null."""
    return f"IF({condition}, 1L, 0L)"


def sum_or_zero(value: str) -> str:
    """Sum `value`, returning 0 for empty or all-null input."""
    return f"coalesce(sum({value}), 0)"


def list_length(array: str) -> str:
    """Return the length of an array, treating null as empty.

    For an array of structs, pass one field, such as `items.id`, so the other fields are pruned.
    """
    return f"CAST(coalesce(array_size({array}), 0) AS BIGINT)"


def let(name: str, value: str, body: str) -> str:
    """Bind `name` to `value` within `body`, so that the value is evaluated only once."""
    return f"transform(array({value}), {name} -> {body})[0]"
