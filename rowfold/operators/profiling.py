"""Exact column-level data profiling."""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql.types import StringType, StructField, TimestampType

from rowfold.functions.sql import named, quoted, struct_of, sum_or_zero


def value_counts(df: DataFrame, exprs: Mapping[str, str]) -> DataFrame:
    """Count the `rows` per `value` of each named string expression in a single scan.

    Every `name` gets a row for the null value, even if its count is 0, so that an empty table
    still has a profile.
    """
    pairs = ", ".join(
        struct_of(name=quoted(name), value=sql) for name, sql in exprs.items()
    )
    names = ", ".join(map(quoted, exprs))
    unpivoted = df.selectExpr(f"inline(array({pairs}))", "1L AS rows")
    null_rows = df.sparkSession.sql(
        f"SELECT explode(array({names})) AS name, string(NULL) AS value, 0L AS rows"
    )
    return (
        unpivoted.unionByName(null_rows)
        .groupBy("name", "value")
        .agg(*named(rows="sum(rows)"))
    )


def count_where(condition: str) -> str:
    """Build an aggregate over `value_counts` that counts rows whose value matches `condition`."""
    return sum_or_zero(f"IF({condition}, rows, 0)")


def profile_columns(df: DataFrame) -> DataFrame:
    """Return row, null and distinct counts per column, plus blanks, padding and size of strings."""
    string_cols = [
        quoted(f.name) for f in df.schema if isinstance(f.dataType, StringType)
    ]

    def restrict_to_strings(metric: str) -> str:
        return f"IF(name IN ({', '.join(string_cols) or 'NULL'}), {metric}, NULL)"

    metrics = named(
        row_count="sum(rows)",
        null_count=count_where("value IS NULL"),
        distinct_count="count(value)",
        blank_count=restrict_to_strings(count_where("trim(value) = ''")),
        padded_count=restrict_to_strings(count_where("trim(value) != value")),
        max_bytes=restrict_to_strings("bigint(max(octet_length(value)))"),
    )
    counts = value_counts(df, {field.name: _as_text(field) for field in df.schema})
    return counts.groupBy("name").agg(*metrics).withColumnRenamed("name", "column_name")


def _as_text(field: StructField) -> str:
    """Build a string cast. Timestamps use epoch microseconds, as DST makes local time ambiguous."""
    column = f"`{field.name}`"
    if isinstance(field.dataType, TimestampType):
        column = f"unix_micros({column})"
    return f"CAST({column} AS STRING)"
