"""DataFrame reshaping helpers shared by several operators."""

from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from rowfold.functions.sql import named, struct_of, sum_or_zero


def union_by_name(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union the DataFrames by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def union_and_sum(dfs: Iterable[DataFrame], by: Sequence[str] = ()) -> DataFrame:
    """Union the DataFrames, group on `by` and sum all other columns. Empty sums are 0.

    This combines metrics from several inputs without a join: rows are partially aggregated before
    the shuffle, and null keys form their own group.
    """
    union_df = union_by_name(dfs)
    sums = {name: sum_or_zero(name) for name in union_df.columns if name not in by}
    return union_df.groupBy(*by).agg(*named(**sums))


def cast_to_schema(rows: DataFrame, schema: StructType) -> DataFrame:
    """Rename and cast the columns, including nested fields, to `schema` by position."""
    return rows.selectExpr(
        *(
            f"CAST(`{column}` AS {field.dataType.simpleString()}) AS `{field.name}`"
            for column, field in zip(rows.columns, schema, strict=True)
        )
    )


def with_columns_computed_once(rows: DataFrame, **expressions: str) -> DataFrame:
    """Add expensive columns so that they are computed once per row.

    Predicate pushdown inlines an ordinary column's expression into every downstream filter on it.
    Generator output is not inlined, so this uses a generator that yields exactly one row.
    """
    return rows.selectExpr("*", f"inline(array({struct_of(**expressions)}))")
