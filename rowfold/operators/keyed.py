"""Join, deduplicate and merge tables by key. Null join keys never match."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.types import IntegralType

from rowfold.functions.sql import named


def _one_per_key(
    df: DataFrame, key: Sequence[str], agg_func: str, order_by: str
) -> DataFrame:
    columns = df.columns
    value_cols = ", ".join(f"`{column}`" for column in columns if column not in key)
    deduped_df = df.groupBy(*key).agg(
        *named(picked=f"{agg_func}(struct({value_cols}), {order_by})")
    )
    return deduped_df.selectExpr(
        *(f"`{c}`" if c in key else f"picked.`{c}`" for c in columns)
    )


def last_per_key(df: DataFrame, key: Sequence[str], order_by: str) -> DataFrame:
    """Deduplicate by key, keeping the row with the highest `order_by`. Supports streaming."""
    return _one_per_key(df, key, "max_by", order_by)


def first_per_key(df: DataFrame, key: Sequence[str], order_by: str) -> DataFrame:
    """Deduplicate by key, keeping the row with the lowest `order_by`."""
    return _one_per_key(df, key, "min_by", order_by)


def semi_join(left: DataFrame, right: DataFrame, key: Sequence[str]) -> DataFrame:
    """Return the `left` rows whose key is in `right`. For skewed keys, see `join_many_to_one`."""
    return left.join(right.select(*key), list(key), "left_semi").select(*left.columns)


def anti_join(left: DataFrame, right: DataFrame, key: Sequence[str]) -> DataFrame:
    """Return the `left` rows whose key is not in `right`."""
    return left.join(right.select(*key), list(key), "left_anti").select(*left.columns)


def join_many_to_one(
    left: DataFrame, right: DataFrame, key: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join `left`, whose keys may be skewed, to `right`, whose keys are unique.

    Adaptive query execution splits a skewed key across tasks only if neither of the join's shuffles
    is shared with an upstream aggregate or a downstream window on that key. Adding the key's hash
    to the join key prevents Spark from sharing the shuffles and does not change the result.
    """
    hash_expr = f"hash({', '.join(key)}) AS _key_hash"
    left_hashed = left.selectExpr("*", hash_expr)
    right_hashed = right.selectExpr("*", hash_expr)
    return left_hashed.join(right_hashed, [*key, "_key_hash"], how).drop("_key_hash")


def lookup_join(df: DataFrame, lookup_df: DataFrame, key: Sequence[str]) -> DataFrame:
    """Left join `df` to a much larger `lookup_df` on its key. Unmatched rows get nulls.

    An outer join cannot broadcast its preserved side. The preceding semi join can broadcast that
    side's keys, which avoids shuffling the full lookup table when Spark finds the key set small.
    """
    return join_many_to_one(
        df, semi_join(lookup_df, df.select(*key).distinct(), key), key, "left"
    )


def merge(
    target: DataFrame, changes: DataFrame, key: Sequence[str], removes: str = "false"
) -> DataFrame:
    """Return `target` with `changes` applied. Keys in `changes` must be unique.

    A change that matches the `removes` condition deletes its row; other changes are full-row
    upserts. Target rows without a matching change are kept as they are.
    """
    upserts = changes.filter(f"NOT ({removes})").select(*target.columns)
    return anti_join(target, changes, key).unionByName(upserts)


def repeated_keys(df: DataFrame, key: Sequence[str]) -> DataFrame:
    """Return the duplicate keys with their `row_count`. Nulls are grouped together."""
    return df.groupBy(*key).agg(*named(row_count="count(*)")).filter("row_count > 1")


def find_groups_with_duplicates(
    df: DataFrame, group_by: Sequence[str], column: str
) -> DataFrame:
    """Return the groups with duplicate values in `column`. A group may appear more than once.

    Integers are checked with a bitmap per bucket of 64 values: a bucket has duplicates if it has
    more rows than set bits. For sequential keys, this shuffles 1/64 as much as `repeated_keys`.
    """
    if not isinstance(df.schema[column].dataType, IntegralType):
        return repeated_keys(df, list(dict.fromkeys([*group_by, column]))).select(
            *group_by
        )
    bit_count = f"bit_count(bit_or(shiftleft(1L, int(nvl({column}, 0) & 63))))"
    buckets = df.groupBy(*group_by, *named(_run=f"shiftright({column}, 6)"))
    return (
        buckets.agg(*named(_repeats=f"count(*) > {bit_count}"))
        .filter("_repeats")
        .select(*group_by)
    )
