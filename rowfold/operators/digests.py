"""Digests of whole tables and of key ranges.

Digests are sums of row hashes, so they are computed in parallel and are independent of row order
and partitioning. They detect accidental corruption but do not protect against tampering.
"""

from collections.abc import Sequence
from itertools import pairwise

from pyspark.sql import DataFrame

from rowfold.functions.sql import named, sum_or_zero
from rowfold.operators.frames import union_and_sum, union_by_name
from rowfold.workspace import materialize

_NUM_LANES = 4
_LANE_DIGITS = 15


def table_digest(rows: DataFrame, content: str, **aggregates: str) -> DataFrame:
    """Return one row with the `digest` of the string expression `content` and any `aggregates`.

    Each value's SHA-256 is split into lanes that are summed separately. Unlike XOR, a sum does not
    let duplicate rows cancel out.
    """
    lanes = (
        f"conv(substr(_hash, {lane * _LANE_DIGITS + 1}, {_LANE_DIGITS}), 16, 10)"
        for lane in range(_NUM_LANES)
    )
    sums = ", ".join(
        sum_or_zero(f"CAST(bigint({lane}) AS DECIMAL(28, 0))") for lane in lanes
    )
    hashed = rows.select("*", *named(_hash=f"sha2({content}, 256)"))
    return hashed.agg(
        *named(digest=f"sha2(concat_ws(':', count(*), {sums}), 256)", **aggregates)
    )


def content_digest(*tables: DataFrame) -> str:
    """Compute a cheap digest of all values in the tables for change detection."""
    hashes = union_by_name(
        table.selectExpr(f"CAST(xxhash64({index}, *) AS DECIMAL(28, 0)) AS row_hash")
        for index, table in enumerate(tables)
    )
    return hashes.selectExpr(
        "sha2(concat_ws(':', count(*), sum(row_hash)), 256)"
    ).first()[0]


def find_mismatched_ranges(
    source: DataFrame, target: DataFrame, widths: Sequence[int]
) -> DataFrame:
    """Find the key ranges where two tables of `key` and `size` differ, at each of the `widths`.

    Ranges are compared by a digest of their keys and sizes, so differences cannot cancel out. Each
    level searches only the mismatched ranges of the previous, wider level. Returns `width`,
    `range_start`, `source_keys`, `source_size`, `target_keys` and `target_size`.
    """
    if any(wide % narrow for wide, narrow in pairwise(widths)):
        raise ValueError("each width must be a multiple of the next")

    def range_start_expr(key: str, width: int) -> str:
        return f"{key} - pmod({key}, {width})"

    def hash_rows(rows: DataFrame, side: str, sign: str) -> DataFrame:
        return rows.selectExpr(
            f"{range_start_expr('key', widths[-1])} AS leaf",
            f"1L AS {side}_keys",
            f"CAST(size AS BIGINT) AS {side}_size",
            f"{sign}CAST(xxhash64(key, CAST(size AS BIGINT)) AS DECIMAL(28, 0)) AS imbalance",
        )

    hashed_dfs = [hash_rows(source, "source", "+"), hash_rows(target, "target", "-")]
    leaves = materialize(union_and_sum(hashed_dfs, by=["leaf"]), "range-summaries")
    sums = {
        name: f"sum({name})"
        for name in leaves.columns
        if name not in ("leaf", "imbalance")
    }

    # Every level also partitions by the widest range, so all levels share a single shuffle.
    levels, partition_cols = [], []
    for width in widths:
        column = f"start_{width}"
        partition_cols.append(column)
        leaves = (
            leaves.selectExpr("*", f"{range_start_expr('leaf', width)} AS {column}")
            .selectExpr(
                "*",
                f"sum(imbalance) OVER (PARTITION BY {', '.join(partition_cols)}) AS total",
            )
            .filter("total != 0")
            .drop("total")
        )
        summary = named(
            width=f"{width}L", range_start=range_start_expr("min(leaf)", width), **sums
        )
        levels.append(
            leaves.groupBy(*partition_cols).agg(*summary).drop(*partition_cols)
        )
    return union_by_name(levels)
