"""Skew-tolerant running aggregates within ordered groups.

A window function sorts a whole group in one task, which is optimal for small groups but becomes a
bottleneck for heavily skewed ones. Group sizes are therefore computed first, and large groups are
split into blocks of contiguous sort key values. Each block is scanned independently and combined
with a carry-in value computed from the aggregates of the preceding blocks.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, replace
from typing import Self

from pyspark.sql import DataFrame

from rowfold.functions.sql import named
from rowfold.operators.keyed import join_many_to_one
from rowfold.workspace import materialize

# A window partition holds at most LARGE_GROUP rows, and a block spans 2^12 sort key values.
LARGE_GROUP = 20_000
BLOCK_BITS = 12

_COMBINE_EXPRESSIONS = {
    "sum": "coalesce({0} + {1}, {0}, {1})",
    "min": "least({0}, {1})",
    "max": "greatest({0}, {1})",
}


@dataclass(frozen=True)
class RunningAggregate:
    """`sum`, `min` or `max` of `value` over a group's preceding rows, or following ones if `after`.

    The current row is excluded, and the result is null when the window frame is empty.
    """

    function: str
    value: str
    after: bool = False


@dataclass(frozen=True)
class OrderedGroups:
    """A grouping and sort order, along with the groups that are too large for a single task.

    Attributes:
        group: The grouping columns; if empty, the whole table is one group.
        order: An integer sort column with few duplicates per group, followed by tie-breakers.
        span: The range of the first sort column, in blocks; None if no group is large.
        large: The keys of the large groups.
    """

    group: Sequence[str]
    order: Sequence[str]
    span: int | None = None
    large: DataFrame | None = None

    @classmethod
    def measure(
        cls,
        df: DataFrame,
        group_by: Sequence[str],
        order_by: Sequence[str],
        sizes: DataFrame | None = None,
    ) -> Self:
        """Detect the large groups. The result is valid for `df` and any subset of its rows.

        Pass `sizes` to reuse a precomputed `size` for each group.
        """
        large_keys = None
        if group_by:
            sizes = (
                df.groupBy(*group_by).agg(*named(size="count(*)"))
                if sizes is None
                else sizes
            )
            large_keys = sizes.filter(f"size > {LARGE_GROUP}").select(*group_by)
            if large_keys.count() == 0:
                return cls(group_by, order_by)
            large_keys = materialize(large_keys, "large-groups")
        block = f"shiftright(CAST({order_by[0]} AS BIGINT), {BLOCK_BITS})"
        return cls(
            group_by,
            order_by,
            df.selectExpr(f"max({block}) - min({block})").first()[0],
            large_keys,
        )

    def with_running(self, df: DataFrame, **aggs: RunningAggregate) -> DataFrame:
        """Add a column for each running aggregate."""
        group_by, order_by = self.group, self.order
        if self.span is None:
            return _scan_with_window(df, group_by, order_by, aggs)
        if self.large is None:
            return _scan_in_blocks(df, group_by, order_by, aggs, self.span)
        small_df, large_df = (
            join_many_to_one(df, self.large, group_by, how) for how in ("anti", "semi")
        )
        return _scan_with_window(small_df, group_by, order_by, aggs).unionByName(
            _scan_in_blocks(large_df, group_by, order_by, aggs, self.span)
        )

    def with_position(self, df: DataFrame) -> DataFrame:
        """Add `position`, the 0-based row number within each group."""
        return self.with_running(df, position=RunningAggregate("sum", "1")).fillna(
            {"position": 0}
        )


def _scan_with_window(
    df: DataFrame,
    group_by: Sequence[str],
    order_by: Sequence[str],
    aggs: Mapping[str, RunningAggregate],
) -> DataFrame:
    partition_clause = f"PARTITION BY {', '.join(group_by)}" if group_by else ""

    def window_expr(agg: RunningAggregate) -> str:
        ordering = ", ".join(
            f"{column} DESC" if agg.after else column for column in order_by
        )
        return (
            f"{agg.function}({agg.value}) OVER ({partition_clause} ORDER BY {ordering}"
            " ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)"
        )

    return df.select(
        "*", *named(**{name: window_expr(agg) for name, agg in aggs.items()})
    )


def _scan_in_blocks(
    df: DataFrame,
    group_by: Sequence[str],
    order_by: Sequence[str],
    aggs: Mapping[str, RunningAggregate],
    span: int,
) -> DataFrame:
    """Run a blockwise prefix scan, recursing on the block summaries if there are too many."""
    blocks_df = df.select(
        "*", *named(_block=f"shiftright({order_by[0]}, {BLOCK_BITS})")
    )
    summaries = blocks_df.groupBy(*group_by, *named(_place="_block")).agg(
        *named(
            **{
                f"_own_{name}": f"{agg.function}({agg.value})"
                for name, agg in aggs.items()
            }
        )
    )
    carry_aggs = {
        f"_carry_{name}": replace(agg, value=f"_own_{name}")
        for name, agg in aggs.items()
    }
    if span < LARGE_GROUP:
        carry_df = _scan_with_window(summaries, group_by, ["_place"], carry_aggs)
    else:
        carry_df = _scan_in_blocks(
            summaries, group_by, ["_place"], carry_aggs, span >> BLOCK_BITS
        )

    block_key = [*group_by, "_block"]
    joined_df = blocks_df.join(
        carry_df.selectExpr(*group_by, "_place AS _block", *carry_aggs), block_key
    )
    combined = {
        n: _COMBINE_EXPRESSIONS[agg.function].format(n, f"_carry_{n}")
        for n, agg in aggs.items()
    }
    return _scan_with_window(joined_df, block_key, order_by, aggs).select(
        *df.columns, *named(**combined)
    )
