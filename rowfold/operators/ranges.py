"""Key range predicates that are pushed down to the scan to skip row groups."""

from itertools import pairwise

from pyspark.sql import DataFrame

from rowfold.functions.sql import named

_MAX_BLOCKS = 4096


def build_range_filter(df: DataFrame, column: str, max_ranges: int = 64) -> str:
    """Build a predicate covering every value of the integer `column`, with few false positives.

    The values are summarised in a bounded number of blocks, and the widest gaps between blocks are
    excluded. `df` may be scanned several times, so it should be cheap to read.
    """
    for bits in range(8, 64, 4):
        blocks = df.dropna(subset=[column]).groupBy(
            *named(block=f"shiftright({column}, {bits})")
        )
        bounds_df = blocks.agg(*named(low=f"min({column})", high=f"max({column})"))
        if (
            len(bounds := sorted(bounds_df.limit(_MAX_BLOCKS + 1).collect()))
            <= _MAX_BLOCKS
        ):
            break
    if not bounds:
        return "false"
    gaps = [(left.high, right.low) for left, right in pairwise(bounds)]
    widest_gaps = sorted(gaps, key=lambda gap: gap[0] - gap[1])[: max_ranges - 1]
    excluded_gaps = sorted(gap for gap in widest_gaps if gap[1] - gap[0] > 1 << bits)
    endpoints = [
        bounds[0].low,
        *(end for gap in excluded_gaps for end in gap),
        bounds[-1].high,
    ]
    ranges = zip(endpoints[::2], endpoints[1::2], strict=True)
    return " OR ".join(
        f"({column} >= {low}L AND {column} <= {high}L)" for low, high in ranges
    )


def build_partition_predicates(
    column: str, lower: int, upper: int, num_partitions: int
) -> list[str]:
    """Build predicates so that each row matches exactly one. The first and last are open-ended."""
    bounds = sorted(
        {
            lower + (upper - lower) * i // num_partitions
            for i in range(1, num_partitions)
        }
    )
    if not bounds:
        return ["true"]
    interior = (
        f"{column} >= {low}L AND {column} < {high}L" for low, high in pairwise(bounds)
    )
    return [
        f"{column} < {bounds[0]}L OR {column} IS NULL",
        *interior,
        f"{column} >= {bounds[-1]}L",
    ]
