"""Approximate aggregates using fixed-size sketches.

Each task keeps one sketch per measure. Sketches are merged in two stages, so that no single task
has to read one sketch for every input split.
"""

from pyspark.sql import DataFrame

from rowfold.functions.sql import named

_MERGE_BUCKETS = 256

# 2^14 registers give a standard error of 0.8 percent.
_HLL_BITS = 14

# A frequent-items sketch with m counters has an error of at most 3.5 / m of the row count. Using
# 16 / min_share counters keeps the error below a quarter of min_share.
_COUNTERS_PER_SHARE = 16


def _with_merge_bucket(df: DataFrame) -> DataFrame:
    return df.selectExpr("*", f"pmod(spark_partition_id(), {_MERGE_BUCKETS}) AS merger")


def estimate_distinct_counts(df: DataFrame) -> DataFrame:
    """Return a HyperLogLog `estimate` of the distinct non-null `value` count per `measure`."""
    # Hash first so that empty strings are counted; the sketch would otherwise skip them.
    hash_expr = "IF(value IS NULL, NULL, xxhash64(value))"
    return (
        _with_merge_bucket(df)
        .groupBy("measure", "merger")
        .agg(*named(sketch=f"hll_sketch_agg({hash_expr}, {_HLL_BITS})"))
        .groupBy("measure")
        .agg(*named(estimate="hll_sketch_estimate(hll_union_agg(sketch))"))
    )


def find_frequent_values(df: DataFrame, min_share: float) -> DataFrame:
    """For each `measure`, find every `value` that occurs in at least `min_share` of its rows.

    Values below half that share are never reported. The error in `estimated_rows` is at most
    `min_share / 4` of `table_rows`, which is exact.
    """
    num_counters = round(_COUNTERS_PER_SHARE / min_share)
    top_k = round(2 / min_share)
    top_k_expr = (
        f"approx_top_k_estimate(approx_top_k_combine(sketch, {num_counters}), {top_k})"
    )
    return (
        _with_merge_bucket(df)
        .groupBy("measure", "merger")
        .agg(
            *named(
                sketch=f"approx_top_k_accumulate(value, {num_counters})",
                rows="count(*)",
            )
        )
        .groupBy("measure")
        .agg(*named(top=top_k_expr, table_rows="sum(rows)"))
        .selectExpr("measure", "inline(top) AS (value, estimated_rows)", "table_rows")
        .filter(f"estimated_rows >= {0.75 * min_share}D * table_rows")
    )
