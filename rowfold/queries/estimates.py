"""Low-cost estimates for planning and early warning, using samples, sketches and small models."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from rowfold.operators.bloom import BloomFilter
from rowfold.plans import risk, sampling, shapes, sizing
from rowfold.plans.orders import IS_ACTIVE
from rowfold.sources.catalog import SOURCE_AND_TARGET, SOURCE, read_tables
from rowfold.workspace import new_scratch_path, write_table

PERMILLES = (500, 900, 990, 999, 1000)


def bounded_sample(
    spark: SparkSession, folder: str, most_orders: int = 101, most_items: int = 1001
) -> DataFrame:
    """Sample the first keys of each key list for a deterministic spot check."""
    return sampling.sample_first_keys(
        *read_tables(spark, folder, *SOURCE_AND_TARGET), most_orders, most_items
    )


def sampled_reconciliation(
    spark: SparkSession, folder: str, fraction: float = 0.1
) -> DataFrame:
    """Estimate the proportions of missing, outdated and correct documents from a sample."""
    return sampling.estimate_load_plan(
        *read_tables(spark, folder, *SOURCE_AND_TARGET), fraction
    )


def balanced_key_ranges(
    spark: SparkSession, folder: str, ranges: int = 64
) -> DataFrame:
    """Partition order keys into ranges with similar item counts, for parallel or phased processing."""
    return sizing.balanced_key_ranges(
        *read_tables(spark, folder, "source_order_items"), ranges
    )


def approx_distinct_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate distinct key counts in the source and target; a difference is an early sign of drift."""
    return sizing.estimate_distinct_keys(
        *read_tables(spark, folder, *SOURCE_AND_TARGET)
    )


def approx_order_quantiles(
    spark: SparkSession, folder: str, permilles: Sequence[int] = PERMILLES
) -> DataFrame:
    """Estimate quantiles of items per document and of order totals, for sizing the target."""
    return sizing.estimate_order_quantiles(
        *read_tables(spark, folder, *SOURCE), permilles
    )


def approx_hot_keys(spark: SparkSession, folder: str, share: float = 0.01) -> DataFrame:
    """Find hot keys that would overload a shard if their column were used as the shard key."""
    return sizing.find_hot_keys(*read_tables(spark, folder, *SOURCE), share)


def approx_missing_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Find active orders that definitely have no document, using a Bloom filter of document keys."""
    orders, documents = read_tables(spark, folder, "source_orders", "stored_documents")
    bloom_filter = BloomFilter.write(
        documents, "document_id", new_scratch_path(spark, "key-summary")
    )
    return bloom_filter.surely_absent(
        orders.filter(IS_ACTIVE).select("order_id", "updated_at"), "order_id"
    )


def drift_risk_model(
    spark: SparkSession, folder: str, hold_out_every: int = 5
) -> DataFrame:
    """Fit and save a model on the training split, then score each holdout document's risk of being outdated."""
    examples = risk.build_labelled_features(
        *read_tables(spark, folder, "source_orders", "stored_documents")
    )
    is_holdout = f"pmod(document_id, {hold_out_every}) = 0"
    fitted = risk.fit(examples.filter(f"NOT {is_holdout}"))
    model = write_table(fitted, new_scratch_path(spark, "risk-model"))
    return risk.score_documents(model, examples.filter(is_holdout)).select(
        "document_id", "outdated", "risk"
    )


def order_shape_clusters(
    spark: SparkSession, folder: str, clusters: int = 8
) -> DataFrame:
    """Cluster orders by size and value, and select one representative order per cluster."""
    return shapes.cluster_orders(*read_tables(spark, folder, *SOURCE), clusters)
