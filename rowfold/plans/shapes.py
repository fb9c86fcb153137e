"""Cluster orders to select a small, representative set for migration dry runs."""

from pyspark.sql import DataFrame

from rowfold.functions.sql import named
from rowfold.operators.clustering import fit_centroids, with_nearest_centroid
from rowfold.plans.sizing import order_sizes
from rowfold.workspace import materialize

_FEATURE_COLUMNS = ("log_items", "log_total")


def cluster_orders(orders: DataFrame, items: DataFrame, max_clusters: int) -> DataFrame:
    """Cluster orders by log-scaled item count and total, and flag the one nearest each centroid."""
    feature_cols = named(
        log_items="ln(item_count)", log_total="log1p(double(greatest(order_total, 0)))"
    )
    features = materialize(
        order_sizes(orders, items).select("order_id", *feature_cols), "order-shapes"
    )
    assignments = with_nearest_centroid(
        features,
        _FEATURE_COLUMNS,
        fit_centroids(features, _FEATURE_COLUMNS, max_clusters),
    )
    # There is only one row per cluster, so this is small enough to broadcast.
    representatives = assignments.groupBy("cluster_no").agg(
        *named(typical="min(struct(distance, order_id))")
    )
    return assignments.join(representatives.hint("broadcast"), "cluster_no").selectExpr(
        "order_id",
        *_FEATURE_COLUMNS,
        "cluster_no",
        "centre[0] AS centre_items",
        "centre[1] AS centre_total",
        "order_id = typical.order_id AS representative",
    )
