"""Queries that copy the relational tables and apply staged deliveries and edit requests."""

from pyspark.sql import DataFrame, SparkSession

from rowfold import schemas
from rowfold.jobs import deliveries, discovery, edits
from rowfold.operators.frames import union_by_name
from rowfold.operators.keyed import join_many_to_one
from rowfold.plans.expected import with_totals
from rowfold.sources.catalog import (
    SOURCE,
    STAGED,
    KeyRanges,
    dataset_catalog,
    read_tables,
)
from rowfold.sources.folder import FolderTable
from rowfold.sources.relational import SourceCopy
from rowfold.workspace import new_scratch_path


def _create_working_copy(
    spark: SparkSession, folder: str, purpose: str
) -> tuple[SourceCopy, str]:
    """Return a working copy of the source tables and the path of its new scratch folder."""
    work_dir = new_scratch_path(spark, purpose)
    return (
        SourceCopy.at(
            spark, f"{work_dir}/tables", *read_tables(spark, folder, *SOURCE)
        ),
        work_dir,
    )


def _with_outcome(table: FolderTable, upserted_df: DataFrame) -> DataFrame:
    """Return the table after its first upsert, with each row's result in an `outcome` column."""
    key_columns = list(table.key)
    outcomes = union_by_name(
        upserted_df.select(*key_columns)
        .join(table.initial, key_columns, how)
        .selectExpr("*", f"'{outcome}' AS outcome")
        for outcome, how in (("overwritten", "semi"), ("inserted", "anti"))
    )
    return table.read().join(outcomes, key_columns, "left").fillna({"outcome": "kept"})


def scan_table(
    spark: SparkSession,
    folder: str,
    ranges: int | None = None,
    bounds: tuple[int, int] | None = None,
) -> DataFrame:
    """Stage a copy of the item table, reading it by key range without a shuffle."""
    return discovery.stage_table(
        dataset_catalog(spark, folder),
        "order_items",
        schemas.ORDER_ITEMS,
        KeyRanges("order_item_id", ranges, bounds),
        new_scratch_path(spark, "order-items"),
    )


def upsert_orders(spark: SparkSession, folder: str) -> DataFrame:
    """Upsert the staged orders by key and return the resulting order table."""
    source_copy, work_dir = _create_working_copy(spark, folder, "order-upsert")
    (orders,) = read_tables(spark, folder, "staged_orders")
    return _with_outcome(
        source_copy.orders,
        deliveries.upsert_orders(source_copy, orders, f"{work_dir}/screened"),
    )


def upsert_order_items(spark: SparkSession, folder: str) -> DataFrame:
    """Upsert the staged items that satisfy the table constraints and return the item table."""
    source_copy, work_dir = _create_working_copy(spark, folder, "item-upsert")
    orders, items = read_tables(spark, folder, *STAGED)
    deliveries.upsert_orders(source_copy, orders, f"{work_dir}/screened_orders")
    return _with_outcome(
        source_copy.items,
        deliveries.upsert_items(source_copy, items, f"{work_dir}/screened_items"),
    )


def seed_source(spark: SparkSession, folder: str) -> DataFrame:
    """Load the staged rows twice, auditing the source tables beforehand and after each load."""
    source_copy, work_dir = _create_working_copy(spark, folder, "seeding")
    return deliveries.seed(
        source_copy, *read_tables(spark, folder, *STAGED), f"{work_dir}/screened"
    )


def insert_checked(spark: SparkSession, folder: str) -> DataFrame:
    """Insert each staged batch atomically and report its constraint violations."""
    source_copy, work_dir = _create_working_copy(spark, folder, "batch-insert")
    return deliveries.insert_batches(
        source_copy, *read_tables(spark, folder, *STAGED), f"{work_dir}/verdicts"
    )


def update_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Apply valid updates and return every item with its order and the applied request IDs."""
    source_copy, work_dir = _create_working_copy(spark, folder, "updates")
    (requests,) = read_tables(spark, folder, "edit_requests")
    order_edits, item_edits = edits.update_rows(
        source_copy, requests, f"{work_dir}/verdicts"
    )

    def with_request_id(
        table: FolderTable, applied_requests: DataFrame, prefix: str
    ) -> DataFrame:
        request_ids = applied_requests.select(*table.key, "request_id")
        df = table.read().join(request_ids, list(table.key), "left")
        return df.withColumnsRenamed(
            {c: f"{prefix}_{c}" for c in ("updated_at", "request_id")}
        )

    items = with_request_id(source_copy.items, item_edits, "item")
    orders = with_request_id(source_copy.orders, order_edits, "order")
    return join_many_to_one(items, orders, ["order_id"], "left").select(
        "order_item_id",
        "order_id",
        "quantity",
        "item_updated_at",
        "order_status",
        "order_updated_at",
        "item_request_id",
        "order_request_id",
    )


def soft_delete(spark: SparkSession, folder: str) -> DataFrame:
    """Apply soft deletes and return every order's `is_deleted` flag and applied request ID."""
    source_copy, work_dir = _create_working_copy(spark, folder, "soft-deletes")
    (requests,) = read_tables(spark, folder, "edit_requests")
    applied_requests = edits.soft_delete(
        source_copy, requests, f"{work_dir}/verdicts"
    ).select("order_id", "request_id")
    delete_flags = source_copy.orders.read().select(
        "order_id", "is_deleted", "updated_at"
    )
    return delete_flags.join(applied_requests, "order_id", "left")


def restore_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Apply restore requests and return every order's `is_deleted` flag.

    A restored order with no active items cannot be migrated.
    """
    source_copy, work_dir = _create_working_copy(spark, folder, "restores")
    (requests,) = read_tables(spark, folder, "edit_requests")
    applied_requests = edits.restore(source_copy, requests, f"{work_dir}/verdicts")
    return (
        with_totals(source_copy.orders.read(), source_copy.items.read())
        .join(
            applied_requests.select("order_id", "request_id", "was_deleted"),
            "order_id",
            "left",
        )
        .selectExpr(
            "order_id",
            "is_deleted",
            "updated_at",
            "request_id",
            "was_deleted IS TRUE AS revived",
            "item_count AS live_items",
        )
    )
