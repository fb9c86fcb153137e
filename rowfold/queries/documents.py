"""Alternative document models and exports of the stored collection."""

from pyspark.sql import DataFrame, SparkSession

from rowfold.jobs import exports
from rowfold.plans import collection, customers, sizing, warehouse
from rowfold.sources.catalog import SOURCE, read_tables
from rowfold.workspace import new_scratch_path

_WAREHOUSE_TABLES = ("customer", "orders", "lineitem")

# MongoDB's maximum document size.
MAX_DOCUMENT_BYTES = 16 * 1024 * 1024


def document_sizes(
    spark: SparkSession, folder: str, limit: int = MAX_DOCUMENT_BYTES
) -> DataFrame:
    """Compute each order document's stored size in bytes and check it against `limit`."""
    return sizing.document_sizes(*read_tables(spark, folder, *SOURCE), limit)


def split_large_orders(
    spark: SparkSession, folder: str, page_size: int = 50
) -> DataFrame:
    """Paginate each order's items to keep document sizes bounded."""
    return sizing.paginate_order_items(*read_tables(spark, folder, *SOURCE), page_size)


def customer_documents(spark: SparkSession, folder: str, recent: int = 20) -> DataFrame:
    """Build one document per customer, with lifetime totals and their most recent orders."""
    return customers.customer_documents(*read_tables(spark, folder, *SOURCE), recent)


def nest_shared_orders(spark: SparkSession, folder: str) -> DataFrame:
    """Build order documents from the warehouse tables, including orders with no line items."""
    return warehouse.build_order_documents(
        *read_tables(spark, folder, *_WAREHOUSE_TABLES)
    )


def nest_three_levels(spark: SparkSession, folder: str) -> DataFrame:
    """Build customer documents from the warehouse tables, with nested orders and their line items."""
    return warehouse.customer_documents(*read_tables(spark, folder, *_WAREHOUSE_TABLES))


def inspect_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Return summary fields for each document referenced by an `inspect` request."""
    documents, requests = read_tables(
        spark, folder, "stored_documents", "edit_requests"
    )
    keys = requests.filter("request_type = 'inspect'").selectExpr("order_id AS _id")
    return collection.inspect(documents, keys)


def export_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Export the collection as canonical JSON lines sorted by key, each with its size and hash."""
    (documents,) = read_tables(spark, folder, "stored_documents")
    return exports.export_json_lines(documents, new_scratch_path(spark, "export"))


def unnest_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Flatten the collection into order and item tables, and return the items."""
    (documents,) = read_tables(spark, folder, "stored_documents")
    _, items = exports.unnest(documents, new_scratch_path(spark, "unnested"))
    return items
