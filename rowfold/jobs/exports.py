"""Import and export documents as JSON Lines, and flatten them into relational tables."""

from pyspark.sql import DataFrame

from rowfold.actions import run_concurrently
from rowfold.functions.sql import named
from rowfold.plans import collection, extracts, summaries
from rowfold.workspace import PartitionedTable, write_table


def export_json_lines(documents: DataFrame, path: str) -> DataFrame:
    """Write stored documents as canonical JSON Lines, sorted by key across files in name order.

    Returns each written line with its byte length and SHA-256 hash.
    """
    collection.to_canonical_json(documents.orderBy("document_id")).select(
        "body"
    ).write.text(path)
    return documents.sparkSession.read.text(path).select(
        *named(
            document_id=r"""bigint(regexp_extract(value, r'^\{"_id":(-?\d+)'))""",
            body="value",
            byte_length="bigint(octet_length(value))",
            content_sha256="sha2(value, 256)",
        )
    )


def export_summaries(
    orders: DataFrame,
    items: DataFrame,
    documents: DataFrame,
    extract_id: int,
    folder: str,
) -> list[DataFrame]:
    """Export source and target summaries in data folder layout; return the lines and manifest."""
    lines = summaries.build_summary_lines(orders, items, documents, extract_id)
    manifest = summaries.build_summary_manifest(orders, items, documents, extract_id)
    return run_concurrently(
        orders.sparkSession,
        lambda: write_table(lines, f"{folder}/extract_lines.parquet"),
        lambda: write_table(manifest, f"{folder}/extract_manifests.parquet"),
    )


def import_json_lines(lines: DataFrame, path: str) -> DataFrame:
    """Parse the document lines of extracts into typed rows, write them to `path` and return them.

    Lines that are not JSON objects go to the `malformed=true` partition with their raw text.
    """
    parsed = PartitionedTable(
        extracts.parse_documents(lines), "malformed", path
    ).write()
    return parsed.part(False).drop("body")


def unnest(documents: DataFrame, folder: str) -> list[DataFrame]:
    """Write stored documents as the tables `orders` and `order_items`, and return both."""
    return run_concurrently(
        documents.sparkSession,
        lambda: write_table(collection.order_rows(documents), f"{folder}/orders"),
        lambda: write_table(collection.item_rows(documents), f"{folder}/order_items"),
    )
