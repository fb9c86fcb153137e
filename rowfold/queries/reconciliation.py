"""Source-to-target reconciliation queries, from overall pass/fail to field-level differences."""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from rowfold.jobs.reconcile import Fingerprint, reconcile
from rowfold.plans import comparison, drift, expected, totals
from rowfold.queries.loads import LAST_LOAD
from rowfold.sources.catalog import (
    SOURCE_AND_TARGET,
    SOURCE,
    dataset_catalog,
    read_tables,
    repartition_if_small,
)
from rowfold.sources.collection import PathDocumentReader
from rowfold.sources.files import write_json
from rowfold.workspace import new_scratch_path

RANGE_WIDTHS = (32768, 4096, 512, 64, 8)


def reconcile_target(spark: SparkSession, folder: str) -> DataFrame:
    """Run the reconciliation and read the mismatch counts by category from its JSON report."""
    report_path = f"{new_scratch_path(spark, 'reconciliation')}/report.json"
    target = PathDocumentReader(spark, f"{folder}/stored_documents.parquet")
    reconcile(dataset_catalog(spark, folder), target, report_path)
    report = spark.read.json(
        report_path, schema="mismatch_categories map<string,bigint>"
    )
    return report.selectExpr("explode(mismatch_categories) AS (category, n)")


def fingerprint(spark: SparkSession, folder: str) -> DataFrame:
    """Write the collection's document count, item count and digest to JSON and read them back."""
    path = f"{new_scratch_path(spark, 'fingerprint')}/fingerprint.json"
    (documents,) = read_tables(spark, folder, "stored_documents")
    write_json(spark, path, Fingerprint.of(repartition_if_small(documents)).as_json())
    schema = """schema_version int, document_count bigint, embedded_item_count bigint,
        business_sha256 string"""
    return spark.read.json(path, schema=schema)


def expected_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Return the expected target documents, derived independently of the document builder."""
    return expected.build_expected_documents(*read_tables(spark, folder, *SOURCE))


def count_invariants(spark: SparkSession, folder: str) -> DataFrame:
    """Run a quick check that active order and item counts match the target's counts."""
    return totals.count_invariants(*read_tables(spark, folder, *SOURCE_AND_TARGET))


def control_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Return source and target order counts and amounts by order month and status, for sign-off."""
    return totals.compute_monthly_totals(
        *read_tables(spark, folder, *SOURCE_AND_TARGET)
    )


def sku_control_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Return source and target line, order and unit counts by SKU."""
    return totals.compute_product_totals(
        *read_tables(spark, folder, *SOURCE_AND_TARGET)
    )


def load_plan(spark: SparkSession, folder: str) -> DataFrame:
    """Dry-run a reload and return the planned action for each key."""
    return comparison.load_plan(*read_tables(spark, folder, *SOURCE_AND_TARGET))


def key_difference(spark: SparkSession, folder: str) -> DataFrame:
    """Find keys that exist only in the source or only in the target."""
    return drift.key_difference(
        *read_tables(spark, folder, "source_orders", "stored_documents")
    )


def header_mismatches(spark: SparkSession, folder: str) -> DataFrame:
    """Return mismatched header fields with their expected and stored values."""
    return drift.header_mismatches(
        *read_tables(spark, folder, "source_orders", "stored_documents")
    )


def item_mismatches(spark: SparkSession, folder: str) -> DataFrame:
    """Report how each mismatched item array differs from the source, compared by position."""
    return comparison.item_mismatches(*read_tables(spark, folder, *SOURCE_AND_TARGET))


def item_differences(spark: SparkSession, folder: str) -> DataFrame:
    """Find missing, extra, duplicate or changed items, matched by ID."""
    return drift.item_differences(*read_tables(spark, folder, *SOURCE_AND_TARGET))


def total_mismatches(spark: SparkSession, folder: str) -> DataFrame:
    """Find stored totals that do not exactly match their own line items or the source."""
    return comparison.total_mismatches(*read_tables(spark, folder, *SOURCE_AND_TARGET))


def deleted_items_present(spark: SparkSession, folder: str) -> DataFrame:
    """Find soft-deleted items that are still embedded in a document."""
    tables = read_tables(spark, folder, "source_order_items", "stored_documents")
    return drift.deleted_items_present(*tables)


def misplaced_items(spark: SparkSession, folder: str) -> DataFrame:
    """Find items embedded in an order they do not belong to."""
    tables = read_tables(spark, folder, "source_order_items", "stored_documents")
    return drift.misplaced_items(*tables)


def narrow_drift_ranges(
    spark: SparkSession, folder: str, widths: Sequence[int] = RANGE_WIDTHS
) -> DataFrame:
    """Find the key ranges that contain drift, from the widest to the narrowest."""
    return drift.find_drift_ranges(
        *read_tables(spark, folder, *SOURCE_AND_TARGET), widths
    )


def bookmark_blind_spots(
    spark: SparkSession, folder: str, mark: datetime = LAST_LOAD
) -> DataFrame:
    """Measure the drift an incremental load would miss with a key or update-time bookmark."""
    return drift.bookmark_blind_spots(
        *read_tables(spark, folder, *SOURCE_AND_TARGET), mark
    )
