"""Queries that read untrusted extracts (JSON summaries of a source and target) and export new ones."""

from pyspark.sql import DataFrame, SparkSession

from rowfold.jobs import exports
from rowfold.operators.census import profile_json_fields
from rowfold.plans import extract_comparison, extracts
from rowfold.plans.categories import CATEGORIES
from rowfold.sources.catalog import SOURCE_AND_TARGET, read_tables, repartition_if_small
from rowfold.workspace import new_scratch_path, write_table


def _lines(spark: SparkSession, folder: str) -> DataFrame:
    return repartition_if_small(*read_tables(spark, folder, "extract_lines"))


def reconcile_extracts(spark: SparkSession, folder: str) -> DataFrame:
    """Reconcile each extract, then write and return its redacted report and exit status."""
    (manifests,) = read_tables(spark, folder, "extract_manifests")
    reports = extract_comparison.reconcile_extracts(_lines(spark, folder), manifests)
    return write_table(reports, new_scratch_path(spark, "extract-reports"))


def _export_extract(spark: SparkSession, folder: str) -> list[DataFrame]:
    tables = read_tables(spark, folder, *SOURCE_AND_TARGET)
    return exports.export_summaries(
        *tables, extract_id=1, folder=new_scratch_path(spark, "summaries")
    )


def export_summaries(spark: SparkSession, folder: str) -> DataFrame:
    """Export the source tables and stored collection as one extract and return its JSON lines."""
    lines, _ = _export_extract(spark, folder)
    return lines


def reconcile_summaries(spark: SparkSession, folder: str) -> DataFrame:
    """Count mismatches by category using only the exported summaries, as a third party would.

    Unlike `reconcile_target`, this round-trips the data through JSON and uses no digests.
    Both must produce the same counts.
    """
    lines, manifest = _export_extract(spark, folder)
    report = extract_comparison.reconcile_extracts(
        repartition_if_small(lines), manifest
    )
    return report.unpivot([], list(CATEGORIES), "category", "n").filter("n > 0")


def extract_boundary_check(spark: SparkSession, folder: str) -> DataFrame:
    """Check that each extract is readable and matches the counts in its manifest."""
    (manifests,) = read_tables(spark, folder, "extract_manifests")
    return extracts.check_boundaries(
        extracts.compute_line_sizes(_lines(spark, folder)), manifests
    )


def scan_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Parse the JSON documents into typed rows, quarantining lines that are not JSON objects."""
    return exports.import_json_lines(
        _lines(spark, folder), new_scratch_path(spark, "scanned-documents")
    )


def index_first_wins(spark: SparkSession, folder: str) -> DataFrame:
    """Classify each record as kept, a duplicate of an earlier key, or missing a valid key."""
    return extracts.classify_duplicates(_lines(spark, folder))


def extract_source_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Find arithmetic errors that would make a source record an invalid baseline for reconciliation."""
    return extracts.check_source_totals(_lines(spark, folder))


def assert_stale(spark: SparkSession, folder: str) -> DataFrame:
    """For each extract, whether its keys confirm a stale target with a soft-deleted order in it."""
    return extracts.check_stale_targets(_lines(spark, folder))


def parse_money(spark: SparkSession, folder: str) -> DataFrame:
    """Extract all money values from the JSON documents, normalizing valid ones to exact canonical form."""
    return extracts.extract_money_values(_lines(spark, folder))


def document_field_census(spark: SparkSession, folder: str) -> DataFrame:
    """Profile the observed schema of the JSON documents, with counts per field path and type."""
    return profile_json_fields(
        _lines(spark, folder).filter(extracts.TARGET.holds), "line_id", "body"
    )
