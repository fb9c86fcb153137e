"""Reconcile and fingerprint the target. The reports contain no record keys or field values."""

import logging
from collections import Counter
from collections.abc import Callable, Mapping
from dataclasses import dataclass
from decimal import Decimal
from typing import Any, Self

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame

from rowfold.actions import background, count_rows, run_concurrently
from rowfold.errors import GuardError, SchemaMismatchError
from rowfold.plans import categories, collection, comparison, expected
from rowfold.sources.catalog import Catalog, read_source
from rowfold.sources.collection import Documents, as_stored
from rowfold.sources.files import write_json
from rowfold.workspace import PartitionedTable, new_scratch_path

LOG = logging.getLogger(__name__)

_SPARK_ERRORS = (PySparkException, Py4JJavaError)


@dataclass(frozen=True)
class Report:
    """Reconciliation result: four summary counts and the nonzero mismatch counts by category."""

    counts: Mapping[str, int]
    mismatches: Mapping[str, int]

    @classmethod
    def of(cls, metrics: Mapping[str, int]) -> Self:
        """Build a report from metrics, treating missing ones as 0."""
        return cls(
            {name: metrics.get(name, 0) for name in categories.COUNTS},
            {
                name: metrics[name]
                for name in categories.CATEGORIES
                if metrics.get(name)
            },
        )

    @classmethod
    def from_json(cls, content: Mapping[str, Any]) -> Self:
        """Deserialize a report from the output of `as_json`."""
        return cls(content["counts"], content["mismatch_categories"])

    @property
    def passed(self) -> bool:
        """Whether the source and target match."""
        return not self.mismatches

    @property
    def mismatch_count(self) -> int:
        """The total number of mismatches across all categories."""
        return sum(self.mismatches.values())

    @property
    def exit_status(self) -> int:
        """0 on success, 1 on a mismatch, 2 if an input could not be read."""
        if "boundary_error" in self.mismatches:
            return categories.FAILED
        return categories.CLEAN if self.passed else categories.MISMATCH

    def as_json(self) -> dict[str, Any]:
        """Return the report as a JSON-serializable dictionary."""
        return {
            "counts": dict(self.counts),
            "mismatch_categories": dict(self.mismatches),
            "mismatch_count": self.mismatch_count,
            "passed": self.passed,
            "schema_version": categories.SCHEMA_VERSION,
        }

    def require_stale(self) -> int:
        """The number of stored documents of soft-deleted orders; fails if it found none."""
        if not {"stale_target", "deleted_order_present"} <= self.mismatches.keys():
            raise GuardError("the report shows no document of a soft-deleted order")
        return self.mismatches["deleted_order_present"]


@dataclass(frozen=True)
class Fingerprint:
    """Checksum and totals for a collection. Equal content produces equal fingerprints."""

    schema_version: int
    document_count: int
    embedded_item_count: int
    total_amount: Decimal
    business_sha256: str

    @classmethod
    def of(cls, documents: DataFrame) -> Self:
        """Compute the fingerprint in a single pass."""
        return cls(**collection.fingerprint(documents).first().asDict())

    def as_json(self) -> dict[str, Any]:
        """Return the fingerprint as a JSON-serializable dictionary, excluding `total_amount`."""
        return {
            name: value for name, value in vars(self).items() if name != "total_amount"
        }


def compare(orders: DataFrame, items: DataFrame, documents: DataFrame) -> Report:
    """Compare the source with documents in either schema. A matching target needs only one pass.

    Keys are expected to be unique. Any extra rows for a key are counted as duplicates and excluded
    from the comparison.
    """
    stored = as_stored(documents)
    if not comparison.has_duplicate_keys(orders, stored):
        return Report.of(_tally(orders, items, stored))
    deduped_orders, deduped_documents = comparison.deduplicate_keys(orders, stored)
    metrics = _tally(deduped_orders, items, deduped_documents)
    active_count, target_count = count_rows(expected.kept(orders), stored)
    metrics["duplicate_source_key"] = active_count - metrics["active_source_orders"]
    metrics["duplicate_target_key"] = target_count - metrics["target_documents"]
    return Report.of(metrics)


def _tally(orders: DataFrame, items: DataFrame, stored: DataFrame) -> Counter:
    def collect_metrics(
        aggregate: Callable[..., DataFrame], *tables: DataFrame
    ) -> Counter:
        return Counter(aggregate(*tables).first().asDict())

    spark = orders.sparkSession
    with background(spark) as submit:
        futures = [
            submit(collect_metrics, comparison.deleted_item_tally, items, stored)
        ]
        keys = comparison.compare_keys(orders, items, stored)
        compared = PartitionedTable(
            keys, "suspect", new_scratch_path(spark, "compared-keys")
        ).write()
        futures.append(submit(collect_metrics, comparison.key_tally, compared.whole()))
        if compared.folder(True):
            flagged_keys = compared.part(True)
            futures.append(
                submit(
                    collect_metrics, comparison.own_lines_tally, flagged_keys, stored
                )
            )
            futures.append(
                submit(
                    collect_metrics,
                    comparison.suspect_tally,
                    flagged_keys,
                    items,
                    stored,
                )
            )
    return sum((future.result() for future in futures), Counter())


def reconcile(source: Catalog, target: Documents, report_path: str) -> Report:
    """Compare the source and target without modifying either, and write the report as JSON."""
    inputs_opened = False
    try:
        orders, items = read_source(source)
        documents = target.read()
        inputs_opened = True
        report = compare(orders, items, documents)
    except (SchemaMismatchError, *_SPARK_ERRORS) as error:
        # Files are read lazily, so a corrupt file is only detected during the comparison.
        if inputs_opened and "FAILED_READ_FILE" not in str(error):
            raise
        LOG.error(
            "an input of the reconciliation is unreadable: %s", type(error).__name__
        )
        report = Report.of({"boundary_error": 1})
    write_json(source.spark, report_path, report.as_json())
    return report


def verify(
    orders: DataFrame, items: DataFrame, documents: DataFrame, folder: str
) -> tuple[Report, Fingerprint]:
    """Reconcile and fingerprint the documents, and write both results into `folder`."""
    spark = orders.sparkSession
    report, fingerprint = run_concurrently(
        spark,
        lambda: compare(orders, items, documents),
        lambda: Fingerprint.of(documents),
    )
    write_json(spark, f"{folder}/report.json", report.as_json())
    write_json(spark, f"{folder}/fingerprint.json", fingerprint.as_json())
    return report, fingerprint
