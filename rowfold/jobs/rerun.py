"""Verify that reruns are safe by simulating changes between loads on working copies."""

from typing import Any

from pyspark.sql import DataFrame

from rowfold.actions import background, run_concurrently
from rowfold.jobs import edits
from rowfold.jobs.reconcile import Fingerprint, Report, verify
from rowfold.jobs.snapshot import Snapshot
from rowfold.jobs.stale import delete_with_count_check
from rowfold.operators.keyed import semi_join
from rowfold.sources.collection import open_folder_collection
from rowfold.sources.folder import FolderTable
from rowfold.sources.relational import SourceCopy
from rowfold.workspace import new_scratch_path

# Expected result per phase: (reconciliation passes, fingerprint matches the baseline).
EXPECTED_OUTCOMES = {
    "baseline": (True, True),
    "unchanged_second_run": (True, True),
    "controlled_replacement": (True, False),
    "stale_target_detection": (False, True),
    "targeted_stale_resolution": (True, False),
    "reset": (True, True),
}


def simulate_reruns(
    orders: DataFrame, items: DataFrame, requests: DataFrame, folder: str
) -> list[dict[str, Any]]:
    """Run the six phases in `folder` and return a summary of the target after each.

    The `update` and `soft_delete` requests supply the changes. The working copies are reset first,
    so an interrupted simulation can safely be restarted.
    """
    spark = orders.sparkSession
    source = SourceCopy.at(spark, f"{folder}/source")
    target = open_folder_collection(spark, f"{folder}/target")
    load = Snapshot("rerun-proof", source, target, f"{folder}/runs").run
    results_folder = new_scratch_path(spark, "verdicts")

    with source.folder.publishing():
        run_concurrently(
            spark,
            lambda: source.orders.replace(orders),
            lambda: source.items.replace(items),
            lambda: target.replace(target.read().limit(0)),
        )

    # Reads are immutable snapshots, so each phase can be verified while the next one runs.
    futures = {}
    with background(spark) as submit:

        def submit_check(phase: str) -> None:
            tables = (source.orders.read(), source.items.read(), target.read())
            futures[phase] = submit(verify, *tables, f"{folder}/reports/{phase}")

        load()
        submit_check("baseline")

        load()
        submit_check("unchanged_second_run")

        order_edits, item_edits = edits.update_rows(
            source, requests, f"{results_folder}/update"
        )
        _compact(source, source.orders, source.items)
        load()
        submit_check("controlled_replacement")

        with source.folder.publishing():
            run_concurrently(
                spark,
                lambda: _revert_edits(source.orders, order_edits, orders),
                lambda: _revert_edits(source.items, item_edits, items),
            )
        _compact(source, source.orders, source.items)
        load()
        deleted = edits.soft_delete(source, requests, f"{results_folder}/soft_delete")
        _compact(source, source.orders)
        load()
        submit_check("stale_target_detection")

        if deleted_count := deleted.count():
            report, _ = futures["stale_target_detection"].result()
            report.require_stale()
        delete_with_count_check(
            target, deleted.selectExpr("order_id AS _id"), deleted_count
        )
        submit_check("targeted_stale_resolution")

        _revert_edits(source.orders, deleted, orders)
        _compact(source, source.orders)
        load()
        submit_check("reset")

    _, baseline = futures["baseline"].result()
    return [
        _summarize_phase(phase, *future.result(), baseline)
        for phase, future in futures.items()
    ]


def get_failed_phases(phases: list[dict[str, Any]]) -> list[str]:
    """Return phases with a missing or unexpected outcome. A run with only no-op requests fails."""
    actual = {p["phase"]: (p["reconciled"], p["same_fingerprint"]) for p in phases}
    return [
        phase
        for phase, expected in EXPECTED_OUTCOMES.items()
        if actual.get(phase) != expected
    ]


def _revert_edits(table: FolderTable, edited: DataFrame, original: DataFrame) -> None:
    table.upsert(semi_join(original, edited, table.key))


def _compact(source: SourceCopy, *tables: FolderTable) -> None:
    """Compact the tables once so that loads and checks do not merge edits on every scan."""
    with source.folder.publishing():
        run_concurrently(source.spark, *(table.compact for table in tables))


def _summarize_phase(
    phase: str, report: Report, fingerprint: Fingerprint, baseline: Fingerprint
) -> dict[str, Any]:
    return {
        "phase": phase,
        "document_count": fingerprint.document_count,
        "embedded_item_count": fingerprint.embedded_item_count,
        "total_amount": fingerprint.total_amount,
        "stale_documents": report.mismatches.get("stale_target", 0),
        "reconciled": report.passed,
        "same_fingerprint": fingerprint == baseline,
    }
