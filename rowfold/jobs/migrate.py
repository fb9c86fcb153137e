"""Run the migration end to end, from schema validation to the idempotency check."""

from typing import Any

from rowfold.errors import GuardError
from rowfold.jobs.reconcile import verify
from rowfold.jobs.snapshot import Snapshot
from rowfold.sources.catalog import read_source, require_source_schemas


def migrate(snapshot: Snapshot, report_folder: str) -> list[dict[str, Any]]:
    """Validate the schemas, then load, reconcile and fingerprint twice. Stops at the first failure.

    Both runs share a single read of the source. Returns a summary of each run.
    """
    require_source_schemas(snapshot.source)
    snapshot = snapshot.extracted()
    orders, items = read_source(snapshot.source)

    runs = []
    for run_no in (1, 2):
        snapshot.run()
        documents = snapshot.target.read()
        report, fingerprint = verify(
            orders, items, documents, f"{report_folder}/run-{run_no}"
        )
        if not report.passed:
            raise GuardError(
                f"the target differs from the source: {', '.join(report.mismatches)}"
            )
        if runs and fingerprint.business_sha256 != runs[0]["business_sha256"]:
            raise GuardError("loading the same source again changed the target")
        runs.append(
            {
                "run_no": run_no,
                **report.counts,
                "target_amount": fingerprint.total_amount,
                "mismatch_count": report.mismatch_count,
                "passed": report.passed,
                "business_sha256": fingerprint.business_sha256,
            }
        )
    return runs
