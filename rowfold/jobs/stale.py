"""Delete stale documents. Loads never delete, so this is a separate step with safety checks."""

from typing import Any

from pyspark.sql import DataFrame

from rowfold.actions import background, count_rows
from rowfold.errors import GuardError, SourceRuleError
from rowfold.jobs.reconcile import Report, compare
from rowfold.jobs.snapshot import Snapshot
from rowfold.operators.keyed import semi_join
from rowfold.plans.edits import validate_deletions
from rowfold.plans.orders import IS_DELETED
from rowfold.sources.catalog import read_source
from rowfold.sources.collection import ITEM_IDS, KEYS, Collection
from rowfold.sources.files import write_json
from rowfold.workspace import write_table

_KEY_CATEGORIES = ("missing_target_key", "stale_target", "deleted_order_present")


def delete_with_count_check(target: Collection, keys: DataFrame, expected: int) -> None:
    """Delete the documents with the given `_id`s, raising unless exactly `expected` match.

    The count is checked before deleting and verified against the collection afterwards.
    """
    target_keys = target.read(KEYS)
    keys_to_delete = semi_join(target_keys, keys, ["_id"])
    initial_count, matched_count = count_rows(target_keys, keys_to_delete)
    if matched_count != expected:
        raise GuardError(
            f"expected to delete {expected} documents but found {matched_count}"
        )
    target.delete(keys_to_delete)
    remaining = target.read(KEYS)
    if count_rows(remaining, semi_join(remaining, keys, ["_id"])) != [
        initial_count - expected,
        0,
    ]:
        raise GuardError(
            f"the collection did not lose exactly the {expected} named documents"
        )


def apply_delete_requests(
    target: Collection, requests: DataFrame, results_path: str
) -> DataFrame:
    """Apply valid `delete_document` requests; write and return each request's validation result."""
    results = write_table(
        validate_deletions(target.read(ITEM_IDS), requests), results_path
    )
    keys_to_delete = results.filter("passed").selectExpr("order_id AS _id")
    delete_with_count_check(target, keys_to_delete, keys_to_delete.count())
    return results


def resolve_stale_target(
    snapshot: Snapshot, report_folder: str
) -> list[dict[str, Any]]:
    """Reload, then delete the documents of soft-deleted orders, reconciling at every stage.

    A document whose order the source does not know at all is reported but kept, as nothing says
    that it was meant to go. An unfit source ends the job after the first stage, with nothing
    written to the target. Returns one summary per stage reached.
    """
    snapshot = snapshot.extracted()
    spark = snapshot.source.spark
    target = snapshot.target
    orders, items = read_source(snapshot.source)

    def reconcile_stage(
        stage: str, documents: DataFrame, deleted_count: int = 0
    ) -> dict[str, Any]:
        report = compare(orders, items, documents)
        write_json(spark, f"{report_folder}/{stage}.json", report.as_json())
        return _summarize_stage(stage, report, deleted_count)

    with background(spark) as submit:
        before_load = submit(reconcile_stage, "before_load", target.read())
        try:
            snapshot.run()
        except SourceRuleError:
            return [before_load.result()]
        after_load = reconcile_stage("after_load", target.read())
        stale_count = after_load["deleted_order_present"]
        delete_with_count_check(
            target, orders.filter(IS_DELETED).selectExpr("order_id AS _id"), stale_count
        )
        return [
            before_load.result(),
            after_load,
            reconcile_stage("after_delete", target.read(), stale_count),
        ]


def _summarize_stage(stage: str, report: Report, deleted_count: int) -> dict[str, Any]:
    key_mismatches = {name: report.mismatches.get(name, 0) for name in _KEY_CATEGORIES}
    return {"stage": stage, **report.counts, **key_mismatches, "removed": deleted_count}
