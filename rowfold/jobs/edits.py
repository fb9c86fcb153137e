"""Apply operators' edit requests to the source tables.

Each job writes a validation result for every request, including the reason for any rejection.
Changes are committed only after validation, so a failed check leaves both tables unchanged. Jobs
that handle a single request type return the values set for each key, with the `request_id` applied.
"""

from pyspark.sql import DataFrame

from rowfold.errors import SourceRuleError
from rowfold.jobs.reconcile import Report, reconcile
from rowfold.jobs.snapshot import Snapshot
from rowfold.operators.keyed import first_per_key, last_per_key
from rowfold.plans.edits import (
    validate_flag_changes,
    validate_in_sequence,
    validate_updates,
)
from rowfold.sources.catalog import read_source
from rowfold.sources.relational import EditableSource, SourceCopy, require_values
from rowfold.workspace import write_table

_IS_ACCEPTED = "refusal IS NULL"
_AUDIT_EXPRS = ("requested_at AS updated_at", "request_id")
_STATUS_EXPR = "new_status AS order_status"
_QUANTITY_EXPR = "new_quantity AS quantity"


def update_rows(
    source: SourceCopy, requests: DataFrame, results_path: str
) -> tuple[DataFrame, DataFrame]:
    """Update order status and item quantity together, using the latest valid request per row."""
    results = validate_updates(source.orders.read(), source.items.read(), requests)
    accepted = write_table(results, results_path).filter(_IS_ACCEPTED)
    order_edits = _get_latest_requests(
        accepted, "order_id", _STATUS_EXPR, *_AUDIT_EXPRS
    )
    item_edits = _get_latest_requests(
        accepted, "order_item_id", _QUANTITY_EXPR, *_AUDIT_EXPRS
    )
    source.set_values(
        {
            "orders": [order_edits.drop("request_id")],
            "order_items": [item_edits.drop("request_id")],
        }
    )
    return order_edits, item_edits


def soft_delete(
    source: SourceCopy, requests: DataFrame, results_path: str
) -> DataFrame:
    """Soft-delete active orders using the first valid request per order. Items are unchanged."""
    results = validate_flag_changes(source.orders.read(), requests, "soft_delete")
    accepted = write_table(results, results_path).filter(_IS_ACCEPTED)
    flags = accepted.selectExpr(
        "order_id", "true AS is_deleted", *_AUDIT_EXPRS, "was_deleted"
    )
    edits = first_per_key(flags.filter("NOT was_deleted"), ["order_id"], "request_id")
    edits = edits.drop("was_deleted")
    with source.folder.publishing():
        source.orders.update(edits.drop("request_id"))
        require_values(source.orders, flags.select("order_id", "is_deleted").distinct())
    return edits


def restore(source: SourceCopy, requests: DataFrame, results_path: str) -> DataFrame:
    """Clear `is_deleted` using the latest valid request per order, even if the order is active."""
    results = validate_flag_changes(source.orders.read(), requests, "restore")
    accepted = write_table(results, results_path).filter(_IS_ACCEPTED)
    flags = accepted.selectExpr(
        "order_id", "false AS is_deleted", *_AUDIT_EXPRS, "was_deleted"
    )
    edits = last_per_key(flags, ["order_id"], "request_id")
    source.set_values({"orders": [edits.drop("request_id", "was_deleted")]})
    return edits


def apply_in_sequence(
    source: EditableSource, requests: DataFrame, results_path: str
) -> DataFrame:
    """Apply updates, soft deletes and restores as if sequentially; return validation results.

    Only the final state is written, atomically, so readers never see a partial update.
    """
    results = write_table(
        validate_in_sequence(*read_source(source), requests), results_path
    )
    applied = results.filter("applied")
    if not applied.isEmpty():
        updates = applied.filter("request_type = 'update'")
        statuses, flags, quantities = (
            edit.drop("request_id")
            for edit in (
                _get_latest_requests(updates, "order_id", _STATUS_EXPR, "request_id"),
                _get_latest_requests(
                    applied,
                    "order_id",
                    "request_type = 'soft_delete' AS is_deleted",
                    *_AUDIT_EXPRS,
                ),
                _get_latest_requests(
                    updates, "order_item_id", _QUANTITY_EXPR, *_AUDIT_EXPRS
                ),
            )
        )
        source.set_values({"orders": [statuses, flags], "order_items": [quantities]})
    return results


def edit_and_reload(
    snapshot: Snapshot, requests: DataFrame, report_folder: str
) -> tuple[DataFrame, bool, Report]:
    """Apply edits to the snapshot's source, reload the target and reconcile the two.

    If the edited source fails validation, the edits persist and the target is unchanged. Returns
    the request validation results, whether the load ran, and the reconciliation report.
    """
    results = apply_in_sequence(snapshot.source, requests, f"{report_folder}/verdicts")
    snapshot, loaded = snapshot.extracted(), True
    try:
        snapshot.run()
    except SourceRuleError:
        loaded = False
    report = reconcile(snapshot.source, snapshot.target, f"{report_folder}/report.json")
    return results, loaded, report


def _get_latest_requests(requests: DataFrame, key: str, *exprs: str) -> DataFrame:
    return last_per_key(requests.selectExpr(key, *exprs), [key], "request_id")
