"""Validate incoming rows against table constraints and load only the valid ones."""

from pyspark.sql import DataFrame

from rowfold.actions import run_concurrently
from rowfold.operators.constraints import (
    Constraints,
    count_insert_violations,
    validate_upsert,
)
from rowfold.operators.frames import union_and_sum, union_by_name
from rowfold.operators.keyed import join_many_to_one
from rowfold.plans.orders import (
    ITEM_CONSTRAINTS,
    ORDER_CONSTRAINTS,
    build_documents_for_keys,
)
from rowfold.plans.validation import audit, validate_orders
from rowfold.sources.folder import FolderTable
from rowfold.sources.relational import SourceCopy
from rowfold.workspace import PartitionedTable, write_table

_VIOLATION_COLUMNS = (
    "null_rows",
    "check_rows",
    "key_conflicts",
    "line_conflicts",
    "orphan_rows",
)


def upsert_orders(
    source: SourceCopy, incoming: DataFrame, validated_path: str
) -> DataFrame:
    """Upsert valid orders by key and return the rows written.

    Rejected rows go to `rejected=true` under `validated_path`, with the constraint each violated.
    """
    return _upsert(source.orders, ORDER_CONSTRAINTS, incoming, validated_path)


def upsert_items(
    source: SourceCopy, incoming: DataFrame, validated_path: str
) -> DataFrame:
    """Upsert items as in `upsert_orders`. Their parent orders must already exist in `source`."""
    return _upsert(
        source.items, ITEM_CONSTRAINTS, incoming, validated_path, source.orders.read()
    )


def _upsert(
    table: FolderTable,
    constraints: Constraints,
    incoming: DataFrame,
    validated_path: str,
    parents: DataFrame | None = None,
) -> DataFrame:
    validated = validate_upsert(constraints, table.read(), incoming, "row_id", parents)
    validated = validated.selectExpr("*", "broken_constraint IS NOT NULL AS rejected")
    accepted = (
        PartitionedTable(validated, "rejected", validated_path).write().part(False)
    )
    table.upsert(accepted)
    return accepted


def seed(
    source: SourceCopy, orders: DataFrame, items: DataFrame, folder: str
) -> DataFrame:
    """Load the input twice to demonstrate idempotency, auditing the tables at each stage."""

    def audit_stage(stage: str) -> DataFrame:
        metrics = audit(source.orders.read(), source.items.read())
        return metrics.selectExpr(f"'{stage}' AS stage", "*")

    audits = [audit_stage("before")]
    for stage in ("first_load", "second_load"):
        with source.folder.publishing():
            upsert_orders(source, orders, f"{folder}/{stage}/orders")
            upsert_items(source, items, f"{folder}/{stage}/order_items")
        audits.append(audit_stage(stage))
    return union_by_name(audits)


def insert_batches(
    source: SourceCopy, orders: DataFrame, items: DataFrame, results_path: str
) -> DataFrame:
    """Insert each valid batch into both tables atomically; write and return validation results."""
    existing_orders = source.orders.read()
    existing_items = source.items.read()
    column_args = {"batch": "batch_id", "arrival": "row_id"}
    violations = [
        count_insert_violations(
            ORDER_CONSTRAINTS, existing_orders, orders, **column_args
        ),
        count_insert_violations(
            ITEM_CONSTRAINTS,
            existing_items,
            items,
            **column_args,
            parents=existing_orders,
            new_parents=orders,
        ),
    ]
    is_valid = f"{' + '.join(_VIOLATION_COLUMNS)} = 0"
    results = (
        union_and_sum(violations, by=["batch_id"])
        .withColumnRenamed("unique_conflicts", "line_conflicts")
        .selectExpr(
            "batch_id",
            *_VIOLATION_COLUMNS,
            f"{is_valid} AS accepted",
            f"IF({is_valid}, rows, 0) AS inserted_rows",
        )
    )
    results = write_table(results, results_path)

    def insert(table: FolderTable, constraints: Constraints, df: DataFrame) -> None:
        accepted = join_many_to_one(
            df, results.filter("accepted"), ["batch_id"], "semi"
        )
        table.upsert(constraints.with_defaults(accepted))

    with source.folder.publishing():
        run_concurrently(
            source.spark,
            lambda: insert(source.orders, ORDER_CONSTRAINTS, orders),
            lambda: insert(source.items, ITEM_CONSTRAINTS, items),
        )
    return results


def quarantine_and_build(orders: DataFrame, items: DataFrame, folder: str) -> DataFrame:
    """Build documents for valid orders and quarantine all rows of invalid orders.

    Writes `verdicts`, `documents`, `quarantined_orders` and `quarantined_items` into `folder`, and
    returns the validation results.
    """
    results = write_table(validate_orders(orders, items), f"{folder}/verdicts")

    def write_documents() -> None:
        valid_keys = results.filter("outcome = 'built'").select("batch_id", "order_id")
        write_table(
            build_documents_for_keys(valid_keys, orders, items, scope=["batch_id"]),
            f"{folder}/documents",
        )

    def quarantine(df: DataFrame, name: str) -> None:
        # Join on a struct so that null order keys also match.
        join_key = "struct(batch_id, order_id) AS delivered_order"
        reasons = results.filter("outcome = 'quarantined'").selectExpr(
            join_key, "rule_no", "message"
        )
        invalid = join_many_to_one(
            df.selectExpr("*", join_key), reasons, ["delivered_order"]
        )
        write_table(invalid.drop("delivered_order"), f"{folder}/{name}")

    run_concurrently(
        orders.sparkSession,
        write_documents,
        lambda: quarantine(orders, "quarantined_orders"),
        lambda: quarantine(items, "quarantined_items"),
    )
    return results
