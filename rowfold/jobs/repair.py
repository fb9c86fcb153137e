"""Repair a drifted collection in batches to avoid overloading the target."""

import math
from typing import Any

from pyspark.sql import DataFrame

from rowfold.actions import count_rows
from rowfold.errors import GuardError
from rowfold.functions.sql import named
from rowfold.operators.running import OrderedGroups
from rowfold.plans.comparison import plan_load_actions, source_digests
from rowfold.plans.orders import build_documents_for_keys
from rowfold.sources.collection import Collection, as_stored
from rowfold.sources.files import Journal
from rowfold.workspace import materialize


def repair(
    orders: DataFrame,
    items: DataFrame,
    target: Collection,
    state_folder: str,
    parts: int,
) -> list[dict[str, Any]]:
    """Repair discrepancies in ascending key order, rechecking after each batch until none remain.

    The batch size is the initial discrepancy count divided by `parts`, rounded up. The size and
    each batch are checkpointed before being applied, so a restart finishes the interrupted batch
    and keeps the same size. Returns a summary of each batch.
    """
    journal = Journal(orders.sparkSession, state_folder)
    state = journal.last()
    digests = materialize(source_digests(orders, items), "source-digests")
    discrepancies, counts = _find_discrepancies(digests, target)
    if state is None or state["finished"]:
        state = {"budget": max(1, math.ceil(counts["remaining"] / parts)), "steps": []}
    batches = state["steps"]

    while (interrupted := bool(batches) and "remaining" not in batches[-1]) or counts[
        "remaining"
    ]:
        if not interrupted:
            batches.append(
                {
                    "round_no": len(batches) + 1,
                    **_plan_next_batch(discrepancies, state["budget"]),
                }
            )
            journal.append({**state, "finished": False})
        previous_remaining = counts["remaining"]
        _repair_discrepancies(
            orders,
            items,
            target,
            discrepancies.filter(discrepancies.order_id <= batches[-1]["last_key"]),
        )
        discrepancies, counts = _find_discrepancies(digests, target)
        if counts["remaining"] >= previous_remaining and not interrupted:
            raise GuardError("repairing does not lower the number of faulty documents")
        batches[-1].update(counts)
    journal.append({**state, "finished": True})
    return batches


def _find_discrepancies(
    digests: DataFrame, target: Collection
) -> tuple[DataFrame, dict[str, int]]:
    documents = target.read()
    plan = plan_load_actions(digests, as_stored(documents))
    discrepancies = materialize(
        plan.filter("action != 'unchanged'").select("order_id", "action"), "faults"
    )
    discrepancy_count, target_count = count_rows(discrepancies, documents)
    return discrepancies, {
        "remaining": discrepancy_count,
        "target_documents": target_count,
    }


def _plan_next_batch(discrepancies: DataFrame, batch_size: int) -> dict[str, int]:
    """Summarize the lowest `batch_size` keys. A sorted limit would move them all to one task."""
    aggregations = named(
        inserted="count_if(action = 'insert')",
        replaced="count_if(action = 'replace')",
        deleted="count_if(action = 'stale')",
        last_key="max(order_id)",
    )
    ranked = OrderedGroups.measure(discrepancies, [], ["order_id"]).with_position(
        discrepancies
    )
    return ranked.filter(f"position < {batch_size}").agg(*aggregations).first().asDict()


def _repair_discrepancies(
    orders: DataFrame, items: DataFrame, target: Collection, discrepancies: DataFrame
) -> None:
    target.change(
        build_documents_for_keys(
            discrepancies.select("order_id"), orders, items, keep_childless=True
        ),
        removed=discrepancies.filter("action = 'stale'").selectExpr("order_id AS _id"),
    )
