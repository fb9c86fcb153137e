"""Load changes incrementally using a watermark on the source update timestamps."""

from datetime import UTC, datetime, timedelta

from pyspark.sql import DataFrame

from rowfold.functions.sql import first_matching_label, named
from rowfold.operators.keyed import lookup_join
from rowfold.plans.changes import changed_orders
from rowfold.plans.orders import build_documents_for_keys
from rowfold.sources.catalog import Catalog, read_source
from rowfold.sources.collection import KEYS, Collection
from rowfold.sources.files import Journal
from rowfold.workspace import materialize

_EPOCH = datetime.fromtimestamp(0, UTC)


def load_changed(
    source: Catalog,
    target: Collection,
    watermark_folder: str,
    initial_watermark: datetime,
) -> DataFrame:
    """Rebuild and upsert documents for orders changed at or after the stored watermark.

    `initial_watermark` applies until a watermark is stored. The new watermark is the latest change
    timestamp, capped at the read start time so that a future-dated row cannot mask later changes.
    It is saved only after the write, so a failed run can be retried. Returns the action taken for
    each changed order. Like a snapshot load, this never deletes a document.
    """
    journal = Journal(source.spark, watermark_folder)
    checkpoint = journal.last()
    watermark = (
        datetime.fromisoformat(checkpoint["mark"]) if checkpoint else initial_watermark
    )

    read_started_at = datetime.now(UTC)
    orders, items = read_source(source)
    target_keys = target.read(KEYS).selectExpr("_id AS order_id", "true AS stored")
    changed = lookup_join(
        changed_orders(orders, items, watermark), target_keys, ["order_id"]
    )
    changed = materialize(changed, "changed-orders")
    documents = materialize(
        build_documents_for_keys(changed.select("order_id"), orders, items), "rebuilt"
    )
    target.upsert(documents)

    latest_change_micros = changed.selectExpr("unix_micros(max(changed_at))").first()[0]
    if latest_change_micros is not None:
        epoch_offset = min(
            timedelta(microseconds=latest_change_micros), read_started_at - _EPOCH
        )
        journal.append({"mark": (_EPOCH + epoch_offset).isoformat()})

    summaries = documents.selectExpr(
        "_id AS order_id",
        "status",
        "bigint(array_size(items.id)) AS item_count",
        "orderTotal AS order_total",
    )
    actions = {
        "replaced": "item_count > 0 AND stored",
        "inserted": "item_count > 0",
        "left_stale": "stored",
    }
    return changed.join(summaries, "order_id", "left").select(
        "order_id",
        "changed_at",
        *named(action=first_matching_label(actions, "skipped")),
        *summaries.columns[1:]
    )
