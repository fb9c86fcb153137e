"""Run the snapshot load as a streaming job over incoming batches."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter

from rowfold import schemas
from rowfold.actions import run_concurrently
from rowfold.operators.frames import union_and_sum, union_by_name
from rowfold.operators.keyed import (
    join_many_to_one,
    last_per_key,
    lookup_join,
    semi_join,
)
from rowfold.plans.orders import build_documents_for_keys
from rowfold.plans.validation import validate_batches
from rowfold.schemas import BIGINT, BOOLEAN, INT, TEXT
from rowfold.sources.folder import TableFolder
from rowfold.streaming.runner import build_foreach_batch_writer
from rowfold.workspace import scratch_tables

MANIFEST_SCHEMA = schemas.struct(batch_id=BIGINT, order_rows=BIGINT, item_rows=BIGINT)

_PART_SCHEMAS = {
    "order": schemas.STAGED_ORDERS,
    "item": schemas.STAGED_ORDER_ITEMS,
    "manifest": MANIFEST_SCHEMA,
}
_ARRIVAL_KEY = ["batch_id", "part", "row_id"]
_ARRIVAL_SCHEMA = schemas.struct(
    batch_id=BIGINT, part=TEXT, row_id=BIGINT, **_PART_SCHEMAS
)
_VALIDATION_RESULT_SCHEMA = schemas.struct(
    batch_id=BIGINT, passed=BOOLEAN, rule_no=INT, message=TEXT
)
_DOCUMENT_SCHEMA = schemas.concat_schemas(
    schemas.DOCUMENTS, schemas.struct(batch_id=BIGINT)
)


def build_batch_manifests(orders: DataFrame, items: DataFrame) -> DataFrame:
    """Return the row counts for each batch, so the consumer can tell when it is complete."""
    row_counts = [
        orders.selectExpr("batch_id", "1L AS order_rows"),
        items.selectExpr("batch_id", "1L AS item_rows"),
    ]
    return union_and_sum(row_counts, by=["batch_id"])


class BatchLoader:
    """Validates each batch once it is complete, upserts valid batches and rejects the rest.

    Rows and manifests may arrive out of order, across micro-batches, and more than once.
    A micro-batch reads only the key ranges of its own batches and orders, and writes only changes.

    Attributes:
        documents: For each `_id`, its document from the valid batch with the highest `batch_id`.
        verdicts: The result of each validated batch, with the first failed rule if rejected.
        waiting: Buffered records of batches that are still incomplete.
    """

    def __init__(self, spark: SparkSession, path: str):
        self._folder = TableFolder(spark, path)
        self.documents = self._folder.table(
            "documents", ["_id"], _DOCUMENT_SCHEMA, ranged=True
        )
        self.verdicts = self._folder.table(
            "verdicts", ["batch_id"], _VALIDATION_RESULT_SCHEMA, ranged=True
        )
        self.waiting = self._folder.table(
            "waiting", _ARRIVAL_KEY, _ARRIVAL_SCHEMA, ranged=True
        )

    def following(
        self, orders: DataFrame, items: DataFrame, manifests: DataFrame
    ) -> DataStreamWriter:
        """Return a stream writer that validates and loads incoming batches."""
        incoming_df = union_by_name(
            df.selectExpr(
                "batch_id",
                f"'{part}' AS part",
                f"{row_id} AS row_id",
                f"struct(*) AS `{part}`",
            )
            for part, df, row_id in (
                ("order", orders, "row_id"),
                ("item", items, "row_id"),
                ("manifest", manifests, "0L"),
            )
        )
        return build_foreach_batch_writer(
            incoming_df, self._folder, self._apply, "append"
        )

    def _apply(self, incoming_df: DataFrame) -> None:
        spark = self._folder.spark
        batch_key = ["batch_id"]
        previous_results, buffered_df = run_concurrently(
            spark,
            lambda: self.verdicts.read_near(incoming_df),
            lambda: self.waiting.read_near(incoming_df),
        )
        previous_records = join_many_to_one(
            buffered_df, incoming_df.select(*batch_key).distinct(), batch_key, "semi"
        )
        unvalidated_df = join_many_to_one(
            incoming_df, previous_results, batch_key, "anti"
        )
        combined_df = union_by_name(
            [previous_records.selectExpr("*", "true AS waited"), unvalidated_df]
        ).fillna(False, "waited")
        with scratch_tables(spark) as stage:
            pending_df = stage(last_per_key(combined_df, _ARRIVAL_KEY, "waited"))
            orders, items, manifests = (
                pending_df.filter(pending_df.part == part).select(f"{part}.*")
                for part in _PART_SCHEMAS
            )
            validation_results = stage(
                semi_join(
                    validate_batches(orders, items), manifests, MANIFEST_SCHEMA.names
                )
            )
            valid_batch_ids = validation_results.filter("passed").select(*batch_key)
            buffer_inserts = join_many_to_one(
                pending_df.filter("NOT waited"), validation_results, batch_key, "anti"
            )
            buffer_deletes = join_many_to_one(
                pending_df.filter("waited"), validation_results, batch_key, "semi"
            )
            run_concurrently(
                spark,
                lambda: self._load(
                    build_documents_for_keys(
                        valid_batch_ids, orders, items, scope=batch_key
                    ),
                    orders,
                ),
                lambda: self.verdicts.upsert(validation_results),
                lambda: self.waiting.change(buffer_inserts, buffer_deletes),
            )

    def _load(self, new_documents: DataFrame, orders: DataFrame) -> None:
        existing_documents = self.documents.read_near(
            orders.selectExpr("order_id AS _id")
        )
        loaded_batch_ids = existing_documents.selectExpr(
            "_id", "batch_id AS loaded_batch"
        )
        latest_documents = lookup_join(
            last_per_key(new_documents, ["_id"], "batch_id"), loaded_batch_ids, ["_id"]
        )
        self.documents.upsert(
            latest_documents.filter("nvl(batch_id > loaded_batch, true)")
        )
