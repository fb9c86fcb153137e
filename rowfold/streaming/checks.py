"""Validate documents streamed from the target against a static source."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter

from rowfold import schemas
from rowfold.functions.money import to_exact_decimal, is_money
from rowfold.functions.sql import first_matching_label, list_length, named
from rowfold.operators.keyed import lookup_join
from rowfold.plans import expected
from rowfold.schemas import BIGINT, TEXT
from rowfold.sources.folder import TableFolder
from rowfold.streaming.runner import build_foreach_batch_writer
from rowfold.workspace import new_scratch_path

# The first matching condition determines a document's verdict; the default is `ok`.
_VERDICT_CONDITIONS = {
    "unknown_order": "is_deleted IS NULL",
    "deleted_order": "is_deleted",
    "item_count": "stored_items != item_count",
    "invalid_total": "NOT valid_total",
    "order_total": "stored_total IS DISTINCT FROM order_total",
    "status": "stored_status IS DISTINCT FROM status",
}


class RunningVerdictTotals:
    """Running document count, item count and minimum document ID for each verdict."""

    _COLUMNS = schemas.struct(
        verdict=TEXT,
        document_count=BIGINT,
        embedded_items=BIGINT,
        first_document_id=BIGINT,
    )

    def __init__(self, spark: SparkSession, path: str):
        self.table = TableFolder(spark, path).table(
            "verdicts", ["verdict"], self._COLUMNS
        )

    def following(
        self, documents: DataFrame, orders: DataFrame, items: DataFrame
    ) -> DataStreamWriter:
        """Return a stream writer that maintains the running totals.

        The source is aggregated once, and each micro-batch reads only the key ranges it needs.
        """
        headers = orders.select(
            "order_id", "is_deleted", *named(status=expected.HEADER_FIELDS["status"])
        )
        summary_df = expected.with_totals(headers, items)
        spark = self.table.folder.spark
        summary_folder = TableFolder(spark, new_scratch_path(spark, "source-summary"))
        summary_table = summary_folder.table(
            "orders", ["order_id"], summary_df.schema, ranged=True
        )
        summary_table.replace(summary_df)
        target_columns = named(
            order_id="document_id",
            stored_status="status",
            stored_items=list_length("items.id"),
            valid_total=is_money("order_total"),
            stored_total=to_exact_decimal("order_total", schemas.ORDER_TOTAL),
        )
        return build_foreach_batch_writer(
            documents.select(*target_columns),
            self.table.folder,
            lambda batch_df: self._count(
                lookup_join(batch_df, summary_table.read_near(batch_df), ["order_id"])
            ),
            "append",
        )

    def _count(self, joined_df: DataFrame) -> None:
        verdict_columns = named(
            verdict=first_matching_label(_VERDICT_CONDITIONS, "ok"),
            document_count="1L",
            embedded_items="stored_items",
            first_document_id="order_id",
        )
        aggregations = named(
            document_count="sum(document_count)",
            embedded_items="sum(embedded_items)",
            first_document_id="min(first_document_id)",
        )
        combined_df = self.table.read().unionByName(joined_df.select(*verdict_columns))
        self.table.replace(combined_df.groupBy("verdict").agg(*aggregations))
