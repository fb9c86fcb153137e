"""Control totals: compute and compare the same aggregates on the source and target."""

from pyspark.sql import DataFrame
from pyspark.sql.types import DecimalType

from rowfold.functions.money import to_exact_decimal
from rowfold.functions.sql import list_length, named, one_if
from rowfold.operators.frames import union_and_sum
from rowfold.operators.keyed import join_many_to_one
from rowfold.plans import expected
from rowfold.plans.categories import COUNT_DIFFERENCES

# Only target totals in whole cents and below 10^30 are summed, leaving headroom against overflow.
_SUMMABLE_TOTAL_TYPE = DecimalType(32, 2)


def count_rows(orders: DataFrame, items: DataFrame, documents: DataFrame) -> DataFrame:
    """Return one row with counts of active and deleted source rows, documents and embedded items."""
    active_orders = expected.with_totals(expected.kept(orders), items)
    target_count_cols = named(
        target_documents="1L", target_embedded_items=list_length("items.id")
    )
    return union_and_sum(
        [
            active_orders.selectExpr(
                "1L AS active_source_orders", "item_count AS active_source_items"
            ),
            expected.filter_deleted(orders).selectExpr("1L AS deleted_orders"),
            expected.filter_deleted(items).selectExpr("1L AS deleted_items"),
            documents.select(*target_count_cols),
        ]
    )


def count_invariants(
    orders: DataFrame, items: DataFrame, documents: DataFrame
) -> DataFrame:
    """Return row counts, the number of distinct embedded IDs and source/target count differences."""
    embedded_ids = documents.selectExpr("explode(items.id) AS id").dropna().distinct()
    count_dfs = [
        count_rows(orders, items, documents),
        embedded_ids.selectExpr("1L AS distinct_embedded_ids"),
    ]
    return union_and_sum(count_dfs).select("*", *named(**COUNT_DIFFERENCES))


def compute_monthly_totals(
    orders: DataFrame, items: DataFrame, documents: DataFrame
) -> DataFrame:
    """Aggregate orders and amounts by month and status. Totals needing rounding count as unusable."""
    dimension_cols = named(
        order_month=f"left({expected.HEADER_FIELDS['ordered_at']}, 7)",
        status=expected.HEADER_FIELDS["status"],
    )
    source = expected.with_totals(
        expected.kept(orders).select("order_id", *dimension_cols), items
    )
    target = documents.select(
        *named(
            order_month="left(ordered_at, 7)",
            status="status",
            target_documents="1L",
            target_amount=to_exact_decimal("order_total", _SUMMABLE_TOTAL_TYPE),
        )
    )
    group_cols = ["order_month", "status"]
    metric_dfs = [
        source.selectExpr(
            *group_cols, "1L AS source_orders", "order_total AS source_amount"
        ),
        target.select("*", *named(unusable_totals=one_if("target_amount IS NULL"))),
    ]
    return union_and_sum(metric_dfs, group_cols).selectExpr(
        "*", "target_amount - source_amount AS amount_difference"
    )


def compute_product_totals(
    orders: DataFrame, items: DataFrame, documents: DataFrame
) -> DataFrame:
    """Compare source and target line, order and unit counts by product.

    Lines are pre-aggregated by order and product. This avoids skew by spreading a hot product
    across tasks, and turns the distinct order count into a plain sum.
    """
    source = (
        expected.expected_items(items)
        .groupBy("order_id", "sku")
        .agg(
            *named(
                source_lines="count(*)",
                source_orders="1L",
                source_units="sum(quantity)",
            )
        )
    )
    target = (
        documents.selectExpr(
            "document_id", "inline(arrays_zip(items.sku, items.quantity))"
        )
        .groupBy("document_id", "sku")
        .agg(
            *named(
                target_lines="count(*)",
                target_documents="1L",
                target_units="sum(quantity)",
            )
        )
    )
    active_source = join_many_to_one(
        source, expected.kept(orders), ["order_id"], "semi"
    )
    metric_pairs = [
        ("source_lines", "target_lines"),
        ("source_orders", "target_documents"),
        ("source_units", "target_units"),
    ]
    return union_and_sum(
        [active_source.drop("order_id"), target.drop("document_id")], by=["sku"]
    ).select(
        "sku",
        *(metric for pair in metric_pairs for metric in pair),
        *named(
            agrees=" AND ".join(
                f"{source_col} = {target_col}"
                for source_col, target_col in metric_pairs
            )
        ),
    )
