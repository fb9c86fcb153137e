"""Profile the source before migration: normalization impact, data volume and skew."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame

from rowfold.functions import bson
from rowfold.functions.sql import named, quoted, struct_of
from rowfold.functions.text import normalize_email, normalize_status, trim_text
from rowfold.operators.frames import union_by_name
from rowfold.operators.nesting import paginate
from rowfold.operators.profiling import count_where, value_counts
from rowfold.operators.running import OrderedGroups, RunningAggregate
from rowfold.operators.sketches import estimate_distinct_counts, find_frequent_values
from rowfold.plans.expected import with_totals
from rowfold.plans.orders import (
    CUSTOMER_EMAIL,
    IS_ACTIVE,
    ORDER_DOCUMENT,
    SKU,
    get_migrated_items,
)
from rowfold.workspace import materialize

_ORDER_NORMALIZERS = {
    "customer_first_name": trim_text,
    "customer_last_name": trim_text,
    "customer_email": normalize_email,
    "order_status": normalize_status,
}
_ITEM_NORMALIZERS = {"sku": trim_text}

# Whitespace that trimming does not remove: tab, line feed, carriage return and non-breaking space.
_RESIDUAL_WHITESPACE_PATTERN = r"r'^[\t\n\r\xA0]|[\t\n\r\xA0]\z'"

# Approximate quantiles have a relative rank error of at most 1 / _QUANTILE_ACCURACY.
_QUANTILE_ACCURACY = 10_000


def normalization_impact(orders: DataFrame, items: DataFrame) -> DataFrame:
    """Report changed rows, cardinality changes and residual whitespace for each text column."""
    raw_counts = union_by_name(
        value_counts(df, {name: name for name in columns})
        for df, columns in (
            (orders.filter(IS_ACTIVE), _ORDER_NORMALIZERS),
            (get_migrated_items(orders, items), _ITEM_NORMALIZERS),
        )
    )
    when_clauses = " ".join(
        f"WHEN '{name}' THEN {normalize('value')}"
        for name, normalize in (_ORDER_NORMALIZERS | _ITEM_NORMALIZERS).items()
    )
    normalized_counts = (
        raw_counts.select(
            "name", "rows", *named(raw="value", value=f"CASE name {when_clauses} END")
        )
        .groupBy("name", "value")
        .agg(
            *named(
                rows="sum(rows)",
                changed=count_where("raw != value"),
                spellings="count(raw)",
            )
        )
    )
    agg_cols = named(
        row_count="sum(rows)",
        changed_rows="sum(changed)",
        distinct_before="sum(spellings)",
        distinct_after="count(value)",
        blank_after=count_where("value = ''"),
        residual_space=count_where(f"value RLIKE {_RESIDUAL_WHITESPACE_PATTERN}"),
    )
    return normalized_counts.groupBy(*named(field="name")).agg(*agg_cols)


def balanced_key_ranges(items: DataFrame, max_ranges: int) -> DataFrame:
    """Partition order keys into at most `max_ranges` ranges with roughly equal item counts.

    An order is never split across ranges, so a very large order leaves gaps in the range numbers.
    """
    item_counts = items.groupBy("order_id").agg(*named(items="count(*)"))
    agg_cols = named(
        first_order_id="min(order_id)",
        last_order_id="max(order_id)",
        order_count="count(*)",
        item_count="sum(items)",
    )
    return (
        OrderedGroups.measure(items, [], ["order_id"])
        .with_running(item_counts, before=RunningAggregate("sum", "items"))
        .withColumn("all_items", items.selectExpr("count(*)").scalar())
        .groupBy(*named(range_no=f"int(nvl(before, 0) * {max_ranges} DIV all_items)"))
        .agg(*agg_cols)
    )


def paginate_order_items(
    orders: DataFrame, items: DataFrame, page_size: int
) -> DataFrame:
    """Split each active order's items into numbered pages for targets with a document size limit."""
    return paginate(ORDER_DOCUMENT, orders, items, page_size).withColumnsRenamed(
        {"order_id": "_id", "children": "items", "total": "order_total"}
    )


def document_sizes(orders: DataFrame, items: DataFrame, limit: int) -> DataFrame:
    """Compute the exact BSON size of each document and whether it fits within `limit` bytes.

    Sizes are summed without building documents, so this also works for orders too large to build.
    """

    def compute_bson_sizes(rows: DataFrame, fields: Mapping[str, str]) -> DataFrame:
        structs = rows.filter(IS_ACTIVE).select(
            "order_id", *named(value=struct_of(**fields))
        )
        size_expr = bson.value_bytes("value", structs.schema["value"].dataType)
        return structs.select("order_id", *named(size=size_expr))

    header_fields = dict(ORDER_DOCUMENT.fields, orderTotal="0BD")
    del header_fields["items"]
    item_sizes = (
        compute_bson_sizes(items, ORDER_DOCUMENT.element)
        .groupBy("order_id")
        .agg(*named(item_count="count(*)", content="sum(size)"))
    )
    total_size_expr = (
        f"size + {bson.field_bytes('items', bson.array_bytes('item_count', 'content'))}"
    )
    return (
        compute_bson_sizes(orders, header_fields)
        .join(item_sizes, "order_id")
        .selectExpr("order_id AS _id", "item_count", f"{total_size_expr} AS bson_bytes")
        .selectExpr("*", f"bson_bytes <= {limit} AS fits")
    )


def order_sizes(orders: DataFrame, items: DataFrame) -> DataFrame:
    """Return the `item_count` and `order_total` of each order that produces a document."""
    return with_totals(orders.filter(IS_ACTIVE).select("order_id"), items).filter(
        "item_count > 0"
    )


def estimate_order_quantiles(
    orders: DataFrame, items: DataFrame, permilles: Sequence[int]
) -> DataFrame:
    """Estimate quantiles of item counts and order totals. The maximum is exact.

    The sketch uses doubles, so distinct large totals can round to the same value. It is therefore
    only used to find each rank's bucket, and the estimate is chosen from the exact values in it.
    """
    sizes = materialize(order_sizes(orders, items).drop("order_id"), "order-sizes")
    values = sizes.unpivot([], ["item_count", "order_total"], "measure", "value")
    probabilities = ", ".join(f"{permille / 1000}D" for permille in permilles)
    agg_cols = named(
        estimates=f"percentile_approx(double(value), array({probabilities}), {_QUANTILE_ACCURACY})",
        order_count="count(*)",
    )
    explode_expr = (
        f"inline(arrays_zip(array({', '.join(map(str, permilles))}), estimates))"
    )
    buckets = values.groupBy("measure").agg(*agg_cols)
    buckets = buckets.selectExpr(
        "measure", "order_count", f"{explode_expr} AS (permille, rough)"
    )

    # All values below a bucket are counted in a single group with a null `candidate`.
    group_cols = ["measure", "permille", "order_count"]
    cumulative_count = (
        "sum(count) OVER (PARTITION BY measure, permille ORDER BY candidate)"
    )
    return (
        values.join(buckets.hint("broadcast"), "measure")
        .filter("double(value) <= rough")
        .groupBy(
            *group_cols, *named(candidate="IF(double(value) = rough, value, NULL)")
        )
        .count()
        .selectExpr(
            "*", f"1000 * {cumulative_count} >= permille * order_count AS enough"
        )
        .groupBy(*group_cols)
        .agg(*named(estimate="nvl(min(IF(enough, candidate, NULL)), max(candidate))"))
        .select("measure", "permille", "estimate", "order_count")
    )


def _unpivot_measures(rows: DataFrame, **measure_exprs: str) -> DataFrame:
    """Unpivot the named expressions into (`measure`, `value`) rows."""
    pairs = (
        struct_of(measure=quoted(name), value=f"string({sql})")
        for name, sql in measure_exprs.items()
    )
    return rows.selectExpr(f"inline(array({', '.join(pairs)}))")


def find_hot_keys(
    orders: DataFrame, items: DataFrame, min_fraction: float
) -> DataFrame:
    """Find customers, products and orders with at least `min_fraction` of their table's rows."""
    key_dfs = [
        _unpivot_measures(orders, customer_id="customer_id"),
        _unpivot_measures(items, sku=SKU, order_id="order_id"),
    ]
    return find_frequent_values(
        union_by_name(key_dfs), min_fraction
    ).withColumnsRenamed({"measure": "key_name", "value": "key_value"})


def estimate_distinct_keys(
    orders: DataFrame, items: DataFrame, documents: DataFrame
) -> DataFrame:
    """Estimate distinct order, item, customer, email and product counts in the source and target."""
    embedded_items = documents.selectExpr("inline(arrays_zip(items.id, items.sku))")
    active_orders = orders.filter(IS_ACTIVE)
    measures_by_side = {
        "source": [
            _unpivot_measures(
                active_orders,
                orders="order_id",
                customers="customer_id",
                emails=CUSTOMER_EMAIL,
            ),
            _unpivot_measures(
                get_migrated_items(orders, items), item_ids="order_item_id", skus=SKU
            ),
        ],
        "target": [
            _unpivot_measures(
                documents,
                orders="document_id",
                customers="customer.id",
                emails="customer.email",
            ),
            _unpivot_measures(embedded_items, item_ids="id", skus="sku"),
        ],
    }
    null_measures = dict.fromkeys(
        ["orders", "item_ids", "customers", "emails", "skus"], "NULL"
    )
    placeholder_rows = _unpivot_measures(orders.sparkSession.range(1), **null_measures)
    return union_by_name(
        estimate_distinct_counts(
            union_by_name([*measure_dfs, placeholder_rows])
        ).selectExpr(f"'{side}' AS side", "*")
        for side, measure_dfs in measures_by_side.items()
    )
