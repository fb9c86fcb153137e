"""Derive customer documents, attribute conflicts and identity groups from orders."""

from pyspark.sql import DataFrame

from rowfold.functions.sql import named, struct_of
from rowfold.operators.components import connected_components
from rowfold.operators.keyed import join_many_to_one
from rowfold.plans.expected import with_totals
from rowfold.plans.orders import CUSTOMER_EMAIL, CUSTOMER_NAME, IS_ACTIVE, STATUS

_RECENCY = "struct(ordered_at, order_id)"


def _normalize_active_orders(orders: DataFrame) -> DataFrame:
    normalized = named(name=CUSTOMER_NAME, email=CUSTOMER_EMAIL, status=STATUS)
    return orders.filter(IS_ACTIVE).select(
        "customer_id", "order_id", "ordered_at", *normalized
    )


def customer_documents(
    orders: DataFrame, items: DataFrame, max_recent_orders: int
) -> DataFrame:
    """Build one document per customer with lifetime totals and the most recent orders.

    Spark also applies the rank filter before the shuffle, so each task emits at most
    `max_recent_orders` orders per customer, even for skewed keys.
    """
    orders_with_totals = with_totals(_normalize_active_orders(orders), items)
    lifetime_totals = orders_with_totals.groupBy("customer_id").agg(
        *named(order_count="count(*)", lifetime_total="sum(order_total)")
    )
    rank = "row_number() OVER (PARTITION BY customer_id ORDER BY ordered_at DESC, order_id DESC)"
    order_struct = struct_of(
        id="order_id", status="status", item_count="item_count", total="order_total"
    )
    aggregates = named(
        name="min_by(name, rank)",
        email="min_by(email, rank)",
        recent_orders=f"sort_array(collect_list(struct(rank, {order_struct} AS entry))).entry",
    )
    return (
        orders_with_totals.select("*", *named(rank=rank))
        .filter(f"rank <= {max_recent_orders}")
        .groupBy("customer_id")
        .agg(*aggregates)
        .join(lifetime_totals, "customer_id")
        .selectExpr(
            "customer_id AS _id",
            "name",
            "email",
            "order_count",
            "lifetime_total",
            "recent_orders",
        )
    )


def find_customer_conflicts(orders: DataFrame) -> DataFrame:
    """Find customers whose name or email is inconsistent across their orders."""
    variants = (
        _normalize_active_orders(orders)
        .groupBy("customer_id", "name", "email")
        .agg(*named(orders="count(*)", latest=f"max({_RECENCY})"))
    )
    aggregates = named(
        order_count="sum(orders)",
        name_count="count(DISTINCT name)",
        email_count="count(DISTINCT email)",
        latest_name="max_by(name, latest)",
        latest_email="max_by(email, latest)",
        differing_orders="sum(orders) - max_by(orders, latest)",
    )
    return (
        variants.groupBy("customer_id").agg(*aggregates).filter("differing_orders > 0")
    )


def build_identity_groups(orders: DataFrame) -> DataFrame:
    """Group customer IDs that are transitively connected by shared emails.

    Each customer is linked only to the lowest customer ID with the same email, rather than
    pairwise, so a widely shared address adds just one edge per customer.
    """
    active_orders = _normalize_active_orders(orders)
    customer_emails = (
        active_orders.filter("contains(email, '@')")
        .select("email", "customer_id")
        .distinct()
    )
    shared_emails = (
        customer_emails.groupBy("email")
        .agg(*named(lowest="min(customer_id)", users="count(*)"))
        .filter("users > 1")
    )
    edges = join_many_to_one(customer_emails, shared_emails, ["email"]).select(
        "customer_id", "lowest"
    )
    components = connected_components(edges).withColumnRenamed("node", "customer_id")
    customers = (
        active_orders.groupBy("customer_id")
        .agg(*named(orders="count(*)"))
        .join(components, "customer_id", "left")
        .selectExpr("customer_id", "nvl(component, customer_id) AS group_id", "orders")
    )
    groups = customers.groupBy("group_id").agg(
        *named(group_customers="count(*)", group_orders="sum(orders)")
    )
    return join_many_to_one(customers, groups, ["group_id"]).select(
        "customer_id", "group_id", "group_customers", "group_orders"
    )
