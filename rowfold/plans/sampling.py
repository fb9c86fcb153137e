"""Spot checks on small, deterministic samples of a migration."""

from pyspark.sql import DataFrame

from rowfold.functions.sql import named, one_if
from rowfold.operators.frames import union_and_sum, union_by_name
from rowfold.plans.comparison import load_plan
from rowfold.plans.orders import IS_DELETED, IS_ACTIVE, get_migrated_items

_ACTIONS = ("insert", "replace", "unchanged")


def sample_first_keys(
    orders: DataFrame,
    items: DataFrame,
    documents: DataFrame,
    max_orders: int,
    max_items: int,
) -> DataFrame:
    """Return the first keys of each reconciliation input list, with their positions.

    Each task keeps only its local top N rows, which avoids a full table sort.
    """
    item_sort_cols = ["order_id", "line_number", "order_item_id"]
    list_specs = {
        "orders": (orders.filter(IS_ACTIVE), ["order_id"], max_orders),
        "order_items": (get_migrated_items(orders, items), item_sort_cols, max_items),
        "deleted_order_ids": (orders.filter(IS_DELETED), ["order_id"], max_orders),
        "deleted_item_ids": (items.filter(IS_DELETED), ["order_item_id"], max_items),
        "documents": (documents, ["document_id"], max_orders),
    }
    return union_by_name(
        df.orderBy(*sort_cols)
        .limit(max_rows)
        .selectExpr(
            f"'{name}' AS list_name",
            f"row_number() OVER (ORDER BY {', '.join(sort_cols)}) AS position",
            f"{sort_cols[-1]} AS key_id",
        )
        for name, (df, sort_cols, max_rows) in list_specs.items()
    )


def estimate_load_plan(
    orders: DataFrame,
    items: DataFrame,
    documents: DataFrame,
    fraction: float,
    seed: int = 0,
) -> DataFrame:
    """Estimate the proportions of missing, outdated and correct documents from a sample of orders.

    Sampling is based on a hash of the order key, so all three tables select the same orders at
    scan time and only the sample is shuffled.
    """

    def sample_by_key_hash(df: DataFrame, key: str) -> DataFrame:
        return df.filter(
            f"shiftrightunsigned(xxhash64({key}, {seed}), 11) < {fraction * 2**53}D"
        )

    plan = load_plan(
        sample_by_key_hash(orders, "order_id"),
        sample_by_key_hash(items, "order_id"),
        sample_by_key_hash(documents, "document_id"),
    )
    count_dfs = [
        plan.select(
            *named(**{action: one_if(f"action = '{action}'") for action in _ACTIONS})
        ),
        orders.filter(IS_ACTIVE).selectExpr("1L AS population"),
    ]
    return (
        union_and_sum(count_dfs)
        .selectExpr("*", f"{' + '.join(_ACTIONS)} AS sample_size")
        .unpivot(
            ["population", "sample_size"], list(_ACTIONS), "action", "sampled_orders"
        )
        .selectExpr(
            "action",
            "population",
            "sample_size",
            "sampled_orders",
            "try_divide(sampled_orders, sample_size) AS estimated_share",
        )
    )
