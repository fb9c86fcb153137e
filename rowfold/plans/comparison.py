"""Full reconciliation of the source tables against the target collection.

Most documents match, so the comparison runs in two passes. The first reduces each order and
document map-side to a few counts and 64-bit digests, and shuffles only those. The second compares
individual items, but only for suspects: documents whose item digest differs. Neither pass collects
an order's items into one partition. The probability of missing a mismatched document is 2^-64.
"""

from pyspark.sql import DataFrame

from rowfold import schemas
from rowfold.functions.money import (
    all_have_two_decimals,
    to_exact_decimal,
    is_money,
    build_sum_check,
    with_sum_check,
)
from rowfold.functions.sql import (
    first_matching_label,
    list_length,
    named,
    one_if,
    struct_of,
)
from rowfold.operators.frames import union_and_sum, with_columns_computed_once
from rowfold.operators.keyed import (
    find_groups_with_duplicates,
    first_per_key,
    join_many_to_one,
    repeated_keys,
    semi_join,
)
from rowfold.operators.running import OrderedGroups
from rowfold.plans import categories, expected
from rowfold.plans.categories import PAIR_COUNTS, IN_BOTH_SIDES
from rowfold.workspace import materialize

_ITEMS_DIFFER = f"{IN_BOTH_SIDES} AND NOT same_items"
_MONEY_TYPES = {"unit_price": schemas.PRICE, "line_total": schemas.LINE_TOTAL}
_STORED_LINES_SUM = build_sum_check(
    "nvl(items.line_total, array())", "order_total", amount="line"
)


def cast_item_fields(item: str) -> dict[str, str]:
    """Build expressions casting a stored item to source types. Amounts that do not fit are null."""
    fields = {name: f"{item}.{name}" for name in expected.ITEM_FIELDS}
    return fields | {
        name: to_exact_decimal(fields[name], dtype)
        for name, dtype in _MONEY_TYPES.items()
    }


def _with_lines(documents: DataFrame) -> DataFrame:
    return documents.selectExpr(
        "*", "document_id AS order_id", "nvl(items, array()) AS lines"
    )


def source_digests(orders: DataFrame, items: DataFrame) -> DataFrame:
    """Compute the source digests and totals for the first pass, as one narrow row per order."""
    headers = orders.select(
        "order_id",
        "is_deleted",
        *named(
            expected_header=f"xxhash64({', '.join(expected.HEADER_FIELDS.values())})"
        ),
    )
    digest = f"bit_xor(xxhash64({', '.join(expected.ITEM_TEXT_FIELDS.values())}))"
    return expected.with_totals(headers, items, digest=digest).selectExpr(
        *headers.columns,
        "IF(is_deleted = false, item_count, NULL) AS expected_items",
        "nvl(digest, 0) AS expected_digest",
        "order_total AS source_total",
    )


def _compute_target_digests(documents: DataFrame, *extra_columns: str) -> DataFrame:
    def digest_expr(fields: str) -> str:
        return f"aggregate(lines, 0L, (digest, item) -> digest ^ xxhash64({fields}))"

    normalized_fields = ", ".join(
        f"string({sql})" if name in _MONEY_TYPES else sql
        for name, sql in cast_item_fields("item").items()
    )
    is_normalized = all_have_two_decimals(*(f"lines.{name}" for name in _MONEY_TYPES))
    sort_keys = (
        f"arrays_zip({', '.join(f'lines.{name}' for name in expected.ITEM_SORT_KEYS)})"
    )
    summary_columns = named(
        stored_header=f"xxhash64({', '.join(expected.HEADER_FIELDS)})",
        stored_items=list_length("items.line_total"),
        stored_digest=f"IF({is_normalized}, {digest_expr('item')}, {digest_expr(normalized_fields)})",
        in_order=f"{sort_keys} = sort_array({sort_keys})",
        items_without_id="array_size(lines) - array_size(array_compact(lines.id))",
        stored_total="order_total",
        valid_total=is_money("order_total"),
        exact_total=to_exact_decimal("order_total", schemas.ORDER_TOTAL),
    )
    return _with_lines(documents).select("order_id", *summary_columns, *extra_columns)


def _join_source_and_target(
    source: DataFrame, documents: DataFrame, *extra_columns: str
) -> DataFrame:
    """Full outer join source and target digests by key. Spark prunes any unused columns."""
    # The digest is order-independent. Source items are unique, however, so a stored array with the
    # same length and digest is identical if it is also sorted by its keys.
    checks = named(
        same_header="expected_header = stored_header",
        same_items="expected_items = stored_items AND expected_digest = stored_digest AND in_order",
        same_total="IF(valid_total, exact_total <=> source_total, NULL)",
    )
    return (
        source.join(
            _compute_target_digests(documents, *extra_columns), "order_id", "full"
        )
        .filter("expected_items IS NOT NULL OR stored_items IS NOT NULL")
        .select("*", *checks)
    )


def compare_keys(
    orders: DataFrame, items: DataFrame, documents: DataFrame
) -> DataFrame:
    """Run the first pass, returning one narrow row per active order or document key.

    `expected_items` or `stored_items` is null when the key is missing from that side.
    """
    return _join_source_and_target(source_digests(orders, items), documents).selectExpr(
        "order_id",
        "is_deleted",
        "expected_items",
        "stored_items",
        "items_without_id",
        "same_header",
        "same_total",
        f"{_ITEMS_DIFFER} AS suspect",
    )


def key_tally(compared: DataFrame) -> DataFrame:
    """Aggregate the first-pass counts into a single row."""
    # Lines that match the source sum to the source total, so both total checks give the same result.
    check_count = f"CASE WHEN suspect THEN 1 WHEN {IN_BOTH_SIDES} THEN 2 ELSE 0 END"
    mismatch_exprs = {
        n: f"{check_count} * {sql}"
        for n, sql in categories.total_mismatch_exprs("same_total").items()
    }
    mismatch_exprs["invalid_summary"] += " + nvl(items_without_id, 0)"
    metrics = named(
        **categories.KEY_COUNTS,
        **mismatch_exprs,
        normalization=one_if(f"{IN_BOTH_SIDES} AND NOT same_header"),
        deleted_order_present=one_if("is_deleted"),
    )
    return union_and_sum([compared.select(*metrics)]).select(
        "*", *named(**categories.COUNT_DIFFERENCES)
    )


def deleted_item_tally(items: DataFrame, documents: DataFrame) -> DataFrame:
    """Count deleted items still embedded in any document, which per-key checks cannot detect."""
    embedded_items = documents.selectExpr("explode(items.id) AS order_item_id")
    deleted_items = join_many_to_one(
        embedded_items, expected.filter_deleted(items), ["order_item_id"], "semi"
    ).distinct()
    return deleted_items.selectExpr("count(*) AS deleted_item_present")


def has_duplicate_keys(orders: DataFrame, documents: DataFrame) -> bool:
    """Return whether either side has duplicate keys. Only the key columns are read."""
    duplicates = find_groups_with_duplicates(orders, [], "order_id").union(
        find_groups_with_duplicates(documents, [], "document_id")
    )
    return not duplicates.isEmpty()


def deduplicate_keys(
    orders: DataFrame, documents: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Deduplicate both sides by key, preferring active orders over deleted ones.

    Rows have no inherent order, so the lowest hash is used as a deterministic tiebreaker.
    Only rows with duplicate keys go through this selection.
    """

    def deduplicate(df: DataFrame, key: str, order_by: str) -> DataFrame:
        duplicate_keys = materialize(
            repeated_keys(df, [key]).select(key), "repeated-keys"
        )
        join_condition = df[key].eqNullSafe(duplicate_keys[key])
        deduplicated = first_per_key(
            df.join(duplicate_keys, join_condition, "semi"), [key], order_by
        )
        return df.join(duplicate_keys, join_condition, "anti").unionByName(
            materialize(deduplicated, "chosen-rows")
        )

    return (
        deduplicate(orders, "order_id", "struct(is_deleted IS NOT FALSE, xxhash64(*))"),
        deduplicate(documents, "document_id", "xxhash64(*)"),
    )


def _compare_items(
    suspects: DataFrame, items: DataFrame, documents: DataFrame
) -> DataFrame:
    """Run the second pass, counting item mismatches by category for each suspect.

    Items are paired by position, up to the length of the shorter array.
    """
    source_items = join_many_to_one(
        expected.expected_items(items), suspects, ["order_id"], "semi"
    )
    group_sizes = suspects.selectExpr("order_id", "expected_items AS size")
    source = (
        OrderedGroups.measure(
            source_items, ["order_id"], expected.ITEM_SORT_KEYS, group_sizes
        )
        .with_position(source_items)
        .select(
            "order_id",
            "position",
            *named(wanted=struct_of(**expected.ITEM_TEXT_FIELDS)),
        )
    )
    suspect_documents = semi_join(_with_lines(documents), suspects, ["order_id"])
    target = suspect_documents.selectExpr(
        "order_id", "posexplode(lines) AS (position, stored)"
    )
    mismatches = source.join(target, ["order_id", "position"]).filter(
        "wanted IS DISTINCT FROM stored"
    )
    pairs = with_columns_computed_once(
        mismatches, pair=categories.item_comparison_expr("wanted", "stored")
    )

    length_check = named(
        per_order_item_count=categories.KEY_COUNTS["per_order_item_count"]
    )
    ordering_check = named(
        line_ordering=one_if(categories.misordered("items.line_number"))
    )
    counts = [
        suspects.select("order_id", *length_check),
        suspect_documents.select("order_id", *ordering_check),
        pairs.select(
            "order_id", *named(other_keys=one_if("NOT pair.keys"), **PAIR_COUNTS)
        ),
    ]
    return union_and_sum(counts, by=["order_id"]).selectExpr(
        "order_id",
        "per_order_item_count",
        f"{one_if('per_order_item_count + other_keys > 0')} AS item_keys",
        "line_ordering",
        *PAIR_COUNTS,
    )


def suspect_tally(
    suspects: DataFrame, items: DataFrame, documents: DataFrame
) -> DataFrame:
    """Aggregate second-pass item counts into one row, given materialized `compare_keys` rows."""
    compared = _compare_items(suspects, items, documents)
    return union_and_sum([compared.drop("order_id", "per_order_item_count")])


def own_lines_tally(suspects: DataFrame, documents: DataFrame) -> DataFrame:
    """Return one row counting suspects whose total differs from the sum of their own lines."""
    suspect_documents = semi_join(_with_lines(documents), suspects, ["order_id"])
    checked_documents = with_sum_check(
        suspect_documents, _STORED_LINES_SUM, "own_lines"
    )
    return union_and_sum(
        [
            checked_documents.select(
                *named(**categories.total_mismatch_exprs("own_lines"))
            )
        ]
    )


def item_mismatches(
    orders: DataFrame, items: DataFrame, documents: DataFrame
) -> DataFrame:
    """Count item mismatches by category for each document whose items differ from the source."""
    mismatches = _join_source_and_target(
        source_digests(orders, items), documents
    ).filter(_ITEMS_DIFFER)
    suspects = mismatches.select("order_id", "expected_items", "stored_items")
    return _compare_items(materialize(suspects, "suspects"), items, documents)


def total_mismatches(
    orders: DataFrame, items: DataFrame, documents: DataFrame
) -> DataFrame:
    """Find documents whose total differs from the exact sum of their lines or the source total."""

    def result_expr(check: str) -> str:
        return first_matching_label(
            {"equal": check, "different": f"NOT {check}"}, "invalid"
        )

    results = named(
        own_lines=result_expr("own_lines"), against_source=result_expr("same_total")
    )
    checked_documents = with_sum_check(documents, _STORED_LINES_SUM, "own_lines")
    return (
        _join_source_and_target(
            source_digests(orders, items), checked_documents, "own_lines"
        )
        .filter(f"{IN_BOTH_SIDES} AND (own_lines AND same_total) IS NOT TRUE")
        .select("order_id", "stored_total", "source_total", *results)
    )


def load_plan(orders: DataFrame, items: DataFrame, documents: DataFrame) -> DataFrame:
    """Determine the reload action for each key: `insert`, `replace`, `unchanged` or `stale`."""
    return plan_load_actions(source_digests(orders, items), documents)


def plan_load_actions(source: DataFrame, documents: DataFrame) -> DataFrame:
    """Like `load_plan`, but takes precomputed `source_digests` for reuse across comparisons."""
    actions = {
        "insert": "stored_items IS NULL",
        "stale": "expected_items IS NULL",
        "unchanged": "same_header AND same_items AND same_total",
    }
    return _join_source_and_target(source, documents).select(
        "order_id",
        *named(action=first_matching_label(actions, "replace")),
        "expected_items",
        "stored_items",
    )
