"""Reconcile a batch of raw JSON extracts across all mismatch categories.

Each line is parsed once and shuffled once, by extract ID and record key, so a single large extract
parallelizes as well as many small ones. The boundary check is applied after aggregation, because
joining it to the records would send an entire extract to one task.
"""

from pyspark.sql import DataFrame

from rowfold.functions.json import json_integer, json_money, extract_json
from rowfold.functions.money import money_equals, build_sum_check, with_sum_check
from rowfold.functions.sql import list_length, named, one_if, quoted, struct_of
from rowfold.operators.frames import (
    union_and_sum,
    union_by_name,
    with_columns_computed_once,
)
from rowfold.operators.keyed import semi_join
from rowfold.plans import categories, extracts
from rowfold.plans.categories import CATEGORIES, COUNTS, IN_BOTH_SIDES
from rowfold.plans.extracts import (
    DELETED_ITEM,
    DELETED_ORDER,
    SOURCE,
    TARGET,
    RecordList,
)
from rowfold.plans.orders import MIGRATION
from rowfold.sources.files import to_json
from rowfold.workspace import materialize

_KEY = ["extract_id", "record_key"]


def reconcile_extracts(lines: DataFrame, manifests: DataFrame) -> DataFrame:
    """Return one row per extract with its result, exit status, counts, categories and JSON `report`.

    An extract that cannot be parsed or does not match its manifest reports only `boundary_error`.
    """
    records = materialize(_normalize_lines(lines), "extract-records")
    boundary_checks = extracts.check_boundaries(records, manifests)
    boundary_status = boundary_checks.selectExpr(
        "extract_id", "boundary_error AS failed"
    )
    key_comparisons = materialize(
        _count_key_mismatches(_pair_records_by_key(records)), "compared-keys"
    )
    count_dfs = [
        key_comparisons.drop("item_ids"),
        _find_stored_deleted_items(records, key_comparisons),
    ]
    totals = union_and_sum(count_dfs, ["extract_id"]).select(
        "*", *named(**categories.COUNT_DIFFERENCES)
    )
    valid_totals = semi_join(
        totals, boundary_status.filter("NOT failed"), ["extract_id"]
    )
    metric_exprs = {name: f"nvl({name}, 0)" for name in (*COUNTS, *CATEGORIES)}
    metric_exprs["boundary_error"] = one_if("failed")
    results = boundary_status.join(valid_totals, "extract_id", "left")
    return _with_reports(results.select("extract_id", *named(**metric_exprs)))


def _normalize_lines(lines: DataFrame) -> DataFrame:
    """Normalize all lines to a common schema and apply the row-level checks."""
    common_cols = [*_KEY, "line_id", "list_name", *named(readable="value IS NOT NULL")]
    source = extracts.with_source_checks(
        extracts.with_record_key(SOURCE.records(lines))
    ).select(
        *common_cols,
        *named(
            **_normalize_record_fields(SOURCE, migration=quoted(to_json(MIGRATION)))
        ),
        "source_line_total",
        "source_order_total",
        *named(invalid_arithmetic="invalid_summary"),
    )
    integer_array_exprs = {
        "item_ids": f"transform(record.items.id, id -> {json_integer('id')})",
        "line_numbers": (
            f"transform(array_compact(record.items), item -> {json_integer('item.lineNumber')})"
        ),
    }
    target = with_columns_computed_once(
        extracts.with_record_key(TARGET.records(lines)),
        **_normalize_record_fields(
            TARGET, migration=_canonical_member_text("migration")
        ),
        **integer_array_exprs,
    ).select(
        *common_cols,
        "header",
        "item_count",
        "items",
        "total",
        "item_ids",
        *named(misordered=categories.misordered("line_numbers")),
    )
    target = with_sum_check(
        target, build_sum_check("items", "total", "line.line_total"), "own_lines"
    )
    other_lines = extracts.parse_lines(
        lines.filter(f"NOT ({SOURCE.holds} OR {TARGET.holds})")
    )
    return union_by_name(
        [source, target, extracts.with_record_key(other_lines).select(*common_cols)]
    )


def _canonical_json_text(value: str) -> str:
    """Build SQL that serializes a JSON value with normalized whitespace, escapes and key order."""
    return f"nvl(to_json({value}), 'null')"


def _canonical_member_text(name: str) -> str:
    return _canonical_json_text(extract_json("value", name))


def _normalize_record_fields(side: RecordList, migration: str) -> dict[str, str]:
    """Map source or target fields to common column names, dropping items that are not objects."""
    _, customer, ordered_at, updated_at, status, items, total, _ = side.schema
    key, line_number, sku, quantity, unit_price, line_total = (
        items.dataType.elementType.names
    )
    item_expr = struct_of(
        id=_canonical_json_text(f"item.{key}"),
        line_number=_canonical_json_text(f"item.{line_number}"),
        sku=_canonical_json_text(f"item.{sku}"),
        quantity=_canonical_json_text(f"item.{quantity}"),
        unit_price=json_money(f"item.{unit_price}"),
        line_total=json_money(f"item.{line_total}"),
    )
    header_exprs = [
        _canonical_member_text(field.name)
        for field in (customer, ordered_at, updated_at, status)
    ]
    return {
        "header": f"concat_ws(',', {', '.join(header_exprs)}, {migration})",
        "item_count": "array_size(record.items)",
        "items": f"nvl(transform(array_compact(record.items), item -> {item_expr}), array())",
        "total": json_money(f"record.{total.name}"),
    }


def _pair_records_by_key(records: DataFrame) -> DataFrame:
    """Pair the first `source` record and first `target` document per key, and count duplicates.

    Lines without a valid key form their own group, in which `source` and `target` are both null.
    """
    has_key = "record_key IS NOT NULL"
    in_known_list = " OR ".join(
        [SOURCE.holds, TARGET.holds, DELETED_ORDER, DELETED_ITEM]
    )
    agg_exprs = {
        "keyless": f"count_if(({in_known_list}) AND NOT {has_key})",
        "deleted": f"bool_or({DELETED_ORDER})",
    }
    for name, side in (("source", SOURCE), ("target", TARGET)):
        agg_exprs[name] = (
            f"min_by(struct(*), IF({side.holds} AND {has_key}, line_id, NULL))"
        )
        agg_exprs[side.repeat] = (
            f"greatest(count_if({side.holds} AND {has_key}) - 1, 0)"
        )
    relevant_records = records.filter(f"NOT ({DELETED_ITEM} AND {has_key})")
    return relevant_records.groupBy(*_KEY).agg(*named(**agg_exprs))


def _count_key_mismatches(paired_records: DataFrame) -> DataFrame:
    """Compare source and target per key, returning the counts and the target's `item_ids`."""
    item_checks = categories.item_comparison_expr("wanted", "stored")
    comparisons = with_columns_computed_once(
        paired_records,
        expected_items="nvl2(source, nvl(source.item_count, 0), NULL)",
        stored_items="nvl2(target, nvl(target.item_count, 0), NULL)",
        same_total=money_equals("source.total", "target.total"),
        pairs="array_compact(zip_with(source.items, target.items,"
        f" (wanted, stored) -> IF(wanted IS NULL OR stored IS NULL, NULL, {item_checks})))",
    )

    def sum_over_pairs(count_expr: str) -> str:
        return f"aggregate(pairs, 0L, (n, pair) -> n + {count_expr})"

    def count_invalid_items(side: str, valid_items: str) -> str:
        """Build SQL that counts items not in `valid_items`, or yields 1 if items is not an array."""
        return f"nvl({side}.item_count - {list_length(valid_items)}, 1)"

    item_count_differs = "array_size(source.items) != array_size(target.items)"
    matched_key_checks = [
        {
            name: sum_over_pairs(count_expr)
            for name, count_expr in categories.PAIR_COUNTS.items()
        },
        categories.total_mismatch_exprs("same_total"),
        categories.total_mismatch_exprs("target.own_lines"),
        {
            "normalization": one_if("source.header != target.header"),
            "line_ordering": one_if("target.misordered"),
            "item_keys": one_if(
                f"{item_count_differs} OR array_contains(pairs.keys, false)"
            ),
            "source_line_total": "source.source_line_total",
            "source_order_total": "source.source_order_total",
            "invalid_summary": "source.invalid_arithmetic",
        },
        *(
            {"invalid_summary": count_invalid_items(side, f"{side}.items")}
            for side in ("source", "target")
        ),
    ]
    count_exprs = {
        name: f"IF({IN_BOTH_SIDES}, {' + '.join(terms)}, 0)"
        for name in CATEGORIES
        if (terms := [checks[name] for checks in matched_key_checks if name in checks])
    }
    missing_id_count = count_invalid_items("target", "array_compact(target.item_ids)")
    count_exprs[
        "invalid_summary"
    ] += f" + nvl2(target, {missing_id_count}, 0) + keyless"
    count_exprs["deleted_order_present"] = one_if("deleted AND target IS NOT NULL")
    metric_cols = named(**categories.KEY_COUNTS, **count_exprs)
    return comparisons.select(
        "extract_id", "target.item_ids", SOURCE.repeat, TARGET.repeat, *metric_cols
    )


def _find_stored_deleted_items(
    records: DataFrame, key_comparisons: DataFrame
) -> DataFrame:
    """Return one row per distinct item key that is marked deleted but still exists in the target."""
    item_key_dfs = [
        records.filter(DELETED_ITEM).selectExpr(*_KEY, "1 AS listed"),
        key_comparisons.selectExpr(
            "extract_id", "explode(item_ids) AS record_key", "1 AS stored"
        ),
    ]
    return (
        union_and_sum(item_key_dfs, by=_KEY)
        .filter("record_key IS NOT NULL AND listed > 0 AND stored > 0")
        .selectExpr("extract_id", "1L AS deleted_item_present")
    )


def _with_reports(metrics: DataFrame) -> DataFrame:
    """Add the pass/fail result and a JSON report in the same format as a single reconciliation."""
    category_entries = ", ".join(f"'{name}', {name}" for name in sorted(CATEGORIES))
    report_expr = struct_of(
        counts=f"struct({', '.join(sorted(COUNTS))})",
        mismatch_categories=f"map_filter(map({category_entries}), (name, n) -> n > 0)",
        mismatch_count="mismatch_count",
        passed="mismatch_count = 0",
        schema_version=str(categories.SCHEMA_VERSION),
    )
    status_expr = f"""CASE
        WHEN boundary_error > 0 THEN {categories.FAILED}
        WHEN mismatch_count > 0 THEN {categories.MISMATCH}
        ELSE {categories.CLEAN}
    END"""
    return metrics.select("*", *named(mismatch_count=" + ".join(CATEGORIES))).select(
        "extract_id",
        *named(passed="mismatch_count = 0", exit_status=status_expr),
        "mismatch_count",
        *COUNTS,
        *CATEGORIES,
        *named(report=f"to_json({report_expr})"),
    )
