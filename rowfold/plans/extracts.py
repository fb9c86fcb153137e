"""Parse and validate raw JSON source and target extracts sent by third parties for reconciliation.

An extract contains four lists, with one element per line. The input is untrusted, so every reader
here counts or flags malformed data instead of failing.
"""

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.types import ArrayType, DataType, DecimalType, StringType, StructType

from rowfold import schemas
from rowfold.functions.json import (
    json_digits,
    json_integer,
    json_money,
    extract_json,
    json_string,
    with_parsed_json,
)
from rowfold.functions.money import (
    canonical_money,
    is_money,
    build_sum_check,
    with_sum_checks,
)
from rowfold.functions.sql import (
    first_matching_label,
    list_length,
    named,
    one_if,
    struct_of,
)
from rowfold.operators.frames import union_and_sum, with_columns_computed_once
from rowfold.operators.keyed import join_many_to_one
from rowfold.workspace import materialize


def _to_variant_type(data_type: DataType) -> str:
    """Return the DDL string for `data_type` with every scalar type replaced by variant."""
    if isinstance(data_type, StructType):
        return f"struct<{','.join(f'{f.name}:{_to_variant_type(f.dataType)}' for f in data_type)}>"
    return (
        f"array<{_to_variant_type(data_type.elementType)}>"
        if isinstance(data_type, ArrayType)
        else "variant"
    )


@dataclass(frozen=True)
class RecordList:
    """A list of nested records, defined by its name, schema (key first) and duplicate-key category."""

    name: str
    schema: StructType
    repeat: str

    @property
    def holds(self) -> str:
        """SQL predicate matching the lines that belong to this list."""
        return f"list_name = '{self.name}'"

    def records(self, lines: DataFrame) -> DataFrame:
        """Return this list's lines with `value` (the parsed body) and `record` (null for non-objects)."""
        record_expr = extract_json("value", shape=_to_variant_type(self.schema))
        return with_columns_computed_once(
            parse_lines(lines.filter(self.holds)), record=record_expr
        )


_EXPECTED_SCHEMA = schemas.concat_schemas(
    schemas.struct(order_id=schemas.BIGINT), schemas.STORED_DOCUMENTS[1:]
)
SOURCE = RecordList("orders", _EXPECTED_SCHEMA, "duplicate_source_key")
TARGET = RecordList("documents", schemas.DOCUMENTS, "duplicate_target_key")
DELETED_ORDER = "list_name = 'deleted_order_ids'"
DELETED_ITEM = "list_name = 'deleted_item_ids'"


def parse_lines(lines: DataFrame) -> DataFrame:
    """Parse each JSON `body` into a `value` column, which is null if parsing fails."""
    return with_parsed_json(lines, "body", "value")


def with_record_key(parsed_lines: DataFrame) -> DataFrame:
    """Add `record_key` to parsed lines. It is null unless the key is a 64-bit JSON integer."""
    when_clauses = " ".join(
        f"WHEN {side.holds} THEN {extract_json('value', side.schema[0].name)}"
        for side in (SOURCE, TARGET)
    )
    keyed_lines = parsed_lines.select(
        "*", *named(key_value=f"CASE {when_clauses} ELSE {extract_json('value')} END")
    )
    return with_columns_computed_once(
        keyed_lines, record_key=json_integer("key_value")
    ).drop("key_value")


def _typed(value: str, data_type: DataType) -> str:
    if isinstance(data_type, StructType):
        fields = {
            field.name: _typed(f"{value}.{field.name}", field.dataType)
            for field in data_type
        }
        return f"IF({value} IS NULL, NULL, {struct_of(**fields)})"
    if isinstance(data_type, ArrayType):
        element_expr = _typed("element", data_type.elementType)
        return f"nvl(transform(array_compact({value}), element -> {element_expr}), array())"
    if isinstance(data_type, DecimalType):
        return json_money(value)
    if isinstance(data_type, StringType):
        return json_string(value)
    return json_integer(value, data_type.simpleString())


def parse_documents(lines: DataFrame) -> DataFrame:
    """Parse documents into the eight-field schema, with money as strings and type mismatches as null.

    A line that is not a JSON object is flagged as `malformed` and retains its raw `body`.
    """
    fields = {f.name: _typed(f"record.{f.name}", f.dataType) for f in TARGET.schema}
    return TARGET.records(lines).select(
        "line_id",
        "extract_id",
        *named(
            **fields, body="IF(record IS NULL, body, NULL)", malformed="record IS NULL"
        ),
    )


def extract_money_values(lines: DataFrame) -> DataFrame:
    """Return one row per money field in each document, with a validity flag and canonical form."""

    def build_entry(position: str, parent: str, field: str) -> str:
        return struct_of(
            position=position, field=f"'{field}'", text=json_money(f"{parent}.{field}")
        )

    item_entries = f"array({build_entry('i + 1', 'item', 'unitPrice')}, {build_entry('i + 1', 'item', 'lineTotal')})"
    all_item_entries = f"flatten(transform(record.items, (item, i) -> nvl2(item, {item_entries}, array())))"
    entries = f"array_prepend(nvl({all_item_entries}, array()), {build_entry('0', 'record', 'orderTotal')})"
    return (
        TARGET.records(lines)
        .filter("record IS NOT NULL")
        .selectExpr("line_id", f"inline({entries})")
        .select("*", *named(valid=is_money("text"), canonical=canonical_money("text")))
        .drop("text")
    )


def with_source_checks(records: DataFrame) -> DataFrame:
    """Validate the line totals and order total of each source record.

    Adds `source_line_total`, `source_order_total` and `invalid_summary`. Items are checked in
    order, and validation of a record stops at its first malformed item.
    """
    line_expr = struct_of(
        quantity=json_digits("item.quantity"),
        price=json_money("item.unit_price"),
        total=json_money("item.line_total"),
    )
    is_well_formed = (
        f"l.quantity IS NOT NULL AND {is_money('l.price')} AND {is_money('l.total')}"
    )
    factors = {"amount": "line.price", "quantity": "line.quantity"}
    parsed_records = with_columns_computed_once(
        records,
        _lines=f"nvl(transform(record.items, item -> {line_expr}), array())",
        _total=json_money("record.order_total"),
    )
    flagged_records = with_columns_computed_once(
        parsed_records,
        _first_bad=f"int(array_position(transform(_lines, l -> {is_well_formed}), false))",
    )
    valid_prefix = "IF(_first_bad = 0, _lines, slice(_lines, 1, _first_bad - 1))"
    line_checks = f"transform({valid_prefix}, l -> {build_sum_check('array(l)', 'l.total', **factors)})"
    order_check = build_sum_check(
        "_lines", "IF(_first_bad = 0, _total, NULL)", **factors
    )
    checked_records = with_sum_checks(
        flagged_records, f"array_prepend({line_checks}, {order_check})", "_exact"
    )
    count_cols = named(
        source_line_total=list_length(
            "filter(_exact, (exact, i) -> i > 0 AND NOT exact)"
        ),
        source_order_total=one_if("NOT _exact[0]"),
        invalid_summary=f"{one_if('record.items IS NULL')} + {one_if('_exact[0] IS NULL')}",
    )
    return checked_records.select(*records.columns, *count_cols)


def check_source_totals(lines: DataFrame) -> DataFrame:
    """Count the arithmetic errors in each source record, including duplicate records."""
    return with_source_checks(
        SOURCE.records(lines).filter("record IS NOT NULL")
    ).select(
        "line_id",
        "extract_id",
        "source_line_total",
        "source_order_total",
        "invalid_summary",
    )


def classify_duplicates(lines: DataFrame) -> DataFrame:
    """Classify each record as the first occurrence of its key, a duplicate, or missing a valid key."""
    key_cols = ["extract_id", "list_name", "record_key"]
    records = with_record_key(
        parse_lines(lines.filter(f"{SOURCE.holds} OR {TARGET.holds}"))
    )
    record_keys = materialize(records.select("line_id", *key_cols), "record-keys")
    first_occurrences = record_keys.groupBy(*key_cols).agg(
        *named(kept_line_id="min(line_id)")
    )
    label_conditions = {
        "invalid_summary": "record_key IS NULL",
        "kept": "line_id = kept_line_id",
        **{side.repeat: side.holds for side in (SOURCE, TARGET)},
    }
    return join_many_to_one(record_keys, first_occurrences, key_cols, "left").select(
        "line_id",
        *key_cols,
        *named(verdict=first_matching_label(label_conditions)),
        "kept_line_id",
    )


# Map each declared manifest count to the computed count it must match.
_SOURCE_MANIFEST_COUNTS = {
    "active_order_count": "order_lines",
    "active_item_count": "order_items",
    "deleted_order_count": "deleted_order_lines",
    "deleted_item_count": "deleted_item_lines",
}
_TARGET_MANIFEST_COUNTS = {
    "target_document_count": "document_lines",
    "target_item_count": "document_items",
}


def compute_line_sizes(lines: DataFrame) -> DataFrame:
    """Return each line's `readable` flag and, if it has an items array, its `item_count`."""
    items_expr = extract_json("value", "items", "array<struct<id:variant>>")
    return parse_lines(lines).selectExpr(
        "extract_id",
        "list_name",
        "value IS NOT NULL AS readable",
        f"array_size({items_expr}) AS item_count",
    )


def check_boundaries(line_sizes: DataFrame, manifests: DataFrame) -> DataFrame:
    """Check that each extract parses and matches its manifest, given `compute_line_sizes` output."""

    def build_match_condition(count_mapping: Mapping[str, str]) -> str:
        return " AND ".join(
            f"{declared} <=> {actual}" for declared, actual in count_mapping.items()
        )

    count_exprs = {
        "order_lines": one_if(SOURCE.holds),
        "order_items": f"IF({SOURCE.holds}, item_count, 0)",
        "deleted_order_lines": one_if(DELETED_ORDER),
        "deleted_item_lines": one_if(DELETED_ITEM),
        "document_lines": one_if(TARGET.holds),
        "document_items": f"IF({TARGET.holds}, item_count, 0)",
        "unreadable_lines": one_if("NOT readable"),
    }
    checks = named(
        source_ok=build_match_condition(_SOURCE_MANIFEST_COUNTS),
        target_ok=build_match_condition(_TARGET_MANIFEST_COUNTS),
    )
    return (
        union_and_sum(
            [line_sizes.select("extract_id", *named(**count_exprs))], by=["extract_id"]
        )
        .join(manifests, "extract_id", "full")
        .fillna(0, list(count_exprs))
        .select("extract_id", *count_exprs, *checks)
        .selectExpr(
            "*",
            "NOT (source_ok AND target_ok) OR unreadable_lines > 0 AS boundary_error",
        )
    )


def check_stale_targets(lines: DataFrame) -> DataFrame:
    """Compare the keys of each extract; a stale target is confirmed by a deleted order in it."""
    membership_flags = named(
        in_source=f"bool_or({SOURCE.holds})",
        in_target=f"bool_or({TARGET.holds})",
        deleted=f"bool_or({DELETED_ORDER})",
    )
    conditions = {
        "active_source_orders": "in_source",
        "target_documents": "in_target",
        "missing_target_key": "in_source AND NOT in_target",
        "stale_target": "in_target AND NOT in_source",
        "deleted_order_present": "in_target AND deleted",
    }
    count_exprs = {
        name: f"count_if(record_key IS NOT NULL AND {sql})"
        for name, sql in conditions.items()
    }
    return (
        with_record_key(parse_lines(lines))
        .groupBy("extract_id", "record_key")
        .agg(*membership_flags)
        .groupBy("extract_id")
        .agg(*named(**count_exprs))
        .selectExpr(
            "*", "stale_target > 0 AND deleted_order_present > 0 AS stale_confirmed"
        )
    )
