"""Pure-Python reference implementation of the JSON extract rules, using exact fractions."""

import json
import re
from collections import Counter, defaultdict
from collections.abc import Iterator
from fractions import Fraction

INVALID_JSON = object()
KEY_FIELDS = {"orders": "order_id", "documents": "_id"}


def decode(body):
    """Parse a line as JSON, returning `INVALID_JSON` on failure."""
    try:
        return json.loads(body, parse_constant=int)
    except (TypeError, ValueError):
        return INVALID_JSON


def get_field(value, name):
    """Return a JSON object's field, or None if it is missing or `value` is not an object."""
    return value.get(name) if type(value) is dict else None


def integer(value, bits=64):
    """Return `value` if it is a JSON integer in the signed `bits`-bit range, otherwise None."""
    return (
        value
        if type(value) is int and -(2 ** (bits - 1)) <= value < 2 ** (bits - 1)
        else None
    )


def amount(value):
    """Parse a monetary amount as an exact fraction, returning None if it is invalid."""
    text = str(value).strip(" ") if type(value) in (str, int) else ""
    valid = re.fullmatch(r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?", text)
    return Fraction(text) if valid else None


def format_amount(value: Fraction) -> str:
    """Format an amount as the shortest exact decimal string without an exponent."""
    scale = next(n for n in range(10_000) if (value * 10**n).denominator == 1)
    whole, fractional = divmod(int(abs(value) * 10**scale), 10**scale)
    return (
        "-" * (value < 0) + str(whole) + (f".{fractional:0{scale}d}" if scale else "")
    )


def elements(record) -> list:
    """Return a record's `items`, or an empty list if that field is not a list."""
    return items if type(items := get_field(record, "items")) is list else []


def group_by_extract(lines) -> dict:
    """Group parsed lines by extract ID and list name, ordered by line ID."""
    extracts = defaultdict(lambda: defaultdict(list))
    for line in sorted(lines, key=lambda line: line["line_id"]):
        extracts[line["extract_id"]][line["list_name"]].append(decode(line["body"]))
    return extracts


def first_records_by_key(extract, list_name) -> dict:
    """Return the first record for each valid key in the `orders` or `documents` list."""
    keyed = [
        (integer(get_field(record, KEY_FIELDS[list_name])), record)
        for record in extract[list_name]
    ]
    return {key: record for key, record in reversed(keyed) if key is not None}


def check_extract_counts(extract, manifest) -> dict:
    """Return an extract's line and item counts and whether they match the manifest."""
    counts = {
        "order_lines": len(extract["orders"]),
        "order_items": sum(map(len, map(elements, extract["orders"]))),
        "deleted_order_lines": len(extract["deleted_order_ids"]),
        "deleted_item_lines": len(extract["deleted_item_ids"]),
        "document_lines": len(extract["documents"]),
        "document_items": sum(map(len, map(elements, extract["documents"]))),
    }
    actual = list(counts.values())
    declared = list(manifest.values())[2:]
    invalid_count = sum(
        value is INVALID_JSON for values in extract.values() for value in values
    )
    return counts | {
        "unreadable_lines": invalid_count,
        "source_ok": actual[:4] == declared[:4],
        "target_ok": actual[4:] == declared[4:],
        "boundary_error": actual != declared or invalid_count > 0,
    }


def _check_equal(left, right, category) -> list[str]:
    return (
        ["invalid_summary"] if None in (left, right) else [category] * (left != right)
    )


def find_arithmetic_errors(record) -> Iterator[str]:
    """Yield a category for each error in a source record's line and order totals."""
    if type(record.get("items")) is not list:
        yield "invalid_summary"
    running_total = Fraction(0)
    for item in elements(record):
        quantity = get_field(item, "quantity")
        price, line_total = (
            amount(get_field(item, name)) for name in ("unit_price", "line_total")
        )
        if type(quantity) is not int or None in (price, line_total):
            yield "invalid_summary"
            return
        running_total += quantity * price
        yield from _check_equal(quantity * price, line_total, "source_line_total")
    yield from _check_equal(
        running_total, amount(record.get("order_total")), "source_order_total"
    )


def _comparable_values(record, *names) -> list:
    """Return field values tagged so that booleans do not compare equal to 0 or 1."""
    return [(type(record.get(name)) is bool, record.get(name)) for name in names]


def _find_invalid_items(record, is_valid) -> list[str]:
    is_list = type(record.get("items")) is list
    return ["invalid_summary"] * (
        sum(not is_valid(x) for x in elements(record)) if is_list else 1
    )


def _find_document_errors(source, target) -> Iterator[str]:
    source_items, target_items = (
        [x for x in elements(record) if type(x) is dict] for record in (source, target)
    )
    line_numbers = [integer(item.get("lineNumber")) for item in target_items]
    expected = source | {"migration": {"source": "postgresql", "mode": "snapshot"}}
    shared_fields = ("customer", "status", "migration")
    error_flags = {
        "per_order_item_count": len(elements(source)) != len(elements(target)),
        "item_keys": [
            _comparable_values(item, "id", "line_number") for item in source_items
        ]
        != [_comparable_values(item, "id", "lineNumber") for item in target_items],
        "line_ordering": None in line_numbers or line_numbers != sorted(line_numbers),
        "normalization": _comparable_values(
            expected, "ordered_at", "updated_at", *shared_fields
        )
        != _comparable_values(target, "orderedAt", "updatedAt", *shared_fields),
    }
    yield from (category for category, failed in error_flags.items() if failed)
    for record in (source, target):
        yield from _find_invalid_items(record, lambda item: type(item) is dict)
    for source_item, target_item in zip(source_items, target_items, strict=False):
        source_values = _comparable_values(
            source_item, "id", "line_number", "sku", "quantity"
        )
        target_values = _comparable_values(
            target_item, "id", "lineNumber", "sku", "quantity"
        )
        yield from _check_equal(source_values, target_values, "item_values")
        prices = amount(source_item.get("unit_price")), amount(
            target_item.get("unitPrice")
        )
        yield from _check_equal(*prices, "item_values")
        line_totals = amount(source_item.get("line_total")), amount(
            target_item.get("lineTotal")
        )
        yield from _check_equal(*line_totals, "line_total")
    totals = [amount(item.get("lineTotal")) for item in target_items]
    for expected_total in (
        None if None in totals else sum(totals),
        amount(source.get("order_total")),
    ):
        yield from _check_equal(
            amount(target.get("orderTotal")), expected_total, "order_total"
        )


def reconciled(extract) -> tuple[dict, dict]:
    """Reconcile a parsed extract, returning source/target counts and mismatches by category."""
    source = first_records_by_key(extract, "orders")
    target = first_records_by_key(extract, "documents")
    keys = {
        n: [integer(get_field(r, field)) for r in extract[n]]
        for n, field in KEY_FIELDS.items()
    }
    keys |= {
        n: list(map(integer, extract[n]))
        for n in ("deleted_order_ids", "deleted_item_ids")
    }
    target_item_ids = [
        integer(get_field(x, "id"))
        for record in target.values()
        for x in elements(record)
    ]
    source_item_count = sum(len(elements(record)) for record in source.values())
    mismatches = Counter(
        invalid_summary=sum(key_list.count(None) for key_list in keys.values()),
        duplicate_source_key=sum(key is not None for key in keys["orders"])
        - len(source),
        duplicate_target_key=sum(key is not None for key in keys["documents"])
        - len(target),
        active_order_count=abs(len(source) - len(target)),
        active_item_count=abs(source_item_count - len(target_item_ids)),
        missing_target_key=len(source.keys() - target),
        stale_target=len(target.keys() - source),
        deleted_order_present=len(target.keys() & keys["deleted_order_ids"]),
        deleted_item_present=len(
            set(target_item_ids) & set(keys["deleted_item_ids"]) - {None}
        ),
    )
    for key, document in target.items():
        mismatches.update(
            _find_invalid_items(
                document, lambda item: integer(get_field(item, "id")) is not None
            )
        )
        if key in source:
            mismatches.update(
                [
                    *find_arithmetic_errors(source[key]),
                    *_find_document_errors(source[key], document),
                ]
            )
    counts = {
        "active_source_orders": len(source),
        "active_source_items": source_item_count,
        "target_documents": len(target),
        "target_embedded_items": len(target_item_ids),
    }
    return counts, dict(+mismatches)
