"""Random test tables with low-cardinality values to exercise all kinds of key collisions.

The data is synthetic and satisfies only the tables' guarantees: primary keys, source
constraints, and that rows sharing a change or request ID are exact duplicates.
"""

from decimal import Decimal
from random import Random

from tests.rows import (
    at,
    change,
    make_staged_rows,
    document,
    embedded_item,
    item,
    order,
    edit_request,
)

_KEYS = range(-3, 40)
_PRICES = ("0.00", "0.10", "12.50", "9999.99")
_AMOUNT_FORMATS = ("{}0", " +0{} ", "{}e0", "{}000000000000000000001", "-{}", "{}x")
_REQUEST_KINDS = ("update", "soft_delete", "restore", "delete_document", "inspect")


class _RandomDataGenerator(Random):
    def time(self):
        return at(days=self.choice([0, 206, 305]), minutes=5 * self.randrange(8))

    def order(self, key):
        return order(
            key,
            customer_id=self.randrange(12),
            customer_first_name=self.choice(["Ilka", " Ilka", "ilka"]),
            customer_email=self.choice(
                ["", "none", *(f"{n}@Shop.example " for n in range(14))]
            ),
            order_status=self.choice(["packed", " PACKED", "sent"]),
            updated_at=self.time(),
            is_deleted=self.random() < 0.2,
        )

    def item(self, item_id, key, line_number, may_be_deleted=True):
        metadata = {
            "updated_at": self.time(),
            "is_deleted": may_be_deleted and self.random() < 0.2,
        }
        return item(
            item_id,
            key,
            line_number,
            self.randint(1, 3),
            self.choice(_PRICES),
            **metadata,
        )

    def any_item(self, key):
        return self.item(
            self.choice(_KEYS) * 10 + self.randrange(9), key, self.randrange(6)
        )

    def holed(self, row, null_rate=0.03):
        return {
            name: None if self.random() < null_rate else value
            for name, value in row.items()
        }

    def respelled(self, amount):
        return (
            self.choice(_AMOUNT_FORMATS).format(amount)
            if self.random() < 0.15
            else str(amount)
        )

    def document(self, key, items):
        order_items = [
            row for row in items if row["order_id"] == key and not row["is_deleted"]
        ]
        order_items += self.sample(items, self.choice([0, 0, 0, 1]))
        total = sum(
            (row["quantity"] * row["unit_price"] for row in order_items),
            Decimal("0.00"),
        )
        lines = [
            embedded_item(
                row["order_item_id"],
                row["line_number"],
                row["quantity"],
                row["unit_price"],
            )
            for row in order_items
        ]
        lines = [
            self.holed(
                line
                | {
                    field: self.respelled(line[field])
                    for field in ("unit_price", "line_total")
                }
            )
            for line in lines
        ]
        return self.holed(document(key, lines, self.respelled(total))) | {
            "document_id": key
        }

    def with_copies(self, rows):
        return rows + self.choices(rows, k=len(rows) // 4)

    def feed(self, key, rows):
        changes = []
        for i, row in enumerate(rows):
            op = self.choice(["insert", "update", "update", "delete"])
            row_image = ({} if op == "delete" else self.holed(row)) | {key: row[key]}
            changes.append(
                change(i, op, row_image, self.time(), self.time(), self.randrange(60))
            )
        return self.with_copies(changes)


def tables(seed: int = 0) -> dict[str, list[dict]]:
    """Generate rows for the order tables, keyed by table name."""
    rng = _RandomDataGenerator(seed)
    source_keys = rng.sample(_KEYS, 30)
    items = [
        rng.item(
            key * 10 + 8 - line_number, key, line_number, may_be_deleted=line_number > 0
        )
        for key in source_keys
        for line_number in range(rng.randint(1, 4))
    ]
    batches = [rng.choices(range(20, 90), k=rng.randrange(3)) for _ in range(80)]
    staged_items = [
        [
            rng.holed(rng.any_item(key))
            for key in rng.choices(keys or _KEYS, k=rng.randrange(4))
        ]
        for keys in batches
    ]
    requests = [
        edit_request(n, rng.choice(_REQUEST_KINDS), None)
        | rng.holed(
            {"order_id": row["order_id"], "order_item_id": row["order_item_id"]}, 0.1
        )
        | rng.holed({"new_status": f"edit {n}", "new_quantity": rng.randrange(4)}, 0.1)
        for n, row in enumerate(rng.choices(items + sum(staged_items[:15], []), k=90))
    ]
    changed_keys = rng.choices(_KEYS, k=120)
    return {
        "source_orders": list(map(rng.order, source_keys)),
        "source_order_items": items,
        "stored_documents": [rng.document(key, items) for key in rng.sample(_KEYS, 35)],
        "staged_orders": make_staged_rows(
            *([rng.holed(rng.order(k)) for k in b] for b in batches)
        ),
        "staged_order_items": make_staged_rows(*staged_items),
        "order_changes": rng.feed("order_id", map(rng.order, changed_keys)),
        "order_item_changes": rng.feed(
            "order_item_id", map(rng.any_item, changed_keys)
        ),
        "edit_requests": rng.with_copies(requests),
    }
