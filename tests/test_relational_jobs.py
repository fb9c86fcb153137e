"""Test the data that relational jobs write in addition to their returned results."""

import pytest

from rowfold import schemas
from rowfold.errors import GuardError
from rowfold.jobs import deliveries, edits
from rowfold.sources.folder import FolderTable
from rowfold.sources.relational import SourceCopy
from tests.results import assert_same_rows, collect_by_key, collect_rows
from tests.rows import at, make_staged_rows, make_df, item, order, edit_request, source

ORDERS = [order(1), order(2, is_deleted=True)]
ITEMS = [item(10, 1, 1), item(20, 2, 1)]


@pytest.fixture
def copy(spark, tmp_path):
    return SourceCopy.at(spark, f"{tmp_path}/tables", *source(spark, ORDERS, ITEMS))


def staged(spark, *batches):
    orders, items = zip(*batches, strict=True)
    return (
        make_df(spark, schemas.STAGED_ORDERS, make_staged_rows(*orders)),
        make_df(spark, schemas.STAGED_ORDER_ITEMS, make_staged_rows(*items)),
    )


def column(df, key_column, value_column):
    return {
        key: row[value_column] for key, row in collect_by_key(df, key_column).items()
    }


def test_rejected_items_are_written_with_violated_constraint(spark, copy, tmp_path):
    rows = [
        item(11, 1, 2, sku=None),
        item(12, 1, 3, 0),
        item(13, 1, 4, price="-0.01"),
        item(14, 9, 1),
        item(15, 1, 1),
        item(16, 1, 5, is_deleted=None),
        item(17, 1, 5),
    ]
    deliveries.upsert_items(copy, staged(spark, ([], rows))[1], f"{tmp_path}/screened")
    rejected_df = spark.read.parquet(f"{tmp_path}/screened/rejected=true")
    assert column(rejected_df, "order_item_id", "broken_constraint") == {
        11: "not_null",
        12: "positive_quantity",
        13: "nonnegative_price",
        14: "foreign_key",
        15: "unique",
        17: "unique",
    }
    assert_same_rows(collect_rows(copy.items.read()), [*ITEMS, item(16, 1, 5)])


def test_rejected_batch_inserts_no_rows(spark, copy, tmp_path):
    valid_batch = ([order(3, is_deleted=None)], [item(30, 3, 1)])
    invalid_batch = ([order(4)], [item(40, 4, 1), item(41, 4, 2, 0)])
    deliveries.insert_batches(
        copy, *staged(spark, valid_batch, invalid_batch), f"{tmp_path}/verdicts"
    )
    reopened = SourceCopy.at(spark, copy.folder.path)
    assert_same_rows(collect_rows(reopened.orders.read()), [*ORDERS, order(3)])
    assert_same_rows(collect_rows(reopened.items.read()), [*ITEMS, item(30, 3, 1)])


def test_invalid_order_is_quarantined_with_all_items_unchanged(spark, tmp_path):
    rejected_items = [item(40, 4, 1), item(41, 4, 2, 0), item(50, None, 1)]
    tables = staged(spark, ([order(3), order(4)], [item(30, 3, 1), *rejected_items]))
    deliveries.quarantine_and_build(*tables, str(tmp_path))
    assert column(spark.read.parquet(f"{tmp_path}/documents"), "_id", "batch_id") == {
        3: 1
    }
    quarantined_orders_df = spark.read.parquet(f"{tmp_path}/quarantined_orders")
    assert column(quarantined_orders_df, "order_id", "rule_no") == {4: 10}
    quarantined_items_df = spark.read.parquet(f"{tmp_path}/quarantined_items")
    assert_same_rows(
        collect_rows(quarantined_items_df.select(*schemas.ORDER_ITEMS.names)),
        rejected_items,
    )
    assert (
        column(quarantined_items_df, "order_item_id", "message")[50]
        == "null item business key"
    )


def test_rejected_updates_are_reported_with_reason(spark, copy, tmp_path):
    requests = [
        edit_request(1, "update", 1, 10, "sent", 4),
        edit_request(2, "update", 2, 20, "sent", 4),
        edit_request(3, "update", 1, 20, "sent", 4),
        edit_request(4, "update", 1, 10, "sent", None),
    ]
    edits.update_rows(
        copy, make_df(spark, schemas.EDIT_REQUESTS, requests), f"{tmp_path}/verdicts"
    )
    reasons = column(
        spark.read.parquet(f"{tmp_path}/verdicts"), "request_id", "refusal"
    )
    assert reasons == {
        1: None,
        2: "deleted_order",
        3: "item_of_other_order",
        4: "bad_quantity",
    }
    updated_order = order(1, order_status="sent", updated_at=at(minutes=1))
    assert_same_rows(collect_rows(copy.orders.read()), [updated_order, ORDERS[1]])


def test_update_is_atomic_across_both_tables(spark, copy, tmp_path, monkeypatch):
    original_update = FolderTable.update
    monkeypatch.setattr(
        FolderTable,
        "update",
        lambda table, df: table is copy.orders and original_update(table, df),
    )
    requests_df = make_df(
        spark, schemas.EDIT_REQUESTS, [edit_request(1, "update", 1, 10, "sent", 4)]
    )
    with pytest.raises(GuardError, match="0 rows of order_items"):
        edits.update_rows(copy, requests_df, f"{tmp_path}/verdicts")
    assert not copy.orders.exists() and not copy.items.exists()
