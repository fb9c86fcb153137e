"""Edit and migration tests using in-memory Derby, which ships with Spark and needs no server."""

import uuid
from unittest.mock import patch

import pytest

from rowfold import schemas
from rowfold.errors import GuardError
from rowfold.jobs import edits, migrate
from rowfold.jobs.snapshot import Snapshot
from rowfold.sources.collection import open_folder_collection
from rowfold.sources.relational import Database
from tests.results import assert_same_rows, collect_by_key, collect_rows
from tests.rows import at, make_df, item, order, edit_request, source

ORDERS = [order(1), order(2), order(3, is_deleted=True)]
ITEMS = [item(10, 1, 1), item(20, 2, 1)]


@pytest.fixture
def job(spark, tmp_path):
    options = {"url": f"jdbc:derby:memory:shop{uuid.uuid4().hex};create=true"}
    for name, df in zip(
        schemas.SOURCE_TABLES, source(spark, ORDERS, ITEMS), strict=True
    ):
        df.coalesce(1).write.format("jdbc").options(**options, dbtable=name).save()
    target = open_folder_collection(spark, f"{tmp_path}/target")
    return Snapshot(
        "live", Database(spark, options, connections=1), target, f"{tmp_path}/runs"
    )


def test_edits_persist_in_database_and_propagate_to_target(spark, job, tmp_path):
    requests = [
        edit_request(1, "soft_delete", 1),
        edit_request(2, "update", 1, 10, "refused", 9),
        edit_request(3, "restore", 1),
        edit_request(4, "update", 1, 10, "sent", 3),
        edit_request(5, "soft_delete", 2),
        edit_request(6, "soft_delete", 2),
        edit_request(7, "restore", 3),
    ]
    requests = make_df(spark, schemas.EDIT_REQUESTS, requests)
    outcomes_df, loaded, report = edits.edit_and_reload(
        job, requests, f"{tmp_path}/reports"
    )
    not_applied = dict(
        outcomes_df.filter("NOT applied").select("request_id", "refusal").collect()
    )
    assert not_applied == {2: "deleted_order", 6: None, 7: "no_live_items"}
    assert loaded and report.passed
    assert collect_by_key(job.source.table("orders"), "order_id") == {
        1: order(1, order_status="sent", updated_at=at(minutes=4)),
        2: order(2, is_deleted=True, updated_at=at(minutes=5)),
        3: ORDERS[2],
    }
    assert job.target.read().select("_id", "orderTotal").collect() == [(1, "30.00")]


def test_guard_failure_rolls_back_both_tables_and_drops_staging_tables(spark, job):
    status_update_df = spark.sql("SELECT 1L AS order_id, 'sent' AS order_status")
    unknown_item_df = spark.sql("SELECT 99L AS order_item_id, 3 AS quantity")
    with pytest.raises(GuardError, match="0 rows of order_items"):
        job.source.set_values(
            {"orders": [status_update_df], "order_items": [unknown_item_df]}
        )
    assert_same_rows(collect_rows(job.source.table("orders")), ORDERS)
    table_names = {row.TABLENAME for row in job.source.table("sys.systables").collect()}
    assert {name for name in table_names if not name.startswith("SYS")} == {
        "ORDERS",
        "ORDER_ITEMS",
    }


def test_migration_extracts_each_table_once(job, tmp_path):
    with patch.object(
        Database, "scan", autospec=True, side_effect=Database.scan
    ) as scan_spy:
        runs = migrate.migrate(job, f"{tmp_path}/reports")
    assert [run["passed"] for run in runs] == [True, True]
    assert [call.args[1] for call in scan_spy.call_args_list] == [
        "orders",
        "order_items",
    ]
