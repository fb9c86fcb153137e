"""Streaming tests covering out-of-order delivery, duplicates and failure recovery."""

from datetime import timedelta
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from rowfold import schemas
from rowfold.plans.changes import ITEM_FEED
from rowfold.sources.folder import TableFolder
from rowfold.streaming import feeds
from rowfold.streaming.backlog import read_landing
from rowfold.streaming.deliveries import MANIFEST_SCHEMA, BatchLoader
from rowfold.streaming.replication import IncrementalOrderDocuments, TableReplica
from rowfold.streaming.runner import (
    STATE_STORE_CONFIG,
    build_append_writer,
    build_foreach_batch_writer,
    run_available_now,
)
from rowfold.workspace import get_shared_folder
from tests.results import collect_rows
from tests.rows import at, change, make_staged_rows, make_df, item, order, source


class LandingZone:
    """A landing folder and the stream that reads it."""

    def __init__(self, spark, path: Path, schema):
        path.mkdir()
        self.stream = read_landing(spark, str(path), schema)
        self._spark, self._path = spark, str(path)

    def land(self, *rows):
        """Append the given rows as a single Parquet file."""
        df = make_df(self._spark, self.stream.schema, rows).coalesce(1)
        df.write.parquet(self._path, mode="append")


def test_micro_batch_is_applied_exactly_once_on_failure_before_or_after_write(
    spark, tmp_path
):
    key_schema = schemas.struct(k=schemas.BIGINT)
    landing = LandingZone(spark, tmp_path / "landing", key_schema)
    sink = TableFolder(spark, f"{tmp_path}/sink").table("seen", ["k"], key_schema)

    def run_stream(should_fail=False):
        def append_batch(batch_df):
            sink.replace(sink.read().union(batch_df))
            assert not should_fail

        run_available_now(
            spark,
            build_foreach_batch_writer(
                landing.stream.dropDuplicates(), sink.folder, append_batch, "append"
            ),
        )
        return sorted(row.k for row in sink.read().collect())

    landing.land({"k": 1}, {"k": 2})
    with pytest.raises(StreamingQueryException):
        run_stream(should_fail=True)
    assert not sink.exists()
    assert run_stream() == [1, 2]

    # Delete the commit log so Spark treats the micro-batch as incomplete and replays it.
    for commit_file in Path(tmp_path, "sink", "_checkpoint", "commits").iterdir():
        commit_file.unlink()
    landing.land({"k": 2}, {"k": 3})
    assert run_stream() == [1, 2, 3]
    assert [spark.conf.get(name, None) for name in STATE_STORE_CONFIG] == [None] * len(
        STATE_STORE_CONFIG
    )


def test_handles_late_and_duplicate_changes_across_restarts(spark, tmp_path):
    orders = LandingZone(spark, tmp_path / "orders", schemas.ORDER_CHANGES)
    items = LandingZone(spark, tmp_path / "items", schemas.ORDER_ITEM_CHANGES)
    replica = TableReplica(spark, f"{tmp_path}/replica", ITEM_FEED)
    sessions = feeds.EditSessions(spark, f"{tmp_path}/bursts", timedelta(minutes=10))
    rates = feeds.WindowedChangeCounts(spark, f"{tmp_path}/rates", timedelta(hours=1))
    writers = [
        replica.following(items.stream),
        sessions.following(orders.stream, items.stream),
        rates.following(orders.stream, items.stream),
        build_append_writer(
            feeds.join_changes_by_transaction(orders.stream, items.stream, 3),
            f"{tmp_path}/pairs",
        ),
    ]
    snapshot_df = make_df(spark, schemas.ORDER_ITEMS, [item(10, 1, 1), item(11, 1, 2)])
    first_update = change(1, "update", order(1), at(minutes=0), txn=5)
    item_delete = change(2, "delete", {"order_item_id": 10}, at(days=30))

    replica.start_from(snapshot_df)
    orders.land(first_update, change(2, "update", order(1), at(minutes=20), txn=6))
    items.land(item_delete)
    run_available_now(spark, *writers)
    assert sessions.table.read().count() == 2

    replica.start_from(snapshot_df)
    orders.land(first_update)
    items.land(
        item_delete,
        change(1, "update", item(10, 1, 1), at(minutes=10), at(days=90), txn=5),
    )
    run_available_now(spark, *writers)

    assert [row.order_item_id for row in replica.table.read().collect()] == [11]
    (session,) = collect_rows(sessions.table.read())
    assert list(session.values()) == [1, at(minutes=0), at(minutes=20), 2, 1]
    counts = sorted(
        (row.feed, row.updates, row.deletes) for row in rates.table.read().collect()
    )
    assert counts == [("order_items", 0, 1), ("order_items", 1, 0), ("orders", 2, 0)]
    assert [
        row.txn_id for row in spark.read.parquet(f"{tmp_path}/pairs").collect()
    ] == [5]


def test_batch_loads_only_when_complete_and_never_overwrites_newer_batch(
    spark, tmp_path
):
    orders = LandingZone(spark, tmp_path / "orders", schemas.STAGED_ORDERS)
    items = LandingZone(spark, tmp_path / "items", schemas.STAGED_ORDER_ITEMS)
    manifests = LandingZone(spark, tmp_path / "manifests", MANIFEST_SCHEMA)
    loader = BatchLoader(spark, f"{tmp_path}/target")
    writer = loader.following(orders.stream, items.stream, manifests.stream)
    order_rows = make_staged_rows([order(1), order(2)], [order(1)], [order(3)])
    item_rows = make_staged_rows([item(10, 1, 1), item(20, 2, 1)], [item(10, 1, 1)], [])

    def run_and_collect_state():
        run_available_now(spark, writer)
        batch_errors = {
            row.batch_id: row.message for row in loader.verdicts.read().collect()
        }
        return batch_errors, {
            row._id: row.batch_id for row in loader.documents.read().collect()
        }

    orders.land(*order_rows)
    items.land(item_rows[0], item_rows[0], item_rows[2])
    manifest_rows = [(1, 2, 2), (2, 1, 1), (3, 1, 0)]
    manifests.land(
        *(dict(zip(MANIFEST_SCHEMA.names, row, strict=True)) for row in manifest_rows)
    )
    rejected_batches = {3: "active order without active items"}
    assert run_and_collect_state() == ({2: None} | rejected_batches, {1: 2})

    items.land(*item_rows)
    assert run_and_collect_state() == (
        {1: None, 2: None} | rejected_batches,
        {1: 2, 2: 1},
    )
    assert loader.waiting.read().isEmpty()


def test_single_order_batch_reads_only_its_key_range_and_cleans_up_staging(
    spark, tmp_path, settings_of
):
    settings_of({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    keys = range(0, 8_000_000, 1000)
    documents = IncrementalOrderDocuments(spark, f"{tmp_path}/live")
    documents.start_from(
        *source(spark, map(order, keys), (item(key + 1, key, 1) for key in keys))
    )

    # Corrupt the Parquet data pages of all other key ranges so that reading any of them fails.
    range_keys = {
        "orders": "order_id",
        "items_by_order": "order_id",
        "item_owners": "order_item_id",
    }
    for table_name, key in range_keys.items():
        files = list(Path(tmp_path, "live", table_name).glob("*/*.parquet"))
        other_files = [
            file for file in files if pq.read_table(file)[key][0].as_py() > 1
        ]
        assert len(other_files) == len(files) - 1 > 4
        for file in other_files:
            content = file.read_bytes()
            data_size = len(content) - pq.read_metadata(file).serialized_size - 12
            file.write_bytes(content[:4] + bytes(data_size) + content[4 + data_size :])
            file.with_name(f".{file.name}.crc").unlink()

    orders = LandingZone(spark, tmp_path / "orders", schemas.ORDER_CHANGES)
    items = LandingZone(spark, tmp_path / "items", schemas.ORDER_ITEM_CHANGES)
    items.land(change(1, "update", item(5001, 5000, 1, quantity=3)))
    run_available_now(spark, documents.following(orders.stream, items.stream))
    assert documents.table.read().filter("orderTotal != 10").select(
        "_id"
    ).collect() == [(5000,)]
    assert not list(Path(get_shared_folder(spark), "rowfold").glob("temporary-*"))


def test_salt_count_is_derived_from_parallelism_then_checkpointed(
    spark, tmp_path, monkeypatch
):
    def get_salt_count(cores, path):
        monkeypatch.setattr(type(spark.sparkContext), "defaultParallelism", cores)
        return feeds.get_or_create_salt_count(spark, f"{tmp_path}/{path}")

    assert [
        get_salt_count(4000, "a"),
        get_salt_count(8, "a"),
        get_salt_count(8, "b"),
    ] == [64, 64, 3]
