"""Tests for source catalogs and the folder sink."""

import json
from types import SimpleNamespace
from unittest.mock import Mock

import pytest

from rowfold import schemas
from rowfold.errors import (
    ConcurrentWriteError,
    GuardError,
    RowfoldError,
    SchemaMismatchError,
)
from rowfold.jobs import discovery
from rowfold.operators.ranges import build_range_filter
from rowfold.sources import files
from rowfold.sources.catalog import JdbcCatalog, KeyRanges, dataset_catalog, read_source
from rowfold.sources.collection import PathDocumentReader, open_folder_collection
from rowfold.sources.folder import TableFolder
from rowfold.workspace import get_shared_folder
from tests.results import assert_same_rows, collect_rows
from tests.rows import make_df, item, order, write_data_folder

KEY_VALUE_SCHEMA = schemas.struct(k=schemas.BIGINT, v=schemas.TEXT)
ITEMS = [
    item(key, 1, n) for n, key in enumerate([-(2**62), 0, 1, 50, 99, 100, 101, 2**62])
]


def pairs(spark, values_by_key):
    return make_df(
        spark, KEY_VALUE_SCHEMA, [{"k": k, "v": v} for k, v in values_by_key.items()]
    )


def open_table(spark, path, name="pairs"):
    return TableFolder(spark, str(path)).table(name, ["k"], KEY_VALUE_SCHEMA)


def content(table):
    rows = table.read().collect()
    assert len(rows) == len(dict(rows))
    return dict(rows)


def test_folder_table_applies_changes_by_key_with_snapshot_isolation(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr("rowfold.sources.folder.MOST_CHANGE_SETS", 2)
    table = open_table(spark, tmp_path)
    assert not table.exists() and content(table) == {}
    table.load(pairs(spark, {1: "a", 2: "b", 3: "c"}))
    snapshot_df = table.read()
    table.upsert(pairs(spark, {2: None, 4: "d"}))
    table.delete(pairs(spark, {1: None, 4: None, 9: None}))
    table.change(pairs(spark, {4: "back"}), removed=pairs(spark, {3: None}))
    table.update(pairs(spark, {2: "set", 1: "stays deleted"}))
    assert content(open_table(spark, tmp_path)) == {2: "set", 4: "back"}
    assert len(table.folder.version()["tables"]["pairs"]) <= 3
    table.compact()
    assert len(table.folder.version()["tables"]["pairs"]) == 1
    assert content(table) == {2: "set", 4: "back"}
    assert dict(snapshot_df.collect()) == {1: "a", 2: "b", 3: "c"}


def test_compaction_merges_small_change_sets_and_rewrites_base_only_when_they_exceed_it(
    spark, tmp_path, monkeypatch
):
    def make_range_df(start, end):
        return spark.range(start, end, numPartitions=1).selectExpr(
            "id k", "sha1(string(id)) v"
        )

    monkeypatch.setattr("rowfold.sources.folder.MOST_CHANGE_SETS", 2)
    table, versions = open_table(spark, tmp_path), []
    for start, end in [
        (0, 2000),
        *((n, n + 1) for n in range(1999, 2005)),
        (2000, 5000),
    ]:
        table.upsert(make_range_df(start, end))
        versions.append(table.folder.version()["tables"]["pairs"])
    assert (
        len({parts[0] for parts in versions[:-1]}) == 1 and max(map(len, versions)) == 3
    )
    assert len(versions[-1]) == 1 and content(table) == dict(
        make_range_df(0, 5000).collect()
    )


def test_journal_finds_latest_version_in_few_lookups(spark, tmp_path, monkeypatch):
    for version in range(1, 1001):
        (tmp_path / f"{version:010d}.json").write_text(json.dumps({"number": version}))
    exists_spy = Mock(wraps=files.exists)
    monkeypatch.setattr(files, "exists", exists_spy)
    journal = files.Journal(spark, str(tmp_path))
    assert journal.last() == {"number": 1000} and exists_spy.call_count < 40
    exists_spy.reset_mock()
    assert journal.last() == {"number": 1000} and exists_spy.call_count == 1


@pytest.mark.parametrize(
    "keys", ["xxhash64(id)", "id * id * id - 500", "nullif(id % 3, 0)"]
)
def test_range_filter_matches_all_non_null_keys(spark, keys):
    df = spark.range(5000).selectExpr(f"{keys} AS k")
    assert df.filter(build_range_filter(df, "k")).count() == df.dropna().count()


def test_multi_table_publish_is_atomic(spark, tmp_path):
    folder = TableFolder(spark, str(tmp_path))
    left, right = (
        folder.table(name, ["k"], KEY_VALUE_SCHEMA) for name in ("left", "right")
    )
    with pytest.raises(GuardError), folder.publishing(note=1):
        left.replace(pairs(spark, {1: "a"}))
        right.replace(pairs(spark, {2: "b"}))
        assert left.exists() and not open_table(spark, tmp_path, "left").exists()
        raise GuardError("made to fail")
    assert folder.version() == {"tables": {}, "schemas": {}, "notes": {}}


def test_collection_reopens_with_stored_schema(spark, tmp_path):
    collection = open_folder_collection(spark, str(tmp_path), schemas.DOCUMENTS)
    collection.replace(make_df(spark, schemas.DOCUMENTS, [{"_id": 1}]))
    assert PathDocumentReader(spark, str(tmp_path)).read().schema == schemas.DOCUMENTS
    with pytest.raises(SchemaMismatchError):
        open_folder_collection(spark, str(tmp_path), schemas.COLLECTION).read()


def test_detects_concurrent_write(spark, tmp_path):
    slow_writer = open_table(spark, tmp_path)
    fast_writer = open_table(spark, tmp_path)
    with pytest.raises(ConcurrentWriteError), slow_writer.folder.publishing():
        slow_writer.replace(pairs(spark, {1: "slow"}))
        fast_writer.replace(pairs(spark, {1: "fast"}))
    assert content(slow_writer) == {1: "fast"}


def test_cluster_requires_configured_shared_folder():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RowfoldError, match="spark.checkpoint.dir"):
        get_shared_folder(SimpleNamespace(sparkContext=context, conf={}))
    session = SimpleNamespace(
        sparkContext=context, conf={"spark.checkpoint.dir": "hdfs:///shared/"}
    )
    assert get_shared_folder(session) == "hdfs:///shared"


def test_validates_schema_before_reading_rows(spark, tmp_path):
    catalog = dataset_catalog(spark, write_data_folder(tmp_path), "staged")
    assert catalog.read("orders", schemas.ORDERS).schema == schemas.ORDERS
    with pytest.raises(SchemaMismatchError):
        catalog.require_schema("orders", schemas.ORDERS)
    with pytest.raises(SchemaMismatchError):
        catalog.read("orders", schemas.struct(order_id=schemas.TEXT))


@pytest.fixture(scope="module")
def database(spark):
    """Return a catalog of ITEMS in in-memory Derby, which ships with Spark and needs no server."""
    options = {"url": "jdbc:derby:memory:shop;create=true"}
    items_df = make_df(spark, schemas.ORDER_ITEMS, ITEMS).coalesce(1)
    items_df.write.format("jdbc").options(**options, dbtable="lines").save()
    return JdbcCatalog(spark, options, connections=3, names={"order_items": "lines"})


@pytest.mark.parametrize("bounds", [None, (1, 100)])
@pytest.mark.parametrize("kind", ["files", "database"])
def test_partitioned_scan_reads_all_rows_for_any_bounds(
    spark, tmp_path, database, kind, bounds
):
    file_catalog = dataset_catalog(
        spark, write_data_folder(tmp_path, source_order_items=ITEMS)
    )
    source = {"files": file_catalog, "database": database}[kind]
    ranges = KeyRanges("order_item_id", 4, bounds)
    path = f"{tmp_path}/copy"
    staged_df = discovery.stage_table(
        source, "order_items", schemas.ORDER_ITEMS, ranges, path
    )
    assert_same_rows(collect_rows(staged_df), ITEMS)
    assert len(staged_df.inputFiles()) > 1
    assert (
        "Exchange"
        not in source.scan("order_items", ranges)._jdf.queryExecution().toString()
    )


def test_jdbc_catalog_reads_from_staged_copy(database):
    staged_df = database.read("order_items", schemas.ORDER_ITEMS)
    assert staged_df.inputFiles()
    assert_same_rows(collect_rows(staged_df), ITEMS)


def test_crawl_registers_tables_and_can_be_rerun(spark, tmp_path, caplog):
    source = dataset_catalog(
        spark, write_data_folder(tmp_path, source_orders=[order(1)])
    )
    stale_entry = {
        "catalog_name": "site",
        "table_name": "notes",
        "ordinal": 1,
        "column_name": "id",
    }
    entries_df = make_df(spark, schemas.CATALOG_COLUMNS, [stale_entry])
    first_df = discovery.crawl(
        source, schemas.SOURCE_TABLES, entries_df, f"{tmp_path}/first"
    )
    second_df = discovery.crawl(
        source, schemas.SOURCE_TABLES, first_df, f"{tmp_path}/second"
    )
    states = {row.table_name: row.table_state for row in second_df.collect()}
    assert states == {
        "orders": "unchanged",
        "order_items": "unchanged",
        "notes": "not_found",
    }
    assert "table=notes" in caplog.text
    orders_df, _ = read_source(discovery.register(source, []))
    assert collect_rows(orders_df) == [order(1)]
