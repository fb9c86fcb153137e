"""Document store tests using a fake MongoDB connector and client."""

import json
from pathlib import Path

import pytest
from pyspark.sql.datasource import (
    DataSource,
    DataSourceReader,
    DataSourceWriter,
    WriterCommitMessage,
)

from rowfold.jobs.reconcile import compare
from rowfold.jobs.stale import delete_with_count_check
from rowfold.sources.collection import MongoCollection
from tests.rows import as_json_document, document, embedded_item, item, order, source

# Fake pymongo module for the executors. Treats the URI as a directory and logs each delete there.
RECORDING_CLIENT_SOURCE = """
import contextlib, json, types

def MongoClient(folder):
    def delete_many(condition):
        with open(f"{folder}/deletes", "a") as file:
            print(json.dumps(condition), file=file)
    orders = types.SimpleNamespace(delete_many=delete_many)
    return contextlib.nullcontext({"shop": {"orders": orders}})
"""


@pytest.fixture(scope="module", autouse=True)
def stand_ins(spark, tmp_path_factory):
    class FakeMongoConnector(DataSource, DataSourceReader, DataSourceWriter):
        """Serves documents from the directory given as the URI, and logs reads and writes."""

        @classmethod
        def name(cls):
            return "mongodb"

        def file(self, name):
            return Path(self.options["connection.uri"], name)

        def reader(self, schema):
            self.fields = schema.names
            return self

        def writer(self, schema, overwrite):
            assert not overwrite
            return self

        def read(self, partition):
            with self.file("reads").open("a") as log:
                print(json.dumps(self.fields), file=log)
            delete_filters = map(
                json.loads, self.file("deletes").read_text().splitlines()
            )
            deleted_ids = {
                key for condition in delete_filters for key in condition["_id"]["$in"]
            }
            for doc in json.loads(self.file("documents").read_text()):
                if doc["_id"] not in deleted_ids:
                    yield tuple(doc[name] for name in self.fields)

        def write(self, rows):
            log_entry = {"ids": [row._id for row in rows], **self.options}
            self.file("writes").write_text(json.dumps(log_entry))
            return WriterCommitMessage()

    spark.dataSource.register(FakeMongoConnector)
    client_path = tmp_path_factory.mktemp("client") / "pymongo.py"
    client_path.write_text(RECORDING_CLIENT_SOURCE)
    spark.sparkContext.addPyFile(str(client_path))


def make_store(spark, folder, *documents):
    (folder / "documents").write_text(json.dumps(as_json_document(list(documents))))
    (folder / "deletes").touch()
    return MongoCollection(spark, str(folder), "shop", "orders")


def read_log(folder, name):
    return list(map(json.loads, (folder / name).read_text().splitlines()))


def test_load_replaces_by_id_and_repr_omits_uri(spark, tmp_path):
    store = make_store(spark, tmp_path)
    store.load(spark.sql("SELECT 1L AS _id"))
    (log_entry,) = read_log(tmp_path, "writes")
    expected = {
        "ids": [1],
        "collection": "orders",
        "operationtype": "replace",
        "idfieldlist": "_id",
    }
    assert {name: log_entry[name] for name in expected} == expected
    assert store.uri not in repr(store)


def test_decimals_are_read_as_strings(spark, tmp_path):
    decimal_json = '{"$numberDecimal": "2.50"}'
    line_item = embedded_item(5, 1, unit_price=decimal_json, line_total="junk")
    store = make_store(
        spark, tmp_path, document(1, [line_item], decimal_json, migration=None)
    )
    (doc,) = store.read().collect()
    assert (doc.orderTotal, *doc["items"][0][-2:]) == ("2.50", "2.50", "junk")
    assert doc.migration is None


def test_extra_migration_metadata_field_is_a_mismatch(spark, tmp_path):
    valid_doc, extra_field_doc = (
        document(key, [embedded_item(key, 1)], "10.00") for key in (1, 2)
    )
    extra_field_doc["migration"]["by"] = "hand"
    tables = source(spark, [order(1), order(2)], [item(1, 1, 1), item(2, 2, 1)])
    report = compare(
        *tables, make_store(spark, tmp_path, valid_doc, extra_field_doc).read()
    )
    assert report.mismatches == {"normalization": 1}


def test_delete_with_count_check_filters_on_and_reads_only_ids(spark, tmp_path):
    store = make_store(
        spark, tmp_path, *(document(2**60 + n, [], "0") for n in range(3))
    )
    delete_with_count_check(
        store, spark.range(2**60, 2**60 + 2).toDF("_id"), expected=2
    )
    assert read_log(tmp_path, "deletes") == [{"_id": {"$in": [2**60, 2**60 + 1]}}]
    assert read_log(tmp_path, "reads") == [["_id"], ["_id"]]
