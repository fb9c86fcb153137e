"""Test the output, validation and failure recovery of load jobs."""

import logging
from dataclasses import dataclass, replace
from datetime import UTC, datetime
from decimal import Decimal
from pathlib import Path

import pytest

from rowfold import schemas
from rowfold.errors import GuardError, JobStopped, SourceRuleError
from rowfold.jobs import incremental, repair, rerun, stale
from rowfold.jobs.phases import PhaseLog
from rowfold.jobs.snapshot import Snapshot
from rowfold.queries import loads
from rowfold.sources.catalog import dataset_catalog, read_source
from rowfold.sources.collection import open_folder_collection
from rowfold.sources.files import Journal
from rowfold.sources.folder import FolderTable
from tests.results import collect_by_key, collect_rows
from tests.rows import (
    at,
    make_staged_rows,
    document,
    make_df,
    item,
    order,
    edit_request,
    write_data_folder,
)

KEYS = range(1, 9)
ORDERS = [
    *(order(key, updated_at=at(days=key)) for key in KEYS),
    order(9, is_deleted=True),
]
ITEMS = [item(key * 10, key, 1) for key in KEYS]
STORED_DOCUMENTS = [
    document(1, [], "old"),
    document(9, None, "deleted"),
    document(77, [], "unknown"),
]
EXPECTED_TOTALS = dict.fromkeys(KEYS, "10.00") | {9: "deleted", 77: "unknown"}


@pytest.fixture
def job(spark, tmp_path):
    folder = write_data_folder(tmp_path, source_orders=ORDERS, source_order_items=ITEMS)
    stored_df = make_df(spark, schemas.STORED_DOCUMENTS, STORED_DOCUMENTS)
    target = open_folder_collection(spark, f"{tmp_path}/target", initial=stored_df)
    return Snapshot(
        "nightly", dataset_catalog(spark, folder), target, f"{tmp_path}/runs"
    )


@pytest.fixture
def unfit(tmp_path):
    """Return a data folder that fails validation because its active orders have no items."""
    return write_data_folder(
        tmp_path / "unfit", source_orders=ORDERS, stored_documents=STORED_DOCUMENTS
    )


def read_order_totals(target):
    return {
        key: row["orderTotal"]
        for key, row in collect_by_key(target.read(), "_id").items()
    }


@dataclass
class FlakyCollection:
    """Collection wrapper whose Spark tasks fail mid-write after `good_writes` successful writes."""

    target: FolderTable
    good_writes: int

    def read(self, schema=None):
        return self.target.read(schema)

    def upsert(self, df):
        self.target.upsert(self._failing(df))

    def change(self, df, removed):
        self.target.change(self._failing(df), removed)

    def _failing(self, df):
        self.good_writes -= 1
        return df.filter(
            f"assert_true({self.good_writes} >= 0, customer.email || _id) IS NULL"
        )


def test_rejects_non_snapshot_mode(job):
    with pytest.raises(ValueError, match="mode must be snapshot"):
        replace(job, mode="incremental")


def test_invalid_source_fails_before_any_write(spark, job, unfit, tmp_path):
    job = replace(job, source=dataset_catalog(spark, unfit))
    with pytest.raises(SourceRuleError, match="^active order without active items$"):
        job.run()
    assert job.status() is None
    assert not Path(tmp_path, "target").exists()


def test_invalid_source_preserves_stored_documents(spark, unfit):
    assert [row.loaded for row in loads.resume_snapshot(spark, unfit).collect()] == [
        False
    ] * 3
    (result,) = loads.resolve_stale_target(spark, unfit).collect()
    assert (result.stage, result.target_documents) == ("before_load", 3)


def test_stopped_or_crashed_load_resumes_from_checkpoint(job, caplog):
    job = replace(job, waves=3)
    with pytest.raises(JobStopped):
        job.run(should_stop=lambda: True)
    partial_totals = read_order_totals(job.target)
    assert job.status() == "running"
    assert {1, 9, 77} < partial_totals.keys() < EXPECTED_TOTALS.keys()

    log = PhaseLog(job.name)
    with pytest.raises(Exception, match="ilka@"):
        replace(job, target=FlakyCollection(job.target, good_writes=0)).run(log)
    assert (read_order_totals(job.target), job.status()) == (partial_totals, "running")
    assert (log.records[-1]["phase"], log.records[-1]["outcome"]) == (
        "target_write",
        "failed",
    )
    assert "ilka@" not in caplog.text

    replace(job, target=FlakyCollection(job.target, good_writes=2)).run()
    assert (read_order_totals(job.target), job.status()) == (
        EXPECTED_TOTALS,
        "complete",
    )


def test_restart_rebuilds_when_staged_documents_are_missing(spark, job):
    job = replace(job, waves=2)
    with pytest.raises(JobStopped):
        job.run(should_stop=lambda: True)
    staging_path = Journal(spark, f"{job.state_folder}/{job.name}").last()["staged"]
    for file in Path(staging_path, "wave=1").glob("part-*"):
        file.unlink()
    job.run()
    assert (read_order_totals(job.target), job.status()) == (
        EXPECTED_TOTALS,
        "complete",
    )


def test_restart_loads_and_counts_all_orders_after_source_grows(spark, job, tmp_path):
    def make_job(num_orders):
        tables = {
            "source_orders": map(order, range(num_orders)),
            "source_order_items": (item(key, key, 1) for key in range(num_orders)),
        }
        source = dataset_catalog(
            spark, write_data_folder(tmp_path / str(num_orders), **tables)
        )
        return replace(job, source=source, target=target, waves=2)

    target = open_folder_collection(spark, f"{tmp_path}/empty")
    log = PhaseLog(job.name)
    with pytest.raises(JobStopped):
        make_job(10).run(should_stop=lambda: True)
    make_job(15).run(log)
    assert (target.read().count(), log.records[-2]["documents_count"]) == (15, 15)


def test_phase_metrics_are_recorded_and_logged_without_row_data(
    spark, tmp_path, caplog
):
    caplog.set_level(logging.INFO, "rowfold")
    tables = {"source_orders": ORDERS, "source_order_items": ITEMS}
    folder = write_data_folder(
        tmp_path, **tables, staged_orders=make_staged_rows(ORDERS, ORDERS)
    )
    rows = loads.phase_metrics(spark, folder).collect()
    assert [tuple(row)[:-1] for row in rows] == [
        ("source", "catalog_read", "success", 9, 8, None, None),
        ("source", "transform", "success", None, None, 8, None),
        ("source", "target_write", "success", None, None, 8, None),
        ("source", "job", "success", None, None, None, None),
        ("staged", "catalog_read", "success", 18, 0, None, None),
        ("staged", "transform", "failed", None, None, None, "duplicate order key"),
    ]
    assert all(row.duration_seconds >= 0 for row in rows)
    assert caplog.text.count("phase=") == 6 and "ilka" not in caplog.text.lower()


def test_migration_verifies_both_runs(spark, job):
    first_run, second_run = collect_rows(
        loads.migrate_and_verify(spark, job.source.folder)
    )
    assert second_run == first_run | {"run_no": 2}
    assert list(first_run.values())[:-1] == [1, 8, 8, 8, 8, Decimal("80.00"), 0, True]


def test_watermark_advances_only_after_successful_write(job, tmp_path):
    def run_incremental_load(target):
        changes_df = incremental.load_changed(
            job.source, target, f"{tmp_path}/marks", at(days=6)
        )
        return sorted((row.order_id, row.action) for row in changes_df.collect())

    with pytest.raises(Exception, match="ilka@"):
        run_incremental_load(FlakyCollection(job.target, good_writes=0))
    assert run_incremental_load(job.target) == [
        (6, "inserted"),
        (7, "inserted"),
        (8, "inserted"),
    ]
    assert run_incremental_load(job.target) == [(8, "replaced")]
    assert read_order_totals(job.target) == {
        key: EXPECTED_TOTALS[key] for key in (6, 7, 8, 9, 77)
    } | {1: "old"}


def test_future_dated_row_does_not_cause_missed_updates(spark, job, tmp_path):
    def run_incremental_load(*orders):
        tables = {"source_orders": orders, "source_order_items": ITEMS[:2]}
        source = dataset_catalog(
            spark, write_data_folder(tmp_path / str(len(orders)), **tables)
        )
        changes_df = incremental.load_changed(
            source, job.target, f"{tmp_path}/marks", at(days=1)
        )
        return collect_by_key(changes_df, "order_id").keys()

    future_order = order(1, updated_at=datetime(2099, 1, 1, tzinfo=UTC))
    assert run_incremental_load(future_order) == {1}
    assert run_incremental_load(
        future_order, order(2, updated_at=datetime.now(UTC))
    ) == {1, 2}


def test_restarted_repair_preserves_budget_and_history(job, tmp_path):
    def run_repair(target):
        return repair.repair(
            *read_source(job.source), target, f"{tmp_path}/progress", parts=2
        )

    with pytest.raises(Exception, match="ilka@"):
        run_repair(FlakyCollection(job.target, good_writes=1))
    assert read_order_totals(job.target).keys() == {1, 2, 3, 4, 5, 9, 77}
    steps = [
        (step["last_key"], step["deleted"], step["remaining"])
        for step in run_repair(job.target)
    ]
    assert steps == [(5, 0, 5), (77, 2, 0)]
    assert read_order_totals(job.target) == dict.fromkeys(KEYS, "10.00")


def test_delete_aborts_on_count_mismatch(spark, job):
    with pytest.raises(GuardError, match="expected to delete 2 documents but found 1"):
        stale.delete_with_count_check(
            job.target, spark.sql("VALUES (9L), (10L) AS t(_id)"), expected=2
        )
    assert not job.target.exists()


def test_rerun_verification_merges_edits_once_instead_of_per_scan(
    spark, tmp_path, monkeypatch
):
    input_folder_counts = []
    original_verify = rerun.verify

    def verify_spy(orders, items, *args):
        for df in (orders, items):
            input_folder_counts.append(
                len({Path(file).parent for file in df.inputFiles()})
            )
        return original_verify(orders, items, *args)

    monkeypatch.setattr(rerun, "verify", verify_spy)
    requests = [
        edit_request(1, "update", 1, 10, "shipped", 3),
        edit_request(2, "soft_delete", 2),
    ]
    tables = {
        "source_orders": ORDERS,
        "source_order_items": ITEMS,
        "edit_requests": requests,
    }
    phases = collect_rows(
        loads.verify_rerun(spark, write_data_folder(tmp_path, **tables))
    )
    assert rerun.get_failed_phases(phases) == []
    assert input_folder_counts == [1] * 12
