"""Queries that load documents into a target, reconcile it with the source and repair drift."""

from contextlib import suppress
from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession

from rowfold import schemas
from rowfold.actions import create_summary_df
from rowfold.errors import JobStopped, SourceRuleError
from rowfold.functions.sql import list_length
from rowfold.jobs import edits, incremental, migrate, repair, rerun, stale
from rowfold.jobs.phases import PhaseLog
from rowfold.jobs.snapshot import COMPLETE, Snapshot
from rowfold.plans.expected import with_totals
from rowfold.plans.orders import IS_ACTIVE
from rowfold.sources.catalog import (
    SOURCE_AND_TARGET,
    SOURCE,
    dataset_catalog,
    read_tables,
)
from rowfold.sources.collection import as_collection, open_folder_collection
from rowfold.sources.folder import FolderTable
from rowfold.sources.relational import SourceCopy
from rowfold.workspace import new_scratch_path

# Default watermark: the time the stored collection was last loaded.
LAST_LOAD = datetime(2025, 10, 1, tzinfo=UTC)


def _copy_stored_collection(spark: SparkSession, folder: str, path: str) -> FolderTable:
    target = open_folder_collection(spark, path)
    target.replace(as_collection(*read_tables(spark, folder, "stored_documents")))
    return target


def build_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Load a snapshot into an empty target and return one nested document per active order.

    Raises `SourceRuleError` before anything is written if the source fails validation.
    """
    work_dir = new_scratch_path(spark, "first-snapshot")
    target = open_folder_collection(spark, f"{work_dir}/target", schemas.DOCUMENTS)
    Snapshot(
        "first-snapshot", dataset_catalog(spark, folder), target, f"{work_dir}/runs"
    ).run()
    return target.read()


def run_snapshot(spark: SparkSession, folder: str) -> DataFrame:
    """Upsert a snapshot into a copy of the stored collection, keeping unmatched documents."""
    work_dir = new_scratch_path(spark, "snapshot")
    target = _copy_stored_collection(spark, folder, f"{work_dir}/target")
    Snapshot(
        "snapshot", dataset_catalog(spark, folder), target, f"{work_dir}/runs"
    ).run()
    return target.read()


def resume_snapshot(spark: SparkSession, folder: str, waves: int = 2) -> DataFrame:
    """Stop a load after its first wave of writes, resume it and summarize each target document."""
    work_dir = new_scratch_path(spark, "restart-drill")
    _copy_stored_collection(spark, folder, f"{work_dir}/target")

    def create_job() -> Snapshot:
        source = dataset_catalog(spark, folder)
        target = open_folder_collection(spark, f"{work_dir}/target")
        return Snapshot(
            "restart-drill", source, target, f"{work_dir}/runs", waves=waves
        )

    with suppress(SourceRuleError):
        with suppress(JobStopped):
            create_job().run(should_stop=lambda: True)
        create_job().run()

    (orders,) = read_tables(spark, folder, "source_orders")
    active_orders = orders.filter(IS_ACTIVE).selectExpr(
        "order_id AS _id", f"{create_job().status() == COMPLETE} AS done"
    )
    return (
        create_job()
        .target.read()
        .join(active_orders, "_id", "left")
        .selectExpr(
            "_id",
            "done IS TRUE AS loaded",
            "status",
            f"{list_length('items.id')} AS item_count",
            "orderTotal AS order_total",
        )
    )


def phase_metrics(spark: SparkSession, folder: str) -> DataFrame:
    """Return counts, duration and outcome per snapshot phase for the source and staged datasets."""
    work_dir = new_scratch_path(spark, "phase-metrics")
    rows = []
    for dataset in ("source", "staged"):
        source = dataset_catalog(spark, folder, dataset)
        target = open_folder_collection(
            spark, f"{work_dir}/{dataset}", schemas.DOCUMENTS
        )
        phase_log = PhaseLog(dataset)
        with suppress(SourceRuleError):
            Snapshot(dataset, source, target, f"{work_dir}/runs").run(phase_log)
        rows += [{"dataset": dataset, **record} for record in phase_log.records]
    schema = """dataset string, phase string, outcome string, orders_count bigint,
        items_count bigint, documents_count bigint, error string, duration_seconds double"""
    return create_summary_df(spark, rows, schema)


def incremental_snapshot(
    spark: SparkSession, folder: str, mark: datetime = LAST_LOAD
) -> DataFrame:
    """Load only orders changed since the watermark `mark` and return the action taken for each."""
    work_dir = new_scratch_path(spark, "incremental")
    (stored_documents,) = read_tables(spark, folder, "stored_documents")
    target = open_folder_collection(
        spark, f"{work_dir}/target", initial=stored_documents
    )
    return incremental.load_changed(
        dataset_catalog(spark, folder), target, f"{work_dir}/marks", mark
    )


def migrate_and_verify(spark: SparkSession, folder: str) -> DataFrame:
    """Migrate twice into a new target and return each run's reconciliation and fingerprint."""
    work_dir = new_scratch_path(spark, "migration")
    target = open_folder_collection(spark, f"{work_dir}/target")
    snapshot_job = Snapshot(
        "migration", dataset_catalog(spark, folder), target, f"{work_dir}/runs"
    )
    schema = """run_no int, active_source_orders bigint, active_source_items bigint,
        target_documents bigint, target_embedded_items bigint, target_amount decimal(38,2),
        mismatch_count bigint, passed boolean, business_sha256 string"""
    return create_summary_df(
        spark, migrate.migrate(snapshot_job, f"{work_dir}/reports"), schema
    )


def verify_rerun(spark: SparkSession, folder: str) -> DataFrame:
    """Summarize the target after each of the six phases of the rerun simulation."""
    tables = read_tables(spark, folder, *SOURCE, "edit_requests")
    phases = rerun.simulate_reruns(*tables, new_scratch_path(spark, "rerun-proof"))
    schema = """phase string, document_count bigint, embedded_item_count bigint,
        total_amount decimal(38,2), stale_documents bigint, reconciled boolean,
        same_fingerprint boolean"""
    return create_summary_df(spark, phases, schema)


def edit_and_reload(spark: SparkSession, folder: str) -> DataFrame:
    """Apply edit requests in sequence, reload once and join each order to its target document."""
    work_dir = new_scratch_path(spark, "edit-and-reload")
    orders, items, stored_documents, requests = read_tables(
        spark, folder, *SOURCE_AND_TARGET, "edit_requests"
    )
    source = SourceCopy.at(spark, f"{work_dir}/source", orders, items)
    target = open_folder_collection(
        spark, f"{work_dir}/target", initial=stored_documents
    )
    snapshot_job = Snapshot("edit-and-reload", source, target, f"{work_dir}/runs")
    edit_results, _, _ = edits.edit_and_reload(
        snapshot_job, requests, f"{work_dir}/reports"
    )

    applied_counts = edit_results.filter("applied").groupBy("order_id").count()
    documents = target.read().selectExpr(
        "_id AS order_id", "_id", "status", "orderTotal"
    )
    return (
        with_totals(source.orders.read(), source.items.read())
        .join(applied_counts, "order_id", "left")
        .join(documents, "order_id", "left")
        .selectExpr(
            "order_id",
            "order_status",
            "updated_at",
            "is_deleted",
            "nvl(count, 0) AS applied_requests",
            "order_total AS source_total",
            "status AS document_status",
            "orderTotal AS document_total",
            "is_deleted AND _id IS NOT NULL AS stale",
        )
    )


def resolve_stale_target(spark: SparkSession, folder: str) -> DataFrame:
    """Reload the stored collection and rid it of soft-deleted orders, with figures per stage."""
    work_dir = new_scratch_path(spark, "stale-target")
    (stored_documents,) = read_tables(spark, folder, "stored_documents")
    target = open_folder_collection(
        spark, f"{work_dir}/target", initial=stored_documents
    )
    snapshot_job = Snapshot(
        "reload", dataset_catalog(spark, folder), target, f"{work_dir}/runs"
    )
    schema = """stage string, target_documents bigint, target_embedded_items bigint,
        missing_target_key bigint, stale_target bigint, deleted_order_present bigint,
        removed bigint"""
    return create_summary_df(
        spark, stale.resolve_stale_target(snapshot_job, f"{work_dir}/reports"), schema
    )


def delete_stale(spark: SparkSession, folder: str) -> DataFrame:
    """Apply delete requests to the target; a request passes if it removes exactly one document."""
    work_dir = new_scratch_path(spark, "deletions")
    stored_documents, requests = read_tables(
        spark, folder, "stored_documents", "edit_requests"
    )
    target = open_folder_collection(
        spark, f"{work_dir}/target", initial=stored_documents
    )
    return stale.apply_delete_requests(target, requests, f"{work_dir}/verdicts")


def repair_in_rounds(spark: SparkSession, folder: str, parts: int = 4) -> DataFrame:
    """Repair the stored collection in `parts` throttled rounds and return metrics per round."""
    work_dir = new_scratch_path(spark, "repair")
    orders, items, stored_documents = read_tables(spark, folder, *SOURCE_AND_TARGET)
    target = open_folder_collection(
        spark, f"{work_dir}/target", initial=stored_documents
    )
    round_metrics = repair.repair(orders, items, target, f"{work_dir}/progress", parts)
    schema = """round_no int, inserted bigint, replaced bigint, deleted bigint, last_key bigint,
        remaining bigint, target_documents bigint"""
    return create_summary_df(spark, round_metrics, schema)
