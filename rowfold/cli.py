"""Rowfold CLI: `python -m rowfold COMMAND` or `spark-submit rowfold/__main__.py COMMAND`.

Except for `query`, commands print JSON results to stdout and never include record data. The exit
status is 0 on success, 1 if a check finds a mismatch, and 2 if the job fails.
"""

import logging
import os
import signal
import threading
from argparse import ArgumentParser, ArgumentTypeError, Namespace
from collections.abc import Callable, Sequence
from dataclasses import replace
from datetime import UTC, datetime
from fractions import Fraction
from inspect import getdoc, getmembers, isfunction

from pyspark.sql import DataFrame, SparkSession

from rowfold.actions import create_summary_df
from rowfold.errors import RowfoldError, sanitize_error_message
from rowfold.jobs import edits, incremental, migrate, reconcile, repair, rerun, stale
from rowfold.jobs.phases import PhaseLog
from rowfold.jobs.snapshot import Snapshot
from rowfold.plans.categories import CLEAN, FAILED, MISMATCH
from rowfold.plans.orders import SOURCE_RULES
from rowfold.plans.validation import AUDIT_METRICS, require_audit
from rowfold.queries import (
    changes,
    documents,
    estimates,
    extracts,
    loads,
    quality,
    reconciliation,
    tables,
)
from rowfold.schemas import EDIT_REQUESTS
from rowfold.session import build_session
from rowfold.sources.catalog import (
    Catalog,
    FileCatalog,
    SessionCatalog,
    read_source,
    require_source_schemas,
)
from rowfold.sources.collection import (
    Collection,
    Documents,
    PathDocumentReader,
    MongoCollection,
    open_folder_collection,
)
from rowfold.sources.files import exists, read_json, to_json, write_json
from rowfold.sources.relational import (
    Database,
    EditableSource,
    SourceCopy,
    get_edits_folder,
)
from rowfold.workspace import new_scratch_path, get_shared_folder

LOG = logging.getLogger(__name__)

# Read credentials from the environment because arguments are visible in process listings.
_JDBC_CREDENTIALS = {"user": "ROWFOLD_JDBC_USER", "password": "ROWFOLD_JDBC_PASSWORD"}
_MONGODB_URI = "ROWFOLD_MONGODB_URI"


def get_queries() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Return the public functions of `rowfold.queries`, keyed by name."""
    modules = (
        changes,
        documents,
        estimates,
        extracts,
        loads,
        quality,
        reconciliation,
        tables,
    )
    return {
        name: function
        for module in modules
        for name, function in getmembers(module, isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }


def _build_source(spark: SparkSession, args: Namespace) -> Catalog:
    table_names = {"orders": args.orders_table, "order_items": args.items_table}
    if args.source.startswith("jdbc:"):
        credentials = {
            key: os.environ[v]
            for key, v in _JDBC_CREDENTIALS.items()
            if v in os.environ
        }
        return Database(
            spark,
            {"url": args.source, **credentials},
            args.connections,
            names=table_names,
        )
    if args.source.startswith("catalog:"):
        return SessionCatalog(
            spark, args.source.removeprefix("catalog:"), names=table_names
        )
    catalog = FileCatalog(spark, args.source, names=table_names)
    return (
        SourceCopy.beside(catalog)
        if exists(spark, get_edits_folder(catalog))
        else catalog
    )


def _build_editable_source(spark: SparkSession, args: Namespace) -> EditableSource:
    source = _build_source(spark, args)
    if isinstance(source, FileCatalog):
        return SourceCopy.beside(source)
    if not isinstance(source, EditableSource):
        raise RowfoldError("only a folder or a database can be edited")
    return source


def _build_collection(spark: SparkSession, args: Namespace) -> Collection:
    if args.target.endswith(".parquet"):
        raise RowfoldError("a Parquet export can be read but not changed")
    if not args.target.startswith("mongodb:"):
        return open_folder_collection(spark, args.target)
    database, _, collection_name = args.target.removeprefix("mongodb:").partition(".")
    if not collection_name or "/" in database or _MONGODB_URI not in os.environ:
        raise RowfoldError(
            f"give the target as mongodb:DATABASE.COLLECTION and set {_MONGODB_URI}"
        )
    return MongoCollection(spark, os.environ[_MONGODB_URI], database, collection_name)


def _build_document_reader(spark: SparkSession, args: Namespace) -> Documents:
    if args.target.startswith("mongodb:"):
        return _build_collection(spark, args)
    return PathDocumentReader(spark, args.target)


def _get_state_folder(spark: SparkSession, args: Namespace, kind: str) -> str:
    return f"{args.state_folder or get_shared_folder(spark) + '/rowfold-state'}/{kind}"


def _build_snapshot_job(spark: SparkSession, args: Namespace) -> Snapshot:
    runs_path = _get_state_folder(spark, args, "runs")
    return Snapshot(
        args.job_name,
        _build_source(spark, args),
        _build_collection(spark, args),
        runs_path,
    )


def _print_results(*results: object, status: int = CLEAN) -> int:
    for result in results:
        print(to_json(result))
    return status


def _check(spark: SparkSession, args: Namespace) -> int:
    """Validate the source schemas, expected audit metrics and all rules without writing data."""
    source = _build_source(spark, args)
    require_source_schemas(source)
    orders_df, items_df = read_source(source)
    metrics = require_audit(orders_df, items_df, dict(args.expect))
    violations = (
        SOURCE_RULES.report(orders_df, items_df)
        .filter("violations > 0")
        .drop("rule_no")
        .collect()
    )
    result = {"audit": metrics, "violations": dict(violations)}
    return _print_results(result, status=MISMATCH if violations else CLEAN)


def _snapshot(spark: SparkSession, args: Namespace) -> int:
    """Validate the source and upsert its documents by key."""
    job = replace(_build_snapshot_job(spark, args), mode=args.mode, waves=args.waves)
    phase_log = PhaseLog(job.name)
    stop_event = threading.Event()
    if job.waves > 1:
        signal.signal(signal.SIGTERM, lambda *_: stop_event.set())
    job.run(phase_log, stop_event.is_set)
    return _print_results(*phase_log.records)


def _load_changed(spark: SparkSession, args: Namespace) -> int:
    """Incrementally load the orders that changed since the last watermark."""
    watermark_path = f"{_get_state_folder(spark, args, 'marks')}/{args.job_name}"
    source = _build_source(spark, args)
    target = _build_collection(spark, args)
    action_counts_df = (
        incremental.load_changed(source, target, watermark_path, args.since)
        .groupBy("action")
        .count()
    )
    return _print_results(dict(action_counts_df.collect()))


def _migrate(spark: SparkSession, args: Namespace) -> int:
    """Validate the schemas, then load, reconcile and fingerprint twice."""
    return _print_results(
        *migrate.migrate(_build_snapshot_job(spark, args), args.reports)
    )


def _reconcile(spark: SparkSession, args: Namespace) -> int:
    """Compare source and target, and write a report containing only counts."""
    report = reconcile.reconcile(
        _build_source(spark, args), _build_document_reader(spark, args), args.report
    )
    return _print_results(report.as_json(), status=report.exit_status)


def _fingerprint(spark: SparkSession, args: Namespace) -> int:
    """Write the target's fingerprint: two counts and a digest."""
    fingerprint = reconcile.Fingerprint.of(
        _build_document_reader(spark, args).read()
    ).as_json()
    write_json(spark, args.report, fingerprint)
    return _print_results(fingerprint)


def _assert_stale(spark: SparkSession, args: Namespace) -> int:
    """Succeed only if a report shows stale documents of soft-deleted orders."""
    report = reconcile.Report.from_json(read_json(spark, args.report))
    return _print_results({"deleted_order_present": report.require_stale()})


def _delete(spark: SparkSession, args: Namespace) -> int:
    """Delete documents by id. Nothing is deleted if any id is missing."""
    keys_df = spark.createDataFrame([(key,) for key in set(args.ids)], "_id bigint")
    stale.delete_with_count_check(
        _build_collection(spark, args), keys_df, len(set(args.ids))
    )
    return _print_results({"deleted": len(set(args.ids))})


def _resolve_stale(spark: SparkSession, args: Namespace) -> int:
    """Reload, then delete the documents of soft-deleted orders."""
    stages = stale.resolve_stale_target(_build_snapshot_job(spark, args), args.reports)
    return _print_results(*stages, status=CLEAN if len(stages) > 1 else FAILED)


def _repair(spark: SparkSession, args: Namespace) -> int:
    """Sync the target with the source in batches. This deletes stale documents."""
    progress_path = f"{_get_state_folder(spark, args, 'repairs')}/{args.job_name}"
    orders_df, items_df = read_source(_build_source(spark, args))
    return _print_results(
        *repair.repair(
            orders_df,
            items_df,
            _build_collection(spark, args),
            progress_path,
            args.parts,
        )
    )


def _apply_edit(
    spark: SparkSession, args: Namespace, kind: str, **fields: object
) -> int:
    """Apply one edit request to the source. A rejected request changes nothing."""
    request = {
        "request_id": 1,
        "request_type": kind,
        "requested_at": datetime.now(UTC),
        **fields,
    }
    requests_df = create_summary_df(
        spark, [request | {"order_id": args.order}], EDIT_REQUESTS.toDDL()
    )
    source = _build_editable_source(spark, args)
    outcomes_path = new_scratch_path(spark, "verdicts")
    outcome = edits.apply_in_sequence(source, requests_df, outcomes_path).first()
    result = {"applied": outcome.applied, "refusal": outcome.refusal}
    return _print_results(result, status=FAILED if outcome.refusal else CLEAN)


def _update(spark: SparkSession, args: Namespace) -> int:
    """Atomically update an active order's status and the quantity of one of its items."""
    fields = {
        "order_item_id": args.item,
        "new_status": args.status,
        "new_quantity": args.quantity,
    }
    return _apply_edit(spark, args, "update", **fields)


def _soft_delete(spark: SparkSession, args: Namespace) -> int:
    """Soft-delete an order in the source. Its target document remains until deleted separately."""
    return _apply_edit(spark, args, "soft_delete")


def _restore(spark: SparkSession, args: Namespace) -> int:
    """Clear an order's soft-delete flag if it has at least one active item."""
    return _apply_edit(spark, args, "restore")


def _edit_and_reload(spark: SparkSession, args: Namespace) -> int:
    """Apply a table of edit requests in order, then load and reconcile."""
    job = replace(
        _build_snapshot_job(spark, args), source=_build_editable_source(spark, args)
    )
    requests_df = spark.read.schema(EDIT_REQUESTS).parquet(args.requests)
    outcomes_df, loaded, report = edits.edit_and_reload(job, requests_df, args.reports)
    outcome_counts = dict(
        outcomes_df.fillna({"refusal": "accepted"}).groupBy("refusal").count().collect()
    )
    return _print_results(
        outcome_counts,
        report.as_json(),
        status=report.exit_status if loaded else FAILED,
    )


def _verify_rerun(spark: SparkSession, args: Namespace) -> int:
    """Simulate reruns, updates and soft deletes on copies of the source."""
    requests_df = spark.read.schema(EDIT_REQUESTS).parquet(args.requests)
    phases = rerun.simulate_reruns(
        *read_source(_build_source(spark, args)), requests_df, args.work_folder
    )
    return _print_results(
        *phases, status=MISMATCH if rerun.get_failed_phases(phases) else CLEAN
    )


def _query(spark: SparkSession, args: Namespace) -> int:
    """Run a query from `rowfold.queries` on a data folder."""
    result_df = get_queries()[args.name](spark, args.folder)
    if args.output:
        result_df.write.parquet(args.output)
    else:
        result_df.show(truncate=60)
    return CLEAN


def _build_parser() -> ArgumentParser:
    parent_parsers = (ArgumentParser(add_help=False) for _ in range(7))
    source, target, job, report, reports, order, requests = parent_parsers
    source.add_argument(
        "--source", required=True, help="a folder, catalog:DATABASE or a JDBC URL"
    )
    source.add_argument("--orders-table", default="orders")
    source.add_argument("--items-table", default="order_items")
    source.add_argument(
        "--connections", type=int, default=8, help="parallel JDBC reads"
    )
    target.add_argument(
        "--target",
        required=True,
        help="a folder, mongodb:DATABASE.COLLECTION or EXPORT.parquet",
    )
    job.add_argument("--job-name", required=True, help="names the job across restarts")
    job.add_argument(
        "--state-folder", help="for progress records (under spark.checkpoint.dir)"
    )
    report.add_argument("--report", required=True, help="path of the JSON report")
    reports.add_argument("--reports", required=True, help="folder for the JSON reports")
    order.add_argument("order", type=int, help="the order_id")
    requests.add_argument(
        "--requests", required=True, help="a Parquet table of edit requests"
    )

    parser = ArgumentParser(prog="rowfold", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")

    def add_command(
        name: str, handler: Callable, *parents: ArgumentParser
    ) -> ArgumentParser:
        subparser = subparsers.add_parser(
            name, parents=parents, help=getdoc(handler), description=getdoc(handler)
        )
        subparser.set_defaults(run=handler)
        return subparser

    add_command("check", _check, source).add_argument(
        "--expect", type=_figure, action="append", default=[], metavar="FIGURE=VALUE"
    )
    snapshot_parser = add_command("snapshot", _snapshot, job, source, target)
    snapshot_parser.add_argument("--mode", choices=["snapshot"], default="snapshot")
    snapshot_parser.add_argument(
        "--waves", type=_positive, default=1, help="resumable parts of the load"
    )
    add_command("load-changed", _load_changed, job, source, target).add_argument(
        "--since", type=_instant, required=True, help="the mark for the job's first run"
    )
    add_command("migrate", _migrate, job, source, target, reports)
    add_command("reconcile", _reconcile, source, target, report)
    add_command("fingerprint", _fingerprint, target, report)
    add_command("assert-stale", _assert_stale, report)
    add_command("delete", _delete, target).add_argument("ids", type=int, nargs="+")
    add_command("resolve-stale", _resolve_stale, job, source, target, reports)
    add_command("repair", _repair, job, source, target).add_argument(
        "--parts",
        type=_positive,
        default=4,
        help="steps over which the repairs are spread",
    )
    update_parser = add_command("update", _update, source, order)
    update_parser.add_argument("item", type=int, help="the order_item_id")
    update_parser.add_argument("--status", required=True)
    update_parser.add_argument("--quantity", type=int, required=True)
    add_command("soft-delete", _soft_delete, source, order)
    add_command("restore", _restore, source, order)
    add_command(
        "edit-and-reload", _edit_and_reload, job, source, target, requests, reports
    )
    rerun_parser = add_command("verify-rerun", _verify_rerun, source, requests)
    rerun_parser.add_argument(
        "--work-folder", required=True, help="for the copies and the reports"
    )
    query_parser = add_command("query", _query)
    query_parser.add_argument("name", choices=sorted(get_queries()), metavar="NAME")
    query_parser.add_argument("folder")
    query_parser.add_argument(
        "--output", help="write all rows here as Parquet instead of showing a few"
    )
    return parser


def _positive(text: str) -> int:
    if int(text) < 1:
        raise ArgumentTypeError("must be at least 1")
    return int(text)


def _figure(text: str) -> tuple[str, Fraction]:
    name, _, value = text.partition("=")
    if name not in AUDIT_METRICS:
        raise ArgumentTypeError(f"the figures are {', '.join(AUDIT_METRICS)}")
    return name, Fraction(value)


def _instant(text: str) -> datetime:
    timestamp = datetime.fromisoformat(text)
    if timestamp.tzinfo is None:
        raise ArgumentTypeError("needs a zone, as in 2025-10-01T00:00:00Z")
    return timestamp


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and return its exit status."""
    args = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("rowfold").setLevel(logging.INFO)
    try:
        return args.run(SparkSession.getActiveSession() or build_session(), args)
    except Exception as error:
        LOG.error("%s", sanitize_error_message(error))
        return FAILED
