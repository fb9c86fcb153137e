"""End-to-end CLI tests, from the initial load through stale document deletion."""

import json

import pytest

from rowfold import cli
from tests.rows import item, order, edit_request, write_data_folder

ITEMS = [item(10, 1, 1), item(20, 2, 1)]
TABLE_NAME_ARGS = [
    "--orders-table",
    "source_orders",
    "--items-table",
    "source_order_items",
]


@pytest.fixture
def run(spark, capsys):
    def run_cli(*args):
        exit_code = cli.main(args)
        return exit_code, [
            json.loads(line) for line in capsys.readouterr().out.splitlines()
        ]

    return run_cli


def test_detects_and_deletes_stale_document(run, tmp_path):
    initial_orders = [order(1), order(2)]
    initial_dir = write_data_folder(
        tmp_path / "a", source_orders=initial_orders, source_order_items=ITEMS
    )
    updated_orders = [order(1), order(2, is_deleted=True)]
    updated_dir = write_data_folder(
        tmp_path / "b", source_orders=updated_orders, source_order_items=ITEMS
    )
    target_args = ["--target", f"{tmp_path}/target"]
    report_args = ["--report", f"{tmp_path}/report.json"]
    reconcile_cmd = [
        "reconcile",
        "--source",
        updated_dir,
        *TABLE_NAME_ARGS,
        *target_args,
        *report_args,
    ]

    exit_code, phases = run(
        "snapshot",
        "--job-name",
        "first",
        "--source",
        initial_dir,
        *TABLE_NAME_ARGS,
        *target_args,
    )
    assert (exit_code, phases[-1]["phase"]) == (0, "job")
    assert run(*reconcile_cmd)[0] == 1
    assert run("assert-stale", *report_args) == (0, [{"deleted_order_present": 1}])
    assert run("delete", *target_args, "2", "3") == (2, [])
    assert run("delete", *target_args, "2") == (0, [{"deleted": 1}])
    assert run(*reconcile_cmd)[0] == 0
    assert run("assert-stale", *report_args) == (2, [])

    exit_code, (fingerprint,) = run("fingerprint", *target_args, *report_args)
    assert (exit_code, fingerprint["document_count"]) == (0, 1)
    assert json.loads((tmp_path / "report.json").read_text()) == fingerprint


def test_single_edits_persist_in_source_folder_and_propagate_on_reload(run, tmp_path):
    folder = write_data_folder(
        tmp_path, source_orders=[order(1), order(2)], source_order_items=ITEMS
    )
    source_args = ["--source", folder, *TABLE_NAME_ARGS]
    target_args = ["--target", f"{tmp_path}/target"]
    snapshot_cmd = ["snapshot", "--job-name", "edited", *source_args, *target_args]
    reconcile_cmd = [
        "reconcile",
        *source_args,
        *target_args,
        "--report",
        f"{tmp_path}/report.json",
    ]
    update_cmd = [
        "update",
        *source_args,
        "2",
        "20",
        "--status",
        "sent",
        "--quantity",
        "4",
    ]
    applied_result = (0, [{"applied": True, "refusal": None}])

    assert run(*snapshot_cmd)[0] == 0
    assert run("soft-delete", *source_args, "2") == applied_result
    assert run(*update_cmd) == (2, [{"applied": False, "refusal": "deleted_order"}])
    assert run("restore", *source_args, "2") == run(*update_cmd) == applied_result
    exit_code, (report,) = run(*reconcile_cmd)
    expected_mismatches = dict.fromkeys(
        ["item_values", "line_total", "normalization", "order_total"], 1
    )
    assert (exit_code, report["mismatch_categories"]) == (1, expected_mismatches)
    assert (run(*snapshot_cmd)[0], run(*reconcile_cmd)[0]) == (0, 0)


def test_edits_persist_when_reload_is_rejected(run, tmp_path):
    requests = [edit_request(1, "soft_delete", 1), edit_request(2, "restore", 404)]
    folder = write_data_folder(
        tmp_path, source_orders=[order(1), order(2)], edit_requests=requests
    )
    source_args = ["--source", folder, *TABLE_NAME_ARGS]
    requests = f"{folder}/edit_requests.parquet"
    path_args = [
        "--target",
        f"{tmp_path}/target",
        "--requests",
        requests,
        "--reports",
        f"{tmp_path}/r",
    ]
    exit_code, (outcomes, report) = run(
        "edit-and-reload", "--job-name", "x", *source_args, *path_args
    )
    assert (exit_code, outcomes) == (2, {"accepted": 1, "unknown_order": 1})
    assert (
        report["counts"]["active_source_orders"] == 1
        and not (tmp_path / "target").exists()
    )
    assert run("soft-delete", *source_args, "1") == (
        0,
        [{"applied": False, "refusal": None}],
    )


def test_check_reports_violations_and_asserts_expected_metrics(run, tmp_path):
    folder = write_data_folder(
        tmp_path, source_orders=[order(1)], source_order_items=ITEMS
    )
    check_cmd = ["check", "--source", folder, *TABLE_NAME_ARGS, "--expect"]
    exit_code, (result,) = run(*check_cmd, "live_item_amount=20.0")
    assert (exit_code, result["violations"]) == (1, {"orphan item": 1})
    assert run(*check_cmd, "orphan_items=0") == (2, [])


def test_unreadable_source_exits_with_code_2(run, tmp_path):
    path_args = [
        "--source",
        f"{tmp_path}/none",
        "--target",
        str(tmp_path),
        "--report",
        f"{tmp_path}/r",
    ]
    exit_code, (report,) = run("reconcile", *path_args)
    assert (exit_code, report["mismatch_categories"]) == (2, {"boundary_error": 1})


def test_rejects_unsupported_mode(run):
    with pytest.raises(SystemExit):
        run(
            "snapshot",
            "--job-name",
            "x",
            "--source",
            "a",
            "--target",
            "b",
            "--mode",
            "changes",
        )


def test_runs_query_by_name(spark, run, tmp_path):
    folder = write_data_folder(tmp_path, source_orders=[order(1)])
    assert run("query", "key_difference", folder, "--output", f"{tmp_path}/out") == (
        0,
        [],
    )
    assert (
        spark.read.parquet(f"{tmp_path}/out").first().category == "missing_target_key"
    )
