"""Test reconciliation reports and fingerprints. Document defects are synthetic."""

import json
from pathlib import Path

import pytest

from rowfold import schemas
from rowfold.errors import GuardError
from rowfold.jobs import rerun
from rowfold.jobs.reconcile import Fingerprint, Report, compare, reconcile
from rowfold.plans.extract_comparison import reconcile_extracts
from rowfold.queries.reconciliation import fingerprint
from rowfold.sources.catalog import dataset_catalog
from rowfold.sources.collection import PathDocumentReader
from tests.results import collect_by_key, table
from tests.rows import (
    as_json_document,
    as_summary,
    document,
    embedded_item,
    make_extract,
    make_df,
    item,
    order,
    source,
    write_data_folder,
)

ORDERS = [order(401), order(402), order(404, is_deleted=True)]
ITEMS = [item(1, 401, 1, 2, "14.00"), item(2, 401, 2, 1, "3.75"), item(3, 402, 1)]
LINES = [embedded_item(1, 1, 2, "14.00"), embedded_item(2, 2, 1, "3.75")]
FIRST = document(401, LINES, "31.75")
SECOND = document(402, [embedded_item(3, 1)], "10.00")

# Each case is (documents stored alongside `SECOND`, expected mismatch counts by category).
MISMATCH_CASES = [
    ([FIRST], {}),
    ([document(401, [LINES[0] | {"unit_price": "14.0"}, LINES[1]], "31.750")], {}),
    ([], {"active_order_count": 1, "active_item_count": 2, "missing_target_key": 1}),
    (
        [FIRST, FIRST | {"document_id": 999}],
        {"active_order_count": 1, "active_item_count": 2, "stale_target": 1},
    ),
    (
        [FIRST | {"items": LINES[:1]}],
        {
            "active_item_count": 1,
            "per_order_item_count": 1,
            "item_keys": 1,
            "order_total": 1,
        },
    ),
    ([FIRST | {"order_total": "31.7500000000000000001"}], {"order_total": 2}),
    (
        [FIRST | {"items": LINES[::-1]}],
        {"item_keys": 1, "line_ordering": 1, "item_values": 4, "line_total": 2},
    ),
    (
        [FIRST | {"customer": FIRST["customer"] | {"email": "Ilka@shop.example"}}],
        {"normalization": 1},
    ),
    (
        [FIRST, document(404, [embedded_item(9, 1)], "10.00")],
        {"active_order_count": 1, "active_item_count": 1, "stale_target": 1}
        | {"deleted_order_present": 1, "deleted_item_present": 1},
    ),
    ([FIRST, FIRST], {"duplicate_target_key": 1}),
    *(
        ([FIRST | {"order_total": bad}], {"invalid_summary": 2})
        for bad in (31.75, "NaN", "much")
    ),
]


def test_extract_reconciliation_reports_expected_mismatch_counts(spark):
    expected = [as_summary(FIRST), as_summary(SECOND)]
    lines, manifests = zip(
        *(
            make_extract(n, expected, as_json_document([*stored, SECOND]), [404], [9])
            for n, (stored, _) in enumerate(MISMATCH_CASES)
        ),
        strict=True,
    )
    reports_df = reconcile_extracts(
        make_df(spark, schemas.EXTRACT_LINES, sum(lines, [])),
        make_df(spark, schemas.EXTRACT_MANIFESTS, manifests),
    )
    reports = {
        n: json.loads(row["report"])
        for n, row in collect_by_key(reports_df, "extract_id").items()
    }
    assert [reports[n]["mismatch_categories"] for n in sorted(reports)] == [
        counts for _, counts in MISMATCH_CASES
    ]


@pytest.mark.parametrize(
    ("stored", "mismatches"),
    # Tables store monetary amounts as strings, so skip the case with a float total.
    [
        case
        for case in MISMATCH_CASES
        if all(isinstance(d["order_total"], str) for d in case[0])
    ],
)
def test_digest_comparison_reports_expected_mismatch_counts(spark, stored, mismatches):
    tables = source(spark, ORDERS, [*ITEMS, item(9, 404, 1, is_deleted=True)])
    stored_df = make_df(spark, schemas.STORED_DOCUMENTS, [*stored, SECOND])
    assert compare(*tables, stored_df).mismatches == mismatches


def test_duplicate_keys_are_counted_and_compared_once(spark):
    stored_df = make_df(spark, schemas.STORED_DOCUMENTS, [FIRST, FIRST, FIRST, SECOND])
    orders = [*ORDERS, order(401), order(402, is_deleted=True)]
    report = compare(*source(spark, orders, ITEMS), stored_df)
    assert report.mismatches == {"duplicate_source_key": 1, "duplicate_target_key": 2}
    assert list(report.counts.values()) == [2, 3, 2, 3]


@pytest.fixture
def folder(tmp_path):
    tables = {"source_orders": ORDERS, "source_order_items": ITEMS}
    return write_data_folder(tmp_path, **tables, stored_documents=[FIRST, SECOND])


def reconciled(spark, folder, target="stored_documents"):
    report_path = Path(folder, "reports", "report.json")
    reader = PathDocumentReader(spark, f"{folder}/{target}.parquet")
    report = reconcile(dataset_catalog(spark, folder), reader, str(report_path))
    return report.exit_status, report_path.read_text()


def test_passing_report_is_compact_sorted_and_contains_only_counts(spark, folder):
    assert reconciled(spark, folder) == (
        0,
        '{"counts":{"active_source_items":3,"active_source_orders":2,"target_documents":2,'
        '"target_embedded_items":3},"mismatch_categories":{},"mismatch_count":0,"passed":true,'
        '"schema_version":1}\n',
    )


@pytest.mark.parametrize("target", ["absent", "source_orders", "damaged"])
def test_unreadable_target_reports_only_boundary_error(spark, folder, target):
    valid_bytes = Path(folder, "stored_documents.parquet").read_bytes()
    Path(folder, "damaged.parquet").write_bytes(
        valid_bytes[:4] + b"\xff" * 200 + valid_bytes[204:]
    )
    status, report_json = reconciled(spark, folder, target)
    report = Report.from_json(json.loads(report_json))
    assert (status, report.mismatches) == (2, {"boundary_error": 1})
    assert set(report.counts.values()) == {0}


def test_require_stale_raises_unless_deleted_orders_are_present():
    assert (
        Report.of({"stale_target": 3, "deleted_order_present": 2}).require_stale() == 2
    )
    with pytest.raises(GuardError):
        Report.of({"stale_target": 3}).require_stale()


def test_rerun_verification_fails_when_no_phase_changes_data():
    noop_phases = [
        {"phase": p, "reconciled": True, "same_fingerprint": True}
        for p in rerun.EXPECTED_OUTCOMES
    ]
    assert rerun.get_failed_phases(noop_phases) == list(rerun.EXPECTED_OUTCOMES)[2:5]


def test_fingerprint_depends_only_on_content(spark):
    def compute_digest(*documents):
        return Fingerprint.of(
            make_df(spark, schemas.STORED_DOCUMENTS, documents)
        ).business_sha256

    assert compute_digest(FIRST, SECOND | {"items": None}) == compute_digest(
        SECOND | {"items": []}, FIRST
    )
    digests = [
        compute_digest(),
        compute_digest(FIRST),
        compute_digest(FIRST, SECOND),
        compute_digest(FIRST | {"items": LINES[::-1]}),
        compute_digest(
            FIRST | {"order_total": "10.00"}, SECOND | {"order_total": "31.75"}
        ),
        *(compute_digest(FIRST | {field: None}) for field in FIRST),
    ]
    assert len(set(digests)) == len(digests)


def test_fingerprint_query_counts_documents_and_items(spark, data_folder):
    stored = table(data_folder, "stored_documents")
    (row,) = fingerprint(spark, data_folder).collect()
    assert row[:3] == (1, len(stored), sum(len(d["items"] or []) for d in stored))
    assert len(bytes.fromhex(row.business_sha256)) == 32
