"""Tests for valid JSON that exceeds typical parser limits. All input lines are synthetic."""

import json

import pytest

from rowfold.queries import extracts
from tests.results import collect_rows
from tests.rows import (
    RawBody,
    as_json_document,
    as_summary,
    document,
    make_extract,
    write_data_folder,
)

MARKER_CHAR = "\ufdd0"
DEEPLY_NESTED_JSON = "[" * 1100 + "]" * 1100
DOCUMENTS = [
    f'{{"_id":"{MARKER_CHAR}7","status":"{MARKER_CHAR}OPEN","orderTotal":"{MARKER_CHAR}12"}}',
    r'{"_id":"\ufdd0i7","status":"\ufdd0sOPEN","orderTotal":"\ufdd0i12"}',
    f'{{"_id":8,"notes":{DEEPLY_NESTED_JSON},"status":"deep","orderTotal":"1e1000001"}}',
    f'{{"_id":9,"rate":0.{"1" * 1100},"{"n" * 60_000}":1,"orderTotal":{"7" * 5000}}}',
    '{"_id":1,"_id":9223372036854775807,"orderTotal":"0e1000000000000000000"}',
]
ORDERS = [
    f'{{"order_id":7,"items":[{{"quantity":"{MARKER_CHAR}i2","unit_price":"1","line_total":"2"}}]}}',
    f'{{"order_id":8,"notes":{DEEPLY_NESTED_JSON},"items":[],"order_total":"0e{"9" * 30}"}}',
]


@pytest.fixture(scope="module")
def folder(tmp_path_factory):
    lines, manifest = make_extract(
        0, list(map(RawBody, ORDERS)), list(map(RawBody, DOCUMENTS))
    )
    tables = {
        "extract_lines": lines,
        "extract_manifests": [manifest | {"active_item_count": 1}],
    }
    return write_data_folder(tmp_path_factory.mktemp("unusual"), **tables)


def collect_in_line_order(df, *columns):
    return [tuple(row) for row in df.orderBy("line_id").select(*columns).collect()]


def test_preserves_strings_and_parses_every_valid_line(spark, folder):
    assert collect_in_line_order(
        extracts.scan_documents(spark, folder), "_id", "status", "orderTotal"
    ) == [
        (None, f"{MARKER_CHAR}OPEN", f"{MARKER_CHAR}12"),
        (None, f"{MARKER_CHAR}sOPEN", f"{MARKER_CHAR}i12"),
        (8, "deep", "1e1000001"),
        (9, None, "7" * 5000),
        (2**63 - 1, None, "0e1000000000000000000"),
    ]
    (report,) = collect_rows(extracts.extract_boundary_check(spark, folder))
    assert (report["unreadable_lines"], report["boundary_error"]) == (0, False)
    assert spark.conf.get("spark.sql.variant.allowDuplicateKeys") == "false"


def test_only_json_integers_are_valid_keys(spark, folder):
    keys = collect_in_line_order(extracts.index_first_wins(spark, folder), "record_key")
    assert keys == [(7,), (8,), (None,), (None,), (8,), (9,), (2**63 - 1,)]
    assert extracts.assert_stale(spark, folder).collect() == [(0, 2, 3, 1, 2, 0, False)]


def test_validates_monetary_amounts_and_quantities(spark, folder):
    assert collect_in_line_order(
        extracts.parse_money(spark, folder), "valid", "canonical"
    ) == [
        (False, None),
        (False, None),
        (True, "1" + "0" * 1_000_001),
        (True, "7" * 5000),
        (True, "0"),
    ]
    errors_df = extracts.extract_source_totals(spark, folder)
    assert collect_in_line_order(errors_df, *errors_df.columns[2:]) == [
        (0, 0, 1),
        (0, 0, 0),
    ]


def test_compares_deeply_nested_values_by_full_content(spark, tmp_path):
    def with_customer(record, innermost):
        return RawBody(
            f'{json.dumps(record)[:-1]},"customer":{"[" * 1100}{innermost}{"]" * 1100}}}'
        )

    stored_doc = document(1, [], "0")
    expected = with_customer(as_summary(stored_doc), '{"a":1,"b":"é"}')
    matching, differing = (
        make_extract(
            extract_id,
            [expected],
            [with_customer(as_json_document(stored_doc), innermost)],
        )
        for extract_id, innermost in enumerate(
            [r'{"b": "\u00e9", "a": 1}', '{"a":2,"b":"é"}']
        )
    )
    tables = {
        "extract_lines": matching[0] + differing[0],
        "extract_manifests": [matching[1], differing[1]],
    }
    reports_df = extracts.reconcile_extracts(
        spark, write_data_folder(tmp_path, **tables)
    )
    actual = reports_df.select(
        "extract_id", "mismatch_count", "normalization"
    ).collect()
    assert sorted(actual) == [(0, 0, 0), (1, 1, 1)]


@pytest.mark.parametrize("depth", [98, 99, 997])
def test_values_parse_identically_with_and_without_duplicate_keys(
    spark, tmp_path, depth
):
    values = f'[{2**62},0.00001,1.10,1e2,"é",{"[" * depth}{"]" * depth},{{"{"n" * 50_000}":1}}]'
    stored_doc = document(1, [], "0")
    del stored_doc["customer"]
    unique_key_line = f'{json.dumps(as_summary(stored_doc))[:-1]},"customer":{values}}}'
    duplicate_key_line = f'{json.dumps(as_json_document(stored_doc))[:-1]},"customer":0,"customer":{values}}}'
    lines, manifest = make_extract(
        1, [RawBody(unique_key_line)], [RawBody(duplicate_key_line)]
    )
    folder = write_data_folder(
        tmp_path, extract_lines=lines, extract_manifests=[manifest]
    )
    assert extracts.reconcile_extracts(spark, folder).first().passed


def test_field_profiling_handles_arbitrary_nesting_depth(spark, tmp_path):
    lines, _ = make_extract(
        0,
        documents=[
            RawBody("[" * 12_000 + suffix) for suffix in ("1" + "]" * 12_000, "]")
        ],
    )
    profile_df = extracts.document_field_census(
        spark, write_data_folder(tmp_path, extract_lines=lines)
    )
    actual_df = profile_df.selectExpr(
        "count(*)", "max(line_count)", "max_by(json_type, length(path))"
    )
    assert actual_df.collect() == [(12_001, 1, "integer")]
