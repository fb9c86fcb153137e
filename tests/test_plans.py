"""Test physical plan properties that affect performance on large tables."""

import re

import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type

from rowfold.operators.keyed import join_many_to_one
from rowfold.plans.extract_comparison import reconcile_extracts
from rowfold.plans.orders import SOURCE_RULES, build_order_documents
from rowfold.queries import changes, documents, extracts, quality, reconciliation
from rowfold.sources.catalog import SOURCE, read_tables
from rowfold.workspace import materialize
from tests.rows import (
    as_json_document,
    as_summary,
    document,
    embedded_item,
    make_extract,
    order,
    write_data_folder,
)


@pytest.fixture
def plan_of(settings_of, capsys):
    """Return a function that captures a DataFrame's physical plan.

    Automatic broadcast joins are disabled to simulate large tables.
    """
    settings_of(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.maxMetadataStringLength": "9999",
        }
    )

    def capture_plan(df):
        df.explain()
        return capsys.readouterr().out

    return capture_plan


@pytest.mark.parametrize(
    "query",
    [
        quality.validation_gate,
        quality.duplicate_keys,
        quality.schema_contract,
        reconciliation.load_plan,
        reconciliation.bookmark_blind_spots,
        documents.nest_three_levels,
    ],
)
def test_plan_has_no_python_udfs_or_cross_joins(spark, generated, plan_of, query):
    assert not re.search(
        "Python|Arrow|Cartesian|NestedLoop", plan_of(query(spark, generated))
    )


@pytest.mark.parametrize(
    "query",
    [
        reconciliation.total_mismatches,
        extracts.extract_source_totals,
        extracts.parse_money,
        extracts.reconcile_extracts,
    ],
)
def test_typical_values_skip_python_udf_fallback(
    spark, tmp_path, monkeypatch, plan_of, query
):
    def make_rejecting_udf(return_type):
        @F.arrow_udf(from_arrow_type(return_type))
        def reject_non_null(values: pa.Array) -> pa.Array:
            if values.null_count < len(values):
                raise ValueError("a value was sent to Python")
            return pa.nulls(len(values), return_type)

        return reject_non_null

    monkeypatch.setattr(
        "rowfold.functions.json._respelled", make_rejecting_udf(pa.string())
    )
    monkeypatch.setattr(
        "rowfold.functions.money._long_sums", make_rejecting_udf(pa.list_(pa.bool_()))
    )
    items = [embedded_item(1, 1, 3, "2.50")] * 200
    stored = [document(2**62, items, total) for total in ("1500.000", "junk é")]
    lines, manifest = make_extract(
        1, list(map(as_summary, stored)), as_json_document(stored)
    )
    tables = {
        "extract_lines": lines,
        "extract_manifests": [manifest],
        "stored_documents": stored,
    }
    result_df = query(
        spark, write_data_folder(tmp_path, source_orders=[order(2**62)], **tables)
    )
    assert result_df.collect() and not re.search(
        "Cartesian|NestedLoop", plan_of(result_df)
    )


def test_extract_records_are_deduplicated_only_once(
    spark, generated, monkeypatch, plan_of
):
    plans = []

    def materialize_spy(df, purpose):
        plans.append(plan_of(df))
        return materialize(df, purpose)

    monkeypatch.setattr("rowfold.plans.extract_comparison.materialize", materialize_spy)
    tables = read_tables(spark, generated, "extract_lines", "extract_manifests")
    plans.append(plan_of(reconcile_extracts(*tables)))
    assert len(re.findall("Aggregate.*partial_min_by", "".join(plans))) == 1


def test_all_rules_are_checked_without_a_join(spark, generated, plan_of):
    assert "Join" not in plan_of(
        SOURCE_RULES.verdicts(*read_tables(spark, generated, *SOURCE))
    )


def test_document_build_scans_and_shuffles_items_once(spark, generated, plan_of):
    plan = plan_of(build_order_documents(*read_tables(spark, generated, *SOURCE)))
    assert plan.count("source_order_items.parquet") == 1
    assert plan.count("Exchange") == plan.count("FileScan") == 3
    assert len(re.findall(r"PushedFilters: \[[^]]*EqualTo\(is_deleted", plan)) == 3


@pytest.mark.parametrize(
    ("query", "children"),
    [
        (reconciliation.expected_documents, "source_order_items"),
        (changes.documents_as_of, "source_order_items"),
        (documents.nest_shared_orders, "lineitem"),
        (documents.nest_three_levels, "lineitem"),
    ],
)
def test_nesting_queries_scan_child_table_once(
    spark, generated, plan_of, query, children
):
    assert plan_of(query(spark, generated)).count(f"{children}.parquet") == 1


def test_comparison_avoids_collecting_items_and_shuffling_documents(
    spark, generated, plan_of
):
    plan = plan_of(reconciliation.load_plan(spark, generated))
    assert "collect_list" not in plan and "Window" not in plan
    assert plan.count("Exchange") == 3


def test_unused_nested_fields_are_pruned(spark, generated, plan_of):
    plan = plan_of(reconciliation.deleted_items_present(spark, generated))
    assert (
        "ReadSchema: struct<document_id:bigint,items:array<struct<id:bigint>>>" in plan
    )
    plan = plan_of(reconciliation.total_mismatches(spark, generated))
    assert "items:array<struct<line_total:string>>" in plan


def test_all_drift_range_levels_reuse_one_shuffle(spark, generated, plan_of):
    ranges_df = reconciliation.narrow_drift_ranges(spark, generated)
    ranges_df.collect()
    assert (
        plan_of(ranges_df).count("ReusedExchange")
        == len(reconciliation.RANGE_WIDTHS) - 1
    )


def test_orders_per_customer_are_limited_before_shuffle(spark, generated, plan_of):
    plan = plan_of(documents.customer_documents(spark, generated))
    assert re.search("WindowGroupLimit.*Partial", plan)


def test_skewed_key_is_split_when_joined_to_its_own_aggregate(
    spark, settings_of, plan_of
):
    settings_of(
        {
            "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10k",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k",
        }
    )
    ids_df = spark.range(100_000, numPartitions=8)
    skewed_df = ids_df.selectExpr("IF(id % 10 = 0, id, -1) AS key", "hash(id) AS v")
    joined_df = join_many_to_one(skewed_df, skewed_df.groupBy("key").count(), ["key"])
    totals_df = joined_df.groupBy("key").sum("v", "count").where("`sum(count)` > 1")
    assert [row[2] for row in totals_df.collect()] == [90_000**2]
    assert "skew=true" in plan_of(totals_df)


def test_extract_records_are_partitioned_by_record_key(
    spark, tmp_path, plan_of, monkeypatch
):
    plans = {}

    def materialize_spy(df, purpose):
        plans[purpose] = plan_of(df)
        return materialize(df, purpose)

    monkeypatch.setattr("rowfold.plans.extract_comparison.materialize", materialize_spy)
    stored = document(1, [embedded_item(11, 1)], "10.00")
    lines, manifest = make_extract(1, [as_summary(stored)], [as_json_document(stored)])
    folder = write_data_folder(
        tmp_path, extract_lines=lines, extract_manifests=[manifest]
    )
    reconcile_extracts(
        *read_tables(spark, folder, "extract_lines", "extract_manifests")
    )
    shuffles = re.findall("Exchange .*", plans["compared-keys"])
    assert shuffles and all("record_key" in shuffle for shuffle in shuffles)
