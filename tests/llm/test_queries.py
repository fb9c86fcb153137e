"""Tests for invariants shared by the corpus queries."""

import re

import pytest
from pyspark.sql import DataFrameWriter

from rowfold.llm.__main__ import main
from tests.llm.texts import get_physical_plan

SQL_ONLY_QUERIES = (
    "secret_scan",
    "url_filter",
    "chat_perspectives",
    "benchmark_decontamination",
    "quality_rules",
    "source_mix",
)


@pytest.mark.parametrize("name", SQL_ONLY_QUERIES)
def test_plans_have_no_python_udfs_or_cross_joins(
    spark, generated, tmp_path, monkeypatch, name
):
    plans = []
    original_parquet = DataFrameWriter.parquet

    def parquet_spy(writer, path):
        plans.append(get_physical_plan(writer._df))
        original_parquet(writer, path)

    monkeypatch.setattr(DataFrameWriter, "parquet", parquet_spy)
    main([name, generated, f"{tmp_path}/result"])
    assert not spark.read.parquet(f"{tmp_path}/result").isEmpty()
    assert not re.search(
        "Python|Arrow|ExistingRDD|Cartesian|NestedLoop", "".join(plans)
    )
