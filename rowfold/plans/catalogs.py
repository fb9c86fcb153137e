"""Compare the source tables' catalog metadata with their expected schemas."""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from rowfold.functions.sql import first_matching_label, named, quoted, struct_of
from rowfold.operators.frames import union_and_sum, union_by_name

_TABLE_KEY = ["catalog_name", "table_name"]
_ENTRY_COLUMNS = [*_TABLE_KEY, "ordinal", "column_name", "data_type"]


def _build_expected_entries(
    entries: DataFrame, schemas: Mapping[str, StructType]
) -> DataFrame:
    """Build the expected column entries from `schemas` for each catalog."""
    columns = ", ".join(
        struct_of(
            table_name=quoted(table_name),
            ordinal=str(ordinal),
            column_name=quoted(column.name),
            data_type=quoted(column.dataType.simpleString()),
        )
        for table_name, schema in schemas.items()
        for ordinal, column in enumerate(schema, 1)
    )
    return (
        entries.select("catalog_name")
        .distinct()
        .selectExpr("*", f"inline(array({columns}))")
    )


def _compare_table_schemas(
    entries: DataFrame, schemas: Mapping[str, StructType]
) -> DataFrame:
    entry_dfs = [
        entries.selectExpr(*_ENTRY_COLUMNS, "1 AS listed"),
        _build_expected_entries(entries, schemas).selectExpr("*", "1 AS wanted"),
    ]
    status_conditions = {
        "missing": "sum(listed) = 0",
        "unexpected": "sum(wanted) = 0",
        "ok": "bool_and(listed = wanted)",
    }
    aggregates = named(
        verdict=first_matching_label(status_conditions, "mismatch"),
        first_difference="min(IF(listed = wanted, NULL, ordinal))",
    )
    return (
        union_and_sum(entry_dfs, by=_ENTRY_COLUMNS)
        .groupBy(*_TABLE_KEY)
        .agg(*aggregates)
    )


def check_catalogs(entries: DataFrame, schemas: Mapping[str, StructType]) -> DataFrame:
    """Check that each catalog matches `schemas` exactly: tables, column names, types and order."""
    table_results = _compare_table_schemas(entries, schemas)
    catalog_results = table_results.groupBy("catalog_name").agg(
        *named(catalog_passed="every(verdict = 'ok')")
    )
    return table_results.join(catalog_results, "catalog_name").selectExpr(
        *_TABLE_KEY,
        "verdict",
        "IF(verdict = 'mismatch', first_difference, NULL) AS first_bad_ordinal",
        "catalog_passed",
    )


def refresh_catalogs(
    entries: DataFrame, schemas: Mapping[str, StructType]
) -> DataFrame:
    """Return each catalog updated with the crawled `schemas`. Other tables keep their entries."""
    states = {"created": "verdict = 'missing'", "unchanged": "verdict = 'ok'"}
    crawled = (
        _build_expected_entries(entries, schemas)
        .join(_compare_table_schemas(entries, schemas), _TABLE_KEY)
        .select(
            *_ENTRY_COLUMNS, *named(table_state=first_matching_label(states, "updated"))
        )
    )
    not_found = entries.filter(f"table_name NOT IN ({', '.join(map(quoted, schemas))})")
    return union_by_name(
        [crawled, not_found.selectExpr(*_ENTRY_COLUMNS, "'not_found' AS table_state")]
    )
