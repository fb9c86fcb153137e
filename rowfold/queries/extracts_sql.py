"""DuckDB reference queries for the `extracts` results that can be computed without a strict JSON parser."""

from rowfold.queries.reconciliation_sql import RECONCILE_TARGET

RECONCILE_SUMMARIES = RECONCILE_TARGET
