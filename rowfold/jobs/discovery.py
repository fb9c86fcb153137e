"""Discover source table schemas and stage copies of the tables."""

import logging
from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from rowfold.plans.catalogs import refresh_catalogs
from rowfold.sources.catalog import Catalog, KeyRanges, SessionCatalog
from rowfold.workspace import write_table

LOG = logging.getLogger(__name__)


def register(source: Catalog, names: Iterable[str]) -> SessionCatalog:
    """Register the named tables as global temp views and return a catalog for reading them."""
    for name in names:
        source.table(name).createOrReplaceGlobalTempView(name)
    return SessionCatalog(
        source.spark, source.spark.conf.get("spark.sql.globalTempDatabase")
    )


def crawl(
    source: Catalog, names: Iterable[str], entries: DataFrame, path: str
) -> DataFrame:
    """Register the named tables, then write and return the refreshed catalog `entries`.

    Entries for missing tables are retained, as those tables may be only temporarily unavailable.
    """
    schemas = {name: source.table(name).schema for name in names}
    register(source, schemas)
    refreshed = write_table(refresh_catalogs(entries, schemas), path)
    missing_tables = refreshed.filter("table_state = 'not_found'").select(
        "catalog_name", "table_name"
    )
    for table in missing_tables.distinct().toLocalIterator():
        LOG.warning("catalog=%s table=%s state=not_found", *table)
    return refreshed


def stage_table(
    source: Catalog,
    name: str,
    expected_schema: StructType,
    ranges: KeyRanges,
    path: str,
) -> DataFrame:
    """Require an exact schema match, then copy the full table to `path`, reading by key range."""
    source.require_schema(name, expected_schema)
    return write_table(source.scan(name, ranges), path)
