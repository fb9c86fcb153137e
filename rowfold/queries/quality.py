"""Pre-migration data quality checks on the relational tables and their catalogs."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import DecimalType

from rowfold import schemas
from rowfold.jobs import deliveries, discovery
from rowfold.operators.frames import union_by_name
from rowfold.operators.profiling import profile_columns
from rowfold.plans import catalogs, customers, expected, sizing, validation, warehouse
from rowfold.plans.orders import SOURCE_RULES
from rowfold.sources.catalog import SOURCE, STAGED, dataset_catalog, read_tables
from rowfold.workspace import new_scratch_path

NARROW_MONEY = DecimalType(6, 2)


def validation_report(spark: SparkSession, folder: str) -> DataFrame:
    """Count violations of each of the sixteen source rules across all staged batches combined."""
    return SOURCE_RULES.report(*read_tables(spark, folder, *STAGED))


def validation_gate(spark: SparkSession, folder: str) -> DataFrame:
    """Validate each staged batch and report the first rule it violates, if any."""
    return validation.validate_batches(*read_tables(spark, folder, *STAGED))


def quarantine_and_build(spark: SparkSession, folder: str) -> DataFrame:
    """Build documents for valid staged orders, quarantine invalid ones and return all outcomes."""
    staged_tables = read_tables(spark, folder, *STAGED)
    return deliveries.quarantine_and_build(
        *staged_tables, new_scratch_path(spark, "quarantine")
    ).drop("message")


def source_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Return counts, violations and the exact total amount for the source and staged datasets."""
    return union_by_name(
        validation.audit(*read_tables(spark, folder, *table_names)).selectExpr(
            f"'{dataset}' AS dataset", "*"
        )
        for dataset, table_names in (("source", SOURCE), ("staged", STAGED))
    )


def duplicate_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Find duplicate staged keys; one version means exact duplicates, several mean a conflict."""
    return validation.duplicate_keys(*read_tables(spark, folder, *STAGED))


def orphan_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Find active items with no parent order in their batch and report where the order is found."""
    return validation.orphan_items(
        *read_tables(spark, folder, *STAGED, "source_orders")
    )


def childless_parents(spark: SparkSession, folder: str) -> DataFrame:
    """Find active staged orders that would produce documents with no items."""
    return validation.find_childless_orders(*read_tables(spark, folder, *STAGED))


def money_overflow(
    spark: SparkSession, folder: str, money: DecimalType = NARROW_MONEY
) -> DataFrame:
    """Find orders whose amounts would overflow the narrower target decimal type `money`."""
    return validation.find_overflowing_orders(
        *read_tables(spark, folder, *SOURCE), money
    )


def deleted_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Return every source row excluded from a snapshot, with the reason for exclusion."""
    return expected.find_excluded_rows(*read_tables(spark, folder, *SOURCE))


def validate_shared_orders(spark: SparkSession, folder: str) -> DataFrame:
    """Validate the warehouse `orders` and `lineitem` tables and return one result per rule."""
    report = warehouse.RULES.report(*read_tables(spark, folder, "orders", "lineitem"))
    return report.selectExpr(
        "message AS rule", "violations", "violations = 0 AS passed"
    )


def column_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Profile each staged column: null, distinct, blank and padded counts, and maximum length."""
    return union_by_name(
        profile_columns(df).selectExpr(f"'{table_name}' AS table_name", "*")
        for table_name, df in zip(
            STAGED, read_tables(spark, folder, *STAGED), strict=True
        )
    )


def normalization_impact(spark: SparkSession, folder: str) -> DataFrame:
    """Measure how trimming and case normalization affect each source string column."""
    return sizing.normalization_impact(*read_tables(spark, folder, *SOURCE))


def customer_conflicts(spark: SparkSession, folder: str) -> DataFrame:
    """Find customers whose embedded name or email would differ across documents."""
    return customers.find_customer_conflicts(
        *read_tables(spark, folder, "source_orders")
    )


def customer_identity_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Group customer IDs into connected components linked by shared email addresses."""
    return customers.build_identity_groups(*read_tables(spark, folder, "source_orders"))


def schema_contract(spark: SparkSession, folder: str) -> DataFrame:
    """Check that each catalog has exactly the two source tables, with their expected schemas."""
    (entries,) = read_tables(spark, folder, "catalog_columns")
    return catalogs.check_catalogs(entries, schemas.SOURCE_TABLES)


def crawl_catalog(spark: SparkSession, folder: str) -> DataFrame:
    """Crawl the source tables and return the updated catalogs with the state of each table."""
    (entries,) = read_tables(spark, folder, "catalog_columns")
    source = dataset_catalog(spark, folder)
    path = new_scratch_path(spark, "catalog")
    return discovery.crawl(source, schemas.SOURCE_TABLES, entries, path)
