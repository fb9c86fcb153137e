"""Entry points for all jobs and reports, with the signature `name(spark, folder) -> DataFrame`.

The data folder is read-only and stores each table in `rowfold.schemas.TABLE_SCHEMAS` as
`<name>.parquet`. Jobs that modify a table work on a copy in a new folder under `spark.checkpoint.dir`.

Each module has a companion `<module>_sql` with DuckDB reference queries for the results that can be
expressed in SQL. The tests compare the two implementations.
"""
