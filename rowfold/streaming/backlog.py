"""Read landing folders as streams, and replay existing tables through them."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter
from pyspark.sql.types import StructType

from rowfold.actions import run_concurrently
from rowfold.sources import files
from rowfold.streaming.runner import run_available_now
from rowfold.workspace import PartitionedTable


def read_landing(
    spark: SparkSession, folder: str, schema: StructType, files_per_batch: int = 1000
) -> DataFrame:
    """Stream the Parquet files that arrive anywhere under `folder`.

    `files_per_batch` limits the micro-batch size, and thus how many duplicates of a row a single
    task can receive.
    """
    options = {"recursiveFileLookup": True, "maxFilesPerTrigger": files_per_batch}
    return spark.readStream.schema(schema).options(**options).parquet(folder)


class BacklogReplayer:
    """Replays existing tables to streaming jobs in chunks, in arrival order.

    The jobs stop after each chunk and resume from their checkpoints for the next, as they do
    when they run on a schedule.
    """

    def __init__(self, spark: SparkSession, folder: str, num_chunks: int = 3):
        self._spark = spark
        self._folder = folder
        self._instalments = num_chunks
        self._tables: dict[str, tuple[DataFrame, str]] = {}

    def stream(self, name: str, df: DataFrame, arrival_expr: str) -> DataFrame:
        """Return a stream that replays `df` by ascending `arrival_expr`, a number or timestamp."""
        self._tables[name] = (df, f"CAST({arrival_expr} AS BIGINT)")
        files.make_folder(self._spark, self._landing(name))
        return read_landing(self._spark, self._landing(name), df.schema)

    def work_off(self, *writers: DataStreamWriter) -> None:
        """Land one chunk of every table at a time, running the jobs to completion after each."""
        staged_tables = run_concurrently(
            self._spark, *(partial(self._split, name) for name in self._tables)
        )
        for chunk_index in range(self._instalments):
            for name, table in zip(self._tables, staged_tables, strict=True):
                if partition_path := table.folder(chunk_index):
                    files.publish(
                        self._spark,
                        partition_path,
                        f"{self._landing(name)}/{chunk_index}",
                    )
            run_available_now(self._spark, *writers)

    def _split(self, name: str) -> PartitionedTable:
        df, arrival_expr = self._tables[name]
        percentiles = ", ".join(
            f"{n / self._instalments}D" for n in range(1, self._instalments + 1)
        )
        upper_bounds = df.selectExpr(
            f"percentile_approx({arrival_expr}, array({percentiles}), 100)"
        ).first()[0]
        chunk_expr = " + ".join(
            [
                "0",
                *(
                    f"IF({arrival_expr} > {bound}, 1, 0)"
                    for bound in (upper_bounds or [])[:-1]
                ),
            ]
        )
        chunked_df = df.selectExpr("*", f"{chunk_expr} AS instalment")
        return PartitionedTable(
            chunked_df, "instalment", f"{self._folder}/waiting/{name}"
        ).write()

    def _landing(self, name: str) -> str:
        return f"{self._folder}/landing/{name}"
