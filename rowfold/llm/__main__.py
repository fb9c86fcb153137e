"""Run one corpus query on a data folder: `python -m rowfold.llm NAME FOLDER OUTPUT`."""

from argparse import ArgumentParser
from collections.abc import Sequence

from pyspark.sql import SparkSession

from rowfold.llm import queries
from rowfold.session import build_session

QUERIES = (
    queries.secret_scan,
    queries.url_filter,
    queries.substring_dedup,
    queries.chat_perspectives,
    queries.warc_round_trip,
    queries.simhash_dedup,
    queries.benchmark_decontamination,
    queries.quality_rules,
    queries.quality_classifier,
    queries.source_mix,
)


def main(argv: Sequence[str] | None = None) -> None:
    """Write the named query's result as Parquet."""
    queries_by_name = {query.__name__: query for query in QUERIES}
    parser = ArgumentParser(prog="rowfold.llm", description=__doc__)
    parser.add_argument("name", choices=queries_by_name)
    parser.add_argument("folder", help="holds the input tables as <name>.parquet")
    parser.add_argument("output", help="a path that does not exist yet")
    args = parser.parse_args(argv)
    spark = SparkSession.getActiveSession() or build_session()
    queries_by_name[args.name](spark, args.folder).write.parquet(args.output)


if __name__ == "__main__":
    main()
