"""Five-stage pipeline that turns raw documents into a training mix.

Each stage takes a session, the previous stage's output, and the data directory containing the
`labels` and `benchmark` tables. Each result is materialized as Parquet in the shared folder, so
losing an executor only recomputes part of one stage.

Every stage preserves all columns, including unknown ones, and returns an empty DataFrame for empty
input. Null text is treated as empty and remains null in the output.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rowfold.llm import queries
from rowfold.llm.decontamination import drop_contaminated
from rowfold.llm.secrets import SecretScanner
from rowfold.llm.simhash import drop_near_duplicates
from rowfold.sources.catalog import read_tables, repartition_if_small
from rowfold.workspace import materialize


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop the documents that the quality classifier rejects.

    Duplicate rows get the same prediction. Nothing is dropped unless the labels cover both classes.
    """
    return queries.train_quality_model(docs, sf_dir).keep(
        docs, queries.MIN_QUALITY_SCORE
    )


def keep_one_of_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate by SimHash, keeping exactly one row with the lowest id from each group."""
    return drop_near_duplicates(docs, shingle_words=3, max_distance=3)


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain a benchmark passage, checking each row's text independently."""
    return drop_contaminated(docs, *read_tables(spark, sf_dir, "benchmark"))


def redact_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace credentials with a placeholder and recompute `n_chars` for the redacted rows."""
    redacted_df = SecretScanner().redact(docs.selectExpr("text", "struct(*) AS doc"))
    n_chars = F.expr("IF(text <=> doc.text, doc.n_chars, length(text))")
    updated_doc = (
        F.col("doc").withField("text", F.col("text")).withField("n_chars", n_chars)
    )
    return redacted_df.select(updated_doc.alias("doc")).select("doc.*")


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Build the training mix, with one row per document for each `epoch` it is sampled in."""
    return queries.plan_source_mix(docs).take(docs, queries.MIX_BUDGET)


STAGES = [
    ("quality_classifier", keep_good_documents),
    ("simhash_dedup", keep_one_of_near_duplicates),
    ("benchmark_decontamination", drop_benchmark_leaks),
    ("secret_scan", redact_secrets),
    ("source_mix", mix_sources),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the `documents` table in `sf_dir`."""
    [docs] = read_tables(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = materialize(stage(spark, repartition_if_small(docs), sf_dir), name)
    return docs
