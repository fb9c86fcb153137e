"""Queries that run each corpus operator on a data folder with its production settings.

The folder contains `documents`, `labels`, `benchmark`, `pages` and `conversations`, each stored as
`<name>.parquet`.
"""

from pyspark.sql import DataFrame, SparkSession

from rowfold.functions.sql import named, quoted
from rowfold.llm.chat import rotate_perspectives
from rowfold.llm.classifier import QualityModel, QualityTrainer
from rowfold.llm.decontamination import flag_contaminated
from rowfold.llm.mixing import MixPlan, assign_cyclic_weights, plan_mix
from rowfold.llm.passages import remove_duplicate_passages
from rowfold.llm.quality_rules import QualityRules
from rowfold.llm.secrets import SECRET_PATTERNS, SecretScanner
from rowfold.llm.simhash import find_near_duplicate_groups
from rowfold.llm.urls import UrlRule, classify_urls
from rowfold.llm.warc import WarcArchive
from rowfold.sources.catalog import read_tables, repartition_if_small
from rowfold.workspace import new_scratch_path

URL_RULES = (
    UrlRule("allow", "com", "/"),
    UrlRule("block", "example.com", "/en/"),
    UrlRule("allow", "www.example.com", "/en/"),
    UrlRule("block", "net", "/es/"),
    UrlRule("block", "net", "/fr/"),
)

# Hold out the labels of a quarter of the documents to evaluate the classifier.
HOLDOUT_CONDITION = "crc32(string(doc_id)) % 4 = 2"
MIN_QUALITY_SCORE = 0.7

SOURCE_WEIGHTS = (5, 2, 1)
MIX_BUDGET = 1.5


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read a table from the folder, repartitioning it across all cores if it has too few splits."""
    return repartition_if_small(*read_tables(spark, folder, name))


def train_quality_model(docs: DataFrame, folder: str) -> QualityModel:
    """Train a classifier on `docs` and the folder's `quality` labels, excluding the holdout set."""
    [labels] = read_tables(docs.sparkSession, folder, "labels")
    train_labels = labels.filter(f"NOT {HOLDOUT_CONDITION}").selectExpr(
        "doc_id", "quality AS label"
    )
    return QualityTrainer().fit(docs, train_labels)


def plan_source_mix(docs: DataFrame) -> MixPlan:
    """Plan a mix of 1.5x the words in `docs`, weighted by `SOURCE_WEIGHTS`, in up to two epochs."""
    return plan_mix(
        docs, assign_cyclic_weights(docs, SOURCE_WEIGHTS), [MIX_BUDGET], most_epochs=2
    )


def secret_scan(spark: SparkSession, folder: str) -> DataFrame:
    """Report the locations of credentials in each document without exposing their values.

    `spans` lists every match as `kind:start:end`. The counts and `base_sha256` cover only the known
    patterns, so they stay comparable when the entropy thresholds or the allow-list change.
    """

    def format_spans(spans: str) -> str:
        return f"array_join(transform({spans}, s -> concat_ws(':', s.kind, s.start, s.end)), ',')"

    def filter_by_kind(*kinds: str) -> str:
        return f"filter(secrets, s -> s.kind IN ({', '.join(map(quoted, kinds))}))"

    kinds = [pattern.kind for pattern in SECRET_PATTERNS]
    columns = named(
        **{f"n_{kind}": f"bigint(size({filter_by_kind(kind)}))" for kind in kinds},
        base_sha256=f"sha2({format_spans(filter_by_kind(*kinds))}, 256)",
        spans=format_spans("secrets"),
    )
    return (
        SecretScanner()
        .find(read_table(spark, folder, "documents"))
        .select("doc_id", *columns)
    )


def url_filter(spark: SparkSession, folder: str) -> DataFrame:
    """Allow or block each page by `URL_RULES`, or by path templates learned from their results."""
    return classify_urls(*read_tables(spark, folder, "pages"), URL_RULES)


def substring_dedup(spark: SparkSession, folder: str) -> DataFrame:
    """Remove passages of 50 or more words that also occur in an earlier document."""
    deduplicated = remove_duplicate_passages(read_table(spark, folder, "documents"))
    summary_cols = named(
        has_repeats="removed_words > 0",
        source_ids="sort_array(array_distinct(passages.source_id))",
    )
    return deduplicated.select(
        "doc_id", *summary_cols, "removed_words", "passages", "text"
    )


def chat_perspectives(spark: SparkSession, folder: str) -> DataFrame:
    """Build one masked training example per participant in each conversation."""
    return rotate_perspectives(*read_tables(spark, folder, "conversations"))


def warc_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Archive all pages in the shared folder, read them back and return each record's metadata."""
    archive = WarcArchive(spark, new_scratch_path(spark, "archive"))
    records = archive.read(archive.write(read_table(spark, folder, "pages")))
    return records.select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"
    )


def simhash_dedup(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's hex fingerprint and the lowest id in its near-duplicate group."""
    groups = find_near_duplicate_groups(read_table(spark, folder, "documents"))
    hex_fingerprint = "lower(lpad(hex(fingerprint), 16, '0')) AS fingerprint"
    return groups.selectExpr("doc_id", hex_fingerprint, "component_id")


def benchmark_decontamination(spark: SparkSession, folder: str) -> DataFrame:
    """Flag documents that contain a benchmark passage and report where it occurs.

    `overlaps` lists every matched item; `decontamination.item_classes` resolves the `class_ids`.
    """
    [benchmark] = read_tables(spark, folder, "benchmark")
    return flag_contaminated(read_table(spark, folder, "documents"), benchmark)


def quality_rules(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's text stats and whether they are typical of its language and source."""
    results = QualityRules().judge(read_table(spark, folder, "documents"))
    count_cols = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
    return results.select(
        "doc_id", *count_cols, "base_failed", "kept", "outside", "scope"
    )


def quality_classifier(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's quality score and whether its label was held out from training."""
    docs = read_table(spark, folder, "documents")
    scored = train_quality_model(docs, folder).score(docs)
    return scored.selectExpr(
        "doc_id",
        f"{HOLDOUT_CONDITION} AS held_out",
        "score",
        f"int(score >= {MIN_QUALITY_SCORE}D) AS predicted",
    )


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Report each document's word count in the training mix, along with its source's target."""
    return (
        plan_source_mix(read_table(spark, folder, "documents")).report().drop("budget")
    )
