"""Sample sources to match target mixture weights without sorting the documents.

Each document gets a sampling hash. A source's target is met by full epochs over it, plus the
documents whose hash is below a threshold. The threshold is found from a histogram of word counts by
source and leading hash bits; only the bucket where the target is reached is refined, until it
contains a single document. All budgets use the same hashes, so the mix for a smaller budget is a
subset of the mix for a larger one.

Word counts are pre-aggregated before every shuffle, so even a source with a third of all rows
causes no skew, and the sampling itself is a filter. No Python UDFs are used.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rowfold.functions.sql import named
from rowfold.llm.expressions import split_words
from rowfold.operators.frames import union_by_name
from rowfold.operators.keyed import join_many_to_one
from rowfold.operators.running import OrderedGroups
from rowfold.workspace import materialize

_SAMPLE_HASH_BITS = 56
_BUCKET_BITS = 8
_NUM_COPIES = "passes + int(draw < threshold)"

# Wrapping the source in a struct makes the join key null-safe.
_SOURCE_KEY = "struct(source)"


@dataclass(frozen=True)
class MixPlan:
    """A sampling plan for a data mix.

    Attributes:
        sized: One row per document with its `doc_id`, source (`origin`), word count (`size`) and
            sampling hash (`draw`).
        thresholds: One row per source and `budget` with its `source_size`, `target`, full epochs
            (`passes`), and the hash `threshold` below which a document gets one extra copy.
    """

    sized: DataFrame
    thresholds: DataFrame
    seed: int

    def report(self) -> DataFrame:
        """Return the number of `copies` and sampled words (`taken`) per document and `budget`."""
        return join_many_to_one(self.sized, self.thresholds, ["origin"]).selectExpr(
            "doc_id",
            "size",
            "source_size",
            "target",
            f"size * ({_NUM_COPIES}) AS taken",
            f"{_NUM_COPIES} AS copies",
            "origin.source",
            "budget",
        )

    def take(self, docs: DataFrame, budget: float) -> DataFrame:
        """Return the mixed corpus for one of the planned budgets, with one row per copy.

        All columns are preserved, except that `epoch` is set to the one-based copy number.
        """
        plan = self.thresholds.filter(f"budget = {budget}D").select(
            "origin", "passes", "threshold"
        )
        hashed_docs = docs.selectExpr(
            "struct(*) AS doc",
            f"{_SOURCE_KEY} AS origin",
            f"{_sample_hash(self.seed)} AS draw",
        )
        copy_counts = join_many_to_one(hashed_docs, plan, ["origin"]).selectExpr(
            "doc", f"{_NUM_COPIES} AS copies"
        )
        doc_columns = [
            F.col("doc")[name].alias(name) for name in docs.drop("epoch").columns
        ]
        epochs = named(epoch="explode(sequence(1, copies))")
        return copy_counts.filter("copies > 0").select(*doc_columns, *epochs)


def plan_mix(
    docs: DataFrame,
    weights: DataFrame,
    budgets: Sequence[float] = (1.0,),
    most_epochs: float = 2,
    seed: int = 0,
) -> MixPlan:
    """Plan how to sample `docs` (`doc_id`, `text`, `source`) for each of the `budgets`.

    A budget is a multiple of the corpus word count, allocated by `weights` (`source`, `weight`).
    Each target is capped at `most_epochs` times its source's size, and the excess is redistributed
    to the other sources. A source's sampled word count is within half a document of its target.

    A null source is treated like any other, and sources without a positive weight are not sampled.
    Null and empty texts have size 0. Rows with the same id and text share a hash and are sampled as
    a single document. Results are deterministic, and an empty table yields an empty mix.
    """
    doc_sizes = docs.selectExpr(
        "doc_id",
        f"{_SOURCE_KEY} AS origin",
        f"bigint(size({split_words('text')})) AS size",
        f"{_sample_hash(seed)} AS draw",
    )
    doc_sizes = materialize(doc_sizes, "document-sizes")
    sources = join_many_to_one(
        doc_sizes.groupBy("origin").agg(*named(source_size="sum(size)")),
        weights.groupBy(*named(origin=_SOURCE_KEY)).agg(
            *named(weight="double(max(weight))")
        ),
        ["origin"],
        "left",
    )
    limits = named(weight="greatest(weight, 0)", cap=f"{most_epochs}D * source_size")
    sources = materialize(
        sources.select("origin", "source_size", *limits), "source-sizes"
    )
    targets = union_by_name(
        _allocate_budget(sources, budget) for budget in sorted(set(budgets))
    )
    targets = targets.selectExpr(
        "*", "int(nvl(try_divide(target, source_size), 0)) AS passes"
    )
    thresholds = join_many_to_one(
        targets, _thresholds(doc_sizes, targets), ["origin", "budget"], "left"
    )
    return MixPlan(
        doc_sizes,
        materialize(thresholds.fillna({"threshold": 0}), "mix-thresholds"),
        seed,
    )


def assign_cyclic_weights(docs: DataFrame, weights: Sequence[float]) -> DataFrame:
    """Assign `weights` to the sources round-robin, in code point order with nulls last."""
    ordered = docs.select("source").distinct().orderBy(F.asc_nulls_last("source"))
    ordered = materialize(
        ordered.withColumn("place", F.monotonically_increasing_id()), "sources"
    )
    ranked = OrderedGroups.measure(ordered, [], ["place"]).with_position(ordered)
    literals = ", ".join(f"{weight}D" for weight in weights)
    return ranked.selectExpr(
        "source", f"array({literals})[position % {len(weights)}] AS weight"
    )


def _sample_hash(seed: int) -> str:
    return (
        f"shiftrightunsigned(xxhash64({seed}L, doc_id, text), {64 - _SAMPLE_HASH_BITS})"
    )


def _allocate_budget(sources: DataFrame, budget: float) -> DataFrame:
    """Allocate `budget` by weight, redistributing the excess until no new source hits its cap."""
    is_capped, prev_num_capped = "false", -1
    while True:
        remaining_words, uncapped_weight, num_capped = sources.selectExpr(
            f"nvl({budget}D * sum(source_size) - sum(IF({is_capped}, cap, 0)), 0)",
            f"nvl(sum(IF({is_capped}, 0, weight)), 0)",
            f"count_if({is_capped})",
        ).first()
        share = (
            f"weight * {remaining_words}D / {uncapped_weight}D"
            if uncapped_weight
            else "IF(weight > 0, cap, 0)"
        )
        if not uncapped_weight or num_capped <= prev_num_capped:
            target = f"least(cap, {share}) AS target"
            return sources.selectExpr(
                "origin", "source_size", f"{budget}D AS budget", target
            )
        is_capped = f"{share} > cap"
        prev_num_capped = num_capped


def _thresholds(doc_sizes: DataFrame, targets: DataFrame) -> DataFrame:
    """Compute the `threshold` for each source and budget that needs a partial epoch."""
    pending = targets.selectExpr(
        "origin", "budget", "0L AS bucket", "target - passes * source_size AS wanted"
    ).filter("wanted > 0")
    resolved = []
    for shift in range(_SAMPLE_HASH_BITS - _BUCKET_BITS, -1, -_BUCKET_BITS):
        boundary = materialize(
            _find_boundary_buckets(doc_sizes, pending, shift), "mix-boundaries"
        )
        nearest_edge = (
            f"shiftleft(bucket + int(2 * wanted >= words), {shift}) AS threshold"
        )
        resolved.append(
            boundary.filter("single").selectExpr("origin", "budget", nearest_edge)
        )
        pending = boundary.filter("NOT single").select(
            "origin", "budget", "bucket", "wanted"
        )
        if pending.isEmpty():
            break
    return union_by_name(resolved)


def _find_boundary_buckets(
    doc_sizes: DataFrame, pending: DataFrame, shift: int
) -> DataFrame:
    """Split each `bucket` and find the sub-bucket where the running word count reaches `wanted`."""
    bucket_docs = join_many_to_one(
        doc_sizes.filter("size > 0"), pending, ["origin"]
    ).filter(f"shiftright(draw, {shift + _BUCKET_BITS}) = bucket")
    sub_bucket = named(bucket=f"shiftright(draw, {shift})")
    histogram = bucket_docs.groupBy("origin", "budget", "wanted", *sub_bucket).agg(
        *named(words="sum(size)", single="min(draw) = max(draw)")
    )
    preceding_words = (
        "sum(words) OVER (PARTITION BY origin, budget ORDER BY bucket) - words"
    )
    return histogram.selectExpr(
        "origin",
        "budget",
        "bucket",
        "words",
        "single",
        f"wanted - ({preceding_words}) AS wanted",
    ).filter("wanted > 0 AND wanted <= words")
