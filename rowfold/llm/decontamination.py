"""Detect benchmark passages in training documents, allowing for word substitutions.

A spaced seed hashes a short sequence of words, skipping the positions excluded by its mask (Ma,
Tromp and Li, 2002). The set of masks is lossless: wherever the substitutions fall in a window, some
mask at some offset avoids all of them. A seed shared by a document and a benchmark item is a hit,
and each hit is verified by comparing the surrounding words.

The corpus is scanned once and never shuffled. Its seeds are prefiltered with a fixed-size Bloom
filter of the benchmark seeds before the join. No Python UDFs are used.

Items often share a phrase, such as an instruction, that also appears in many documents. Hits on
these hot seeds are not compared with every such item. Instead, the surrounding words are hashed
once per possible match pattern, and the hash is used as a join key to find the matching items.
Both paths return the same rows: every item that a document overlaps, each with its own span.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from itertools import combinations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rowfold.functions.sql import named, quoted
from rowfold.llm.expressions import index_range
from rowfold.llm.identity import with_surrogate_key, join_verdicts
from rowfold.operators.frames import union_by_name, with_columns_computed_once
from rowfold.operators.keyed import join_many_to_one
from rowfold.workspace import materialize

# Words are compared in lower case and without punctuation.
_TOKEN_PATTERN = quoted(r"[\p{L}\p{M}\p{N}]+")

_MERGED_CLASS_IDS = "sort_array(array_distinct(flatten(collect_set(class_ids))))"
_HAS_MULTIPLE_ITEMS = "min(xxhash64(item_id)) < max(xxhash64(item_id))"


@dataclass(frozen=True)
class SpacedSeeds:
    """Configuration for overlap detection with spaced seeds.

    Attributes:
        window: Number of aligned words in an overlap.
        substitutions: Maximum number of words in a window that differ or fall outside a text.
        masks: Equal-length seed masks that start and end with 1; 0 marks an ignored position.
        filter_cells: Maximum number of rows (16 bytes each) in the broadcast Bloom filter.
        crowd: A seed is hot if it occurs in multiple items, or more than this many times in one.
            This only selects the verification strategy and does not affect the result.
    """

    window: int = 13
    substitutions: int = 2
    masks: Sequence[str] = ("11110011", "11010111")
    filter_cells: int = 1 << 22
    crowd: int = 256

    def __post_init__(self) -> None:
        if any(
            len(mask) != self.span or mask[0] + mask[-1] != "11" for mask in self.masks
        ):
            raise ValueError("masks must be of equal length and have 1 at both ends")
        if not self.span <= self.window <= 32:
            raise ValueError("the window must hold a mask and have at most 32 words")
        if not all(
            map(self._finds, combinations(range(self.window), self.substitutions))
        ):
            raise ValueError(
                "the masks would miss some overlaps with that many substitutions"
            )

    @property
    def span(self) -> int:
        """The number of words a seed spans."""
        return len(self.masks[0])

    @property
    def margin(self) -> int:
        """The maximum number of words a window can extend past a seed it contains."""
        return self.window - self.span

    @property
    def agreements(self) -> list[int]:
        """The minimal match patterns that verify a hit, as bitmasks over its context words."""
        min_matches = self.window - self.substitutions
        patterns = [
            positions
            for offset in range(self.margin + 1)
            for positions in combinations(
                range(offset, offset + self.window), min_matches
            )
        ]
        patterns += [
            range(self.margin - seed_offset, self.margin - seed_offset + item_length)
            for item_length in range(self.span, min_matches)
            for seed_offset in range(item_length - self.span + 1)
        ]
        seed_masks = [int(mask[::-1], 2) << self.margin for mask in self.masks]
        bitmasks = {sum(1 << pos for pos in positions) for positions in patterns}
        return sorted(
            bits for bits in bitmasks if any(bits & seed == seed for seed in seed_masks)
        )

    def _finds(self, mismatches: Sequence[int]) -> bool:
        return any(
            all(
                bit == "0" or offset + i not in mismatches for i, bit in enumerate(mask)
            )
            for mask in self.masks
            for offset in range(self.margin + 1)
        )


def find_overlaps(
    docs: DataFrame, benchmark: DataFrame, seeds: SpacedSeeds = SpacedSeeds()
) -> DataFrame:
    """Return verified overlaps of `docs` (`doc_id`, `text`) with `benchmark` (`item_id`, `text`).

    The result has one row per alignment of an item in a document: `doc_id`, `item_id`, and the
    document word range `start` to `end` (zero-based, end exclusive) covered by its hits. If other
    items contain the same words, `class_ids` identifies those groups of items; see `item_classes`.

    An item too short for an overlap must match in full. Texts with fewer words than a mask,
    including null and empty texts, produce no overlaps, nor does an empty table. Duplicate rows
    count once, and a null id is reported like any other id.
    """
    verified = _join_matching_items(docs, benchmark, seeds)
    alignments = verified.groupBy("doc_id", "item_id", F.expr("place - item_place"))
    spans = alignments.agg(
        *named(
            start="min(place)",
            end=f"max(place) + {seeds.span}",
            class_ids=_MERGED_CLASS_IDS,
        )
    )
    return spans.select("doc_id", "item_id", "start", "end", "class_ids")


def item_classes(benchmark: DataFrame, seeds: SpacedSeeds = SpacedSeeds()) -> DataFrame:
    """Return (`class_id`, `item_id`) pairs. A document overlaps every item in its classes.

    A class is a group of two or more items that share the words of an overlap, such as an
    instruction. Its id is a digest of the item ids, so it is stable across runs.
    """
    item_seeds = _benchmark_seeds(benchmark, seeds)
    item_index = _build_item_index(
        join_many_to_one(
            item_seeds, _find_hot_seeds(item_seeds, seeds), ["seed"], "semi"
        ),
        seeds,
    )
    members = _get_group_members(
        item_index, _group_items_by_key(item_index).filter("class_id IS NOT NULL")
    )
    return members.select("class_id", "item_id").distinct()


def flag_contaminated(
    docs: DataFrame, benchmark: DataFrame, seeds: SpacedSeeds = SpacedSeeds()
) -> DataFrame:
    """Return the `doc_id`, a `contaminated` flag and the `overlaps` for each input row.

    `overlaps` lists every overlapping item, and `class_ids` identifies those sharing the words.
    Rows with the same id, including null, get the same result. See `find_overlaps` for edge cases.
    """
    overlaps = find_overlaps(docs, benchmark, seeds).groupBy(
        *named(doc="struct(doc_id)")
    )
    overlaps = overlaps.agg(
        *named(
            found="sort_array(collect_list(struct(start, end, item_id)))",
            classes=_MERGED_CLASS_IDS,
        )
    )
    doc_ids = docs.select(*named(doc="struct(doc_id)"))
    result_columns = named(
        contaminated="found IS NOT NULL",
        overlaps="nvl(found, array())",
        class_ids="nvl(classes, array())",
    )
    return join_many_to_one(doc_ids, overlaps, ["doc"], "left").select(
        "doc.doc_id", *result_columns
    )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, seeds: SpacedSeeds = SpacedSeeds()
) -> DataFrame:
    """Drop rows whose own text overlaps a benchmark item, regardless of id. Keep all columns."""
    verified = _join_matching_items(
        with_surrogate_key(docs), benchmark, seeds, name_items=False
    )
    contaminated_ids = verified.select("doc_id").distinct()
    return join_verdicts(
        docs, materialize(contaminated_ids, "contaminated"), "anti"
    ).select("doc.*")


def _benchmark_seeds(benchmark: DataFrame, seeds: SpacedSeeds) -> DataFrame:
    """Return each item's seeds with their context words and required match count (`needed`)."""
    min_matches = f"least(size(tokens) - {2 * seeds.margin}, {seeds.window - seeds.substitutions})"
    item_seeds = _explode_seeds(benchmark.select("item_id", "text"), seeds).select(
        "item_id",
        "seed",
        *named(item_place="place", theirs=_context_tokens(seeds), needed=min_matches),
    )
    return materialize(item_seeds.distinct(), "benchmark-seeds")


def _context_tokens(seeds: SpacedSeeds) -> str:
    return f"slice(tokens, place + 1, {seeds.window + seeds.margin})"


def _find_hot_seeds(item_seeds: DataFrame, seeds: SpacedSeeds) -> DataFrame:
    is_hot = named(crowded=f"{_HAS_MULTIPLE_ITEMS} OR count(*) > {seeds.crowd}")
    return item_seeds.groupBy("seed").agg(*is_hot).filter("crowded")


def _explode_seeds(texts: DataFrame, seeds: SpacedSeeds) -> DataFrame:
    """Return one row per position (`place`) and mask, with its `seed` and null-padded `tokens`."""
    padding = f"array_repeat(bigint(NULL), {seeds.margin})"
    token_hashes = f"transform(regexp_extract_all(lower(text), {_TOKEN_PATTERN}, 0), word -> xxhash64(word))"
    tokenized = with_columns_computed_once(
        texts, tokens=f"concat({padding}, {token_hashes}, {padding})"
    ).drop("text")

    def build_seed_expr(mask_index: int, mask: str) -> str:
        token_exprs = (
            f"tokens[place + {seeds.margin + i}]"
            for i, bit in enumerate(mask)
            if bit == "1"
        )
        return f"xxhash64({mask_index}, {', '.join(token_exprs)})"

    positions = index_range(f"size(tokens) - {seeds.window + seeds.margin - 1}")
    seed_exprs = ", ".join(
        build_seed_expr(mask_index, mask) for mask_index, mask in enumerate(seeds.masks)
    )
    exploded = tokenized.selectExpr("*", f"explode({positions}) AS place")
    return exploded.selectExpr("*", f"explode(array({seed_exprs})) AS seed")


def _apply_bloom_filter(
    doc_seeds: DataFrame, item_seeds: DataFrame, num_cells: int
) -> DataFrame:
    """Prefilter `doc_seeds` with a Bloom filter that sets three bits in one cell per item seed."""
    cell = f"pmod(seed, {num_cells})"
    bits = " | ".join(
        f"shiftleft(1L, int(shiftright(seed, {shift}) & 63))" for shift in (40, 46, 52)
    )
    bloom = item_seeds.groupBy(*named(cell=cell)).agg(
        *named(set_bits=f"bit_or({bits})")
    )
    probes = doc_seeds.select("*", *named(cell=cell))
    return probes.join(F.broadcast(bloom), "cell").filter(f"(({bits}) & ~set_bits) = 0")


def _join_matching_items(
    docs: DataFrame, benchmark: DataFrame, seeds: SpacedSeeds, name_items: bool = True
) -> DataFrame:
    """Return verified hits joined to each matching `item_id` and `item_place`.

    If `name_items` is false, a verified hit on a hot seed yields a single row with no item.
    """
    item_seeds = _benchmark_seeds(benchmark, seeds)
    hits = _apply_bloom_filter(
        _explode_seeds(docs.select("doc_id", "text"), seeds),
        item_seeds,
        seeds.filter_cells,
    )
    hits = hits.selectExpr(
        "doc_id", "seed", "place", f"{_context_tokens(seeds)} AS ours"
    )
    hot_seeds = _find_hot_seeds(item_seeds, seeds)
    if hot_seeds.isEmpty():
        verified = _filter_verified_hits(hits.join(item_seeds, "seed"), seeds)
        return verified.selectExpr("*", "CAST(NULL AS ARRAY<BIGINT>) AS class_ids")
    hits = materialize(hits, "seed-hits")
    cold_matches = _filter_verified_hits(
        hits.join(join_many_to_one(item_seeds, hot_seeds, ["seed"], "anti"), "seed"),
        seeds,
    )
    hits, item_seeds = (
        join_many_to_one(df, hot_seeds, ["seed"], "semi") for df in (hits, item_seeds)
    )
    return union_by_name(
        [cold_matches, _verify_hits_by_digest(hits, item_seeds, seeds, name_items)]
    )


def _verify_hits_by_digest(
    hits: DataFrame, item_seeds: DataFrame, seeds: SpacedSeeds, name_items: bool
) -> DataFrame:
    """Verify hits using 64-bit digests of the words that must match, once per distinct context."""
    hits = hits.select(
        "*", *named(context="xxhash64(seed, transform(ours, w -> nvl(w, 0L)))")
    )
    contexts = hits.select("context", "seed", "ours").distinct()
    lookup_keys = _with_match_keys(contexts, "ours", seeds).select("context", "key")
    item_index = materialize(_build_item_index(item_seeds, seeds), "benchmark-offers")
    groups = materialize(_group_items_by_key(item_index), "benchmark-groups")
    matches = (
        join_many_to_one(lookup_keys, groups, ["key"])
        .select("context", "places")
        .distinct()
    )
    if not name_items:
        return join_many_to_one(hits, matches, ["context"], "semi").select(
            "doc_id", "place"
        )
    items = (
        matches.join(_get_group_members(item_index, groups), "places")
        .groupBy("context", "item_id", "item_place")
        .agg(*named(class_ids="collect_set(class_id)"))
    )
    return (
        hits.select("doc_id", "place", "context").join(items, "context").drop("context")
    )


def _with_match_keys(
    df: DataFrame, context_column: str, seeds: SpacedSeeds
) -> DataFrame:
    """Explode to one row per match pattern (`way`), with a digest of its words as `key`."""
    patterns = (
        f"explode(array({', '.join(f'{bits}L' for bits in seeds.agreements)})) AS way"
    )
    positions = range(seeds.window + seeds.margin)
    masked_tokens = (
        f"IF(bit_get(way, {i}) = 1, {context_column}[{i}], 0L)" for i in positions
    )
    return df.selectExpr("*", patterns).selectExpr(
        "*", f"xxhash64(seed, {', '.join(masked_tokens)}) AS key"
    )


def _build_item_index(item_seeds: DataFrame, seeds: SpacedSeeds) -> DataFrame:
    """Build an inverted index from each valid match `key` to `item_id` and `item_place`."""
    positions = range(seeds.window + seeds.margin)
    padding_mask = " + ".join(f"nvl2(theirs[{i}], 0L, {1 << i}L)" for i in positions)
    return (
        _with_match_keys(item_seeds, "theirs", seeds)
        .filter(f"bit_count(way) = needed AND (way & ({padding_mask})) = 0")
        .select("key", "item_id", "item_place")
        .distinct()
    )


def _group_items_by_key(item_index: DataFrame) -> DataFrame:
    """Return each `key` with a digest of its item positions (`places`) and `class_id`, if any."""
    digests = named(
        places="bit_xor(xxhash64(item_id, item_place))",
        class_id=f"IF({_HAS_MULTIPLE_ITEMS}, bit_xor(DISTINCT xxhash64(item_id)), NULL)",
    )
    return item_index.groupBy("key").agg(*digests)


def _get_group_members(item_index: DataFrame, groups: DataFrame) -> DataFrame:
    """Return each `item_id` and `item_place` once per `places` digest, even if keys share it."""
    representative_keys = groups.groupBy("places", "class_id").agg(
        *named(key="min(key)")
    )
    return join_many_to_one(item_index, representative_keys, ["key"]).drop("key")


def _filter_verified_hits(hits: DataFrame, seeds: SpacedSeeds) -> DataFrame:
    """Keep hits with a window in which `ours` and `theirs` match on at least `needed` words."""
    match_mask = " + ".join(
        f"IF(ours[{i}] = theirs[{i}], {1 << i}L, 0L)"
        for i in range(seeds.window + seeds.margin)
    )
    window_mask = (1 << seeds.window) - 1
    has_enough_matches = " OR ".join(
        f"bit_count(agreeing & {window_mask << offset}L) >= needed"
        for offset in range(seeds.margin + 1)
    )
    return with_columns_computed_once(hits, agreeing=match_mask).filter(
        has_enough_matches
    )
