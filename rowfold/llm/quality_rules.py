"""Quality rules with adaptive thresholds per language and source.

Typical word length differs between German prose and English chat, so no fixed cutoff suits both.
Instead, each signal is summarised in a KLL quantile sketch per language and source, and a document
is rejected if it lies far outside its group's quartiles (Tukey's outer fences). Unlike a percentile
cutoff, a fence rejects nothing from a clean group. Sketches are mergeable, so a group that is too
small falls back to language-level or corpus-level thresholds without another pass.

Texts are read once and only their counts are shuffled. No Python UDFs are used.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame

from rowfold.functions.sql import all_matching_labels, let, named, quoted, struct_of
from rowfold.llm.expressions import WORD_PATTERN, index_range, split_words
from rowfold.operators.keyed import join_many_to_one
from rowfold.workspace import materialize

_POSITION_BITS = 31


@dataclass(frozen=True)
class Signal:
    """A document quality metric, defined in SQL over the columns of `compute_text_stats`.

    Attributes:
        least_spread: Lower bound on the interquartile range, for example for groups where nearly
            every value is 0.
        two_sided: Whether low values also count as outliers.
    """

    name: str
    value: str
    least_spread: float
    two_sided: bool = False


SIGNALS = (
    Signal("word_length", "word_chars / n_words", 0.5, two_sided=True),
    Signal("symbols", "n_symbols / n_words", 0.03),
    Signal("duplicate_lines", "n_dup_lines / n_lines", 0.15),
    Signal("repeated_words", "n_repeat_words / n_words", 0.12),
)


@dataclass(frozen=True)
class QualityRules:
    """Rules for filtering documents by quality.

    Attributes:
        base_failure: SQL predicate that rejects a document regardless of its group. Matching
            documents are excluded when computing thresholds.
        reach: Distance from the quartiles to the fences, as a multiple of the interquartile range.
        least_group: Minimum number of documents for a group to get its own thresholds.
        sketch_size: The KLL parameter k. Quartiles are exact for up to k documents. Above that,
            the rank error is about 0.1% and varies between runs.
    """

    signals: Sequence[Signal] = SIGNALS
    base_failure: str = "n_words < 50 OR 100 * n_repeat_words > 50 * n_words"
    reach: float = 3.0
    least_group: int = 100
    sketch_size: int = 2048

    def judge(self, docs: DataFrame) -> DataFrame:
        """Evaluate the rules for each row of `docs` (`doc_id`, `text`, `lang`, `source`).

        Returns `doc_id`, the counts from `compute_text_stats`, `base_failed`, `kept`, the signals
        that are `outside` their fences, and the fences' `scope`: `source`, `lang` or `corpus`.

        A null language or source forms its own group, and fences are inclusive. Null and empty
        texts have no words. Duplicate rows are each counted and returned, and null ids are
        preserved. Empty input produces empty output.
        """
        keyed_docs = docs.selectExpr("doc_id", "text", "struct(lang, source) AS grp")
        stats = compute_text_stats(keyed_docs).select(
            "*", *named(base_failed=self.base_failure)
        )
        stats = materialize(stats, "text-counts")
        thresholds = materialize(self._thresholds(stats), "quality-thresholds")
        outlier_signals = all_matching_labels(
            {
                signal.name: f"NOT {_signal_expr(signal)} BETWEEN"
                f" fences.{signal.name}.low AND fences.{signal.name}.high"
                for signal in self.signals
            }
        )
        return join_many_to_one(stats, thresholds, ["grp"], "left").select(
            *stats.drop("grp").columns,
            *named(
                kept=f"NOT base_failed AND {outlier_signals} = ''",
                outside=outlier_signals,
            ),
            "fences.scope",
        )

    def _thresholds(self, stats: DataFrame) -> DataFrame:
        """Compute each group's `fences` from the narrowest scope that has enough documents."""
        size = self.sketch_size
        names = [signal.name for signal in self.signals]
        sketches = {
            s.name: f"kll_sketch_agg_double({_signal_expr(s)}, {size})"
            for s in self.signals
        }
        groups = stats.filter("NOT base_failed AND n_words > 0").groupBy("grp")
        groups = groups.agg(*named(n="count(*)", **sketches))
        groups = materialize(groups, "quality-sketches").selectExpr(
            "*", "struct(grp.lang) AS lang"
        )

        merge_exprs = named(
            n="sum(n)", **{n: f"kll_merge_agg_double({n}, {size})" for n in names}
        )
        languages = groups.groupBy("lang").agg(*merge_exprs)
        corpus = (
            languages.agg(*merge_exprs)
            .filter("n > 0")
            .selectExpr(self._fences("corpus"))
            .scalar()
        )

        def fences_if_enough_docs(scope: str) -> str:
            return f"IF(n >= {self.least_group}, {self._fences(scope)}, NULL) AS of_{scope}"

        scopes = join_many_to_one(
            groups.selectExpr("grp", "lang", fences_if_enough_docs("source")),
            languages.selectExpr("lang", fences_if_enough_docs("lang")),
            ["lang"],
        )
        return scopes.withColumn("of_corpus", corpus).selectExpr(
            "grp", "coalesce(of_source, of_lang, of_corpus) AS fences"
        )

    def _fences(self, scope: str) -> str:
        def build_bounds(signal: Signal) -> str:
            q1, q3 = (
                f"kll_sketch_get_quantile_double({signal.name}, {rank}D)"
                for rank in (0.25, 0.75)
            )
            margin = f"{self.reach}D * greatest({q3} - {q1}, {signal.least_spread}D)"
            low = f"{q1} - {margin}" if signal.two_sided else "double('-inf')"
            return struct_of(low=low, high=f"{q3} + {margin}")

        return struct_of(
            scope=quoted(scope), **{s.name: build_bounds(s) for s in self.signals}
        )


def _signal_expr(signal: Signal) -> str:
    return f"IF(n_words > 0, double({signal.value}), NULL)"


def compute_text_stats(docs: DataFrame) -> DataFrame:
    """Replace the `text` column with exact counts computed over the full text.

    - `n_words` and `word_chars`: words and their total length in code points
    - `n_symbols`: occurrences of the characters `#*$%&|<>`
    - `n_lines` and `n_dup_lines`: lines containing a word, and those that duplicate an earlier one
    - `n_repeat_words`: words covered by a trigram that occurs more than once in the text
    """
    count_exprs = dict(
        n_words="bigint(size(words))",
        word_chars="bigint(length(array_join(words, '')))",
        n_symbols="bigint(regexp_count(nvl(text, ''), '[#*$%&|<>]'))",
        n_dup_lines="bigint(size(lines) - size(array_distinct(lines)))",
        n_repeat_words=f"bigint({_repeated_word_count()})",
        n_lines="bigint(size(lines))",
    )
    lines = rf"filter(split(nvl(text, ''), '\n'), line -> line RLIKE {WORD_PATTERN})"
    stats_expr = let(
        "words", split_words("text"), let("lines", lines, struct_of(**count_exprs))
    )
    return (
        docs.drop(*count_exprs)
        .selectExpr("*", f"inline(array({stats_expr}))")
        .drop("text")
    )


def _repeated_word_count() -> str:
    """Build SQL that counts the `words` covered by a repeated trigram.

    Sorting makes equal trigrams adjacent. The first pass sorts integers that pack a trigram's hash
    into the high bits and its position into the low bits. The second sorts the actual words, only
    for the few trigrams whose hash is not unique.
    """

    def find_duplicates(elements: str, key_template: str) -> str:
        key, prev_key, next_key = map(
            key_template.format, ("x", "get(sorted, i - 1)", "get(sorted, i + 1)")
        )
        duplicates = (
            f"filter(sorted, (x, i) -> {key} = {prev_key} OR {key} = {next_key})"
        )
        return let("sorted", f"sort_array({elements})", duplicates)

    trigram = "words[p], words[p + 1], words[p + 2]"
    packed = f"shiftleft(xxhash64({trigram}), {_POSITION_BITS}) | p"
    hashes = f"transform({index_range('size(words) - 2')}, p -> {packed})"
    candidates = find_duplicates(hashes, f"shiftright({{}}, {_POSITION_BITS})")
    positions = f"transform({candidates}, x -> int(x & {(1 << _POSITION_BITS) - 1}))"
    trigrams = f"transform({positions}, p -> struct(concat_ws(' ', {trigram}) AS run, p AS place))"
    covered_positions = f"transform({find_duplicates(trigrams, '{}.run')}, x -> sequence(x.place, x.place + 2))"
    return f"size(array_distinct(flatten({covered_positions})))"
