"""Detect and redact credentials using known patterns and entropy.

Every long contiguous token is a candidate. Unless it matches the allow-list, it is scanned with a
sliding window once per character class, and windows with high Shannon entropy are flagged as
secrets. With c as the count of each symbol in a window of w characters, the entropy is
log2(w) - sum(c * log2(c)) / w. Each step changes only two counts, so the sum is updated
incrementally.

The scan is a single SQL projection, with no shuffle and no Python UDFs.
"""

import math
import string
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rowfold.functions.sql import let, quoted, struct_of
from rowfold.llm.expressions import regex_match_spans, running_max
from rowfold.operators.frames import with_columns_computed_once

# Entropy sums are fixed-point integers at this scale, so incremental updates accumulate no error.
_ENTROPY_SCALE = 1 << 24


@dataclass(frozen=True)
class SecretPattern:
    """A known secret format. A match counts if its `group` has at least `shortest` characters."""

    kind: str
    regex: str
    group: int = 0
    shortest: int = 1


@dataclass(frozen=True)
class CharacterClass:
    """An alphabet and the minimum entropy, in bits per character, at which a window is flagged."""

    kind: str
    alphabet: str
    bits: float


SECRET_PATTERNS = (
    SecretPattern(
        "assign",
        r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?"""
        r"([A-Za-z0-9+/_.=-]+)",
        group=2,
        shortest=12,
    ),
    SecretPattern("access", "AKIA[A-Z0-9]{14,}"),
    SecretPattern("hex", "[0-9a-f]{16,}"),
)

# About 90% of random 20-character windows reach these thresholds.
CHARACTER_CLASSES = (
    CharacterClass("entropy_hex", string.hexdigits, 3.0),
    CharacterClass("entropy_base32", string.ascii_uppercase + string.digits, 3.5),
    CharacterClass(
        "entropy_base64", string.ascii_letters + string.digits + "+/_-", 3.8
    ),
)

ALLOW_LIST = (
    # Names, paths and numbers: no letter follows a digit, and every inner capital starts a word.
    "^(?!.*(?:[0-9][A-Za-z]|[a-z][A-Z](?![a-z]{2})))",
    # UUIDs, published checksums, placeholders and sequential letters or digits.
    "(?i)^[0-9a-f]{8}(-[0-9a-f]{4}){3}-[0-9a-f]{12}$",
    "^(md5|sha1|sha256|sha384|sha512)-",
    "(?i)example|placeholder|changeme|abcdefghij|0123456789",
)


@dataclass(frozen=True)
class SecretScanner:
    """Scans text for secrets using regex patterns and entropy thresholds.

    Attributes:
        patterns: Known secret formats. Their matches are always reported.
        classes: Character classes for which window entropy is computed.
        allow_list: Regexes that exempt a matching candidate from the entropy check.
        window: Window size in characters, which is also the minimum candidate length.
    """

    patterns: Sequence[SecretPattern] = SECRET_PATTERNS
    classes: Sequence[CharacterClass] = CHARACTER_CLASSES
    allow_list: Sequence[str] = ALLOW_LIST
    window: int = 20

    def __post_init__(self) -> None:
        if not 0 < self.window < 256:
            raise ValueError("the window must have 1 to 255 characters")

    def find(self, docs: DataFrame) -> DataFrame:
        """Return each row's `doc_id` and `secrets`, an array of (`kind`, `start`, `end`) structs.

        Positions are zero-based code point offsets, end exclusive. Spans of different kinds may
        overlap. They are sorted by start, then by kind in the order of `patterns` and `classes`. An
        entropy span runs from a candidate's first high-entropy window to its last.

        A null or empty text has no secrets. Each row is scanned independently and in full, so null
        and duplicate ids are preserved. Empty input produces empty output.
        """
        return with_columns_computed_once(
            docs.select("doc_id", "text"), secrets=self._spans()
        ).drop("text")

    def redact(self, docs: DataFrame, marker: str = "[SECRET]") -> DataFrame:
        """Replace each group of overlapping secrets in `text` with `marker`.

        All rows and columns are preserved. Null texts and texts without secrets are unchanged.
        """
        redacted = f"IF(size(spans) = 0, text, {_redact_spans(marker)})"
        return docs.withColumn("text", F.expr(let("spans", self._spans(), redacted)))

    def _spans(self) -> str:
        kinds = [quoted(rule.kind) for rule in (*self.patterns, *self.classes)]
        span_exprs = [
            _pattern_spans(pattern, rank) for rank, pattern in enumerate(self.patterns)
        ]
        if self.classes:
            span_exprs.append(self._entropy_spans())
        span = struct_of(
            kind=f"array({', '.join(kinds)})[s.rank]", start="s.start", end="s.end"
        )
        return f"transform(sort_array(concat({', '.join(span_exprs)})), s -> {span})"

    def _entropy_spans(self) -> str:
        symbols = sorted(
            {symbol for char_class in self.classes for symbol in char_class.alphabet}
        )
        token_char = (
            "[" + "".join(rf"\x{{{ord(symbol):x}}}" for symbol in symbols) + "]"
        )
        candidates = regex_match_spans(
            "nvl(text, '')", f"(?<!{token_char}){token_char}{{{self.window},}}"
        )
        is_allowed = " OR ".join(
            f"candidate.value RLIKE {quoted(rule)}" for rule in self.allow_list
        )
        filtered_candidates = (
            f"filter({candidates}, candidate -> NOT ({is_allowed or 'false'}))"
        )
        class_spans = ", ".join(
            _high_entropy_span(char_class, self.window, rank)
            for rank, char_class in enumerate(self.classes, start=len(self.patterns))
        )
        spans = f"flatten(transform({filtered_candidates}, candidate -> array({class_spans})))"
        return f"filter({spans}, s -> s.start IS NOT NULL)"


def _pattern_spans(pattern: SecretPattern, rank: int) -> str:
    matches = regex_match_spans("nvl(text, '')", pattern.regex, pattern.group)
    span = struct_of(start="m.start", rank=str(rank), end="m.end")
    return f"transform(filter({matches}, m -> length(m.value) >= {pattern.shortest}), m -> {span})"


def _high_entropy_span(char_class: CharacterClass, window_size: int, rank: int) -> str:
    """Build SQL for the span from the first to the last high-entropy window of `candidate`.

    The bounds are null if no window qualifies. Symbol 0 represents any character outside the class.
    The window is initially filled with it and qualifies only while it contains none. Symbol counts
    are stored as the code points of a string because, unlike with an array, SQL can replace one
    element without evaluating all the others.
    """
    weights = [
        round(count * math.log2(count or 1) * _ENTROPY_SCALE)
        for count in range(window_size + 1)
    ]
    deltas = f"array({', '.join(f'{weights[c + 1] - weights[c]}L' for c in range(window_size))})"
    max_weight = math.floor(
        (math.log2(window_size) - char_class.bits) * window_size * _ENTROPY_SCALE
    )

    symbols = f"transform(split(candidate.value, ''), c -> instr({quoted(char_class.alphabet)}, c))"
    step = struct_of(
        entering="symbol",
        leaving=f"nvl(get(symbols, i - {window_size}), 0)",
        end="candidate.start + i + 1",
    )
    steps = let("symbols", symbols, f"transform(symbols, (symbol, i) -> {step})")

    entering_count = "ascii(substr(was.counts, move.entering + 1, 1))"
    leaving_count = "ascii(substr(was.counts, move.leaving + 1, 1))"
    incremented_counts = (
        f"overlay(was.counts, chr({entering_count} + 1), move.entering + 1)"
    )
    updated_window = struct_of(
        counts=f"overlay({incremented_counts}, chr({leaving_count} - 1), move.leaving + 1)",
        weight=f"was.weight + {deltas}[{entering_count}] - {deltas}[{leaving_count} - 1]",
    )
    unchanged_window = struct_of(counts="was.counts", weight="was.weight")
    next_window = (
        f"IF(move.entering = move.leaving, {unchanged_window}, {updated_window})"
    )
    is_high_entropy = f"ascii(now.counts) = 0 AND now.weight <= {max_weight}L"
    next_state = struct_of(
        counts="now.counts",
        weight="now.weight",
        start=f"nvl(was.start, IF({is_high_entropy}, move.end - {window_size}, NULL))",
        end=f"IF({is_high_entropy}, move.end, was.end)",
    )
    initial_state = struct_of(
        counts=f"chr({window_size}) || repeat(chr(0), {len(char_class.alphabet)})",
        weight=f"{weights[window_size]}L",
        start="int(NULL)",
        end="int(NULL)",
    )
    span = struct_of(start="was.start", rank=str(rank), end="was.end")
    merge_expr = let("now", next_window, next_state)
    return f"aggregate({steps}, {initial_state}, (was, move) -> {merge_expr}, was -> {span})"


def _redact_spans(marker: str) -> str:
    """Build SQL that replaces the sorted, non-empty `spans` in `text` with the marker.

    Substrings are taken from a UTF-32 copy, which allows indexing by code point without scanning
    from the start. Each is prefixed with a byte order mark so that the decoder does not strip one
    that belongs to the text.
    """

    def slice_text(start: str, end: str) -> str:
        encoded_slice = f"substr(wide, 4 * {start} + 1, 4 * ({end} - {start}))"
        return f"decode(concat(X'0000FEFF', {encoded_slice}), 'UTF-32')"

    prev_end = "nvl(get(reach, i - 1), 0)"
    gap_and_marker = f"{slice_text(prev_end, 's.start')} || {quoted(marker)}"
    segments = (
        f"transform(spans, (s, i) -> IF(s.start < {prev_end}, '', {gap_and_marker}))"
    )
    redacted = f"array_join({segments}, '') || substr(text, element_at(reach, -1) + 1)"
    return let(
        "reach",
        running_max("spans.end"),
        let("wide", "encode(text, 'UTF-32')", redacted),
    )
