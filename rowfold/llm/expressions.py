"""SQL expression builders for strings and arrays. All are subquadratic in the input length."""

from rowfold.functions.sql import let, quoted, struct_of

# A word is a sequence of characters other than ASCII whitespace.
WORD_PATTERN = quoted(r"[^\x20\x09-\x0D]+")


def split_words(text: str) -> str:
    """Split a text into words. Null yields an empty array."""
    return f"regexp_extract_all(nvl({text}, ''), {WORD_PATTERN}, 0)"


def index_range(count: str) -> str:
    """Return the integers from 0 to `count` - 1, or an empty array if `count` is not positive."""
    return f"IF({count} > 0, sequence(0, {count} - 1), array())"


def _prefix_scan(values: str, op_template: str) -> str:
    """Compute an inclusive prefix scan by doubling the stride (Hillis and Steele, 1986).

    This avoids appending one element at a time, which would copy the array on every append.
    """
    previous = "nvl(get(scanned, place - shiftleft(1, doubling)), 0)"
    step = f"transform(scanned, (own, place) -> {op_template.format('own', previous)})"
    levels = "sequence(0, int(log2(greatest(size(inputs), 1))))"
    return let(
        "inputs", values, f"aggregate({levels}, inputs, (scanned, doubling) -> {step})"
    )


def running_sum(values: str) -> str:
    """Return the cumulative sum of an array of integers."""
    return _prefix_scan(values, "{} + {}")


def running_max(values: str) -> str:
    """Return the cumulative maximum of an array of non-negative integers."""
    return _prefix_scan(values, "greatest({}, {})")


def regex_match_spans(text: str, regex: str, group: int = 0) -> str:
    """Return the `start`, `end` and group `value` of each leftmost non-overlapping match.

    The regex must not match the empty string. Offsets are in code points, computed from the
    cumulative lengths of the matches and the gaps between them. A text with no match is scanned
    only once.
    """
    pattern = quoted(regex)
    lengths = "transform(found, (hit, i) -> length(gaps[i]) + length(hit))"
    ends = running_sum(let("gaps", f"split({text}, {pattern}, -1)", lengths))
    captured = f"regexp_extract_all({text}, {pattern}, {group})" if group else "found"
    match = struct_of(
        start="ends[i] - length(found[i])", end="ends[i]", value="captured"
    )
    spans = let("ends", ends, f"transform({captured}, (captured, i) -> {match})")
    all_matches = f"regexp_extract_all({text}, {pattern}, 0)"
    return let("found", all_matches, f"IF(size(found) = 0, array(), {spans})")
