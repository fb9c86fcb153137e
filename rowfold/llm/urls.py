"""Allow or block pages by URL, using manual rules first and learned path templates as a fallback.

The paths of each host form a prefix tree, which is generalised top-down, one level at a time:

1. Numbers and IDs are replaced with placeholders, and low-support segments with the wildcard `*`.
2. Sibling branches with the same dominant label (bad, good or unlabelled) are pooled. Branches that
   a G-test cannot distinguish from the rest of their pool are merged, along with their subtrees.

Each path maps to a template such as `/{de..fr}/tag/*`. A template is blocked if nearly all of its
labelled pages are bad, after smoothing towards the host's fraction of known bad pages.

The tree is built from counts per host and path shape, pre-aggregated before the shuffle, so the
cost of a heavily skewed host depends only on its distinct shapes. No Python UDFs are used.
"""

import string
from collections.abc import Sequence
from dataclasses import dataclass
from itertools import cycle
from typing import Literal

from pyspark.sql import Column, DataFrame

from rowfold.functions.sql import first_matching_label, named, quoted, struct_of
from rowfold.operators.frames import union_by_name
from rowfold.operators.keyed import join_many_to_one
from rowfold.workspace import materialize

_LABELS = ("bad", "good", "unlabelled")
_PAGE_COUNT = f"({' + '.join(_LABELS)})"
_DOMINANT_LABEL = first_matching_label(
    {label: f"{label} = greatest({', '.join(_LABELS)})" for label in _LABELS}
)

# Hashes and UUIDs.
_ID_PATTERN = "(?i)[0-9a-f]{16,}|[0-9a-f]{8}(?:-[0-9a-f]{4}){3}-[0-9a-f]{12}"


@dataclass(frozen=True)
class UrlRule:
    """An allow or block rule for the prefix `path` on a lowercase `host` and its subdomains."""

    verdict: Literal["allow", "block"]
    host: str
    path: str


@dataclass(frozen=True)
class TemplateTree:
    """Learns and scores URL path templates.

    Attributes:
        least_support: Minimum page count under one parent; rarer segments become wildcards.
        critical_g: G-test critical value; 5.99 is the 5% level at 2 degrees of freedom.
        depth: Maximum path depth, or None for no limit. Deeper segments collapse to `**`.
        smoothing: Weight of the host's prior, as a pseudo-count of labelled pages.
        reject_at: Smoothed fraction of bad pages at or above which a template is blocked.
    """

    least_support: int = 5
    critical_g: float = 5.99
    depth: int | None = None
    smoothing: float = 4.0
    reject_at: float = 0.8

    def templates(self, pages: DataFrame) -> DataFrame:
        """Return the `template` and its `purity` for each `host` and path `shape` in `pages`.

        A page's `is_bad` is true, false, or null if it is unlabelled.
        """
        label_counts = named(
            bad="count_if(is_bad)",
            good="count_if(NOT is_bad)",
            unlabelled="count_if(is_bad IS NULL)",
        )
        depth = "size(shape)" if self.depth is None else self.depth
        shapes = pages.groupBy("host", "shape").agg(*label_counts)
        shapes = shapes.selectExpr(
            "*", "'' AS template", f"slice(shape, 1, {depth}) AS unread"
        )
        shapes = materialize(shapes, "path-shapes")
        finished = []
        for step in cycle([self._descend, self._skip_to_fork]):
            finished.append(shapes.filter("size(unread) = 0"))
            shapes = shapes.filter("size(unread) > 0")
            if shapes.isEmpty():
                break
            shapes = materialize(step(shapes), "path-shapes")
        suffix_expr = f"CASE WHEN size(shape) > {depth} THEN '/**' WHEN size(shape) = 0 THEN '/' END"
        shapes = union_by_name(finished).selectExpr(
            "host",
            "shape",
            *_LABELS,
            f"concat_ws('', template, {suffix_expr}) AS template",
        )
        scored = join_many_to_one(shapes, self._purities(shapes), ["host", "template"])
        return scored.select("host", "shape", "template", "purity")

    def _skip_to_fork(self, shapes: DataFrame) -> DataFrame:
        """Extend each template through all single-branch levels in one step.

        These levels are the longest common prefix of its paths' `unread` segments. If there are too
        few pages for any segment to reach minimum support, all remaining segments become wildcards.
        """
        parent_keys = ["host", "template"]
        subtree_stats = shapes.groupBy(*parent_keys).agg(
            *named(
                few=f"sum{_PAGE_COUNT} < {self.least_support}",
                low="min(unread)",
                high="max(unread)",
            )
        )
        matches_expr = "array_append(zip_with(low, high, (a, b) -> a <=> b), false)"
        subtree_stats = subtree_stats.selectExpr(
            *parent_keys,
            "few",
            f"int(array_position({matches_expr}, false)) - 1 AS same",
        )
        nodes_expr = "IF(few, array_repeat('*', size(unread)), slice(unread, 1, same))"
        updated_cols = named(
            template=f"concat_ws('/', template, {nodes_expr})",
            unread="IF(few, array(), slice(unread, same + 1, size(unread)))",
        )
        return join_many_to_one(shapes, subtree_stats, parent_keys).select(
            "host", "shape", *_LABELS, *updated_cols
        )

    def _descend(self, shapes: DataFrame) -> DataFrame:
        """Extend each template by the branch that the first `unread` segment belongs to."""
        parent_keys = ["host", "template"]
        with_segment = shapes.selectExpr("*", "unread[0] AS segment")
        segments = with_segment.groupBy(*parent_keys, "segment").agg(*_label_sums())
        segments = segments.selectExpr(
            "*", f"IF({_PAGE_COUNT} < {self.least_support}, '*', segment) AS branch"
        )
        branches = (
            segments.groupBy(*parent_keys, "branch")
            .agg(*_label_sums())
            .select("*", *named(lean=_DOMINANT_LABEL))
        )
        pools = branches.groupBy(*parent_keys, "lean").agg(
            *_label_sums("pool_"), *named(lowest="min(branch)", highest="max(branch)")
        )
        keep_separate = f"lowest = highest OR {_g_statistic()} > {self.critical_g}"
        merged_name = "'{' || lowest || '..' || highest || '}'"
        merged = join_many_to_one(branches, pools, [*parent_keys, "lean"]).selectExpr(
            *parent_keys,
            "branch",
            f"IF({keep_separate}, branch, {merged_name}) AS node",
        )
        nodes = join_many_to_one(
            segments.drop(*_LABELS), merged, [*parent_keys, "branch"]
        )
        updated_cols = named(
            template="concat_ws('/', template, node)",
            unread="slice(unread, 2, size(unread))",
        )
        return join_many_to_one(with_segment, nodes, [*parent_keys, "segment"]).select(
            "host", "shape", *_LABELS, *updated_cols
        )

    def _purities(self, shapes: DataFrame) -> DataFrame:
        templates = shapes.groupBy("host", "template").agg(*_label_sums())
        priors = shapes.groupBy("host").agg(
            *named(prior=f"(sum(bad) + 1) / (sum{_PAGE_COUNT} + 2)")
        )
        purity_expr = f"try_divide(bad + {self.smoothing}D * prior, bad + good + {self.smoothing}D)"
        return join_many_to_one(templates, priors, ["host"]).select(
            "host", "template", *named(purity=purity_expr)
        )


def classify_urls(
    pages: DataFrame,
    rules: Sequence[UrlRule],
    labels: DataFrame | None = None,
    tree: TemplateTree = TemplateTree(),
) -> DataFrame:
    """Classify each row of `pages` (`page_id`, `url`) as allowed or blocked.

    Returns `page_id`, `host`, `path`, `rule`, `verdict`, `template` and `purity`. The longest
    matching rule applies; ties go to the longer host, then to `block`. If none matches, `rule` is
    null and the verdict comes from the template. Templates are learned from `labels` (`page_id`,
    `is_bad`) and from rule verdicts on unlabelled pages. Conflicting labels resolve to bad.

    A null URL, or one without `://`, has an empty host and path. Duplicate rows are each counted
    and returned, null IDs are kept, and empty input produces empty output.
    """
    lowercase_args = f"'{string.ascii_uppercase}', '{string.ascii_lowercase}'"
    url_parts = pages.selectExpr(
        "page_id",
        f"translate(regexp_extract(nvl(url, ''), '://([^/?#]*)'), {lowercase_args}) AS host",
        "regexp_extract(nvl(url, ''), '://[^/?#]*([^?#]*)') AS path",
    )
    normalized_path = f"regexp_replace(regexp_replace(path, {quoted(_ID_PATTERN)}, '{{id}}'), '[0-9]+', '{{n}}')"
    with_rules = url_parts.selectExpr(
        "*",
        f"regexp_extract_all({normalized_path}, '[^/]+', 0) AS shape",
        f"{_longest_matching_rule(rules)} AS fit",
    )
    with_rules = materialize(with_rules, "urls")

    if labels is None:
        examples = with_rules.selectExpr("*", "boolean(NULL) AS is_bad")
    else:
        page_labels = labels.groupBy("page_id").agg(*named(is_bad="bool_or(is_bad)"))
        examples = join_many_to_one(with_rules, page_labels, ["page_id"], "left")
    examples = examples.selectExpr(
        "host", "shape", "nvl(is_bad, fit.verdict = 'block') AS is_bad"
    )

    template_verdict = f"IF(purity >= {tree.reject_at}D, 'block', 'allow')"
    return join_many_to_one(
        with_rules, tree.templates(examples), ["host", "shape"]
    ).selectExpr(
        "page_id",
        "host",
        "path",
        "fit.rule",
        f"nvl(fit.verdict, {template_verdict}) AS verdict",
        "template",
        "purity",
    )


def _longest_matching_rule(rules: Sequence[UrlRule]) -> str:
    """Build SQL for the `rule` and `verdict` of the longest match on `host` and `path`, or null."""
    if not rules:
        return "CAST(NULL AS STRUCT<rule: STRING, verdict: STRING>)"

    def precedence(rule: UrlRule) -> tuple[int, int, bool]:
        return len(rule.host + rule.path), len(rule.host), rule.verdict == "block"

    rule_structs = ", ".join(
        struct_of(
            rule=quoted(rule.host + rule.path),
            verdict=quoted(rule.verdict),
            domain=quoted(f".{rule.host}"),
            prefix=quoted(rule.path),
        )
        for rule in sorted(rules, key=precedence, reverse=True)
    )
    match_condition = "endswith('.' || host, r.domain) AND startswith(path, r.prefix)"
    return f"get(filter(array({rule_structs}), r -> {match_condition}), 0)"


def _label_sums(prefix: str = "") -> list[Column]:
    return named(**{prefix + label: f"sum({label})" for label in _LABELS})


def _g_statistic() -> str:
    """Build SQL for the G statistic of a branch's label counts against the rest of its pool."""

    def log_likelihood(counts: Sequence[str]) -> str:
        total = " + ".join(counts)
        return " + ".join(f"IF({n} > 0, {n} * ln({n} / ({total})), 0)" for n in counts)

    other_counts = [f"(pool_{label} - {label})" for label in _LABELS]
    pool_counts = [f"pool_{label}" for label in _LABELS]
    return f"2 * ({log_likelihood(_LABELS)} + {log_likelihood(other_counts)} - ({log_likelihood(pool_counts)}))"
