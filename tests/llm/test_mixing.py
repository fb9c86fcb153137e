"""Test source mixing against a reference that uses exact fractions and sort-based selection."""

import random
from collections import Counter
from fractions import Fraction
from itertools import cycle

import pytest

from rowfold.llm import queries
from rowfold.llm.mixing import assign_cyclic_weights, plan_mix
from tests.llm.texts import make_df, with_conflicting_columns, split_words
from tests.results import collect_by_key, collect_rows, table

DOCS_SCHEMA = "doc_id bigint, text string, source string"


def compute_exact_targets(sizes, budget):
    sources = sorted(sizes, key=lambda source: (source is None, source))
    weights, targets = dict(zip(sources, cycle((5, 2, 1)))), {}
    while weights:
        remaining = Fraction(budget) * sum(sizes.values()) - sum(targets.values())
        shares = {
            s: remaining * weight / sum(weights.values())
            for s, weight in weights.items()
        }
        allocated = {
            s: 2 * sizes[s] for s in shares if shares[s] > 2 * sizes[s]
        } or shares
        targets |= allocated
        weights = {s: weight for s, weight in weights.items() if s not in allocated}
    return targets


def test_histogram_selection_matches_sorting_and_is_monotonic_in_budget(spark):
    rng = random.Random(1)
    budgets = (0.25, 0.5, 1.5, 3.0)
    sources = ["hot"] * 12 + ["B", "a", "\uffff", "😀", "", None]
    rows = [(n, "w " * rng.randint(1, 30), rng.choice(sources)) for n in range(15_000)]
    docs_df = make_df(spark, rows, DOCS_SCHEMA)
    mix = plan_mix(docs_df, assign_cyclic_weights(docs_df, (5, 2, 1)), budgets)
    report = {(row["doc_id"], row["budget"]): row for row in collect_rows(mix.report())}

    sizes = Counter()
    for _, text, source in rows:
        sizes[source] += len(split_words(text))
    sorted_rows = [
        rows[row["doc_id"]] for row in collect_rows(mix.sized.orderBy("draw"))
    ]
    for budget in budgets:
        targets, copies = compute_exact_targets(sizes, budget), Counter()
        remaining = {source: float(target) for source, target in targets.items()}
        for doc_id, text, source in sorted_rows * 2:
            copies[doc_id] += 2 * remaining[source] >= len(text) // 2
            remaining[source] -= len(text) // 2
        assert [report[n, budget]["copies"] for n in copies] == list(copies.values())
        actual_targets = {
            row["source"]: row["target"]
            for key, row in report.items()
            if key[1] == budget
        }
        assert actual_targets == pytest.approx(
            {source: float(t) for source, t in targets.items()}
        )
    for doc_id, *_ in rows:
        copy_counts = [report[doc_id, budget]["copies"] for budget in budgets]
        assert copy_counts == sorted(copy_counts)


def test_report_and_mixed_corpus_handle_edge_case_rows(spark):
    rows = [
        *[(1, "a b", "twice")] * 2,
        (None, "w " * 200_000, None),
        (2, None, "wordless"),
        (3, "", "wordless"),
        (4, "a b c", "unweighted"),
    ]
    docs_df = with_conflicting_columns(
        make_df(spark, rows, DOCS_SCHEMA), "size draw origin copies doc epoch weight"
    )
    weights = [
        ("twice", 1.0),
        ("twice", None),
        (None, 1.0),
        ("wordless", 1.0),
        ("absent", 9.0),
    ]
    mix = plan_mix(docs_df, make_df(spark, weights, "source string, weight double"))
    allocations = {
        row["doc_id"]: (row["target"], row["taken"])
        for row in collect_rows(mix.report())
    }
    assert allocations == {
        1: (8, 4),
        None: (199_999, 200_000),
        2: (0, 0),
        3: (0, 0),
        4: (0, 0),
    }
    mixed_df = mix.take(docs_df, 1.0)
    assert sorted(mixed_df.columns) == sorted(docs_df.columns)
    assert Counter(
        (r["doc_id"], r["epoch"], r["size"]) for r in collect_rows(mixed_df)
    ) == {
        (1, 1, "clash"): 2,
        (1, 2, "clash"): 2,
        (None, 1, "clash"): 1,
    }


def test_empty_input_produces_empty_report(spark):
    assert queries.plan_source_mix(make_df(spark, [], DOCS_SCHEMA)).report().isEmpty()


def test_query_is_deterministic_and_within_half_a_document_of_targets(spark, generated):
    results = collect_by_key(queries.source_mix(spark, generated), "doc_id")
    sizes = Counter()
    sampled_sizes = Counter()
    max_doc_sizes = Counter()
    for doc in table(generated, "documents"):
        row = results[doc["doc_id"]]
        source = doc["source"]
        assert (
            row["size"] == len(split_words(doc["text"]))
            and row["taken"] <= 2 * row["size"]
        )
        sizes[source] += row["size"]
        sampled_sizes[source] += row["taken"]
        max_doc_sizes[source] = max(max_doc_sizes[source], row["size"])
    targets = compute_exact_targets(sizes, 1.5)
    for row in results.values():
        source = row["source"]
        assert (row["source_size"], row["target"]) == (
            sizes[source],
            float(targets[source]),
        )
        assert abs(sampled_sizes[source] - targets[source]) <= max_doc_sizes[source] / 2
    assert collect_by_key(queries.source_mix(spark, generated), "doc_id") == results
