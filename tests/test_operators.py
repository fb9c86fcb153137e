"""Test the schema-agnostic operators against brute-force reference results."""

import random
from collections import Counter
from pathlib import Path

import pytest

from rowfold.operators import keyed
from rowfold.operators.bloom import BloomFilter
from rowfold.operators.clustering import fit_centroids
from rowfold.operators.components import connected_components
from rowfold.operators.digests import find_mismatched_ranges, table_digest
from rowfold.operators.running import OrderedGroups, RunningAggregate
from rowfold.operators.sketches import estimate_distinct_counts, find_frequent_values
from rowfold.queries import (
    changes,
    changes_sql,
    documents,
    documents_sql,
    reconciliation,
    reconciliation_sql,
)
from tests import edge_cases
from tests.results import assert_matches_sql, assert_same_rows, collect_rows
from tests.rows import at, change, make_df, order, write_data_folder


@pytest.mark.parametrize("group", [["g"], []])
def test_running_aggregates_span_blocks_and_levels(spark, tiny_blocks, group):
    rng = random.Random(1)
    rows = [
        {"g": rng.choice(["hot"] * 12 + [None, f"cold-{n % 9}"]), "p": n, "v": value}
        for n in rng.sample(range(-300, 300), 120)
        for value in [rng.choice([None, *range(-5, 9)])]
    ]
    df = make_df(spark, "g string, p bigint, v bigint", rows)
    groups = OrderedGroups.measure(df, group, ["p"])
    assert groups.span > 6

    def get_window_values(row, in_frame):
        group_rows = (
            r for r in rows if all(r[column] == row[column] for column in group)
        )
        return [
            r["v"]
            for r in group_rows
            if in_frame(r["p"] - row["p"]) and r["v"] is not None
        ]

    expected = [
        row
        | {
            "before": (
                sum(preceding)
                if (preceding := get_window_values(row, lambda d: d < 0))
                else None
            )
        }
        | {"after": min(get_window_values(row, lambda d: d > 0), default=None)}
        for row in rows
    ]
    result_df = groups.with_running(
        df,
        before=RunningAggregate("sum", "v"),
        after=RunningAggregate("min", "v", True),
    )
    assert_same_rows(collect_rows(result_df), expected)


@pytest.mark.parametrize(
    ("query", "sql"),
    [
        (changes.order_history, changes_sql.ORDER_HISTORY),
        (changes.change_feed_health, changes_sql.CHANGE_FEED_HEALTH),
        (documents.split_large_orders, documents_sql.SPLIT_LARGE_ORDERS),
        (reconciliation.item_mismatches, reconciliation_sql.ITEM_MISMATCHES),
    ],
    ids=lambda value: getattr(value, "__name__", "sql"),
)
def test_splitting_skewed_order_preserves_results(
    spark, tmp_path, tiny_blocks, query, sql
):
    rng = random.Random(2)
    tables = edge_cases.tables()
    hot_key_changes = [
        change(
            n, "update", order(10, order_status=status), at(minutes=n), at(hours=hour)
        )
        for n in range(20, 44)
        for status, hour in [(rng.choice("ab"), rng.randrange(9))]
    ]
    stale_document = edge_cases.STORED_DOCUMENTS[4] | {"document_id": 6}
    tables["order_changes"] = [*tables["order_changes"], *hot_key_changes]
    tables["stored_documents"] = [
        stale_document | {"items": stale_document["items"] * 30}
    ]
    folder = write_data_folder(tmp_path, **tables)
    assert_matches_sql(query(spark, folder), folder, sql)


def test_merge_upserts_deletes_and_is_idempotent(spark):
    target_df = make_df(
        spark, "k int, v string", [{"k": 1, "v": "a"}, {"k": 2, "v": "b"}, {"k": 3}]
    )
    edits = [
        {"k": 1, "v": None, "gone": False},
        {"k": 2, "gone": True},
        {"k": 4, "gone": False},
    ]
    edits = make_df(spark, "k int, v string, gone boolean", edits)
    merged_df = keyed.merge(target_df, edits, ["k"], "gone")
    assert_same_rows(collect_rows(merged_df), [{"k": k, "v": None} for k in (1, 3, 4)])
    assert_same_rows(
        collect_rows(keyed.merge(merged_df, edits, ["k"], "gone")),
        collect_rows(merged_df),
    )


def test_connected_components_of_long_chains_stars_and_cycles(spark):
    nodes = random.Random(3).sample(range(-500, 500), 140)
    chain = nodes[:80]
    star = nodes[80:130]
    cycle = nodes[130:]
    edges = [*zip(chain, chain[1:], strict=False), *((star[0], leaf) for leaf in star)]
    edges += zip(cycle, [*cycle[1:], cycle[0]], strict=True)
    edges_df = make_df(
        spark, "a bigint, b bigint", [{"a": a, "b": b} for a, b in edges * 2]
    )
    expected = [
        {"node": node, "component": min(component)}
        for component in (chain, star, cycle)
        for node in component
        if node != min(component)
    ]
    assert_same_rows(collect_rows(connected_components(edges_df)), expected)


def test_clustering_is_robust_to_low_weight_outliers(spark):
    point_exprs = "IF(id < 40, id / 2, id % 3 * 5D) AS x", "IF(id < 40, 12D, 0D) AS y"
    centroids = fit_centroids(
        spark.range(30_000).selectExpr(*point_exprs), ("x", "y"), most=3
    )
    assert [[round(value) for value in centroid] for centroid in centroids] == [
        [0, 0],
        [5, 0],
        [10, 0],
    ]
    identical_points_df = spark.range(5).selectExpr("1D AS x", "2D AS y")
    assert fit_centroids(identical_points_df, ("x", "y"), most=3) == [[1.0, 2.0]]


def test_bloom_filter_is_compact_and_has_no_false_negatives(spark, tmp_path):
    present_df = spark.range(-100_000, 100_000)
    absent_df = spark.range(10**12, 10**12 + 50_000)
    BloomFilter.write(present_df, "id", f"{tmp_path}/summary")
    bloom_filter = BloomFilter.read(spark, f"{tmp_path}/summary")
    assert bloom_filter.surely_absent(
        present_df.selectExpr("int(id) AS narrow"), "narrow"
    ).isEmpty()
    assert bloom_filter.surely_absent(absent_df, "id").count() > 0.98 * 50_000
    size_bytes = sum(
        file.stat().st_size for file in Path(tmp_path).rglob("*") if file.is_file()
    )
    assert size_bytes < 2 * 200_000


def test_table_digest_ignores_partitioning_and_order_but_not_duplicates(spark):
    def compute_digest(input_df):
        return table_digest(input_df, "string(id)").first().digest

    df = spark.range(50)
    duplicates_df = spark.range(1).union(spark.range(1))
    assert compute_digest(df) == compute_digest(
        df.repartition(3).sortWithinPartitions(df.id.desc())
    )
    assert (
        len(
            {
                compute_digest(df),
                compute_digest(df.union(duplicates_df)),
                compute_digest(df.limit(0)),
            }
        )
        == 3
    )


def test_detects_mismatched_ranges_with_equal_totals(spark):
    def make_sizes_df(sizes):
        rows = [{"key": key, "size": size} for key, size in sizes.items()]
        return make_df(spark, "key bigint, size int", rows)

    ranges_df = find_mismatched_ranges(
        make_sizes_df({-3: 1, -4: 2, 40: 1}),
        make_sizes_df({-3: 2, -4: 1, 40: 1}),
        [16, 4],
    )
    assert sorted(map(tuple, ranges_df.collect())) == [
        (4, -4, 2, 3, 2, 3),
        (16, -16, 2, 3, 2, 3),
    ]
    with pytest.raises(ValueError, match="multiple"):
        find_mismatched_ranges(make_sizes_df({}), make_sizes_df({}), [10, 4])


def test_sketches_stay_within_error_bounds_at_high_cardinality(spark):
    value_expr = "CASE WHEN id % 100 = 0 THEN '' WHEN id % 205 = 1 THEN 'rare' ELSE string(id) END"
    values_df = spark.range(300_000).selectExpr(
        "'m' AS measure", f"{value_expr} AS value"
    )
    counts = Counter(
        "" if n % 100 == 0 else "rare" if n % 205 == 1 else n for n in range(300_000)
    )
    (heavy_hitter,) = find_frequent_values(values_df, 0.01).collect()
    assert (heavy_hitter.value, heavy_hitter.table_rows) == ("", 300_000)
    assert heavy_hitter.estimated_rows == pytest.approx(
        counts[""], abs=0.0025 * 300_000
    )
    assert estimate_distinct_counts(values_df).first().estimate == pytest.approx(
        len(counts), rel=0.03
    )
