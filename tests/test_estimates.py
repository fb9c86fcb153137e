"""Tests comparing sampling, sketch and model estimates with exact results."""

import math
from bisect import bisect_left, bisect_right
from collections import Counter, defaultdict
from statistics import fmean

import pytest

from rowfold.plans import risk
from rowfold.queries import estimates
from rowfold.queries.reconciliation_sql import LOAD_PLAN
from tests.results import collect_by_key, collect_rows, run_sql, table
from tests.rows import make_df, item, order, write_data_folder


@pytest.fixture(params=["data_folder", "generated"])
def folder(request, data_folder):
    """Provide each selected data folder, plus one large enough for the estimates to be inexact."""
    return request.getfixturevalue(request.param)


def read_active_orders(folder):
    return {
        o["order_id"]: o for o in table(folder, "source_orders") if not o["is_deleted"]
    }


def live_items(folder):
    orders = read_active_orders(folder)
    items = table(folder, "source_order_items")
    return [row for row in items if not row["is_deleted"] and row["order_id"] in orders]


def compute_line_totals(folder):
    totals = defaultdict(list)
    for row in live_items(folder):
        totals[row["order_id"]].append(row["quantity"] * row["unit_price"])
    return totals


def test_approx_distinct_counts_are_within_five_percent(spark, folder):
    orders = read_active_orders(folder).values()
    items = live_items(folder)
    documents = table(folder, "stored_documents")
    customers = [d["customer"] for d in documents if d["customer"]]
    embedded_items = [line for d in documents for line in d["items"] or [] if line]
    distinct_values = {
        ("source", "orders"): {o["order_id"] for o in orders},
        ("source", "item_ids"): {i["order_item_id"] for i in items},
        ("source", "customers"): {o["customer_id"] for o in orders},
        ("source", "emails"): {o["customer_email"].strip(" ").lower() for o in orders},
        ("source", "skus"): {i["sku"].strip(" ") for i in items},
        ("target", "orders"): {d["document_id"] for d in documents},
        ("target", "item_ids"): {i["id"] for i in embedded_items},
        ("target", "customers"): {c["id"] for c in customers},
        ("target", "emails"): {c["email"] for c in customers},
        ("target", "skus"): {i["sku"] for i in embedded_items},
    }
    rows = estimates.approx_distinct_keys(spark, folder).collect()
    approx_counts = {(row.side, row.measure): row.estimate for row in rows}
    exact_counts = {
        key: len(values - {None}) for key, values in distinct_values.items()
    }
    assert approx_counts == pytest.approx(exact_counts, rel=0.05)


def test_quantile_rank_error_is_within_tolerance(spark, folder):
    assert_quantile_ranks(spark, folder)


@pytest.mark.parametrize("cents", [[0, *[1] * 98, 10**6], range(100)])
def test_quantiles_are_accurate_for_totals_beyond_double_precision(
    spark, tmp_path, cents
):
    items = [item(2 * key, key, 1, 2**31 - 1, "9999999999.99") for key in range(100)]
    items += [item(2 * key + 1, key, 2, 1, f"{n}e-2") for key, n in enumerate(cents)]
    orders = map(order, range(100))
    folder = write_data_folder(tmp_path, source_orders=orders, source_order_items=items)
    assert_quantile_ranks(spark, folder)


def assert_quantile_ranks(spark, folder):
    totals = compute_line_totals(folder).values()
    sorted_values = {
        "item_count": sorted(map(len, totals)),
        "order_total": sorted(map(sum, totals)),
    }
    rows = estimates.approx_order_quantiles(spark, folder).collect()
    n = len(totals)
    assert len(rows) == (10 if n else 0)
    for measure, permille, estimate, order_count in rows:
        assert order_count == n
        assert (
            bisect_left(sorted_values[measure], estimate)
            <= (permille + 0.5) / 1000 * n + 1
        )
        assert (
            bisect_right(sorted_values[measure], estimate)
            >= (permille - 0.5) / 1000 * n - 1
        )
        assert permille < 1000 or estimate == sorted_values[measure][-1]


def test_detects_all_hot_keys_and_excludes_low_frequency_keys(spark, folder):
    orders = table(folder, "source_orders")
    items = table(folder, "source_order_items")
    counts = {
        "customer_id": Counter(str(o["customer_id"]) for o in orders),
        "sku": Counter(i["sku"].strip(" ") for i in items),
        "order_id": Counter(str(i["order_id"]) for i in items),
    }
    rows = estimates.approx_hot_keys(spark, folder).collect()
    for name, value, estimate, table_rows in rows:
        assert table_rows == counts[name].total()
        assert (
            abs(estimate - counts[name][value])
            <= 0.005 * table_rows
            <= counts[name][value]
        )
    hot_keys = {
        (k, v)
        for k, c in counts.items()
        for v, n in c.most_common(100)
        if n >= c.total() / 100
    }
    assert hot_keys <= {row[:2] for row in rows}


def test_approx_missing_keys_has_no_false_positives_and_high_recall(spark, folder):
    target_keys = {d["document_id"] for d in table(folder, "stored_documents")}
    missing_keys = read_active_orders(folder).keys() - target_keys
    detected_keys = collect_by_key(
        estimates.approx_missing_keys(spark, folder), "order_id"
    ).keys()
    assert detected_keys <= missing_keys and len(
        missing_keys - detected_keys
    ) <= 0.02 * len(missing_keys)


def test_sampled_reconciliation_estimates_population_proportions(spark, folder):
    action_counts = Counter(run_sql(folder, LOAD_PLAN)["action"].to_pylist())
    population = action_counts.total() - action_counts["stale"]
    rows = estimates.sampled_reconciliation(spark, folder).collect()
    n = sum(row.sampled_orders for row in rows)
    assert abs(n - population / 10) <= 1.5 * math.sqrt(population) + 1
    assert sorted(row.action for row in rows) == ["insert", "replace", "unchanged"]
    assert {(row.population, row.sample_size) for row in rows} == {(population, n)}
    for row in rows if n else ():
        p = action_counts[row.action] / population
        assert abs(row.estimated_share - p) <= 5 * math.sqrt(p * (1 - p) / n) + 1 / n


def test_clustering_assigns_nearest_centroid_and_one_representative_per_cluster(
    spark, folder
):
    rows = collect_by_key(estimates.order_shape_clusters(spark, folder), "order_id")
    totals = compute_line_totals(folder)
    points = {key: (math.log(len(t)), math.log1p(sum(t))) for key, t in totals.items()}
    centroids = {
        r["cluster_no"]: (r["centre_items"], r["centre_total"]) for r in rows.values()
    }
    assert rows.keys() == points.keys() and centroids.keys() <= set(range(8))
    distances = {
        key: math.dist(points[key], centroids[row["cluster_no"]])
        for key, row in rows.items()
    }
    for key, row in rows.items():
        assert (row["log_items"], row["log_total"]) == pytest.approx(points[key])
        assert (
            distances[key]
            <= min(math.dist(points[key], c) for c in centroids.values()) + 1e-9
        )
    for cluster_no in centroids:
        members = [key for key, row in rows.items() if row["cluster_no"] == cluster_no]
        (representative,) = (key for key in members if rows[key]["representative"])
        assert distances[representative] <= min(map(distances.get, members)) + 1e-9
        assert representative == min(
            key for key in members if points[key] == points[representative]
        )
    mean = list(map(fmean, zip(*points.values(), strict=True)))
    total_sum_of_squares = sum(math.dist(point, mean) ** 2 for point in points.values())
    assert (
        sum(distance**2 for distance in distances.values())
        <= 0.35 * total_sum_of_squares
    )


def test_risk_model_meets_auc_threshold_on_holdout_set(spark, generated):
    source_statuses = {
        k: o["order_status"].strip(" ").upper()
        for k, o in read_active_orders(generated).items()
    }
    labels = {
        d["document_id"]: d["status"] is None
        or source_statuses.get(d["document_id"]) != d["status"]
        for d in table(generated, "stored_documents")
        if d["document_id"] % 5 == 0
    }
    rows = collect_by_key(estimates.drift_risk_model(spark, generated), "document_id")
    assert {key: row["outdated"] for key, row in rows.items()} == labels
    positive_scores = [row["risk"] for row in rows.values() if row["outdated"]]
    negative_scores = [row["risk"] for row in rows.values() if not row["outdated"]]
    assert (
        fmean((a > b) + (a == b) / 2 for a in positive_scores for b in negative_scores)
        >= 0.85
    )


def test_risk_is_a_probability_for_malformed_and_unseen_documents(spark):
    schema = "status string, updated_at string, outdated boolean"
    train_rows = [
        {"status": "OPEN", "outdated": True},
        {"status": "DONE", "outdated": False},
    ] * 50
    test_rows = [
        {"status": s, "updated_at": "soon"} for s in ("DONE", None, "NEW", "OPEN")
    ]
    scored_df = risk.score_documents(
        risk.fit(make_df(spark, schema, train_rows)), make_df(spark, schema, test_rows)
    )
    scores = {row["status"]: row["risk"] for row in collect_rows(scored_df)}
    assert (
        0 < scores["DONE"] < scores[None] == scores["NEW"] == 0.5 < scores["OPEN"] < 1
    )
