"""Test the ML models for holdout accuracy, data leakage, and handling of skewed or missing input."""

from collections import Counter, defaultdict
from datetime import timedelta
from itertools import islice

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.datasets import connect, write_empty_dataset, write_skewed_dataset
from tests.support import assert_same_rows, parse_timestamp, table, values
from tillhouse.defaults import HOLDOUT_START
from tillhouse.learning import (
    anomalies,
    churn,
    demand,
    propensity,
    recommendations,
    returns,
    segments,
)
from tillhouse.sources.files import read_table, read_tables

QUERIES = [
    propensity.purchase_propensity,
    churn.churn_risk,
    returns.return_risk,
    recommendations.product_recommendations,
    segments.user_segments,
    demand.category_demand_forecast,
    anomalies.login_anomaly_scores,
]


def roc_auc(scored, label):
    positives = scored[label].sum()
    assert 100 <= positives <= len(scored) - 100 and scored.score.between(0, 1).all()
    rank_sum = scored.score.rank()[scored[label]].sum()
    return (rank_sum - positives * (positives + 1) / 2) / (
        positives * (len(scored) - positives)
    )


def assert_same_scores(left_df, right_df, *columns):
    assert_same_rows(
        left_df.select(*columns).toArrow(), right_df.select(*columns).toArrow()
    )


def test_purchase_propensity_meets_auc_threshold_and_is_calibrated(spark, large_dir):
    scored = propensity.purchase_propensity(spark, large_dir).toPandas()
    assert roc_auc(scored, "purchased") >= 0.8
    assert scored.score.mean() == pytest.approx(scored.purchased.mean(), abs=0.02)


def test_purchase_propensity_has_no_label_leakage(spark, small_dir):
    events = read_table(spark, small_dir, "session_events")
    is_masked = (F.col("event_type") == "purchase") & (
        F.to_date("event_time") > HOLDOUT_START + timedelta(days=3)
    )
    masked = events.withColumn(
        "event_type", F.when(is_masked, "checkout_start").otherwise(F.col("event_type"))
    )
    scored = [propensity.score_sessions(df, HOLDOUT_START) for df in (events, masked)]
    assert scored[0].where("purchased").count() > scored[1].where("purchased").count()
    assert_same_scores(*scored, "session_id", "score")


def test_churn_risk_meets_auc_threshold_without_leaking_future_logins(spark, large_dir):
    scored = churn.churn_risk(spark, large_dir)
    assert roc_auc(scored.toPandas(), "churned") >= 0.85
    train_logins = read_table(spark, large_dir, "login_events").where(
        F.to_date("event_time") < HOLDOUT_START
    )
    assert_same_scores(
        scored, churn.score_users(train_logins, HOLDOUT_START), "user_id", "score"
    )


def test_churn_label_window_is_exactly_four_weeks(spark):
    visits = [("2025-12-07 23:59:59.9", user) for user in "abc"]
    visits += [
        ("2025-12-08", "a"),
        ("2026-01-04 23:59:59.9", "b"),
        ("2026-01-05", "c"),
        ("2025-12-08", "newcomer"),
    ]
    logins = table(
        spark,
        "login_events",
        *[(1, time, user, "s", "success") for time, user in visits],
    )
    assert values(churn.score_users(logins, HOLDOUT_START)) == [
        ("a", False, 0.5),
        ("b", False, 0.5),
        ("c", True, 0.5),
    ]


def test_return_risk_meets_auc_threshold_without_leaking_status_events(
    spark, large_dir
):
    orders, items, events = read_tables(
        spark, large_dir, "shop_orders", "order_items", "order_status_events"
    )
    scored = returns.return_risk(spark, large_dir)
    matured = scored.join(
        orders.where("order_date < '2025-12-15'"), "order_id", "left_semi"
    )
    assert roc_auc(matured.toPandas(), "returned") >= 0.73
    holdout_orders = orders.where("order_date >= '2025-11-17'")
    assert values(scored, "order_id") == values(holdout_orders, "order_id")
    cutoff = HOLDOUT_START - returns.LABEL_MATURITY_PERIOD
    leak_free = returns.score_orders(
        orders, items, events.join(holdout_orders, "order_id", "left_anti"), cutoff
    )
    assert_same_scores(scored, leak_free, "order_id", "score")


def test_rare_high_risk_category_increases_return_risk(spark):
    common = [(f"c{n % 100}", "2025-10-01", n // 100 % 10 == 0) for n in range(4_000)]
    rows = [
        *common,
        *[("rare", "2025-10-01", True)] * 20,
        ("c1", "2025-12-01", False),
        ("rare", "2025-12-01", False),
    ]
    orders = table(
        spark, "shop_orders", *[(f"{n}", time) for n, (_, time, _) in enumerate(rows)]
    )
    items = table(
        spark,
        "order_items",
        *[(n, f"{n}", None, None, row[0]) for n, row in enumerate(rows)],
    )
    events = table(
        spark,
        "order_status_events",
        *[(n, f"{n}", "returned") for n, row in enumerate(rows) if row[2]],
    )
    scored = returns.score_orders(
        orders, items, events, HOLDOUT_START - returns.LABEL_MATURITY_PERIOD
    )
    (_, common_score), (_, rare_score) = values(scored, "order_id", "score")
    assert common_score < 0.15 and rare_score > 0.3


def load_interactions(data_dir):
    interactions = connect(data_dir).sql("""
        SELECT DISTINCT user_id, product_id, event_time < '2025-12-08'
        FROM session_events JOIN products ON product_id = (parameters ->> 'product_id')
        WHERE event_type IN ('product_view', 'add_to_cart') AND user_id IS NOT NULL AND event_time IS NOT NULL
        """)
    train = defaultdict(set)
    holdout = defaultdict(set)
    for user, product, is_train in interactions.fetchall():
        (train if is_train else holdout)[user].add(product)
    return train, holdout


def test_recommendations_outperform_popularity_baseline(spark, large_dir):
    train, holdout = load_interactions(large_dir)
    user_counts = Counter(
        product for products in train.values() for product in products
    )
    popular = sorted(user_counts, key=lambda product: (-user_counts[product], product))
    baseline_hits = sum(
        len(
            holdout[user].intersection(
                islice((product for product in popular if product not in seen), 10)
            )
        )
        for user, seen in train.items()
    )
    recommended = recommendations.product_recommendations(spark, large_dir).collect()
    assert Counter(row.user_id for row in recommended) == dict.fromkeys(train, 10)
    assert (
        sum(row.product_id in holdout[row.user_id] for row in recommended)
        >= 1.4 * baseline_hits
        > 0
    )


def test_recommendations_match_brute_force_scoring(spark, small_dir, as_if_large):
    train, _ = load_interactions(small_dir)
    categories = dict(
        connect(small_dir)
        .sql("SELECT product_id, trim(lower(product_category)) FROM products")
        .fetchall()
    )
    counts = Counter(
        [*categories, *[product for products in train.values() for product in products]]
    )
    category_counts = Counter(categories[product] for product in counts.elements())
    total = counts.total()
    recs_by_user = defaultdict(list)
    for user, _, product, score in values(
        recommendations.product_recommendations(spark, small_dir)
    ):
        recs_by_user[user].append((product, score))
    for user, seen in train.items():
        affinity = Counter(categories[product] for product in seen)
        scores = {
            product: counts[product]
            * (
                affinity[category] / category_counts[category]
                + recommendations.PRIOR_INTERACTIONS / total
            )
            for product, category in categories.items()
            if product not in seen
        }
        top_scores = sorted(scores.values(), reverse=True)[:10]
        assert [score for _, score in recs_by_user[user]] == pytest.approx(top_scores)
        assert [
            scores[product] for product in dict(recs_by_user[user])
        ] == pytest.approx(top_scores)


def test_segments_are_compact_and_ordered_by_activity(spark, large_dir):
    users = segments.user_segments(spark, large_dir).toPandas().sort_values("user_id")
    expected_counts = connect(large_dir).sql("""
        SELECT user_id, (SELECT count(DISTINCT event_time::DATE) FROM login_events WHERE user_id = s.user_id),
            (SELECT count(*) FROM session_events WHERE user_id = s.user_id AND event_type = 'product_view'),
            (SELECT count(*) FROM shop_orders WHERE user_id = s.user_id)
        FROM (SELECT DISTINCT user_id FROM signup_events WHERE user_id IS NOT NULL) s ORDER BY user_id
        """)
    assert [
        row[:4] for row in users.itertuples(index=False, name=None)
    ] == expected_counts.fetchall()
    log_counts = np.log1p(
        users[["login_days", "product_views", "total_orders"]].to_numpy()
    )
    features = (log_counts - log_counts.mean(axis=0)) / log_counts.std(axis=0)
    labels = users.segment.to_numpy()
    assert set(labels) == set(range(5))
    centroids = np.array([features[labels == label].mean(axis=0) for label in range(5)])
    assert ((features - centroids[labels]) ** 2).sum() <= 0.2 * (features**2).sum()
    assert (
        ((features[:, None] - centroids) ** 2).sum(axis=2).argmin(axis=1) == labels
    ).mean() >= 0.98
    assert (np.diff(centroids.sum(axis=1)) > 0).all()


def test_forecast_outperforms_seasonal_naive_without_leaking_future_orders(
    spark, large_dir
):
    daily_orders = connect(large_dir).sql("""
        SELECT product_category, order_date::DATE, count(DISTINCT order_id)
        FROM order_items JOIN shop_orders USING (order_id) GROUP BY ALL
        """)
    actual = Counter(
        {(category, day): orders for category, day, orders in daily_orders.fetchall()}
    )
    forecast = demand.category_demand_forecast(spark, large_dir)
    error = naive_error = 0
    for category, day, orders, predicted in forecast.collect():
        assert orders == actual[category, day] and predicted >= 0
        error += abs(predicted - orders)
        naive_error += abs(
            actual[category, HOLDOUT_START - timedelta(days=7 - day.weekday())] - orders
        )
    assert 0 < error < 0.8 * naive_error

    items, orders = read_tables(spark, large_dir, "order_items", "shop_orders")
    leak_free = demand.forecast_demand(
        items, orders.where(F.to_date("order_date") < HOLDOUT_START), HOLDOUT_START
    )
    assert_same_scores(
        forecast, leak_free, "product_category", "forecast_date", "forecast_orders"
    )


def test_account_takeover_is_anomalous_despite_repeated_attempts(spark):
    # All devices, locations and IP addresses are synthetic.
    def make_login(day, hour, user, ip_address, device, city):
        payload = {"mac_address": device, "country": "XX", "city": city}
        return (
            parse_timestamp("2025-10-01") + timedelta(days=day, hours=hour),
            user,
            None,
            "success",
            ip_address,
            payload,
        )

    normal = [
        make_login(
            day, 18, "owner", f"192.0.2.{day}", "AA" if day % 2 else "aa", "Home"
        )
        for day in range(19)
    ]
    attack = [make_login(20, 3, "owner", "198.51.100.7", "bb", "Elsewhere")] * 50
    kiosk = [
        make_login(day, 9, "kiosk", "2001:db8::1", f"guest{day}", "Mall")
        for day in range(10)
    ]
    edge_cases = [make_login(0, 3, "newcomer", None, "bb", "Elsewhere"), (None, None)]
    rows = [
        (event_id, *row)
        for event_id, row in enumerate(attack + normal + kiosk + edge_cases)
    ]
    scored = values(
        anomalies.score_logins(table(spark, "login_events", *rows)),
        "event_id",
        "anomaly_score",
        "reason",
    )
    assert [row[1] for row in scored] == pytest.approx([4 * np.log(20)] * 50 + [0] * 31)
    assert [row[2] for row in scored] == ["device"] * 50 + [None] * 31


@pytest.mark.parametrize("query", QUERIES)
def test_empty_input_returns_no_rows(spark, small_dir, tmp_path, query):
    assert query(spark, write_empty_dataset(small_dir, tmp_path)).isEmpty()


@pytest.mark.parametrize("query", QUERIES)
def test_skewed_keys_and_nulls_produce_finite_results(
    spark, small_dir, tmp_path, query
):
    numeric_pdf = (
        query(spark, write_skewed_dataset(small_dir, tmp_path))
        .toPandas()
        .select_dtypes("number")
    )
    assert len(numeric_pdf) and np.isfinite(numeric_pdf.to_numpy()).all()
