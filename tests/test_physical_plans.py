"""Tests for the physical plan properties that determine query performance on large tables."""

import re
from datetime import date

import pytest

from tests.support import table
from tillhouse.jobs import feeds
from tillhouse.plans import (
    carts,
    clickstream,
    dimensions,
    estimates,
    purchases,
    sales,
    staging,
)
from tillhouse.sources.files import read_raw_tables, read_table


def explain_plan(df):
    return df.sparkSession._jvm.PythonSQLUtils.explainString(
        df._jdf.queryExecution(), "formatted"
    )


def count_nodes(plan, node_name):
    return len(re.findall(rf"^\(\d+\) {node_name}\b", plan, re.MULTILINE))


@pytest.fixture(scope="module")
def raw(spark, small_dir):
    return read_raw_tables(spark, small_dir)


def test_user_dimension_prunes_payload_column(raw):
    models = (staging.STG_SIGNUP_EVENTS, staging.STG_LOGIN_EVENTS, staging.STG_ORDERS)
    users_df = dimensions.user_dimension(
        *[model.apply(raw[model.source]) for model in models], date(2026, 1, 5)
    )
    assert "parameters" not in explain_plan(users_df)


def test_snapshot_backfill_scans_each_table_once(raw):
    orders_df = staging.STG_ORDERS.apply(raw["shop_orders"])
    date_range = date(2025, 10, 1), date(2025, 10, 31)
    plan = explain_plan(
        dimensions.product_snapshots(
            raw["products"], raw["order_items"], orders_df, *date_range
        )
    )
    assert count_nodes(plan, "Scan parquet") == 3


def test_top_users_query_scans_clickstream_once(raw):
    assert (
        count_nodes(
            explain_plan(estimates.top_users_by_events(raw["session_events"])),
            "Scan parquet",
        )
        == 1
    )


def test_unprocessed_purchases_are_filtered_without_shuffle_before_parsing(
    raw, as_if_large
):
    plan = explain_plan(
        purchases.find_unprocessed_purchases(
            purchases.extract_purchase_events(raw["session_events"]), raw["shop_orders"]
        )
    )
    assert count_nodes(plan, "Exchange") == 0
    assert plan.index("Join type: LeftSemi") < plan.index("zip_with(")


def test_feed_load_pushes_down_minimum_record_id_filter(spark, warehouse, small_dir):
    warehouse.raw("login_events").append(table(spark, "login_events", (1,)))
    records_df = feeds.get_unprocessed_records(
        warehouse, read_table(spark, small_dir, "inbound_records"), "login"
    )
    assert re.search(
        r"PushedFilters: .*GreaterThanOrEqual\(source_record_id",
        explain_plan(records_df),
    )


def test_cart_replay_parses_once_and_shuffles_once(raw):
    plan = explain_plan(carts.final_carts(raw["session_events"]))
    assert plan.count("json_tuple(") == count_nodes(plan, "Exchange") == 1


def test_session_summary_aggregates_before_shuffle_and_sort(raw):
    node_names = re.findall(
        r"^\(\d+\) (\w+)",
        explain_plan(clickstream.summarize_sessions(raw["session_events"])),
        re.MULTILINE,
    )
    assert (
        node_names.index("HashAggregate")
        < node_names.index("Exchange")
        < node_names.index("Sort")
    )


def test_flattening_payloads_does_not_shuffle(raw):
    assert (
        count_nodes(
            explain_plan(clickstream.flatten_payloads(raw["session_events"])),
            "Exchange",
        )
        == 0
    )


def test_top_products_apply_partial_group_limit_before_ranking_shuffle(raw):
    plan = explain_plan(
        sales.rank_top_products(raw["order_items"], raw["shop_orders"], raw["products"])
    )
    assert "row_number(), 5, Partial" in plan
