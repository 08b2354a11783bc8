"""Test staging views, dimensions and incremental marts."""

from datetime import date, datetime, timedelta
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from tests.support import parse_timestamp, stopped_at, table, values
from tillhouse.jobs import login_stats, product_snapshot
from tillhouse.jobs.marts import MODELS, build_models
from tillhouse.jobs.session_starts import load_session_starts
from tillhouse.plans.dimensions import calendar_dimension
from tillhouse.plans.staging import STG_LOGIN_EVENTS, STG_SIGNUP_EVENTS
from tillhouse.sources import folders


@pytest.fixture
def shop(spark, warehouse):
    rows_by_table = {
        "signup_events": [
            (1, "u1", "2025-09-30 23:50"),
            (2, "u2", "2025-10-02 08:00"),
            (3, "u3", "2025-10-05 12:00"),
        ],
        "login_events": [
            (1, "2025-10-01 00:10", "u1", None, "failed"),
            (2, "2025-10-01 00:12", "u1"),
            (3, "2025-10-03 23:59:59.5", "u1"),
            (4, "2025-10-02 08:30", "u2", None, "failed"),
            (5, "2025-10-04 09:00", "u4"),
        ],
        "shop_orders": [
            ("1", "2025-10-01 00:30", "u1"),
            ("2", "2025-10-04 00:20", "u1"),
            ("3", "2025-10-04 09:20"),
        ],
        "order_items": [
            {
                "order_item_id": item_id,
                "order_id": order_id,
                "product_id": "mug",
                "unit_price": price,
            }
            for item_id, (order_id, price) in enumerate(
                [("1", 10), ("2", 9), ("3", "9.50"), ("3", "9.50")]
            )
        ],
        "products": [
            ("mug", None, None, 10),
            ("lamp", None, None, "25.50"),
            ("pen", None, None, "2.50"),
        ],
    }
    for name, rows in rows_by_table.items():
        warehouse.raw(name).append(table(spark, name, *rows))
    return warehouse


def test_event_date_and_hour_use_unrounded_timestamp(spark):
    raw = table(
        spark,
        "login_events",
        {"event_time": "2025-10-03 23:59:59.5", "parameters": {"app_version": 3}},
    )
    staged = STG_LOGIN_EVENTS.apply(raw, parse_timestamp("2026-01-05 02:00:00.7"))
    actual = values(
        staged,
        "event_date",
        "event_hour",
        "event_timestamp",
        "app_version",
        "load_timestamp",
    )
    assert actual == [
        (
            date(2025, 10, 3),
            23,
            parse_timestamp("2025-10-04"),
            "3",
            parse_timestamp("2026-01-05 02:00:01"),
        )
    ]


def test_full_name_requires_both_parts_and_load_timestamp_defaults_to_now(spark):
    raw = table(
        spark,
        "signup_events",
        {"first_name": "", "last_name": "Bel"},
        {"first_name": "Ada"},
    )
    staged = STG_SIGNUP_EVENTS.apply(raw)
    assert values(staged, "full_name") == [" Bel", None]
    assert abs(staged.first().load_timestamp - datetime.now()) < timedelta(days=1)


def test_calendar_dimension(spark):
    days = {row.date_key: row for row in calendar_dimension(spark).collect()}
    assert (len(days), max(days), sum(day.is_weekend for day in days.values())) == (
        2_190,
        20301230,
        626,
    )
    assert tuple(days[20251229])[2:] == (
        2025,
        4,
        12,
        29,
        1,
        363,
        1,
        "Monday   ",
        "December ",
        False,
    )
    assert tuple(days[20270103])[2:] == (
        2027,
        1,
        1,
        3,
        0,
        3,
        53,
        "Sunday   ",
        "January  ",
        True,
    )


def test_build_is_idempotent_and_views_reflect_new_rows(spark, shop):
    def build():
        return build_models(
            shop, clock=parse_timestamp("2025-10-10"), run_date=date(2025, 10, 4)
        )

    first_run = {name: values(df) for name, df in build().items()}
    models = build()
    assert list(first_run) == list(MODELS)
    assert {name: values(df) for name, df in models.items()} == first_run
    columns = [
        "days_to_first_login",
        "days_since_last_login",
        "total_logins",
        "login_days",
        "has_purchased",
    ]
    assert values(
        models["dim_user"],
        "user_id",
        *columns,
        "days_to_first_purchase",
        "days_since_last_purchase",
    ) == [
        ("u1", 1, 7, 3, 2, True, 0, 6),
        ("u2", 0, 8, 1, 1, False, None, None),
        ("u3", None, None, None, None, False, None, None),
    ]
    shop.raw("products").append(table(spark, "products", ("cup",)))
    assert "cup" in values(
        spark.table(f"{shop.prefix}staging.stg_products"), "product_id"
    )


def test_selected_model_builds_only_its_upstream_views(spark, shop):
    assert list(build_models(shop, ["dim_product"])) == ["dim_product"]
    views = values(
        spark.sql(f"SHOW VIEWS IN {shop.prefix}staging").filter("NOT isTemporary"),
        "viewName",
    )
    assert views == ["stg_order_items", "stg_orders", "stg_products"]
    assert set(values(spark.table(f"{shop.prefix}marts.dim_product"), "date_key")) == {
        date.today()
    }
    with pytest.raises(ValueError, match="dim_nothing"):
        build_models(shop, ["dim_nothing"])


def test_product_snapshot_fans_out_by_price_falls_back_to_catalog_and_keeps_deleted_products(
    spark, shop
):
    def get_prices(day):
        return values(
            product_snapshot.snapshot_table(shop)
            .read()
            .filter(F.col("date_key") == day),
            "product_price",
        )

    for _ in range(2):
        assert (
            product_snapshot.backfill_snapshots(
                shop, date(2025, 10, 3), date(2025, 10, 5)
            )
            == 3
        )
    assert get_prices(date(2025, 10, 4)) == [
        Decimal(price) for price in ("2.5", "9", "9.5", "25.5")
    ]
    assert get_prices(date(2025, 10, 5)) == [
        Decimal(price) for price in ("2.5", "10", "25.5")
    ]

    updated_products = table(spark, "products", ("lamp", None, None, 30))
    product_snapshot.backfill_snapshots(
        shop, date(2025, 10, 5), date(2025, 10, 5), updated_products
    )
    assert get_prices(date(2025, 10, 5)) == [
        Decimal(price) for price in ("2.5", "10", "30")
    ]
    assert product_snapshot.write_snapshot(shop, date(2025, 10, 4)).count() == 10


def test_session_starts_run_full_load_then_daily_incremental_loads(spark, warehouse):
    times = [
        None,
        "2025-12-01",
        "2026-01-01 08:00",
        "2025-12-02",
        "2026-01-01 23:59:59.9",
        "2026-01-02",
    ]
    rows = [
        (event_id, time, "u", "s", "success") for event_id, time in enumerate(times)
    ]
    load_session_starts(
        warehouse, lambda _: table(spark, "login_events", *rows[:3]), date(2025, 12, 31)
    )
    logins = table(spark, "login_events", *rows, (9, "2026-01-01", "u", "s", "Success"))
    for _ in range(2):
        stored = load_session_starts(
            warehouse, lambda _: logins, date(2026, 1, 1)
        ).read()
    assert dict(values(stored, "event_id", "load_mode")) == {
        0: "initial",
        1: "initial",
        2: "initial",
        4: "incremental",
    }


def test_login_stats_count_each_login_once_across_overlapping_and_interrupted_loads(
    spark, reopen
):
    rows = [
        (1, "2025-10-02", "a"),
        (2, None, "b"),
        (3, "2025-10-02 09:00", "a"),
        (4, "2025-10-01", "a"),
        (5,),
    ]
    login_stats.merge_login_load(reopen(), table(spark, "login_events", *rows[:2]))
    with stopped_at(folders, "mark_complete"):
        login_stats.merge_login_load(reopen(), table(spark, "login_events", *rows[2:3]))
    for batch in (rows[2:], rows):
        login_stats.merge_login_load(reopen(), table(spark, "login_events", *batch))
    assert values(login_stats.read_login_stats(reopen())) == [
        ("a", date(2025, 10, 1), date(2025, 10, 2), 3, 2, 4),
        ("b", None, None, 0, 0, 2),
    ]
