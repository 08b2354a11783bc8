"""Tests for table appends, merges and crash recovery."""

from datetime import date
from decimal import Decimal
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from tests.support import parse_timestamp, make_df, settings, stopped_at, table, values
from tillhouse.jobs.inserts import ConstraintError, insert_rows, preview
from tillhouse.plans.inventory import table_row_counts
from tillhouse.sources import folders, scratch
from tillhouse.sources.files import read_table, get_table_path
from tillhouse.sources.folded_table import MAX_PARTS_KEY
from tillhouse.sources.keyed_table import CopyOnWriteTable
from tillhouse.sources.warehouse import MARTS_NAMESPACE, Warehouse

SCHEMA = "name string, day date, amount int"
MONDAY = date(2025, 10, 6)
TUESDAY = date(2025, 10, 7)
WEDNESDAY = date(2025, 10, 8)


def make_daily_table(warehouse):
    return warehouse.keyed_table(
        MARTS_NAMESPACE, "amounts", SCHEMA, ["name", "day"], "day"
    )


def list_parquet_files(location):
    return {
        (path, path.stat().st_mtime_ns)
        for path in Path(location.removeprefix("file:")).rglob("*.parquet")
    }


def test_raw_table_starts_from_history_and_persists_appends(spark, reopen, small_dir):
    initial_count = read_table(spark, small_dir, "products").count()
    products = reopen(small_dir).raw("products")
    snapshot_df = products.read()
    products.append(make_df(spark, "product_id string", [("NEW",)]))
    assert snapshot_df.count() == initial_count
    for raw_table in (products, reopen().raw("products")):
        assert (
            raw_table.read().count()
            == spark.table(raw_table.name).count()
            == initial_count + 1
        )
    assert preview(products).count() == 5


def test_warehouse_is_readable_as_data_dir_but_rejected_as_history(
    spark, reopen, small_dir
):
    warehouse = reopen(small_dir)
    warehouse.raw("products").append(table(spark, "products", ("NEW",)))
    initial_counts = dict(values(table_row_counts(spark, small_dir)))
    assert dict(values(table_row_counts(spark, warehouse.root))) == initial_counts | {
        "products": initial_counts["products"] + 1
    }
    with pytest.raises(ValueError, match="is a warehouse"):
        Warehouse.sandbox(spark, warehouse.root)


def test_serial_keys_continue_from_max_across_all_loads(spark, reopen, small_dir):
    logins = reopen(small_dir).raw("login_events")
    max_event_id = max(values(logins.read(), "event_id"))
    logins.append(table(spark, "login_events", (-1,)))
    assert values(
        insert_rows(logins, make_df(spark, "user_id string", [("u",)])), "event_id"
    ) == [max_event_id + 1]


def test_partitioned_history_is_supported(spark, reopen, small_dir, tmp_path):
    history_df = read_table(spark, small_dir, "refund_return_events")
    path = get_table_path(tmp_path, "refund_return_events")
    history_df.withColumn("year", F.year("event_date")).write.partitionBy(
        "year", "event_type"
    ).parquet(path)
    assert values(read_table(spark, tmp_path, "refund_return_events")) == values(
        history_df
    )
    refunds = reopen(tmp_path).raw("refund_return_events")
    new_rows_df = table(spark, "refund_return_events", (-1,))
    refunds.append(new_rows_df)
    assert (
        values(refunds.read())
        == values(spark.table(refunds.name))
        == values(history_df.union(new_rows_df))
    )


def test_two_warehouses_cannot_share_a_namespace(spark, tmp_path):
    for _ in range(2):
        Warehouse(spark, tmp_path / "first shop", prefix="taken_").namespace(
            MARTS_NAMESPACE
        )
    with pytest.raises(ValueError, match="prefix"):
        Warehouse(spark, tmp_path / "second", prefix="taken_").namespace(
            MARTS_NAMESPACE
        )


def test_missing_history_dir_raises(spark, tmp_path):
    with pytest.raises(FileNotFoundError):
        Warehouse(spark, tmp_path / "warehouse", tmp_path / "nowhere")


def test_reopening_warehouse_with_different_history_raises(
    reopen, small_dir, medium_dir
):
    reopen(small_dir)
    with pytest.raises(ValueError, match="started from"):
        reopen(medium_dir)


def test_append_is_atomic_and_idempotent_by_load_id(spark, reopen):
    products_df = table(spark, "products", ("A",), ("B",))
    with stopped_at(folders, "mark_complete"):
        reopen().raw("products").append(products_df, "monday")
    products = reopen().raw("products")
    assert products.read().isEmpty() and spark.table(products.name).isEmpty()
    products.append(products_df, "monday")
    assert values(
        products.append(table(spark, "products", ("C",)), "monday"), "product_id"
    ) == ["A", "B"]
    assert values(spark.table(products.name), "product_id") == ["A", "B"]


def test_insert_assigns_keys_and_defaults(spark, warehouse):
    refunds = warehouse.raw("refund_return_events")
    products = warehouse.raw("products")
    insert_rows(
        refunds,
        make_df(
            spark, "order_id string, status string", [("B", "pending"), ("A", None)]
        ),
    )
    insert_rows(refunds, make_df(spark, "order_id string", [("C",)]))
    expected = [(1, "A", "completed"), (2, "B", "pending"), (3, "C", "completed")]
    assert values(refunds.read(), "event_id", "order_id", "status") == expected

    product_df = make_df(spark, "product_id string, product_price double", [("P", 2.5)])
    for _ in range(2):
        insert_rows(
            products,
            product_df,
            clock=parse_timestamp("2026-01-05 02:00"),
            load_id="seed",
        )
    assert values(products.read(), "product_price", "created_at") == [
        (Decimal("2.50"), parse_timestamp("2026-01-05 02:00"))
    ]


def test_insert_with_constraint_violation_writes_nothing(spark, warehouse):
    products = warehouse.raw("products")
    products.append(table(spark, "products", ("OLD",)))
    rows = [
        ("FINE", 1.0),
        ("OLD", 1.0),
        ("TWICE", 1.0),
        ("TWICE", 2.0),
        (None, 1.0),
        ("X" * 21, 1.0),
        ("DEAR", 1e8),
    ]
    with pytest.raises(ConstraintError) as exc_info:
        insert_rows(
            products, make_df(spark, "product_id string, product_price double", rows)
        )
    assert exc_info.value.counts == {
        "duplicate_key": 3,
        "null_key": 1,
        "too_long": 1,
        "bad_price": 1,
    }
    assert values(products.read(), "product_id") == ["OLD"]

    with pytest.raises(ConstraintError) as exc_info:
        insert_rows(
            warehouse.raw("login_events"),
            make_df(spark, "parameters string", [("{",), ("[]",), (None,)]),
        )
    assert exc_info.value.counts == {"bad_json": 1}


def test_merge_upserts_by_key_and_rewrites_only_affected_partitions(spark, warehouse):
    amounts = make_daily_table(warehouse)
    assert amounts.read().isEmpty()
    initial_rows = [
        ("a", MONDAY, 1),
        ("a", TUESDAY, 2),
        ("a", TUESDAY, 3),
        ("b", TUESDAY, 4),
        (None, TUESDAY, 5),
    ]
    amounts.merge(make_df(spark, SCHEMA, initial_rows))
    monday_files = list_parquet_files(f"{amounts.location}/day={MONDAY}")
    batch = [
        ("a", TUESDAY, 6),
        ("a", TUESDAY, 6),
        ("c", WEDNESDAY, 7),
        (None, TUESDAY, 8),
    ]
    for _ in range(2):
        amounts.merge(make_df(spark, SCHEMA, batch))
        assert (
            values(amounts.read(), "amount")
            == values(spark.table(amounts.name), "amount")
            == [1, 4, 6, 6, 7, 8]
        )
    assert (
        monday_files
        and list_parquet_files(f"{amounts.location}/day={MONDAY}") == monday_files
    )
    assert not list_parquet_files(f"{amounts.location}_merges")


def test_merge_recovers_from_crash_during_overwrite_without_data_loss(spark, reopen):
    amounts = make_daily_table(reopen())
    amounts.merge(make_df(spark, SCHEMA, [("a", MONDAY, 1), ("b", MONDAY, 2)]))
    with stopped_at(CopyOnWriteTable, "_overwrite"):
        amounts.merge(make_df(spark, SCHEMA, [("a", MONDAY, 3)]))
    # Simulate the worst-case crash: the old partition has been deleted but its replacement is not yet in place.
    make_df(spark, "name string, amount int", []).write.mode("overwrite").parquet(
        f"{amounts.location}/day={MONDAY}"
    )

    amounts = make_daily_table(reopen())
    assert values(amounts.read(), "amount") == [2, 3]
    amounts.merge(make_df(spark, SCHEMA, [("a", MONDAY, 4)]))
    amounts.merge(make_df(spark, SCHEMA, [("c", TUESDAY, 5)]))
    assert values(amounts.read(), "amount") == [2, 4, 5]


def make_totals_table(warehouse):
    merge_sql = "SELECT name, sum(amount) AS amount FROM {changes} GROUP BY name HAVING sum(amount) <> 0"
    return warehouse.folded_table(
        MARTS_NAMESPACE, "totals", "name bigint, amount bigint", merge_sql
    )


def make_amounts_df(spark, num_rows, amount):
    return spark.range(num_rows).select(
        F.col("id").alias("name"), F.lit(amount).alias("amount")
    )


def test_merging_small_batch_into_large_table_does_not_rewrite_files(spark, warehouse):
    totals = make_totals_table(warehouse)
    totals.merge(make_amounts_df(spark, 200_000, 1))
    files_before = list_parquet_files(totals.location)
    totals.merge(make_amounts_df(spark, 20, -1))
    assert (
        files_before < list_parquet_files(totals.location)
        and totals.read_changes().count() == 200_020
    )
    assert totals.read().count() == spark.table(totals.name).count() == 199_980


def test_merge_on_read_table_handles_crashes_duplicate_batches_and_compaction(
    spark, reopen
):
    with settings(spark, {MAX_PARTS_KEY: 2}):
        totals = make_totals_table(reopen())
        for batch_id in (0, 1, 1, 2, 2):
            totals.merge(make_amounts_df(spark, 2, 1), batch_id)
        assert len(folders.completed(spark, totals.location)) == 2
        for failing_call in (1, 2):
            with stopped_at(folders, "mark_complete", failing_call):
                make_totals_table(reopen()).merge(make_amounts_df(spark, 2, 1), 3)
            assert values(make_totals_table(reopen()).read(), "amount") == [3, 3]
        totals = make_totals_table(reopen())
        totals.merge(make_amounts_df(spark, 2, 1), 3)
    assert (
        values(totals.read(), "amount")
        == values(spark.table(totals.name), "amount")
        == [4, 4]
    )


def test_failed_rebuild_preserves_previous_table_version(spark, warehouse, reopen):
    table_name = f"{warehouse.namespace(MARTS_NAMESPACE)}.numbers"
    for num_rows in (1, 2, 3):
        warehouse.replace_table(MARTS_NAMESPACE, "numbers", spark.range(num_rows))
        with pytest.raises(Exception, match="DIVIDE_BY_ZERO"):
            warehouse.replace_table(
                MARTS_NAMESPACE,
                "numbers",
                spark.range(9).selectExpr("1 DIV (id - 8) AS id"),
            )
        assert (
            spark.table(table_name).count()
            == reopen().rebuilt_table(MARTS_NAMESPACE, "numbers").count()
            == num_rows
        )
    assert warehouse.replace_table(
        MARTS_NAMESPACE, "numbers", spark.range(1).toDF("renamed")
    ).columns == ["renamed"]


def test_view_without_layer_is_published_to_current_namespace(spark, warehouse):
    assert warehouse.namespace(" marts ") == f"{warehouse.prefix}marts"
    warehouse.publish_view(None, "answer", "SELECT 42 AS value")
    assert values(spark.table(f"{spark.catalog.currentDatabase()}.answer")) == [42]


def test_checkpoint_is_written_to_configured_shared_dir(spark):
    checkpointed_df = scratch.pin(spark.range(3))
    assert values(checkpointed_df) == [0, 1, 2]
    assert all(
        spark.conf.get("spark.checkpoint.dir") in path
        for path in checkpointed_df.inputFiles()
    )


def test_iteration_checkpointer_deletes_previous_checkpoint(spark):
    checkpointer = scratch.IterationCheckpointer()
    first_df = checkpointer.pin(spark.range(3))
    checkpoint_files = first_df.inputFiles()
    assert values(checkpointer.pin(first_df.selectExpr("id + 1 AS id"))) == [1, 2, 3]
    assert checkpoint_files and not any(
        folders.exists(spark, path) for path in checkpoint_files
    )


def test_scratch_root_falls_back_to_local_warehouse_dir_only_in_local_mode(
    spark, monkeypatch
):
    warehouse_dir = spark.conf.get("spark.sql.warehouse.dir")
    monkeypatch.setattr(
        type(spark.conf),
        "get",
        lambda _, key, *__: warehouse_dir if "warehouse" in key else None,
    )
    monkeypatch.setattr(spark.sparkContext, "getCheckpointDir", lambda: None)
    assert scratch.get_scratch_root(spark).startswith(
        folders.qualify_path(spark, warehouse_dir)
    )
    monkeypatch.setattr(spark.sparkContext, "master", "yarn")
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        scratch.get_scratch_root(spark)
