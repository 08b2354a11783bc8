"""Tests that each streaming job converges to its SQL statement's result despite out-of-order rows and restarts."""

import random

import pyarrow.parquet as pq
import pytest

from tests.datasets import connect
from tests.support import make_df, settings, values
from tillhouse.sources import folders
from tillhouse.sources.files import read_table, get_table_path
from tillhouse.sources.folded_table import MAX_PARTS_KEY
from tillhouse.sources.schemas import SESSION_EVENTS
from tillhouse.statements import load_sql
from tillhouse.streaming import carts, logins, orders, routing
from tillhouse.streaming.runner import (
    run_available_now,
    create_foreach_batch_writer,
    read_file_stream,
    replay_job,
    replay_table,
)

# Job name -> (SQL statement name, function that reads the job's output)
RESULTS = {
    "successful-logins": ("stream_successful_logins", logins.read_successful_logins),
    "daily-activity": (
        "stream_daily_activity",
        lambda warehouse: logins.get_daily_activity_table(warehouse).read(),
    ),
    "new-users": (
        "stream_new_users",
        lambda warehouse: logins.get_new_users_table(warehouse).read(),
    ),
    "quick-purchases": ("stream_login_to_purchase", logins.read_quick_purchases),
    "order-state": (
        "stream_order_state",
        lambda warehouse: orders.get_order_state_table(warehouse).read(),
    ),
    "sold-prices": (
        "stream_sold_prices",
        lambda warehouse: orders.get_sold_prices_table(warehouse).read(),
    ),
    "open-carts": (
        "stream_open_carts",
        lambda warehouse: carts.get_open_carts_table(warehouse).read(),
    ),
    "inbound-routing": ("stream_inbound_routing", routing.read_routed_records),
}


def write_input_batch(data_dir, table_name, input_dir, batch_index):
    arrow_table = pq.read_table(get_table_path(data_dir, table_name))
    shuffled_indices = random.Random(9).sample(
        range(arrow_table.num_rows), arrow_table.num_rows
    )
    input_dir.mkdir(exist_ok=True)
    pq.write_table(
        arrow_table.take(shuffled_indices[batch_index::2]),
        input_dir / f"{batch_index}.parquet",
    )


def delete_last_commit(tmp_path):
    """Delete the last checkpoint commit to simulate a crash after a batch is written, so the batch is reprocessed."""
    (commits_dir,) = (tmp_path / "warehouse").glob("live/*_checkpoint/commits")
    for filename in ("1", ".1.crc"):
        (commits_dir / filename).unlink()


def test_compaction_drops_cart_events_of_purchased_sessions_and_keeps_them_closed(
    spark, reopen, tmp_path
):
    batches = [
        [("bought", "add_to_cart"), ("open", "add_to_cart")],
        [("bought", "purchase")],
    ]
    batches += [[("bought", "add_to_cart"), ("open", "add_to_cart")]]
    payload = {"product_id": "P", "quantity": 1}
    input_dir = str(tmp_path / "inbox")
    with settings(spark, {MAX_PARTS_KEY: 2}):
        for batch_index, batch in enumerate(batches):
            rows = [
                (10 * batch_index + i, "2025-10-01", "u", *event, payload)
                for i, event in enumerate(batch)
            ]
            make_df(spark, SESSION_EVENTS.schema, rows).write.mode("append").parquet(
                input_dir
            )
            run_available_now(
                carts.track_open_carts(
                    read_file_stream(spark, input_dir, "session_events"), reopen()
                )
            )
    assert values(carts.get_cart_events_table(reopen()).read_changes(), "event_id") == [
        1,
        20,
        21,
    ]
    assert values(
        carts.get_open_carts_table(reopen()).read(), "session_id", "items_count"
    ) == [("open", 2)]


@pytest.mark.parametrize("files", [1, 6], ids=["split first", "in place"])
def test_replay_delivers_all_rows_in_multiple_batches(
    spark, warehouse, small_dir, tmp_path, files
):
    logins_df = read_table(spark, small_dir, "login_events")
    logins_df.repartition(files).write.parquet(get_table_path(tmp_path, "login_events"))
    batch_sizes = []
    stream_df = replay_table(spark, tmp_path, "login_events")
    run_available_now(
        create_foreach_batch_writer(
            stream_df,
            warehouse,
            "sizes",
            lambda batch_df, _: batch_sizes.append(batch_df.count()),
        )
    )
    assert (
        len(batch_sizes) == 3
        and all(batch_sizes)
        and sum(batch_sizes) == logins_df.count()
    )


def test_file_stream_rejects_single_file_path(spark, small_dir):
    with pytest.raises(NotADirectoryError):
        read_file_stream(
            spark, get_table_path(small_dir, "login_events"), "login_events"
        )


def test_small_replay_limits_state_partitions_and_restores_shuffle_config(
    spark, small_dir
):
    with settings(spark, {"spark.sql.shuffle.partitions": 5_000}):
        warehouse = replay_job(
            spark, small_dir, routing.route_inbound, ["inbound_records"]
        )
        assert spark.conf.get("spark.sql.shuffle.partitions") == "5000"
    state_store_dirs = folders.glob_paths(
        spark, f"{warehouse.root}/live/inbound_checkpoint/state/0/[0-9]*"
    )
    assert len(state_store_dirs) == spark.sparkContext.defaultParallelism
