"""Tests for date-partitioned tables: history import and pruning on single-day reads."""

from datetime import date
from urllib.parse import unquote, urlparse

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from tests.support import stopped_at, table, values, write_tables
from tillhouse.jobs.history import import_history, summarize_imported_days
from tillhouse.jobs.product_snapshot import write_snapshot
from tillhouse.jobs.session_starts import load_session_starts
from tillhouse.sources import folders
from tillhouse.sources.append_table import AppendTable
from tillhouse.sources.files import ROW_DATE_COLUMN, read_table, get_table_path
from tillhouse.sources.keyed_table import CopyOnWriteTable
from tillhouse.sources.schemas import RAW_TABLES

DAY = date(2025, 10, 2)
TIMES = [
    "2025-10-01 23:59:59.9",
    "2025-10-02 00:00",
    "2025-10-02 23:59:59.9",
    "2025-10-20 00:00",
    None,
]


@pytest.fixture(scope="module")
def shop(spark, tmp_path_factory):
    return write_tables(
        tmp_path_factory.mktemp("days"),
        login_events=[
            (n + 8, time, "u", "s", "success") for n, time in enumerate(TIMES)
        ],
        shop_orders=[(f"O{n}", time) for n, time in enumerate(TIMES)],
        order_items=[(n, f"O{n}", "P", None, None, 1, n) for n in range(5)],
        products=[("P", None, None, 9, None, TIMES[0])],
    )


def count_input_file_rows(df):
    return sum(
        pq.read_metadata(unquote(urlparse(path).path)).num_rows
        for path in df.inputFiles()
    )


def count_scanned_rows(executed_df):
    scan = executed_df._jdf.queryExecution().executedPlan().collectLeaves().head()
    return scan.metrics().apply("numOutputRows").value()


def spy_on_input_row_counts(monkeypatch, owner, method):
    """Patch ``owner.method`` and return a list that records the input-file row count of each DataFrame passed to it."""
    original, row_counts = getattr(owner, method), []

    def spy(self, df, **kwargs):
        row_counts.append(count_input_file_rows(df))
        return original(self, df, **kwargs)

    monkeypatch.setattr(owner, method, spy)
    return row_counts


def test_interrupted_import_resumes_without_duplicates(spark, reopen, shop):
    with stopped_at(folders, "mark_complete", call=4):
        import_history(reopen(), shop)
    warehouse = reopen()
    import_history(warehouse, shop)
    for spec in RAW_TABLES:
        raw_table = warehouse.raw(spec.name)
        assert (
            values(raw_table.read())
            == values(spark.table(raw_table.name))
            == values(read_table(spark, shop, spec.name))
        )
    daily_summaries = values(summarize_imported_days(warehouse))
    assert {
        ("login_events", DAY, 2, "9", "10"),
        ("order_items", None, 1, "4", "4"),
    } < set(daily_summaries)
    assert ("products", None, 1, "P", "P") in daily_summaries


def test_append_with_row_count_mismatch_is_not_committed(spark, warehouse):
    with pytest.raises(RuntimeError, match="1 rows instead of 2"):
        warehouse.raw("login_events").append(
            table(spark, "login_events", (1,)), expected_rows=2
        )
    assert warehouse.raw("login_events").is_empty()


def test_daily_jobs_read_only_files_for_target_date(warehouse, shop, monkeypatch):
    import_history(warehouse, shop)
    merge_counts = spy_on_input_row_counts(monkeypatch, CopyOnWriteTable, "merge")
    append_counts = spy_on_input_row_counts(monkeypatch, AppendTable, "append")
    assert values(write_snapshot(warehouse, DAY), "product_price") == [1, 2]
    # One product, the day's two orders and their two line items, and the line item with a null date.
    assert merge_counts == [6]
    for _ in range(2):
        session_starts = load_session_starts(
            warehouse, warehouse.raw("login_events").read, DAY
        )
    assert append_counts == [5, 2 + 2] and session_starts.read().count() == 5


def test_date_partitioned_history_uses_partition_pruning(spark, shop, tmp_path):
    dated_df = read_table(spark, shop, "login_events").withColumn(
        ROW_DATE_COLUMN, F.to_date("event_time")
    )
    dated_df.write.partitionBy(ROW_DATE_COLUMN).parquet(
        get_table_path(tmp_path, "login_events")
    )
    df = read_table(spark, tmp_path, "login_events", (DAY, DAY))
    assert len(df.collect()) == count_scanned_rows(df) == 2


@pytest.mark.parametrize(
    "size, most_scanned",
    [(400_000, 60_000), (1_000_000, 50_000)],
    ids=["sorted", "in folders"],
)
def test_single_day_read_avoids_full_scan(spark, warehouse, size, most_scanned):
    event_time_expr = (
        "TIMESTAMP_NTZ '2025-10-01 12:00' + make_dt_interval(id % 20) AS event_time"
    )
    warehouse.raw("login_events").append(
        spark.range(size, numPartitions=1).selectExpr("id AS event_id", event_time_expr)
    )
    df = warehouse.raw("login_events").read((DAY, DAY)).select("event_id")
    assert len(df.collect()) == size // 20 and count_scanned_rows(df) <= most_scanned
