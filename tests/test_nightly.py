"""Test that the nightly run matches its jobs' SQL statements run in order, even after interruptions or reruns."""

import pytest

from tests.datasets import connect
from tests.support import assert_same_rows, stopped_at, values
from tillhouse import defaults
from tillhouse.jobs import nightly
from tillhouse.jobs.feeds import rejected_records
from tillhouse.sources.schemas import JSON, RAW_TABLES, TABLES
from tillhouse.statements import load_sql

# All statements in a step read the tables as they were before that step.
STEPS = [
    {"load_login_events": "login_events"},
    {"load_signup_events": "signup_events"},
    {"load_session_events": "session_events"},
    {"book_orders": "shop_orders", "book_order_items": "order_items"},
    {"apply_status_notices": "order_status_events"},
    {"advance_orders": "order_status_events"},
    {"cancellation_refunds": "refund_return_events"},
    {"return_refunds": "refund_return_events"},
]

EXPLICIT_SIGNUP_COLUMNS = [
    "signup_id",
    "user_id",
    "event_time",
    "email",
    "signup_method",
]


def _insert(connection, job, spec):
    columns = connection.table(job).columns
    select_exprs = [name for name in spec.columns if name in columns]
    if spec.key not in columns:
        select_exprs.append(
            f"(SELECT max({spec.key}) FROM {spec.name}) + row_number() OVER (ORDER BY order_id) AS {spec.key}"
        )
    predicate = "outcome = 'loaded'" if "outcome" in columns else "true"
    connection.execute(
        f"INSERT INTO {spec.name} BY NAME SELECT {', '.join(select_exprs)} FROM {job} WHERE {predicate}"
    )


@pytest.fixture(scope="module")
def expected(medium_dir):
    connection = connect(medium_dir)
    for spec in RAW_TABLES:
        connection.execute(f"ALTER VIEW {spec.name} RENAME TO given_{spec.name}")
        connection.execute(f"CREATE TABLE {spec.name} AS FROM given_{spec.name}")
    for step in STEPS:
        for job in step:
            connection.execute(f"CREATE TABLE {job} AS {load_sql('jobs', job)}")
        for job, target in step.items():
            _insert(connection, job, TABLES[target])
    connection.execute(
        f"CREATE TABLE dim_product AS {load_sql('jobs', 'dim_product_backfill')}"
    )
    connection.execute("CREATE VIEW given_dim_product AS FROM dim_product WHERE false")
    return connection


def assert_tables_match(warehouse, expected):
    for name, df in nightly.read_output_tables(warehouse).items():
        columns = EXPLICIT_SIGNUP_COLUMNS if name == "signup_events" else df.columns
        json_columns = TABLES[name].columns_of_type(JSON) if name in TABLES else []
        expected_table = expected.table(name).to_arrow_table()
        assert_same_rows(
            df.select(columns).toArrow(), expected_table.select(columns), json_columns
        )
    rejected_sql = " UNION ALL ".join(
        f"SELECT record_id, outcome FROM load_{feed}_events WHERE outcome <> 'loaded'"
        for feed in ("login", "signup", "session")
    )
    rejected_df = rejected_records(warehouse).read()
    assert values(rejected_df, "record_id", "reason") == sorted(
        expected.sql(rejected_sql).fetchall()
    )


def test_failed_job_blocks_downstream_jobs(reopen, small_dir):
    warehouse = reopen(small_dir)
    with stopped_at(nightly, "book_purchases"):
        nightly.run_nightly(warehouse, small_dir, defaults.RUN_TIME)
    assert not warehouse.raw("session_events").read_loads().isEmpty()
    assert warehouse.raw("order_status_events").read_loads().isEmpty()
    assert nightly.read_output_tables(warehouse)["dim_product"].isEmpty()
