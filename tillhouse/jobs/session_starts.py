"""Load successful logins into the session starts table in daily increments."""

from __future__ import annotations

import logging
from collections.abc import Callable
from datetime import date, timedelta
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse import defaults
from tillhouse.functions.times import to_calendar_date
from tillhouse.plans.logins import successful_logins
from tillhouse.sources.append_table import AppendTable
from tillhouse.sources.files import DateRange, read_table
from tillhouse.sources.schemas import TIMESTAMP_TYPE, TableSpec
from tillhouse.sources.warehouse import MARTS_NAMESPACE, Warehouse

log = logging.getLogger(__name__)

SESSION_STARTS = TableSpec(
    "session_starts",
    {
        "event_id": "bigint",
        "session_id": "string",
        "user_id": "string",
        "event_time": TIMESTAMP_TYPE,
        "load_day": "date",
        "load_mode": "string",
    },
    by_day=True,
)

_NUM_REPLAY_DAYS = 5


def load_session_starts(
    warehouse: Warehouse,
    read_logins: Callable[[DateRange | None], DataFrame],
    load_date: date | None = None,
) -> AppendTable:
    """Append the session starts for ``load_date`` (default: today), or run a full load if the table is empty.

    ``read_logins`` returns the logins in a date range, or all logins for ``None``. An incremental load reads only that
    date from both source and target. Logins already stored are skipped, so reruns are idempotent. Returns the table.
    """
    load_date = load_date or date.today()
    table = warehouse.append_table(MARTS_NAMESPACE, SESSION_STARTS)
    if table.is_empty():
        mode = "initial"
        session_starts = successful_logins(read_logins(None))
    else:
        existing_ids = table.read((load_date, load_date)).select("event_id")
        daily_logins = successful_logins(read_logins((load_date, load_date)), load_date)
        mode = "incremental"
        session_starts = daily_logins.join(existing_ids, "event_id", "left_anti")
    table.append(
        session_starts.withColumns(
            {"load_day": F.lit(load_date), "load_mode": F.lit(mode)}
        ),
        in_day_folders=True,
    )
    log.info("session starts: %s load for %s", mode, load_date)
    return table


def load_sessions_incremental(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay an initial load, five daily loads ending on the run date and a rerun of the day before; return the table."""
    warehouse = Warehouse.sandbox(spark)
    read_logins = partial(read_table, spark, data_dir, "login_events")
    initial_date = defaults.RUN_DAY - timedelta(days=_NUM_REPLAY_DAYS)
    in_initial_load = F.col("event_time").isNull() | (
        to_calendar_date("event_time") <= initial_date
    )
    load_session_starts(
        warehouse,
        lambda date_range: read_logins(date_range).filter(in_initial_load),
        initial_date,
    )
    for day_offset in range(1, _NUM_REPLAY_DAYS + 1):
        load_session_starts(
            warehouse, read_logins, initial_date + timedelta(days=day_offset)
        )
    return load_session_starts(
        warehouse, read_logins, defaults.RUN_DAY - timedelta(days=1)
    ).read()
