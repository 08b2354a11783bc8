"""Append-only Parquet tables with atomic loads."""

from __future__ import annotations

import re
from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.functions.times import to_calendar_date
from tillhouse.operators.skew import estimate_input_bytes
from tillhouse.sources import folders
from tillhouse.sources.catalog import register_external_table, quote_sql_string
from tillhouse.sources.files import (
    ROW_DATE_COLUMN,
    DateRange,
    read_loads,
    read_parquet,
    read_with_history,
)
from tillhouse.sources.schemas import TableSpec

SOURCE_RECORD_COLUMN = "source_record_id"
"""Lineage column with the ID of a row's inbound record. It is stored with the row so the two stay consistent."""

_SMALL_LOAD_BYTES = 4 << 20
_HISTORY = "history"
_LOAD_ID_PATTERN = re.compile(rf"(?!{_HISTORY}\Z)[A-Za-z0-9_-]+")


class AppendTable:
    """An append-only table with one folder per load, optionally partitioned by date within each load.

    A load is committed by marking its folder complete, so an interrupted write leaves no visible rows.
    ``history`` is the path of existing Parquet data that seeds the table; it is read in place and never modified.
    Concurrent writers are not supported.
    """

    def __init__(
        self,
        spark: SparkSession,
        spec: TableSpec,
        name: str,
        location: str,
        history: str | None = None,
    ):
        self.spark = spark
        self.spec = spec
        self.name = name
        self.location = location
        self.history = history

    def ensure(self) -> None:
        """Create the table in the catalog if it does not exist, and register all committed loads."""
        folders.make_folder(self.spark, self.location)
        self.spark.sql(
            f"CREATE TABLE IF NOT EXISTS {self.name}_loads ({self._load_schema}, load_id string, {ROW_DATE_COLUMN} string) "
            f"USING parquet PARTITIONED BY (load_id, {ROW_DATE_COLUMN}) LOCATION {quote_sql_string(self.location)}"
        )
        self._register(self._loads())
        # Without a partition filter, the optimizer uses a worst-case size estimate instead of the loads' actual size.
        sources = [f"{self.name}_loads WHERE load_id <> ''"]
        if self.history:
            sources.append(f"{self.name}_history")
            schema = (
                self.spark.read.schema(self.spec.schema).parquet(self.history).schema
            )
            partition_cols = folders.discover_partition_columns(
                self.spark, self.history
            )
            register_external_table(
                self.spark, f"{self.name}_history", self.history, schema, partition_cols
            )
        union_sql = " UNION ALL ".join(
            f"SELECT {', '.join(self.spec.columns)} FROM {source}" for source in sources
        )
        self.spark.sql(f"CREATE OR REPLACE VIEW {self.name} AS {union_sql}")

    def read(self, date_range: DateRange | None = None) -> DataFrame:
        """Read a snapshot, optionally for a date range. Later loads are excluded, so no job reads its own output."""
        return read_with_history(
            self.spark, self.spec, self.history, self._loads().values(), date_range
        )

    def is_empty(self) -> bool:
        """Return whether the table has no rows. Date partitions are never empty, so finding one avoids a scan."""
        has_partitions = any(
            folders.glob_paths(self.spark, f"{load_path}/{ROW_DATE_COLUMN}=*")
            for load_path in self._loads().values()
        )
        return not has_partitions and self.read().isEmpty()

    def read_loads(self) -> DataFrame:
        """Read all committed loads with their source record IDs, excluding the history."""
        return self._read_folders(*self._loads().values())

    def read_highest_keys(self) -> DataFrame:
        """Read candidates for the maximum key. File statistics skip keys below the latest load's maximum."""
        keys = self.read().select(self.spec.key)
        latest_load_path = max(
            self._loads().values(),
            key=lambda path: path.rpartition(".")[2],
            default=None,
        )
        lower_bound = (
            latest_load_path
            and self._read_folders(latest_load_path)
            .agg(F.max(self.spec.key))
            .first()[0]
        )
        return (
            keys
            if lower_bound is None
            else keys.filter(F.col(self.spec.key) >= lower_bound)
        )

    def part_ids(self) -> list[str]:
        """Return the IDs of the table's parts: ``history`` if present, and each load ID."""
        return list(self._parts())

    def read_part(self, part_id: str) -> DataFrame:
        """Read one part. Parts are immutable, so incremental jobs only need to read each one once."""
        read_fn = read_parquet if part_id == _HISTORY else read_loads
        return read_fn(self.spark, self.spec.schema, self._parts()[part_id])

    def read_with_days(self, load_id: str) -> DataFrame:
        """Read one load, including its ``row_date`` column."""
        return read_parquet(
            self.spark,
            f"{self.spec.schema}, {ROW_DATE_COLUMN} date",
            self._loads()[load_id],
        )

    def find_load(self, load_id: str) -> DataFrame | None:
        """Return the rows of the given load, or None if it has not been committed."""
        load_path = self._loads().get(load_id)
        return self._read_folders(load_path) if load_path else None

    def append(
        self,
        df: DataFrame,
        load_id: str | None = None,
        expected_rows: int | None = None,
        in_day_folders: bool = False,
    ) -> DataFrame:
        """Append ``df`` as one load and return the stored rows. Missing columns are filled with nulls.

        Passing a ``load_id`` makes the call idempotent: a retry returns the rows stored the first time. If the written
        row count differs from ``expected_rows``, the load fails and is never committed.

        Partitioning a small load with late-arriving rows would create many small files. Unless ``in_day_folders`` is
        set, small loads are sorted by a date column instead, so scans can skip data using column statistics.
        """
        load_id = load_id or f"load-{folders.generate_unique_name()}"
        if not _LOAD_ID_PATTERN.fullmatch(load_id):
            raise ValueError(
                f"Bad load id {load_id!r}: use letters, digits, '_' and '-', and not {_HISTORY!r}."
            )
        if (existing_df := self.find_load(load_id)) is not None:
            return existing_df
        input_columns = set(df.columns)
        columns = [
            (F.col(name) if name in input_columns else F.lit(None))
            .cast(data_type)
            .alias(name)
            for name, data_type in {
                **self.spec.stored_types,
                SOURCE_RECORD_COLUMN: "bigint",
            }.items()
        ]
        load_path = f"{self.location}/{load_id}.{datetime.now(UTC):%Y%m%dT%H%M%S}-{folders.generate_unique_name()}"
        if self.spec.by_day:
            time_col = self.spec.time or (
                ROW_DATE_COLUMN if ROW_DATE_COLUMN in input_columns else F.lit(None)
            )
            dated_df = df.select(
                *columns, to_calendar_date(time_col).alias(ROW_DATE_COLUMN)
            )
            if in_day_folders or estimate_input_bytes(df) > _SMALL_LOAD_BYTES:
                dated_df.hint("rebalance", ROW_DATE_COLUMN).write.partitionBy(
                    ROW_DATE_COLUMN
                ).parquet(load_path)
            else:
                dated_df.sortWithinPartitions(ROW_DATE_COLUMN).write.parquet(load_path)
        else:
            df.select(columns).write.parquet(load_path)
        if (
            expected_rows is not None
            and (actual_rows := self._read_folders(load_path).count()) != expected_rows
        ):
            raise RuntimeError(
                f"{load_path} holds {actual_rows} rows instead of {expected_rows}."
            )
        folders.mark_complete(self.spark, load_path)
        self._register({load_id: load_path})
        return self._read_folders(load_path)

    @property
    def _load_schema(self) -> str:
        return f"{self.spec.schema}, {SOURCE_RECORD_COLUMN} bigint"

    def _loads(self) -> dict[str, str]:
        """Map each committed load ID to its folder, which is named ``<load_id>.<start time>-<unique suffix>``."""
        committed_paths = folders.completed(self.spark, self.location)
        return {
            path.rpartition("/")[2].partition(".")[0]: path for path in committed_paths
        }

    def _parts(self) -> dict[str, str]:
        return ({_HISTORY: self.history} if self.history else {}) | self._loads()

    def _read_folders(self, *paths: str) -> DataFrame:
        return read_loads(self.spark, self._load_schema, *paths)

    def _register(self, load_paths: dict[str, str]) -> None:
        partition_clauses = []
        for load_id, load_path in load_paths.items():
            paths_by_date = {
                path.rpartition("=")[2]: path
                for path in folders.glob_paths(
                    self.spark, f"{load_path}/{ROW_DATE_COLUMN}=*"
                )
            }
            partition_clauses += [
                f"PARTITION (load_id = {quote_sql_string(load_id)}, {ROW_DATE_COLUMN} = {quote_sql_string(row_date)}) LOCATION {quote_sql_string(path)}"
                for row_date, path in (paths_by_date or {"any": load_path}).items()
            ]
        if partition_clauses:
            self.spark.sql(
                f"ALTER TABLE {self.name}_loads ADD IF NOT EXISTS {' '.join(partition_clauses)}"
            )
