"""The warehouse: a directory of Parquet tables, registered in the Spark catalog with one namespace per layer."""

from __future__ import annotations

import threading
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession

from tillhouse.sources import folders
from tillhouse.sources.append_table import AppendTable
from tillhouse.sources.catalog import ensure_namespace, set_table_location
from tillhouse.sources.files import HISTORY_MARKER_FILE, RAW_NAMESPACE, find_table_path
from tillhouse.sources.folded_table import MergeOnReadTable
from tillhouse.sources.keyed_table import CopyOnWriteTable
from tillhouse.sources.schemas import TABLES, TableSpec
from tillhouse.sources.scratch import generate_temp_path

STAGING_NAMESPACE = "staging"
MARTS_NAMESPACE = "marts"
LIVE_NAMESPACE = "live"

_BUILD_FOLDERS = ("even", "odd")
_BUILD_NUMBER_FILE = "_BUILD"


class Warehouse:
    """Provides access to the tables under ``root``, creating namespaces and tables on first use.

    ``history_dir`` is a data directory of historical rows that seed the raw tables. They are read in place, so opening
    a warehouse copies no data. It is set when the warehouse is first opened and persisted for later runs. ``prefix``
    is prepended to each namespace name so that multiple warehouses can share a catalog.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        history_dir: str | None = None,
        prefix: str = "",
    ):
        self.spark = spark
        self.root = folders.qualify_path(spark, str(root))
        self.history_dir = self._settle_history(
            history_dir and folders.qualify_path(spark, str(history_dir))
        )
        self.prefix = prefix
        self._namespaces: set[str] = set()
        self._append_tables: dict[str, AppendTable] = {}
        self._declaring = threading.Lock()

    @classmethod
    def sandbox(cls, spark: SparkSession, data_dir: str | None = None) -> Warehouse:
        """Create a temporary warehouse, deleted on application exit, seeded from ``data_dir`` without modifying it."""
        return cls(
            spark,
            generate_temp_path(spark),
            data_dir,
            prefix=f"sandbox_{folders.generate_unique_name()}_",
        )

    def namespace(self, layer: str | None) -> str:
        """Return the layer's catalog namespace, creating it if needed. ``None`` selects the session's current one."""
        if layer is None:
            return self.spark.catalog.currentDatabase()
        layer = layer.strip()
        name = f"{self.prefix}{layer}"
        with self._declaring:
            if name not in self._namespaces:
                ensure_namespace(self.spark, name, f"{self.root}/{layer}")
                self._namespaces.add(name)
        return name

    def location(self, layer: str, name: str) -> str:
        """Return the storage path of a table."""
        return f"{self.root}/{layer}/{name}"

    def raw(self, name: str) -> AppendTable:
        """Return the raw table with the given name."""
        return self.append_table(RAW_NAMESPACE, TABLES[name])

    def append_table(self, layer: str, spec: TableSpec) -> AppendTable:
        """Return the append-only table defined by ``spec``, creating it if needed."""
        full_name = f"{self.namespace(layer)}.{spec.name}"
        with self._declaring:
            if full_name not in self._append_tables:
                history_path = (
                    find_table_path(self.spark, self.history_dir, spec.name)
                    if layer == RAW_NAMESPACE
                    else None
                )
                table = AppendTable(
                    self.spark,
                    spec,
                    full_name,
                    self.location(layer, spec.name),
                    history_path,
                )
                table.ensure()
                self._append_tables[full_name] = table
        return self._append_tables[full_name]

    def keyed_table(
        self,
        layer: str,
        name: str,
        schema: str,
        keys: Sequence[str],
        partition_by: str | Column,
    ) -> CopyOnWriteTable:
        """Return a copy-on-write table, whose merges rewrite the affected partitions. The first merge creates it."""
        full_name = f"{self.namespace(layer)}.{name}"
        return CopyOnWriteTable(
            self.spark,
            full_name,
            self.location(layer, name),
            schema,
            keys,
            partition_by,
        )

    def folded_table(
        self, layer: str, name: str, schema: str, merge_sql: str
    ) -> MergeOnReadTable:
        """Return a merge-on-read table, whose merges only append. The first merge creates it."""
        return MergeOnReadTable(
            self.spark,
            f"{self.namespace(layer)}.{name}",
            self.location(layer, name),
            schema,
            merge_sql,
        )

    def publish_view(self, layer: str | None, name: str, query: str) -> DataFrame:
        """Create or replace a view, and return it."""
        full_name = f"{self.namespace(layer)}.{name}"
        self.spark.sql(f"CREATE OR REPLACE VIEW {full_name} AS {query}")
        return self.spark.table(full_name)

    def replace_table(self, layer: str, name: str, df: DataFrame) -> DataFrame:
        """Fully refresh a table from ``df``, and return it.

        Builds alternate between two directories. A build is committed by writing its build number after its data, so
        a failed build leaves the last successful one intact.
        """
        build_number = max(self._builds(layer, name), default=0) + 1
        build_path = f"{self.location(layer, name)}/{_BUILD_FOLDERS[build_number % 2]}"
        df.write.mode("overwrite").parquet(build_path)
        folders.write_line(
            self.spark, f"{build_path}/{_BUILD_NUMBER_FILE}", str(build_number)
        )
        return set_table_location(
            self.spark, f"{self.namespace(layer)}.{name}", build_path, df.schema
        )

    def rebuilt_table(self, layer: str, name: str) -> DataFrame:
        """Return the latest build committed by ``replace_table``, registering the table in the catalog if needed."""
        builds = self._builds(layer, name)
        if not builds:
            raise FileNotFoundError(
                f"{self.location(layer, name)} has never been built."
            )
        build_path = builds[max(builds)]
        schema = self.spark.read.parquet(build_path).schema
        return set_table_location(
            self.spark, f"{self.namespace(layer)}.{name}", build_path, schema
        )

    def _builds(self, layer: str, name: str) -> dict[int, str]:
        """Return the paths of committed builds, keyed by build number."""
        paths = [f"{self.location(layer, name)}/{folder}" for folder in _BUILD_FOLDERS]
        build_numbers = [
            folders.read_line(self.spark, f"{path}/{_BUILD_NUMBER_FILE}")
            for path in paths
        ]
        return {
            int(build_number): path
            for build_number, path in zip(build_numbers, paths)
            if build_number
        }

    def _settle_history(self, requested_dir: str | None) -> str | None:
        """Resolve and validate the history directory, persisting it on first use.

        Serial keys and duplicate checks depend on the historical data, so the directory must never change.
        """
        marker_path = f"{self.root}/{HISTORY_MARKER_FILE}"
        recorded_dir = folders.read_line(self.spark, marker_path)
        history_dir = requested_dir or recorded_dir or None
        if history_dir and not folders.exists(self.spark, history_dir):
            raise FileNotFoundError(f"There is no data folder at {history_dir}.")
        if history_dir and folders.exists(
            self.spark, f"{history_dir}/{HISTORY_MARKER_FILE}"
        ):
            raise ValueError(
                f"{history_dir} is a warehouse, and a warehouse can only start from a data folder."
            )
        if recorded_dir is None:
            folders.write_line(self.spark, marker_path, history_dir or "")
        elif requested_dir and requested_dir != recorded_dir:
            raise ValueError(
                f"The warehouse started from {recorded_dir or 'no history'}, not {requested_dir}; see {marker_path}."
            )
        return history_dir
