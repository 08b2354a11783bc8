"""Merge-on-read tables: batches are appended on write and reduced to one row per key on read."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.sources import folders
from tillhouse.sources.catalog import quote_sql_string
from tillhouse.sources.files import create_empty_df, read_parquet

MAX_PARTS_KEY = "spark.tillhouse.merge.maxParts"
"""Config key for the number of parts a merge-on-read table may have before they are compacted into one."""

_DEFAULT_MAX_PARTS = 32
_COMPACTED = "compacted"


class MergeOnReadTable:
    """A table whose merges write only the batch. Suits keys, such as user or order IDs, with no partition locality.

    Each batch is written as a part with the next ``version`` and committed by marking its folder complete.
    ``merge_query`` builds the table from the rows of all parts, which it references as ``{changes}``. It must be
    idempotent, because compaction periodically stores its result as a part that supersedes all earlier ones.
    Concurrent writers are not supported.
    """

    def __init__(
        self,
        spark: SparkSession,
        name: str,
        location: str,
        schema: str,
        merge_query: str,
    ):
        self.spark = spark
        self.name = name
        self.location = location
        self._schema = f"{schema}, version int"
        self._fold = merge_query
        self._made: list[folders.ManagedFolder] = []
        self._published_from: int | None = None

    def read(self) -> DataFrame:
        """Read a snapshot of the merged rows. The result is empty before the first merge."""
        return self.spark.sql(self._fold, changes=self.read_changes())

    def read_changes(self) -> DataFrame:
        """Read the unmerged rows of all active parts, including their ``version``."""
        return read_parquet(self.spark, self._schema, *self._parts().values())

    def merge(
        self,
        batch_df: DataFrame,
        batch_id: int | None = None,
        prune: Callable[[DataFrame], DataFrame] | None = None,
    ) -> DataFrame:
        """Write ``batch_df`` and return the stored batch. The write is skipped if the last merge had this ``batch_id``.

        If the merge triggers compaction of the earlier parts, ``prune`` is applied to drop their obsolete rows.
        """
        parts = self._parts()
        latest_path = parts[max(parts)] if parts else ""
        if batch_id is None or not latest_path.rpartition("/")[2].startswith(
            f"{max(parts, default=0)}.{batch_id}."
        ):
            if len(parts) >= int(
                self.spark.conf.get(MAX_PARTS_KEY, str(_DEFAULT_MAX_PARTS))
            ):
                self._compact(prune(self.read()) if prune else self.read())
            latest_path = self._add_part(
                batch_df, "merge" if batch_id is None else str(batch_id)
            )
        self._publish()
        return read_parquet(self.spark, self._schema, latest_path).drop("version")

    def _parts(self) -> dict[int, str]:
        """Map each version from the last compaction onward to its folder, named ``<version>.<label>.<suffix>``."""
        parsed_paths = [
            (path.rpartition("/")[2].split("."), path)
            for path in folders.completed(self.spark, self.location)
        ]
        base_version = max(
            (
                int(version)
                for (version, label, _), _ in parsed_paths
                if label == _COMPACTED
            ),
            default=0,
        )
        return {
            int(version): path
            for (version, _, _), path in parsed_paths
            if int(version) >= base_version
        }

    def _add_part(self, df: DataFrame, label: str) -> str:
        version = max(self._parts(), default=0) + 1
        columns = [
            F.col(field.name).cast(field.dataType)
            for field in create_empty_df(self.spark, self._schema).schema
        ]
        folder = folders.ManagedFolder(
            self.spark, self.location, prefix=f"{version}.{label}."
        )
        df.withColumn("version", F.lit(version)).select(columns).write.mode(
            "append"
        ).parquet(folder.path)
        folders.mark_complete(self.spark, folder.path)
        self._made.append(folder)
        return folder.path

    def _compact(self, df: DataFrame) -> None:
        """Replace all parts with ``df``. Parts written by earlier runs are not deleted, but are no longer read."""
        self._add_part(df, _COMPACTED)
        self._publish()
        while len(self._made) > 1:
            self._made.pop(0).remove()

    def _publish(self) -> None:
        """Register the active parts in the catalog and update the view ``name`` that merges them."""
        parts = self._parts()
        parts_table = f"{self.name}_parts"
        if self._published_from is None:
            self.spark.sql(
                f"CREATE TABLE IF NOT EXISTS {parts_table} ({self._schema}, part int) USING parquet "
                f"PARTITIONED BY (part) LOCATION {quote_sql_string(self.location)}"
            )
        partition_clauses = " ".join(
            f"PARTITION (part = {version}) LOCATION {quote_sql_string(path)}"
            for version, path in parts.items()
        )
        self.spark.sql(
            f"ALTER TABLE {parts_table} ADD IF NOT EXISTS {partition_clauses}"
        )
        if self._published_from != min(parts):
            changes_subquery = f"(SELECT * EXCEPT (part) FROM {parts_table} WHERE part >= {min(parts)})"
            self.spark.sql(
                f"CREATE OR REPLACE VIEW {self.name} AS {self._fold.format(changes=changes_subquery)}"
            )
            self._published_from = min(parts)
