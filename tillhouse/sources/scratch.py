"""Temporary storage in the cluster's shared checkpoint directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillhouse.sources import folders


def is_local_mode(spark: SparkSession) -> bool:
    """Return whether Spark is in local mode, where tasks run in the driver JVM."""
    master = spark.sparkContext.master
    return master == "local" or master.startswith("local[")


def get_scratch_root(spark: SparkSession) -> str:
    """The library's part of the folder that ``spark.checkpoint.dir`` names.

    Without that setting it lies in Spark's warehouse folder, unless that is on a disk that other machines cannot see.
    """
    root = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    if not root:
        root = folders.qualify_path(
            spark, f"{spark.conf.get('spark.sql.warehouse.dir')}/_scratch"
        )
        if root.startswith("file:") and not is_local_mode(spark):
            raise RuntimeError(
                "Set spark.checkpoint.dir to a folder that every executor can reach."
            )
    return f"{root.rstrip('/')}/tillhouse"


def create_temp_folder(spark: SparkSession) -> folders.ManagedFolder:
    """Create a temporary folder under the scratch root. It is deleted on application exit, if not removed earlier."""
    folder = folders.ManagedFolder(spark, get_scratch_root(spark))
    folder.remove_at_exit()
    return folder


def generate_temp_path(spark: SparkSession) -> str:
    """Return a unique path under the scratch root. Data written there is deleted on application exit."""
    return f"{create_temp_folder(spark).path}/data"


def materialize(df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` as Parquet to ``path``, which must not exist yet, and read it back."""
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def pin(df: DataFrame) -> DataFrame:
    """Checkpoint ``df`` as Parquet under the scratch root and return the materialized DataFrame.

    This truncates the lineage and survives executor loss. Unlike an RDD checkpoint, the result supports column
    pruning and gives the optimizer accurate size statistics.
    """
    return materialize(df, generate_temp_path(df.sparkSession))


class IterationCheckpointer:
    """Checkpoints each iteration of a loop, keeping at most two checkpoints in storage at a time."""

    def __init__(self) -> None:
        self._latest: folders.ManagedFolder | None = None

    def pin(self, df: DataFrame) -> DataFrame:
        """Checkpoint ``df`` and delete the previous checkpoint, which must not be read again."""
        folder = create_temp_folder(df.sparkSession)
        checkpointed_df = materialize(df, f"{folder.path}/data")
        if self._latest:
            self._latest.remove()
        self._latest = folder
        return checkpointed_df
