"""Hadoop FileSystem helpers for operations missing from the DataFrame API. They work on any storage Spark can write to."""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import closing, contextmanager

from pyspark.sql import SparkSession

_COMPLETE = "_COMPLETE"
_PIECE_BYTES = 4 << 20


def _resolve_hadoop_path(spark: SparkSession, path: str):
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def generate_unique_name() -> str:
    """Generate a random name that is unique across runs."""
    return uuid.uuid4().hex[:16]


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return ``path`` as a fully qualified URI. The catalog would resolve a relative path against its own folder."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or folder exists at ``path``."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.exists(hadoop_path)


def is_folder(spark: SparkSession, path: str) -> bool:
    """Return whether ``path`` is a folder."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.isDirectory(hadoop_path)


def make_folder(spark: SparkSession, path: str) -> None:
    """Create a folder and its parents if they do not exist."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    fs.mkdirs(hadoop_path)


def write_bytes(spark: SparkSession, path: str, content: bytes) -> None:
    """Write ``content`` to a file, sending it to the JVM in chunks."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    with closing(fs.create(hadoop_path)) as stream:
        for offset in range(0, len(content), _PIECE_BYTES):
            stream.write(content[offset : offset + _PIECE_BYTES])


def write_line(spark: SparkSession, path: str, line: str) -> None:
    """Write a file containing a single newline-terminated line."""
    write_bytes(spark, path, f"{line}\n".encode())


def read_line(spark: SparkSession, path: str) -> str | None:
    """Read the line written by ``write_line``. Return None if the file is missing or only partially written."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    if not fs.exists(hadoop_path):
        return None
    with closing(fs.open(hadoop_path)) as stream:
        line, newline, _ = bytes(stream.readAllBytes()).decode().partition("\n")
    return line if newline else None


def glob_paths(spark: SparkSession, pattern: str) -> list[str]:
    """Return the sorted paths that match a glob pattern."""
    fs, hadoop_path = _resolve_hadoop_path(spark, pattern)
    return sorted(
        status.getPath().toString() for status in fs.globStatus(hadoop_path) or []
    )


def discover_partition_columns(spark: SparkSession, path: str) -> list[str]:
    """Infer partition columns from the Hive-style ``column=value`` folders under ``path``, outermost first."""
    columns = []
    while partition_paths := glob_paths(spark, f"{path}/*=*"):
        path = partition_paths[0]
        columns.append(path.rpartition("/")[2].partition("=")[0])
    return columns


def touch(spark: SparkSession, path: str) -> None:
    """Create an empty file if it does not exist."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    fs.createNewFile(hadoop_path)


def mark_complete(spark: SparkSession, folder: str) -> None:
    """Commit ``folder`` by writing a completion marker. Creating a single file is atomic even on object stores."""
    touch(spark, f"{folder}/{_COMPLETE}")


def completed(spark: SparkSession, parent: str) -> list[str]:
    """List the folders in ``parent`` that have a completion marker."""
    return [
        marker_path.removesuffix(f"/{_COMPLETE}")
        for marker_path in glob_paths(spark, f"{parent}/*/{_COMPLETE}")
    ]


class ManagedFolder:
    """A new, uniquely named folder in ``parent``. These are the only folders that the library deletes."""

    def __init__(self, spark: SparkSession, parent: str, prefix: str = ""):
        self.path = f"{parent}/{prefix}{generate_unique_name()}"
        self._system, self._made = _resolve_hadoop_path(spark, self.path)
        self._system.mkdirs(self._made)

    def remove_at_exit(self) -> None:
        """Schedule the folder for deletion when the application exits."""
        self._system.deleteOnExit(self._made)

    def remove(self) -> None:
        """Delete the folder, starting with its completion marker so a partial delete never appears committed."""
        self._system.delete(self._made.suffix(f"/{_COMPLETE}"), False)
        self._system.delete(self._made, True)
        self._system.cancelDeleteOnExit(self._made)


@contextmanager
def folder_until_success(spark: SparkSession, parent: str) -> Iterator[str]:
    """Create a temporary folder in ``parent`` that is deleted on success and kept for recovery on failure."""
    folder = ManagedFolder(spark, parent)
    yield folder.path
    folder.remove()
