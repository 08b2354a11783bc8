"""A read-only, string-keyed lookup table that executors memory-map, sorted by the keys' 64-bit xxHash."""

from __future__ import annotations

from collections.abc import Callable, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark import SparkFiles
from pyspark.sql import SparkSession

from tillhouse.sources import folders
from tillhouse.sources.scratch import create_temp_folder

DigestFn = Callable[[bytes], int]


def _compute_digests(keys: Sequence[str], digest: DigestFn) -> np.ndarray:
    return np.fromiter((digest(key.encode()) for key in keys), np.uint64, len(keys))


def serialize(table: pa.Table, digest: DigestFn = xxhash.xxh64_intdigest) -> bytes:
    """Serialize ``table`` as an uncompressed Arrow file, sorted by the digest of its unique ``key`` column."""
    sorted_table = table.append_column(
        "digest", pa.array(_compute_digests(table["key"].to_pylist(), digest))
    ).sort_by("digest")
    sink = pa.BufferOutputStream()
    with pa.ipc.new_file(sink, sorted_table.schema) as writer:
        writer.write_batch(
            pa.record_batch(
                [column.combine_chunks() for column in sorted_table],
                sorted_table.schema,
            )
        )
    return sink.getvalue().to_pybytes()


def distribute_file(spark: SparkSession, content: bytes) -> str:
    """Write a file to shared storage for all executors to fetch, including ones added later, and return its name."""
    name = f"digests-{folders.generate_unique_name()}.arrow"
    path = folders.qualify_path(spark, f"{create_temp_folder(spark).path}/{name}")
    folders.write_bytes(spark, path, content)
    spark.sparkContext.addFile(path)
    return name


class DigestArray:
    """A memory-mapped serialized table. Tasks on the same host share its pages and read only those they probe."""

    def __init__(self, path: str, digest: DigestFn = xxhash.xxh64_intdigest):
        self.rows = pa.ipc.open_file(pa.memory_map(path)).get_batch(0)
        self._digest = digest
        self._sorted = self.rows["digest"].to_numpy()

    @classmethod
    def fetched(cls, name: str) -> DigestArray:
        """Open this executor's local copy of a distributed file."""
        return cls(SparkFiles.get(name))

    def find(self, keys: Sequence[str]) -> np.ndarray:
        """Return each key's row index, or -1 if absent. Hash collisions are resolved by comparing the full strings."""
        digests = _compute_digests(keys, self._digest)
        key_array = pa.array(keys, pa.string())
        result = np.full(len(keys), -1)
        pending = np.arange(len(keys))
        rows = np.searchsorted(self._sorted, digests)
        while len(pending):
            pending = pending[rows < len(self._sorted)]
            rows = rows[rows < len(self._sorted)]
            digest_matches = self._sorted[rows] == digests[pending]
            pending = pending[digest_matches]
            rows = rows[digest_matches]
            key_matches = pc.equal(
                self.rows["key"].take(rows), key_array.take(pending)
            ).to_numpy(zero_copy_only=False)
            result[pending[key_matches]] = rows[key_matches]
            pending = pending[~key_matches]
            rows = rows[~key_matches] + 1
        return result
