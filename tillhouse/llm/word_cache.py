"""A cache from short words to short byte strings, backed by a single fixed-size array.

An equivalent ``dict`` uses three times the memory, and the worker process never fully reclaims it.
"""

from __future__ import annotations

from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tillhouse.llm.arrays import (
    to_binary_array,
    lengths_to_offsets,
    from_bytes,
    splitmix64,
)

_FIELD_BYTES = 24
"""Width of a zero-padded key or value field. The last byte stores the length."""
_BYTE_OFFSETS = np.arange(_FIELD_BYTES, dtype=np.uint8)


def _fits_in_field(column: pa.Array) -> np.ndarray:
    """Return a mask of the strings that fit in a field. Empty strings are excluded: length 0 marks an unused slot."""
    lengths = pc.binary_length(column).to_numpy()
    return (lengths > 0) & (lengths < _FIELD_BYTES)


def _pack_fields(column: pa.Array) -> np.ndarray:
    data, offsets = from_bytes(column)
    fields = np.zeros((len(column), _FIELD_BYTES), np.uint8)
    fields[:, -1] = np.diff(offsets)
    fields[_BYTE_OFFSETS < fields[:, -1:]] = data
    return fields.view(np.uint64)


def _unpack_fields(fields: np.ndarray) -> pa.Array:
    fields = fields.view(np.uint8)
    return to_binary_array(
        fields[_BYTE_OFFSETS < fields[:, -1:]],
        lengths_to_offsets(fields[:, -1]),
        pa.binary(),
    )


class WordCache:
    """Direct-mapped cache: each word hashes to one slot and evicts any existing entry. Lookups compare the full key."""

    def __init__(self, num_slots: int):
        self._keys, self._values = np.zeros(
            (2, num_slots, _FIELD_BYTES // 8), np.uint64
        )

    def __len__(self) -> int:
        return np.count_nonzero(self._keys[:, -1])

    def get(self, words: pa.Array) -> pa.Array:
        """Return the cached value for each word, or null on a cache miss."""
        cacheable_idx = np.flatnonzero(_fits_in_field(words))
        keys = _pack_fields(words.take(cacheable_idx))
        slots = self._slots_of(keys)
        hits = np.flatnonzero((self._keys.take(slots, axis=0) == keys).all(axis=1))
        value_idx = np.full(len(words), -1)
        value_idx[cacheable_idx[hits]] = np.arange(len(hits))
        return _unpack_fields(self._values.take(slots[hits], axis=0)).take(
            pa.array(value_idx, mask=value_idx < 0)
        )

    def put(self, words: pa.Array, values: pa.Array) -> None:
        """Cache the given entries, skipping any whose word or value is empty or too long."""
        cacheable_idx = np.flatnonzero(_fits_in_field(words) & _fits_in_field(values))
        keys = _pack_fields(words.take(cacheable_idx))
        slots, first_idx = np.unique(self._slots_of(keys), return_index=True)
        self._keys[slots], self._values[slots] = keys[first_idx], _pack_fields(
            values.take(cacheable_idx[first_idx])
        )

    def _slots_of(self, keys: np.ndarray) -> np.ndarray:
        hashes = reduce(lambda acc, part: splitmix64(acc ^ part), keys.T, np.uint64(0))
        return (hashes % len(self._keys)).astype(np.int64)
