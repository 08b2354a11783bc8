"""Content-defined chunking: a rolling hash selects the boundaries, so identical passages are split the same way."""

from __future__ import annotations

import numpy as np
import pyarrow as pa

from tillhouse.llm.arrays import to_binary_array, distinct, from_bytes, splitmix64

_WINDOW_BYTES = 16
_MIN_GAP_BYTES = 8
_GEAR_TABLE = splitmix64(np.arange(256)).astype(np.uint16)


def split_into_chunks(texts: pa.Array, mean_bytes: int) -> tuple[pa.Array, np.ndarray]:
    """Return the chunks of ``texts`` and per-text offsets. A boundary may split a word, but never a character.

    Uses the gear hash of FastCDC (Xia et al., 2016): each byte adds a random value and shifts out the oldest.
    """
    data, text_offsets = from_bytes(texts)
    hashes, width = _GEAR_TABLE.take(data), 1
    while width < _WINDOW_BYTES:
        hashes[width:] += hashes[:-width] << width
        width *= 2
    cut_points = np.flatnonzero(hashes[:-1] < (1 << 16) // mean_bytes) + 1
    is_char_boundary = data[cut_points] & 0xC0 != 0x80
    has_full_window = (
        cut_points
        - text_offsets[np.searchsorted(text_offsets, cut_points, "right") - 1]
        >= _WINDOW_BYTES
    )
    cut_points = cut_points[is_char_boundary & has_full_window]
    chunk_offsets = distinct(
        np.concatenate(
            [cut_points[np.diff(cut_points, prepend=0) >= _MIN_GAP_BYTES], text_offsets]
        )
    )
    return to_binary_array(data, chunk_offsets, pa.string()), np.searchsorted(
        chunk_offsets, text_offsets
    )
