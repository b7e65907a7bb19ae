"""Arrow text columns as flat byte arrays for numpy."""

from __future__ import annotations

import numpy as np
import pyarrow as pa


def text_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """UTF-8 bytes of all values end to end, and where each value starts.

    The second array has one more entry than the column, the total length.
    Null values count as empty.
    """
    column = column.fill_null("").cast(pa.large_binary())
    offsets = np.frombuffer(column.buffers()[1], "<i8", len(column) + 1, column.offset * 8)
    if not len(column) or offsets[-1] == offsets[0]:
        return np.empty(0, np.uint8), np.zeros(len(column) + 1, np.int64)
    data = np.frombuffer(column.buffers()[2], np.uint8, offsets[-1] - offsets[0], offsets[0])
    return data, offsets - offsets[0]


def words8(data: np.ndarray) -> np.ndarray:
    """The eight bytes from every position on, as one little-endian number each."""
    if len(data) < 8:
        return np.empty(0, "<u8")
    return np.ndarray(len(data) - 7, "<u8", np.ascontiguousarray(data).data, strides=(1,))
