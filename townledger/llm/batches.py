"""Flat NumPy views of Arrow batches for vectorized text operators."""

from collections.abc import Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc


def slice_by_size(batches: Iterable[pa.Array], max_size: int) -> Iterator[pa.Array]:
    """Split string, binary or list arrays into slices of at most ``max_size`` bytes or items, plus one value.

    Spark batches can be tens of megabytes, and a NumPy kernel needs several times its input size in memory. Slicing
    keeps task memory independent of the batch size. Order is preserved, and individual values are never split.
    """
    for values in batches:
        is_list = pa.types.is_list(values.type) or pa.types.is_large_list(values.type)
        lengths = pc.list_value_length(values) if is_list else pc.binary_length(values)
        sizes = lengths.fill_null(0).to_numpy().astype(np.int64) + 1
        slice_ids = (np.cumsum(sizes) - sizes) // max_size
        for start, stop in pairwise(
            [*np.flatnonzero(np.diff(slice_ids, prepend=-1)), len(values)]
        ):
            yield values[start:stop]


def flatten_to_bytes(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of ``values`` and the offsets that delimit them. Nulls are treated as empty."""
    values = values.cast(pa.large_binary()).fill_null(b"")
    _, offset_buffer, data_buffer = values.buffers()
    offsets = np.frombuffer(
        offset_buffer, np.int64, count=len(values) + 1, offset=8 * values.offset
    )
    data = np.frombuffer(data_buffer or b"", np.uint8)
    return data[offsets[0] : offsets[-1]], offsets - offsets[0]
