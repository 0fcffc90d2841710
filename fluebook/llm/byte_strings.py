"""Convert byte string arrays between Arrow and NumPy without creating a Python object per string."""

import numpy as np
import pyarrow as pa


def flat(strings: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of all strings and their offsets, including the end offset of the last string."""
    if not len(strings):
        return np.empty(0, np.uint8), np.zeros(1, np.int64)
    strings = strings.cast(pa.large_binary())
    _, offsets, data = strings.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(strings) + 1, 8 * strings.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def from_lengths(data: np.ndarray, lengths: np.ndarray) -> pa.Array:
    """Split a byte buffer into consecutive strings of the given lengths, without copying."""
    buffers = [None, pa.py_buffer(np.append(0, np.cumsum(lengths))), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.large_binary(), len(lengths), buffers)


def substrings(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> pa.Array:
    """Return ``data[start:end]`` for each start and end. The ranges may overlap."""
    return from_lengths(data.take(concat_ranges(starts, ends)), ends - starts)


def take_prefixes(strings: pa.Array, lengths: np.ndarray) -> pa.Array:
    """Return the first ``lengths[i]`` bytes of each string ``i``."""
    data, offsets = flat(strings)
    prefixes_and_suffixes = from_lengths(
        data, np.stack([lengths, np.diff(offsets) - lengths], axis=1).ravel()
    )
    return prefixes_and_suffixes.take(np.arange(0, len(prefixes_and_suffixes), 2))


def concat_ranges(starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges ``[start, end)`` into one array."""
    lengths = ends - starts
    indices = np.repeat(ends - np.cumsum(lengths), lengths)
    indices += np.arange(len(indices))
    return indices
