"""Vectorized word tokenization into arrays of offsets and 64-bit hashes, with no per-word Python objects."""

import re
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

_GOLDEN_RATIO = np.uint64(0x9E3779B97F4A7C15)
_LOW_BYTES = np.array([(1 << 8 * n) - 1 for n in range(9)], np.uint64)


def build_byte_class(pattern: bytes) -> bytes:
    """Build a 256-entry lookup table marking the byte values that match ``pattern``."""
    return bytes(bool(re.fullmatch(pattern, bytes([value]))) for value in range(256))


NOT_SPACE = build_byte_class(rb"[^\x20\x09-\x0D]")
# Digits, letters and all non-ASCII bytes. Assumes lowercased text.
ALPHANUMERIC = build_byte_class(rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]")


@dataclass(frozen=True)
class TokenizedTexts:
    """A batch of newline-terminated texts concatenated in ``data``, with their word offsets.

    Text ``t`` starts at byte ``offsets[t]`` and contains words ``bounds[t]`` up to ``bounds[t + 1]`` (exclusive).
    Word ``w`` is ``data[starts[w]:ends[w]]`` and belongs to text ``owners[w]``.
    """

    data: bytes
    offsets: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    bounds: np.ndarray
    owners: np.ndarray

    def counts(self) -> np.ndarray:
        """Return the number of words in each text."""
        return np.diff(self.bounds)

    def hashes(self) -> np.ndarray:
        """Return the hash of each word."""
        return hash_byte_ranges(self.data, self.starts, self.ends)

    def window_starts(self, length: int) -> np.ndarray:
        """Return the start index of every window of ``length`` words that lies within a single text."""
        end_text_ids = self.owners[length - 1 :]
        return np.flatnonzero(self.owners[: len(end_text_ids)] == end_text_ids)

    def sum_per_text(self, values: np.ndarray) -> np.ndarray:
        """Sum per-word ``values`` by text."""
        sums = np.bincount(self.owners, values, len(self.offsets) - 1)
        return sums.astype(np.float64 if values.dtype.kind == "f" else np.int64)

    def count_bytes(self, byte_class: bytes) -> np.ndarray:
        """Count the bytes in each text that belong to ``byte_class`` (see :func:`build_byte_class`)."""
        return np.add.reduceat(
            byte_class_mask(self.data, byte_class), self.offsets[:-1], dtype=np.int64
        )


def split_words(
    texts: pa.Array, word_bytes: bytes = NOT_SPACE, lower: bool = True
) -> TokenizedTexts:
    """Tokenize texts into maximal runs of ``word_bytes``, lowercasing ASCII letters first if ``lower`` is set."""
    texts = pc.ascii_lower(texts) if lower else texts
    data, offsets = to_utf8_buffer(
        pc.binary_join_element_wise(
            texts, pa.scalar("", texts.type), pa.scalar("\n", texts.type)
        )
    )
    edges = np.flatnonzero(np.diff(byte_class_mask(data, word_bytes), prepend=False))
    starts = edges[0::2].copy()
    ends = edges[1::2].copy()
    bounds = np.searchsorted(starts, offsets)
    return TokenizedTexts(
        data,
        offsets,
        starts,
        ends,
        bounds,
        np.repeat(np.arange(len(texts)), np.diff(bounds)),
    )


def to_utf8_buffer(texts: pa.Array) -> tuple[bytes, np.ndarray]:
    """Return the concatenated UTF-8 bytes, and each text's start offset followed by the final end offset."""
    encoded = texts.cast(pa.large_binary()).to_pylist()
    return b"".join(encoded), np.cumsum([0, *map(len, encoded)])


def byte_class_mask(data: bytes, byte_class: bytes) -> np.ndarray:
    """Return a boolean mask of the bytes that belong to ``byte_class`` (see :func:`build_byte_class`)."""
    return np.frombuffer(data.translate(byte_class), bool)


def expand_group_indices(group_sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return each element's group index and position within its group, for contiguous groups of the given sizes."""
    group_ids = np.repeat(np.arange(len(group_sizes)), group_sizes)
    return (
        group_ids,
        np.arange(len(group_ids)) - (np.cumsum(group_sizes) - group_sizes)[group_ids],
    )


def hash_byte_ranges(data: bytes, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Hash byte ranges of any length, eight bytes at a time."""
    uint64_view = np.ndarray(len(data) + 1, "<u8", data + bytes(8), strides=(1,))
    range_ids, chunk_indices = expand_group_indices(
        np.maximum((ends - starts + 7) >> 3, 1)
    )
    chunk_starts = starts[range_ids] + (chunk_indices << 3)
    remaining_bytes = ends[range_ids] - chunk_starts
    chunk_hashes = splitmix64_mix(
        uint64_view[chunk_starts] & _LOW_BYTES[np.minimum(remaining_bytes, 8)]
    )
    hashes = np.zeros(len(starts), np.uint64)
    np.add.at(
        hashes,
        range_ids,
        splitmix64_mix(chunk_hashes + remaining_bytes.view(np.uint64) * _GOLDEN_RATIO),
    )
    return hashes


def hash_tuples(columns: np.ndarray) -> np.ndarray:
    """Hash tuples of integers, given as one array per tuple position."""
    multipliers = splitmix64_mix(
        np.arange(1, len(columns) + 1, dtype=np.uint64) * _GOLDEN_RATIO
    ) | np.uint64(1)
    sums = np.zeros(columns.shape[1], np.uint64)
    for column, multiplier in zip(columns, multipliers, strict=True):
        sums += np.multiply(column, multiplier, dtype=np.uint64, casting="unsafe")
    return splitmix64_mix(sums)


def sliding_windows(values: np.ndarray, length: int) -> np.ndarray:
    """Return all windows of ``length`` consecutive values, with shape ``(length, n_windows)``."""
    if len(values) < length:
        return np.empty((length, 0), values.dtype)
    return np.lib.stride_tricks.sliding_window_view(values, length).T


def splitmix64_mix(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijective mixing function on 64-bit integers."""
    mixed = values ^ (values >> np.uint64(30))
    mixed *= np.uint64(0xBF58476D1CE4E5B9)
    mixed ^= mixed >> np.uint64(27)
    mixed *= np.uint64(0x94D049BB133111EB)
    mixed ^= mixed >> np.uint64(31)
    return mixed
