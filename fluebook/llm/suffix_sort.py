"""Depth-limited suffix sorting, and minimizers that assign equal windows to the same bucket."""

import numpy as np

from fluebook.llm.words import splitmix64_mix


def sort_suffixes(
    data: np.ndarray, suffixes: np.ndarray, is_group_start: np.ndarray, depth: int
) -> tuple[np.ndarray, np.ndarray]:
    """Sort suffixes of ``data`` by their first ``depth`` bytes, using a stable most-significant-digit radix sort.

    ``suffixes`` holds start positions grouped by bucket, and ``is_group_start`` marks the first of each bucket.
    Each pass splits every group on the next few bytes, and singleton groups are skipped in later passes.
    Return the sorted suffixes and a mask marking the first suffix in each group of equal windows.
    """
    uint64_view = np.ndarray(
        len(data), ">u8", np.append(data, np.zeros(8, np.uint8)), strides=(1,)
    )
    sorted_suffixes = suffixes.copy()
    is_group_start = is_group_start.copy()
    positions = np.arange(len(suffixes))
    tied_suffixes = suffixes
    tied_start_mask = is_group_start
    sorted_depth = 0
    while sorted_depth < depth and len(tied_suffixes):
        keys = np.cumsum(tied_start_mask, dtype=np.uint64)
        # Use the widest digit that fits in a 64-bit sort key alongside the group id.
        width = min((64 - int(keys[-1]).bit_length()) // 8, depth - sorted_depth)
        digits = uint64_view[sorted_depth:][tied_suffixes] >> np.uint64(64 - 8 * width)
        sorted_depth += width
        if (tied_start_mask[1:] | (digits[1:] == digits[:-1])).all():
            continue
        keys = keys << np.uint64(8 * width) | digits
        order = np.argsort(keys, kind="stable")
        tied_suffixes = tied_suffixes[order]
        tied_start_mask = is_run_start(keys[order])
        sorted_suffixes[positions], is_group_start[positions] = (
            tied_suffixes,
            tied_start_mask,
        )
        still_tied = np.flatnonzero(
            ~(tied_start_mask & np.append(tied_start_mask[1:], True))
        )
        positions = positions[still_tied]
        tied_suffixes = tied_suffixes[still_tied]
        tied_start_mask = tied_start_mask[still_tied]
    return sorted_suffixes, is_group_start


def compute_minimizers(
    data: np.ndarray, window_bytes: int, anchor_bytes: int, seed: int
) -> np.ndarray:
    """Return each ``window_bytes`` window's minimizer: the smallest hash of any ``anchor_bytes`` substring in it.

    Equal windows have equal minimizers, as do runs of about ``(window_bytes - anchor_bytes) / 2`` adjacent windows.
    """
    hashes = splitmix64_mix(
        np.arange(256, dtype=np.uint64) + np.uint64(256 * seed + 1)
    )[data]
    for step in _doubling_steps(anchor_bytes):
        mixed = hashes[:-step] * np.uint64(0x9E3779B97F4A7C15 + 2 * step)
        mixed ^= mixed >> np.uint64(29)
        mixed += hashes[step:]
        hashes = mixed
    hashes *= np.uint64(0xBF58476D1CE4E5B9)
    for step in _doubling_steps(window_bytes - anchor_bytes + 1):
        hashes = np.minimum(hashes[:-step], hashes[step:])
    return hashes


def is_run_start(values: np.ndarray) -> np.ndarray:
    """Return a mask marking the first element of each run of equal values."""
    return np.append(True, values[1:] != values[:-1])[: len(values)]


def _doubling_steps(length: int) -> list[int]:
    """Return the shifts that grow a span from one element to ``length`` by merging it with shifted copies."""
    return [
        min(2**power, length - 2**power) for power in range((length - 1).bit_length())
    ]
