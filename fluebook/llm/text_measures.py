"""Text quality metrics for detecting short, symbol-heavy or repetitive texts."""

import numpy as np
import pyarrow as pa

from fluebook.llm.hash_arrays import distinct
from fluebook.llm.words import (
    TokenizedTexts,
    build_byte_class,
    hash_byte_ranges,
    split_words,
    hash_tuples,
    sliding_windows,
)

METRIC_COLUMNS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "n_capitals",
)
REPEAT_WINDOW = 5

# Exclude UTF-8 continuation bytes (0x80 to 0xBF) so that each code point is counted once.
_WORD_CHARACTERS = build_byte_class(rb"[^\x20\x09-\x0D\x80-\xBF]")
_SYMBOLS = build_byte_class(rb"[#*$%&|<>]")
_CAPITALS = build_byte_class(rb"[A-Z]")


def compute_text_metrics(texts: pa.Array) -> dict[str, np.ndarray]:
    """Compute the ``METRIC_COLUMNS`` for each text. Words are split on ASCII whitespace and compared exactly.

    ``n_dup_lines`` counts non-blank lines that duplicate an earlier line. ``n_repeat_words`` counts the
    words covered by any 5-gram that occurs more than once in the text.
    """
    words = split_words(texts, lower=False)
    return {
        "n_words": words.counts(),
        "word_chars": words.count_bytes(_WORD_CHARACTERS),
        "n_symbols": words.count_bytes(_SYMBOLS),
        "n_dup_lines": _count_duplicate_lines(words),
        "n_repeat_words": _count_repeated_words(words),
        "n_capitals": words.count_bytes(_CAPITALS),
    }


def _count_duplicate_lines(words: TokenizedTexts) -> np.ndarray:
    ends = np.flatnonzero(np.frombuffer(words.data, np.uint8) == ord("\n"))
    starts = np.append(0, ends[:-1] + 1)
    first_words = np.searchsorted(words.starts, starts)
    has_word = first_words < np.searchsorted(words.starts, ends)
    text_indices = words.owners[first_words[has_word]]
    distinct_positions, _ = distinct(
        hash_byte_ranges(words.data, starts[has_word], ends[has_word])
        + text_indices.view(np.uint64)
    )
    return np.bincount(
        np.delete(text_indices, distinct_positions), minlength=len(words.offsets) - 1
    )


def _count_repeated_words(words: TokenizedTexts) -> np.ndarray:
    starts = words.window_starts(REPEAT_WINDOW)
    hashes = hash_tuples(sliding_windows(words.hashes(), REPEAT_WINDOW))[starts]
    _, codes = distinct(hashes + words.owners[starts].view(np.uint64))
    repeated_starts = starts[np.bincount(codes)[codes] > 1]
    is_covered = np.zeros(len(words.starts), bool)
    for offset in range(REPEAT_WINDOW):
        is_covered[repeated_starts + offset] = True
    return words.sum_per_text(is_covered)
