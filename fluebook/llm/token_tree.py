"""Incremental token counting for a single text, backed by a segment tree.

A BPE encoder never merges across pre-tokens. If a text is split only at guaranteed pre-token boundaries,
its token count is the sum of its segments' counts, and an edit only affects the segments it overlaps.
"""

import base64
import os
import re
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import accumulate, pairwise
from operator import add
from pathlib import Path

from fluebook.errors import InputError

SEGMENT_CHARS = 256
DEFAULT_RANKS_FILE = "byte_bpe_50k.tiktoken"

# Pre-tokenization regex for the byte-level BPE rank files.
PRE_TOKEN_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
# Matches between two characters that never share a pre-token, regardless of context.
SAFE_BOUNDARY_PATTERN = r"(?<=\S)(?=[ \t\r\n])|(?<=[0-9A-Za-z一-龥])(?=[,.;:，。、])"

_MAX_CHILDREN = 8
_MAX_CACHE_ENTRIES = 500_000
_MAX_CACHED_LENGTH = 64


@dataclass(frozen=True)
class Tokenizer:
    """A BPE vocabulary, its pre-tokenization regex, and a regex that finds safe boundaries from two adjacent characters."""

    ranks: dict[bytes, int]
    pre_token: str = PRE_TOKEN_PATTERN
    boundary: str = SAFE_BOUNDARY_PATTERN

    @classmethod
    def from_file(cls, path: str | None = None) -> "Tokenizer":
        """Load a tiktoken rank file from ``path``, or the default file in ``TOKENIZER_DIR``."""
        if not path and not os.environ.get("TOKENIZER_DIR"):
            raise InputError(
                f"Pass the path of a rank file, or set TOKENIZER_DIR to a folder with {DEFAULT_RANKS_FILE}"
            )
        ranks_file = Path(path or Path(os.environ["TOKENIZER_DIR"], DEFAULT_RANKS_FILE))
        if not ranks_file.is_file():
            raise InputError(f"Missing rank file: {ranks_file}")
        lines = ranks_file.read_bytes().splitlines()
        return cls(
            {
                base64.b64decode(token): int(rank)
                for token, rank in map(bytes.split, lines)
            }
        )


class _TokenCountCache(dict):
    """Cache of token counts by pre-token. A pre-token is encoded on a cache miss."""

    def __init__(self, ranks: dict[bytes, int]):
        # Imported lazily, here and below, so the other operators don't depend on tokenizer packages.
        import tiktoken

        self._encoding = tiktoken.Encoding(
            "whole", pat_str=r"(?s).+", mergeable_ranks=ranks, special_tokens={}
        )

    def __missing__(self, pre_token: str) -> int:
        n_tokens = len(self._encoding.encode_ordinary(pre_token))
        if len(self) >= _MAX_CACHE_ENTRIES:
            self.clear()
        if len(pre_token) <= _MAX_CACHED_LENGTH:
            self[pre_token] = n_tokens
        return n_tokens


class Segmenter:
    """Splits text at the first safe boundary after every ``segment_chars`` characters and counts tokens per segment."""

    def __init__(self, tokenizer: Tokenizer, segment_chars: int = SEGMENT_CHARS):
        import regex

        self._counts = _TokenCountCache(tokenizer.ranks)
        self._segment_chars = max(segment_chars, 1)
        self._pre_token = regex.compile(tokenizer.pre_token)
        self._boundary = re.compile(tokenizer.boundary)

    def measure(self, text: str) -> tuple[list[int], list[int]]:
        """Return the character count and token count of each segment."""
        char_counts, token_counts, start = [], [], 0
        while start < len(text):
            match = self._boundary.search(text, start + self._segment_chars)
            # Merge a short remainder into the current segment, so a small insertion doesn't create a new leaf.
            end = (
                match.start()
                if match and 2 * (len(text) - match.start()) > self._segment_chars
                else len(text)
            )
            char_counts.append(end - start)
            pre_tokens = self._pre_token.findall(text[start:end], concurrent=False)
            token_counts.append(sum(map(self._counts.__getitem__, pre_tokens)))
            start = end
        return char_counts, token_counts


@dataclass(slots=True)
class _Node:
    """A leaf holding one segment's text, or an internal node holding its children's totals."""

    n_chars: int
    n_tokens: int
    text: str = ""
    children: Sequence["_Node"] = ()


class TokenTree:
    """A balanced tree of text segments that tracks character and token counts per subtree.

    An edit rebuilds only the ancestors of the affected leaves, and a node with too many children is split.
    Its cost is therefore linear in the edit size and logarithmic in the text length.

    The sums are serialized as array-backed binary trees: node 1 is the root, node ``n`` has children ``2n``
    and ``2n + 1``, and the second half of the array holds the leaves, some of which may be empty.
    """

    def __init__(
        self, text: str, char_counts: Sequence[int], token_counts: Sequence[int]
    ):
        self._root = _build_root(_build_leaves(text, char_counts, token_counts))

    @classmethod
    def of(cls, text: str, segmenter: Segmenter) -> "TokenTree":
        """Build a tree by tokenizing the full text."""
        return cls(text, *segmenter.measure(text))

    @classmethod
    def restored(
        cls, text: str, char_sums: list[int], token_sums: list[int]
    ) -> "TokenTree":
        """Deserialize the output of :meth:`stored` without re-tokenizing."""
        return cls(
            text, char_sums[len(char_sums) // 2 :], token_sums[len(token_sums) // 2 :]
        )

    def stored(self) -> tuple[str, list[int], list[int]]:
        """Serialize the tree as ``(text, char_sums, token_sums)``."""
        leaves = [
            leaf for _, leaf in _iter_leaves_in_range(self._root, 0, self._root.n_chars)
        ]
        text = "".join(leaf.text for leaf in leaves)
        return (
            text,
            _build_sum_array([leaf.n_chars for leaf in leaves]),
            _build_sum_array([leaf.n_tokens for leaf in leaves]),
        )

    @property
    def n_tokens(self) -> int:
        """The total token count of the text."""
        return self._root.n_tokens

    def replace(
        self, start: int, n_deleted: int, inserted_text: str, segmenter: Segmenter
    ) -> int:
        """Apply an edit, clamped to the text bounds, and return the number of characters re-tokenized."""
        start = min(max(start, 0), self._root.n_chars)
        end = min(start + max(n_deleted, 0), self._root.n_chars)
        # Include one unedited character on each side, so both ends of the region remain safe boundaries.
        affected = list(_iter_leaves_in_range(self._root, start - 1, end + 1))
        region_start = affected[0][0]
        old_text = "".join(leaf.text for _, leaf in affected)
        new_text = (
            old_text[: start - region_start]
            + inserted_text
            + old_text[end - region_start :]
        )
        leaves = _build_leaves(new_text, *segmenter.measure(new_text))
        self._root = _build_root(
            _splice_leaves(
                self._root, region_start, region_start + len(old_text), leaves
            )
        )
        return len(new_text)


def _build_leaves(
    text: str, char_counts: Sequence[int], token_counts: Sequence[int]
) -> list[_Node]:
    segments = zip(char_counts, token_counts, accumulate(char_counts), strict=True)
    return [
        _Node(n_chars, n_tokens, text[end - n_chars : end])
        for n_chars, n_tokens, end in segments
        if n_chars
    ]


def _iter_leaves_in_range(
    node: _Node, start: int, end: int, offset: int = 0
) -> Iterator[tuple[int, _Node]]:
    """Yield ``(offset, leaf)`` for each leaf that overlaps the character range ``[start, end)``."""
    if not node.children:
        yield offset, node
    for child in node.children:
        if offset < end and start < offset + child.n_chars:
            yield from _iter_leaves_in_range(child, start, end, offset)
        offset += child.n_chars


def _splice_leaves(
    node: _Node, start: int, end: int, new_leaves: list[_Node]
) -> list[_Node]:
    """Replace the leaves in ``[start, end)`` and return the nodes that replace ``node`` at the same height."""
    if not node.children:
        return new_leaves if start == 0 else []
    children = []
    for child in node.children:
        children += (
            _splice_leaves(child, start, end, new_leaves)
            if start < child.n_chars and end > 0
            else [child]
        )
        start = start - child.n_chars
        end = end - child.n_chars
    return _build_parents(children)


def _build_parents(nodes: list[_Node]) -> list[_Node]:
    """Distribute the nodes evenly across the minimum number of parents."""
    n_parents = -(-len(nodes) // _MAX_CHILDREN)
    group_ends = [len(nodes) * i // n_parents for i in range(1, n_parents + 1)]
    groups = [nodes[start:end] for start, end in pairwise([0, *group_ends])]
    return [
        _Node(sum(n.n_chars for n in group), sum(n.n_tokens for n in group), "", group)
        for group in groups
    ]


def _build_root(nodes: list[_Node]) -> _Node:
    while len(nodes) > 1:
        nodes = _build_parents(nodes)
    return nodes[0] if nodes else _Node(0, 0)


def _build_sum_array(leaf_counts: list[int]) -> list[int]:
    level = sums = leaf_counts + [0] * (
        (1 << max(len(leaf_counts) - 1, 0).bit_length()) - len(leaf_counts)
    )
    while len(level) > 1:
        level = list(map(add, level[::2], level[1::2]))
        sums = level + sums
    return [0, *sums]
