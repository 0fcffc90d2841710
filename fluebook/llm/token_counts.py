"""Incremental token counts for a corpus, updated on edits without re-encoding whole documents.

:func:`build_trees` encodes every text once and returns a table that can be persisted. :func:`apply_edits` applies
a table of edits to that table to produce its next version.
"""

from collections import Counter
from collections.abc import Iterable, Iterator
from itertools import groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, lit

from fluebook.llm.batches import (
    SLICE_BYTES,
    extend_schema,
    map_batches,
    batch_to_dicts,
    slice_batches,
    sanitize_text,
)
from fluebook.llm.token_tree import SEGMENT_CHARS, Segmenter, Tokenizer, TokenTree
from fluebook.operators.joins import lookup_join, union_by_name

_TREE_SCHEMA = "text string, char_sums array<int>, token_sums array<int>, n_tokens long"
_EDIT_STATS_SCHEMA = "n_tokens_before long, n_edits long, n_chars_encoded long"


def build_trees(
    docs: DataFrame, tokenizer: Tokenizer, segment_chars: int = SEGMENT_CHARS
) -> DataFrame:
    """Return each ``(doc_id, text)`` row with its token tree (``char_sums``, ``token_sums``) and ``n_tokens``.

    Null text becomes an empty string with no tokens. Special token strings are encoded as ordinary text. Duplicate
    rows and null ids each get an output row. Each text is encoded in full regardless of length, one segment at a time.
    """

    def build_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[list]:
        segmenter = Segmenter(tokenizer, segment_chars)
        for batch in slice_batches(batches):
            trees = [
                TokenTree.of(text, segmenter) for text in batch["text"].to_pylist()
            ]
            yield [
                *batch.columns,
                *zip(
                    *[(*tree.stored()[1:], tree.n_tokens) for tree in trees],
                    strict=True,
                ),
            ]

    texts = docs.select("doc_id", sanitize_text().alias("text"))
    return map_batches(
        texts, build_partition, extend_schema(docs.select("doc_id"), _TREE_SCHEMA)
    )


def apply_edits(
    trees: DataFrame,
    edits: DataFrame,
    tokenizer: Tokenizer,
    segment_chars: int = SEGMENT_CHARS,
) -> DataFrame:
    """Apply ``edits`` to stored ``trees``, returning the :func:`compute_edited_trees` rows plus all unedited rows."""
    unedited_trees = lookup_join(
        _select_tree_columns(trees),
        edits.select("doc_id").distinct(),
        ["doc_id"],
        "left_anti",
    )
    unedited_with_stats = unedited_trees.selectExpr(
        "*", "n_tokens AS n_tokens_before", "0L AS n_edits", "0L AS n_chars_encoded"
    )
    return compute_edited_trees(trees, edits, tokenizer, segment_chars).unionByName(
        unedited_with_stats
    )


def compute_edited_trees(
    trees: DataFrame,
    edits: DataFrame,
    tokenizer: Tokenizer,
    segment_chars: int = SEGMENT_CHARS,
) -> DataFrame:
    """Update and return only the trees that have edits, adding ``n_tokens_before``, ``n_edits`` and ``n_chars_encoded``.

    An edit is ``(doc_id, turn, start, n_deleted, inserted)``. Its range is in code points, relative to the text
    after all earlier turns, and is clamped to that text. Ties on ``turn`` are broken by the other columns, and
    duplicate edits are each applied. Null numbers default to zero and a null insertion to an empty string. Edits
    with a null or unknown id are ignored. Rows that share an id all receive its edits, which are streamed rather
    than collected in memory.
    """
    numeric_columns = [
        coalesce(col(name).cast("long"), lit(0)).alias(name)
        for name in ("turn", "start", "n_deleted")
    ]
    normalized_edits = edits.select(
        "doc_id", *numeric_columns, sanitize_text("inserted").alias("text")
    ).filter("doc_id IS NOT NULL")
    affected_trees = lookup_join(
        _select_tree_columns(trees),
        normalized_edits.select("doc_id").distinct(),
        ["doc_id"],
        "left_semi",
    )
    trees_and_edits = union_by_name([affected_trees, normalized_edits]).select(
        "doc_id", "char_sums", "token_sums", "turn", "start", "n_deleted", "text"
    )
    # Tree rows have a null turn, so they sort before their edits.
    sorted_df = trees_and_edits.repartition("doc_id").sortWithinPartitions(
        "doc_id", "turn", "start", "n_deleted", "text"
    )

    def edit_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[Iterable]:
        segmenter = Segmenter(tokenizer, segment_chars)
        records = (
            record
            for batch in slice_batches(batches)
            for record in batch_to_dicts(batch)
        )
        buffer = []
        buffer_size = 0
        for doc_id, doc_records in groupby(records, itemgetter("doc_id")):
            for result in _replay_edits(doc_records, segmenter):
                buffer.append((doc_id, *result))
                buffer_size += len(result[0]) + len(result)
                if buffer_size >= SLICE_BYTES:
                    yield zip(*buffer, strict=True)
                    buffer, buffer_size = [], 0
        if buffer:
            yield zip(*buffer, strict=True)

    return map_batches(
        sorted_df,
        edit_partition,
        extend_schema(
            trees_and_edits.select("doc_id"), f"{_TREE_SCHEMA}, {_EDIT_STATS_SCHEMA}"
        ),
    )


def _select_tree_columns(trees: DataFrame) -> DataFrame:
    return trees.select("doc_id", "text", "char_sums", "token_sums", "n_tokens")


def _replay_edits(records: Iterable[dict], segmenter: Segmenter) -> Iterator[tuple]:
    """Apply the edits for one ``doc_id`` to its trees. Duplicate texts share one tree."""
    trees = {}
    row_counts = Counter()
    n_chars_encoded = Counter()
    n_edits = 0
    for record in records:
        if record["turn"] is None:
            trees[record["text"]] = TokenTree.restored(
                record["text"], record["char_sums"], record["token_sums"]
            )
            row_counts[record["text"], trees[record["text"]].n_tokens] += 1
            continue
        n_edits += 1
        for original_text, tree in trees.items():
            n_chars_encoded[original_text] += tree.replace(
                record["start"], record["n_deleted"], record["text"], segmenter
            )
    for original_text, n_tokens_before in row_counts.elements():
        tree = trees[original_text]
        yield *tree.stored(), tree.n_tokens, n_tokens_before, n_edits, n_chars_encoded[
            original_text
        ]
