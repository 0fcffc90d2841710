"""Test incremental token counts against re-encoding the full edited text."""

import pytest
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st

from fluebook.errors import InputError
from fluebook.llm import token_tree
from fluebook.llm.queries import edited_token_counts
from fluebook.llm.token_counts import apply_edits, build_trees
from fluebook.llm.token_tree import Segmenter, Tokenizer, TokenTree
from tests.comparing import collect_by_key
from tests.llm.samples import (
    EDITS_SCHEMA,
    EDGE_CASE_TEXTS,
    documents,
    generate_prose,
    with_clashing_columns,
)

TEXT_STRATEGY = st.text(" \n\t\r\x1c\x85 'lstre1.,é漢。🙂", max_size=40)


@pytest.fixture(scope="module")
def tokenizer():
    return Tokenizer.from_file()


@pytest.fixture(scope="module")
def count(tokenizer):
    encoding = tiktoken.Encoding(
        "",
        pat_str=tokenizer.pre_token,
        mergeable_ranks=tokenizer.ranks,
        special_tokens={},
    )
    return lambda text: len(encoding.encode_ordinary(text or ""))


def test_incremental_count_matches_full_encoding_after_any_edits(tokenizer, count):
    segmenter = Segmenter(tokenizer, segment_chars=2)

    @settings(max_examples=400, deadline=None, database=None, derandomize=True)
    @given(
        TEXT_STRATEGY,
        st.lists(
            st.tuples(st.integers(0, 45), st.integers(0, 12), TEXT_STRATEGY), max_size=8
        ),
    )
    def check(text, edits):
        tree = TokenTree.of(text, segmenter)
        for start, n_deleted, inserted in edits:
            tree.replace(start, n_deleted, inserted, segmenter)
            text = text[:start] + inserted + text[start + n_deleted :]
            actual_text, char_sums, token_sums = TokenTree.restored(
                *tree.stored()
            ).stored()
            assert (actual_text, char_sums[1], token_sums[1], tree.n_tokens) == (
                text,
                len(text),
                count(text),
                count(text),
            )

    check()


def test_leaf_split_rebuilds_only_ancestor_nodes(tokenizer, monkeypatch):
    segmenter = Segmenter(tokenizer)
    passage = generate_prose(2, 110)
    node_type = token_tree._Node
    tree = TokenTree.of(f"{passage} " * 2000, segmenter)
    created_nodes = []
    monkeypatch.setattr(
        token_tree,
        "_Node",
        lambda *fields: created_nodes.append(fields) or node_type(*fields),
    )
    for _ in range(200):
        tree.replace(50_000, 0, passage, segmenter)
    assert (
        len(created_nodes) < 200 * 15
        and max(len(fields[2]) for fields in created_nodes) < 600
    )


def test_job_counts_tokens_before_and_after_edits(spark, count, tmp_path):
    texts = [generate_prose(seed, 300) for seed in range(5)]
    documents(spark, [*texts, "never edited"]).write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    edits = [
        (doc_id, *edit)
        for doc_id in range(5)
        for edit in ((2, 0, 3, "It's"), (1, 700, 40, " é 42%\n"))
    ]
    spark.createDataFrame(edits, EDITS_SCHEMA).write.parquet(
        f"{tmp_path}/document_edits.parquet"
    )
    actual = collect_by_key(
        edited_token_counts(spark, str(tmp_path)),
        "doc_id",
        "n_tokens_before",
        "n_tokens_after",
    )
    assert actual == {
        n: (count(text), count(f"It's{text[3:700]} é 42%\n{text[740:]}"))
        for n, text in enumerate(texts)
    }


def test_missing_rank_file_raises_descriptive_error(monkeypatch, tmp_path):
    monkeypatch.delenv("TOKENIZER_DIR")
    with pytest.raises(InputError, match="set TOKENIZER_DIR"):
        Tokenizer.from_file()
    with pytest.raises(InputError, match="Missing rank file"):
        Tokenizer.from_file(f"{tmp_path}/ranks")


def test_persisted_trees_update_incrementally_across_two_batches(
    spark, tokenizer, count, tmp_path
):
    text = generate_prose(1, 50_000)
    trees = build_trees(documents(spark, [text, "left alone"]), tokenizer)
    for version, (start, n_deleted, inserted) in enumerate(
        [(100_000, 30, "<|endoftext|> 🙂"), (7, 0, "'ll")]
    ):
        trees.write.parquet(f"{tmp_path}/{version}")
        edits = spark.createDataFrame(
            [(0, 1, start, n_deleted, inserted)], EDITS_SCHEMA
        )
        trees = apply_edits(
            spark.read.parquet(f"{tmp_path}/{version}"), edits, tokenizer
        )
        n_before = count(text)
        text = text[:start] + inserted + text[start + n_deleted :]
        actual = collect_by_key(
            trees, "doc_id", "text", "n_tokens", "n_tokens_before", "n_chars_encoded"
        )
        assert actual[0][:3] == (text, count(text), n_before) and actual[0][3] < 700
        assert actual[1] == ("left alone", 2, 2, 0)


def test_edge_case_text_counts_match_full_encoding(spark, tokenizer, count):
    trees = build_trees(
        with_clashing_columns(
            documents(spark, EDGE_CASE_TEXTS), "n_tokens", "char_sums"
        ),
        tokenizer,
    )
    assert collect_by_key(trees, "doc_id", "n_tokens") == dict(
        enumerate(map(count, EDGE_CASE_TEXTS))
    )


def test_edge_case_edits_duplicate_rows_and_empty_inputs(
    spark, tokenizer, count, as_if_huge
):
    trees = build_trees(
        documents(spark, ["abc", "abc", "xyz", None, "no id"], ids=[1, 1, 1, 2, None]),
        tokenizer,
    )
    rows = [
        (1, 5, 99, 9, "b"),
        (1, 5, 99, 9, "a"),
        (1, None, -4, 1, None),
        *[(2, 1, None, None, "é")] * 2,
    ]
    edits = with_clashing_columns(
        spark.createDataFrame(
            [*rows, (None, 1, 0, 1, ""), (9, 1, 0, 1, "")], EDITS_SCHEMA
        ),
        "text",
    )
    actual = apply_edits(
        with_clashing_columns(trees, "turn"), edits, tokenizer
    ).collect()
    expected = [("bcab", 3), ("bcab", 3), ("no id", 0), ("yzab", 3), ("éé", 2)]
    assert sorted((row.text, row.n_edits) for row in actual) == expected
    assert all(row.n_tokens == count(row.text) for row in actual)
    assert apply_edits(trees, edits.limit(0), tokenizer).count() == 5
    assert (
        apply_edits(
            build_trees(documents(spark, []), tokenizer), edits, tokenizer
        ).count()
        == 0
    )
