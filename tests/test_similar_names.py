"""Tests for the similarity join, checked against brute-force pairwise edit distances."""

from itertools import combinations
from random import Random

import pytest

from fluebook.operators import similarity
from fluebook.operators.similarity import (
    BUCKET_SIZE,
    generate_candidate_pairs,
    find_similar_pairs,
)
from fluebook.plans.holders.spellings import group_similar_names
from tests.building import frame


def edit_distance(a: str, b: str) -> int:
    row = list(range(len(b) + 1))
    for i, char_a in enumerate(a, 1):
        prev_row, row = row, [i]
        for j, char_b in enumerate(b):
            row.append(
                min(row[j] + 1, prev_row[j + 1] + 1, prev_row[j] + (char_a != char_b))
            )
    return row[-1]


def add_typos(rng: Random, text: str) -> str:
    for _ in range(rng.randrange(5)):
        pos = rng.randrange(len(text) + 1)
        text = (
            text[:pos]
            + rng.choice(["", "a", "b", "ß", "🙂"])
            + text[pos + rng.randrange(2) :]
        )
    return text


@pytest.mark.parametrize(
    ("max_edits", "length_per_edit", "bucket_size"),
    [(2, 10, 25), (3, 2, 60), (1, 1, 6)],
)
def test_similar_pairs_match_brute_force(
    spark, max_edits, length_per_edit, bucket_size
):
    rng = Random(max_edits)
    stems = [
        "ab",
        "abß🙂ba",
        "aaaaaaaaaa",
        "abababab works ltd.",
        "🙂 ßaab baba works ltd.",
    ]
    texts = sorted(
        {add_typos(rng, stem) for stem in stems for _ in range(45)},
        key=lambda text: (len(text), text),
    )
    candidates = [
        (a, b, edit_distance(a, b))
        for a, b in combinations(texts, 2)
        if len(b) - len(a) <= max_edits
    ]
    expected = [
        (a, b, distance)
        for a, b, distance in candidates
        if distance <= min(max_edits, len(b) // length_per_edit)
    ]
    actual = find_similar_pairs(
        frame(spark, zip(texts), "text string"), max_edits, length_per_edit, bucket_size
    )
    assert sorted(map(tuple, actual.collect())) == sorted(expected) != []


def test_common_legal_suffix_does_not_cause_quadratic_candidate_pairs(spark):
    rng = Random(0)
    texts = {
        "".join(rng.choices("abcdefghijklmnop", k=8)) + " holdings limited"
        for _ in range(3000)
    }
    assert (
        generate_candidate_pairs(
            frame(spark, zip(texts), "text string"), 2, 10, BUCKET_SIZE
        ).count()
        < BUCKET_SIZE * 3000
    )


@pytest.mark.parametrize("layout", ["{0}{1}", "{1}{0}", "{0}{1[0]}{0}{1}{0}"])
def test_long_shared_substring_keeps_materialized_rows_bounded_and_misses_no_pairs(
    spark, monkeypatch, layout
):
    rng = Random(1)
    shared_part = "".join(rng.choices("klmnopq é", k=1500))
    unique_parts = sorted({"".join(rng.choices("abcdef🙂", k=6)) for _ in range(200)})
    texts = {
        layout.format(shared_part, part): layout.format("-----", part)
        for part in unique_parts
    }
    materialized_dfs = []
    original_materialize = similarity.materialize
    monkeypatch.setattr(
        similarity,
        "materialize",
        lambda df: materialized_dfs.append(result := original_materialize(df))
        or result,
    )
    actual = find_similar_pairs(
        frame(spark, zip(texts), "text string"), 2, 10
    ).collect()
    all_pairs = [
        (a, b, edit_distance(texts[a], texts[b]))
        for a, b in combinations(sorted(texts), 2)
    ]
    assert (
        sorted(map(tuple, actual)) == [pair for pair in all_pairs if pair[2] <= 2] != []
    )
    assert sum(df.count() for df in materialized_dfs) < 20 * len(texts)


def test_texts_differing_at_one_position_stay_in_one_bucket(spark):
    texts = [
        f"{'a' * 500}{chr(0x4E00 + number)}{'b' * 2000}"
        for number in range(2 * BUCKET_SIZE)
    ]
    pairs = find_similar_pairs(frame(spark, zip(texts), "text string"), 2, 10)
    assert pairs.filter("distance = 1").count() == len(texts) * (len(texts) - 1) // 2


def test_groups_are_connected_components_of_similar_normalized_names(spark, as_if_huge):
    long_name = "x" * 3000
    names = [
        "Kiln Works AB",
        " KÍLN  works ab",
        "Kiln Work AB",
        "Kiln Worm AB",
        "Kiln Word AB",
        "Kilns",
        "Kilnz",
        " ",
    ]
    sites = frame(
        spark, zip([*names, None, long_name, f"y{long_name}y"]), "account_holder string"
    )
    assert sorted(map(tuple, group_similar_names(sites).collect())) == [
        ("kiln word ab", 1, 2, "kiln work ab", "kiln word ab", 4),
        ("kiln work ab", 1, 3, "kiln word ab", "kiln word ab", 4),
        ("kiln works ab", 2, 1, "kiln work ab", "kiln word ab", 4),
        ("kiln worm ab", 1, 2, "kiln word ab", "kiln word ab", 4),
        ("kilns", 1, 0, None, "kilns", 1),
        ("kilnz", 1, 0, None, "kilnz", 1),
        (long_name, 1, 1, f"y{long_name}y", long_name, 2),
        (f"y{long_name}y", 1, 1, long_name, long_name, 2),
    ]
