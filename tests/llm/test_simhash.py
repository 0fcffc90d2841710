"""Test SimHash fingerprints and near-duplicate groups against a brute-force, all-pairs reference."""

import random
import re
from itertools import combinations

import numpy as np
import pytest
import xxhash

from fluebook.llm.pivots import compute_pivot_distances, find_spanning_edges
from fluebook.llm.queries import near_duplicates
from fluebook.llm.simhash import find_near_duplicate_groups
from fluebook.operators.lineage import MaterializedTable
from tests.comparing import collect_by_key
from tests.llm.samples import (
    EDGE_CASE_TEXTS,
    documents,
    lower_ascii,
    generate_prose,
    load_sample_texts,
    with_clashing_columns,
)


def reference_fingerprint(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", lower_ascii(text))
    shingles = [
        " ".join(words[start : start + 4])
        for start in range(max(len(words) - 3, bool(words)))
    ]
    hashes = [xxhash.xxh64_intdigest(shingle.encode(), 42) for shingle in shingles]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(value >> bit & 1 for value in hashes) > len(hashes)
    )


def reference_components(nodes, edges):
    components = {node: {node} for node in nodes}
    for a, b in edges:
        if components[a] is not components[b]:
            merged = components[a] | components[b]
            components.update(dict.fromkeys(merged, merged))
    return {node: min(component) for node, component in components.items()}


def reference_groups(texts):
    fingerprints = {
        doc_id: reference_fingerprint(text) for doc_id, text in texts.items()
    }
    edges = [
        (a, b)
        for a, b in combinations(fingerprints, 2)
        if (fingerprints[a] ^ fingerprints[b]).bit_count() <= 4
    ]
    return {
        doc_id: (fingerprints[doc_id], component_id)
        for doc_id, component_id in reference_components(fingerprints, edges).items()
    }


def test_job_matches_brute_force_on_sample_data(spark, small_data):
    expected = reference_groups(load_sample_texts(spark, small_data))
    actual = collect_by_key(
        near_duplicates(spark, small_data), "doc_id", "fingerprint", "component_id"
    )
    assert actual == {
        doc_id: (f"{value:016x}", component_id)
        for doc_id, (value, component_id) in expected.items()
    }


def test_edge_case_texts_and_near_duplicates_match_brute_force(spark, as_if_huge):
    original = generate_prose(1, 900)
    texts = [
        *EDGE_CASE_TEXTS,
        original,
        original.upper(),
        f"{original} more",
        original.replace(" ", "\t "),
        generate_prose(2, 900),
    ]
    docs = with_clashing_columns(
        documents(spark, texts), "fingerprint", "component", "component_id"
    )
    actual = collect_by_key(
        find_near_duplicate_groups(docs), "doc_id", "fingerprint", "component_id"
    )
    unsigned = {
        doc_id: (value % 2**64, component_id)
        for doc_id, (value, component_id) in actual.items()
    }
    assert unsigned == reference_groups(dict(enumerate(texts)))
    assert [actual[doc_id][1] for doc_id in (1, 2, 12, 13, 14, 15)] == [
        0,
        0,
        11,
        11,
        11,
        15,
    ]


def test_duplicate_rows_null_ids_and_empty_input(spark):
    docs = documents(spark, ["a b", "a b", "a b", "c d"], ids=[7, 7, None, None])
    rows = (
        find_near_duplicate_groups(docs)
        .select("doc_id", "component_id", "group_size")
        .collect()
    )
    assert sorted(map(tuple, rows), key=repr) == [
        (7, 7, 3),
        (7, 7, 3),
        (None, 7, 3),
        (None, None, 1),
    ]
    assert find_near_duplicate_groups(documents(spark, [])).count() == 0


@pytest.mark.parametrize(
    ("planned_rows", "tile_rows", "distance"),
    [(600, 1024, 4), (10**9, 16, 4), (600, 8, 7)],
)
def test_spanning_edges_match_brute_force_components_for_any_plan(
    spark, planned_rows, tile_rows, distance
):
    rng = random.Random(3)
    centres = [rng.getrandbits(64) for _ in range(40)] + [0] * 20
    fingerprints = {
        c ^ sum(1 << bit for bit in rng.sample(range(64), rng.randint(0, 6)))
        for c in centres * 10
    }
    df = spark.createDataFrame(
        [(value - (value >> 63 << 64),) for value in fingerprints], "fingerprint long"
    )
    edges = find_spanning_edges(
        MaterializedTable(df, planned_rows, 0), distance, tile_rows
    ).collect()
    close_pairs = [
        (a, b)
        for a, b in combinations(fingerprints, 2)
        if (a ^ b).bit_count() <= distance
    ]
    assert reference_components(
        fingerprints, [(a % 2**64, b % 2**64) for a, b in edges]
    ) == reference_components(fingerprints, close_pairs)


def test_pivot_distances_lower_bound_hamming_distance_and_prune_random_pairs():
    a, b = np.random.default_rng(0).integers(0, 2**64, (2, 5000), np.uint64)
    lower_bounds = np.abs(compute_pivot_distances(a) - compute_pivot_distances(b)).max(
        axis=1
    )
    assert (lower_bounds <= np.bitwise_count(a ^ b)).all()
    assert (lower_bounds > 4).all()
