"""Compare the ranking, join and graph operators with simple reference implementations."""

from random import Random
from types import SimpleNamespace

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    desc,
    expr,
    lag,
    spark_partition_id,
    struct,
)

from fluebook.operators.concurrency import run_concurrently
from fluebook.operators.graphs import resolve_chain_ends, with_connected_component
from fluebook.operators.joins import lookup_join
from fluebook.operators.lineage import (
    CHECKPOINT_DIR_SETTING,
    materialize_as_table,
    measure,
    resolve_output_dir,
    release,
    scratch_space,
)
from fluebook.operators.ranking import (
    forward_fill,
    top_k_rows,
    latest_per_key,
    with_row_number,
    with_running_total,
    with_previous_row,
)
from fluebook.sources.files import exists
from fluebook.sources.tables import write_parquet
from tests.building import frame
from tests.comparing import assert_same_table, collect_by_key, get_physical_plan


@pytest.fixture(scope="module")
def lopsided(spark):
    """Return a skewed DataFrame with one hot key, one dominant value, and some null keys and values."""
    rng = Random(3)
    keys = ["hot"] * 6 + ["a", "b", None]
    values = [7] * 6 + [1, 50, None]
    rows = [(i, rng.choice(keys), rng.choice(values)) for i in range(600)]
    return frame(
        spark, rng.sample(rows, len(rows)), "id bigint, team string, value bigint"
    )


def max_partition_size(df) -> int:
    return df.groupBy(spark_partition_id()).count().agg(F.max("count")).first()[0]


@pytest.mark.parametrize("by", [[], ["team"]])
def test_row_numbers_and_totals_match_window_functions(lopsided, by):
    order_by = [desc("value"), "id"]
    window = Window.partitionBy(*by)
    result_df = with_row_number(
        lopsided, order_by, "place", by, totals={"whole": col("value")}
    )
    row_number = F.row_number().over(window.orderBy(*order_by)).cast("bigint")
    assert_same_table(
        result_df,
        lopsided.withColumns(
            {"whole": F.sum("value").over(window), "place": row_number}
        ).toArrow(),
    )


def test_row_number_distributes_hot_key_with_ties_across_partitions(lopsided):
    assert (
        max_partition_size(
            with_row_number(lopsided, ["value", "id"], "place", ["team"])
        )
        < 250
    )


def test_global_row_number_returns_sorted_rows(lopsided):
    assert [
        row.place
        for row in with_row_number(lopsided, ["value", "id"], "place").collect()
    ] == list(range(1, 601))


def test_running_total_accumulates_across_blocks(lopsided):
    value = expr("coalesce(value, 0)")
    window = Window.partitionBy("team")
    result_df = with_running_total(
        lopsided, value, "so_far", "id", ["team"], total="whole"
    )
    expected_cols = {
        "whole": F.sum(value).over(window),
        "so_far": F.sum(value).over(window.orderBy("id")),
    }
    assert_same_table(result_df, lopsided.withColumns(expected_cols).toArrow())


def test_previous_row_matches_lag(lopsided):
    lag_col = lag(struct("value")).over(Window.partitionBy("team").orderBy("id"))
    result_df = with_previous_row(lopsided, ["team"], ["id"], ["value"])
    assert collect_by_key(result_df, "id", "previous") == collect_by_key(
        lopsided.withColumn("previous", lag_col), "id", "previous"
    )


def test_top_k_rows_avoids_full_sort(lopsided):
    top_df = top_k_rows(lopsided, [desc("id")], 2, "place")
    assert collect_by_key(top_df, "place", "id") == {1: 599, 2: 598}
    assert "TakeOrderedAndProject" in get_physical_plan(top_df)


def test_latest_per_key_returns_entire_row_including_nulls(spark):
    df = frame(
        spark,
        [("a", 1, "old"), ("a", 2, None), ("b", 1, "only")],
        "key string, time int, note string",
    )
    assert collect_by_key(latest_per_key(df, ["key"], ["time"]), "key", "note") == {
        "a": None,
        "b": "only",
    }


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_lookup_join_matches_plain_join_when_too_large_to_broadcast(
    spark, lopsided, as_if_huge, how
):
    lookup_df = frame(
        spark,
        [("hot", 1), ("hot", 2), ("a", 3), (None, 4), ("unused", 5)],
        "team string, note int",
    )
    assert_same_table(
        lookup_join(lopsided, lookup_df, ["team"], how),
        lopsided.join(lookup_df, "team", how).toArrow(),
    )


def test_lookup_join_distributes_duplicate_hot_key_rows_across_partitions(
    spark, as_if_huge
):
    duplicates_df = spark.range(0, 1200, 1, 24).selectExpr(
        "if(id >= 0, 'hot', null) AS team"
    )
    joined_df = lookup_join(
        duplicates_df, frame(spark, [("hot", 1)], "team string, note int"), ["team"]
    )
    assert "SortMergeJoin" in get_physical_plan(joined_df)
    assert max_partition_size(joined_df) < 800


def test_size_estimate_includes_nested_values(spark):
    df = frame(
        spark,
        [(1, [{"note": "x" * 5000}] * 2), (2, None)],
        "id int, notes array<struct<note: string>>",
    )
    size = measure(df)
    assert size.n_rows == 2
    assert 10_000 < size.n_bytes < 10_500


def test_default_output_dir_on_cluster_requires_configured_checkpoint_dir():
    spark_context = SimpleNamespace(
        master="yarn", getCheckpointDir=lambda: None, setCheckpointDir=lambda path: None
    )
    configured_session = SimpleNamespace(
        conf={CHECKPOINT_DIR_SETTING: "hdfs:///shared/"}, sparkContext=spark_context
    )
    assert resolve_output_dir(configured_session, None).startswith(
        "hdfs:///shared/output-"
    )
    with pytest.raises(RuntimeError, match=CHECKPOINT_DIR_SETTING):
        resolve_output_dir(SimpleNamespace(conf={}, sparkContext=spark_context), None)


def test_run_concurrently_preserves_result_order_and_propagates_errors(spark):
    assert run_concurrently(spark, spark.range(3).count, spark.range(1).count) == [3, 1]
    with pytest.raises(ZeroDivisionError):
        run_concurrently(spark, spark.range(3).count, lambda: 1 / 0)


@pytest.mark.parametrize("is_huge", [False, True])
def test_connected_components_handle_long_chains_and_large_stars(
    spark, request, is_huge
):
    if is_huge:
        request.getfixturevalue("as_if_huge")
    chain_edges = [(node, node + 1) for node in range(99)]
    star_edges = [(100, node) for node in range(101, 200)]
    edges_df = frame(
        spark,
        [*chain_edges, *star_edges, *star_edges, (200, 200), (201, None)],
        "a bigint, b bigint",
    )
    components_df = (
        with_connected_component(spark.range(202), "id", edges_df)
        .groupBy("component")
        .agg(F.min("id"), count("*"))
    )
    assert sorted(row[1:] for row in components_df.collect()) == [
        (0, 100),
        (100, 100),
        (200, 1),
        (201, 1),
    ]


def test_query_planning_does_not_stall_on_chain_requiring_many_iterations(spark):
    edges_df = spark.range(30_000).selectExpr("id AS a", "id + 1 AS b")
    assert (
        with_connected_component(spark.range(30_001), "id", edges_df)
        .select("component")
        .distinct()
        .count()
        == 1
    )


def test_resolve_chain_ends_returns_terminal_node_and_hop_count(spark):
    edges_df = frame(
        spark,
        [*[(node, node + 1) for node in range(16)], (99, 15)],
        "node int, next int",
    )
    expected = {**{node: (16, 16 - node) for node in range(16)}, 99: (16, 2)}
    assert (
        collect_by_key(resolve_chain_ends(edges_df), "node", "end", "hops") == expected
    )


def test_resolve_chain_ends_raises_on_cycle(spark):
    with pytest.raises(ValueError, match="cycle"):
        resolve_chain_ends(frame(spark, [(1, 2), (2, 1)], "node int, next int"))


def test_forward_fill_crosses_partitions_but_not_groups(spark):
    df = spark.range(300).selectExpr(
        "id", "id >= 280 AS late", "if(id IN (5, 250, 290), id, null) AS value"
    )
    expected = [None] * 5 + [5] * 245 + [250] * 30 + [None] * 10 + [290] * 10
    assert collect_by_key(
        forward_fill(df, ["late"], ["id"], "value"), "id", "value"
    ) == dict(enumerate(expected))


def test_cleanup_deletes_only_intermediate_tables_created_in_scope(spark, tmp_path):
    def exists_on_disk(df):
        return exists(spark, df.inputFiles()[0])

    outer_df = materialize_as_table(spark.range(3))
    input_df = write_parquet(spark.range(3), str(tmp_path / "given"))
    with scratch_space(spark):
        released_df = materialize_as_table(input_df)
        scoped_df = materialize_as_table(outer_df)
        release(released_df, input_df)
        assert (exists_on_disk(released_df), exists_on_disk(scoped_df)) == (False, True)
    assert list(map(exists_on_disk, (outer_df, input_df, scoped_df))) == [
        True,
        True,
        False,
    ]
