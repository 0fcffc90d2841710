"""Test shuffle volume and partition sizes when tables are too large to broadcast."""

from collections.abc import Callable
from pathlib import Path

from pyspark.sql.functions import col, lit, spark_partition_id

from fluebook.operators.joins import (
    BROADCAST_BYTES_SETTING,
    ROWS_PER_SALT_SETTING,
    ROWS_PER_TASK_SETTING,
    lookup_join,
)
from fluebook.plans.nearby.neighbours import (
    find_neighbour_pairs,
    find_largest_neighbours,
)
from fluebook.plans.publication.summary import build_summary_profiles
from fluebook.plans.sites.site_table import site_table
from fluebook.sources.inputs import read_snapshot
from fluebook.sources.tables import KeyedTable, write_parquet
from tests.building import frame
from tests.comparing import get_physical_plan


def measure_shuffle_bytes(spark, action: Callable[[], object]) -> tuple[object, int]:
    """Run an action and return its result and the total size in bytes of the shuffle files it wrote."""
    local_dirs = list(
        spark.sparkContext._jsc.sc()
        .env()
        .blockManager()
        .diskBlockManager()
        .localDirsString()
    )

    def list_shuffle_files() -> set[Path]:
        return {
            path
            for local_dir in local_dirs
            for path in Path(local_dir).glob("*/shuffle_*.data")
        }

    existing_files = list_shuffle_files()
    result = action()
    return result, sum(
        spark._jvm.java.io.File(str(path)).length()
        for path in list_shuffle_files() - existing_files
    )


def make_clustered_sites(spark, n_sites: int, degrees: float):
    """Generate emitting sites uniformly distributed over a square ``degrees`` wide, centred on (0, 0)."""
    coordinate_exprs = [
        f"(rand({seed}) - 0.5) * {degrees} AS {axis}"
        for seed, axis in ((1, "lon"), (99, "lat"))
    ]
    attribute_exprs = (
        "'AA_' || id AS installation_id",
        "'Works' AS installation_name",
        "'AA' AS country",
    )
    return (
        spark.range(n_sites)
        .selectExpr(*attribute_exprs, "id + 1 AS tonnes_2025", *coordinate_exprs)
        .localCheckpoint()
    )


def test_largest_neighbours_avoids_shuffling_all_pairs(spark, as_if_huge):
    sites_df = make_clustered_sites(spark, 1000, degrees=0.15)
    rows, shuffle_bytes = measure_shuffle_bytes(
        spark, lambda: find_largest_neighbours(sites_df).collect()
    )
    assert len(rows) == 5 * 1000
    assert shuffle_bytes < 1000 * 1000


def test_finds_small_neighbours_near_dense_cluster_of_larger_emitters(spark):
    cluster_df = make_clustered_sites(spark, 600, degrees=0.01)
    small_sites_df = frame(
        spark,
        [(f"BB_{n}", "Mill", "BB", 1, 0.3, n / 100) for n in (1, 2, 3)],
        cluster_df.schema.toDDL(),
    )
    actual = (
        find_largest_neighbours(cluster_df.union(small_sites_df))
        .filter("installation_id = 'BB_2'")
        .collect()
    )
    assert sorted((row.place, row.neighbour_id) for row in actual) == [
        (1, "BB_1"),
        (2, "BB_3"),
    ]


def test_skewed_lookup_join_keeps_partition_size_bounded_as_input_grows(
    spark, as_if_huge, configure
):
    configure({ROWS_PER_SALT_SETTING: "500", ROWS_PER_TASK_SETTING: "1000"})
    lookup_df = spark.range(5000).selectExpr("id AS clue", "1 AS weight")
    for n_rows in (10_000, 40_000):
        skewed_df = spark.range(n_rows).selectExpr(
            "if(id % 4 = 0, 0, id % 5000) AS clue"
        )
        joined_df = lookup_join(skewed_df, lookup_df, ["clue"]).withColumn(
            "task", spark_partition_id()
        )
        partition_sizes = [
            size for _, size in joined_df.groupBy("task").sum("weight").collect()
        ]
        assert sum(partition_sizes) == n_rows
        assert max(partition_sizes) < 3000


def test_neighbour_pairs_shuffle_bounded_bytes_per_site(spark, configure):
    configure({BROADCAST_BYTES_SETTING: "1000"})
    sites_df = make_clustered_sites(spark, 20_000, degrees=20)
    pairs, shuffle_bytes = measure_shuffle_bytes(
        spark, lambda: find_neighbour_pairs(sites_df).select("id_a", "id_b").collect()
    )
    assert len(set(pairs)) == len(pairs) > 20_000
    assert all(a < b for a, b in pairs)
    assert shuffle_bytes < 20_000 * 250


def test_snapshot_is_not_shuffled_when_upserts_exceed_broadcast_threshold(
    spark, tmp_path, configure
):
    configure(
        {BROADCAST_BYTES_SETTING: "10000", "spark.sql.autoBroadcastJoinThreshold": "-1"}
    )
    keyed_table = KeyedTable(
        spark,
        str(tmp_path),
        "key long, year int, value long",
        ["key"],
        partition_by=["year"],
    )
    snapshot_df = spark.range(200_000).selectExpr(
        "nullif(id, 7) AS key", "int(id % 21) AS year", "xxhash64(id) AS value"
    )
    keyed_table.start_from(snapshot_df)
    keyed_table.upsert(
        snapshot_df.filter("key % 100 = 0").withColumn("value", lit(0).cast("long")),
        "a",
        col("key") < 1000,
    )
    count_exprs = "count(*)", "count_if(value = 0)", "count_if(key IS NULL)"
    counts, shuffle_bytes = measure_shuffle_bytes(
        spark, lambda: keyed_table.read().selectExpr(*count_exprs).first()
    )
    assert tuple(counts) == (199_990, 1990, 1)
    assert shuffle_bytes < 200_000 * 2


def test_publishing_shuffles_aggregated_reports_and_site_table_once(
    spark, small_data, tmp_path, as_if_huge
):
    profiles_df = build_summary_profiles(*read_snapshot(spark, small_data))
    assert get_physical_plan(profiles_df).count("Exchange") == 2

    sites_df = write_parquet(
        profiles_df.selectExpr("*", "if(lat > 0, country, null) AS nuts2"),
        str(tmp_path / "sites"),
    )
    assignment_df = sites_df.filter("lat > 0").selectExpr(
        "installation_id AS id", "nuts2"
    )
    expected, ranking_bytes = measure_shuffle_bytes(
        spark, lambda: site_table(sites_df).collect()
    )
    actual, shuffle_bytes = measure_shuffle_bytes(
        spark, lambda: site_table(sites_df.drop("nuts2"), assignment_df).collect()
    )
    assert actual == expected
    assert shuffle_bytes < 1.6 * ranking_bytes
