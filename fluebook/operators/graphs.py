"""Connected components and chain resolution, in a number of iterations logarithmic in the graph's size."""

from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, expr, lit, min_by, xxhash64

from fluebook.operators.joins import lookup_join
from fluebook.operators.lineage import MaterializedTable, materialize_as_table, measure


def with_connected_component(
    df: DataFrame, node_col: str, edges: DataFrame
) -> DataFrame:
    """Add ``component``, which is equal for rows whose ``node_col`` values are connected by ``edges``.

    ``edges`` has the two columns ``a`` and ``b``. The value of ``component`` is an arbitrary node of
    the component. Uses randomised contraction (Bögeholz, Brand and Todor, 2020): each iteration
    merges every node into the neighbour with the smallest hash, so the graph shrinks by a constant
    factor regardless of topology, and no task ever holds a node's full adjacency list.
    """
    mappings = []
    remaining_edges = _deduplicate_edges(edges)
    while not remaining_edges.isEmpty():
        mapping = measure(_choose_merge_targets(remaining_edges, seed=len(mappings)))
        mappings.append(mapping)
        remaining_edges = _deduplicate_edges(
            _relabel_nodes(_relabel_nodes(remaining_edges, "a", mapping), "b", mapping)
        )

    labelled = df.withColumn("component", col(node_col))
    if not mappings:
        return labelled
    final_mapping = mappings.pop()
    while mappings:
        mapping = mappings.pop()
        final_mapping = measure(
            _relabel_nodes(
                mapping.frame.toDF("source", "via"), "via", final_mapping
            ).toDF("_node", "_target")
        )
    return _relabel_nodes(labelled, "component", final_mapping)


def resolve_chain_ends(links: DataFrame) -> DataFrame:
    """Follow ``(node, next)`` links to the end of each chain and return ``(node, end, hops)``.

    Links must be acyclic, with at most one per node. Uses pointer jumping: each iteration doubles the hops covered.
    """
    paths = measure(
        links.select("node", col("next").alias("end"), lit(1).alias("hops"))
    )
    max_hops = 1
    while not paths.frame.filter(col("hops") == max_hops).isEmpty():
        if max_hops > paths.n_rows:
            raise ValueError("The links form a cycle.")
        successors = replace(paths, frame=paths.frame.toDF("end", "_end", "_hops"))
        joined = lookup_join(paths.frame, successors, ["end"], "left")
        paths = measure(
            joined.selectExpr(
                "node", "nvl(_end, `end`) AS `end`", "hops + nvl(_hops, 0) AS hops"
            )
        )
        max_hops *= 2
    return paths.frame


def _deduplicate_edges(edges: DataFrame) -> DataFrame:
    normalized = edges.filter("a != b").selectExpr(
        "least(a, b) AS a", "greatest(a, b) AS b"
    )
    return materialize_as_table(normalized.distinct())


def _choose_merge_targets(edges: DataFrame, seed: int) -> DataFrame:
    endpoints = edges.selectExpr("a", "b", "explode(array(a, b)) AS _node")
    min_hash_node = expr(f"if(xxhash64({seed}, a) < xxhash64({seed}, b), a, b)")
    return endpoints.groupBy("_node").agg(
        min_by(min_hash_node, xxhash64(lit(seed), min_hash_node)).alias("_target")
    )


def _relabel_nodes(df: DataFrame, column: str, mapping: MaterializedTable) -> DataFrame:
    """Replace each node in ``column`` with its merge target, if it has one."""
    joined = lookup_join(
        df.withColumn("_node", col(column)), mapping, ["_node"], "left"
    )
    return joined.withColumn(column, coalesce("_target", column)).drop(
        "_node", "_target"
    )
