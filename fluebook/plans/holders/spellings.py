"""Fuzzy matching of operator names to find typos. Matches need review: similar names may be different companies."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fluebook.functions.columns import parse_exprs
from fluebook.functions.text import collapse_spaces, lower_and_strip_accents
from fluebook.operators.graphs import with_connected_component
from fluebook.operators.joins import lookup_join, spread
from fluebook.operators.lineage import materialize, measure
from fluebook.operators.similarity import find_similar_pairs
from fluebook.plans.sites.profile import get_geocoded_sites
from fluebook.sources.inputs import read_input

MAX_EDITS = 2
LENGTH_PER_EDIT = 10

_NAMES_PER_TASK = 200_000


def group_similar_names(
    sites: DataFrame, max_edits: int = MAX_EDITS, length_per_edit: int = LENGTH_PER_EDIT
) -> DataFrame:
    """Return one row per operator name, normalized for case, accents and spaces, with its link count and group.

    Two names are linked if their edit distance is at most ``max_edits`` and the longer one has at least
    ``length_per_edit`` characters per edit. ``nearest`` is the closest linked name, with ties broken by sort order.
    A group is a connected component of the links, labelled with the name that sorts first.
    """
    spellings = (
        sites.groupBy("account_holder")
        .count()
        .withColumn("plain", lower_and_strip_accents("account_holder"))
    )
    name_counts = spellings.groupBy(collapse_spaces("plain").alias("name")).agg(
        F.sum("count").alias("n_sites")
    )
    names = measure(name_counts.filter("name != ''"))
    texts = spread(names, _NAMES_PER_TASK, "name").selectExpr("name AS text")
    edges = materialize(find_similar_pairs(texts, max_edits, length_per_edit))

    symmetric_edges_expr = (
        "inline(array(struct(a AS name, b AS other), struct(b AS name, a AS other)))"
    )
    aggregations = parse_exprs(
        "count(*) AS n_links", "min(struct(distance, other)).other AS nearest"
    )
    linked_names = (
        edges.selectExpr("distance", symmetric_edges_expr)
        .groupBy("name")
        .agg(*aggregations)
    )
    linked_names = materialize(
        with_connected_component(linked_names, "name", edges.select("a", "b"))
    )
    groups = linked_names.groupBy("component").agg(
        *parse_exprs("min(name) AS group_name", "count(*) AS group_size")
    )
    return names.frame.join(
        lookup_join(linked_names, groups, ["component"]), "name", "left"
    ).selectExpr(
        "name",
        "n_sites",
        "coalesce(n_links, 0) AS n_links",
        "nearest",
        "coalesce(group_name, name) AS group_name",
        "coalesce(group_size, 1) AS group_size",
    )


def similar_operator_names(
    spark: SparkSession,
    data_dir: str,
    max_edits: int = MAX_EDITS,
    length_per_edit: int = LENGTH_PER_EDIT,
) -> DataFrame:
    """Group operator names that differ only by likely typos, as candidates for manual review."""
    return group_similar_names(
        get_geocoded_sites(read_input(spark, data_dir, "installations")),
        max_edits,
        length_per_edit,
    )
