"""Entity resolution for operators with several name spellings. Uses no fuzzy matching and infers no ownership."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import concat, count, count_distinct, expr, lit

from fluebook.functions.text import folded, trim_to_null, collapse_spaces
from fluebook.operators.graphs import with_connected_component
from fluebook.operators.joins import lookup_join
from fluebook.operators.lineage import materialize, measure
from fluebook.plans.sites.figures import total
from fluebook.plans.sites.profile import TONNES, load_sites
from fluebook.scheme import YEAR


def resolve_operator_identities(sites: DataFrame) -> DataFrame:
    """Group sites that are transitively linked by the same normalized name or legal entity identifier (LEI).

    The graph's nodes are names rather than sites, and only an LEI shared by different names creates an
    edge. This keeps the graph small even if one operator holds most sites.
    """
    keyed_sites = materialize(
        sites.withColumn("folded", folded("account_holder")).select(
            "installation_id",
            "account_holder",
            TONNES,
            concat(lit("name "), trim_to_null(collapse_spaces("folded"))).alias("name"),
            concat(lit("code "), trim_to_null("holder_lei")).alias("code"),
        )
    )
    name_by_lei = measure(
        keyed_sites.filter("code IS NOT NULL")
        .groupBy("code")
        .agg(F.min("name").alias("first_name"))
    )
    linked = lookup_join(keyed_sites, name_by_lei, ["code"], "left")
    nodes = linked.withColumn(
        "node", expr("coalesce(name, first_name, code, 'site ' || installation_id)")
    )
    components = with_connected_component(
        nodes, "node", linked.selectExpr("name AS a", "first_name AS b")
    )
    components = materialize(
        components.select("installation_id", "account_holder", TONNES, "component")
    )

    identity_stats = components.groupBy("component").agg(
        F.min("installation_id").alias("identity_id"),
        count("*").alias("n_sites"),
        count_distinct("account_holder").alias("n_spellings"),
        total(TONNES).alias(TONNES),
    )
    return lookup_join(
        components.select("installation_id", "component"), identity_stats, ["component"]
    ).drop("component")


def operator_identities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group sites by operator of record across different spellings of its name."""
    return resolve_operator_identities(load_sites(spark, data_dir, [YEAR]))
