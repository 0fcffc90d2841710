"""Substring search across countries, regions, operators and plants."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    concat_ws,
    count,
    inline,
    monotonically_increasing_id,
    struct,
    substring,
    trim,
    when,
)

from fluebook.functions.text import folded
from fluebook.operators.joins import lookup_join
from fluebook.operators.lineage import materialize, measure
from fluebook.plans.regions.assignment import with_region
from fluebook.plans.regions.shapes import get_region_names
from fluebook.plans.sites.figures import total
from fluebook.plans.sites.profile import TONNES, load_sites
from fluebook.scheme import YEAR
from fluebook.sources.inputs import read_inputs

_NGRAM_LENGTH = 3

# Within these limits, testing every term against a label is cheaper than generating the label's n-grams.
_MAX_SCANNED_TERMS = 128
_MAX_SCANNED_BYTES = 64 * 1024

# Separates a region's name from its code. Accent folding strips this character, so no term can match across it.
_SEPARATOR = "\N{COMBINING ACUTE ACCENT}"


def catalog(sites_with_region: DataFrame, shapes: DataFrame) -> DataFrame:
    """Return each searchable entry that has a site, with ``kind``, ``entry_key``, ``label``, site count and tonnes."""
    unpivot_sql = """stack(4,
        'country', country, country,
        'region', nuts2, null,
        'operator', account_holder, account_holder,
        'plant', installation_id, installation_name
    ) AS (kind, entry_key, label)"""
    regions = get_region_names(shapes).selectExpr(
        "'region' AS kind", "nuts2 AS entry_key", "name"
    )
    return (
        sites_with_region.selectExpr(TONNES, unpivot_sql)
        .filter("entry_key IS NOT NULL")
        .groupBy("kind", "entry_key", "label")
        .agg(count("*").alias("n_sites"), total(TONNES).alias(TONNES))
        .join(regions, ["kind", "entry_key"], "left")
        .withColumn("label", coalesce("name", "label"))
        .drop("name")
    )


def search(entries: DataFrame, searches: DataFrame) -> DataFrame:
    """Return the entries whose label or region code contains each search term, ignoring case and accents.

    A small set of terms is tested directly against every label. A larger set is indexed by prefix (up to
    three characters) and joined to each label's distinct n-grams, which carry only the entry id. The label
    is then checked once per candidate term. Both strategies return the same rows.
    """
    terms = measure(
        searches.select("search_id", folded(trim("typed_text")).alias("term")).filter(
            "term != ''"
        )
    )
    region_code = when(col("kind") == "region", col("entry_key"))
    text = concat_ws(_SEPARATOR, folded("label"), folded(region_code))
    if terms.n_rows <= _MAX_SCANNED_TERMS and terms.n_bytes <= _MAX_SCANNED_BYTES:
        all_terms = terms.frame.select(collect_list(struct("*"))).scalar()
        candidates = entries.withColumn("text", text).select("*", inline(all_terms))
    else:
        entries_with_id = materialize(
            entries.withColumns({"text": text, "entry": monotonically_increasing_id()})
        )
        candidates = entries_with_id.join(
            find_candidate_matches(entries_with_id, terms.frame), "entry"
        )
    return candidates.filter("contains(text, term)").select(
        "search_id", *entries.columns
    )


def find_candidate_matches(entries: DataFrame, terms: DataFrame) -> DataFrame:
    """Pair each ``entry`` once with every ``term`` whose prefix occurs in its ``text``."""
    ngram_exprs = [
        f"regexp_extract_all(text, '(?s)(?=(.{{{length}}}))')"
        for length in range(1, _NGRAM_LENGTH + 1)
    ]
    ngrams = entries.selectExpr(
        "entry", f"explode(array_distinct(concat({', '.join(ngram_exprs)}))) AS gram"
    )
    return lookup_join(
        ngrams, terms.withColumn("gram", substring("term", 1, _NGRAM_LENGTH)), ["gram"]
    ).drop("gram")


def search_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the matching catalog entries for every search term."""
    searches, shapes = read_inputs(spark, data_dir, "search_terms", "region_shapes")
    return search(
        catalog(with_region(load_sites(spark, data_dir, [YEAR]), shapes), shapes),
        searches,
    )
