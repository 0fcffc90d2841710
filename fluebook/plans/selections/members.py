"""Resolve saved selections to their member sites.

A site is a member if it passes every filter that the selection sets: it must match an element of
each non-empty list, meet the minimum megatonnes, and lie within the drawn polygon.

An inverted index avoids a cross join of sites and selections. Each selection is indexed by the values
of its most selective filter, sites are joined to the index on their own values, and the remaining
filters are applied only to those candidates. Each list element is stored only once.
"""

from collections.abc import Collection
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    col,
    expr,
    flatten,
    isnull,
    lit,
    posexplode,
    sequence,
    transform,
    when,
)

from fluebook.functions.columns import evaluate_once, parse_exprs
from fluebook.functions.rings import (
    contains_point,
    is_valid_ring,
    ring_bounds,
    ring_edges,
)
from fluebook.operators.cell_tree import Grid
from fluebook.operators.concurrency import run_concurrently
from fluebook.operators.joins import lookup_join
from fluebook.operators.lineage import measure
from fluebook.operators.polygons import LON_LAT_GRID
from fluebook.plans.regions.assignment import with_region
from fluebook.plans.sites.profile import TONNES, load_sites
from fluebook.sources.inputs import read_inputs

# Maps each list filter to the site column it applies to, most selective first.
_LIST_FILTERS = {
    "installation_ids": "installation_id",
    "holders": "account_holder",
    "regions": "nuts2",
    "tiles": "tile",
    "countries": "country",
    "sectors": "sector",
    "statuses": "status",
}

# A drawn polygon is indexed by the map tiles that cover its bounding box.
_TILE_GRID = Grid(LON_LAT_GRID.axes, size=10.0, extent=LON_LAT_GRID.extent)

# Join key: a filter's position in _LIST_FILTERS and one of its values. Selections without lists use _WILDCARD_KEY.
_INDEX_KEY = ("filed_by", "filed_under")
_WILDCARD_KEY = "any"

# Lists up to this size are checked inline with array_contains. Longer lists are exploded and joined.
_MAX_INLINE_LIST_SIZE = 64

FILTER_COLUMNS = (
    "installation_id",
    "account_holder",
    "nuts2",
    "country",
    "sector",
    "status",
    "lon",
    "lat",
    TONNES,
)


def members(selections: DataFrame, sites: DataFrame) -> DataFrame:
    """Return one row per selection and member site, with ``selection_id`` and all columns of ``sites``.

    ``sites`` must include the :data:`FILTER_COLUMNS`.
    """
    lookup_keys = posexplode(array(*_LIST_FILTERS.values(), lit(_WILDCARD_KEY))).alias(
        *_INDEX_KEY
    )
    keyed_sites = sites.withColumn(
        "tile", _tile_key(*_TILE_GRID.cell_of().values())
    ).select("*", lookup_keys)
    filters = _normalize_filters(selections)
    lookup_tables = (
        _index(filters),
        _build_inline_filters(filters),
        _explode_long_lists(filters),
    )
    index, inline_filters, long_lists = run_concurrently(
        sites.sparkSession, *[partial(measure, table) for table in lookup_tables]
    )
    candidates = lookup_join(
        lookup_join(keyed_sites, index, _INDEX_KEY), inline_filters, ["selection_id"]
    )
    if long_lists.n_rows:
        candidates = _filter_by_long_lists(candidates, long_lists.frame)

    cheap_predicates = [
        *[
            f"{name} IS NULL OR array_contains({name}, {column})"
            for name, column in _LIST_FILTERS.items()
        ],
        f"min_mt IS NULL OR {TONNES} / 1e6 >= min_mt",
        "edges IS NULL OR lon BETWEEN lon_min AND lon_max AND lat BETWEEN lat_min AND lat_max",
    ]
    return (
        candidates.filter(
            " AND ".join(f"({predicate})" for predicate in cheap_predicates)
        )
        .withColumn(
            "in_outline", evaluate_once(isnull("edges") | contains_point("edges"))
        )
        .filter("in_outline")
        .select("selection_id", *sites.columns)
    )


def load_selections(
    spark: SparkSession, data_dir: str, columns: Collection[str] | None = None
) -> tuple[DataFrame, DataFrame]:
    """Load the saved selections and the site profiles with regions, pruned to the filter columns plus ``columns`` if given."""
    selections, region_shapes = read_inputs(
        spark, data_dir, "saved_selections", "region_shapes"
    )
    sites = with_region(load_sites(spark, data_dir), region_shapes)
    return selections, (
        sites
        if columns is None
        else sites.select(*dict.fromkeys([*FILTER_COLUMNS, *columns]))
    )


def select_sites(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve every saved selection to its sites."""
    return members(*load_selections(spark, data_dir, [])).select(
        "selection_id", "installation_id"
    )


def _normalize_filters(selections: DataFrame) -> DataFrame:
    """Drop selections with an invalid ring, convert rings to ``edges`` and ``tiles``, and set empty filters to null."""

    def tile_indices(axis: str) -> Column:
        return sequence(
            *parse_exprs(
                _TILE_GRID.index_sql(f"{axis}_min"), _TILE_GRID.index_sql(f"{axis}_max")
            )
        )

    tiles = transform(
        tile_indices("lon"),
        lambda x: transform(tile_indices("lat"), lambda y: _tile_key(x, y)),
    )
    has_ring = expr("(size(ring) > 0) IS TRUE")
    most_selective_cases = " ".join(
        f"WHEN {name} IS NOT NULL THEN {position}"
        for position, name in enumerate(_LIST_FILTERS)
    )
    return (
        selections.filter(~has_ring | is_valid_ring("ring"))
        .withColumns({**ring_bounds("ring"), "edges": ring_edges("ring")})
        .withColumn("tiles", when(has_ring, flatten(tiles)))
        .withColumns(
            {
                name: expr(f"if(size({name}) > 0, {name}, null)")
                for name in (*_LIST_FILTERS, "edges")
            }
        )
        .withColumn(
            "filed_by",
            expr(f"CASE {most_selective_cases} ELSE {len(_LIST_FILTERS)} END"),
        )
        .drop("ring", "compare_to")
    )


def _index(filters: DataFrame) -> DataFrame:
    """Build the inverted index: one row per selection and distinct value of its most selective list."""
    values_sql = f"array_distinct(coalesce({', '.join(_LIST_FILTERS)}, array('{_WILDCARD_KEY}')))"
    return filters.selectExpr(
        "selection_id", "filed_by", f"explode({values_sql}) AS filed_under"
    )


def _build_inline_filters(filters: DataFrame) -> DataFrame:
    """Return one row per selection, nulling out its indexed list and those named in ``long_lists``, as joins apply them."""
    long_list_names_sql = ", ".join(
        f"if({_is_long_sql(name)}, '{name}', null)" for name in _LIST_FILTERS
    )
    is_joined = {
        name: f"filed_by = {position} OR {_is_long_sql(name)}"
        for position, name in enumerate(_LIST_FILTERS)
    }
    return (
        filters.withColumn(
            "long_lists", expr(f"array_compact(array({long_list_names_sql}))")
        )
        .withColumns(
            {
                name: expr(f"if({is_joined[name]}, null, {name})")
                for name in _LIST_FILTERS
            }
        )
        .drop("filed_by")
    )


def _explode_long_lists(filters: DataFrame) -> DataFrame:
    """Explode the long lists into one row per ``selection_id``, ``list`` and distinct ``value``."""
    map_entries_sql = ", ".join(
        f"'{name}', if({_is_long_sql(name)}, {name}, null)" for name in _LIST_FILTERS
    )
    selection_lists = filters.selectExpr(
        "selection_id", f"explode(map({map_entries_sql})) AS (list, elements)"
    )
    return selection_lists.selectExpr(
        "selection_id", "list", "explode(array_distinct(elements)) AS value"
    )


def _filter_by_long_lists(candidates: DataFrame, long_lists: DataFrame) -> DataFrame:
    for (name,) in long_lists.select("list").distinct().collect():
        allowed_values = long_lists.filter(col("list") == name).withColumnRenamed(
            "value", _LIST_FILTERS[name]
        )
        joined = lookup_join(
            candidates, allowed_values, ["selection_id", _LIST_FILTERS[name]], "left"
        )
        candidates = joined.filter(
            f"list IS NOT NULL OR NOT array_contains(long_lists, '{name}')"
        ).drop("list")
    return candidates


def _is_long_sql(name: str) -> str:
    return f"(filed_by != {list(_LIST_FILTERS).index(name)} AND size({name}) > {_MAX_INLINE_LIST_SIZE})"


def _tile_key(column: Column, row: Column) -> Column:
    return (column * 1000 + row).cast("string")
