"""Web Mercator site tiles. Zoomed-out tiles display only large emitters, but their totals include every site."""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import explode, expr, lit

from fluebook.functions.columns import aliased_columns
from fluebook.operators.concurrency import run_concurrently
from fluebook.operators.lineage import materialize
from fluebook.plans.sites.figures import MIN_DISPLAY_TONNES, n_emitting, total
from fluebook.plans.sites.profile import TONNES, load_sites
from fluebook.sources.commits import atomic_publish
from fluebook.sources.documents import write_document
from fluebook.sources.tables import write_parquet

log = logging.getLogger(__name__)

MAX_ZOOM = 8

_IN_MAP_BOUNDS = "abs(lat) <= 85 AND abs(lon) <= 180"
_DISPLAY_COLUMNS = (
    "installation_id",
    "installation_name AS name",
    "lon",
    "lat",
    "sector",
    "status",
    TONNES,
)
_TILE_KEY = ("zoom", "x", "y")

# A coordinate less than this distance (in tile units) below a tile boundary is snapped to the boundary.
_SNAP_TOLERANCE = 1e-9


def assign_tiles(
    sites: DataFrame,
    deepest: int = MAX_ZOOM,
    min_display_tonnes: int = MIN_DISPLAY_TONNES,
) -> DataFrame:
    """Return one row per in-bounds site and ``zoom``, with tile ``x`` and ``y`` and a ``draws`` visibility flag.

    Tile coordinates are computed at the maximum zoom, ``deepest``, and bit-shifted for lower zoom levels,
    so each tile contains exactly the sites of its four children.
    """
    tiles_per_axis = 2**deepest
    x_sql = f"least(floor({tiles_per_axis} * (lon + 180) / 360 + {_SNAP_TOLERANCE}), {tiles_per_axis - 1})"
    y_sql = f"floor({tiles_per_axis} * (1 - ln(tan(pi() / 4 + radians(lat) / 2)) / pi()) / 2 + {_SNAP_TOLERANCE})"
    tiled_sites = sites.filter(_IN_MAP_BOUNDS).selectExpr(
        "*", f"int({x_sql}) AS x", f"int({y_sql}) AS y"
    )
    return tiled_sites.withColumn(
        "zoom", explode(lit(list(range(deepest + 1))))
    ).withColumns(
        {
            **{axis: expr(f"shiftright({axis}, {deepest} - zoom)") for axis in "xy"},
            "draws": expr(
                f"zoom = {deepest} OR nvl({TONNES} >= {min_display_tonnes}, false)"
            ),
        }
    )


def tile_index(tiled_sites: DataFrame) -> DataFrame:
    """Return the site count, emitter count, total tonnes and visible site count for each non-empty tile."""
    aggregations = {
        "n_sites": "count(*)",
        "n_emitting": n_emitting(),
        TONNES: total(TONNES),
        "n_drawn": "count_if(draws)",
    }
    return tiled_sites.groupBy(*_TILE_KEY).agg(*aliased_columns(aggregations))


def build_map_tiles(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    deepest: int = MAX_ZOOM,
) -> DataFrame:
    """Publish the visible sites by zoom and tile, the tile index, and the count of out-of-bounds sites."""
    sites = materialize(load_sites(spark, data_dir).selectExpr(*_DISPLAY_COLUMNS))
    tiled_sites = assign_tiles(sites, deepest)
    visible_sites = (
        tiled_sites.filter("draws").drop("draws").orderBy(*_TILE_KEY, "installation_id")
    )
    coverage = sites.selectExpr(
        "count(*) AS n_sites", f"count_if(NOT ({_IN_MAP_BOUNDS})) AS n_off_map"
    )
    with atomic_publish(spark, out_dir) as publish_dir:
        index, *_ = run_concurrently(
            spark,
            lambda: write_parquet(tile_index(tiled_sites), f"{publish_dir}/tile_index"),
            lambda: write_parquet(visible_sites, f"{publish_dir}/tiles", ["zoom"]),
            lambda: write_document(coverage, f"{publish_dir}/coverage"),
        )
    log.info(
        "Wrote %s/tiles: %s",
        publish_dir,
        spark.read.text(f"{publish_dir}/coverage").first().value,
    )
    return index
