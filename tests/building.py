"""Builders for small test input tables and their rows."""

from datetime import UTC, datetime, timedelta
from json import dumps
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema

from fluebook.sources.schemas import SCHEMAS, as_schema

FEED_START = datetime(2026, 5, 20, tzinfo=UTC)


def frame(spark: SparkSession, rows, schema_ddl: str) -> DataFrame:
    """Create a DataFrame from tuples and a DDL schema string."""
    schema = as_schema(schema_ddl)
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )


def table(spark: SparkSession, name: str, rows: list[dict]) -> DataFrame:
    """Create a DataFrame with the schema of the named input table. Omitted columns are null."""
    return spark.createDataFrame(_to_arrow_table(name, rows), SCHEMAS[name])


def write_rows(path: Path, name: str, rows: list[dict]) -> None:
    """Write rows of an input table as one Parquet file."""
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(_to_arrow_table(name, rows), path)


def write_inputs(folder: Path, **tables: list[dict]) -> str:
    """Write all input tables to ``folder``. Omitted tables are written empty."""
    for name in SCHEMAS:
        write_rows(folder / f"{name}.parquet", name, tables.get(name, []))
    return str(folder)


def parse_installation_key(installation_id: str) -> dict:
    registry, _, identifier = installation_id.partition("_")
    return {"registry_code": registry, "installation_identifier": int(identifier)}


def installation(installation_id: str, /, lon=1.0, lat=1.0, **fields) -> dict:
    """Build an installation row, by default a stationary power plant. Coordinates may be numbers or raw strings."""
    return {
        "installation_id": installation_id,
        **parse_installation_key(installation_id),
        "activity_type_code": "20",
        "lon_ets_verified": None if lon is None else str(lon),
        "lat_ets_verified": None if lat is None else str(lat),
        "universo_estacionarias": True,
        "as_of": "2026-05-15",
        **fields,
    }


def report(installation_id: str, year: int, tonnes, **fields) -> dict:
    return {
        **parse_installation_key(installation_id),
        "period_year": year,
        "verified_emissions": tonnes,
        **fields,
    }


def reports(installation_id: str, tonnes_by_year: dict) -> list[dict]:
    return [
        report(installation_id, year, tonnes) for year, tonnes in tonnes_by_year.items()
    ]


def filing(
    filing_id: int, installation_id: str, year: int, tonnes, day: float, **fields
) -> dict:
    """Build a filing row that is filed and received ``day`` days after ``FEED_START``."""
    timestamp = FEED_START + timedelta(days=day)
    time_fields = {"filed_at": timestamp, "received_at": timestamp}
    return {
        "filing_id": filing_id,
        **report(installation_id, year, tonnes),
        **time_fields,
        **fields,
    }


def update(update_id: int, installation_row: dict, day: float, **fields) -> dict:
    return {
        **installation_row,
        "update_id": update_id,
        "changed_at": FEED_START + timedelta(days=day),
        **fields,
    }


def square(west: float, south: float, east: float, north: float) -> list[list[float]]:
    return [[west, south], [east, south], [east, north], [west, north], [west, south]]


def ring(positions) -> list[dict]:
    return [{"lon": lon, "lat": lat} for lon, lat in positions]


def region(code: str, *polygons: list, name: str | None = None) -> dict:
    """Build a region row from one or more polygons, each a list of rings."""
    geometry_type, coordinates = (
        ("Polygon", polygons[0]) if len(polygons) == 1 else ("MultiPolygon", polygons)
    )
    geometry = dumps({"type": geometry_type, "coordinates": coordinates})
    return {
        "nuts_id": code,
        "name_latn": name,
        "cntr_code": code[:2],
        "geometry_json": geometry,
    }


def jsonstat_file(file_name: str, values: dict, absent=(), **overrides) -> dict:
    """Build a JSON-stat file row with one value per geo code. Codes in ``absent`` are listed without a value."""
    geo_codes = [*absent, *values]
    document = {
        "id": ["unit", "geo", "time"],
        "size": [1, len(geo_codes), 1],
        "value": {str(geo_codes.index(code)): value for code, value in values.items()},
        "dimension": {
            "geo": {
                "category": {
                    "index": {code: index for index, code in enumerate(geo_codes)}
                }
            },
            "time": {"category": {"index": {file_name[-9:-5]: 0}}},
        },
    }
    return {"file_name": file_name, "json_text": dumps({**document, **overrides})}


def report_file(file_name: str, text: str | None) -> dict:
    return {"file_name": file_name, "received_at": FEED_START, "csv_text": text}


def _to_arrow_table(name: str, rows: list[dict]) -> pa.Table:
    return pa.Table.from_pylist(rows, to_arrow_schema(SCHEMAS[name]))
