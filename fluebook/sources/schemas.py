"""Schemas and key columns of the input tables."""

from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DataType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

_TEXT = StringType()
_LONG = LongType()
_INT = IntegerType()
_DOUBLE = DoubleType()
_FLAG = BooleanType()
_TIME = TimestampType()
_TEXTS = ArrayType(StringType())


def _struct(**columns: DataType) -> StructType:
    return StructType(
        [StructField(name, data_type) for name, data_type in columns.items()]
    )


_RING_TYPE = ArrayType(_struct(lon=_DOUBLE, lat=_DOUBLE))

_REGISTER_FIELDS = {
    "installation_id": _TEXT,
    "registry_code": _TEXT,
    "installation_identifier": _LONG,
    "installation_name": _TEXT,
    "activity_type_code": _TEXT,
    "activity_type": _TEXT,
    "permit_identifier": _TEXT,
    "permit_revocation_date": _TEXT,
    "city": _TEXT,
    "postal_code": _TEXT,
    "year_of_first_emissions": _TEXT,
    "year_of_last_emissions": _TEXT,
    "account_holder_name": _TEXT,
    "holder_lei": _TEXT,
    "nace_actividad": _TEXT,
    "lat_ets_verified": _TEXT,
    "lon_ets_verified": _TEXT,
    "coord_source": _TEXT,
    "universo_estacionarias": _FLAG,
    "as_of": _TEXT,
    "fuente_base": _TEXT,
}

_YEARLY_REPORT_FIELDS = {
    "registry_code": _TEXT,
    "installation_identifier": _LONG,
    "period_year": _INT,
    "verified_emissions": _LONG,
    "allocation": _LONG,
    "excluded": _FLAG,
}

SCHEMAS = {
    "installations": _struct(**_REGISTER_FIELDS),
    "installation_years": _struct(**_YEARLY_REPORT_FIELDS),
    "register_updates": _struct(
        update_id=_LONG, changed_at=_TIME, removed=_FLAG, **_REGISTER_FIELDS
    ),
    "report_filings": _struct(
        filing_id=_LONG,
        **_YEARLY_REPORT_FIELDS,
        withdrawn=_FLAG,
        filed_at=_TIME,
        received_at=_TIME
    ),
    "report_files": _struct(file_name=_TEXT, received_at=_TIME, csv_text=_TEXT),
    "drawn_areas": _struct(area_id=_LONG, ring=_RING_TYPE),
    "region_shapes": _struct(
        nuts_id=_TEXT, name_latn=_TEXT, cntr_code=_TEXT, geometry_json=_TEXT
    ),
    "stat_files": _struct(file_name=_TEXT, json_text=_TEXT),
    "saved_selections": _struct(
        selection_id=_LONG,
        countries=_TEXTS,
        regions=_TEXTS,
        holders=_TEXTS,
        installation_ids=_TEXTS,
        sectors=_TEXTS,
        statuses=_TEXTS,
        min_mt=_DOUBLE,
        ring=_RING_TYPE,
        compare_to=_LONG,
    ),
    "search_terms": _struct(search_id=_LONG, typed_text=_TEXT),
    "source_manifest": _struct(
        source=_TEXT, address=_TEXT, licence=_TEXT, downloaded_on=_TEXT
    ),
}

REGISTER_COLUMNS = list(_REGISTER_FIELDS)
YEARLY_COLUMNS = list(_YEARLY_REPORT_FIELDS)
AMOUNT_COLUMNS = ["verified_emissions", "allocation"]

# installation_identifier is not unique across registries, so installations need a composite key.
INSTALLATION_KEY = ["registry_code", "installation_identifier"]
REPORT_KEY = [*INSTALLATION_KEY, "period_year"]


def as_schema(columns: StructType | str) -> StructType:
    """Parse a DDL string into a ``StructType``, or return an existing ``StructType`` unchanged."""
    return StructType.fromDDL(columns) if isinstance(columns, str) else columns


def extend_schema(schema: StructType | str, extra_columns: str) -> StructType:
    """Return the schema with the columns of the DDL string ``extra_columns`` appended."""
    return StructType([*as_schema(schema), *as_schema(extra_columns)])
