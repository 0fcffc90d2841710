"""Validate and ingest yearly report CSV files, which may have differing headers and malformed lines."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_except,
    coalesce,
    col,
    expr,
    get,
    lit,
    sha2,
    split,
    struct,
    transform,
)

from fluebook.functions.columns import evaluate_once, aliased_columns
from fluebook.functions.labels import first_match
from fluebook.functions.numbers import null_if_unreported, parse_integer
from fluebook.functions.text import trim_to_null
from fluebook.operators.joins import lookup_join
from fluebook.operators.lineage import materialize, measure, resolve_output_dir
from fluebook.sources.commits import COMMIT_COLUMN, CommitFolder
from fluebook.sources.csv_files import split_csv_fields, split_text_lines, unquoted
from fluebook.sources.inputs import read_input
from fluebook.sources.schemas import (
    AMOUNT_COLUMNS,
    REPORT_KEY,
    SCHEMAS,
    YEARLY_COLUMNS,
    as_schema,
)
from fluebook.sources.tables import read_parts

REQUIRED_HEADERS = [column.upper() for column in YEARLY_COLUMNS]

_FILE_SCHEMA = "file_name string, accepted boolean, missing_columns array<string>, data_lines bigint"
_FILE_VERSION_SCHEMA = f"{_FILE_SCHEMA}, received_at timestamp, digest string"
_LINE_KEY = ["file_name", "line_no"]
_NUMERIC_COLUMNS = ["installation_identifier", "period_year", *AMOUNT_COLUMNS]


def inspect_files(files: DataFrame) -> DataFrame:
    """Split each file into ``lines``, list its missing columns, and mark it ``accepted`` if there are none."""
    header_names = transform(split(get("lines", 0), ","), unquoted)
    return (
        files.withColumn("lines", evaluate_once(split_text_lines("csv_text")))
        .drop("csv_text")
        .withColumn(
            "missing_columns", array_except(lit(REQUIRED_HEADERS), header_names)
        )
        .selectExpr(
            "*",
            "size(missing_columns) = 0 AS accepted",
            "bigint(size(array_remove(slice(lines, 2, size(lines)), ''))) AS data_lines",
        )
    )


def parse_lines(inspected_files: DataFrame) -> DataFrame:
    """Parse each data line of the accepted files into a row with its raw text and either typed values or a ``problem``."""
    column_types = {
        field.name: field.dataType for field in SCHEMAS["installation_years"]
    }
    parsed_columns = {
        "registry_code": col("text.registry_code"),
        **{
            name: parse_integer(f"text.{name}", column_types[name])
            for name in _NUMERIC_COLUMNS
        },
        "excluded": expr(
            "CASE lower(text.excluded) WHEN 'true' THEN true WHEN 'false' THEN false END"
        ),
    }
    error_conditions = {
        "field_count": expr("NOT array_size(fields) <=> layout.width"),
        "bad_value": expr(
            " OR ".join(
                f"text.{name} IS NOT NULL AND {name} IS NULL" for name in parsed_columns
            )
        ),
        "missing_key": expr(" OR ".join(f"{name} IS NULL" for name in REPORT_KEY)),
    }
    validated_columns = aliased_columns(
        {name: f"if(problem IS NULL, {name}, null)" for name in parsed_columns}
    )
    return (
        _split_lines(inspected_files.filter("accepted"))
        .withColumns(parsed_columns)
        .withColumn("problem", first_match(error_conditions))
        .withColumns({amount: null_if_unreported(amount) for amount in AMOUNT_COLUMNS})
        .select(*_LINE_KEY, *validated_columns, "problem", "raw_text")
    )


class ReportStore:
    """Storage for ingested reports. Each load atomically commits its valid rows, invalid lines and file metadata.

    When a file name has several versions, the latest received is current, with ties broken by the latest load.
    """

    def __init__(self, spark: SparkSession, path: str):
        self._loads = CommitFolder(spark, path)

    def load(self, files: DataFrame) -> None:
        """Load files that are new or that supersede the stored version with the same name."""
        stored_versions = self.files().selectExpr(
            "file_name", "received_at AS stored_at", "digest AS stored_digest"
        )
        versions = files.withColumn("digest", sha2("csv_text", 256)).join(
            stored_versions, "file_name", "left"
        )
        is_newer = "nvl(received_at > stored_at, true) OR received_at = stored_at AND NOT digest <=> stored_digest"
        new_files = measure(inspect_files(versions.filter(is_newer)))
        if not new_files.n_rows:
            return
        lines = materialize(parse_lines(new_files.frame))
        valid_lines = lines.filter("problem IS NULL").select(
            *_LINE_KEY, *YEARLY_COLUMNS
        )
        invalid_lines = lines.filter("problem IS NOT NULL").select(
            *_LINE_KEY, "raw_text", "problem"
        )
        with self._loads.writing() as commit_dir:
            valid_lines.write.partitionBy("period_year").parquet(
                f"{commit_dir}/table=reports"
            )
            invalid_lines.write.parquet(f"{commit_dir}/table=quarantine")
            new_files.frame.select(as_schema(_FILE_VERSION_SCHEMA).names).write.parquet(
                f"{commit_dir}/table=files"
            )

    def reports(self) -> DataFrame:
        """Return the valid rows with their source file name and line number."""
        return self._read(
            "reports",
            f"file_name string, line_no int, {SCHEMAS['installation_years'].toDDL()}",
        )

    def quarantine(self) -> DataFrame:
        """Return the invalid lines with their raw text and rejection reason."""
        return self._read(
            "quarantine",
            "file_name string, line_no int, raw_text string, problem string",
        )

    def files(self) -> DataFrame:
        """Return metadata for every file seen. Rejected files have ``accepted`` false and list their missing columns."""
        return self._read("files", _FILE_VERSION_SCHEMA)

    def _read(self, table_name: str, schema: str) -> DataFrame:
        """Read a table, keeping only the rows from the current version of each file."""
        commits = self._loads.commits()

        def read_all_commits(name: str, schema_ddl: str) -> DataFrame:
            paths = [f"{commit.path}/table={name}" for commit in commits]
            return read_parts(
                self._loads, paths, f"{schema_ddl}, {COMMIT_COLUMN} string"
            )

        df = read_all_commits(table_name, schema)
        if len(commits) > 1:
            latest_commits = (
                read_all_commits("files", _FILE_VERSION_SCHEMA)
                .groupBy("file_name")
                .agg(F.max(COMMIT_COLUMN).alias(COMMIT_COLUMN))
            )
            df = lookup_join(df, latest_commits, latest_commits.columns, "left_semi")
        return df.drop(COMMIT_COLUMN)


def check_report_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check every delivered file for the required columns and list all that are missing."""
    return inspect_files(read_input(spark, data_dir, "report_files")).select(
        as_schema(_FILE_SCHEMA).names
    )


def ingest_report_files(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Load the delivered files by header name into typed rows, quarantining invalid lines and rejecting invalid files."""
    store = ReportStore(spark, resolve_output_dir(spark, out_dir))
    store.load(read_input(spark, data_dir, "report_files"))
    return store.reports().unionByName(
        store.quarantine().drop("raw_text"), allowMissingColumns=True
    )


def _split_lines(files: DataFrame) -> DataFrame:
    """Explode files into non-empty data lines, each with its ``fields`` and a ``text`` struct of the required columns.

    Lines are repartitioned before being split into fields, so one very large file does not create a straggler task.
    """
    first_line = get("lines", 0)
    header = transform(
        coalesce(split_csv_fields(first_line), split(first_line, ",")), unquoted
    )
    positions_sql = ", ".join(
        f"int(array_position(header, '{name.upper()}')) - 1 AS {name}"
        for name in YEARLY_COLUMNS
    )
    text_columns = {
        name: trim_to_null(unquoted(get("fields", col(f"layout.{name}"))))
        for name in YEARLY_COLUMNS
    }
    return (
        files.withColumn("header", header)
        .withColumn(
            "layout",
            evaluate_once(expr(f"struct(size(header) AS width, {positions_sql})")),
        )
        .selectExpr("file_name", "layout", "posexplode(lines) AS (index, raw_text)")
        .filter("index > 0 AND raw_text != ''")
        .withColumn("line_no", col("index") + 1)
        .repartition(*_LINE_KEY)
        .withColumn("fields", evaluate_once(split_csv_fields("raw_text")))
        .withColumn("text", evaluate_once(struct(*aliased_columns(text_columns))))
    )
