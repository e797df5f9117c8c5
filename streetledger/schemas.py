"""Explicit schemas for the stored and input tables. Schemas are never inferred from files."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, lit
from pyspark.sql.types import StringType, StructField, StructType

from streetledger.defaults import UNKNOWN_DATE

CRIMES = (
    StructType()
    .add("persistent_id", "string")
    .add("api_id", "long")
    .add("category", "string", nullable=False)
    .add("category_name", "string", nullable=False)
    .add("crime_month", "string", nullable=False)
    .add("crime_date", "date", nullable=False)
    .add("postcode_district", "string", nullable=False)
    .add("street_name", "string")
    .add("street_id", "long")
    .add("latitude", "double")
    .add("longitude", "double")
    .add("location_type", "string")
    .add("outcome_category", "string")
    .add("outcome_date", "string")
    .add("scraped_at", "timestamp", nullable=False)
    .add("source_endpoint", "string")
)

SCRAPE_RUNS = (
    StructType()
    .add("run_id", "string", nullable=False)
    .add("target_month", "string", nullable=False)
    .add("postcode_district", "string", nullable=False)
    .add("started_at", "timestamp", nullable=False)
    .add("completed_at", "timestamp")
    .add("status", "string", nullable=False)
    .add("records_found", "long", nullable=False)
    .add("records_written", "long", nullable=False)
    .add("error_message", "string")
)

ARCHIVE_ZIPS = (
    StructType()
    .add("zip_id", "long", nullable=False)
    .add("downloaded_at", "timestamp", nullable=False)
    .add("zip_bytes", "binary")
)

ARCHIVE_LINES = (
    StructType()
    .add("archive_id", "long", nullable=False)
    .add("downloaded_at", "timestamp", nullable=False)
    .add("entry_path", "string", nullable=False)
    .add("line_no", "long", nullable=False)
    .add("line_text", "string", nullable=False)
)

API_RESPONSES = (
    StructType()
    .add("response_id", "long", nullable=False)
    .add("fetched_at", "timestamp", nullable=False)
    .add("postcode_district", "string", nullable=False)
    .add("source_endpoint", "string")
    .add("http_status", "integer")
    .add("body", "string")
)

MONTH_CATALOGUES = (
    StructType()
    .add("catalogue_id", "long", nullable=False)
    .add("fetched_at", "timestamp", nullable=False)
    .add("http_status", "integer")
    .add("body", "string")
)

POSTCODES = (
    StructType()
    .add("postcode", "string", nullable=False)
    .add("latitude", "double")
    .add("longitude", "double")
)

POSTCODE_LOOKUPS = (
    StructType()
    .add("lookup_id", "long", nullable=False)
    .add("fetched_at", "timestamp", nullable=False)
    .add("postcode", "string", nullable=False)
    .add("http_status", "integer")
    .add("body", "string")
)

DISTRICT_BOUNDARIES = (
    StructType()
    .add("boundary_id", "long", nullable=False)
    .add("postcode_district", "string", nullable=False)
    .add("polygon", "string")
)

SEARCH_REQUESTS = (
    StructType()
    .add("request_id", "long", nullable=False)
    .add("requested_at", "timestamp", nullable=False)
    .add("request_type", "string", nullable=False)
    .add("postcode", "string")
    .add("radius_m", "integer")
    .add("months_back", "integer")
)

EXPORT_FILES = (
    StructType()
    .add("file_id", "long", nullable=False)
    .add("file_name", "string", nullable=False)
    .add("csv_text", "string", nullable=False)
)

TABLES = {
    "crimes": CRIMES,
    "scrape_runs": SCRAPE_RUNS,
    "archive_zips": ARCHIVE_ZIPS,
    "archive_lines": ARCHIVE_LINES,
    "api_responses": API_RESPONSES,
    "month_catalogues": MONTH_CATALOGUES,
    "postcodes": POSTCODES,
    "postcode_lookups": POSTCODE_LOOKUPS,
    "district_boundaries": DISTRICT_BOUNDARIES,
    "search_requests": SEARCH_REQUESTS,
    "export_files": EXPORT_FILES,
}

CRIME_COLUMNS = CRIMES.fieldNames()
REQUIRED_STRING_COLUMNS = [
    f.name for f in CRIMES if not f.nullable and f.dataType == StringType()
]


def extend_schema(schema: StructType, **columns: str) -> StructType:
    """Return a copy of `schema` with extra nullable columns, passed as `name=type`."""
    result = StructType([StructField(f.name, f.dataType, f.nullable) for f in schema])
    for name, data_type in columns.items():
        result.add(name, data_type)
    return result


def schema_to_ddl(schema: StructType) -> str:
    """Format `schema` as a DDL column list for CREATE TABLE."""
    return ", ".join(
        f"{field.name} {field.dataType.simpleString()}" for field in schema
    )


def with_storage_defaults(crimes_df: DataFrame) -> DataFrame:
    """Fill nulls in required columns with defaults: '' for strings, 1970 for `crime_date`."""
    return crimes_df.fillna("", subset=REQUIRED_STRING_COLUMNS).withColumn(
        "crime_date", coalesce("crime_date", lit(UNKNOWN_DATE))
    )


def conform_to_schema(df: DataFrame, schema: StructType) -> DataFrame:
    """Select and cast columns to match `schema`. A null in a required column fails the job."""
    expressions = []
    for field in schema:
        value = f"CAST({field.name} AS {field.dataType.simpleString()})"
        if not field.nullable:
            value = f"coalesce({value}, raise_error('{field.name} must not be null'))"
        expressions.append(f"{value} AS {field.name}")
    return df.selectExpr(*expressions)
