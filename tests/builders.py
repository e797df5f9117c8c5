"""Test data builders. All locations and incidents are synthetic."""

import io
import uuid
import zipfile
from collections.abc import Iterable, Mapping, Sequence
from datetime import UTC, date, datetime
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from streetledger.defaults import STREET_FILE_SUFFIX
from streetledger.operators.frames import literal_rows
from streetledger.schemas import TABLES

TODAY = date(2024, 6, 15)
HEADER = "Id,Month,By,Within,Longitude,Latitude,Place,Zone,Zone name,Type,Outcome,Notes"


def utc_datetime(text: str) -> datetime:
    """Parse an ISO date or timestamp as a UTC datetime."""
    return datetime.fromisoformat(text).replace(tzinfo=UTC)


def make_crime(month: str = "2024-01", **overrides) -> dict:
    """Build a feed-sourced `crimes` row with optional column overrides."""
    return {
        "persistent_id": None,
        "api_id": None,
        "category": "burglary",
        "category_name": "Burglary",
        "crime_month": month,
        "crime_date": date.fromisoformat(f"{month}-01"),
        "postcode_district": "QX1",
        "street_name": "High Street",
        "street_id": None,
        "latitude": 54.6,
        "longitude": -5.93,
        "location_type": "Force",
        "outcome_category": None,
        "outcome_date": None,
        "scraped_at": utc_datetime("2024-06-01"),
        "source_endpoint": "/feed",
    } | overrides


def make_street_line(
    month="2024-01", kind="Burglary", street="High Street", lng="-5.93", lat="54.6"
):
    """Build a CSV data line for a street file."""
    return f",{month},F,F,{lng},{lat},{street},,,{kind},,"


def make_entry_path(month: str) -> str:
    """Return the archive entry path of a month's street file."""
    return f"{month}/{month}{STREET_FILE_SUFFIX}"


def make_street_file(
    archive_id: int, downloaded_at: str, path: str, lines: Sequence[str]
) -> list[tuple]:
    """Build the `archive_lines` rows for one file."""
    return [
        (archive_id, utc_datetime(downloaded_at), path, n, line)
        for n, line in enumerate(lines, start=1)
    ]


def make_zip(
    entries: Mapping[str, str | bytes], compression: int = zipfile.ZIP_DEFLATED
) -> bytes:
    """Build an in-memory ZIP archive with the given entries."""
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w", compression) as archive:
        for name, data in entries.items():
            archive.writestr(name, data)
    return buffer.getvalue()


def make_arrow_table(name: str, rows: Iterable[Mapping | Sequence]) -> pa.Table:
    """Build an Arrow table with the named table's schema from mappings or positional rows."""
    schema = to_arrow_schema(TABLES[name])
    records = [
        r if isinstance(r, Mapping) else dict(zip(schema.names, r, strict=True))
        for r in rows
    ]
    return pa.Table.from_pylist(
        records, pa.schema([field.with_nullable(True) for field in schema])
    )


def table(
    spark: SparkSession, name: str, rows: Iterable[Mapping | Sequence]
) -> DataFrame:
    """Build a DataFrame with the named table's schema."""
    return spark.createDataFrame(make_arrow_table(name, rows))


def make_df(
    spark: SparkSession, schema_ddl: str, rows: Iterable[Sequence]
) -> DataFrame:
    """Build a DataFrame from a DDL schema and rows."""
    return literal_rows(spark, rows, StructType.fromDDL(schema_ddl))


def append_to_tables(data_dir: Path, **tables: Iterable[Mapping | Sequence]) -> str:
    """Append one Parquet file to each named table in a data directory."""
    for name, rows in tables.items():
        path = Path(data_dir, f"{name}.parquet")
        path.mkdir(parents=True, exist_ok=True)
        pq.write_table(
            make_arrow_table(name, rows), path / f"{uuid.uuid4().hex}.parquet"
        )
    return str(data_dir)


def read_stored_rows(data_dir: str, name: str) -> list[dict]:
    """Read all rows of a table in a data directory."""
    return pq.read_table(Path(data_dir, f"{name}.parquet")).to_pylist()
