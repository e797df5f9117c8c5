"""Slow, pure-Python reference implementations for verifying Spark logic that SQL cannot express."""

import csv
import io
import math
import re
import zipfile
import zlib
from datetime import date

from streetledger.defaults import STREET_FILE_SUFFIX, UNKNOWN_DATE
from streetledger.schemas import CRIME_COLUMNS, REQUIRED_STRING_COLUMNS
from tests.builders import utc_datetime, read_stored_rows


def great_circle_distance_m(a: tuple[float, float], b: tuple[float, float]) -> float:
    """Compute the great-circle distance in metres from the chord length."""

    def to_unit_vector(lat: float, lng: float) -> tuple[float, ...]:
        lat, lng = math.radians(lat), math.radians(lng)
        return (
            math.cos(lat) * math.cos(lng),
            math.cos(lat) * math.sin(lng),
            math.sin(lat),
        )

    return (
        2
        * 6_371_008.8
        * math.asin(
            min(1, math.dist(to_unit_vector(*a[:2]), to_unit_vector(*b[:2])) / 2)
        )
    )


def unzip_archive_lines(data_dir: str) -> list[tuple]:
    """Extract the street files from readable ZIP archives as `archive_lines` rows."""
    rows = []
    for zip_row in read_stored_rows(data_dir, "archive_zips"):
        try:
            archive = zipfile.ZipFile(io.BytesIO(zip_row["zip_bytes"] or b""))
            entries = [
                (entry.filename, archive.read(entry)) for entry in archive.infolist()
            ]
        except (zipfile.BadZipFile, zlib.error):
            continue
        for name, content in entries:
            if name.endswith(STREET_FILE_SUFFIX):
                lines = re.split("[\r\n]", content.decode(errors="replace"))
                file_key = zip_row["zip_id"], zip_row["downloaded_at"], name
                rows += [(*file_key, *line) for line in enumerate(lines)]
    return rows


def parse_export_records(data_dir: str) -> tuple[list[tuple], int]:
    """Return the accepted CSV export records, prefixed with their file ID, and the reject count."""
    accepted, rejected_count = [], 0
    for file in read_stored_rows(data_dir, "export_files"):
        try:
            for fields in csv.reader(
                io.StringIO(file["csv_text"], newline=""), strict=True
            ):
                if fields and fields[0] != "persistent_id":
                    try:
                        named_fields = zip(CRIME_COLUMNS, fields, strict=True)
                        accepted.append(
                            (
                                file["file_id"],
                                *[_parse_field(*field) for field in named_fields],
                            )
                        )
                    except ValueError:
                        rejected_count += 1
        except csv.Error:
            rejected_count += 1
    return accepted, rejected_count


def _parse_field(column: str, text: str):
    def require(condition) -> None:
        if not condition:
            raise ValueError(text)

    if column == "scraped_at":
        require("T" in text and "T24" not in text)
        return utc_datetime(text)
    if column == "crime_date":
        return date.fromisoformat(text) if text else UNKNOWN_DATE
    if not text:
        return "" if column in REQUIRED_STRING_COLUMNS else None
    if column in ("api_id", "street_id"):
        require(text == text.strip() and -(2**63) <= int(text) < 2**63)
        return int(text)
    if column in ("latitude", "longitude"):
        require(text == text.strip() and math.isfinite(float(text)))
        return float(text)
    return text
