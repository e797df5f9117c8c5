"""Parse and validate the publisher's monthly street files and convert them to crime rows.

Each line is one incident, with fields read by position. Spark's CSV reader is unsuitable because
a line's validity depends on its field count and quotes may open anywhere in a field.
"""

import logging
from collections import defaultdict
from datetime import datetime
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    current_timestamp,
    get,
    left,
    length,
    lit,
    replace,
    size,
    substring_index,
    transform,
    when,
)

from streetledger.defaults import BULK_DISTRICT, BULK_LOCATION_TYPE
from streetledger.functions.dates import month_start
from streetledger.functions.lineage import bulk_source
from streetledger.functions.numbers import finite_decimal
from streetledger.functions.text import empty_to_null, slugify, split_unquoted, trimmed
from streetledger.operators.frames import with_computed

log = logging.getLogger(__name__)

# Zero-based positions of the fields in use, and the minimum field count for a valid line.
MONTH = 1
LONGITUDE = 4
LATITUDE = 5
STREET = 6
CRIME_TYPE = 9
OUTCOME = 10
MIN_FIELDS = 9

# The crime columns determined by a line. The others are null or hold the load timestamp.
FILLED_COLUMNS = (
    "category",
    "category_name",
    "crime_month",
    "crime_date",
    "postcode_district",
    "street_name",
    "latitude",
    "longitude",
    "location_type",
    "outcome_category",
    "source_endpoint",
)


def extract_file_month(entry_path: Column, suffix: str) -> Column:
    """Extract the month from a street file's name, ignoring the unreliable directory name."""
    file_name = substring_index(entry_path, "/", -1)
    return left(file_name, length(file_name) - len(suffix))


def _clean_field(field: Column) -> Column:
    return trimmed(replace(field, lit('"')))


def line_fields(line: Column) -> Column:
    """Split a line into fields, removing quotes and surrounding whitespace."""
    return transform(split_unquoted(line, ","), _clean_field)


def validate_lines(lines_df: DataFrame) -> DataFrame:
    """Parse the fields in use from `line_text` and add a `reject_reason` to invalid lines."""

    def get_field(position: int) -> Column:
        return _clean_field(coalesce(get("_fields", position), lit("")))

    split_df = with_computed(lines_df, _fields=split_unquoted(col("line_text"), ","))
    cleaned_df = split_df.withColumns(
        {"_lat": get_field(LATITUDE), "_lng": get_field(LONGITUDE)}
    )
    parsed_df = with_computed(
        cleaned_df,
        latitude=finite_decimal(col("_lat")),
        longitude=finite_decimal(col("_lng")),
    )
    reject_reason = when(size("_fields") < MIN_FIELDS, "too_few_fields").when(
        col("latitude").isNull() | col("longitude").isNull(), "bad_coordinates"
    )
    return parsed_df.withColumns(
        {
            "reject_reason": reject_reason,
            "crime_month": coalesce(empty_to_null(get_field(MONTH)), "source_month"),
            "category_name": get_field(CRIME_TYPE),
            "street_name": empty_to_null(get_field(STREET)),
            "outcome_category": empty_to_null(get_field(OUTCOME)),
        }
    ).drop("_fields", "_lat", "_lng")


def is_valid_line() -> Column:
    """Build a predicate for lines that passed validation."""
    return col("reject_reason").isNull()


def extract_valid_crimes(
    validated_df: DataFrame, scraped_at: datetime | None = None
) -> DataFrame:
    """Convert valid lines to crime rows. `crime_date` is null where the month is invalid."""
    return validated_df.filter(is_valid_line()).withColumns(
        {
            "persistent_id": lit(None).cast("string"),
            "api_id": lit(None).cast("long"),
            "category": slugify(col("category_name")),
            "crime_date": month_start(col("crime_month")),
            "postcode_district": lit(BULK_DISTRICT),
            "street_id": lit(None).cast("long"),
            "location_type": lit(BULK_LOCATION_TYPE),
            "outcome_date": lit(None).cast("string"),
            "scraped_at": (
                current_timestamp() if scraped_at is None else lit(scraped_at)
            ),
            "source_endpoint": bulk_source(col("source_month")),
        }
    )


class LineCounts(NamedTuple):
    """Counts of valid and rejected data lines for one file month."""

    kept: int = 0
    rejected: int = 0


def report_line_counts(validated_df: DataFrame) -> dict[str, LineCounts]:
    """Log and return valid and rejected line counts per file month. Missing months default to 0."""
    counts = defaultdict(LineCounts)
    counts_df = validated_df.groupBy("source_month").agg(
        count_if(is_valid_line()), count("reject_reason")
    )
    for month, valid_count, rejected_count in sorted(counts_df.collect()):
        counts[month] = LineCounts(valid_count, rejected_count)
        level = logging.WARNING if rejected_count else logging.INFO
        log.log(
            level,
            "Street files of %s: %d lines kept, %d rejected",
            month,
            valid_count,
            rejected_count,
        )
    return counts
