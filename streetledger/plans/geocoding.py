"""Geocoding of user-entered postcodes, and maintenance of the postcode centre table.

A `postcodes` argument can be either the raw published data, with a `postcode` column, or a scan of
the stored `PostcodeTable`, which has one row per `postcode_key`.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, struct, when

from streetledger.functions.geo import (
    CENTRE_COLUMNS,
    POINT_COLUMNS,
    has_valid_coordinates,
)
from streetledger.functions.text import postcode_echo, postcode_key
from streetledger.operators.radius import as_centres, as_points
from streetledger.operators.ranking import max_row_per_key
from streetledger.operators.skew import skew_join
from streetledger.sinks.tables import PostcodeTable
from streetledger.sources.geocoder import LOCATED, UNKNOWN, parse_lookups


class UnknownPostcodeError(ValueError):
    """Raised when no postcode with valid coordinates matches the search text."""


def deduplicate_postcodes(postcodes: DataFrame) -> DataFrame:
    """Return one point per `postcode_key`, taken from the postcode that sorts first."""
    key = postcode_key(col("postcode")).alias("postcode_key")
    first_per_key = postcodes.groupBy(key).agg(
        F.min(struct("postcode", *POINT_COLUMNS)).alias("least")
    )
    return first_per_key.select("postcode_key", "least.latitude", "least.longitude")


def build_initial_points(postcodes: DataFrame) -> DataFrame:
    """Return the deduplicated, non-blank published postcodes that seed a new `PostcodeTable`."""
    return deduplicate_postcodes(postcodes).filter(col("postcode_key") != "")


def _has_postcode_key(postcodes: DataFrame) -> bool:
    return "postcode_key" in postcodes.columns


def geocode_postcode(postcodes: DataFrame, postcode: str) -> tuple[float, float]:
    """Return the latitude and longitude of a single user-entered postcode."""
    key = postcode_key(lit(postcode))
    valid_postcodes = postcodes.filter(has_valid_coordinates())
    if PostcodeTable.partition in postcodes.columns:
        valid_postcodes = valid_postcodes.filter(
            col(PostcodeTable.partition) == PostcodeTable.initial(key)
        )
    if _has_postcode_key(postcodes):
        matches = valid_postcodes.filter(col("postcode_key") == key)
    else:
        matches = valid_postcodes.filter(postcode_key(col("postcode")) == key).orderBy(
            "postcode"
        )
    centre = matches.select(*POINT_COLUMNS).first()
    if centre is None:
        raise UnknownPostcodeError(f"No located postcode matches {postcode!r}")
    return centre.latitude, centre.longitude


def with_centres(requests: DataFrame, postcodes: DataFrame) -> DataFrame:
    """Add the centre of each row's user-entered `postcode` and a `found` flag."""
    keyed_requests = requests.withColumn("postcode_key", postcode_key(col("postcode")))
    valid_postcodes = postcodes.filter(has_valid_coordinates())
    points = (
        valid_postcodes
        if _has_postcode_key(postcodes)
        else deduplicate_postcodes(valid_postcodes)
    )
    centres = as_centres(points.select("postcode_key", *POINT_COLUMNS))
    joined = skew_join(keyed_requests, centres, ["postcode_key"], "left")
    return joined.withColumn("found", col("centre_lat").isNotNull()).drop(
        "postcode_key"
    )


def geocode(requests: DataFrame, postcodes: DataFrame) -> DataFrame:
    """Return the coordinates of each distinct request, with its postcode formatted for display."""
    geocoded_requests = with_centres(
        requests.select("request_id", "postcode").distinct(), postcodes
    )
    display_postcode = postcode_echo(col("postcode")).alias("postcode")
    return as_points(
        geocoded_requests.select(
            "request_id", display_postcode, "found", *CENTRE_COLUMNS
        )
    )


def _get_latest_lookups(lookups: DataFrame, *verdicts: str) -> DataFrame:
    matching_lookups = parse_lookups(lookups).filter(col("verdict").isin(*verdicts))
    return max_row_per_key(
        matching_lookups, ["postcode_key"], ["fetched_at", "lookup_id"]
    )


def get_latest_geocoded_points(lookups: DataFrame) -> DataFrame:
    """Return the latest successful lookup for each postcode."""
    return _get_latest_lookups(lookups, LOCATED).drop("verdict")


def apply_lookups(points: DataFrame, lookups: DataFrame) -> DataFrame:
    """Merge the latest conclusive lookup per `postcode_key` into `points`, adding a `change_type`.

    A `LOCATED` verdict upserts the postcode, and an `UNKNOWN` verdict deletes it.
    """
    updates = _get_latest_lookups(lookups, LOCATED, UNKNOWN).select(
        "postcode_key", "verdict", struct(*POINT_COLUMNS).alias("new")
    )
    existing = points.select("postcode_key", struct(*POINT_COLUMNS).alias("old"))
    old, new = col("old"), col("new")
    change_type = (
        when(old.isNull(), "inserted")
        .when(old != new, "updated")
        .otherwise("unchanged")
    )
    return (
        existing.join(updates, "postcode_key", "full")
        .filter(~col("verdict").eqNullSafe(UNKNOWN))
        .select(
            "postcode_key",
            coalesce(new, old).alias("point"),
            change_type.alias("change_type"),
        )
        .select("postcode_key", "point.*", "change_type")
    )
