"""Jobs that process user searches and maintain the postcode centroids they depend on."""

import logging
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from streetledger.defaults import SEARCH_MONTHS, SEARCH_RADIUS_M
from streetledger.functions.geo import POINT_COLUMNS
from streetledger.jobs.common import SNAPSHOT_DATE, resolve_output_dir
from streetledger.operators.frames import literal_rows
from streetledger.operators.radius import within_radius
from streetledger.plans import drift, geocoding, requests, searches
from streetledger.runtime.scratch import materialise
from streetledger.sinks.tables import PostcodeTable
from streetledger.sources.tables import read_table, read_tables

log = logging.getLogger(__name__)


def postcode_summary(
    spark: SparkSession,
    data_dir: str,
    *,
    postcode: str = " qx1 1aa ",
    radius_m: int = SEARCH_RADIUS_M,
    months: int = SEARCH_MONTHS,
    as_of: date = SNAPSHOT_DATE,
) -> DataFrame:
    """Summarise crime near one postcode: total, category breakdown and monthly trend.

    For an unknown postcode, log an error and return an empty DataFrame.
    """
    tables = read_tables(spark, data_dir, "crimes", "postcodes")
    try:
        return searches.area_summary(*tables, postcode, radius_m, months, as_of)
    except geocoding.UnknownPostcodeError as error:
        return _empty_result(spark, error, searches.SUMMARY_COLUMNS)


def postcode_hotspots(
    spark: SparkSession,
    data_dir: str,
    *,
    postcode: str = "QX1 1AA",
    radius_m: int = SEARCH_RADIUS_M,
    as_of: date = SNAPSHOT_DATE,
) -> DataFrame:
    """List the top 20 street points by crime count near one postcode, with crime types.

    For an unknown postcode, log an error and return an empty DataFrame.
    """
    tables = read_tables(spark, data_dir, "crimes", "postcodes")
    try:
        return searches.nearby_hotspots(*tables, postcode, radius_m, as_of)
    except geocoding.UnknownPostcodeError as error:
        return _empty_result(spark, error, searches.HOTSPOT_COLUMNS)


def crimes_within_radius(
    spark: SparkSession,
    data_dir: str,
    *,
    latitude: float = 54.6,
    longitude: float = -5.93,
    radius_m: float = SEARCH_RADIUS_M,
) -> DataFrame:
    """List the incidents within `radius_m` of a point, with their distances."""
    nearby_crimes = within_radius(
        read_table(spark, data_dir, "crimes"), latitude, longitude, radius_m
    )
    output_columns = [
        "persistent_id",
        "api_id",
        "category_name",
        "crime_month",
        "street_name",
        *POINT_COLUMNS,
    ]
    return nearby_crimes.select(*output_columns, "distance_m")


def geocode_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Geocode user-entered postcodes and flag the unknown ones."""
    return geocoding.geocode(
        *read_tables(spark, data_dir, "search_requests", "postcodes")
    )


def answer_summary_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Process each logged summary request using its own postcode, radius, period and date."""
    tables = read_tables(spark, data_dir, "search_requests", "postcodes", "crimes")
    return requests.compute_request_summaries(*tables)


def answer_hotspot_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 20 street points by crime count for each logged hotspot request."""
    tables = read_tables(spark, data_dir, "search_requests", "postcodes", "crimes")
    return requests.compute_request_hotspots(*tables)


def postcode_points_load(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Build a table of postcode centroids from the saved geocoder responses."""
    points = geocoding.get_latest_geocoded_points(
        read_table(spark, data_dir, "postcode_lookups")
    )
    folder = f"{resolve_output_dir(spark, output_dir)}/looked_up_postcodes"
    table = PostcodeTable(spark, folder, points.schema)
    table.replace_all(points)
    return table.read()


def postcode_points_upsert(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Insert, update and retire stored postcodes from geocoder responses, and report changes."""
    return upsert_postcodes(spark, data_dir, resolve_output_dir(spark, output_dir))[1]


def search_answer_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find summary results made stale by later loads or geocoder responses."""
    table_names = "search_requests", "postcodes", "postcode_lookups", "crimes"
    return drift.compute_result_drift(*read_tables(spark, data_dir, *table_names))


def upsert_postcodes(
    spark: SparkSession, data_dir: str, folder: str
) -> tuple[PostcodeTable, DataFrame]:
    """Upsert geocoder responses into the table in `folder`; return it and the per-row changes."""
    postcodes, lookups = read_tables(spark, data_dir, "postcodes", "postcode_lookups")
    table = PostcodeTable(spark, f"{folder}/postcodes")
    table.recover()
    table.fill_once(geocoding.build_initial_points(postcodes))
    merged = materialise(geocoding.apply_lookups(table.read(), lookups))
    table.replace_all(merged)
    return table, merged


def _empty_result(spark: SparkSession, error: Exception, columns: str) -> DataFrame:
    log.error("%s", error)
    return literal_rows(spark, [], StructType.fromDDL(columns))
