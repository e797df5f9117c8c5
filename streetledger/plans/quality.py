"""Data quality checks on the stored crime records."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    count_if,
    expr,
    least,
    struct,
    when,
)

from streetledger.defaults import SCORED_CATEGORIES, UNKNOWN_DATE
from streetledger.functions.dates import as_of_date, month_index, month_key, utc_date
from streetledger.functions.geo import POINT_COLUMNS, has_valid_coordinates
from streetledger.functions.lineage import bulk_month, has_persistent_id
from streetledger.functions.text import has_content, humanise, slugify


def profile_districts(crimes: DataFrame, as_of: date | None = None) -> DataFrame:
    """Count the rows per district that searches and views drop or misplace. Counts may overlap."""
    latitude, longitude = map(col, POINT_COLUMNS)
    missing_coords = latitude.isNull() | longitude.isNull()
    invalid_coords = ~missing_coords & (
        ((latitude == 0) & (longitude == 0)) | ~has_valid_coordinates()
    )
    return crimes.groupBy("postcode_district").agg(
        count("*").alias("row_count"),
        count_if(missing_coords).alias("no_coordinates"),
        count_if(invalid_coords).alias("bad_coordinates"),
        count_if(~has_content(col("street_name"))).alias("no_street"),
        count_if(~has_content(col("category"))).alias("no_category"),
        count_if(col("crime_date") == UNKNOWN_DATE).alias("undated"),
        count_if(col("crime_date") > as_of_date(as_of)).alias("future_dated"),
        F.max("scraped_at").alias("last_scraped_at"),
    )


def profile_months(crimes: DataFrame) -> DataFrame:
    """Return row, district and category counts and the load time range per calendar month."""
    month = month_key(col("crime_date")).alias("month_key")
    group_stats = crimes.groupBy(month, "postcode_district", "category").agg(
        count("*").alias("rows"),
        F.min("scraped_at").alias("first"),
        F.max("scraped_at").alias("last"),
    )
    return group_stats.groupBy("month_key").agg(
        F.sum("rows").alias("row_count"),
        count_distinct("postcode_district").alias("districts"),
        count_distinct("category").alias("categories"),
        F.min("first").alias("first_scraped_at"),
        F.max("last").alias("last_scraped_at"),
    )


def profile_sources(crimes: DataFrame) -> DataFrame:
    """Count rows by date, category and `source` (a bulk month's label, or 'api' for the feed)."""
    source = when(bulk_month().isNotNull(), col("source_endpoint")).otherwise("api")
    grouped = crimes.groupBy(source.alias("source"), "crime_date", "category")
    return grouped.agg(count("*").alias("row_count"))


def profile_category_labels(crimes: DataFrame) -> DataFrame:
    """Count rows per slug and name pair, derive each from the other, and flag scored categories."""
    labels = crimes.groupBy("category", "category_name").agg(
        count("*").alias("row_count")
    )
    return labels.withColumns(
        {
            "slug_of_name": slugify(col("category_name")),
            "name_of_slug": humanise(col("category")),
            "scored": col("category").isin(*SCORED_CATEGORIES.values()),
        }
    )


def reconcile_bulk_with_feed(crimes: DataFrame) -> DataFrame:
    """Count bulk and feed rows per date and category, matching them one-to-one on coordinates."""
    is_bulk = bulk_month().isNotNull()
    point_counts = crimes.groupBy("crime_date", "category", *POINT_COLUMNS).agg(
        count_if(is_bulk).alias("bulk"), count_if(~is_bulk).alias("feed")
    )
    has_coords = col("latitude").isNotNull() & col("longitude").isNotNull()
    totals = point_counts.groupBy("crime_date", "category").agg(
        F.sum("bulk").alias("bulk_rows"),
        F.sum("feed").alias("api_rows"),
        F.sum(when(has_coords, least("bulk", "feed")).otherwise(0)).alias("matched"),
    )
    return totals.withColumns(
        {
            "bulk_only": expr("bulk_rows - matched"),
            "api_only": expr("api_rows - matched"),
        }
    )


def compute_arrival_delays(crimes: DataFrame) -> DataFrame:
    """Count dated incidents by the `kind` of their first load and its ingestion lag in months."""
    load_type = when(bulk_month().isNull(), "feed").otherwise("bulk").alias("kind")
    lag = month_index(utc_date(col("scraped_at"))) - month_index(col("crime_date"))
    arrival = struct("scraped_at", load_type, lag.alias("lag_months")).alias("arrival")
    arrivals = crimes.filter(col("crime_date") != UNKNOWN_DATE).select(
        "persistent_id", arrival
    )
    first_arrivals = (
        arrivals.filter(has_persistent_id())
        .groupBy("persistent_id")
        .agg(F.min("arrival"))
    )
    incidents = (
        arrivals.filter(~has_persistent_id()).union(first_arrivals).select("arrival.*")
    )
    return incidents.groupBy("kind", "lag_months").agg(count("*").alias("incidents"))
