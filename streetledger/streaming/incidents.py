"""Streaming aggregations and latest-version upserts for incidents."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from streetledger.defaults import SEARCH_RADIUS_M
from streetledger.functions.geo import POINT_COLUMNS, has_valid_coordinates
from streetledger.plans import surroundings
from streetledger.plans.districts import MONTH_COUNT_KEYS
from streetledger.plans.duplicates import get_latest_versions
from streetledger.plans.periods import filter_recent
from streetledger.schemas import CRIME_COLUMNS, CRIMES, schema_to_ddl
from streetledger.sources.feed import extract_feed_crimes
from streetledger.streaming.batches import IncrementalTable, process_available


def count_by_district(crimes: DataFrame, state_dir: str) -> DataFrame:
    """Update and return crime counts per district, month and category."""
    last_scraped_at = F.max("last_scraped_at").alias("last_scraped_at")

    def get_latest_counts(df: DataFrame) -> DataFrame:
        """Take the maximum per key, since the stream emits running counts that only increase."""
        count = F.max("crime_count").alias("crime_count")
        return df.groupBy(*MONTH_COUNT_KEYS).agg(count, last_scraped_at)

    counts = (
        crimes.withColumnRenamed("scraped_at", "last_scraped_at")
        .groupBy(*MONTH_COUNT_KEYS)
        .agg(F.count("*").alias("crime_count"), last_scraped_at)
    )
    schema_ddl = schema_to_ddl(counts.schema)
    table = IncrementalTable(
        crimes.sparkSession, f"{state_dir}/counts", schema_ddl, get_latest_counts
    )
    process_available(counts, state_dir, table.update, "update")
    return table.read()


def total_by_postcode(
    crimes: DataFrame,
    postcodes: DataFrame,
    state_dir: str,
    as_of: date,
    radius_m: float = SEARCH_RADIUS_M,
) -> DataFrame:
    """Update and return crime totals per postcode, starting 12 months before `as_of`.

    Each batch is pre-aggregated by street point before the join with postcodes. Old months never
    expire from the totals, so a later `as_of` requires a new `state_dir`.
    """

    def merge_totals(df: DataFrame) -> DataFrame:
        return df.groupBy("postcode").agg(
            F.sum("total_crimes").alias("total_crimes"),
            F.max("last_seen").alias("last_seen"),
        )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        table.update(
            surroundings.summarise_activity(batch_df, postcodes, radius_m), batch_id
        )

    schema_ddl = "postcode string, total_crimes bigint, last_seen date"
    table = IncrementalTable(
        crimes.sparkSession, f"{state_dir}/totals", schema_ddl, merge_totals
    )
    recent_crimes = (
        filter_recent(crimes, as_of)
        .filter(has_valid_coordinates())
        .select(*POINT_COLUMNS, "crime_date")
    )
    process_available(recent_crimes, state_dir, process_batch)
    return table.read()


def upsert_latest_versions(responses: DataFrame, state_dir: str) -> DataFrame:
    """Upsert the latest version and occurrence count of each feed incident that has an ID."""

    def merge_versions(df: DataFrame) -> DataFrame:
        aggregates = F.sum("sightings").alias("all_seen"), F.min("first_seen_at").alias(
            "earliest"
        )
        latest = get_latest_versions(df, *aggregates).select(
            *CRIME_COLUMNS, "all_seen", "earliest"
        )
        return latest.toDF(*df.columns)

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        aggregates = F.count("*").alias("sightings"), F.min("scraped_at").alias(
            "first_seen_at"
        )
        table.update(
            get_latest_versions(
                extract_feed_crimes(batch_df).select(CRIME_COLUMNS), *aggregates
            ),
            batch_id,
        )

    schema_ddl = f"{schema_to_ddl(CRIMES)}, sightings bigint, first_seen_at timestamp"
    table = IncrementalTable(
        responses.sparkSession, f"{state_dir}/incidents", schema_ddl, merge_versions
    )
    process_available(responses, state_dir, process_batch)
    return table.read()
