"""Three deduplication keys for stored incidents, and a comparison of their effects.

Loads keep every row, since distinct incidents can be identical in all columns. Compaction is an
optional later step.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, count, count_distinct, count_if, struct

from streetledger.functions.lineage import has_persistent_id
from streetledger.functions.text import blank_to_null
from streetledger.operators.ranking import max_row_per_key
from streetledger.schemas import CRIME_COLUMNS

TABLE_KEY = ("postcode_district", "crime_date", "category")
STREET_KEY = (*TABLE_KEY, "street_name", "latitude", "longitude")

# An incident's latest version is the most recently loaded, with ties broken by the highest feed id.
VERSION_ORDER = ("scraped_at", "api_id")


def get_columns_through(last_column: str) -> list[str]:
    """Return the columns needed to resolve the latest version's values through `last_column`.

    Ties are broken in column order, so later columns can be pruned from the scan and shuffle.
    """
    return list(
        dict.fromkeys(
            [*CRIME_COLUMNS[: CRIME_COLUMNS.index(last_column) + 1], *VERSION_ORDER]
        )
    )


def get_latest_per_key(crimes: DataFrame, key_columns: Sequence[str]) -> DataFrame:
    """Return the most recently loaded row per key, with the key's row count as `merged_rows`."""
    records = crimes.drop("merged_rows")
    return max_row_per_key(
        records, key_columns, ["scraped_at"], count("*").alias("merged_rows")
    )


def get_latest_versions(crimes: DataFrame, *aggregates: Column) -> DataFrame:
    """Return the latest version per `persistent_id`, excluding rows without an id."""
    crimes_with_id = crimes.filter(has_persistent_id())
    return max_row_per_key(
        crimes_with_id, ["persistent_id"], VERSION_ORDER, *aggregates
    )


def deduplicate_incidents(crimes: DataFrame) -> DataFrame:
    """Keep the latest version per `persistent_id`. Rows with no id pass through without a shuffle."""
    return get_latest_versions(crimes).unionByName(crimes.filter(~has_persistent_id()))


def compare_dedup_keys(crimes: DataFrame) -> DataFrame:
    """Count the rows that each of the three deduplication keys would retain per date."""
    distinct_ids = count_distinct(blank_to_null(col("persistent_id")))
    return crimes.groupBy("crime_date").agg(
        count("*").alias("row_count"),
        count_distinct(struct(*TABLE_KEY)).alias("kept_by_table_key"),
        count_distinct(struct(*STREET_KEY)).alias("kept_by_street_key"),
        (distinct_ids + count_if(~has_persistent_id())).alias("kept_by_persistent_id"),
    )
