"""Reports on saved feed responses, and their ingestion into the crimes table."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    array_max,
    array_size,
    bool_or,
    coalesce,
    col,
    collect_set,
    count,
    explode,
    lit,
)

from streetledger.functions.dates import format_month, utc_date
from streetledger.functions.lineage import has_persistent_id
from streetledger.functions.text import has_content
from streetledger.plans.duplicates import deduplicate_incidents
from streetledger.runtime.scratch import materialise
from streetledger.sinks.tables import CrimeTable
from streetledger.sources.feed import (
    parse_catalogue_months,
    extract_feed_crimes,
    parse_responses,
)

# Typical delay before a month's data is published.
PUBLICATION_LAG_MONTHS = 2


def validate_responses(responses: DataFrame) -> DataFrame:
    """Return each response's verdict, incident count, and counts of missing ids and locations."""

    def count_elements(elements: Column) -> Column:
        return coalesce(array_size(elements), lit(0)).cast("long")

    return parse_responses(responses).select(
        "response_id",
        "verdict",
        count_elements(col("elements")).alias("incidents"),
        count_elements(
            F.filter("elements", lambda e: ~has_content(e["persistent_id"]))
        ).alias("without_id"),
        count_elements(F.filter("elements", lambda e: e["location"].isNull())).alias(
            "without_location"
        ),
    )


def summarise_catalogue_months(catalogues: DataFrame) -> DataFrame:
    """Count the valid catalogues listing each month, with the first and last fetch times."""
    return (
        parse_catalogue_months(catalogues)
        .select("fetched_at", explode("months").alias("available_month"))
        .groupBy("available_month")
        .agg(
            count("*").alias("catalogues"),
            F.min("fetched_at").alias("first_listed_at"),
            F.max("fetched_at").alias("last_listed_at"),
        )
    )


def get_latest_catalogue_months(catalogues: DataFrame) -> DataFrame:
    """Return each catalogue's latest month, defaulting to its fetch month minus the publication lag."""
    latest_month = array_max("months")
    fallback_month = format_month(
        add_months(utc_date(col("fetched_at")), -PUBLICATION_LAG_MONTHS)
    )
    return parse_catalogue_months(catalogues).select(
        "catalogue_id",
        coalesce(latest_month, fallback_month).alias("latest_month"),
        latest_month.isNull().alias("used_fallback"),
    )


def append_replies(table: CrimeTable, responses: DataFrame) -> None:
    """Append incidents, skipping those whose response is already loaded in the target partition."""
    incoming = table.with_partition(extract_feed_crimes(responses))
    if not table.is_new():
        join_keys = [table.partition, "response_id"]
        existing_keys = table.scan().select(join_keys).dropna().distinct()
        incoming = incoming.join(existing_keys, join_keys, "left_anti")
    table.append(incoming)


def merge_replies(table: CrimeTable, responses: DataFrame) -> None:
    """Upsert incidents from the responses, keeping one version per `persistent_id`.

    Only partitions with incoming rows or a duplicated id are rewritten. Rows previously merged
    from the same responses are replaced, which makes the merge idempotent.
    An interrupted merge is completed when the warehouse is next opened.
    """
    table.recover()
    incoming = materialise(table.with_partition(extract_feed_crimes(responses)))
    existing = table.scan()
    incoming_partitions, replayed_partitions = _find_response_partitions(
        existing, incoming, table.partition
    )
    duplicate_partitions = _find_partitions_with_duplicates(
        existing, incoming, table.partition, incoming_partitions
    )
    affected_partitions = sorted(incoming_partitions | duplicate_partitions)

    existing = existing.filter(col(table.partition).isin(affected_partitions))
    if replayed_partitions:
        is_replay_candidate = (
            col(table.partition).isin(replayed_partitions)
            & col("response_id").isNotNull()
        )
        response_ids = incoming.select("response_id").distinct()
        other_response_rows = existing.filter(is_replay_candidate).join(
            response_ids, "response_id", "left_anti"
        )
        existing = existing.filter(~is_replay_candidate).unionByName(
            other_response_rows
        )
    table.rewrite(
        deduplicate_incidents(existing.unionByName(incoming)), affected_partitions
    )


def _find_response_partitions(
    existing: DataFrame, incoming: DataFrame, partition_column: str
) -> tuple[set[str], set[str]]:
    """Return the partitions with incoming rows and those with existing rows from the same responses."""
    existing_feed_rows = existing.filter(col("response_id").isNotNull())
    response_partitions = (
        incoming.select("response_id", partition_column, lit(True).alias("is_new"))
        .union(existing_feed_rows.select("response_id", partition_column, lit(False)))
        .distinct()
        .withColumn(
            "is_merged", bool_or("is_new").over(Window.partitionBy("response_id"))
        )
    )
    rows = (
        response_partitions.filter("is_merged")
        .select(partition_column, "is_new")
        .distinct()
        .collect()
    )
    return {name for name, is_new in rows if is_new}, {
        name for name, is_new in rows if not is_new
    }


def _find_partitions_with_duplicates(
    existing: DataFrame,
    incoming: DataFrame,
    partition_column: str,
    incoming_partitions: set[str],
) -> set[str]:
    """Return the partitions outside `incoming_partitions` that contain a duplicated `persistent_id`.

    The aggregation is skipped if no other partition has a row with an id. Bulk-loaded rows have none.
    """
    if existing.filter(
        ~col(partition_column).isin(incoming_partitions) & has_persistent_id()
    ).isEmpty():
        return set()
    version_counts = (
        existing.unionByName(incoming)
        .filter(has_persistent_id())
        .groupBy("persistent_id")
        .agg(
            count("*").alias("versions"),
            collect_set(partition_column).alias("partitions"),
        )
    )
    duplicate_partitions = (
        version_counts.filter("versions > 1").select(explode("partitions")).distinct()
    )
    return {name for (name,) in duplicate_partitions.collect()} - incoming_partitions
