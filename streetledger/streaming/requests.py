"""Streaming jobs for search requests. Duplicates are dropped however late or often they arrive."""

from functools import cache

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, current_timestamp, lit

from streetledger.defaults import SEARCH_RADIUS_M
from streetledger.functions.dates import utc_date
from streetledger.functions.text import has_content, postcode_key
from streetledger.plans.requests import compute_request_totals, compute_daily_totals
from streetledger.runtime.scratch import materialise, materialise_if_large
from streetledger.schemas import schema_to_ddl
from streetledger.streaming.batches import (
    BatchTable,
    IncrementalTable,
    process_available,
)


def process_request_stream(
    requests: DataFrame, postcodes: DataFrame, crimes: DataFrame, state_dir: str
) -> DataFrame:
    """Store the crime total for each new summary request and return all results so far."""
    spark = requests.sparkSession
    schema_ddl = "request_id bigint, found boolean, total_crimes bigint"
    table = BatchTable(spark, f"{state_dir}/answers", schema_ddl)

    @cache
    def get_daily_totals() -> DataFrame:
        """Aggregate the crimes once per run, and only if a request has arrived."""
        return materialise_if_large(compute_daily_totals(crimes))

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        # Materialise to read the state store only once and run the joins in a session with AQE.
        table.write(
            compute_request_totals(
                materialise(batch_df, spark), postcodes, get_daily_totals()
            ),
            batch_id,
        )

    new_requests = _deduplicate_stream(
        requests.filter(col("request_type") == "summary")
    )
    process_available(new_requests, state_dir, process_batch, "update")
    return table.read()


def count_daily_searches(requests: DataFrame, state_dir: str) -> DataFrame:
    """Update and return search counts per UTC day and postcode."""

    def aggregate_searches(df: DataFrame) -> DataFrame:
        return df.groupBy("request_date", "postcode_key").agg(
            F.sum("requests").alias("requests"),
            F.sum("hotspot_requests").alias("hotspot_requests"),
            F.max("max_radius_m").alias("max_radius_m"),
        )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        table.update(aggregate_searches(batch_df), batch_id)

    new_requests = _deduplicate_stream(
        requests.filter(has_content(col("postcode")))
    ).select(
        utc_date(col("requested_at")).alias("request_date"),
        postcode_key(col("postcode")).alias("postcode_key"),
        lit(1).cast("long").alias("requests"),
        (col("request_type") == "hotspots").cast("long").alias("hotspot_requests"),
        coalesce("radius_m", lit(SEARCH_RADIUS_M)).alias("max_radius_m"),
    )
    table = IncrementalTable(
        requests.sparkSession,
        f"{state_dir}/demand",
        schema_to_ddl(new_requests.schema),
        aggregate_searches,
    )
    process_available(new_requests, state_dir, process_batch, "update")
    return table.read()


def _deduplicate_stream(requests: DataFrame) -> DataFrame:
    """Emit each distinct request once, in the first batch that contains it. Requires update mode.

    `dropDuplicates` would send all duplicates of a request to one task, whereas an aggregation
    combines them before the shuffle. Spark assigns each batch one timestamp, preserved on replay,
    so a request is new as long as all its duplicates share that timestamp.
    """
    is_new = (F.min("batch_time") == F.max("batch_time")).alias("is_new")
    timestamped = requests.withColumn("batch_time", current_timestamp())
    return (
        timestamped.groupBy(*requests.columns)
        .agg(is_new)
        .filter("is_new")
        .drop("is_new")
    )
