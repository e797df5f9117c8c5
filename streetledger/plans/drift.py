"""Drift between the point-in-time and current results of logged summary searches."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    col,
    explode,
    greatest,
    least,
    lit,
    struct,
    timestamp_micros,
    unix_micros,
    when,
)

from streetledger.functions.geo import (
    CENTRE_COLUMNS,
    POINT_COLUMNS,
    distance_m,
    has_valid_coordinates,
)
from streetledger.functions.text import postcode_key
from streetledger.operators.intervals import as_of
from streetledger.operators.skew import skew_join
from streetledger.plans.geocoding import build_initial_points
from streetledger.plans.requests import SEARCH_KEY, Searches, deduplicate_requests
from streetledger.plans.streets import count_by_point
from streetledger.runtime.scratch import materialise, materialise_if_large
from streetledger.sources.geocoder import LOCATED, UNKNOWN, parse_lookups


def compute_result_drift(
    requests: DataFrame, postcodes: DataFrame, lookups: DataFrame, crimes: DataFrame
) -> DataFrame:
    """Compute `total_then`, `total_now`, `late_crimes` and `moved_m` for each summary request.

    "Then" uses only the crimes loaded and the lookups fetched as of the request time. A total is
    null if the postcode had no centre at the corresponding time.
    """
    summary_requests = deduplicate_requests(requests, "summary")
    geocoded_requests = materialise(
        _with_historical_and_current_centres(summary_requests, postcodes, lookups)
    )
    # Search once per distinct centre. A request has two centres only if its postcode moved.
    centre = explode(array_distinct(array_compact(array("then", "now")))).alias(
        "centre"
    )
    coordinates = {
        name: col("centre")[field]
        for name, field in zip(CENTRE_COLUMNS, POINT_COLUMNS, strict=True)
    }
    request_centres = geocoded_requests.select(
        "*", centre, lit(True).alias("found")
    ).withColumns(coordinates)
    searches = Searches(request_centres, crimes)

    arrival_counts = materialise(_count_by_arrival_time(searches))
    historical_totals = as_of(
        searches.rows, arrival_counts, SEARCH_KEY, "requested_at", "total_crimes", F.sum
    )
    current_totals = arrival_counts.groupBy(*SEARCH_KEY).agg(
        F.sum("total_crimes").alias("ever")
    )
    totals = skew_join(
        materialise_if_large(historical_totals), current_totals, SEARCH_KEY, "left"
    )
    totals = totals.fillna(0, ["total_crimes", "ever"])

    def get_count_at_centre(centre_column: str, count: Column) -> Column:
        return F.max(when(col("centre") == col(centre_column), count))

    metrics = totals.groupBy("request_id").agg(
        get_count_at_centre("then", col("total_crimes")).alias("total_then"),
        get_count_at_centre("now", col("ever")).alias("total_now"),
        get_count_at_centre("now", col("ever") - col("total_crimes")).alias(
            "late_crimes"
        ),
    )
    distance = distance_m(
        *[
            f"`{column}`.{field}"
            for column in ("then", "now")
            for field in POINT_COLUMNS
        ]
    )
    distance_moved = when(col("then").isNotNull() & col("now").isNotNull(), distance)
    request_metrics = geocoded_requests.join(metrics, "request_id", "left")
    return request_metrics.select(*metrics.columns, distance_moved.alias("moved_m"))


def _with_historical_and_current_centres(
    requests: DataFrame, postcodes: DataFrame, lookups: DataFrame
) -> DataFrame:
    """Add the postcode's request-time (`then`) and current (`now`) centres, null where missing."""
    point = struct(*POINT_COLUMNS)
    lookup_point = when(col("verdict") == LOCATED, point).alias("point")
    updates = (
        parse_lookups(lookups)
        .filter(col("verdict").isin(LOCATED, UNKNOWN))
        .withColumn("news", struct("fetched_at", "lookup_id", lookup_point))
        .withColumnRenamed("fetched_at", "requested_at")
    )
    latest_updates = updates.groupBy("postcode_key").agg(F.max("news").alias("latest"))
    initial = (
        build_initial_points(postcodes)
        .filter(has_valid_coordinates())
        .select("postcode_key", point.alias("known"))
    )
    keyed_requests = requests.withColumn("postcode_key", postcode_key(col("postcode")))
    enriched = materialise_if_large(
        as_of(keyed_requests, updates, ["postcode_key"], "requested_at", "news", F.max)
    )

    def resolve_centre(lookup_column: str) -> Column:
        return when(col(lookup_column).isNull(), col("known")).otherwise(
            col(lookup_column)["point"]
        )

    initial_and_latest = initial.join(latest_updates, "postcode_key", "full")
    return (
        skew_join(enriched, initial_and_latest, ["postcode_key"], "left")
        .withColumns({"then": resolve_centre("news"), "now": resolve_centre("latest")})
        .select("request_id", "requested_at", "radius_metres", "start", "then", "now")
    )


def _count_by_arrival_time(searches: Searches) -> DataFrame:
    """Compute `total_crimes` per search and load time, named `requested_at` for the as-of join."""
    request_micros = unix_micros("requested_at")
    lower_bound, upper_bound = searches.rows.agg(
        F.min(request_micros), F.max(request_micros) + 1
    ).first()
    # Clamp load times: loads before the first request are equivalent, as are those after the last.
    load_micros = least(
        greatest(unix_micros("scraped_at"), lit(lower_bound)), lit(upper_bound)
    )

    def count_crimes(crimes: DataFrame) -> DataFrame:
        timestamped_crimes = crimes.withColumn(
            "requested_at", timestamp_micros(load_micros)
        )
        return count_by_point(timestamped_crimes, "day", "requested_at")

    return searches.counts(count_crimes, "requested_at", few_labels=False)
