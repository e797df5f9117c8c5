"""Batch processing of search requests, each with its own postcode, radius, period and date.

Equivalent requests are computed once, so the cost of a popular postcode depends only on its
distinct searches. Each distinct search circle is compared with each street point once.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    array,
    coalesce,
    col,
    collect_list,
    collect_set,
    date_from_unix_date,
    explode,
    get,
    greatest,
    least,
    lit,
    monotonically_increasing_id,
    sort_array,
    struct,
    unix_date,
    when,
)

from streetledger.defaults import SEARCH_MONTHS, SEARCH_RADIUS_M, TOP_HOTSPOTS
from streetledger.functions.dates import utc_date
from streetledger.functions.geo import (
    CENTRE_COLUMNS,
    POINT_COLUMNS,
    has_valid_coordinates,
)
from streetledger.operators.frames import with_computed
from streetledger.operators.radius import (
    as_points,
    bundle_by_position,
    explode_bundles,
    varying_radius_join,
)
from streetledger.operators.ranking import top_n_per_key
from streetledger.operators.skew import skew_join
from streetledger.plans import summaries
from streetledger.plans.geocoding import with_centres
from streetledger.plans.streets import (
    STREET_POINT,
    hotspot_sort_order,
    filter_named_streets,
    count_by_point,
)
from streetledger.runtime.reporting import report_problems
from streetledger.runtime.scratch import materialise, materialise_if_large

CIRCLE_KEY = (*CENTRE_COLUMNS, "radius_metres")

# Circles use a surrogate key. Coordinate keys would widen the rows and force a new shuffle for
# every window and join, since Spark normalises floating-point keys for each.
SEARCH_KEY = ("circle_no", "first_day")

# This period already covers every date; longer ones would only overflow date arithmetic.
_MAX_MONTHS = 1_200_000


def compute_request_summaries(
    requests: DataFrame, postcodes: DataFrame, crimes: DataFrame
) -> DataFrame:
    """Return the area summary for each summary request, with nulls for unknown postcodes."""
    return _compute_summaries(requests, postcodes, crimes).drop(
        "request_type", *CENTRE_COLUMNS
    )


def compute_daily_totals(crimes: DataFrame) -> DataFrame:
    """Count crimes by point and date, for reuse across `compute_request_totals` batches."""
    return count_by_point(crimes, "crime_date")


def compute_request_totals(
    requests: DataFrame, postcodes: DataFrame, daily_totals: DataFrame
) -> DataFrame:
    """Return `total_crimes` for each summary request, or null if the postcode is unknown."""
    crime_sum = F.sum("total_crimes").alias("total_crimes")
    searches = _build_searches(requests, "summary", postcodes, daily_totals)
    totals = searches.counts(
        lambda df: df.groupBy(*POINT_COLUMNS, "day").agg(crime_sum)
    )
    results = skew_join(searches.rows, totals, SEARCH_KEY, "left")
    total = when(col("found"), coalesce("total_crimes", lit(0))).alias("total_crimes")
    return results.select("request_id", "found", total)


def compute_request_hotspots(
    requests: DataFrame,
    postcodes: DataFrame,
    crimes: DataFrame,
    limit: int = TOP_HOTSPOTS,
) -> DataFrame:
    """Return each hotspot request's top street points by crime count, always over 12 months."""
    searches, top_hotspots = _compute_hotspots(requests, postcodes, crimes, limit)
    return skew_join(searches.rows, top_hotspots, SEARCH_KEY).select(
        "request_id", "hotspot_rank", *STREET_POINT, "total_crimes"
    )


def process_requests(
    requests: DataFrame, postcodes: DataFrame, crimes: DataFrame
) -> DataFrame:
    """Return one row per summary or hotspot request, with its centre and type-specific results."""
    summary = _compute_summaries(requests, postcodes, crimes).drop(
        "radius_metres", "months_analysed"
    )
    searches, top_hotspots = _compute_hotspots(
        requests, postcodes, crimes, TOP_HOTSPOTS
    )
    entry = struct("hotspot_rank", struct(*STREET_POINT, "total_crimes").alias("shown"))
    hotspot_arrays = top_hotspots.groupBy(*SEARCH_KEY).agg(
        sort_array(collect_list(entry))["shown"].alias("hotspots")
    )
    hotspots = skew_join(searches.rows, hotspot_arrays, SEARCH_KEY, "left").select(
        "request_id",
        "request_type",
        "found",
        *CENTRE_COLUMNS,
        when(col("found"), coalesce("hotspots", array())).alias("hotspots"),
    )
    return as_points(summary.unionByName(hotspots, allowMissingColumns=True))


def deduplicate_requests(requests: DataFrame, request_type: str) -> DataFrame:
    """Deduplicate requests of one type, filling in defaults and adding the period's `start`."""
    months = col("months_back") if request_type == "summary" else lit(12)
    clamped_months = least(
        greatest("months_analysed", lit(-_MAX_MONTHS)), lit(_MAX_MONTHS)
    )
    return (
        requests.filter(col("request_type") == request_type)
        .select(
            "request_id",
            "request_type",
            "requested_at",
            "postcode",
            coalesce("radius_m", lit(SEARCH_RADIUS_M)).alias("radius_metres"),
            coalesce(months, lit(SEARCH_MONTHS)).alias("months_analysed"),
        )
        .distinct()
        .withColumn(
            "start",
            unix_date(add_months(utc_date(col("requested_at")), -clamped_months)),
        )
    )


class Searches:
    """Geocoded requests with a `start`, exposed as `rows` with the SEARCH_KEY columns added.

    `first_day` is the earliest crime date in the period, in days since the Unix epoch. Crimes are
    dated by month, so requests made on different days can share a search key. The number of
    distinct dates collected is bounded by the calendar, not by data volume. Crimes before the
    earliest period are never read, and requests that were not `found` are logged.
    """

    def __init__(self, geocoded: DataFrame, crimes: DataFrame):
        geocoded = materialise(geocoded)
        found = col("found")
        report_problems(
            geocoded, "Searches", when(~found, "unknown_postcode"), "request_id"
        )
        earliest, self._latest = (
            geocoded.filter(found).agg(F.min("start"), F.max("start")).first()
        )
        date_filter = col("crime_date") >= date_from_unix_date(
            lit(earliest).cast("int")
        )
        self._crimes = crimes.filter(date_filter)
        distinct_days = self._crimes.select(unix_date("crime_date")).distinct()
        self._days = sorted(day for (day,) in distinct_days.collect())
        days_in_period = F.filter(
            lit(self._days).cast("array<int>"), lambda day: day >= col("start")
        )
        requests = with_computed(geocoded, first_day=get(days_in_period, 0))
        self._circles = _assign_circle_numbers(requests)
        self.rows = materialise_if_large(_with_circle_no(requests, self._circles))

    def counts(
        self,
        count_fn: Callable[[DataFrame], DataFrame],
        *labels: str,
        few_labels: bool = True,
    ) -> DataFrame:
        """Return `total_crimes` for each distinct search, grouped by `labels`.

        `count_fn` aggregates crimes with valid coordinates into `total_crimes` by position, `day`
        and `labels`. With `few_labels`, each position's counts are packed into one row for the join.
        """
        # Every search includes all days from the latest start onwards, so they share one bucket.
        last_day = next((day for day in self._days if day >= self._latest), None)
        day = least(unix_date("crime_date"), lit(last_day))
        points = count_fn(
            self._crimes.filter(has_valid_coordinates()).withColumn("day", day)
        )
        if few_labels:
            pairs = explode_bundles(
                varying_radius_join(
                    bundle_by_position(points), self._circles, "radius_metres"
                )
            )
        else:
            pairs = varying_radius_join(points, self._circles, "radius_metres")
        return (
            pairs.withColumn("first_day", explode("first_days"))
            .filter(col("day") >= col("first_day"))
            .groupBy(*SEARCH_KEY, *labels)
            .agg(F.sum("total_crimes").alias("total_crimes"))
        )


def _assign_circle_numbers(requests: DataFrame) -> DataFrame:
    """Return distinct circles with `first_days` and `circle_no`, materialised to keep IDs stable."""
    first_days = sort_array(collect_set("first_day")).alias("first_days")
    circles = (
        requests.select(*CIRCLE_KEY, "first_day")
        .dropna()
        .groupBy(*CIRCLE_KEY)
        .agg(first_days)
    )
    return materialise(circles.withColumn("circle_no", monotonically_increasing_id()))


def _with_circle_no(requests: DataFrame, circles: DataFrame) -> DataFrame:
    """Add `circle_no`, salting unmatched requests with negative values to avoid null-key skew."""
    joined = skew_join(requests, circles.drop("first_days"), CIRCLE_KEY, "left")
    salted_key = F.hash("request_id").cast("long") - 2**31
    return joined.withColumn("circle_no", coalesce("circle_no", salted_key))


def _build_searches(
    requests: DataFrame, request_type: str, postcodes: DataFrame, crimes: DataFrame
) -> Searches:
    return Searches(
        with_centres(deduplicate_requests(requests, request_type), postcodes), crimes
    )


def _compute_summaries(
    requests: DataFrame, postcodes: DataFrame, crimes: DataFrame
) -> DataFrame:
    searches = _build_searches(requests, "summary", postcodes, crimes)
    facets = searches.counts(
        lambda df: summaries.count_facets(df, [*POINT_COLUMNS, "day"]),
        "category_name",
        "crime_month",
    )
    # A search's few counts span partitions, and are cheaper to shuffle as rows than as partial arrays.
    nested = summaries.nest_facets(facets.repartition(*SEARCH_KEY), SEARCH_KEY)
    summary_columns = summaries.summary_or_empty()
    return skew_join(searches.rows, nested, SEARCH_KEY, "left").select(
        "request_id",
        "request_type",
        "found",
        *CIRCLE_KEY,
        "months_analysed",
        *[
            when(col("found"), column).alias(name)
            for name, column in summary_columns.items()
        ],
    )


def _compute_hotspots(
    requests: DataFrame, postcodes: DataFrame, crimes: DataFrame, limit: int
) -> tuple[Searches, DataFrame]:
    searches = _build_searches(requests, "hotspots", postcodes, crimes)
    totals = searches.counts(
        lambda df: count_by_point(filter_named_streets(df), "street_name", "day"),
        *STREET_POINT,
    )
    return searches, top_n_per_key(
        totals, SEARCH_KEY, hotspot_sort_order(), limit, "hotspot_rank"
    )
