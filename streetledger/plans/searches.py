"""Crime searches near one postcode. Date and bounding-box filters are pushed down to the scan."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array_repeat,
    col,
    collect_list,
    flatten,
    lit,
    posexplode,
    sort_array,
    struct,
    transform,
)

from streetledger.defaults import SEARCH_MONTHS, SEARCH_RADIUS_M, TOP_HOTSPOTS
from streetledger.functions.text import postcode_echo
from streetledger.operators.radius import within_radius
from streetledger.plans import summaries
from streetledger.plans.geocoding import geocode_postcode
from streetledger.plans.periods import filter_recent
from streetledger.plans.streets import (
    STREET_POINT,
    hotspot_sort_order,
    build_street_profiles,
)

SUMMARY_COLUMNS = f"""
    postcode string, latitude double, longitude double, radius_metres int, months_analysed int,
    total_crimes bigint, by_category {summaries.BY_CATEGORY_TYPE},
    monthly_trend {summaries.MONTHLY_TREND_TYPE}
"""
HOTSPOT_COLUMNS = """
    hotspot_rank int, street_name string, latitude double, longitude double, total_crimes bigint,
    crime_types array<string>
"""


def area_summary(
    crimes: DataFrame,
    postcodes: DataFrame,
    postcode: str,
    radius_m: int = SEARCH_RADIUS_M,
    months: int = SEARCH_MONTHS,
    as_of: date | None = None,
) -> DataFrame:
    """Return a one-row summary of the crimes near `postcode`, or raise `UnknownPostcodeError`."""
    latitude, longitude = geocode_postcode(postcodes, postcode)
    nearby = within_radius(
        filter_recent(crimes, as_of, months), latitude, longitude, radius_m
    )
    summary = summaries.nest_facets(summaries.count_facets(nearby, []), [])
    return summary.withColumns(summaries.summary_or_empty()).select(
        postcode_echo(lit(postcode)).alias("postcode"),
        lit(latitude).alias("latitude"),
        lit(longitude).alias("longitude"),
        lit(radius_m).alias("radius_metres"),
        lit(months).alias("months_analysed"),
        "*",
    )


def nearby_hotspots(
    crimes: DataFrame,
    postcodes: DataFrame,
    postcode: str,
    radius_m: int = SEARCH_RADIUS_M,
    as_of: date | None = None,
    limit: int = TOP_HOTSPOTS,
) -> DataFrame:
    """Return the top street points near `postcode` by crime count over 12 months.

    `crime_types` has one entry per crime. It is expanded from counts for the top points only, each
    in its own task. Raises `UnknownPostcodeError` if the postcode cannot be geocoded.
    """
    nearby = within_radius(
        filter_recent(crimes, as_of), *geocode_postcode(postcodes, postcode), radius_m
    )
    top_hotspots = (
        build_street_profiles(nearby).orderBy(*hotspot_sort_order()).limit(limit)
    )
    entry = struct(-col("total_crimes"), *STREET_POINT, "total_crimes", "crime_types")
    ranked = top_hotspots.select(
        posexplode(sort_array(collect_list(entry))).alias("place", "entry")
    )
    repeated_categories = transform(
        "entry.crime_types",
        lambda crime_type: array_repeat(
            crime_type["category_name"], crime_type["total"].cast("int")
        ),
    )
    return ranked.repartitionById(max(limit, 1), "place").select(
        (col("place") + 1).alias("hotspot_rank"),
        *[f"entry.{name}" for name in (*STREET_POINT, "total_crimes")],
        flatten(repeated_categories).alias("crime_types"),
    )
