"""A gazetteer of street points, and suggested repairs for incorrect crime coordinates."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count, expr, inline, lit, struct, when

from streetledger.functions.geo import POINT_COLUMNS, has_valid_coordinates
from streetledger.functions.text import blank_to_null, has_content
from streetledger.operators.ranking import max_row_per_key
from streetledger.plans.streets import STREET_POINT
from streetledger.runtime.scratch import materialise_if_large

# Maps each error type to SQL expressions for the corrected latitude and longitude.
REPAIRS = {
    "swapped": ("longitude", "latitude"),
    "latitude_decimal_point": ("latitude / 10", "longitude"),
    "longitude_decimal_point": ("latitude", "longitude / 10"),
    "longitude_sign": ("latitude", "-longitude"),
}

# Number of decimal places in published coordinates.
DECIMALS = 6


def build_street_points(crimes: DataFrame) -> DataFrame:
    """Return each valid point with its most frequent street name, crime count and latest crime date."""
    street_name = blank_to_null(col("street_name")).alias("name")
    name_counts = (
        crimes.filter(has_valid_coordinates())
        .groupBy(*POINT_COLUMNS, street_name)
        .agg(count("*").alias("uses"), F.max("crime_date").alias("last_seen"))
    )
    most_frequent = F.min(when(col("name").isNotNull(), struct(-col("uses"), "name")))
    return name_counts.groupBy(*POINT_COLUMNS).agg(
        most_frequent["name"].alias("street_name"),
        count("name").alias("spellings"),
        F.sum("uses").alias("total_crimes"),
        F.max("last_seen").alias("last_seen"),
    )


def coordinate_repairs(crimes: DataFrame) -> DataFrame:
    """Find points that match another point with the same street name after a single repair.

    The target must have valid coordinates, and more crimes unless the original point is invalid.
    """
    has_street_point = has_content(col("street_name")) & expr(
        "latitude + longitude IS NOT NULL"
    )
    points = materialise_if_large(
        crimes.filter(has_street_point)
        .groupBy(*STREET_POINT)
        .agg(count("*").alias("crimes"))
    )
    reference_points = max_row_per_key(
        points.filter(has_valid_coordinates()).select(
            "street_name",
            _rounded_position(*POINT_COLUMNS).alias("spot"),
            col("crimes").alias("attested"),
            col("latitude").alias("repaired_latitude"),
            col("longitude").alias("repaired_longitude"),
        ),
        ["street_name", "spot"],
        ["attested"],
    )
    candidates = [
        struct(lit(error_type), _rounded_position(*exprs))
        for error_type, exprs in REPAIRS.items()
    ]
    matches = (
        points.select("*", inline(array(*candidates)).alias("slip", "spot"))
        .filter(col("spot") != _rounded_position(*POINT_COLUMNS))
        .join(reference_points, ["street_name", "spot"])
        .filter((col("attested") > col("crimes")) | ~has_valid_coordinates())
    )
    return max_row_per_key(matches, STREET_POINT, ["attested", "slip"]).select(
        *STREET_POINT, "crimes", "slip", "repaired_latitude", "repaired_longitude"
    )


def _rounded_position(latitude: str, longitude: str) -> Column:
    """Scale and round to the published precision so floating-point error does not break matching."""
    return expr(
        f"array(rint({latitude} * 1e{DECIMALS}), rint({longitude} * 1e{DECIMALS}))"
    )
