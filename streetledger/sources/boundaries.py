"""Parse district boundaries in the feed's polygon format: `lat,lng:lat,lng:...`."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    exists,
    get,
    size,
    split,
    struct,
    transform,
    trim,
    when,
)

from streetledger.functions.numbers import finite_decimal
from streetledger.operators.frames import repartition_for_parsing, with_computed
from streetledger.runtime.reporting import report_problems
from streetledger.runtime.scratch import materialise

MIN_VERTICES = 3


def _parse_vertex(numbers: Column) -> Column:
    """Parse `numbers` into a lat/lng struct, or null unless it has exactly two elements."""
    lat, lng = (finite_decimal(trim(get(numbers, position))) for position in (0, 1))
    return when(size(numbers) == 2, struct(lat.alias("lat"), lng.alias("lng")))


def parse_valid_boundaries(boundaries_df: DataFrame) -> DataFrame:
    """Replace each `polygon` with a parsed `ring`. Invalid boundaries are reported and dropped."""
    pairs = transform(split("polygon", ":", -1), lambda text: split(text, ",", -1))
    parsed_df = with_computed(
        repartition_for_parsing(boundaries_df, "boundary_id"),
        ring=transform(pairs, _parse_vertex),
    )
    reject_reason = (
        when(col("ring").isNull(), "no_polygon")
        .when(size("ring") < MIN_VERTICES, "too_few_vertices")
        .when(
            exists("ring", lambda v: v["lat"].isNull() | v["lng"].isNull()),
            "bad_vertex",
        )
    )
    validated_df = materialise(
        parsed_df.withColumn("problem", reject_reason).drop("polygon")
    )
    report_problems(validated_df, "Boundaries", col("problem"), "boundary_id")
    return validated_df.filter(col("problem").isNull()).drop("problem")
