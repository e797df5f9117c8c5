"""District segmentation by crime category distribution, for comparing similar districts."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from streetledger.defaults import BULK_DISTRICT
from streetledger.operators.kmeans import kmeans
from streetledger.runtime.scratch import materialise_if_large


def cluster_districts(
    crimes: DataFrame, num_segments: int = 4, min_crimes: int = 50
) -> DataFrame:
    """Run k-means on category shares; return each non-bulk district's `segment` and centroid distance."""
    district_crimes = crimes.filter(col("postcode_district") != BULK_DISTRICT)
    group_keys = col("postcode_district").alias("member"), col("category").alias("axis")
    counts = materialise_if_large(district_crimes.groupBy(*group_keys).count())
    totals = counts.groupBy("member").agg(F.sum("count").alias("total_crimes"))
    totals = totals.filter(col("total_crimes") >= min_crimes)
    share = (col("count") / col("total_crimes")).alias("value")
    clusters = kmeans(
        counts.join(totals, "member").select("member", "axis", share), num_segments
    )
    return totals.join(clusters, "member").toDF(
        "postcode_district", "total_crimes", "segment", "centre_distance"
    )
