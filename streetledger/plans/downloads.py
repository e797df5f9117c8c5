"""Reports on the contents of bulk downloads, computed without loading them."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    desc,
    expr,
    least,
    max_by,
    row_number,
)

from streetledger.defaults import BACKFILL_MONTHS
from streetledger.functions.dates import month_start
from streetledger.functions.geo import POINT_COLUMNS
from streetledger.functions.text import slugify
from streetledger.operators.ranking import top_n_per_key
from streetledger.operators.skew import skew_join
from streetledger.runtime.scratch import materialise, materialise_if_large
from streetledger.sources.archives import Archives, UnpackedArchives
from streetledger.sources.street_files import (
    validate_lines,
    is_valid_line,
    extract_valid_crimes,
    report_line_counts,
)

SNAPSHOT_KEY = ("downloaded_at", "source_month")


def list_available_months(
    archives: Archives, months: int = BACKFILL_MONTHS
) -> DataFrame:
    """List each source month with its latest download and whether a backfill would include it."""
    snapshots = archives.files.groupBy(*SNAPSHOT_KEY).count()
    available_months = snapshots.groupBy("source_month").agg(
        count("*").alias("downloads"),
        F.max("downloaded_at").alias("downloaded_at"),
        max_by("count", "downloaded_at").alias("files"),
    )
    # An unpartitioned window is safe here because there is only one row per month.
    recency = row_number().over(Window.orderBy(desc("source_month")))
    ranked_months = available_months.withColumn("recency", recency)
    return ranked_months.withColumn("in_backfill", col("recency") <= months)


def read_backfill_crimes(
    archives: Archives, months: int = BACKFILL_MONTHS
) -> DataFrame:
    """Read the crimes a backfill would load directly from the archives, reporting rejected lines."""
    lines = archives.data_lines(archives.editions(months))
    validated_lines = materialise(
        validate_lines(lines.select("source_month", "line_text")).drop("line_text")
    )
    report_line_counts(validated_lines)
    return extract_valid_crimes(validated_lines)


def dry_run(archives: UnpackedArchives) -> DataFrame:
    """Count the lines a load would accept and reject per download and source month."""
    crime_month = col("crime_month")
    line_counts = (
        validate_lines(archives.data_lines())
        .groupBy(*SNAPSHOT_KEY)
        .agg(
            count_if(is_valid_line()).alias("records_found"),
            count_if(is_valid_line()).alias("records_written"),
            count("reject_reason").alias("malformed"),
            count_if(is_valid_line() & (crime_month != col("source_month"))).alias(
                "other_month"
            ),
            count_if(is_valid_line() & month_start(crime_month).isNull()).alias(
                "undated"
            ),
        )
    )
    file_counts = archives.files.groupBy(*SNAPSHOT_KEY).agg(count("*").alias("files"))
    summary = file_counts.join(line_counts, list(SNAPSHOT_KEY), "left").fillna(0)
    return summary.withColumnRenamed("source_month", "target_month")


def diff_latest_snapshots(archives: UnpackedArchives) -> DataFrame:
    """Compare the two latest snapshots of each source month, counting changes per category."""
    snapshots = archives.files.select(*SNAPSHOT_KEY).distinct()
    latest_snapshots = top_n_per_key(
        snapshots, ["source_month"], [desc("downloaded_at")], 2, "age"
    )
    paired_snapshots = latest_snapshots.withColumn(
        "sides", count("*").over(Window.partitionBy("source_month"))
    ).filter("sides = 2")
    lines = skew_join(
        archives.data_lines().select(*SNAPSHOT_KEY, "line_text"),
        materialise_if_large(
            paired_snapshots.select(*SNAPSHOT_KEY, (col("age") == 1).alias("is_new"))
        ),
        SNAPSHOT_KEY,
    )
    # All other incident columns are derived from these.
    compare_columns = [
        "crime_month",
        "category_name",
        "street_name",
        *POINT_COLUMNS,
        "outcome_category",
    ]
    totals = (
        validate_lines(lines)
        .filter(is_valid_line())
        .groupBy("source_month", *compare_columns)
        .agg(count_if(~col("is_new")).alias("old"), count_if("is_new").alias("new"))
        .groupBy("source_month", slugify(col("category_name")).alias("category"))
        .agg(
            F.sum("old").alias("old_rows"),
            F.sum("new").alias("new_rows"),
            F.sum(least("old", "new")).alias("unchanged"),
        )
    )
    return totals.withColumns(
        {"added": expr("new_rows - unchanged"), "removed": expr("old_rows - unchanged")}
    )
