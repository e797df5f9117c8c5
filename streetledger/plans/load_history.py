"""Load history reports built from the audit log."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    explode,
    lit,
    pmod,
    sequence,
    struct,
    unix_micros,
    when,
)

from streetledger.defaults import BULK_SCOPE, FAILED, SUCCESS
from streetledger.functions.lineage import bulk_month
from streetledger.operators.frames import shuffle_partitions
from streetledger.operators.intervals import overlapping_pairs
from streetledger.operators.ranking import exact_median

LOAD_KEY = ("postcode_district", "target_month")


def is_successful() -> Column:
    """Return a predicate that matches successful runs."""
    return col("status") == SUCCESS


def run_sort_key() -> Column:
    """Return a struct that orders runs by start time, then id, and includes their status."""
    return struct("started_at", "run_id", "status")


def summarise_load_health(runs: DataFrame) -> DataFrame:
    """Summarise attempts, failures, volume and duration per target month."""
    duration_micros = unix_micros("completed_at") - unix_micros("started_at")
    runs_with_duration = runs.withColumn(
        "micros", when(duration_micros >= 0, duration_micros)
    )
    metrics = runs_with_duration.groupBy("target_month").agg(
        count("*").alias("runs"),
        count_distinct("postcode_district").alias("districts"),
        count_if(is_successful()).alias("succeeded"),
        count_if(col("status") == FAILED).alias("failed"),
        count_if(col("completed_at").isNull()).alias("unfinished"),
        F.sum(when(is_successful(), col("records_written")).otherwise(0)).alias(
            "records_written"
        ),
        (F.max("micros") / 1e6).alias("max_seconds"),
    )
    medians = exact_median(
        runs_with_duration.dropna(subset="micros"), "target_month", "micros"
    )
    return metrics.join(medians, "target_month", "left").select(
        *metrics.columns[:-1],
        (col("median") / 1e6).alias("median_seconds"),
        "max_seconds",
    )


def find_overlapping_runs(runs: DataFrame) -> DataFrame:
    """Find pairs of completed runs that loaded the same district and month concurrently."""
    pairs = overlapping_pairs(runs, LOAD_KEY, "run_id", "started_at", "completed_at")
    run_id_columns = col("first").alias("run_id_a"), col("second").alias("run_id_b")
    return pairs.select(*run_id_columns, *LOAD_KEY, "overlap_seconds")


def find_missing_loads(runs: DataFrame, published_months: DataFrame) -> DataFrame:
    """Find the published months with no successful load for each district in the audit log."""
    # Every district is expected every month. Hash districts into buckets and replicate the months to
    # each bucket, so the cross join runs in parallel and neither side has to fit in memory.
    num_buckets = shuffle_partitions(runs.sparkSession)
    districts = runs.select("postcode_district").distinct()
    bucketed_districts = districts.withColumn(
        "slice", pmod(F.hash("postcode_district"), lit(num_buckets))
    )
    replicated_months = published_months.toDF("target_month").withColumn(
        "slice", explode(sequence(lit(0), lit(num_buckets - 1)))
    )
    attempted_loads = runs.groupBy(*LOAD_KEY).agg(
        count("*").alias("attempts"),
        bool_or(is_successful()).alias("loaded"),
        F.max(run_sort_key()).alias("last"),
    )
    expected_loads = bucketed_districts.join(replicated_months, "slice").join(
        attempted_loads, list(LOAD_KEY), "left"
    )
    return expected_loads.filter(~col("loaded").eqNullSafe(True)).select(
        *LOAD_KEY,
        coalesce("attempts", lit(0)).alias("attempts"),
        col("last.status").alias("last_status"),
        col("last.started_at").alias("last_started_at"),
    )


def find_count_mismatches(crimes: DataFrame, runs: DataFrame) -> DataFrame:
    """Find loads whose stored row count differs from the total reported by their successful runs."""
    source_month = bulk_month()
    district = when(source_month.isNull(), col("postcode_district")).otherwise(
        BULK_SCOPE
    )
    stored_keys = crimes.select(district, coalesce(source_month, "crime_month")).toDF(
        *LOAD_KEY
    )
    audit_counts = runs.filter(is_successful()).select(*LOAD_KEY, "records_written")
    return (
        stored_keys.unionByName(audit_counts, allowMissingColumns=True)
        .groupBy(*LOAD_KEY)
        .agg(
            count_if(col("records_written").isNull()).alias("stored_rows"),
            count("records_written").alias("successful_runs"),
            coalesce(F.sum("records_written"), lit(0)).alias("audited_rows"),
        )
        .withColumn("difference", col("stored_rows") - col("audited_rows"))
        .filter(col("difference") != 0)
    )
