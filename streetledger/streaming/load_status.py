"""Per-district load status and data freshness, streamed from the audit log."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, when

from streetledger.defaults import FAILED
from streetledger.operators.skew import skew_join
from streetledger.plans.load_history import run_sort_key, is_successful
from streetledger.runtime.scratch import materialise_if_large
from streetledger.streaming.batches import BatchTable, process_available

_RUN_TYPE = "struct<started_at:timestamp,run_id:string,status:string>"
_STATUS_SCHEMA = f"""
    postcode_district string, runs bigint, last_run {_RUN_TYPE}, last_success {_RUN_TYPE},
    newest_loaded_month string, failures_since_success bigint
"""


def track_load_status(runs: DataFrame, state_dir: str) -> DataFrame:
    """Update and return each district's last run, latest month and failures since last success.

    A late-arriving success may resolve only some failures, so unresolved failures are stored as
    rows rather than as a count. Each batch rewrites both tables in full.
    """
    status_table = BatchTable(runs.sparkSession, f"{state_dir}/board", _STATUS_SCHEMA)
    failures_table = BatchTable(
        runs.sparkSession,
        f"{state_dir}/open_failures",
        f"postcode_district string, run {_RUN_TYPE}",
    )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        district_status = materialise_if_large(
            _aggregate_load_status(status_table.read_batches([batch_id - 1]), batch_df)
        )
        new_failures = batch_df.filter(col("status") == FAILED).select(
            "postcode_district", run_sort_key().alias("run")
        )
        open_failures = skew_join(
            failures_table.read_batches([batch_id - 1]).unionByName(new_failures),
            district_status.select("postcode_district", "last_success"),
            ["postcode_district"],
            "left_anti",
            col("run") < col("last_success"),
        )
        failures_table.write(open_failures, batch_id)
        failure_counts = (
            failures_table.read_batches([batch_id]).groupBy("postcode_district").count()
        )
        updated_status = district_status.join(
            failure_counts, "postcode_district", "left"
        ).withColumn("failures_since_success", coalesce("count", lit(0)))
        status_table.write(updated_status, batch_id)

    projected_runs = runs.select(
        "postcode_district", "target_month", "started_at", "run_id", "status"
    )
    process_available(projected_runs, state_dir, process_batch)
    return status_table.read_batches([status_table.last_batch()]).select(
        "postcode_district",
        "runs",
        col("last_run.status").alias("last_status"),
        col("last_run.started_at").alias("last_started_at"),
        "newest_loaded_month",
        "failures_since_success",
    )


def _aggregate_load_status(previous_status: DataFrame, runs: DataFrame) -> DataFrame:
    updates = runs.select(
        "postcode_district",
        lit(1).alias("runs"),
        run_sort_key().alias("last_run"),
        when(is_successful(), run_sort_key()).alias("last_success"),
        when(is_successful(), col("target_month")).alias("newest_loaded_month"),
    )
    max_exprs = [F.max(name).alias(name) for name in updates.columns[2:]]
    combined = previous_status.select(updates.columns).unionByName(updates)
    return combined.groupBy("postcode_district").agg(
        F.sum("runs").alias("runs"), *max_exprs
    )
