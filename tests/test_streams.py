"""Verify that streaming results are independent of batch boundaries, restarts and replays."""

import random

import pytest
from pyspark.sql import functions as F

from streetledger.jobs.catalogue import JOBS
from streetledger.jobs.sql import load_job_sql
from streetledger.streaming import archives, batches, incidents, load_status, requests
from tests.builders import (
    HEADER,
    make_entry_path,
    make_df,
    append_to_tables,
    make_street_file,
    make_street_line,
)
from tests.compare import assert_same_rows

# Maps each streaming job to its source table, implementing module and static tables.
STREAMS = {
    "scheduled_archive_stream": ("archive_lines", archives, []),
    "stream_district_month_counts": ("crimes", incidents, []),
    "stream_postcode_totals": ("crimes", incidents, ["postcodes"]),
    "stream_api_latest_incidents": ("api_responses", incidents, []),
    "stream_answer_requests": ("search_requests", requests, ["postcodes", "crimes"]),
    "stream_postcode_demand": ("search_requests", requests, []),
    "stream_load_status": ("scrape_runs", load_status, []),
}


def split_into_random_batches(rows: list[dict], num_batches: int) -> list[list[dict]]:
    """Assign rows to random batches; lines from one street file may span several batches."""
    row_batches = [[] for _ in range(num_batches)]
    choose = random.Random(1).choice
    for row in rows:
        choose(row_batches).append(row)
    return row_batches


def stop_before_commit(stream_df, folder, process_batch, *mode):
    """Simulate a failure after a micro-batch writes its output but before Spark commits it."""

    def process_and_fail(batch_df, batch_id):
        process_batch(batch_df, batch_id)
        raise InterruptedError("stopped")

    batches.process_available(stream_df, folder, process_and_fail, *mode)


def test_street_file_can_arrive_out_of_order_across_batches(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(batches, "FOLD_EVERY", 2)
    lines = [HEADER, *(make_street_line(street=name) for name in "abcd")]
    older_rows = make_street_file(
        1, "2024-05-15", make_entry_path("2024-01"), lines[:2]
    )
    newer_rows = make_street_file(2, "2024-06-15", make_entry_path("2024-01"), lines)
    for batch_rows in (older_rows, newer_rows[3:], newer_rows[:3]):
        data_dir = append_to_tables(tmp_path / "data", archive_lines=batch_rows)
        stored_df = JOBS["scheduled_archive_stream"](
            spark, data_dir, output_dir=str(tmp_path)
        )
    assert_same_rows(stored_df.select("street_name"), [(name,) for name in "abcd"])
    compacted_df = spark.read.parquet(str(tmp_path / "archive_stream/files/batch=2"))
    assert_same_rows(compacted_df.select("archive_id", "batch_no"), [(2, 1), (2, 2)])


def test_incremental_table_reads_only_batches_since_last_compaction(
    spark, tmp_path, monkeypatch
):
    def sum_by_key(df):
        return df.groupBy("key").agg(F.sum("total").alias("total"))

    monkeypatch.setattr(batches, "FOLD_EVERY", 2)
    schema = "key long, total long"
    totals_table = batches.IncrementalTable(spark, str(tmp_path), schema, sum_by_key)
    assert totals_table.read().isEmpty()
    for batch_id in (0, 1, 2, 2, 3, 4, 5, 5):
        totals_table.update(
            make_df(spark, schema, [(-1, 1), (batch_id % 3, 10)]), batch_id
        )
    assert_same_rows(totals_table.read(), [(-1, 6), (0, 20), (1, 20), (2, 20)])
    assert {file.split("/")[-2] for file in totals_table.read().inputFiles()} == {
        "batch=4",
        "batch=5",
    }
