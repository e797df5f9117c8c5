"""Tests for bulk loading street files: ZIP archives, existing rows and failure handling."""

import os
from pathlib import Path

import pytest
from pyspark.sql.functions import spark_partition_id

from streetledger.jobs import bulk_loads
from streetledger.jobs.sql import load_job_sql
from streetledger.sources import unzip
from streetledger.sources.archives import PackedArchives, UnpackedArchives
from tests.builders import (
    HEADER,
    utc_datetime,
    make_crime,
    make_entry_path,
    append_to_tables,
    make_street_file,
    make_street_line,
    table,
    make_zip,
)
from tests.compare import assert_same_rows, collect_rows


def make_download(spark, **lines_by_month: list[str]) -> UnpackedArchives:
    """Build one download from data lines keyed by month of 2024 (`m01`, `m02`, etc.)."""
    files = [
        make_street_file(
            1, "2024-06-15", make_entry_path(f"2024-{month_key[1:]}"), [HEADER, *lines]
        )
        for month_key, lines in lines_by_month.items()
    ]
    return UnpackedArchives(
        table(spark, "archive_lines", [row for file in files for row in file])
    )


def test_setup_can_trigger_backfill(spark, tmp_path):
    content = make_zip(
        {
            make_entry_path(m): f"{HEADER}\n{make_street_line(m)}"
            for m in ("2024-01", "2024-02")
        }
    )
    zips = [(1, utc_datetime("2024-06-15"), content)]
    data_dir = append_to_tables(
        tmp_path, crimes=[make_crime()], scrape_runs=[], archive_zips=zips
    )
    row_counts = collect_rows(
        bulk_loads.startup_tables_and_views(spark, data_dir, backfill_months=1)
    )
    assert {("crimes", "table", 2), ("scrape_runs", "table", 1)} <= set(row_counts)


@pytest.mark.parametrize(
    "month", ["2024-1", "2024-01-01", " 2024-01", "2024-01\n", "٢٠٢٤-٠١", ""]
)
def test_rejects_invalid_month_format(spark, month):
    with pytest.raises(ValueError, match="YYYY-MM"):
        bulk_loads.load_named_month(spark, "unread", month=month)


def test_large_file_is_split_across_partitions_and_keeps_line_numbers(
    spark, monkeypatch, caplog
):
    monkeypatch.setattr(unzip, "PIECE_CHARS", 7)
    lines = [f"é{'x' * (number % 9)}{number}" for number in range(300)]
    content = make_zip(
        {"a/m.other": "\r\n \r".join(lines), make_entry_path("2024-01"): "unwanted"}
    )
    downloaded_at = utc_datetime("2024-06-15")
    zips_df = table(
        spark, "archive_zips", [(1, downloaded_at, content), (2, downloaded_at, None)]
    )
    archives = PackedArchives(zips_df, ".other")
    columns = "source_month", "line_no", "line_text"
    expected = [("m", *line) for line in enumerate(lines)]
    assert_same_rows(archives.all_lines().select(*columns), expected)
    data_lines_df = archives.data_lines(archives.editions(1))
    assert_same_rows(data_lines_df.select(*columns), expected[1:])
    assert data_lines_df.select(spark_partition_id()).distinct().count() == 8
    assert "Archives: 1 unreadable, such as zip_id 2" in caplog.messages
