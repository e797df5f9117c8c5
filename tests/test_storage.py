"""Tests for stored tables, merges, exports and the SQL catalog."""

import re
import time
from datetime import date
from types import SimpleNamespace

import pyarrow.parquet as pq
import pytest
from streetledger.jobs import feed, searches
from streetledger.plans.feed import merge_replies, get_latest_catalogue_months
from streetledger.plans.searches import area_summary
from streetledger.runtime import files, scratch
from streetledger.sinks.tables import CrimeTable, MonthlyStore
from streetledger.sources.exports import validate_records
from streetledger.sources.saved_files import read_saved_catalogues, read_saved_exports
from streetledger.sources.tables import read_table
from tests.awkward import export_record
from tests.builders import TODAY, utc_datetime, make_crime, append_to_tables, table
from tests.compare import assert_same_rows, get_physical_plan, collect_rows


def test_saved_json_and_csv_files_load_as_tables(spark, tmp_path):
    (tmp_path / "months.json").write_text('[{"date": "2024-02"},\n{"date": "2024-01"}]')
    catalogues_df = read_saved_catalogues(spark, [str(tmp_path / "*.json")])
    assert get_latest_catalogue_months(catalogues_df).first().latest_month == "2024-02"
    (tmp_path / "crimes.csv").write_text(export_record(street_name="two\nlines"))
    records_df = validate_records(read_saved_exports(spark, [str(tmp_path / "*.csv")]))
    assert collect_rows(records_df.select("street_name", "reject_reason")) == [
        ("two\nlines", None)
    ]


def test_monthly_store_sorts_rows_and_prunes_partitions(spark, tmp_path):
    store = MonthlyStore(spark, str(tmp_path))
    rows = [
        make_crime(m, postcode_district=d)
        for m in ("2023-12", "2024-01", "2024-02")
        for d in "BCA"
    ]
    store.replace_all(table(spark, "crimes", rows))
    (january_file,) = tmp_path.glob("month_key=202401/*/*.parquet")
    assert pq.read_table(january_file)["postcode_district"].to_pylist() == [
        "A",
        "B",
        "C",
    ]

    filtered_df = store.read(since=date(2023, 12, 2), until=date(2024, 1, 1))
    assert_same_rows(filtered_df, rows[3:6])
    plan_lines = get_physical_plan(filtered_df).splitlines()
    partition_filters = next(
        line for line in plan_lines if line.startswith("PartitionFilters")
    )
    assert ">= 202312" in partition_filters and "<= 202401" in partition_filters


def prunes_by_date(df) -> bool:
    filters = re.findall(r"PartitionFilters: (.*)", get_physical_plan(df))
    return bool(filters) and all(
        re.search(r"crime_date#\d+ >= 202", predicate) for predicate in filters
    )


@pytest.mark.parametrize("layout", [CrimeTable, MonthlyStore])
def test_search_prunes_partitions_outside_period(spark, tmp_path, layout):
    store = layout(spark, str(tmp_path))
    store.append(table(spark, "crimes", [make_crime("2020-01"), make_crime("2024-01")]))
    # Corrupt the old partition so the query fails if it is not pruned.
    (old_file,) = tmp_path.glob("*/crime_date=2020-01-01/*.parquet")
    old_file.write_bytes(b"not a table")
    postcodes_df = table(spark, "postcodes", [("QX1 1AA", 54.6, -5.93)])
    summary_df = area_summary(store.read(), postcodes_df, "QX1 1AA", as_of=TODAY)
    assert prunes_by_date(summary_df) and summary_df.first().total_crimes == 1


def test_store_supports_self_overwrite_including_empty_result(spark, tmp_path):
    store = MonthlyStore(spark, str(tmp_path))
    store.replace_all(
        table(spark, "crimes", [make_crime("2024-01"), make_crime("2024-02")])
    )
    store.replace_all(store.read(since=date(2024, 2, 1)))
    assert_same_rows(store.read(), [make_crime("2024-02")])
    store.replace_all(store.read(since=date(2030, 1, 1)))
    assert store.read().isEmpty()


@pytest.mark.parametrize("job", [feed.api_response_load, feed.api_incident_upsert])
def test_api_response_ingestion_is_idempotent(spark, tmp_path, caplog, job):
    body = '[{"month": "2024-01"}, {"month": "2024-01"}, {"persistent_id": "a"}]'
    responses = [
        (status, utc_datetime("2024-06-02"), "QX1", "/feed", status, body)
        for status in (200, 503)
    ]
    data_dir = append_to_tables(tmp_path / "data", crimes=[], api_responses=responses)
    first_run_rows = collect_rows(job(spark, data_dir, output_dir=str(tmp_path)))
    assert len(first_run_rows) == 3
    assert_same_rows(job(spark, data_dir, output_dir=str(tmp_path)), first_run_rows)
    assert "Feed replies: 1 failed, such as response_id 503" in caplog.messages


def test_postcode_points_upsert_is_idempotent(spark, awkward_dir, tmp_path):
    first_run_rows = collect_rows(
        searches.postcode_points_upsert(spark, awkward_dir, output_dir=str(tmp_path))
    )
    second_run_df = searches.postcode_points_upsert(
        spark, awkward_dir, output_dir=str(tmp_path)
    )
    assert_same_rows(second_run_df, [(*row[:3], "unchanged") for row in first_run_rows])


def test_scratch_tables_are_written_to_checkpoint_dir(spark):
    (file,) = scratch.materialise(spark.range(1).coalesce(1)).inputFiles()
    assert spark.conf.get("spark.checkpoint.dir") in file


def test_cluster_requires_checkpoint_dir():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        scratch.get_shared_folder(SimpleNamespace(conf={}, sparkContext=context))


def test_make_temporary_folder_rejects_existing_path(spark, tmp_path):
    with pytest.raises(FileExistsError):
        files.make_temporary_folder(spark, str(tmp_path))
