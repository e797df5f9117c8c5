"""End-to-end CLI tests, from loading a downloaded ZIP file to querying the results."""

import json

import pyarrow.parquet as pq
import pytest

from streetledger import cli
from tests.builders import (
    HEADER,
    utc_datetime,
    make_entry_path,
    append_to_tables,
    make_street_line,
    table,
    make_zip,
)


@pytest.fixture
def run(spark, monkeypatch, capsys):
    """Provide a CLI runner that uses the test session and returns (exit code, stdout lines)."""
    monkeypatch.setattr(cli, "build_session", lambda *args, **kwargs: spark)

    def run(*arguments) -> tuple[int, list[str]]:
        exit_code = cli.main([str(argument) for argument in arguments])
        return exit_code, capsys.readouterr().out.splitlines()

    return run


def test_load_then_search(run, tmp_path):
    months = "2024-01", "2024-02", "2024-03"
    archive = tmp_path / "latest.zip"
    warehouse = tmp_path / "warehouse"
    archive.write_bytes(
        make_zip(
            {make_entry_path(m): f"{HEADER}\n{make_street_line(m)}" for m in months}
        )
    )
    assert run("load", warehouse, archive, "--latest") == (0, ["2024-03 SUCCESS 1"])
    assert run("load", warehouse, archive, "--resume", "--months", 2) == (
        0,
        ["2024-02 SUCCESS 1"],
    )

    append_to_tables(tmp_path, postcodes=[("QX1 1AA", 54.6, -5.93)])
    paths = warehouse, tmp_path / "postcodes.parquet"
    _, (summary,) = run("summary", *paths, "qx1 1aa", "--as-of", "2024-06-15")
    assert json.loads(summary)["total_crimes"] == 2
    _, (hotspot,) = run("hotspots", *paths, "qx1 1aa", "--as-of", "2024-06-15")
    assert json.loads(hotspot)["crime_types"] == ["Burglary", "Burglary"]
    assert run("summary", *paths, "unknown") == (1, [])
    assert run("summary", tmp_path / "mistyped", paths[1], "qx1 1aa") == (1, [])


def test_load_saved_responses_then_query_view(run, spark, tmp_path):
    response_path = tmp_path / "reply.json"
    warehouse = tmp_path / "warehouse"
    response_path.write_text('[\n{"month": "2024-01"},\n{"month": "2024-01"}\n]')
    for _ in range(2):
        run("feed", warehouse, response_path, "--district", "QX1")
    query = "SELECT postcode_district, crime_count FROM v_crime_by_postcode_month"
    try:
        _, (row,) = run(
            "setup", warehouse, "--database", "from_the_shell", "--query", query
        )
    finally:
        spark.catalog.setCurrentDatabase("default")
    assert json.loads(row) == {"postcode_district": "QX1", "crime_count": 2}


def test_job_kwargs_are_exposed_as_cli_options(run, sample_dir, tmp_path):
    _, lines = run("run", "district_score_12m", sample_dir, "--show", 3)
    assert len(lines) == 3
    output_path = tmp_path / "scores"
    run(
        "run",
        "district_score_12m",
        sample_dir,
        "--as-of",
        "2099-01-01",
        "--save-to",
        output_path,
    )
    assert pq.read_table(output_path).num_rows == 0


def test_invalid_month_format_is_usage_error(run):
    with pytest.raises(SystemExit):
        run("load", "warehouse", "latest.zip", "--month", "January")
