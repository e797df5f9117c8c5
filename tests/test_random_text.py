"""Fuzz tests for text readers and writers against Python references. All inputs are synthetic."""

import json
import random

import pytest

from streetledger.jobs import street_files
from streetledger.jobs.sql import load_job_sql
from streetledger.plans.feed import validate_responses
from tests.builders import (
    utc_datetime,
    make_entry_path,
    append_to_tables,
    make_street_file,
    make_street_line,
    table,
)
from tests.compare import assert_matches_sql


def make_corrupted_copies(text: str, alphabet: str, num_copies: int) -> list[str]:
    """Return copies of `text` with random deletions, and insertions or substitutions from `alphabet`."""
    rng = random.Random(1)
    results = []
    for _ in range(num_copies):
        chars = list(text)
        for _ in range(rng.randint(1, 4)):
            start = rng.randint(0, len(chars))
            end = start + rng.randint(0, 2)
            chars[start:end] = rng.choices(alphabet, k=rng.randint(0, 2))
        results.append("".join(chars))
    return results


@pytest.mark.parametrize(
    "job", [street_files.street_csv_fields, street_files.street_csv_normalise]
)
def test_parsing_corrupted_street_lines_matches_reference_sql(spark, tmp_path, job):
    lines = make_corrupted_copies(
        make_street_line(street="A", kind="B c"), '"",, \t\x00\\.-+e19dé\xa0', 5000
    )
    data_dir = append_to_tables(
        tmp_path,
        archive_lines=make_street_file(
            1, "2024-06-15", make_entry_path("2024-01"), lines
        ),
    )
    assert_matches_sql(job(spark, data_dir), data_dir, load_job_sql(job.__name__))


def test_corrupted_responses_count_incidents_only_if_valid_json(spark):
    def count_incidents(body: str) -> int:
        try:
            parsed = json.loads(body)
        except ValueError:
            return 0
        is_valid = isinstance(parsed, list) and all(
            isinstance(item, dict) for item in parsed
        )
        return len(parsed) if is_valid else 0

    valid_body = '[{"id": 10, "x": [true, "a"]}, {"month": "b"}, {}]'
    bodies = make_corrupted_copies(valid_body, "[]{}\",: \n\\'0.-e/", 5000)
    responses = [
        (n, utc_datetime("2024-06-15"), "QX1", None, 200, body)
        for n, body in enumerate(bodies)
    ]
    result_df = validate_responses(table(spark, "api_responses", responses)).select(
        "response_id", "incidents"
    )
    assert [
        bodies[n]
        for n, count in result_df.collect()
        if count != count_incidents(bodies[n])
    ] == []
