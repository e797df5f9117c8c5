"""Tests for logging of rejected input, and for small reports with hand-computed results."""

import logging

import pytest

from streetledger.jobs.catalogue import JOBS
from tests.builders import utc_datetime, make_crime, append_to_tables
from tests.compare import assert_same_rows

NOON = utc_datetime("2024-06-01T12:00")


def test_invalid_polygons_are_logged(spark, tmp_path, caplog):
    polygons = ["0,0:0,1:1,1", None, "0,0:0,1", "0,0:0,1:north,1"]
    boundaries = [
        (boundary_id, "QX1", polygon) for boundary_id, polygon in enumerate(polygons)
    ]
    data_dir = append_to_tables(tmp_path, crimes=[], district_boundaries=boundaries)
    JOBS["month_crimes_in_polygons"](spark, data_dir)
    assert caplog.messages == [
        "Boundaries: 1 bad_vertex, such as boundary_id 3",
        "Boundaries: 1 no_polygon, such as boundary_id 1",
        "Boundaries: 1 too_few_vertices, such as boundary_id 2",
    ]


def test_unknown_postcodes_in_batch_are_logged(spark, tmp_path, caplog):
    raw_postcodes = ["qx11aa", "ZZ9 9ZZ", None]
    requests = [
        (request_id, NOON, "summary", text, None, None)
        for request_id, text in enumerate(raw_postcodes)
    ]
    postcodes = [("QX1 1AA", 54.6, -5.93)]
    data_dir = append_to_tables(
        tmp_path, crimes=[make_crime()], postcodes=postcodes, search_requests=requests
    )
    result_df = JOBS["answer_summary_requests"](spark, data_dir).select(
        "found", "total_crimes"
    )
    assert_same_rows(result_df, [(True, 1), (False, None), (False, None)])
    assert caplog.messages == ["Searches: 2 unknown_postcode, such as request_id 1"]


def test_invalid_lookups_are_logged(spark, tmp_path, caplog):
    responses = [
        (200, '{"result": {"latitude": 91, "longitude": 0}}'),
        (503, ""),
        (200, "{"),
    ]
    lookups = [
        (lookup_id, NOON, "QX1 1AA", *response)
        for lookup_id, response in enumerate(responses)
    ]
    assert JOBS["postcode_points_load"](
        spark, append_to_tables(tmp_path, postcode_lookups=lookups)
    ).isEmpty()
    assert caplog.messages == [
        "Postcode lookups: 1 bad_coordinates, such as lookup_id 0",
        "Postcode lookups: 1 failed, such as lookup_id 1",
        "Postcode lookups: 1 malformed, such as lookup_id 2",
    ]


@pytest.mark.parametrize("name", ["district_month_forecast", "unsolved_outcome_model"])
def test_model_and_baseline_errors_are_logged(spark, sample_dir, caplog, name):
    with caplog.at_level(logging.INFO, "streetledger"):
        JOBS[name](spark, sample_dir)
    ((error, baseline_error),) = (record.args for record in caplog.records)
    assert 0 < error < baseline_error


def test_rejects_json_envelope_injection(spark, tmp_path):
    # Each suffix makes the body malformed, but is crafted to parse inside a fixed JSON envelope.
    suffixes = [
        '],"x":[',
        '],"sealed":true}',
        '],"documents":[',
        ']},"x":{"y":[',
        "]}}",
    ]
    responses = [
        (n, NOON, "QX1", "/feed", 200, '[{"id":1}]' + s) for n, s in enumerate(suffixes)
    ]
    catalogues = [
        (n, NOON, 200, '[{"date":"2030-01"}]' + s) for n, s in enumerate(suffixes)
    ]
    lookup_body = '{"result":{"latitude":1,"longitude":2}}'
    lookups = [
        (n, NOON, "QX1 1AA", 200, lookup_body + s) for n, s in enumerate(suffixes)
    ]
    append_to_tables(tmp_path, api_responses=responses, month_catalogues=catalogues)
    data_dir = append_to_tables(tmp_path, postcode_lookups=lookups)
    results = JOBS["api_response_check"](spark, data_dir).collect()
    assert {row.verdict for row in results} == {"malformed"}
    assert all(
        row.used_fallback
        for row in JOBS["latest_available_month"](spark, data_dir).collect()
    )
    assert JOBS["postcode_points_load"](spark, data_dir).isEmpty()


def test_gazetteer_uses_most_frequent_street_name_per_point(spark, tmp_path):
    names = ["High St", "High Street", "High Street", " ", None]
    rows = [make_crime(street_name=name) for name in names]
    rows += [
        make_crime("2024-03", latitude=1.0, street_name=None),
        make_crime(latitude=None),
    ]
    assert_same_rows(
        JOBS["street_gazetteer"](spark, append_to_tables(tmp_path, crimes=rows)),
        [
            (54.6, -5.93, "High Street", 2, 5, rows[0]["crime_date"]),
            (1.0, -5.93, None, 0, 1, rows[5]["crime_date"]),
        ],
    )


def test_suggests_repair_for_each_coordinate_error_type(spark, tmp_path):
    coords_by_error = {
        "swapped": (-5.93, 54.6),
        "longitude_sign": (54.6, 5.93),
        "latitude_decimal_point": (546.0, -5.93),
        "longitude_decimal_point": (54.6, -59.3),
    }
    rows = [
        make_crime(latitude=lat, longitude=lng) for lat, lng in coords_by_error.values()
    ]
    rows += [
        make_crime(),
        make_crime(),
        make_crime(street_name="Elsewhere", longitude=5.93),
    ]
    expected = [
        ("High Street", *coords, 1, error, 54.6, -5.93)
        for error, coords in coords_by_error.items()
    ]
    assert_same_rows(
        JOBS["coordinate_repairs"](spark, append_to_tables(tmp_path, crimes=rows)),
        expected,
    )


def test_publication_lag_uses_earliest_load_per_incident(spark, tmp_path):
    loads = [("a", "2024-03-31T23:59"), ("a", "2024-06-01")]
    loads += [(None, "2024-03-01"), (None, "2024-04-01")]
    rows = [
        make_crime(persistent_id=incident_id, scraped_at=utc_datetime(time))
        for incident_id, time in loads
    ]
    rows += [
        make_crime("2023-11", source_endpoint="bulk-csv-archive/2023-11"),
        make_crime("1970-01"),
    ]
    assert_same_rows(
        JOBS["publication_lag"](spark, append_to_tables(tmp_path, crimes=rows)),
        [("feed", 2, 2), ("feed", 3, 1), ("bulk", 7, 1)],
    )
