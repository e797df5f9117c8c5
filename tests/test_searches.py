"""Tests for searches and district reports on a small dataset with hand-computed results."""

import re

import pytest

from streetledger.jobs.searches import postcode_hotspots, postcode_summary
from streetledger.plans import districts, requests, searches, streets
from streetledger.plans.geocoding import UnknownPostcodeError
from streetledger.runtime.session import configured
from tests.builders import TODAY, utc_datetime, make_crime, table
from tests.compare import assert_same_rows, get_physical_plan, collect_rows

# Mill Lane is 445 m from the postcode, the unnamed street 451 m and Far Road 556 m.
TOWN_CRIMES = [
    (5, "QX1", "2024-04", "Burglary", "High Street", 54.6, -5.93),
    (2, "QX1", "2023-07", "Drugs", "High Street", 54.6, -5.93),
    (3, "QX1", "2024-04", "Drugs", "Mill Lane", 54.604, -5.93),
    (4, "QX1", "2024-03", "Robbery", "Far Road", 54.605, -5.93),
    (1, "QX1", "2024-03", "Arson", None, 54.6, -5.923),
    (12, "QX1", "2023-06", "Burglary", "High Street", 54.6, -5.93),
    (11, "QX2", "2024-01", "Shoplifting", "Quay Road", 54.7, -5.8),
    (10, "QX2", "2022-07", "Shoplifting", "Quay Road", 54.7, -5.8),
    (3, "QX3", "2024-02", "Weapons", "Half Street", 54.6, None),
    (2, "QX4", "2023-01", "Drugs", "Old Road", 54.5, -6.0),
    (1, "QX5", "2024-05", "Drugs", "Nowhere", None, None),
    (16, "QX5", "2023-02", "Drugs", "Hill Road", 54.4, -6.1),
]


@pytest.fixture(scope="module")
def crimes(spark):
    rows = []
    for (
        copies,
        district,
        month,
        category_name,
        street,
        latitude,
        longitude,
    ) in TOWN_CRIMES:
        location = {"street_name": street, "latitude": latitude, "longitude": longitude}
        category = {"category": category_name.lower(), "category_name": category_name}
        rows += [
            make_crime(month, postcode_district=district, **location, **category)
        ] * copies
    return table(spark, "crimes", rows)


@pytest.fixture(scope="module")
def postcodes(spark):
    return table(spark, "postcodes", [("QX1 1AA", 54.6, -5.93), ("QX9 9ZZ", 50.0, 0.0)])


def test_summary_counts_crimes_within_radius_and_period(crimes, postcodes):
    by_category = ("Burglary", 5, 5), ("Drugs", 5, 5), ("Arson", 1, 1)
    trend = ("2023-07", 2), ("2024-03", 1), ("2024-04", 8)
    summary_df = searches.area_summary(crimes, postcodes, "qx11aa ", as_of=TODAY)
    assert collect_rows(summary_df) == [
        ("QX11AA", 54.6, -5.93, 500, 12, 11, by_category, trend)
    ]
    wider_summary_df = searches.area_summary(
        crimes, postcodes, "QX1 1AA", 600, 13, TODAY
    )
    assert wider_summary_df.first().total_crimes == 27


def test_postcode_without_crimes_has_empty_summary_and_no_hotspots(crimes, postcodes):
    assert collect_rows(searches.area_summary(crimes, postcodes, "QX9 9ZZ"))[0][
        -3:
    ] == (0, (), ())
    assert searches.nearby_hotspots(crimes, postcodes, "QX9 9ZZ").isEmpty()


def test_hotspots_list_every_crime_type(crimes, postcodes):
    assert collect_rows(
        searches.nearby_hotspots(crimes, postcodes, "QX1 1AA", as_of=TODAY)
    ) == [
        (1, "High Street", 54.6, -5.93, 7, ("Burglary",) * 5 + ("Drugs",) * 2),
        (2, "Mill Lane", 54.604, -5.93, 3, ("Drugs",) * 3),
    ]


@pytest.mark.parametrize("search", [searches.area_summary, searches.nearby_hotspots])
def test_unknown_postcode_raises_error(crimes, postcodes, search):
    with pytest.raises(UnknownPostcodeError):
        search(crimes, postcodes, "QX1-1AA")


@pytest.mark.parametrize("job", [postcode_summary, postcode_hotspots])
def test_job_logs_unknown_postcode_and_preserves_schema(spark, sample_dir, caplog, job):
    result_df = job(spark, sample_dir, postcode="nowhere")
    assert result_df.isEmpty() and result_df.dtypes == job(spark, sample_dir).dtypes
    assert [record.levelname for record in caplog.records] == ["ERROR"]


def test_search_pushes_down_filters_and_prunes_columns(spark, sample_dir):
    plan = get_physical_plan(postcode_summary(spark, sample_dir))
    pushed_filters = next(
        line for line in plan.splitlines() if line.startswith("PushedFilters")
    )
    for bound in ("(crime_date,2023-06-15)", "(latitude,54.595", "(longitude,-5.937"):
        assert f"GreaterThanOrEqual{bound}" in pushed_filters
    assert "persistent_id" not in plan


def test_extreme_periods_do_not_overflow(spark, crimes, postcodes):
    rows = [
        (m, utc_datetime("2024-06-15"), "summary", "QX1 1AA", None, m)
        for m in (-(2**31), 2**31 - 1)
    ]
    daily_df = requests.compute_daily_totals(crimes)
    totals_df = requests.compute_request_totals(
        table(spark, "search_requests", rows), postcodes, daily_df
    )
    assert [total for _, _, total in sorted(collect_rows(totals_df))] == [0, 23]


def search_log(spark):
    """Build summary and hotspot requests, including a duplicate and null or invalid parameters."""
    inputs = [("QX1 1AA", None, None), ("qx11aa", 100, 13), ("QX1 1AA", -1, None)]
    inputs += [
        ("QX1 1AA", 500, 0),
        ("QX9 9ZZ", None, None),
        ("nowhere", 5, 5),
        (None, None, None),
    ]
    rows = [
        (request_id, utc_datetime("2024-06-15"), request_type, *params)
        for request_type, start_id in (("summary", 0), ("hotspots", 10))
        for request_id, params in enumerate(inputs, start_id)
    ]
    return table(spark, "search_requests", [*rows, rows[0]])


def test_edge_case_and_duplicate_requests_return_one_result_per_id(
    spark, crimes, postcodes, as_if_large
):
    result_df = requests.process_requests(search_log(spark), postcodes, crimes)
    expected_totals = [11, 19, 0, 0, 0, None, None]
    expected_hotspots = [(7, 3), (7,), (), (7, 3), (), None, None]
    assert_same_rows(
        result_df.select(
            "request_id", "total_crimes", result_df.hotspots.total_crimes.alias("each")
        ),
        [(request_id, total, None) for request_id, total in enumerate(expected_totals)]
        + [
            (request_id, None, counts)
            for request_id, counts in enumerate(expected_hotspots, 10)
        ],
    )


def test_joining_results_to_requests_reuses_partitioning(spark, crimes, postcodes):
    with configured(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        plan = get_physical_plan(
            requests.process_requests(search_log(spark), postcodes, crimes)
        )
    # Three shuffles per request type: aggregate counts, group by search, and join the requests.
    assert len(re.findall(r"hashpartitioning\(.*first_day", plan)) == 6


def test_scorecard_is_sorted_and_rounds_half_to_even(crimes):
    scorecard_df = districts.build_scorecard(crimes, TODAY)
    result_df = scorecard_df.select(
        "postcode_district", "total_crimes_12m", "drugs", "avg_crimes_per_month"
    )
    assert collect_rows(result_df) == [
        ("QX1", 15, 5, 1.2),
        ("QX2", 11, 0, 0.9),
        ("QX3", 3, 0, 0.2),
        ("QX5", 1, 1, 0.1),
    ]


def test_trend_is_sorted_and_excludes_districts_without_current_crimes(crimes):
    assert collect_rows(districts.compute_yearly_trend(crimes, TODAY)) == [
        ("QX1", 15, 12, 25.0, "INCREASING"),
        ("QX2", 11, 10, 10.0, "STABLE"),
        ("QX5", 1, 16, -93.8, "DECREASING"),
        ("QX3", 3, 0, None, "STABLE"),
    ]


def test_monthly_counts_and_street_ranking_are_sorted(crimes):
    counts = collect_rows(districts.count_monthly_crimes(crimes))
    assert [row[-1] for row in counts[:7]] == [5, 3, 4, 1, 2, 12, 11]
    assert [row[-2] for row in collect_rows(streets.rank_hotspots(crimes, TODAY))] == [
        11,
        7,
        4,
        3,
        3,
    ]
