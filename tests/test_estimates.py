"""Tests for the error bounds and invariants of estimates, samples, spatial covers and models."""

import itertools
import math
import random
from collections import Counter, defaultdict
from datetime import date

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import expr

from streetledger.jobs import districts, feed, hotspots, outcomes, postcodes
from streetledger.jobs.sql import load_job_sql
from streetledger.plans import estimates, forecast, unsolved
from streetledger.plans.segments import cluster_districts
from streetledger.sources.tables import read_table
from tests.builders import make_crime, make_df, read_stored_rows, table
from tests.by_hand import great_circle_distance_m
from tests.compare import assert_matches_sql, assert_same_rows, query, collect_rows


def query_exact_rows(data_dir: str, sql_name: str) -> list[tuple]:
    return collect_rows(query(data_dir, load_job_sql(sql_name)))


def test_distinct_incident_count_is_exact_at_low_cardinality(spark, data_dir):
    result_df = districts.approx_distinct_incidents(spark, data_dir)
    assert_matches_sql(result_df, data_dir, load_job_sql("exact/distinct_incidents"))


def test_high_cardinality_estimate_is_within_tolerance_and_ignores_duplicates(spark):
    df = spark.range(200_000).selectExpr(
        "string(id % 2) AS postcode_district",
        "string(id div 2 + id % 2 * 50000) AS persistent_id",
    )
    counts = {
        row[0]: row[2]
        for row in collect_rows(estimates.estimate_distinct_incidents(df))
    }
    assert counts == pytest.approx(
        {"0": 100_000, "1": 100_000, None: 150_000}, rel=0.04
    )
    counts_with_duplicates_df = estimates.estimate_distinct_incidents(
        df.union(df).repartition(3)
    )
    assert {row[0]: row[2] for row in collect_rows(counts_with_duplicates_df)} == counts


def test_active_point_count_is_exact_at_low_cardinality(spark, data_dir):
    result_df = hotspots.approx_rolling_active_streets(spark, data_dir)
    assert_matches_sql(
        result_df, data_dir, load_job_sql("exact/rolling_active_streets")
    )


def test_quantile_rank_error_is_at_most_one(spark, data_dir):
    totals = np.array(
        [total for _, total in query_exact_rows(data_dir, "parts/postcode_totals")]
    )
    quantiles = collect_rows(postcodes.approx_postcode_total_quantiles(spark, data_dir))
    assert [row[0] for row in quantiles] == (
        [10, 25, 50, 75, 90, 99] if len(totals) else []
    )
    for percentile, count, value in quantiles:
        assert count == len(totals) and value in totals
        assert (
            (totals < value).sum() - 1
            <= percentile / 100 * count
            <= (totals <= value).sum() + 1
        )


def test_sample_is_subset_of_input_and_weights_recover_counts(spark, data_dir):
    rows = query_exact_rows(data_dir, "exact/sample_candidates")
    sample = collect_rows(hotspots.map_point_sample(spark, data_dir))
    assert Counter((point[0], *point[2:6]) for point in sample) <= Counter(rows)
    sizes = Counter(row[0] for row in rows)
    sample_sizes = {district: min(size, 50) for district, size in sizes.items()}
    expected = [
        (d, i + 1, sizes[d] / sample_sizes[d])
        for d in sizes
        for i in range(sample_sizes[d])
    ]
    assert_same_rows([(*point[:2], point[6]) for point in sample], expected)
    weight_norm = math.hypot(*(point[6] for point in sample))
    for category, count in Counter(row[3] for row in rows).items():
        assert (
            abs(sum(point[6] for point in sample if point[4] == category) - count)
            <= 2 * weight_norm
        )


def test_hex_cells_count_each_geolocated_crime_once(spark, data_dir):
    cells_df = hotspots.hex_cell_counts(spark, data_dir)
    monthly_df = cells_df.groupBy("crime_month").agg(
        F.sum("total_crimes"), F.sum("points")
    )
    assert_same_rows(monthly_df, query_exact_rows(data_dir, "exact/located_per_month"))


def test_feed_cover_enforces_min_spacing_and_assigns_nearest_centre(spark, data_dir):
    coords = {
        row[0]: row[1:] for row in query_exact_rows(data_dir, "parts/located_postcodes")
    }
    assignments = collect_rows(feed.feed_call_cover(spark, data_dir))
    centres = {centre for _, centre, _ in assignments}
    assert sorted(row[0] for row in assignments) == sorted(coords)
    assert all(
        great_circle_distance_m(coords[a], coords[b]) > 1109.344
        for a, b in itertools.combinations(centres, 2)
    )
    for postcode, centre, distance in assignments:
        min_distance, nearest = min(
            (great_circle_distance_m(coords[postcode], coords[c]), c) for c in centres
        )
        assert centre == nearest and distance == pytest.approx(min_distance, abs=1e-6)
        assert distance <= 1109.344


def test_forecast_beats_seasonal_naive_baseline(spark, sample_dir):
    counts = {
        row[:2]: row[2] for row in query_exact_rows(sample_dir, "parts/district_months")
    }
    rows = collect_rows(districts.district_month_forecast(spark, sample_dir))
    months = [date(2024, month, 1) for month in (3, 4, 5)]
    assert {row[:3] for row in rows} == {
        (*key, n) for key, n in counts.items() if key[1] in months
    }
    assert all(0 <= row[3] < math.inf for row in rows)
    error = sum(abs(predicted - actual) for _, _, actual, predicted in rows)
    baseline_error = sum(
        abs(counts[d, month.replace(year=2023)] - actual)
        for d, month, actual, _ in rows
    )
    assert error <= 0.9 * baseline_error


def test_forecast_handles_gaps_and_discontinued_series_without_leakage(spark):
    history = {
        "steady": [20] * 8 + [999],
        "gap": [20] * 6 + [0, 20, 20],
        "late": [0] * 6 + [20, 20, 0],
        "stopped": [20] * 5 + [0] * 4,
        "unseen": [0] * 8 + [20],
    }
    rows = [
        make_crime(f"2024-0{month}", postcode_district=district)
        for district, counts in history.items()
        for month, count in enumerate(counts, start=1)
        for _ in range(count)
    ]
    crimes_df = table(spark, "crimes", rows)
    result_df = forecast.forecast_district_crimes(
        crimes_df, date(2024, 1, 1), date(2024, 9, 1), 1
    )
    predicted = {row[0]: row[3] for row in collect_rows(result_df)}
    assert predicted == pytest.approx(
        {"steady": 20, "gap": 20, "late": 20, "stopped": 0}
    )


def test_outcome_model_beats_constant_baseline_without_leakage(spark, sample_dir):
    case_counts = query_exact_rows(sample_dir, "exact/closed_cases")
    rows = collect_rows(outcomes.unsolved_outcome_model(spark, sample_dir))
    assert_same_rows([row[:4] for row in rows], [c[1:] for c in case_counts if c[0]])
    base_rate = sum(c[4] for c in case_counts if not c[0]) / sum(
        c[3] for c in case_counts if not c[0]
    )

    def sum_squared_errors(count: int, positives: int, probability: float) -> float:
        return positives * (1 - probability) ** 2 + (count - positives) * probability**2

    baseline_error = sum(sum_squared_errors(*row[2:4], base_rate) for row in rows)
    assert sum(sum_squared_errors(*row[2:]) for row in rows) <= 0.85 * baseline_error

    new_outcome = expr(
        "replace(outcome_category, 'No ', if(crime_date < '2024-01-01', 'No ', 'A '))"
    )
    relabelled_df = read_table(spark, sample_dir, "crimes").withColumn(
        "outcome_category", new_outcome
    )
    predictions_df = unsolved.predict_unsolved_probabilities(
        relabelled_df, date(2024, 1, 1)
    )
    assert_same_rows(predictions_df, [(*row[:3], 0, row[4]) for row in rows])


def test_segments_have_low_inertia_and_correct_centroid_distances(spark, data_dir):
    counts = defaultdict(Counter)
    for row in read_stored_rows(data_dir, "crimes"):
        counts[row["postcode_district"]][row["category"]] += 1
    rows = collect_rows(districts.district_profile_segments(spark, data_dir))
    expected = [
        (d, counter.total())
        for d, counter in counts.items()
        if d != "NI" and counter.total() >= 50
    ]
    assert_same_rows([row[:2] for row in rows], expected)

    categories = set().union(*counts.values())
    profiles = np.array(
        [[counts[d][c] / total for c in categories] for d, total, *_ in rows]
    )
    segments = np.array([row[2] for row in rows])
    for profile, (*_, segment, distance) in zip(profiles, rows, strict=True):
        centroid = profiles[segments == segment].mean(axis=0)
        assert distance == pytest.approx(np.linalg.norm(profile - centroid), abs=1e-11)
    if len(rows) >= 20:
        assert set(segments) == {0, 1, 2, 3}
        assert sum(row[3] ** 2 for row in rows) <= 0.45 * profiles.var(
            axis=0
        ).sum() * len(rows)


def many_categories(pick: random.Random) -> list[list[int]]:
    """Generate districts that differ only in the three least frequent of 259 categories."""
    return [[*range(256), *[256 + n % 3] * 30 * (n < 30)] for n in range(400)]


def small_groups(pick: random.Random) -> list[list[int]]:
    """Generate three clusters of ten districts, plus 3,000 similar districts."""
    return [
        pick.choices(range(10) if n >= 30 else [10 + n % 3], k=400) for n in range(3030)
    ]


@pytest.mark.parametrize("build", [many_categories, small_groups])
def test_clustering_uses_all_categories_and_districts(spark, build):
    category_ids = build(random.Random(0))
    districts_df = make_df(
        spark, "district int, mix array<int>", enumerate(category_ids)
    )
    crimes_df = districts_df.selectExpr(
        "string(district) AS postcode_district", "explode(mix) AS category"
    )
    rows = collect_rows(cluster_districts(crimes_df))
    profiles = np.array(
        [np.bincount(ids, minlength=259) / len(ids) for ids in category_ids]
    )
    assert {row[2] for row in rows} == {0, 1, 2, 3}
    assert sum(row[3] ** 2 for row in rows) <= 0.45 * profiles.var(axis=0).sum() * len(
        rows
    )
