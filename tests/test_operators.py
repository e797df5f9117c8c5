"""Tests for skew, ranking, graph, temporal and sampling operators against Python references."""

import itertools
import random
import statistics
from collections import Counter, defaultdict
from datetime import timedelta

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, spark_partition_id

from streetledger.operators import ranking
from streetledger.operators.graph import connected_components, find_roots
from streetledger.operators.intervals import as_of, overlapping_pairs, validity_periods
from streetledger.operators.kmeans import kmeans
from streetledger.operators.sampling import sample_per_group
from streetledger.operators.skew import skew_join, fan_out_join
from streetledger.runtime.session import configured
from tests.builders import utc_datetime, make_df
from tests.compare import assert_same_rows, get_physical_plan, collect_rows


def largest_partition_share(df) -> float:
    sizes = Counter(
        partition_id
        for (partition_id,) in collect_rows(df.select(spark_partition_id()))
    )
    return max(sizes.values()) / sizes.total()


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salting_preserves_join_results(spark, as_if_large, how):
    df = spark.range(600).selectExpr(
        "array(0, NULL, id % 50)[int(id % 3)] AS key", "id % 7 AS a"
    )
    lookup_df = spark.range(80).selectExpr("id % 40 AS key", "id % 9 AS b")
    expected_df = df.join(
        lookup_df.toDF("k", "b"), expr("key = k AND a <= b"), how
    ).drop("k")
    assert_same_rows(
        skew_join(df, lookup_df, ["key"], how, expr("a <= b")), expected_df
    )


def test_skew_join_distributes_duplicate_rows_across_partitions(spark, as_if_large):
    df = spark.range(0, 6000, 1, 60).selectExpr("if(id % 10 = 0, id, 0) AS key")
    lookup_df = spark.range(6000).selectExpr("id AS key", "id AS value")
    with configured(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        assert largest_partition_share(df.join(lookup_df, "key")) > 0.9
        assert largest_partition_share(skew_join(df, lookup_df, ["key"])) < 0.4


def test_fan_out_join_splits_key_skewed_on_both_sides(spark, as_if_large):
    left = spark.range(200).selectExpr("if(id % 2 = 0, 0, id) AS key", "id AS a")
    right = spark.range(150).selectExpr("if(id % 3 = 0, 0, id) AS key", "id AS b")
    joined_df = fan_out_join(left, right, ["key"], expr("a >= b"))
    assert_same_rows(joined_df, left.join(right, "key").filter("a >= b"))
    assert largest_partition_share(joined_df) < 0.4


@pytest.mark.parametrize("sizes", [(3000, 3000), (300_000, 10), (10, 300_000)])
def test_fan_out_join_splits_key_with_small_input_and_large_output(spark, sizes):
    left, right = (
        spark.range(size).selectExpr("id % 1 AS key", "id") for size in sizes
    )
    joined_df = fan_out_join(
        left.toDF("key", "a"), right.toDF("key", "b"), ["key"], expr("a >= -b")
    )
    pair_counts = [
        count
        for _, count in collect_rows(joined_df.groupBy(spark_partition_id()).count())
    ]
    assert sum(pair_counts) == sizes[0] * sizes[1] and max(pair_counts) < 0.4 * sum(
        pair_counts
    )


def test_top_n_applies_partial_limit_before_shuffle(spark):
    df = spark.range(99).selectExpr("id % 2 AS key", "id")
    top_df = ranking.top_n_per_key(df, ["key"], ["id"], 2, "n")
    assert_same_rows(top_df, [(0, 0, 1), (0, 2, 2), (1, 1, 1), (1, 3, 2)])
    assert "row_number(), 2, Partial" in get_physical_plan(top_df)


def test_median_is_exact_across_blocks(spark, monkeypatch):
    monkeypatch.setattr(ranking, "BLOCK_BITS", 2)
    randrange = random.Random(1).randrange
    groups = {size: [randrange(-20, 40) for _ in range(size)] for size in range(1, 40)}
    df = make_df(
        spark, "key long, value long", [(k, v) for k in groups for v in groups[k]]
    )
    expected = [
        (key, float(statistics.median(values))) for key, values in groups.items()
    ]
    assert_same_rows(ranking.exact_median(df, "key", "value"), expected)


def test_find_roots_returns_root_and_depth(spark):
    edges_df = spark.range(120).selectExpr(
        "id AS node", "if(id % 40 = 0, id, id - 1) AS target"
    )
    assert_same_rows(
        find_roots(edges_df), [(n, n - n % 40, n % 40) for n in range(120)]
    )


def test_connected_components_with_one_edge_per_chunk(spark, monkeypatch):
    monkeypatch.setattr("streetledger.operators.graph.BATCHES_PER_CHUNK", 1)
    nodes = list(range(-30, 30))
    random.Random(2).shuffle(nodes)
    chain, (hub, *spokes) = nodes[:35], nodes[35:]
    edges = [*itertools.pairwise(chain), *[(spoke, hub) for spoke in spokes], (99, 99)]
    with configured(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "1"}):
        result_df = connected_components(
            make_df(spark, "a long, b long", edges), col("a")
        )
    groups = chain, nodes[35:]
    assert_same_rows(
        result_df,
        [(n, min(group)) for group in groups for n in group if n != min(group)],
    )


def test_overlapping_intervals_of_varying_lengths_are_paired_once(spark, as_if_large):
    randrange = random.Random(3).randrange
    intervals = []
    for i in range(150):
        start = utc_datetime("1969-12-31T23:59") + timedelta(
            microseconds=randrange(10 ** randrange(1, 10))
        )
        duration = timedelta(microseconds=randrange(-2, 10 ** randrange(1, 10)))
        intervals.append((i % 2, f"s{i}", start, start + duration))
    expected = [
        (a[0], *sorted((a[1], b[1])), overlap)
        for a, b in itertools.combinations(intervals, 2)
        if a[0] == b[0]
        and (overlap := (min(a[3], b[3]) - max(a[2], b[2])).total_seconds()) > 0
    ]
    df = make_df(
        spark, "key int, name string, start timestamp, end timestamp", intervals
    )
    assert_same_rows(overlapping_pairs(df, ["key"], "name", "start", "end"), expected)


def test_validity_periods_of_hot_key_are_merged_across_days(spark, as_if_large):
    choice = random.Random(4).choice
    readings, changes = [], defaultdict(list)
    for key, hours in (("hot", 900), ("cold", 60), ("single", 1)):
        value = None
        for hour in range(0, hours, 5):
            time = utc_datetime("2024-01-01") + timedelta(hours=hour)
            value = choice([value] * 6 + [None, "a", "b"])
            readings += [(key, time, value), (key, time, None)]
            if not changes[key] or changes[key][-1][0] != value:
                changes[key].append((value, time))
    expected = [
        (key, version, *change, next_change[1])
        for key, history in changes.items()
        for version, (change, next_change) in enumerate(
            itertools.pairwise([*history, (None, None)]), 1
        )
    ]
    df = make_df(spark, "key string, time timestamp, value string", readings)
    assert_same_rows(validity_periods(df, "key", "time", "value"), expected)


def test_duplicate_and_distinct_rows_are_sampled_at_same_rate(spark):
    df = spark.range(60_000).selectExpr(
        "id div 100 AS key", "if(id % 100 < 70, -1, id) AS value"
    )
    sample = collect_rows(sample_per_group(df, "key", 10, seed=0))
    assert Counter(row[2:] for row in sample) == {
        (rank, 100): 600 for rank in range(1, 11)
    }
    assert statistics.mean(row[1] == -1 for row in sample) == pytest.approx(
        0.7, abs=0.02
    )
    assert_same_rows(sample_per_group(df.repartition(3), "key", 10, seed=0), sample)


def test_kmeans_recovers_well_separated_clusters(spark):
    gauss = random.Random(5).gauss
    vectors = [[gauss(0.2 + 0.3 * (n % 3), 0.02), gauss(0.5, 0.02)] for n in range(300)]
    entries = [
        (n, *entry) for n, vector in enumerate(vectors) for entry in enumerate(vector)
    ]
    assignments = collect_rows(
        kmeans(make_df(spark, "member int, axis int, value double", entries), 3)
    )
    pairs = {(n % 3, cluster) for n, cluster, _ in assignments}
    assert sorted(cluster for _, cluster in pairs) == [0, 1, 2]


def test_kmeans_assigns_identical_vectors_to_same_cluster(spark):
    entries_df = spark.range(20).selectExpr(
        "id AS member", "id % 2 AS axis", "0.3d AS value"
    )
    assignments = collect_rows(kmeans(entries_df, 4))
    assert len({(n % 2, cluster) for n, cluster, _ in assignments}) == 2
    assert {distance for *_, distance in assignments} == {0}


def test_as_of_aggregates_events_at_or_before_probe_time(spark):
    randrange = random.Random(6).randrange
    times = [
        (randrange(3), utc_datetime("2024-01-01") + timedelta(hours=7 * randrange(30)))
        for _ in range(120)
    ]
    events = [(*row, randrange(9)) for row in times[:40]]
    probes = [*times[40:], (9, utc_datetime("2030-01-01"))]
    matches = [
        [value for k, t, value in events if k == key and t <= time]
        for key, time in probes
    ]
    schema = "key int, time timestamp"
    input_dfs = make_df(spark, schema, probes), make_df(
        spark, f"{schema}, value long", events
    )
    expected = [
        (*row, sum(values) if values else None)
        for row, values in zip(probes, matches, strict=True)
    ]
    assert_same_rows(as_of(*input_dfs, ["key"], "time", "value", F.sum), expected)
