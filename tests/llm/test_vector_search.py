"""Tests for top-k vector search against a brute-force reference."""

import math

import numpy as np
import pytest
from pyspark.sql.functions import col, lit

from streetledger.llm import jobs, statements, vector_search
from streetledger.llm.kd_tree import NO_SCORE, KDTree
from streetledger.llm.vector_search import quantise, top_inner_products
from tests.builders import make_df
from tests.compare import assert_same_rows, collect_rows
from tests.llm.corpora import run_reference_query


def brute_force_top_k(
    queries: list[tuple], candidates: list[tuple], k: int
) -> list[tuple]:
    top_k = []
    for query_id, query in queries:
        scores = [
            (-sum(map(int.__mul__, query, vector)), n)
            for n, vector in candidates
            if n != query_id
        ]
        top_k += [
            (query_id, rank, n, -neg_score)
            for rank, (neg_score, n) in enumerate(sorted(scores)[:k], 1)
        ]
    return top_k


def make_vectors_df(spark, rows: list[tuple]):
    df = make_df(spark, "vec_id long, vector array<long>", rows)
    return df.withColumns(
        {name: lit("extra") for name in ("row", "score", "floor", "part")}
    )


@pytest.mark.parametrize("largest", [4, 1000, 10**9])
def test_kd_tree_is_exact_and_prunes_most_rows_in_low_dimensions(largest):
    points = np.random.default_rng(0).integers(-largest, largest, (4000, 3))
    tree = KDTree(np.arange(4000), points, leaf_rows=16)
    query_ids = np.arange(40)
    scores, match_ids = tree.search(query_ids, points[:40], 5, np.full(40, NO_SCORE))
    rows = list(enumerate(points.tolist()))
    expected = [row[2:] for row in brute_force_top_k(rows[:40], rows, 5)]
    assert (
        list(zip(match_ids.ravel().tolist(), scores.ravel().tolist(), strict=True))
        == expected
    )
    assert tree.scored_pairs < 0.25 * 40 * 4000


def test_sharding_and_blocking_preserve_results(spark, monkeypatch):
    monkeypatch.setattr(vector_search, "BLOCK_VALUES", 30)
    points = np.random.default_rng(1).integers(-3, 4, (300, 4)).tolist()
    rows = [
        (n, [3, 3, 2, 0] if n % 3 == 0 else point) for n, point in enumerate(points)
    ]
    rows += [
        rows[0],
        rows[1],
        (400, []),
        (410, [5]),
        (411, [1, 1, 1, 1, 9]),
        (420, [0, 0, 0, 0]),
    ]
    vectors_df = make_vectors_df(
        spark, [*rows, (None, [9, 9, 9, 9]), (430, None), (440, [9, None, 9, 9])]
    )
    result_df = top_inner_products(
        vectors_df.filter("vec_id % 10 = 0"), vectors_df, 7, shard_values=200
    )
    assert_same_rows(
        result_df, brute_force_top_k([r for r in rows if r[0] % 10 == 0], rows, 7)
    )


@pytest.mark.parametrize("count", [0, 3])
def test_fewer_candidates_than_k(spark, count):
    rows = [(n, [n, -1]) for n in range(count)]
    result_df = top_inner_products(
        make_vectors_df(spark, rows), make_vectors_df(spark, rows), 10, shard_values=1
    )
    assert_same_rows(result_df, brute_force_top_k(rows, rows, 10))


def test_only_finite_vectors_are_quantised(spark):
    vectors = [[0.5, -0.0001], [], None, [None], [math.nan], [-math.inf, 1.0], [1e30]]
    df = make_df(spark, "vector array<float>", [(vector,) for vector in vectors])
    actual = collect_rows(df.select(quantise(col("vector"), 1024)))
    assert actual == [((512, -1),), ((),), *[(None,)] * 5]


def test_job_matches_reference_sql(spark, sample_dir):
    expected = run_reference_query(
        sample_dir, "embeddings", statements.TOP_INNER_PRODUCTS
    )
    assert_same_rows(jobs.kd_tree_top_k(spark, sample_dir), expected)
