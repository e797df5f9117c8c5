"""Tests that shuffling preserves all rows, balances shards and randomises the input order."""

import zlib
from collections import Counter

import numpy as np
import pyarrow.parquet as pq

from streetledger.llm import jobs
from streetledger.llm.buckets import assign_buckets
from streetledger.llm.sharding import shuffle_into_shards, write_shards
from tests.builders import read_stored_rows
from tests.compare import assert_same_rows, get_physical_plan, collect_rows
from tests.llm.corpora import make_documents_df, edge_case_rows


def assert_balanced_and_contiguous(positions: list[tuple], num_shards: int) -> None:
    sizes = [
        Counter(shard for shard, _ in positions)[shard] for shard in range(num_shards)
    ]
    assert max(sizes) - min(sizes) <= 1
    assert sorted(positions) == [
        (n, slot) for n, size in enumerate(sizes) for slot in range(size)
    ]


def test_written_shards_contain_all_rows_in_slot_order(spark, tmp_path):
    docs_df = make_documents_df(
        spark, [*edge_case_rows(), *((n, f"text {n}") for n in range(100))]
    )
    written_df = write_shards(docs_df, str(tmp_path / "shards"), 5, bucket_bytes=1000)
    assert_same_rows(written_df.drop("shard", "slot"), docs_df.drop("shard", "slot"))
    assert_balanced_and_contiguous(collect_rows(written_df.select("shard", "slot")), 5)
    for file in tmp_path.glob("shards/shard=*/*.parquet"):
        assert (np.diff(pq.ParquetFile(file).read()["slot"]) > 0).all()


def test_shuffle_order_is_random_and_depends_only_on_seed(spark):
    docs_df = spark.range(3000).selectExpr("id AS doc_id", "'same' AS text")

    def get_shuffled_ids(df, seed: int) -> list[int]:
        shuffled_df = shuffle_into_shards(df, 3, seed, bucket_bytes=20_000)
        return [
            row[2]
            for row in sorted(
                collect_rows(shuffled_df.select("shard", "slot", "doc_id"))
            )
        ]

    shuffled_ids = get_shuffled_ids(docs_df, 3)
    assert shuffled_ids == get_shuffled_ids(docs_df.repartition(5), 3)
    for other_ids in (
        range(3000),
        get_shuffled_ids(docs_df, 2),
        np.roll(shuffled_ids, 1),
    ):
        assert abs(np.corrcoef(shuffled_ids, other_ids)[0, 1]) < 0.06


def test_duplicate_rows_are_distributed_across_buckets(spark):
    docs_df = spark.range(3000).selectExpr(
        "if(id % 2 = 0, 0, id) AS doc_id", "'same' AS text"
    )
    bucketed = assign_buckets(docs_df, 20_000, seed=0)
    assert max(row_count for _, row_count in collect_rows(bucketed.sizes)) < 350
    assert_same_rows(bucketed.rows.groupBy("bucket").count(), bucketed.sizes)


def test_texts_are_shuffled_once(spark):
    plan = get_physical_plan(
        shuffle_into_shards(make_documents_df(spark, edge_case_rows()), 2)
    )
    # One exchange shuffles the texts; the other is for the bucket offsets.
    assert plan.count(") Exchange") == 2


def test_fewer_rows_than_shards(spark, tmp_path):
    assert not collect_rows(
        write_shards(make_documents_df(spark, []), str(tmp_path / "shards"), 8)
    )
    sharded_df = shuffle_into_shards(make_documents_df(spark, edge_case_rows()[:3]), 8)
    assert_balanced_and_contiguous(collect_rows(sharded_df.select("shard", "slot")), 8)


def test_job_returns_manifest_of_written_rows(spark, sample_dir):
    manifest = collect_rows(jobs.shuffled_shards(spark, sample_dir))
    texts = {
        row["doc_id"]: row["text"].encode()
        for row in read_stored_rows(sample_dir, "documents")
    }
    expected = [
        (doc_id, len(text) + 1, zlib.crc32(text), "rows")
        for doc_id, text in texts.items()
    ]
    assert_same_rows([row[:4] for row in manifest], expected)
    assert_balanced_and_contiguous([row[4:6] for row in manifest], 8)
