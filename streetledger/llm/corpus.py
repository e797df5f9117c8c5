"""Shared Spark helpers for corpus operators: document keys, working tables and prefix sums."""

import uuid
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    call_function,
    coalesce,
    col,
    lit,
    shiftrightunsigned,
    struct,
    xxhash64,
)

from streetledger.operators.frames import shuffle_partitions
from streetledger.runtime import files
from streetledger.runtime.scratch import new_scratch_path
from streetledger.runtime.session import configured
from streetledger.runtime.shipping import ship_package

# Writes a DataFrame to shared storage and returns a scan of it.
Store = Callable[[DataFrame], DataFrame]

# Fields are nullable to match stored tables. Casting the join key would cause an extra shuffle.
KEY_TYPE = "struct<id: long, tag: long>"

# Maximum number of 64-bit words (one per row) in a Bloom filter, regardless of the key count.
SIEVE_WORDS = 1 << 19

_MAX_DOC_ID = (1 << 63) - 1
_SHUFFLE_CLEANUP_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}


def document_key(docs: DataFrame) -> Column:
    """Build a document key that sorts by `doc_id` (nulls last), then by a hash of the text.

    Rows share a key only if both their id and text match.
    """
    return struct(
        coalesce(docs["doc_id"].cast("long"), lit(_MAX_DOC_ID)),
        xxhash64(docs["doc_id"].isNull(), docs["text"]),
    ).cast(KEY_TYPE)


def join_annotations(
    docs: DataFrame, annotations: DataFrame, how: str = "left", key: str | None = None
) -> DataFrame:
    """Join `docs` to `annotations`, a materialised table with one row per document `key`.

    If `docs` already has a document key column, pass its name as `key`.
    """
    annotation_columns = [name for name in annotations.columns if name != "key"]
    base_docs = docs.drop(*annotation_columns)
    join_key = base_docs[key] if key else document_key(base_docs)
    return base_docs.join(annotations, join_key == annotations["key"], how).drop(
        annotations["key"]
    )


def join_sparse_annotations(
    docs: DataFrame, annotations: DataFrame, texts: DataFrame
) -> DataFrame:
    """Like `join_annotations`, but optimised for when most documents have no annotation.

    A second scan lets documents rejected by the Bloom filter skip the join. The rest are joined
    without their text, which is then restored from the bucketed `texts`. That table must contain
    every document that passes `split_by_bloom_filter` for the keys of `annotations`.
    """
    annotation_fields = [field for field in annotations.schema if field.name != "key"]
    base_docs = docs.drop(*(field.name for field in annotation_fields))
    candidates, unmatched_docs = split_by_bloom_filter(
        base_docs, document_key(base_docs), annotations
    )
    null_columns = {
        field.name: lit(None).cast(field.dataType) for field in annotation_fields
    }
    keyed_docs = candidates.withColumn("_key", document_key(candidates)).drop("text")
    # The Bloom filter also reads `annotations`, so re-alias them to avoid an ambiguous self-join.
    joined = with_text(
        join_annotations(
            keyed_docs, annotations.toDF(*annotations.columns), key="_key"
        ),
        "_key",
        texts,
    )
    joined = joined.withColumn(
        "text", col("text").cast(base_docs.select("text").schema[0].dataType)
    )
    return unmatched_docs.withColumns(null_columns).unionByName(joined.drop("_key"))


def split_by_bloom_filter(
    df: DataFrame, key: Column, keys_df: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Split `df`, without shuffling it, into rows whose `key` may be in `keys_df` and the rest.

    Each key in `keys_df` sets one bit of a broadcast Bloom filter. Collisions cause false
    positives, so an exact join must follow. Adding keys never reduces the set of candidate rows.
    """

    def word_index(column: Column) -> Column:
        return shiftrightunsigned(xxhash64(column), 6) % SIEVE_WORDS

    def bit_mask(column: Column) -> Column:
        bit_index = xxhash64(column).bitwiseAND(63).cast("int")
        return call_function("shiftleft", lit(1).cast("long"), bit_index)

    keys_by_word = keys_df.groupBy(word_index(keys_df["key"]).alias("word"))
    bloom_filter = broadcast(
        keys_by_word.agg(bit_or(bit_mask(keys_df["key"])).alias("bits"))
    )
    is_candidate = (word_index(key) == bloom_filter["word"]) & (
        bit_mask(key).bitwiseAND(bloom_filter["bits"]) != 0
    )
    return df.join(bloom_filter, is_candidate, "left_semi"), df.join(
        bloom_filter, is_candidate, "left_anti"
    )


def deduplicate_by_key(df: DataFrame) -> DataFrame:
    """Keep one row per `key`. Deduplicates map-side first, and a later join reuses the shuffle."""
    row_number = F.row_number().over(Window.partitionBy("key").orderBy("key"))
    return df.withColumn("turn", row_number).filter("turn = 1").drop("turn")


def map_arrow_batches(df: DataFrame, func: Callable, schema, *args) -> DataFrame:
    """Run `func(batches, *args)` over the Arrow batches of each partition."""
    ship_package(df.sparkSession)
    return df.mapInArrow(lambda batches: func(batches, *args), schema)


def stored(df: DataFrame, base_dir: str | None = None) -> DataFrame:
    """Eagerly materialise `df` as Parquet in shared storage and return a scan of it.

    The table survives executor loss, so its upstream shuffle files are removed immediately.
    """
    spark = df.sparkSession
    path = (
        f"{base_dir}/{uuid.uuid4().hex}"
        if base_dir
        else new_scratch_path(spark, "table")
    )
    with configured(spark, _SHUFFLE_CLEANUP_CONF):
        df.write.parquet(path, compression="zstd")
    return spark.read.schema(df.schema).parquet(path)


def store_bucketed_texts(texts: DataFrame) -> DataFrame:
    """Write one `text` per document `key` to a bucketed table that `with_text` need not shuffle."""
    spark = texts.sparkSession
    table_name = f"texts_{uuid.uuid4().hex}"
    unique_texts = (
        deduplicate_by_key(texts)
        .select("key.*", "text")
        .toDF("_key_id", "_key_tag", "text")
    )
    writer = unique_texts.write.bucketBy(
        shuffle_partitions(spark), "_key_id", "_key_tag"
    )
    with configured(spark, _SHUFFLE_CLEANUP_CONF):
        writer.saveAsTable(
            table_name,
            "parquet",
            path=new_scratch_path(spark, "texts"),
            compression="zstd",
        )
    # Spark reads bucketing metadata only from the catalog. The scan and files survive the DROP.
    try:
        return spark.table(table_name)
    finally:
        spark.sql(f"DROP TABLE {table_name}")


def with_text(df: DataFrame, key: str, texts: DataFrame) -> DataFrame:
    """Add `text` to `df` by joining the bucketed `texts` on the document key column `key`."""
    join_condition = (col(f"{key}.id") == col("_key_id")) & (
        col(f"{key}.tag") == col("_key_tag")
    )
    # Force a sort-merge join: repetitive texts can compress to below the broadcast threshold.
    return df.join(texts.hint("merge"), join_condition).drop("_key_id", "_key_tag")


@contextmanager
def working_tables(spark: SparkSession) -> Iterator[Store]:
    """Yield a function like `stored` whose tables are deleted when the context exits."""
    with files.passing_folder(spark, new_scratch_path(spark, "work")) as temp_dir:
        yield lambda df: stored(df, temp_dir)


def with_prefix_sums(
    df: DataFrame,
    group_columns: Sequence[str],
    block: str,
    order_column: str,
    value_column: str,
) -> DataFrame:
    """Add `before`, the exclusive prefix sum of `value_column` per group, by `order_column`.

    `block` must number consecutive ranges of `order_column`. Each block is sorted and summed
    independently, so the group-wide window processes only one row per block.
    """
    keys = [*group_columns, block]
    block_offset = F.sum("_total").over(
        Window.partitionBy(*group_columns).orderBy(block)
    ) - col("_total")
    block_totals = df.groupBy(*keys).agg(F.sum(value_column).alias("_total"))
    with_offsets = df.join(
        block_totals.select(*keys, block_offset.alias("before")), keys
    )
    local_prefix_sum = F.sum(value_column).over(
        Window.partitionBy(*keys).orderBy(order_column)
    ) - col(value_column)
    return with_offsets.withColumn("before", col("before") + local_prefix_sum)
