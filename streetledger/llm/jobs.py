"""Jobs that run each operator on a data directory with default settings and return a summary.

The directory contains `documents.parquet` and, for some jobs, `labels.parquet` or
`embeddings.parquet`. Summaries contain hashes instead of texts, so runs are cheap to compare.
"""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    coalesce,
    col,
    crc32,
    length,
    lit,
    octet_length,
    sha2,
    size,
)

from streetledger.llm.fingerprints import with_fingerprints
from streetledger.llm.language_model import train_language_model
from streetledger.llm.minhash import MinHashConfig
from streetledger.llm.mixing import allocate_word_budgets
from streetledger.llm.near_duplicates import near_duplicate_groups
from streetledger.llm.packing import pack_sequences, explode_pieces
from streetledger.llm.quality import QualityClassifier, train_quality_classifier
from streetledger.llm.repeated_bytes import remove_repeated_bytes
from streetledger.llm.repeated_words import remove_repeated_words
from streetledger.llm.sharding import write_shards
from streetledger.llm.vector_search import quantise, top_inner_products
from streetledger.runtime.scratch import new_scratch_path

QUALITY_THRESHOLD = 0.3
SOURCE_WEIGHTS = (1, 2, 3)
TOKENIZER_FILE = "word_bpe_49k.json"
EOS_TOKEN_ID = 1


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a Parquet table from the data directory."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def minhash_near_dedup(
    spark: SparkSession, data_dir: str, shingle_words: int = 2
) -> DataFrame:
    """Group near-duplicate documents and flag the one to keep in each group."""
    docs = read_table(spark, data_dir, "documents")
    groups = near_duplicate_groups(docs, MinHashConfig(shingle_words))
    is_kept = coalesce(col("doc_id") == col("component_id"), "leads")
    return groups.select("doc_id", "n_shingles", "component_id", is_kept.alias("kept"))


def shuffled_shards(
    spark: SparkSession, data_dir: str, shards: int = 8, output_dir: str | None = None
) -> DataFrame:
    """Write the documents to shuffled shards with equal row counts and return a manifest."""
    docs = read_table(spark, data_dir, "documents")
    manifest = write_shards(
        docs, output_dir or new_scratch_path(spark, "shards"), shards
    )
    return manifest.select(
        "doc_id",
        (_byte_count("text") + 1).alias("size"),
        coalesce(crc32("text"), lit(0)).alias("text_crc32"),
        lit("rows").alias("law"),
        "shard",
        "slot",
        lit(None).cast("int").alias("grown_shard"),
    )


def suffix_array_dedup(
    spark: SparkSession, data_dir: str, min_bytes: int = 400
) -> DataFrame:
    """Remove all occurrences of duplicate byte strings and report removals per document."""
    docs = read_table(spark, data_dir, "documents")
    return remove_repeated_bytes(docs, min_bytes, keep_first=False).select(
        "doc_id",
        (_byte_count("kept") + _total_span_length("spans")).alias("n_bytes"),
        _total_span_length("spans").alias("n_removed"),
        size("spans").cast("long").alias("n_spans"),
        sha2("kept", 256).alias("kept_sha256"),
    )


def fm_index_dedup(
    spark: SparkSession, data_dir: str, min_words: int = 35
) -> DataFrame:
    """Remove all occurrences of duplicate word sequences and report removals per document."""
    docs = read_table(spark, data_dir, "documents")
    return remove_repeated_words(docs, min_words).select(
        "doc_id",
        "n_words",
        _total_span_length("spans").alias("n_removed"),
        sha2("kept", 256).alias("kept_sha256"),
    )


def document_fingerprints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute document fingerprints whose similarity decreases with edit distance."""
    docs = read_table(spark, data_dir, "documents")
    return with_fingerprints(docs).select("doc_id", "fingerprint")


def kd_tree_top_k(
    spark: SparkSession,
    data_dir: str,
    k: int = 10,
    query_every: int = 100,
    scale: int = 1024,
) -> DataFrame:
    """Find the top `k` other vectors by inner product for each id divisible by `query_every`."""
    embeddings = read_table(spark, data_dir, "embeddings")
    vectors = embeddings.select(
        "vec_id", quantise(col("embedding"), scale).alias("vector")
    )
    return top_inner_products(
        vectors.filter(col("vec_id") % query_every == 0), vectors, k
    )


def maxent_lm_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a language model on six of seven folds and score all documents."""
    docs = read_table(spark, data_dir, "documents")
    held_out = _in_fold(2, of=7)
    model = train_language_model(docs.filter(~held_out))
    return model.score(docs).select(
        "doc_id",
        held_out.alias("held_out"),
        "n_tokens",
        "n_known",
        lit(model.train_tokens).cast("long").alias("train_tokens"),
        "base_score",
        "score",
    )


def quality_scores(
    spark: SparkSession, data_dir: str, threshold: float = QUALITY_THRESHOLD
) -> DataFrame:
    """Score all documents for quality, holding out one fifth of the labels for evaluation."""
    held_out = _in_fold(0, of=5)
    classifier = fit_quality_classifier(spark, data_dir, ~held_out)
    return classifier.score(read_table(spark, data_dir, "documents")).select(
        "doc_id",
        held_out.alias("held_out"),
        "score",
        (col("score") >= threshold).cast("int").alias("predicted"),
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the number of words sampled from each document for a corpus-sized mixture."""
    allocations = allocate_word_budgets(
        read_table(spark, data_dir, "documents"), SOURCE_WEIGHTS
    )
    return allocations.select("doc_id", "size", "source_size", "target", "taken")


def cost_balanced_packing(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Pack all documents into training sequences and report each piece's sequence and offset."""
    return pack_into_pieces(read_table(spark, data_dir, "documents"), tokenizer_dir)


def fit_quality_classifier(
    spark: SparkSession, data_dir: str, label_filter: Column | None = None
) -> QualityClassifier:
    """Train a classifier on the quality labels, optionally restricted by `label_filter`.

    The only metadata feature is the document's log2 size bucket.
    """
    labels = read_table(spark, data_dir, "labels").select(
        "doc_id", col("quality").alias("label")
    )
    size_bucket = length(F.bin(_byte_count("text")))
    return train_quality_classifier(
        read_table(spark, data_dir, "documents"),
        labels if label_filter is None else labels.filter(label_filter),
        [size_bucket],
    )


def pack_into_pieces(docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Pack `docs` and return one row per piece. `tokenizer_dir` defaults to $TOKENIZER_DIR."""
    tokenizer_path = os.path.join(
        tokenizer_dir or os.environ["TOKENIZER_DIR"], TOKENIZER_FILE
    )
    return explode_pieces(pack_sequences(docs, tokenizer_path, EOS_TOKEN_ID)).select(
        "doc_id",
        "start",
        "length",
        crc32("ids").alias("ids_crc32"),
        "doc_tokens",
        "sequence_id",
        "offset",
    )


def _in_fold(fold: int, of: int) -> Column:
    """Test whether the CRC-32 of the id string modulo `of` is `fold`. Null ids are in no fold."""
    return (crc32(col("doc_id").cast("string")) % of).eqNullSafe(fold)


def _byte_count(column: str) -> Column:
    return coalesce(octet_length(column), lit(0)).cast("long")


def _total_span_length(column: str) -> Column:
    return aggregate(
        column, lit(0).cast("long"), lambda acc, span: acc + span.end - span.begin
    )
