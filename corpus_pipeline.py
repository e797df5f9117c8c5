"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes the Spark session, the previous stage's output and the data directory. All but the
last preserve the input schema. See each stage's operator for how it handles null ids, texts and
sources, duplicate rows and empty tables.

    python corpus_pipeline.py DATA_DIR OUTPUT_DIR
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, size, struct, when

from streetledger.llm import jobs
from streetledger.llm.corpus import stored
from streetledger.llm.mixing import mix_sources
from streetledger.llm.near_duplicates import drop_near_duplicates
from streetledger.llm.repeated_bytes import remove_repeated_bytes
from streetledger.runtime.session import build_session

# About fifty three-letter words, short enough to catch any duplicated paragraph-length passage.
PASSAGE_BYTES = 200


def drop_low_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter out low-quality documents using a classifier trained on the labels in `sf_dir`."""
    return jobs.fit_quality_classifier(spark, sf_dir).keep(docs, jobs.QUALITY_THRESHOLD)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document per near-duplicate cluster (80% similarity on five-word shingles)."""
    return drop_near_duplicates(docs)


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate passages, keeping the first occurrence. Drop documents that lose all words."""
    deduped = remove_repeated_bytes(
        _wrap_rows(docs, "doc_id", "text"), PASSAGE_BYTES, whole_words=True
    )
    changed = size("spans") > 0
    text = when(changed, col("kept").cast("string")).otherwise(col("text"))
    return _unwrap_rows(
        deduped.withColumn("text", text).filter(~changed | col("text").rlike(r"\S"))
    )


def mix_to_weights(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Upsample or downsample documents so each source has its target share of the word count."""
    return _unwrap_rows(
        mix_sources(_wrap_rows(docs, "doc_id", "text", "source"), jobs.SOURCE_WEIGHTS)
    )


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack the documents into sequences of 2,048 tokens, and return one row per piece."""
    return jobs.pack_into_pieces(docs)


STAGES = [
    ("quality_classifier", drop_low_quality),
    ("minhash_near_dedup", drop_near_copies),
    ("suffix_array_dedup", cut_repeated_passages),
    ("source_mix", mix_to_weights),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in `sf_dir`, materialising each result as Parquet."""
    docs = jobs.read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir))
    return docs


def _wrap_rows(docs: DataFrame, *columns: str) -> DataFrame:
    """Select `columns` and nest the full row in a struct to avoid clashes with operator columns."""
    return docs.select(*columns, struct("*").alias("original"))


def _unwrap_rows(df: DataFrame) -> DataFrame:
    """Restore the original rows with the updated `text`, recomputing `n_chars` where it changed."""
    row = col("original").withField("text", col("text"))
    if "n_chars" in df.schema["original"].dataType.names:
        length = when(col("text") != col("original.text"), F.length("text"))
        row = row.withField("n_chars", length.otherwise(col("original.n_chars")))
    return df.select(row.alias("row")).select("row.*")


if __name__ == "__main__":
    parser = argparse.ArgumentParser(description="Prepare a corpus for training.")
    parser.add_argument(
        "data_dir", help="folder with documents.parquet and labels.parquet"
    )
    parser.add_argument("output_dir", help="new folder for the packed pieces")
    options = parser.parse_args()
    run(build_session(), options.data_dir).write.parquet(options.output_dir)
