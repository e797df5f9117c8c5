"""Read API responses and exports saved as plain files into the jobs' input table schemas.

A file's ID is a hash of its path and modification time, so it is stable across reads.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, lit, xxhash64

from streetledger.schemas import (
    API_RESPONSES,
    EXPORT_FILES,
    MONTH_CATALOGUES,
    conform_to_schema,
)


def _files(spark: SparkSession, paths: Sequence[str], id_column: str) -> DataFrame:
    return spark.read.text(list(paths), wholetext=True).select(
        xxhash64("_metadata.file_path", "_metadata.file_modification_time").alias(
            id_column
        ),
        col("_metadata.file_name").alias("file_name"),
        col("_metadata.file_modification_time").alias("fetched_at"),
        lit(200).alias("http_status"),
        col("value").alias("body"),
    )


def read_saved_responses(
    spark: SparkSession, paths: Sequence[str], district: str | Column
) -> DataFrame:
    """Read feed responses as `api_responses` rows. `district` may be derived from `file_name`."""
    source_columns = {
        "postcode_district": lit(district),
        "source_endpoint": col("file_name"),
    }
    return conform_to_schema(
        _files(spark, paths, "response_id").withColumns(source_columns), API_RESPONSES
    )


def read_saved_catalogues(spark: SparkSession, paths: Sequence[str]) -> DataFrame:
    """Read lists of published months as `month_catalogues` rows."""
    return conform_to_schema(_files(spark, paths, "catalogue_id"), MONTH_CATALOGUES)


def read_saved_exports(spark: SparkSession, paths: Sequence[str]) -> DataFrame:
    """Read CSV exports as `export_files` rows."""
    files_df = _files(spark, paths, "file_id").withColumnRenamed("body", "csv_text")
    return conform_to_schema(files_df, EXPORT_FILES)
