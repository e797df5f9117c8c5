"""The stored tables: crimes by load, crimes by calendar month, postcodes and the audit log."""

import logging
from collections.abc import Sequence
from datetime import date, datetime
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, concat, lit, replace, url_encode, when
from pyspark.sql.types import StructType

from streetledger.functions.dates import month_key, format_month
from streetledger.functions.geo import POINT_COLUMNS
from streetledger.functions.lineage import bulk_month
from streetledger.operators.frames import literal_rows
from streetledger.schemas import (
    CRIME_COLUMNS,
    CRIMES,
    SCRAPE_RUNS,
    conform_to_schema,
    extend_schema,
)
from streetledger.sinks.parquet import PartitionedTable, Table

log = logging.getLogger(__name__)

POSTCODE_POINTS = (
    StructType()
    .add("postcode_key", "string", nullable=False)
    .add("latitude", "double")
    .add("longitude", "double")
)


def _bulk_partition(month: Column) -> Column:
    """Build the partition value for a bulk load.

    A file month can be any string, so special characters are escaped as `~` plus their hex code.
    """
    encoded = replace(url_encode(month), lit("*"), lit("%2A"))
    return concat(lit("bulk-"), replace(encoded, lit("%"), lit("~")))


class CrimeTable(PartitionedTable):
    """The target table for crime loads, partitioned by load type and month.

    Bulk rows are partitioned by file month (`load_month=bulk-2024-01`) even if their own month
    differs, so reloading a file month overwrites exactly one partition. Feed rows are partitioned
    by their own month (`load_month=feed-2024-01`) and also store their source `response_id`.
    Data is subpartitioned by `crime_date` and sorted by coordinates, so a search scans only the
    months in its date range and the Parquet pages that overlap its radius.
    """

    partition = "load_month"
    subfolders = ("crime_date",)
    file_order = POINT_COLUMNS

    def __init__(self, spark: SparkSession, path: str):
        super().__init__(spark, path, extend_schema(CRIMES, response_id="long"))

    def partition_value(self) -> Column:
        """Build the partition value from the load type and month."""
        feed_partition = concat(lit("feed-"), format_month(col("crime_date")))
        return coalesce(_bulk_partition(bulk_month()), feed_partition)

    def read(self) -> DataFrame:
        """Read the stored crimes, selecting the 16 columns of the crimes schema."""
        return self.scan().select(CRIME_COLUMNS)

    def with_partition(self, df: DataFrame) -> DataFrame:
        """Conform `df` and add the partition column, including `response_id` only if present."""
        schema = self.schema if "response_id" in df.columns else CRIMES
        return conform_to_schema(df, schema).withColumn(
            self.partition, self.partition_value()
        )

    def bulk_rows(self) -> DataFrame:
        """Return the rows loaded from street files, with their `source_month`."""
        bulk_df = self.scan().filter(col(self.partition).startswith("bulk-"))
        return bulk_df.select(bulk_month().alias("source_month"), *CRIME_COLUMNS)


class MonthlyStore(PartitionedTable):
    """A search-optimised crimes table, partitioned by the calendar month of `crime_date`."""

    partition = "month_key"
    partition_type = "integer"
    subfolders = ("crime_date",)
    file_order = ("postcode_district", "category", *POINT_COLUMNS)

    def __init__(self, spark: SparkSession, path: str, schema: StructType = CRIMES):
        super().__init__(spark, path, schema)

    def partition_value(self) -> Column:
        """Return the month of `crime_date` as YYYYMM."""
        return month_key(col("crime_date"))

    def read(self, since: date | None = None, until: date | None = None) -> DataFrame:
        """Read rows dated from `since` to `until` inclusive, pruning other months' partitions."""
        df = self.scan()
        crime_date = col("crime_date")
        month = col(self.partition)
        if since is not None:
            df = df.filter((month >= month_key(lit(since))) & (crime_date >= since))
        if until is not None:
            df = df.filter((month <= month_key(lit(until))) & (crime_date <= until))
        return df.drop(self.partition)


class PostcodeTable(PartitionedTable):
    """Postcode centroids by join key, partitioned by the key's first letter."""

    partition = "initial"
    file_order = ("postcode_key",)

    def __init__(
        self, spark: SparkSession, path: str, schema: StructType = POSTCODE_POINTS
    ):
        super().__init__(spark, path, schema)

    def partition_value(self) -> Column:
        """Return the initial of `postcode_key`."""
        return self.initial(col("postcode_key"))

    @staticmethod
    def initial(key: Column) -> Column:
        """Return the first character of `key` if it is A-Z, otherwise 'other'."""
        first_char = key.substr(1, 1)
        return when(first_char.between("A", "Z"), first_char).otherwise("other")


class Run(NamedTuple):
    """An audit log record of one attempt to load a month."""

    run_id: str
    target_month: str
    postcode_district: str
    started_at: datetime
    completed_at: datetime
    status: str
    records_found: int
    records_written: int
    error_message: str | None


class AuditLogMixin:
    """Audit logging for any table of runs that implements `read`, `append` and `is_new`."""

    def record(self, runs: Sequence[Run], skip_known: bool = False) -> None:
        """Append `runs`, optionally skipping run IDs that are already logged.

        Failures only log a warning: the load itself has finished and at worst will be rerun.
        """
        try:
            if skip_known and not self.is_new():
                existing_ids = {
                    row.run_id for row in self.entries(runs).select("run_id").collect()
                }
                runs = [run for run in runs if run.run_id not in existing_ids]
            if runs:
                self.append(literal_rows(self.spark, runs, SCRAPE_RUNS).coalesce(1))
        except Exception as error:
            log.warning("Could not write %d audit rows: %s", len(runs), error)

    def entries(self, runs: Sequence[Run]) -> DataFrame:
        """Return the stored rows that match `runs` by `run_id`."""
        return self.read().filter(col("run_id").isin([run.run_id for run in runs]))


class AuditLog(AuditLogMixin, Table):
    """An audit table that records every attempt to load a month."""

    def __init__(self, spark: SparkSession, path: str):
        super().__init__(spark, path, SCRAPE_RUNS)
