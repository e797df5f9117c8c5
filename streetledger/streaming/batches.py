"""Micro-batch execution and tables with idempotent batch writes.

After a restart, Spark replays the unfinished batch with the same batch ID. Each batch therefore
writes to its own directory and depends only on its input and the output of earlier batches.
"""

import re
from collections.abc import Callable, Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from streetledger.operators.frames import literal_rows
from streetledger.runtime import files
from streetledger.runtime.session import configured

# State never expires, so store it on disk with RocksDB unless the session overrides this.
_STATE_DEFAULTS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}

# Interval, in batches, at which an IncrementalTable compacts its changes into one directory.
FOLD_EVERY = 16


def process_available(
    stream: DataFrame,
    state_dir: str,
    process_batch: Callable[[DataFrame, int], None],
    output_mode: str = "append",
) -> None:
    """Call `process_batch` with each micro-batch and its ID until no new data remains."""
    spark = stream.sparkSession
    state_conf = {
        key: spark.conf.get(key, None) or value
        for key, value in _STATE_DEFAULTS.items()
    }
    with configured(spark, state_conf):
        query = (
            stream.writeStream.outputMode(output_mode)
            .foreachBatch(process_batch)
            .option("checkpointLocation", f"{state_dir}/checkpoint")
            .trigger(availableNow=True)
            .start()
        )
    try:
        query.awaitTermination()
    finally:
        query.stop()


class BatchTable:
    """A Parquet table with one directory per batch. Readers see only committed batches."""

    def __init__(self, spark: SparkSession, path: str, columns: str):
        self.spark = spark
        self.path = path
        self.schema = StructType.fromDDL(columns)

    def write(self, df: DataFrame, batch_id: int) -> None:
        """Write one batch, overwriting any previous attempt."""
        writer = df.select(self.schema.fieldNames()).write.mode("overwrite")
        writer.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", "true")
        writer.parquet(self._folder(batch_id))

    def last_batch(self) -> int:
        """Return the ID of the last committed batch, or -1 if there is none."""
        markers = files.glob_paths(self.spark, f"{self._folder('*')}/_SUCCESS")
        return max(
            (int(re.search(r"(\d+)/_SUCCESS$", marker)[1]) for marker in markers),
            default=-1,
        )

    def read_batches(self, batch_ids: Iterable[int]) -> DataFrame:
        """Read the given batches, ignoring negative IDs."""
        paths = [self._folder(batch_id) for batch_id in batch_ids if batch_id >= 0]
        if not paths:
            return literal_rows(self.spark, [], self.schema)
        return self.spark.read.schema(self.schema).parquet(*paths)

    def read(self) -> DataFrame:
        """Read all committed batches."""
        return self.read_batches(range(self.last_batch() + 1))

    def _folder(self, batch_id: int | str) -> str:
        return f"{self.path}/batch={batch_id}"


class IncrementalTable(BatchTable):
    """A merge-on-read table with one row per key, whose update cost scales with the batch size.

    Each batch writes only the keys it changed, and `combine` merges each key's rows on read.
    Periodic compaction writes the full table instead, after which earlier batches are not read.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        columns: str,
        combine: Callable[[DataFrame], DataFrame],
    ):
        super().__init__(spark, path, columns)
        self._combine = combine

    def update(self, changes: DataFrame, batch_id: int) -> None:
        """Merge one batch of `changes`, which must have one row per key, into the table."""
        if batch_id and batch_id % FOLD_EVERY == 0:
            existing = self.read_batches(range(batch_id - FOLD_EVERY, batch_id))
            changes = self._combine(existing.unionByName(changes))
        self.write(changes, batch_id)

    def read(self) -> DataFrame:
        """Return the current row for each key."""
        last_id = self.last_batch()
        batch_ids = range(last_id - last_id % FOLD_EVERY, last_id + 1)
        df = self.read_batches(batch_ids)
        return df if len(batch_ids) == 1 else self._combine(df)
