"""Materialised intermediate results that survive executor loss.

Results are stored as Parquet tables in the cluster's shared `spark.checkpoint.dir`. This truncates
lineage and gives Spark measured table sizes for broadcast join decisions.
"""

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

from streetledger.runtime import files
from streetledger.runtime.session import is_local

_run_folders: dict[tuple[str, str], str] = {}


def get_shared_folder(spark: SparkSession) -> str:
    """Return the checkpoint folder shared by all executors. It may be unset only in local mode."""
    sc = spark.sparkContext
    folder = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if folder:
        return folder
    if not is_local(spark):
        raise RuntimeError(
            "Set spark.checkpoint.dir to a folder that every executor can reach"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="streetledger-"))
    return sc.getCheckpointDir()


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path in this application's scratch folder, which is deleted on exit."""
    shared_folder = get_shared_folder(spark)
    key = (spark.sparkContext.applicationId, shared_folder)
    if key not in _run_folders:
        folder = f"{shared_folder.rstrip('/')}/streetledger-{uuid.uuid4().hex}"
        files.make_temporary_folder(spark, folder)
        _run_folders[key] = folder
    return f"{_run_folders[key]}/{prefix}-{uuid.uuid4().hex[:12]}"


def estimate_size_bytes(df: DataFrame) -> int:
    """Return the optimiser's size estimate: the input file size, scaled to the projected columns."""
    return df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()


def is_small(df: DataFrame) -> bool:
    """Return whether the estimated size of `df` is within the session's broadcast threshold."""
    return (
        estimate_size_bytes(df) <= df.sparkSession._jconf.autoBroadcastJoinThreshold()
    )


def materialise(df: DataFrame, spark: SparkSession | None = None) -> DataFrame:
    """Write `df` to scratch as Parquet and read it back with `spark` (by default, its own session)."""
    spark = spark or df.sparkSession
    path = new_scratch_path(spark, "table")
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def materialise_if_large(df: DataFrame) -> DataFrame:
    """Materialise `df` for reuse if it is large. Small results are cheaper to recompute."""
    return df if is_small(df) else materialise(df)
