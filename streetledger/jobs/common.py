"""Snapshot dates and output location helpers shared by the jobs."""

import uuid
from datetime import date

from pyspark.sql import SparkSession

from streetledger.runtime.scratch import new_scratch_path

# Lookback windows default to a fixed reference date so that reruns are reproducible.
SNAPSHOT_DATE = date(2024, 6, 15)
LAST_FULL_MONTH = date(2024, 5, 1)


def resolve_output_dir(spark: SparkSession, output_dir: str | None) -> str:
    """Return `output_dir`, or a new scratch directory for a trial run."""
    return output_dir or new_scratch_path(spark, "trial")


def resolve_database_name(database: str, output_dir: str | None) -> str:
    """Return `database`, or a unique name for a trial run, whose tables are in scratch storage."""
    return database if output_dir else f"{database}_trial_{uuid.uuid4().hex[:12]}"
