"""Source lineage and record identity expressions for the crimes table."""

from pyspark.sql import Column
from pyspark.sql.functions import col, concat, lit, substr, when

from streetledger.defaults import BULK_SOURCE_PREFIX
from streetledger.functions.text import has_content


def bulk_source(file_month: Column) -> Column:
    """Build the `source_endpoint` value for rows loaded from a month's street files."""
    return concat(lit(BULK_SOURCE_PREFIX), file_month)


def bulk_month() -> Column:
    """Extract the source file month from `source_endpoint`, or null for feed rows."""
    source = col("source_endpoint")
    month = substr(source, lit(len(BULK_SOURCE_PREFIX) + 1))
    return when(source.startswith(BULK_SOURCE_PREFIX), month)


def has_persistent_id() -> Column:
    """Check that a row has a non-blank `persistent_id`, the key used to match its versions."""
    return has_content(col("persistent_id"))
