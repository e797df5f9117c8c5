"""Jobs that expose the individual steps of a bulk load, for planning and tracing dropped lines."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, size

from streetledger.defaults import BACKFILL_MONTHS, SEARCH_RADIUS_M, STREET_FILE_SUFFIX
from streetledger.jobs.common import SNAPSHOT_DATE, resolve_output_dir
from streetledger.operators.frames import with_computed
from streetledger.plans import downloads, surroundings
from streetledger.sinks.parquet import publish
from streetledger.sources import street_files
from streetledger.sources.archives import PackedArchives, UnpackedArchives
from streetledger.sources.tables import read_table

LINE_KEY_COLUMNS = ("archive_id", "entry_path", "line_no")


def zip_entry_lines(
    spark: SparkSession, data_dir: str, *, suffix: str = STREET_FILE_SUFFIX
) -> DataFrame:
    """Extract the lines of all street files in the ZIP archives, each with its source month."""
    lines = PackedArchives(
        read_table(spark, data_dir, "archive_zips"), suffix
    ).all_lines()
    return lines.select("zip_id", "entry_path", "source_month", "line_no", "line_text")


def archive_month_selection(
    spark: SparkSession, data_dir: str, *, months: int = BACKFILL_MONTHS
) -> DataFrame:
    """List available source months with their downloads, marking those selected for backfill."""
    return downloads.list_available_months(
        _read_unpacked_archives(spark, data_dir), months
    )


def street_csv_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse every data line into cleaned fields, including invalid lines."""
    fields = street_files.line_fields(col("line_text"))
    lines = with_computed(
        _read_unpacked_archives(spark, data_dir).data_lines(), fields=fields
    )
    return lines.select(
        *LINE_KEY_COLUMNS, size("fields").alias("field_count"), "fields"
    )


def street_csv_rejects(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Quarantine the lines that fail validation, each with its reject reason."""
    validated_lines = street_files.validate_lines(
        _read_unpacked_archives(spark, data_dir).data_lines()
    )
    rejects = validated_lines.filter(~street_files.is_valid_line()).select(
        *LINE_KEY_COLUMNS, "reject_reason", "line_text"
    )
    return publish(rejects, f"{resolve_output_dir(spark, output_dir)}/rejected_lines")


def street_csv_normalise(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert every valid line to an incident record, preserving its lineage columns."""
    validated_lines = street_files.validate_lines(
        _read_unpacked_archives(spark, data_dir).data_lines()
    )
    crimes = street_files.extract_valid_crimes(validated_lines)
    return crimes.select(
        *LINE_KEY_COLUMNS, "source_month", *street_files.FILLED_COLUMNS
    )


def month_load_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the lines a load would accept and reject per download and source month."""
    return downloads.dry_run(_read_unpacked_archives(spark, data_dir))


def archive_revision_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Diff the latest published snapshots of each month to decide which months need a reload."""
    return downloads.diff_latest_snapshots(_read_unpacked_archives(spark, data_dir))


def archive_to_postcode_counts(
    spark: SparkSession,
    data_dir: str,
    *,
    radius_m: float = SEARCH_RADIUS_M,
    as_of: date = SNAPSHOT_DATE,
) -> DataFrame:
    """Compute every postcode's crime total and top category directly from raw street files."""
    crimes = downloads.read_backfill_crimes(_read_unpacked_archives(spark, data_dir))
    postcodes = read_table(spark, data_dir, "postcodes")
    return surroundings.find_top_categories(crimes, postcodes, radius_m, as_of)


def _read_unpacked_archives(spark: SparkSession, data_dir: str) -> UnpackedArchives:
    return UnpackedArchives(read_table(spark, data_dir, "archive_lines"))
