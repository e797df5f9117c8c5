"""Streaming ingestion of street files, independent of arrival order and batch boundaries."""

import uuid
from datetime import UTC, datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    array_distinct,
    col,
    collect_set,
    count_if,
    flatten,
    lit,
    struct,
    unix_micros,
)

from streetledger.defaults import STREET_FILE_SUFFIX
from streetledger.functions.text import has_content
from streetledger.operators.frames import repartition_for_parsing
from streetledger.operators.ranking import max_row_per_key
from streetledger.operators.skew import skew_join
from streetledger.plans.loading import finished_run
from streetledger.schemas import with_storage_defaults
from streetledger.sinks.warehouse import Warehouse
from streetledger.sources.archives import (
    MonthSnapshot,
    is_in_snapshots,
    with_file_month,
)
from streetledger.sources.street_files import (
    validate_lines,
    is_valid_line,
    extract_valid_crimes,
    report_line_counts,
)
from streetledger.streaming.batches import (
    BatchTable,
    IncrementalTable,
    process_available,
)

_FILE_KEY = ("source_month", "downloaded_at", "archive_id", "entry_path")
_FILE_COLUMNS = (
    "source_month string, downloaded_at timestamp, archive_id bigint, entry_path string"
)
_INDEX_ENTRY_SCHEMA = f"""
    {_FILE_COLUMNS}, head struct<line_no: bigint, sound: boolean>, sound bigint, batch_no bigint
"""
_VALIDATED_LINE_SCHEMA = f"""
    {_FILE_COLUMNS}, line_no bigint, reject_reason string, crime_month string, category_name string,
    street_name string, latitude double, longitude double, outcome_category string
"""


def ingest_archive_stream(
    lines: DataFrame,
    warehouse: Warehouse,
    state_dir: str,
    suffix: str = STREET_FILE_SUFFIX,
) -> None:
    """Load each source month from the latest download that has a valid line for it.

    Files from the same download are combined, a newer download replaces an older one, and a
    late-arriving older download is ignored. Validated lines are staged per batch, with an index of
    each batch's files. Months are always rebuilt from staging, so a partially completed batch is
    safe to retry. Headers are identified only during the rebuild, so a file can span batches.
    """
    staging = BatchTable(warehouse.spark, f"{state_dir}/lines", _VALIDATED_LINE_SCHEMA)
    index = IncrementalTable(
        warehouse.spark,
        f"{state_dir}/files",
        _INDEX_ENTRY_SCHEMA,
        _drop_superseded_snapshots,
    )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        started_at = datetime.now(UTC)
        non_blank = with_file_month(batch_df, suffix).filter(
            has_content(col("line_text"))
        )
        staging.write(
            validate_lines(repartition_for_parsing(non_blank, *_FILE_KEY, "line_no")),
            batch_id,
        )
        validated = staging.read_batches([batch_id])
        index_entries = validated.groupBy(*_FILE_KEY).agg(
            F.min(struct("line_no", is_valid_line().alias("sound"))).alias("head"),
            count_if(is_valid_line()).alias("sound"),
            lit(batch_id).cast("long").alias("batch_no"),
        )
        index.update(index_entries, batch_id)
        files = _aggregate_file_index(index.read())
        report_line_counts(_drop_headers(validated, files))

        changed_months = (
            _get_latest_snapshots(files)
            .filter(array_contains("batches", batch_id))
            .collect()
        )
        if not changed_months:
            return
        staged_lines = staging.read_batches(
            {staged_id for month in changed_months for staged_id in month.batches}
        )
        latest_lines = staged_lines.filter(
            is_in_snapshots(
                [MonthSnapshot(m.source_month, m.time) for m in changed_months]
            )
        )
        crimes = extract_valid_crimes(_drop_headers(latest_lines, files), started_at)
        warehouse.crimes.replace(with_storage_defaults(crimes))

        # Run IDs are deterministic per batch and month, so a retry is not logged twice.
        runs = [
            finished_run(m.source_month, started_at, m.kept)._replace(
                run_id=str(
                    uuid.uuid5(
                        uuid.NAMESPACE_URL, f"{state_dir}/{batch_id}/{m.source_month}"
                    )
                )
            )
            for m in changed_months
        ]
        warehouse.audit.record(runs, skip_known=True)

    process_available(
        lines.filter(col("entry_path").endswith(suffix)), state_dir, process_batch
    )


def _aggregate_file_index(index: DataFrame) -> DataFrame:
    """Return each file's header `line_no`, valid data line count (`kept`) and `batches`."""
    header = F.min("head")
    return index.groupBy(*_FILE_KEY).agg(
        header["line_no"].alias("line_no"),
        (F.sum("sound") - header["sound"].cast("int")).alias("kept"),
        collect_set("batch_no").alias("batches"),
    )


def _drop_headers(lines: DataFrame, files: DataFrame) -> DataFrame:
    join_keys = ["archive_id", "entry_path", "line_no"]
    return lines.join(files.select(join_keys), join_keys, "left_anti")


def _get_latest_snapshots(files: DataFrame) -> DataFrame:
    """Return `time`, `kept` and `batches` for each month's latest snapshot with a valid line."""
    snapshots = files.groupBy(
        "source_month", unix_micros("downloaded_at").alias("time")
    ).agg(
        F.sum("kept").alias("kept"),
        array_distinct(flatten(collect_set("batches"))).alias("batches"),
    )
    return max_row_per_key(snapshots.filter("kept > 0"), ["source_month"], ["time"])


def _drop_superseded_snapshots(index: DataFrame) -> DataFrame:
    """Drop index entries for superseded snapshots, which can never become the latest again."""
    latest = _get_latest_snapshots(_aggregate_file_index(index)).select(
        "source_month", "time"
    )
    is_superseded = unix_micros("downloaded_at") < col("time")
    return skew_join(index, latest, ["source_month"], "left_anti", is_superseded)
