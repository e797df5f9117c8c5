"""Street file readers for bulk downloads: extracted lines, ZIP bytes in a table, or ZIP files.

A *download* is all archives with the same `downloaded_at`. Each download repeats earlier months, so
a load first selects a *snapshot*, one download's version of a month, and reads only those files.
"""

from abc import ABC, abstractmethod
from collections import defaultdict
from collections.abc import Callable, Iterable, Sequence
from functools import cached_property
from typing import NamedTuple, Protocol

from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    desc,
    lit,
    posexplode,
    timestamp_micros,
    unix_micros,
    when,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from streetledger.defaults import STREET_FILE_SUFFIX
from streetledger.functions.text import has_content
from streetledger.operators.frames import (
    shuffle_partitions,
    repartition_for_parsing,
    union_all,
)
from streetledger.runtime.reporting import report_problems
from streetledger.runtime.scratch import materialise, materialise_if_large
from streetledger.sources import unzip
from streetledger.sources.street_files import extract_file_month

cloudpickle.register_pickle_by_value(unzip)

_CHUNK_SCHEMA = "entry_path string, first_line long, lines array<string>"


class MonthSnapshot(NamedTuple):
    """One download's version of a file month. `downloaded_at` is in Unix epoch microseconds."""

    month: str
    downloaded_at: int


class Archives(Protocol):
    """The source interface for bulk loads."""

    def editions(
        self, num_months: int, target_month: str | None = None
    ) -> list[MonthSnapshot]:
        """Return the latest readable snapshots of the last `num_months` or just `target_month`."""

    def data_lines(self, snapshots: Sequence[MonthSnapshot]) -> DataFrame:
        """Return `source_month` and `line_text` for `snapshots`, excluding headers and blanks."""


def _get_latest_snapshots(
    files_df: DataFrame, num_months: int, target_month: str | None
) -> list[MonthSnapshot]:
    """Return the latest snapshot of each of the last `num_months` file months, in month order."""
    if num_months < 0:
        raise ValueError(f"The number of months cannot be negative: {num_months}")
    if target_month is not None:
        files_df = files_df.where(col("source_month") == target_month)
    latest_df = files_df.groupBy("source_month").agg(
        unix_micros(F.max("downloaded_at"))
    )
    return sorted(
        MonthSnapshot(*row)
        for row in latest_df.orderBy(desc("source_month")).take(num_months)
    )


def is_in_snapshots(snapshots: Sequence[MonthSnapshot]) -> Column:
    """Build a predicate for rows in `snapshots`. Pushdown lets the scan skip whole downloads."""
    months_by_download = defaultdict(list)
    for snapshot in snapshots:
        months_by_download[snapshot.downloaded_at].append(snapshot.month)
    condition = lit(False)
    for timestamp, months in months_by_download.items():
        condition |= _is_downloaded_at([timestamp]) & col("source_month").isin(months)
    return condition


def _is_downloaded_at(timestamps: Iterable[int]) -> Column:
    return col("downloaded_at").isin(
        [timestamp_micros(lit(timestamp)) for timestamp in timestamps]
    )


def _flat_map_rows(
    df: DataFrame, func: Callable[..., Iterable[tuple]], schema_ddl: str
) -> DataFrame:
    schema = StructType.fromDDL(schema_ddl)
    return df.mapInArrow(
        unzip.make_arrow_flat_map(func, to_arrow_schema(schema)), schema
    )


def with_file_month(entries_df: DataFrame, suffix: str) -> DataFrame:
    """Filter to rows whose `entry_path` is a street file and add `source_month`."""
    path = col("entry_path")
    return entries_df.where(path.endswith(suffix)).withColumn(
        "source_month", extract_file_month(path, suffix)
    )


def _explode_lines(chunks_df: DataFrame, suffix: str) -> DataFrame:
    return (
        with_file_month(chunks_df, suffix)
        .select("*", posexplode("lines").alias("position", "line_text"))
        .withColumn("line_no", col("first_line") + col("position"))
        .drop("first_line", "position", "lines")
    )


class UnpackedArchives:
    """Archives stored as one row per physical line, as in the `archive_lines` table."""

    def __init__(self, lines_df: DataFrame, suffix: str = STREET_FILE_SUFFIX):
        self._lines = with_file_month(lines_df, suffix)
        self._suffix = suffix

    @cached_property
    def files(self) -> DataFrame:
        """One row per street file. `header_no` is the number of its first non-blank line."""
        header_no = F.min(when(has_content(col("line_text")), col("line_no")))
        by_file = self._lines.groupBy("archive_id", "entry_path", "downloaded_at")
        return materialise_if_large(
            with_file_month(by_file.agg(header_no.alias("header_no")), self._suffix)
        )

    def editions(
        self, num_months: int, target_month: str | None = None
    ) -> list[MonthSnapshot]:
        """Return the latest snapshots of the last `num_months` or just `target_month`."""
        return _get_latest_snapshots(self.files, num_months, target_month)

    def data_lines(self, snapshots: Sequence[MonthSnapshot] | None = None) -> DataFrame:
        """Return the lines of `snapshots` (all by default), excluding headers and blank lines."""
        lines_df, files_df = self._lines, self.files
        if snapshots is not None:
            is_selected = is_in_snapshots(snapshots)
            lines_df = lines_df.where(is_selected)
            files_df = files_df.where(is_selected)
        # The join key is unique per line, so a large file cannot cause skew in a shuffle.
        join_keys = ["archive_id", "entry_path", "line_no"]
        headers_df = files_df.withColumnRenamed("header_no", "line_no").select(
            join_keys
        )
        non_blank_df = repartition_for_parsing(
            lines_df.where(has_content(col("line_text"))), *join_keys
        )
        return non_blank_df.join(headers_df, join_keys, "left_anti")


class _ZippedArchives(ABC):
    """Base class for archives selected by their ZIP directory and decompressed on demand.

    Corrupt entries are only detected on decompression. The whole archive is then reported and
    skipped, and snapshots are reselected. Lines are materialised to avoid decompressing twice.
    """

    # The column that uniquely identifies an archive.
    key: str

    def __init__(self, listing_df: DataFrame, suffix: str):
        """Index the street files in `listing_df`.

        Each row has an archive's `time` and `entries`, which is null if it has no ZIP directory.
        """
        listing_df = materialise(listing_df)
        self._report(listing_df.where(col("entries").isNull()))
        indexed_entries = posexplode("entries").alias("no", "entry_path")
        entries_df = listing_df.select(self.key, "time", indexed_entries)
        self._files = _with_downloaded_at(with_file_month(entries_df, suffix))
        self._suffix = suffix
        self._pieces: list[DataFrame] = []
        self._inflated: set[MonthSnapshot] = set()

    @abstractmethod
    def _inflate(self, snapshots: Sequence[MonthSnapshot]) -> DataFrame:
        """Decompress `snapshots` into line chunks. A null `entry_path` marks a corrupt archive."""

    def editions(
        self, num_months: int, target_month: str | None = None
    ) -> list[MonthSnapshot]:
        """Return the latest readable snapshots of the last `num_months` or just `target_month`."""
        while True:
            selected = _get_latest_snapshots(self._files, num_months, target_month)
            if not (
                pending := [
                    snapshot for snapshot in selected if snapshot not in self._inflated
                ]
            ):
                return selected
            self._inflated.update(pending)
            self._pieces.append(materialise(self._inflate(pending)))
            corrupt_df = self._damaged(self._pieces[-1])
            if not self._report(corrupt_df):
                return selected
            self._files = self._files.join(corrupt_df, self.key, "left_anti")
            self._pieces = [
                chunks_df.join(corrupt_df, self.key, "left_anti")
                for chunks_df in self._pieces
            ]

    def data_lines(self, snapshots: Sequence[MonthSnapshot]) -> DataFrame:
        """Return the lines of `snapshots`, excluding headers and blank lines.

        The snapshots must come from an earlier call to `editions`.
        """
        chunks_df = _with_downloaded_at(union_all(self._pieces or [self._inflate([])]))
        selected_df = with_file_month(chunks_df, self._suffix).where(
            is_in_snapshots(snapshots)
        )
        return self._lines(selected_df).where(col("line_no") > 0)

    def _lines(self, chunks_df: DataFrame) -> DataFrame:
        """Repartition the chunks and explode them into lines.

        An entry must be decompressed by a single task, but can be parsed in parallel.
        """
        num_partitions = shuffle_partitions(chunks_df.sparkSession)
        repartitioned_df = chunks_df.repartition(
            num_partitions, self.key, "entry_path", "first_line"
        )
        return _explode_lines(repartitioned_df, self._suffix)

    def _damaged(self, chunks_df: DataFrame) -> DataFrame:
        return chunks_df.where(col("entry_path").isNull()).select(self.key).distinct()

    def _report(self, unreadable_df: DataFrame) -> bool:
        return bool(
            report_problems(unreadable_df, "Archives", lit("unreadable"), self.key)
        )


class PackedArchives(_ZippedArchives):
    """Archives stored as one row of ZIP bytes each, as in the `archive_zips` table.

    An archive that cannot be read in full yields no lines.
    """

    key = "zip_id"

    def __init__(self, zips: DataFrame, suffix: str = STREET_FILE_SUFFIX):
        def list_entries(
            zip_id: int, timestamp: int, content: bytes | None
        ) -> Iterable[tuple]:
            names = unzip.list_entry_names(content)
            yield zip_id, timestamp, names and [
                name for name in names if name.endswith(suffix)
            ]

        self._zips = zips
        schema_ddl = "zip_id long, time long, entries array<string>"
        super().__init__(
            _flat_map_rows(self._contents(zips), list_entries, schema_ddl), suffix
        )

    def all_lines(self) -> DataFrame:
        """Return the non-blank lines of every street file, numbered from 0 within each file."""
        suffix = self._suffix
        chunks_df = materialise(
            self._wanted(self._zips, lambda path, timestamp: path.endswith(suffix))
        )
        self._report(self._damaged(chunks_df))
        return self._lines(
            chunks_df.join(self._damaged(chunks_df), self.key, "left_anti")
        )

    def _inflate(self, snapshots: Sequence[MonthSnapshot]) -> DataFrame:
        file_keys = {
            (snapshot.month + self._suffix, snapshot.downloaded_at)
            for snapshot in snapshots
        }
        zips = self._zips.where(
            _is_downloaded_at({snapshot.downloaded_at for snapshot in snapshots})
        )
        return self._wanted(
            zips,
            lambda path, timestamp: (path.rpartition("/")[2], timestamp) in file_keys,
        )

    def _wanted(
        self, zips: DataFrame, entry_filter: Callable[[str, int], bool]
    ) -> DataFrame:
        def extract_chunks(
            zip_id: int, timestamp: int, content: bytes | None
        ) -> Iterable[tuple]:
            if any(
                entry_filter(path, timestamp)
                for path in unzip.list_entry_names(content) or ()
            ):
                for chunk in unzip.iter_selected_chunks(
                    content, lambda path: entry_filter(path, timestamp)
                ):
                    yield zip_id, timestamp, *chunk

        contents_df = self._contents(repartition_for_parsing(zips, "zip_id"))
        return _flat_map_rows(
            contents_df, extract_chunks, f"zip_id long, time long, {_CHUNK_SCHEMA}"
        )

    @staticmethod
    def _contents(zips: DataFrame) -> DataFrame:
        return zips.select(
            "zip_id", unix_micros("downloaded_at").alias("time"), "zip_bytes"
        )


class StoredArchives(_ZippedArchives):
    """ZIP files of any size on shared storage. A file's modification time is its download time.

    Entries are distributed across tasks and each task reads only its own, so files for other months
    and regions are never decompressed. An archive is skipped if a required file is corrupt.
    """

    key = "address"

    def __init__(
        self,
        spark: SparkSession,
        paths: Sequence[str],
        suffix: str = STREET_FILE_SUFFIX,
    ):
        def list_entries(uri: str, timestamp: int) -> Iterable[tuple]:
            try:
                with unzip.open_stored(uri) as archive:
                    return [(uri, timestamp, archive.namelist())]
            except unzip.CORRUPT_ZIP_ERRORS:
                return [(uri, timestamp, None)]

        zips = spark.read.format("binaryFile").load(list(paths))
        metadata_df = zips.select(
            "_metadata.file_path", unix_micros("modificationTime")
        )
        schema_ddl = "address string, time long, entries array<string>"
        super().__init__(_flat_map_rows(metadata_df, list_entries, schema_ddl), suffix)

    def _inflate(self, snapshots: Sequence[MonthSnapshot]) -> DataFrame:
        def extract_chunks(
            uri: str, timestamp: int, entry_index: int
        ) -> Iterable[tuple]:
            try:
                with unzip.open_stored(uri) as archive:
                    entry = archive.infolist()[entry_index]
                    for chunk in unzip.iter_line_chunks(archive, entry):
                        yield uri, timestamp, entry.filename, *chunk
            except unzip.CORRUPT_ZIP_ERRORS:
                yield uri, timestamp, None, None, None

        entries_df = self._files.where(is_in_snapshots(snapshots)).select(
            "address", "time", "no"
        )
        repartitioned_df = entries_df.repartition(
            shuffle_partitions(entries_df.sparkSession), "address", "no"
        )
        return _flat_map_rows(
            repartitioned_df,
            extract_chunks,
            f"address string, time long, {_CHUNK_SCHEMA}",
        )


def _with_downloaded_at(df: DataFrame) -> DataFrame:
    return df.withColumn("downloaded_at", timestamp_micros("time"))
