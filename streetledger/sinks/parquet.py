"""Plain Parquet tables with explicit schemas. Concurrent writes to a table are not supported."""

from collections.abc import Iterable, Sequence
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import Column, DataFrame, DataFrameWriter, Observation, SparkSession
from pyspark.sql.functions import col, collect_set, concat, concat_ws, lit
from pyspark.sql.types import ArrayType, StringType, StructType

from streetledger.operators.frames import rebalance_for_write, literal_rows
from streetledger.runtime import files
from streetledger.schemas import conform_to_schema, extend_schema

# Table readers ignore directories whose names start with an underscore.
_STAGING_DATA_PATH = "_pending/rows"
_STAGING_MANIFEST_PATH = "_pending/note"
_MANIFEST_SCHEMA = StructType().add("partitions", ArrayType(StringType()))


def publish(df: DataFrame, path: str, file_format: str = "parquet") -> DataFrame:
    """Overwrite `path` with a derived dataset and read it back."""
    df.write.mode("overwrite").format(file_format).save(path)
    return df.sparkSession.read.schema(df.schema).format(file_format).load(path)


class Table:
    """An appendable Parquet table. Nulls in required columns fail the write."""

    def __init__(self, spark: SparkSession, path: str, schema: StructType):
        self.spark = spark
        self.path = files.make_folder(spark, path)
        self.schema = schema
        self.sql_name: str | None = None

    def read(self) -> DataFrame:
        """Read the current contents of the table."""
        return self.spark.read.schema(self.schema).parquet(self.path)

    def is_new(self) -> bool:
        """Return True if nothing has been written yet."""
        return not files.glob_exists(self.spark, f"{self.path}/[!_.]*")

    def append(self, df: DataFrame) -> None:
        """Append `df`. The write is committed only if every task succeeds."""
        self._save(conform_to_schema(df, self.schema).write.mode("append"))

    def fill_once(self, df: DataFrame) -> None:
        """Seed a new table with `df`. Do nothing if it has already been written to."""
        if self.is_new():
            self.append(df)

    def _save(self, writer: DataFrameWriter) -> None:
        writer.parquet(self.path)
        self._refresh()

    def _refresh(self) -> None:
        if self.sql_name:
            self.spark.catalog.refreshTable(self.sql_name)


class PartitionedTable(Table):
    """A table partitioned by an expression, with rows sorted within each file.

    `subfolders` lists the table columns to subpartition by, so plain filters on them get partition
    pruning. Replacements use Spark's dynamic partition overwrite: new files are staged and
    committed only once every task has succeeded, so a failed write leaves the data unchanged.
    """

    partition: str
    partition_type = "string"
    subfolders: Sequence[str] = ()
    file_order: Sequence[str]

    def partition_value(self) -> Column:
        """Return the partition expression. Its values must be safe as directory names."""
        raise NotImplementedError

    @property
    def folder_columns(self) -> list[str]:
        """All partition columns, outermost first."""
        return [self.partition, *self.subfolders]

    @property
    def stored_schema(self) -> StructType:
        """The table schema plus the derived partition column."""
        return extend_schema(self.schema, **{self.partition: self.partition_type})

    def read(self) -> DataFrame:
        """Read the table without the derived partition column."""
        return self.scan().drop(self.partition)

    def scan(self) -> DataFrame:
        """Read the table with the derived partition column. Filters on it prune partitions."""
        schema = self.stored_schema
        return (
            self.spark.read.schema(schema)
            .parquet(self.path)
            .select(schema.fieldNames())
        )

    def with_partition(self, df: DataFrame) -> DataFrame:
        """Conform `df` to the table schema and add the partition column, matching `scan`."""
        return conform_to_schema(df, self.schema).withColumn(
            self.partition, self.partition_value()
        )

    def append(self, df: DataFrame) -> None:
        """Append `df`. The write is committed only if every task succeeds."""
        self._save(self._writer(self._balanced(df)).mode("append"))

    def replace(self, df: DataFrame, partitions: Iterable[str] = ()) -> None:
        """Overwrite the partitions present in `df` and truncate any others in `partitions`.

        An interrupted commit leaves them incomplete, so `df` must be reproducible.
        """
        observation = Observation()
        segments = [concat(lit(f"{name}="), col(name)) for name in self.folder_columns]
        dirs_metric = collect_set(concat_ws("/", *segments)).alias("folders")
        writer = self._writer(
            self._balanced(df).observe(observation, dirs_metric)
        ).mode("overwrite")
        writer.option("partitionOverwriteMode", "dynamic").parquet(self.path)

        written_dirs = set(observation.get["folders"])
        replaced = {*partitions, *map(_parse_partition_value, written_dirs)}
        stale_dirs = {
            folder for name in replaced for folder in self._filled_folders(name)
        } - written_dirs
        with ThreadPoolExecutor() as pool:
            list(pool.map(self._empty, stale_dirs))
        self._refresh()

    def rewrite(self, df: DataFrame, partitions: Iterable[str]) -> None:
        """Overwrite partitions like `replace`, when `df` derives from this table and has no backup.

        The data is staged first, along with a manifest of the target partitions. If the commit is
        then interrupted, `recover` completes it.
        """
        self.with_partition(df).write.mode("overwrite").parquet(
            f"{self.path}/{_STAGING_DATA_PATH}"
        )
        manifest_df = literal_rows(self.spark, [[list(partitions)]], _MANIFEST_SCHEMA)
        manifest_df.write.mode("overwrite").parquet(
            f"{self.path}/{_STAGING_MANIFEST_PATH}"
        )
        self.recover()

    def recover(self) -> None:
        """Complete any pending `rewrite`. Writers call this before reading the table."""
        manifest_path = f"{self.path}/{_STAGING_MANIFEST_PATH}"
        if files.glob_exists(self.spark, f"{manifest_path}/*.parquet"):
            staged_df = self.spark.read.schema(self.schema).parquet(
                f"{self.path}/{_STAGING_DATA_PATH}"
            )
            self.replace(
                staged_df,
                self.spark.read.schema(_MANIFEST_SCHEMA)
                .parquet(manifest_path)
                .first()
                .partitions,
            )
            self._empty(_STAGING_MANIFEST_PATH)
            self._empty(_STAGING_DATA_PATH)

    def replace_all(self, df: DataFrame) -> None:
        """Overwrite the whole table with `df`, which may be derived from the table itself."""
        if self.is_new():
            self.append(df)
        else:
            self.rewrite(
                df, set(map(_parse_partition_value, self._filled_folders("*")))
            )

    def _filled_folders(self, partition: str) -> set[str]:
        """List a partition's leaf directories with Parquet files, relative to the table root."""
        levels = [
            f"{self.partition}={partition}",
            *(f"{name}=*" for name in self.subfolders),
        ]
        file_paths = files.glob_paths(
            self.spark, "/".join([self.path, *levels, "*.parquet"])
        )
        return {"/".join(path.split("/")[-1 - len(levels) : -1]) for path in file_paths}

    def _empty(self, folder: str) -> None:
        """Clear a directory with an empty overwrite, partitioned so that it adds no data file."""
        empty_df = self.spark.range(0, 0, 1, 1).withColumn("part", col("id"))
        writer = empty_df.write.mode("overwrite").option(
            "partitionOverwriteMode", "static"
        )
        writer.partitionBy("part").parquet(f"{self.path}/{folder}")

    def _balanced(self, df: DataFrame) -> DataFrame:
        return rebalance_for_write(self.with_partition(df), *self.folder_columns)

    def _writer(self, balanced_df: DataFrame) -> DataFrameWriter:
        sorted_df = balanced_df.sortWithinPartitions(
            *self.folder_columns, *self.file_order
        )
        return sorted_df.write.partitionBy(*self.folder_columns)


def _parse_partition_value(folder: str) -> str:
    return folder.partition("/")[0].partition("=")[2]
