"""Parse CSV exports from another installation, stored as one row of text per file."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    get,
    left,
    length,
    lit,
    octet_length,
    posexplode,
    replace,
    size,
    transform,
    when,
)
from pyspark.sql.types import DateType, DoubleType, LongType, TimestampType

from streetledger.functions.dates import iso_date, iso_instant
from streetledger.functions.numbers import finite_decimal, whole_number
from streetledger.functions.text import empty_to_null, split_unquoted
from streetledger.operators.frames import (
    shuffle_partitions,
    repartition_for_parsing,
    with_computed,
)
from streetledger.schemas import CRIME_COLUMNS, CRIMES

# Records from files above this size are repartitioned across tasks before validation.
LARGE_FILE_BYTES = 1 << 18

# Use strict parsers: Spark's casts also accept padding, 'NaN' and many other date formats.
_PARSERS_BY_TYPE = {
    LongType(): whole_number,
    DoubleType(): finite_decimal,
    DateType(): iso_date,
    TimestampType(): iso_instant,
}


def _unquote(field: Column) -> Column:
    unescaped = replace(field.substr(lit(2), length(field) - 2), lit('""'), lit('"'))
    return when(field.startswith('"') & field.endswith('"'), unescaped).otherwise(field)


def _split_records(files_df: DataFrame) -> DataFrame:
    """Split each file on unquoted line endings, returning one row per `record`."""
    line, text = col("line"), col("csv_text")
    is_large = octet_length(text) > LARGE_FILE_BYTES

    def split_lines(df: DataFrame) -> DataFrame:
        return df.select(
            "file_id", posexplode(split_unquoted(text, "\n")).alias("no", "line")
        )

    num_partitions = shuffle_partitions(files_df.sparkSession)
    large_file_lines_df = split_lines(files_df.filter(is_large)).repartition(
        num_partitions, "file_id", "no"
    )
    lines_df = split_lines(
        repartition_for_parsing(files_df.filter(~is_large), "file_id")
    ).unionByName(large_file_lines_df)
    record = when(line.endswith("\r"), left(line, length(line) - 1)).otherwise(line)
    return lines_df.filter(~line.isin("", "\r")).select(
        "file_id", record.alias("record")
    )


def validate_records(files_df: DataFrame) -> DataFrame:
    """Parse and validate records, returning `file_id` and the typed crime columns.

    Empty fields become null, and header rows are skipped wherever they appear. Invalid records
    also have a `reject_reason` and their raw `record` text.
    """
    fields = transform(split_unquoted(col("record"), ","), _unquote)
    raw_fields = {
        name: get("fields", position) for position, name in enumerate(CRIME_COLUMNS)
    }
    records_df = with_computed(_split_records(files_df), fields=fields).filter(
        raw_fields["persistent_id"] != "persistent_id"
    )
    typed_df = with_computed(
        records_df,
        **{
            f.name: _PARSERS_BY_TYPE.get(f.dataType, empty_to_null)(raw_fields[f.name])
            for f in CRIMES
        },
    )

    quote_count = octet_length("record") - octet_length(replace("record", lit('"')))
    reject_reason = (
        when(quote_count % 2 == 1, "open_quote")
        .when(size("fields") != len(CRIME_COLUMNS), "wrong_field_count")
        .when(raw_fields["scraped_at"] == "", "no_scraped_at")
    )
    for name in (field.name for field in CRIMES if field.dataType in _PARSERS_BY_TYPE):
        reject_reason = reject_reason.when(
            col(name).isNull() & (raw_fields[name] != ""), f"bad_{name}"
        )
    rejected_text = when(col("reject_reason").isNotNull(), col("record")).alias(
        "record"
    )
    validated_df = typed_df.withColumn("reject_reason", reject_reason)
    return validated_df.select(
        "file_id", *CRIME_COLUMNS, "reject_reason", rejected_text
    )
