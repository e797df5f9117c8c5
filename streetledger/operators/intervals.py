"""Temporal operators: interval overlaps, validity periods and as-of aggregation."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    ceil,
    coalesce,
    col,
    count,
    desc,
    explode,
    greatest,
    lag,
    lead,
    least,
    lit,
    log2,
    max_by,
    min_by,
    row_number,
    sequence,
    struct,
    unix_micros,
    when,
)

from streetledger.functions.dates import utc_date
from streetledger.operators.frames import distinct_levels
from streetledger.operators.skew import fan_out_join
from streetledger.runtime.scratch import materialise_if_large

# Time buckets grow by a factor of 2 ** LEVEL_BITS from one level to the next.
LEVEL_BITS = 4


def overlapping_pairs(
    intervals: DataFrame, keys: Sequence[str], id_col: str, start_col: str, end_col: str
) -> DataFrame:
    """Return each pair of overlapping intervals with equal `keys` exactly once.

    Returns the keys, the lesser and greater of the unique `id_col` values as `first` and `second`,
    and `overlap_seconds`. Two intervals are joined on a time bucket about as long as the longer one,
    so the cost for a key scales with its actual overlaps rather than the length of its history.
    """
    span, other = col("span"), col("other")
    duration_micros = unix_micros(end_col) - unix_micros(start_col)
    span_level = ceil(log2(duration_micros) / LEVEL_BITS).cast("int")
    spans = intervals.filter(col(end_col) > col(start_col)).select(
        *keys,
        struct(
            span_level.alias("level"),
            col(id_col).alias("name"),
            unix_micros(start_col).alias("start"),
            unix_micros(end_col).alias("end"),
        ).alias("span"),
    )

    def time_bucket(micros: Column) -> Column:
        return call_function("shiftright", micros, col("level") * LEVEL_BITS)

    buckets = explode(sequence(time_bucket(span["start"]), time_bucket(span["end"])))
    longer_spans = spans.withColumn("level", span["level"]).withColumn("slot", buckets)
    shorter_spans = (
        spans.withColumn("level", explode(distinct_levels(spans, "span.level")))
        .filter(col("level") >= span["level"])
        .withColumn("slot", buckets)
    )
    overlap_start = greatest(span["start"], other["start"])
    overlap_micros = least(span["end"], other["end"]) - overlap_start
    is_canonical_pair = (span < other) & (time_bucket(overlap_start) == col("slot"))
    pairs = fan_out_join(
        shorter_spans,
        longer_spans.withColumnRenamed("span", "other"),
        ["slot", "level", *keys],
        is_canonical_pair & (overlap_micros > 0),
    )
    return pairs.select(
        *keys,
        least(span["name"], other["name"]).alias("first"),
        greatest(span["name"], other["name"]).alias("second"),
        (overlap_micros / 1e6).alias("overlap_seconds"),
    )


def validity_periods(
    readings: DataFrame, key: str, time_col: str, value_col: str
) -> DataFrame:
    """Collapse timestamped readings into SCD Type 2 rows, one per key and run of equal values.

    Returns the key, a 1-based `version_no`, the value, `valid_from` and `valid_to`, which is null for
    the current version. Timestamp ties use the greatest value. Value comparison is null-safe.
    """
    deduplicated = readings.groupBy(key, col(time_col).alias("valid_from")).agg(
        F.max(value_col).alias(value_col)
    )
    by_day = deduplicated.withColumn("_day", utc_date(col("valid_from")))
    periods = _merge_daily_periods(
        materialise_if_large(_build_periods(by_day, [key, "_day"], value_col)),
        key,
        value_col,
    )
    return periods.select(key, "version_no", value_col, "valid_from", "valid_to")


def as_of(
    probes: DataFrame,
    events: DataFrame,
    keys: Sequence[str],
    time_col: str,
    value_col: str,
    agg_func: Callable[[str], Column],
) -> DataFrame:
    """For each probe row, aggregate `value_col` over its key's events at or before its timestamp.

    `agg_func` must support re-aggregating its own results, as `sum` and `max` do. A probe with no
    matching events gets null. The window is partitioned by key and day, and each day starts from one
    row that aggregates all earlier days, so no task holds the full history of a key.
    """

    def union_by_name(left: DataFrame, right: DataFrame) -> DataFrame:
        return left.unionByName(right, allowMissingColumns=True)

    timeline = union_by_name(
        probes.withColumn("_asks", lit(True)), events.select(*keys, time_col, value_col)
    )
    timeline = timeline.withColumn("_day", utc_date(col(time_col)))
    prior_days_window = (
        Window.partitionBy(*keys)
        .orderBy("_day")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    daily_values = timeline.groupBy(*keys, "_day").agg(
        agg_func(value_col).alias(value_col)
    )
    # Opening rows have a null timestamp and events have a null `_asks`. Nulls sort first.
    opening_rows = daily_values.withColumn(
        value_col, agg_func(value_col).over(prior_days_window)
    )
    running_window = Window.partitionBy(*keys, "_day").orderBy(time_col, "_asks")
    aggregated = union_by_name(timeline, opening_rows).withColumn(
        value_col, agg_func(value_col).over(running_window)
    )
    return aggregated.filter("_asks").select(*probes.columns, value_col)


def _equals_previous(value: Column, previous: Column, window: WindowSpec) -> Column:
    return (row_number().over(window) > 1) & value.eqNullSafe(
        lag(previous).over(window)
    )


def _build_periods(
    readings: DataFrame, keys: Sequence[str], value_col: str
) -> DataFrame:
    window = Window.partitionBy(*keys).orderBy("valid_from")
    return (
        readings.withColumn(
            "_repeat", _equals_previous(col(value_col), col(value_col), window)
        )
        .filter(~col("_repeat"))
        .withColumn("version_no", row_number().over(window))
        .withColumn("valid_to", lead("valid_from").over(window))
    )


def _merge_daily_periods(
    daily_periods: DataFrame, key: str, value_col: str
) -> DataFrame:
    """Merge periods across day boundaries. The per-key windows process only one row per day."""
    version = col("version_no")
    daily_summary = daily_periods.groupBy(key, "_day").agg(
        count("*").alias("periods"),
        min_by(value_col, version).alias("opening"),
        max_by(value_col, version).alias("closing"),
        F.min("valid_from").alias("first_start"),
        F.min(when(version > 1, col("valid_from"))).alias("second_start"),
    )
    day_window = Window.partitionBy(key).orderBy("_day")
    day_desc_window = Window.partitionBy(key).orderBy(desc("_day"))
    later_days_window = day_desc_window.rowsBetween(Window.unboundedPreceding, -1)
    is_continuation = col("_continued")
    new_period_count = col("periods") - is_continuation.cast("int")
    first_change = when(is_continuation, col("second_start")).otherwise(
        col("first_start")
    )
    day_boundaries = daily_summary.withColumn(
        "_continued", _equals_previous(col("opening"), col("closing"), day_window)
    ).select(
        key,
        "_day",
        is_continuation,
        (F.sum(new_period_count).over(day_window) - col("periods")).alias("_offset"),
        F.min(first_change).over(later_days_window).alias("_next_change"),
    )
    return (
        daily_periods.join(day_boundaries, [key, "_day"])
        .filter((version > 1) | ~is_continuation)
        .withColumn("version_no", (version + col("_offset")).cast("int"))
        .withColumn("valid_to", coalesce("valid_to", "_next_change"))
    )
