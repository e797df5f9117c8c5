"""Mix sources according to target weights, with exact word budgets.

Each source's documents are sampled in hash order, over multiple epochs if needed, until its budget
is exhausted. Prefix sums over that order locate the end of the last epoch. They use only word
counts and produce one cutoff per source, so the texts are never sorted.
"""

from collections.abc import Mapping, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    arrow_udf,
    ceil,
    coalesce,
    col,
    concat,
    count_if,
    explode,
    expr,
    get,
    greatest,
    least,
    lit,
    regexp_extract_all,
    sequence,
    shiftright,
    spark_partition_id,
    struct,
    when,
    xxhash64,
)
from pyspark.sql.types import StructType

from streetledger.llm.batches import iter_text_slices
from streetledger.llm.corpus import Store, stored, with_prefix_sums, working_tables
from streetledger.llm.texts import WordSequences
from streetledger.operators.frames import literal_rows, shuffle_partitions
from streetledger.operators.skew import skew_join
from streetledger.runtime.shipping import ship_package

# Weights keyed by source, or a sequence cycled over the sources in code point order, nulls last.
Weights = Mapping[str | None, float] | Sequence[float]

MAX_RANGE_BITS = 16
_CUTOFF_COLUMNS = ["cut", "cut_size", "cut_taken"]
_ALLOCATION_COLUMNS = ["size", "source_size", "target", "taken"]
_SPACED_WORD_PATTERN = r"[\x20\x09-\x0D]*+[^\x20\x09-\x0D]*+"


def allocate_word_budgets(
    docs: DataFrame,
    weights: Weights,
    share: float = 1.0,
    max_epochs: int = 3,
    seed: int = 0,
) -> DataFrame:
    """Add word counts: `size` and `taken` per document, `source_size` and `target` per source.

    The total budget, `share` times the corpus word count, is split across sources by weight. Each
    target is capped at `max_epochs` times the source size, and the excess is redistributed by
    weight. A source contributes its target rounded to a whole word: `taken` includes repeats across
    epochs, and at most one document per source is truncated.

    Null is treated as a regular source, sources without a weight contribute nothing, and null texts
    have no words. Rows with the same source, id and text get the same allocation; at the cutoff,
    they split the remainder, each rounding down. Existing columns with the added names are replaced.
    """
    weight_values = list(weights.values() if isinstance(weights, Mapping) else weights)
    if not weight_values or min(*weight_values, share) < 0 or max_epochs < 1:
        raise ValueError(
            "Give weights and a share that are not negative, and an epoch or more"
        )
    ship_package(docs.sparkSession)
    keyed_docs = docs.drop(*_ALLOCATION_COLUMNS).select(
        struct("*").alias("row"),
        _source_key(col("source")).alias("source"),
        xxhash64(lit(seed), "doc_id", "text").alias("draw"),
    )
    word_count = arrow_udf(_count_words, "long")("row.text")
    with working_tables(docs.sparkSession) as store:
        sizes = keyed_docs.select("source", "draw", word_count.alias("size"))
        sizes = store(sizes.groupBy("source", "draw").agg(F.sum("size").alias("size")))
        sources = sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
        budgets = _compute_budgets(
            store(_with_source_weights(sources, weights, store)), share, max_epochs
        )
        cutoffs = stored(
            budgets.join(_find_cutoffs(sizes, budgets, store), "source", "left")
        )

    last_epoch_words = (
        when(col("draw") < col("cut"), col("size"))
        .when(col("draw") == col("cut"), expr("decimal(size) * cut_taken div cut_size"))
        .otherwise(0)
    )
    allocations = skew_join(keyed_docs, cutoffs, ["source"]).withColumn(
        "size", word_count
    )
    sampled_words = col("epochs") * col("size") + last_epoch_words
    return allocations.withColumn("taken", sampled_words).select(
        "row.*", *_ALLOCATION_COLUMNS
    )


def mix_sources(
    docs: DataFrame,
    weights: Weights,
    share: float = 1.0,
    max_epochs: int = 3,
    seed: int = 0,
) -> DataFrame:
    """Build the mixture from `allocate_word_budgets`, one row per document and zero-based `epoch`.

    The text at each cutoff is truncated after its last sampled word, and texts with no words are
    excluded. Columns with the names that `allocate_word_budgets` adds are dropped.
    """
    allocations = allocate_word_budgets(docs, weights, share, max_epochs, seed)
    n_epochs = ceil(col("taken") / greatest("size", lit(1))).cast("int")
    epochs = when(n_epochs > 0, sequence(lit(0), n_epochs - 1))
    remaining = col("taken") - col("epoch") * col("size")
    words = F.slice(
        regexp_extract_all("text", lit(_SPACED_WORD_PATTERN), 0),
        1,
        remaining.cast("int"),
    )
    text = when(remaining < col("size"), array_join(words, "")).otherwise(col("text"))
    return (
        allocations.withColumn("epoch", explode(epochs))
        .withColumn("text", text)
        .drop(*_ALLOCATION_COLUMNS)
    )


def _source_key(source: Column) -> Column:
    """Build a non-null join key that sorts sources by code point, nulls last."""
    return coalesce(concat(lit("0"), source.cast("string")), lit("1"))


def _with_source_weights(
    sources: DataFrame, weights: Weights, store: Store
) -> DataFrame:
    if isinstance(weights, Mapping):
        schema = StructType().add("source", "string").add("weight", "double")
        weights_df = literal_rows(sources.sparkSession, weights.items(), schema)
        weights_df = weights_df.withColumn("source", _source_key(col("source")))
        return sources.join(weights_df, "source", "left").fillna(0.0, "weight")
    partitioned = sources.repartitionByRange("source")
    partitioned = store(
        partitioned.withColumns({"range": spark_partition_id(), "one": lit(1)})
    )
    weight_idx = (col("before") % len(weights)).cast("int")
    weight = get(lit([float(value) for value in weights]), weight_idx)
    numbered = with_prefix_sums(partitioned, [], "range", "source", "one")
    return numbered.select("source", "source_size", weight.alias("weight"))


def _compute_budgets(sources: DataFrame, share: float, max_epochs: int) -> DataFrame:
    """Compute each source's `target`, split into full `epochs` and remaining words (`rest`)."""
    max_words = (col("source_size") * max_epochs).cast("double")
    words_per_weight, prev_n_capped = 0.0, None
    while True:
        is_capped = max_words <= col("weight") * words_per_weight
        total, n_capped, capped_words, uncapped_weight = sources.agg(
            F.sum("source_size"),
            count_if(is_capped),
            F.sum(when(is_capped, col("source_size")).otherwise(0)) * max_epochs,
            F.sum(when(~is_capped, col("weight"))),
        ).first()
        if n_capped == prev_n_capped or not uncapped_weight:
            break
        words_per_weight = max(
            words_per_weight, (total * share - capped_words) / uncapped_weight
        )
        prev_n_capped = n_capped
    target = least(max_words, col("weight") * words_per_weight)
    budgets = sources.withColumns(
        {"target": target, "budget": F.round(target).cast("long")}
    )
    return budgets.selectExpr(
        "source",
        "source_size",
        "target",
        "budget div greatest(source_size, 1) AS epochs",
        "budget % greatest(source_size, 1) AS rest",
    )


def _find_cutoffs(sizes: DataFrame, budgets: DataFrame, store: Store) -> DataFrame:
    """Find the hash where each source's last epoch ends, with its total and sampled word counts."""
    range_bits = min(
        MAX_RANGE_BITS, (4 * shuffle_partitions(sizes.sparkSession)).bit_length()
    )
    bucketed = sizes.withColumn("range", shiftright("draw", 64 - range_bits))
    prefix_sums = store(with_prefix_sums(bucketed, ["source"], "range", "draw", "size"))
    remaining = col("rest") - col("before")
    is_cutoff = (remaining > 0) & (remaining <= col("size"))
    cutoffs = skew_join(
        prefix_sums, budgets.select("source", "rest"), ["source"], condition=is_cutoff
    )
    return cutoffs.select("source", "draw", "size", remaining).toDF(
        "source", *_CUTOFF_COLUMNS
    )


def _count_words(texts: pa.Array) -> pa.Array:
    counts = [WordSequences(chunk).counts for chunk in iter_text_slices(texts)]
    return pa.array(np.concatenate([np.zeros(0, np.int64), *counts]))
