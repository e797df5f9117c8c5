"""Train a maximum-entropy language model on a corpus and score documents with it.

Texts are tokenized into ASCII-lowercased words followed by an end token. The most frequent tokens
each get a dedicated softmax output. The rest are hashed by prefix into shared outputs, whose
probability is split by exact token counts, so the vocabulary size is unbounded. Histories are also
encoded as outputs. Unknown tokens map to a single symbol, which keeps its add-one smoothed
probability in every context.

Training uses parameter mixing (McDonald, Hall and Mann, 2010). In each step, tasks run stochastic
gradient descent on shards of the corpus, and their updates are averaged in a shuffle.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import islice

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    inline,
    length,
    lit,
    log10,
    monotonically_increasing_id,
    pmod,
    rint,
)

from streetledger.llm import arrays
from streetledger.llm.batches import iter_row_slices, iter_text_slices
from streetledger.llm.buckets import group_by_bucket, assign_buckets
from streetledger.llm.corpus import map_arrow_batches, stored, working_tables
from streetledger.llm.maxent import WIDTH, ModelConfig, MaxEnt
from streetledger.llm.texts import WordSequences
from streetledger.operators.frames import shuffle_partitions
from streetledger.operators.skew import skew_join

# Maximum number of token counts to broadcast. Rarer tokens are looked up with a join.
BROADCAST_TOKENS = 1 << 19

# Bytes of text each task trains on before its update is averaged with the others.
SHARD_BYTES = 16 << 20

# The low bits of a token depend only on its first bytes.
_STEM_BYTES = 4
_STEM_MASK = np.uint64((1 << 11) - 1)
_END_TOKEN = 0
_SLICES_PER_COUNT_BATCH = 16
_MAX_UPDATE_BLOCKS = 4096

_PARTIAL_SCORE_SCHEMA = (
    "doc_id long, n_tokens long, n_known long, counts double, gain double,"
    " rare array<struct<token: long, gain: float>>"
)


@dataclass(frozen=True)
class Vocabulary:
    """The `frequent` tokens and their `counts`, in descending order of frequency."""

    frequent: pd.Index
    counts: np.ndarray
    outputs: int

    def look_up(self, tokens: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return each token's index in `frequent` (-1 if absent) and its softmax output."""
        idx = self.frequent.get_indexer(tokens)
        n_dedicated = self.outputs // 2
        return idx, np.where(
            (idx >= 0) & (idx < n_dedicated),
            idx,
            n_dedicated + (tokens & n_dedicated - 1),
        )


@dataclass(frozen=True)
class LanguageModel:
    """A trained model. `counts` is a materialised table of all tokens; the rest is fixed-size."""

    design: ModelConfig
    counts: DataFrame
    train_tokens: int
    distinct_tokens: int
    vocabulary: Vocabulary
    masses: np.ndarray
    weights: np.ndarray

    def score(self, docs: DataFrame) -> DataFrame:
        """Return `doc_id`, `n_tokens`, `n_known`, `base_score` and `score` for each document.

        `score` is the text's log10 probability, and `base_score` is the same under an add-one
        smoothed unigram model. A null or blank text is scored as just the end token. Rows are scored
        independently, so ids may be null or duplicated. Other columns of `docs` are ignored.
        """
        model_state = (self.design, self.vocabulary, self.masses, self.weights)
        model_bc = docs.sparkSession.sparkContext.broadcast(model_state)
        texts = docs.select(col("doc_id").cast("long"), "text")
        partial_scores = map_arrow_batches(
            texts, _score_texts, _PARTIAL_SCORE_SCHEMA, model_bc
        )
        partial_scores = stored(
            partial_scores.withColumn("row", monotonically_increasing_id())
        )

        rare_tokens = skew_join(
            partial_scores.select("row", inline("rare")), self.counts, ["token"]
        )
        rare_scores = rare_tokens.groupBy("row").agg(
            F.count("*").alias("rare_known"),
            _deterministic_sum(log10(col("count") + 1)).alias("rare_counts"),
            _deterministic_sum(col("gain")).alias("rare_gain"),
        )
        joined = (
            partial_scores.drop("rare")
            .join(rare_scores, "row", "left")
            .fillna(0, rare_scores.columns)
        )
        log_denominator = math.log10(self.train_tokens + self.distinct_tokens + 1)
        base_score = (
            col("counts") + col("rare_counts") - col("n_tokens") * log_denominator
        )
        return joined.select(
            "doc_id",
            "n_tokens",
            (col("n_known") + col("rare_known")).alias("n_known"),
            base_score.alias("base_score"),
            (base_score + col("gain") + col("rare_gain")).alias("score"),
        )


def train_language_model(
    docs: DataFrame,
    config: ModelConfig = ModelConfig(),
    max_steps: int = 4,
    shard_bytes: int = SHARD_BYTES,
    broadcast_tokens: int = BROADCAST_TOKENS,
) -> LanguageModel:
    """Count the tokens in `docs`, then train for one epoch in up to `max_steps` averaging steps.

    All rows are used, including those with null or duplicate ids, and a null text is a single end
    token. Empty input gives a model with no vocabulary that assigns probability 1 to every text.
    """
    partial_counts = map_arrow_batches(
        docs.select("text"), _count_tokens, "token long, count long"
    )
    counts = stored(partial_counts.groupBy("token").agg(F.sum("count").alias("count")))
    total, distinct, vocabulary, masses = _summarise_token_counts(
        counts, config, broadcast_tokens
    )

    weights = np.zeros((1 << config.hash_bits, WIDTH), np.float32)
    shards = assign_buckets(docs.select("doc_id", "text"), shard_bytes, seed=0)
    shards_per_step = math.ceil(shards.count / max_steps)
    for start in range(0, shards.count, shards_per_step):
        texts = shards.rows.where(
            col("bucket").between(start, start + shards_per_step - 1)
        )
        model_bc = docs.sparkSession.sparkContext.broadcast(
            (config, vocabulary, masses, weights)
        )
        weights = weights + _mean_update(
            texts.select("bucket", "draw", "row.text"), model_bc
        )
        model_bc.destroy()
    return LanguageModel(config, counts, total, distinct, vocabulary, masses, weights)


def tokenize_texts(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated 64-bit tokens of all texts and the token count of each text."""
    words = WordSequences(texts, lower=True)
    stem_hashes = words.beginnings(_STEM_BYTES) * arrays.GOLDEN_GAMMA >> 40
    tokens = (words.symbols & ~_STEM_MASK | stem_hashes & _STEM_MASK).view(np.int64)
    return np.insert(tokens, words.bounds[1:], _END_TOKEN), words.counts + 1


def _deterministic_sum(values: Column) -> Column:
    """Sum in fixed point so the result does not depend on row order."""
    return F.sum(rint(values * 1e9).cast("long")) / 1e9


def _summarise_token_counts(
    counts: DataFrame, config: ModelConfig, max_vocab_size: int
) -> tuple[int, int, Vocabulary, np.ndarray]:
    """Return total and distinct token counts, the frequent vocabulary and each output's mass."""
    n_dedicated = config.outputs // 2
    bit_length = length(F.bin("count")).alias("magnitude")
    # At most 64 rows per shared output.
    histogram = (
        counts.groupBy(bit_length, pmod("token", lit(n_dedicated)).alias("output"))
        .agg(F.count("*").alias("distinct"), F.sum("count").alias("total"))
        .toArrow()
    )
    bit_lengths, outputs, distinct, totals = (
        column.to_numpy() for column in histogram.columns
    )
    min_bits = min(
        bits
        for bits in range(66)
        if distinct[bit_lengths >= bits].sum() <= max_vocab_size
    )
    frequent = counts.where(bit_length >= min_bits).toArrow()
    frequent = frequent.sort_by([("count", "descending"), ("token", "ascending")])
    tokens, freqs = (column.to_numpy() for column in frequent.columns)

    masses = np.zeros(config.outputs)
    np.add.at(masses, n_dedicated + outputs, totals + distinct)
    np.subtract.at(
        masses,
        n_dedicated + tokens[:n_dedicated] % n_dedicated,
        freqs[:n_dedicated] + 1,
    )
    masses[: len(freqs[:n_dedicated])] = freqs[:n_dedicated] + 1
    vocabulary = Vocabulary(pd.Index(tokens), freqs, config.outputs)
    return int(totals.sum()), int(distinct.sum()), vocabulary, masses


def _mean_update(shards: DataFrame, shared: Broadcast) -> np.ndarray | float:
    """Return the mean weight update across shards. Only the mean is collected to the driver."""
    n_blocks = min(shuffle_partitions(shards.sparkSession), _MAX_UPDATE_BLOCKS)

    def train_shard(rows: pa.Table) -> pa.Table:
        config, vocabulary, masses, weights = shared.value
        model = MaxEnt(config, masses, weights.copy())
        for texts in iter_text_slices(rows.sort_by("draw")["text"]):
            tokens, lengths = tokenize_texts(texts)
            _, outputs = vocabulary.look_up(tokens)
            model.learn(config.histories(outputs, lengths), outputs)
        blocks = np.array_split((model.weights - weights).astype(np.float16), n_blocks)
        return pa.table(
            {"block": range(len(blocks)), "update": [b.tobytes() for b in blocks]}
        )

    def average_updates(
        key: tuple[pa.Scalar, ...], batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        total, count = 0.0, 0
        for update in (update for batch in batches for update in batch["update"]):
            total += np.frombuffer(update.as_buffer(), np.float16).astype(np.float64)
            count += 1
        mean = (total / count).astype(np.float32)
        yield pa.record_batch({"block": [key[0].as_py()], "update": [mean.tobytes()]})

    schema = "block long, update binary"
    updates = group_by_bucket(shards).applyInArrow(train_shard, schema)
    with working_tables(shards.sparkSession) as store:
        means = store(
            updates.groupBy("block").applyInArrow(average_updates, schema)
        ).toArrow()
    update_bytes = b"".join(means.sort_by("block")["update"].to_pylist())
    return (
        np.frombuffer(update_bytes, np.float32).reshape(-1, WIDTH)
        if update_bytes
        else 0.0
    )


def _count_tokens(batches) -> Iterator[pa.RecordBatch]:
    slices = (tokenize_texts(texts)[0] for _, texts in iter_row_slices(batches))
    while chunk := list(islice(slices, _SLICES_PER_COUNT_BATCH)):
        yield pa.record_batch(
            [*arrays.unique_counts(np.concatenate(chunk))], ["token", "count"]
        )


def _score_texts(batches, shared: Broadcast) -> Iterator[pa.RecordBatch]:
    """Sum each text's frequent-token scores and list its other tokens, which may be unknown."""
    config, vocabulary, masses, weights = shared.value
    model = MaxEnt(config, masses, weights)
    log_counts = np.append(np.log10(vocabulary.counts + 1), 0)
    for rows, texts in iter_row_slices(batches):
        tokens, lengths = tokenize_texts(texts)
        vocab_idx, outputs = vocabulary.look_up(tokens)
        gains = model.gains(config.histories(outputs, lengths), outputs) / math.log(10)
        offsets = arrays.lengths_to_offsets(lengths)
        rare_idx = np.flatnonzero(vocab_idx < 0)
        rare_offsets = np.searchsorted(rare_idx, offsets).astype(np.int32)
        rare_tokens = pa.StructArray.from_arrays(
            [tokens[rare_idx], gains[rare_idx].astype(np.float32)], ["token", "gain"]
        )
        gains[rare_idx] = 0
        yield pa.record_batch(
            {
                "doc_id": rows["doc_id"],
                "n_tokens": lengths,
                "n_known": lengths - np.diff(rare_offsets),
                "counts": np.add.reduceat(log_counts[vocab_idx], offsets[:-1]),
                "gain": np.add.reduceat(gains, offsets[:-1]),
                "rare": pa.ListArray.from_arrays(rare_offsets, rare_tokens),
            }
        )
