"""Document quality classification with a factorisation machine over hashed words, structure and metadata.

The model is trained on a bounded sample of labelled documents. It has a fixed size, so scoring
takes one pass over the corpus and needs no shuffle.
"""

import string
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    arrow_udf,
    avg,
    broadcast,
    col,
    lit,
    pmod,
    struct,
    xxhash64,
)

from streetledger.llm import arrays
from streetledger.llm.batches import iter_row_slices
from streetledger.llm.corpus import map_arrow_batches, working_tables
from streetledger.llm.factorisation import (
    FactorisationMachine,
    SparseRows,
    TrainingConfig,
)
from streetledger.llm.texts import WordSequences
from streetledger.runtime.shipping import ship_package

MAX_EXAMPLES = 10_000

# Feature indices are laid out in this order: words, metadata values, structure.
WORD_BITS = 14
METADATA_FEATURES = 1 << 10
STRUCTURE_FEATURES = 1 << 9
NUM_FEATURES = (1 << WORD_BITS) + METADATA_FEATURES + STRUCTURE_FEATURES

# Each statistic is encoded as a linear spline with this many knots to allow non-linear effects.
_KNOTS = 9

# Character classes whose relative frequencies are used as text statistics.
_CHARACTER_KINDS = (
    string.ascii_lowercase,
    string.ascii_uppercase,
    string.digits,
    " \t",
    "\n",
    ".",
    ",;:",
    "!?",
    "#$%&*+<=>@\\^_`{|}~",
)
_KIND_OF_BYTE = np.array(
    [
        [chr(code) in char_class for char_class in _CHARACTER_KINDS]
        for code in range(256)
    ]
)


@dataclass(frozen=True)
class QualityClassifier:
    """A trained factorisation `machine` and the categorical `metadata` columns it was trained with."""

    machine: FactorisationMachine
    metadata: Sequence[Column | str]

    def score(self, docs: DataFrame) -> DataFrame:
        """Add `score`, the predicted probability (0 to 1) that each document has label 1.

        The score depends only on the full text and the metadata. Null text is treated as empty, and
        null metadata as a separate category. An existing `score` column is replaced.
        """
        return docs.withColumn("score", self._scores(docs))

    def keep(self, docs: DataFrame, threshold: float) -> DataFrame:
        """Return the documents that score at least `threshold`, leaving their columns unchanged."""
        return docs.filter(self._scores(docs) >= threshold)

    def _scores(self, docs: DataFrame) -> Column:
        ship_package(docs.sparkSession)
        broadcast_model = docs.sparkSession.sparkContext.broadcast(self.machine)

        @arrow_udf("double")
        def score_udf(texts: pa.Array, metadata: pa.Array) -> pa.Array:
            slices = iter_row_slices(
                [pa.record_batch({"text": texts, "metadata": metadata})]
            )
            scores = [
                broadcast_model.value.probabilities(_extract_features(*row_slice))
                for row_slice in slices
            ]
            return pa.array(np.concatenate([np.zeros(0), *scores]))

        return score_udf("text", _metadata_features(self.metadata))


def train_quality_classifier(
    docs: DataFrame,
    labels: DataFrame,
    metadata: Sequence[Column | str] = (),
    max_examples: int = MAX_EXAMPLES,
    config: TrainingConfig = TrainingConfig(),
) -> QualityClassifier:
    """Train a classifier on a hash-based sample of at most `max_examples` labelled documents.

    `labels` has `doc_id` and a `label` of 0 or 1. Null ids and null labels are ignored, multiple
    labels for one id are averaged, and documents are deduplicated by id. If there are no training
    examples, every score is 0.5.
    """
    mean_labels = labels.groupBy("doc_id").agg(avg("label").alias("label")).dropna()
    matched_labels = mean_labels.join(docs.select("doc_id").distinct(), "doc_id")
    sample_hash = xxhash64(lit(config.seed), "doc_id")
    texts = docs.select(
        "doc_id", "text", _metadata_features(metadata).alias("metadata")
    )
    with working_tables(docs.sparkSession) as store:
        sampled_labels = broadcast(
            store(matched_labels.orderBy(sample_hash, "doc_id").limit(max_examples))
        )
        sampled_docs = texts.join(sampled_labels, "doc_id").withColumn(
            "doc_id", col("doc_id").cast("long")
        )
        schema = "doc_id long, label double, features binary, values binary"
        examples = map_arrow_batches(sampled_docs, _featurise_examples, schema)
        deduplicated = examples.groupBy("doc_id").agg(
            F.min(struct("*")).alias("example")
        )
        table = deduplicated.select("example.*").toArrow().sort_by("doc_id")

    features, values = (table[name].to_pylist() for name in ("features", "values"))
    model = config.fit(
        np.array([len(packed) // 2 for packed in features], np.int64),
        np.frombuffer(b"".join(features), np.uint16),
        np.frombuffer(b"".join(values), np.float16).astype(np.float32),
        table["label"].to_numpy(),
        NUM_FEATURES,
    )
    return QualityClassifier(model, tuple(metadata))


def _metadata_features(metadata: Sequence[Column | str]) -> Column:
    """Hash metadata values to feature indices, prepending a constant bias feature."""
    values = [lit(0), *metadata]
    hashes = [xxhash64(lit(index), value) for index, value in enumerate(values)]
    return array_distinct(
        array(*[pmod(value_hash, lit(METADATA_FEATURES)) for value_hash in hashes])
    )


def _featurise_examples(batches) -> Iterator[pa.RecordBatch]:
    for batch, texts in iter_row_slices(batches):
        matrix = _extract_features(batch, texts)
        order = np.argsort(matrix.rows, kind="stable")
        indices_by_row = np.split(order, np.cumsum(np.bincount(matrix.rows))[:-1])
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"],
                "label": batch["label"],
                "features": [
                    matrix.features[indices].astype(np.uint16).tobytes()
                    for indices in indices_by_row
                ],
                "values": [
                    matrix.values[indices].astype(np.float16).tobytes()
                    for indices in indices_by_row
                ],
            }
        )


def _extract_features(batch: pa.RecordBatch, texts: list[bytes]) -> SparseRows:
    """Build sparse features: square-root term frequencies, metadata indicators and spline-encoded statistics."""
    words = WordSequences(texts, lower=True)
    buckets = (words.symbols >> 64 - WORD_BITS).view(np.int64)
    row_bucket_keys, counts = arrays.unique_counts(
        arrays.lengths_to_segment_ids(words.counts) << WORD_BITS | buckets
    )
    word_rows = row_bucket_keys >> WORD_BITS
    term_freqs = counts / words.counts[word_rows]
    feature_blocks = [
        (word_rows, row_bucket_keys & (1 << WORD_BITS) - 1, np.sqrt(term_freqs))
    ]

    metadata_features = batch["metadata"].flatten().to_numpy() + (1 << WORD_BITS)
    metadata_rows = arrays.lengths_to_segment_ids(
        batch["metadata"].value_lengths().to_numpy()
    )
    feature_blocks.append(
        (metadata_rows, metadata_features, np.ones(len(metadata_features)))
    )

    scaled_stats = _compute_text_statistics(texts, words, word_rows, term_freqs).clip(
        0, 1
    ) * (_KNOTS - 1)
    lower_knots = np.minimum(scaled_stats.astype(np.int64), _KNOTS - 2)
    knot_features = (
        NUM_FEATURES
        - STRUCTURE_FEATURES
        + np.arange(scaled_stats.shape[1]) * _KNOTS
        + lower_knots
    )
    stat_rows = np.repeat(np.arange(len(texts)), scaled_stats.shape[1])
    feature_blocks.append(
        (stat_rows, knot_features.ravel(), (lower_knots + 1 - scaled_stats).ravel())
    )
    feature_blocks.append(
        (stat_rows, knot_features.ravel() + 1, (scaled_stats - lower_knots).ravel())
    )
    return SparseRows(
        len(texts),
        *(np.concatenate(column) for column in zip(*feature_blocks, strict=True)),
    )


def _compute_text_statistics(
    texts: list[bytes],
    words: WordSequences,
    word_rows: np.ndarray,
    term_freqs: np.ndarray,
):
    """Return one row of character, length and repetition statistics per text, scaled to roughly [0, 1]."""
    byte_counts = np.array(
        [np.bincount(np.frombuffer(text, np.uint8), minlength=256) for text in texts]
    )
    n_bytes = np.maximum(byte_counts.sum(axis=1), 1)
    n_words = np.maximum(words.counts, 1)
    trigram_hashes = arrays.window_hashes(words.symbols, 3)
    spans = zip(
        words.bounds.tolist(), np.maximum(words.counts - 2, 0).tolist(), strict=False
    )
    sorted_trigrams = (
        np.sort(trigram_hashes[start : start + size]) for start, size in spans
    )
    repeat_counts = [
        np.count_nonzero(trigrams[1:] == trigrams[:-1]) for trigrams in sorted_trigrams
    ]
    return np.column_stack(
        [
            np.sqrt(byte_counts @ _KIND_OF_BYTE / n_bytes[:, None]),
            np.log2(n_words) / 8,
            np.log2(n_words) / 16,
            n_bytes / n_words / 16,
            np.bincount(word_rows, minlength=len(texts)) / n_words,
            np.sqrt(np.bincount(word_rows, term_freqs**2, len(texts))),
            np.array(repeat_counts) / n_words,
        ]
    )
