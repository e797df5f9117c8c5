"""Remove repeated word sequences using one FM-index per shard.

`passages` partitions the corpus into shards, and each shard's texts are queried against its own
index. Every text matches itself once, so a repeat is a match with at least two occurrences.
"""

from functools import partial
from itertools import pairwise

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import array, arrow_udf, coalesce, col

from streetledger.llm.arrays import lengths_to_offsets, concat_ranges
from streetledger.llm.corpus import join_annotations
from streetledger.llm.fm_index import FMIndex
from streetledger.llm.passages import (
    RepeatSearchConfig,
    ranges_outside_spans,
    find_repeated_spans,
)
from streetledger.llm.texts import WordSequences, to_utf8_bytes

SHARD_BYTES = 2 << 20


def remove_repeated_words(docs: DataFrame, min_words: int = 35) -> DataFrame:
    """Add `n_words`, `spans` (the word ranges to remove) and `kept` (the remaining text).

    A word is removed if it is part of a sequence of `min_words` words that also occurs elsewhere, in
    the same document or another. Matches may overlap and are evaluated on the original input. Words
    are compared exactly, whitespace between them is ignored, and `kept` uses single spaces.

    Null or blank texts have no words, and short texts have no spans. Ids do not affect the result,
    so they may be null or duplicated; duplicate rows count as repeats of each other. Existing
    `n_words`, `spans` and `kept` columns are replaced.
    """
    search = RepeatSearchConfig(
        WordSequences,
        min_words,
        SHARD_BYTES,
        partial(_repeated_windows, window=min_words),
    )
    repeated_spans, _ = find_repeated_spans(docs, search)
    annotated_docs = join_annotations(docs, repeated_spans)
    remove_spans_udf = arrow_udf(_remove_spans, "n_words long, text string")
    return annotated_docs.withColumn(
        "kept", remove_spans_udf("text", "spans")
    ).withColumns(
        {
            "n_words": col("kept.n_words"),
            "spans": coalesce("spans", array()),
            "kept": col("kept.text"),
        }
    )


def _repeated_windows(shard: WordSequences, window: int) -> np.ndarray:
    symbols = pd.factorize(shard.symbols)[0] + 1
    index = FMIndex(symbols, shard.bounds)
    # Identical texts have the same matching statistics, so query each distinct text only once.
    lengths = np.diff(shard.bounds)
    texts = [
        symbols[begin:end].tobytes() for begin, end in pairwise(shard.bounds.tolist())
    ]
    text_codes = pd.factorize(np.array(texts, object))[0]
    distinct_rows = np.unique(text_codes, return_index=True)[1]
    query_positions = concat_ranges(shard.bounds[distinct_rows], lengths[distinct_rows])
    query_bounds = lengths_to_offsets(lengths[distinct_rows])
    match_lengths = index.matching_statistics(
        symbols[query_positions], query_bounds, 2, threshold=window
    )
    return match_lengths[concat_ranges(query_bounds[text_codes], lengths)] >= window


def _remove_spans(texts: pa.Array, spans: pa.Array) -> pa.Array:
    word_counts, cleaned_texts = [], []
    for text, text_spans in zip(to_utf8_bytes(texts), spans.to_pylist(), strict=True):
        words = text.split()
        word_counts.append(len(words))
        cleaned_texts.append(
            b" ".join(
                filter(
                    None,
                    (
                        b" ".join(words[word_range])
                        for word_range in ranges_outside_spans(text_spans)
                    ),
                )
            )
        )
    columns = [
        pa.array(word_counts, pa.int64()),
        pa.array(cleaned_texts, pa.binary()).view(pa.string()),
    ]
    return pa.StructArray.from_arrays(columns, ["n_words", "text"])
