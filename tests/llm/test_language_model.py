"""Test language model token counts, probability normalisation and held-out performance."""

import math
import random
import zlib
from collections import Counter

import pytest

from streetledger.llm import jobs
from streetledger.llm.language_model import train_language_model
from streetledger.llm.maxent import ModelConfig
from tests.builders import read_stored_rows
from tests.compare import collect_rows
from tests.llm.corpora import (
    make_documents_df,
    ascii_lower,
    edge_case_rows,
    split_words,
)


def reference_unigram_scores(
    train_texts: list[str | None], texts: list[str | None]
) -> list[tuple]:
    def tokenize(text: str | None) -> list[str]:
        return [*split_words(ascii_lower(text)), " "]

    counts = Counter(token for text in train_texts for token in tokenize(text))
    denominator = counts.total() + len(counts) + 1
    freqs_per_doc = [[counts[token] for token in tokenize(text)] for text in texts]
    return [
        (
            len(freqs),
            sum(map(bool, freqs)),
            pytest.approx(sum(math.log10((c + 1) / denominator) for c in freqs)),
        )
        for freqs in freqs_per_doc
    ]


def test_counts_and_scores_edge_case_rows_via_join(spark):
    rows = edge_case_rows()
    model = train_language_model(
        make_documents_df(spark, rows[:-1]), broadcast_tokens=20
    )
    scored_rows = sorted(
        collect_rows(model.score(make_documents_df(spark, rows))),
        key=lambda row: (row[1], row[3]),
    )
    texts = [row[1] for row in rows]
    expected = sorted(
        reference_unigram_scores(texts[:-1], texts),
        key=lambda row: (row[0], row[2].expected),
    )
    assert [row[1:4] for row in scored_rows] == expected
    assert all(-math.inf < row[4] < 0 for row in scored_rows)


def test_model_learns_word_order_and_probabilities_sum_to_one(spark):
    rng = random.Random(0)
    words = [f"w{i}" for i in range(200)]
    train_texts = [
        " ".join(words[start : start + 30]) for start in rng.choices(range(171), k=1500)
    ]
    model = train_language_model(
        make_documents_df(spark, enumerate(train_texts)),
        ModelConfig(levels=2),
        2,
        60_000,
        broadcast_tokens=150,
    )
    eval_texts = [" ".join(words[50:70]), " ".join(reversed(words[50:70]))]
    forward, backward = sorted(
        collect_rows(model.score(make_documents_df(spark, enumerate(eval_texts))))
    )
    assert forward[3] == pytest.approx(backward[3])
    assert forward[4] > forward[3] + 10 and backward[4] < forward[4] - 10

    # With only an empty-context feature, the end token is equally likely after every word.
    unigram_model = train_language_model(
        make_documents_df(spark, enumerate(train_texts)), ModelConfig(((),), levels=2)
    )
    single_word_df = make_documents_df(spark, enumerate(["", *words, "unknown"]))
    eos_score, *scores = (
        row[4] for row in sorted(collect_rows(unigram_model.score(single_word_df)))
    )
    assert 10**eos_score + sum(
        10 ** (score - eos_score) for score in scores
    ) == pytest.approx(1, abs=1e-5)


def test_empty_training_set_gives_zero_log_probability(spark):
    model = train_language_model(make_documents_df(spark, []))
    assert collect_rows(model.score(make_documents_df(spark, [(1, "a b")]))) == [
        (1, 3, 0, 0.0, 0.0)
    ]
    assert not collect_rows(model.score(make_documents_df(spark, [])))


def test_job_beats_unigram_baseline_on_held_out_documents(spark, sample_dir):
    rows = sorted(
        (row["doc_id"], row["text"])
        for row in read_stored_rows(sample_dir, "documents")
    )
    held_out_mask = [zlib.crc32(str(doc_id).encode()) % 7 == 2 for doc_id, _ in rows]
    train_texts = [
        text
        for (_, text), is_held_out in zip(rows, held_out_mask, strict=True)
        if not is_held_out
    ]
    scored_rows = sorted(jobs.maxent_lm_scores(spark, sample_dir).collect())
    assert [row.held_out for row in scored_rows] == held_out_mask
    assert {row.train_tokens for row in scored_rows} == {
        sum(len(split_words(t)) + 1 for t in train_texts)
    }
    expected = reference_unigram_scores(train_texts, [text for _, text in rows])
    assert [
        (row.n_tokens, row.n_known, row.base_score) for row in scored_rows
    ] == expected
    beats_baseline = [row.score > row.base_score for row in scored_rows if row.held_out]
    assert sum(beats_baseline) > 0.9 * len(beats_baseline)
