"""Test the factorisation machine and the quality classifier's accuracy on held-out labels."""

import zlib
from itertools import combinations

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from streetledger.llm import jobs
from streetledger.llm.factorisation import (
    FactorisationMachine,
    SparseRows,
    TrainingConfig,
)
from streetledger.llm.quality import train_quality_classifier
from tests.builders import make_df, read_stored_rows
from tests.compare import assert_same_rows, collect_rows
from tests.llm.corpora import make_documents_df, edge_case_rows, random_text


def test_linear_time_margin_matches_pairwise_sum():
    rng = np.random.default_rng(0)
    model = FactorisationMachine(rng.normal(size=9), rng.normal(size=(3, 9)))
    dense = rng.normal(size=(5, 9)) * (rng.random((5, 9)) < 0.6)
    pair_weights = model.factors.T @ model.factors
    expected = [
        x @ model.weights + sum(pair_weights[a, b] * x[a] * x[b] for a, b in pairs)
        for x in dense
        for pairs in [combinations(range(9), 2)]
    ]
    sparse = SparseRows(5, *np.nonzero(dense), dense[np.nonzero(dense)])
    assert model.margins(sparse) == pytest.approx(expected)


def test_pairwise_interactions_learn_xor():
    features = np.array([0, 2, 0, 3, 1, 2, 1, 3])
    labels = np.array([0, 1, 1, 0])
    model = TrainingConfig().fit(np.full(4, 2), features, np.ones(8), labels, 4)
    probabilities = model.probabilities(
        SparseRows(4, np.arange(8) // 2, features, np.ones(8))
    )
    assert probabilities == pytest.approx(labels, abs=0.1)


def test_classifier_uses_metadata_and_scores_edge_case_rows(spark):
    rows = [(n, random_text(n, 40), "ab"[n % 2]) for n in range(200)]
    label_rows = [(n, n % 2) for n in range(150)] + [
        (0, 0),
        (2, None),
        (None, 1),
        (777, 1),
    ]
    label_rows += [(9001, 0), (9007, 0), (9007, 1)]
    docs_df = make_documents_df(spark, [*rows, *edge_case_rows(long_words=200_000)])
    classifier = train_quality_classifier(
        docs_df,
        make_df(spark, "doc_id long, label int", label_rows),
        ["source"],
        max_examples=120,
    )
    scores = collect_rows(classifier.score(docs_df).select("doc_id", "score"))
    assert len(scores) == docs_df.count() and all(
        0 <= score <= 1 for _, score in scores
    )
    filtered_df = classifier.keep(docs_df.filter("doc_id BETWEEN 150 AND 199"), 0.5)
    assert_same_rows(filtered_df, make_documents_df(spark, rows[151::2]))


def test_scores_default_to_one_half_without_labels(spark):
    labels_df = make_df(spark, "doc_id long, label int", [])
    classifier = train_quality_classifier(make_documents_df(spark, []), labels_df)
    assert set(
        collect_rows(
            classifier.score(make_documents_df(spark, edge_case_rows())).select("score")
        )
    ) == {(0.5,)}
    assert not collect_rows(classifier.score(make_documents_df(spark, [])))


def test_job_predicts_held_out_labels_without_leakage(spark, sample_dir, tmp_path):
    scored_rows = jobs.quality_scores(spark, sample_dir).collect()
    predictions = {row.doc_id: row.predicted for row in scored_rows if row.held_out}
    assert all(
        row.held_out == (zlib.crc32(b"%d" % row.doc_id) % 5 == 0) for row in scored_rows
    )
    labels = read_stored_rows(sample_dir, "labels")
    held_out_labels = [row for row in labels if row["doc_id"] in predictions]
    assert sum(
        predictions[row["doc_id"]] == row["quality"] for row in held_out_labels
    ) >= 0.97 * len(held_out_labels)

    for row in held_out_labels:
        row["quality"] = 1 - row["quality"]
    docs = [
        row | {"lang": None, "source": None}
        for row in read_stored_rows(sample_dir, "documents")
    ]
    pq.write_table(pa.Table.from_pylist(labels), tmp_path / "labels.parquet")
    pq.write_table(pa.Table.from_pylist(docs[::-1]), tmp_path / "documents.parquet")
    assert_same_rows(jobs.quality_scores(spark, str(tmp_path)), scored_rows)
