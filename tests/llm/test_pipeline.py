"""Test that pipeline stages handle injected bad records and preserve clean documents and columns."""

from collections import Counter

import pytest
from pyspark.sql.functions import length

import corpus_pipeline
from streetledger.llm.corpus import stored
from tests.builders import read_stored_rows
from tests.compare import collect_rows
from tests.llm.corpora import make_documents_df, edge_case_rows, split_words


@pytest.fixture(scope="module")
def clean_texts(sample_dir) -> list[str]:
    """Return long texts labelled high quality, with no repeated or shared word 6-grams."""
    high_quality_ids = {
        row["doc_id"]
        for row in read_stored_rows(sample_dir, "labels")
        if row["quality"]
    }
    texts, seen = [], set()
    for row in read_stored_rows(sample_dir, "documents"):
        words = split_words(row["text"])
        ngrams = {tuple(words[start : start + 6]) for start in range(len(words) - 5)}
        if (
            row["doc_id"] in high_quality_ids
            and len(ngrams - seen) == len(words) - 5 > 200
        ):
            texts.append(row["text"])
            seen |= ngrams
    return texts[:20]


def collect_stage_outputs(spark, docs_df, data_dir: str) -> list[list]:
    results, input_dtypes = [], docs_df.dtypes
    for _, stage in corpus_pipeline.STAGES:
        assert docs_df.dtypes == input_dtypes
        docs_df = stored(stage(spark, docs_df, data_dir))
        results.append(docs_df.collect())
    return results


def test_injected_bad_records_are_handled_by_expected_stage(
    spark, sample_dir, clean_texts
):
    passage = " ".join(clean_texts[2].split(" ")[20:75])
    bad_docs = {
        100: "!! ".join(clean_texts[3].upper().split()),
        101: clean_texts[0],
        102: clean_texts[1] + " And so on.",
        103: f"{passage} {clean_texts[-1]}",
    }
    clean_docs = dict(enumerate(clean_texts[:-1]))
    docs_df = make_documents_df(spark, [*clean_docs.items(), *bad_docs.items()])
    docs_df = docs_df.withColumn("n_chars", length("text").cast("long"))
    filtered, deduped, trimmed, mixed, pieces = collect_stage_outputs(
        spark, docs_df, sample_dir
    )

    assert {row.doc_id for row in filtered} == {*clean_docs, 101, 102, 103}
    assert {row.doc_id for row in deduped} == {*clean_docs, 103}
    assert {row.doc_id: row.text for row in trimmed} == clean_docs | {
        103: clean_texts[-1]
    }
    assert all(
        row.n_chars == len(row.text) and row.kept == row.size == "extra"
        for row in mixed
    )
    assert sum(len(split_words(r.text)) for r in mixed) == sum(
        len(split_words(r.text)) for r in trimmed
    )
    assert Counter(p.doc_id for p in pieces if p.start == 0) == Counter(
        r.doc_id for r in mixed
    )


@pytest.mark.parametrize(("name", "stage"), corpus_pipeline.STAGES)
def test_stage_handles_edge_case_rows(spark, sample_dir, name, stage):
    docs_df = make_documents_df(spark, edge_case_rows())
    result_df = stage(spark, docs_df, sample_dir)
    assert name == "packing" or result_df.dtypes == docs_df.dtypes
    assert set(collect_rows(result_df.select("doc_id"))) <= set(
        collect_rows(docs_df.select("doc_id"))
    )


def test_empty_input_returns_no_pieces(spark, sample_dir, tmp_path):
    for table in ("documents.parquet", "labels.parquet"):
        spark.read.parquet(f"{sample_dir}/{table}").limit(0).write.parquet(
            str(tmp_path / table)
        )
    pieces_df = corpus_pipeline.run(spark, str(tmp_path))
    assert "sequence_id" in pieces_df.columns and pieces_df.isEmpty()
