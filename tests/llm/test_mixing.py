"""Test source mixing against reference word budgets computed with exact fractions."""

from collections import Counter
from fractions import Fraction
from itertools import cycle

import pytest

from streetledger.llm import jobs
from streetledger.llm.mixing import allocate_word_budgets, mix_sources
from tests.builders import read_stored_rows
from tests.compare import assert_same_rows, collect_rows
from tests.llm.corpora import (
    make_documents_df,
    edge_case_rows,
    random_text,
    split_words,
)


def reference_mix_targets(
    source_sizes: Counter, weights: dict, total_budget: int
) -> dict:
    capped = {}
    while uncapped := {
        source: weight for source, weight in weights.items() if source not in capped
    }:
        rate = Fraction(total_budget - sum(capped.values()), sum(uncapped.values()))
        newly_capped = {
            s: 3 * source_sizes[s]
            for s, weight in uncapped.items()
            if weight * rate > 3 * source_sizes[s]
        }
        if not newly_capped:
            return capped | {
                source: weight * rate for source, weight in uncapped.items()
            }
        capped |= newly_capped
    return capped


def assert_mixed_to_targets(rows: list[tuple], slack: int = 0) -> None:
    """Check (source, text, size, source_size, target, taken) rows against the weights 1, 2, 3."""
    source_sizes = Counter()
    allocated_words = Counter()
    for source, text, *_, taken in rows:
        source_sizes[source] += len(split_words(text))
        allocated_words[source] += taken
    sorted_sources = sorted(source_sizes, key=lambda source: (source is None, source))
    weights = dict(zip(sorted_sources, cycle((1, 2, 3))))
    targets = reference_mix_targets(source_sizes, weights, source_sizes.total())
    for source, text, size, source_size, target, taken in rows:
        assert (size, source_size) == (len(split_words(text)), source_sizes[source])
        assert target == pytest.approx(float(targets[source]))
        assert abs(allocated_words[source] - target) <= 0.5 + slack
        epochs = round(target) // max(source_size, 1)
        assert epochs * size <= taken <= min(epochs + 1, 3) * size


def skewed_rows() -> list[tuple]:
    sources = ["hot"] * 12 + ["b", "b", None, None, "😀", "￿", ""]
    rows = [(n, random_text(n, n % 37), sources[n % len(sources)]) for n in range(400)]
    return [*rows, (400, "tiny one", "c"), (401, None, "wordless")]


def test_each_source_meets_target_regardless_of_partitioning(spark):
    docs_df = make_documents_df(spark, skewed_rows())
    columns = "source", "text", "size", "source_size", "target", "taken"
    rows = collect_rows(allocate_word_budgets(docs_df, (1, 2, 3)).select(*columns))
    assert_mixed_to_targets(rows)
    assert max(Counter(row[0] for row in rows if row[5] % max(row[2], 1)).values()) == 1
    assert_same_rows(
        allocate_word_budgets(docs_df.repartition(3), (1, 2, 3)).select(*columns), rows
    )


def test_allocates_budgets_to_all_edge_case_rows(spark, as_if_large):
    rows = [*edge_case_rows(), *[(1, random_text(1, 900), "twins")] * 2]
    budgets_df = allocate_word_budgets(make_documents_df(spark, rows), (1, 2, 3))
    actual = collect_rows(
        budgets_df.select("source", "text", "size", "source_size", "target", "taken")
    )
    assert len(actual) == len(rows)
    assert_mixed_to_targets(actual, slack=1)


def test_mixed_word_counts_match_budgets_exactly(spark):
    rows = skewed_rows()
    source_sizes, sampled_words = Counter(), Counter()
    for _, text, source in rows:
        source_sizes[source] += len(split_words(text))
    weights = {"hot": 1, None: 3, "c": 5, "absent": 1}
    mixed_df = mix_sources(make_documents_df(spark, rows), weights, share=0.3)
    for row in mixed_df.collect():
        assert (
            rows[row.doc_id][1].startswith(row.text)
            and row.epoch < 3
            and row.key == "extra"
        )
        sampled_words[row.source] += len(split_words(row.text))
    targets = reference_mix_targets(
        source_sizes, weights, Fraction(3, 10) * source_sizes.total()
    )
    assert sampled_words == Counter(
        {source: round(target) for source, target in targets.items()}
    )


def test_handles_empty_input_and_rejects_negative_weights(spark):
    assert not collect_rows(mix_sources(make_documents_df(spark, []), (1, 2)))
    with pytest.raises(ValueError, match="weights"):
        allocate_word_budgets(make_documents_df(spark, []), (1, -1))


def test_job_meets_all_source_targets(spark, sample_dir):
    docs_by_id = {
        row["doc_id"]: row for row in read_stored_rows(sample_dir, "documents")
    }
    actual = collect_rows(jobs.source_mix(spark, sample_dir))
    assert len(actual) == len(docs_by_id)
    assert_mixed_to_targets(
        [
            (docs_by_id[doc_id]["source"], docs_by_id[doc_id]["text"], *rest)
            for doc_id, *rest in actual
        ]
    )
