"""Test MinHash near-duplicate groups against brute-force pairwise comparison."""

import random
from itertools import combinations

import numpy as np
import pytest

from streetledger.llm import jobs, near_duplicates, statements
from streetledger.llm.minhash import MinHashConfig
from streetledger.llm.near_duplicates import drop_near_duplicates, near_duplicate_groups
from tests.compare import assert_same_rows, get_physical_plan, collect_rows
from tests.llm.corpora import (
    make_documents_df,
    ascii_lower,
    edge_case_rows,
    random_text,
    run_reference_query,
    split_words,
)


def brute_force_duplicate_groups(rows: list[tuple], shingle_size: int) -> list[tuple]:
    shingle_sets = []
    for words in (split_words(ascii_lower(row[1])) for row in rows):
        starts = range(max(len(words) - shingle_size + 1, bool(words)))
        shingle_sets.append(
            {tuple(words[start : start + shingle_size]) for start in starts}
        )
    labels = list(range(len(rows)))
    for a, b in combinations(labels, 2):
        if shingle_sets[a] and 100 * len(shingle_sets[a] & shingle_sets[b]) >= 80 * len(
            shingle_sets[a] | shingle_sets[b]
        ):
            labels = [labels[a] if label == labels[b] else label for label in labels]
    member_ids = [
        [
            r[0]
            for r, other_label in zip(rows, labels, strict=True)
            if other_label == label
        ]
        for label in labels
    ]
    component_ids = [
        min((doc_id for doc_id in ids if doc_id is not None), default=None)
        for ids in member_ids
    ]
    return [
        (row[0], len(shingles), component_id)
        for row, shingles, component_id in zip(
            rows, shingle_sets, component_ids, strict=True
        )
    ]


def apply_random_edits(text: str, num_edits: int, seed: int) -> str:
    words = text.split()
    for pos in random.Random(seed).sample(range(len(words)), num_edits):
        words[pos] = f"edit{seed}-{pos}"
    return " ".join(words)


def borderline_rows() -> list[tuple]:
    """Build copies around the similarity threshold, a long chain and texts sharing boilerplate."""
    texts = [apply_random_edits(random_text(n % 3, 120), n % 11, n) for n in range(150)]
    chain_words = random_text(7, 400).split()
    texts += [" ".join(chain_words[start : start + 100]) for start in range(0, 300, 10)]
    texts += [
        f"{random_text(8, 80)} {random_text(100 + n // 2, 5 + n // 2)} {n}"
        for n in range(80)
    ]
    texts += [
        random_text(9, 30),
        random_text(9, 30).upper(),
        random_text(9, 30).replace(" ", "\t "),
    ]
    random.Random(0).shuffle(texts)
    return list(enumerate(texts))


@pytest.mark.parametrize(("width", "tile"), [(5, 1 << 18), (2, 400)])
def test_groups_match_brute_force(spark, monkeypatch, width, tile):
    monkeypatch.setattr(near_duplicates, "TILE_SHINGLES", tile)
    rows = [*borderline_rows(), *edge_case_rows()]
    groups_df = near_duplicate_groups(
        make_documents_df(spark, rows), MinHashConfig(width)
    )
    expected = brute_force_duplicate_groups(rows, width)
    assert_same_rows(groups_df.select("doc_id", "n_shingles", "component_id"), expected)


def test_keeps_one_row_per_group_and_preserves_columns(spark, as_if_large):
    text = random_text(1, 200)
    rows = [
        (5, text),
        (3, apply_random_edits(text, 1, 1)),
        (None, text),
        (4, random_text(2, 200)),
        (6, ""),
        (7, ""),
    ]
    docs_df = make_documents_df(spark, [*rows, rows[1], rows[3]])
    deduped_df = drop_near_duplicates(docs_df)
    assert deduped_df.columns == docs_df.columns
    # Expect one shuffle for the documents and one for the group representatives' keys.
    assert get_physical_plan(deduped_df).count(") Exchange") == 2
    assert_same_rows(deduped_df, make_documents_df(spark, [rows[1], *rows[3:]]))


def test_empty_input_returns_no_rows(spark):
    assert not collect_rows(drop_near_duplicates(make_documents_df(spark, [])))


@pytest.mark.parametrize("size", [9, 45, 900])
def test_densified_signatures_estimate_jaccard_similarity(size):
    config = MinHashConfig()
    rng = np.random.default_rng(size)
    hashes = rng.integers(1 << 64, size=(400, size * 10 // 9), dtype=np.uint64)
    left, right = (
        [*np.sort(subset)] for subset in (hashes[:, :size], hashes[:, -size:])
    )
    matches = config.signatures(left) == config.signatures(right)
    assert matches.mean() == pytest.approx(0.8, abs=0.01)
    assert (config.buckets(left) == config.buckets(right)).any(axis=1).all()


def test_star_graph_has_minimal_edges_despite_dissimilar_hub():
    config = MinHashConfig(2)
    texts = [
        random_text(1, 200),
        *(apply_random_edits(random_text(2, 200), 2, seed) for seed in range(50)),
    ]
    edges = list(
        config.links(
            config.shingle_sets([text.encode() for text in texts]), np.arange(51)
        )
    )
    assert len(edges) == 49 and {node for edge in edges for node in edge} == set(
        range(1, 51)
    )


def test_job_matches_reference_sql(spark, sample_dir):
    expected = run_reference_query(
        sample_dir, "documents", statements.NEAR_DUPLICATE_GROUPS
    )
    assert_same_rows(jobs.minhash_near_dedup(spark, sample_dir), expected)
