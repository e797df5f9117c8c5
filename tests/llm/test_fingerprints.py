"""Test Order MinHash against a brute-force ranking of all k-mers in each ordering."""

import numpy as np
import pytest
from pyspark.sql.functions import col

from streetledger.llm.fingerprints import OrderMinHash, with_fingerprints
from tests.builders import make_df
from tests.compare import assert_same_rows, collect_rows
from tests.llm.corpora import make_documents_df, edge_case_rows, random_text


@pytest.mark.parametrize(
    "text", ["", "short", "a" * 500, random_text(1, 8), random_text(2, 200)], ids=len
)
def test_selected_kmers_match_brute_force_ranking(text):
    sketch = OrderMinHash(kmer_chars=4, tuple_size=3, orders=16)
    kmers = sketch._numbered_kmers(text)
    assert len(set(kmers.tolist())) == len(kmers) == max(len(text) - 3, 3)

    def rank(order: int, kmer: int) -> tuple[int, int]:
        probe_sequence = [(kmer + step * (kmer >> 16 | 1)) % 16 for step in range(16)]
        return probe_sequence.index(order), kmer

    expected = [
        sorted(range(len(kmers)), key=lambda pos: rank(order, int(kmers[pos])))[:3]
        for order in range(16)
    ]
    assert sketch._least_positions(kmers).T.tolist() == expected


def test_similarity_decreases_with_edits_reordering_and_repetition(spark):
    sketch = OrderMinHash(orders=512)
    text = random_text(3, 1000, vocabulary=10**6)
    midpoint = len(text) // 2
    other_text = random_text(4, 1000, vocabulary=10**6)
    variants = [
        text,
        text[:-400] + other_text[:400],
        text[:midpoint] + other_text[:midpoint],
        other_text,
    ]
    variants += [text[midpoint:] + text[:midpoint], text + text]
    pairs = [
        (sketch.fingerprint(text), sketch.fingerprint(variant)) for variant in variants
    ]
    similarity = sketch.likeness(col("a"), col("b"))
    scores_df = make_df(spark, "a string, b string", pairs).select(similarity)
    identical, edited, half_replaced, unrelated, reordered, doubled = np.ravel(
        collect_rows(scores_df)
    )
    assert (
        identical == 1 > edited > 0.75
        and 0.2 > half_replaced > 0.05
        and unrelated < 0.01
    )
    assert reordered == pytest.approx(0.5, abs=0.08) and doubled == pytest.approx(
        0.25, abs=0.08
    )


def test_adds_text_fingerprint_to_every_row(spark):
    rows = edge_case_rows(long_words=200_000)
    sketch = OrderMinHash()
    actual_df = with_fingerprints(make_documents_df(spark, rows)).select(
        "doc_id", "key", "fingerprint"
    )
    expected = [
        (doc_id, "extra", sketch.fingerprint(text or "")) for doc_id, text, _ in rows
    ]
    assert_same_rows(actual_df, expected)
    assert len({row[2] for row in expected}) == len({row[1] or "" for row in rows})
    assert not collect_rows(with_fingerprints(make_documents_df(spark, [])))


def test_orders_must_be_a_power_of_two():
    with pytest.raises(ValueError, match="power of two"):
        OrderMinHash(orders=48)
