"""Test suffix arrays, FM-indexes and substring deduplication against brute-force window counts."""

import hashlib
import os
import random
from collections import Counter
from itertools import groupby

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from streetledger.llm import corpus, jobs, passages, statements
from streetledger.llm.arrays import lengths_to_offsets
from streetledger.llm.fm_index import FMIndex, WaveletTree
from streetledger.llm.repeated_bytes import (
    longest_previous_factors,
    remove_repeated_bytes,
)
from streetledger.llm.repeated_words import remove_repeated_words
from streetledger.llm.suffixes import SuffixArray
from streetledger.llm.texts import ByteSequences
from tests.builders import read_stored_rows
from tests.compare import assert_same_rows, collect_rows
from tests.llm.corpora import (
    make_documents_df,
    edge_case_rows,
    random_text,
    run_reference_query,
    split_words,
)

SYMBOLS = st.lists(st.integers(1, 3), min_size=1, max_size=40)
hypothesis_settings = settings(deadline=None, database=None, max_examples=200)


@hypothesis_settings
@given(SYMBOLS, st.integers(1, 45))
def test_suffixes_are_sorted_up_to_depth(symbols, depth):
    suffixes = SuffixArray(np.array(symbols), depth)
    expected_order = sorted(
        range(len(symbols)), key=lambda pos: symbols[pos : pos + depth]
    )
    assert suffixes.order.tolist() == expected_order
    expected_lcp = [
        len(os.path.commonprefix([symbols[a : a + depth], symbols[b : b + depth]]))
        for a, b in zip(expected_order, expected_order[1:], strict=False)
    ]
    assert (
        suffixes.common_prefixes(suffixes.order[:-1], suffixes.order[1:]).tolist()
        == expected_lcp
    )


@hypothesis_settings
@given(st.lists(SYMBOLS.map(bytes), min_size=1, max_size=4), st.integers(1, 9))
def test_longest_previous_factors_match_brute_force(texts, depth):
    concatenated = b"".join(texts)
    starts, lengths, sources = longest_previous_factors(ByteSequences(texts), depth)
    assert len(starts) == sum(max(0, len(text) - depth + 1) for text in texts)
    for start, length, source in zip(starts, lengths, sources, strict=True):
        substring = concatenated[start : start + depth]
        earlier_matches = [
            os.path.commonprefix([substring, concatenated[pos:]])
            for pos in starts
            if pos < start
        ]
        assert length == max(map(len, earlier_matches), default=0)
        assert concatenated[source : source + length] == substring[:length]


@hypothesis_settings
@given(st.lists(st.integers(0, 11), max_size=200))
def test_wavelet_tree_rank_matches_prefix_counts(symbols):
    tree = WaveletTree(np.array(symbols, np.int32), 12)
    positions = np.arange(len(symbols) + 1)
    for symbol in range(12):
        ranks = tree.rank(np.full(len(positions), symbol), positions)
        assert ranks.tolist() == [symbols[:pos].count(symbol) for pos in positions]


@hypothesis_settings
@given(
    st.lists(SYMBOLS, max_size=3),
    st.lists(st.integers(0, 3), min_size=1),
    st.integers(1, 3),
)
def test_matching_statistics_match_brute_force(texts, query, min_occurrences):
    texts = [*texts, [1, 2, 3]]
    index = FMIndex(np.concatenate(texts), lengths_to_offsets([*map(len, texts)]))
    counts = Counter(
        tuple(t[a:b]) for t in texts for b in range(len(t) + 1) for a in range(b)
    )
    expected = [
        sum(
            counts[tuple(text[start:end])] >= min_occurrences
            for end in range(start + 1, len(text) + 1)
        )
        for text in (query, texts[0])
        for start in range(len(text))
    ]
    offsets = lengths_to_offsets([len(query), len(texts[0])])
    actual = index.matching_statistics(
        np.array(query + texts[0]), offsets, min_occurrences
    )
    assert actual.tolist() == expected
    long_matches = index.matching_statistics(
        np.array(query + texts[0]), offsets, min_occurrences, 4
    )
    assert (long_matches * (long_matches >= 4) == actual * (actual >= 4)).all()


def brute_force_repeat_masks(
    texts: list, window: int, keep_first: bool = False
) -> list[list[bool]]:
    """Return a mask for each text marking the symbols covered by a repeated window."""
    window_hashes = [
        [hash(t[pos : pos + window]) for pos in range(len(t) - window + 1)]
        for t in texts
    ]
    counts = Counter(h for hashes in window_hashes for h in hashes)
    seen = set()
    masks = []
    for text, hashes in zip(texts, window_hashes, strict=True):
        masks.append(np.zeros(len(text), bool))
        for pos, window_hash in enumerate(hashes):
            if counts[window_hash] > 1:
                masks[-1][pos : pos + window] |= window_hash in seen or not keep_first
                seen.add(window_hash)
    return [mask.tolist() for mask in masks]


def mask_to_spans(mask: list[bool]) -> list[tuple[int, int]]:
    runs = (
        list(run)
        for is_masked, run in groupby(range(len(mask)), mask.__getitem__)
        if is_masked
    )
    return [(run[0], run[-1] + 1) for run in runs]


def drop_masked_symbols(text, mask: list[bool]) -> list:
    return [
        symbol for symbol, is_masked in zip(text, mask, strict=True) if not is_masked
    ]


def test_merges_overlapping_nested_and_adjacent_spans(spark):
    rng, rows, expected = random.Random(2), [], []
    for key in range(300):
        starts = rng.choices(range(40), k=key % 12)
        spans = [(start, start + rng.randint(1, 9)) for start in starts]
        rows.append((key, spans))
        expected.append(
            (
                key,
                mask_to_spans(
                    [any(a <= pos < b for a, b in spans) for pos in range(50)]
                ),
            )
        )
    spans_df = spark.createDataFrame(
        rows, "key long, spans array<struct<begin: long, end: long>>"
    )
    assert_same_rows(passages.merge_spans(spans_df), expected)


def overlapping_repeat_rows() -> list[tuple]:
    """Build rows with substrings of varying length repeated within and across documents."""
    rng = random.Random(1)
    shared_text = random_text(0, 300)
    rows = [
        (1000 + n, f"{random_text(n, 9)} {shared_text[:150]} {random_text(-n, 9)}")
        for n in range(1, 60)
    ]
    for doc_id in range(120):
        start = rng.randrange(1200)
        base_text = random_text(100 + doc_id, rng.randrange(40))
        excerpt = shared_text[start : start + rng.randrange(90)].replace(
            " ", rng.choice(" \n"), 1
        )
        rows.append(
            (
                doc_id,
                base_text + excerpt + rng.choice(["", base_text[:70], base_text[-45:]]),
            )
        )
    periodic_texts = [f"p{n} "[: 2 + n % 3] * (5 + n) for n in range(25)]
    return [*rows, *enumerate([*periodic_texts, "q" * 40, "r" * 41, "s" * 999], 2000)]


@pytest.fixture(params=["roomy", "crowded"])
def anchors(request, monkeypatch):
    """Lower the anchor limits in the "crowded" case to force repeated repartitioning of pieces."""
    if request.param == "crowded":
        monkeypatch.setattr(passages, "ANCHOR_BYTES", 150)
        monkeypatch.setattr(passages, "VARIED_BITS", 2)


def test_removes_all_occurrences_of_repeated_bytes(spark, anchors):
    rows = [*overlapping_repeat_rows(), *edge_case_rows(long_words=20_000)]
    texts = [(row[1] or "").encode() for row in rows]
    expected = [
        (row[0], "extra", mask_to_spans(mask), bytes(drop_masked_symbols(text, mask)))
        for row, text, mask in zip(
            rows, texts, brute_force_repeat_masks(texts, 40), strict=True
        )
    ]
    deduped_df = remove_repeated_bytes(
        make_documents_df(spark, rows), 40, keep_first=False
    )
    assert_same_rows(deduped_df.select("doc_id", "key", "spans", "kept"), expected)


def test_keeps_first_occurrence_of_repeated_bytes(spark, anchors):
    rows = [*sorted(overlapping_repeat_rows()), (None, random_text(0, 300))]
    masks = brute_force_repeat_masks(
        [text.encode() for _, text in rows], 50, keep_first=True
    )
    expected = [
        (row[0], mask_to_spans(mask)) for row, mask in zip(rows, masks, strict=True)
    ]
    deduped_df = remove_repeated_bytes(
        make_documents_df(spark, [*reversed(rows), rows[0]]), 50
    )
    assert_same_rows(deduped_df.select("doc_id", "spans"), [*expected, expected[0]])


def test_whole_words_respects_word_and_character_boundaries(spark):
    shared_text = "one two three four five six"
    cjk_text = "".join(map(chr, range(0x4E00, 0x4E28)))
    texts = [f"ré {shared_text} end", f"thé {shared_text} ending", f"币{cjk_text}态"]
    texts.append("前" * 12 + f"渁{cjk_text}怂" + "後" * 3)
    deduped_df = remove_repeated_bytes(
        make_documents_df(spark, enumerate(texts)), 34, whole_words=True
    )
    expected = [*texts[:1], "thé ending", texts[2], "前" * 12 + "渁怂" + "後" * 3]
    assert_same_rows(
        deduped_df.select("doc_id", "kept"),
        [(n, t.encode()) for n, t in enumerate(expected)],
    )


def get_shuffle_bytes(plan) -> int:
    """Return the total size in bytes of the rows shuffled by an executed plan."""
    node_name = plan.nodeName()
    if node_name == "AdaptiveSparkPlan":
        return get_shuffle_bytes(plan.executedPlan())
    if node_name.endswith("QueryStage"):
        return get_shuffle_bytes(plan.plan())
    node_bytes = (
        plan.metrics().apply("dataSize").value() if node_name == "Exchange" else 0
    )
    children = plan.children()
    return node_bytes + sum(
        get_shuffle_bytes(children.apply(i)) for i in range(children.size())
    )


def sparse_repeats_case() -> tuple[list[tuple], list[tuple]]:
    """Return 200 input rows, four sharing a passage, and their expected (doc_id, spans, kept)."""
    rows = [
        (n, random_text(n, 1000) + random_text(999, 100) * (n % 50 == 0))
        for n in range(200)
    ]
    texts = [text.encode() for _, text in rows]
    return rows, [
        (row[0], mask_to_spans(mask), bytes(drop_masked_symbols(text, mask)))
        for row, text, mask in zip(
            rows, texts, brute_force_repeat_masks(texts, 400), strict=True
        )
    ]


def test_texts_without_repeated_bytes_are_not_shuffled(spark, as_if_large, monkeypatch):
    rows, expected = sparse_repeats_case()
    shuffle_sizes = []

    def record_shuffle_bytes(df):
        df.collect()
        shuffle_sizes.append(get_shuffle_bytes(df._jdf.queryExecution().executedPlan()))
        return df

    monkeypatch.setattr(
        passages,
        "stored",
        lambda spans_df: corpus.stored(record_shuffle_bytes(spans_df)),
    )
    deduped_df = record_shuffle_bytes(
        remove_repeated_bytes(make_documents_df(spark, rows), keep_first=False)
    )
    assert_same_rows(deduped_df.select("doc_id", "spans", "kept"), expected)
    search_shuffle_bytes, removal_shuffle_bytes = shuffle_sizes
    corpus_size = sum(len(text) for _, text in rows)
    assert 0 < search_shuffle_bytes < corpus_size / 10
    assert 0 < removal_shuffle_bytes < corpus_size / 10


def test_removes_repeated_bytes_without_reshuffling_texts(spark, as_if_large):
    rows = [(n, random_text(n, 1000) + random_text(999, 100)) for n in range(100)]
    deduped_df = remove_repeated_bytes(
        make_documents_df(spark, rows, clashing=False), keep_first=False
    )
    assert all(row.spans for row in deduped_df.collect())
    shuffle_bytes = get_shuffle_bytes(deduped_df._jdf.queryExecution().executedPlan())
    assert 0 < shuffle_bytes < sum(len(text) for _, text in rows) / 10
    assert not spark.catalog.listTables(pattern="texts_*")


def test_preserves_columns_of_edge_case_and_duplicate_rows(
    spark, as_if_large, monkeypatch
):
    monkeypatch.setattr(corpus, "SIEVE_WORDS", 1)
    rows = [
        *overlapping_repeat_rows(),
        *edge_case_rows(long_words=200),
        *[(None, None), (7, ""), (7, "t" * 50)] * 2,
    ]
    docs_df = make_documents_df(spark, rows).drop("spans", "kept")
    deduped_df = remove_repeated_bytes(docs_df, 40, keep_first=False)
    assert deduped_df.dtypes[:-2] == docs_df.dtypes
    assert_same_rows(deduped_df.select(docs_df.columns), docs_df)


def test_saturated_prefilter_does_not_change_results(spark, as_if_large, monkeypatch):
    monkeypatch.setattr(corpus, "SIEVE_WORDS", 1)
    rows, expected = sparse_repeats_case()
    deduped_df = remove_repeated_bytes(make_documents_df(spark, rows), keep_first=False)
    assert_same_rows(deduped_df.select("doc_id", "spans", "kept"), expected)


def test_removes_all_occurrences_of_repeated_words(spark, anchors):
    rows = [*overlapping_repeat_rows(), *edge_case_rows(long_words=70_000)]
    texts = [tuple(split_words(row[1])) for row in rows]
    expected = [
        (
            row[0],
            len(text),
            mask_to_spans(mask),
            " ".join(drop_masked_symbols(text, mask)),
        )
        for row, text, mask in zip(
            rows, texts, brute_force_repeat_masks(texts, 8), strict=True
        )
    ]
    deduped_df = remove_repeated_words(make_documents_df(spark, rows), 8)
    assert_same_rows(deduped_df.select("doc_id", "n_words", "spans", "kept"), expected)


@pytest.mark.parametrize("remove", [remove_repeated_bytes, remove_repeated_words])
def test_handles_empty_input_and_rejects_zero_window(spark, remove):
    assert not collect_rows(remove(make_documents_df(spark, [])))
    with pytest.raises(ValueError, match="window"):
        remove(make_documents_df(spark, []), 0)


def test_suffix_array_dedup_job_matches_brute_force(spark, sample_dir):
    rows = read_stored_rows(sample_dir, "documents")
    texts = [row["text"].encode() for row in rows]
    expected = [
        (
            row["doc_id"],
            len(text),
            sum(mask),
            len(mask_to_spans(mask)),
            digest.hexdigest(),
        )
        for row, text, mask in zip(
            rows, texts, brute_force_repeat_masks(texts, 400), strict=True
        )
        for digest in [hashlib.sha256(bytes(drop_masked_symbols(text, mask)))]
    ]
    assert_same_rows(jobs.suffix_array_dedup(spark, sample_dir), expected)


def test_fm_index_dedup_job_matches_reference_sql(spark, sample_dir):
    expected = run_reference_query(
        sample_dir, "documents", statements.REPEATED_WORDS_REMOVED
    )
    assert_same_rows(jobs.fm_index_dedup(spark, sample_dir), expected)
