"""Test that sequence packing preserves token IDs, limits padding and balances costs."""

import os
import zlib
from collections import Counter, defaultdict
from pathlib import Path

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from streetledger.llm import jobs, tokens
from streetledger.llm.packing import PackingConfig, pack_sequences
from tests.builders import read_stored_rows
from tests.compare import assert_same_rows, collect_rows
from tests.llm.corpora import make_documents_df, edge_case_rows, random_text

EDGE_CASE_FRAGMENTS = [
    " ",
    "\n",
    "\v",
    "'s",
    "'",
    "e",
    "́",
    "Σ",
    "İ",
    " ",
    "7",
    "<|endoftext|>",
    "\0",
]


def tokenizer_file(name: str = jobs.TOKENIZER_FILE) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def reference_token_ids(texts: list[str | None]) -> list[list[int]]:
    tokenizer = Tokenizer.from_file(tokenizer_file())
    encodings = tokenizer.encode_batch(
        [text or "" for text in texts], add_special_tokens=False
    )
    return [[*encoding.ids, 1] for encoding in encodings]


@pytest.mark.parametrize("name", [jobs.TOKENIZER_FILE, "byte_bpe_50k.json"])
def test_cached_encoding_matches_tokenizer(monkeypatch, name):
    monkeypatch.setattr(tokens, "MEMORY_SLOTS", 64)
    monkeypatch.setattr(tokens, "MEMORY_IDS", 100)
    tokenizer_json = Path(tokenizer_file(name)).read_text(encoding="utf-8")
    encoder = tokens.Encoder(tokenizer_json)
    tokenizer = Tokenizer.from_str(tokenizer_json)

    @settings(deadline=None, database=None, max_examples=300)
    @given(
        st.lists(
            st.lists(st.sampled_from(EDGE_CASE_FRAGMENTS) | st.text(max_size=4)).map(
                "".join
            )
        )
    )
    def assert_encodings_match(texts):
        ids, counts = encoder.encode([text.encode() for text in texts])
        expected = [
            tokenizer.encode(text, add_special_tokens=False).ids for text in texts
        ]
        assert (ids.tolist(), counts.tolist()) == (
            sum(expected, []),
            [*map(len, expected)],
        )

    assert_encodings_match()


def test_assigns_highest_cost_piece_to_lowest_cost_sequence_with_capacity():
    assignments = PackingConfig(capacity=10, quadratic=1).assign([2, 7, 4, 3, 2])
    assert [(sequence, document) for sequence, _, document, *_ in assignments] == [
        (0, 1),
        (1, 2),
        (1, 3),
        (1, 0),
        (0, 4),
    ]


def test_balances_costs_better_than_concatenation():
    config = PackingConfig()
    lengths = np.random.default_rng(0).geometric(1 / 200, 3000)
    sequence_ids, *_, piece_lengths = np.array(list(config.assign(lengths.tolist()))).T
    assert sequence_ids.max() == lengths.sum() // config.capacity
    boundaries = np.union1d(
        np.cumsum(lengths), np.arange(0, lengths.sum(), config.capacity)
    )
    baseline_costs = np.bincount(
        boundaries[:-1] // config.capacity, config.cost(np.diff(boundaries))
    )[:-1]
    assert (
        np.bincount(sequence_ids, config.cost(piece_lengths)).std()
        < 0.8 * baseline_costs.std()
    )


def test_packs_every_token_of_edge_case_rows_exactly_once(spark):
    rows = [*edge_case_rows(), *((n, random_text(n, n)) for n in range(40))]
    config = PackingConfig(capacity=64)

    def pack(docs_df):
        return pack_sequences(docs_df, tokenizer_file(), 1, config, pool_bytes=5000)

    sequences = pack(make_documents_df(spark, rows)).collect()
    actual = Counter()
    for sequence in sequences:
        ids, end_offset = np.frombuffer(sequence.ids, "<u4").tolist(), 0
        for doc_id, start, length, doc_tokens, offset in sequence.pieces:
            assert offset == end_offset
            end_offset += length
            actual.update(
                (doc_id, doc_tokens, *indexed_token)
                for indexed_token in enumerate(ids[offset:end_offset], start)
            )
        assert end_offset == len(ids) == sequence.n_tokens <= 64
    expected = zip(rows, reference_token_ids([row[1] for row in rows]), strict=True)
    assert actual == Counter(
        (r[0], len(ids), *indexed_token)
        for r, ids in expected
        for indexed_token in enumerate(ids)
    )
    assert_same_rows(
        pack(make_documents_df(spark, rows[::-1]).repartition(3)), sequences
    )
    assert not collect_rows(pack(make_documents_df(spark, [])))


def test_job_returns_all_pieces_with_low_padding(spark, sample_dir):
    docs = read_stored_rows(sample_dir, "documents")
    tokens_by_doc = dict(
        zip(
            [d["doc_id"] for d in docs],
            reference_token_ids([d["text"] for d in docs]),
            strict=True,
        )
    )
    packed_counts = Counter()
    sequence_lengths = defaultdict(int)
    for piece in sorted(jobs.cost_balanced_packing(spark, sample_dir).collect()):
        token_ids = np.array(tokens_by_doc[piece.doc_id], "<u4")
        assert (piece.start, piece.doc_tokens) == (
            packed_counts[piece.doc_id],
            len(token_ids),
        )
        assert piece.ids_crc32 == zlib.crc32(
            token_ids[piece.start : piece.start + piece.length]
        )
        packed_counts[piece.doc_id] += piece.length
        sequence_lengths[piece.sequence_id] += piece.length
    assert packed_counts == {
        doc_id: len(token_ids) for doc_id, token_ids in tokens_by_doc.items()
    }
    assert max(
        sequence_lengths.values()
    ) == 2048 and packed_counts.total() > 0.995 * 2048 * len(sequence_lengths)
