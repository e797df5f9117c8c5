"""Tokenize text with a public tokenizer file, caching each distinct word's token ids per worker."""

import os
from functools import lru_cache
from itertools import chain

import numpy as np
from tokenizers import Tokenizer

from streetledger.llm import arrays
from streetledger.llm.texts import WordSequences

# The word cache uses 16 bytes per slot and 4 bytes per token id, and is cleared when full.
MEMORY_SLOTS = 1 << 22
MEMORY_IDS = 1 << 24

_BATCH_SIZE = 1024
_PROBE_TEXT = " It's  2 o'clock,\n\n\tDr. No\r\nsaid: été ...\v\f(yes) 中文 x "


class Encoder:
    """Encodes batches of texts with the tokenizer described by the JSON `definition`.

    If the tokenizer drops whitespace and never merges across it, texts are encoded word by word.
    Token ids are then cached in an open-addressing hash table, and only cache misses are tokenized.
    """

    def __init__(self, definition: str):
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        encoded_text = self._encode([_PROBE_TEXT.encode()])
        encoded_words = self._encode(_PROBE_TEXT.encode().split())
        self._by_word = np.array_equal(encoded_text[0], encoded_words[0])
        self._forget(0)

    def encode(self, texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids, without special tokens, and the count per text."""
        if not self._by_word:
            return self._encode(texts)
        words = WordSequences(texts)
        if (
            2 * (self._words + len(words.lengths)) > len(self._keys)
            or self._filled > MEMORY_IDS
        ):
            self._forget(len(words.lengths))
        slots = self._claim(np.maximum(words.symbols, 1))
        starts, counts = self._spans.take(slots, axis=0).T
        if len(misses := np.flatnonzero(starts < 0)):
            self._learn(
                texts,
                words,
                misses[np.unique(slots[misses], return_index=True)[1]],
                slots,
            )
            starts[misses], counts[misses] = self._spans[slots[misses]].T
        ids = self._ids[arrays.concat_ranges(starts, counts)]
        return ids, np.diff(arrays.lengths_to_offsets(counts)[words.bounds])

    def _forget(self, num_words: int) -> None:
        """Reset the cache to an empty table with capacity for at least `num_words` words."""
        num_slots = max(MEMORY_SLOTS, 1 << (2 * num_words).bit_length())
        self._keys = np.zeros(num_slots, np.uint64)
        self._spans = np.full((num_slots, 2), -1, np.int32)
        self._ids = np.zeros(MEMORY_IDS, np.uint32)
        self._words = self._filled = 0

    def _claim(self, hashes: np.ndarray) -> np.ndarray:
        """Return the slot of each hash, inserting new hashes by linear probing."""
        slots = (hashes % len(self._keys)).view(np.int64)
        pending = np.flatnonzero(self._keys[slots] != hashes)
        while len(pending):
            insertable = pending[self._keys[slots[pending]] == 0]
            self._keys[slots[insertable]] = hashes[insertable]
            pending = pending[self._keys[slots[pending]] != hashes[pending]]
            slots[pending] = (slots[pending] + 1) % len(self._keys)
        return slots

    def _learn(
        self,
        texts: list[bytes],
        words: WordSequences,
        misses: np.ndarray,
        slots: np.ndarray,
    ) -> None:
        text_indices = np.searchsorted(words.bounds, misses, "right") - 1
        spans = np.column_stack(
            [text_indices, *words.byte_spans(text_indices, misses, misses + 1)]
        ).tolist()
        ids, counts = self._encode(
            [texts[i][start : start + size] for i, start, size in spans]
        )
        offsets = self._filled + arrays.lengths_to_offsets(counts)
        if offsets[-1] > len(self._ids):
            self._ids = np.pad(self._ids, (0, offsets[-1] - len(self._ids)))
        self._ids[offsets[0] : offsets[-1]] = ids
        self._words, self._filled = self._words + len(misses), offsets[-1]
        self._spans[slots[misses]] = np.column_stack([offsets[:-1], counts])

    def _encode(self, texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        encoded = []
        for start in range(0, len(texts), _BATCH_SIZE):
            decoded = [
                text.decode(errors="replace")
                for text in texts[start : start + _BATCH_SIZE]
            ]
            encodings = self._tokenizer.encode_batch_fast(
                decoded, add_special_tokens=False
            )
            encoded += [encoding.ids for encoding in encodings]
        counts = np.fromiter(map(len, encoded), np.int64, len(encoded))
        return (
            np.fromiter(chain.from_iterable(encoded), np.uint32, counts.sum()),
            counts,
        )


@lru_cache(maxsize=1)
def encoder_for(definition: str) -> Encoder:
    """Return the per-process encoder, whose word cache is reused across tasks."""
    # Spark already runs one task per core.
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    return Encoder(definition)
