"""Token ids of texts by a tokenizer that treats white space as a border and drops it.

Every distinct word of a block of texts is then encoded once. Words of common letters are encoded
many at a time, apart from punctuation behind them; the tokens that end a word tell their ids apart.
"""

from __future__ import annotations

import functools
import os
import re
import string
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

#: Bytes of text that a task works on at a time, unless one text is longer.
BLOCK_BYTES = 24_000_000
WORD_END = "</w>"
#: Latin letters that lower case leaves single characters.
LETTERS = "A-Za-zÀ-ÖØ-öø-įı-ſ"
PARTS = rf"^(?P<stem>[{LETTERS}]+)(?P<tail>[{re.escape(string.punctuation.replace("'", ''))}]*)$"
TOGETHER = 200


def blocks(batch: pa.RecordBatch, column: str, size: int = BLOCK_BYTES) -> Iterator[pa.RecordBatch]:
    """Slices of a batch with about ``size`` bytes of text each."""
    block = np.cumsum(pc.binary_length(batch[column]).to_numpy().astype(np.int64)) // size
    cuts = np.flatnonzero(np.diff(block, prepend=-1, append=-1))
    for start, end in zip(cuts[:-1], cuts[1:], strict=True):
        yield batch.slice(start, end - start)


class WordTokenizer:
    """Encodes texts by way of their distinct words; the ids equal those of whole texts."""

    def __init__(self, model: bytes):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # tasks already use all cores
        self.tokenizer = Tokenizer.from_buffer(model)
        self.tokenizer.encode_special_tokens = True
        vocabulary = self.tokenizer.get_vocab()
        self.ends = np.zeros(max(vocabulary.values()) + 1, bool)
        self.ends[[number for token, number in vocabulary.items() if token.endswith(WORD_END)]] = True

    def _encode(self, texts: list[str]) -> list[np.ndarray]:
        return [np.array(x.ids, "<u4") for x in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]

    def _each(self, words: pa.Array) -> pa.Array:
        """Ids of every word, as bytes."""
        return pa.array([ids.tobytes() for ids in self._encode(words.to_pylist())], pa.binary())

    def _letters(self, words: pa.Array) -> pa.Array:
        """The same for words of letters, each of which has one token that ends a word."""
        every = words.to_pylist()
        ids = self._encode([" ".join(every[at : at + TOGETHER]) for at in range(0, len(every), TOGETHER)])
        ids = np.concatenate([np.empty(0, "<u4"), *ids])
        ends = np.flatnonzero(self.ends[ids]) + 1
        if len(ends) != len(every):
            return self._each(words)
        offsets = np.r_[0, 4 * ends].astype(np.int32)
        return pa.Array.from_buffers(pa.binary(), len(every), [None, pa.py_buffer(offsets), pa.py_buffer(ids)])

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all texts in one array, and how many of them each text has. No special tokens are added."""
        split = pc.ascii_split_whitespace(texts)
        words = split.flatten().dictionary_encode()
        parts = pc.extract_regex(words.dictionary, PARTS)
        plain = parts.is_valid()
        stems, tails = (pc.struct_field(parts.filter(plain), name).dictionary_encode() for name in ("stem", "tail"))
        joined = pc.binary_join_element_wise(
            self._letters(stems.dictionary).take(stems.indices), self._each(tails.dictionary).take(tails.indices), b""
        )
        ids = pa.concat_arrays([joined, self._each(words.dictionary.filter(pc.invert(plain)))])
        order = np.argsort(~plain.to_numpy(zero_copy_only=False), kind="stable")
        place = np.empty(len(order), np.int64)
        place[order] = np.arange(len(order))
        found = ids.take(pa.array(place[words.indices.to_numpy()]))
        before = np.r_[0, np.cumsum(pc.binary_length(found).to_numpy() // 4)]
        last = np.cumsum(split.value_lengths().to_numpy())
        flat = np.frombuffer(b"" if not len(found) else found.buffers()[2], "<u4", count=int(before[-1]))
        return flat, np.diff(before[last], prepend=0)


@functools.lru_cache(maxsize=2)
def word_tokenizer(model: bytes) -> WordTokenizer:
    """One tokenizer per Python worker and tokenizer file."""
    return WordTokenizer(model)
