"""A byte-level BPE vocabulary that ships to executors as the bytes of its rank file."""

from __future__ import annotations

import base64
import functools
import os
import re

import numpy as np
import pyarrow as pa
import regex
import tiktoken

SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
RANK_FILE = "byte_bpe_50k.tiktoken"


def rank_file(folder: str | None = None) -> str:
    """Path of the rank file in the tokenizer folder (default: ``TOKENIZER_DIR``)."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], RANK_FILE)


def _members(ranks: dict[bytes, int], char_class: str) -> str:
    """A regex set of the characters that the tokenizer's own engine puts in a class."""
    every = "".join(map(chr, [*range(0xD800), *range(0xE000, 0x110000)]))
    probe = tiktoken.Encoding("probe", pat_str=char_class, mergeable_ranks=ranks, special_tokens={})
    codes = np.array([ord(c) for c in probe.decode(probe.encode_ordinary(every))])
    cuts = np.flatnonzero(np.diff(codes) > 1)
    firsts, lasts = codes[np.r_[0, cuts + 1]], codes[np.r_[cuts, len(codes) - 1]]
    return "".join(f"\\U{a:08x}-\\U{b:08x}" for a, b in zip(firsts, lasts, strict=True))


class Vocabulary:
    """Splits text as the tokenizer does, encodes single words and decodes ids."""

    def __init__(self, rank_bytes: bytes):
        self.ranks = {base64.b64decode(a): int(b) for a, b in map(bytes.split, rank_bytes.splitlines())}
        self.encoding = tiktoken.Encoding(
            "ranks", pat_str=SPLIT_PATTERN, mergeable_ranks=self.ranks, special_tokens={}
        )
        by_rank: list[bytes] = [b""] * (max(self.ranks.values()) + 1)
        for token, rank in self.ranks.items():
            by_rank[rank] = token
        self.token_bytes = pa.array(by_rank, pa.large_binary())
        self.token_lengths = np.array([len(x) for x in by_rank], np.int64)
        self._fast = regex.compile(SPLIT_PATTERN)

    @functools.cached_property
    def _exact(self) -> re.Pattern[str]:
        letter, number = _members(self.ranks, r"\p{L}"), _members(self.ranks, r"\p{N}")
        space = r"\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"
        pattern = SPLIT_PATTERN.replace(r"[^\s\p{L}\p{N}]", f"[^{space}{letter}{number}]")
        pattern = pattern.replace(r"\p{L}", f"[{letter}]").replace(r"\p{N}", f"[{number}]")
        return re.compile(pattern.replace(r"\s", f"[{space}]").replace(r"\S", f"[^{space}]"))

    def words(self, text: str) -> list[str]:
        """The matches of the split pattern, in order.

        Unicode versions of regex engines disagree on letters and numbers from
        U+0500 on. Texts with such characters take a pattern whose classes are
        spelled out from the tokenizer's own engine.
        """
        if text.isascii() or max(text) < "\u0500":
            return self._fast.findall(text)
        return self._exact.findall(text)

    def encode(self, text: str) -> list[int]:
        """Ids of a whole text. Long texts go word by word, as the engine's own split can overflow on them."""
        if len(text) < 100_000:
            return self.encoding.encode_ordinary(text)
        return [token for word in self.words(text) for token in self.encode_word(word)]

    def encode_word(self, word: str) -> list[int]:
        return self.encoding._encode_single_piece(word.encode())

    def decode(self, ids: pa.Array) -> pa.Array:
        """The bytes of each id: a join with the token-byte table on the rank."""
        return self.token_bytes.take(ids)


@functools.lru_cache(maxsize=2)
def vocabulary(rank_bytes: bytes) -> Vocabulary:
    """One vocabulary per Python worker and rank file."""
    return Vocabulary(rank_bytes)
