"""A byte-level BPE tokenizer, loaded from a file of ranked tokens."""

from __future__ import annotations

import base64
import os
import re
from collections.abc import Mapping
from dataclasses import dataclass
from functools import cached_property
from pathlib import Path

import tiktoken

DEFAULT_VOCAB_FILE = "byte_bpe_50k.tiktoken"
# The GPT-2 pre-tokenization pattern, which splits a text before BPE merges are applied.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

_CHUNK_CHARS = 100_000
_WORD_END_PATTERN = re.compile(r"(?<=\S)[ \n]")


@dataclass(frozen=True)
class Tokenizer:
    """A BPE tokenizer. The vocabulary is serialized with tasks, so only the driver needs its file."""

    ranks: Mapping[bytes, int]
    pattern: str = SPLIT_PATTERN

    @classmethod
    def load(cls, path: str | None = None, pattern: str = SPLIT_PATTERN) -> Tokenizer:
        """Load a file with one base64 token and rank per line, by default from ``TOKENIZER_DIR``."""
        if path is None and "TOKENIZER_DIR" not in os.environ:
            raise ValueError("give the path of a token file, or set TOKENIZER_DIR")
        fields = (
            Path(path or Path(os.environ["TOKENIZER_DIR"], DEFAULT_VOCAB_FILE))
            .read_bytes()
            .split()
        )
        return cls(
            dict(zip(map(base64.b64decode, fields[::2]), map(int, fields[1::2]))),
            pattern,
        )

    @cached_property
    def end_of_text(self) -> int:
        """The end-of-text token id, one past the highest vocabulary id. Also used for padding."""
        return max(self.ranks.values()) + 1

    def encode(self, text: str) -> list[int]:
        """Return the token ids of ``text``, followed by ``end_of_text``.

        The pre-tokenizer overflows its stack on runs of a million similar characters, so long texts
        are encoded in chunks. Chunks end at a nearby word boundary if there is one, which leaves
        the tokenization unchanged.
        """
        ids, start = [], 0
        while start < len(text):
            word_end = _WORD_END_PATTERN.search(
                text, start + _CHUNK_CHARS, start + 2 * _CHUNK_CHARS
            )
            end = word_end.start() if word_end else start + 2 * _CHUNK_CHARS
            ids += self._encoding.encode_ordinary(text[start:end])
            start = end
        ids.append(self.end_of_text)
        return ids

    @cached_property
    def _encoding(self) -> tiktoken.Encoding:
        return tiktoken.Encoding(
            "bpe", pat_str=self.pattern, mergeable_ranks=self.ranks, special_tokens={}
        )
