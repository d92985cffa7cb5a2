"""A byte-level BPE read from a ``tokenizers`` file, encoded by the faster of two libraries."""

from __future__ import annotations

import json
import re
from functools import cached_property

import numpy as np
import tiktoken
from tokenizers import Tokenizer

#: The split pattern of the vocabulary.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: The faster library's pattern engine runs out of stack on longer white space than a million characters.
LONG_SPACE = 500_000


def printed_bytes() -> dict[str, int]:
    """The characters that a byte-level vocabulary writes for the 256 bytes.

    Printable Latin-1 characters stand for themselves; the other bytes take the
    characters from U+0100 on, in order.
    """
    plain = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    other = [b for b in range(256) if b not in set(plain)]
    return {chr(b): b for b in plain} | {chr(0x100 + i): b for i, b in enumerate(other)}


class ByteLevel:
    """Encodes whole texts of any length; ``special`` says whether special tokens inside them are recognised."""

    def __init__(self, path: str, *, special: bool = False):
        self.path, self.special = path, special
        with open(path, encoding="utf-8") as file:
            stored = json.load(file)
        byte, added = printed_bytes(), {t["content"]: t["id"] for t in stored["added_tokens"]}
        vocabulary = {bytes(byte[c] for c in token): i for token, i in stored["model"]["vocab"].items()
                      if token not in added}
        self.fast = tiktoken.Encoding(path, pat_str=PATTERN, mergeable_ranks=vocabulary,
                                      special_tokens=added if special else {})
        self.size = 1 + max(vocabulary.values())
        self.lengths = np.zeros(self.size, np.int64)
        for token, i in vocabulary.items():
            self.lengths[i] = len(token)

    @cached_property
    def exact(self) -> Tokenizer:
        """The other library's tokenizer, which takes much memory and is rarely needed."""
        tokenizer = Tokenizer.from_file(self.path)
        tokenizer.encode_special_tokens = not self.special
        return tokenizer

    def encode(self, text: str) -> list[int]:
        if len(text) >= LONG_SPACE and re.search(rf"\s{{{LONG_SPACE}}}", text):
            return self.exact.encode(text, add_special_tokens=False).ids
        return self.fast.encode(text, allowed_special="all") if self.special else self.fast.encode_ordinary(text)
