"""Byte-level BPE encoding with the vocabulary of a ``tokenizer.json`` file.

The file's own library needs about a second per megabyte of text.  A second
library gives the same ids four times as fast, and hands over the few texts
that it cannot split.
"""

from __future__ import annotations

import json
from functools import cached_property, lru_cache

import numpy as np

# How byte-level vocabularies split text into words before merging.
WORDS = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


def letter_bytes() -> dict[str, int]:
    """The printable letter that stands for each byte in a byte-level vocabulary."""
    plain = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(others)}


class ByteEncoder:
    """Token ids of texts.  ``special`` says whether the strings of special tokens in a text become those tokens."""

    def __init__(self, content: bytes, special: bool) -> None:
        import tiktoken
        known = json.loads(content)
        names = {t["content"]: t["id"] for t in known["added_tokens"]}
        letters = letter_bytes()
        self.bytes = {i: bytes(letters[c] for c in piece) for piece, i in known["model"]["vocab"].items() if piece not in names}
        self.fast = tiktoken.Encoding("byte-level", pat_str=WORDS, special_tokens=names if special else {},
                                      mergeable_ranks={piece: i for i, piece in self.bytes.items()})
        self.content, self.special = content, special

    @cached_property
    def own(self) -> object:
        """The file's own library, loaded when a text first needs it."""
        from tokenizers import Tokenizer
        own = Tokenizer.from_str(self.content.decode())
        own.encode_special_tokens = not self.special
        return own

    def encode(self, text: str) -> np.ndarray:
        try:
            ids = self.fast.encode(text, allowed_special="all", disallowed_special=())
        except ValueError:  # a very long run of white space
            ids = self.own.encode(text, add_special_tokens=False).ids
        return np.array(ids, np.uint32)


@lru_cache(2)
def byte_encoder(content: bytes, special: bool) -> ByteEncoder:
    """One encoder per worker process for the content of a tokenizer file."""
    return ByteEncoder(content, special)
