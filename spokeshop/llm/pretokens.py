"""Split text into the pieces that a byte-level BPE vocabulary encodes one by one.

The split follows the pattern below with the character classes of the tiktoken library.
Python's own ``re`` module is much faster than a Unicode-property pattern, and its classes
agree with tiktoken's for nearly all characters in use; a text holding any other character
takes the exact, slower pattern, built from the characters tiktoken itself accepts.
"""

from __future__ import annotations

import base64
import os
import re
from functools import lru_cache

import regex
import tiktoken

# The split pattern published with the rank files.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
VOCABULARY_FILE = "byte_bpe_multi_50k.tiktoken"

_FAST = re.compile(r""" ?[^\W\d_]+|'(?:[stmd]|re|ve|ll)| ?\d+| ?(?:[^\s\w]|_)+|\s+(?!\S)|\s+""")
# The ASCII characters that are white space for Python but not for tiktoken.
_SEPARATORS = "\x1c\x1d\x1e\x1f"


def read_vocabulary(folder: str | None = None, name: str = VOCABULARY_FILE) -> bytes:
    """The rank file's content; its folder defaults to the TOKENIZER_DIR variable."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), "rb") as f:
        return f.read()


@lru_cache(maxsize=2)
def ranks(vocabulary: bytes) -> dict[bytes, int]:
    return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, vocabulary.splitlines())}


@lru_cache(maxsize=2)
def token_table(vocabulary: bytes) -> dict[int, bytes]:
    return {rank: token for token, rank in ranks(vocabulary).items()}


@lru_cache(maxsize=2)
def text_encoding(vocabulary: bytes) -> tiktoken.Encoding:
    """Encodes whole texts."""
    return tiktoken.Encoding("text", pat_str=PATTERN, mergeable_ranks=ranks(vocabulary), special_tokens={})


@lru_cache(maxsize=2)
def piece_encoding(vocabulary: bytes) -> tiktoken.Encoding:
    """Encodes one piece as a unit, without splitting it again."""
    return tiktoken.Encoding("piece", pat_str=r"(?s).+", mergeable_ranks=ranks(vocabulary), special_tokens={})


@lru_cache(maxsize=1)
def _classes() -> tuple[frozenset[str], regex.Pattern]:
    """Characters on which the fast pattern is right, and the exact pattern for the others."""
    every = "".join(chr(c) for c in range(0x110000) if not 0xD800 <= c < 0xE000)
    single_bytes = {bytes([i]): i for i in range(256)}

    def accepted(pattern: str) -> set[str]:
        e = tiktoken.Encoding("class", pat_str=pattern, mergeable_ranks=single_bytes, special_tokens={})
        return set(e.decode(e.encode_ordinary(every)))

    letters, numbers, spaces = accepted(r"\p{L}"), accepted(r"\p{N}"), accepted(r"\s")
    plane = every[: 0x10000 - 0x800]
    agreed = frozenset(
        c for c in plane
        if (c in letters) == bool(re.match(r"[^\W\d_]", c)) and (c in numbers) == bool(re.match(r"\d", c))
        and (c in spaces) == bool(re.match(r"\s", c))
    )

    def without(prop: str, known: set[str]) -> str:
        newer = set(regex.findall(prop, every)) - known
        return f"[{prop}--[{''.join(f'\\U{ord(c):08x}' for c in sorted(newer))}]]" if newer else prop

    letter, number = without(r"\p{L}", letters), without(r"\p{N}", numbers)
    exact = regex.compile(
        rf"(?V1)'s|'t|'re|'ve|'m|'ll|'d| ?{letter}+| ?{number}+| ?(?:(?!{letter}|{number})\S)+|\s+(?!\S)|\s+"
    )
    return agreed, exact


def split_text(text: str) -> list[str]:
    """The pieces of a text, which joined give the text."""
    if text.isascii() and not any(c in text for c in _SEPARATORS):
        return _FAST.findall(text)
    agreed, exact = _classes()
    return (_FAST if agreed.issuperset(text) else exact).findall(text)
