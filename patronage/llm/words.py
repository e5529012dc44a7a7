"""Byte-level text helpers shared by the corpus operators' Arrow functions.

Texts reach these helpers as UTF-8 bytes, so ASCII rules (lower-casing A-Z, splitting on ASCII
separators) run as C-speed byte operations and never touch other characters.
"""

from __future__ import annotations

from itertools import repeat

import numpy as np
import pyarrow as pa

# A word is a run of ASCII digits, ASCII letters (lower-cased) and any non-ASCII characters.
_WORD_BYTES = bytes(
    b + 32 if 0x41 <= b <= 0x5A else b if 0x30 <= b <= 0x39 or 0x61 <= b <= 0x7A or b >= 0x80 else 0x20
    for b in range(256)
)


def plain_words(raw: bytes) -> list[bytes]:
    """The lower-cased words of a text, punctuation and white space dropped."""
    return raw.translate(_WORD_BYTES).split()


def spaced_words(raw: bytes) -> list[bytes]:
    """The lower-cased words of a text as separated by white space, punctuation kept."""
    return raw.lower().split()


def utf8_values(texts: pa.Array) -> list[bytes]:
    """The texts of an Arrow column as UTF-8 bytes; null texts are empty."""
    return [raw or b"" for raw in texts.cast(pa.binary()).to_pylist()]


def word_numbers(words: list[bytes], vocabulary: dict[bytes, int]) -> np.ndarray:
    """The number of each word in a vocabulary; -1 for others."""
    return np.fromiter(map(vocabulary.get, words, repeat(-1)), np.int64, len(words))
