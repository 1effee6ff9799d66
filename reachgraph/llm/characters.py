"""Convert text to code point arrays with normalized case, punctuation and whitespace."""

from __future__ import annotations

import sys
import unicodedata
from functools import cache

import numpy as np

SPACE = ord(" ")
_MULTIPLIER = np.uint32(0x9E3779B1)


@cache
def folding_table(categories: str) -> np.ndarray:
    """Build a table that lowercases these Unicode major categories and maps the rest to a space."""
    code_points = [
        code_point
        for code_point in range(sys.maxunicode + 1)
        if unicodedata.category(chr(code_point))[0] in categories
    ]
    table = np.full(sys.maxunicode + 1, SPACE, np.uint32)
    table[code_points] = [ord(chr(code_point).lower()[0]) for code_point in code_points]
    return table


def fold(text: str, table: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the normalized code points and a mask of the input positions retained.

    Leading spaces are dropped and consecutive spaces are collapsed into one.
    """
    code_points = table.take(np.frombuffer(text.encode("utf-32-le"), "<u4"))
    in_word = code_points != SPACE
    keep_mask = in_word.copy()
    keep_mask[1:] |= in_word[:-1]
    return code_points[keep_mask], keep_mask


def ngram_hashes(code_points: np.ndarray, max_n: int) -> list[np.ndarray]:
    """Compute 32-bit hashes of all n-grams for n from 1 to ``max_n``. Use their high bits."""
    hashes = [code_points * _MULTIPLIER]
    for n in range(1, max_n):
        next_hashes = hashes[-1][:-1] + code_points[n:]
        next_hashes *= _MULTIPLIER
        hashes.append(next_hashes)
    return hashes


def decoded(texts: list[bytes]) -> list[str]:
    """Decode UTF-8 texts, substituting the replacement character for invalid byte sequences."""
    return [data.decode(errors="replace") for data in texts]
