"""Brute-force reference implementations of the operators in plain Python."""

from __future__ import annotations

import os
import re
from collections import Counter
from itertools import combinations

import numpy as np
import tiktoken

from reachgraph.llm.bpe import SPLIT_PATTERN, read_vocabulary

WORD_PATTERN = re.compile(r"[^\x20\x09-\x0D]+")


def compute_text_statistics(text: str | None) -> dict:
    words = WORD_PATTERN.findall(text or "")
    lines = [line for line in (text or "").split("\n") if WORD_PATTERN.search(line)]
    ngrams = [tuple(words[start : start + 8]) for start in range(len(words) - 7)]
    counts = Counter(ngrams)
    repeated_positions = {
        start + i
        for start, ngram in enumerate(ngrams)
        if counts[ngram] > 1
        for i in range(8)
    }
    return {
        "n_words": len(words),
        "word_chars": sum(map(len, words)),
        "n_symbols": sum(character in "#*$%&|<>" for character in text or ""),
        "n_dup_lines": len(lines) - len(set(lines)),
        "n_repeat_words": len(repeated_positions),
        "base_failed": len(words) < 20
        or 100 * len(repeated_positions) > 30 * len(words),
    }


def remove_duplicate_spans(
    texts: list[str], min_length: int = 100
) -> list[tuple[list[tuple], bytes]]:
    """Deduplicate byte spans and return each text's removed spans and remaining bytes."""
    seen, results = set(), []
    for data in map(str.encode, texts):
        duplicate_mask = bytearray(len(data))
        for start in range(len(data) - min_length + 1):
            if data[start : start + min_length] in seen:
                duplicate_mask[start : start + min_length] = b"\1" * min_length
            seen.add(data[start : start + min_length])
        remaining = bytes(
            byte for byte, is_duplicate in zip(data, duplicate_mask) if not is_duplicate
        )
        results.append(
            ([match.span() for match in re.finditer(b"\1+", duplicate_mask)], remaining)
        )
    return results


def get_shingles(text: str) -> frozenset:
    words = WORD_PATTERN.findall(re.sub("[A-Z]+", lambda match: match[0].lower(), text))
    starts = range(max(len(words) - 4, 1)) if words else []
    return frozenset(" ".join(words[start : start + 5]) for start in starts)


def assign_component_ids(shingle_sets: list[frozenset]) -> list[int]:
    """Label each set with the lowest index in its connected component (Jaccard >= 0.75)."""
    component_ids = list(range(len(shingle_sets)))
    for (i, left), (j, right) in combinations(enumerate(shingle_sets), 2):
        overlap = len(left & right)
        if overlap and 100 * overlap >= 75 * (len(left) + len(right) - overlap):
            min_id, max_id = sorted((component_ids[i], component_ids[j]))
            component_ids = [
                min_id if label == max_id else label for label in component_ids
            ]
    return component_ids


def min_substring_edit_distance(passage: str, text: str) -> int:
    """Return the minimum edit distance between the passage and any substring of the text."""
    code_points = np.array([*map(ord, text)], int)
    offsets = np.arange(len(text) + 1)
    row = np.zeros(len(text) + 1, int)
    for character in passage:
        next_row = row + 1
        next_row[1:] = np.minimum(
            next_row[1:], row[:-1] + (code_points != ord(character))
        )
        row = np.minimum.accumulate(next_row - offsets) + offsets
    return int(row.min())


def load_vocabulary(name: str) -> list[bytes]:
    return read_vocabulary(os.path.join(os.environ["TOKENIZER_DIR"], name))


def build_encoder(name: str) -> tiktoken.Encoding:
    ranks = {token: rank for rank, token in enumerate(load_vocabulary(name))}
    return tiktoken.Encoding(
        name, pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )
