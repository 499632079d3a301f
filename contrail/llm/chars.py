"""Many texts as one array of code points, so that tasks split and hash words without a Python loop per word.

Texts are joined into one array with a stop mark after each; all positions below index that array.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache

import numpy as np
import regex

STOP_MARK = 0x110000  # one past the last code point, so no text holds it
LETTER, NUMBER, SPACE, OTHER, STOP = range(5)

# Texts handled at once; at about 60 bytes of working memory a character this stays near 60 MB.
CHUNK_CHARS = 1_000_000


@cache
def char_kinds() -> np.ndarray:
    """Kind of every code point: letter, number, white space or other."""
    points = np.r_[0:0xD800, 0xE000:STOP_MARK].astype(np.uint32)
    every = points.tobytes().decode("utf-32-le")
    kinds = np.full(STOP_MARK + 1, OTHER, np.uint8)
    for kind, pattern in ((LETTER, r"\p{L}+"), (NUMBER, r"\p{N}+"), (SPACE, r"\p{White_Space}+")):
        for run in regex.finditer(pattern, every):
            kinds[points[run.start() : run.end()]] = kind
    kinds[STOP_MARK] = STOP
    return kinds


def chunks(texts: list[str], limit: int = CHUNK_CHARS) -> Iterator[list[str]]:
    """Consecutive texts in groups of about ``limit`` characters; a longer text forms a group of its own."""
    group: list[str] = []
    size = 0
    for text in texts:
        if group and size + len(text) > limit:
            yield group
            group, size = [], 0
        group.append(text)
        size += len(text)
    if group:
        yield group


def code_points(texts: list[str]) -> tuple[str, np.ndarray, np.ndarray]:
    """The joined text, its code points, and the position of the stop mark after each text.

    Two more stop marks close the array, so looking two characters ahead is always possible.
    """
    joined = "\0".join(texts) + "\0\0\0"
    codes = np.frombuffer(joined.encode("utf-32-le"), np.uint32).copy()
    stops = np.cumsum(np.fromiter(map(len, texts), np.int64, len(texts)) + 1) - 1
    codes[stops] = codes[-2:] = STOP_MARK
    return joined, codes, stops


def _scatter(values: np.ndarray) -> np.ndarray:
    """Turn each number into one that looks random (the last steps of SplitMix64), in place."""
    for shift, factor in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB)):
        values ^= values >> np.uint64(shift)
        values *= np.uint64(factor)
    values ^= values >> np.uint64(31)
    return values


def span_hashes(codes: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A 64-bit hash of each span of characters; equal spans have equal hashes wherever they stand.

    Spans are in order and don't overlap. Each character adds a number drawn from itself and its place in the span, so
    no pattern of letters makes hashes collide more often than chance.
    """
    first = np.zeros(len(codes), np.int64)
    first[starts] = starts
    mixed = (np.arange(1, len(codes) + 1) - np.maximum.accumulate(first, out=first)).astype(np.uint64)
    mixed <<= np.uint64(21)
    mixed |= codes
    sums = np.zeros(len(codes) + 1, np.uint64)
    np.cumsum(_scatter(mixed), out=sums[1:])
    return _scatter(sums[ends] - sums[starts])


def take_ragged(values: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The runs ``values[start : start + length]``, one after another."""
    ends = np.cumsum(lengths)
    total = int(ends[-1]) if len(ends) else 0
    return values[np.repeat(starts - (ends - lengths), lengths) + np.arange(total)]
