"""Byte-level byte-pair encoding and decoding of whole texts.

A task splits its texts into words, encodes each distinct word once, and spreads the ids back over the texts.
Distinct words are encoded together: words of similar length form the padded rows of a matrix of ids, and in each
round every row merges its leftmost pair of lowest rank. Finished rows leave the matrix. Very long words, which would
take a round for each letter, merge the same pairs from a queue.
"""

from __future__ import annotations

import base64
import json
from collections.abc import Iterator
from functools import cache
from heapq import heapify, heappop, heappush

import numpy as np
import pyarrow as pa
from pyspark.sql import functions as F

from contrail.llm.chars import LETTER, SPACE, STOP, char_kinds, chunks, code_points, span_hashes, take_ragged

NO_MERGE = np.int32(2**31 - 1)


def read_ranks(path: str) -> dict[bytes, int]:
    """Token bytes and their ids from a rank file (``.tiktoken``) or a byte-level ``tokenizers`` file (``.json``).

    A ``.json`` vocabulary writes each byte as a printable character: itself where it is printable Latin-1, else
    the next free character from 256 on. Its added tokens are left out, so their text is ordinary text.
    """
    if not path.endswith(".json"):
        with open(path, "rb") as lines:
            return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
    printable = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    hidden = [b for b in range(256) if b not in printable]
    byte_of = {chr(b): b for b in printable} | {chr(256 + i): b for i, b in enumerate(hidden)}
    with open(path, encoding="utf-8") as file:
        spec = json.load(file)
    added = {token["content"] for token in spec["added_tokens"]}
    return {bytes(map(byte_of.get, t)): i for t, i in spec["model"]["vocab"].items() if t not in added}


def word_starts(codes: np.ndarray) -> np.ndarray:
    """Whether a word starts at each character.

    Words are contractions, or runs of letters, of numbers or of other signs, each with one space before it if
    there is one; further white space forms words of its own.
    """
    kinds = char_kinds()[codes]
    starts = np.ones(len(codes), bool)
    starts[1:] = (kinds[1:] != kinds[:-1]) | (kinds[1:] == STOP)
    # The last white space before a sign stands apart from the rest; a plain space joins what follows.
    last = np.flatnonzero((kinds[:-1] == SPACE) & (kinds[1:] != SPACE) & (kinds[1:] != STOP))
    starts[last] = True
    starts[last[codes[last] == ord(" ")] + 1] = False
    # Contractions: 's 't 'm 'd 're 've 'll
    marks = np.flatnonzero(codes == ord("'"))
    marks = marks[starts[marks]]
    first, second = codes[marks + 1], codes[marks + 2]
    short = np.isin(first, [ord(c) for c in "stmd"])
    long = np.zeros(len(marks), bool)
    for a, b in ("re", "ve", "ll"):
        long |= (first == ord(a)) & (second == ord(b))
    marks, length = marks[short | long], np.where(short, 2, 3)[short | long]
    starts[marks + 1] = False
    rest = marks + length
    starts[rest[kinds[rest] == LETTER]] = True
    return starts


class Encoder:
    """Encodes and decodes with one vocabulary; a rank is also the id of the merged token."""

    def __init__(self, ranks: dict[bytes, int]):
        self.ranks = ranks
        self.byte_ids = np.array([ranks[bytes([b])] for b in range(256)], np.int32)
        pairs = [
            (ranks[token[:cut]] << 32 | ranks[token[cut:]], rank)
            for token, rank in ranks.items()
            for cut in range(1, len(token))
            if token[:cut] in ranks and token[cut:] in ranks
        ]
        self._build_pairs(np.array(pairs, np.uint64).reshape(-1, 2))
        by_id = [b""] * (max(ranks.values()) + 1)
        for token, rank in ranks.items():
            by_id[rank] = token
        self.token_bytes = np.frombuffer(b"".join(by_id), np.uint8)
        self.token_lengths = np.fromiter(map(len, by_id), np.int64, len(by_id))
        self.token_starts = np.cumsum(self.token_lengths) - self.token_lengths
        self._forget()

    def _build_pairs(self, pairs: np.ndarray) -> None:
        """A hash table from pairs of ids to the merged id, with linear probing."""
        self.bits = max(4, int(4 * len(pairs)).bit_length())
        self.keys = np.full(1 << self.bits, 2**64 - 1, np.uint64)
        self.merged = np.full(1 << self.bits, NO_MERGE, np.int32)
        slots = self._slots(pairs[:, 0])
        while len(pairs):
            free = self.merged[slots] == NO_MERGE
            _, firsts = np.unique(slots, return_index=True)
            placed = np.zeros(len(pairs), bool)
            placed[firsts] = free[firsts]
            self.keys[slots[placed]] = pairs[placed, 0]
            self.merged[slots[placed]] = pairs[placed, 1].astype(np.int32)
            pairs, slots = pairs[~placed], (slots[~placed] + 1) & (len(self.keys) - 1)

    def _slots(self, keys: np.ndarray) -> np.ndarray:
        return ((keys * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(64 - self.bits)).astype(np.int64)

    def pair_ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """The merged id of each pair, or ``NO_MERGE``; negative ids are padding."""
        keys = left.astype(np.uint64) << np.uint64(32) | (right.astype(np.uint64) & np.uint64(0xFFFFFFFF))
        slots = self._slots(keys)
        found = np.where(self.keys[slots] == keys, self.merged[slots], NO_MERGE)
        open_ = np.flatnonzero((self.keys[slots] != keys) & (self.merged[slots] != NO_MERGE))
        while len(open_):
            slots[open_] = (slots[open_] + 1) & (len(self.keys) - 1)
            at, wanted = slots[open_], keys[open_]
            hit = self.keys[at] == wanted
            found[open_[hit]] = self.merged[at[hit]]
            open_ = open_[~hit & (self.merged[at] != NO_MERGE)]
        return found

    def encode_words(self, words: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all words one after another, and how many each word has."""
        sizes = np.fromiter(map(len, words), np.int64, len(words))
        data = np.frombuffer(b"".join(words), np.uint8)
        begins = np.cumsum(sizes) - sizes
        counts = np.zeros(len(words), np.int64)
        done_rows, done_ids = [], []
        for row in np.flatnonzero(sizes > LONG_WORD):
            ids = self._merge_long(words[row])
            counts[row] = len(ids)
            done_rows.append(np.array([row]))
            done_ids.append(np.array(ids, np.int32))
        width = 1
        while width // 2 < min(sizes.max(initial=0), LONG_WORD):
            bucket = np.flatnonzero((sizes > width // 2) & (sizes <= width))
            step = max(1, CELLS // width)
            for low in range(0, len(bucket), step):
                for rows, ids, lengths in self._merge(data, begins, sizes, bucket[low : low + step], width):
                    counts[rows] = lengths
                    done_rows.append(rows)
                    done_ids.append(ids)
            width *= 2
        if not done_rows:
            return np.zeros(0, np.int32), counts
        order = np.concatenate(done_rows)
        lengths = counts[order]
        starts = np.zeros(len(words), np.int64)
        starts[order] = np.cumsum(lengths) - lengths
        return take_ragged(np.concatenate(done_ids), starts, counts), counts

    def _merge_long(self, word: bytes) -> list[int]:
        """Ids of one word; the pair of lowest rank comes first from the queue, and of equal ones the leftmost."""
        size, rank_of = len(word), self.ranks.get
        after, before = list(range(1, size + 1)), list(range(-1, size))  # neighbours of the part at each place
        queue = [(rank, at) for at in range(size - 1) if (rank := rank_of(word[at : at + 2])) is not None]
        heapify(queue)
        while queue:
            rank, at = heappop(queue)
            second = after[at]
            # A part that has been merged in the meantime, or whose neighbour has, stands for another pair.
            if not 0 < second < size or rank_of(word[at : after[second]]) != rank:
                continue
            end = after[at] = after[second]
            after[second] = 0
            if end < size:
                before[end] = at
                if (rank := rank_of(word[at : after[end]])) is not None:
                    heappush(queue, (rank, at))
            if at and (rank := rank_of(word[before[at] : end])) is not None:
                heappush(queue, (rank, before[at]))
        ids, at = [], 0
        while at < size:
            ids.append(self.ranks[word[at : after[at]]])
            at = after[at]
        return ids

    def _merge(self, data, begins, sizes, rows, width) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """Merge the words ``rows`` as one matrix; yields finished rows with their ids and lengths."""
        columns = np.arange(width)
        lengths = sizes[rows]
        inside = columns < lengths[:, None]
        ids = np.full((len(rows), width + 1), -1, np.int32)
        ids[:, :width][inside] = self.byte_ids[data[(begins[rows][:, None] + columns)[inside]]]
        ranks = np.full((len(rows), width + 1), NO_MERGE, np.int32)
        paired = np.nonzero(columns + 1 < lengths[:, None])
        ranks[paired] = self.pair_ranks(ids[paired], ids[paired[0], paired[1] + 1])
        while len(rows):
            at = ranks.argmin(axis=1)
            best = ranks[np.arange(len(rows)), at]
            done = best == NO_MERGE
            if done.any():
                kept = columns < lengths[done][:, None]
                yield rows[done], ids[done][:, :width][kept], lengths[done]
                rows, lengths, ids, ranks, at, best = (x[~done] for x in (rows, lengths, ids, ranks, at, best))
                if not len(rows):
                    return
            every = np.arange(len(rows))
            moved = columns + (columns > at[:, None])
            ids[:, :width] = np.take_along_axis(ids, moved, 1)
            ranks[:, :width] = np.take_along_axis(ranks, moved, 1)
            lengths = lengths - 1
            ids[every, at] = best
            ranks[every, at] = NO_MERGE
            right = np.flatnonzero(at + 1 < lengths)
            ranks[right, at[right]] = self.pair_ranks(best[right], ids[right, at[right] + 1])
            left = np.flatnonzero(at > 0)
            ranks[left, at[left] - 1] = self.pair_ranks(ids[left, at[left] - 1], best[left])

    def _forget(self) -> None:
        """Start with no known words. Known words are sorted by hash; each is a run of ``known_ids``."""
        self.known_hashes = np.zeros(0, np.uint64)
        self.known_starts = self.known_counts = np.zeros(0, np.int64)
        self.known_ids = np.zeros(0, np.int32)

    def _known(self, hashes: np.ndarray, joined: str, begins: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """Where each of the distinct words stands among the known ones, after encoding those not yet known."""
        if len(self.known_ids) > KNOWN_IDS:
            self._forget()
        at = np.searchsorted(self.known_hashes, hashes)
        new = np.ones(len(hashes), bool)
        old = np.flatnonzero(at < len(self.known_hashes))
        new[old] = self.known_hashes[at[old]] != hashes[old]
        spans = zip(begins[new].tolist(), ends[new].tolist())
        ids, counts = self.encode_words([joined[a:b].encode() for a, b in spans])
        starts = np.cumsum(counts) - counts + len(self.known_ids)
        self.known_ids = np.concatenate([self.known_ids, ids])
        self.known_hashes = np.insert(self.known_hashes, at[new], hashes[new])
        self.known_starts = np.insert(self.known_starts, at[new], starts)
        self.known_counts = np.insert(self.known_counts, at[new], counts)
        return at + np.cumsum(new) - new

    def encode(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all texts one after another, and how many each text has."""
        all_ids, all_counts = [np.zeros(0, np.int32)], [np.zeros(0, np.int64)]
        for group in chunks(texts):
            joined, codes, stops = code_points(group)
            begins = np.flatnonzero(word_starts(codes))
            ends = np.append(begins[1:], len(codes))
            real = codes[begins] != 0x110000
            begins, ends = begins[real], ends[real]
            hashes, firsts, which = np.unique(
                span_hashes(codes, begins, ends), return_index=True, return_inverse=True
            )
            at = self._known(hashes, joined, begins[firsts], ends[firsts])[which]
            per_word = self.known_counts[at]
            all_ids.append(take_ragged(self.known_ids, self.known_starts[at], per_word))
            sums = np.append(0, np.cumsum(per_word))
            words_before = np.searchsorted(begins, stops)
            all_counts.append(np.diff(sums[words_before], prepend=0))
        return np.concatenate(all_ids), np.concatenate(all_counts)

    def decode(self, ids: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Bytes of all texts one after another, and how many each text has."""
        ends = np.cumsum(counts)
        end_bytes = np.zeros(len(counts), np.int64)
        parts, done = [np.zeros(0, np.uint8)], 0
        for low in range(0, len(ids), DECODED_IDS):
            part = ids[low : low + DECODED_IDS]
            lengths = self.token_lengths[part]
            sums = np.append(0, np.cumsum(lengths))
            ended = slice(*np.searchsorted(ends, [low, low + len(part)], "right"))
            end_bytes[ended] = done + sums[ends[ended] - low]
            parts.append(take_ragged(self.token_bytes, self.token_starts[part], lengths))
            done += len(parts[-1])
        return np.concatenate(parts), np.diff(end_bytes, prepend=0)


# Bytes of the longest word that is merged in a matrix (a power of two).
LONG_WORD = 512
# Ids in one matrix; about 40 bytes of working memory each.
CELLS = 1_000_000
# Ids decoded at once; about 80 bytes of working memory each.
DECODED_IDS = 250_000
# A worker forgets the words it has encoded when their ids exceed this number (about 40 MB).
KNOWN_IDS = 4_000_000


@cache
def encoder(path: str) -> Encoder:
    """The encoder of a vocabulary file, built once in each Python worker."""
    return Encoder(read_ranks(path))


def encode_texts(vocabulary: str):
    """A column function from texts to their token ids; a null text is empty and gives no ids."""

    @F.arrow_udf("array<int>")
    def ids(texts: pa.Array) -> pa.Array:
        flat, counts = encoder(vocabulary).encode([text or "" for text in texts.to_pylist()])
        return pa.ListArray.from_arrays(pa.array(np.append(0, np.cumsum(counts)), pa.int32()), pa.array(flat))

    return ids


def decode_ids(vocabulary: str):
    """A column function from token ids back to the UTF-8 bytes they stand for; null gives no bytes."""

    @F.arrow_udf("binary")
    def data(ids: pa.Array) -> pa.Array:
        counts = ids.value_lengths().fill_null(0).to_numpy(zero_copy_only=False)
        flat, sizes = encoder(vocabulary).decode(ids.flatten().to_numpy(zero_copy_only=False), counts)
        ends = np.append(0, np.cumsum(sizes))
        buffers = [None, pa.py_buffer(ends), pa.py_buffer(flat)]
        return pa.Array.from_buffers(pa.large_binary(), len(counts), buffers).cast(pa.binary())

    return data
