"""Token counts of a text's sections, from one encoding of the whole text.

Encoding each section by itself would give other tokens at its ends. Here the whole text is encoded once, each token
keeps the span of characters it covers, and the spans are joined to the sections.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import functions as F

from contrail.llm.bpe import Encoder, encoder
from contrail.llm.chars import chunks

RULES = ("start", "end")


def token_characters(text_bytes: np.ndarray, lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The number of the character that holds each token's first byte, and that of its last byte."""
    characters = np.cumsum((text_bytes & 0xC0) != 0x80) - 1
    ends = np.cumsum(lengths)
    return characters[ends - lengths], characters[ends - 1]


def count_tokens(
    coder: Encoder, texts: list[str], per_text: np.ndarray, lengths: np.ndarray, rule: str
) -> np.ndarray:
    """The number of tokens in each section; ``per_text`` says how many of the ``lengths`` belong to each text."""
    ids, _ = coder.encode(texts)
    data = np.frombuffer("".join(texts).encode(), np.uint8)
    first, last = token_characters(data, coder.token_lengths[ids])
    # Positions run on from text to text; a section never reaches into the next text.
    sizes = np.fromiter(map(len, texts), np.int64, len(texts))
    begins = np.cumsum(sizes) - sizes
    owner = np.repeat(np.arange(len(texts)), per_text)
    before = np.append(0, np.cumsum(lengths))
    starts = before[:-1] - before[np.cumsum(per_text) - per_text][owner]
    limits = begins[owner] + np.minimum(np.stack([starts, starts + lengths]), sizes[owner])
    low, high = np.searchsorted(first if rule == "start" else last, limits)
    return high - low


def section_tokens(vocabulary: str, rule: str = "start"):
    """A column function from a text and the lengths of its sections to the number of tokens in each section.

    Sections follow one another from the text's first character. A token that crosses from one section into another
    counts for the section of its first character (``rule="start"``) or of its last (``"end"``), so each token counts
    once. Tokens past the last section don't count; a section without characters, or past the text's end, has none. A
    null text is empty; null lengths give no counts, and a null length is zero.
    """
    if rule not in RULES:
        raise ValueError(f"rule must be one of {RULES}")

    @F.arrow_udf("array<long>")
    def counts(texts: pa.Array, sections: pa.Array) -> pa.Array:
        coder = encoder(vocabulary)
        per_text = sections.value_lengths().fill_null(0).to_numpy(zero_copy_only=False)
        lengths = sections.flatten().fill_null(0).to_numpy(zero_copy_only=False)
        ends = np.append(0, np.cumsum(per_text))
        found, row = [np.zeros(0, np.int64)], 0
        for group in chunks([text or "" for text in texts.to_pylist()]):
            rows = slice(row, row + len(group))
            row += len(group)
            found.append(count_tokens(coder, group, per_text[rows], lengths[ends[rows.start] : ends[row]], rule))
        offsets = pa.array(ends, pa.int32(), mask=np.append(sections.is_null(), False))
        return pa.ListArray.from_arrays(offsets, pa.array(np.concatenate(found)))

    return counts
