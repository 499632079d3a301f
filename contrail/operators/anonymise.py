"""Replacing personal values by keyed digests, so that copies of the feeds keep their keys, gaps and repeats."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Block length of SHA-256, to which a key is padded.
BLOCK = 64


def keyed_digest(value: Column, secret: bytes) -> Column:
    """HMAC-SHA-256 of a text's bytes as 64 hexadecimal digits; NULL for NULL.

    Nobody without the secret can work out the digest of a known value.
    """
    if not 16 <= len(secret) <= BLOCK:
        raise ValueError("the secret must have 16 to 64 bytes")
    padded = secret.ljust(BLOCK, b"\0")
    inner, outer = (F.lit(bytes(b ^ pad for b in padded)) for pad in (0x36, 0x5C))
    return F.sha2(F.concat(outer, F.unhex(F.sha2(F.concat(inner, value.cast("binary")), 256))), 256)


def anonymise(rows: DataFrame, patterns: Mapping[str, str], secret: bytes) -> DataFrame:
    """``rows`` with the text columns named in ``patterns`` replaced; all rows and other columns stay as they are.

    A replacement is the column's pattern with the digest at ``{}``. Within a column, equal values get equal
    replacements and different ones different replacements. The same value has unrelated digests in columns with
    different patterns, so columns can't be matched with each other.
    """
    replaced = {}
    for name, pattern in patterns.items():
        before, after = pattern.split("{}")
        digest = keyed_digest(F.concat(F.lit(f"{pattern}\n").cast("binary"), F.col(name).cast("binary")), secret)
        replaced[name] = F.concat(F.lit(before), digest, F.lit(after))
    return rows.withColumns(replaced)
