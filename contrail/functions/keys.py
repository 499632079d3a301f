"""Hashed surrogate keys.

A key is the lower-case hex MD5 of the natural key's text.  Several columns
are joined with a pipe; NULL parts are skipped, so a key is never NULL and a
NULL natural key hashes like the empty string.  Keys need no global sequence,
so any executor can compute them without coordination.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

KEY_SEPARATOR = "|"


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def surrogate_key(*cols: str | Column) -> Column:
    """MD5 hex of the values' text joined by ``|``, NULL parts skipped."""
    return F.md5(F.concat_ws(KEY_SEPARATOR, *[_col(c).cast("string") for c in cols]))


def nullable_key(col: str | Column) -> Column:
    """The surrogate key of one column, or NULL where the column is NULL.

    Used for foreign keys, where a NULL natural key must not point at the row
    that a NULL dimension value would get.
    """
    c = _col(col)
    return F.when(c.isNotNull(), surrogate_key(c))


def pack_keys(df: DataFrame, *names: str, ids: Mapping[str, str] | None = None) -> DataFrame:
    """Hold surrogate keys as 16 bytes each while rows are shuffled; ``unpack_keys`` restores them.

    The bytes stand in ``_packed_<name>``; any other value stays in its own column. ``ids`` names, for a key, a column
    that it may be the hash of: such keys take no bytes at all, and are hashed again.
    """
    packed = {}
    for name in names:
        value = F.when(F.col(name).rlike("^[0-9a-f]{32}$"), F.unhex(name))
        if ids and name in ids:
            value = F.when(F.col(name) == surrogate_key(ids[name]), F.lit(b"")).otherwise(value)
        packed[f"_packed_{name}"] = value
    return df.withColumns(packed).withColumns({name: F.when(F.col(f"_packed_{name}").isNull(), F.col(name)) for name in names})


def unpacked_key(name: str, ids: Mapping[str, str] | None = None) -> Column:
    """The value that ``pack_keys`` has packed, given the same ``ids``."""
    packed = F.col(f"_packed_{name}")
    value = F.coalesce(F.lower(F.hex(packed)), F.col(name))
    return F.when(packed == F.lit(b""), surrogate_key(ids[name])).otherwise(value) if ids and name in ids else value


def unpack_keys(df: DataFrame, *names: str, ids: Mapping[str, str] | None = None) -> DataFrame:
    """Restore the keys that ``pack_keys`` has packed, given the same ``ids``."""
    return df.withColumns({name: unpacked_key(name, ids) for name in names}).drop(*[f"_packed_{name}" for name in names])
