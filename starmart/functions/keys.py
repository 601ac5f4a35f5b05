"""Hashed keys.

Dimension keys are the lower-case hex md5 of the natural key parts written as
text and joined by a vertical bar, so they are stable across rebuilds and can
be recomputed anywhere (in a fact, a stream or another engine) without a
lookup.  Integers are written in decimal and timestamps as
``yyyy-MM-dd HH:mm:ss``.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

KEY_SEPARATOR = "|"
TIMESTAMP_TEXT = "yyyy-MM-dd HH:mm:ss"


def _as_text(c: Column | str) -> Column:
    col = F.col(c) if isinstance(c, str) else c
    return col.cast("string")


def key_text(c: Column | str, dtype: T.DataType | None = None) -> Column:
    """Text form of a key part; timestamps use ``yyyy-MM-dd HH:mm:ss``."""
    col = F.col(c) if isinstance(c, str) else c
    if isinstance(dtype, (T.TimestampType, T.TimestampNTZType)):
        return F.date_format(col, TIMESTAMP_TEXT)
    return col.cast("string")


def surrogate_key(*parts: Column | str) -> Column:
    """md5 of the parts as text joined by ``|``; NULL when any part is NULL.

    Pass timestamps through :func:`key_text` (or ``date_format``) first so
    their text form is fixed.
    """
    texts: list[Column] = []
    for i, p in enumerate(parts):
        if i:
            texts.append(F.lit(KEY_SEPARATOR))
        texts.append(_as_text(p))
    return F.md5(F.concat(*texts))


def packed_keys(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """``df`` with hashed keys as bytes: half as long as their text, for rows that are about to be shuffled."""
    return df.withColumns({k: F.unhex(k) for k in keys})


def unpacked_keys(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """The text of keys that :func:`packed_keys` made bytes."""
    return df.withColumns({k: F.lower(F.hex(k)) for k in keys})


def hash_diff(*parts: Column | str) -> Column:
    """md5 of the parts joined by ``|`` with NULL written as empty text.

    Used to detect a change of any descriptive attribute in one comparison.
    """
    return F.md5(F.concat_ws(KEY_SEPARATOR, *[F.coalesce(_as_text(p), F.lit("")) for p in parts]))
