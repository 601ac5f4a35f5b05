"""Reproducible pseudo-random draws.

``rand(seed)`` depends on how rows are partitioned, so a sample drawn with it
changes when the data is re-split.  A draw computed from the row's own key is
the same on any cluster layout: the integer value of the first eight hex
digits of ``md5('<seed>|<name>|<key>')``, in ``[0, 2**32)``.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def seeded_draw(seed: int, name: str, key: Column | str) -> Column:
    """Deterministic draw in ``[0, 2**32)`` for ``key`` under ``seed`` and ``name``."""
    k = F.col(key) if isinstance(key, str) else key
    text = F.concat(F.lit(f"{seed}|{name}|"), k.cast("string"))
    return F.conv(F.substring(F.md5(text), 1, 8), 16, 10).cast("bigint")


def uniform(seed: int, name: str, key: Column | str) -> Column:
    """Deterministic double in ``[0, 1)`` derived from :func:`seeded_draw`."""
    return seeded_draw(seed, name, key).cast("double") / float(2 ** 32)
