"""Salted, partition-independent hashing of ids to the unit interval."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

#: Seed mixed into every salted hash; the split's published seed.
DEFAULT_SEED = 1004

_TWO_POW_32 = 4294967296.0


def hash01(salt: str, id_col: Column | str, seed: int = DEFAULT_SEED) -> Column:
    """Map an id to [0, 1): the first 8 hex digits of md5('<salt>:<seed>:<id>') over 2^32.

    The value depends only on the id, so samples and cohorts are the same on
    every run, after a restart and under any partitioning.
    """
    col = F.col(id_col) if isinstance(id_col, str) else id_col
    text = F.concat(F.lit(f"{salt}:{seed}:"), col.cast("string"))
    head = F.substring(F.md5(text), 1, 8)
    return F.conv(head, 16, 10).cast("double") / F.lit(_TWO_POW_32)
