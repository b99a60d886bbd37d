"""Seeded, partitioning-independent random draws.

Every draw is a hash of row keys, never rand(): rand() depends on how rows fall
into partitions, so it would change when a lost executor's work is recomputed
or when the input is split differently. The hash is the first 13 hex digits of
md5 over "seed:tag:key1:key2...", a 52-bit integer; u = h / 2**52 is exact in a
double. The same formula in Python (for tasks) and SQL (for checks) agrees.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import Column
from pyspark.sql import functions as F

TWO_52 = float(2 ** 52)
DEFAULT_SEED = 42


def hash52(seed: int, tag: str, *keys) -> Column:
    """52-bit hash of (seed, tag, keys...) as a bigint column."""
    parts = [F.lit(str(seed)), F.lit(tag)] + [
        k.cast("string") if isinstance(k, Column) else F.lit(str(k)) for k in keys]
    return F.conv(F.substring(F.md5(F.concat_ws(":", *parts)), 1, 13), 16, 10).cast("bigint")


def uniform(seed: int, tag: str, *keys) -> Column:
    """A double uniform on [0, 1) from the key hash."""
    return hash52(seed, tag, *keys) / F.lit(TWO_52)


def uniform_int(upper_inclusive: Column, seed: int, tag: str, *keys) -> Column:
    """An integer uniform on [0, upper_inclusive] from the key hash."""
    return F.pmod(hash52(seed, tag, *keys), upper_inclusive + F.lit(1))


def py_hash52(seed: int, tag: str, *keys) -> int:
    """The same hash computed in Python, for code that runs inside tasks."""
    key = ":".join([str(seed), tag] + [str(k) for k in keys])
    return int(hashlib.md5(key.encode("utf-8")).hexdigest()[:13], 16)
