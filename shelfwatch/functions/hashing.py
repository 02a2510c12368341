"""Deterministic pseudo-random values derived only from a row's keys and a seed."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F


def md5_bucket(keys: Sequence[str], n_buckets: int, seed: int = 0) -> Column:
    """Return the first eight hex digits of the MD5 of ``seed|key|key...`` as an integer, modulo ``n_buckets``.

    This is reproducible in any SQL engine, so other tools can determine which split a row belongs to.
    """
    digest = F.md5(F.concat_ws("|", F.lit(str(seed)), *keys))
    return F.conv(F.substring(digest, 1, 8), 16, 10).cast("bigint") % n_buckets


def uniform_hash(*keys: Column | str, seed: int = 0) -> Column:
    """Hash the keys to a double uniformly distributed over [0, 1)."""
    return F.shiftrightunsigned(F.xxhash64(F.lit(seed), *keys), 11) / float(1 << 53)
