"""Portable, seed-driven hashes.

Every random-looking decision (fold membership, masking, sampling order) is a function of a seed
and a row key only, so results do not depend on file order, partitioning or reruns. The hash is the
first 15 hex digits of ``md5('<seed>:<key>')`` read as an integer (60 bits), which SQL engines such
as DuckDB can compute as well: ``('0x' || substr(md5('<seed>:' || key), 1, 15))::BIGINT``.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

HASH_BITS = 60


def _as_col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def stable_hash(seed, *keys) -> Column:
    """60-bit integer hash of ``'<seed>:<k1>:<k2>...'``; keys are cast to string."""
    parts = [F.lit(str(seed))] + [_as_col(k).cast("string") for k in keys]
    digest = F.md5(F.concat_ws(":", *parts))
    return F.conv(F.substring(digest, 1, 15), 16, 10).cast("bigint")


def unit_hash(seed, *keys) -> Column:
    """The stable hash scaled to [0, 1)."""
    return stable_hash(seed, *keys).cast("double") / F.lit(float(2**HASH_BITS))


def hash_sql(seed, key_sql: str) -> str:
    """The same hash as a DuckDB expression, for oracle queries."""
    return f"('0x' || substr(md5('{seed}:' || CAST({key_sql} AS VARCHAR)), 1, 15))::BIGINT"
