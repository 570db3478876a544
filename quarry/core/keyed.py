"""Keyed randomness and size-checked broadcasts.

Random draws are pure functions of ``(seed, key…)``: they do not depend on
partitioning, task retries or executor loss, and a SQL engine with ``md5``
can repeat them. ``uniform`` uses the first 52 bits of an MD5 digest.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# 2**52: the number of distinct values of the 13 hex digits taken from the digest.
_SCALE = float(2 ** 52)


def _key_text(seed, cols) -> Column:
    parts = [F.lit(str(seed))] + [F.coalesce(F.col(c).cast("string") if isinstance(c, str) else c.cast("string"), F.lit("")) for c in cols]
    return F.concat_ws(":", *parts)


def uniform(seed, *cols) -> Column:
    """A uniform value in [0, 1) from ``md5('seed:key1:key2…')``."""
    digest = F.md5(_key_text(seed, cols))
    return F.conv(F.substring(digest, 1, 13), 16, 10).cast("double") / F.lit(_SCALE)


def uniform_sql(seed, *exprs: str) -> str:
    """The DuckDB expression equal to :func:`uniform` for the same seed and keys."""
    inner = " || ':' || ".join([f"'{seed}'"] + [f"coalesce(CAST({e} AS VARCHAR), '')" for e in exprs])
    return f"(CAST(('0x' || substr(md5({inner}), 1, 13)) AS UBIGINT)::DOUBLE / {_SCALE!r})"


def hashed_int(seed: int, *cols, modulus: int) -> Column:
    """A fast integer draw in [0, modulus) from xxhash64, for draws no SQL engine needs to repeat."""
    return F.pmod(F.xxhash64(F.lit(seed), *cols), F.lit(modulus))


def poisson_one(u: Column) -> Column:
    """Inverse-CDF draw from Poisson(1) given a uniform ``u``; the bootstrap weight of a row."""
    # Cumulative Poisson(1) probabilities for counts 0..9; more than 9 has mass below 1e-7.
    cdf = [0.36787944117144233, 0.7357588823428847, 0.9196986029286058, 0.9810118431238462,
           0.9963401531726563, 0.9994058151824183, 0.9999167588507477, 0.9999897508033253,
           0.9999988747974101, 0.9999998885745217]
    expr = F.lit(10)
    for k in range(len(cdf) - 1, -1, -1):
        expr = F.when(u < F.lit(cdf[k]), F.lit(k)).otherwise(expr)
    return expr


BROADCAST_ROW_LIMIT = 2_000_000


def maybe_broadcast(df: DataFrame, limit: int = BROADCAST_ROW_LIMIT, known_rows: int | None = None) -> DataFrame:
    """Broadcast ``df`` only when its row count is proven below ``limit``.

    Beyond the limit the frame is returned unchanged, so the planner falls back
    to a shuffle join. ``known_rows`` skips the count when a bound is known.
    """
    n = known_rows if known_rows is not None else df.limit(limit + 1).count()
    return F.broadcast(df) if n <= limit else df
