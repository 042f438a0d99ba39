"""Reproducible random draws keyed by row identity.

``rand``/``randn`` seed each partition separately, so their values change
with the partitioning. These draws hash the seed, a stream name and the row's
key columns instead: the same row gets the same number on any cluster layout.

A uniform takes 52 bits of a hash: the top bits of ``xxhash64`` (``rng=
"xxhash"``, the fast default) or the first 13 hex digits of ``md5`` over the
same values joined as text (``rng="md5"``, slower, and reproducible in any SQL
engine that has md5). A standard normal combines two uniforms with the
Box-Muller transform (Box and Muller, 1958).
"""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

_TWO_52 = float(2**52)


RNGS = ("xxhash", "md5")


def _bits52(seed: int, stream: str, keys, rng: str = "xxhash") -> Column:
    cols = [F.col(k) if isinstance(k, str) else k for k in keys]
    if rng == "xxhash":
        return F.shiftrightunsigned(F.xxhash64(F.lit(int(seed)), F.lit(stream), *cols), 12)
    if rng == "md5":
        text = F.concat_ws("|", F.lit(str(int(seed))), F.lit(stream), *[c.cast("string") for c in cols])
        return F.conv(F.substring(F.md5(text), 1, 13), 16, 10).cast("long")
    raise ValueError(f"unknown rng {rng!r}; use one of {RNGS}")


def uniform(seed: int, stream: str, *keys, rng: str = "xxhash") -> Column:
    """Uniform on [0, 1)."""
    return _bits52(seed, stream, keys, rng).cast("double") / F.lit(_TWO_52)


def open_uniform(seed: int, stream: str, *keys, rng: str = "xxhash") -> Column:
    """Uniform on (0, 1): never 0, so it is safe under a logarithm."""
    return (_bits52(seed, stream, keys, rng).cast("double") + F.lit(0.5)) / F.lit(_TWO_52)


def normal(seed: int, stream: str, *keys, rng: str = "xxhash") -> Column:
    """Standard normal draw for the row identified by ``keys``."""
    u1 = open_uniform(seed, stream + ".radius", *keys, rng=rng)
    u2 = open_uniform(seed, stream + ".angle", *keys, rng=rng)
    return F.sqrt(F.lit(-2.0) * F.log(u1)) * F.cos(F.lit(2.0 * math.pi) * u2)


def native_normal(seed: int) -> Column:
    """Spark's ``randn``: faster, but tied to the partitioning."""
    return F.randn(seed)
