"""Repeatable random draws that do not depend on partitioning.

``rand(seed)`` changes with the partition layout, so every draw here is a
hash of the seed, a purpose tag and the row's own keys.  Two tags give
independent streams; reruns and repartitioning give the same draws.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F


def _cols(keys: Sequence[Column | str]) -> list[Column]:
    return [F.col(k) if isinstance(k, str) else k for k in keys]


def uniform_int(seed: int, tag: str, keys: Sequence[Column | str],
                lo: Column | int, hi: Column | int) -> Column:
    """Uniform integer in ``[lo, hi]``, both ends included, from the row's keys."""
    lo_c = lo if isinstance(lo, Column) else F.lit(lo)
    hi_c = hi if isinstance(hi, Column) else F.lit(hi)
    width = (hi_c - lo_c + F.lit(1)).cast("long")
    h = F.xxhash64(F.lit(int(seed)), F.lit(str(tag)), *_cols(keys))
    return (lo_c.cast("long") + F.pmod(h, width)).cast("long")


def redraw_count(seed: int, tag: str, keys: Sequence[Column | str],
                 lo: Column | int, hi: Column | int) -> Column:
    """Number of draws when the loop bound is redrawn on every pass.

    With ``d_1, d_2, ...`` uniform in ``[lo, hi]`` the count is the first
    ``k >= 1`` with ``k > d_k``, minus 1.  Since ``d_k <= hi`` the answer is
    found within ``hi + 1`` steps, evaluated as one array expression.
    """
    lo_c = lo if isinstance(lo, Column) else F.lit(lo)
    hi_c = hi if isinstance(hi, Column) else F.lit(hi)
    key_cols = _cols(keys)
    steps = F.sequence(F.lit(1).cast("long"), F.greatest(hi_c.cast("long"), F.lit(0).cast("long")) + 1)
    passed = F.transform(steps, lambda k: k > uniform_int(seed, tag, [*key_cols, k], lo_c, hi_c))
    return (F.array_position(passed, True) - 1).cast("int")
