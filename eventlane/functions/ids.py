"""Deterministic ids and draws for generated or published events.

Everything is derived from an MD5 of a key, so a retried task or a rerun
produces the same bytes, and another engine can reproduce the values.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F


def event_id(key: Column) -> Column:
    """A version-4-shaped UUID text derived from ``md5(key as text)``.

    The 32 hex digits are laid out 8-4-4-4-12, with hex digit 13 set to ``4``
    (the version) and digit 17 to ``8`` (the variant). Stable across retries.
    """
    h = F.md5(key.cast("string"))
    return F.concat_ws(
        "-",
        F.substring(h, 1, 8),
        F.substring(h, 9, 4),
        F.concat(F.lit("4"), F.substring(h, 14, 3)),
        F.concat(F.lit("8"), F.substring(h, 18, 3)),
        F.substring(h, 21, 12),
    )


def seeded_hash(seed: int, field: str, key: Column) -> Column:
    """An integer from the first 8 hex digits of ``md5("<seed>:<field>:<key>")``."""
    text = F.concat_ws(":", F.lit(str(seed)), F.lit(field), key.cast("string"))
    return F.conv(F.substring(F.md5(text), 1, 8), 16, 10).cast("bigint")


def pick(values: Sequence, key: Column, seed: int, field: str) -> Column:
    """A uniform draw from ``values`` for each row, keyed and seeded so that it
    is the same for any partitioning, batch or stream."""
    arr = F.array(*[F.lit(v) for v in values])
    return F.element_at(arr, (F.pmod(seeded_hash(seed, field, key), F.lit(len(values))) + 1).cast("int"))


def sequence_offset(index: Column, start: int = 100) -> Column:
    """The producer's gap-free event counter: ``start`` plus a 0-based index."""
    return index.cast("bigint") + F.lit(start)
