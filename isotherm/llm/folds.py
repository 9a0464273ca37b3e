"""Fixed splits of documents into rows to learn from and held-out rows."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def held_out(modulus: int, remainder: int) -> Column:
    """Whether crc32 of ``doc_id`` as text leaves ``remainder``; false for a null id."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string")) % modulus == remainder, F.lit(False))


def share_sampled(per_group: int, group_size: Column, *key: Column | str) -> Column:
    """True for about ``per_group`` rows of a group of ``group_size`` rows, chosen by hash."""
    return F.pmod(F.xxhash64(F.lit("sample"), *key), F.lit(1 << 30)) * group_size < F.lit(per_group * (1 << 30))
