"""Bounded, repeatable samples for fitting models and choosing directions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def bounded_sample(rows: DataFrame, most: int, key: str) -> DataFrame:
    """At most ``most`` rows, those whose ``key`` has the smallest hash: the same rows on every run."""
    return rows.orderBy(F.xxhash64(F.lit(17), key), key).limit(most)
