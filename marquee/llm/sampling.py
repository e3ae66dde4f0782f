"""Bounded training samples, picked by a hash so that reruns and retries pick the same rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

PARTS = 1 << 30


def bounded_sample(df: DataFrame, key: str, group: str, most: int, most_groups: int = 1000) -> DataFrame:
    """About ``most`` rows of each ``group`` (all rows of smaller groups); null groups are left out.

    The shares of at most ``most_groups`` groups, the most frequent ones, are
    broadcast, so rows are picked where they are read and only the sample moves on.
    """
    shares = df.where(F.col(group).isNotNull()).groupBy(group).agg(F.count(F.lit(1)).alias("_rows"))
    shares = F.broadcast(shares.orderBy(F.desc("_rows"), group).limit(most_groups))
    limit = F.least(F.lit(1.0), F.lit(float(most)) / F.col("_rows")) * PARTS
    return df.join(shares, group).where(F.pmod(F.xxhash64(key, F.lit("sample")), F.lit(PARTS)) < limit).drop("_rows")
