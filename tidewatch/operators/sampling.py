"""Repeatable samples and train/test splits from a seeded md5 hash.

The hash of a key is the first 8 hex digits of ``md5('<seed>:<key>')`` read
as an unsigned number, so any engine can reproduce a split.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidewatch.functions.rules import seeded_hash

HASH_SPACE = 16**8
#: Bits of the hash that are still open after each step of the search for a rank.
LATER_BITS = (20, 10, 0)


def sample_rows(df: DataFrame, n: int = 1000, seed: int = 42, key: str = "msg_id") -> DataFrame:
    """The ``n`` rows with the smallest (hash, key): a uniform, repeatable sample of at most n rows.

    Spark takes the ``n`` smallest per task before merging, so only
    n rows per task reach the final step.
    """
    return df.withColumn("_h", seeded_hash(key, seed)).orderBy("_h", key).limit(n).drop("_h")


def row_split(df: DataFrame, test_share: float = 0.2, seed: int = 42, key: str = "msg_id") -> DataFrame:
    """Adds ``split``: 'test' when the row's hash falls below ``test_share`` of the hash space."""
    return df.withColumn(
        "split", F.when(seeded_hash(key, seed) < F.lit(test_share * HASH_SPACE), F.lit("test")).otherwise(F.lit("train"))
    )


def smallest_k_threshold(hashed: DataFrame, k: int, key: str) -> tuple[int, str] | None:
    """The k-th smallest (``_h``, key) pair, found without sorting the whole table.

    Counts per leading bits of the hash (at most 4,096 rows each time) narrow
    it down to one hash; only the few keys with that hash are then ordered.
    """
    if k <= 0:
        return None
    inside, left = hashed, k
    for bits in LATER_BITS:
        bucket = F.shiftright("_h", bits)
        for row in inside.groupBy(bucket.alias("_b")).count().orderBy("_b").collect():
            if left <= row["count"]:
                inside = inside.filter(bucket == row["_b"])
                break
            left -= row["count"]
        else:
            return None
    last = inside.orderBy(key).limit(left).collect()[-1]
    return last["_h"], last[key]


def vessel_split(vessels: DataFrame, test_share: float = 0.2, seed: int = 42, key: str = "mmsi") -> DataFrame:
    """One row per distinct vessel with ``split``: the ceil(share x n) smallest hashes are 'test'."""
    distinct = vessels.select(key).distinct().withColumn("_h", seeded_hash(key, seed))
    if distinct.sparkSession.sparkContext.getCheckpointDir():
        distinct = distinct.checkpoint(eager=True)
    n = distinct.count()
    k = math.ceil(test_share * n)
    cut = smallest_k_threshold(distinct, k, key)
    if cut is None:
        return distinct.select(key, F.lit("train").alias("split"))
    h, last_key = cut
    is_test = (F.col("_h") < F.lit(h)) | ((F.col("_h") == F.lit(h)) & (F.col(key) <= F.lit(last_key)))
    return distinct.select(key, F.when(is_test, F.lit("test")).otherwise(F.lit("train")).alias("split"))
