"""Joins that stay balanced when many rows carry a null key.

In a shuffle join every row with a null key hashes to the same partition.
When a left join keeps rows whose key is mostly null (every store line has no
online customer id, every online line no store customer id), that one task
receives them all.  ``left_join_spread_nulls`` replaces the null key by a
salt taken from another column and adds a flag that never matches the right
side, so those rows spread over all partitions, pass through unmatched, and
the plan still reads and shuffles the input only once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SALT_BUCKETS = 4096


def left_join_spread_nulls(
    left: DataFrame, right: DataFrame, key: str, salt_from: str, buckets: int = SALT_BUCKETS
) -> DataFrame:
    """``left.join(right, key, "left")`` with null keys spread over ``buckets`` salts.

    ``key`` must be an integral column; ``salt_from`` a well-spread column of
    ``left`` (such as a line id).  Returns the left columns plus the right
    columns other than the key, exactly as the plain left join would.
    """
    real = F.col(key).isNotNull()
    salt = F.pmod(F.xxhash64(F.col(salt_from)), F.lit(buckets))
    key_type = left.schema[key].dataType
    lhs = left.withColumn("_jk", F.when(real, F.col(key)).otherwise(salt.cast(key_type))).withColumn(
        "_real", real
    )
    rhs = right.withColumnRenamed(key, "_jk").withColumn("_real", F.lit(True))
    return lhs.join(rhs, ["_jk", "_real"], "left").drop("_jk", "_real")
