"""Salted joins that spread the rows of hot keys across multiple tasks.

Spark detects skew from shuffle bytes, so it can miss skew caused by highly compressible duplicates.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_SALTS_PER_TASK = 4


class SaltedJoins:
    """Joins on `key`, salting each key in proportion to its `group_size` out of `total_rows`."""

    def __init__(self, group_sizes: DataFrame, key: str, total_rows: int) -> None:
        n_partitions = int(
            group_sizes.sparkSession.conf.get("spark.sql.shuffle.partitions")
        )
        n_salts = F.ceil(
            F.col("group_size") * (n_partitions * _SALTS_PER_TASK / max(total_rows, 1))
        )
        self._key = key
        # Group shares sum to 1, so the broadcast has at most `_SALTS_PER_TASK` hot keys per task.
        self._hot = F.broadcast(
            group_sizes.select(key, n_salts.alias("salts")).filter("salts > 1")
        )

    def join(
        self,
        skewed_df: DataFrame,
        salt_by: str,
        groups_df: DataFrame,
        how: str,
        *extra_keys: str
    ) -> DataFrame:
        """Join on the salted key and any `extra_keys`.

        A row's salt is a hash of the `salt_by` column and its partition id, which spreads out
        duplicate rows. A retried task therefore assigns the same salts.
        """
        n_salts = F.coalesce("salts", F.lit(1))
        salted = self._with_salt(
            skewed_df, F.pmod(F.xxhash64(salt_by, F.spark_partition_id()), n_salts)
        )
        replicated = self._with_salt(
            groups_df, F.explode(F.sequence(F.lit(0), n_salts - 1))
        )
        return salted.join(replicated, [self._key, "salt", *extra_keys], how).drop(
            "salt"
        )

    def _with_salt(self, df: DataFrame, salt: Column) -> DataFrame:
        return (
            df.join(self._hot, self._key, "left").withColumn("salt", salt).drop("salts")
        )
