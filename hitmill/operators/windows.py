"""Skew-resistant window functions over time.

A window partitioned only by host puts all rows of a hot key, such as a proxy, into one task. These
helpers split time into blocks that are processed independently, and handle the block boundaries.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from hitmill.functions.clock import MINUTE, period_index

_WINDOWS_PER_BLOCK = 8


def with_previous(df: DataFrame, key: str, time_col: str, tiebreaker: str) -> DataFrame:
    """Add `previous`: the `time_col` and `tiebreaker` of the key's preceding row, or null if none.

    Rows are ordered within each minute. Only the first and last row of each minute then enter the
    key's cross-minute window partition, which limits it to 2,880 rows per day.
    """
    sort_key = F.struct(time_col, tiebreaker)
    minute = F.col("_minute")
    within_minute = Window.partitionBy(key, minute).orderBy(time_col, tiebreaker)
    with_neighbors = df.withColumn(
        "_minute", period_index(F.col(time_col), MINUTE)
    ).withColumns(
        {
            "previous": F.lag(sort_key).over(within_minute),
            "_next": F.lead(time_col).over(within_minute),
        }
    )

    is_interior = F.col("previous").isNotNull() & F.col("_next").isNotNull()
    across_minutes = Window.partitionBy(key, F.when(is_interior, minute)).orderBy(
        time_col, tiebreaker
    )
    previous = F.coalesce("previous", F.lag(sort_key).over(across_minutes))
    return with_neighbors.withColumn("previous", previous).drop("_minute", "_next")


def trailing_sums(
    df: DataFrame,
    keys: Sequence[str],
    position: str,
    reach: int,
    columns: Mapping[str, str],
) -> DataFrame:
    """Compute rolling sums per key over the range `position - reach` to `position` inclusive.

    `columns` maps each output column to its source column. Rows near the end of a block are
    replicated into the next one, so that each block contains its complete window frames.
    """
    block_size = _WINDOWS_PER_BLOCK * max(reach, 1)
    row_block = period_index(F.col(position), block_size)
    last_block = period_index(F.col(position) + reach, block_size)
    window = (
        Window.partitionBy(*keys, "_block").orderBy(position).rangeBetween(-reach, 0)
    )
    return (
        df.withColumn("_block", F.explode(F.sequence(row_block, last_block)))
        .withColumns(
            {name: F.sum(source).over(window) for name, source in columns.items()}
        )
        .filter(F.col("_block") == row_block)
        .drop("_block")
    )
