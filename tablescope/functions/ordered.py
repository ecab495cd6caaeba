"""Ordered scans (running sums) that never put one key in one task.

Spark has no row order, and a window partitioned only by ``upload_id`` would send
a whole file -- possibly a third of all rows -- through one task.  These helpers
compute the same running sums in two levels instead:

1. rows are grouped into blocks of ``block_size`` consecutive order values;
   a window partitioned by ``(key, block)`` gives the running value inside a block;
2. one aggregate row per block is scanned by a window partitioned by ``key``
   (a file of N rows has only N / block_size such rows) to get each block's offset;
3. the offsets are joined back on ``(key, block)``, which is the same
   partitioning as step 1, so the big side is not shuffled again.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

DEFAULT_BLOCK = 4096


def _block(order: str, block_size: int):
    return F.floor(F.col(order) / F.lit(block_size)).cast("long")


def running_sum(
    df: DataFrame,
    keys: Sequence[str],
    order: str,
    value: str,
    out: str,
    *,
    inclusive: bool = False,
    block_size: int = DEFAULT_BLOCK,
) -> DataFrame:
    """Add ``out``: sum of ``value`` over the rows of the same key with a smaller
    ``order`` (plus the row itself when ``inclusive``).  ``order`` must be an
    integral column that is unique within a key."""
    keys = list(keys)
    blk = "_blk_" + out
    df = df.withColumn(blk, _block(order, block_size))
    end = Window.currentRow if inclusive else -1
    w_in = Window.partitionBy(*keys, blk).orderBy(order).rowsBetween(Window.unboundedPreceding, end)
    local = df.withColumn("_loc_" + out, F.coalesce(F.sum(value).over(w_in), F.lit(0)))
    # Block totals are taken from the windowed rows, which are already partitioned by (key, block).
    totals = local.groupBy(*keys, blk).agg(F.sum(value).alias("_tot"))
    w_blk = Window.partitionBy(*keys).orderBy(blk).rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select(*keys, blk, F.coalesce(F.sum("_tot").over(w_blk), F.lit(0)).alias("_off_" + out))
    return (
        local.join(offsets, keys + [blk], "inner")
        .withColumn(out, F.col("_loc_" + out) + F.col("_off_" + out))
        .drop(blk, "_loc_" + out, "_off_" + out)
    )


def dense_index(
    df: DataFrame,
    keys: Sequence[str],
    order: str,
    out: str,
    *,
    block_size: int = DEFAULT_BLOCK,
) -> DataFrame:
    """Add ``out``: 0-based position of the row among rows of its key by ``order``."""
    one = "_one_" + out
    return running_sum(df.withColumn(one, F.lit(1).cast("long")), keys, order, one, out, block_size=block_size).drop(one)
