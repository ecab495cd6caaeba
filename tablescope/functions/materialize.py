"""Cutting lineage at intermediate results that several later steps share.

Spark plans are trees: a DataFrame used by two branches is computed twice.  The
parsers share a few intermediates (decoded lines, records, cells), so they are
materialised once.  With a checkpoint directory configured on the session
(``spark.checkpoint.dir``, a shared folder on a cluster) the result is written
there by ``DataFrame.checkpoint`` -- reliable storage that survives the loss of
executors.  When the session names none, a folder under its SQL warehouse
directory is used.  Only if neither exists is the result persisted in memory and
on disk, Spark recomputing lost blocks from lineage.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame


def checkpoint_dir(df: DataFrame) -> str | None:
    """The session's checkpoint directory.  When none is set, one is set under
    the SQL warehouse directory (the session's shared table storage)."""
    spark = df.sparkSession
    sc = spark.sparkContext
    d = sc.getCheckpointDir()
    if d:
        return d
    conf = sc.getConf().get("spark.checkpoint.dir", None)
    if not conf:
        warehouse = spark.conf.get("spark.sql.warehouse.dir", None)
        conf = f"{warehouse.rstrip('/')}/_tablescope_checkpoints" if warehouse else None
    if conf:
        sc.setCheckpointDir(conf)
        return sc.getCheckpointDir()
    return None


def materialize(df: DataFrame) -> DataFrame:
    """Compute ``df`` once and return a DataFrame reading the stored result."""
    if checkpoint_dir(df):
        return df.checkpoint(eager=True)
    out = df.persist(StorageLevel.MEMORY_AND_DISK)
    out.count()
    return out
