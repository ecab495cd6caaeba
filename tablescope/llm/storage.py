"""Folders for files that an operator writes and reads again."""

from __future__ import annotations

import os
import uuid

from pyspark.sql import SparkSession


def fresh_folder(spark: SparkSession, name: str) -> str:
    """A new folder path under the shared folder in spark.checkpoint.dir, or else under the session's own checkpoint folder or SQL warehouse."""
    base = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir() or spark.conf.get("spark.sql.warehouse.dir")
    return f"{base.rstrip('/')}/{name}-{uuid.uuid4().hex}"


def tokenizer_file(name: str, folder: str | None = None) -> bytes:
    """A tokenizer's file, read once on the driver and sent to tasks; folder defaults to TOKENIZER_DIR."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), "rb") as file:
        return file.read()
