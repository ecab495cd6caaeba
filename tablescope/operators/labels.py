"""Rule-based semantic types (weak labels) and their distribution.

A column is labelled from its name first, then from its storage type and
cardinality.  The first matching rule wins; name tests are substring tests on
the lower-cased name, so ``sepal_width`` is categorical ("width" contains "id").
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablescope.functions.text import type_name

UPLOAD = ("upload_id",)

# Name fragments of the first four rules, in rule order, with the label code they give.
NAME_RULES = [
    (("date", "time", "_dt"), 2),
    (("id", "code", "identifier"), 1),
    (("name", "desc", "text", "comment"), 3),
    (("category", "type", "status"), 1),
]
# Above this unique ratio (with more than MIN_ROWS_FOR_ID values) a numeric column is an identifier.
ID_UNIQUE_RATIO = 0.95
MIN_ROWS_FOR_ID = 10
# Below this unique ratio a string column is categorical.
CATEGORICAL_UNIQUE_RATIO = 0.5


def weak_label_code(name: Column, storage: Column, unique_ratio: Column, n: Column) -> Column:
    """Label code: 0 numerical, 1 categorical, 2 date, 3 text, -1 unknown.

    ``storage`` is one of numeric, string, boolean, timestamp or empty.
    """
    lower = F.lower(name)
    expr = None
    for fragments, code in NAME_RULES:
        cond = F.lit(False)
        for frag in fragments:
            cond = cond | lower.contains(frag)
        expr = F.when(cond, F.lit(code)) if expr is None else expr.when(cond, F.lit(code))
    expr = (
        expr.when(n == 0, F.lit(-1))
        .when((storage == "numeric") & (unique_ratio > ID_UNIQUE_RATIO) & (n > MIN_ROWS_FOR_ID), F.lit(1))
        .when(storage == "numeric", F.lit(0))
        .when((storage == "string") & (unique_ratio < CATEGORICAL_UNIQUE_RATIO), F.lit(1))
        .when(storage == "string", F.lit(3))
        .when(storage == "timestamp", F.lit(2))
        .otherwise(F.lit(3))
    )
    return expr.cast("int")


def weak_labels(features: DataFrame, storage: DataFrame, keys: Sequence[str] = UPLOAD) -> DataFrame:
    """keys, column_name, ordinal, type_code, semantic_type for every profiled column."""
    keys = list(keys)
    j = features.join(storage.select(*keys, "column_name", "storage_type"), keys + ["column_name"])
    code = weak_label_code(F.col("column_name"), F.col("storage_type"), F.col("unique_ratio"), F.col("n_non_null"))
    return j.select(*keys, "column_name", "ordinal", code.alias("type_code")).withColumn(
        "semantic_type", type_name(F.col("type_code"))
    )


def label_distribution(labels: DataFrame, uploads: DataFrame) -> DataFrame:
    """folder, semantic_type, n_columns: labelled columns per upload folder."""
    return (
        labels.join(uploads.select("upload_id", "folder"), "upload_id")
        .groupBy("folder", "semantic_type")
        .agg(F.count("*").alias("n_columns"))
    )
