"""Pairwise-complete Pearson correlations among each table's numerical columns.

For each pair (a, b) -- a = b included -- r is computed over the rows where both
cells have numbers; it is 0.0 when undefined (fewer than two such rows, or zero
variance on those rows).

Plan: the selected columns' numbers are gathered per row (bounded by the table
width), then each Arrow batch of rows is reduced on the executor with NumPy to the
moments of every pair i <= j over the rows that have both: count, means, and squares
and products of the deviations from these means.  Only those partial moments are
shuffled and put together, so no pair of cells is ever emitted and the hot table is
spread over all tasks.  Raw squares are never summed: they would cancel where a column
lies far from zero, or has an outlier in rows that a pair doesn't share.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tablescope.functions.materialize import materialize
from tablescope.functions.shipping import ship_by_value

ship_by_value(__name__)

UPLOAD = ("upload_id",)

PAIR_SCHEMA = (
    "tkey string, i int, j int, n long, mx double, my double, cxx double, cyy double, cxy double, "
    "mnx double, mxx double, mny double, mxy double"
)


def select_numerical(features: DataFrame, labels: DataFrame, keys: Sequence[str] = UPLOAD) -> DataFrame:
    """keys, column_name, ordinal, n_values: columns labelled numerical with at least one number."""
    keys = list(keys)
    num = labels.where(F.col("semantic_type") == "numerical").select(*keys, "column_name")
    return (
        features.join(num, keys + ["column_name"], "left_semi")
        .where(F.col("n_number") > 0)
        .select(*keys, "column_name", "ordinal", F.col("n_number").alias("n_values"))
    )


def _row_matrix(rows: pd.DataFrame) -> np.ndarray:
    """Rows given as (idx, vals) arrays as a matrix, NaN where a row has no number."""
    x = np.full((len(rows), int(rows["k"].iloc[0])), np.nan)
    at = np.repeat(np.arange(len(rows)), [len(v) for v in rows["idx"]])
    x[at, np.concatenate(rows["idx"].to_numpy())] = np.concatenate(rows["vals"].to_numpy())
    return x


def _moments(x: np.ndarray) -> dict[str, np.ndarray]:
    """For every two columns i, j: moments of column i over the rows that have both."""
    k = x.shape[1]
    out = {name: np.zeros((k, k)) for name in ("n", "m", "cxx", "cxy", "mn", "mx")}
    for j in range(k):
        rows = x[~np.isnan(x[:, j])]
        if not len(rows):
            continue
        present = ~np.isnan(rows)
        n = present.sum(axis=0)
        mean = np.where(present, rows, 0.0).sum(axis=0) / np.maximum(n, 1)
        deviation = np.where(present, rows - mean, 0.0)
        out["n"][:, j], out["m"][:, j] = n, mean
        out["cxx"][:, j] = (deviation**2).sum(axis=0)
        other = np.where(present, rows[:, j : j + 1], 0.0)
        other = np.where(present, other - other.sum(axis=0) / np.maximum(n, 1), 0.0)
        out["cxy"][:, j] = (deviation * other).sum(axis=0)
        out["mn"][:, j] = np.fmin.reduce(rows, axis=0, initial=np.inf)
        out["mx"][:, j] = np.fmax.reduce(rows, axis=0, initial=-np.inf)
    return out


def _partial_moments(batches):
    names = [c.split()[0] for c in PAIR_SCHEMA.split(", ")]
    for pdf in batches:
        out = []
        for tkey, rows in pdf.groupby("tkey", sort=False):
            with np.errstate(over="ignore", invalid="ignore"):
                own = _moments(_row_matrix(rows))
            i, j = np.triu_indices(int(rows["k"].iloc[0]))
            shared = own["n"][i, j] > 0
            i, j = i[shared], j[shared]
            values = [own["n"][i, j].astype(int), own["m"][i, j], own["m"][j, i], own["cxx"][i, j], own["cxx"][j, i], own["cxy"][i, j]]
            ends = [own["mn"][i, j], own["mx"][i, j], own["mn"][j, i], own["mx"][j, i]]
            out.append(pd.DataFrame(dict(zip(names[1:], [i, j, *values, *ends], strict=True))).assign(tkey=tkey)[names])
        yield pd.concat(out) if out else pd.DataFrame(columns=names)


def indexed_columns(selected: DataFrame, keys: Sequence[str] = UPLOAD) -> DataFrame:
    """selected with tkey, idx (position among the table's selected columns) and k (their
    number), for tables with at least two of them."""
    w = Window.partitionBy(*keys)
    tkey = F.to_json(F.struct(*[F.col(c) for c in keys]))
    return (
        selected.withColumn("idx", (F.row_number().over(w.orderBy("ordinal")) - 1).cast("int"))
        .withColumn("k", F.count("*").over(w).cast("int"))
        .where(F.col("k") >= 2)
        .withColumn("tkey", tkey)
    )


def pair_moments(cells: DataFrame, columns: DataFrame, value: Column, keys: Sequence[str] = UPLOAD, row_key: str = "row_index") -> DataFrame:
    """tkey, i, j (i <= j), n, cxx, cyy, cxy (sums of squared deviations and of their
    products) and the ends of both columns, for every pair of columns (see
    ``indexed_columns``) that share a row; ``value`` is computed from a cell and its column's row."""
    keys = list(keys)
    vals = cells.where(F.col("number").isNotNull()).select(*keys, "column_name", row_key, "number").join(columns, keys + ["column_name"])
    rows = vals.groupBy("tkey", row_key).agg(F.first("k").alias("k"), F.collect_list(F.struct("idx", value.alias("v"))).alias("_xs"))
    rows = rows.select("tkey", "k", F.col("_xs.idx").alias("idx"), F.col("_xs.v").alias("vals"))
    parts = materialize(rows.mapInPandas(_partial_moments, PAIR_SCHEMA))
    pair = ["tkey", "i", "j"]
    n = F.col("n")
    means = parts.groupBy(*pair).agg((F.sum(n * F.col("mx")) / F.sum(n)).alias("ax"), (F.sum(n * F.col("my")) / F.sum(n)).alias("ay"))
    dx, dy = F.col("mx") - F.col("ax"), F.col("my") - F.col("ay")
    moved = [F.sum(F.col(c) + n * a * b).alias(c) for c, a, b in (("cxx", dx, dx), ("cyy", dy, dy), ("cxy", dx, dy))]
    ends = [f(c).alias(c) for c, f in (("mnx", F.min), ("mxx", F.max), ("mny", F.min), ("mxy", F.max))]
    return parts.join(means, pair).groupBy(*pair).agg(F.sum("n").alias("n"), *moved, *ends)


def pearson() -> Column:
    """r from the columns of ``pair_moments``; null where it is undefined or its sums overflow."""
    vx, vy = F.col("cxx"), F.col("cyy")
    spread = (F.col("mxx") > F.col("mnx")) & (F.col("mxy") > F.col("mny")) & (vx > 0) & (vy > 0)
    defined = (F.col("n") >= 2) & spread & (vx < float("inf")) & (vy < float("inf"))
    product = vx * vy
    size = F.when((product > 0) & (product < float("inf")), F.sqrt(product)).otherwise(F.sqrt(vx) * F.sqrt(vy))
    r = F.least(F.lit(1.0), F.greatest(F.lit(-1.0), F.col("cxy") / size))
    return F.when(defined & (F.col("i") == F.col("j")), F.lit(1.0)).when(defined, r)


def both_ways(columns: DataFrame, stats: DataFrame, keys: Sequence[str] = UPLOAD) -> DataFrame:
    """keys, column_a, column_b and the columns of stats for every ordered pair of a
    table's columns; stats has each pair once (tkey, i, j with i <= j), null columns where it has none."""
    a = columns.select("tkey", *keys, F.col("column_name").alias("column_a"), F.col("idx").alias("ia"))
    b = columns.select("tkey", F.col("column_name").alias("column_b"), F.col("idx").alias("ib"))
    pairs = a.join(b, "tkey").withColumn("i", F.least("ia", "ib")).withColumn("j", F.greatest("ia", "ib"))
    return pairs.join(stats, ["tkey", "i", "j"], "left").drop("tkey", "i", "j", "ia", "ib")


def correlation_matrix(cells: DataFrame, selected: DataFrame, keys: Sequence[str] = UPLOAD, row_key: str = "row_index") -> DataFrame:
    """keys, column_a, column_b, r: full symmetric matrix per table with at least
    two selected columns (see ``select_numerical``)."""
    keys = list(keys)
    columns = indexed_columns(selected, keys)
    moments = pair_moments(cells, columns, F.col("number"), keys, row_key)
    full = both_ways(columns, moments.select("tkey", "i", "j", pearson().alias("r")), keys)
    return full.select(*keys, "column_a", "column_b", F.coalesce("r", F.lit(0.0)).alias("r"))


def top_correlations(matrix: DataFrame, keys: Sequence[str] = UPLOAD, k: int = 3) -> DataFrame:
    """keys, column_a, rank, column_b, r: per column its k entries with the largest
    |r| (sign kept, the column itself included), ties on |r| rounded to 6 decimals
    by column_b ascending."""
    keys = list(keys)
    w = Window.partitionBy(*keys, "column_a").orderBy(F.round(F.abs("r"), 6).desc(), F.col("column_b").asc())
    return (
        matrix.withColumn("rank", F.row_number().over(w))
        .where(F.col("rank") <= k)
        .select(*keys, "column_a", F.col("rank").cast("int").alias("rank"), "column_b", "r")
    )
