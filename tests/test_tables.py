"""Laws over the stored table set (smallest scale)."""

import os

import pytest
from pyspark.sql import functions as F

from tablescope.functions.materialize import materialize
from tablescope.plans import catalog_jobs as cj
from tablescope.plans import typed_jobs as tj


@pytest.fixture(scope="module")
def folder(data_root):
    return os.path.join(data_root, "sf0.001")


def test_features_are_ratios(spark, folder):
    f = cj.column_features(spark, folder)
    bad = f.where(
        (F.col("numeric_ratio") < 0) | (F.col("numeric_ratio") > 1) | (F.col("date_ratio") < 0) | (F.col("date_ratio") > 1)
        | (F.col("unique_ratio") < 0) | (F.col("unique_ratio") > 1)
    )
    assert f.count() > 0 and bad.count() == 0


def test_category_counts_sum_to_rows(spark, folder):
    counts = cj.category_counts(spark, folder).groupBy("upload_id", "column_name").agg(F.sum("value").alias("s"))
    rows = cj.page_count(spark, folder).select("upload_id", "n_rows")
    j = counts.join(rows, "upload_id")
    assert j.count() > 0 and j.where(F.col("s") != F.col("n_rows")).count() == 0


def test_matrix_is_symmetric(spark, folder):
    m = tj.tickets_correlation_matrix(spark, folder)
    t = m.select(F.col("column_a").alias("column_b"), F.col("column_b").alias("column_a"), F.col("r").alias("r2"))
    j = m.join(t, ["column_a", "column_b"])
    assert j.count() == m.count() and j.where(F.abs(F.col("r") - F.col("r2")) > 1e-12).count() == 0
    assert m.where(F.abs("r") > 1).count() == 0


def test_catalog_status_covers_every_upload(spark, folder):
    st = cj.ingest_upload_catalog(spark, folder)
    uploads = spark.read.parquet(os.path.join(folder, "uploads.parquet"))
    assert st.count() == uploads.count()
    assert st.where((F.col("status") != "loaded") & (F.col("n_rows") != 0)).count() == 0


def test_small_results_are_stored_in_few_parts(spark):
    """Every part costs each later step a task, so a small result must not keep one for each shuffle partition."""
    root = spark.sparkContext.getCheckpointDir().removeprefix("file:")
    before = set(os.listdir(root))
    counts = spark.range(1000).groupBy((F.col("id") % 7).alias("k")).count()
    assert materialize(counts.repartition("k").groupBy("k").agg(F.sum("count").alias("n"))).count() == 7
    (made,) = set(os.listdir(root)) - before
    assert len([f for f in os.listdir(f"{root}/{made}") if f.startswith("part-")]) < int(spark.conf.get("spark.sql.shuffle.partitions"))
