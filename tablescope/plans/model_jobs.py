"""Jobs of the type classifier.  Each takes (spark, folder) and returns a DataFrame.

The published model of a table folder lives in a shared folder of its own (see
``training.shared_dir``); a run that misses the accuracy gate leaves an earlier
published model in place.
"""

from __future__ import annotations

import hashlib
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablescope.operators import profile
from tablescope.operators.charts import suggested_charts
from tablescope.operators.correlation import top_correlations
from tablescope.plans import training as tr
from tablescope.plans.analysis import TableProfile
from tablescope.sources.catalog import UploadCatalog


def model_path(spark: SparkSession, folder: str) -> str:
    return tr.shared_dir(spark, f"type_model/{hashlib.sha256(folder.rstrip('/').encode()).hexdigest()[:16]}")


def scan_training_corpus(spark: SparkSession, folder: str) -> DataFrame:
    return tr.Corpus.load(spark, folder).scan


def training_set(spark: SparkSession, folder: str) -> DataFrame:
    return tr.Corpus.load(spark, folder).training_set


def stratified_split(spark: SparkSession, folder: str) -> DataFrame:
    return tr.stratified_split(tr.Corpus.load(spark, folder).training_set)


def train_type_model(spark: SparkSession, folder: str) -> DataFrame:
    """n_train, n_test, accuracy, published for one whole training run."""
    return tr.TrainingRun(spark, folder, model_path(spark, folder)).summary()


def model_accuracy(spark: SparkSession, folder: str) -> DataFrame:
    return tr.TrainingRun(spark, folder, model_path(spark, folder)).accuracy


def confusion_matrix(spark: SparkSession, folder: str) -> DataFrame:
    return tr.confusion_matrix(tr.TrainingRun(spark, folder, model_path(spark, folder)).evaluated)


def classification_report(spark: SparkSession, folder: str) -> DataFrame:
    return tr.classification_report(tr.TrainingRun(spark, folder, model_path(spark, folder)).evaluated)


def publish_model(spark: SparkSession, folder: str) -> DataFrame:
    run = tr.TrainingRun(spark, folder, model_path(spark, folder))
    acc = run.accuracy.first()["accuracy"]
    return spark.createDataFrame([(float(acc), run.published)], "accuracy double, published boolean")


def predict_types(spark: SparkSession, folder: str) -> DataFrame:
    """Every catalog column scored by the published model.  When none has been
    published yet, a training run is made first (publishing if it passes the
    gate) and its model scores the columns."""
    path = model_path(spark, folder)
    model = tr.load_published(spark, path)
    if model is None:
        run = tr.TrainingRun(spark, folder, path)
        run.published
        model = run.model
    feats = profile.column_features(profile.frequencies(UploadCatalog.load(spark, folder).passing_cells))
    return tr.predict(model, feats.select("upload_id", "column_name", *tr.FEATURES)).select(
        "upload_id", "column_name", "type_code", "semantic_type"
    )


def _typed(spark: SparkSession, folder: str, given: dict[str, str] | None) -> tuple[UploadCatalog, TableProfile, DataFrame]:
    """The catalog, its profile, and its types table, which is written and read back."""
    catalog = UploadCatalog.load(spark, folder)
    prof = TableProfile(catalog.cells)
    path = tr.shared_dir(spark, f"types/{uuid.uuid4().hex}")
    tr.type_columns(prof.features, prof.weak_labels, tr.load_published(spark, model_path(spark, folder)), given).write.parquet(path)
    return catalog, prof, spark.read.parquet(path)


def type_catalog_columns(spark: SparkSession, folder: str, given: dict[str, str] | None = None) -> DataFrame:
    """Types of every catalog column: those given by column name, else from the
    published model, else from the weak rules."""
    return _typed(spark, folder, given)[2].drop("ordinal")


# Types that the measuring stations' columns are known to have.
STATION_TYPES = {"temp_c": "numerical", "humidity_pct": "numerical", "battery_v": "numerical", "taken_at": "date"}


def analyze_with_types(spark: SparkSession, folder: str, given: dict[str, str] = STATION_TYPES) -> DataFrame:
    """Analysis of every upload from given types, else the model's, else the rules'.

    upload_id, column_name, type_source, semantic_type, charts, kind, top_column and
    top_r (the other column with the strongest correlation).  The statistics of all
    columns and the full correlation matrix are written beside each other.
    """
    catalog, found, types = _typed(spark, folder, given)
    prof = TableProfile(catalog.cells, types=types)
    prof.freq = found.freq
    on = ["upload_id", "column_name"]
    path = tr.shared_dir(spark, f"typed_analysis/{uuid.uuid4().hex}")
    prof.kinds.join(prof.numeric_summary, on, "left").join(prof.categorical_summary, on, "left").write.parquet(f"{path}/statistics")
    prof.correlations.write.parquet(f"{path}/correlations")
    matrix = spark.read.parquet(f"{path}/correlations")
    strongest = top_correlations(matrix.where("column_a <> column_b"), k=1).select("upload_id", F.col("column_a").alias("column_name"), F.col("column_b").alias("top_column"), F.col("r").alias("top_r"))
    kinds = spark.read.parquet(f"{path}/statistics").select(*on, "kind")
    return types.join(suggested_charts(types), on).join(kinds, on).join(strongest, on, "left").select(
        *on, "type_source", "semantic_type", "charts", "kind", "top_column", "top_r"
    )
