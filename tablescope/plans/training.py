"""Training, evaluating, publishing and applying the semantic type classifier.

Chain: scan the corpus folder -> one feature vector and weak label per corpus
column (the training set) -> class-proportional 75/25 split -> four-class
boosted trees (MLlib one-vs-rest over GBTClassifier, seed 42) on the four column
features -> accuracy, confusion matrix and per-class report on the test side ->
publish (save) the model only when accuracy reaches 0.75 -> score catalog columns
with the published model, falling back to the weak rules when there is none.

Everything but the model fit runs over per-column rows (one row per corpus
column), which are metadata-sized; the heavy part is the column features over
the corpus cells, computed by the same profile operators as everywhere else.
"""

from __future__ import annotations

import os
from functools import cached_property

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import GBTClassifier, OneVsRest
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tablescope.functions.materialize import materialize
from tablescope.functions.text import TYPE_NAMES, type_name
from tablescope.operators import labels as label_ops
from tablescope.operators import profile
from tablescope.sources.csv_files import CELL_COLUMNS, CsvUploads
from tablescope.sources.tables import read_table, upload_readers
from tablescope.sources.workbooks import WorkbookUploads

FEATURES = ["numeric_ratio", "date_ratio", "unique_ratio", "mean_value"]
# Text the corpus reading treats as a missing value.
NA_TOKENS = ["", "NA", "N/A", "n/a", "null", "NULL", "NaN", "nan", "None", "<NA>", "#N/A"]
CORPUS_FOLDER = "corpus/"
TEST_SHARE = 0.25
SPLIT_SEED = 42
MODEL_SEED = 42
# Hexadecimal digits of the split's hash that name a range of rows: 4096 ranges for each label.
RANGE_DIGITS = 3
PUBLISH_ACCURACY = 0.75
CLASSES = sorted(TYPE_NAMES)


def corpus_files(uploads: DataFrame, folder: str = CORPUS_FOLDER) -> DataFrame:
    """upload_id, file_name, eligible: files directly in the corpus folder (not its subfolders)."""
    files = upload_readers(uploads).where(F.col("folder") == folder)
    lower = F.lower(F.col("file_name"))
    eligible = lower.endswith(".csv") | lower.endswith(".xlsx") | lower.endswith(".xls")
    return files.select("upload_id", "file_name", "reader", eligible.alias("eligible"))


class Corpus:
    """The training corpus read as the training job reads it: CSV decoded as UTF-8
    or, for a whole file, Latin-1; workbooks from their first sheet; NA tokens missing."""

    def __init__(self, uploads: DataFrame, csv_lines: DataFrame, sheet_cells: DataFrame, folder: str = CORPUS_FOLDER):
        self.uploads = uploads
        self.files = corpus_files(uploads, folder)
        ok = self.files.where("eligible")
        self.csv = CsvUploads(uploads, csv_lines, latin1_fallback=True, upload_ids=ok.where(F.col("reader") == "csv").select("upload_id"))
        self.workbooks = WorkbookUploads(uploads, sheet_cells, upload_ids=ok.where(F.col("reader") == "workbook").select("upload_id"))

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> "Corpus":
        return cls(read_table(spark, folder, "uploads"), read_table(spark, folder, "csv_lines"), read_table(spark, folder, "sheet_cells"))

    @cached_property
    def cells(self) -> DataFrame:
        union = self.csv.cells.select(*CELL_COLUMNS).unionByName(self.workbooks.cells.select(*CELL_COLUMNS))
        missing = F.col("text").isNull() | F.col("text").isin(NA_TOKENS)
        return union.select(
            "upload_id", "row_index", "ordinal", "column_name",
            F.when(missing, F.lit(None).cast("string")).otherwise(F.col("text")).alias("text"),
            F.when(missing, F.lit(None).cast("double")).otherwise(F.col("number")).alias("number"),
        )

    @cached_property
    def scan(self) -> DataFrame:
        """upload_id, file_name, status (processed, empty, failed, skipped), n_columns."""
        # A read file is a full grid of cells: its first row has every column once.
        shape = self.cells.where(F.col("row_index") == 0).groupBy("upload_id").agg(F.count("*").alias("n_cols"))
        j = self.files.join(shape, "upload_id", "left")
        status = (
            F.when(~F.col("eligible"), F.lit("skipped"))
            .when(F.col("n_cols").isNull(), F.lit("empty"))
            .otherwise(F.lit("processed"))
        )
        return j.select(
            "upload_id", "file_name", status.alias("status"),
            F.when(status == "processed", F.col("n_cols")).otherwise(F.lit(0)).cast("int").alias("n_columns"),
        )

    @cached_property
    def training_set(self) -> DataFrame:
        """upload_id, column_name, the four features, label (unknown-labelled columns left out)."""
        feats = profile.column_features(profile.frequencies(self.cells))
        storage = profile.storage_types(feats)
        wl = label_ops.weak_labels(feats, storage)
        # One row per corpus column: materialised once, every later step reads it several times.
        return materialize(
            feats.join(wl.select("upload_id", "column_name", "type_code"), ["upload_id", "column_name"])
            .where(F.col("type_code") >= 0)
            .select("upload_id", "column_name", *FEATURES, F.col("type_code").alias("label"))
        )


def stratified_split(training: DataFrame, test_share: float = TEST_SHARE, seed: int = SPLIT_SEED) -> DataFrame:
    """upload_id, column_name, label, side ('train' or 'test').

    The test side holds ceil(N * share) rows; each label gets its largest-remainder
    share of that quota, and within a label the rows are chosen by a seeded hash
    of their key.  Raises ValueError when a label has a single member or either
    side would hold fewer rows than there are labels.
    """
    counts = training.groupBy("label").agg(F.count("*").alias("n_label"))
    stats = counts.agg(F.sum("n_label").alias("n"), F.count("*").alias("n_labels"), F.min("n_label").alias("smallest")).first()
    n, n_labels, smallest = int(stats["n"] or 0), int(stats["n_labels"] or 0), int(stats["smallest"] or 0)
    if n == 0:
        raise ValueError("empty training set")
    n_test = -(-n * int(test_share * 100) // 100)
    if smallest < 2 or n_test < n_labels or n - n_test < n_labels:
        raise ValueError(f"cannot stratify {n} rows over {n_labels} labels (smallest class {smallest})")
    exact = F.col("n_label") * F.lit(n_test) / F.lit(n)
    q = counts.withColumn("base", F.floor(exact).cast("long")).withColumn("rem", exact - F.col("base"))
    left = n_test - int(q.agg(F.sum("base")).first()[0])
    order = Window.orderBy(F.col("rem").desc(), F.col("label").asc())
    # One row per label: the window over labels is tiny.
    quota = q.withColumn("extra", (F.row_number().over(order) <= left).cast("long")).select(
        "label", (F.col("base") + F.col("extra")).alias("quota")
    )
    key = F.md5(F.concat_ws("|", F.lit(str(seed)), F.col("upload_id").cast("string"), F.col("column_name")))
    keyed = training.select("upload_id", "column_name", "label", key.alias("_key")).withColumn("_range", F.substring("_key", 1, RANGE_DIGITS))
    # The hash orders ranges as it orders rows, so a range before or after the quota's end needs no ranking.
    ranges = keyed.groupBy("label", "_range").agg(F.count("*").alias("n"))
    earlier = Window.partitionBy("label").orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    ranges = ranges.withColumn("before", F.coalesce(F.sum("n").over(earlier), F.lit(0))).join(quota, "label")
    taken = ranges.select("label", "_range", (F.col("quota") - F.col("before")).alias("taken"))
    within = Window.partitionBy("label", "_range").orderBy("_key", "upload_id", "column_name")
    side = F.when(F.row_number().over(within) <= F.col("taken"), F.lit("test")).otherwise(F.lit("train"))
    return keyed.join(taken, ["label", "_range"]).select("upload_id", "column_name", "label", side.alias("side"))


def fit_type_model(train: DataFrame, max_iter: int = 20, seed: int = MODEL_SEED) -> PipelineModel:
    """Four-class boosted trees on the four column features."""
    assembler = VectorAssembler(inputCols=FEATURES, outputCol="features")
    gbt = GBTClassifier(featuresCol="features", labelCol="label", maxIter=max_iter, seed=seed)
    ovr = OneVsRest(classifier=gbt, featuresCol="features", labelCol="label", predictionCol="prediction", parallelism=len(CLASSES))
    return Pipeline(stages=[assembler, ovr]).fit(train.withColumn("label", F.col("label").cast("double")))


def predict(model: PipelineModel, features: DataFrame) -> DataFrame:
    """Adds type_code (the predicted class) and semantic_type ('unknown' for any other code)."""
    scored = model.transform(features.select(*features.columns))
    code = F.col("prediction").cast("int")
    return scored.drop("features", "rawPrediction").withColumn("type_code", code).withColumn("semantic_type", type_name(code)).drop("prediction")


def confusion_matrix(evaluated: DataFrame) -> DataFrame:
    """label, prediction, count for all 16 class pairs (zeros included)."""
    spark = evaluated.sparkSession
    grid = spark.createDataFrame([(a, b) for a in CLASSES for b in CLASSES], "label int, prediction int")
    counts = evaluated.groupBy("label", "prediction").agg(F.count("*").alias("count"))
    return F.broadcast(grid).join(counts, ["label", "prediction"], "left").select(
        "label", "prediction", F.coalesce("count", F.lit(0)).cast("long").alias("count")
    )


def classification_report(evaluated: DataFrame) -> DataFrame:
    """class_name, precision, recall, f1, support for the four classes, then
    'macro avg' and 'weighted avg'; 0 for 0/0."""
    cm = confusion_matrix(evaluated)
    tp = cm.where(F.col("label") == F.col("prediction")).select(F.col("label").alias("c"), F.col("count").alias("tp"))
    support = cm.groupBy(F.col("label").alias("c")).agg(F.sum("count").alias("support"))
    predicted = cm.groupBy(F.col("prediction").alias("c")).agg(F.sum("count").alias("predicted"))
    per = tp.join(support, "c").join(predicted, "c")

    def safe(a, b):
        return F.when(b > 0, a / b).otherwise(F.lit(0.0))

    per = per.select(
        "c",
        safe(F.col("tp"), F.col("predicted")).alias("precision"),
        safe(F.col("tp"), F.col("support")).alias("recall"),
        F.col("support").cast("long").alias("support"),
    ).withColumn("f1", safe(2 * F.col("precision") * F.col("recall"), F.col("precision") + F.col("recall")))
    classes = per.select(type_name(F.col("c")).alias("class_name"), "precision", "recall", "f1", "support", "c")
    total = F.sum("support")
    macro = per.agg(
        F.lit("macro avg").alias("class_name"), F.avg("precision").alias("precision"), F.avg("recall").alias("recall"),
        F.avg("f1").alias("f1"), total.cast("long").alias("support"), F.lit(98).alias("c"),
    )
    weighted = per.agg(
        F.lit("weighted avg").alias("class_name"),
        safe(F.sum(F.col("precision") * F.col("support")), total).alias("precision"),
        safe(F.sum(F.col("recall") * F.col("support")), total).alias("recall"),
        safe(F.sum(F.col("f1") * F.col("support")), total).alias("f1"),
        total.cast("long").alias("support"),
        F.lit(99).alias("c"),
    )
    return classes.unionByName(macro).unionByName(weighted).orderBy("c").drop("c")


def shared_dir(spark: SparkSession, name: str) -> str:
    """A folder for job outputs on shared storage: under the session's configured
    checkpoint directory when there is one, else under the SQL warehouse directory."""
    sc = spark.sparkContext
    root = sc.getConf().get("spark.checkpoint.dir", None)
    if not root and sc.getCheckpointDir():
        # The context's checkpoint directory is <configured folder>/<application id>.
        root = os.path.dirname(sc.getCheckpointDir().rstrip("/"))
    if not root:
        root = spark.conf.get("spark.sql.warehouse.dir")
    return f"{root.rstrip('/')}/tablescope/{name}"


def model_exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path + "/metadata")
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(hpath))


class TrainingRun:
    """One run of the training job over a table folder; ``model_path`` is where the
    published model lives (kept untouched when the gate fails)."""

    def __init__(self, spark: SparkSession, folder: str, model_path: str, max_iter: int = 20):
        self.spark = spark
        self.corpus = Corpus.load(spark, folder)
        self.model_path = model_path
        self.max_iter = max_iter

    @cached_property
    def split(self) -> DataFrame:
        return materialize(stratified_split(self.corpus.training_set))

    @cached_property
    def labelled(self) -> DataFrame:
        return self.corpus.training_set.join(self.split.select("upload_id", "column_name", "side"), ["upload_id", "column_name"])

    @cached_property
    def model(self) -> PipelineModel:
        return fit_type_model(self.labelled.where(F.col("side") == "train"), self.max_iter)

    @cached_property
    def evaluated(self) -> DataFrame:
        test = self.labelled.where(F.col("side") == "test")
        return materialize(predict(self.model, test).select("upload_id", "column_name", "label", F.col("type_code").alias("prediction")))

    @cached_property
    def accuracy(self) -> DataFrame:
        """n_test, n_correct, accuracy (0 when there is nothing to evaluate)."""
        n_test = self.split.where(F.col("side") == "test").count()
        agg = self.evaluated.agg(F.sum((F.col("label") == F.col("prediction")).cast("long")).alias("n_correct")).first()
        n_correct = int(agg["n_correct"] or 0)
        acc = n_correct / n_test if n_test else 0.0
        return self.spark.createDataFrame([(n_test, n_correct, float(acc))], "n_test long, n_correct long, accuracy double")

    @cached_property
    def published(self) -> bool:
        """Save the model when accuracy reaches the gate; otherwise leave any earlier one."""
        acc = self.accuracy.first()["accuracy"]
        if acc >= PUBLISH_ACCURACY:
            self.model.write().overwrite().save(self.model_path)
            return True
        return False

    def summary(self) -> DataFrame:
        n_train = self.split.where(F.col("side") == "train").count()
        a = self.accuracy.first()
        return self.spark.createDataFrame(
            [(n_train, a["n_test"], a["accuracy"], self.published)],
            "n_train long, n_test long, accuracy double, published boolean",
        )


def load_published(spark: SparkSession, model_path: str) -> PipelineModel | None:
    return PipelineModel.load(model_path) if model_exists(spark, model_path) else None


def type_columns(features: DataFrame, weak: DataFrame, model: PipelineModel | None, given: dict[str, str] | None = None) -> DataFrame:
    """upload_id, column_name, ordinal, type_code, semantic_type, type_source.

    ``given`` maps exact column names to semantic types, which hold in every upload
    (source 'given').  All other columns take the type of the published model
    ('model') or, without one, of the weak rules ('rules').
    """
    columns = ["upload_id", "column_name", "ordinal", "type_code", "semantic_type"]
    if model is None:
        found = weak.select(*columns, F.lit("rules").alias("type_source"))
    else:
        found = predict(model, features.select("upload_id", "column_name", "ordinal", *FEATURES)).select(*columns, F.lit("model").alias("type_source"))
    if not given:
        return found
    codes = {name: code for code, name in TYPE_NAMES.items()}
    if unknown := set(given.values()) - codes.keys():
        raise ValueError(f"no semantic types: {sorted(unknown)}")
    table = F.create_map(*[F.lit(x) for name, kind in given.items() for x in (name, codes[kind])])
    code = F.try_element_at(table, F.col("column_name"))
    return found.select(
        "upload_id", "column_name", "ordinal",
        F.coalesce(code, "type_code").alias("type_code"),
        F.when(code.isNotNull(), type_name(code)).otherwise(F.col("semantic_type")).alias("semantic_type"),
        F.when(code.isNotNull(), F.lit("given")).otherwise(F.col("type_source")).alias("type_source"),
    )
