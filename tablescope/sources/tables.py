"""Loading the stored tables and classifying uploaded files by extension."""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablescope.functions.text import file_extension, reader_for


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """One stored table, ``<folder>/<name>.parquet``."""
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def upload_readers(uploads: DataFrame) -> DataFrame:
    """Every upload with its lower-cased last extension and the reader that applies.

    Columns: upload_id, file_name, folder, received_at, ext, reader (csv, json,
    workbook or null for unsupported files).
    """
    ext = file_extension(F.col("file_name"))
    return uploads.select(
        "upload_id", "file_name", "folder", "received_at", ext.alias("ext"), reader_for(ext).alias("reader")
    )


def uploads_with_reader(uploads: DataFrame, reader: str) -> DataFrame:
    """Ids of the uploads that a given reader handles."""
    return upload_readers(uploads).where(F.col("reader") == reader).select("upload_id")


def read_or_empty(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """The table at path, or no rows if nothing has been written there yet."""
    try:
        return spark.read.schema(schema).parquet(path)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], schema)


def replace_uploads(rows: DataFrame, touched: DataFrame, path: str) -> None:
    """Replace what the table at path holds of all touched uploads with rows.

    Each call writes one version, whose number follows the last one.  The newest version
    that names an upload holds all its rows, so a repeated call changes nothing and the
    files number with the data, not with the uploads.  Each touched upload also gets one
    row that is null but for its id: it clears uploads that have lost all their rows, and
    ``stored_rows`` leaves it out.
    """
    last = read_or_empty(touched.sparkSession, path, "version long").agg(F.max("version")).first()[0]
    marked = rows.unionByName(touched.select("upload_id").distinct(), allowMissingColumns=True)
    marked.write.mode("overwrite").parquet(f"{path}/version={(last or 0) + 1}")


def stored_rows(spark: SparkSession, path: str, schema: str | None = None) -> DataFrame:
    """The rows of a table that ``replace_uploads`` keeps: each upload's newest ones.

    With a schema, a table that has not been written yet has no rows.
    """
    stored = read_or_empty(spark, path, f"{schema}, version long") if schema else spark.read.parquet(path)
    newest = stored.groupBy("upload_id").agg(F.max("version").alias("version"))
    values = [c for c in stored.columns if c not in ("upload_id", "version")]
    return stored.dropna("all", subset=values).join(newest, ["upload_id", "version"], "left_semi").drop("version")
