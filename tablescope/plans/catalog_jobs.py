"""Jobs over the upload catalog.  Each takes (spark, folder) -- the folder holding
``uploads``, ``csv_lines``, ``json_uploads``, ``sheet_cells`` and ``view_actions``
as Parquet -- and returns a DataFrame.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablescope.functions.materialize import materialize
from tablescope.operators import approx, distributions, labels, profile, rows
from tablescope.plans import upload_groups
from tablescope.plans.analysis import TableProfile
from tablescope.sources.catalog import UploadCatalog
from tablescope.sources.csv_files import CsvUploads
from tablescope.sources.tables import read_table


def _profile(spark: SparkSession, folder: str) -> tuple[UploadCatalog, TableProfile]:
    cat = UploadCatalog.load(spark, folder)
    return cat, TableProfile(cat.cells)


# -- sources --------------------------------------------------------------------
def ingest_upload_catalog(spark: SparkSession, folder: str) -> DataFrame:
    """Reader and outcome of every uploaded file: upload_id, ext, reader, status, n_rows, n_columns."""
    return UploadCatalog.load(spark, folder).status


def read_csv(spark: SparkSession, folder: str) -> DataFrame:
    """Cells of every CSV upload."""
    return UploadCatalog.load(spark, folder).csv.cells


def read_csv_fallback(spark: SparkSession, folder: str) -> DataFrame:
    """Decoded lines of every CSV upload, Latin-1 for whole files that are not UTF-8."""
    c = CsvUploads(read_table(spark, folder, "uploads"), read_table(spark, folder, "csv_lines"), latin1_fallback=True)
    return c.decoded_lines.select("upload_id", "line_no", "encoding", "text")


def read_json(spark: SparkSession, folder: str) -> DataFrame:
    """Cells of every accepted JSON upload."""
    return UploadCatalog.load(spark, folder).json.cells


def json_record_columns(spark: SparkSession, folder: str) -> DataFrame:
    """Columns of each accepted JSON upload in first-seen key order."""
    return UploadCatalog.load(spark, folder).json.columns


def read_workbooks(spark: SparkSession, folder: str) -> DataFrame:
    """Cells of the first sheet of every workbook upload."""
    return UploadCatalog.load(spark, folder).workbooks.cells


def normalize_headers(spark: SparkSession, folder: str) -> DataFrame:
    """upload_id, ordinal, column_name, source_position of every loaded upload."""
    cat = UploadCatalog.load(spark, folder)
    csv = cat.csv.layout.select("upload_id", F.inline("columns"))
    wb = cat.workbooks.layout.select("upload_id", F.inline("columns"))
    js = cat.json.columns.join(cat.json.status.where(F.col("status") == "loaded").select("upload_id"), "upload_id", "left_semi").select(
        "upload_id", "ordinal", "column_name", F.col("ordinal").alias("source_position")
    )
    return csv.unionByName(wb).unionByName(js).select("upload_id", "ordinal", "column_name", "source_position")


# -- profile --------------------------------------------------------------------
def column_features(spark: SparkSession, folder: str) -> DataFrame:
    _, p = _profile(spark, folder)
    return p.features.select(
        "upload_id", "column_name", "ordinal", "n_non_null", "n_distinct",
        "numeric_ratio", "date_ratio", "unique_ratio", "mean_value",
    )


def numeric_ratio(spark: SparkSession, folder: str) -> DataFrame:
    return _profile(spark, folder)[1].features.select("upload_id", "column_name", "numeric_ratio")


def date_ratio(spark: SparkSession, folder: str) -> DataFrame:
    return _profile(spark, folder)[1].features.select("upload_id", "column_name", "date_ratio")


def unique_ratio(spark: SparkSession, folder: str) -> DataFrame:
    return _profile(spark, folder)[1].features.select("upload_id", "column_name", "n_distinct", "unique_ratio")


def coerced_mean(spark: SparkSession, folder: str) -> DataFrame:
    return _profile(spark, folder)[1].features.select("upload_id", "column_name", "mean_value")


def statistics_kind(spark: SparkSession, folder: str) -> DataFrame:
    return _profile(spark, folder)[1].kinds


def numeric_summary(spark: SparkSession, folder: str) -> DataFrame:
    return _profile(spark, folder)[1].numeric_summary


def categorical_summary(spark: SparkSession, folder: str) -> DataFrame:
    return _profile(spark, folder)[1].categorical_summary


def top_values(spark: SparkSession, folder: str) -> DataFrame:
    return _profile(spark, folder)[1].top_values


def normalize_cells(spark: SparkSession, folder: str) -> DataFrame:
    return _profile(spark, folder)[1].storage


def format_summary(spark: SparkSession, folder: str) -> DataFrame:
    return _profile(spark, folder)[1].format_summary


# -- types ----------------------------------------------------------------------
def weak_labels(spark: SparkSession, folder: str) -> DataFrame:
    return _profile(spark, folder)[1].weak_labels.select("upload_id", "column_name", "type_code", "semantic_type")


def label_distribution(spark: SparkSession, folder: str) -> DataFrame:
    cat, p = _profile(spark, folder)
    return labels.label_distribution(p.weak_labels, cat.uploads)


# -- correlations and charts ------------------------------------------------------
def select_numerical(spark: SparkSession, folder: str) -> DataFrame:
    return _profile(spark, folder)[1].selected_numerical


def correlation_matrix(spark: SparkSession, folder: str) -> DataFrame:
    return _profile(spark, folder)[1].correlations


def top_correlations(spark: SparkSession, folder: str) -> DataFrame:
    return _profile(spark, folder)[1].top_correlations


def suggest_charts(spark: SparkSession, folder: str) -> DataFrame:
    return _profile(spark, folder)[1].suggestions


def bind_chart_axes(spark: SparkSession, folder: str) -> DataFrame:
    return _profile(spark, folder)[1].bindings


def line_series(spark: SparkSession, folder: str) -> DataFrame:
    return _profile(spark, folder)[1].series("line")


def bar_series(spark: SparkSession, folder: str) -> DataFrame:
    return _profile(spark, folder)[1].series("bar")


def category_counts(spark: SparkSession, folder: str) -> DataFrame:
    return _profile(spark, folder)[1].category_counts


def dashboard_data(spark: SparkSession, folder: str) -> DataFrame:
    return _profile(spark, folder)[1].dashboard


def histogram_series(spark: SparkSession, folder: str) -> DataFrame:
    """Ten equal ranges of every column with numbers, and how many numbers each holds."""
    _, p = _profile(spark, folder)
    return distributions.histograms(p.freq, p.numeric_summary)


def word_cloud_terms(spark: SparkSession, folder: str) -> DataFrame:
    """Words of every column for which a word cloud is suggested."""
    cat, p = _profile(spark, folder)
    return distributions.word_counts(cat.cells, p.suggestions.where(F.col("chart") == "word_cloud"))


def grouped_charts(spark: SparkSession, folder: str) -> DataFrame:
    """Measured columns by day and by category, one point per group."""
    cat, p = _profile(spark, folder)
    return distributions.grouped_series(cat.cells, p.features, p.weak_labels)


def find_suspect_cells(spark: SparkSession, folder: str) -> DataFrame:
    """Blanks, texts and outliers in measured columns."""
    cat, p = _profile(spark, folder)
    return distributions.suspect_cells(cat.cells, p.freq, p.features)


def column_associations(spark: SparkSession, folder: str) -> DataFrame:
    """How strongly every two categorical columns of an upload depend on each other."""
    cat, p = _profile(spark, folder)
    # Only the features of the frequencies are needed, so these are not stored.
    p.features = materialize(profile.column_features(profile.frequencies(p.cells)))
    return distributions.associations(cat.cells, p.weak_labels.where(F.col("semantic_type") == "categorical"))


def analyze_table(spark: SparkSession, folder: str) -> DataFrame:
    """One report row per column of every upload: type, suggestions, statistics, correlations."""
    return _profile(spark, folder)[1].report


# -- rows and actions -------------------------------------------------------------
def _actions(spark: SparkSession, folder: str) -> DataFrame:
    return rows.distinct_actions(read_table(spark, folder, "view_actions"))


def page_count(spark: SparkSession, folder: str) -> DataFrame:
    return rows.page_count(UploadCatalog.load(spark, folder).cells)


def preview_page(spark: SparkSession, folder: str) -> DataFrame:
    return rows.preview_page(UploadCatalog.load(spark, folder).cells, _actions(spark, folder))


def filter_equals(spark: SparkSession, folder: str) -> DataFrame:
    return rows.filter_equals(UploadCatalog.load(spark, folder).cells, _actions(spark, folder))


def session_filtered_rows(spark: SparkSession, folder: str) -> DataFrame:
    return rows.session_filtered_rows(UploadCatalog.load(spark, folder).cells, _actions(spark, folder))


def analyze_filtered_views(spark: SparkSession, folder: str) -> DataFrame:
    """Statistics of the rows that each session's filters leave at its end."""
    return upload_groups.filtered_views(UploadCatalog.load(spark, folder).cells, _actions(spark, folder))


# -- approximate measures for very large columns -----------------------------------
def approx_unique_ratio(spark: SparkSession, folder: str) -> DataFrame:
    return approx.approx_unique_ratio(UploadCatalog.load(spark, folder).cells)


def approx_median(spark: SparkSession, folder: str) -> DataFrame:
    cat, p = _profile(spark, folder)
    return approx.approx_median(cat.cells, p.kinds)


def approx_top_values(spark: SparkSession, folder: str) -> DataFrame:
    cat, p = _profile(spark, folder)
    return approx.approx_top_values(cat.cells, p.kinds)


def approx_correlation_matrix_bounds(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate correlations over all rows, each between two bounds that hold the exact one."""
    cat, p = _profile(spark, folder)
    return approx.bounded_correlations(cat.cells, p.selected_numerical)


def approx_correlation_matrix(spark: SparkSession, folder: str) -> DataFrame:
    return approx_correlation_matrix_bounds(spark, folder).select("upload_id", "column_a", "column_b", F.col("r_approx").alias("r"))
