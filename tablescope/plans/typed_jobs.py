"""Jobs over typed tables profiled as they are stored: the support-desk ``tickets``
export, the order warehouse and the log of users' actions.  Each takes (spark, folder) and returns a DataFrame.

The table is unpivoted by ``operators.typed`` into the same long cell relation the
upload catalog uses (row key = ticket_id), so every profile, label, statistic,
correlation and count is the same operator as for uploads.  Storage types for the
weak labels come from the stored schema.
"""

from __future__ import annotations

from functools import cached_property, reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tablescope.functions.materialize import materialize
from tablescope.functions.text import parse_number, trim_ws, type_name
from tablescope.operators import correlation, labels, profile
from tablescope.operators.charts import suggested_charts
from tablescope.operators.typed import storage_table, typed_cells
from tablescope.plans.analysis import TableProfile
from tablescope.sources.tables import read_table

KEY = ["table_name"]


class TypedTable:
    """Profile of one typed table; ``row_key`` names its unique row key."""

    def __init__(self, df: DataFrame, row_key: str, table_name: str):
        self.df = df
        self.row_key = row_key
        self.table_name = table_name

    @cached_property
    def all_cells(self) -> DataFrame:
        return typed_cells(self.df, self.row_key, self.table_name)

    @cached_property
    def cells(self) -> DataFrame:
        """Cells of every column but the row key."""
        return self.all_cells.where(F.col("column_name") != self.row_key)

    @cached_property
    def label_profile(self) -> TableProfile:
        return TableProfile(self.all_cells, KEY)

    @cached_property
    def weak_labels(self) -> DataFrame:
        """table_name, column_name, ordinal, type_code, semantic_type (row key included)."""
        storage = storage_table(self.df, self.table_name)
        return labels.weak_labels(self.label_profile.features, storage, KEY)

    @cached_property
    def profile(self) -> TableProfile:
        types = self.weak_labels.where(F.col("column_name") != self.row_key)
        return TableProfile(self.cells, KEY, types=types)


def _tickets(spark: SparkSession, folder: str) -> TypedTable:
    return TypedTable(read_table(spark, folder, "tickets"), "ticket_id", "tickets")


def column_values(spark: SparkSession, folder: str) -> DataFrame:
    """ticket_id, ordinal, column_name, value: one text value per non-null cell."""
    t = _tickets(spark, folder)
    return t.cells.where(F.col("text").isNotNull()).select(
        F.col("row_index").alias("ticket_id"), "ordinal", "column_name", F.col("text").alias("value")
    )


# DuckDB SQL stating the coerced ticket amount: trimmed text matching the
# number grammar, converted, kept only when finite.
COERCED_AMOUNT_SQL = r"""
SELECT ticket_id,
       CASE WHEN regexp_full_match(t, '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?')
             AND isfinite(TRY_CAST(t AS DOUBLE))
            THEN TRY_CAST(t AS DOUBLE) END AS amount
FROM (SELECT ticket_id, regexp_replace(amount_text, '^\s+|\s+$', '', 'g') AS t FROM tickets)
"""


def coerce_numeric(spark: SparkSession, folder: str) -> DataFrame:
    """ticket_id, amount: the amount typed as text, as a number when it parses."""
    df = read_table(spark, folder, "tickets")
    return df.select("ticket_id", parse_number(trim_ws(F.col("amount_text"))).alias("amount"))


def profile_tickets(spark: SparkSession, folder: str) -> DataFrame:
    """One row per ticket column: features, statistics kind and summary."""
    p = _tickets(spark, folder).profile
    on = KEY + ["column_name"]
    return (
        p.features.join(p.kinds, on)
        .join(p.numeric_summary.drop("n_values"), on, "left")
        .join(p.categorical_summary, on, "left")
        .select(
            "column_name", "ordinal", "n_non_null", "numeric_ratio", "date_ratio", "unique_ratio", "mean_value",
            "kind", "message", "mean", "median", "std", "min", "max", "unique_values",
        )
    )


def tickets_weak_labels(spark: SparkSession, folder: str) -> DataFrame:
    """column_name, type_code, semantic_type for every ticket column, key included."""
    wl = _tickets(spark, folder).weak_labels
    return wl.select("column_name", "type_code", type_name(F.col("type_code")).alias("semantic_type"))


def profile_typed(tables: dict[str, DataFrame]) -> DataFrame:
    """One row per column of several typed tables, profiled as one catalog.

    table_name, column_name, ordinal, n_non_null, unique_ratio, type_code,
    semantic_type, charts (suggestions in order), kind and the summary of its kind.
    Texts are distinct unless they are equal character by character.
    """
    cells = reduce(DataFrame.unionByName, [typed_cells(df, None, name) for name, df in tables.items()])
    storage = reduce(DataFrame.unionByName, [storage_table(df, name) for name, df in tables.items()])
    freq = materialize(profile.frequencies(cells, KEY, exact_texts=True))
    features = materialize(profile.column_features(freq, KEY))
    types = materialize(labels.weak_labels(features, storage, KEY))
    charts = suggested_charts(types, KEY)
    kinds = profile.statistics_kind(features, KEY)
    on = KEY + ["column_name"]
    return (
        features.select(*on, "ordinal", "n_non_null", "unique_ratio")
        .join(types.select(*on, "type_code", "semantic_type"), on)
        .join(charts, on)
        .join(kinds.drop("message"), on)
        .join(profile.numeric_summary(freq, KEY).drop("n_values"), on, "left")
        .join(profile.categorical_summary(features, kinds, KEY), on, "left")
    )


# Tables of the order warehouse.
WAREHOUSE = ["customer", "supplier", "part", "orders", "lineitem", "nation", "region", "events"]


def profile_warehouse(spark: SparkSession, folder: str) -> DataFrame:
    """Type, charts and summary of every column of the order warehouse."""
    return profile_typed({name: read_table(spark, folder, name) for name in WAREHOUSE}).drop("type_code")


def with_waits(actions: DataFrame) -> DataFrame:
    """Distinct actions with wait: the time since the session's previous action, a duration."""
    order = Window.partitionBy("session_id").orderBy("acted_at", "action_id")
    return actions.distinct().withColumn("wait", F.col("acted_at") - F.lag("acted_at").over(order))


def type_action_log(spark: SparkSession, folder: str) -> DataFrame:
    """Semantic type of every column of the action log, waits included."""
    log = with_waits(read_table(spark, folder, "view_actions"))
    return profile_typed({"view_actions": log}).select("column_name", "ordinal", "n_non_null", "unique_ratio", "type_code", "semantic_type")


def tickets_top_values(spark: SparkSession, folder: str) -> DataFrame:
    return _tickets(spark, folder).profile.top_values.select("column_name", "rank", "value", "count")


def tickets_correlation_matrix(spark: SparkSession, folder: str) -> DataFrame:
    return _tickets(spark, folder).profile.correlations.select("column_a", "column_b", "r")


def tickets_category_counts(spark: SparkSession, folder: str) -> DataFrame:
    t = _tickets(spark, folder)
    cols = t.profile.types.where(F.col("semantic_type").isin("categorical", "text"))
    return profile.category_counts(t.cells, cols, KEY).select("column_name", "category", "value")


def tickets_select_numerical(spark: SparkSession, folder: str) -> DataFrame:
    t = _tickets(spark, folder)
    return correlation.select_numerical(t.profile.features, t.profile.types, KEY).select("column_name", "ordinal", "n_values")
