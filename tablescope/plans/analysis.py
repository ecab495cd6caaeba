"""The full analysis of a catalog of tables: profile, types, statistics,
correlations, chart suggestions and chart data, all as DataFrames.

``TableProfile`` works on any long cell relation (``keys``, ``row_index``,
``ordinal``, ``column_name``, ``text``, ``number``) -- the upload catalog, or a
typed table unpivoted by ``operators.typed``.  Each relation is built lazily and
at most once; the frequency relation, which almost every measure reads, is
materialised.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablescope.functions.materialize import materialize
from tablescope.operators import charts, correlation, labels, profile


class TableProfile:
    def __init__(self, cells: DataFrame, keys: Sequence[str] = ("upload_id",), *, types: DataFrame | None = None):
        """``types``: optional caller-given semantic types (keys, column_name,
        semantic_type) replacing the weak labels for charts and correlations."""
        self.cells = cells
        self.keys = list(keys)
        self._given_types = types

    @cached_property
    def freq(self) -> DataFrame:
        return materialize(profile.frequencies(self.cells, self.keys))

    @cached_property
    def features(self) -> DataFrame:
        return profile.column_features(self.freq, self.keys)

    @cached_property
    def kinds(self) -> DataFrame:
        return profile.statistics_kind(self.features, self.keys)

    @cached_property
    def storage(self) -> DataFrame:
        return profile.storage_types(self.features, self.keys)

    @cached_property
    def weak_labels(self) -> DataFrame:
        return labels.weak_labels(self.features, self.storage, self.keys)

    @cached_property
    def types(self) -> DataFrame:
        """keys, column_name, ordinal, semantic_type used by charts and correlations."""
        if self._given_types is None:
            return self.weak_labels
        given = self._given_types.select(*self.keys, "column_name", "semantic_type")
        return self.features.select(*self.keys, "column_name", "ordinal").join(given, self.keys + ["column_name"])

    @cached_property
    def numeric_summary(self) -> DataFrame:
        num = self.kinds.where(F.col("kind") == "numerical").select(*self.keys, "column_name")
        return profile.numeric_summary(self.freq, self.keys).join(num, self.keys + ["column_name"], "left_semi")

    @cached_property
    def categorical_summary(self) -> DataFrame:
        return profile.categorical_summary(self.features, self.kinds, self.keys)

    @cached_property
    def top_values(self) -> DataFrame:
        return profile.top_values(self.freq, self.kinds, self.keys)

    @cached_property
    def selected_numerical(self) -> DataFrame:
        return correlation.select_numerical(self.features, self.types, self.keys)

    @cached_property
    def correlations(self) -> DataFrame:
        return correlation.correlation_matrix(self.cells, self.selected_numerical, self.keys)

    @cached_property
    def top_correlations(self) -> DataFrame:
        return correlation.top_correlations(self.correlations, self.keys)

    @cached_property
    def suggestions(self) -> DataFrame:
        return charts.suggest_charts(self.types, self.keys)

    @cached_property
    def bindings(self) -> DataFrame:
        return charts.bind_chart_axes(self.types, self.suggestions, self.keys)

    @cached_property
    def category_counts(self) -> DataFrame:
        cols = self.types.where(F.col("semantic_type").isin("categorical", "text"))
        return profile.category_counts(self.cells, cols, self.keys)

    def series(self, chart: str) -> DataFrame:
        return charts.chart_series(self.cells, self.bindings, chart, self.keys)

    @cached_property
    def dashboard(self) -> DataFrame:
        return charts.dashboard_data(self.cells, self.bindings, self.category_counts, self.keys)

    @cached_property
    def format_summary(self) -> DataFrame:
        return format_summary(self.kinds, self.numeric_summary, self.top_values, self.keys)

    @cached_property
    def report(self) -> DataFrame:
        """One row per column: type, suggestions, statistics and correlations.

        keys, column_name, ordinal, semantic_type, suggestions (array, in rank
        order), kind, message, n_values, mean, median, std, min, max,
        unique_values, top_values (array of struct<value, count>), correlations
        (array of struct<column_b, r> in column order).
        """
        k = self.keys
        sug = self.suggestions.groupBy(*k, "column_name").agg(
            F.transform(F.array_sort(F.collect_list(F.struct("rank", "chart"))), lambda s: s["chart"]).alias("suggestions")
        )
        tops = self.top_values.groupBy(*k, "column_name").agg(
            F.transform(
                F.array_sort(F.collect_list(F.struct("rank", "value", "count"))),
                lambda s: F.struct(s["value"].alias("value"), s["count"].alias("count")),
            ).alias("top_values")
        )
        corr = self.correlations.groupBy(*k, F.col("column_a").alias("column_name")).agg(
            F.array_sort(F.collect_list(F.struct(F.col("column_b"), F.col("r")))).alias("correlations")
        )
        base = self.types.select(*k, "column_name", "ordinal", "semantic_type")
        on = k + ["column_name"]
        return (
            base.join(sug, on, "left")
            .join(self.kinds, on, "left")
            .join(self.numeric_summary, on, "left")
            .join(self.categorical_summary, on, "left")
            .join(tops, on, "left")
            .join(corr, on, "left")
            .select(
                *k, "column_name", "ordinal", "semantic_type",
                F.coalesce("suggestions", F.array().cast("array<string>")).alias("suggestions"),
                "kind", "message", "n_values", "mean", "median", "std", "min", "max", "unique_values",
                "top_values", "correlations",
            )
        )


def _fmt(c):
    return F.when(c.isNull(), F.lit("N/A")).otherwise(F.format_string("%.2f", c))


def format_summary(kinds: DataFrame, numeric: DataFrame, tops: DataFrame, keys: Sequence[str] = ("upload_id",)) -> DataFrame:
    """keys, column_name, mean_text, median_text, std_text, min_text, max_text, top.

    Numbers print with two decimals, null as 'N/A'.  For categorical columns, top
    is the first three top values as 'value (count)' joined by ', ', followed by
    ', ...' when more exist.
    """
    keys = list(keys)
    on = keys + ["column_name"]
    top = tops.groupBy(*keys, "column_name").agg(
        F.array_sort(F.collect_list(F.struct("rank", "value", "count"))).alias("_t")
    )
    shown = F.array_join(
        F.transform(F.slice(F.col("_t"), 1, 3), lambda s: F.concat(s["value"], F.lit(" ("), s["count"].cast("string"), F.lit(")"))),
        ", ",
    )
    top_text = F.when(F.size("_t") > 3, F.concat(shown, F.lit(", ..."))).otherwise(shown)
    j = kinds.where(F.col("kind") != "empty").join(numeric, on, "left").join(top, on, "left")
    num = F.col("kind") == "numerical"
    out = [*keys, "column_name"]
    for name in ("mean", "median", "std", "min", "max"):
        out.append(F.when(num, _fmt(F.col(name))).alias(f"{name}_text"))
    out.append(F.when(~num, F.coalesce(top_text, F.lit(""))).alias("top"))
    return j.select(*out)


def analyze_dataframe(df: DataFrame, row_key: str, table_name: str = "table", types: DataFrame | None = None) -> TableProfile:
    """Profile any DataFrame as it is stored (``row_key`` names a unique row key).

    Columns are unpivoted by their stored types (see ``operators.typed``); the
    weak labels use the stored types unless ``types`` (table_name, column_name,
    semantic_type) is given.  ``TableProfile.report`` is the one-row-per-column
    analysis; every other relation (statistics, correlations, charts) is there too.
    """
    from tablescope.plans.typed_jobs import TypedTable

    t = TypedTable(df, row_key, table_name)
    given = types if types is not None else t.weak_labels.where(F.col("column_name") != row_key)
    return TableProfile(t.cells, ["table_name"], types=given)
