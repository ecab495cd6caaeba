"""Chart suggestions, axis binding and the data behind each chart.

Suggestions depend on a column's own type and on which types its table holds:

| type        | table has            | suggestions        |
| numerical   | a date column        | line               |
| numerical   | a categorical column | bar, histogram     |
| numerical   | neither              | histogram          |
| categorical | anything             | pie, bar           |
| text        | anything             | word_cloud         |
| date, unknown | anything           | none               |

Only the first suggestion is drawn.  Its fields come from the first column (lowest
ordinal) of the needed type; series keep one point per row, x being the row
position, and are not grouped or sorted.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

UPLOAD = ("upload_id",)


def _table_flags(labels: DataFrame, keys: list[str]) -> DataFrame:
    return labels.groupBy(*keys).agg(
        F.bool_or(F.col("semantic_type") == "date").alias("has_date"),
        F.bool_or(F.col("semantic_type") == "categorical").alias("has_cat"),
        F.min_by("column_name", F.when(F.col("semantic_type") == "date", F.col("ordinal"))).alias("first_date"),
        F.min_by("column_name", F.when(F.col("semantic_type") == "categorical", F.col("ordinal"))).alias("first_cat"),
    )


def suggest_charts(labels: DataFrame, keys: Sequence[str] = UPLOAD) -> DataFrame:
    """keys, column_name, rank, chart: ordered suggestions per column (rank from 1)."""
    keys = list(keys)
    t = F.col("semantic_type")
    charts = (
        F.when((t == "numerical") & F.col("has_date"), F.array(F.lit("line")))
        .when((t == "numerical") & F.col("has_cat"), F.array(F.lit("bar"), F.lit("histogram")))
        .when(t == "numerical", F.array(F.lit("histogram")))
        .when(t == "categorical", F.array(F.lit("pie"), F.lit("bar")))
        .when(t == "text", F.array(F.lit("word_cloud")))
        .otherwise(F.array().cast("array<string>"))
    )
    j = labels.join(_table_flags(labels, keys), keys)
    return j.select(*keys, "column_name", F.posexplode(charts).alias("pos", "chart")).select(
        *keys, "column_name", (F.col("pos") + 1).cast("int").alias("rank"), "chart"
    )


def suggested_charts(labels: DataFrame, keys: Sequence[str] = UPLOAD) -> DataFrame:
    """keys, column_name, charts: each column's suggestions in order, none as an empty array."""
    keys = list(keys)
    on = [*keys, "column_name"]
    ranked = F.array_sort(F.collect_list(F.struct("rank", "chart")))
    lists = suggest_charts(labels, keys).groupBy(*on).agg(ranked.getField("chart").alias("charts"))
    return labels.select(*on).join(lists, on, "left").select(*on, F.coalesce("charts", F.array().cast("array<string>")).alias("charts"))


def bind_chart_axes(labels: DataFrame, suggestions: DataFrame, keys: Sequence[str] = UPLOAD) -> DataFrame:
    """keys, column_name, chart, x_field, y_field for each column's first suggestion.

    line: x = first date column.  bar: x = first categorical column, else the first
    date column.  pie and word_cloud: x = the column itself, y null (the value is
    its count).  histogram, or no x: no row.
    """
    keys = list(keys)
    first = suggestions.where(F.col("rank") == 1).join(_table_flags(labels, keys), keys)
    c = F.col("chart")
    x = (
        F.when(c == "line", F.col("first_date"))
        .when(c == "bar", F.coalesce(F.col("first_cat"), F.col("first_date")))
        .when(c.isin("pie", "word_cloud"), F.col("column_name"))
    )
    y = F.when(c.isin("line", "bar"), F.col("column_name"))
    return first.select(*keys, "column_name", "chart", x.alias("x_field"), y.alias("y_field")).where(
        F.col("x_field").isNotNull()
    )


def chart_series(cells: DataFrame, bindings: DataFrame, chart: str, keys: Sequence[str] = UPLOAD) -> DataFrame:
    """keys, column_name, row_index, x_label, y: one point per row for each binding
    of the given chart (line or bar).  y is the y_field cell's number or 0.0;
    x_label the x_field cell's text."""
    keys = list(keys)
    b = bindings.where(F.col("chart") == chart)
    ycells = cells.select(*keys, F.col("column_name").alias("y_field"), "row_index", F.col("number").alias("_y"))
    xcells = cells.select(*keys, F.col("column_name").alias("x_field"), "row_index", F.col("text").alias("x_label"))
    pts = b.select(*keys, "column_name", "x_field", "y_field").join(ycells, keys + ["y_field"])
    pts = pts.join(xcells, keys + ["x_field", "row_index"], "left")
    return pts.select(
        *keys, "column_name", "row_index", "x_label", F.coalesce(F.col("_y"), F.lit(0.0)).alias("y")
    )


def dashboard_data(
    cells: DataFrame, bindings: DataFrame, counts: DataFrame, keys: Sequence[str] = UPLOAD
) -> DataFrame:
    """Every dataset the dashboard draws, in one table.

    keys, column_name, chart, position, label, value: line and bar points (position
    = row_index, label = x text, value = y) and, for pie and word-cloud charts,
    category counts (position = first row holding the category).
    """
    keys = list(keys)
    line = chart_series(cells, bindings, "line", keys).select(
        *keys, "column_name", F.lit("line").alias("chart"), F.col("row_index").alias("position"),
        F.col("x_label").alias("label"), F.col("y").alias("value"),
    )
    bar = chart_series(cells, bindings, "bar", keys).select(
        *keys, "column_name", F.lit("bar").alias("chart"), F.col("row_index").alias("position"),
        F.col("x_label").alias("label"), F.col("y").alias("value"),
    )
    pie = bindings.where(F.col("chart").isin("pie", "word_cloud")).select(*keys, "column_name", "chart")
    cat = counts.join(pie, keys + ["column_name"]).select(
        *keys, "column_name", "chart", F.col("first_seen").alias("position"), F.col("category").alias("label"), "value"
    )
    return line.unionByName(bar).unionByName(cat)
