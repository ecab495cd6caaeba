"""Column profiles from the long cell table.

Every per-column measure is derived from one **frequency relation**: cells grouped
by (table key, column, value identity) with counts and per-cell flags summed.  Its
keys spread over the cluster (a hot value is pre-aggregated map-side), so no column
-- however large -- is ever held by one task, and all features, statistics and
top values come from that relation with a second, small aggregation.

A cell is (text, number): text null means a null cell; number is set when the
cell holds a number (booleans as 1/0).  Two cells are one value when both have
equal numbers, or neither has a number and their texts are identical.

Functions take ``keys``: the columns naming a table (``["upload_id"]`` for the
upload catalog).
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tablescope.functions.text import is_boolean_cell, looks_like_date, looks_numeric

UPLOAD = ("upload_id",)


def frequencies(cells: DataFrame, keys: Sequence[str] = UPLOAD, exact_texts: bool = False) -> DataFrame:
    """keys, column_name, ordinal, num, txt, c, c_numeric, c_date, c_bool.

    One row per distinct value of each column (num = the number, txt = the text
    when there is no number); the null cell is the row with both null.  With
    ``exact_texts``, cells of equal numbers but other texts ('7', '007') are distinct
    values, and txt is always the text.
    """
    keys = list(keys)
    text, number = F.col("text"), F.col("number")
    return cells.groupBy(
        *keys,
        "column_name",
        "ordinal",
        (number + F.lit(0.0)).alias("num"),
        (text if exact_texts else F.when(number.isNull(), text)).alias("txt"),
    ).agg(
        F.count("*").alias("c"),
        F.sum(looks_numeric(text, number).cast("long")).alias("c_numeric"),
        F.sum(looks_like_date(text, number).cast("long")).alias("c_date"),
        F.sum(is_boolean_cell(text, number).cast("long")).alias("c_bool"),
    )


def _nonnull():
    return F.col("num").isNotNull() | F.col("txt").isNotNull()


def column_features(freq: DataFrame, keys: Sequence[str] = UPLOAD) -> DataFrame:
    """The four classifier features of every column, with counts.

    keys, column_name, ordinal, n_non_null, n_distinct, numeric_ratio, date_ratio,
    unique_ratio, mean_value, n_cells, n_number, n_bool.  A column with no
    non-null cell gets four zeros.
    """
    keys = list(keys)
    nn = _nonnull()
    agg = freq.groupBy(*keys, "column_name", "ordinal").agg(
        F.sum("c").alias("n_cells"),
        F.coalesce(F.sum(F.when(nn, F.col("c"))), F.lit(0)).alias("n_non_null"),
        F.count(F.when(nn, F.lit(1))).alias("n_distinct"),
        F.coalesce(F.sum("c_numeric"), F.lit(0)).alias("_num_like"),
        F.coalesce(F.sum("c_date"), F.lit(0)).alias("_date_like"),
        F.coalesce(F.sum(F.when(F.col("num").isNotNull(), F.col("c"))), F.lit(0)).alias("n_number"),
        F.coalesce(F.sum("c_bool"), F.lit(0)).alias("n_bool"),
        F.sum(F.col("num") * F.col("c")).alias("_sum"),
    )
    n = F.col("n_non_null")

    def ratio(x):
        return F.when(n > 0, F.col(x) / n).otherwise(F.lit(0.0))

    return agg.select(
        *keys,
        "column_name",
        F.col("ordinal").cast("int").alias("ordinal"),
        F.col("n_non_null").cast("long").alias("n_non_null"),
        F.col("n_distinct").cast("long").alias("n_distinct"),
        ratio("_num_like").alias("numeric_ratio"),
        ratio("_date_like").alias("date_ratio"),
        F.when(n > 0, F.col("n_distinct") / n).otherwise(F.lit(0.0)).alias("unique_ratio"),
        F.when(F.col("n_number") > 0, F.col("_sum") / F.col("n_number")).otherwise(F.lit(0.0)).alias("mean_value"),
        F.col("n_cells").cast("long").alias("n_cells"),
        F.col("n_number").cast("long").alias("n_number"),
        F.col("n_bool").cast("long").alias("n_bool"),
    )


def statistics_kind(features: DataFrame, keys: Sequence[str] = UPLOAD) -> DataFrame:
    """keys, column_name, kind, message: 'empty' (no non-null cell), 'numerical'
    (at least one number, even among text) or 'categorical'."""
    keys = list(keys)
    kind = (
        F.when(F.col("n_non_null") == 0, F.lit("empty"))
        .when(F.col("n_number") > 0, F.lit("numerical"))
        .otherwise(F.lit("categorical"))
    )
    message = F.when(F.col("n_non_null") == 0, F.lit("Column is empty or all NA"))
    return features.select(*keys, "column_name", kind.alias("kind"), message.alias("message"))


MEDIAN_BUCKETS = 100


def order_statistics(freq: DataFrame, ranks: dict[str, Callable[[Column], Column]], keys: Sequence[str] = UPLOAD, buckets: int = MEDIAN_BUCKETS) -> DataFrame:
    """keys, column_name, n_values, mean, min, max, ss (squared deviations from the mean)
    and the number at each of the ranks, for every column that has a number.

    ``ranks`` maps a name to a function from the count of numbers to a 0-based rank.

    No column is gathered whole: approximate quantiles split each column's distinct
    values into about ``buckets`` ranges, whose counts are summed in order to find the
    ranges that hold the wanted ranks; only those are ranked exactly.
    """
    on = [*keys, "column_name"]
    nums = freq.where(F.col("num").isNotNull()).select(*on, "num", "c")
    probs = [i / buckets for i in range(1, buckets)]
    whole = nums.groupBy(*on).agg(
        F.percentile_approx("num", probs, 1000 * buckets).alias("_b"),
        F.sum("c").alias("n_values"),
        (F.sum(F.col("num") * F.col("c")) / F.sum("c")).alias("mean"),
        F.min("num").alias("min"),
        F.max("num").alias("max"),
    )
    placed = nums.join(whole.select(*on, "_b", "mean"), on).withColumn("bucket", F.size(F.filter("_b", lambda x: x < F.col("num"))))
    ranges = placed.groupBy(*on, "bucket").agg(F.sum("c").alias("bc"), F.sum(F.col("c") * (F.col("num") - F.col("mean")) ** 2).alias("ss"))
    # One row per column and range: at most ``buckets`` rows per column in these windows.
    w = Window.partitionBy(*on)
    before = F.coalesce(F.sum("bc").over(w.orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    ranges = ranges.select(*on, "bucket", "bc", before.alias("before"), F.sum("bc").over(w).alias("n"), F.sum("ss").over(w).alias("ss"))
    wanted = {name: rank(F.col("n")) for name, rank in ranks.items()}
    hit = F.lit(False)
    for rank in wanted.values():
        hit = hit | ((rank >= F.col("before")) & (rank < F.col("before") + F.col("bc")))
    targets = ranges.where(hit).select(*on, "bucket", "before", "ss", *[rank.alias(f"_{name}") for name, rank in wanted.items()])
    order = Window.partitionBy(*on, "bucket").orderBy("num").rowsBetween(Window.unboundedPreceding, -1)
    ranked = placed.drop("_b", "mean").join(targets, [*on, "bucket"]).withColumn("start", F.col("before") + F.coalesce(F.sum("c").over(order), F.lit(0)))

    def at(name: str):
        rank = F.col(f"_{name}")
        return F.max(F.when((F.col("start") <= rank) & (rank < F.col("start") + F.col("c")), F.col("num"))).alias(name)

    return whole.drop("_b").join(ranked.groupBy(*on).agg(F.first("ss").alias("ss"), *map(at, ranks)), on)


def numeric_summary(freq: DataFrame, keys: Sequence[str] = UPLOAD, buckets: int = MEDIAN_BUCKETS) -> DataFrame:
    """keys, column_name, n_values, mean, median, std, min, max over the numbers of
    every column that has at least one (booleans as 1/0).

    The median is exact, midway between the two middle values for an even count; std is
    the sample standard deviation (null for a single value), summed around the mean.
    """
    stats = order_statistics(freq, {"lo": lambda n: F.floor((n - 1) / 2), "hi": lambda n: F.ceil((n - 1) / 2)}, keys, buckets)
    std = F.when(F.col("n_values") > 1, F.sqrt(F.col("ss") / (F.col("n_values") - 1)))
    median = (F.col("lo") + F.col("hi")) / 2
    return stats.select(*keys, "column_name", F.col("n_values").cast("long").alias("n_values"), "mean", median.alias("median"), std.alias("std"), "min", "max")


def categorical_summary(features: DataFrame, kinds: DataFrame, keys: Sequence[str] = UPLOAD) -> DataFrame:
    """keys, column_name, unique_values: distinct non-null texts of categorical-kind columns."""
    keys = list(keys)
    cat = kinds.where(F.col("kind") == "categorical").select(*keys, "column_name")
    return features.join(cat, keys + ["column_name"], "left_semi").select(
        *keys, "column_name", F.col("n_distinct").alias("unique_values")
    )


def top_values(freq: DataFrame, kinds: DataFrame, keys: Sequence[str] = UPLOAD, k: int = 5) -> DataFrame:
    """keys, column_name, rank, value, count: the k most frequent non-null texts of
    each categorical-kind column, ties by text ascending (code-point order).

    The rank filter is planned as a partial top-k before the shuffle
    (WindowGroupLimit), so a column with many distinct values is never gathered.
    """
    keys = list(keys)
    cat = kinds.where(F.col("kind") == "categorical").select(*keys, "column_name")
    vals = freq.where(F.col("txt").isNotNull()).join(cat, keys + ["column_name"], "left_semi")
    w = Window.partitionBy(*keys, "column_name").orderBy(F.col("c").desc(), F.col("txt").asc())
    return (
        vals.withColumn("rank", F.row_number().over(w))
        .where(F.col("rank") <= k)
        .select(*keys, "column_name", F.col("rank").cast("int").alias("rank"), F.col("txt").alias("value"), F.col("c").cast("long").alias("count"))
    )


def storage_types(features: DataFrame, keys: Sequence[str] = UPLOAD) -> DataFrame:
    """keys, column_name, storage_type, n_cells, n_null, n_number.

    After cell normalisation a column is 'empty' (every cell null), 'numeric'
    (every non-null cell has a number not from a boolean), 'boolean' (every
    non-null cell is a boolean) or 'string'.  n_number excludes booleans.
    """
    keys = list(keys)
    n_number = F.col("n_number") - F.col("n_bool")
    st = (
        F.when(F.col("n_non_null") == 0, F.lit("empty"))
        .when(n_number == F.col("n_non_null"), F.lit("numeric"))
        .when(F.col("n_bool") == F.col("n_non_null"), F.lit("boolean"))
        .otherwise(F.lit("string"))
    )
    return features.select(
        *keys,
        "column_name",
        st.alias("storage_type"),
        "n_cells",
        (F.col("n_cells") - F.col("n_non_null")).cast("long").alias("n_null"),
        n_number.cast("long").alias("n_number"),
    )


def category_counts(cells: DataFrame, columns: DataFrame, keys: Sequence[str] = UPLOAD, row_key: str = "row_index") -> DataFrame:
    """keys, column_name, category, value, first_seen for the given columns.

    category is the whole cell text (null becomes 'Unknown' and merges with a
    literal 'Unknown'); value is the row count as a double; first_seen the
    smallest row key holding it.  Values are not split into words.  Rows are counted
    before the columns are chosen, so only counts are joined.
    """
    keys = list(keys)
    counts = cells.groupBy(*keys, "column_name", F.coalesce(F.col("text"), F.lit("Unknown")).alias("category")).agg(
        F.count("*").cast("double").alias("value"), F.min(row_key).alias("first_seen")
    )
    return counts.join(columns.select(*keys, "column_name"), keys + ["column_name"], "left_semi")
