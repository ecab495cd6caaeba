"""tablescope: automatic table profiling and chart recommendation on Spark.

Uploaded files (CSV lines, JSON bodies, workbook cells) are parsed into one long
``cells`` relation -- ``upload_id, row_index, ordinal, column_name, text, number`` --
and every profile, type label, statistic, correlation and chart dataset is a
DataFrame job over it.  All functions take and return DataFrames; nothing is
collected to the driver except tiny control values.
"""

__all__ = ["sources", "functions", "operators", "plans", "streaming"]
