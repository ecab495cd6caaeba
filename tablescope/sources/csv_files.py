"""CSV uploads: from stored physical lines to the long cell table.

Each uploaded CSV file arrives as rows of ``csv_lines`` (upload_id, line_no,
raw bytes).  A file is its distinct lines in ``line_no`` order, one trailing CR
removed, joined by LF, and the whole document trimmed.  Parsing is done with
built-in expressions only:

* a record starts on a line when the number of quote characters before the line
  (within the file) is even -- a running sum computed by ``functions.ordered`` in
  two levels, so the hot feed is spread over many tasks;
* a line that starts a record and holds an even number of quotes is a whole
  record by itself (nearly every line); it is parsed where it lies, no shuffle;
* the rare lines of records spanning several lines are grouped by their record's
  first line; their field count is summed first, and only records that will be
  kept (or headers) are assembled into one text;
* records whose field count differs from the header's are dropped (quarantined);
* kept records get a dense ``row_index`` by another two-level running count;
* fields become cells by one projection against the per-upload header layout
  (repeated names form one column at the first position, holding the last one).
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import cached_property

from pyspark import StorageLevel
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tablescope.functions.materialize import materialize
from tablescope.functions.ordered import DEFAULT_BLOCK, dense_index
from tablescope.functions.text import (
    csv_fields,
    ltrim_ws,
    parse_number,
    rtrim_ws,
    trim_ws,
    unquote_field,
    unquoted_commas,
)
from tablescope.sources.tables import uploads_with_reader

CELL_COLUMNS = ["upload_id", "row_index", "ordinal", "column_name", "text", "number"]


def _strip_one_cr(c):
    return F.when(c.endswith("\r"), F.expr("substring(_t, 1, length(_t) - 1)")).otherwise(c)


def header_layout(header_records: DataFrame) -> DataFrame:
    """Column layout of each upload from its header fields.

    Input: upload_id, names (array of trimmed names in field order).
    Output: upload_id, n_columns, columns (array of struct<ordinal, column_name,
    source_position>): one entry per distinct name at the rank of its first
    position, holding the values of its last position.
    """
    pos = header_records.select("upload_id", F.posexplode("names").alias("pos", "column_name"))
    named = pos.groupBy("upload_id", "column_name").agg(
        F.min("pos").alias("first_pos"), F.max("pos").alias("source_position")
    )
    # The layout is collected per upload; its size is the header width, not the data.
    return named.groupBy("upload_id").agg(
        F.count("*").cast("int").alias("n_columns"),
        F.transform(
            F.array_sort(F.collect_list(F.struct("first_pos", "column_name", "source_position"))),
            lambda c, i: F.struct(
                i.cast("int").alias("ordinal"),
                c["column_name"].alias("column_name"),
                c["source_position"].cast("int").alias("source_position"),
            ),
        ).alias("columns"),
    )


def explode_records(records: DataFrame, layout: DataFrame, value_expr, carry: Sequence[str] = ()) -> DataFrame:
    """Turn ``records`` (upload_id, row_index, fields array) into cells.

    ``value_expr(raw_field)`` maps a raw field to the cell text; ``carry`` names further
    columns of the records that their cells keep.
    """
    joined = records.join(layout, "upload_id", "inner")
    picked = joined.select(
        "upload_id",
        "row_index",
        *carry,
        F.inline(
            F.transform(
                "columns",
                lambda c: F.struct(
                    c["ordinal"].alias("ordinal"),
                    c["column_name"].alias("column_name"),
                    F.element_at("fields", c["source_position"] + 1).alias("raw"),
                ),
            )
        ),
    )
    text = value_expr(F.col("raw"))
    return picked.select(
        "upload_id", "row_index", *carry, "ordinal", "column_name", text.alias("text")
    ).withColumn("number", parse_number(F.col("text")))


class CsvUploads:
    """Parse of every CSV upload.  Properties are lazily built DataFrames.

    ``latin1_fallback``: decode a file whose bytes are not all valid UTF-8 as
    Latin-1 (the training corpus reading) instead of rejecting it.
    ``keep_returns``: lines end with a line feed alone, so a carriage return before it
    belongs to the text.
    """

    def __init__(self, uploads: DataFrame, csv_lines: DataFrame, *, latin1_fallback: bool = False, keep_returns: bool = False, upload_ids: DataFrame | None = None):
        self.uploads = uploads
        self.csv_lines = csv_lines
        self.latin1_fallback = latin1_fallback
        self.keep_returns = keep_returns
        self.upload_ids = upload_ids if upload_ids is not None else uploads_with_reader(uploads, "csv")

    # -- lines -----------------------------------------------------------------
    @cached_property
    def raw_lines(self) -> DataFrame:
        return self.csv_lines.select("upload_id", "line_no", "raw").join(self.upload_ids, "upload_id", "left_semi")

    @cached_property
    def line_facts(self) -> DataFrame:
        """Distinct lines with per-line facts, hash-partitioned by (upload_id, blk).

        One shuffle does all the line-level work: repeated deliveries collapse to
        one line (they are exact copies), and each line gets its quote count --
        taken on the bytes, since the quote is the same byte in UTF-8 and Latin-1
        -- its running quote count inside its block, UTF-8 validity and whether
        it is blank under either decoding.
        """
        raw = self.raw_lines.withColumn("blk", F.floor(F.col("line_no") / F.lit(DEFAULT_BLOCK)).cast("long"))
        lines = (
            raw.repartition("upload_id", "blk")
            .groupBy("upload_id", "blk", "line_no")
            .agg(F.first("raw").alias("raw"), F.count("*").alias("copies"))
        )
        s = F.col("raw").cast("string")
        latin = F.decode("raw", "ISO-8859-1")
        lines = lines.select(
            "upload_id", "blk", "line_no", "raw", "copies",
            F.expr("is_valid_utf8(cast(raw as string))").alias("utf8"),
            (F.octet_length(s) - F.octet_length(F.replace(s, F.lit('"'), F.lit("")))).cast("long").alias("q"),
            F.when(F.expr("is_valid_utf8(cast(raw as string))"), trim_ws(s) != "").otherwise(F.lit(True)).alias("nonblank_u"),
            (trim_ws(latin) != "").alias("nonblank_l"),
        )
        w = Window.partitionBy("upload_id", "blk").orderBy("line_no")
        lines = lines.withColumn("q_local", F.coalesce(F.sum("q").over(w.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)))
        # The latest line so far (this one included) with an even / odd quote count
        # before it inside the block: whichever parity the block starts with, one of
        # them is the latest line where a record starts.
        upto = w.rowsBetween(Window.unboundedPreceding, Window.currentRow)
        even = (F.col("q_local") % 2) == 0
        return lines.withColumn("last_even", F.max(F.when(even, F.col("line_no"))).over(upto)).withColumn(
            "last_odd", F.max(F.when(~even, F.col("line_no"))).over(upto)
        )

    @cached_property
    def _held_lines(self) -> DataFrame:
        """The line facts, kept while the block facts and the document lines are
        built from them, so their shuffle runs once; released afterwards."""
        return self.line_facts.persist(StorageLevel.MEMORY_AND_DISK)

    @cached_property
    def block_facts(self) -> DataFrame:
        """Per (upload_id, blk): quotes before the block, and the upload's totals
        (validity, non-blank span under each decoding, line and replay counts).
        One row per block of 4096 line numbers, so small; materialised, so the
        per-upload facts never repeat the line shuffle."""
        lf = self._held_lines
        b = lf.groupBy("upload_id", "blk").agg(
            F.sum("q").alias("bq"),
            F.bool_and("utf8").alias("butf8"),
            F.min(F.when(F.col("nonblank_u"), F.col("line_no"))).alias("fu"),
            F.max(F.when(F.col("nonblank_u"), F.col("line_no"))).alias("lu"),
            F.min(F.when(F.col("nonblank_l"), F.col("line_no"))).alias("fl"),
            F.max(F.when(F.col("nonblank_l"), F.col("line_no"))).alias("ll"),
            F.count("*").alias("bn"),
            F.sum(F.col("copies") - 1).alias("brep"),
            F.max(F.when((F.col("q_local") % 2) == 0, F.col("line_no"))).alias("be"),
            F.max(F.when((F.col("q_local") % 2) == 1, F.col("line_no"))).alias("bo"),
        )
        wu = Window.partitionBy("upload_id")
        wo = wu.orderBy("blk").rowsBetween(Window.unboundedPreceding, -1)
        b = b.withColumn("q_off", F.coalesce(F.sum("bq").over(wo), F.lit(0)))
        b = b.withColumn("start_carry", F.max(F.when((F.col("q_off") % 2) == 0, F.col("be")).otherwise(F.col("bo"))).over(wo))
        valid = F.bool_and("butf8").over(wu)
        fallback = F.lit("latin-1") if self.latin1_fallback else F.lit(None).cast("string")
        enc = F.when(valid, F.lit("utf-8")).otherwise(fallback)
        return materialize(
            b.select(
                "upload_id",
                "blk",
                "q_off",
                "start_carry",
                enc.alias("encoding"),
                F.when(valid, F.min("fu").over(wu)).otherwise(F.min("fl").over(wu)).alias("first_line"),
                F.when(valid, F.max("lu").over(wu)).otherwise(F.max("ll").over(wu)).alias("last_line"),
                F.sum("bn").over(wu).alias("n_lines"),
                F.sum("brep").over(wu).alias("replayed_lines"),
            )
        )

    @cached_property
    def upload_facts(self) -> DataFrame:
        """upload_id, encoding, first_line, last_line, n_lines, replayed_lines."""
        return self.block_facts.groupBy("upload_id").agg(
            *[F.first(c).alias(c) for c in ("encoding", "first_line", "last_line", "n_lines", "replayed_lines")]
        )

    @cached_property
    def encodings(self) -> DataFrame:
        """upload_id, encoding ('utf-8' or 'latin-1'; null when the file is rejected)."""
        return self.upload_facts.select("upload_id", "encoding")

    @cached_property
    def replayed(self) -> DataFrame:
        """upload_id, n_lines, replayed_lines: extra copies of lines delivered more than once."""
        return self.upload_facts.select("upload_id", "n_lines", "replayed_lines")

    @cached_property
    def _joined(self) -> DataFrame:
        lines = self._held_lines.join(self.block_facts, ["upload_id", "blk"]).where(F.col("encoding").isNotNull())
        decoded = F.when(F.col("encoding") == "utf-8", F.col("raw").cast("string")).otherwise(
            F.decode("raw", "ISO-8859-1")
        )
        return lines.withColumn("_t", decoded).withColumn("text", F.col("_t") if self.keep_returns else _strip_one_cr(F.col("_t")))

    @cached_property
    def decoded_lines(self) -> DataFrame:
        """upload_id, line_no, encoding, text: every distinct line of a readable file, decoded, one trailing CR removed."""
        return self._joined.select("upload_id", "line_no", "encoding", "text")

    @cached_property
    def document_lines(self) -> DataFrame:
        """Lines of the trimmed document with their quote state (materialised).

        upload_id, blk, line_no, first_line, text, starts (a record starts here),
        single (the record is this one line), commas (separators outside quotes).
        """
        lines = self._joined.where(
            (F.col("line_no") >= F.col("first_line")) & (F.col("line_no") <= F.col("last_line"))
        )
        t = F.col("text")
        t = F.when(F.col("line_no") == F.col("first_line"), ltrim_ws(t)).otherwise(t)
        t = F.when(F.col("line_no") == F.col("last_line"), rtrim_ws(t)).otherwise(t)
        starts = ((F.col("q_off") + F.col("q_local")) % 2) == 0
        local_start = F.when((F.col("q_off") % 2) == 0, F.col("last_even")).otherwise(F.col("last_odd"))
        out = materialize(
            lines.select(
                "upload_id",
                "blk",
                "line_no",
                "first_line",
                F.coalesce(local_start, F.col("start_carry")).alias("record_start"),
                t.alias("text"),
                starts.alias("starts"),
                (starts & ((F.col("q") % 2) == 0)).alias("single"),
                unquoted_commas(t, ~starts).alias("commas"),
            )
        )
        self._held_lines.unpersist()
        return out

    @cached_property
    def bounds(self) -> DataFrame:
        """upload_id, first_line, last_line: the non-blank span left after trimming the document."""
        return self.upload_facts.where(F.col("encoding").isNotNull()).select("upload_id", "first_line", "last_line")

    # -- records ---------------------------------------------------------------
    @cached_property
    def single_records(self) -> DataFrame:
        """Records held by one line: upload_id, record_start, first_line, n_fields, record."""
        return self.document_lines.where("single").select(
            "upload_id",
            F.col("line_no").alias("record_start"),
            "first_line",
            (F.col("commas") + 1).alias("n_fields"),
            F.col("text").alias("record"),
        )

    @cached_property
    def multi_lines(self) -> DataFrame:
        """Lines of records that span several lines, tagged with their record's first line."""
        return self.document_lines.where(~F.col("single")).select(
            "upload_id", "line_no", "record_start", "first_line", "text", "commas"
        )

    @cached_property
    def multi_meta(self) -> DataFrame:
        """upload_id, record_start, first_line, n_fields of multi-line records (no text assembled)."""
        return self.multi_lines.groupBy("upload_id", "record_start", "first_line").agg(
            (F.sum("commas") + 1).alias("n_fields"), F.count("*").alias("n_lines")
        )

    @cached_property
    def upload_shape(self) -> DataFrame:
        """upload_id, first_line (header record), width (header fields), n_records."""
        header = F.col("record_start") == F.col("first_line")
        return self.document_lines.groupBy("upload_id").agg(
            F.first("first_line").alias("first_line"),
            (F.sum(F.when(header, F.col("commas"))) + 1).alias("width"),
            F.count(F.when(F.col("starts"), F.lit(1))).alias("n_records"),
        )

    def _role(self, df: DataFrame) -> DataFrame:
        shape = self.upload_shape.select("upload_id", "width", "n_records")
        role = (
            F.when(F.col("record_start") == F.col("first_line"), F.lit("header"))
            .when(F.col("n_records") < 2, F.lit("none"))
            .when(F.col("n_fields") == F.col("width"), F.lit("kept"))
            .otherwise(F.lit("dropped"))
        )
        return df.join(shape, "upload_id").withColumn("role", role)

    @cached_property
    def records(self) -> DataFrame:
        """Header and kept records with their text: upload_id, record_start, role, record."""
        singles = self._role(self.single_records).where(F.col("role").isin("header", "kept"))
        multi_keep = self._role(self.multi_meta).where(F.col("role").isin("header", "kept")).select(
            "upload_id", "record_start", "role"
        )
        # Only multi-line records that are used get assembled; their size is the record's own.
        multi = (
            self.multi_lines.join(multi_keep, ["upload_id", "record_start"], "inner")
            .groupBy("upload_id", "record_start", "role")
            .agg(F.array_sort(F.collect_list(F.struct("line_no", "text"))).alias("_parts"))
            .select(
                "upload_id",
                "record_start",
                "role",
                F.array_join(F.transform("_parts", lambda p: p["text"]), "\n").alias("record"),
            )
        )
        return materialize(singles.select("upload_id", "record_start", "role", "record").unionByName(multi))

    @cached_property
    def dropped(self) -> DataFrame:
        """Quarantine: upload_id, line_no (first line of the record), n_fields, width."""
        s = self._role(self.single_records).where(F.col("role") == "dropped")
        m = self._role(self.multi_meta).where(F.col("role") == "dropped")
        cols = ["upload_id", F.col("record_start").alias("line_no"), "n_fields", "width"]
        return s.select(*cols).unionByName(m.select(*cols))

    @cached_property
    def layout(self) -> DataFrame:
        """upload_id, n_columns, columns: header layout of every CSV upload with data rows."""
        header = self.records.where(F.col("role") == "header").select(
            "upload_id",
            F.transform(csv_fields(F.col("record")), lambda f: trim_ws(unquote_field(f))).alias("names"),
        )
        has_rows = self.records.where(F.col("role") == "kept").select("upload_id").distinct()
        return header_layout(header.join(has_rows, "upload_id", "left_semi"))

    @cached_property
    def kept_records(self) -> DataFrame:
        """upload_id, row_index, record_start (its first line), fields (raw) of every kept data record."""
        kept = self.records.where(F.col("role") == "kept").select(
            "upload_id", "record_start", csv_fields(F.col("record")).alias("fields")
        )
        return dense_index(kept, ["upload_id"], "record_start", "row_index").select("upload_id", "row_index", "record_start", "fields")

    @cached_property
    def cells(self) -> DataFrame:
        """The long cell table of CSV uploads (see CELL_COLUMNS)."""
        return explode_records(self.kept_records, self.layout, lambda raw: trim_ws(unquote_field(raw))).select(
            *CELL_COLUMNS
        )

    @cached_property
    def dated_cells(self) -> DataFrame:
        """The cells with ``day``: the latest day on which a line of their record arrived."""
        day = F.to_date("arrived_at").alias("day")
        lines = self.csv_lines.join(self.upload_ids, "upload_id", "left_semi").select("upload_id", "line_no", day)
        # Only the few records of several lines need their lines looked up.
        several = self.multi_lines.select("upload_id", "line_no", "record_start")
        first = F.coalesce("record_start", "line_no").alias("record_start")
        days = lines.join(several, ["upload_id", "line_no"], "left").groupBy("upload_id", first).agg(F.max("day").alias("day"))
        records = self.kept_records.join(days, ["upload_id", "record_start"])
        return explode_records(records, self.layout, lambda raw: trim_ws(unquote_field(raw)), carry=["day"])

    @cached_property
    def status(self) -> DataFrame:
        """One row per CSV upload: upload_id, status, rows_kept, rows_dropped, n_columns, replayed_lines.

        status: 'rejected' (bytes not valid UTF-8), 'empty' (no data rows) or 'loaded'.
        """
        kept = self.records.where(F.col("role") == "kept").groupBy("upload_id").agg(F.count("*").alias("rows_kept"))
        ids = self.upload_ids.select("upload_id").distinct()
        out = (
            ids.join(self.encodings, "upload_id", "left")
            .join(self.replayed, "upload_id", "left")
            .join(kept, "upload_id", "left")
            .join(self.upload_shape.select("upload_id", "n_records"), "upload_id", "left")
            .join(self.layout.select("upload_id", "n_columns"), "upload_id", "left")
        )
        rows_kept = F.coalesce("rows_kept", F.lit(0)).cast("long")
        status = (
            F.when(F.col("n_lines").isNotNull() & F.col("encoding").isNull(), F.lit("rejected"))
            .when(rows_kept == 0, F.lit("empty"))
            .otherwise(F.lit("loaded"))
        )
        return out.select(
            "upload_id",
            status.alias("status"),
            rows_kept.alias("rows_kept"),
            # Each record but the header is kept or dropped.
            F.greatest(F.coalesce("n_records", F.lit(0)) - 1 - rows_kept, F.lit(0)).cast("long").alias("rows_dropped"),
            F.when(rows_kept > 0, F.col("n_columns")).otherwise(F.lit(0)).cast("int").alias("n_columns"),
            F.coalesce("replayed_lines", F.lit(0)).cast("long").alias("replayed_lines"),
        )


def read_csv(uploads: DataFrame, csv_lines: DataFrame) -> DataFrame:
    """Cells of every CSV upload: upload_id, row_index, ordinal, column_name, text, number."""
    return CsvUploads(uploads, csv_lines).cells


def read_csv_fallback(uploads: DataFrame, csv_lines: DataFrame) -> DataFrame:
    """Decoded lines of every CSV upload, UTF-8 or (for the whole file) Latin-1.

    One row per distinct (upload_id, line_no): upload_id, line_no, encoding, text.
    """
    return CsvUploads(uploads, csv_lines, latin1_fallback=True).decoded_lines.select(
        "upload_id", "line_no", "encoding", "text"
    )
