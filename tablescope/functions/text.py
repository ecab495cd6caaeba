"""Scalar column expressions shared by every reader and profile.

All of them are built-in Spark expressions, so they stay inside whole-stage
codegen.  Regular expressions are passed as literals through the Column API so
that Spark's SQL string-literal unescaping never touches the backslashes.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters removed by a trim: the Unicode white-space set that the import
# client strips (ASCII controls 9-13, space, NEL, NBSP, ogham space, the
# U+2000-U+200A spaces, line and paragraph separators, narrow NBSP, medium
# mathematical space, ideographic space and the byte-order mark).
WHITESPACE = (
    "\t\n\u000b\u000c\r \u0085\u00a0\u1680"
    "\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000\ufeff"
)

# A cell is a number when its trimmed text matches this grammar and the value is finite.
NUMBER_PATTERN = r"^[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?$"
# Text that looks like a plain decimal number (the numeric-ratio feature).
PLAIN_DECIMAL_PATTERN = r"^-?\d+(\.\d+)?$"
# Text that begins like a date (the date-ratio feature); no calendar check.
DATE_PREFIX_PATTERN = r"^\d{2,4}[-/]\d{1,2}[-/]\d{1,2}"
# One CSV field, matched on the record with a comma prepended so that every
# match is non-empty: quoted segments ("" escapes a quote, an unclosed quote runs to
# the end) and runs of plain characters, up to the next comma outside quotes.
# Written with character runs, not per-character alternation, so that the
# regex engine's recursion depth follows segments rather than characters.
CSV_FIELD_PATTERN = r',((?:"[^"]*(?:""[^"]*)*(?:"|\z)|[^,"]+)*)'
# A quoted segment, used to drop quoted text before counting separators.
QUOTED_SEGMENT_PATTERN = r'"[^"]*("|\z)'
# A quoted segment with its content captured, used to unquote a field.
QUOTED_CONTENT_PATTERN = r'"([^"]*(?:""[^"]*)*)("|\z)'

# Semantic type codes and names, in code order.
TYPE_NAMES = {0: "numerical", 1: "categorical", 2: "date", 3: "text"}
UNKNOWN_TYPE = "unknown"


def trim_ws(c: Column) -> Column:
    """Strip white space (see WHITESPACE) from both ends."""
    return F.btrim(c, F.lit(WHITESPACE))


def ltrim_ws(c: Column) -> Column:
    return F.ltrim(c, F.lit(WHITESPACE))


def rtrim_ws(c: Column) -> Column:
    return F.rtrim(c, F.lit(WHITESPACE))


def parse_number(trimmed: Column) -> Column:
    """Finite double of already-trimmed text matching the number grammar, else null."""
    d = F.when(trimmed.rlike(NUMBER_PATTERN), trimmed.try_cast("double"))
    return F.when(~F.isnan(d) & (F.abs(d) != F.lit(float("inf"))), d)


def count_char(c: Column, ch: str) -> Column:
    """Occurrences of one character in a string."""
    return F.length(c) - F.length(F.replace(c, F.lit(ch), F.lit("")))


def csv_fields(record: Column) -> Column:
    """Raw CSV fields of one record (quotes still in place); an empty record is one blank field."""
    return F.regexp_extract_all(F.concat(F.lit(","), record), F.lit(CSV_FIELD_PATTERN), 1)


def unquote_field(raw: Column) -> Column:
    """Remove CSV quoting: each quoted segment loses its quotes and "" becomes "."""
    stripped = F.regexp_replace(raw, F.lit(QUOTED_CONTENT_PATTERN), F.lit("$1"))
    return F.when(F.instr(raw, '"') > 0, F.replace(stripped, F.lit('""'), F.lit('"'))).otherwise(raw)


def unquoted_commas(line: Column, in_quote: Column) -> Column:
    """Separators outside quotes on one physical line, given the quote state at its start."""
    s = F.when(in_quote, F.concat(F.lit('"'), line)).otherwise(line)
    return count_char(F.regexp_replace(s, F.lit(QUOTED_SEGMENT_PATTERN), F.lit("")), ",")


def is_boolean_cell(text: Column, number: Column) -> Column:
    """A cell whose number came from a boolean (text True/False with a 1/0 value)."""
    return number.isNotNull() & text.isin("True", "False")


def looks_numeric(text: Column, number: Column) -> Column:
    """Whether the cell's printed form is a plain decimal number.

    A number cell passes when it prints without an exponent: integral source
    text, zero, or a magnitude in [1e-4, 1e16).  A boolean prints as True/False
    and fails.  A text cell passes on the plain-decimal pattern.
    """
    a = F.abs(number)
    integral = ~text.rlike("[.eE]")
    num_ok = integral | (number == 0) | ((a >= 1e-4) & (a < 1e16))
    return (
        F.when(is_boolean_cell(text, number), F.lit(False))
        .when(number.isNotNull(), num_ok)
        .otherwise(F.coalesce(text.rlike(PLAIN_DECIMAL_PATTERN), F.lit(False)))
    )


def looks_like_date(text: Column, number: Column) -> Column:
    """Whether a text cell begins like a date; number cells never do."""
    return F.when(number.isNotNull(), F.lit(False)).otherwise(
        F.coalesce(text.rlike(DATE_PREFIX_PATTERN), F.lit(False))
    )


def value_key(text: Column, number: Column) -> Column:
    """Identity of a cell value: equal numbers are one value, otherwise exact text."""
    return F.struct((number + F.lit(0.0)).alias("n"), F.when(number.isNull(), text).alias("t"))


def type_name(code: Column) -> Column:
    """Semantic type name of a class code; any other code is unknown."""
    expr = F.when(code == 0, "numerical")
    for k in (1, 2, 3):
        expr = expr.when(code == k, TYPE_NAMES[k])
    return expr.otherwise(UNKNOWN_TYPE)


def file_extension(file_name: Column) -> Column:
    """Lower-cased text after the last dot; the whole name without a dot; '' after a trailing dot."""
    lower = F.lower(file_name)
    return F.when(F.instr(lower, ".") == 0, lower).otherwise(F.substring_index(lower, ".", -1))


def reader_for(ext: Column) -> Column:
    return (
        F.when(ext == "csv", "csv")
        .when(ext == "json", "json")
        .when(ext.isin("xlsx", "xls"), "workbook")
    )
