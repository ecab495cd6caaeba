"""CSV uploads against a brute-force, character-by-character parser."""

import math
import re

from upload_rows import lines_df, uploads_df

from tablescope.functions.text import WHITESPACE
from tablescope.sources.csv_files import CsvUploads

NUMBER = re.compile(r"[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\Z")


def brute_force_records(lines):
    """Records of one file: distinct lines by number, decoded, CR-stripped, joined, trimmed."""
    by_no = {}
    for no, raw in lines:
        by_no[no] = raw
    try:
        texts = [by_no[k].decode("utf-8") for k in sorted(by_no)]
    except UnicodeDecodeError:
        return None
    texts = [t[:-1] if t.endswith("\r") else t for t in texts]
    doc = "\n".join(texts).strip(WHITESPACE)
    if doc == "":
        return []
    records, fields, cur, inq, i = [], [], [], False, 0
    while i < len(doc):
        ch = doc[i]
        if inq:
            if ch == '"':
                if i + 1 < len(doc) and doc[i + 1] == '"':
                    cur.append('"')
                    i += 1
                else:
                    inq = False
            else:
                cur.append(ch)
        elif ch == '"':
            inq = True
        elif ch == ",":
            fields.append("".join(cur))
            cur = []
        elif ch == "\n":
            fields.append("".join(cur))
            records.append(fields)
            fields, cur = [], []
        else:
            cur.append(ch)
        i += 1
    fields.append("".join(cur))
    records.append(fields)
    return records


def brute_force_cells(uid, lines):
    recs = brute_force_records(lines)
    if not recs or len(recs) < 2:
        return []
    header = [h.strip(WHITESPACE) for h in recs[0]]
    names, first, last = [], {}, {}
    for pos, h in enumerate(header):
        if h not in first:
            first[h] = pos
            names.append(h)
        last[h] = pos
    out, row = [], 0
    for rec in recs[1:]:
        if len(rec) != len(header):
            continue
        for ordinal, name in enumerate(names):
            text = rec[last[name]].strip(WHITESPACE)
            num = float(text) if NUMBER.match(text) else None
            if num is not None and not math.isfinite(num):
                num = None
            out.append((uid, row, ordinal, name, text, num))
        row += 1
    return out


# Made-up file contents exercising quoting, ragged rows, replays, CRLF and blanks.
FILES = {
    1: [
        (0, b""),
        (1, b"  id , name ,name,note\r"),
        (2, b"1,alpha,A,\"has, comma\"\r"),
        (3, b" 007 ,beta,B,\"two\r"),
        (4, b"lines, here\"\r"),
        (3, b" 007 ,beta,B,\"two\r"),
        (5, b"3,gamma,C\r"),
        (6, b"4,delta,D,x,extra\r"),
        (8, b"1e3,\"q \"\"quoted\"\"\",E,  \r"),
        (9, b"NaN,,F,+5\r"),
        (10, b"   \r"),
        (11, b""),
    ],
    2: [(0, b"a,b"), (1, "café,1".encode("latin-1"))],
    3: [(0, b"only,header")],
    5: [(0, b"a,b"), (1, b"1,\"open"), (2, b"still open, 2")],
    6: [(0, b"x"), (1, b"1"), (2, b""), (3, b"  "), (4, b"2")],
    7: [(0, "\ufeffk,v".encode()), (1, "été,  12  ".encode())],
}


def _parse(spark):
    uploads = uploads_df(spark, [(1, "a.csv"), (2, "b.CSV"), (3, "c.csv"), (4, "d.csv"), (5, "e.csv"), (6, "f.csv"), (7, "g.csv"), (8, "h.txt")])
    return CsvUploads(uploads, lines_df(spark, FILES))


def test_cells_match_brute_force_parser(spark):
    got = sorted(tuple(r) for r in _parse(spark).cells.collect())
    want = sorted(c for uid, lines in FILES.items() for c in brute_force_cells(uid, lines))
    assert got == want


def test_status(spark):
    st = {r["upload_id"]: r.asDict() for r in _parse(spark).status.collect()}
    assert st[1]["status"] == "loaded" and st[1]["rows_kept"] == 4 and st[1]["rows_dropped"] == 2
    assert st[1]["n_columns"] == 3 and st[1]["replayed_lines"] == 1
    assert st[2]["status"] == "rejected"
    assert st[3]["status"] == "empty" and st[3]["rows_kept"] == 0
    assert st[4]["status"] == "empty"
    assert st[5]["rows_kept"] == 1
    assert 8 not in st


def test_quarantine_holds_first_line_of_dropped_records(spark):
    got = sorted((r["upload_id"], r["line_no"]) for r in _parse(spark).dropped.collect())
    assert got == [(1, 5), (1, 6)]


def test_repartitioning_changes_nothing(spark):
    uploads = uploads_df(spark, [(1, "a.csv")])
    lines = lines_df(spark, {1: FILES[1]})
    a = sorted(tuple(r) for r in CsvUploads(uploads, lines).cells.collect())
    b = sorted(tuple(r) for r in CsvUploads(uploads, lines.repartition(7)).cells.collect())
    assert a == b


def test_latin1_fallback_reads_whole_file(spark):
    uploads = uploads_df(spark, [(2, "b.csv"), (9, "u.csv")])
    files = {2: FILES[2], 9: [(0, b"a,b"), (1, "café,1".encode("utf-8"))]}
    dec = CsvUploads(uploads, lines_df(spark, files), latin1_fallback=True).decoded_lines
    rows = {(r["upload_id"], r["line_no"]): (r["encoding"], r["text"]) for r in dec.collect()}
    assert rows[(2, 1)] == ("latin-1", "café,1")
    assert rows[(9, 1)] == ("utf-8", "café,1")
    assert rows[(2, 0)][0] == "latin-1"


def test_lines_spanning_blocks(spark):
    """A quoted field whose line break crosses a block boundary of the running sums."""
    from tablescope.functions import ordered

    n = ordered.DEFAULT_BLOCK
    lines = [(0, b"k,v")] + [(i, f"{i},v{i}".encode()) for i in range(1, n - 1)]
    lines += [(n - 1, b'x,"starts'), (n, b'ends"'), (n + 1, b"y,z")]
    uploads = uploads_df(spark, [(1, "big.csv")])
    got = sorted(tuple(r) for r in CsvUploads(uploads, lines_df(spark, {1: lines})).cells.collect())
    assert got == sorted(brute_force_cells(1, lines))
