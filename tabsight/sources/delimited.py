"""Delimited uploads (CSV and tab-separated .txt) parsed from stored lines.

Uploaded text files are stored one row per line (``upload_id, line_no,
line``).  Turning lines into records needs to know, at every line, whether a
quoted field is still open from earlier lines.  That state is found without
gathering a file in one place:

1. Every line is classified with two anchored regular expressions (lines
   without a double quote skip them): does it end inside a quoted field when
   it starts outside one, and when it starts inside one?  Each line is then
   a constant, an identity or a swap on the two-valued state.
2. Lines are shuffled once by (upload_id, block of line numbers), into as many
   partitions as their number needs.  One ordered pass per block gives each
   line's state - from the last constant line before it and the parity of
   swaps since - and its running count of record starts, for both possible
   states at the block's start.  These lines are written once.
3. One summary row per block (its exit state and record starts for either
   start state) is scanned per upload to fix each block's actual start state
   and record offset.  Only blocks that don't start like a first block are
   joined back, so one huge upload is still parsed by many tasks.
4. Single-line records are complete as they are; only the lines of
   multi-line records are gathered by (upload_id, record_no).

Fields follow RFC 4180: a field that starts with a double quote may hold
separators and line breaks, and a doubled quote inside it is one quote;
quotes elsewhere are plain characters.  Empty fields become NULL.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tabsight.session import materialize


SEPARATORS = {"csv": ",", "txt": "\t"}
LINES_PER_CHUNK = 4096
# Lines that one task sorts; more lines make more tasks, not larger ones.
LINES_PER_TASK = 500_000


def _esc(sep: str) -> str:
    return "\\t" if sep == "\t" else sep


def _field(sep: str, open_end: bool) -> str:
    s = _esc(sep)
    quoted = f'"(?:[^"]|"")*+"[^{s}]*+'
    plain = f'(?!")[^{s}]*+'
    if open_end:
        # A quoted field left open runs to the end of the record.
        return f'(?:{quoted}|"(?:[^"{s}]|""|{s}(?!\\z))*+|{plain})'
    return f"(?:{quoted}|{plain})"


def closed_from_outside(sep: str) -> str:
    """Matches a line that, started outside quotes, ends outside quotes."""
    f = _field(sep, False)
    return f"^{f}(?:{_esc(sep)}{f})*+\\z"


def closed_from_inside(sep: str) -> str:
    """Matches a line that, started inside a quoted field, ends outside."""
    s = _esc(sep)
    f = _field(sep, False)
    return f'^(?:[^"]|"")*+"[^{s}]*+(?:{s}{f})*+\\z'


def split_fields(text: Column, sep: str) -> Column:
    """Split one record's text into its raw fields (quotes still on).
    Text without any double quote takes a plain split."""
    pattern = f"({_field(sep, True)}){_esc(sep)}"
    quoted = F.regexp_extract_all(F.concat(text, F.lit(sep)), F.lit(pattern), 1)
    return F.when(text.contains('"'), quoted).otherwise(F.split(text, _esc(sep), -1))


def unquote(raw: Column) -> Column:
    """The value of a raw field: quotes removed and doubled quotes undone;
    empty fields become NULL."""
    quoted = F.regexp_extract(raw, r'(?s)^"((?:[^"]|"")*+)(?:"(.*))?\z', 1)
    tail = F.regexp_extract(raw, r'(?s)^"((?:[^"]|"")*+)(?:"(.*))?\z', 2)
    value = F.when(raw.startswith('"'),
                   F.concat(F.regexp_replace(quoted, '""', '"'), tail)).otherwise(raw)
    return F.when(value != "", value)


def fields_by_type(text: Column, ftype: Column) -> Column:
    """Raw fields of a record, split by the separator of its file type."""
    expr = None
    for kind, sep in SEPARATORS.items():
        branch = split_fields(text, sep)
        expr = F.when(ftype == kind, branch) if expr is None else \
            expr.when(ftype == kind, branch)
    return expr


def clean_text(line_no: Column, line: Column) -> Column:
    """One trailing CR removed; a byte-order mark at the start of line 1
    removed."""
    text = F.regexp_replace(line, "\r\\z", "")
    return F.when(line_no == 1, F.regexp_replace(text, "^\ufeff", "")).otherwise(text)


def spread(lines: DataFrame, *keys: str | Column) -> DataFrame:
    """Lines dealt out by ``keys`` to as many partitions as their number
    needs, so that tasks don't grow with the input."""
    parts = lines.sparkSession.sparkContext.defaultParallelism + lines.count() // LINES_PER_TASK
    return lines.repartition(parts, *keys)


def delimited_lines(intake: DataFrame, lines: DataFrame,
                    types: tuple[str, ...] = ("csv", "txt")) -> DataFrame:
    """Cleaned lines of the uploads whose file type is one of ``types`` and
    which have a header line, with ``file_type`` and ``n_header``, the header's
    field count; repeated lines are still present (they are dropped where the
    lines are partitioned anyway).

    What is known of an upload is joined to its blocks of lines, so the lines
    themselves are only shuffled once, by block."""
    uploads = (intake.where(F.col("file_type").isin(*types))
               .select("upload_id", "file_type").distinct())
    blocks = lines.select("upload_id", "line_no", "line",
                          (F.col("line_no") / LINES_PER_CHUNK).cast("long").alias("__chunk"))
    first = (lines.where(F.col("line_no") == 1).join(uploads, "upload_id")
             .withColumn("line", clean_text(F.col("line_no"), F.col("line"))))
    widths = headers(first).select("upload_id", "file_type", F.size("header").alias("n_header"))
    known = blocks.select("upload_id", "__chunk").distinct().join(widths, "upload_id")
    return (spread(blocks, "upload_id", "__chunk")
            .join(known.hint("shuffle_hash"), ["upload_id", "__chunk"])
            .select("upload_id", "__chunk", "file_type", "n_header", "line_no",
                    clean_text(F.col("line_no"), F.col("line")).alias("line")))


def headers(dlines: DataFrame) -> DataFrame:
    """One row per delimited upload with a line 1: its header fields."""
    head = dlines.where(F.col("line_no") == 1).dropDuplicates(["upload_id"])
    raw = fields_by_type(F.col("line"), F.col("file_type"))
    return head.select("upload_id", "file_type",
                       F.transform(raw, lambda x: F.coalesce(unquote(x), F.lit("")))
                       .alias("header"))


def normalise_headers(heads: DataFrame) -> DataFrame:
    """Column names a header gives: '_c<pos>' for an empty name, '<name><pos>'
    for a name repeated in the header (ignoring case), else the name."""
    lowered = F.transform("header", lambda x: F.lower(x))
    fields = heads.select("upload_id", lowered.alias("__lower"),
                          F.posexplode("header").alias("position", "raw_name"))
    repeats = F.size(F.filter("__lower", lambda x: x == F.lower(F.col("raw_name"))))
    name = (F.when(F.col("raw_name") == "", F.concat(F.lit("_c"), F.col("position")))
            .when(repeats > 1, F.concat(F.col("raw_name"), F.col("position")))
            .otherwise(F.col("raw_name")))
    return fields.select("upload_id", F.col("position").cast("int").alias("position"),
                         "raw_name", name.alias("column_name"))


def _exit_states(file_type: Column, line: Column) -> tuple[Column, Column]:
    """Quote state after the line (1 = inside a quoted field) when it is
    entered outside (first) or inside (second) a quoted field."""
    out_ok = F.lit(False)
    in_ok = F.lit(False)
    for kind, sep in SEPARATORS.items():
        is_kind = file_type == kind
        out_ok = F.when(is_kind, line.rlike(closed_from_outside(sep))).otherwise(out_ok)
        in_ok = F.when(is_kind, line.rlike(closed_from_inside(sep))).otherwise(in_ok)
    # Without a double quote a line is closed when entered outside and stays
    # open when entered inside; only lines with quotes need the patterns.
    plain = ~line.contains('"')
    return (F.when(plain | out_ok, 0).otherwise(1),
            F.when(plain, 1).when(in_ok, 0).otherwise(1))


def _chunk_carries(summary: DataFrame) -> DataFrame:
    """Per (upload_id, __chunk): the quote state entering the chunk
    (``__entry``) and the number of records started before it (``__offset``),
    from one summary row per chunk holding the chunk's exit state and record
    starts for either entry state (``x0, x1, n0, n1``).  The chunks of an
    upload are scanned in order; those with both values 0 are left out."""
    w = (Window.partitionBy("upload_id").orderBy("__chunk")
         .rowsBetween(Window.unboundedPreceding, -1))
    # A chunk maps the entry state to an exit state: constant, identity or
    # swap.  The entry state of a chunk is the value of the last constant
    # chunk before it, flipped once per swap chunk since then.
    const = F.col("x0") == F.col("x1")
    swap = (F.col("x0") == 1) & (F.col("x1") == 0)
    cur = (summary
           .withColumn("__swaps", F.coalesce(F.sum(swap.cast("int")).over(w), F.lit(0)))
           .withColumn("__const", F.last(F.when(const, F.struct(
               F.col("x0").alias("v"), F.col("__swaps").alias("s"))),
               ignorenulls=True).over(w)))
    entry = ((F.coalesce(F.col("__const.v"), F.lit(0))
              + F.col("__swaps") - F.coalesce(F.col("__const.s"), F.lit(0))) % 2)
    cur = cur.withColumn("__entry", entry.cast("int"))
    started = F.when(F.col("__entry") == 0, F.col("n0")).otherwise(F.col("n1"))
    return (cur.withColumn("__offset", F.coalesce(F.sum(started).over(w), F.lit(0)))
            .where("__entry != 0 OR __offset != 0")
            .select("upload_id", "__chunk", "__entry", "__offset"))


def records(dlines: DataFrame) -> DataFrame:
    """One row per record after the header line of every delimited upload:
    ``upload_id, file_type, n_header, record_no`` (from 1 in file order),
    ``raw`` (the record's lines joined with newlines) and ``raw_fields``
    (split, quotes still on).  Lines that are empty outside quotes are skipped.

    One ordered pass per chunk gives every line's quote state and running
    record count for both possible states at the chunk's start; one summary
    row per chunk then fixes the actual start states, so no file is gathered
    in one task.  Only the lines of multi-line records are shuffled again to
    be joined."""
    w = Window.partitionBy("upload_id", "__chunk").orderBy("line_no")
    before = w.rowsBetween(Window.unboundedPreceding, -1)
    upto = w.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    # A line stored twice sorts next to its copy; the copy is made neutral
    # (an identity that starts nothing) and dropped at the end, which avoids
    # a separate deduplicating aggregation.
    copy = F.coalesce(F.lag("line_no").over(w) == F.col("line_no"), F.lit(False))
    e0, e1 = _exit_states(F.col("file_type"), F.col("line"))
    steps = (dlines.where(F.col("line_no") > 1).withColumn("__copy", copy)
             .select("upload_id", "__chunk", "line_no", "file_type", "n_header", "line", "__copy",
                     F.when(F.col("__copy"), 0).otherwise(e0).alias("e0"),
                     F.when(F.col("__copy"), 1).otherwise(e1).alias("e1"),
                     ((F.col("line") == "") | F.col("__copy")).alias("empty")))
    const = F.col("e0") == F.col("e1")
    swap = ((F.col("e0") == 1) & (F.col("e1") == 0)).cast("int")
    lines = (steps
             .withColumn("__swaps", F.coalesce(F.sum(swap).over(before), F.lit(0)))
             .withColumn("__const", F.last(F.when(const, F.struct(
                 F.col("e0").alias("v"), F.col("__swaps").alias("s"))),
                 ignorenulls=True).over(before)))
    since = F.col("__swaps") - F.coalesce(F.col("__const.s"), F.lit(0))
    for e in (0, 1):
        # Of each line, if the chunk is entered in state e: the state before
        # and after it, and the records started so far.
        state = ((F.coalesce(F.col("__const.v"), F.lit(e)) + since) % 2).cast("int")
        lines = lines.withColumn(f"st{e}", state)
        start = (F.col(f"st{e}") == 0) & ~F.col("empty")
        lines = (lines.withColumn(f"c{e}", F.sum(start.cast("long")).over(upto))
                 .withColumn(f"x{e}", F.when(F.col(f"st{e}") == 0, F.col("e0")).otherwise(F.col("e1"))))
    # Written once for the chunk summary and for all that reads the records.
    lines = materialize(lines.where(~F.col("__copy")).drop("__copy", "__swaps", "__const", "e0", "e1"),
                        "line-states")
    # The last line's exit states, packed into one number behind its place.
    last = F.max(F.col("line_no").cast("long") * 4 + F.col("x0") * 2 + F.col("x1"))
    summary = (lines.groupBy("upload_id", "__chunk")
               .agg(last.alias("l"), F.max("c0").alias("n0"), F.max("c1").alias("n1"))
               .select("upload_id", "__chunk", F.expr("int(l div 2 % 2)").alias("x0"),
                       F.expr("int(l % 2)").alias("x1"), "n0", "n1"))
    # Written, as a small table of known size is sent to the lines.
    carries = materialize(_chunk_carries(summary), "line-carries")
    first = F.coalesce("__entry", F.lit(0)) == 0
    chosen = (lines.join(carries, ["upload_id", "__chunk"], "left")
              .select("upload_id", "file_type", "n_header", "line_no", "line", "empty",
                      F.when(first, F.col("st0")).otherwise(F.col("st1")).alias("state"),
                      (F.coalesce("__offset", F.lit(0)) + F.when(first, F.col("c0")).otherwise(F.col("c1")))
                      .alias("record_no"),
                      F.when(first, F.col("x0")).otherwise(F.col("x1")).alias("__next_state")))
    start = (F.col("state") == 0) & ~F.col("empty")
    chosen = chosen.where(start | (F.col("state") == 1))
    single = chosen.where(start & (F.col("__next_state") == 0)).select(
        "upload_id", "file_type", "n_header", "record_no", F.col("line").alias("raw"))
    multi = (chosen.where(~(start & (F.col("__next_state") == 0)))
             .groupBy("upload_id", "file_type", "n_header", "record_no")
             .agg(F.array_sort(F.collect_list(F.struct("line_no", "line"))).alias("__ls"))
             .select("upload_id", "file_type", "n_header", "record_no",
                     F.array_join(F.transform("__ls", lambda x: x["line"]), "\n")
                     .alias("raw")))
    return (single.unionByName(multi)
            .withColumn("raw_fields", fields_by_type(F.col("raw"), F.col("file_type"))))


def _with_width(recs: DataFrame, heads: DataFrame | None) -> DataFrame:
    if heads is None:
        return recs
    return recs.drop("n_header").join(heads.select("upload_id", F.size("header").alias("n_header")), "upload_id")


def aligned_records(recs: DataFrame, heads: DataFrame | None = None) -> DataFrame:
    """Records padded with NULLs or cut to their header's field count, with
    empty fields as NULL: ``upload_id, file_type, record_no, fields``.  Other
    headers than the uploads' own can be given as ``heads``."""
    values = F.transform("raw_fields", lambda x: unquote(x))
    padded = F.slice(F.concat(values, F.array_repeat(F.lit(None).cast("string"),
                                                     F.col("n_header"))), F.lit(1), F.col("n_header"))
    return _with_width(recs, heads).select("upload_id", "file_type", "record_no", padded.alias("fields"))


def malformed_records(recs: DataFrame, heads: DataFrame | None = None) -> DataFrame:
    """Records whose field count differs from the header's (or from that of
    ``heads``)."""
    bad = (_with_width(recs, heads).withColumn("n_fields", F.size("raw_fields"))
           .where(F.col("n_fields") != F.col("n_header")))
    return bad.select("upload_id", "record_no",
                      F.when(F.col("n_fields") < F.col("n_header"), "short")
                      .otherwise("long").alias("reason"),
                      F.col("n_fields").cast("int").alias("n_fields"),
                      F.col("n_header").cast("int").alias("n_header"), "raw")
