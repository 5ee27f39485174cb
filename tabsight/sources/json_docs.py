"""JSON uploads read from their stored lines.

A JSON upload is either one document (an object, or an array whose object
elements are the records) or JSON Lines (one value per line).  Line-level
checks run per line; an array is cut into its elements, so no file is gathered
in one place, and each element checked with a strict parser: Spark's own JSON parsing
accepts trailing content after the first value, so it cannot tell a document
from JSON Lines, and it reads 3.0 back as 3.  The strict parse runs as an
Arrow-batched pandas UDF on the executors.
"""

from __future__ import annotations

import json
import re

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tabsight.functions.scan import running_sum
from tabsight.session import materialize


WHITE = " \t\r\n"       # the only white space that JSON knows


def _reject_constant(name):
    raise ValueError(f"not JSON: {name}")


def strict_loads(text):
    """Parse exactly one JSON value (white space around it allowed)."""
    return json.loads(text, parse_constant=_reject_constant)


def _encodable(text: str) -> str:
    """``text`` with lone surrogates, which UTF-8 can't hold, left escaped."""
    return text.encode("utf-8", "backslashreplace").decode("utf-8")


def _record(obj) -> dict:
    return {"keys": sorted(map(_encodable, obj)),
            "record": _encodable(json.dumps(obj, ensure_ascii=False))}


_KEYS = T.ArrayType(T.StringType())
_RECORD = T.StructType([T.StructField("keys", _KEYS),
                        T.StructField("record", T.StringType())])
_DOC_SCHEMA = T.StructType([T.StructField("valid", T.BooleanType()),
                            T.StructField("n_values", T.LongType()),
                            T.StructField("records", T.ArrayType(_RECORD))])


@F.pandas_udf(_DOC_SCHEMA)
def inspect_document(texts: pd.Series) -> pd.DataFrame:
    """Is the text exactly one JSON value; how many values; its records."""
    valid, counts, recs = [], [], []
    for text in texts:
        try:
            value = strict_loads(text)
        except (ValueError, TypeError, RecursionError):
            valid.append(False)
            counts.append(0)
            recs.append([])
            continue
        valid.append(True)
        if isinstance(value, list):
            counts.append(len(value))
            recs.append([_record(v) for v in value if isinstance(v, dict)])
        else:
            counts.append(1)
            recs.append([_record(value)] if isinstance(value, dict) else [])
    return pd.DataFrame({"valid": valid, "n_values": counts, "records": recs})


_LINE_SCHEMA = T.StructType([T.StructField("blank", T.BooleanType()),
                             T.StructField("valid", T.BooleanType()),
                             T.StructField("is_object", T.BooleanType()),
                             T.StructField("keys", _KEYS),
                             T.StructField("record", T.StringType())])


@F.pandas_udf(_LINE_SCHEMA)
def inspect_line(lines: pd.Series) -> pd.DataFrame:
    """Per text: blank, exactly one JSON value, an object, and its record."""
    out = {"blank": [], "valid": [], "is_object": [], "keys": [], "record": []}
    for line in lines:
        blank = line.strip(WHITE) == ""
        out["blank"].append(blank)
        value, ok = None, False
        if not blank:
            try:
                value, ok = strict_loads(line), True
            except (ValueError, TypeError, RecursionError):
                ok = False
        is_obj = ok and isinstance(value, dict)
        out["valid"].append(ok)
        out["is_object"].append(is_obj)
        rec = _record(value) if is_obj else None
        out["keys"].append(rec["keys"] if rec else None)
        out["record"].append(rec["record"] if rec else None)
    return pd.DataFrame(out)


_NEED = T.StructType([T.StructField("path", T.StringType()),
                      T.StructField("need", T.StringType())])
_KIND_SCHEMA = T.ArrayType(T.StructType([
    T.StructField("path", T.StringType()), T.StructField("kind", T.StringType()),
    T.StructField("ancestors", T.ArrayType(_NEED))]))


def _kind_of(value) -> str:
    if value is None:
        return "none"
    if isinstance(value, bool):
        return "boolean"
    if isinstance(value, int):
        return "bigint"
    if isinstance(value, float):
        return "double"
    if isinstance(value, str):
        return "string"
    if isinstance(value, dict):
        return "struct"
    return "array"


def _walk(value, path, ancestors, out):
    out.append({"path": path, "kind": _kind_of(value), "ancestors": list(ancestors)})
    if isinstance(value, dict):
        here = ancestors + [{"path": path, "need": "struct"}]
        for key, child in value.items():
            _walk(child, f"{path}.{key}", here, out)
    elif isinstance(value, list):
        here = ancestors + [{"path": path, "need": "array"}]
        for child in value:
            _walk(child, f"{path}[]", here, out)


@F.pandas_udf(_KIND_SCHEMA)
def value_kinds(records: pd.Series) -> pd.Series:
    """Every value of a record (a JSON object) with its field path, its kind
    and the kinds its ancestors must merge to for the path to exist."""
    result = []
    for text in records:
        obj = json.loads(text)
        out = []
        for key, child in obj.items():
            _walk(child, key, [], out)
        result.append(out)
    return pd.Series(result)


def json_lines(intake: DataFrame, lines: DataFrame) -> DataFrame:
    """Lines of JSON uploads, once per line_no."""
    uploads = intake.where(F.col("file_type") == "json").select("upload_id").distinct()
    return (lines.join(uploads, "upload_id")
            .select("upload_id", "line_no", F.coalesce("line", F.lit("")).alias("line"))
            .dropDuplicates(["upload_id", "line_no"]))


# A complete JSON string literal.  Valid JSON has no raw line break inside a
# string, so every line can be scanned on its own.
_STRING = r'"(?:[^"\\]|\\.)*+"'

# The same, or an unfinished one, and the marks that structure a document.
_TOKEN = re.compile(r'"(?:[^"\\]|\\.)*+"?|[\[\]{},]')

_SEG_SCHEMA = T.StructType([
    T.StructField("commas", T.IntegerType()),
    T.StructField("segs", T.ArrayType(T.StructType([
        T.StructField("i", T.IntegerType()), T.StructField("text", T.StringType())]))),
    T.StructField("arr_opens", T.IntegerType()), T.StructField("obj_opens", T.IntegerType()),
    T.StructField("closes", T.IntegerType()), T.StructField("junk", T.BooleanType()),
    T.StructField("min_depth", T.IntegerType())])


def _segments(line: str, depth: int) -> dict:
    """Cut one line at the top-level array's element boundaries, given the
    bracket depth before the line: the pieces of elements (with their index
    within the line), top-level opens and closes, and any content outside
    the top-level value."""
    out = {"commas": 0, "segs": [], "arr_opens": 0, "obj_opens": 0, "closes": 0,
           "junk": False, "min_depth": depth}
    start = 0 if depth >= 1 else None
    seen = 0
    for token in _TOKEN.finditer(line):
        at, mark = token.start(), token[0][0]
        if depth == 0 and (mark in '",' or line[seen:at].strip(WHITE)):
            out["junk"] = True
        seen = token.end()
        if mark in "[{":
            if depth == 0:
                out["arr_opens" if mark == "[" else "obj_opens"] += 1
                start = seen if mark == "[" else start
            depth += 1
        elif mark in "]}":
            depth -= 1
            out["min_depth"] = min(out["min_depth"], depth)
            if depth == 0 and mark == "]" and start is not None:
                out["segs"].append({"i": out["commas"], "text": line[start:at]})
                out["closes"] += 1
                start = None
        elif mark == "," and depth == 1 and start is not None:
            out["segs"].append({"i": out["commas"], "text": line[start:at]})
            out["commas"] += 1
            start = seen
    if depth == 0 and line[seen:].strip(WHITE):
        out["junk"] = True
    if start is not None and depth >= 1:
        out["segs"].append({"i": out["commas"], "text": line[start:]})
    return out


@F.pandas_udf(_SEG_SCHEMA)
def line_segments(lines: pd.Series, depths: pd.Series) -> pd.DataFrame:
    rows = [_segments(line, int(d)) for line, d in zip(lines, depths)]
    return pd.DataFrame(rows, columns=[f.name for f in _SEG_SCHEMA.fields])


def _structure(jlines: DataFrame) -> DataFrame:
    """Per line: the bracket depth before it (a chunked running sum of the
    lines' bracket balance) and its top-level segments."""
    stripped = F.regexp_replace("line", _STRING, "")

    def count(pattern: str) -> Column:
        return F.length(stripped) - F.length(F.regexp_replace(stripped, pattern, ""))

    rows = (jlines.withColumn("__chunk", F.coalesce((F.col("line_no") / 4096).cast("long"), F.lit(-1)))
            .withColumn("ok", ~stripped.contains('"'))
            .withColumn("delta", count(r"[\[{]") - count(r"[\]}]")))
    rows = running_sum(rows, ["upload_id"], "__chunk", ["line_no"], F.col("delta"),
                       "depth", inclusive=False)
    return rows.withColumn("s", line_segments("line", "depth"))


def parse_documents(jlines: DataFrame) -> tuple[DataFrame, DataFrame]:
    """``(summary, records)`` of every JSON upload read as one document; see
    :func:`documents` and :func:`document_records`.

    A document that is one top-level array is cut into its elements in
    parallel; each element is parsed on its own, so the upload is never
    gathered in one place.  A document that is one object (a single record)
    or one line is parsed whole.  Anything else is not one JSON document."""
    st = _structure(jlines)
    st = materialize(st.select("upload_id", "line_no", "__chunk", "line", "ok", "delta",
                               "depth", "s"), "json-structure")
    per = st.groupBy("upload_id").agg(
        F.sum("s.commas").alias("commas"), F.sum("s.arr_opens").alias("arr_opens"),
        F.sum("s.obj_opens").alias("obj_opens"), F.sum("s.closes").alias("closes"),
        F.max(F.col("s.junk").cast("int")).alias("junk"), F.min("s.min_depth").alias("min_depth"),
        F.min(F.col("ok").cast("int")).alias("ok"), F.sum("delta").alias("final"),
        F.count_if(F.col("line").rlike(r"[^ \t\r\n]")).alias("non_blank"))
    array_doc = (F.col("arr_opens") == 1) & (F.col("obj_opens") == 0)
    shape_ok = ((F.col("closes") == 1) & (F.col("junk") == 0) & (F.col("min_depth") >= 0)
                & (F.col("ok") == 1) & (F.col("final") == 0))
    whole_doc = ((F.col("arr_opens") == 0)
                 & (((F.col("obj_opens") == 1) & (F.col("junk") == 0))
                    | ((F.col("obj_opens") == 0) & (F.col("non_blank") == 1))))
    per = per.select("upload_id", "commas", array_doc.alias("is_array"),
                     (array_doc & shape_ok).alias("shape_ok"), whole_doc.alias("is_whole"))
    # Array documents: elements from segments, numbered by the commas before.
    arrays = per.where("is_array").select("upload_id")
    lines = st.join(arrays, "upload_id", "left_semi")
    lines = running_sum(lines, ["upload_id"], "__chunk", ["line_no"], F.col("s.commas"),
                        "__before", inclusive=False)
    segs = lines.select("upload_id", "line_no", "__before", F.explode("s.segs").alias("g"))
    elems = (segs.groupBy("upload_id", (F.col("__before") + F.col("g.i")).alias("elem"))
             .agg(F.array_sort(F.collect_list(F.struct("line_no", F.col("g.text").alias("t"))))
                  .alias("__p"))
             .select("upload_id", "elem",
                     inspect_line(F.array_join(F.transform("__p", lambda x: x["t"]), "\n"))
                     .alias("v")))
    elems = materialize(elems, "json-elements")
    counts = elems.groupBy("upload_id").agg(
        F.count(F.lit(1)).alias("n_elems"),
        F.count_if(F.col("v.valid")).alias("n_valid"),
        F.count_if(F.col("v.blank")).alias("n_blank"))
    valid = (F.col("shape_ok") & (
        (F.col("n_valid") == F.col("n_elems"))
        | ((F.col("commas") == 0) & (F.col("n_blank") == 1) & (F.col("n_elems") == 1))))
    arr = (per.where("is_array").join(counts, "upload_id", "left")
           .select("upload_id", F.coalesce(valid, F.lit(False)).alias("valid"),
                   F.when(~F.coalesce(valid, F.lit(False)), 0)
                   .when((F.col("commas") == 0) & (F.col("n_blank") == 1), 0)
                   .otherwise(F.col("commas") + 1).cast("bigint").alias("n_values")))
    objects = elems.where("v.is_object").withColumn("__chunk", (F.col("elem") / 4096).cast("long"))
    objects = running_sum(objects, ["upload_id"], "__chunk", ["elem"], F.lit(1).cast("long"),
                          "record_no", inclusive=True)
    arr_valid = arr.where("valid").select("upload_id")
    arr_recs = (objects.join(arr_valid, "upload_id", "left_semi")
                .select("upload_id", F.col("record_no").cast("bigint"),
                        F.col("v.keys").alias("keys"), F.col("v.record").alias("record")))
    # Whole documents: one object (one record) or a single line.
    wholes = per.where("is_whole").select("upload_id")
    text = F.array_join(F.transform(
        F.array_sort(F.collect_list(F.struct("line_no", "line"))), lambda x: x["line"]), "\n")
    docs = (st.join(wholes, "upload_id", "left_semi").groupBy("upload_id").agg(text.alias("text"))
            .select("upload_id", inspect_document("text").alias("d")))
    whole = docs.select("upload_id", F.col("d.valid").alias("valid"),
                        F.col("d.n_values").alias("n_values"))
    whole_recs = (docs.where("d.valid")
                  .select("upload_id", F.posexplode("d.records").alias("i", "r"))
                  .select("upload_id", (F.col("i") + 1).cast("bigint").alias("record_no"),
                          F.col("r.keys").alias("keys"), F.col("r.record").alias("record")))
    other = per.where(~F.col("is_array") & ~F.col("is_whole")).select(
        "upload_id", F.lit(False).alias("valid"), F.lit(0).cast("bigint").alias("n_values"))
    summary = arr.unionByName(whole).unionByName(other)
    return summary, arr_recs.unionByName(whole_recs)


def documents(jlines: DataFrame) -> DataFrame:
    """Each JSON upload as one document: ``upload_id, valid`` (the text is
    exactly one JSON value) and ``n_values`` (array elements, or 1)."""
    return parse_documents(jlines)[0]


def document_records(jlines: DataFrame) -> DataFrame:
    """Records of valid documents: ``upload_id, record_no, keys, record``."""
    return parse_documents(jlines)[1]


def lines_to_check(jlines: DataFrame, docs: DataFrame) -> DataFrame:
    """The lines of uploads that are not one valid document - the only
    ones whose lines decide between JSON Lines and corrupt."""
    return jlines.join(docs.where(~F.col("valid")).select("upload_id"), "upload_id",
                       "left_semi")


def line_checks(jlines: DataFrame) -> DataFrame:
    """Per line: ``upload_id, line_no, blank, valid, is_object, keys, record``."""
    return jlines.select("upload_id", "line_no", inspect_line("line").alias("c")) \
        .select("upload_id", "line_no", "c.*")


def classify(docs: DataFrame, checks: DataFrame) -> DataFrame:
    """``upload_id, kind, n_values``: 'document' when the text is one JSON
    value; else 'lines' when at least two non-blank lines are each one JSON
    value; else 'corrupt'."""
    per_upload = checks.groupBy("upload_id").agg(
        F.count_if(~F.col("blank")).alias("non_blank"),
        F.count_if(~F.col("blank") & F.col("valid")).alias("valid_lines"))
    # Line checks are only needed (and may only be given) for uploads that
    # are not one valid document.
    joined = docs.join(per_upload, "upload_id", "left").fillna(
        0, subset=["non_blank", "valid_lines"])
    is_lines = (F.col("non_blank") >= 2) & (F.col("valid_lines") == F.col("non_blank"))
    kind = (F.when(F.col("valid"), "document").when(is_lines, "lines")
            .otherwise("corrupt"))
    n = (F.when(F.col("valid"), F.col("n_values"))
         .when(is_lines, F.col("non_blank")).otherwise(F.lit(0)))
    return joined.select("upload_id", kind.alias("kind"), n.cast("bigint").alias("n_values"))


def merged_schema(recs: DataFrame) -> DataFrame:
    """Every field path of the records (nested ones too) with its merged
    kind: bigint with double gives double, NULL gives way to any kind,
    structs and arrays merge their children, any other mix gives string, and
    a path seen only as NULL is string.  Children of a path that did not
    merge to a struct or an array are dropped."""
    vals = recs.select("upload_id", F.explode(value_kinds("record")).alias("v")) \
        .select("upload_id", "v.path", "v.kind", "v.ancestors")
    kinds = ["bigint", "double", "boolean", "string", "struct", "array"]
    g = vals.groupBy("upload_id", "path").agg(
        *[F.max(F.when(F.col("kind") == k, 1).otherwise(0)).alias(k) for k in kinds])
    total = sum((F.col(k) for k in kinds), F.lit(0))
    numeric_only = (F.col("bigint") + F.col("double") == total)
    merged = (F.when(total == 0, "string")
              .when(total == 1, F.coalesce(*[F.when(F.col(k) == 1, F.lit(k)) for k in kinds]))
              .when(numeric_only, "double").otherwise("string"))
    typed = g.select("upload_id", "path", merged.alias("data_type"))
    needs = (vals.select("upload_id", "path", F.explode("ancestors").alias("a"))
             .select("upload_id", "path", F.col("a.path").alias("anc"),
                     F.col("a.need").alias("need")).distinct())
    anc_types = typed.select("upload_id", F.col("path").alias("anc"),
                             F.col("data_type").alias("anc_type"))
    broken = (needs.join(anc_types, ["upload_id", "anc"])
              .where(F.col("anc_type") != F.col("need"))
              .select("upload_id", "path").distinct())
    return typed.join(broken, ["upload_id", "path"], "left_anti")
