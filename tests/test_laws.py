"""Reports without reference SQL, checked by their laws or against a plain
Python computation over the same tables (sf0.01)."""

from __future__ import annotations

import json
from collections import Counter

import pandas as pd
from tabsight.plans import listing_reports as L
from tabsight.plans import upload_reports as U


def test_approx_quantiles_rank_error(spark, small_dir):
    pdf = L.listings(spark, small_dir).select("price", "rooms", "lat").toPandas()
    got = {r.column: r for r in L.approx_quantiles(spark, small_dir).collect()}
    for col in ["price", "rooms", "lat"]:
        values = pdf[col].dropna()
        values = values[values == values].sort_values().to_numpy()
        n = len(values)
        for q, est in [(0.25, got[col].p25), (0.5, got[col].p50), (0.75, got[col].p75)]:
            lo = (values < est).sum()
            hi = (values <= est).sum()
            assert lo - 0.01 * n <= q * n <= hi + 0.01 * n, (col, q)


def test_approx_distinct_against_exact(spark, small_dir):
    exact = {r.column: r.n_distinct for r in L.distinct_counts(spark, small_dir).collect()}
    est = {r.column: r.n_distinct_est for r in L.approx_distinct_counts(spark, small_dir).collect()}
    assert exact.keys() == est.keys()
    for col, n in exact.items():
        assert est[col] == n if n <= 100 else abs(est[col] - n) <= 0.1 * n


def test_approx_frequent_items_bounds(spark, small_dir):
    feats = L.listings(spark, small_dir).select("features").toPandas()["features"]
    counts = Counter(x for lst in feats if lst is not None for x in lst)
    n = sum(counts.values())
    got = {r.item: r.count_est for r in L.approx_frequent_items(spark, small_dir).collect()}
    for item, c in counts.items():
        if c >= 0.01 * n:
            assert item in got
        if c < 0.005 * n:
            assert item not in got
    assert all(abs(v - counts[k]) <= 0.005 * n for k, v in got.items())


def test_latest_versions_keep_newest(spark, small_dir):
    out = L.listing_latest_versions(spark, small_dir)
    pdf = L.listings(spark, small_dir).select("listing_id", "updated_at").toPandas()
    newest = pdf.groupby("listing_id")["updated_at"].max()
    versions = pdf.groupby("listing_id")["updated_at"].nunique()
    got = out.select("listing_id", "updated_at", "versions").toPandas().set_index("listing_id")
    assert len(got) == len(newest)
    assert (pd.to_datetime(got["updated_at"]).dt.tz_localize(None).values
            == pd.to_datetime(newest.loc[got.index]).dt.tz_localize(None).values).all()
    assert (got["versions"].values == versions.loc[got.index].values).all()


def _json_brute_force(spark, data_dir):
    reg = U.intake(spark, data_dir).where("file_type = 'json'").select("upload_id").toPandas()
    lines = (spark.read.parquet(f"{data_dir}/upload_lines.parquet").toPandas()
             .drop_duplicates(["upload_id", "line_no"]))
    lines = lines[lines.upload_id.isin(reg.upload_id)].sort_values(["upload_id", "line_no"])
    out = {}
    for uid, g in lines.groupby("upload_id"):
        text = "\n".join(g.line)
        try:
            v = json.loads(text, parse_constant=lambda c: (_ for _ in ()).throw(ValueError(c)))
            out[uid] = ("document", len(v) if isinstance(v, list) else 1)
            continue
        except ValueError:
            pass
        non_blank = [x for x in g.line if x.strip()]
        ok = 0
        for x in non_blank:
            try:
                json.loads(x)
                ok += 1
            except ValueError:
                pass
        out[uid] = ("lines", len(non_blank)) if len(non_blank) >= 2 and ok == len(non_blank) \
            else ("corrupt", 0)
    return out


def test_json_validation_against_python(spark, small_dir):
    got = {r.upload_id: (r.kind, r.n_values)
           for r in U.json_validation(spark, small_dir).collect()}
    assert got == _json_brute_force(spark, small_dir)


def _records_by_hand(lines, sep):
    """Plain sequential RFC 4180 reading of one file's data lines."""
    records, current, in_quote = [], None, False
    for line in lines:
        if not in_quote:
            if line == "":
                continue
            current = [line]
        else:
            current.append(line)
        i, n, field_start = 0, len(line), not in_quote
        while i < n:
            ch = line[i]
            if in_quote:
                if ch == '"':
                    if i + 1 < n and line[i + 1] == '"':
                        i += 2
                        continue
                    in_quote = False
                i += 1
                continue
            if field_start and ch == '"':
                in_quote, field_start = True, False
            elif ch == sep:
                field_start = True
            else:
                field_start = False
            i += 1
        if not in_quote:
            records.append("\n".join(current))
            current = None
    if current is not None:
        records.append("\n".join(current))
    return records


def _fields_by_hand(record, sep):
    out, i, n = [], 0, len(record)
    while True:
        if i < n and record[i] == '"':
            j, value, closed = i + 1, [], False
            while j < n:
                if record[j] == '"':
                    if j + 1 < n and record[j + 1] == '"':
                        value.append('"')
                        j += 2
                        continue
                    closed, j = True, j + 1
                    break
                value.append(record[j])
                j += 1
            k = record.find(sep, j) if closed else -1
            k = n if k < 0 else k
            value.append(record[j:k])
            out.append("".join(value))
            i = k
        else:
            k = record.find(sep, i)
            k = n if k < 0 else k
            out.append(record[i:k])
            i = k
        if i >= n:
            break
        i += 1
        if i == n:
            out.append("")
            break
    return [None if f == "" else f for f in out]


def test_delimited_records_against_sequential_reading(spark, small_dir):
    reg = U.intake(spark, small_dir).select("upload_id", "file_type").toPandas()
    lines = (spark.read.parquet(f"{small_dir}/upload_lines.parquet").toPandas()
             .drop_duplicates(["upload_id", "line_no"]).sort_values(["upload_id", "line_no"]))
    for kind, sep, report in [("csv", ",", U.read_csv_records), ("txt", "\t", U.read_tsv_records)]:
        want = set()
        for uid in reg[reg.file_type == kind].upload_id:
            g = lines[lines.upload_id == uid]
            if not (g.line_no == 1).any():
                continue
            text = [x[:-1] if x.endswith("\r") else x for x in g.line]
            text[0] = text[0].removeprefix("\ufeff")
            width = len(_fields_by_hand(text[0], sep))
            for no, rec in enumerate(_records_by_hand(text[1:], sep), 1):
                fields = (_fields_by_hand(rec, sep) + [None] * width)[:width]
                want.add((uid, no, tuple(fields)))
        got = {(r.upload_id, r.record_no, tuple(r.fields)) for r in report(spark, small_dir).collect()}
        assert got == want, kind


def test_json_document_records_against_python(spark, small_dir):
    reg = U.intake(spark, small_dir).where("file_type = 'json'").select("upload_id").toPandas()
    lines = (spark.read.parquet(f"{small_dir}/upload_lines.parquet").toPandas()
             .drop_duplicates(["upload_id", "line_no"]))
    lines = lines[lines.upload_id.isin(reg.upload_id)].sort_values(["upload_id", "line_no"])
    want = {}
    for uid, g in lines.groupby("upload_id"):
        try:
            value = json.loads("\n".join(g.line),
                               parse_constant=lambda c: (_ for _ in ()).throw(ValueError(c)))
        except ValueError:
            continue
        objs = [v for v in (value if isinstance(value, list) else [value]) if isinstance(v, dict)]
        for no, obj in enumerate(objs, 1):
            want[(uid, no)] = (sorted(obj), json.dumps(obj, sort_keys=True))
    got = {(r.upload_id, r.record_no): (list(r["keys"]), json.dumps(json.loads(r.record),
                                                                     sort_keys=True))
           for r in U.read_json_documents(spark, small_dir).collect()}
    assert got == want


def _kind_by_hand(v):
    import datetime as dt
    import re
    if re.fullmatch(r"[+-]?[0-9]+", v):
        n = int(v)
        if -2**31 <= n < 2**31:
            return ("int", 0)
        if -2**63 <= n < 2**63:
            return ("bigint", 0)
        digits = len(v.lstrip("+-"))
        return ("decimal", digits) if digits <= 38 else ("double", 0)
    if re.fullmatch(r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?|NaN|[+-]?Infinity", v):
        return ("double", 0)
    if v.lower() in ("true", "false"):
        return ("boolean", 0)
    if re.fullmatch(r"[0-9]{4}-[0-9]{2}-[0-9]{2}", v):
        try:
            dt.date.fromisoformat(v)
            return ("date", 0)
        except ValueError:
            pass
    if re.fullmatch(r"[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]+)?", v):
        try:
            dt.datetime.strptime(v[:19], "%Y-%m-%d %H:%M:%S")
            return ("timestamp", 0)
        except ValueError:
            pass
    return ("string", 0)


def _column_type_by_hand(values):
    kinds = [_kind_by_hand(v) for v in values if v is not None]
    names = {k for k, _ in kinds}
    if not names or "string" in names:
        return "string"
    numeric = names & {"int", "bigint", "decimal", "double"}
    other = names - numeric
    if numeric and other:
        return "string"
    if numeric:
        if "double" in names:
            return "double"
        if "decimal" in names:
            return f"decimal({max(p for k, p in kinds if k == 'decimal')},0)"
        return "bigint" if "bigint" in names else "int"
    if other == {"boolean"}:
        return "boolean"
    if "boolean" in other:
        return "string"
    return "timestamp" if "timestamp" in other else "date"


def test_per_upload_reports_against_sequential_reading(spark, small_dir):
    import math
    reg = U.intake(spark, small_dir).select("upload_id", "file_type").toPandas()
    lines = (spark.read.parquet(f"{small_dir}/upload_lines.parquet").toPandas()
             .drop_duplicates(["upload_id", "line_no"]).sort_values(["upload_id", "line_no"]))
    names, types, profile, stats = {}, {}, {}, {}
    for uid, kind in zip(reg.upload_id, reg.file_type):
        if kind not in ("csv", "txt"):
            continue
        sep = "," if kind == "csv" else "\t"
        g = lines[lines.upload_id == uid]
        if not (g.line_no == 1).any():
            continue
        text = [x[:-1] if x.endswith("\r") else x for x in g.line]
        text[0] = text[0].removeprefix("\ufeff")
        header = [h or "" for h in _fields_by_hand(text[0], sep)]
        width = len(header)
        recs = [(_fields_by_hand(r, sep) + [None] * width)[:width]
                for r in _records_by_hand(text[1:], sep)]
        lowered = [h.lower() for h in header]
        for pos, raw in enumerate(header):
            name = f"_c{pos}" if raw == "" else (f"{raw}{pos}" if lowered.count(raw.lower()) > 1
                                                 else raw)
            col = [r[pos] for r in recs]
            dtype = _column_type_by_hand(col)
            names[(uid, pos)] = name
            types[(uid, pos)] = dtype
            nulls = sum(v is None for v in col)
            profile[(uid, pos)] = (len(recs), 100.0 * nulls / len(recs) if recs else None)
            if dtype in ("int", "bigint", "double") or dtype.startswith("decimal"):
                xs = [float(v) for v in col if v is not None]
                mean = sum(xs) / len(xs) if xs else None
                sd = (math.sqrt(sum((x - mean) ** 2 for x in xs) / (len(xs) - 1))
                      if len(xs) > 1 and not any(math.isnan(x) for x in xs) else
                      (float("nan") if len(xs) > 1 else None))
                stats[(uid, pos)] = (len(xs), mean, sd, min(xs) if xs else None,
                                     max(xs, key=lambda x: (math.isnan(x), x)) if xs else None)
    got = {(r.upload_id, r.position): r.column_name
           for r in U.normalise_headers(spark, small_dir).collect()}
    assert got == names
    got = {(r.upload_id, r.position): r.data_type
           for r in U.infer_column_types(spark, small_dir).collect()}
    assert got == types
    got = {(r.upload_id, r.position): (r.rows, r.null_pct)
           for r in U.profile_per_upload(spark, small_dir).collect()}
    assert got.keys() == profile.keys()
    for key, (rows, pct) in profile.items():
        assert got[key][0] == rows
        assert (pct is None and got[key][1] is None) or math.isclose(got[key][1], pct)
    got = {(r.upload_id, r.position): r for r in
           U.summary_stats_per_upload(spark, small_dir).collect()}
    assert got.keys() == stats.keys()
    for key, (count, mean, sd, lo, hi) in stats.items():
        r = got[key]
        assert r["count"] == count
        for a, b in [(r.mean, mean), (r.stddev, sd), (r.min, lo), (r.max, hi)]:
            assert (a is None and b is None) or (math.isnan(a) and math.isnan(b)) \
                or math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-9)
