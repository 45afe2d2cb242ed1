"""Point export and stored-point queries against a brute-force Python reading of the same lines."""

import datetime as dt
import math
import os
import re
import statistics

import duckdb
import pytest

from gridstats.operators import points as P
from gridstats.plans import points as pp
from gridstats.sources.points import FolderSink, parse_point_lines, send_lines

EPOCH = dt.datetime(1970, 1, 1)
FLOAT = re.compile(r"^[+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?$")
INTEGER = re.compile(r"^[+-]?\d+i$")


def _split(text, sep):
    out, cur, i = [], "", 0
    while i < len(text):
        ch = text[i]
        if ch == "\\" and i + 1 < len(text) and text[i + 1] in "\\, =":
            cur += ch + text[i + 1]
            i += 2
            continue
        if ch == sep:
            out.append(cur)
            cur = ""
        else:
            cur += ch
        i += 1
    out.append(cur)
    return out


def _unescape(text):
    return re.sub(r"\\([\\, =])", r"\1", text)


def _number(text):
    if FLOAT.match(text):
        return float(text)
    if INTEGER.match(text):
        return float(text[:-1])
    return None


def brute_parse(rows):
    out = []
    for batch_id, line_no, line in rows:
        if not line or line.startswith("#"):
            continue
        parts = _split(line, " ")
        if len(parts) != 3 or not re.fullmatch(r"-?\d+", parts[2]):
            continue
        head = _split(parts[0], ",")
        tags, ok = {}, bool(head[0])
        for t in head[1:]:
            kv = _split(t, "=")
            if len(kv) != 2 or not kv[0] or kv[0] in tags:
                ok = False
                break
            tags[kv[0]] = kv[1]
        fields = []
        for f in _split(parts[1], ","):
            kv = _split(f, "=")
            if len(kv) != 2 or not kv[0] or _number(kv[1]) is None:
                ok = False
                break
            fields.append((kv[0], _number(kv[1])))
        if not ok:
            continue
        time = EPOCH + dt.timedelta(microseconds=int(parts[2]) // 1000)
        utags = {_unescape(k): _unescape(v) for k, v in tags.items()}
        for k, v in fields:
            out.append((batch_id, line_no, _unescape(head[0]), time, utags, _unescape(k), v))
    return out


@pytest.fixture(scope="module")
def odd_lines(data_root):
    return duckdb.sql(f"SELECT batch_id, line_no, line FROM read_parquet('{data_root}/odd/point_lines.parquet')").fetchall()


def _tag_set(tags):
    return ",".join(f"{k}={v}" for k, v in sorted(tags.items()))


def test_scan_points_matches_brute_force(spark, data_root, odd_lines):
    got = sorted(
        (r.batch_id, r.line_no, r.measurement, r.time, tuple(sorted(r.tags.items())), r.field, r.value)
        for r in pp.scan_points(spark, f"{data_root}/odd").collect()
    )
    exp = sorted((b, n, m, t, tuple(sorted(tags.items())), f, v) for b, n, m, t, tags, f, v in brute_parse(odd_lines))
    assert got == exp
    assert any("\\" in line for _, _, line in odd_lines)


def _brute_dedupe(odd_lines):
    best = {}
    for b, n, m, t, tags, f, v in brute_parse(odd_lines):
        key = (m, _tag_set(tags), t, f)
        prev = best.get(key)
        if prev is None or (b, n) > prev[0]:
            best[key] = ((b, n), v, (prev[2] if prev else 0) + 1, tags)
        else:
            best[key] = (prev[0], prev[1], prev[2] + 1, prev[3])
    return best


def test_points_dedupe_keeps_last_write(spark, data_root, odd_lines, tmp_out):
    best = _brute_dedupe(odd_lines)
    got = {(r.measurement, r.tag_set, r.time, r.field): (r.value, r.written)
           for r in pp.points_dedupe(spark, f"{data_root}/odd", out_dir=tmp_out).collect()}
    assert got == {k: (v[1], v[2]) for k, v in best.items()}
    assert any(v[2] > 1 for v in best.values())


def test_points_series_and_runs(spark, data_root, odd_lines):
    best = _brute_dedupe(odd_lines)
    series = {}
    for (m, ts, t, f), _ in best.items():
        s = series.setdefault((m, ts), {"times": set(), "values": 0, "fields": set()})
        s["times"].add(t)
        s["values"] += 1
        s["fields"].add(f)
    got = {(r.measurement, r.tag_set): r for r in pp.points_series(spark, f"{data_root}/odd").collect()}
    assert set(got) == set(series)
    for key, s in series.items():
        r = got[key]
        assert (r.points, r.values, r.fields) == (len(s["times"]), s["values"], sorted(s["fields"]))
        assert (r.first_time, r.last_time) == (min(s["times"]), max(s["times"]))

    runs = {}
    for (m, ts, t, f), (_, v, _, tags) in best.items():
        if m in ("t_q1", "t_q2"):
            runs.setdefault((m, ts, t), {"tags": tags})[f] = v
    got_runs = pp.points_to_runs(spark, f"{data_root}/odd").collect()
    assert len(got_runs) == len(runs)
    flag = {"True": True, "False": False}
    for r in got_runs:
        e = runs[(r.measurement, r.tag_set, r.time)]
        tags = e["tags"]
        assert (r.mode, r.api, r.format, r.custom) == tuple(tags.get(k) for k in ("mode", "api", "format", "custom"))
        assert (r.cached, r.coalesced) == (flag.get(tags.get("cache")), flag.get(tags.get("coalesce")))
        assert (r.query_duration, r.fs_duration, r.influx_duration) == tuple(
            e.get(f) for f in ("query_duration", "fs_duration", "influx_duration"))


def test_report_api_from_points(spark, data_root, odd_lines):
    groups = {}
    for (m, ts, t, f), (_, v, _, tags) in _brute_dedupe(odd_lines).items():
        if f != "query_duration" or m not in ("t_q1", "t_q2"):
            continue
        if (tags.get("format") == "csv" or tags.get("api") == "baseline") and tags.get("cache") != "True" \
                and tags.get("custom") == "country":
            groups.setdefault((m, tags.get("api"), t.year), []).append(v)
    got = pp.report_api_from_points(spark, f"{data_root}/odd").collect()
    assert len(got) == len(groups)
    for r in got:
        vals = groups[(r.measurement, r.api, r.year)]
        assert r["count"] == len(vals) and math.isclose(r.mean, statistics.fmean(vals), rel_tol=1e-12)
        assert (r.stddev is None) == (len(vals) == 1)
    by_part = {}
    for r in got:
        by_part.setdefault((r.measurement, r.year), []).append(r)
    for rows in by_part.values():
        ordered = sorted(rows, key=lambda r: (r.mean, r.api is not None, r.api or ""))
        assert [r.position for r in ordered] == list(range(1, len(rows) + 1))


def test_line_protocol_round_trip(spark, data_root):
    tables = f"{data_root}/odd"
    points = pp.timing_points(spark, tables)
    lines = P.line_protocol(points)
    numbered = lines.selectExpr("0L AS batch_id", "CAST(monotonically_increasing_id() AS INT) AS line_no", "line",
                                "measurement AS m", "time_ns")
    back = parse_point_lines(numbered.select("batch_id", "line_no", "line"))
    got = sorted((r.measurement, r.time, tuple(sorted(r.tags.items())), r.field, r.value) for r in back.collect())
    exp = sorted(
        (p.measurement, p.time, tuple(sorted((k, v) for k, v in p.tags.items() if v != "")), f, v)
        for p in points.collect() for f, v in p.fields.items()
    )
    assert got == exp
    for r in numbered.limit(50).collect():
        assert r.line.startswith(r.m.replace(",", "\\,").replace(" ", "\\ ")) and r.line.endswith(f" {r.time_ns}")


def text(b):
    return None if b is None else str(b)


def test_timing_points_shape(spark, data_root):
    rows = duckdb.sql(f"SELECT * FROM read_parquet('{data_root}/odd/run_timings.parquet')").fetchall()
    pts = pp.timing_points(spark, f"{data_root}/odd").collect()
    assert len(pts) == len(rows)
    exp = sorted(
        (r[1], r[0], tuple(sorted((k, v) for k, v in {"mode": r[2], "api": r[3], "format": r[4], "cache": text(r[5]),
                                                        "coalesce": text(r[6]), "custom": r[7]}.items() if v is not None)),
         tuple(sorted((k, v) for k, v in {"query_duration": r[8], "fs_duration": r[9], "influx_duration": r[10]}.items()
                      if v is not None)))
        for r in rows
    )
    got = sorted((p.measurement, p.time, tuple(sorted(p.tags.items())), tuple(sorted(p.fields.items()))) for p in pts)
    assert got == exp


def test_send_lines_in_batches(spark, data_root, tmp_out):
    lines = pp.write_line_protocol(spark, f"{data_root}/sf0.001", out_dir=tmp_out)
    sink = os.path.join(tmp_out, "sink")
    os.makedirs(sink)
    send_lines(lines, FolderSink(sink), batch_size=50)
    send_lines(lines, FolderSink(sink), batch_size=50)
    delivered = []
    for name in sorted(os.listdir(sink)):
        with open(os.path.join(sink, name), encoding="utf-8") as fh:
            delivered += fh.read().splitlines()
    assert set(delivered) == {r.line for r in lines.collect()}
    assert len(os.listdir(sink)) > 1
