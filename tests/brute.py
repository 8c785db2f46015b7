"""Row-by-row restatements of the job rules in plain Python, used as
brute-force checks over small tables."""

from __future__ import annotations

import json
import re
from collections import defaultdict
from datetime import datetime, timezone

import pyarrow.parquet as pq

TRIM = "".join(chr(c) for c in range(0x21))


def load(data_dir, name):
    return pq.read_table(f"{data_dir}/{name}.parquet").to_pylist()


def records_once(rows):
    seen = {}
    for r in rows:
        seen.setdefault((r["topic"], r["partition"], r["offset"]), r)
    return list(seen.values())


def text(r):
    v = r["value"]
    return None if v is None else bytes(v).decode("utf-8")


def _reject_constant(_):
    raise ValueError("not JSON")


def obj(t):
    if t is None:
        return None
    try:
        o = json.loads(t, parse_constant=_reject_constant)
    except (ValueError, RecursionError):
        return None
    return o if isinstance(o, dict) else None


def java_split(s, sep=","):
    parts = s.split(sep)
    if s == "":
        return [""]
    while parts and parts[-1] == "":
        parts.pop()
    return parts


def java_trim(s):
    return s.strip(TRIM)


def is_int(x):
    return isinstance(x, int) and not isinstance(x, bool)


def int_or_digits(o, k):
    if k not in o:
        return None
    x = o[k]
    if is_int(x):
        return x
    if isinstance(x, str) and re.fullmatch(r"[0-9]+", x):
        return int(x)
    return None


def as_string(o, k):
    """The text of a field: JSON strings as they are, numbers and booleans
    as their JSON text, nested values as JSON; NULL for null or absent."""
    if k not in o or o[k] is None:
        return None
    x = o[k]
    if isinstance(x, str):
        return x
    return json.dumps(x, separators=(",", ":")) if isinstance(x, (dict, list)) else json.dumps(x)


def ms(ts):
    return int(ts.replace(tzinfo=timezone.utc).timestamp() * 1000) if ts.tzinfo is None else int(ts.timestamp() * 1000)


def utc(ms_value):
    return datetime.fromtimestamp(ms_value / 1000, tz=timezone.utc).replace(tzinfo=None)


# ---------------------------------------------------------------- access

def parse_access(lines):
    out = []
    for r in lines:
        f = r["line"].split(",")
        g = [x.strip(" \t") for x in f]
        reason = None
        if len(f) < 3:
            reason = "too_few_fields"
        elif not re.fullmatch(r"[+-]?[0-9]+", g[0]) or not (-(2**63) <= int(g[0]) < 2**63):
            reason = "bad_time"
        elif g[1] == "":
            reason = "empty_domain"
        elif not re.fullmatch(r"[0-9]+(\.[0-9]+)?", g[2]):
            reason = "bad_traffic"
        if reason:
            out.append((r["seq"], False, reason, None, None, None))
        else:
            out.append((r["seq"], True, None, int(g[0]), g[1].lower(), float(g[2])))
    return out


def valid_access(lines):
    return sorted([(s, t, d, tr) for s, ok, _, t, d, tr in parse_access(lines) if ok])


def running_totals(valid):
    acc = defaultdict(float)
    out = []
    for s, t, d, tr in valid:
        acc[d] += tr
        out.append((s, d, acc[d]))
    return out


def count_groups(valid, n, keyed=True):
    groups = defaultdict(list)
    for row in valid:
        groups[row[2] if keyed else None].append(row)
    out = []
    for k, rows in groups.items():
        for g in range(len(rows) // n):
            chunk = rows[g * n:(g + 1) * n]
            out.append((k, g + 1, chunk))
    return out


def max_before(valid):
    m = None
    out = []
    for s, t, d, tr in valid:
        out.append(m)
        m = t if m is None else max(m, t)
    return out


def sessions(valid, gap=5000):
    rows = sorted(valid, key=lambda r: (r[1], r[0]))
    out = []
    for s, t, d, tr in rows:
        if not out or t - out[-1]["last"] > gap:
            out.append({"start": t, "last": t, "traffic": 0.0, "rows": 0})
        cur = out[-1]
        cur["last"] = t
        cur["traffic"] += tr
        cur["rows"] += 1
    return [(utc(x["start"]), utc(x["last"] + gap), x["traffic"], x["rows"]) for x in out]


# ---------------------------------------------------------------- live

def live_events(data_dir):
    out = []
    for r in records_once(load(data_dir, "live_event_records")):
        o = obj(text(r))
        if o is None:
            continue
        ev = int_or_digits(o, "ts")
        out.append({
            "partition": r["partition"], "offset": r["offset"], "record_time": r["timestamp"],
            "event_ms": ev, "type": as_string(o, "type"), "userid": as_string(o, "userid"),
            "province": as_string(o, "province"),
        })
    out.sort(key=lambda e: (e["record_time"], e["partition"], e["offset"]))
    return out
