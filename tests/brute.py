"""Plain-Python statement of the event rules, used to check the Spark jobs row by row.

It is deliberately naive: one Python loop over rows, no Spark.
"""

from __future__ import annotations

import ast
import datetime as dt
import json
import math
import re

VALID = {"purchase", "renewal", "cancellation", "claim"}
ACTIVE = {"purchase", "renewal"}

_TS = re.compile(r"(\d{4}-\d{2}-\d{2})(?:[T ](\d{2}:\d{2}:\d{2})(?:\.(\d+))?(Z|[+-]\d{2}:\d{2})?)?")
_NUM = re.compile(r"[+-]?(?:\d+\.?\d*|\.\d+)(?:[eE][+-]?\d+)?")


def parse_ts(text):
    if text is None:
        return None
    m = _TS.fullmatch(text)
    if not m:
        return None
    date, time, frac, zone = m.groups()
    try:
        d = dt.date.fromisoformat(date)
        hh, mm, ss = (int(x) for x in (time or "00:00:00").split(":"))
        micro = int((frac or "")[:6].ljust(6, "0"))
        value = dt.datetime(d.year, d.month, d.day, hh, mm, ss, micro)
    except ValueError:
        return None
    offset = dt.timedelta(0)
    if zone and zone != "Z":
        sign = 1 if zone[0] == "+" else -1
        offset = sign * dt.timedelta(hours=int(zone[1:3]), minutes=int(zone[4:6]))
    return value - offset


def parse_num(text):
    if text is None or not _NUM.fullmatch(text):
        return None
    value = float(text)
    return value if math.isfinite(value) else None


def decode(text):
    """Python-literal decoding of a flat object; literal_eval decides the grammar."""
    if text is None:
        return None, None
    body = text.strip()
    if not body.startswith("{"):
        return None, None
    py = re.sub(r"\bnull\b", "None", re.sub(r"\btrue\b", "True", re.sub(r"\bfalse\b", "False", body)))
    try:
        value = ast.literal_eval(py)
    except Exception:
        try:
            value = ast.literal_eval(body)
        except Exception:
            return None, None
    if not isinstance(value, dict):
        return None, None
    if any(not isinstance(k, str) for k in value):
        return None, None
    if any(isinstance(v, (dict, list, tuple, set)) for v in value.values()):
        return None, None

    def norm(v):
        if v is None or isinstance(v, bool):
            return None
        if isinstance(v, (int, float)):
            return str(v)
        return None if v in ("null", "None") else v

    return norm(value.get("type")), norm(value.get("brand"))


def issues(row):
    out = []
    for c in ("policy_id", "customer_id", "event_type"):
        if row[c] is None or row[c] == "":
            out.append(f"missing_{c}")
    ts = parse_ts(row["event_timestamp"])
    if ts is None:
        out.append("missing_event_timestamp")
    if row["event_type"] is not None and row["event_type"] not in VALID:
        out.append("invalid_event_type")
    cov = parse_num(row["coverage_amount"])
    if cov is not None and cov <= -1_000_000_000:
        out.append("invalid_coverage_amount")
    if ts is None:
        out.append("invalid_event_timestamp")
    return out


def median(values):
    values = sorted(values)
    if not values:
        return None
    n = len(values)
    return values[n // 2] if n % 2 else (values[n // 2 - 1] + values[n // 2]) / 2


def model(rows):
    """rows: dicts of staged text fields with _source_file/_source_line. Returns a dict of tables."""
    clean = []
    for r in rows:
        if issues(r):
            continue
        pt, br = decode(r["policy_type"])
        clean.append({
            **r,
            "ts": parse_ts(r["event_timestamp"]),
            "premium": parse_num(r["premium_amount"]),
            "product_type": pt,
            "brand": br,
        })
    clean.sort(key=lambda r: (r["_source_file"].encode(), r["_source_line"]))
    key_order = lambda s: s.encode()  # binary order
    customers = sorted({r["customer_id"] for r in clean}, key=key_order)
    dim_customer = {c: i + 1 for i, c in enumerate(customers)}
    nk = lambda v: (1, b"") if v is None else (0, v.encode())
    products = sorted({(r["product_type"], r["brand"]) for r in clean}, key=lambda p: (nk(p[0]), nk(p[1])))
    dim_product = {p: i + 1 for i, p in enumerate(products)}
    regions = sorted({r["region"] for r in clean if r["region"] is not None}, key=key_order)
    dim_region = {g: i + 1 for i, g in enumerate(regions)}
    policies = {}
    for r in clean:
        p = policies.setdefault(r["policy_id"], {"customer_id": None, "product_type": None, "brand": None, "region": None})
        for c in p:
            if p[c] is None and r[c] is not None:
                p[c] = r[c]
    policy_sk = {pid: i + 1 for i, pid in enumerate(sorted(policies, key=key_order))}
    fact = []
    for i, r in enumerate(clean):
        fact.append({
            "event_sk": i + 1,
            "policy_sk": policy_sk[r["policy_id"]],
            "customer_sk": dim_customer[r["customer_id"]],
            "product_sk": dim_product[(r["product_type"], r["brand"])],
            "region_sk": dim_region.get(r["region"]),
            "policy_id": r["policy_id"],
            "event_type": r["event_type"],
            "ts": r["ts"],
            "date": r["ts"].date(),
            "product_type": r["product_type"],
            "premium": r["premium"],
            "customer_id": r["customer_id"],
        })
    status = {}
    for f in fact:
        if f["event_type"] not in ("purchase", "renewal", "cancellation"):
            continue
        cur = status.get(f["policy_sk"])
        if cur is None or (f["ts"], f["event_sk"]) > (cur["ts"], cur["event_sk"]):
            status[f["policy_sk"]] = f
    renewals = {}
    for f in fact:
        if f["event_type"] == "renewal":
            renewals.setdefault((f["date"], f["product_type"]), []).append(f["premium"])
    mart_renewals = {
        k: (len(v), median([x for x in v if x is not None])) for k, v in renewals.items()
    }
    return {
        "clean": clean,
        "dim_customer": dim_customer,
        "dim_product": dim_product,
        "dim_region": dim_region,
        "dim_policy": {pid: (policy_sk[pid], attrs) for pid, attrs in policies.items()},
        "fact": fact,
        "status": status,
        "renewals": mart_renewals,
    }
