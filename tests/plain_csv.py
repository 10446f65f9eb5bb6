"""Plain-Python readings of landed CSV lines, used as independent answers in tests.

They follow the stated rules line by line with the standard ``csv`` module and
share no code with the Spark implementation.
"""

from __future__ import annotations

import csv
import datetime as dt
import math
import re

TRIP_NAMES = [
    "VendorID", "tpep_pickup_datetime", "tpep_dropoff_datetime", "passenger_count",
    "trip_distance", "RatecodeID", "store_and_fwd_flag", "PULocationID", "DOLocationID",
    "payment_type", "fare_amount", "extra", "mta_tax", "tip_amount", "tolls_amount",
    "improvement_surcharge", "total_amount", "congestion_surcharge", "airport_fee",
]
INTS = {"VendorID", "PULocationID", "DOLocationID", "payment_type"}
TIMES = {"tpep_pickup_datetime", "tpep_dropoff_datetime"}
NULLS = {"", "NA", "N/A"}


def split(line: str) -> list[str]:
    return next(csv.reader([line]))


def parse_int(s):
    if s is None or not re.fullmatch(r"[+-]?\d+", s):
        return None
    v = int(s)
    return v if -2**31 <= v < 2**31 else None


def parse_number(s):
    if s is None or not re.fullmatch(r"[+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?", s):
        return None
    v = float(s)
    return v if math.isfinite(v) else None


def parse_plain(s):
    if s is None or not re.fullmatch(r"[+-]?(\d+(\.\d*)?|\.\d+)", s):
        return None
    return float(s)


def parse_time(s):
    if s is None or not re.fullmatch(r"\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}", s):
        return None
    try:
        return dt.datetime.strptime(s, "%Y-%m-%d %H:%M:%S")
    except ValueError:
        return None


def data_lines(rows):
    """rows: iterable of (file_name, line_no, line). Yields (file, no, line, indexed)."""
    by_file = {}
    for f, n, line in rows:
        by_file.setdefault(f, []).append((n, line))
    for f, items in by_file.items():
        if not (f.startswith("trips_") and f.endswith(".csv")):
            continue
        items.sort()
        header = dict(items).get(1, "").lstrip("﻿")
        indexed = header.startswith(",")
        for n, line in items:
            if n > 1 and line != "":
                yield f, n, line, indexed


def reason(fields):
    if len(fields) != 19:
        return "field_count"
    for name, raw in zip(TRIP_NAMES, fields):
        s = None if raw in NULLS else raw
        if name in ("VendorID", "PULocationID", "payment_type"):
            ok = parse_int(s) is not None
        elif name == "DOLocationID":
            ok = s is None or parse_int(s) is not None
        elif name in TIMES:
            ok = parse_time(s) is not None
        elif name in ("passenger_count", "RatecodeID"):
            v = parse_number(s)
            ok = s is None or (v is not None and v == math.floor(v))
        elif name == "store_and_fwd_flag":
            ok = s is None or s in ("Y", "N")
        else:
            ok = s is None or parse_plain(s) is not None
        if not ok:
            return name
    return None


def typed(fields):
    if len(fields) != 19:
        return [None] * 19
    out = []
    for name, raw in zip(TRIP_NAMES, fields):
        s = None if raw in NULLS else raw
        if name in INTS:
            out.append(parse_int(s))
        elif name in TIMES:
            out.append(parse_time(s))
        elif name == "store_and_fwd_flag":
            out.append(s)
        else:
            out.append(parse_number(s))
    return out


def fields_after_index(line, indexed):
    f = split(line)
    return f[1:] if indexed else f
