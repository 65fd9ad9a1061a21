"""Plain-Python statement of the legacy archive rules (csv module), for cross-checks."""

import csv
import datetime
import math

MISSING = {"", "NaN", "nan", "None", "NA", "N/A", "n/a", "null", "NULL"}
METRICS = ["Download Bandwidth (Mbps)", "Upload Bandwidth (Mbps)", "Latency", "Idle Jitter",
           "Download Jitter", "Upload Jitter", "Number of Streams (DL)", "Number of Streams (UL)"]


def split_file(content):
    lines = content.split("\n")
    header = next(csv.reader([lines[0]]))
    data = [(i, next(csv.reader([l]))) for i, l in enumerate(lines) if i > 0 and l != ""]
    return header, data


def cell(header, fields, name):
    if name not in header:
        return None
    i = header.index(name)
    return fields[i] if i < len(fields) else None


def present(v):
    return None if v is None or v in MISSING else v


def number(v):
    v = present(v)
    if v is None:
        return None
    try:
        x = float(v)
    except ValueError:
        return None
    return None if math.isnan(x) else x


def bad(v):
    if v is None or v in MISSING:
        return False
    try:
        float(v)
        return False
    except ValueError:
        return True


def kind(header):
    if "Timestamp" in header:
        return "speedtest"
    if "datetime" in header:
        return "iperf"
    return "skipped"


def file_is_bad(header, data, names=METRICS):
    return any(bad(cell(header, f, n)) for _, f in data for n in names)


def mean(xs):
    xs = [x for x in xs if x is not None]
    return sum(xs) / len(xs) if xs else None


def instant(text):
    if text is None:
        return None
    t = text if "T" in text else text.replace(" ", "T", 1)
    try:
        dt = datetime.datetime.fromisoformat(t)
    except ValueError:
        return None
    if dt.tzinfo is None:
        dt = dt.replace(tzinfo=datetime.timezone.utc)
    return dt.astimezone(datetime.timezone.utc).replace(tzinfo=None)
