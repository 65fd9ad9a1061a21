"""Plain-Python statement of speed-test parsing and collapsing, for cross-checks."""

import datetime
import json
import math

REQUIRED = [("server", "id"), ("server", "name"), ("server", "location"), ("interface", "externalIp"),
            ("download", "bandwidth"), ("upload", "bandwidth"), ("ping", "latency"), ("ping", "jitter"),
            ("download", "latency", "jitter"), ("upload", "latency", "jitter"), ("result", "url")]


class _Missing(Exception):
    pass


def _get(d, path):
    cur = d
    for k in path:
        if not isinstance(cur, dict) or k not in cur:
            raise _Missing(path)
        cur = cur[k]
    return cur


def _num(v):
    """A JSON value as a number; null, text that is not a number, and NaN give None."""
    if v is None or isinstance(v, bool):
        return None
    try:
        v = float(v)
    except (TypeError, ValueError):
        return None
    return None if math.isnan(v) else v


def _mbps(v):
    v = _num(v)
    return None if v is None else v / 125000


def _instant(text):
    if not isinstance(text, str):
        return None
    t = text.replace("z", "Z")
    try:
        dt = datetime.datetime.fromisoformat(t)
    except ValueError:
        return None
    if dt.tzinfo is None:
        dt = dt.replace(tzinfo=datetime.timezone.utc)
    return dt.astimezone(datetime.timezone.utc).replace(tzinfo=None)


def parse(payload):
    """Return (reason, run dict or None)."""
    try:
        d = json.loads(payload)
    except ValueError:
        return "malformed", None
    if not isinstance(d, dict):
        return "malformed", None
    try:
        vals = {p: _get(d, p) for p in REQUIRED}
    except _Missing:
        return "missing_field", None
    if vals[("download", "bandwidth")] is None or vals[("upload", "bandwidth")] is None:
        return "missing_field", None
    run = {
        "mode": "SpeedTest",
        "ts": _instant(d.get("timestamp")),
        "server_id": vals[("server", "id")],
        "server_name": vals[("server", "name")],
        "location": vals[("server", "location")],
        "client_ip": vals[("interface", "externalIp")],
        "download_mbps": _mbps(vals[("download", "bandwidth")]),
        "upload_mbps": _mbps(vals[("upload", "bandwidth")]),
        "latency": _num(vals[("ping", "latency")]),
        "idle_jitter": _num(vals[("ping", "jitter")]),
        "download_jitter": _num(vals[("download", "latency", "jitter")]),
        "upload_jitter": _num(vals[("upload", "latency", "jitter")]),
        "result_url": vals[("result", "url")],
    }
    return None, run


def mean(xs):
    xs = [x for x in xs if x is not None]
    return sum(xs) / len(xs) if xs else None
