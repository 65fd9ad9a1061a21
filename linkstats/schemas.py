"""Schemas of the measurement tables and the names used at the edges.

Every table is read with an explicit schema; nothing is inferred.
"""

from pyspark.sql import types as T

_S, _L, _I, _D, _B = T.StringType(), T.LongType(), T.IntegerType(), T.DoubleType(), T.BooleanType()
_TS, _DATE = T.TimestampType(), T.DateType()


def _struct(*fields):
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


# Raw speed-test result documents, one per run.
SPEEDTEST_DOCS = _struct(("batch_id", _S), ("run_no", _L), ("payload", _S))

# Raw iPerf legs; a run has a download leg (reverse true) and an upload leg.
IPERF_LEGS = _struct(
    ("batch_id", _S), ("run_no", _L), ("server_name", _S), ("reverse", _B), ("error", _S),
    ("timesecs", _L), ("num_streams", _I), ("sent_bps", _D), ("received_bps", _D),
)

# Captured output of single-echo ping commands.
PING_CAPTURES = _struct(
    ("session_id", _S), ("host", _S), ("seq", _L), ("ts", _TS), ("returncode", _I), ("stdout", _S),
)

# HTTP transfer log: one row per received chunk or sent body.
TRANSFER_CHUNKS = _struct(
    ("transfer_id", _L), ("direction", _S), ("chunk_no", _I), ("bytes", _L),
    ("start_s", _D), ("end_s", _D), ("rtt_s", _D),
)

# Legacy results folder: one row per CSV file with its whole text.
CSV_ARCHIVE = _struct(("path", _S), ("content", _S))

# Typed speed-test run (one row per accepted document).
SPEEDTEST_RUN = _struct(
    ("batch_id", _S), ("run_no", _L), ("mode", _S), ("ts", _TS), ("server_id", _L),
    ("server_name", _S), ("location", _S), ("client_ip", _S), ("download_mbps", _D),
    ("upload_mbps", _D), ("latency", _D), ("idle_jitter", _D), ("download_jitter", _D),
    ("upload_jitter", _D), ("result_url", _S),
)

# Stored speed-test results: one averaged row per batch.
SPEEDTEST_STORE = _struct(
    ("batch_id", _S), ("mode", _S), ("ts", _TS), ("server_id", _L), ("server_name", _S),
    ("location", _S), ("client_ip", _S), ("download_mbps", _D), ("upload_mbps", _D),
    ("latency", _D), ("idle_jitter", _D), ("download_jitter", _D), ("upload_jitter", _D),
    ("result_url", _S), ("created_at", _TS), ("day", _DATE),
)

# Stored iPerf results: one averaged row per batch.
IPERF_STORE = _struct(
    ("batch_id", _S), ("mode", _S), ("server_name", _S), ("ts", _TS), ("download_mbps", _D),
    ("upload_mbps", _D), ("num_streams_dl", _I), ("num_streams_ul", _I), ("created_at", _TS),
    ("day", _DATE),
)

TABLE_SCHEMAS = {
    "speedtest_docs": SPEEDTEST_DOCS,
    "iperf_legs": IPERF_LEGS,
    "ping_captures": PING_CAPTURES,
    "transfer_chunks": TRANSFER_CHUNKS,
    "csv_archive": CSV_ARCHIVE,
    "speedtest_store": SPEEDTEST_STORE,
    "iperf_store": IPERF_STORE,
    "speedtest_ingested": SPEEDTEST_STORE,
    "iperf_ingested": IPERF_STORE,
}

SPEEDTEST_MODE = "SpeedTest"
IPERF_MODE = "iPerf3"

# The six averaged speed-test metrics, in stored order.
SPEEDTEST_METRICS = [
    "download_mbps", "upload_mbps", "latency", "idle_jitter", "download_jitter", "upload_jitter",
]
# Speed-test attributes taken from a batch's first run.
SPEEDTEST_FIRST_RUN = ["ts", "server_id", "server_name", "location", "client_ip", "result_url"]
IPERF_METRICS = ["download_mbps", "upload_mbps"]

# Stored column -> display name used in CSV files and reports (speed test).
SPEEDTEST_DISPLAY_NAMES = {
    "mode": "Mode",
    "ts": "Timestamp",
    "server_id": "Server Id",
    "server_name": "Server Name",
    "location": "Location",
    "client_ip": "Client IP Address",
    "download_mbps": "Download Bandwidth (Mbps)",
    "upload_mbps": "Upload Bandwidth (Mbps)",
    "latency": "Latency",
    "idle_jitter": "Idle Jitter",
    "download_jitter": "Download Jitter",
    "upload_jitter": "Upload Jitter",
    "result_url": "Result URL",
}

# Stored column -> display name used in CSV files and reports (iPerf).
IPERF_DISPLAY_NAMES = {
    "mode": "Mode",
    "server_name": "Server Name",
    "ts": "datetime",
    "download_mbps": "Download Bandwidth (Mbps)",
    "upload_mbps": "Upload Bandwidth (Mbps)",
    "num_streams_dl": "Number of Streams (DL)",
    "num_streams_ul": "Number of Streams (UL)",
}

# Columns of a timeline export, in order.
TIMELINE_DISPLAY_NAMES = {
    "file": "file",
    "download_mbps": "Download Bandwidth (Mbps)",
    "upload_mbps": "Upload Bandwidth (Mbps)",
    "server_name": "Server Name",
    "download_jitter": "Download Jitter",
    "latency": "Latency",
    "upload_jitter": "Upload Jitter",
}

# Header of a ping log file.
PING_LOG_HEADER = ["timestamp", "host", "latency", "jitter", "packet_loss"]

# Cell texts that a CSV reader treats as a missing value.
MISSING_TOKENS = ["", "NaN", "nan", "None", "NA", "N/A", "n/a", "null", "NULL"]

# Numeric columns of legacy CSV files; any other text in them marks the file as bad.
LEGACY_METRIC_COLUMNS = [
    "Download Bandwidth (Mbps)", "Upload Bandwidth (Mbps)", "Latency", "Idle Jitter",
    "Download Jitter", "Upload Jitter", "Number of Streams (DL)", "Number of Streams (UL)",
]
