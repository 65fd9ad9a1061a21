"""Speed-test documents: parse, quarantine, collapse and per-batch reports.

A document is accepted when it is a JSON object (the token NaN counts as a
number) holding every required key; JSON null leaves pass except for the two
bandwidths. ``timestamp`` may be absent. Everything else is quarantined with
a reason, never dropped silently.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from linkstats.functions import (
    bytes_per_s_to_mbps,
    decimal_number,
    mean_of_present,
    parse_instant,
    two_decimals,
)
from linkstats.schemas import SPEEDTEST_FIRST_RUN, SPEEDTEST_METRICS, SPEEDTEST_MODE

# Top-level sections of a document. Each section is read as a map of its keys, so that a
# key that is absent can be told apart from a key that holds null.
_SECTIONS = ["timestamp", "ping", "download", "upload", "interface", "server", "result"]
_OBJ = T.MapType(T.StringType(), T.StringType())
_DOC = T.StructType([T.StructField("timestamp", T.StringType())]
                    + [T.StructField(s, _OBJ) for s in _SECTIONS[1:]])
_JSON_OPTIONS = {"mode": "PERMISSIVE", "allowNonNumericNumbers": "true",
                 "allowSingleQuotes": "false"}

# Required keys of an accepted document, as (section, key) pairs.
REQUIRED_KEYS = [
    ("server", "id"), ("server", "name"), ("server", "location"),
    ("interface", "externalIp"),
    ("download", "bandwidth"), ("upload", "bandwidth"),
    ("ping", "latency"), ("ping", "jitter"),
    ("download", "latency.jitter"), ("upload", "latency.jitter"),
    ("result", "url"),
]

RUN_COLUMNS = ["batch_id", "run_no", "mode", "ts", "server_id", "server_name", "location",
               "client_ip", "download_mbps", "upload_mbps", "latency", "idle_jitter",
               "download_jitter", "upload_jitter", "result_url"]

#: Latencies while the line is busy, in ms. A document may lack them.
LOADED_LATENCIES = ["download_latency", "upload_latency"]


def parse_documents(docs: DataFrame) -> DataFrame:
    """Parse every document into run columns plus ``reason`` (null when accepted).

    ``docs`` has batch_id, run_no and payload. The payload is kept for
    quarantine. Duplicates are not removed here.
    """
    # The document is read as an array's first element and followed by one that holds its
    # digest. Only a text that is exactly one object leaves that element in second place:
    # brackets of its own end the array early or add elements.
    digest = F.md5(F.col("payload").cast("binary"))
    pair = F.concat(F.lit("["), "payload", F.lit(',{"timestamp":"'), digest, F.lit('"}]'))
    step1 = docs.select("batch_id", "run_no", "payload", F.from_json(pair, T.ArrayType(_DOC), _JSON_OPTIONS).alias("found"))
    step1 = step1.withColumn("d", F.get("found", F.lit(0)))
    is_object = F.coalesce((F.size("found") == 2) & (F.get("found", F.lit(1))["timestamp"] == digest)
                           & F.col("d").isNotNull() & F.col("payload").rlike(r"(?s)^\s*\{.*\}\s*$"), F.lit(False))
    step2 = step1.select("batch_id", "run_no", "payload", is_object.alias("is_object"),
                         F.col("d.timestamp").alias("timestamp_text"),
                         *[F.col(f"d.{s}").alias(s) for s in _SECTIONS[1:]])
    step3 = step2.select(
        "*",
        F.from_json(F.col("download")["latency"], _OBJ).alias("download_latency"),
        F.from_json(F.col("upload")["latency"], _OBJ).alias("upload_latency"))

    def has(section, key):
        if "." in key:
            parent, leaf = key.split(".")
            m = F.col(f"{section}_{parent}")
            return F.coalesce(F.map_contains_key(m, leaf), F.lit(False))
        return F.coalesce(F.map_contains_key(F.col(section), key), F.lit(False))

    present = F.lit(True)
    for section, key in REQUIRED_KEYS:
        present = present & has(section, key)
    bandwidths = (F.col("download")["bandwidth"].isNotNull()
                  & F.col("upload")["bandwidth"].isNotNull())
    reason = (F.when(~F.col("is_object"), F.lit("malformed"))
              .when(~(present & bandwidths), F.lit("missing_field")))
    return step3.select(
        "batch_id", "run_no", "payload", reason.alias("reason"),
        F.lit(SPEEDTEST_MODE).alias("mode"),
        parse_instant(F.col("timestamp_text")).alias("ts"),
        F.col("server")["id"].try_cast("long").alias("server_id"),
        F.col("server")["name"].alias("server_name"),
        F.col("server")["location"].alias("location"),
        F.col("interface")["externalIp"].alias("client_ip"),
        bytes_per_s_to_mbps(decimal_number(F.col("download")["bandwidth"])).alias("download_mbps"),
        bytes_per_s_to_mbps(decimal_number(F.col("upload")["bandwidth"])).alias("upload_mbps"),
        decimal_number(F.col("ping")["latency"]).alias("latency"),
        decimal_number(F.col("ping")["jitter"]).alias("idle_jitter"),
        decimal_number(F.col("download_latency")["jitter"]).alias("download_jitter"),
        decimal_number(F.col("upload_latency")["jitter"]).alias("upload_jitter"),
        F.col("result")["url"].alias("result_url"),
        *[decimal_number(F.col(c)["iqm"]).alias(c) for c in LOADED_LATENCIES],
    )


def distinct_parsed(docs: DataFrame) -> DataFrame:
    """Parsed documents, one per distinct (batch_id, run_no); payload kept for rejects only.

    Repeats are removed before anything filters on ``reason``: a filter on a
    column computed by the parse would otherwise be pushed below it and parse
    every payload a second time.
    """
    parsed = parse_documents(docs).withColumn(
        "payload", F.when(F.col("reason").isNotNull(), F.col("payload")))
    return parsed.dropDuplicates(["batch_id", "run_no"])


def accepted_runs(docs: DataFrame) -> DataFrame:
    """One typed run row per distinct (batch_id, run_no) with an accepted document."""
    return distinct_parsed(docs).filter(F.col("reason").isNull()).select(*RUN_COLUMNS)


def loaded_runs(docs: DataFrame) -> DataFrame:
    """Accepted runs with their client, idle latency and latencies under load."""
    return (distinct_parsed(docs).filter(F.col("reason").isNull())
            .select("batch_id", "run_no", "client_ip", "latency", *LOADED_LATENCIES))


def rejected_documents(docs: DataFrame) -> DataFrame:
    """One row per distinct (batch_id, run_no) whose document is not accepted, with the reason."""
    return (distinct_parsed(docs).filter(F.col("reason").isNotNull())
            .select("batch_id", "run_no", "reason", "payload"))


def collapse_runs(runs: DataFrame) -> DataFrame:
    """One row per batch: first-run attributes and the means of the six metrics.

    Attributes come from the run with the smallest run_no even when null; a
    batch that switched server keeps its first server and averages all runs.
    Means skip null and NaN. ``runs`` counts the batch's runs.
    """
    first = F.min_by(F.struct(*SPEEDTEST_FIRST_RUN), F.col("run_no"))
    agg = runs.groupBy("batch_id").agg(
        first.alias("first"),
        *[mean_of_present(m).alias(m) for m in SPEEDTEST_METRICS],
        F.count(F.lit(1)).alias("runs"))
    return agg.select(
        "batch_id", F.lit(SPEEDTEST_MODE).alias("mode"),
        *[F.col(f"first.{c}").alias(c) for c in ["ts", "server_id", "server_name", "location",
                                                  "client_ip"]],
        *SPEEDTEST_METRICS, F.col("first.result_url").alias("result_url"), "runs")


def report_runs(docs: DataFrame) -> DataFrame:
    """Accepted runs with the columns that ``batch_report`` reads.

    The report reads them twice. A run's values travel as one struct, of which no part can be
    pruned, so both readers need the same shuffle and Spark parses and shuffles only once.
    """
    values = F.struct("reason", "server_name", "download_mbps", "upload_mbps")
    return (parse_documents(docs).groupBy("batch_id", "run_no").agg(F.min(values).alias("run"))
            .where("run.reason is null").select("batch_id", "run_no", "run.server_name", "run.download_mbps", "run.upload_mbps"))


def batch_report(runs: DataFrame) -> DataFrame:
    """Each run's server, download and upload beside its batch's two means and their labels.

    The batch means are a partial aggregate joined back on batch_id, so a
    batch with very many runs is split by adaptive skew handling rather than
    held in one window task.
    """
    means = runs.groupBy("batch_id").agg(
        mean_of_present("download_mbps").alias("batch_download_mbps"),
        mean_of_present("upload_mbps").alias("batch_upload_mbps"))
    return (runs.select("batch_id", "run_no", "server_name", "download_mbps", "upload_mbps")
            .join(means, "batch_id")
            .select("batch_id", "run_no", "server_name", "download_mbps", "upload_mbps",
                    "batch_download_mbps", "batch_upload_mbps",
                    two_decimals("batch_download_mbps").alias("download_label"),
                    two_decimals("batch_upload_mbps").alias("upload_label")))


def mixed_server_batches(runs: DataFrame) -> DataFrame:
    """Batches whose runs used two or more distinct servers (by server_id)."""
    agg = runs.groupBy("batch_id").agg(
        F.min_by("server_id", F.col("run_no")).alias("first_server_id"),
        F.count_distinct("server_id").alias("servers"),
        F.count(F.lit(1)).alias("runs"))
    return (agg.filter(F.col("servers") >= 2)
            .select("batch_id", "first_server_id", "servers", "runs"))


def distinct_clients_per_server(runs: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Per server_id: the exact number of runs and an estimate of distinct client addresses.

    The estimate is a HyperLogLog++ sketch merged across tasks, so a popular
    server costs one small sketch per task, not a set of its addresses.
    """
    return (runs.filter(F.col("server_id").isNotNull())
            .groupBy("server_id")
            .agg(F.count(F.lit(1)).alias("runs"),
                 F.approx_count_distinct("client_ip", rsd).cast("double").alias("clients_est")))
