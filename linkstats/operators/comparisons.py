"""Measurements set side by side: stored against fresh, now against before, tool against tool."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from linkstats.functions import mean_of_present, nan_to_null, utc_day, utc_hour_of_day
from linkstats.operators.speedtest import LOADED_LATENCIES

#: Stored and fresh means differ if they are further apart than this share of the fresh one.
TOLERANCE = 1e-6


def store_drift(store: DataFrame, fresh: DataFrame, source: str) -> DataFrame:
    """Stored rows that differ from a fresh collapse of the same batch, one row each.

    All columns that both sides have are compared, and ``changed`` names those that differ.
    NaN reads as null. Batches without a fresh collapse are left out.
    """
    types = dict(store.dtypes)
    compared = [c for c in store.columns if c in fresh.columns and c != "batch_id"]
    new = fresh.select("batch_id", "runs", *[F.col(c).alias(f"fresh_{c}") for c in compared])

    def side(prefix: str, name: str) -> Column:
        value = F.col(prefix + name)
        return nan_to_null(value) if types[name] == "double" else value

    def differs(name: str) -> Column:
        old, now = side("", name), side("fresh_", name)
        if types[name] == "double":
            apart = F.abs(old - now) > TOLERANCE * F.abs(now)
            return F.coalesce(apart, old.isNull() != now.isNull())
        return ~old.eqNullSafe(now)

    changed = F.concat_ws(",", *[F.when(differs(c), F.lit(c)) for c in compared])
    rates = [side(prefix, m).alias(f"{label}_{m}") for m in ("download_mbps", "upload_mbps")
             for prefix, label in (("", "stored"), ("fresh_", "fresh"))]
    return (store.join(new, "batch_id")
            .select(F.lit(source).alias("source"), "batch_id", "created_at",
                    changed.alias("changed"), "runs", *rates)
            .where("changed <> ''"))


def server_switch_impact(runs: DataFrame) -> DataFrame:
    """Per pair of servers, how downloads changed when a batch left its first server.

    All runs of a batch on one server form a side, whose value is their mean download. Each
    batch weighs the same. Negative differences mean that the other server was slower.
    """
    sides = runs.groupBy("batch_id", "server_id").agg(
        F.min("run_no").alias("begin"), F.avg("download_mbps").alias("mbps"))
    batch = Window.partitionBy("batch_id")
    sides = sides.withColumn("first_server_id", F.min_by("server_id", "begin").over(batch))
    on_first = F.when(F.col("server_id") == F.col("first_server_id"), F.col("mbps"))
    pairs = sides.withColumn("first_mbps", F.max(on_first).over(batch)).where(
        "server_id <> first_server_id and mbps is not null and first_mbps is not null")
    return (pairs.groupBy("first_server_id", F.col("server_id").alias("other_server_id"))
            .agg(F.count(F.lit(1)).alias("batches"),
                 F.avg("first_mbps").alias("first_download_mbps"),
                 F.avg("mbps").alias("other_download_mbps"))
            .withColumn("difference_mbps", F.col("other_download_mbps") - F.col("first_download_mbps")))


def download_vs_history(batches: DataFrame) -> DataFrame:
    """Each batch's download beside the mean of the same client's earlier ones on that server.

    Only strictly earlier batches count as history. A ``ratio`` of 0.5 means half the usual
    speed. Batches without a time, client, server or download are left out.
    """
    line, columns = ["client_ip", "server_id"], ["batch_id", "client_ip", "server_id", "ts", "download_mbps"]
    tests = batches.select(columns).dropna().withColumn("day", utc_day("ts"))
    # Histories are scanned day by day, and each day adds what earlier days carry over.
    same_day = (Window.partitionBy(*line, "day").orderBy(F.unix_micros("ts"))
                .rangeBetween(Window.unboundedPreceding, -1))
    days_before = Window.partitionBy(*line).orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    carried = (tests.groupBy(*line, "day").agg(F.count(F.lit(1)).alias("n"), F.sum("download_mbps").alias("total"))
               .select(*line, "day", F.sum("n").over(days_before).alias("n"),
                       F.sum("total").over(days_before).alias("total")))
    zero, usual = F.lit(0), F.col("earlier_download_mbps")
    number = F.count(F.lit(1)).over(same_day) + F.coalesce("n", zero)
    total = F.coalesce(F.sum("download_mbps").over(same_day), zero) + F.coalesce("total", zero)
    return (tests.join(carried, [*line, "day"])
            .select(*columns, number.alias("earlier_batches"), total.alias("total"))
            .withColumn("earlier_download_mbps", F.try_divide("total", "earlier_batches")).drop("total")
            .withColumn("ratio", F.when(usual != 0, F.col("download_mbps") / usual)))


def busy_hours(batches: DataFrame) -> DataFrame:
    """Per UTC hour of the day, how batches compare with what is usual on their line and server.

    A batch's relative value is its own divided by the mean of all batches of the same client
    and server; 0.8 in ``relative_download`` means a fifth slower than usual. A value that is
    the only one of its client and server says nothing and is left out, as is a usual value of 0.

    Batches are first reduced to sums per client, server, hour and set of values present: at
    most 24 x 8 rows of a client and server are looked at together, however many tests it ran.
    """
    metrics = {"relative_download": "download_mbps", "relative_upload": "upload_mbps", "relative_latency": "latency"}
    line = ["client_ip", "server_id"]
    tests = batches.dropna(subset=["ts", *line]).select(
        *line, utc_hour_of_day("ts").alias("hour"),
        *[nan_to_null(m).alias(m) for m in metrics.values()])
    sums = tests.groupBy(*line, "hour", *[F.col(m).isNotNull().alias(f"has_{m}") for m in metrics.values()]).agg(
        F.count(F.lit(1)).alias("tests"), *[F.sum(m).alias(m) for m in metrics.values()])
    whole_line = Window.partitionBy(*line)

    def relative(metric: str) -> Column:
        """Sum of the relative values of a row's batches; null if they have none."""
        known = F.sum(F.when(F.col(f"has_{metric}"), F.col("tests"))).over(whole_line)
        usual = F.sum(metric).over(whole_line) / known
        return F.when((known > 1) & (usual != 0), F.col(metric) / usual)

    def mean(name: str) -> Column:
        counted = F.sum(F.when(F.col(name).isNotNull(), F.col("tests")))
        return (F.sum(name) / counted).alias(name)

    compared = sums.select("hour", "tests", *[relative(m).alias(name) for name, m in metrics.items()])
    return (compared.where(F.coalesce(*metrics).isNotNull()).groupBy("hour")
            .agg(F.sum("tests").alias("batches"), *[mean(name) for name in metrics]))


def latency_under_load(runs: DataFrame) -> DataFrame:
    """Per client, its latency on an idle line and during downloads and uploads, in ms.

    An increase is the mean over the runs that report both latencies, so it can differ from
    the difference of the two means. Every run weighs the same.
    """
    idle = nan_to_null("latency")
    means = [F.avg(idle).alias("idle_latency"), *[mean_of_present(c).alias(c) for c in LOADED_LATENCIES]]
    increases = [F.avg(nan_to_null(c) - idle).alias(c.replace("latency", "increase")) for c in LOADED_LATENCIES]
    return (runs.where("client_ip is not null").groupBy("client_ip")
            .agg(F.count(F.lit(1)).alias("runs"), *means, *increases))


def server_picker(runs: DataFrame) -> DataFrame:
    """Servers to choose from, labelled by the name and place that their latest run reports.

    Servers that never reported both in one run are left out.
    """
    named = F.col("server_name").isNotNull() & F.col("location").isNotNull()
    latest = F.when(named, F.struct("ts", "batch_id", "run_no"))
    servers = runs.where("server_id is not null").groupBy("server_id").agg(
        F.max_by(F.struct("server_name", "location"), latest).alias("shown"),
        F.count(F.lit(1)).alias("runs"), F.max("ts").alias("last_used"))
    value = F.col("server_id").cast("string")
    label = F.concat("shown.server_name", F.lit(" - "), "shown.location", F.lit(" ("), value, F.lit(")"))
    return servers.where("shown is not null").select(
        value.alias("value"), label.alias("label"), "runs", "last_used")


def daily_network_report(speedtests: DataFrame, iperf_tests: DataFrame, samples: DataFrame,
                         transfers: DataFrame) -> DataFrame:
    """One row per UTC day with the counts and means of all four measuring tools.

    Every tool is reduced to one row per day before the days are joined. A tool without a
    measurement on a day has count 0 and null values there.
    """
    count = F.count(F.lit(1))

    def stored(store: DataFrame, counted: str, prefix: str) -> DataFrame:
        return store.where("ts is not null").groupBy(utc_day("ts").alias("day")).agg(
            count.alias(counted), *[mean_of_present(m).alias(f"{prefix}_{m}")
                                    for m in ("download_mbps", "upload_mbps")])

    pings = samples.groupBy(utc_day("ts").alias("day")).agg(
        count.alias("ping_samples"),
        (100 * F.count_if(F.col("latency").isNull()) / count).alias("ping_loss"),
        F.avg("latency").alias("ping_latency"))
    http = transfers.groupBy(utc_day(F.timestamp_seconds("start_s")).alias("day")).agg(
        count.alias("http_transfers"),
        *[F.avg(F.when(F.col("direction") == d, F.col("mbps"))).alias(f"http_{d}_mbps")
          for d in ("download", "upload")])
    report = stored(speedtests, "speedtests", "speedtest")
    for other in (stored(iperf_tests, "iperf_tests", "iperf"), pings, http):
        report = report.join(other, "day", "full")
    return report.fillna(0, ["speedtests", "iperf_tests", "ping_samples", "http_transfers"])
