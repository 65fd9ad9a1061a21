"""Reports over the stored results: the per-second timeline, per-server means,
latest results, paging, column filters, labels and chart series.

Every function takes and returns DataFrames. Means skip null and NaN values
and weigh each stored row the same; run counts play no part.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from linkstats.functions import (
    datetime_label,
    mean_of_present,
    nan_to_null,
    second_label,
    two_decimals,
    utc_day,
)
from linkstats.operators.ordering import top_n_with_position, with_global_position
from linkstats.schemas import SPEEDTEST_METRICS

TIMELINE_METRICS = ["download_mbps", "upload_mbps", "download_jitter", "latency", "upload_jitter"]
TIMELINE_COLUMNS = ["source", "file", "download_mbps", "upload_mbps", "server_name",
                    "download_jitter", "latency", "upload_jitter"]


def _latest_named(name_col: str = "server_name") -> Column:
    """Among rows with a non-null name, the name of the row with the latest ts,
    ties to the greatest batch_id."""
    n = F.col(name_col)
    return F.max_by(n, F.when(n.isNotNull(), F.struct("ts", "batch_id")))


def timeline(speedtest: DataFrame, iperf: DataFrame) -> DataFrame:
    """Per source and second: mean throughput, latency and jitter, and one server name.

    The rows of ``timeline_rows``, sorted by file, then source.
    """
    return timeline_rows(speedtest, iperf).orderBy("file", "source")


def tagged_results(speedtest: DataFrame, iperf: DataFrame) -> DataFrame:
    """Results of both tools in one table, each with its ``source`` and second (``file``).

    Results without a time are left out; metrics that iPerf lacks are null.
    """
    def tagged(results, source, metrics):
        return results.where("ts is not null").select(
            F.lit(source).alias("source"), second_label("ts").alias("file"), "batch_id", "ts", "server_name",
            *[(F.col(m) if m in metrics else F.lit(None)).cast("double").alias(m) for m in TIMELINE_METRICS])

    return tagged(speedtest, "speedtest", TIMELINE_METRICS).union(tagged(iperf, "iperf", TIMELINE_METRICS[:2]))


def average_seconds(results: DataFrame) -> DataFrame:
    """Timeline rows from ``tagged_results``."""
    means = [mean_of_present(m).alias(m) for m in TIMELINE_METRICS]
    return results.groupBy("source", "file").agg(*means, _latest_named().alias("server_name")).select(TIMELINE_COLUMNS)


def timeline_rows(speedtest: DataFrame, iperf: DataFrame) -> DataFrame:
    """Per source and second: mean throughput, latency and jitter, and one server name.

    ``speedtest`` and ``iperf`` carry at least batch_id, ts, server_name and
    the metrics (stored rows or freshly collapsed batches). Rows without a
    time are left out. The two sources never merge; batches and servers
    within one second do.
    """
    return average_seconds(tagged_results(speedtest, iperf))


def speedtest_by_server(store: DataFrame) -> DataFrame:
    """Mean of the six speed-test metrics per exact server name; null is its own group."""
    means = [mean_of_present(m).alias(m) for m in SPEEDTEST_METRICS]
    return store.groupBy("server_name").agg(*means)


def iperf_by_server(store: DataFrame) -> DataFrame:
    """Mean download and upload per exact server name; null is its own group."""
    return store.groupBy("server_name").agg(
        mean_of_present("download_mbps").alias("download_mbps"),
        mean_of_present("upload_mbps").alias("upload_mbps"))


def latest_results(store: DataFrame, n: int | None = 50) -> DataFrame:
    """Newest stored results first (null times last), with their rank.

    Ties on ts go to the greater batch_id, then the later created_at. A
    missing, zero or negative ``n`` returns every row.
    """
    order = [F.col("ts").desc_nulls_last(), F.col("batch_id").desc_nulls_last(),
             F.col("created_at").desc_nulls_last()]
    if n is not None and n > 0:
        ranked = top_n_with_position(store, order, n, "rank")
    else:
        ranked = with_global_position(store, order, "rank")
    return ranked.select("rank", *store.columns)


def page_results(store: DataFrame, sort_column: str, descending: bool = True,
                 page: int = 0, page_size: int = 20) -> DataFrame:
    """One page of stored rows sorted by a chosen column, as a results table shows it.

    NaN and null sort last in either direction; ties go to batch_id, then
    created_at, ascending. ``page`` counts from 0.
    """
    key = F.col(sort_column)
    if dict(store.dtypes)[sort_column] in ("double", "float"):
        key = nan_to_null(key)
    key = key.desc_nulls_last() if descending else key.asc_nulls_last()
    order = [key, F.col("batch_id").asc_nulls_last(), F.col("created_at").asc_nulls_last()]
    return top_n_with_position(store, order, page_size, "position", skip=page * page_size)


def column_filter(column: str, op: str, value) -> Column:
    """One results-table column filter.

    ``op`` is one of ``contains`` (case-sensitive substring), ``=``, ``!=``,
    ``<``, ``<=``, ``>``, ``>=``. A null cell fails every filter, and so does
    a NaN in a comparison.
    """
    c = F.col(column)
    if op == "contains":
        return c.contains(F.lit(value))
    ops = {"=": c.__eq__, "!=": c.__ne__, "<": c.__lt__, "<=": c.__le__, ">": c.__gt__,
           ">=": c.__ge__}
    holds = ops[op](F.lit(value))
    # NaN sorts above every number, so only these comparisons could let it pass. Plain
    # comparisons, unlike wrapped ones, reach the Parquet scan.
    if isinstance(value, float | int) and op in (">", ">=", "!=", "="):
        holds = holds & ~F.isnan(c)
    return holds


def filter_results(store: DataFrame, filters: list[Column]) -> DataFrame:
    """Keep rows for which every filter holds (a null outcome fails)."""
    for f in filters:
        store = store.filter(f)
    return store


def label_results(speedtest: DataFrame, iperf: DataFrame) -> DataFrame:
    """Second-level text labels for every stored row of both stores."""
    def lab(df, source):
        return df.select(F.lit(source).alias("source"), "batch_id", "created_at",
                         datetime_label("ts").alias("datetime"), second_label("ts").alias("file"))
    return lab(speedtest, "speedtest").unionByName(lab(iperf, "iperf"))


def throughput_series(timeline_rows: DataFrame) -> DataFrame:
    """Chart data: one point per timeline row and present metric, with a two-decimal label."""
    long = timeline_rows.unpivot(["source", "file", "server_name"], TIMELINE_METRICS,
                                 "metric", "value")
    return (long.filter(F.col("value").isNotNull())
            .select("source", "file", "metric", "value", "server_name",
                    two_decimals("value").alias("label")))


def daily_server_trend(store: DataFrame) -> DataFrame:
    """Per UTC day and exact server name: stored batches and mean download, upload, latency."""
    return (store.filter(F.col("ts").isNotNull())
            .groupBy(utc_day("ts").alias("day"), "server_name")
            .agg(F.count(F.lit(1)).alias("batches"),
                 *[mean_of_present(m).alias(m)
                   for m in ["download_mbps", "upload_mbps", "latency"]]))


def top_servers_by_download(store: DataFrame, n: int = 10) -> DataFrame:
    """The ``n`` servers with the highest mean stored download, ties by name."""
    dl = nan_to_null("download_mbps")
    per_server = (store.filter(F.col("server_name").isNotNull() & dl.isNotNull())
                  .groupBy("server_name")
                  .agg(F.avg(dl).alias("download_mbps"), F.count(F.lit(1)).alias("batches")))
    order = [F.col("download_mbps").desc(), F.col("server_name").asc()]
    return (top_n_with_position(per_server, order, n, "rank")
            .select("rank", "server_name", "download_mbps", "batches"))


def table_counts(speedtest: DataFrame, iperf: DataFrame) -> DataFrame:
    """Row counts of both stores and whether the store as a whole is empty (one row)."""
    tagged = (speedtest.select(F.lit(1).alias("s"), F.lit(0).alias("i"))
              .unionByName(iperf.select(F.lit(0).alias("s"), F.lit(1).alias("i"))))
    counts = tagged.agg(F.coalesce(F.sum("s"), F.lit(0)).cast("long").alias("speedtest_rows"),
                        F.coalesce(F.sum("i"), F.lit(0)).cast("long").alias("iperf_rows"))
    return counts.withColumn("is_empty", (F.col("speedtest_rows") + F.col("iperf_rows")) == 0)


def store_nan_to_null(store: DataFrame, metrics: list[str] = SPEEDTEST_METRICS) -> DataFrame:
    """NaN in the metric columns becomes null; everything else is unchanged."""
    return store.withColumns({m: nan_to_null(m) for m in metrics})


def dedupe_store(store: DataFrame) -> DataFrame:
    """One row per batch_id: the one stored first (earliest created_at), unchanged.

    A per-batch minimum is a partial aggregate, so repeated rows of one batch
    collapse before the shuffle however many there are.
    """
    cols = store.columns
    first = F.min_by(F.struct(*cols), F.col("created_at"))
    return store.groupBy("batch_id").agg(first.alias("__row")).select("__row.*").select(*cols)
