"""Network incidents: ping outages that overlap in time, whatever their session or host.

Outages of all hosts form one sequence in time. It is scanned in cells of an hour, and what
earlier hours carry over is joined back, so no task holds the whole sequence.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from linkstats.session import materialize

#: Widths in microseconds of the cells in which outages are merged and samples are looked up.
MERGE_CELL = 3_600_000_000
LOOKUP_CELL = 60_000_000


def _cell(ts: str, width: int) -> Column:
    return F.floor(F.unix_micros(ts) / F.lit(width))


def _running_max(outages: DataFrame, value: str, name: str, include_own: bool) -> DataFrame:
    """Adds ``name``, the greatest ``value`` of all outages that begin earlier.

    With ``include_own``, the outage itself and those that begin with it count too. One row
    per hour of data is scanned for the values that hours carry over.
    """
    inside = Window.partitionBy("cell").orderBy("first_lost_ts")
    if not include_own:
        inside = inside.rowsBetween(Window.unboundedPreceding, -1)
    earlier = Window.orderBy("cell").rowsBetween(Window.unboundedPreceding, -1)
    carried = (outages.groupBy("cell").agg(F.max(value).alias("top"))
               .select("cell", F.max("top").over(earlier).alias("carried")))
    return (outages.join(carried, "cell")
            .withColumn(name, F.greatest(F.max(value).over(inside), "carried")).drop("carried"))


def with_incident(outages: DataFrame) -> DataFrame:
    """Outages with ``incident``, the time at which the incident that they belong to starts.

    An outage lasts from ``first_lost_ts`` to ``last_lost_ts``, both included. It starts an
    incident if all outages that begin earlier have ended before it.
    """
    placed = outages.where("first_lost_ts is not null").withColumn("cell", _cell("first_lost_ts", MERGE_CELL))
    reached = _running_max(materialize(placed), "last_lost_ts", "reached", include_own=False)
    starts = F.when(F.coalesce(F.col("first_lost_ts") > F.col("reached"), F.lit(True)), F.col("first_lost_ts"))
    return (_running_max(reached.withColumn("starts", starts), "starts", "incident", include_own=True)
            .drop("cell", "reached", "starts"))


def hosts_monitored(samples: DataFrame, incidents: DataFrame) -> DataFrame:
    """Per incident (``start_ts``), the number of hosts with any sample in its time.

    Incidents never overlap, so the latest one that has started is the only one that can hold
    a sample. It is looked up among the incidents that touch the sample's minute.
    """
    span = F.struct("start_ts", "end_ts")
    minutes = F.sequence(_cell("start_ts", LOOKUP_CELL), _cell("end_ts", LOOKUP_CELL))
    marks = incidents.select(F.explode(minutes).alias("cell"), F.col("start_ts").alias("ts"), span.alias("span"))
    seen = samples.where("host is not null and ts is not null").select(
        _cell("ts", LOOKUP_CELL).alias("cell"), "ts", "host")
    latest = F.max("span").over(Window.partitionBy("cell").orderBy("ts"))
    return (seen.unionByName(marks, allowMissingColumns=True).withColumn("latest", latest)
            .where("host is not null and ts <= latest.end_ts")
            .groupBy("latest.start_ts").agg(F.count_distinct("host").alias("hosts_monitored")))


def network_incidents(outages: DataFrame, samples: DataFrame) -> DataFrame:
    """One row per incident: its time, outages and lost samples, and hosts down and monitored.

    Many hosts down of those monitored point to the network, one of many to the host itself.
    ``samples`` needs host and ts only; repeated samples do no harm.
    """
    incidents = materialize(
        with_incident(outages).groupBy(F.col("incident").alias("start_ts")).agg(
            F.max("last_lost_ts").alias("end_ts"), F.count(F.lit(1)).alias("outages"),
            F.sum("lost_samples").alias("lost_samples"), F.count_distinct("host").alias("hosts_down")))
    return incidents.join(hosts_monitored(samples, incidents), "start_ts")
