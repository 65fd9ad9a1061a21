"""Exports of reports as files, with display names at the edge.

Inside the library every column is snake_case; files meant for people carry
the display names used by the legacy CSV files and the results table.
"""

import datetime

from pyspark.sql import DataFrame, SparkSession

from linkstats.operators import legacy as L
from linkstats.operators import reports as R
from linkstats.plans.reports import _stores
from linkstats.schemas import TIMELINE_DISPLAY_NAMES
from linkstats.session import materialize
from linkstats.sources import read_table

TIMELINE_EXPORT_NAMES = {"source": "Source", **TIMELINE_DISPLAY_NAMES}


def to_display(df: DataFrame, names: dict[str, str]) -> DataFrame:
    """Rename stored columns to display names; columns without one keep their name."""
    return df.withColumnsRenamed({c: names[c] for c in df.columns if c in names})


def export_timeline(timeline_rows: DataFrame, out_dir: str,
                    now: datetime.datetime | None = None) -> str | None:
    """Write the timeline as CSV with a header under ``out_dir/timeline_<time>``.

    Rows are written in file order by several tasks (one range of seconds
    each). Returns the folder written, or None when the timeline is empty
    (nothing is written then).
    """
    timeline_rows = materialize(timeline_rows)
    if timeline_rows.isEmpty():
        return None
    stamp = (now or datetime.datetime.now(datetime.timezone.utc)).strftime("%Y-%m-%d_%H-%M-%S")
    path = f"{out_dir.rstrip('/')}/timeline_{stamp}"
    cols = list(TIMELINE_EXPORT_NAMES)
    ordered = timeline_rows.select(*cols).orderBy("file", "source")
    to_display(ordered, TIMELINE_EXPORT_NAMES).write.option("header", "true").csv(path)
    return path


def export_file_summary(summary: DataFrame, out_dir: str, fmt: str = "csv",
                        now: datetime.datetime | None = None) -> str:
    """Write a per-file summary (sorted by file, then server) as CSV or Parquet under
    ``out_dir/file_summary_<time>.<fmt>``; an existing export is never replaced."""
    stamp = (now or datetime.datetime.now(datetime.timezone.utc)).strftime("%Y-%m-%d_%H-%M-%S")
    path = f"{out_dir.rstrip('/')}/file_summary_{stamp}.{fmt}"
    writer = summary.orderBy("file", "server_name").write.mode("errorifexists")
    if fmt == "csv":
        writer.option("header", "true").csv(path)
    else:
        writer.parquet(path)
    return path


def export_store_timeline(spark: SparkSession, tables_dir: str, out_dir: str) -> str | None:
    """Export the timeline of a table folder's stores."""
    st, ip = _stores(spark, tables_dir)
    return export_timeline(R.timeline_rows(st, ip), out_dir)


def export_archive_summary(spark: SparkSession, tables_dir: str, out_dir: str,
                           fmt: str = "csv") -> str:
    """Export the five-metric per-file summary of a table folder's CSV archive."""
    summary = L.file_summary(read_table(spark, tables_dir, "csv_archive"),
                             ["download_mbps", "upload_mbps", "download_jitter", "latency",
                              "upload_jitter"])
    return export_file_summary(summary, out_dir, fmt)
