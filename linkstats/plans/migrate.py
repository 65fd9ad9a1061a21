"""Legacy migration: route archived CSV files, collapse each to one stored row, report.

Every file gets an outcome, first rule that applies: ``skipped`` (neither a
speed-test nor an iPerf header), ``empty`` (no data line), ``error`` (a bad
metric cell), ``already_stored`` (its path is a batch id of its store) or
``migrated`` (appended now, batch_id = path). A bad file never stops the
others, and migrating twice adds nothing.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linkstats.operators import legacy as L
from linkstats.operators import reports as R
from linkstats.plans.store import append_batches, init_store, read_store
from linkstats.session import materialize
from linkstats.sources import read_table, table_path
from linkstats.sources.archive import with_layout


def migrate_archive(spark: SparkSession, archive: DataFrame, speedtest_path: str,
                    iperf_path: str) -> DataFrame:
    """Migrate an archive into both stores; returns path, kind, runs and outcome per file."""
    init_store(spark, speedtest_path, "speedtest_store")
    init_store(spark, iperf_path, "iperf_store")
    stored = (read_store(spark, speedtest_path, "speedtest_store")
              .select(F.lit("speedtest").alias("kind"), F.col("batch_id").alias("path"))
              .unionByName(read_store(spark, iperf_path, "iperf_store")
                           .select(F.lit("iperf").alias("kind"), F.col("batch_id").alias("path")))
              .distinct().withColumn("stored", F.lit(True)))
    # Each file is parsed once; the outcomes and both kinds of batch rows read the result.
    layout = materialize(with_layout(archive))
    files = L.file_outcomes_of(layout).join(stored, ["kind", "path"], "left")
    outcome = (F.when(F.col("kind") == "skipped", "skipped")
               .when(F.col("runs") == 0, "empty")
               .when(F.col("bad"), "error")
               .when(F.col("stored"), "already_stored")
               .otherwise("migrated"))
    status = materialize(files.select("path", "kind", "runs", outcome.alias("outcome")))
    todo = status.filter(F.col("outcome") == "migrated").select(F.col("path").alias("batch_id"))
    st_rows = materialize(L.speedtest_batches_of(layout).join(todo, "batch_id", "left_semi"))
    ip_rows = materialize(L.iperf_batches_of(layout).join(todo, "batch_id", "left_semi"))
    if not st_rows.isEmpty():
        append_batches(st_rows, speedtest_path, "speedtest_store")
    if not ip_rows.isEmpty():
        append_batches(ip_rows, iperf_path, "iperf_store")
    return status


def bootstrap_stores(spark: SparkSession, archive: DataFrame, speedtest_path: str,
                     iperf_path: str) -> DataFrame:
    """Create both stores if absent; migrate the archive only when both are empty.

    Returns one row: the stores' row counts before any migration and whether
    a migration ran.
    """
    init_store(spark, speedtest_path, "speedtest_store")
    init_store(spark, iperf_path, "iperf_store")
    counts = R.table_counts(read_store(spark, speedtest_path, "speedtest_store"),
                            read_store(spark, iperf_path, "iperf_store")).first()
    migrated = bool(counts.is_empty) and not archive.isEmpty()
    if migrated:
        migrate_archive(spark, archive, speedtest_path, iperf_path)
    return spark.createDataFrame(
        [(counts.speedtest_rows, counts.iperf_rows, migrated)],
        "speedtest_rows bigint, iperf_rows bigint, migrated boolean")


def migrate_legacy_csv(spark: SparkSession, tables_dir: str, speedtest_path: str | None = None,
                       iperf_path: str | None = None) -> DataFrame:
    """Migrate ``csv_archive`` of a table folder into its stores."""
    return migrate_archive(spark, read_table(spark, tables_dir, "csv_archive"),
                           speedtest_path or table_path(tables_dir, "speedtest_store"),
                           iperf_path or table_path(tables_dir, "iperf_store"))


def bootstrap_store(spark: SparkSession, tables_dir: str, speedtest_path: str | None = None,
                    iperf_path: str | None = None) -> DataFrame:
    """Entry point: create the stores of a table folder and migrate its archive if both are empty."""
    return bootstrap_stores(spark, read_table(spark, tables_dir, "csv_archive"),
                            speedtest_path or table_path(tables_dir, "speedtest_store"),
                            iperf_path or table_path(tables_dir, "iperf_store"))
