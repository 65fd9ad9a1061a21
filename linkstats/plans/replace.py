"""Changing stored rows so that a stop at any point leaves every row readable.

A Parquet folder has no transactions. Rows are therefore changed file by file: the files that
hold them are written anew into a hidden folder of the table, and a plan of the switch is
saved. Then the new files move into the table, and only after that the old ones get names
that readers pass over. A stop between the two shows some rows twice, but never loses one,
and the next change first carries out the rest of the plan.

Old files stay under their hidden names (``_replaced-...``), as a reader may still use them.
They can be removed when no such reader is left.
"""

import json
import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linkstats.schemas import TABLE_SCHEMAS
from linkstats.session import materialize
from linkstats.sources import read_path

PLAN = "_switch-"


class TableFolder:
    """The few file operations that a switch needs, on whatever store Spark can write to."""

    def __init__(self, spark: SparkSession, path: str):
        self._jvm = spark.sparkContext._jvm
        self._root = self._jvm.org.apache.hadoop.fs.Path(path)
        self._files = self._root.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())

    def _at(self, name: str):
        return self._jvm.org.apache.hadoop.fs.Path(self._root, name)

    def below(self, address: str) -> str:
        """The path inside the folder of a file whose encoded address Spark reports."""
        whole = self._jvm.java.net.URI(address).getPath()
        return whole[len(self._files.makeQualified(self._root).toUri().getPath()):].lstrip("/")

    def names(self, name: str = "") -> list[str]:
        at = self._at(name) if name else self._root
        return sorted(status.getPath().getName() for status in self._files.listStatus(at))

    def holds(self, name: str) -> bool:
        return self._files.exists(self._at(name))

    def move(self, name: str, to: str) -> None:
        """Rename a file. One that has been renamed already is left as it is."""
        if self.holds(name):
            self._files.mkdirs(self._at(to).getParent())
            if not self._files.rename(self._at(name), self._at(to)):
                raise OSError(f"could not rename {name} to {to}")

    def save(self, name: str, text: str) -> None:
        """Write a text file that is either complete or absent under its name."""
        out = self._files.create(self._at(f"{name}.part"), True)
        out.write(bytearray(text.encode()))
        out.close()
        self.move(f"{name}.part", name)

    def text(self, name: str) -> str:
        source = self._files.open(self._at(name))
        try:
            return self._jvm.org.apache.commons.io.IOUtils.toString(source, "UTF-8")
        finally:
            source.close()


def finish_switch(spark: SparkSession, path: str) -> None:
    """Carry out what an interrupted change of the table left to do."""
    folder = TableFolder(spark, path)
    for plan in folder.names():
        if plan.startswith(PLAN) and plan.endswith(".json"):
            for name, to in json.loads(folder.text(plan)):
                folder.move(name, to)
            folder.move(plan, plan.replace(".json", ".done"))
    spark.catalog.refreshByPath(path)


def change_rows(spark: SparkSession, path: str, name: str, batches: DataFrame,
                change: Callable[[DataFrame], DataFrame], added: DataFrame | None = None) -> None:
    """Change the stored rows of ``batches`` (a column batch_id) and add new rows, in one switch.

    ``change`` gets all rows of the files that hold such a batch and returns what replaces
    them; other files are not touched. ``added`` has the table's columns.
    """
    finish_switch(spark, path)
    stored = read_path(spark, path, name).withColumn("_file", F.col("_metadata.file_path"))
    old = [r["_file"] for r in stored.join(batches, "batch_id", "left_semi").select("_file").distinct().collect()]
    columns = TABLE_SCHEMAS[name].fieldNames()
    rows = change(stored.where(F.col("_file").isin(old)).drop("_file")).select(columns) if old else None
    if added is not None:
        rows = added.select(columns) if rows is None else rows.union(added.select(columns))
    if rows is None:
        return
    mark = uuid.uuid4().hex[:12]
    staged = f"_staged-{mark}"
    rows.write.partitionBy("day").parquet(f"{path.rstrip('/')}/{staged}")
    folder = TableFolder(spark, path)
    moves = [(f"{staged}/{day}/{part}", f"{day}/{part}") for day in folder.names(staged) if day.startswith("day=")
             for part in folder.names(f"{staged}/{day}") if part.endswith(".parquet")]
    for file in map(folder.below, old):
        day, _, part = file.rpartition("/")
        moves.append((file, f"{day}/_replaced-{mark}-{part}".lstrip("/")))
    folder.save(f"{PLAN}{mark}.json", json.dumps(moves))
    finish_switch(spark, path)


def restate_rows(spark: SparkSession, path: str, name: str, restated: DataFrame, added: DataFrame | None = None) -> None:
    """Give stored rows the values of ``restated``, matched by batch_id; ``created_at`` stays.

    ``restated`` has one row per batch and all columns but ``created_at``.
    """
    restated = materialize(restated)
    new = [c for c in TABLE_SCHEMAS[name].fieldNames() if c not in ("batch_id", "created_at")]

    def change(rows: DataFrame) -> DataFrame:
        values = restated.select("batch_id", F.struct(*new).alias("_new"))
        return rows.join(values, "batch_id", "left").select("batch_id", "created_at", *(
            F.when(F.col("_new").isNotNull(), F.col(f"_new.{c}")).otherwise(F.col(c)).alias(c) for c in new))

    change_rows(spark, path, name, restated.select("batch_id"), change, added)
