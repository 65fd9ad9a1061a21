"""Typed readers for the measurement tables.

A table folder holds one Parquet dataset per table, named ``<table>.parquet``
(a file or a folder, partitioned or not). Every read uses the explicit schema
from ``linkstats.schemas`` so that no job depends on inference.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.utils import AnalysisException

from linkstats.schemas import TABLE_SCHEMAS


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read one measurement table from a table folder."""
    return read_path(spark, table_path(tables_dir, name), name)


def read_path(spark: SparkSession, path: str, name: str) -> DataFrame:
    """Read a measurement table stored at ``path`` with the schema of table ``name``."""
    return spark.read.schema(TABLE_SCHEMAS[name]).parquet(path)


def path_exists(spark: SparkSession, path: str, name: str) -> bool:
    """True when a dataset exists at ``path`` (the read is lazy; no rows are scanned)."""
    try:
        read_path(spark, path, name)
        return True
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return False
