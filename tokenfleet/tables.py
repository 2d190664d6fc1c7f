"""Reading the input tables of a data folder."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read table ``name`` stored as ``<data_dir>/<name>.parquet``."""
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def work_dir(spark: SparkSession) -> str:
    """The shared folder the cluster names in ``spark.checkpoint.dir``.

    A session without that setting is a local one: it gets a new temporary folder, which then serves the whole session."""
    value = spark.conf.get("spark.checkpoint.dir", None)
    if not value:
        try:
            value = spark.sparkContext.getCheckpointDir()
        except Exception:
            # Sessions without a local SparkContext (Spark Connect) only expose the configuration.
            value = None
    if not value:
        value = tempfile.mkdtemp(prefix="tokenfleet-")
        spark.sparkContext.setCheckpointDir(value)
        value = spark.sparkContext.getCheckpointDir()
    return value


def stored_once(df: DataFrame) -> DataFrame:
    """Compute ``df`` once and return it read from the shared checkpoint folder, so that later steps never repeat the work behind it."""
    context = df.sparkSession.sparkContext
    if context.getCheckpointDir() is None:
        context.setCheckpointDir(work_dir(df.sparkSession))
    return df.checkpoint()


def rewritten(df: DataFrame) -> DataFrame:
    """Write ``df`` as a new Parquet table in the shared folder and return it read from there.

    Unlike :func:`stored_once` this tells Spark how large the rows are.  Rows that Python functions make count as no larger than their input, so
    a join might send a whole table of them to every machine."""
    spark = df.sparkSession
    path = f"{work_dir(spark).rstrip('/')}/table-{uuid.uuid4().hex}"
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)
