"""Finding node database files and reading raw log files on shared storage."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.paths import node_name
from ..operators.windows import rank_within


def list_files(spark: SparkSession, root: str, glob: str = "*", source_ip: str | None = None) -> DataFrame:
    """Every file under ``root`` (recursively) whose name matches ``glob``, as a file listing: ``path``,
    ``modification_time`` (UTC), ``length`` and ``source_ip``.  Only file metadata is read; the binary
    content column is never selected, so Spark does not load the files."""
    listing = (spark.read.format("binaryFile").option("recursiveFileLookup", "true").option("pathGlobFilter", glob)
               .load(root))
    return listing.select(
        F.regexp_replace("path", "^file:", "").alias("path"),
        F.col("modificationTime").cast("timestamp_ntz").alias("modification_time"),
        F.col("length"),
        F.lit(source_ip).cast("string").alias("source_ip"))


def discover_sources(spark: SparkSession, root: str, file_name: str = "tokens.db",
                     source_ip: str | None = None) -> DataFrame:
    """Node database files under ``root`` with their node name (the grandparent folder)."""
    files = list_files(spark, root, file_name, source_ip)
    return files.select(F.col("path").alias("db_path"), F.col("modification_time").alias("db_last_modified"),
                        "source_ip", node_name(F.col("path")).alias("node_name"))


def read_log_files(spark: SparkSession, root: str, glob: str = "*.log") -> DataFrame:
    """Lines of the log files under ``root`` as ``file_path``, 1-based ``line_no`` and ``line``.

    Text files carry no row index, so order is taken at the scan: the split's start offset within its file,
    then the row's position within its task.  Each split is numbered on its own and moved by the lines of earlier ones.
    """
    raw = (spark.read.option("recursiveFileLookup", "true").option("pathGlobFilter", glob).text(root)
           .select(F.regexp_replace(F.col("_metadata.file_path"), "^file:", "").alias("file_path"),
                   F.col("_metadata.file_block_start").alias("__start"),
                   F.monotonically_increasing_id().alias("__pos"), F.col("value").alias("line")))
    return rank_within(raw, ["file_path"], [F.col("__pos")], F.col("__start"), "line_no").select("file_path", "line_no", "line")
