"""Writing reports out: CSV with a header, JSON lines and plain text."""

from __future__ import annotations

from pyspark.sql import DataFrame


def export_csv(df: DataFrame, path: str, single_file: bool = True) -> bool:
    """Write ``df`` as CSV with a header; writes nothing and returns False when ``df`` has no rows.

    Reports are small (one row per hour or per group), so they are written as one file by default.
    """
    if df.isEmpty():
        return False
    out = df.coalesce(1) if single_file else df
    out.write.mode("errorifexists").option("header", True).csv(path)
    return True


def export_json(df: DataFrame, path: str, single_file: bool = True) -> None:
    """Write ``df`` as JSON lines, one object per row."""
    (df.coalesce(1) if single_file else df).write.mode("errorifexists").json(path)


def export_text(spark, lines, path: str) -> None:
    """Write a short text report, one line per entry."""
    spark.createDataFrame([(line,) for line in lines], "value string").coalesce(1).write.mode("errorifexists").text(path)


def write_jdbc(df: DataFrame, url: str, table: str, properties: dict, batch_size: int = 1000,
               connections: int = 3) -> None:
    """Append ``df`` to a database table in batches of ``batch_size`` rows over at most ``connections``
    connections.  Rows that break the table's limits should be kept apart first (see
    :func:`tokenfleet.plans.maintenance.append_with_quarantine`), so one bad row does not fail a batch."""
    (df.coalesce(connections).write.mode("append").option("batchsize", batch_size)
     .jdbc(url, table, properties=properties))
