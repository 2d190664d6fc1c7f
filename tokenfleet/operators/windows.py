"""Ordered, per-group computations: batch numbering, running progress and recent-error windows.

Row positions within a group come from :func:`rank_within`, which numbers rows inside (group, chunk) slices
and adds the slice offsets from a small count table, so a group that holds a large share of all rows is
numbered by many tasks instead of being sorted by one.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..functions.time import MICROS_PER_HOUR, epoch_micros
from .clean import limit_violations


def rank_within(df: DataFrame, keys, order, chunk: Column, out: str = "position") -> DataFrame:
    """Add ``out`` = 1-based position of each row within its ``keys`` group under ``order``.

    ``chunk`` must never decrease along ``order`` (for example ``id div 2^20`` for order ``id``).  Rows are
    numbered within (keys, chunk) by a window, each chunk's row count is summed over earlier chunks of the
    group on the count table (one row per chunk), and the two are added.
    """
    keys, order = list(keys), list(order)
    sliced = df.withColumn("__chunk", chunk)
    local = sliced.withColumn("__local", F.row_number().over(Window.partitionBy(*keys, "__chunk").orderBy(*order)))
    counts = sliced.groupBy(*keys, "__chunk").agg(F.count(F.lit(1)).alias("__n"))
    before = Window.partitionBy(*keys).orderBy("__chunk").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.withColumn("__off", F.coalesce(F.sum("__n").over(before), F.lit(0))).drop("__n")
    return (local.join(offsets, keys + ["__chunk"], "inner")
            .withColumn(out, (F.col("__off") + F.col("__local")).cast("bigint"))
            .drop("__chunk", "__local", "__off"))


ID_CHUNK = 1 << 20


def record_batches(records: DataFrame, size: int = 1000) -> DataFrame:
    """Records numbered per file in id order, with ``batch_no = (position - 1) div size`` and a flag for
    rows that break the target's limits."""
    ranked = rank_within(records, ["db_path"], [F.col("id")], F.floor(F.col("id") / F.lit(ID_CHUNK)))
    return (ranked.withColumn("batch_no", F.floor((F.col("position") - 1) / F.lit(size)).cast("bigint"))
            .withColumn("__bad", F.size(limit_violations()) > 0))


def batch_summary(records: DataFrame, size: int = 1000) -> DataFrame:
    """Per (file, batch): rows, fetch successes and failures, success rate and whether it can be written."""
    fetched = F.coalesce(F.col("ipfs_fetched"), F.lit(False))
    return (record_batches(records, size).groupBy("db_path", "batch_no")
            .agg(F.count(F.lit(1)).alias("rows"), F.count_if(fetched).alias("success"),
                 F.max("__bad").alias("write_error"))
            .select("db_path", "batch_no", "rows", "success", (F.col("rows") - F.col("success")).alias("failed"),
                    F.round(F.lit(100.0) * F.col("success") / F.col("rows"), 2).alias("success_rate"), "write_error"))


def source_summary(records: DataFrame, files: DataFrame, size: int = 1000, threshold: float = 0.8) -> DataFrame:
    """Per listed database file: batches, clean batches, records and fetched rows of clean batches, and
    success when at least ``threshold`` of its batches were clean (a file without records succeeds)."""
    fetched = F.coalesce(F.col("ipfs_fetched"), F.lit(False))
    per_batch = (record_batches(records, size).groupBy("db_path", "batch_no")
                 .agg(F.count(F.lit(1)).alias("rows"), F.count_if(fetched).alias("fetched"),
                      F.max("__bad").alias("bad")))
    clean = ~F.col("bad")
    per_file = per_batch.groupBy("db_path").agg(
        F.count(F.lit(1)).alias("batches"), F.count_if(clean).alias("clean_batches"),
        F.sum(F.when(clean, F.col("rows")).otherwise(0)).alias("records"),
        F.sum(F.when(clean, F.col("fetched")).otherwise(0)).alias("fetched"))
    out = files.select("db_path").distinct().join(per_file, "db_path", "left")
    zero = lambda c: F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c)
    return (out.select("db_path", zero("batches"), zero("clean_batches"), zero("records"), zero("fetched"))
            .withColumn("succeeded", F.col("clean_batches") >= F.lit(threshold) * F.col("batches")))


def progress_eta(events: DataFrame) -> DataFrame:
    """Per progress event of a run: running count, average rate so far and estimated seconds remaining."""
    progress = events.where(F.col("kind") == "progress").dropDuplicates()
    ranked = rank_within(progress, ["session_id"], [F.col("event_time"), F.col("received_at")],
                         F.floor(epoch_micros(F.col("event_time")) / F.lit(MICROS_PER_HOUR)), out="seq")
    pct, elapsed, recs = F.col("progress_percentage"), F.col("elapsed_time"), F.col("records_processed")
    return ranked.select(
        "session_id", "event_time", "seq", "progress_percentage", "records_processed",
        F.when((elapsed != 0) & recs.isNotNull(), recs / elapsed).alias("avg_rate"),
        F.when(pct != 0, elapsed * (F.lit(100.0) - pct) / pct).alias("eta_seconds"))


def recent_error_breakdown(events: DataFrame, first: int = 1000, last: int = 10) -> DataFrame:
    """Per run: of its first ``first`` errors, the last ``last``, counted by error type.

    The rank filter becomes a per-partition group limit before the shuffle, so at most ``first`` rows per run
    reach the final window.
    """
    errors = events.where(F.col("kind") == "error").dropDuplicates()
    w = Window.partitionBy("session_id").orderBy(F.col("event_time").asc_nulls_first(),
                                                 F.col("message").asc_nulls_first(),
                                                 F.col("error_type").asc_nulls_first())
    head = errors.withColumn("__rn", F.row_number().over(w)).where(F.col("__rn") <= first)
    sized = head.withColumn("__n", F.count(F.lit(1)).over(Window.partitionBy("session_id")))
    tail = sized.where(F.col("__rn") > F.col("__n") - last)
    return tail.groupBy("session_id", "error_type").agg(F.count(F.lit(1)).alias("count"))


_LIMITS_SQL = ("source_ip IS NULL OR length(source_ip) > 45 OR node_name IS NULL OR length(node_name) > 255 OR "
               "length(did) > 1000 OR length(token_id) > 500 OR length(token_status) > 50 OR "
               "length(parent_token_id) > 500 OR length(ipfs_error) > 1000 OR db_path IS NULL OR length(db_path) > 500 "
               "OR length(ipfs_path) > 500 OR db_last_modified IS NULL")

BATCH_SUMMARY_SQL = f"""
WITH b AS (SELECT *, (row_number() OVER (PARTITION BY db_path ORDER BY id) - 1) // 1000 AS batch_no,
                  coalesce({_LIMITS_SQL}, false) AS bad FROM token_records)
SELECT db_path, batch_no, count(*) AS rows, count(*) FILTER (WHERE ipfs_fetched) AS success,
       count(*) - count(*) FILTER (WHERE ipfs_fetched) AS failed,
       round(100.0 * count(*) FILTER (WHERE ipfs_fetched) / count(*), 2) AS success_rate, bool_or(bad) AS write_error
FROM b GROUP BY 1, 2
"""

SOURCE_SUMMARY_SQL = f"""
WITH b AS (SELECT *, (row_number() OVER (PARTITION BY db_path ORDER BY id) - 1) // 1000 AS batch_no,
                  coalesce({_LIMITS_SQL}, false) AS bad FROM token_records),
pb AS (SELECT db_path, batch_no, count(*) AS rows, count(*) FILTER (WHERE ipfs_fetched) AS fetched, bool_or(bad) AS bad
       FROM b GROUP BY 1, 2),
pf AS (SELECT db_path, count(*) AS batches, count(*) FILTER (WHERE NOT bad) AS clean_batches,
              sum(CASE WHEN NOT bad THEN rows ELSE 0 END) AS records, sum(CASE WHEN NOT bad THEN fetched ELSE 0 END) AS fetched
       FROM pb GROUP BY 1),
f AS (SELECT DISTINCT path AS db_path FROM node_sources WHERE regexp_extract(path, '([^/]*)$', 1) = 'tokens.db')
SELECT f.db_path, coalesce(batches, 0) AS batches, coalesce(clean_batches, 0) AS clean_batches,
       CAST(coalesce(records, 0) AS BIGINT) AS records, CAST(coalesce(fetched, 0) AS BIGINT) AS fetched,
       coalesce(clean_batches, 0) >= 0.8 * coalesce(batches, 0) AS succeeded
FROM f LEFT JOIN pf USING (db_path)
"""

PROGRESS_ETA_SQL = """
SELECT session_id, event_time, row_number() OVER (PARTITION BY session_id ORDER BY event_time, received_at) AS seq,
       progress_percentage, records_processed,
       CASE WHEN elapsed_time <> 0 AND records_processed IS NOT NULL THEN records_processed / elapsed_time END AS avg_rate,
       CASE WHEN progress_percentage <> 0 THEN elapsed_time * (100 - progress_percentage) / progress_percentage END
           AS eta_seconds
FROM (SELECT DISTINCT * FROM run_events WHERE kind = 'progress')
"""

RECENT_ERROR_BREAKDOWN_SQL = """
WITH e AS (SELECT *, row_number() OVER (PARTITION BY session_id ORDER BY event_time NULLS FIRST, message NULLS FIRST,
                                        error_type NULLS FIRST) AS rn
           FROM (SELECT DISTINCT * FROM run_events WHERE kind = 'error')),
h AS (SELECT *, count(*) OVER (PARTITION BY session_id) AS n FROM e WHERE rn <= 1000)
SELECT session_id, error_type, count(*) AS count FROM h WHERE rn > n - 10 GROUP BY 1, 2
"""
