"""Cross-table audits: checkpoints against held rows, sessions against their events, stored token info
against fetched payloads, and failed fetches that still need a retry."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions.text import parse_payload_columns
from ..functions.time import epoch_seconds_floor, minus_hours, seconds_between, ts_literal
from .enrich import STORE_KEY, final_attempts


def checkpoint_coverage(checkpoints: DataFrame, records: DataFrame) -> DataFrame:
    """Each checkpoint's stored record count against the rows held for its file."""
    held = records.groupBy("db_path").agg(F.count(F.lit(1)).alias("held"))
    return (checkpoints.select("db_path", F.col("record_count").alias("checkpoint_count"))
            .join(held, "db_path", "left")
            .select("db_path", "checkpoint_count", F.coalesce("held", F.lit(0)).alias("held_rows"))
            .withColumn("difference", F.col("held_rows") - F.col("checkpoint_count")))


def session_reconciliation(sessions: DataFrame, events: DataFrame) -> DataFrame:
    """Sessions whose stored record count or closing state disagrees with the events the run emitted."""
    per_run = events.groupBy("session_id").agg(
        F.max("records_processed").alias("event_records"),
        F.max(F.col("kind") == "run_done").alias("__done"))
    joined = sessions.select("session_id", "status", F.col("total_records_processed").alias("reported_records")) \
        .join(per_run, "session_id", "left")
    done = F.coalesce(F.col("__done"), F.lit(False))
    return joined.select(
        "session_id", "status", "reported_records", "event_records",
        (F.col("reported_records") == F.col("event_records")).alias("records_match"),
        done.alias("has_run_done"),
        (done == F.coalesce(F.col("status") == "COMPLETED", F.lit(False))).alias("state_match"))


def refetch_backlog(records: DataFrame, objects: DataFrame) -> DataFrame:
    """Store keys of records that failed for a transient or unknown reason and whose final fetch attempt
    has not since succeeded, with the number of such records."""
    err = F.col("ipfs_error")
    reason = (F.when(err.isNull(), F.lit("unknown"))
              .when(err == "IPFS timeout", F.lit("timeout"))
              .when(F.lower(err).contains("repo.lock"), F.lit("lock")))
    candidates = (records.where(~F.coalesce(F.col("ipfs_fetched"), F.lit(False))
                                & F.col("token_id").isNotNull() & F.col("ipfs_path").isNotNull())
                  .withColumn("reason", reason).where(F.col("reason").isNotNull()))
    recovered = final_attempts(objects).where(F.col("ok")).select(*STORE_KEY)
    return (candidates.join(recovered, list(STORE_KEY), "left_anti")
            .groupBy(*STORE_KEY, "reason").agg(F.count(F.lit(1)).alias("records")))


def info_drift(info: DataFrame, records: DataFrame) -> DataFrame:
    """Token info rows that disagree with a parsed payload fetched into the records table."""
    fetched = records.where(F.col("ipfs_fetched")).select("token_id", "ipfs_data")
    payloads = (parse_payload_columns(fetched, "ipfs_data", prefix="p_").where(F.col("p_accepted"))
                .select("token_id", F.col("p_token_name").alias("name"), F.col("p_token_number").alias("number"),
                        F.col("p_creator_did").alias("creator"))
                .distinct())
    joined = info.select("token_id", "token_name", "token_number", "creator_did").join(payloads, "token_id", "inner")
    differs = ~(F.col("name").eqNullSafe(F.col("token_name")) & F.col("number").eqNullSafe(F.col("token_number"))
                & F.col("creator").eqNullSafe(F.col("creator_did")))
    return (joined.where(differs)
            .groupBy("token_id", "token_name", "token_number", "creator_did")
            .agg(F.count(F.lit(1)).alias("differing")))


CHECKPOINT_COVERAGE_SQL = """
SELECT p.db_path, p.record_count AS checkpoint_count, coalesce(h.n, 0) AS held_rows,
       coalesce(h.n, 0) - p.record_count AS difference
FROM processed_sources p LEFT JOIN (SELECT db_path, count(*) AS n FROM token_records GROUP BY db_path) h USING (db_path)
"""

SESSION_RECONCILIATION_SQL = """
WITH e AS (SELECT session_id, max(records_processed) AS event_records, bool_or(kind = 'run_done') AS done
           FROM run_events GROUP BY session_id)
SELECT s.session_id, s.status, s.total_records_processed AS reported_records, e.event_records,
       s.total_records_processed = e.event_records AS records_match,
       coalesce(e.done, false) AS has_run_done,
       coalesce(e.done, false) = coalesce(s.status = 'COMPLETED', false) AS state_match
FROM sync_sessions s LEFT JOIN e USING (session_id)
"""

REFETCH_BACKLOG_SQL = """
WITH f AS (SELECT source_ip, ipfs_path, token_id, arg_max(ok, attempt) AS ok FROM store_objects
           GROUP BY ALL),
c AS (SELECT source_ip, ipfs_path, token_id,
             CASE WHEN ipfs_error IS NULL THEN 'unknown' WHEN ipfs_error = 'IPFS timeout' THEN 'timeout'
                  WHEN contains(lower(ipfs_error), 'repo.lock') THEN 'lock' END AS reason
      FROM token_records WHERE NOT coalesce(ipfs_fetched, false) AND token_id IS NOT NULL AND ipfs_path IS NOT NULL)
SELECT c.source_ip, c.ipfs_path, c.token_id, reason, count(*) AS records FROM c
WHERE reason IS NOT NULL AND NOT EXISTS (
  SELECT 1 FROM f WHERE f.ok AND f.source_ip = c.source_ip AND f.ipfs_path = c.ipfs_path AND f.token_id = c.token_id)
GROUP BY ALL
"""

INFO_DRIFT_SQL = r"""
WITH p AS (SELECT token_id, regexp_replace(ipfs_data, '^[\pZ\t\n\x0b\x0c\r\x1c-\x1f\x85]+|[\pZ\t\n\x0b\x0c\r\x1c-\x1f\x85]+$', '', 'g') AS s
           FROM token_records WHERE ipfs_fetched),
q AS (SELECT token_id, CASE WHEN s = '' THEN [] ELSE regexp_split_to_array(s, '[\pZ\t\n\x0b\x0c\r\x1c-\x1f\x85]+') END AS f FROM p),
r AS (SELECT DISTINCT token_id, f[1] AS name, CAST(f[2] AS INTEGER) AS number, f[3] AS creator FROM q
      WHERE len(f) = 3 AND regexp_full_match(f[2], '[+-]?[0-9]+')
        AND TRY_CAST(f[2] AS DECIMAL(38,0)) BETWEEN -2147483648 AND 2147483647)
SELECT i.token_id, i.token_name, i.token_number, i.creator_did, count(*) AS differing
FROM token_info i JOIN r USING (token_id)
WHERE NOT (r.name IS NOT DISTINCT FROM i.token_name AND r.number IS NOT DISTINCT FROM i.token_number
           AND r.creator IS NOT DISTINCT FROM i.creator_did)
GROUP BY ALL
"""


def fetch_attempt_profile(objects: DataFrame) -> DataFrame:
    """Per content store: keys fetched at the first try, recovered after retries and still failing, and the
    mean number of attempts per key, to size the fetch retry policy."""
    finals = final_attempts(objects)
    return (finals.groupBy("source_ip", "ipfs_path")
            .agg(F.count(F.lit(1)).alias("keys"),
                 F.count_if(F.col("ok") & (F.col("attempt") == 1)).alias("first_try"),
                 F.count_if(F.col("ok") & (F.col("attempt") > 1)).alias("recovered"),
                 F.count_if(~F.col("ok")).alias("failing"),
                 F.avg("attempt").alias("mean_attempts")))


def stale_checkpoints(checkpoints: DataFrame, files: DataFrame, now, days: float = 7) -> DataFrame:
    """Checkpoints processed more than ``days`` before ``now`` whose file has changed since: the files a
    scheduled sync keeps missing.  Stored times may be cut to whole seconds, so only those count."""

    joined = checkpoints.join(files.select("db_path", F.col("db_last_modified").alias("modification_time")), "db_path")
    return (joined.where((F.col("last_processed") < minus_hours(now, days * 24))
                         & (epoch_seconds_floor(F.col("modification_time")) > epoch_seconds_floor(F.col("last_modified"))))
            .select("db_path", "last_modified", "modification_time", "last_processed",
                    (seconds_between(F.col("last_processed"), ts_literal(now)) / F.lit(86400.0)).alias("age_days")))


FETCH_ATTEMPT_PROFILE_SQL = """
WITH f AS (SELECT source_ip, ipfs_path, token_id, max(attempt) AS attempt, arg_max(ok, attempt) AS ok
           FROM store_objects GROUP BY ALL)
SELECT source_ip, ipfs_path, count(*) AS keys, count(*) FILTER (WHERE ok AND attempt = 1) AS first_try,
       count(*) FILTER (WHERE ok AND attempt > 1) AS recovered, count(*) FILTER (WHERE NOT ok) AS failing,
       avg(attempt) AS mean_attempts
FROM f GROUP BY ALL
"""

STALE_CHECKPOINTS_SQL = """
SELECT p.db_path, p.last_modified, s.modification_time, p.last_processed,
       (epoch_us(TIMESTAMP '2024-06-01 00:00:00') - epoch_us(p.last_processed)) / 1e6 / 86400.0 AS age_days
FROM processed_sources p JOIN node_sources s ON s.path = p.db_path
WHERE regexp_extract(s.path, '([^/]*)$', 1) = 'tokens.db'
  AND p.last_processed < TIMESTAMP '2024-06-01 00:00:00' - INTERVAL 7 DAY AND date_trunc('second', s.modification_time) > date_trunc('second', p.last_modified)
"""


def fetch_latency_by_store(objects: DataFrame) -> DataFrame:
    """Per content store: keys fetched, keys that needed more than one attempt, and the mean and largest time
    in seconds between a key's first and final attempt, to find slow or overloaded stores."""
    per_key = (objects.groupBy("source_ip", "ipfs_path", "token_id")
               .agg(F.min("fetched_at").alias("__first"), F.max_by("fetched_at", "attempt").alias("__final"),
                    F.max("attempt").alias("__attempts")))
    span = seconds_between(F.col("__first"), F.col("__final"))
    return (per_key.groupBy("source_ip", "ipfs_path")
            .agg(F.count(F.lit(1)).alias("keys"), F.count_if(F.col("__attempts") > 1).alias("retried_keys"),
                 F.avg(span).alias("mean_span_seconds"), F.max(span).alias("max_span_seconds")))


FETCH_LATENCY_BY_STORE_SQL = """
WITH k AS (SELECT source_ip, ipfs_path, token_id, min(fetched_at) AS first_at, arg_max(fetched_at, attempt) AS final_at,
                  max(attempt) AS attempts FROM store_objects GROUP BY ALL)
SELECT source_ip, ipfs_path, count(*) AS keys, count(*) FILTER (WHERE attempts > 1) AS retried_keys,
       avg((epoch_us(final_at) - epoch_us(first_at)) / 1e6) AS mean_span_seconds,
       max((epoch_us(final_at) - epoch_us(first_at)) / 1e6) AS max_span_seconds
FROM k GROUP BY ALL
"""


def store_outages(objects: DataFrame, min_tokens: int = 3) -> DataFrame:
    """Times when a content store was down: failed fetches of at least ``min_tokens`` tokens with no success between them.

    A series is known by the success that ends it.  That is looked for within the day first and then among the first successes of later days, so
    no task sorts all attempts of a busy store.  At equal times failures come before successes."""
    store = ["source_ip", "ipfs_path"]
    tries = objects.distinct().withColumn("day", F.date_trunc("day", "fetched_at"))
    success = F.when(F.col("ok"), F.col("fetched_at"))
    ahead = lambda window, first: window.rowsBetween(first, Window.unboundedFollowing)
    in_day = F.min(success).over(ahead(Window.partitionBy(*store, "day").orderBy("fetched_at", "ok"), 0))
    days = (tries.groupBy(*store, "day").agg(F.min(success).alias("first"))
            .withColumn("later", F.min("first").over(ahead(Window.partitionBy(*store).orderBy("day"), 1))).drop("first"))
    failed = tries.withColumn("in_day", in_day).where(~F.col("ok")).join(days, [*store, "day"]).withColumn("ended_at", F.coalesce("in_day", "later"))
    return (failed.groupBy(*store, "ended_at")
            .agg(F.min("fetched_at").alias("started_at"), F.count(F.lit(1)).alias("attempts"), F.count_distinct("token_id").alias("tokens"))
            .where(F.col("tokens") >= min_tokens).select(*store, "started_at", "ended_at", "attempts", "tokens"))


STORE_OUTAGES_SQL = """
WITH tries AS (SELECT DISTINCT * FROM store_objects),
numbered AS (SELECT *, count(*) FILTER (ok) OVER (PARTITION BY source_ip, ipfs_path ORDER BY fetched_at, ok ROWS UNBOUNDED PRECEDING) AS series,
                    min(CASE WHEN ok THEN fetched_at END) OVER (PARTITION BY source_ip, ipfs_path ORDER BY fetched_at, ok
                                                                ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING) AS ended_at FROM tries)
SELECT source_ip, ipfs_path, min(fetched_at) AS started_at, any_value(ended_at) AS ended_at, count(*) AS attempts, count(DISTINCT token_id) AS tokens
FROM numbered WHERE NOT ok GROUP BY source_ip, ipfs_path, series HAVING count(DISTINCT token_id) >= 3
"""
