"""Merges and table maintenance as pure functions from old tables to new ones.

Parquet tables have no MERGE or DELETE, so each operation returns the next version of a table and a store
commits it (see :mod:`tokenfleet.sources.store`).  Per-key choices use ``min_by``/``max_by`` aggregates,
which combine partially before the shuffle, so a key holding a large share of the rows is reduced map-side
instead of being sorted inside one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions.time import DEFAULT_NOW, ts_literal
from ..schemas import ESSENTIAL_ERROR, ESSENTIAL_STATUS, PROCESSED_SOURCES, RECORD_KEY

# Columns an update by a strictly newer source row replaces; the rest of a record stays.
NEWER_UPDATES = ("did", "updated_at", "token_status", "parent_token_id", "token_value", "ipfs_data", "ipfs_fetched",
                 "ipfs_error", "db_last_modified", "validation_errors")


SCOPE = ("source_ip", "node_name")


def merge_newer(target: DataFrame, source: DataFrame, key=RECORD_KEY, order: str = "id",
                updates=NEWER_UPDATES, null_is_oldest: bool = False) -> DataFrame:
    """Upsert ``source`` into ``target`` by ``key``, applying source rows in ``order``.

    New keys are inserted from their first source row.  A row (existing or just inserted) takes the update
    columns of the key's winner, the earliest source row with the greatest non-NULL ``updated_at``, only when
    the winner is strictly newer; ties keep the old row and a NULL on either side never updates, unless
    ``null_is_oldest`` lets a dated winner replace an undated row.  A NULL ``token_id`` never matches, so
    such source rows are always inserted.
    """
    scoped, scope = merge_newer_in_scope(target, source, key, order, updates, null_is_oldest)
    # Rows of nodes the source does not touch cannot match any of its keys and pass through unchanged.
    return scoped.unionByName(target.join(scope, list(SCOPE), "left_anti"))


def merge_newer_in_scope(target: DataFrame, source: DataFrame, key=RECORD_KEY, order: str = "id",
                         updates=NEWER_UPDATES, null_is_oldest: bool = False):
    """:func:`merge_newer` restricted to the nodes the source touches.

    Returns ``(rows, scope)``: the complete new content of every (machine, node) in ``scope``, the distinct
    nodes of ``source`` (one row per node).  Only those nodes' target rows are shuffled; a store can commit
    ``rows`` as a replacement of just those partitions.
    """
    cols = target.columns
    k0 = key[0]
    scope = source.select(*SCOPE).distinct()
    in_scope = target.join(scope, list(SCOPE), "left_semi")
    keyed = source.where(F.col(k0).isNotNull())
    dated = F.col("updated_at").isNotNull()
    per_key = keyed.groupBy(*key).agg(
        F.min_by(F.struct(*cols), F.col(order)).alias("__first"),
        F.max_by(F.when(dated, F.struct(*updates)), F.when(dated, F.struct(F.col("updated_at"), -F.col(order))))
        .alias("__win"))

    def apply(frame, base):
        newer = F.col("__win.updated_at") > base["updated_at"]
        if null_is_oldest:
            newer = newer | (base["updated_at"].isNull() & F.col("__win.updated_at").isNotNull())
        newer = F.coalesce(newer, F.lit(False))
        return frame.select(*[F.col(c) if c in key else
                              (F.when(newer, F.col(f"__win.{c}")).otherwise(base[c]) if c in updates else base[c]).alias(c)
                              for c in cols])

    # Existing rows take the winner through a left join, which AQE can split when one key has many target
    # rows; new keys come from an anti join against the target's distinct keys.  No full outer join, whose
    # skewed partitions AQE cannot split.
    in_scope_keyed = in_scope.where(F.col(k0).isNotNull())
    existing = in_scope_keyed.join(per_key.select(*key, "__win"), list(key), "left")
    updated = apply(existing, {c: F.col(c) for c in cols})
    new_keys = per_key.join(in_scope_keyed.select(*key).distinct(), list(key), "left_anti")
    inserted = apply(new_keys, {c: F.col(f"__first.{c}") for c in cols})
    rows = (updated.unionByName(inserted)
            .unionByName(in_scope.where(F.col(k0).isNull()))
            .unionByName(source.where(F.col(k0).isNull()).select(*cols)))
    return rows, scope


def merge_essential(target: DataFrame, source: DataFrame, now=DEFAULT_NOW,
                    key=RECORD_KEY) -> DataFrame:
    """Merge metadata-only source rows without losing fetched content.

    ``source`` has one row per key (the key's last row) with ``did``, ``db_path``, ``db_last_modified`` and
    ``id`` for rows it may insert.  A matching target row takes those three columns and ``synced_at = now``;
    unless it was fetched, its status becomes the metadata-only marker and a NULL error the capture marker.
    Unmatched keys are inserted as metadata-only rows.
    """
    now_col = ts_literal(now)
    cols = target.columns
    src = source.select(*key, *[F.col(c).alias(f"__s_{c}") for c in ("did", "db_path", "db_last_modified", "id")])
    keyed = target.where(F.col(key[0]).isNotNull())
    fetched = F.coalesce(F.col("ipfs_fetched"), F.lit(False))
    # Existing rows: a left join that AQE can split for a key with many rows.
    existing = keyed.join(src, list(key), "left")
    matched = F.col("__s_db_path").isNotNull()

    def existing_col(c):
        if c in ("did", "db_path", "db_last_modified"):
            return F.when(matched, F.col(f"__s_{c}")).otherwise(F.col(c))
        if c == "synced_at":
            return F.when(matched, now_col).otherwise(F.col(c))
        if c == "token_status":
            return F.when(matched & ~fetched, F.lit(ESSENTIAL_STATUS)).otherwise(F.col(c))
        if c == "ipfs_error":
            return F.when(matched & ~fetched, F.coalesce(F.col(c), F.lit(ESSENTIAL_ERROR))).otherwise(F.col(c))
        return F.col(c)

    def new_col(c):
        values = {"id": F.col("__s_id"), "did": F.col("__s_did"), "db_path": F.col("__s_db_path"),
                  "db_last_modified": F.col("__s_db_last_modified"), "synced_at": now_col,
                  "token_status": F.lit(ESSENTIAL_STATUS), "ipfs_error": F.lit(ESSENTIAL_ERROR),
                  "ipfs_fetched": F.lit(False)}
        return F.col(c) if c in key else values.get(c, F.lit(None))

    updated = existing.select(*[existing_col(c).cast(target.schema[c].dataType).alias(c) for c in cols])
    new_keys = src.join(keyed.select(*key).distinct(), list(key), "left_anti")
    inserted = new_keys.select(*[new_col(c).cast(target.schema[c].dataType).alias(c) for c in cols])
    return updated.unionByName(inserted).unionByName(target.where(F.col(key[0]).isNull()))


def upsert_info(info: DataFrame, parsed: DataFrame, now=DEFAULT_NOW) -> DataFrame:
    """Last payload wins per ``token_id``: set name, number and creator, refresh ``last_updated`` to ``now``,
    keep ``created_at`` (``now`` for a new id).  ``parsed`` has one row per id."""
    now_col = ts_literal(now)
    p = parsed.select("token_id", *[F.col(c).alias(f"__{c}") for c in ("token_name", "token_number", "creator_did")],
                      F.lit(True).alias("__p"))
    joined = info.withColumn("__i", F.lit(True)).join(p, "token_id", "full")
    has = F.coalesce(F.col("__p"), F.lit(False))
    return joined.select(
        "token_id",
        *[F.when(has, F.col(f"__{c}")).otherwise(F.col(c)).alias(c) for c in ("token_name", "token_number", "creator_did")],
        F.when(F.col("__i").isNull(), now_col).otherwise(F.col("created_at")).alias("created_at"),
        F.when(has, now_col).otherwise(F.col("last_updated")).alias("last_updated"))


def checkpoint_stats(records: DataFrame) -> DataFrame:
    """Per-file counts of loaded records: rows, fetched, not fetched and rows with validation errors."""
    fetched = F.coalesce(F.col("ipfs_fetched"), F.lit(False))
    return records.groupBy("db_path").agg(
        F.count(F.lit(1)).alias("record_count"),
        F.count_if(fetched).alias("ipfs_success_count"),
        F.count_if(~fetched).alias("ipfs_fail_count"),
        F.count_if(F.size(F.coalesce("validation_errors", F.array())) > 0).alias("validation_error_count"))


def upsert_checkpoints(checkpoints: DataFrame, files: DataFrame, records: DataFrame, now=DEFAULT_NOW,
                       durations: DataFrame | None = None, empty_files: bool = False) -> DataFrame:
    """Replace the checkpoint of every listed file that has loaded records with its current mtime, ``now``
    and counts taken from the records; other checkpoints stay.  With ``empty_files`` a listed file without records gets a
    checkpoint with counts of 0, so that it is not read again until it changes."""
    stats = checkpoint_stats(records)
    joined = (files.select("db_path", F.col("db_last_modified").alias("last_modified"))
              .join(stats, "db_path", "left" if empty_files else "inner"))
    fresh = (joined.fillna(0, [c for c in stats.columns if c != "db_path"])
             .select("db_path", "last_modified", ts_literal(now).alias("last_processed"), "record_count",
                     "ipfs_success_count", "ipfs_fail_count", "validation_error_count",
                     F.lit(None).cast("double").alias("processing_duration_seconds")))
    if durations is not None:
        fresh = fresh.drop("processing_duration_seconds").join(durations, "db_path", "left")
    kept = checkpoints.join(fresh.select("db_path"), "db_path", "left_anti")
    return kept.unionByName(fresh).select(*PROCESSED_SOURCES.fieldNames())


def sessions_from_events(events: DataFrame, last_errors: int = 10) -> DataFrame:
    """One session row per run from its emitted events (exact repeats count once)."""
    ev = events.dropDuplicates()
    start = F.col("kind") == "start"
    summary = ev.groupBy("session_id").agg(
        F.min("machine").alias("machine"),
        F.min(F.when(start, F.col("event_time"))).alias("start_time"),
        F.max(F.when(F.col("kind") == "run_done", F.col("event_time"))).alias("end_time"),
        F.min_by(F.when(start, F.col("total_databases")), F.when(start, F.col("event_time"))).alias("total_databases_found"),
        F.max("databases_completed").alias("total_databases_processed"),
        F.max("records_processed").alias("total_records_processed"),
        F.max("ipfs_success").alias("total_ipfs_success"),
        F.max("sql_errors").alias("total_sql_errors"),
        F.count_if(F.col("kind") == "error").alias("error_count"),
    ).withColumn("status", F.when(F.col("end_time").isNotNull(), F.lit("COMPLETED")).otherwise(F.lit("RUNNING")))
    # Newest errors per run: a rank filter that Spark turns into a per-partition group limit before the shuffle.
    w = Window.partitionBy("session_id").orderBy(F.col("event_time").desc(), F.col("message").desc_nulls_last(),
                                                 F.col("error_type").desc_nulls_last())
    recent = (ev.where(F.col("kind") == "error").withColumn("__rn", F.row_number().over(w))
              .where(F.col("__rn") <= last_errors)
              .groupBy("session_id")
              .agg(F.array_sort(F.collect_list(F.struct(F.col("event_time").alias("timestamp"),
                                                         F.col("message").alias("message"),
                                                         F.col("error_type").alias("type"))))
                   .alias("__errs")))
    errs = F.transform(F.coalesce(F.col("__errs"), F.array()),
                       lambda e: F.struct(e["timestamp"].alias("timestamp"), e["type"].alias("type"),
                                          e["message"].alias("message")))
    return (summary.join(recent, "session_id", "left")
            .select("session_id", "machine", "start_time", "end_time", "status", "total_databases_found",
                    "total_databases_processed", "total_records_processed", "total_ipfs_success", "total_sql_errors",
                    "error_count", errs.alias("last_errors")))


def close_stale_sessions(sessions: DataFrame, events: DataFrame) -> DataFrame:
    """``sessions`` with every run that stopped without closing its row closed from the events it left.

    A ``RUNNING`` session ends as ``COMPLETED`` if it emitted ``run_done``, and as ``INTERRUPTED`` if its machine has started a later run,
    since a machine runs one sync at a time.  Its end time, larger counters and last ten errors come from the events."""
    counters = {"total_databases_processed": "databases", "total_records_processed": "records", "total_ipfs_success": "fetched",
                "total_sql_errors": "failed"}
    built = sessions_from_events(events)
    told = (built.select("session_id", F.col("end_time").alias("__done"), F.to_json("last_errors").alias("__errors"),
                         *[F.col(c).alias(f"__{n}") for c, n in counters.items()])
            .join(events.groupBy("session_id").agg(F.max("event_time").alias("__last")), "session_id"))
    latest = sessions.groupBy("source_ip").agg(F.max("start_time").alias("__latest"))
    joined = sessions.join(told, "session_id", "left").join(latest, "source_ip", "left")
    closed = F.when(F.col("status") == "RUNNING", F.when(F.col("__done").isNotNull(), "COMPLETED")
                    .when(F.col("__latest") > F.col("start_time"), "INTERRUPTED"))
    new = {"end_time": F.coalesce("__done", "__last", "end_time"), "status": F.col("__closed"),
           "error_summary": F.coalesce("__errors", "error_summary"), **{c: F.greatest(c, f"__{n}") for c, n in counters.items()}}
    joined = joined.withColumn("__closed", closed)
    return joined.select(*[F.when(F.col("__closed").isNotNull(), new[c]).otherwise(F.col(c)).alias(c) if c in new else F.col(c)
                           for c in sessions.columns])


def dedup_latest(records: DataFrame, key=RECORD_KEY) -> DataFrame:
    """Keep one row per key: the latest ``synced_at`` (NULL oldest), ties to the highest ``id``.  NULL
    ``token_id`` rows group together per machine and node."""
    cols = records.columns
    return (records.groupBy(*key)
            .agg(F.max_by(F.struct(*cols), F.struct(F.col("synced_at"), F.col("id"))).alias("__r"))
            .select("__r.*"))


def lock_failures(records: DataFrame, pattern: str = "repo.lock") -> DataFrame:
    """Records whose fetch error mentions ``pattern`` (case-insensitive)."""
    return records.where(F.coalesce(F.lower(F.col("ipfs_error")).contains(pattern.lower()), F.lit(False)))


def purge_for_retry(records: DataFrame, pattern: str = "repo.lock") -> DataFrame:
    """Records without such an error; NULL errors stay."""
    return records.where(~F.coalesce(F.lower(F.col("ipfs_error")).contains(pattern.lower()), F.lit(False)))


def purge_sessions(sessions: DataFrame, statuses=("INTERRUPTED", "FAILED")) -> DataFrame:
    """Sessions whose status is not exactly one of ``statuses``; NULL status stays."""
    return sessions.where(~F.coalesce(F.col("status").isin(*statuses), F.lit(False)))


def drop_checkpoints(checkpoints: DataFrame, paths: DataFrame) -> DataFrame:
    """Checkpoints without the files listed in ``paths`` (column ``db_path``)."""
    return checkpoints.join(paths.select("db_path").distinct(), "db_path", "left_anti")


RECORD_DEDUP_SQL = """
SELECT * EXCLUDE (rn) FROM (
  SELECT *, row_number() OVER (PARTITION BY token_id, source_ip, node_name
                               ORDER BY synced_at DESC NULLS LAST, id DESC) AS rn FROM token_records) WHERE rn = 1
"""

FAILED_SESSION_PURGE_SQL = """
SELECT * FROM sync_sessions WHERE status IS NULL OR status NOT IN ('INTERRUPTED', 'FAILED')
"""

LOCK_CLEANUP_SQL = """
SELECT * FROM token_records WHERE ipfs_error IS NULL OR NOT contains(lower(ipfs_error), 'repo.lock')
"""

CHECKPOINT_UPSERT_SQL = """
WITH s AS (SELECT db_path, count(*) AS record_count, count(*) FILTER (WHERE ipfs_fetched) AS ipfs_success_count,
                  count(*) FILTER (WHERE NOT coalesce(ipfs_fetched, false)) AS ipfs_fail_count,
                  count(*) FILTER (WHERE len(validation_errors) > 0) AS validation_error_count
           FROM token_records GROUP BY db_path),
f AS (SELECT n.path AS db_path, n.modification_time AS last_modified, TIMESTAMP '2024-06-01 00:00:00' AS last_processed,
             s.record_count, s.ipfs_success_count, s.ipfs_fail_count, s.validation_error_count,
             CAST(NULL AS DOUBLE) AS processing_duration_seconds
      FROM node_sources n JOIN s ON s.db_path = n.path)
SELECT * FROM processed_sources WHERE db_path NOT IN (SELECT db_path FROM f)
UNION ALL SELECT * FROM f
"""


SESSION_RECORD_SQL = """
WITH ev AS (SELECT DISTINCT * FROM run_events),
errs AS (SELECT session_id, list(struct_pack(timestamp := event_time, type := error_type, message := message)
                                 ORDER BY event_time, message NULLS FIRST, error_type NULLS FIRST) AS last_errors
         FROM (SELECT * FROM ev WHERE kind = 'error'
               QUALIFY row_number() OVER (PARTITION BY session_id ORDER BY event_time DESC, message DESC NULLS LAST,
                                          error_type DESC NULLS LAST) <= 10)
         GROUP BY session_id)
SELECT e.session_id, min(machine) AS machine,
       min(event_time) FILTER (WHERE kind = 'start') AS start_time,
       max(event_time) FILTER (WHERE kind = 'run_done') AS end_time,
       CASE WHEN count(*) FILTER (WHERE kind = 'run_done') > 0 THEN 'COMPLETED' ELSE 'RUNNING' END AS status,
       arg_min(total_databases, event_time) FILTER (WHERE kind = 'start') AS total_databases_found,
       max(databases_completed) AS total_databases_processed, max(records_processed) AS total_records_processed,
       max(ipfs_success) AS total_ipfs_success, max(sql_errors) AS total_sql_errors,
       count(*) FILTER (WHERE kind = 'error') AS error_count, coalesce(any_value(x.last_errors), []) AS last_errors
FROM ev e LEFT JOIN errs x USING (session_id)
GROUP BY e.session_id
"""


CLOSE_STALE_SESSIONS_SQL = """
WITH e AS (SELECT session_id, max(event_time) FILTER (WHERE kind = 'run_done') AS done, max(event_time) AS last,
                  max(databases_completed) AS d, max(records_processed) AS r, max(ipfs_success) AS f, max(sql_errors) AS q
           FROM run_events GROUP BY session_id),
s AS (SELECT s.*, e.* EXCLUDE (session_id), CASE WHEN status = 'RUNNING' THEN CASE WHEN done IS NOT NULL THEN 'COMPLETED'
             WHEN max(start_time) OVER (PARTITION BY source_ip) > start_time THEN 'INTERRUPTED' END END AS closed
      FROM sync_sessions s LEFT JOIN e USING (session_id))
SELECT session_id, start_time, CASE WHEN closed IS NULL THEN end_time ELSE coalesce(done, last, end_time) END AS end_time, source_ip,
       total_databases_found,
       CASE WHEN closed IS NULL THEN total_databases_processed ELSE greatest(total_databases_processed, d) END AS total_databases_processed,
       CASE WHEN closed IS NULL THEN total_records_processed ELSE greatest(total_records_processed, r) END AS total_records_processed,
       CASE WHEN closed IS NULL THEN total_ipfs_success ELSE greatest(total_ipfs_success, f) END AS total_ipfs_success,
       total_ipfs_failures, total_sql_inserts,
       CASE WHEN closed IS NULL THEN total_sql_errors ELSE greatest(total_sql_errors, q) END AS total_sql_errors,
       total_validation_errors, coalesce(closed, status) AS status
FROM s
"""


def upsert_by_key(target: DataFrame, rows: DataFrame, key) -> DataFrame:
    """Replace target rows whose key occurs in ``rows`` and add the new keys."""
    return target.join(rows.select(*key).distinct(), list(key), "left_anti").unionByName(rows.select(*target.columns))
