"""Store maintenance runs: repair (dedup, checkpoint reset, session purge), lock cleanup and reset."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..operators import clean, merge, reports
from ..schemas import RECORD_KEY
from ..sources.store import TableStore
from ..tables import read_table
from .sync import reset_tables


def repair_counts(records: DataFrame, checkpoints: DataFrame, sessions: DataFrame) -> DataFrame:
    """Rows before and after the three repairs, computed without writing anything."""
    # Dedup keeps exactly one row per key, so its row count is the number of distinct keys: three columns
    # are shuffled instead of whole rows.
    after = {"token_records": records.select(*RECORD_KEY).distinct(), "processed_sources": checkpoints.limit(0),
             "sync_sessions": merge.purge_sessions(sessions)}
    before = {"token_records": records, "processed_sources": checkpoints, "sync_sessions": sessions}
    parts = [before[n].agg(F.count(F.lit(1)).alias("rows_before"))
             .crossJoin(after[n].agg(F.count(F.lit(1)).alias("rows_after")))
             .select(F.lit(n).alias("table_name"), "rows_before", "rows_after") for n in before]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def run_repair(store: TableStore) -> dict:
    """Dedup records by key, empty checkpoints and drop failed or interrupted sessions, committing each.

    Returns the row counts per table and the duplicate summaries before and after (collected rows), and the
    per-node inventory after the repair as a DataFrame over the committed records.
    """
    records = store.read("token_records")
    before_summary = reports.duplicate_summary(records).collect()
    counts = repair_counts(records, store.read("processed_sources"), store.read("sync_sessions")).collect()
    _dedup_commit(store, records)
    store.empty("processed_sources")
    store.commit("sync_sessions", merge.purge_sessions(store.read("sync_sessions")))
    repaired = store.read("token_records")
    return {"counts": counts, "duplicates_before": before_summary,
            "duplicates_after": reports.duplicate_summary(repaired).collect(),
            "inventory_after": reports.node_inventory(repaired)}


def run_lock_cleanup(store: TableStore, pattern: str = "repo.lock") -> int:
    """Remove records whose fetch failed on a store lock and the checkpoints of their files, so the next sync
    fetches them again.  Returns the number of records removed, counted before removal."""
    records = store.read("token_records")
    locked = merge.lock_failures(records, pattern)
    to_remove = locked.count()
    if to_remove:
        paths = locked.select("db_path").distinct()
        # Rewrite only the nodes that lose rows.
        scope = locked.select(*merge.SCOPE).distinct()
        in_scope = records.join(scope, list(merge.SCOPE), "left_semi")
        # Checkpoints go first: if the run stops between the two, the rows are still there and a rerun finds them.
        store.commit("processed_sources", merge.drop_checkpoints(store.read("processed_sources"), paths))
        store.commit_partitions("token_records", merge.purge_for_retry(in_scope, pattern), scope, merge.SCOPE)
    return to_remove


def run_reset(store: TableStore, which: str = "records") -> DataFrame:
    return reset_tables(store, which)


def reset_report(tables: dict, which: str = "records") -> DataFrame:
    """Rows each table would lose under ``which``, without writing."""
    names = {"records": ("token_records", "processed_sources"), "checkpoints": ("processed_sources",),
             "all": ("token_records", "processed_sources", "sync_sessions")}[which]
    parts = [tables[n].agg(F.count(F.lit(1)).alias("rows_removed")).select(F.lit(n).alias("table_name"), "rows_removed")
             for n in names]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def _dedup_commit(store: TableStore, records: DataFrame) -> None:
    """Commit ``records`` deduplicated by key, rewriting only the nodes that hold duplicates.  Finding them
    shuffles the three key columns only; the full rows of other nodes are neither shuffled nor rewritten."""
    dup_nodes = (records.groupBy(*RECORD_KEY).count().where(F.col("count") > 1)
                 .select(*merge.SCOPE).distinct())
    in_scope = records.join(dup_nodes, list(merge.SCOPE), "left_semi")
    store.commit_partitions("token_records", merge.dedup_latest(in_scope), dup_nodes, merge.SCOPE)


def run_dedup(store: TableStore) -> int:
    """Keep the latest row of each record key; returns the number of rows removed."""
    records = store.read("token_records")
    before = records.count()
    _dedup_commit(store, records)
    return before - store.read("token_records").count()


def run_purge_sessions(store: TableStore) -> int:
    """Drop interrupted and failed sessions, all columns kept; returns the rows removed."""
    sessions = store.read("sync_sessions")
    before = sessions.count()
    store.commit("sync_sessions", merge.purge_sessions(sessions))
    return before - store.read("sync_sessions").count()


def append_with_quarantine(store: TableStore, batch: DataFrame, target: str = "token_records",
                           quarantine: str = "quarantine") -> int:
    """Append rows that meet the target's limits to ``target`` and the others, with their violations, to
    ``quarantine``; returns the quarantined count.  A bad row never costs the rest of its batch."""
    tagged = clean.quarantine_split(batch)
    good = tagged.where(~F.col("quarantined")).drop("violations", "quarantined")
    bad = tagged.where(F.col("quarantined")).drop("quarantined")
    count = bad.count()
    store.append(target, good.select(*store.read(target).columns))
    if count:
        store.append(quarantine, bad)
    return count


def record_sessions(store: TableStore, events: DataFrame) -> DataFrame:
    """Upsert one session row per run built from its events into ``sync_sessions``; what the events do not tell keeps its stored value."""
    built = merge.sessions_from_events(events)
    rows = built.select(
        "session_id", "start_time", "end_time", F.col("machine").alias("source_ip"), "total_databases_found",
        "total_databases_processed", "total_records_processed", "total_ipfs_success",
        F.lit(None).cast("bigint").alias("total_ipfs_failures"), F.lit(None).cast("bigint").alias("total_sql_inserts"),
        "total_sql_errors", F.lit(None).cast("bigint").alias("total_validation_errors"), "status",
        F.to_json("last_errors").alias("error_summary"))
    stored = store.read("sync_sessions")
    held = stored.dropDuplicates(["session_id"]).select("session_id", F.struct(*[c for c in stored.columns if c != "session_id"]).alias("__held"))
    rows = rows.join(held, "session_id", "left").select(
        "session_id", *[F.coalesce(F.col(c), F.col("__held")[c]).alias(c) for c in rows.columns if c != "session_id"])
    store.commit("sync_sessions", merge.upsert_by_key(stored, rows, ["session_id"]))
    return store.read("sync_sessions")


BACKUP_TABLES = ("token_records", "token_info", "processed_sources", "sync_sessions")


def write_backup(store: TableStore, folder: str) -> dict[str, int]:
    """Write the central tables as plain Parquet tables into the new ``folder``; returns the rows of each."""
    for name in BACKUP_TABLES:
        store.read(name).write.mode("errorifexists").parquet(f"{folder.rstrip('/')}/{name}.parquet")
    return {name: read_table(store.spark, folder, name).count() for name in BACKUP_TABLES}


def restore_backup(store: TableStore, folder: str) -> dict[str, int]:
    """Make the tables of a backup the current ones, in place of whatever the store holds; returns the rows of each afterwards."""
    backup = {name: read_table(store.spark, folder, name) for name in BACKUP_TABLES}
    for name, rows in backup.items():
        store.commit(name, rows, tag="restored")
    return {name: store.read(name).count() for name in BACKUP_TABLES}


def run_close_stale(store: TableStore, events: DataFrame) -> DataFrame:
    """Close the runs that stopped without closing their session row, from the events they left; returns all sessions."""
    sessions = store.read("sync_sessions")
    store.commit("sync_sessions", merge.close_stale_sessions(sessions, events))
    return store.read("sync_sessions")


REPAIR_STORE_SQL = """
SELECT 'token_records' AS table_name, (SELECT count(*) FROM token_records) AS rows_before,
       (SELECT count(*) FROM (SELECT DISTINCT token_id, source_ip, node_name FROM token_records)) AS rows_after
UNION ALL SELECT 'processed_sources', (SELECT count(*) FROM processed_sources), 0
UNION ALL SELECT 'sync_sessions', (SELECT count(*) FROM sync_sessions),
       (SELECT count(*) FROM sync_sessions WHERE status IS NULL OR status NOT IN ('INTERRUPTED', 'FAILED'))
"""

STORE_RESET_SQL = """
SELECT 'token_records' AS table_name, count(*) AS rows_removed FROM token_records
UNION ALL SELECT 'processed_sources', count(*) FROM processed_sources
"""
