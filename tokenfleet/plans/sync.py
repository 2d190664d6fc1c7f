"""End-to-end sync runs: incremental, full, metadata-only and token info.

Each run is one lazy plan per table: scan and enrichment run on executors, the merge is a shuffle on the
record key, and the store commits the records before the checkpoints, so a crash between the two replays
the same files on the next run and the newer-wins merge leaves the records as they were.
"""

from __future__ import annotations

import datetime as dt
import hashlib
import json
import logging
import time
import uuid
import zlib
from collections.abc import Callable
from contextlib import contextmanager
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.paths import node_name
from ..functions.text import blank_to_null
from ..functions.time import DEFAULT_NOW, epoch_micros, ts_literal
from ..operators import clean, enrich, ledger, merge
from ..schemas import MISSING_COLUMN, RECORD_COLUMNS, STORE_OBJECTS, SYNCED_STATUS_CODES, SYNC_SESSIONS, TOKEN_RECORDS
from ..sources import listing, sqlite_scan
from ..sources.fetch import FetchPolicy, fetch_content
from ..sources.store import TableStore
from ..tables import rewritten, stored_once
from .ids import assign_ids

log = logging.getLogger("tokenfleet.sync")


@dataclass
class Fleet:
    """Inputs of a sync: the file listing, token rows read from the files, store folders and fetch outcomes.

    Fleets read from node files also know the ``seconds (db_path, seconds)`` spent on each, and as ``fallback`` the files whose reading broke, with
    the metadata columns that could still be read."""
    sources: DataFrame
    tokens: DataFrame
    store_dirs: DataFrame
    objects: DataFrame
    seconds: DataFrame | None = None
    fallback: Fleet | None = None


# What a file must still give when reading it in full breaks.
METADATA_COLUMNS = ("did", "token_id", "token_status")


def scan_fleet(spark, root: str, source_ip: str, store_dirs: DataFrame, objects: DataFrame,
               file_name: str = "tokens.db", checkpoints: DataFrame | None = None,
               check: Callable[[str], None] | None = None) -> tuple[Fleet, DataFrame]:
    """Build a sync's inputs from node database files under ``root`` on one machine.

    With ``checkpoints`` only files that changed since theirs are opened.  The listing's ``table_columns`` comes from probing
    each opened file: empty for a file without a token table, NULL for one that could not be read or was not opened.
    Returns the fleet and the scan report of opened files that yielded no rows.
    """
    files = listing.list_files(spark, root, file_name, source_ip)
    manifest = enrich.database_files(files, file_name)
    if checkpoints is not None:
        manifest = manifest.join(enrich.changed_sources(manifest, checkpoints).select("db_path"), "db_path")
    return read_fleet(files, manifest, store_dirs, objects, check)


def read_fleet(files: DataFrame, manifest: DataFrame, store_dirs: DataFrame, objects: DataFrame,
               check: Callable[[str], None] | None = None) -> tuple[Fleet, DataFrame]:
    """Open the node files of ``manifest (db_path, ...)`` out of the listing ``files``; returns what :func:`scan_fleet` does.

    A file that breaks while it is read in full, also in ``check`` (see :func:`tokenfleet.sources.sqlite_scan.read_timed`), is read once more for its metadata alone."""
    probed = stored_once(sqlite_scan.probe_files(manifest))
    rows, report, seconds = sqlite_scan.read_timed(probed, check=check, statuses=SYNCED_STATUS_CODES)

    def listed(opened: DataFrame) -> DataFrame:
        # As a table of known size: Spark takes a joined listing for large, and would rather send the token rows joined with it to every machine.
        return rewritten(files.drop("table_columns").join(opened.select(F.col("db_path").alias("path"), "table_columns"), "path", "left"))

    def typed(found: DataFrame) -> DataFrame:
        kinds = {f"{c}_type": F.coalesce(F.col(f"{c}_type"), F.lit("null")) for c in ("created_at", "updated_at")}
        return found.withColumns(kinds).select("db_path", "src_seq", "did", "token_id", "created_at", "created_at_type", "updated_at",
                                               "updated_at_type", "token_status", "parent_token_id", "token_value")

    log_report(report)
    failed = report.where(F.col("status").isin("unreadable", "broken")).select("db_path")
    fleet = Fleet(listed(probed.join(failed, "db_path", "left_anti")), typed(rows), store_dirs, objects, seconds)
    broken = probed.where(F.col("status") == "ok").join(failed, "db_path", "left_semi")
    if not broken.isEmpty():
        metadata, lost, _ = sqlite_scan.read_timed(broken, columns=METADATA_COLUMNS, statuses=SYNCED_STATUS_CODES)
        captured = broken.join(lost.select("db_path"), "db_path", "left_anti")
        absent = {c: F.lit(None).cast("string") for c in ("created_at", "created_at_type", "updated_at", "updated_at_type", "parent_token_id", "token_value")}
        fleet.fallback = Fleet(listed(captured), typed(metadata.withColumns(absent)), store_dirs, objects)
    return fleet, report


def log_report(report: DataFrame, examples: int = 20) -> None:
    """Log how many files yielded no rows, with some of them; the report itself lists all."""
    for found in report.groupBy("status").count().collect():
        log.warning("%d node files yielded no rows: %s", found["count"], found.status)
    for bad in report.limit(examples).collect():
        log.warning("node file %s yielded no rows: %s %s", bad.db_path, bad.status, bad.error or "")


def source_rows(fleet: Fleet, files: DataFrame) -> DataFrame:
    """Token rows of the given files, conformed, status-filtered, cleaned and tagged with their source."""
    listing = (clean.readable_sources(fleet.sources).select(F.col("path").alias("db_path"), "table_columns")
               .join(files.select("db_path", "source_ip", "node_name", "db_last_modified", "ipfs_path"), "db_path"))
    rows = fleet.tokens.join(listing, "db_path", "inner")
    rows = clean.filter_status(clean.conform_columns(rows))
    rows = clean.normalize_strings(rows, ("did", "token_id", "token_status", "parent_token_id", "token_value"))
    return clean.normalize_timestamps(rows)


def build_records(rows: DataFrame, fleet: Fleet, now) -> DataFrame:
    """Enrich rows with their payloads and validate them into record-shaped rows (ids not yet set)."""
    finals = enrich.final_attempts(fleet.objects)
    enriched = enrich.enrich_content(rows, finals)
    checked = clean.validate_records(enriched, fleet.sources)
    return checked.withColumns({
        "validation_errors": F.when(F.size("validation_errors") > 0, F.col("validation_errors")),
        "synced_at": ts_literal(now),
    })


def to_records(df: DataFrame) -> DataFrame:
    return df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in TOKEN_RECORDS.fields])


@dataclass
class SyncResult:
    session_id: str
    records: DataFrame
    quarantined: DataFrame
    checkpoints: DataFrame
    session: DataFrame


def _session_row(session_id: str, start, end, files: DataFrame, changed: DataFrame, tagged: DataFrame) -> DataFrame:
    stats = tagged.agg(
        F.count(F.lit(1)).alias("total_records_processed"),
        F.count_if(F.col("ipfs_fetched")).alias("total_ipfs_success"),
        F.count_if(~F.col("ipfs_fetched")).alias("total_ipfs_failures"),
        F.count_if(~F.col("quarantined")).alias("total_sql_inserts"),
        F.count_if(F.col("quarantined")).alias("total_sql_errors"),
        F.count_if(F.col("validation_errors").isNotNull()).alias("total_validation_errors"))
    counts = _found(files).crossJoin(changed.agg(F.count(F.lit(1)).alias("total_databases_processed")))
    return (counts.crossJoin(stats)
            .select(F.lit(session_id).alias("session_id"), ts_literal(start).alias("start_time"),
                    ts_literal(end).alias("end_time"), "source_ip", "total_databases_found",
                    "total_databases_processed", "total_records_processed", "total_ipfs_success",
                    "total_ipfs_failures", "total_sql_inserts", "total_sql_errors", "total_validation_errors",
                    F.lit("COMPLETED").alias("status"), F.lit("[]").alias("error_summary")))


def _found(files: DataFrame) -> DataFrame:
    return files.agg(F.count(F.lit(1)).alias("total_databases_found"),
                     F.array_join(F.array_sort(F.collect_set("source_ip")), ",").alias("source_ip"))


def _save_session(store: TableStore, row: DataFrame) -> None:
    """Write one session row in place of the one with its id."""
    missing = {f.name: F.lit(None).cast(f.dataType) for f in SYNC_SESSIONS.fields if f.name not in row.columns}
    store.replace_rows("sync_sessions", row.withColumns(missing), ["session_id"])


def _errors(stop: BaseException | None, when, most: int = 10) -> str:
    """The last ``most`` errors behind a stopped run, the cause first, as a JSON list."""
    found = []
    while stop is not None:
        found.append({"timestamp": when.isoformat(sep=" "), "type": type(stop).__name__, "message": str(stop)[:500]})
        stop = stop.__cause__ or stop.__context__
    return json.dumps(found[:most][::-1])


@contextmanager
def recorded_run(store: TableStore, files: DataFrame, session_id: str, now):
    """Keep a session row for the enclosed run: ``RUNNING`` from its start, then ``FAILED`` or, when stopped by hand, ``INTERRUPTED``
    with its errors.  The run itself writes the row of its success.  Yields a function that tells the run's present time."""
    began = time.monotonic()
    start = dt.datetime.fromisoformat(now) if isinstance(now, str) else now

    def present() -> dt.datetime:
        return start + dt.timedelta(seconds=time.monotonic() - began)

    opened = _found(files).select(F.lit(session_id).alias("session_id"), ts_literal(start).alias("start_time"), "source_ip",
                                  "total_databases_found", F.lit("RUNNING").alias("status"), F.lit("[]").alias("error_summary"))
    _save_session(store, opened)
    try:
        yield present
    except BaseException as stop:
        status = "FAILED" if isinstance(stop, Exception) else "INTERRUPTED"
        try:
            held = store.read("sync_sessions").where(F.col("session_id") == session_id)
            _save_session(store, held.withColumns({"end_time": ts_literal(present()), "status": F.lit(status),
                                                   "error_summary": F.lit(_errors(stop, present()))}))
        except Exception:
            log.exception("the session row of the stopped run could not be written")
        raise


def _todo(fleet: Fleet, checkpoints: DataFrame) -> DataFrame:
    """Changed files with their content store.  Unreadable files are left out, so they get no checkpoint and are tried again."""
    files = enrich.database_files(fleet.sources.where(F.col("table_columns").isNotNull()))
    changed = enrich.changed_sources(files, checkpoints).select("db_path")
    todo = enrich.resolve_stores(files.join(changed, "db_path", "inner"), fleet.store_dirs)
    return todo.withColumn("seconds", F.lit(None).cast("double")) if fleet.seconds is None else todo.join(fleet.seconds, "db_path", "left")


def _built(fleet: Fleet, todo: DataFrame, now) -> DataFrame:
    return clean.quarantine_split(build_records(source_rows(fleet, todo), fleet, now))


def fetch_missing(store: TableStore, keys: DataFrame, fetcher, policy: FetchPolicy = FetchPolicy(), again: bool = False) -> DataFrame:
    """Fetch the payloads of ``keys (source_ip, ipfs_path, token_id)`` that no recorded attempt has fetched yet, or of all with ``again``.

    Every attempt is added to the store's ``store_objects`` table, numbered after the key's earlier ones; returns that table."""
    key = list(enrich.STORE_KEY)
    tried = (enrich.final_attempts(store.read("store_objects"))
             .select(*key, F.col("ok").alias("__ok"), F.col("attempt").alias("__tried")))
    missing = (keys.select(*key).dropna().distinct().join(tried, key, "left")
               .where(F.lit(again) | ~F.coalesce(F.col("__ok"), F.lit(False))).select(*key))
    attempts = fetch_content(missing, fetcher, policy).join(tried.drop("__ok"), key, "left")
    numbered = attempts.withColumn("attempt", (F.col("attempt") + F.coalesce("__tried", F.lit(0))).cast("int"))
    store.append("store_objects", numbered.select(*STORE_OBJECTS.fieldNames()))
    return store.read("store_objects")


def plan_incremental(store, fleet: Fleet, now=DEFAULT_NOW, full: bool = False,
                     session_id: str | None = None) -> SyncResult:
    """Plan one incremental sync against the store's current tables (nothing is written)."""
    session_id = session_id or str(uuid.uuid4())
    files = enrich.database_files(fleet.sources)
    checkpoints = store.read("processed_sources")
    records = store.read("token_records")
    if full:
        checkpoints = checkpoints.limit(0)
        records = records.limit(0)
    todo = _todo(fleet, checkpoints)
    tagged = _built(fleet, todo, now)
    good = assign_ids(tagged.where(~F.col("quarantined")), records)
    merged = merge.merge_newer(records, to_records(good), null_is_oldest=True)
    loaded = merged.join(todo.select("db_path"), "db_path", "left_semi")
    new_checkpoints = merge.upsert_checkpoints(checkpoints, todo, loaded, now)
    quarantined = tagged.where(F.col("quarantined")).select(*RECORD_COLUMNS[1:], "violations")
    return SyncResult(session_id, merged, quarantined, new_checkpoints,
                      _session_row(session_id, now, now, files, todo, tagged))


def _commit_checkpoints(store: TableStore, now, writer: str) -> None:
    """Write the checkpoints of the files that the last records commit covered, with counts from the rows staged for it."""
    files, staged = store.read(f"sync_files{writer}"), store.read(f"sync_staging{writer}")
    durations = files.select("db_path", F.col("seconds").alias("processing_duration_seconds")) if "seconds" in files.columns else None
    fresh = merge.upsert_checkpoints(store.read("processed_sources").limit(0), files, staged.where(~F.col("quarantined")), now, durations, empty_files=True)
    store.replace_rows("processed_sources", fresh, ["db_path"], tag=f"checkpoints{writer}")


def _records_tag(store: TableStore, writer: str) -> str:
    """Names the records commit that follows the present checkpoints; those that other writers add meanwhile do not count."""
    seen = [t for t in store.tags("processed_sources") if not (t or "").startswith("checkpoints") or t == f"checkpoints{writer}"]
    return f"after-checkpoints{writer}-{len(seen)}"


# Ids that one named writer may give out.
WRITER_IDS = 1 << 31


def with_ids(rows: DataFrame, records: DataFrame, writer: str = "") -> DataFrame:
    """Ids after the largest one in the table; a named writer counts in a range of its own, so that writers at work at the same time never
    give out the same ids."""
    if writer:
        first = zlib.crc32(writer.encode()) * WRITER_IDS
        largest = records.where(F.col("id").between(first, first + WRITER_IDS - 1)).agg(F.max("id")).first()[0]
        return assign_ids(rows, first if largest is None else largest)
    return assign_ids(rows, records.where(F.col("id") < WRITER_IDS))


def run_incremental(store: TableStore, fleet: Fleet, now=DEFAULT_NOW, full: bool = False, fetcher=None,
                    policy: FetchPolicy = FetchPolicy(), machine: str = "") -> DataFrame:
    """Sync changed node files into the store and return the run's session row.

    Payloads come from the recorded attempts in ``fleet.objects``.  With a ``fetcher`` (see :mod:`tokenfleet.sources.fetch`) they come from
    the store's own ``store_objects`` table, after those still missing there have been fetched.

    The built rows (cleaned, enriched, validated) are first written as a staging table, beside the list of their files.  That
    cuts their lineage: the merge, the quarantine, the checkpoints and the session counters all read the staged rows, and a lost
    executor costs a re-read rather than a recomputation.  Commit order is records, quarantine, checkpoints, session.  The
    records commit is tagged with the checkpoint version it was planned from.  When a run stopped before its
    checkpoints, the next one finds the tag, writes the checkpoints of the files and times which that commit covered, and then
    syncs whatever has changed since.

    Files whose reading broke (``fleet.fallback``) get metadata-only records and no checkpoint, so that the next run tries them again.

    Machines may sync their own files into one store at the same time: each names itself with ``machine`` and uses a store object of
    its own.
    """
    writer = _writer(machine)
    store.refresh()
    store.ensure()
    session_id = str(uuid.uuid4())
    files = enrich.database_files(fleet.sources)
    with recorded_run(store, files, session_id, now) as present:
        tag = _records_tag(store, writer)
        if store.has_tag("token_records", tag):
            _quarantine(store, tag, writer)
            _commit_checkpoints(store, now, writer)
        if full:
            reset_tables(store, "records")
        tag = _records_tag(store, writer)
        store.commit(f"sync_files{writer}", _todo(fleet, store.read("processed_sources")), tag=session_id)
        todo = store.read(f"sync_files{writer}")
        if fetcher is not None:
            fleet = replace(fleet, objects=fetch_missing(store, source_rows(fleet, todo), fetcher, policy))
        store.commit(f"sync_staging{writer}", _built(fleet, todo, now), tag=session_id)
        staged = store.read(f"sync_staging{writer}")
        missing_store = enrich.sources_without_store(todo).count()
        if missing_store:
            log.warning("%d changed node files have no content store; their rows are synced unfetched", missing_store)
        # The merge reads its rows several times; kept as a table, they are numbered once and the merge's plan stays small.
        good = rewritten(to_records(with_ids(staged.where(~F.col("quarantined")), store.read("token_records"), writer)))
        merge_records(store, good, tag, null_is_oldest=True)
        _quarantine(store, tag, writer)
        _commit_checkpoints(store, now, writer)
        if fleet.fallback is not None:
            _commit_essential(store, fleet.fallback, now, writer)
        _save_session(store, _session_row(session_id, now, present(), files, todo, staged))
    return store.read("sync_sessions").where(F.col("session_id") == session_id)


def _writer(machine: str) -> str:
    """Ends the names of what one machine writes for itself in a shared store."""
    return f"-{hashlib.sha256(machine.encode()).hexdigest()[:12]}" if machine else ""


def captured_tokens(store: TableStore, fleet: Fleet, machine: str = "") -> DataFrame:
    """What the last :func:`run_incremental` captured of each file: ``db_path, token_id, capture, processing_seconds``, one row for each token of a file.

    ``capture`` is ``full``, or ``essential`` for metadata alone, from a file that broke and so has no processing time."""
    seconds = store.read("processed_sources").select("db_path", F.col("processing_duration_seconds").alias("processing_seconds"))
    full = store.read(f"sync_staging{_writer(machine)}").select("db_path", "token_id", F.lit("full").alias("capture"))
    if fleet.fallback is not None:
        rows = essential_rows(fleet.fallback).select("db_path", "token_id", F.lit("essential").alias("capture"))
        full = full.unionByName(rows)
    known = full.where(F.col("token_id").isNotNull() & (F.col("token_id") != MISSING_COLUMN)).distinct()
    return known.join(seconds, "db_path", "left").withColumn("processing_seconds", F.when(F.col("capture") == "full", F.col("processing_seconds")))


def merge_records(store: TableStore, rows: DataFrame, tag: str, null_is_oldest: bool = False, source_ip: str | None = None) -> None:
    """Merge record-shaped ``rows`` into the central table by key, newer versions first, and commit only the nodes they touch.

    Machines may call this at the same time, each for its own rows and with its own store object.  ``tag`` names the merge: one that was
    committed before is not repeated, so after a failure the same call can simply be made again.  If all rows are of one ``source_ip``, naming it
    spares the merge from reading what other machines have committed."""
    store.refresh()
    if not store.has_tag("token_records", tag):
        only = None if source_ip is None else {"source_ip": source_ip}
        merged, scope = merge.merge_newer_in_scope(store.read("token_records", only), rows, null_is_oldest=null_is_oldest)
        store.commit_partitions("token_records", merged, scope, merge.SCOPE, tag=tag, only=only)


def _quarantine(store: TableStore, tag: str, writer: str) -> None:
    """Add the staged rows that break the table's limits to the quarantine table, once for each records commit."""
    bad = store.read(f"sync_staging{writer}").where(F.col("quarantined")).select(*RECORD_COLUMNS[1:], "violations")
    count = 0 if store.has_tag("quarantine", tag) else bad.count()
    if count:
        store.append("quarantine", bad, tag=tag)
        log.warning("%d rows broke the records table's limits and were quarantined", count)


def reset_tables(store: TableStore, which: str = "records") -> DataFrame:
    """Empty records and checkpoints ('records'), checkpoints only ('checkpoints') or all three tables
    ('all'); returns one row per emptied table with the rows it lost."""
    names = {"records": ("token_records", "processed_sources"), "checkpoints": ("processed_sources",),
             "all": ("token_records", "processed_sources", "sync_sessions")}[which]
    removed = [(n, store.empty(n)) for n in names]
    return store.spark.createDataFrame(removed, "table_name string, rows_removed bigint")


# --- fetching payloads outside a sync --------------------------------------------------------------------

def run_fetch_pending(store: TableStore, fleet: Fleet, fetcher=None, policy: FetchPolicy = FetchPolicy()) -> DataFrame:
    """Fetch the payload of every token on the node files that its content store has not delivered yet.

    Returns the keys that were due, as they stood before the run; all attempts go to the store's ``store_objects`` table."""
    files = clean.readable_sources(fleet.sources).select(F.col("path").alias("db_path"), "source_ip")
    due = enrich.pending_content(ledger.offered_tokens(fleet.tokens, fleet.sources), enrich.resolve_stores(files, fleet.store_dirs),
                                 store.read("store_objects"))
    store.commit("fetch_queue", due)
    fetch_missing(store, store.read("fetch_queue"), fetcher, policy)
    return store.read("fetch_queue")


def run_refetch(store: TableStore, fetcher=None, policy: FetchPolicy = FetchPolicy(), sources: DataFrame | None = None) -> dict:
    """Fetch every record's payload again, even where one is stored, and validate and write the refreshed records.

    With a ``fetcher`` all keys are fetched anew; without one the recorded attempts in ``store_objects`` answer.  Returns how many keys
    succeeded and failed."""
    records = store.read("token_records")
    keys = records.select(*enrich.STORE_KEY).dropna().distinct()
    answers = store.read("store_objects") if fetcher is None else fetch_missing(store, keys, fetcher, policy, again=True)
    finals = enrich.final_attempts(answers)
    checked = clean.validate_records(enrich.refresh_content(records, finals), sources)
    store.commit("token_records", to_records(checked.withColumn("validation_errors", F.when(F.size("validation_errors") > 0, F.col("validation_errors")))))
    ok = F.coalesce("ok", F.lit(False))
    counts = keys.join(finals, list(enrich.STORE_KEY), "left").agg(F.count_if(ok).alias("succeeded"), F.count_if(~ok).alias("failed")).first().asDict()
    log.info("refetched payloads: %(succeeded)d succeeded, %(failed)d failed", counts)
    return counts


# --- metadata-only sync ----------------------------------------------------------------------------------

def essential_rows(fleet: Fleet) -> DataFrame:
    """The metadata of every synced token row of all readable files."""
    files = clean.readable_sources(fleet.sources).select(
        F.col("path").alias("db_path"), "table_columns", "source_ip",
        F.col("modification_time").alias("db_last_modified"))
    rows = clean.filter_status(fleet.tokens.select("db_path", "src_seq", "did", "token_id", "token_status")
                               .join(files, "db_path", "inner"))
    return rows.withColumns({
        "did": F.coalesce(blank_to_null(F.col("did")), F.lit(MISSING_COLUMN)),
        "token_id": F.coalesce(blank_to_null(F.col("token_id")), F.lit(MISSING_COLUMN)),
        "node_name": node_name(F.col("db_path")),
    })


def essential_source(fleet: Fleet) -> DataFrame:
    """One metadata row per record key from all readable files: the key's last row by (file, row id)."""
    return (essential_rows(fleet).groupBy("token_id", "source_ip", "node_name")
            .agg(F.max_by(F.struct("did", "db_path", "db_last_modified", "src_seq"), F.struct("db_path", "src_seq"))
                 .alias("r"))
            .select("token_id", "source_ip", "node_name", "r.*"))


def plan_essential(records: DataFrame, fleet: Fleet, now=DEFAULT_NOW) -> DataFrame:
    """The records table after a metadata-only merge of every readable node file."""
    source = assign_ids(essential_source(fleet), records)
    return merge.merge_essential(records, source, now)


def _commit_essential(store: TableStore, fleet: Fleet, now, writer: str = "") -> None:
    """Merge the fleet's metadata into the records table.  Only the nodes of its files can change, so only their partitions are rewritten."""
    store.refresh()
    records = store.read("token_records")
    source = stored_once(with_ids(essential_source(fleet), records, writer))
    scope = source.select(*merge.SCOPE).distinct()
    in_scope = records.join(scope, list(merge.SCOPE), "left_semi")
    store.commit_partitions("token_records", merge.merge_essential(in_scope, source, now), scope, merge.SCOPE)


def run_essential(store: TableStore, fleet: Fleet, now=DEFAULT_NOW) -> DataFrame:
    """Metadata-only sync ignoring checkpoints; commits records and a session row, returns the records."""
    store.ensure()
    session_id = str(uuid.uuid4())
    with recorded_run(store, enrich.database_files(fleet.sources), session_id, now) as present:
        _commit_essential(store, fleet, now)
        held = store.read("sync_sessions").where(F.col("session_id") == session_id)
        _save_session(store, held.withColumns({"end_time": ts_literal(present()), "status": F.lit("COMPLETED")}))
    return store.read("token_records")


# --- token info sync -------------------------------------------------------------------------------------

def parsed_info(ft_ids: DataFrame, objects: DataFrame) -> DataFrame:
    """For every fungible token id on the nodes, its payload parsed from the latest successful final
    attempt (ties to the smallest store key), with ``accepted`` false when no attempt parsed."""
    ids = ft_ids.select(blank_to_null(F.col("token_id")).alias("token_id")).where(F.col("token_id").isNotNull()).distinct()
    finals = clean.parse_payloads(enrich.final_attempts(objects).where(F.col("ok")))
    best = (finals.where(F.col("accepted"))
            .groupBy("token_id")
            .agg(F.min_by(F.struct("token_name", "token_number", "creator_did"),
                          F.struct(-epoch_micros(F.col("fetched_at")), F.col("source_ip"), F.col("ipfs_path")))
                 .alias("p")))
    return ids.join(best, "token_id", "left").select("token_id", "p.*", F.col("p").isNotNull().alias("accepted"))


def plan_info(info: DataFrame, ft_ids: DataFrame, objects: DataFrame, now=DEFAULT_NOW) -> DataFrame:
    parsed = parsed_info(ft_ids, objects).where(F.col("accepted"))
    return merge.upsert_info(info, parsed, now)


def run_info(store: TableStore, ft_ids: DataFrame, objects: DataFrame, now=DEFAULT_NOW, stores: DataFrame | None = None,
             fetcher=None, policy: FetchPolicy = FetchPolicy()) -> DataFrame:
    """Parse and upsert token info; returns the counts of ids parsed and rejected.

    Payloads come from the recorded attempts in ``objects``.  With a ``fetcher`` those still missing are fetched first, from the content store
    that ``stores (db_path, source_ip, ipfs_path)`` names for each id's file."""
    store.ensure(["token_info"])
    if fetcher is not None:
        keys = ft_ids.withColumn("token_id", blank_to_null(F.col("token_id"))).join(stores.select("db_path", "source_ip", "ipfs_path"), "db_path")
        objects = fetch_missing(store, keys, fetcher, policy)
    parsed = parsed_info(ft_ids, objects)
    store.commit("token_info", merge.upsert_info(store.read("token_info"), parsed.where(F.col("accepted")), now))
    return parsed.agg(F.count_if(F.col("accepted")).alias("parsed"), F.count_if(~F.col("accepted")).alias("rejected"))


# --- expected-result SQL -----------------------------------------------------------------------------

_WS = r"[\pZ\t\n\x0b\x0c\r\x1c-\x1f\x85]"
_STRIP = "regexp_replace({c}, '^" + _WS + "+|" + _WS + "+$', '', 'g')"
_NOW = "TIMESTAMP '2024-06-01 00:00:00'"

TOKEN_INFO_SYNC_SQL = f"""
WITH ids AS (SELECT DISTINCT {_STRIP.format(c="token_id")} AS token_id FROM node_ft_ids
             WHERE token_id IS NOT NULL AND {_STRIP.format(c="token_id")} <> ''),
fin AS (SELECT source_ip, ipfs_path, token_id, arg_max(ok, attempt) AS ok, arg_max(data, attempt) AS data,
               arg_max(fetched_at, attempt) AS fetched_at FROM (SELECT DISTINCT * FROM store_objects) GROUP BY ALL),
sp AS (SELECT *, CASE WHEN {_STRIP.format(c="data")} = '' THEN []
                      ELSE regexp_split_to_array({_STRIP.format(c="data")}, '{_WS}+') END AS f FROM fin WHERE ok),
ok AS (SELECT * FROM sp WHERE len(f) = 3 AND regexp_full_match(f[2], '[+-]?[0-9]+')
         AND TRY_CAST(f[2] AS DECIMAL(38,0)) BETWEEN -2147483648 AND 2147483647),
best AS (SELECT token_id, arg_min(f, (-epoch_us(fetched_at), source_ip, ipfs_path)) AS f FROM ok GROUP BY token_id),
p AS (SELECT ids.token_id, best.f FROM ids JOIN best USING (token_id))
SELECT coalesce(i.token_id, p.token_id) AS token_id,
       CASE WHEN p.token_id IS NOT NULL THEN p.f[1] ELSE i.token_name END AS token_name,
       CASE WHEN p.token_id IS NOT NULL THEN CAST(p.f[2] AS INTEGER) ELSE i.token_number END AS token_number,
       CASE WHEN p.token_id IS NOT NULL THEN p.f[3] ELSE i.creator_did END AS creator_did,
       CASE WHEN i.token_id IS NULL THEN {_NOW} ELSE i.created_at END AS created_at,
       CASE WHEN p.token_id IS NOT NULL THEN {_NOW} ELSE i.last_updated END AS last_updated
FROM token_info i FULL OUTER JOIN p ON p.token_id = i.token_id
"""

# All columns but the id, which is any unused one for a new record.
ESSENTIAL_SYNC_SQL = f"""
WITH src AS (
  SELECT t.db_path, t.src_seq, s.source_ip, s.modification_time,
         coalesce(nullif({_STRIP.format(c="t.did")}, ''), 'c not found') AS did,
         coalesce(nullif({_STRIP.format(c="t.token_id")}, ''), 'c not found') AS token_id,
         string_split(t.db_path, '/')[-3] AS node_name
  FROM node_tokens t JOIN node_sources s ON s.path = t.db_path
  WHERE len(s.table_columns) > 0 AND (NOT list_contains(s.table_columns, 'token_status') OR (
        regexp_full_match({_STRIP.format(c="t.token_status")}, '[+-]?[0-9]+')
        AND TRY_CAST({_STRIP.format(c="t.token_status")} AS DECIMAL(38,0)) IN (0, 1, 2, 3, 5, 9, 12, 13, 14, 15, 16, 17)))),
lastrow AS (SELECT * FROM src QUALIFY row_number() OVER (PARTITION BY token_id, source_ip, node_name
                                                           ORDER BY db_path DESC, src_seq DESC) = 1),
matched AS (SELECT r.source_ip, r.node_name, coalesce(l.did, r.did) AS did, r.token_id, r.created_at, r.updated_at,
                   CASE WHEN l.token_id IS NOT NULL AND NOT coalesce(r.ipfs_fetched, false) THEN 'essential_only'
                        ELSE r.token_status END AS token_status,
                   r.parent_token_id, r.token_value, r.ipfs_data, r.ipfs_fetched,
                   CASE WHEN l.token_id IS NOT NULL AND NOT coalesce(r.ipfs_fetched, false)
                        THEN coalesce(r.ipfs_error, 'essential_capture_only') ELSE r.ipfs_error END AS ipfs_error,
                   CASE WHEN l.token_id IS NOT NULL THEN l.db_path ELSE r.db_path END AS db_path, r.ipfs_path,
                   CASE WHEN l.token_id IS NOT NULL THEN l.modification_time ELSE r.db_last_modified END AS db_last_modified,
                   CASE WHEN l.token_id IS NOT NULL THEN {_NOW} ELSE r.synced_at END AS synced_at, r.validation_errors
            FROM token_records r LEFT JOIN lastrow l
              ON l.token_id = r.token_id AND l.source_ip = r.source_ip AND l.node_name = r.node_name),
added AS (SELECT l.source_ip, l.node_name, l.did, l.token_id,
                 CAST(NULL AS TIMESTAMP) AS created_at, CAST(NULL AS TIMESTAMP) AS updated_at, 'essential_only' AS token_status,
                 CAST(NULL AS VARCHAR) AS parent_token_id, CAST(NULL AS VARCHAR) AS token_value, CAST(NULL AS VARCHAR) AS ipfs_data,
                 false AS ipfs_fetched, 'essential_capture_only' AS ipfs_error, l.db_path, CAST(NULL AS VARCHAR) AS ipfs_path,
                 l.modification_time AS db_last_modified, {_NOW} AS synced_at, CAST(NULL AS VARCHAR[]) AS validation_errors
          FROM lastrow l
          WHERE NOT EXISTS (SELECT 1 FROM token_records r WHERE r.token_id = l.token_id AND r.source_ip = l.source_ip
                                                            AND r.node_name = l.node_name))
SELECT * FROM matched UNION ALL SELECT * FROM added
"""
