"""Jobs over a folder of tables: each takes ``(spark, data_dir)``, reads the tables it needs and returns a
DataFrame.  They are thin: all logic lives in the operators, pipelines and streams they call."""

from __future__ import annotations

import logging
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .operators import audit, clean, enrich, ledger, logs, merge, reports, windows
from .plans import audit as audit_plan
from .plans import log_report, maintenance, sync
from .sources.store import TableStore, store_from_tables
from .streaming import alerts, rates, sync_stream, throttle
from .streaming.common import read_stream, run_available
from .functions.time import DEFAULT_NOW
from .schemas import TOKEN_COLUMNS
from .tables import read_table, work_dir

log = logging.getLogger("tokenfleet.jobs")


def _records(spark, data_dir):
    return read_table(spark, data_dir, "token_records")


# --- reports over the central table ---------------------------------------------------------------------

def content_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fetched tokens whose payload differs between nodes."""
    return reports.content_conflicts(_records(spark, data_dir))


def duplicate_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Total record rows, distinct token ids and the surplus: the first check before a cleanup."""
    return reports.duplicate_summary(_records(spark, data_dir))


def duplicate_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Record keys held by more than one row, with their copy counts."""
    return reports.duplicate_keys(_records(spark, data_dir))


def node_inventory(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per node name: rows, distinct tokens and first and last sync time."""
    return reports.node_inventory(_records(spark, data_dir))


def approx_node_inventory(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per node inventory with a sketch-based distinct-token count, cheap at fleet scale."""
    return reports.approx_node_inventory(_records(spark, data_dir))


def record_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows per machine and file, per machine, and overall."""
    return reports.record_counts(_records(spark, data_dir))


def fetch_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Payload fetch successes, failures and success rate per node."""
    return reports.fetch_health(_records(spark, data_dir))


def replicated_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tokens held on more than one node, with the nodes and the payloads they returned."""
    return reports.replicated_tokens(_records(spark, data_dir))


def payload_breakdown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fetched payloads counted by name, number and creator."""
    return reports.payload_breakdown(_records(spark, data_dir))


def error_frequencies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Most common fetch errors among records whose payload was not fetched."""
    return reports.error_frequencies(_records(spark, data_dir))


def recent_error_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Most common fetch errors among records synced in the last 24 hours."""
    return reports.recent_error_counts(_records(spark, data_dir))


def null_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Total rows and NULL count for every column of the records table."""
    return reports.null_profile(_records(spark, data_dir))


def quality_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Last 24 hours per node: records, fetch successes and failures, rows with validation errors."""
    return reports.quality_summary(_records(spark, data_dir))


def machine_quality_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Last 24 hours per machine: records, fetch successes, rows with validation errors."""
    return reports.machine_quality_summary(_records(spark, data_dir))


def hourly_throughput(spark: SparkSession, data_dir: str) -> DataFrame:
    """Records synced in the last day by hour of day, with the per-minute average."""
    return reports.hourly_throughput(_records(spark, data_dir))


def node_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """One health line per machine and node: volume, tokens, fetch success, duplicates, invalid rows, freshness."""
    return reports.node_scorecard(_records(spark, data_dir))


def latest_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 100 most recently synced records with a fetched payload."""
    return reports.latest_records(_records(spark, data_dir))


def recent_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Records with a fetched payload synced in the last hour."""
    return reports.recent_records(_records(spark, data_dir))


def failure_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 50 most recent records whose fetch failed, for triage."""
    return reports.failure_sample(_records(spark, data_dir))


def validation_failure_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten most recent records carrying validation errors."""
    return reports.validation_failure_sample(_records(spark, data_dir))


# --- token info, checkpoints and sessions ----------------------------------------------------------------

def recent_info_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Token info rows updated in the last hour, and per minute."""
    return reports.recent_info_rate(read_table(spark, data_dir, "token_info"))


def name_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fungible tokens per token name."""
    return reports.name_distribution(read_table(spark, data_dir, "token_info"))


def top_creators(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten creators holding the most fungible tokens."""
    return reports.top_creators(read_table(spark, data_dir, "token_info"))


def latest_info(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 100 most recently updated token info rows."""
    return reports.latest_info(read_table(spark, data_dir, "token_info"))


def source_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-file processing history from checkpoints, with the fetch success rate."""
    return reports.source_history(read_table(spark, data_dir, "processed_sources"))


def session_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Duration, records per second and fetch success of every sync session."""
    return reports.session_performance(read_table(spark, data_dir, "sync_sessions"))


def active_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessions still running, with their processing rate so far."""
    return reports.active_sessions(read_table(spark, data_dir, "sync_sessions"))


def run_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """End-of-run report of finished sessions: counters, records per second and success rates."""
    return reports.run_summary(read_table(spark, data_dir, "sync_sessions"))


# --- cleaning and validation -----------------------------------------------------------------------------

def _tokens_with_source(spark, data_dir, extra=()):
    return clean.with_source(read_table(spark, data_dir, "node_tokens"), read_table(spark, data_dir, "node_sources"),
                             extra)


def conform_source_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Token rows of readable files with the columns a file lacks marked by the missing-column text."""
    rows = clean.conform_columns(_tokens_with_source(spark, data_dir))
    return rows.select("db_path", "src_seq", *TOKEN_COLUMNS)


def status_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Token rows whose status code is synced; files without a status column pass unfiltered."""
    rows = clean.filter_status(_tokens_with_source(spark, data_dir))
    return clean.conform_columns(rows, ("token_status",)).select("db_path", "src_seq", "token_status")


def string_normalize(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw text fields stripped of white space, empty turned into NULL."""
    cols = ("did", "token_id", "token_status", "parent_token_id", "token_value")
    return clean.normalize_strings(read_table(spark, data_dir, "node_tokens"), cols).select("db_path", "src_seq", *cols)


def timestamp_normalize(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw stored timestamps read by storage class into UTC ``timestamp_ntz``."""
    rows = clean.normalize_timestamps(read_table(spark, data_dir, "node_tokens"))
    return rows.select("db_path", "src_seq", "created_at", "updated_at")


def record_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ordered validation errors and warnings of every record, and its validity."""
    checked = clean.validate_records(_records(spark, data_dir), read_table(spark, data_dir, "node_sources"))
    return checked.select("id", "validation_errors", "warnings", "is_valid")


def payload_parse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Successful fetches parsed into token name, number and creator, with a flag for rejected payloads, whose count the run
    reports as the observed metric ``payloads.rejected``."""
    parsed = clean.parse_payloads(read_table(spark, data_dir, "store_objects").where(F.col("ok")))
    # Repeats go after parsing, so that no payload text is shuffled.
    return (parsed.select("source_ip", "ipfs_path", "token_id", "attempt", "token_name", "token_number", "creator_did", "accepted")
            .distinct().observe("payloads", F.count_if(~F.col("accepted")).alias("rejected")))


def retryable_failures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct run errors, each flagged retryable when its text names a transient condition."""
    errors = read_table(spark, data_dir, "run_events").where(F.col("kind") == "error").dropDuplicates()
    return clean.classify_retryable(errors).select("machine", "session_id", "event_time", "error_type", "message",
                                                   "retryable")


def quarantine_invalid_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each record tagged with the target limits it breaks; tagged rows are kept apart when written."""
    return clean.quarantine_split(_records(spark, data_dir)).select("id", "violations", "quarantined")


# --- sources, stores and checkpoints ---------------------------------------------------------------------

def _files(spark, data_dir):
    return enrich.database_files(read_table(spark, data_dir, "node_sources"))


def source_discovery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Node database files of the listing with their node names."""
    return _files(spark, data_dir).select("db_path", "db_last_modified", "source_ip", "node_name")


def changed_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Files that are new or modified since their last checkpoint."""
    return enrich.changed_sources(_files(spark, data_dir), read_table(spark, data_dir, "processed_sources"))


def store_resolution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each database file's nearest valid content store on its machine, else a fallback, else none."""
    mapping = enrich.resolve_stores(_files(spark, data_dir), read_table(spark, data_dir, "store_dirs"))
    return mapping.select("db_path", "source_ip", "node_name", "ipfs_path")


def store_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Files and distinct nodes per content store, files without a store grouped together."""
    return enrich.store_coverage(enrich.resolve_stores(_files(spark, data_dir), read_table(spark, data_dir, "store_dirs")))


def checkpoint_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Listed files against stored checkpoints: missing, orphan, drift or current."""
    return enrich.checkpoint_audit(_files(spark, data_dir), read_table(spark, data_dir, "processed_sources"))


def content_enrichment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each record's payload, fetch flag and error from the final fetch attempt of its store key."""
    finals = enrich.final_attempts(read_table(spark, data_dir, "store_objects"))
    enriched = enrich.enrich_content(_records(spark, data_dir).select("id", "source_ip", "ipfs_path", "token_id"), finals)
    return enriched.select("id", "ipfs_data", "ipfs_fetched", "ipfs_error")


def conflict_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Content conflicts computed end to end from raw node rows and fetch attempts."""
    return audit_plan.conflict_audit(read_table(spark, data_dir, "node_tokens"), read_table(spark, data_dir, "node_sources"),
                                     read_table(spark, data_dir, "store_dirs"), read_table(spark, data_dir, "store_objects"))


def checkpoint_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Checkpoint record counts against rows held in the records table."""
    return audit.checkpoint_coverage(read_table(spark, data_dir, "processed_sources"), _records(spark, data_dir))


def session_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Session rows against the events their runs emitted."""
    return audit.session_reconciliation(read_table(spark, data_dir, "sync_sessions"), read_table(spark, data_dir, "run_events"))


def refetch_backlog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store keys whose records failed transiently and have not been recovered by a later attempt."""
    return audit.refetch_backlog(_records(spark, data_dir), read_table(spark, data_dir, "store_objects"))


def info_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Token info rows that disagree with payloads fetched later into the records table."""
    return audit.info_drift(read_table(spark, data_dir, "token_info"), _records(spark, data_dir))


def _offered(spark, data_dir, *columns):
    return ledger.offered_tokens(read_table(spark, data_dir, "node_tokens"), read_table(spark, data_dir, "node_sources"), *columns)


def central_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tokens that the central table lacks, and records whose node no longer offers the token."""
    return ledger.central_gaps(_offered(spark, data_dir), _records(spark, data_dir))


def ownership_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tokens that the nodes report as held by more than one owner."""
    return ledger.ownership_conflicts(_offered(spark, data_dir, "did"))


def token_families(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every token with the family it belongs to through parent references."""
    return ledger.token_families(read_table(spark, data_dir, "node_tokens"))


def current_owners(spark: SparkSession, data_dir: str) -> DataFrame:
    """The owner of every token by its newest record, and the nodes that name another."""
    return ledger.current_owners(_records(spark, data_dir))


def duplicate_serials(spark: SparkSession, data_dir: str) -> DataFrame:
    """Token name and number pairs that several tokens claim."""
    return ledger.duplicate_serials(_records(spark, data_dir))


def token_lookup(spark: SparkSession, data_dir: str, token_ids: list[str] | None = None) -> DataFrame:
    """All records of the given tokens, by default those with the smallest and the largest id."""
    records = _records(spark, data_dir)
    if token_ids is None:
        token_ids = [i for i in records.agg(F.min("token_id"), F.max("token_id")).first() if i is not None]
    return ledger.token_lookup(records, token_ids)


def unsynced_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Node files that changed after every sync of their rows."""
    return ledger.unsynced_changes(_files(spark, data_dir), _records(spark, data_dir))


# --- merges, maintenance and sync runs -------------------------------------------------------------------

def _fleet(spark, data_dir) -> sync.Fleet:
    return sync.Fleet(read_table(spark, data_dir, "node_sources"), read_table(spark, data_dir, "node_tokens"),
                      read_table(spark, data_dir, "store_dirs"), read_table(spark, data_dir, "store_objects"))


def checkpoint_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Checkpoints refreshed from the records held for each listed file."""
    files = read_table(spark, data_dir, "node_sources").select(F.col("path").alias("db_path"),
                                                               F.col("modification_time").alias("db_last_modified"))
    return merge.upsert_checkpoints(read_table(spark, data_dir, "processed_sources"), files, _records(spark, data_dir))


def session_record(spark: SparkSession, data_dir: str) -> DataFrame:
    """One session row per run built from the run's events."""
    return merge.sessions_from_events(read_table(spark, data_dir, "run_events"))


def record_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """The latest row of each logical record key."""
    return merge.dedup_latest(_records(spark, data_dir))


def failed_session_purge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessions without the interrupted and failed runs."""
    return merge.purge_sessions(read_table(spark, data_dir, "sync_sessions"))


def lock_cleanup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Records without those whose fetch failed on a store lock."""
    return merge.purge_for_retry(_records(spark, data_dir))


def essential_sync(spark: SparkSession, data_dir: str) -> DataFrame:
    """The records table after a metadata-only merge of every readable node file."""
    return sync.plan_essential(_records(spark, data_dir), _fleet(spark, data_dir))


def token_info_sync(spark: SparkSession, data_dir: str) -> DataFrame:
    """Token info after upserting the parsed payload of every fungible token id found on the nodes."""
    return sync.plan_info(read_table(spark, data_dir, "token_info"), read_table(spark, data_dir, "node_ft_ids"),
                          read_table(spark, data_dir, "store_objects"))


def repair_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """Row counts before and after deduplication, checkpoint reset and session purge."""
    return maintenance.repair_counts(_records(spark, data_dir), read_table(spark, data_dir, "processed_sources"),
                                     read_table(spark, data_dir, "sync_sessions"))


def store_reset(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows each table loses when records and checkpoints are emptied."""
    tables = {n: read_table(spark, data_dir, n) for n in ("token_records", "processed_sources", "sync_sessions")}
    return maintenance.reset_report(tables, "records")


def _new_store(spark, data_dir):
    return store_from_tables(spark, f"{work_dir(spark).rstrip('/')}/tokenfleet-sync-{uuid.uuid4().hex}", data_dir)


def _sync_run(spark, data_dir, full):
    return sync.run_incremental(_new_store(spark, data_dir), _fleet(spark, data_dir), full=full)


def forced_refetch(spark: SparkSession, data_dir: str) -> DataFrame:
    """The records table after every payload has been fetched again, with the recorded attempts as the stores' answers."""
    store = _new_store(spark, data_dir)
    sync.run_refetch(store)
    return store.read("token_records")


def backup_restore(spark: SparkSession, data_dir: str) -> DataFrame:
    """The records table after the central tables were backed up, lost and restored from the backup."""
    store = _new_store(spark, data_dir)
    folder = f"{store.root}-backup"
    saved = maintenance.write_backup(store, folder)
    for name in maintenance.BACKUP_TABLES:
        store.empty(name)
    restored = maintenance.restore_backup(store, folder)
    for name, rows in saved.items():
        log.info("%s: %d rows in the backup, %d after the restore", name, rows, restored[name])
    return store.read("token_records")


def close_stale_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """All sync sessions after closing those whose run stopped without closing its row."""
    return maintenance.run_close_stale(_new_store(spark, data_dir), read_table(spark, data_dir, "run_events"))


def incremental_sync(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sync changed node files into the records table and return the run's session row.  The run commits into a
    store under ``spark.checkpoint.dir`` that starts from the tables of ``data_dir``."""
    return _sync_run(spark, data_dir, full=False)


def full_resync(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clear records and checkpoints, then sync every node file; returns the session row."""
    return _sync_run(spark, data_dir, full=True)


# --- log analytics ---------------------------------------------------------------------------------------

def _lines(spark, data_dir):
    return read_table(spark, data_dir, "log_lines")


def log_parse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every log line split into timestamp, level, component, operation, correlation id and message."""
    return logs.parse_logs(_lines(spark, data_dir))


def progress_samples(spark: SparkSession, data_dir: str) -> DataFrame:
    """Percent, records and rate of every progress line of the main logs."""
    return logs.progress_samples(_lines(spark, data_dir))


def operation_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Success and failure counts and rates of fetch, SQL and validation lines."""
    return logs.operation_outcomes(_lines(spark, data_dir))


def bulk_insert_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Time and row count of every completed bulk insert."""
    return logs.bulk_insert_events(_lines(spark, data_dir))


def error_patterns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Error and critical lines of the main logs by the first keyword in the line."""
    return logs.error_patterns(_lines(spark, data_dir))


def error_timeline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Error events of the last 24 hours with the stack-trace lines that follow them."""
    return logs.error_timeline(_lines(spark, data_dir))


def errors_by_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recent error events counted by type, from keywords in the message."""
    return logs.errors_by_type(logs.error_events(_lines(spark, data_dir)))


def errors_by_component(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five components with the most recent error events."""
    return logs.errors_by_component(logs.error_events(_lines(spark, data_dir)))


def top_error_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recent error events counted by the first 100 characters of their message."""
    return logs.top_error_messages(logs.error_events(_lines(spark, data_dir)))


def correlation_chains(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recent error events grouped by correlation id, in log order."""
    return logs.correlation_chains(logs.error_events(_lines(spark, data_dir)))


def hourly_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean, minimum and maximum processing rate per clock hour of the main logs."""
    return logs.hourly_rates(logs.progress_samples(_lines(spark, data_dir)))


def log_health_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """The log summary: totals, success rates, error rate and four warning flags."""
    return logs.health_report(_lines(spark, data_dir))


def log_report_sections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validation pass rate, top error types and components, and hourly rates of the logs, in one table."""
    return log_report.report_sections(_lines(spark, data_dir))


def latest_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per machine and day: last progress line, last session start, completed sources and latest rate."""
    return logs.latest_status(_lines(spark, data_dir))


def error_signatures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per error log: line count, last five lines and the three most frequent error signatures."""
    return logs.error_signatures(_lines(spark, data_dir))


def recent_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Of each main log's last 50 lines, the last ten that match the activity pattern."""
    return logs.recent_activity(_lines(spark, data_dir))


# Term searched by default: the prefix every content id starts with, so the search lists every line that
# names a token.
DEFAULT_SEARCH_TERM = "Qm"


def token_log_search(spark: SparkSession, data_dir: str, term: str = DEFAULT_SEARCH_TERM) -> DataFrame:
    """Every log line mentioning ``term``, across all log files."""
    return logs.search_logs(_lines(spark, data_dir), term)


# --- ordered windows -------------------------------------------------------------------------------------

def batch_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per file, its records in 1,000-row batches with fetch counts and a write-error flag."""
    return windows.batch_summary(_records(spark, data_dir))


def source_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per listed database file, totals over its clean batches and whether it succeeded."""
    return windows.source_summary(_records(spark, data_dir), _files(spark, data_dir))


def progress_eta(spark: SparkSession, data_dir: str) -> DataFrame:
    """Running count, average rate and time remaining for each progress event of a run."""
    return windows.progress_eta(read_table(spark, data_dir, "run_events"))


def recent_error_breakdown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per run, error types among the last ten of its first 1,000 errors."""
    return windows.recent_error_breakdown(read_table(spark, data_dir, "run_events"))


# --- streams ---------------------------------------------------------------------------------------------

def _stream_base(spark, name):
    return f"{work_dir(spark).rstrip('/')}/tokenfleet-{name}-{uuid.uuid4().hex}"


def stream_hourly_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hourly rate statistics per machine from log lines read as a stream."""
    lines = _lines(spark, data_dir)
    base = _stream_base(spark, "hourly-rates")
    stream = read_stream(spark, data_dir, lines.schema, "log_lines.parquet")
    return rates.start(stream, TableStore(spark, f"{base}/store"), f"{base}/checkpoint")


def progress_throttle(spark: SparkSession, data_dir: str) -> DataFrame:
    """Progress events passed on per machine at most once every 300 s of event time."""
    events = read_table(spark, data_dir, "run_events")
    base = _stream_base(spark, "throttle")
    stream = read_stream(spark, data_dir, events.schema, "run_events.parquet")
    return throttle.start(stream, TableStore(spark, f"{base}/store"), f"{base}/checkpoint")


def run_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Alert rows from the run event stream, written to a sink table that survives restarts."""
    events = read_table(spark, data_dir, "run_events")
    base = _stream_base(spark, "alerts")
    stream = read_stream(spark, data_dir, events.schema, "run_events.parquet")
    return alerts.start(stream, TableStore(spark, f"{base}/store"), f"{base}/checkpoint")


def stream_sync(spark: SparkSession, data_dir: str) -> DataFrame:
    """The records table after syncing node rows that arrive as a stream, one committed batch at a time."""
    fleet = _fleet(spark, data_dir)
    base = _stream_base(spark, "sync")
    store = store_from_tables(spark, f"{base}/store", data_dir)
    stream = read_stream(spark, data_dir, fleet.tokens.schema, "node_tokens.parquet")
    return sync_stream.start(stream, store, fleet, f"{base}/checkpoint")


# --- added audits ----------------------------------------------------------------------------------------

def fetch_attempt_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per content store, first-try, recovered and failing keys and mean attempts."""
    return audit.fetch_attempt_profile(read_table(spark, data_dir, "store_objects"))


def owner_concentration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Owners with the most record rows and their share of the table."""
    return reports.owner_concentration(_records(spark, data_dir))


def stale_checkpoints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Checkpoints older than a week whose file changed since."""
    return audit.stale_checkpoints(read_table(spark, data_dir, "processed_sources"), _files(spark, data_dir),
                                   DEFAULT_NOW)


def node_divergence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per node, conflicted tokens it holds and those where it disagrees with the majority payload."""
    return reports.node_divergence(_records(spark, data_dir))


def fetch_latency_by_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per content store, retried keys and the time between first and final fetch attempts."""
    return audit.fetch_latency_by_store(read_table(spark, data_dir, "store_objects"))


def store_outages(spark: SparkSession, data_dir: str, min_tokens: int = 3) -> DataFrame:
    """Times when a content store answered no fetch, over several tokens."""
    return audit.store_outages(read_table(spark, data_dir, "store_objects"), min_tokens)
