"""Reconciliation reports over the central records table, checkpoints, sessions and token info.

Every report is an exact aggregate expressed with DataFrame operations, so Catalyst prunes the scan to the
columns used and aggregates partially before the shuffle.  Reports that rank rows keep a limit only where
the ranking is the report (top-k).  SQL stating each report's expected result sits beside it and is used by the tests.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.text import int32_or_null
from ..functions.time import DEFAULT_NOW, minus_hours, whole_seconds_between, seconds_between, ts_literal
from ..schemas import RECORD_COLUMNS


def _rate(success, total):
    """round(100 * success / total, 2), half away from zero; NULL when total is 0 or NULL."""
    return F.round(F.try_divide(F.lit(100.0) * success, total), 2)


def _fetched(col="ipfs_fetched"):
    return F.coalesce(F.col(col), F.lit(False))


# --- duplicates and inventory ----------------------------------------------------------------------------

def duplicate_summary(records: DataFrame) -> DataFrame:
    """Total rows, distinct non-NULL token ids and the surplus (NULL ids and copies on other nodes count)."""
    return (records.agg(F.count(F.lit(1)).alias("total_rows"), F.count_distinct("token_id").alias("distinct_tokens"))
            .withColumn("duplicates", F.col("total_rows") - F.col("distinct_tokens")))


DUPLICATE_SUMMARY_SQL = """
SELECT count(*) AS total_rows, count(DISTINCT token_id) AS distinct_tokens,
       count(*) - count(DISTINCT token_id) AS duplicates
FROM token_records
"""


def duplicate_keys(records: DataFrame, keys=("token_id", "source_ip", "node_name")) -> DataFrame:
    """Logical keys held by more than one row; NULL token ids group together per machine and node."""
    return (records.groupBy(*keys).agg(F.count(F.lit(1)).alias("copies"))
            .where(F.col("copies") > 1))


DUPLICATE_KEYS_SQL = """
SELECT token_id, source_ip, node_name, count(*) AS copies
FROM token_records GROUP BY token_id, source_ip, node_name HAVING count(*) > 1
"""


def node_inventory(records: DataFrame) -> DataFrame:
    """Per node name: rows, distinct tokens and first and last sync."""
    return records.groupBy("node_name").agg(
        F.count(F.lit(1)).alias("record_count"),
        F.count_distinct("token_id").alias("unique_tokens"),
        F.min("synced_at").alias("first_sync"),
        F.max("synced_at").alias("last_sync"),
    )


NODE_INVENTORY_SQL = """
SELECT node_name, count(*) AS record_count, count(DISTINCT token_id) AS unique_tokens,
       min(synced_at) AS first_sync, max(synced_at) AS last_sync
FROM token_records GROUP BY node_name
"""


def approx_node_inventory(records: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Per node inventory with a HyperLogLog++ distinct-token estimate.

    The sketch is merged map-side, so a node holding a third of all rows costs one small sketch per task
    instead of a shuffle of its distinct ids.  ``rsd`` is the sketch's relative standard deviation; 0.01 keeps
    the estimate well inside 5% of the exact count.
    """
    return records.groupBy("node_name").agg(
        F.count(F.lit(1)).alias("record_count"),
        F.approx_count_distinct("token_id", rsd).cast("double").alias("approx_unique_tokens"),
        F.min("synced_at").alias("first_sync"),
        F.max("synced_at").alias("last_sync"),
    )


def record_counts(records: DataFrame) -> DataFrame:
    """Rows per (machine, file), per machine (file NULL) and overall (both NULL) in one rollup."""
    return (records.rollup("source_ip", "db_path").agg(F.count(F.lit(1)).alias("records")))


RECORD_COUNTS_SQL = """
SELECT source_ip, db_path, count(*) AS records FROM token_records GROUP BY ROLLUP (source_ip, db_path)
"""


def fetch_health(records: DataFrame, by=("node_name",)) -> DataFrame:
    """Fetch success per group: total, success, failed (false and NULL) and rate in percent."""
    return (records.groupBy(*by)
            .agg(F.count(F.lit(1)).alias("total"), F.count_if(_fetched()).alias("success"))
            .withColumn("failed", F.col("total") - F.col("success"))
            .withColumn("success_rate", _rate(F.col("success"), F.col("total"))))


FETCH_HEALTH_SQL = """
SELECT node_name, count(*) AS total, count(*) FILTER (WHERE ipfs_fetched) AS success,
       count(*) - count(*) FILTER (WHERE ipfs_fetched) AS failed,
       round(100.0 * count(*) FILTER (WHERE ipfs_fetched) / count(*), 2) AS success_rate
FROM token_records GROUP BY node_name
"""


# --- replication and conflicts ---------------------------------------------------------------------------

def replicated_tokens(records: DataFrame) -> DataFrame:
    """Tokens whose rows span more than one node, with the nodes and the distinct payloads they returned."""
    per_token = (records.where(F.col("token_id").isNotNull())
                 .groupBy("token_id")
                 .agg(F.count_distinct("node_name").alias("node_count"),
                      F.array_sort(F.collect_set("node_name")).alias("nodes"),
                      F.array_sort(F.collect_set("ipfs_data")).alias("payloads"),
                      F.max(F.col("ipfs_data").isNull()).alias("has_null_payload")))
    return per_token.where(F.col("node_count") > 1)


REPLICATED_TOKENS_SQL = """
SELECT token_id, count(DISTINCT node_name) AS node_count,
       list_sort(list_distinct(list(node_name))) AS nodes,
       coalesce(list_sort(list_distinct(list(ipfs_data) FILTER (WHERE ipfs_data IS NOT NULL))), []) AS payloads,
       bool_or(ipfs_data IS NULL) AS has_null_payload
FROM token_records WHERE token_id IS NOT NULL
GROUP BY token_id HAVING count(DISTINCT node_name) > 1
"""


def content_conflicts(records: DataFrame) -> DataFrame:
    """Fetched tokens whose payload differs between rows: node count, distinct payload count and the nodes.

    Distinct aggregates are planned as one expand plus partial aggregation, so copies of a hot token collapse
    map-side before the shuffle on ``token_id``.
    """
    fetched = records.where(F.col("token_id").isNotNull() & F.col("ipfs_fetched"))
    return (fetched.groupBy("token_id")
            .agg(F.count_distinct("node_name").alias("node_count"),
                 F.count_distinct("ipfs_data").alias("unique_ipfs_data"),
                 F.array_sort(F.collect_set("node_name")).alias("nodes"))
            .where(F.col("unique_ipfs_data") > 1))


CONTENT_CONFLICTS_SQL = """
SELECT token_id, count(DISTINCT node_name) AS node_count, count(DISTINCT ipfs_data) AS unique_ipfs_data,
       list_sort(list_distinct(list(node_name))) AS nodes
FROM token_records WHERE token_id IS NOT NULL AND ipfs_fetched
GROUP BY token_id HAVING count(DISTINCT ipfs_data) > 1
"""


def payload_breakdown(records: DataFrame) -> DataFrame:
    """Fetched payloads counted by their three single-space separated fields (extra fields ignored)."""
    parts = F.split(F.col("ipfs_data"), " ")
    return (records.where(F.col("ipfs_fetched") & F.col("ipfs_data").isNotNull())
            .select(F.element_at(parts, 1).alias("token_name"),
                    int32_or_null(F.try_element_at(parts, F.lit(2))).alias("token_number"),
                    F.coalesce(F.try_element_at(parts, F.lit(3)), F.lit("")).alias("creator_did"))
            .groupBy("token_name", "token_number", "creator_did").agg(F.count(F.lit(1)).alias("count")))


PAYLOAD_BREAKDOWN_SQL = r"""
SELECT split_part(ipfs_data, ' ', 1) AS token_name,
       CASE WHEN regexp_full_match(split_part(ipfs_data, ' ', 2), '[+-]?[0-9]+')
            THEN TRY_CAST(split_part(ipfs_data, ' ', 2) AS INTEGER) END AS token_number,
       split_part(ipfs_data, ' ', 3) AS creator_did, count(*) AS count
FROM token_records WHERE ipfs_fetched AND ipfs_data IS NOT NULL
GROUP BY ALL
"""


# --- errors and freshness --------------------------------------------------------------------------------

def error_frequencies(records: DataFrame) -> DataFrame:
    """Counts per fetch error among records that were not fetched; NULL is a group."""
    return (records.where(F.col("ipfs_fetched") == F.lit(False))
            .groupBy("ipfs_error").agg(F.count(F.lit(1)).alias("count")))


ERROR_FREQUENCIES_SQL = """
SELECT ipfs_error, count(*) AS count FROM token_records WHERE ipfs_fetched = false GROUP BY ipfs_error
"""


def recent_error_counts(records: DataFrame, now=DEFAULT_NOW, hours: float = 24) -> DataFrame:
    """Counts per non-NULL fetch error among records synced after ``now - hours``."""
    return (records.where(F.col("ipfs_error").isNotNull() & (F.col("synced_at") > minus_hours(now, hours)))
            .groupBy("ipfs_error").agg(F.count(F.lit(1)).alias("error_count")))


RECENT_ERROR_COUNTS_SQL = """
SELECT ipfs_error, count(*) AS error_count FROM token_records
WHERE ipfs_error IS NOT NULL AND synced_at > TIMESTAMP '2024-06-01 00:00:00' - INTERVAL 24 HOUR
GROUP BY ipfs_error
"""


def null_profile(df: DataFrame, columns=None) -> DataFrame:
    """Total rows and NULL count for each column, computed in a single pass and unpivoted."""
    columns = list(columns or df.columns)
    counts = df.agg(F.count(F.lit(1)).alias("__total"),
                    *[F.count_if(F.col(c).isNull()).alias(f"n{i}") for i, c in enumerate(columns)])
    return counts.select(F.explode(F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.col("__total").alias("total"), F.col(f"n{i}").alias("nulls"))
        for i, c in enumerate(columns)])).alias("p")).select("p.*")


NULL_PROFILE_SQL = "\nUNION ALL\n".join(
    f"SELECT '{c}' AS column_name, count(*) AS total, count(*) - count({c}) AS nulls FROM token_records"
    for c in RECORD_COLUMNS)


def quality_summary(records: DataFrame, now=DEFAULT_NOW, by=("node_name",), hours: float = 24,
                    with_failures: bool = True) -> DataFrame:
    """Last ``hours`` of records per group: rows, fetch successes and failures, rows with validation errors."""
    recent = records.where(F.col("synced_at") > minus_hours(now, hours))
    out = (recent.groupBy(*by)
           .agg(F.count(F.lit(1)).alias("total_records"),
                F.count_if(_fetched()).alias("ipfs_success"),
                F.count_if(F.col("validation_errors").isNotNull()).alias("validation_errors")))
    if with_failures:
        out = out.withColumn("ipfs_failures", F.col("total_records") - F.col("ipfs_success"))
        return out.select(*by, "total_records", "ipfs_success", "ipfs_failures", "validation_errors")
    return out


QUALITY_SUMMARY_SQL = """
SELECT node_name, count(*) AS total_records, count(*) FILTER (WHERE ipfs_fetched) AS ipfs_success,
       count(*) - count(*) FILTER (WHERE ipfs_fetched) AS ipfs_failures,
       count(validation_errors) AS validation_errors
FROM token_records WHERE synced_at > TIMESTAMP '2024-06-01 00:00:00' - INTERVAL 24 HOUR
GROUP BY node_name
"""


def machine_quality_summary(records: DataFrame, now=DEFAULT_NOW, hours: float = 24) -> DataFrame:
    """:func:`quality_summary` per machine, without the failure column."""
    return quality_summary(records, now, by=("source_ip",), hours=hours, with_failures=False)


MACHINE_QUALITY_SUMMARY_SQL = """
SELECT source_ip, count(*) AS total_records, count(*) FILTER (WHERE ipfs_fetched) AS ipfs_success,
       count(validation_errors) AS validation_errors
FROM token_records WHERE synced_at > TIMESTAMP '2024-06-01 00:00:00' - INTERVAL 24 HOUR
GROUP BY source_ip
"""


def hourly_throughput(records: DataFrame, now=DEFAULT_NOW) -> DataFrame:
    """Records synced in the last day by hour of day, with the per-minute average."""
    return (records.where(F.col("synced_at") > minus_hours(now, 24))
            .groupBy(F.hour("synced_at").alias("hour"))
            .agg(F.count(F.lit(1)).alias("records_processed"))
            .withColumn("avg_records_per_minute", F.col("records_processed") / F.lit(60.0)))


HOURLY_THROUGHPUT_SQL = """
SELECT CAST(hour(synced_at) AS INTEGER) AS hour, count(*) AS records_processed, count(*) / 60.0 AS avg_records_per_minute
FROM token_records WHERE synced_at > TIMESTAMP '2024-06-01 00:00:00' - INTERVAL 1 DAY
GROUP BY 1
"""


def node_scorecard(records: DataFrame) -> DataFrame:
    """One health line per (machine, node): volume, distinct tokens, fetch success, duplicates, invalid rows
    and freshness, all from a single aggregation."""
    return (records.groupBy("source_ip", "node_name")
            .agg(F.count(F.lit(1)).alias("records"),
                 F.count_distinct("token_id").alias("unique_tokens"),
                 F.count_if(_fetched()).alias("fetched"),
                 F.max(F.col("token_id").isNull().cast("int")).alias("__has_null"),
                 F.count_if(F.size(F.coalesce("validation_errors", F.array())) > 0).alias("invalid_rows"),
                 F.max("synced_at").alias("last_sync"))
            .select("source_ip", "node_name", "records", "unique_tokens", "fetched",
                    _rate(F.col("fetched"), F.col("records")).alias("success_rate"),
                    (F.col("records") - F.col("unique_tokens") - F.col("__has_null")).alias("duplicate_rows"),
                    "invalid_rows", "last_sync"))


NODE_SCORECARD_SQL = """
SELECT source_ip, node_name, count(*) AS records, count(DISTINCT token_id) AS unique_tokens,
       count(*) FILTER (WHERE ipfs_fetched) AS fetched,
       round(100.0 * count(*) FILTER (WHERE ipfs_fetched) / count(*), 2) AS success_rate,
       count(*) - count(DISTINCT coalesce(token_id, chr(0) || 'null')) AS duplicate_rows,
       count(*) FILTER (WHERE len(validation_errors) > 0) AS invalid_rows,
       max(synced_at) AS last_sync
FROM token_records GROUP BY source_ip, node_name
"""


# --- token info ------------------------------------------------------------------------------------------

def recent_info_rate(info: DataFrame, now=DEFAULT_NOW) -> DataFrame:
    """Token info rows updated in the last hour, and per minute."""
    return (info.agg(F.count_if(F.col("last_updated") > minus_hours(now, 1)).alias("updated_last_hour"))
            .withColumn("per_minute", F.col("updated_last_hour") / F.lit(60.0)))


RECENT_INFO_RATE_SQL = """
SELECT count(*) FILTER (WHERE last_updated > TIMESTAMP '2024-06-01 00:00:00' - INTERVAL 1 HOUR) AS updated_last_hour,
       count(*) FILTER (WHERE last_updated > TIMESTAMP '2024-06-01 00:00:00' - INTERVAL 1 HOUR) / 60.0 AS per_minute
FROM token_info
"""


def name_distribution(info: DataFrame) -> DataFrame:
    """Fungible tokens per name, NULL as a group."""
    return info.groupBy("token_name").agg(F.count(F.lit(1)).alias("count"))


NAME_DISTRIBUTION_SQL = "SELECT token_name, count(*) AS count FROM token_info GROUP BY token_name"


def top_creators(info: DataFrame, n: int = 10) -> DataFrame:
    """The ``n`` creators with the most tokens; ties by creator ascending, NULL last."""
    return (info.groupBy("creator_did").agg(F.count(F.lit(1)).alias("token_count"))
            .orderBy(F.col("token_count").desc(), F.col("creator_did").asc_nulls_last()).limit(n))


TOP_CREATORS_SQL = """
SELECT creator_did, count(*) AS token_count FROM token_info GROUP BY creator_did
ORDER BY token_count DESC, creator_did ASC NULLS LAST LIMIT 10
"""


# --- checkpoints and sessions ----------------------------------------------------------------------------

def source_history(checkpoints: DataFrame) -> DataFrame:
    """Per checkpoint: counts, success rate (NULL without rows) and last processing time."""
    return checkpoints.select(
        "db_path", "record_count", "ipfs_success_count", "ipfs_fail_count",
        F.round(F.try_divide(F.lit(100.0) * F.col("ipfs_success_count"), F.nullif("record_count", F.lit(0))), 2)
        .alias("success_rate"),
        "last_processed")


SOURCE_HISTORY_SQL = """
SELECT db_path, record_count, ipfs_success_count, ipfs_fail_count,
       round(100.0 * ipfs_success_count / nullif(record_count, 0), 2) AS success_rate, last_processed
FROM processed_sources
"""


def session_performance(sessions: DataFrame) -> DataFrame:
    """Per session: whole-second duration, integer records per second and fetch success rate."""
    records = F.col("total_records_processed")
    return (sessions
            .withColumn("duration_seconds", whole_seconds_between(F.col("start_time"), F.col("end_time")))
            .select("session_id", "start_time", "end_time", "total_records_processed", "duration_seconds",
                    _int_div("total_records_processed", "duration_seconds").alias("records_per_second"),
                    F.try_divide(F.lit(100.0) * F.col("total_ipfs_success"), F.nullif(records, F.lit(0)))
                    .alias("ipfs_success_rate"),
                    "status"))


def _int_div(numerator: str, divisor: str):
    """Integer division truncating toward zero; NULL when the divisor is 0 or anything is NULL."""
    return F.expr(f"CASE WHEN {divisor} <> 0 THEN {numerator} div {divisor} END")


SESSION_PERFORMANCE_SQL = """
SELECT session_id, start_time, end_time, total_records_processed,
       epoch(date_trunc('second', end_time))::BIGINT - epoch(date_trunc('second', start_time))::BIGINT AS duration_seconds,
       CASE WHEN epoch(date_trunc('second', end_time))::BIGINT - epoch(date_trunc('second', start_time))::BIGINT <> 0 THEN
            total_records_processed // (epoch(date_trunc('second', end_time))::BIGINT
                  - epoch(date_trunc('second', start_time))::BIGINT) END AS records_per_second,
       100.0 * total_ipfs_success / nullif(total_records_processed, 0) AS ipfs_success_rate, status
FROM sync_sessions
"""


def active_sessions(sessions: DataFrame, now=DEFAULT_NOW) -> DataFrame:
    """Sessions still ``RUNNING`` with their records per whole second since start."""
    return (sessions.where(F.col("status") == "RUNNING")
            .withColumn("__elapsed", whole_seconds_between(F.col("start_time"), ts_literal(now)))
            .select("session_id", "source_ip", "start_time", "total_records_processed",
                    _int_div("total_records_processed", "__elapsed").alias("current_rate")))


ACTIVE_SESSIONS_SQL = """
SELECT session_id, source_ip, start_time, total_records_processed,
       CASE WHEN epoch(TIMESTAMP '2024-06-01 00:00:00')::BIGINT - epoch(date_trunc('second', start_time))::BIGINT <> 0 THEN
            total_records_processed // (epoch(TIMESTAMP '2024-06-01 00:00:00')::BIGINT
                  - epoch(date_trunc('second', start_time))::BIGINT) END AS current_rate
FROM sync_sessions WHERE status = 'RUNNING'
"""


def run_summary(sessions: DataFrame) -> DataFrame:
    """End-of-run report of finished sessions: counters, records per second and success rates."""
    records = F.coalesce("total_records_processed", F.lit(0))
    duration = seconds_between(F.col("start_time"), F.col("end_time"))
    denominator = F.greatest(records, F.lit(1)).cast("double")
    return (sessions.where(F.col("start_time").isNotNull() & F.col("end_time").isNotNull())
            .select("session_id", "status", records.alias("total_records_processed"),
                    duration.alias("duration_seconds"),
                    (records / F.greatest(duration, F.lit(1.0))).alias("records_per_second"),
                    (F.lit(100.0) * F.coalesce("total_ipfs_success", F.lit(0)) / denominator).alias("ipfs_success_rate"),
                    (F.lit(100.0) * (records - F.coalesce("total_sql_errors", F.lit(0))) / denominator)
                    .alias("sql_success_rate")))


RUN_SUMMARY_SQL = """
SELECT session_id, status, coalesce(total_records_processed, 0) AS total_records_processed,
       (epoch_us(end_time) - epoch_us(start_time)) / 1e6 AS duration_seconds,
       coalesce(total_records_processed, 0) / greatest((epoch_us(end_time) - epoch_us(start_time)) / 1e6, 1) AS records_per_second,
       100.0 * coalesce(total_ipfs_success, 0) / greatest(coalesce(total_records_processed, 0), 1) AS ipfs_success_rate,
       100.0 * (coalesce(total_records_processed, 0) - coalesce(total_sql_errors, 0))
             / greatest(coalesce(total_records_processed, 0), 1) AS sql_success_rate
FROM sync_sessions WHERE start_time IS NOT NULL AND end_time IS NOT NULL
"""


# --- newest rows -----------------------------------------------------------------------------------------

def _newest(df: DataFrame, n: int, tie_col: str, tie_desc: bool = True) -> DataFrame:
    tie = F.col(tie_col).desc() if tie_desc else F.col(tie_col).asc()
    return df.orderBy(F.col("synced_at").desc_nulls_last(), tie).limit(n)


def latest_records(records: DataFrame, n: int = 100) -> DataFrame:
    """The ``n`` most recently synced fetched records (top-k, ties to the highest id)."""
    return _newest(records.where(F.col("ipfs_fetched")), n, "id").select(
        "id", "node_name", "token_id", "ipfs_data", "ipfs_fetched", "synced_at")


LATEST_RECORDS_SQL = """
SELECT id, node_name, token_id, ipfs_data, ipfs_fetched, synced_at FROM token_records WHERE ipfs_fetched
ORDER BY synced_at DESC NULLS LAST, id DESC LIMIT 100
"""


def latest_info(info: DataFrame, n: int = 100) -> DataFrame:
    """The ``n`` most recently updated token info rows (ties by token id ascending)."""
    return info.orderBy(F.col("last_updated").desc_nulls_last(), F.col("token_id").asc()).limit(n)


LATEST_INFO_SQL = """
SELECT * FROM token_info ORDER BY last_updated DESC NULLS LAST, token_id ASC LIMIT 100
"""


def recent_records(records: DataFrame, now=DEFAULT_NOW, hours: float = 1, fetched_only: bool = True) -> DataFrame:
    """Records synced after ``now - hours`` (no limit), by default only those with a fetched payload."""
    recent = records.where(F.col("synced_at") > minus_hours(now, hours))
    return recent.where(F.col("ipfs_fetched")) if fetched_only else recent


RECENT_RECORDS_SQL = """
SELECT * FROM token_records WHERE ipfs_fetched AND synced_at > TIMESTAMP '2024-06-01 00:00:00' - INTERVAL 1 HOUR
"""


def failure_sample(records: DataFrame, n: int = 50) -> DataFrame:
    """The ``n`` most recent records whose fetch failed."""
    return _newest(records.where(F.col("ipfs_fetched") == F.lit(False)), n, "id")


FAILURE_SAMPLE_SQL = """
SELECT * FROM token_records WHERE ipfs_fetched = false ORDER BY synced_at DESC NULLS LAST, id DESC LIMIT 50
"""


def validation_failure_sample(records: DataFrame, n: int = 10) -> DataFrame:
    """The ``n`` most recent records carrying validation errors."""
    return _newest(records.where(F.size(F.coalesce("validation_errors", F.array())) > 0), n, "id")


VALIDATION_FAILURE_SAMPLE_SQL = """
SELECT * FROM token_records WHERE len(validation_errors) > 0 ORDER BY synced_at DESC NULLS LAST, id DESC LIMIT 10
"""


def owner_concentration(records: DataFrame, n: int = 20) -> DataFrame:
    """The ``n`` owners (did, NULL as a group) with the most record rows and their share of all rows in
    percent: the hot keys that skew per-owner work."""
    total = records.agg(F.count(F.lit(1)).alias("__total"))
    top = (records.groupBy("did").agg(F.count(F.lit(1)).alias("records"))
           .orderBy(F.col("records").desc(), F.col("did").asc_nulls_last()).limit(n))
    return (top.crossJoin(F.broadcast(total))
            .select("did", "records", F.round(F.lit(100.0) * F.col("records") / F.col("__total"), 2).alias("share")))


OWNER_CONCENTRATION_SQL = """
SELECT did, count(*) AS records, round(100.0 * count(*) / (SELECT count(*) FROM token_records), 2) AS share
FROM token_records GROUP BY did ORDER BY records DESC, did ASC NULLS LAST LIMIT 20
"""


def node_divergence(records: DataFrame) -> DataFrame:
    """Per node: among tokens whose fetched payload differs between nodes, how many the node holds and how
    many it holds with a payload other than the token's majority payload (the one most nodes returned, ties
    to the smallest payload).  Finds a node whose store drifts from the rest without pairing nodes up."""
    fetched = (records.where(F.col("token_id").isNotNull() & F.col("ipfs_fetched") & F.col("ipfs_data").isNotNull())
               .select("token_id", "node_name", "ipfs_data").distinct())
    votes = fetched.groupBy("token_id", "ipfs_data").agg(F.count(F.lit(1)).alias("nodes"))
    majority = (votes.groupBy("token_id")
                .agg(F.count(F.lit(1)).alias("payloads"),
                     F.min_by("ipfs_data", F.struct(-F.col("nodes"), F.col("ipfs_data"))).alias("majority"))
                .where(F.col("payloads") > 1))
    held = fetched.join(majority, "token_id", "inner")
    return (held.groupBy("node_name")
            .agg(F.count_distinct("token_id").alias("conflicted_tokens"),
                 F.count_distinct(F.when(F.col("ipfs_data") != F.col("majority"), F.col("token_id")))
                 .alias("diverging_tokens"))
            .withColumn("divergence_rate", _rate(F.col("diverging_tokens"), F.col("conflicted_tokens"))))


NODE_DIVERGENCE_SQL = """
WITH f AS (SELECT DISTINCT token_id, node_name, ipfs_data FROM token_records
           WHERE token_id IS NOT NULL AND ipfs_fetched AND ipfs_data IS NOT NULL),
v AS (SELECT token_id, ipfs_data, count(*) AS nodes FROM f GROUP BY ALL),
m AS (SELECT token_id, count(*) AS payloads, arg_min(ipfs_data, (-nodes, ipfs_data)) AS majority FROM v GROUP BY token_id
      HAVING count(*) > 1)
SELECT node_name, count(DISTINCT token_id) AS conflicted_tokens,
       count(DISTINCT CASE WHEN ipfs_data <> majority THEN token_id END) AS diverging_tokens,
       round(100.0 * count(DISTINCT CASE WHEN ipfs_data <> majority THEN token_id END) / count(DISTINCT token_id), 2)
           AS divergence_rate
FROM f JOIN m USING (token_id) GROUP BY node_name
"""
