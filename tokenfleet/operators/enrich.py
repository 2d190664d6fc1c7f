"""Joins that connect node files, checkpoints, content stores and fetch outcomes.

Lookups that a single-machine tool does with dictionaries and path walks are equi-joins here: a file's
candidate store folders are exploded into rows and joined with the store listing, and a record's payload
comes from a join with the final fetch attempt of its store key.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.paths import ancestor_folders, last_segment, node_name
from ..functions.text import strip_ws
from ..functions.time import epoch_seconds_floor, seconds_between
from ..schemas import DEFAULT_STORE_FALLBACKS, NO_STORE_ERROR, STORE_MARKERS, UNKNOWN_ERROR

STORE_KEY = ("source_ip", "ipfs_path", "token_id")


def database_files(sources: DataFrame, file_name: str = "tokens.db") -> DataFrame:
    """Listed files whose last path segment is ``file_name``, with their node name."""
    return (sources.where(last_segment(F.col("path")) == F.lit(file_name))
            .select(F.col("path").alias("db_path"), F.col("modification_time").alias("db_last_modified"),
                    "source_ip", node_name(F.col("path")).alias("node_name")))


def changed_sources(files: DataFrame, checkpoints: DataFrame) -> DataFrame:
    """Files with no checkpoint ('new') or a newer whole-second mtime than the checkpoint ('changed')."""
    cp = checkpoints.select("db_path", "last_modified")
    joined = files.join(cp, "db_path", "left")
    reason = (F.when(F.col("last_modified").isNull(), F.lit("new"))
              .when(epoch_seconds_floor(F.col("db_last_modified")) > epoch_seconds_floor(F.col("last_modified")),
                    F.lit("changed")))
    return (joined.withColumn("reason", reason).where(F.col("reason").isNotNull())
            .select("db_path", F.col("db_last_modified").alias("modification_time"), "last_modified", "reason"))


def valid_stores(store_dirs: DataFrame, markers=STORE_MARKERS) -> DataFrame:
    """Distinct (machine, folder) pairs of store folders holding at least one marker entry."""
    return (store_dirs.where(F.arrays_overlap("entries", F.array(*[F.lit(m) for m in markers])))
            .select("source_ip", F.col("dir_path").alias("store")).distinct())


def resolve_stores(files: DataFrame, store_dirs: DataFrame, fallbacks=DEFAULT_STORE_FALLBACKS,
                   levels: int = 10) -> DataFrame:
    """Give each file the nearest valid ``.ipfs`` folder above it on its machine, else the first valid
    fallback, else NULL (column ``ipfs_path``).

    Candidates are ranked rows (level 0 = the file's own folder, fallbacks after the walk), joined with the
    valid stores on (machine, folder); the lowest ranked hit wins.  A file has at most ``levels`` +
    ``len(fallbacks)`` candidates, so the explode is bounded per row.
    """
    walk = F.transform(ancestor_folders(F.col("db_path"), levels),
                       lambda s: F.struct(s["level"].alias("rank"), F.concat(s["folder"], F.lit("/.ipfs")).alias("store")))
    extra = F.array(*[F.struct(F.lit(levels + i).alias("rank"), F.lit(f).alias("store"))
                      for i, f in enumerate(fallbacks)]) if fallbacks else F.array().cast(
        "array<struct<rank:int,store:string>>")
    candidates = (files.select("db_path", "source_ip", F.explode(F.concat(walk, extra)).alias("c"))
                  .select("db_path", "source_ip", "c.rank", "c.store"))
    hits = (candidates.join(valid_stores(store_dirs), ["source_ip", "store"], "inner")
            .groupBy("db_path").agg(F.min_by("store", "rank").alias("ipfs_path")))
    return files.join(hits, "db_path", "left")


def store_coverage(mapping: DataFrame) -> DataFrame:
    """Files and distinct nodes per (machine, store); files without a store form the NULL store group."""
    return (mapping.groupBy("source_ip", F.col("ipfs_path").alias("store"))
            .agg(F.count(F.lit(1)).alias("files"), F.count_distinct("node_name").alias("nodes")))


def sources_without_store(mapping: DataFrame) -> DataFrame:
    return mapping.where(F.col("ipfs_path").isNull())


def checkpoint_audit(files: DataFrame, checkpoints: DataFrame) -> DataFrame:
    """Listed files against checkpoints: missing, orphan, drift (1 s or more) or current."""
    cp = checkpoints.select("db_path", "last_modified", "record_count", F.lit(True).alias("__cp"))
    listed = files.select("db_path", "db_last_modified", F.lit(True).alias("__listed")).distinct()
    joined = listed.join(cp, "db_path", "full")
    drift = seconds_between(F.col("last_modified"), F.col("db_last_modified"))
    status = (F.when(F.col("__cp").isNull(), F.lit("missing"))
              .when(F.col("__listed").isNull(), F.lit("orphan"))
              .when(F.abs(drift) >= 1, F.lit("drift"))
              .otherwise(F.lit("current")))
    return joined.select("db_path", status.alias("status"), drift.alias("drift_seconds"), "record_count")


# --- content ---------------------------------------------------------------------------------------------

def final_attempts(objects: DataFrame) -> DataFrame:
    """The highest attempt of every store key.  Repeated rows are copies, so taking the attempt with
    ``max_by`` needs no de-duplication and aggregates partially before the shuffle on the key."""
    return (objects.groupBy(*STORE_KEY)
            .agg(F.max_by(F.struct("ok", "data", "error", "fetched_at", "attempt"), "attempt").alias("f"))
            .select(*STORE_KEY, "f.*"))


def enrich_content(records: DataFrame, finals: DataFrame) -> DataFrame:
    """Set ``ipfs_data``, ``ipfs_fetched`` and ``ipfs_error`` of each record from its store key's final
    attempt (see :func:`final_attempts`).  Records without a store or id keep their fixed outcomes."""
    f = finals.select(*STORE_KEY, F.col("ok").alias("__ok"), F.col("data").alias("__data"),
                      F.col("error").alias("__error"))
    joined = records.drop("ipfs_data", "ipfs_fetched", "ipfs_error").join(f, list(STORE_KEY), "left")
    no_store, no_id = F.col("ipfs_path").isNull(), F.col("token_id").isNull()
    ok = F.coalesce(F.col("__ok"), F.lit(False))
    data = F.when(~no_store & ~no_id & ok, F.nullif(strip_ws(F.col("__data")), F.lit("")))
    fetched = ~no_store & ~no_id & ok
    error = (F.when(no_store, F.lit(NO_STORE_ERROR))
             .when(no_id, F.lit(None))
             .when(ok, F.lit(None))
             .when(F.col("__ok").isNotNull(), F.coalesce(F.substring("__error", 1, 500), F.lit(UNKNOWN_ERROR)))
             .otherwise(F.lit(UNKNOWN_ERROR)))
    return joined.select(*[c for c in joined.columns if not c.startswith("__")],
                         data.alias("ipfs_data"), fetched.alias("ipfs_fetched"), error.cast("string").alias("ipfs_error"))


def refresh_content(records: DataFrame, finals: DataFrame) -> DataFrame:
    """Records after their payloads have been fetched once more, with the outcomes in ``finals``.

    A failed fetch never costs a stored payload: a record that was fetched before then stays as it is, and any other keeps its data and
    gets the new error."""
    held = F.struct("ipfs_data", "ipfs_fetched", "ipfs_error")
    fresh = enrich_content(records.withColumn("held", held), finals)
    ok, stays = F.col("ipfs_fetched"), ~F.col("ipfs_fetched") & F.coalesce("held.ipfs_fetched", F.lit(False))
    return (fresh.withColumns({"ipfs_data": F.when(ok, F.col("ipfs_data")).otherwise(F.col("held.ipfs_data")),
                               "ipfs_fetched": ok | stays,
                               "ipfs_error": F.when(stays, F.col("held.ipfs_error")).otherwise(F.col("ipfs_error"))})
            .select(*records.columns))


def pending_content(tokens: DataFrame, stores: DataFrame, objects: DataFrame) -> DataFrame:
    """Store keys of ``tokens (token_id, db_path)`` that no fetch has delivered yet, with the attempts made and the last error.

    ``stores (db_path, source_ip, ipfs_path)`` names each file's content store; tokens of files without one are left out."""
    keys = tokens.select("token_id", "db_path").join(stores.where(F.col("ipfs_path").isNotNull()).select("db_path", "source_ip", "ipfs_path"), "db_path")
    tried = objects.groupBy(*STORE_KEY).agg(F.count_distinct("attempt").alias("attempts"),
                                            F.max_by(F.struct("ok", "error"), "attempt").alias("__final"))
    return (keys.select(*STORE_KEY).distinct().join(tried, list(STORE_KEY), "left")
            .where(~F.coalesce("__final.ok", F.lit(False)))
            .select(*STORE_KEY, F.coalesce("attempts", F.lit(0)).cast("bigint").alias("attempts"), F.col("__final.error").alias("last_error")))


def conflicting_payloads(rows: DataFrame) -> DataFrame:
    """Tokens with more than one distinct payload among rows that have one; nodes counted over those rows."""
    with_payload = rows.where(F.col("payload").isNotNull())
    return (with_payload.groupBy("token_id")
            .agg(F.count_distinct("node_name").alias("node_count"),
                 F.count_distinct("payload").alias("unique_payloads"),
                 F.array_sort(F.collect_set("node_name")).alias("nodes"))
            .where(F.col("unique_payloads") > 1))




# --- expected-result SQL -----------------------------------------------------------------------------

def store_mapping_sql(file_filter: str) -> str:
    """SQL common table expressions ``files`` and ``mapping`` (file -> nearest valid store) for the listed
    files that satisfy ``file_filter``."""
    return f"""
files AS (SELECT path AS db_path, source_ip, string_split(path, '/') AS parts, modification_time, table_columns
          FROM node_sources WHERE {file_filter}),
cand AS (SELECT db_path, source_ip, k AS rank, array_to_string(parts[1:len(parts) - 1 - k], '/') || '/.ipfs' AS store
         FROM files, range(0, 10) t(k) WHERE len(parts) - 1 - k >= 1
         UNION ALL SELECT db_path, source_ip, 10, '/root/.ipfs' FROM files),
valid AS (SELECT DISTINCT source_ip, dir_path AS store FROM store_dirs
          WHERE len(list_intersect(entries, ['config', 'datastore', 'keystore', 'blocks', 'version'])) > 0),
best AS (SELECT db_path, arg_min(store, rank) AS ipfs_path FROM cand JOIN valid USING (source_ip, store) GROUP BY db_path),
mapping AS (SELECT f.db_path, f.source_ip, CASE WHEN len(parts) >= 3 THEN parts[len(parts) - 2] END AS node_name,
                   b.ipfs_path, f.modification_time, f.table_columns
            FROM files f LEFT JOIN best b USING (db_path))"""


_DB_FILES = "regexp_extract(path, '([^/]*)$', 1) = 'tokens.db'"

STORE_RESOLUTION_SQL = "WITH" + store_mapping_sql(_DB_FILES) + """
SELECT db_path, source_ip, node_name, ipfs_path FROM mapping
"""

STORE_COVERAGE_SQL = "WITH" + store_mapping_sql(_DB_FILES) + """
SELECT source_ip, ipfs_path AS store, count(*) AS files, count(DISTINCT node_name) AS nodes FROM mapping GROUP BY ALL
"""

CHANGED_SOURCES_SQL = """
SELECT s.path AS db_path, s.modification_time, p.last_modified,
       CASE WHEN p.db_path IS NULL THEN 'new' ELSE 'changed' END AS reason
FROM node_sources s LEFT JOIN processed_sources p ON p.db_path = s.path
WHERE regexp_extract(s.path, '([^/]*)$', 1) = 'tokens.db'
  AND (p.db_path IS NULL OR date_trunc('second', s.modification_time) > date_trunc('second', p.last_modified))
"""

CHECKPOINT_AUDIT_SQL = """
WITH f AS (SELECT path AS db_path, modification_time FROM node_sources WHERE regexp_extract(path, '([^/]*)$', 1) = 'tokens.db')
SELECT coalesce(f.db_path, p.db_path) AS db_path,
       CASE WHEN p.db_path IS NULL THEN 'missing' WHEN f.db_path IS NULL THEN 'orphan'
            WHEN abs(epoch_us(f.modification_time) - epoch_us(p.last_modified)) >= 1000000 THEN 'drift'
            ELSE 'current' END AS status,
       (epoch_us(f.modification_time) - epoch_us(p.last_modified)) / 1e6 AS drift_seconds,
       p.record_count
FROM f FULL OUTER JOIN processed_sources p ON p.db_path = f.db_path
"""

CONTENT_ENRICHMENT_SQL = r"""
WITH f AS (SELECT source_ip, ipfs_path, token_id, arg_max(ok, attempt) AS ok, arg_max(data, attempt) AS data,
                  arg_max(error, attempt) AS error
           FROM (SELECT DISTINCT source_ip, ipfs_path, token_id, attempt, ok, data, error FROM store_objects) GROUP BY ALL)
SELECT r.id,
  CASE WHEN r.ipfs_path IS NULL OR r.token_id IS NULL THEN NULL
       WHEN f.ok THEN nullif(regexp_replace(f.data, '^[\pZ\t\n\x0b\x0c\r\x1c-\x1f\x85]+|[\pZ\t\n\x0b\x0c\r\x1c-\x1f\x85]+$', '', 'g'), '') END AS ipfs_data,
  CASE WHEN r.ipfs_path IS NULL OR r.token_id IS NULL THEN false ELSE coalesce(f.ok, false) END AS ipfs_fetched,
  CASE WHEN r.ipfs_path IS NULL THEN 'No IPFS path found' WHEN r.token_id IS NULL THEN NULL
       WHEN f.ok THEN NULL WHEN f.ok = false THEN coalesce(left(f.error, 500), 'Unknown error')
       ELSE 'Unknown error' END AS ipfs_error
FROM token_records r LEFT JOIN f ON f.source_ip = r.source_ip AND f.ipfs_path = r.ipfs_path AND f.token_id = r.token_id
"""

SOURCE_DISCOVERY_SQL = """
SELECT path AS db_path, modification_time AS db_last_modified, source_ip,
       CASE WHEN len(string_split(path, '/')) >= 3 THEN string_split(path, '/')[-3] END AS node_name
FROM node_sources WHERE regexp_extract(path, '([^/]*)$', 1) = 'tokens.db'
"""


FORCED_REFETCH_SQL = r"""
WITH f AS (SELECT source_ip, ipfs_path, token_id, max(attempt) AS n, arg_max(coalesce(ok, false), attempt) AS ok FROM store_objects GROUP BY ALL),
a AS (SELECT DISTINCT f.*, o.data, o.error FROM f JOIN store_objects o USING (source_ip, ipfs_path, token_id) WHERE o.attempt = f.n),
j AS (SELECT r.*, coalesce(a.ok, false) AS good, coalesce(r.ipfs_fetched, false) AS had, a.data, a.error
      FROM token_records r LEFT JOIN a USING (source_ip, ipfs_path, token_id))
SELECT id, source_ip, node_name, did, token_id, created_at, updated_at, token_status, parent_token_id, token_value,
       CASE WHEN good THEN nullif(regexp_replace(data, '^[\pZ\t\n\x0b\x0c\r\x1c-\x1f\x85]+|[\pZ\t\n\x0b\x0c\r\x1c-\x1f\x85]+$', '', 'g'), '')
            ELSE ipfs_data END AS ipfs_data,
       good OR had AS ipfs_fetched,
       CASE WHEN good THEN NULL WHEN had THEN ipfs_error WHEN ipfs_path IS NULL THEN 'No IPFS path found' WHEN token_id IS NULL THEN NULL
            ELSE coalesce(substr(error, 1, 500), 'Unknown error') END AS ipfs_error,
       db_path, ipfs_path, db_last_modified, synced_at
FROM j
"""
