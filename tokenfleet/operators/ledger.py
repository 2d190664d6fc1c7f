"""Audits of what the nodes report themselves: tokens missing centrally, tokens with several owners, token families and files
that a sync has not caught up with."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.paths import node_name
from ..functions.text import blank_to_null, is_blank, parse_payload_columns
from ..schemas import MISSING_COLUMN
from . import clean
from .graph import connected_components


def offered_tokens(tokens: DataFrame, sources: DataFrame, *columns: str) -> DataFrame:
    """Rows that a sync would copy from readable node files: ``token_id`` (never NULL), ``source_ip``, ``node_name``, ``db_path`` and
    the cleaned text ``columns``."""
    wanted = ["token_id", *columns]
    rows = clean.with_source(tokens.select("db_path", "token_status", *wanted), sources, ("source_ip",))
    cleaned = clean.normalize_strings(clean.filter_status(rows), wanted).where(F.col("token_id").isNotNull())
    return cleaned.select("token_id", "source_ip", node_name(F.col("db_path")).alias("node_name"), "db_path", *columns)


def central_gaps(offered: DataFrame, records: DataFrame) -> DataFrame:
    """Record keys that only the node files have (``missing``) or only the central table (``orphan``).

    Both sides are counted together in one aggregate, so repeated keys shrink before the shuffle."""
    key = ["source_ip", "node_name", "token_id"]
    sides = (offered.select(*key, F.lit(True).alias("offered"), F.lit(False).alias("held"))
             .unionByName(records.where(F.col("token_id").isNotNull()).select(*key, F.lit(False).alias("offered"), F.lit(True).alias("held"))))
    return (sides.groupBy(*key).agg(F.max("offered").alias("offered"), F.max("held").alias("held"))
            .where(F.col("offered") != F.col("held"))
            .select(*key, F.when(F.col("offered"), "missing").otherwise("orphan").alias("gap")))


def ownership_conflicts(offered: DataFrame) -> DataFrame:
    """Tokens of ``offered (token_id, did, source_ip, node_name)`` that are reported with more than one owner."""
    node = F.struct("source_ip", "node_name")
    return (offered.where(F.col("did").isNotNull()).groupBy("token_id")
            .agg(F.array_sort(F.collect_set("did")).alias("owners"), F.count_distinct(node).alias("node_count"))
            .where(F.size("owners") > 1)
            .select("token_id", F.size("owners").cast("bigint").alias("owner_count"), "owners", "node_count"))


def current_owners(records: DataFrame) -> DataFrame:
    """Who owns each token by its newest record, on how many nodes it lies, and how many of those last heard of another owner.

    The newest record has the latest ``updated_at``, then ``synced_at``, then the highest ``id``.  Every step is an aggregate that shrinks before its
    shuffle, so a token held by very many nodes needs no join and no window."""
    known = [~is_blank(F.col(c)) & (F.col(c) != MISSING_COLUMN) for c in ("token_id", "did")]
    age, state = F.struct("updated_at", "synced_at", "id"), F.struct("did", "token_status", "updated_at")
    on_nodes = (records.where(known[0] & known[1]).groupBy("token_id", "source_ip", "node_name")
                .agg(F.max(age).alias("age"), F.max_by(state, age).alias("state")))
    by_owner = (on_nodes.groupBy("token_id", "state.did")
                .agg(F.count(F.lit(1)).alias("nodes"), F.max("age").alias("age"), F.max_by("state", "age").alias("state")))
    return (by_owner.groupBy("token_id").agg(F.sum("nodes").alias("nodes"), F.max_by(F.struct("state", "nodes"), "age").alias("newest"))
            .select("token_id", "newest.state.*", "nodes", (F.col("nodes") - F.col("newest.nodes")).alias("stale_nodes")))


def duplicate_serials(records: DataFrame) -> DataFrame:
    """Token names and numbers that the fetched payloads of more than one token claim: ``token_name, token_number, tokens, creators``."""
    fetched = records.where(F.col("ipfs_fetched") & F.col("token_id").isNotNull() & F.col("ipfs_data").isNotNull()).select("token_id", "ipfs_data")
    claims = (parse_payload_columns(fetched, "ipfs_data").where("accepted").select("token_name", "token_number", "token_id", "creator_did").distinct())
    return (claims.groupBy("token_name", "token_number")
            .agg(F.array_sort(F.collect_set("token_id")).alias("tokens"), F.count_distinct("creator_did").alias("creators")).where(F.size("tokens") > 1))


def token_lookup(records: DataFrame, token_ids: list[str]) -> DataFrame:
    """Every record of the given tokens, ids compared exactly.  The ids reach the Parquet scan, which skips the pages of a store's files that can't hold them."""
    return records.where(F.col("token_id").isin(token_ids))


def token_families(tokens: DataFrame) -> DataFrame:
    """Every token with the smallest token id it is linked with through parents, over chains of any length and in either direction, and
    the number of tokens in that family."""
    links = tokens.select(blank_to_null(F.col("token_id")).alias("a"), blank_to_null(F.col("parent_token_id")).alias("b")).distinct()
    every = links.select(F.explode(F.array("a", "b")).alias("token_id")).where(F.col("token_id").isNotNull()).distinct()
    placed = (every.join(connected_components(links).withColumnRenamed("node", "token_id"), "token_id", "left")
              .select("token_id", F.coalesce("root", "token_id").alias("family")))
    sizes = placed.groupBy("family").agg(F.count(F.lit(1)).alias("family_size"))
    return placed.join(sizes, "family").select("token_id", "family", "family_size")


def unsynced_changes(files: DataFrame, records: DataFrame) -> DataFrame:
    """Node files that changed after every sync time of their rows in the central table, or that have no row with a sync time."""
    held = records.groupBy("db_path").agg(F.max("synced_at").alias("last_synced"), F.count(F.lit(1)).alias("records"))
    return (files.join(held, "db_path", "left")
            .where(F.col("last_synced").isNull() | (F.col("db_last_modified") > F.col("last_synced")))
            .select("db_path", "source_ip", F.col("db_last_modified").alias("modification_time"), "last_synced",
                    F.coalesce("records", F.lit(0)).cast("bigint").alias("records")))


# --- expected-result SQL -----------------------------------------------------------------------------

_WS = r"[\pZ\t\n\x0b\x0c\r\x1c-\x1f\x85]"
_CLEAN = "nullif(regexp_replace({c}, '^" + _WS + "+|" + _WS + "+$', '', 'g'), '')"
_OFFERED = f"""
offered AS (SELECT {_CLEAN.format(c="t.token_id")} AS token_id, {_CLEAN.format(c="t.did")} AS did, s.source_ip,
                   string_split(t.db_path, '/')[-3] AS node_name
            FROM node_tokens t JOIN node_sources s ON s.path = t.db_path
            WHERE len(s.table_columns) > 0 AND (NOT list_contains(s.table_columns, 'token_status') OR (
                  regexp_full_match({_CLEAN.format(c="t.token_status")}, '[+-]?[0-9]+')
                  AND TRY_CAST({_CLEAN.format(c="t.token_status")} AS DECIMAL(38,0)) IN (0, 1, 2, 3, 5, 9, 12, 13, 14, 15, 16, 17))))
"""

CENTRAL_GAPS_SQL = f"""
WITH {_OFFERED},
n AS (SELECT DISTINCT source_ip, node_name, token_id FROM offered WHERE token_id IS NOT NULL),
c AS (SELECT DISTINCT source_ip, node_name, token_id FROM token_records WHERE token_id IS NOT NULL)
SELECT *, 'missing' AS gap FROM (SELECT * FROM n EXCEPT SELECT * FROM c)
UNION ALL SELECT *, 'orphan' FROM (SELECT * FROM c EXCEPT SELECT * FROM n)
"""

OWNERSHIP_CONFLICTS_SQL = f"""
WITH {_OFFERED}
SELECT token_id, count(DISTINCT did) AS owner_count, list_sort(list(DISTINCT did)) AS owners,
       count(DISTINCT (source_ip, node_name)) AS node_count
FROM offered WHERE token_id IS NOT NULL AND did IS NOT NULL GROUP BY token_id HAVING count(DISTINCT did) > 1
"""

TOKEN_FAMILIES_SQL = f"""
WITH RECURSIVE links AS (SELECT DISTINCT {_CLEAN.format(c="token_id")} AS a, {_CLEAN.format(c="parent_token_id")} AS b FROM node_tokens),
nodes AS (SELECT a AS t FROM links WHERE a IS NOT NULL UNION SELECT b FROM links WHERE b IS NOT NULL),
both_ways AS (SELECT a, b FROM links WHERE a IS NOT NULL AND b IS NOT NULL UNION SELECT b, a FROM links WHERE a IS NOT NULL AND b IS NOT NULL),
reach AS (SELECT t, t AS r FROM nodes UNION SELECT reach.t, both_ways.b FROM reach JOIN both_ways ON both_ways.a = reach.r)
SELECT t AS token_id, min(r) AS family, count(*) AS family_size FROM reach GROUP BY t
"""

UNSYNCED_CHANGES_SQL = """
SELECT s.path AS db_path, s.source_ip, s.modification_time, max(r.synced_at) AS last_synced, count(r.id) AS records
FROM node_sources s LEFT JOIN token_records r ON r.db_path = s.path
WHERE regexp_extract(s.path, '([^/]*)$', 1) = 'tokens.db'
GROUP BY s.path, s.source_ip, s.modification_time
HAVING max(r.synced_at) IS NULL OR s.modification_time > max(r.synced_at)
"""

_SPACE = r"[\pZ\t\n\x0b\x0c\r\x1c-\x1f\x85]"

CURRENT_OWNERS_SQL = f"""
WITH known AS (SELECT *, row_number() OVER (PARTITION BY token_id, source_ip, node_name
                                            ORDER BY updated_at DESC NULLS LAST, synced_at DESC NULLS LAST, id DESC) AS place
               FROM token_records WHERE token_id <> 'c not found' AND regexp_replace(token_id, '{_SPACE}', '', 'g') <> ''
                                    AND did <> 'c not found' AND regexp_replace(did, '{_SPACE}', '', 'g') <> ''),
owned AS (SELECT *, first_value(did) OVER (PARTITION BY token_id ORDER BY updated_at DESC NULLS LAST, synced_at DESC NULLS LAST, id DESC) AS owner,
                 row_number() OVER (PARTITION BY token_id ORDER BY updated_at DESC NULLS LAST, synced_at DESC NULLS LAST, id DESC) AS newest
          FROM known WHERE place = 1)
SELECT token_id, any_value(did) FILTER (newest = 1) AS did, any_value(token_status) FILTER (newest = 1) AS token_status,
       any_value(updated_at) FILTER (newest = 1) AS updated_at, count(*) AS nodes, count(*) FILTER (did <> owner) AS stale_nodes
FROM owned GROUP BY token_id
"""
DUPLICATE_SERIALS_SQL = f"""
WITH split AS (SELECT token_id, regexp_extract_all(ipfs_data, '[^' || substr('{_SPACE}', 2) || '+') AS f
               FROM token_records WHERE ipfs_fetched AND token_id IS NOT NULL),
claims AS (SELECT token_id, f[1] AS token_name, CAST(TRY_CAST(f[2] AS DECIMAL(38, 0)) AS BIGINT) AS token_number, f[3] AS creator_did FROM split
           WHERE len(f) = 3 AND regexp_full_match(f[2], '[+-]?[0-9]+') AND TRY_CAST(f[2] AS DECIMAL(38, 0)) BETWEEN -2147483648 AND 2147483647)
SELECT token_name, CAST(token_number AS INTEGER) AS token_number, list_sort(list_distinct(list(token_id))) AS tokens, count(DISTINCT creator_did) AS creators
FROM claims GROUP BY token_name, token_number HAVING count(DISTINCT token_id) > 1
"""
TOKEN_LOOKUP_SQL = """
SELECT * FROM token_records WHERE token_id IN (SELECT min(token_id) FROM token_records UNION ALL SELECT max(token_id) FROM token_records)
"""
