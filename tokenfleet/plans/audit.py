"""End-to-end audit from raw node rows and store fetches to content conflicts between nodes."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.paths import node_name
from ..functions.text import blank_to_null, strip_ws
from ..operators import clean, enrich
from ..schemas import DEFAULT_STORE_FALLBACKS


def source_stores(sources: DataFrame, store_dirs: DataFrame, fallbacks=DEFAULT_STORE_FALLBACKS) -> DataFrame:
    """Readable listed files with machine, node name and resolved store (``ipfs_path``)."""
    files = (clean.readable_sources(sources)
             .select(F.col("path").alias("db_path"), "source_ip", node_name(F.col("path")).alias("node_name"),
                     "table_columns", F.col("modification_time").alias("db_last_modified")))
    return enrich.resolve_stores(files, store_dirs, fallbacks)


def synced_token_rows(tokens: DataFrame, files: DataFrame) -> DataFrame:
    """Token rows of readable files that pass the status filter, ``token_id`` stripped and non-blank."""
    rows = clean.filter_status(tokens.join(files, "db_path", "inner"))
    return rows.withColumn("token_id", blank_to_null(F.col("token_id"))).where(F.col("token_id").isNotNull())


def conflict_audit(tokens: DataFrame, sources: DataFrame, store_dirs: DataFrame, objects: DataFrame) -> DataFrame:
    """Tokens whose fetched payload differs between nodes, computed from raw node rows and fetch attempts."""
    files = source_stores(sources, store_dirs)
    rows = synced_token_rows(tokens.select("db_path", "token_id", "token_status"), files)
    finals = enrich.final_attempts(objects).where(F.col("ok")).select(
        "source_ip", "ipfs_path", "token_id", F.nullif(strip_ws(F.col("data")), F.lit("")).alias("payload"))
    with_payload = rows.join(finals, ["source_ip", "ipfs_path", "token_id"], "inner")
    return enrich.conflicting_payloads(with_payload)


_SQL_WS = r"[\pZ\t\n\x0b\x0c\r\x1c-\x1f\x85]"

CONFLICT_AUDIT_SQL = "WITH" + enrich.store_mapping_sql("len(table_columns) > 0") + r""",
rows AS (
  SELECT m.source_ip, m.ipfs_path, m.node_name,
         nullif(regexp_replace(t.token_id, '^""" + _SQL_WS + "+|" + _SQL_WS + r"""+$', '', 'g'), '') AS token_id
  FROM node_tokens t JOIN mapping m USING (db_path)
  WHERE NOT list_contains(m.table_columns, 'token_status') OR (
        regexp_full_match(regexp_replace(t.token_status, '^""" + _SQL_WS + "+|" + _SQL_WS + r"""+$', '', 'g'), '[+-]?[0-9]+')
        AND TRY_CAST(regexp_replace(t.token_status, '^""" + _SQL_WS + "+|" + _SQL_WS + r"""+$', '', 'g') AS DECIMAL(38,0))
            IN (0, 1, 2, 3, 5, 9, 12, 13, 14, 15, 16, 17))),
fin AS (SELECT source_ip, ipfs_path, token_id, arg_max(ok, attempt) AS ok, arg_max(data, attempt) AS data
        FROM store_objects GROUP BY ALL),
pay AS (SELECT r.token_id, r.node_name,
               nullif(regexp_replace(f.data, '^""" + _SQL_WS + "+|" + _SQL_WS + r"""+$', '', 'g'), '') AS payload
        FROM rows r JOIN fin f ON f.ok AND f.source_ip = r.source_ip AND f.ipfs_path = r.ipfs_path AND f.token_id = r.token_id
        WHERE r.token_id IS NOT NULL)
SELECT token_id, count(DISTINCT node_name) AS node_count, count(DISTINCT payload) AS unique_payloads,
       list_sort(list_distinct(list(node_name))) AS nodes
FROM pay WHERE payload IS NOT NULL GROUP BY token_id HAVING count(DISTINCT payload) > 1
"""
