"""Table schemas and the fixed values the sync jobs agree on."""

from __future__ import annotations

from pyspark.sql import types as T

# Text written in place of a column that a node's token table does not have.
MISSING_COLUMN = "c not found"

# Status and error markers of rows captured without their payload (metadata-only sync).
ESSENTIAL_STATUS = "essential_only"
ESSENTIAL_ERROR = "essential_capture_only"

# Token status codes that a sync copies; every other code is skipped.
SYNCED_STATUS_CODES = (0, 1, 2, 3, 5, 9, 12, 13, 14, 15, 16, 17)

# Status words that validation accepts without a warning.
KNOWN_STATUS_WORDS = ("ACTIVE", "INACTIVE", "PENDING", "REVOKED")

# Entries of which at least one must be present for a folder to be a usable content store.
STORE_MARKERS = ("config", "datastore", "keystore", "blocks", "version")

# Shared store folders tried, in order, when no store lies above a node's database.
DEFAULT_STORE_FALLBACKS = ("/root/.ipfs",)

# Fetch error texts recorded on a record.
NO_STORE_ERROR = "No IPFS path found"
TIMEOUT_ERROR = "IPFS timeout"
UNKNOWN_ERROR = "Unknown error"

# Columns of a node's token table, in the order the sync reads them.
TOKEN_COLUMNS = ("did", "token_id", "created_at", "updated_at", "token_status", "parent_token_id", "token_value")

RECORD_KEY = ("token_id", "source_ip", "node_name")

TOKEN_RECORDS = T.StructType([
    T.StructField("id", T.LongType(), False),
    T.StructField("source_ip", T.StringType(), False),
    T.StructField("node_name", T.StringType(), False),
    T.StructField("did", T.StringType()),
    T.StructField("token_id", T.StringType()),
    T.StructField("created_at", T.TimestampNTZType()),
    T.StructField("updated_at", T.TimestampNTZType()),
    T.StructField("token_status", T.StringType()),
    T.StructField("parent_token_id", T.StringType()),
    T.StructField("token_value", T.StringType()),
    T.StructField("ipfs_data", T.StringType()),
    T.StructField("ipfs_fetched", T.BooleanType()),
    T.StructField("ipfs_error", T.StringType()),
    T.StructField("db_path", T.StringType(), False),
    T.StructField("ipfs_path", T.StringType()),
    T.StructField("db_last_modified", T.TimestampNTZType(), False),
    T.StructField("synced_at", T.TimestampNTZType()),
    T.StructField("validation_errors", T.ArrayType(T.StringType())),
])
RECORD_COLUMNS = tuple(f.name for f in TOKEN_RECORDS.fields)

PROCESSED_SOURCES = T.StructType([
    T.StructField("db_path", T.StringType(), False),
    T.StructField("last_modified", T.TimestampNTZType(), False),
    T.StructField("last_processed", T.TimestampNTZType(), False),
    T.StructField("record_count", T.LongType()),
    T.StructField("ipfs_success_count", T.LongType()),
    T.StructField("ipfs_fail_count", T.LongType()),
    T.StructField("validation_error_count", T.LongType()),
    T.StructField("processing_duration_seconds", T.DoubleType()),
])

SYNC_SESSIONS = T.StructType([
    T.StructField("session_id", T.StringType(), False),
    T.StructField("start_time", T.TimestampNTZType()),
    T.StructField("end_time", T.TimestampNTZType()),
    T.StructField("source_ip", T.StringType(), False),
    T.StructField("total_databases_found", T.LongType()),
    T.StructField("total_databases_processed", T.LongType()),
    T.StructField("total_records_processed", T.LongType()),
    T.StructField("total_ipfs_success", T.LongType()),
    T.StructField("total_ipfs_failures", T.LongType()),
    T.StructField("total_sql_inserts", T.LongType()),
    T.StructField("total_sql_errors", T.LongType()),
    T.StructField("total_validation_errors", T.LongType()),
    T.StructField("status", T.StringType()),
    T.StructField("error_summary", T.StringType()),
])

TOKEN_INFO = T.StructType([
    T.StructField("token_id", T.StringType(), False),
    T.StructField("token_name", T.StringType()),
    T.StructField("token_number", T.IntegerType()),
    T.StructField("creator_did", T.StringType()),
    T.StructField("created_at", T.TimestampNTZType()),
    T.StructField("last_updated", T.TimestampNTZType()),
])

# Every attempt to fetch a payload from a content store.
STORE_OBJECTS = T.StructType([
    T.StructField("source_ip", T.StringType()),
    T.StructField("ipfs_path", T.StringType()),
    T.StructField("token_id", T.StringType()),
    T.StructField("attempt", T.IntegerType()),
    T.StructField("ok", T.BooleanType()),
    T.StructField("data", T.StringType()),
    T.StructField("error", T.StringType()),
    T.StructField("fetched_at", T.TimestampNTZType()),
])

# Target tables of a store and their schemas.
STORE_TABLES = {
    "token_records": TOKEN_RECORDS,
    "processed_sources": PROCESSED_SOURCES,
    "sync_sessions": SYNC_SESSIONS,
    "token_info": TOKEN_INFO,
    "store_objects": STORE_OBJECTS,
}

# Not-null and length limits of the central records table: (column, may be NULL, maximum characters).
RECORD_LIMITS = (
    ("source_ip", False, 45),
    ("node_name", False, 255),
    ("did", True, 1000),
    ("token_id", True, 500),
    ("token_status", True, 50),
    ("parent_token_id", True, 500),
    ("ipfs_error", True, 1000),
    ("db_path", False, 500),
    ("ipfs_path", True, 500),
    ("db_last_modified", False, None),
)
