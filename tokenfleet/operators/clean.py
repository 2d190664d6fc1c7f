"""Projections, filters and validation of raw token rows and records.

All rules are column expressions (``when`` chains, regular expressions, ``try_`` casts), so they stay inside
whole-stage code generation and never leave the JVM.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.text import blank_to_null, contains_any, parse_payload_columns, strip_ws
from ..functions.time import MICROS_PER_SECOND, from_epoch_micros
from ..schemas import (KNOWN_STATUS_WORDS, MISSING_COLUMN, RECORD_LIMITS, SYNCED_STATUS_CODES, TOKEN_COLUMNS)

# Phrases that mark an error as transient (a lost or busy connection, a timeout), in the order given.
RETRYABLE_PHRASES = (
    "communication link failure", "connection timeout", "connection reset", "connection closed",
    "server unavailable", "connection broken", "operation timed out", "network error", "tcp provider",
    "named pipe provider", "connection was forcibly closed", "timeout expired", "connection pool exhausted",
    "server is busy", "resource limit exceeded",
)


# --- sources and their columns ---------------------------------------------------------------------------

def readable_sources(sources: DataFrame) -> DataFrame:
    """Listed files that hold a token table (non-empty ``table_columns``)."""
    return sources.where(F.size(F.coalesce("table_columns", F.array())) > 0)


def with_source(tokens: DataFrame, sources: DataFrame, extra=()) -> DataFrame:
    """Attach each token row's file listing (``table_columns`` and ``extra`` columns), dropping rows whose
    file is not a readable listed database.  The listing is one row per file, so the join is many-to-one;
    AQE broadcasts it when its measured size is under the broadcast threshold and shuffles otherwise."""
    listing = readable_sources(sources).select(F.col("path").alias("db_path"), "table_columns", *extra)
    return tokens.join(listing, "db_path", "inner")


def conform_columns(tokens: DataFrame, columns=TOKEN_COLUMNS, fill: str = MISSING_COLUMN) -> DataFrame:
    """Give every row all token columns: a column its file lacks (per ``table_columns``) becomes ``fill``,
    a present value is kept exactly."""
    conformed = [F.when(F.array_contains("table_columns", c), F.col(c)).otherwise(F.lit(fill)).alias(c)
                 for c in columns]
    others = [c for c in tokens.columns if c not in columns and c != "table_columns"]
    return tokens.select(*others, *conformed)


def status_code_synced(status: Column, codes=SYNCED_STATUS_CODES) -> Column:
    """True when the stripped status is a base-10 integer among ``codes``; NULL, words and others are false."""
    text = strip_ws(status)
    value = F.when(text.rlike(r"^[+-]?[0-9]+\z"), text.try_cast("decimal(38,0)"))
    return F.coalesce(value.isin(*codes), F.lit(False))


def filter_status(tokens: DataFrame, codes=SYNCED_STATUS_CODES) -> DataFrame:
    """Keep rows whose status code is synced; rows of files without a status column are all kept.

    Expects ``table_columns`` on each row (see :func:`with_source`).
    """
    no_status = ~F.array_contains("table_columns", "token_status")
    return tokens.where(no_status | status_code_synced(F.col("token_status"), codes))


def normalize_strings(df: DataFrame, columns) -> DataFrame:
    """Strip white space of every kind from text columns and turn empty results into NULL.  The
    missing-column text survives unchanged because it has no edge white space."""
    return df.withColumns({c: blank_to_null(F.col(c).cast("string")) for c in columns})


# Seconds since 1970 at the start of the years 1 and 10000.
FIRST_EPOCH_SECOND, END_EPOCH_SECOND = -62135596800.0, 253402300800.0


# --- timestamps ------------------------------------------------------------------------------------------

_TEXT_TS = (r"^([0-9]{4})-([0-9]{1,2})-([0-9]{1,2})[ T]([0-9]{1,2}):([0-9]{1,2}):([0-9]{1,2})"
            r"(\.([0-9]{1,6}))?\z")


def _cleaned_text(text: Column) -> Column:
    """Text with every ``Z`` and ``+00:00`` deleted."""
    return F.regexp_replace(F.regexp_replace(text, r"\+00:00", ""), "Z", "")


def _timestamp_from_clean(cleaned: Column, parts: Column) -> Column:
    """A timestamp from cleaned text that wholly matches ``date[ T]time[.fraction]``, given its fields split
    on the separators; an impossible date or time gives NULL."""
    field = lambda i: F.try_element_at(parts, F.lit(i))
    fraction = F.rpad(F.coalesce(field(7), F.lit("")), 6, "0")
    seconds = F.concat_ws(".", field(6), fraction).cast("decimal(8,6)")
    return F.when(cleaned.rlike(_TEXT_TS),
                  F.try_make_timestamp_ntz(field(1).cast("int"), field(2).cast("int"), field(3).cast("int"),
                                           field(4).cast("int"), field(5).cast("int"), seconds))


def epoch_seconds_to_ts(value: Column) -> Column:
    """Epoch seconds (integer or real) to UTC, the fraction rounded half-even to the microsecond; NULL outside the years 1 to 9999."""
    number = value.try_cast("double")
    d = F.when((number >= FIRST_EPOCH_SECOND) & (number < END_EPOCH_SECOND), number)
    whole = F.floor(d)
    micros = whole.cast("bigint") * F.lit(MICROS_PER_SECOND) + F.bround((d - whole) * F.lit(1e6)).cast("bigint")
    return F.when(d.isNotNull(), from_epoch_micros(micros))


def normalize_timestamps(tokens: DataFrame, columns=("created_at", "updated_at")) -> DataFrame:
    """Replace each raw timestamp column with its UTC ``timestamp_ntz`` using ``<column>_type``.

    The cleaned text and its split fields are staged as their own columns, so each is computed once per
    row and the final projection stays small enough for whole-stage code generation.
    """
    out = tokens
    for c in columns:
        kind = F.col(f"{c}_type")
        out = out.withColumn(f"__{c}_clean", F.when(kind == "text", _cleaned_text(F.col(c))))
        out = out.withColumn(f"__{c}_parts", F.split(F.col(f"__{c}_clean"), "[-: T.]"))
        out = out.withColumn(c, F.when(kind.isin("integer", "real"), epoch_seconds_to_ts(F.col(c)))
                             .when(kind == "text", _timestamp_from_clean(F.col(f"__{c}_clean"), F.col(f"__{c}_parts")))
                             .otherwise(F.lit(None).cast("timestamp_ntz")))
        out = out.drop(f"__{c}_clean", f"__{c}_parts")
    return out


# --- validation ------------------------------------------------------------------------------------------

def validation_messages(known_paths_col: str = "__path_known", status_words=KNOWN_STATUS_WORDS):
    """(errors, warnings) array columns of a record, messages in rule order."""
    token_id, did, status = F.col("token_id"), F.col("did"), F.col("token_status")
    data, db_path = F.col("ipfs_data"), F.col("db_path")
    token_blank = token_id.isNull() | (strip_ws(token_id) == "")
    did_present = did.isNotNull() & (did != "")
    data_present = F.coalesce(F.col("ipfs_fetched"), F.lit(False)) & data.isNotNull() & (data != "")
    errors = F.array_compact(F.array(
        F.when(token_blank, F.lit("Missing or empty token_id"))
        .when(F.length(token_id) > 500, F.lit("Token ID exceeds maximum length (500)")),
        F.when(did_present & (F.length(did) > 1000), F.lit("DID exceeds maximum length (1000)")),
        F.when(data_present & (F.length(data) > 50000), F.lit("IPFS data exceeds size limit (50KB)")),
        F.when(db_path.isNull() | (db_path == "") | ~F.coalesce(F.col(known_paths_col), F.lit(False)),
               F.lit("Invalid or missing database path")),
    ))
    warnings = F.array_compact(F.array(
        F.when(did_present & (F.length(did) <= 1000) & (F.length(did) < 10), F.lit("DID is unusually short")),
        F.when(status.isNotNull() & (status != "") & ~status.isin(*status_words),
               F.concat(F.lit("Unknown token status: "), status)),
        F.when(data_present & (F.length(data) <= 50000) & (F.length(data) < 10), F.lit("IPFS data is unusually small")),
    ))
    return errors, warnings


def validate_records(records: DataFrame, sources: DataFrame | None) -> DataFrame:
    """Add ``validation_errors``, ``warnings`` and ``is_valid`` to every record; invalid rows are kept.

    A record's path must be a listed file; the listing is reduced to its distinct paths before the left join,
    so each record matches at most once.  Without a listing any path will do.
    """
    if sources is None:
        sources = records.select(F.col("db_path").alias("path"))
    paths = sources.select(F.col("path").alias("__path"), F.lit(True).alias("__path_known")).distinct()
    joined = records.join(paths, records["db_path"] == paths["__path"], "left")
    errors, warnings = validation_messages()
    return (joined.withColumn("validation_errors", errors).withColumn("warnings", warnings)
            .withColumn("is_valid", F.size("validation_errors") == 0)
            .drop("__path", "__path_known"))


# --- payloads, errors and write limits -------------------------------------------------------------------

def parse_payloads(df: DataFrame, column: str = "data") -> DataFrame:
    """Add ``token_name``, ``token_number``, ``creator_did`` and ``accepted`` parsed from a payload column."""
    return parse_payload_columns(df, column)


def classify_retryable(errors: DataFrame, column: str = "message", phrases=RETRYABLE_PHRASES) -> DataFrame:
    """Flag error rows whose text names a transient condition, so a retry can be scheduled."""
    return errors.withColumn("retryable", contains_any(F.col(column), phrases))


def limit_violations(limits=RECORD_LIMITS) -> Column:
    """Names of the not-null and length rules a record breaks, in rule order."""
    checks = []
    for column, nullable, max_len in limits:
        broken = F.lit(False) if nullable else F.col(column).isNull()
        if max_len is not None:
            broken = broken | F.coalesce(F.length(column) > max_len, F.lit(False))
        checks.append(F.when(broken, F.lit(column)))
    return F.array_compact(F.array(*checks))


def quarantine_split(batch: DataFrame, limits=RECORD_LIMITS) -> DataFrame:
    """Tag each row of a batch with the limits it breaks; ``quarantined`` rows must not reach the target."""
    return (batch.withColumn("violations", limit_violations(limits))
            .withColumn("quarantined", F.size("violations") > 0))


# --- expected-result SQL -----------------------------------------------------------------------------

# White space as Python's str.strip sees it, for the expected-result SQL.
_SQL_WS = r"[\pZ\t\n\x0b\x0c\r\x1c-\x1f\x85]"
_SQL_STRIP = "regexp_replace({c}, '^" + _SQL_WS + "+|" + _SQL_WS + "+$', '', 'g')"

CONFORM_SOURCE_COLUMNS_SQL = "SELECT t.db_path, t.src_seq, " + ", ".join(
    f"CASE WHEN list_contains(s.table_columns, '{c}') THEN t.{c} ELSE 'c not found' END AS {c}"
    for c in TOKEN_COLUMNS) + """
FROM node_tokens t JOIN node_sources s ON s.path = t.db_path WHERE len(s.table_columns) > 0
"""

STATUS_FILTER_SQL = """
SELECT t.db_path, t.src_seq,
       CASE WHEN list_contains(s.table_columns, 'token_status') THEN t.token_status ELSE 'c not found' END AS token_status
FROM node_tokens t JOIN node_sources s ON s.path = t.db_path
WHERE len(s.table_columns) > 0 AND (NOT list_contains(s.table_columns, 'token_status') OR (
      regexp_full_match(""" + _SQL_STRIP.format(c="t.token_status") + """, '[+-]?[0-9]+')
      AND TRY_CAST(""" + _SQL_STRIP.format(c="t.token_status") + """ AS DECIMAL(38,0))
          IN (0, 1, 2, 3, 5, 9, 12, 13, 14, 15, 16, 17)))
"""

STRING_NORMALIZE_SQL = "SELECT db_path, src_seq, " + ", ".join(
    f"nullif({_SQL_STRIP.format(c=c)}, '') AS {c}"
    for c in ("did", "token_id", "token_status", "parent_token_id", "token_value")) + " FROM node_tokens"


def _sql_ts(c: str) -> str:
    text = f"replace(replace({c}, '+00:00', ''), 'Z', '')"
    pat = r"'([0-9]{4})-([0-9]{1,2})-([0-9]{1,2})[ T]([0-9]{1,2}):([0-9]{1,2}):([0-9]{1,2})(\.([0-9]{1,6}))?'"
    canon = (f"printf('%s-%s-%s %s:%s:%s.%s', " + ", ".join(
        f"lpad(regexp_extract({text}, {pat}, {i}), {w}, '0')" for i, w in ((1, 4), (2, 2), (3, 2), (4, 2), (5, 2), (6, 2)))
        + f", rpad(regexp_extract({text}, {pat}, 8), 6, '0'))")
    epoch = (f"make_timestamp(CAST(floor(TRY_CAST({c} AS DOUBLE)) AS BIGINT) * 1000000 + "
             f"CAST(round_even((TRY_CAST({c} AS DOUBLE) - floor(TRY_CAST({c} AS DOUBLE))) * 1e6, 0) AS BIGINT))")
    return (f"CASE WHEN {c}_type IN ('integer', 'real') THEN {epoch} "
            f"WHEN {c}_type = 'text' AND regexp_full_match({text}, {pat}) THEN TRY_CAST({canon} AS TIMESTAMP) END")


TIMESTAMP_NORMALIZE_SQL = (f"SELECT db_path, src_seq, {_sql_ts('created_at')} AS created_at, "
                           f"{_sql_ts('updated_at')} AS updated_at FROM node_tokens")

RECORD_VALIDATION_SQL = """
WITH v AS (
  SELECT r.id,
    list_filter([
      CASE WHEN r.token_id IS NULL OR """ + _SQL_STRIP.format(c="r.token_id") + """ = '' THEN 'Missing or empty token_id'
           WHEN length(r.token_id) > 500 THEN 'Token ID exceeds maximum length (500)' END,
      CASE WHEN r.did IS NOT NULL AND r.did <> '' AND length(r.did) > 1000 THEN 'DID exceeds maximum length (1000)' END,
      CASE WHEN r.ipfs_fetched AND r.ipfs_data IS NOT NULL AND r.ipfs_data <> '' AND length(r.ipfs_data) > 50000
           THEN 'IPFS data exceeds size limit (50KB)' END,
      CASE WHEN r.db_path IS NULL OR r.db_path = '' OR r.db_path NOT IN (SELECT path FROM node_sources)
           THEN 'Invalid or missing database path' END], lambda x: x IS NOT NULL) AS validation_errors,
    list_filter([
      CASE WHEN r.did IS NOT NULL AND r.did <> '' AND length(r.did) <= 1000 AND length(r.did) < 10 THEN 'DID is unusually short' END,
      CASE WHEN r.token_status IS NOT NULL AND r.token_status <> ''
                AND r.token_status NOT IN ('ACTIVE', 'INACTIVE', 'PENDING', 'REVOKED')
           THEN 'Unknown token status: ' || r.token_status END,
      CASE WHEN r.ipfs_fetched AND r.ipfs_data IS NOT NULL AND r.ipfs_data <> '' AND length(r.ipfs_data) <= 50000
                AND length(r.ipfs_data) < 10 THEN 'IPFS data is unusually small' END], lambda x: x IS NOT NULL) AS warnings
  FROM token_records r)
SELECT id, validation_errors, warnings, len(validation_errors) = 0 AS is_valid FROM v
"""

_SQL_PARTS = "CASE WHEN {s} = '' THEN [] ELSE regexp_split_to_array({s}, '" + _SQL_WS + "+') END"
_SQL_SPLIT = _SQL_PARTS.format(s=_SQL_STRIP.format(c="data"))
_SQL_NUM = ("CASE WHEN regexp_full_match(p[2], '[+-]?[0-9]+') AND TRY_CAST(p[2] AS DECIMAL(38,0)) "
            "BETWEEN -2147483648 AND 2147483647 THEN CAST(p[2] AS INTEGER) END")

PAYLOAD_PARSE_SQL = """
WITH o AS (SELECT DISTINCT * FROM store_objects WHERE ok),
p AS (SELECT source_ip, ipfs_path, token_id, attempt, """ + _SQL_SPLIT + """ AS p FROM o),
q AS (SELECT *, len(p) = 3 AND (""" + _SQL_NUM + """) IS NOT NULL AS accepted FROM p)
SELECT source_ip, ipfs_path, token_id, attempt,
       CASE WHEN accepted THEN p[1] END AS token_name,
       CASE WHEN accepted THEN """ + _SQL_NUM + """ END AS token_number,
       CASE WHEN accepted THEN p[3] END AS creator_did, coalesce(accepted, false) AS accepted
FROM q
"""

RETRYABLE_FAILURES_SQL = """
SELECT machine, session_id, event_time, error_type, message,
  coalesce(""" + " OR ".join(f"contains(lower(message), '{p}')" for p in RETRYABLE_PHRASES) + """, false) AS retryable
FROM (SELECT DISTINCT * FROM run_events WHERE kind = 'error')
"""

QUARANTINE_INVALID_RECORDS_SQL = """
WITH v AS (SELECT id, list_filter([""" + ",\n  ".join(
    "CASE WHEN " + " OR ".join(
        ([f"{c} IS NULL"] if not nullable else []) + ([f"length({c}) > {n}"] if n else [])) + f" THEN '{c}' END"
    for c, nullable, n in RECORD_LIMITS) + """], lambda x: x IS NOT NULL) AS violations FROM token_records)
SELECT id, violations, len(violations) > 0 AS quarantined FROM v
"""
