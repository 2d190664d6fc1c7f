"""Edge rows built by hand for the cleaning, enrichment, merge and log rules.

All ids, dids, paths and payloads below are made up for the tests.
"""

import datetime as dt

from pyspark.sql import functions as F

from tokenfleet.functions import logfields as LF
from tokenfleet.functions.text import int32_or_null
from tokenfleet.operators import clean, enrich, logs, merge, windows
from tokenfleet.schemas import MISSING_COLUMN, TOKEN_RECORDS

from .conftest import rows_of

T = dt.datetime


def test_status_filter_keeps_synced_codes_and_files_without_status(spark):
    tokens = spark.createDataFrame(
        [("/a/n1/db/tokens.db", 1, "0"), ("/a/n1/db/tokens.db", 2, "17"), ("/a/n1/db/tokens.db", 3, "4"),
         ("/a/n1/db/tokens.db", 4, None), ("/a/n1/db/tokens.db", 5, " 3 "), ("/a/n1/db/tokens.db", 6, "ACTIVE"),
         ("/a/n2/db/tokens.db", 7, None)], "db_path string, src_seq long, token_status string")
    sources = spark.createDataFrame(
        [("/a/n1/db/tokens.db", ["token_id", "token_status"]), ("/a/n2/db/tokens.db", ["token_id"]),
         ("/a/n3/db/tokens.db", [])], "path string, table_columns array<string>")
    kept = clean.filter_status(clean.with_source(tokens, sources))
    assert sorted(r.src_seq for r in kept.collect()) == [1, 2, 5, 7]
    conformed = clean.conform_columns(kept, ("token_status",))
    assert {r.src_seq: r.token_status for r in conformed.collect()}[7] == MISSING_COLUMN


def test_normalize_strings_trims_every_white_space(spark):
    df = spark.createDataFrame([("",), (" \t",), (" a\n",), ("0",), (MISSING_COLUMN,), ("　x y ",), (None,)],
                               "v string")
    out = [r.v for r in clean.normalize_strings(df, ["v"]).collect()]
    assert out == [None, None, "a", "0", MISSING_COLUMN, "x y", None]


def test_timestamps_by_storage_class(spark):
    rows = [("2024-01-05T03:04:05Z", "text"), ("2024-01-05 03:04:05.12+00:00", "text"), ("2024-01-05 03:04:05+05:30", "text"),
            ("2024-01-05 03:04:05.123456789", "text"), ("2024-01-05", "text"), (MISSING_COLUMN, "text"),
            ("1700000000", "integer"), ("1700000000", "text"), ("1700000000.5", "real"), ("2024-2-5 3:4:5", "text"),
            ("2024-02-30 00:00:00", "text"), (None, "null"), ("", "text")]
    df = spark.createDataFrame(rows, "created_at string, created_at_type string")
    out = [r.created_at for r in clean.normalize_timestamps(df, ["created_at"]).collect()]
    assert out == [T(2024, 1, 5, 3, 4, 5), T(2024, 1, 5, 3, 4, 5, 120000), None, None, None, None,
                   T(2023, 11, 14, 22, 13, 20), None, T(2023, 11, 14, 22, 13, 20, 500000), T(2024, 2, 5, 3, 4, 5),
                   None, None, None]


def _record(spark, **over):
    base = {f.name: None for f in TOKEN_RECORDS.fields}
    base.update(id=1, source_ip="10.0.0.1", node_name="n1", db_path="/a/n1/db/tokens.db",
                db_last_modified=T(2024, 1, 1))
    base.update(over)
    return base


def test_validation_rules_in_order(spark):
    recs = [_record(spark, id=1, token_id="x" * 500, did="d" * 9, token_status="1"),
            _record(spark, id=2, token_id="x" * 501, did="d" * 1001, ipfs_fetched=True, ipfs_data="p" * 50001),
            _record(spark, id=3, token_id="  ", db_path="/gone/tokens.db", ipfs_fetched=False, ipfs_data="p" * 50001)]
    df = spark.createDataFrame(recs, TOKEN_RECORDS)
    sources = spark.createDataFrame([("/a/n1/db/tokens.db",)], "path string")
    out = {r.id: r for r in clean.validate_records(df, sources).collect()}
    assert out[1].validation_errors == [] and out[1].is_valid
    assert out[1].warnings == ["DID is unusually short", "Unknown token status: 1"]
    assert out[2].validation_errors == ["Token ID exceeds maximum length (500)", "DID exceeds maximum length (1000)",
                                        "IPFS data exceeds size limit (50KB)"]
    assert out[3].validation_errors == ["Missing or empty token_id", "Invalid or missing database path"]


def test_payload_parse_shapes(spark):
    df = spark.createDataFrame([("TRI  7\tdid1",), ("TRI 7",), ("TRI 7 a b",), ("TRI x did",), (None,), ("",),
                                ("A 2147483648 c",), ("A -2147483648 c",)], "data string")
    out = [(r.token_name, r.token_number, r.creator_did, r.accepted) for r in clean.parse_payloads(df).collect()]
    assert out[0] == ("TRI", 7, "did1", True)
    assert [o[3] for o in out[1:]] == [False, False, False, False, False, False, True]


def test_changed_sources_compares_whole_seconds(spark):
    files = spark.createDataFrame([("/a/tokens.db", T(2024, 1, 1, 0, 0, 1, 500000)), ("/b/tokens.db", T(2024, 1, 1)),
                                   ("/c/tokens.db", T(2024, 1, 2)), ("/d/tokens.db", T(2024, 1, 1))],
                                  "db_path string, db_last_modified timestamp_ntz")
    cps = spark.createDataFrame([("/a/tokens.db", T(2024, 1, 1, 0, 0, 1)), ("/b/tokens.db", T(2024, 1, 2)),
                                 ("/c/tokens.db", T(2024, 1, 1))], "db_path string, last_modified timestamp_ntz")
    out = {r.db_path: r.reason for r in enrich.changed_sources(files, cps).collect()}
    assert out == {"/c/tokens.db": "changed", "/d/tokens.db": "new"}


def test_store_resolution_prefers_nearest_marked_store(spark):
    files = spark.createDataFrame([("/srv/h/n1/db/tokens.db", "m1"), ("/srv/h/n2/db/tokens.db", "m1"),
                                   ("/srv/h/n3/db/tokens.db", "m2"), ("/x/tokens.db", "m3")],
                                  "db_path string, source_ip string")
    dirs = spark.createDataFrame([("m1", "/srv/h/n1/.ipfs", ["config"]), ("m1", "/srv/h/.ipfs", ["blocks"]),
                                  ("m1", "/srv/h/n2/db/.ipfs", ["logs"]), ("m2", "/root/.ipfs", ["version"]),
                                  ("m1", "/srv/h/n3/.ipfs", ["config"])],
                                 "source_ip string, dir_path string, entries array<string>")
    out = {r.db_path: r.ipfs_path for r in enrich.resolve_stores(files, dirs).collect()}
    assert out == {"/srv/h/n1/db/tokens.db": "/srv/h/n1/.ipfs", "/srv/h/n2/db/tokens.db": "/srv/h/.ipfs",
                   "/srv/h/n3/db/tokens.db": "/root/.ipfs", "/x/tokens.db": None}


def test_content_outcomes(spark):
    recs = spark.createDataFrame([(1, "m", "/s/.ipfs", "Qa"), (2, "m", None, "Qa"), (3, "m", "/s/.ipfs", None),
                                  (4, "m", "/s/.ipfs", "Qb"), (5, "m", "/s/.ipfs", "Qc"), (6, "m", "/s/.ipfs", "Qd"),
                                  (7, "m", "/s/.ipfs", "Qe")],
                                 "id long, source_ip string, ipfs_path string, token_id string")
    objs = spark.createDataFrame([("m", "/s/.ipfs", "Qa", 1, False, None, "timeout"), ("m", "/s/.ipfs", "Qa", 2, True, " x ", None),
                                  ("m", "/s/.ipfs", "Qb", 1, True, "  ", None), ("m", "/s/.ipfs", "Qc", 1, False, None, None),
                                  ("m", "/s/.ipfs", "Qd", 1, False, None, "e" * 600)],
                                 "source_ip string, ipfs_path string, token_id string, attempt int, ok boolean, "
                                 "data string, error string")
    out = {r.id: (r.ipfs_data, r.ipfs_fetched, r.ipfs_error)
           for r in enrich.enrich_content(recs, enrich.final_attempts(objs.withColumn("fetched_at", F.lit(None)))).collect()}
    assert out == {1: ("x", True, None), 2: (None, False, "No IPFS path found"), 3: (None, False, None),
                   4: (None, True, None), 5: (None, False, "Unknown error"), 6: (None, False, "e" * 500),
                   7: (None, False, "Unknown error")}


def test_dedup_and_lock_purge(spark):
    recs = [_record(spark, id=1, token_id="Qa", synced_at=T(2024, 1, 1)), _record(spark, id=2, token_id="Qa", synced_at=T(2024, 1, 1)),
            _record(spark, id=3, token_id="Qa", synced_at=None), _record(spark, id=4, token_id=None, synced_at=None),
            _record(spark, id=5, token_id=None, synced_at=None, ipfs_error="Repo.LOCK held"),
            _record(spark, id=6, token_id="Qb", ipfs_error=None)]
    df = spark.createDataFrame(recs, TOKEN_RECORDS)
    assert sorted(r.id for r in merge.dedup_latest(df).collect()) == [2, 5, 6]
    assert sorted(r.id for r in merge.purge_for_retry(df).collect()) == [1, 2, 3, 4, 6]


def test_source_summary_threshold(spark):
    def batch_rows(path, n, bad_batches):
        out = []
        for i in range(n):
            rec = _record(spark, id=i + 1, db_path=path, token_id="Qa", ipfs_fetched=True)
            if i // 1000 in bad_batches:
                rec["node_name"] = "n" * 300
            out.append(rec)
        return out
    df = spark.createDataFrame(batch_rows("/p/tokens.db", 5000, {0}), TOKEN_RECORDS).unionByName(
        spark.createDataFrame([{**r, "id": r["id"] + 10000} for r in batch_rows("/q/tokens.db", 5000, {0, 1})],
                              TOKEN_RECORDS))
    files = spark.createDataFrame([("/p/tokens.db",), ("/q/tokens.db",), ("/r/tokens.db",)], "db_path string")
    out = {r.db_path: (r.batches, r.clean_batches, r.records, r.succeeded) for r in windows.source_summary(df, files).collect()}
    assert out == {"/p/tokens.db": (5, 4, 4000, True), "/q/tokens.db": (5, 3, 3000, False), "/r/tokens.db": (0, 0, 0, True)}


def test_log_fields_are_found_independently(spark):
    # Log lines made up for the test.
    lines = spark.createDataFrame([
        ("/l/h/sync_audit.log", 1, "2024-05-01 10:00:00 - INFO - SYNC:LOAD_20_ROWS [abc] - loaded rows  "),
        ("/l/h/sync_audit.log", 2, "2024-05-01 10:00:01 - ERROR - DATABASE:BULK_INSERT [N/A] - connection timeout"),
        ("/l/h/sync_audit.log", 3, ""),
    ], "file_path string, line_no long, line string")
    out = {r.line_no: r for r in logs.parse_logs(lines).collect()}
    assert (out[1].component, out[1].operation, out[1].correlation_id, out[1].message) == (None, None, None, "loaded rows")
    assert (out[2].level, out[2].component, out[2].correlation_id) == ("ERROR", "DATABASE", "N/A")
    assert out[3].raw_line == "" and out[3].timestamp is None and out[3].message is None
    cats = {r.category: r["count"] for r in logs.error_patterns(lines).collect()}
    assert cats == {"timeout": 1}


def test_error_types_use_message_keywords(spark):
    events = spark.createDataFrame([("connection timeout",), ("access denied",), ("bad row",), (None,)], "message string")
    out = {r.error_type: r["count"] for r in logs.errors_by_type(events).collect()}
    assert out == {"timeout": 1, "permission": 1, "other": 2}


def test_first_timestamp_rejects_invalid(spark):
    df = spark.createDataFrame([("x 2024-02-30 10:00:00 y 2024-01-01 00:00:00",), ("none",)], "line string")
    assert [r.t for r in df.select(LF.first_timestamp(F.col("line")).alias("t")).collect()] == [None, None]


def test_recent_records_can_include_unfetched_rows(spark):
    from tokenfleet.operators import reports
    recs = [_record(spark, id=1, synced_at=T(2024, 5, 31, 23, 30), ipfs_fetched=True),
            _record(spark, id=2, synced_at=T(2024, 5, 31, 23, 30), ipfs_fetched=False),
            _record(spark, id=3, synced_at=T(2024, 5, 31, 22, 0), ipfs_fetched=True)]
    df = spark.createDataFrame(recs, TOKEN_RECORDS)
    assert [r.id for r in reports.recent_records(df).collect()] == [1]
    assert sorted(r.id for r in reports.recent_records(df, fetched_only=False).collect()) == [1, 2]


def test_one_bad_value_never_stops_a_job(spark):
    values = [("2024-03-01 10:00:00\n", "text"), (str(1709287200000000), "integer"), ("inf", "real"), ("-inf", "real"), ("nan", "real"), ("1e300", "real"),
              ("-99999999999999", "integer"), ("2024-03-01 10:00:00", "text"), ("1709287200", "integer")]
    df = spark.createDataFrame([(i, v, k) for i, (v, k) in enumerate(values)], "i int, created_at string, created_at_type string")
    out = [r.created_at for r in clean.normalize_timestamps(df, ["created_at"]).orderBy("i").collect()]
    assert out[:7] == [None] * 7 and out[7] == dt.datetime(2024, 3, 1, 10) == out[8]
    numbers = spark.createDataFrame([("7\n",), ("7",), ("+7",)], "v string")
    assert [r.n for r in numbers.select(int32_or_null(F.col("v")).alias("n")).collect()] == [None, 7, 7]


def test_stack_traces_find_their_event_across_chunks(spark, data_root, monkeypatch):
    lines = spark.read.parquet(f"{data_root}/sf0.01/log_lines.parquet")
    whole = rows_of(logs.error_timeline(lines))
    monkeypatch.setattr(logs, "LINES_PER_CHUNK", 2)
    assert any(row[-1] for row in whole) and rows_of(logs.error_timeline(lines)) == whole
