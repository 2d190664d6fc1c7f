"""Readers of real files: SQLite node databases, the file listing and raw log files.

The databases and logs below are written by the tests from made-up rows.
"""

import os
import sqlite3

from pyspark.sql import functions as F

from tokenfleet.sources import listing, sqlite_scan
from tokenfleet.tables import read_table

from .conftest import rows_of


def _make_db(path, columns, rows):
    os.makedirs(os.path.dirname(path), exist_ok=True)
    con = sqlite3.connect(path)
    if columns:
        con.execute("CREATE TABLE TokensTable (" + ", ".join(columns) + ")")
        for rowid, values in rows:
            con.execute("INSERT INTO TokensTable (rowid, " + ", ".join(columns) + ") VALUES (" +
                        ", ".join("?" * (len(columns) + 1)) + ")", [rowid] + values)
    else:
        con.execute("CREATE TABLE other (x)")
    con.commit()
    con.close()


def test_scan_tolerates_drifting_columns_and_bad_files(spark, scratch):
    full = ["did", "token_id", "created_at", "updated_at", "token_status", "parent_token_id", "token_value"]
    _make_db(f"{scratch}/fleet/n1/db/tokens.db", full,
             [(1, ["did:a", "Qa", 1700000000, 1700000000.5, "1", None, "v"]), (7, ["did:b", "Qb", "2024-01-01", None, 2, None, "w"])])
    _make_db(f"{scratch}/fleet/n2/db/tokens.db", ["did", "token_id"], [(3, ["did:c", "Qc"])])
    _make_db(f"{scratch}/fleet/n3/db/tokens.db", [], [])
    os.makedirs(f"{scratch}/fleet/n4/db")
    with open(f"{scratch}/fleet/n4/db/tokens.db", "wb") as fh:
        fh.write(b"\x00garbage" * 50)  # deliberately corrupt file, made up for the test
    files = listing.discover_sources(spark, f"{scratch}/fleet", source_ip="10.0.0.9")
    assert sorted(r.node_name for r in files.collect()) == ["n1", "n2", "n3", "n4"]
    rows, report = sqlite_scan.scan_sources(files)
    got = {(r.node_name, r.src_seq): r for r in rows.collect()}
    assert set(got) == {("n1", 1), ("n1", 7), ("n2", 3)}
    assert (got[("n1", 1)].created_at, got[("n1", 1)].created_at_type) == ("1700000000", "integer")
    assert (got[("n1", 1)].updated_at, got[("n1", 1)].updated_at_type) == ("1700000000.5", "real")
    assert got[("n1", 7)].token_status == "2" and got[("n2", 3)].token_status is None
    assert {r.status for r in report.collect()} == {"no_table", "unreadable"}


def test_scan_splits_large_files_into_rowid_ranges(spark, scratch):
    rows = [(i, ["did:x", f"Q{i}"]) for i in range(1, 2001)]
    _make_db(f"{scratch}/big/n1/db/tokens.db", ["did", "token_id"], rows)
    manifest = listing.discover_sources(spark, f"{scratch}/big")
    out, _ = sqlite_scan.scan_tables(manifest, rows_per_task=300)
    assert out.count() == 2000 and out.select("src_seq").distinct().count() == 2000


def test_joins_know_how_large_scanned_rows_are(spark, scratch, capsys):
    _make_db(f"{scratch}/wide/n1/db/tokens.db", ["did", "token_id"], [(i, [os.urandom(60).hex(), f"Q{i}"]) for i in range(1, 5001)])
    listing.discover_sources(spark, f"{scratch}/wide").write.parquet(f"{scratch}/manifest")
    out, _ = sqlite_scan.scan_tables(spark.read.parquet(f"{scratch}/manifest"))
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "100k")
    try:
        out.join(spark.range(1_000_000).withColumnRenamed("id", "src_seq"), "src_seq").explain()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
    plan = capsys.readouterr().out
    assert "SortMergeJoin" in plan and plan.index("SortMergeJoin") < (plan.index("Broadcast") if "Broadcast" in plan else len(plan))


def test_log_files_read_back_in_line_order(spark, data_root, scratch):
    lines = read_table(spark, f"{data_root}/sf0.01", "log_lines")
    by_file = {}
    for r in lines.orderBy("file_path", "line_no").collect():
        by_file.setdefault(r.file_path, []).append(r.line)
    for path, text in by_file.items():
        target = f"{scratch}/logs{path}"
        os.makedirs(os.path.dirname(target), exist_ok=True)
        with open(target, "w") as fh:
            fh.write("\n".join(text) + "\n")
    back = listing.read_log_files(spark, f"{scratch}/logs").withColumn(
        "file_path", F.regexp_replace("file_path", f"^{scratch}/logs", ""))
    assert rows_of(back) == rows_of(lines)


def scripted_fetcher(key, attempt, timeout):
    """A made-up store: each token id names how its fetches go."""
    from tokenfleet.sources.fetch import FetchResult
    kind = key["token_id"]
    if kind == "Qslow":
        return FetchResult(False, error="IPFS timeout", timed_out=True)
    if kind == "Qlocked":
        return FetchResult(False, error="lock held: repo.lock")
    if kind == "Qbroken":
        return FetchResult(False, error="bad block")
    if kind == "Qlate":
        return FetchResult(attempt == 3, data="TRI 1 did:x" if attempt == 3 else None,
                           error=None if attempt == 3 else "timeout", timed_out=attempt < 3)
    return FetchResult(True, data="TRI 2 did:y")


def test_fetch_stage_follows_retry_policy(spark):
    from tokenfleet.operators.enrich import final_attempts
    from tokenfleet.sources.fetch import fetch_content
    keys = spark.createDataFrame([("m", "/s/.ipfs", t) for t in ("Qslow", "Qlocked", "Qbroken", "Qlate", "Qok", "Qok")]
                                 + [("m", None, "Qnostore"), ("m", "/s/.ipfs", None)],
                                 "source_ip string, ipfs_path string, token_id string")
    attempts = fetch_content(keys, scripted_fetcher)
    tries = {r.token_id: r["max(attempt)"] for r in attempts.groupBy("token_id").agg({"attempt": "max"}).collect()}
    assert tries == {"Qslow": 5, "Qlocked": 3, "Qbroken": 1, "Qlate": 3, "Qok": 1}
    finals = {r.token_id: (r.ok, r.data) for r in final_attempts(attempts).collect()}
    assert finals["Qlate"] == (True, "TRI 1 did:x") and finals["Qslow"][0] is False


def test_sparse_row_ids_give_few_ranges():
    starts, ends = sqlite_scan._ranges(1, 2**62, pages=10, rows_per_task=250_000)
    assert len(starts) <= 2 and ends[-1] == 2**62
    assert sqlite_scan._ranges(-5, 4, pages=1, rows_per_task=4) == ([-5], [4])
    starts, ends = sqlite_scan._ranges(1, 1000, pages=10_000, rows_per_task=300)
    assert starts == [1, 301, 601, 901] and ends == [300, 600, 900, 1000]


def test_lanes_work_in_turn_and_side_by_side():
    import threading
    import time

    from tokenfleet.sources.fetch import in_lanes
    busy, most, lock = {}, [0], threading.Lock()

    def work(item):
        with lock:
            busy[item[0]] = busy.get(item[0], 0) + 1
            assert busy[item[0]] == 1
            most[0] = max(most[0], sum(busy.values()))
        time.sleep(0.001)
        with lock:
            busy[item[0]] -= 1
        return item

    items = [(n % 5, n) for n in range(200)] + [(9, n) for n in range(30)]
    for limit in (1, 7, 1000):
        assert sorted(in_lanes(((item[0], item) for item in items), work, 4, limit)) == sorted(items)
    assert most[0] == 4
    assert list(in_lanes(iter([]), work, 4)) == []


def test_status_filter_inside_the_files():
    wanted = {1, 12}
    assert [v for v in (1, "1", " 12\n", "+1", b"1", 1.0, "01", "x", None, "", "1_2", 3, "\u0661") if sqlite_scan.has_status(v, wanted)] == [1, "1", " 12\n", "+1", b"1", "01"]


def test_joins_send_the_list_of_files_and_not_their_rows(spark, scratch, capsys):
    from tokenfleet.plans import sync
    _make_db(f"{scratch}/fleet/n1/db/tokens.db", ["did", "token_id"], [(i, [os.urandom(60).hex(), f"Q{i}"]) for i in range(1, 5001)])
    dirs = spark.createDataFrame([], "source_ip string, dir_path string, entries array<string>")

    def check(db_path):
        raise KeyError("a made-up fault")

    fleet, _ = sync.scan_fleet(spark, f"{scratch}/fleet", "10.0.0.9", dirs, dirs, check=check)
    sync.essential_rows(fleet.fallback).explain()
    joins = [line for line in capsys.readouterr().out.splitlines() if "BroadcastHashJoin" in line]
    assert "Inner, BuildRight" in joins[0]
