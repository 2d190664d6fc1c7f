"""Reading token tables out of many node SQLite files.

A manifest row names a file (``db_path`` and, when the file sits elsewhere, its ``location``).  The scan
runs in two steps on executors: a probe per file reads the table's columns and rowid span, then each
readable file is split into rowid ranges that are read by separate tasks, so one very large file does not
end up in a single task.  A file that is unreadable, is not a database, has no token table or breaks its reader in
any other way yields no rows and a report row instead; it never stops the job or holds up other files.  Values keep their SQLite storage class, which the
timestamp rules need, and are rendered as text.
"""

from __future__ import annotations

import re
import sqlite3
import time
from collections.abc import Callable

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.shipping import ship_by_value
from ..schemas import TOKEN_COLUMNS
from ..tables import rewritten, stored_once

ship_by_value(__name__)

TOKEN_TABLE = "TokensTable"
ID_TABLE = "FTTokenTable"

PROBE_SCHEMA = ("db_path string, location string, status string, table_columns array<string>, "
                "starts array<bigint>, ends array<bigint>, error string")
_PROBED = ["db_path", "location", "status", "table_columns", "starts", "ends", "error"]
# A rowid range covers at least this many of the file's pages, so a few very large row ids make no long list of ranges.
PAGES_PER_RANGE = 64
_INTEGER = re.compile("[+-]?[0-9]+")


def _connect(location: str) -> sqlite3.Connection:
    return sqlite3.connect(f"file:{location}?mode=ro", uri=True, timeout=30)


def _ranges(low: int, high: int, pages: int, rows_per_task: int) -> tuple[list[int], list[int]]:
    """First and last row ids of the ranges that cover ``low`` to ``high``."""
    step = max(rows_per_task, (high - low) // (pages // PAGES_PER_RANGE + 1) + 1)
    starts = list(range(low, high + 1, step))
    return starts, [*(s - 1 for s in starts[1:]), high]


def _probe_one(db_path: str, location: str, table: str, rows_per_task: int):
    try:
        con = _connect(location)
        try:
            found = con.execute("SELECT name FROM sqlite_master WHERE type = 'table' AND name = ?", (table,)).fetchone()
            if found is None:
                return (db_path, location, "no_table", [], [], [], None)
            cols = [r[1] for r in con.execute(f'PRAGMA table_info("{table}")').fetchall()]
            # Two statements: each looks up one end of the table, while a joint one would read all of it.
            low, high = (con.execute(f'SELECT {end}(rowid) FROM "{table}"').fetchone()[0] for end in ("min", "max"))
            pages = con.execute("PRAGMA page_count").fetchone()[0]
            starts, ends = ([], []) if low is None else _ranges(low, high, pages, rows_per_task)
            return (db_path, location, "ok", cols, starts, ends, None)
        finally:
            con.close()
    except sqlite3.Error as exc:
        return (db_path, location, "unreadable", None, None, None, str(exc)[:500])


def _tasks(df: DataFrame) -> int:
    return max(1, int(df.sparkSession.conf.get("spark.sql.shuffle.partitions", "8")))


def probe_files(manifest: DataFrame, table: str = TOKEN_TABLE, rows_per_task: int = 250_000) -> DataFrame:
    """One row per file: status ('ok', 'no_table' or 'unreadable'), the table's columns and the rowid ranges to read it in."""
    def probe(batches):
        for pdf in batches:
            yield pd.DataFrame([_probe_one(p, loc, table, rows_per_task) for p, loc in zip(pdf["db_path"], pdf["location"])], columns=_PROBED)

    location = F.coalesce(F.col("location"), F.col("db_path")) if "location" in manifest.columns else F.col("db_path")
    files = manifest.select("db_path", location.alias("location")).distinct()
    # A fixed number of tasks: the rows are tiny, but each one opens a file.
    return files.repartition(_tasks(files)).mapInPandas(probe, PROBE_SCHEMA)


def _render(value):
    if value is None:
        return None
    if isinstance(value, bytes):
        return value.decode("utf-8", "replace")
    return str(value)


def has_status(value, codes) -> int:
    """1 if a stored status is an integer among ``codes``, in any storage class and with white space around it."""
    text = (_render(value) or "").strip()
    return int(_INTEGER.fullmatch(text) is not None and len(text) < 40 and int(text) in codes)


def _read_batches(table: str, columns, check: Callable[[str], None] | None, statuses, rows_per_batch: int = 20_000):
    names = ["db_path", "src_seq"] + [c for col in columns for c in (col, f"{col}_type")] + ["status", "error", "seconds"]

    def line(db_path, present, rec):
        values = dict(zip(present, zip(rec[1::2], rec[2::2])))
        out = [db_path, rec[0]]
        for c in columns:
            value, kind = values.get(c, (None, None))
            out += [_render(value), kind]
        return out + [None, None, None]

    def rows_of(row):
        present = [c for c in columns if c in set(row.table_columns)]
        select = ", ".join(["rowid"] + [f'"{c}", typeof("{c}")' for c in present])
        if check is not None:
            check(row.db_path)
        con = _connect(row.location)
        try:
            # SQLite itself drops rows with other statuses; files without that column keep all rows.
            wanted = ""
            if statuses is not None and "token_status" in set(row.table_columns):
                con.create_function("has_status", 1, lambda value: has_status(value, statuses), deterministic=True)
                wanted = " AND has_status(token_status)"
            cur = con.execute(f'SELECT {select} FROM "{table}" WHERE rowid BETWEEN ? AND ?{wanted}', (int(row.lo), int(row.hi)))
            while found := cur.fetchmany(rows_per_batch):
                yield pd.DataFrame([line(row.db_path, present, rec) for rec in found], columns=names)
        finally:
            con.close()

    def read(batches):
        for pdf in batches:
            for row in pdf.itertuples(index=False):
                # Only the time spent on the file counts, not the time its rows wait for their reader.
                parts, seconds, status, error = rows_of(row), 0.0, "ok", None
                while True:
                    began = time.perf_counter()
                    try:
                        part = next(parts, None)
                    except Exception as exc:
                        part, status, error = None, "unreadable" if isinstance(exc, sqlite3.Error) else "broken", f"{type(exc).__name__}: {exc}"[:500]
                    seconds += time.perf_counter() - began
                    if part is None:
                        break
                    yield part
                yield pd.DataFrame([[row.db_path] + [None] * (len(names) - 4) + [status, error, seconds]], columns=names)
    return read


def read_timed(probed: DataFrame, table: str = TOKEN_TABLE, columns=TOKEN_COLUMNS,
               check: Callable[[str], None] | None = None, statuses=None) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Read ``table`` from the files that :func:`probe_files` found readable; returns ``(rows, report, seconds)``.

    The files are read once, into a table in the session's checkpoint folder.  A file of which any part could not be read gives no rows and is reported:
    as ``unreadable`` where SQLite failed, such as for a locked file, and as ``broken`` after any other error.  ``check``, a site's own test, is called
    with a file's path before its rows are read, and breaks the file by raising an error.  With ``statuses`` only rows of those status codes leave the files.  ``seconds (db_path, seconds)`` is the time spent on each file read in full."""
    ranges = (probed.where(F.col("status") == "ok").withColumn("range", F.explode(F.arrays_zip("starts", "ends")))
              .select("db_path", "location", "table_columns", F.col("range.starts").alias("lo"), F.col("range.ends").alias("hi")))
    schema = "db_path string, src_seq bigint, " + ", ".join(f"{c} string, {c}_type string" for c in columns) + ", status string, error string, seconds double"
    read = rewritten(ranges.repartition(_tasks(ranges)).mapInPandas(_read_batches(table, list(columns), check, statuses), schema))
    ends = (read.where(F.col("status").isNotNull()).groupBy("db_path")
            .agg(F.min(F.when(F.col("status") != "ok", F.struct("status", "error"))).alias("failure"), F.sum("seconds").alias("seconds")))
    failed = ends.where(F.col("failure").isNotNull()).select("db_path", "failure.*")
    rows = read.where(F.col("status").isNull()).drop("status", "error", "seconds").join(failed.select("db_path"), "db_path", "left_anti")
    return (rows, probed.where(F.col("status") != "ok").select("db_path", "status", "error").unionByName(failed),
            ends.where(F.col("failure").isNull()).select("db_path", "seconds"))


def read_probed(probed: DataFrame, table: str = TOKEN_TABLE, columns=TOKEN_COLUMNS) -> tuple[DataFrame, DataFrame]:
    """The rows and the report of :func:`read_timed`."""
    return read_timed(probed, table, columns)[:2]


def scan_tables(manifest: DataFrame, table: str = TOKEN_TABLE, columns=TOKEN_COLUMNS,
                rows_per_task: int = 250_000) -> tuple[DataFrame, DataFrame]:
    """Read ``table`` from every manifest file.

    Returns ``(rows, report)``: rows carry ``db_path``, ``src_seq`` (the rowid), each column as text (NULL
    when the file lacks it) and ``<column>_type`` with its storage class; the report lists every file that
    was unreadable or had no such table.
    """
    return read_probed(stored_once(probe_files(manifest, table, rows_per_task)), table, columns)


def scan_sources(manifest: DataFrame, table: str = TOKEN_TABLE, columns=TOKEN_COLUMNS) -> tuple[DataFrame, DataFrame]:
    """Token rows of every node file tagged with machine, file time and node name, plus the scan report.

    ``manifest`` has ``db_path``, ``source_ip``, ``db_last_modified`` and ``node_name`` (see
    :func:`tokenfleet.operators.enrich.database_files`) and optionally ``location``.
    """
    rows, report = scan_tables(manifest, table, columns)
    tags = manifest.select("db_path", "source_ip", "db_last_modified", "node_name").distinct()
    return rows.join(tags, "db_path", "inner"), report


def scan_ids(manifest: DataFrame, table: str = ID_TABLE) -> tuple[DataFrame, DataFrame]:
    """Unfiltered scan of the fungible-token id table (``token_id`` only)."""
    rows, report = scan_tables(manifest, table, ("token_id",))
    return rows.select("db_path", "src_seq", "token_id"), report
