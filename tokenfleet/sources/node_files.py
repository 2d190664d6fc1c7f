"""Following node database files while they grow, as a Spark streaming source.

    spark.dataSource.register(NodeFiles)
    spark.readStream.format("node_files").option("listing", folder).load()

``listing`` is a folder of Parquet files with the columns ``db_path`` and, for files that lie elsewhere, ``location``; it is read anew for every batch, so new files
join a running stream.  Each row is a token row as its file stores it, values as text and NULL for columns that the file lacks.

The stream keeps the last row id that it read of every file in its checkpoint, so rows arrive exactly once, also across restarts.
Row ids must grow: a row inserted below the largest id of its file is not seen.
"""

from __future__ import annotations

import json
import logging
import sqlite3
from collections.abc import Iterator
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass

import pyarrow as pa
import pyarrow.dataset as dataset
from pyspark.sql import datasource
from pyspark.sql.types import StructType

from ..functions.shipping import ship_by_value
from ..schemas import TOKEN_COLUMNS
from .sqlite_scan import TOKEN_TABLE, _connect, _render

ship_by_value(__name__)

log = logging.getLogger("tokenfleet.node_files")

# Rows of a batch sent to Spark; files opened at once to find their last rows.
ROWS_PER_BATCH, OPENERS = 20_000, 32

@dataclass
class RowRange(datasource.InputPartition):
    """Rows ``low`` to ``high`` of one file."""

    db_path: str
    location: str
    low: int
    high: int


class NodeFileStream(datasource.DataSourceStreamReader):
    """Offsets are the largest row id of every file that has rows."""

    def __init__(self, schema: StructType, options: dict):
        self.columns = schema.fieldNames()
        self.table, self.listing = options.get("table", TOKEN_TABLE), options["listing"]

    def initialOffset(self) -> dict:
        return {}

    def latestOffset(self) -> dict:
        files = dataset.dataset(self.listing.removeprefix("file:")).to_table().to_pylist()
        places = sorted({(f["db_path"], f.get("location") or f["db_path"]) for f in files})

        def last(place: tuple[str, str]) -> int | None:
            try:
                con = _connect(place[1])
                try:
                    if con.execute("SELECT 1 FROM sqlite_master WHERE type = 'table' AND name = ?", (self.table,)).fetchone():
                        return con.execute(f'SELECT max(rowid) FROM "{self.table}"').fetchone()[0]
                finally:
                    con.close()
            except sqlite3.Error as exc:
                log.warning("node file %s could not be read and is looked at again with the next batch: %s", place[0], exc)
            return None

        with ThreadPoolExecutor(OPENERS) as pool:
            return {json.dumps(place): high for place, high in zip(places, pool.map(last, places)) if high is not None}

    def partitions(self, start: dict, end: dict) -> list[RowRange]:
        # A file without an entry had no rows yet, so its first row is new whatever its id.
        ranges = [RowRange(*json.loads(file), start[file] + 1 if file in start else -2 ** 63, high) for file, high in end.items()]
        return [part for part in ranges if part.low <= part.high]

    def read(self, part: RowRange) -> Iterator[pa.RecordBatch]:
        con = _connect(part.location)
        try:
            present = {r[1] for r in con.execute(f'PRAGMA table_info("{self.table}")')}
            shown = {"db_path": "?1", "src_seq": "rowid"} | {c: f'"{c}"' if c in present else "NULL" for c in self.columns if c not in ("db_path", "src_seq")}
            rows = con.execute(f'SELECT {", ".join(shown[c] for c in self.columns)} FROM "{self.table}" WHERE ?1 = ?1 AND rowid BETWEEN ?2 AND ?3',
                               (part.db_path, part.low, part.high))
            while found := rows.fetchmany(ROWS_PER_BATCH):
                columns = [pa.array(v, pa.int64()) if c == "src_seq" else pa.array(map(_render, v), pa.string()) for c, v in zip(self.columns, zip(*found))]
                yield pa.record_batch(columns, names=self.columns)
        finally:
            con.close()


class NodeFiles(datasource.DataSource):
    """The streaming source ``node_files`` with the options ``listing`` and ``table``."""

    @classmethod
    def name(cls) -> str:
        return "node_files"

    def schema(self) -> str:
        return "db_path string, src_seq bigint, " + ", ".join(f"{c} string" for c in TOKEN_COLUMNS)

    def streamReader(self, schema: StructType) -> NodeFileStream:
        return NodeFileStream(schema, self.options)
