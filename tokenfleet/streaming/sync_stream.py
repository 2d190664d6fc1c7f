"""Incremental sync as a stream over arriving node rows.

Each micro-batch is cleaned, enriched, validated and merged into the store's records table, and the commit
carries the micro-batch id.  A crash after the commit but before the stream's own checkpoint replays that
batch on restart; the tag makes the replay a no-op, so rows with NULL ids are not inserted twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.time import DEFAULT_NOW
from ..operators import clean, enrich, merge
from ..plans import sync
from ..schemas import RECORD_COLUMNS
from ..sources.store import TableStore
from ..tables import stored_once
from .common import run_available


def _built_rows(fleet: sync.Fleet, now) -> DataFrame:
    files = enrich.resolve_stores(enrich.database_files(fleet.sources), fleet.store_dirs)
    return clean.quarantine_split(sync.build_records(sync.source_rows(fleet, files), fleet, now))


def _good_rows(records: DataFrame, built: DataFrame) -> DataFrame:
    return sync.to_records(sync.with_ids(built.where(~F.col("quarantined")), records))


def merged_records(records: DataFrame, fleet: sync.Fleet, now=DEFAULT_NOW) -> DataFrame:
    """Records after merging the token rows in ``fleet.tokens`` (one micro-batch, or a whole table)."""
    return merge.merge_newer(records, _good_rows(records, _built_rows(fleet, now)), null_is_oldest=True)


def apply_batch(store: TableStore, static: sync.Fleet, rows: DataFrame, batch_id: int, now=DEFAULT_NOW) -> None:
    """Merge one micro-batch; its rows that break the table's limits go to the ``quarantine`` table first."""
    tag = f"stream-batch-{batch_id}"
    if store.has_tag("token_records", tag):
        return
    built = stored_once(_built_rows(sync.Fleet(static.sources, rows, static.store_dirs, static.objects), now))
    bad = built.where(F.col("quarantined")).select(*RECORD_COLUMNS[1:], "violations")
    if not store.has_tag("quarantine", tag) and not bad.isEmpty():
        store.append("quarantine", bad, tag=tag)
    records = store.read("token_records")
    scoped, scope = merge.merge_newer_in_scope(records, _good_rows(records, built), null_is_oldest=True)
    store.commit_partitions("token_records", scoped, scope, merge.SCOPE, tag=tag)


def start(token_stream: DataFrame, store: TableStore, static: sync.Fleet, checkpoint: str, now=DEFAULT_NOW):
    store.ensure()
    run_available(token_stream.writeStream.foreachBatch(lambda df, bid: apply_batch(store, static, df, bid, now)),
                  checkpoint)
    return store.read("token_records")
