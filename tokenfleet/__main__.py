"""Command line: run one job over a folder of tables and write its result, or run a sync into a store.

    python -m tokenfleet list
    python -m tokenfleet run content_conflicts --tables /data/fleet --out /data/reports/conflicts --format parquet
    python -m tokenfleet sync --tables /data/fleet --store /data/store [--full]
    python -m tokenfleet sync --nodes /srv/fleet/host1 --machine 10.0.0.1 --tables /data/fleet --store /data/store
    python -m tokenfleet essential --tables /data/fleet --store /data/store
    python -m tokenfleet repair --store /data/store
    python -m tokenfleet unlock --store /data/store
    python -m tokenfleet reset --store /data/store --which records
    python -m tokenfleet compact --store /data/store --table token_records
    python -m tokenfleet backup --store /data/store --folder /backup/monday
    python -m tokenfleet restore --store /data/store --folder /backup/monday
    python -m tokenfleet logs --tables /data/fleet --out /data/reports/logs [--hours 24]
    python -m tokenfleet info --tables /data/fleet --store /data/store
    python -m tokenfleet fetch --tables /data/fleet --store /data/store --fetch ipfs [--again]
    python -m tokenfleet close-sessions --tables /data/fleet --store /data/store

``sync`` and ``info`` use recorded payloads; ``--fetch BINARY`` first fetches those still missing with that content-store tool.
"""

from __future__ import annotations

import argparse
import datetime as dt
import inspect
import json

from pyspark.sql import SparkSession

from . import jobs
from .operators import enrich, merge
from .plans import log_report, maintenance, sync
from .sources import listing, sqlite_scan
from .sources.fetch import ipfs_cli_fetcher
from .sources.store import TableStore, store_from_tables
from .tables import read_table


def _job_names():
    return sorted(n for n, f in vars(jobs).items()
                  if inspect.isfunction(f) and not n.startswith("_") and f.__module__ == jobs.__name__
                  and list(inspect.signature(f).parameters)[:2] == ["spark", "data_dir"])


def _now(text):
    return dt.datetime.fromisoformat(text) if text else dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)


def _fleet(spark, tables):
    return sync.Fleet(*[read_table(spark, tables, n) for n in ("node_sources", "node_tokens", "store_dirs", "store_objects")])


def _fetcher(binary):
    return ipfs_cli_fetcher(binary) if binary else None


def main(argv=None) -> None:
    parser = argparse.ArgumentParser(prog="tokenfleet")
    parser.add_argument("--ui", action="store_true", help="keep Spark's web UI on for this run (off by default)")
    sub = parser.add_subparsers(dest="command", required=True)
    sub.add_parser("list")
    run = sub.add_parser("run")
    run.add_argument("job")
    run.add_argument("--tables", required=True)
    run.add_argument("--out")
    run.add_argument("--format", default="parquet", choices=["parquet", "json", "csv"])
    s = sub.add_parser("sync")
    s.add_argument("--tables", required=True)
    s.add_argument("--store", required=True)
    s.add_argument("--full", action="store_true")
    s.add_argument("--nodes", help="folder of node databases to scan instead of the node_sources/node_tokens tables")
    s.add_argument("--machine", help="source_ip recorded for files found under --nodes")
    s.add_argument("--now", help="reference time of the run, ISO text in UTC; defaults to the current time")
    s.add_argument("--fetch", metavar="BINARY", help="content-store tool that fetches missing payloads, for example ipfs")
    es = sub.add_parser("essential", help="metadata-only sync of every node file")
    es.add_argument("--tables", required=True)
    es.add_argument("--store", required=True)
    es.add_argument("--now", help="reference time of the run, ISO text in UTC; defaults to the current time")
    ft = sub.add_parser("fetch", help="fetch the payloads that the content stores have not delivered yet")
    ft.add_argument("--tables", required=True)
    ft.add_argument("--store", required=True)
    ft.add_argument("--fetch", metavar="BINARY", default="ipfs", help="content-store tool to fetch with")
    ft.add_argument("--again", action="store_true", help="fetch the payload of every record again, even where one is stored")
    cs = sub.add_parser("close-sessions", help="close the sessions of runs that stopped without doing so")
    cs.add_argument("--tables", required=True)
    cs.add_argument("--store", required=True)
    for name, text in (("repair", "drop duplicate records, all checkpoints and failed sessions"),
                       ("unlock", "remove records whose fetch failed on a store lock, so that the next sync fetches them again"),
                       ("reset", "empty tables"), ("compact", "merge the layers of a table"),
                       ("backup", "write the central tables to a new folder"), ("restore", "replace the central tables by those of a backup")):
        command = sub.add_parser(name, help=text)
        command.add_argument("--store", required=True)
        if name == "reset":
            command.add_argument("--which", default="records", choices=["records", "checkpoints", "all"])
        if name in ("backup", "restore"):
            command.add_argument("--folder", required=True)
        if name == "compact":
            command.add_argument("--table", required=True)
    lg = sub.add_parser("logs")
    lg.add_argument("--tables", required=True)
    lg.add_argument("--out", required=True)
    lg.add_argument("--hours", type=float, default=24)
    lg.add_argument("--now", help="end of the error window, ISO text in UTC; defaults to the current time")
    inf = sub.add_parser("info")
    inf.add_argument("--tables", required=True)
    inf.add_argument("--store", required=True)
    inf.add_argument("--nodes", help="folder of node databases to scan instead of the node_ft_ids table")
    inf.add_argument("--machine", help="source_ip recorded for files found under --nodes")
    inf.add_argument("--fetch", metavar="BINARY", help="content-store tool that fetches missing payloads, for example ipfs")
    inf.add_argument("--now", help="time stamped on updated rows, ISO text in UTC; defaults to the current time")
    args = parser.parse_args(argv)

    if args.command == "list":
        print("\n".join(_job_names()))
        return
    spark = (SparkSession.builder.appName(f"tokenfleet-{args.command}")
             .config("spark.ui.enabled", "true" if args.ui else "false").getOrCreate())
    if args.command == "run":
        df = getattr(jobs, args.job)(spark, args.tables)
        if args.out:
            writer = df.write.mode("errorifexists")
            if args.format == "csv":
                writer = writer.option("header", True)
            getattr(writer, args.format)(args.out)
        else:
            df.show(50, truncate=False)
    elif args.command == "sync":
        store = store_from_tables(spark, args.store, args.tables)
        if args.nodes:
            checkpoints = None if args.full else store.read("processed_sources")
            fleet, report = sync.scan_fleet(spark, args.nodes, args.machine, read_table(spark, args.tables, "store_dirs"),
                                            store.read("store_objects"), checkpoints=checkpoints)
            store.commit("scan_report", report)
        else:
            fleet = _fleet(spark, args.tables)
        session = sync.run_incremental(store, fleet, now=_now(args.now), full=args.full, fetcher=_fetcher(args.fetch), machine=args.machine or "")
        print(json.dumps(session.first().asDict(), default=str))
    elif args.command == "essential":
        records = sync.run_essential(store_from_tables(spark, args.store, args.tables), _fleet(spark, args.tables), _now(args.now))
        print(json.dumps({"records": records.count()}))
    elif args.command == "fetch":
        store, fleet = store_from_tables(spark, args.store, args.tables), _fleet(spark, args.tables)
        if args.again:
            print(json.dumps(sync.run_refetch(store, _fetcher(args.fetch), sources=fleet.sources)))
        else:
            print(json.dumps({"due": sync.run_fetch_pending(store, fleet, _fetcher(args.fetch)).count()}))
    elif args.command == "close-sessions":
        sessions = maintenance.run_close_stale(store_from_tables(spark, args.store, args.tables), read_table(spark, args.tables, "run_events"))
        print(json.dumps({"running": sessions.where("status = 'RUNNING'").count()}))
    elif args.command == "logs":
        report = log_report.write_log_report(read_table(spark, args.tables, "log_lines"), args.out, _now(args.now),
                                             args.hours)
        print(json.dumps(report, default=str))
    elif args.command == "info":
        store = store_from_tables(spark, args.store, args.tables)
        if args.nodes:
            files = listing.discover_sources(spark, args.nodes, source_ip=args.machine)
            ids, report = sqlite_scan.scan_ids(files)
            sync.log_report(report)
        else:
            files = enrich.database_files(read_table(spark, args.tables, "node_sources"))
            ids = read_table(spark, args.tables, "node_ft_ids")
        stores = enrich.resolve_stores(files, read_table(spark, args.tables, "store_dirs"))
        counts = sync.run_info(store, ids, store.read("store_objects"), _now(args.now), stores, _fetcher(args.fetch))
        print(json.dumps(counts.first().asDict()))
    elif args.command == "repair":
        report = maintenance.run_repair(TableStore(spark, args.store))
        print(json.dumps([r.asDict() for r in report["counts"]]))
    elif args.command in ("backup", "restore"):
        action = maintenance.write_backup if args.command == "backup" else maintenance.restore_backup
        print(json.dumps(action(TableStore(spark, args.store), args.folder)))
    elif args.command == "unlock":
        print(json.dumps({"removed": maintenance.run_lock_cleanup(TableStore(spark, args.store))}))
    elif args.command == "reset":
        print(json.dumps([r.asDict() for r in maintenance.run_reset(TableStore(spark, args.store), args.which).collect()]))
    elif args.command == "compact":
        store = TableStore(spark, args.store)
        store.compact(args.table, merge.SCOPE if args.table == "token_records" else None)
        print(json.dumps({"in_use": [layer["path"] for layer in store.layers(args.table)]}))


if __name__ == "__main__":
    main()
