"""Fetching payloads of (store, token) keys from an external content store.

A store is never asked for more than a set number of payloads at once, however many tasks take part, as more would only lock each other out.  So each
store has that many lanes: a key belongs to one lane, and the keys of a lane are fetched in turn by one task.  A task works on several
lanes side by side, so a slow store holds up no other.  (After an executor is lost, fetches that still run there may briefly overlap with their repeat.)

The retry policy
is the sync tool's: a timeout is retried up to 5 tries, a store-lock conflict up to 3, anything else is
not retried.  Every attempt comes back as a row (``attempt``, ``ok``, ``data``, ``error``, ``started_at``, ``fetched_at``),
like those of a fetch log, so failures are data rather than task errors; take the final attempt with
:func:`tokenfleet.operators.enrich.final_attempts`.  Fetching has side effects, so write the result to a
table before using it more than once.
"""

from __future__ import annotations

import datetime as _dt
import os
import subprocess
from collections import defaultdict, deque
from collections.abc import Iterator
from concurrent.futures import FIRST_COMPLETED, ThreadPoolExecutor, wait
from dataclasses import dataclass

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.shipping import ship_by_value
from ..schemas import TIMEOUT_ERROR
from ..operators.enrich import STORE_KEY

ship_by_value(__name__)

ATTEMPT_SCHEMA = ("source_ip string, ipfs_path string, token_id string, attempt int, ok boolean, data string, "
                  "error string, started_at timestamp_ntz, fetched_at timestamp_ntz")
# Keys that a task holds while their lanes are busy.
WAITING_KEYS = 10_000


@dataclass(frozen=True)
class FetchPolicy:
    timeout_seconds: float = 12.0
    timeout_tries: int = 5
    lock_tries: int = 3
    lock_marker: str = "repo.lock"
    threads_per_task: int = 16
    per_store: int = 4


@dataclass
class FetchResult:
    ok: bool
    data: str | None = None
    error: str | None = None
    timed_out: bool = False


def ipfs_cli_fetcher(binary: str = "ipfs"):
    """Fetcher that runs ``ipfs cat <token_id>`` against the key's store folder."""
    def fetch(key: dict, attempt: int, timeout: float) -> FetchResult:
        env = dict(os.environ, IPFS_PATH=key["ipfs_path"])
        try:
            done = subprocess.run([binary, "cat", key["token_id"]], capture_output=True, timeout=timeout, env=env)
        except subprocess.TimeoutExpired:
            return FetchResult(False, error=TIMEOUT_ERROR, timed_out=True)
        except OSError as exc:
            return FetchResult(False, error=str(exc))
        if done.returncode == 0:
            return FetchResult(True, data=done.stdout.decode("utf-8", "replace"))
        return FetchResult(False, error=done.stderr.decode("utf-8", "replace").strip() or None)
    return fetch


def _clock() -> _dt.datetime:
    return _dt.datetime.now(_dt.timezone.utc).replace(tzinfo=None)


def _attempts(key: dict, fetcher, policy: FetchPolicy):
    rows, attempt = [], 0
    while True:
        attempt += 1
        started = _clock()
        try:
            res = fetcher(key, attempt, policy.timeout_seconds)
        except TimeoutError:
            res = FetchResult(False, error=TIMEOUT_ERROR, timed_out=True)
        rows.append((key["source_ip"], key["ipfs_path"], key["token_id"], attempt, bool(res.ok), res.data, res.error,
                     started, _clock()))
        if res.ok:
            return rows
        locked = res.error is not None and policy.lock_marker in res.error.lower()
        limit = policy.timeout_tries if res.timed_out else policy.lock_tries if locked else 1
        if attempt >= limit:
            return rows


def in_lanes(items: Iterator[tuple], work, threads: int, most: int = WAITING_KEYS) -> Iterator:
    """``work(item)`` for every ``(lane, item)``, in any order: items of a lane one after another, up to ``threads`` lanes at once.

    Reads ahead until ``most`` items wait, so that busy lanes don't keep others from starting."""
    waiting, running, held = defaultdict(deque), {}, 0
    with ThreadPoolExecutor(threads) as pool:
        def start(lane) -> None:
            running[pool.submit(work, waiting[lane].popleft())] = lane

        more = True
        while more or running:
            while more and held < most:
                found = next(items, None)
                more = found is not None
                if more:
                    lane, item = found
                    idle = lane not in waiting
                    waiting[lane].append(item)
                    held += 1
                    if idle:
                        start(lane)
            for done in wait(running, return_when=FIRST_COMPLETED).done if running else ():
                lane = running.pop(done)
                held -= 1
                if waiting[lane]:
                    start(lane)
                else:
                    del waiting[lane]
                yield done.result()


def _fetch_batches(fetcher, policy: FetchPolicy, rows_per_batch: int = 1000):
    names = ["source_ip", "ipfs_path", "token_id", "attempt", "ok", "data", "error", "started_at", "fetched_at"]

    def run(batches):
        keys = (((key["source_ip"], key["ipfs_path"], key.pop("__lane")), key) for pdf in batches for key in pdf.to_dict("records"))
        out = []
        for rows in in_lanes(keys, lambda key: _attempts(key, fetcher, policy), policy.threads_per_task):
            out += rows
            if len(out) >= rows_per_batch:
                yield pd.DataFrame(out, columns=names)
                out = []
        if out:
            yield pd.DataFrame(out, columns=names)
    return run


def fetch_content(keys: DataFrame, fetcher=None, policy: FetchPolicy = FetchPolicy(),
                  partitions: int | None = None) -> DataFrame:
    """Fetch every distinct key of ``keys`` (``source_ip``, ``ipfs_path``, ``token_id`` plus any columns the
    fetcher reads) and return one row per attempt."""
    fetcher = fetcher or ipfs_cli_fetcher()
    distinct = keys.where(keys["token_id"].isNotNull() & keys["ipfs_path"].isNotNull()).dropDuplicates(list(STORE_KEY))
    n = partitions or max(1, int(keys.sparkSession.conf.get("spark.sql.shuffle.partitions", "8")))
    lanes = distinct.withColumn("__lane", F.pmod(F.xxhash64("token_id"), F.lit(policy.per_store)))
    return lanes.repartition(n, "source_ip", "ipfs_path", "__lane").mapInPandas(_fetch_batches(fetcher, policy), ATTEMPT_SCHEMA)
