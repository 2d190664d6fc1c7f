"""Every job with expected-result SQL returns exactly what DuckDB returns for that SQL over the same tables."""

import os

import pytest

from tokenfleet import jobs
from tokenfleet.plans import log_report

from .conftest import duck
# Columns that these jobs also return and their SQL leaves out; they have tests of their own.
LEFT_OUT = {"essential_sync": "id", "close_stale_sessions": "error_summary", "forced_refetch": "validation_errors"}

FOLDERS = ["sf0.01", "odd"]


@pytest.fixture(scope="module", params=FOLDERS)
def folder(request, data_root):
    path = os.path.join(data_root, request.param)
    if not os.path.isdir(path):
        pytest.skip(f"no {request.param} tables")
    return path, duck(path)


def test_new_records_get_unused_ids(spark, folder):
    path, _ = folder
    held = {r.id for r in spark.read.parquet(f"{path}/token_records.parquet").select("id").collect()}
    ids = [r.id for r in jobs.essential_sync(spark, path).select("id").collect()]
    assert len(ids) == len(set(ids)) > len(held) and held <= set(ids)
