"""Plan shape: reports stay on the JVM, filters and column pruning reach the Parquet scan, and top-k
filters become per-partition group limits."""

import contextlib
import io

import pytest

from tokenfleet import jobs

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "MapInPandas", "FlatMapGroupsInPandas", "PythonUDF")
JVM_ONLY = ["content_conflicts", "duplicate_keys", "node_inventory", "fetch_health", "replicated_tokens",
            "record_validation", "timestamp_normalize", "status_filter", "content_enrichment", "conflict_audit",
            "record_dedup", "batch_summary", "log_parse", "error_timeline", "correlation_chains", "session_record",
            "essential_sync", "token_info_sync", "store_resolution", "payload_parse"]


def _plan(df):
    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        df.explain("formatted")
    return buf.getvalue()


@pytest.mark.parametrize("name", JVM_ONLY)
def test_no_python_in_plan(spark, data_root, name):
    plan = _plan(getattr(jobs, name)(spark, f"{data_root}/sf0.001"))
    assert not any(node in plan for node in PYTHON_NODES)


def test_filters_and_columns_reach_the_scan(spark, data_root):
    plan = _plan(jobs.content_conflicts(spark, f"{data_root}/sf0.001"))
    assert "PushedFilters: [IsNotNull(ipfs_fetched), IsNotNull(token_id), EqualTo(ipfs_fetched,true)]" in plan
    assert "ReadSchema: struct<node_name:string,token_id:string,ipfs_data:string,ipfs_fetched:boolean>" in plan


def test_top_k_per_group_uses_group_limit(spark, data_root):
    assert "WindowGroupLimit" in _plan(jobs.recent_error_breakdown(spark, f"{data_root}/sf0.001"))
    assert "WindowGroupLimit" in _plan(jobs.error_signatures(spark, f"{data_root}/sf0.001"))


def test_dedup_aggregates_instead_of_sorting_windows(spark, data_root):
    plan = _plan(jobs.record_dedup(spark, f"{data_root}/sf0.001"))
    assert "Window" not in plan.split("\n\n")[0]
