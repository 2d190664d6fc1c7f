"""The versioned store and the end-to-end sync runs."""

import contextlib
import datetime as dt
import io
import json

import pytest
from tokenfleet.plans import sync
from tokenfleet.tables import read_table


def _fleet(spark, data):
    return sync.Fleet(read_table(spark, data, "node_sources"), read_table(spark, data, "node_tokens"),
                      read_table(spark, data, "store_dirs"), read_table(spark, data, "store_objects"))


def test_approximate_inventory_within_five_percent(spark, data_root):
    from tokenfleet import jobs
    exact = {r.node_name: r.unique_tokens for r in jobs.node_inventory(spark, f"{data_root}/sf0.1").collect()}
    approx = {r.node_name: r.approx_unique_tokens for r in jobs.approx_node_inventory(spark, f"{data_root}/sf0.1").collect()}
    assert set(exact) == set(approx)
    for node, n in exact.items():
        assert abs(approx[node] - n) <= 0.05 * n
