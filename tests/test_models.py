"""Merges and the throttle checked against small row-at-a-time models of their rules."""

import datetime as dt

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from tokenfleet.operators import merge
from tokenfleet.schemas import RECORD_COLUMNS, TOKEN_RECORDS

T = dt.datetime
TIMES = [None, T(2024, 1, 1), T(2024, 1, 2), T(2024, 1, 3)]


def _row(i, token, node, updated, value):
    r = {c: None for c in RECORD_COLUMNS}
    r.update(id=i, source_ip="10.0.0.1", node_name=node, token_id=token, updated_at=updated, token_value=value,
             db_path="/f/tokens.db", db_last_modified=T(2024, 1, 1))
    return r


def model_merge(target, source):
    """Apply source rows one at a time in id order, as a row-by-row upsert would."""
    table = [dict(r) for r in target]
    for s in sorted(source, key=lambda r: r["id"]):
        if s["token_id"] is None:
            table.append(dict(s))
            continue
        hits = [r for r in table if (r["token_id"], r["source_ip"], r["node_name"]) ==
                (s["token_id"], s["source_ip"], s["node_name"])]
        if not hits:
            table.append(dict(s))
            continue
        for r in hits:
            if s["updated_at"] is not None and r["updated_at"] is not None and s["updated_at"] > r["updated_at"]:
                for c in merge.NEWER_UPDATES:
                    r[c] = s[c]
    return sorted((tuple(r[c] for c in RECORD_COLUMNS) for r in table), key=lambda t: t[0])


rows = st.lists(st.tuples(st.sampled_from([None, "Qa", "Qb"]), st.sampled_from(["n1", "n2"]),
                          st.sampled_from(TIMES), st.sampled_from(["v1", "v2", None])), max_size=12)


@settings(max_examples=25, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(target=rows, source=rows)
def test_merge_newer_equals_row_by_row_model(spark, target, source):
    tgt = [_row(i + 1, *t) for i, t in enumerate(target)]
    src = [_row(100 + i, *s) for i, s in enumerate(source)]
    got = merge.merge_newer(spark.createDataFrame(tgt, TOKEN_RECORDS), spark.createDataFrame(src, TOKEN_RECORDS))
    assert sorted((tuple(r) for r in got.collect()), key=lambda t: t[0]) == model_merge(tgt, src)


def test_merge_is_idempotent_on_non_null_keys(spark):
    tgt = [_row(1, "Qa", "n1", TIMES[1], "v1")]
    src = [_row(2, "Qa", "n1", TIMES[2], "v2"), _row(3, "Qb", "n1", TIMES[1], "v1")]
    once = merge.merge_newer(spark.createDataFrame(tgt, TOKEN_RECORDS), spark.createDataFrame(src, TOKEN_RECORDS))
    twice = merge.merge_newer(once, spark.createDataFrame(src, TOKEN_RECORDS))
    assert sorted(map(tuple, once.collect())) == sorted(map(tuple, twice.collect()))
