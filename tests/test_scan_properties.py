"""Bucketed ordered scans equal their sequential definitions, whatever the bucket size."""

from __future__ import annotations

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tavern.operators.scan import add_buckets, floored_counter, previous_value, prior_flag, running_sums

steps = st.lists(st.tuples(st.sampled_from(["a", "b", None]), st.sampled_from([1, -1, 0])),
                 min_size=1, max_size=40)


def _frame(spark, rows):
    data = [(i * 3, k, d) for i, (k, d) in enumerate(rows)]
    return spark.createDataFrame(data, "seq long, k string, d int")


@settings(max_examples=12, deadline=None)
@given(rows=steps, per_bucket=st.integers(min_value=1, max_value=7), start=st.integers(0, 3))
def test_floored_counter_matches_sequential_model(spark, rows, per_bucket, start):
    df = add_buckets(_frame(spark, rows), F.col("seq"), rows_per_bucket=per_bucket)
    out = floored_counter(df, ["k"], ["seq"], F.col("d"), "c", initial=F.lit(start), floor_hit_out="hit")
    got = {r.seq: (r.c, r.hit) for r in out.collect()}
    state = {}
    for i, (k, d) in enumerate(rows):
        before = state.get(k, start)
        state[k] = max(0, before + d)
        assert got[i * 3] == (state[k], d < 0 and before == 0)


@settings(max_examples=8, deadline=None)
@given(rows=steps, per_bucket=st.integers(min_value=1, max_value=7))
def test_running_sums_previous_value_and_prior_flag(spark, rows, per_bucket):
    df = add_buckets(_frame(spark, rows), F.col("seq"), rows_per_bucket=per_bucket)
    out = running_sums(df, ["k"], ["seq"], {"s": F.col("d").cast("long")})
    out = previous_value(out, ["k"], ["seq"], F.col("d"), "prev", exists_out="has_prev")
    out = prior_flag(out, ["k"], ["seq"], F.col("d") == 1, "seen_join")
    got = {r.seq: (r.s, r.prev, r.has_prev, r.seen_join) for r in out.collect()}
    total, last, joined = {}, {}, {}
    for i, (k, d) in enumerate(rows):
        total[k] = total.get(k, 0) + d
        assert got[i * 3] == (total[k], last.get(k), k in last, joined.get(k, False))
        last[k] = d
        joined[k] = joined.get(k, False) or d == 1
