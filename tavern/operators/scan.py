"""Ordered running computations that stay parallel under hot keys.

A running value per key (a player, a guild, or the whole log) is a window
over that key ordered by time.  A plain window sends every row of a key to
one task, so one hot key - or a key-less running total - becomes a single
task.  These operators cut the order column into contiguous buckets and scan
in two passes instead:

1. Per (key, bucket), a local window computes the running value.
2. Per (key, bucket), a one-row summary is reduced; a window over the small
   summary table carries the value from all earlier buckets of the key.
3. The carry is joined back on (key, bucket) and combined with the local
   value.

Summaries are always read from the local window's output, so both branches
share one shuffle of the input (Spark reuses the exchange) instead of
recomputing the input pipeline for the summary.

Rows of a hot key spread over many buckets, so no task holds more than one
bucket of rows.  Buckets are equal-count ranges of the order column, cut at
its approximate quantiles.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.ml.feature import Bucketizer
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

BUCKET = "_bucket"
DEFAULT_ROWS_PER_BUCKET = 2_000_000
# Quantiles taken along with the row count; buckets are cut at an even choice of them.
QUANTILES = 1000


def add_buckets(df: DataFrame, order_value: Column, rows_per_bucket: int | None = None,
                stats_df: DataFrame | None = None) -> DataFrame:
    """Add ``_bucket``: contiguous ranges of ``order_value`` holding about equal row counts.

    The row count of ``stats_df`` (default ``df``) sets the number of
    buckets, about ``rows_per_bucket`` rows (default
    ``DEFAULT_ROWS_PER_BUCKET``) each, and at most ``QUANTILES``.  The cut
    points are approximate quantiles of the order value, taken in the pass
    that counts the rows, and applied
    with a binary search per row, so a burst of rows in a short stretch of
    time still spreads over several buckets.  Equal order values always share
    a bucket.
    """
    rows_per_bucket = rows_per_bucket or DEFAULT_ROWS_PER_BUCKET
    source = (stats_df if stats_df is not None else df).select(order_value.cast("double").alias("_v"))
    n, quantiles = source.agg(F.count("_v"), F.percentile_approx("_v", [i / QUANTILES for i in range(1, QUANTILES)], 10 * QUANTILES)).first()
    buckets = min(max(1, math.ceil(n / rows_per_bucket)), QUANTILES)
    if buckets == 1:
        return df.withColumn(BUCKET, F.lit(0).cast("long"))
    cuts = {quantiles[i * QUANTILES // buckets - 1] for i in range(1, buckets)}
    splits = [-math.inf, *sorted(cuts), math.inf]
    bucketizer = Bucketizer(splits=splits, inputCol="_v", outputCol=BUCKET, handleInvalid="keep")
    out = bucketizer.transform(df.withColumn("_v", order_value.cast("double")))
    return out.withColumn(BUCKET, F.col(BUCKET).cast("long")).drop("_v")


def _join_back(local: DataFrame, summary: DataFrame, keys: Sequence[str],
               nullable_keys: bool = True) -> DataFrame:
    """Join the per-(key, bucket) carries back.

    With ``nullable_keys`` null keys match each other (a null-safe join);
    without it the join is a plain equi-join on the key columns, whose output
    keeps the (key, bucket) partitioning, so a following scan on the same
    key needs no new shuffle.
    """
    cols = list(keys) + [BUCKET]
    if not nullable_keys or not keys:
        return local.join(summary, on=cols, how="inner")
    renamed = summary.select(*[F.col(c).alias(f"_k{i}") for i, c in enumerate(cols)],
                             *[c for c in summary.columns if c not in cols])
    cond = [local[c].eqNullSafe(renamed[f"_k{i}"]) for i, c in enumerate(cols)]
    return local.join(renamed, cond, "inner").drop(*[f"_k{i}" for i in range(len(cols))])


def running_sums(df: DataFrame, keys: Sequence[str], order: Sequence[str],
                 values: dict[str, Column]) -> DataFrame:
    """Add running sums (inclusive) of each ``values`` column per key in ``order``.

    ``df`` must carry ``_bucket`` (see ``add_buckets``) that does not
    decrease along ``order``.
    """
    keys = list(keys)
    local_w = (Window.partitionBy(*keys, BUCKET).orderBy(*order)
               .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    local = df
    for name, value in values.items():
        local = local.withColumn(f"_v_{name}", value).withColumn(f"_p_{name}", F.sum(f"_v_{name}").over(local_w))
    # Rows before the first non-null value have a null running value and add
    # nothing; reading the window output keeps both branches on one shuffle.
    summary = local.groupBy(*keys, BUCKET).agg(*[
        F.sum(F.when(F.col(f"_p_{n}").isNotNull(), F.col(f"_v_{n}"))).alias(f"_s_{n}") for n in values])
    carry_w = (Window.partitionBy(*keys).orderBy(BUCKET)
               .rowsBetween(Window.unboundedPreceding, -1))
    summary = summary.select(*keys, BUCKET, *[
        F.coalesce(F.sum(f"_s_{n}").over(carry_w), F.lit(0)).alias(f"_c_{n}") for n in values])
    joined = _join_back(local, summary, keys)
    out = joined
    for name in values:
        out = out.withColumn(name, F.col(f"_c_{name}") + F.col(f"_p_{name}"))
    return out.drop(*[f"_{t}_{n}" for n in values for t in ("v", "p", "c")])


def floored_counter(df: DataFrame, keys: Sequence[str], order: Sequence[str], delta: Column,
                    out: str, initial: Column | None = None,
                    floor_hit_out: str | None = None, nullable_keys: bool = True,
                    seen: tuple[str, Column] | None = None) -> DataFrame:
    """Add ``out``: a counter per key that moves by ``delta`` and never drops below 0.

    Sequentially ``c = max(0, c + delta)`` starting from ``initial`` (default
    0; a column, constant per key, for counters resumed from saved state).
    In closed form, with X the running sum of delta plus the start value,
    ``c = X - least(0, running min of X)``; buckets carry the sum and the
    minimum of earlier buckets.

    ``floor_hit_out`` names an optional flag: the row lowered a counter that
    was already 0.  That happens exactly when X makes a new strict minimum
    below 0.

    ``seen`` optionally names another output and a flag column: whether an
    earlier row of the key has the flag.  It is carried along in the same pass.
    """
    keys = list(keys)
    start = initial if initial is not None else F.lit(0).cast("long")
    local_w = (Window.partitionBy(*keys, BUCKET).orderBy(*order)
               .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    local = (df.withColumn("_d", delta.cast("long"))
             .withColumn("_c0", start.cast("long"))
             .withColumn("_p", F.sum("_d").over(local_w))
             .withColumn("_m", F.min("_p").over(local_w)))
    if floor_hit_out:
        local = local.withColumn("_mb", F.min("_p").over(
            Window.partitionBy(*keys, BUCKET).orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)))
    totals = [F.sum(F.when(F.col("_p").isNotNull(), F.col("_d"))).alias("_s"), F.min("_m").alias("_mn"),
              F.max("_c0").alias("_start")]
    if seen:
        # Flags up to this row, its own taken off again below: one window frame serves the whole scan.
        local = (local.withColumn("_f", F.coalesce(seen[1], F.lit(False)).cast("long"))
                 .withColumn("_n", F.sum("_f").over(local_w)))
        totals.append(F.max("_n").alias("_flags"))
    summary = local.groupBy(*keys, BUCKET).agg(*totals)
    before = (Window.partitionBy(*keys).orderBy(BUCKET)
              .rowsBetween(Window.unboundedPreceding, -1))
    summary = summary.withColumn("_base", F.col("_start") + F.coalesce(F.sum("_s").over(before), F.lit(0)))
    summary = summary.withColumn(
        "_mprev", F.least(F.lit(0).cast("long"),
                          F.coalesce(F.min(F.col("_base") + F.col("_mn")).over(before), F.lit(0))))
    carried = ["_base", "_mprev"]
    if seen:
        summary = summary.withColumn("_nprev", F.coalesce(F.sum("_flags").over(before), F.lit(0)))
        carried.append("_nprev")
    summary = summary.select(*keys, BUCKET, *carried)
    joined = _join_back(local, summary, keys, nullable_keys)
    if seen:
        joined = (joined.withColumn(seen[0], F.col("_nprev") + F.col("_n") - F.col("_f") > 0)
                  .drop("_f", "_n", "_nprev"))
    value = (F.col("_base") + F.col("_p")
             - F.least(F.col("_mprev"), F.col("_base") + F.col("_m"), F.lit(0).cast("long")))
    joined = joined.withColumn(out, value)
    if floor_hit_out:
        x = F.col("_base") + F.col("_p")
        prior_min = F.least(F.col("_mprev"), F.coalesce(F.col("_base") + F.col("_mb"), F.col("_mprev")))
        joined = joined.withColumn(floor_hit_out, (F.col("_d") < 0) & (x < prior_min)).drop("_mb")
    return joined.drop("_d", "_c0", "_p", "_m", "_base", "_mprev")


def prior_flag(df: DataFrame, keys: Sequence[str], order: Sequence[str], flag: Column,
               out: str, nullable_keys: bool = True) -> DataFrame:
    """Add ``out``: whether an earlier row (strictly before, in ``order``) of the key has ``flag``."""
    keys = list(keys)
    local_w = (Window.partitionBy(*keys, BUCKET).orderBy(*order)
               .rowsBetween(Window.unboundedPreceding, -1))
    local = (df.withColumn("_f", F.coalesce(flag, F.lit(False)).cast("int"))
             .withColumn("_lf", F.coalesce(F.max("_f").over(local_w), F.lit(0))))
    summary = local.groupBy(*keys, BUCKET).agg(F.max(F.greatest("_f", "_lf")).alias("_sf"))
    before = (Window.partitionBy(*keys).orderBy(BUCKET)
              .rowsBetween(Window.unboundedPreceding, -1))
    summary = summary.select(*keys, BUCKET, F.coalesce(F.max("_sf").over(before), F.lit(0)).alias("_cf"))
    joined = _join_back(local, summary, keys, nullable_keys)
    return joined.withColumn(out, (F.col("_lf") + F.col("_cf")) > 0).drop("_f", "_lf", "_cf")


def running_max_before(df: DataFrame, keys: Sequence[str], order: Sequence[str], value: Column,
                       out: str) -> DataFrame:
    """Add ``out``: the greatest ``value`` among earlier rows of the key (null for the first)."""
    keys = list(keys)
    local_w = (Window.partitionBy(*keys, BUCKET).orderBy(*order)
               .rowsBetween(Window.unboundedPreceding, -1))
    local = df.withColumn("_x", value).withColumn("_lx", F.max("_x").over(local_w))
    summary = local.groupBy(*keys, BUCKET).agg(F.max(F.greatest("_x", "_lx")).alias("_sx"))
    before = (Window.partitionBy(*keys).orderBy(BUCKET)
              .rowsBetween(Window.unboundedPreceding, -1))
    summary = summary.select(*keys, BUCKET, F.max("_sx").over(before).alias("_cx"))
    joined = _join_back(local, summary, keys)
    return joined.withColumn(out, F.greatest(F.col("_lx"), F.col("_cx"))).drop("_x", "_lx", "_cx")


def previous_value(df: DataFrame, keys: Sequence[str], order: Sequence[str], value: Column,
                   out: str, exists_out: str | None = None) -> DataFrame:
    """Add ``out``: ``value`` of the previous row of the key in ``order`` (a bucketed lag).

    The first row of a bucket takes the last row of the nearest earlier
    non-empty bucket of its key.  ``exists_out`` optionally flags rows that
    have a previous row at all (the value itself may be null).
    """
    keys = list(keys)
    w = Window.partitionBy(*keys, BUCKET).orderBy(*order)
    local = (df.withColumn("_x", value)
             .withColumn("_rn", F.row_number().over(w))
             .withColumn("_lx", F.lag("_x").over(w)))
    summary = local.groupBy(*keys, BUCKET).agg(F.max_by("_x", F.col("_rn")).alias("_last"))
    summary = summary.select(*keys, BUCKET, F.lag(F.struct(F.col("_last").alias("v"))).over(
        Window.partitionBy(*keys).orderBy(BUCKET)).alias("_carry"))
    joined = _join_back(local, summary, keys)
    first = F.col("_rn") == 1
    joined = joined.withColumn(out, F.when(first, F.col("_carry.v")).otherwise(F.col("_lx")))
    if exists_out:
        joined = joined.withColumn(exists_out, ~first | F.col("_carry").isNotNull())
    return joined.drop("_x", "_rn", "_lx", "_carry")
