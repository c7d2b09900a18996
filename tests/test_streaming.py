"""Streaming jobs equal their batch counterparts across micro-batch cuts and restarts."""

from __future__ import annotations

import os
import shutil
import tempfile
from collections import Counter

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from tavern.plans import activity, landing, quality, reports
from tavern.streaming import aggregates, counters
from tavern.streaming import landing as live
from tavern.streaming.runner import run_to_end
from tests.conftest import data_dir
from tests.helpers import same_rows


def _split(table: str, base: str, parts: int, sort_key: str):
    """Copy ``table`` into ``parts`` files (in key order) in a new folder; return folder and pieces."""
    folder = tempfile.mkdtemp(prefix="tavern-stream-")
    for name in ("item_prices", "starter_guilds"):
        shutil.copy(f"{base}/{name}.parquet", f"{folder}/{name}.parquet")
    data = pq.read_table(f"{base}/{table}.parquet").sort_by(sort_key)
    n = data.num_rows
    cuts = [n * i // parts for i in range(parts + 1)]
    pieces = [data.slice(cuts[i], cuts[i + 1] - cuts[i]) for i in range(parts)]
    return folder, pieces


def _drop(folder, table, i, piece):
    pq.write_table(piece, os.path.join(folder, f"{table}-{i:03d}.parquet"))


@pytest.fixture(scope="module")
def base():
    return data_dir("sf0.001")


def test_landing_stream_survives_restart(spark, base):
    folder, pieces = _split("event_log", base, 4, "offset")
    root = tempfile.mkdtemp(prefix="tavern-land-")
    for i in range(2):
        _drop(folder, "event_log", i, pieces[i])
    run_to_end(live.start_landing(spark, folder, "purchases", root, True, max_files_per_trigger=1))
    for i in range(2, 4):
        _drop(folder, "event_log", i, pieces[i])
    run_to_end(live.start_landing(spark, folder, "purchases", root, True, max_files_per_trigger=1))
    got = live.landed(spark, "purchases").drop("raw_event").collect()
    same_rows(got, landing.purchases(spark, base).collect())


def test_all_routes_have_their_own_checkpoints(spark, base):
    folder, pieces = _split("event_log", base, 3, "offset")
    root = tempfile.mkdtemp(prefix="tavern-routes-")
    _drop(folder, "event_log", 0, pieces[0])
    live.run_all_to_end(live.start_all_routes(spark, folder, root, True, max_files_per_trigger=1))
    for i in (1, 2):
        _drop(folder, "event_log", i, pieces[i])
    # One table goes ahead alone; the others catch up from their own checkpoints.
    run_to_end(live.start_landing(spark, folder, "guilds", root, True))
    live.run_all_to_end(live.start_all_routes(spark, folder, root, True, max_files_per_trigger=1))
    counts = {t: live.landed(spark, t).count() for t in landing.ROUTES}
    assert counts["purchases"] == landing.purchases(spark, base).count()
    assert counts["guilds"] == landing.guilds(spark, base).count()
    swords = landing.purchases(spark, base).filter(F.col("event_type") == "purchase_sword").count()
    assert counts["sword_purchases"] == swords
    # Reports over tables that streams landed equal those over the batch tables.
    streamed = reports.table_reports(live.landed(spark, "purchases"), live.landed(spark, "guilds")).collect()
    same_rows(streamed, reports.landed_reports(spark, base).collect())


def test_table_reports_equal_log_reports(spark, base):
    got = reports.landed_reports(spark, base).collect()
    for name in {r.report for r in got}:
        rows = getattr(reports, name)(spark, base).collect()
        subjects = {"guild_event_count": [None], "valid_guild_event_count": [None]}.get(name) or [r[0] for r in rows]
        values = [None if name == "distinct_buyers" else r[-1] for r in rows]
        expected = Counter(zip(subjects, values))
        assert Counter((r.subject, r.value) for r in got if r.report == name) == expected, name


def test_quarantine_lands_the_valid_records(spark, base):
    bad = live.stream_quarantine_bad_records(spark, base).count()
    assert quality.quarantine_bad_records(spark, base).count() == bad
    assert spark.table("purchases").count() == landing.purchases(spark, base).count()
    assert spark.table("guilds").count() == landing.guilds(spark, base).count()


def test_request_events_stream_rejects_out_of_order_input(spark, base):
    folder, pieces = _split("request_log", base, 2, "seq")
    root = tempfile.mkdtemp(prefix="tavern-req-")
    _drop(folder, "request_log", 1, pieces[1])
    run_to_end(counters.start_request_events(spark, folder, root, True, max_files_per_trigger=1))
    _drop(folder, "request_log", 0, pieces[0])
    with pytest.raises(Exception, match="arrived after seq"):
        run_to_end(counters.start_request_events(spark, folder, root, True, max_files_per_trigger=1))


def test_live_aggregates_equal_batch(spark, base):
    same_rows(aggregates.stream_current_guild_sizes(spark, base).collect(),
              reports.current_guild_sizes(spark, base).collect())
    same_rows(aggregates.stream_daily_active_players(spark, base).collect(),
              activity.daily_active_players(spark, base).collect())
    spend = {r.host: (r.num_purchases, r.money_spent) for r in aggregates.stream_spend_by_player(spark, base).collect()}
    counts = {r.host: r.num_purchases for r in reports.purchases_by_player(spark, base).collect()}
    money = {r.host: r.money_spent for r in reports.spend_by_player(spark, base).collect()}
    assert spend == {h: (counts[h], money[h]) for h in counts}
    same_rows(aggregates.stream_late_records(spark, base).collect(), quality.late_records(spark, base).collect())


@pytest.mark.parametrize("live_table", [aggregates.SPEND_BY_PLAYER, aggregates.PURCHASES_PER_MINUTE,
                                        aggregates.CURRENT_GUILD_SIZES, aggregates.ACTIVE_HOSTS,
                                        aggregates.FIRST_COPIES], ids=lambda t: t.name)
def test_live_aggregates_resume_after_a_restart(spark, base, live_table):
    folder, pieces = _split("event_log", base, 2, "offset")
    root = tempfile.mkdtemp(prefix="tavern-live-")
    for i, piece in enumerate(pieces):
        _drop(folder, "event_log", i, piece)
        resumed = live_table.run(spark, folder, root)
    same_rows(resumed.collect(), live_table.run(spark, base).collect())


def test_stream_dedupe_keeps_first_copy(spark, base):
    got = aggregates.stream_dedupe_retries(spark, base).collect()
    groups = quality.retry_duplicates(spark, base).collect()
    positions = quality.decode_envelope(spark, base).count()
    assert len(got) == positions - sum(g.num_copies - 1 for g in groups)
    kept = {(r.log_partition, r.log_offset) for r in got}
    assert all((g.log_partition, g.first_offset) in kept for g in groups)


@pytest.mark.parametrize("parts", [1, 3])
def test_retries_are_passed_on_once_however_the_log_is_cut(spark, base, parts):
    folder, pieces = _split("event_log", base, parts, "offset")
    root = tempfile.mkdtemp(prefix="tavern-retries-")
    for i, piece in enumerate(pieces):
        # Each file also repeats the end of the one before it, as a producer that retries would.
        repeated = pieces[i - 1].slice(pieces[i - 1].num_rows - 30) if i else piece.slice(0, 0)
        _drop(folder, "event_log", i, pa.concat_tables([piece, repeated]))
        got = aggregates.stream_dedupe_retries(spark, folder, root, max_files_per_trigger=1)
    first = {}
    for r in pq.read_table(f"{base}/event_log.parquet").sort_by("offset").to_pylist():
        content = r["offset"] if r["value"] is None else r["value"]
        first.setdefault((r["partition"], r["timestamp"], content), (r["partition"], r["offset"]))
    assert sorted((r.log_partition, r.log_offset) for r in got.collect()) == sorted(first.values())
    texts = {(r.log_partition, r.log_offset): (r.raw_event, r.timestamp) for r in got.collect()}
    envelope = quality.decode_envelope(spark, base).join(got, ["log_partition", "log_offset"], "left_semi").collect()
    assert {(r.log_partition, r.log_offset): r.raw_event for r in envelope} == {k: v[0] for k, v in texts.items()}


def test_quarantine_stream_and_compaction(spark, base):
    same_rows(live.stream_quarantine_bad_records(spark, base).collect(),
              quality.quarantine_bad_records(spark, base).collect())
    compacted = live.compact_landed_table(spark, base).drop("raw_event").collect()
    same_rows(compacted, landing.purchases(spark, base).collect())


def test_late_records_stream_across_batches(spark, base):
    folder, pieces = _split("event_log", base, 4, "offset")
    root = tempfile.mkdtemp(prefix="tavern-late-")
    for i in range(2):
        _drop(folder, "event_log", i, pieces[i])
    aggregates.stream_late_records(spark, folder, root=root, max_files_per_trigger=1)
    for i in range(2, 4):
        _drop(folder, "event_log", i, pieces[i])
    got = aggregates.stream_late_records(spark, folder, root=root, max_files_per_trigger=1).collect()
    same_rows(got, quality.late_records(spark, base).collect())
