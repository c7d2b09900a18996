"""Landing into versioned tables: several writers, compaction beside a stream, discovered columns."""

from __future__ import annotations

import datetime as dt
import json
from collections import Counter

import pytest

from tavern.functions.events import is_object, document
from tavern.plans import discovered, landing
from tavern.sources.log import LOG_SCHEMA, read_log
from tavern.sources.versions import VersionedTable
from tavern.streaming import backfill
from tavern.streaming import landing as live
from tavern.streaming.runner import run_to_end
from tests.conftest import data_dir
from tests.helpers import same_rows

START = dt.datetime(2026, 3, 2)


def log_of(spark, values, first=0, partition=0, day=0):
    """Made-up log records, one a second."""
    rows = [(None, v if isinstance(v, (bytes, type(None))) else json.dumps(v).encode(), "game-events", partition, first + i,
             START + dt.timedelta(days=day, seconds=first + i), 0) for i, v in enumerate(values)]
    return spark.createDataFrame(rows, LOG_SCHEMA)


def add_file(log, folder, number, name="event_log"):
    log.toPandas().to_parquet(f"{folder}/{name}-{number:03d}.parquet", coerce_timestamps="us", allow_truncated_timestamps=True)


def sword(i, **more):
    return {"event_type": "purchase_sword", "type": f"blade {i}", "cost": i, "Host": "a.test"} | more


def test_writers_do_not_lose_each_others_rows(spark, tmp_path):
    one, other = (VersionedTable(spark, "shared_rows", str(tmp_path)) for _ in range(2))
    rows = spark.range(5).selectExpr("id as a")
    one.append(rows, "x", 0)
    before = one.read()
    slow = other.write_folder(rows)
    one.append(rows, "x", 1)
    other.commit(lambda now: {"folders": [*now["folders"], slow]})
    one.append(rows, "x", 1)  # the same batch once more, as after a restart
    assert one.read().count() == spark.table("shared_rows").count() == 15
    one.compact()
    assert len(one.version()["folders"]) == 1 and spark.table("shared_rows").count() == 15 and before.count() == 5
    one.append(rows, "x", 1)
    assert spark.table("shared_rows").count() == 15


def test_compaction_beside_a_running_stream(spark, tmp_path):
    folder, root = tmp_path / "log", str(tmp_path / "tables")
    folder.mkdir()
    add_file(log_of(spark, [sword(i) for i in range(10)]), folder, 0)
    query = live.start_landing(spark, str(folder), "purchases", root)
    try:
        query.processAllAvailable()
        VersionedTable(spark, "purchases", root).compact()
        add_file(log_of(spark, [sword(i) for i in range(10, 20)], first=10), folder, 1)
        query.processAllAvailable()
    finally:
        query.stop()
    assert sorted(r.log_offset for r in live.landed(spark, "purchases").collect()) == list(range(20))


def test_compaction_moves_no_rows_between_tasks(spark, tmp_path):
    table = VersionedTable(spark, "many_files", str(tmp_path))
    table.append(spark.range(100).repartition(5))
    spark.sparkContext.setJobGroup("compaction", "")
    try:
        table.compact()
        jobs = spark.sparkContext.statusTracker().getJobIdsForGroup("compaction")
    finally:
        spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
    # A shuffle would make a job of two stages.
    assert jobs and all(len(spark.sparkContext.statusTracker().getJobInfo(j).stageIds) == 1 for j in jobs)
    assert sorted(r.id for r in table.read().collect()) == list(range(100)) and len(table.read().inputFiles()) == 1


def test_sorting_stream_takes_each_record_once(spark, tmp_path):
    folder, root = tmp_path / "log", str(tmp_path / "tables")
    folder.mkdir()
    # The second file exports the last three records of the first again.
    values = [sword(0), b"no event", None, sword(3), b"neither", sword(5)]
    add_file(log_of(spark, values[:4]), folder, 0)
    run_to_end(live.start_sorting(spark, str(folder), root, True))
    add_file(log_of(spark, values[1:], first=1), folder, 1)
    run_to_end(live.start_sorting(spark, str(folder), root, True))
    assert sorted(r.log_offset for r in live.landed(spark, "purchases").collect()) == [0, 3, 5]
    bad = VersionedTable(spark, "quarantine", root).read().collect()
    assert sorted((r.log_offset, r.reason, r.raw_event) for r in bad) == [(1, "not_json", "no event"), (2, "null_value", None), (4, "not_json", "neither")]
    assert not (tmp_path / "tables" / "_checkpoints" / "records" / "state").exists()


def test_a_stream_reads_only_its_own_table(spark, tmp_path):
    add_file(log_of(spark, [sword(1)]), tmp_path, 0)
    add_file(log_of(spark, [sword(2)], first=5), tmp_path, 0, "event_log_archive")
    run_to_end(live.start_landing(spark, str(tmp_path), "purchases", str(tmp_path / "tables"), True))
    assert [r.log_offset for r in live.landed(spark, "purchases").collect()] == [0]


def test_text_behind_an_object_is_no_event(spark):
    good = [b'{"a": [1, {"b": 2}]}', b' {"a": "]"} \n']
    bad = [b'{"a": 1}] trailing', b'{"a": 1}]', b'{"a": 1}} x', b'{"a": 1} {"a": 2}', b'{"a": 1}, 2', b'{"a": [1]}]}']
    rows = log_of(spark, good + bad)
    assert [r[0] for r in rows.orderBy("offset").select(is_object(rows["value"], document(rows["value"]))).collect()] == [True] * 2 + [False] * 6


def test_an_earlier_result_outlives_a_new_landing(spark):
    first = landing.land_purchases_batch(spark, data_dir("sf0.001"))
    landing.land_purchases_batch(spark, data_dir("sf0.001"))
    assert first.count() == spark.table("purchases").count()


RELEASES = [
    [sword(1, level=3), sword(2, level=None, gift=None), {"event_type": "guild_purchase", "cost": 2, "guild_name": "x", "timestamp": "noon"}, b"{oops", None],
    [sword(9007199254740993, level=2.5, bundle={"a": 1}), {"event_type": "join_guild", "guild_name": "y", "Guild_Name": 7, "mentions": ["p"]}],
    [sword("free", level="high", gift=True, bundle={"a": "x", "b": [1]}), {"event_type": "default", "unseen": 1}, sword(3, **{"a b": 1, "a.b": 2, "a`b": 3, "folder": 4})],
]


def expected_values(records):
    """Members as they would be landed by one run over all records."""
    out, kinds = [], {}
    for offset, record in enumerate(records):
        if not isinstance(record, dict):
            continue
        for table, word in (("purchases", "purchase"), ("guilds", "guild")):
            if word in record["event_type"]:
                for member, value in record.items():
                    if value is not None:
                        kinds.setdefault((table, member), set()).add({int: "bigint", float: "double", bool: "boolean", str: "string", dict: "struct", list: "array"}[type(value)])
                        out.append((table, offset, member, value))
    types = {k: next(iter(v)) if len(v) == 1 else "double" if v == {"bigint", "double"} else "string" for k, v in kinds.items()}
    return sorted((t, o, m, types[t, m], v if isinstance(v, str) else json.dumps(v, sort_keys=True)) for t, o, m, v in out)


def test_discovered_columns_grow_over_runs(spark, tmp_path):
    records, tables = [], [VersionedTable(spark, name, str(tmp_path)) for name in discovered.ROUTES]
    for release in RELEASES:
        first = max(len(records) - 2, 0)  # the last two records come again
        records += release
        for table in tables:
            discovered.land_with_members(log_of(spark, records[first:], first=first), table, table.name)
        found = [tuple(r) for table in tables for r in discovered.member_values(table).collect()]
        as_json = [(t, o, m, k, v if k == "string" else json.dumps(json.loads(v), sort_keys=True)) for t, _, o, m, k, v in found]
        as_json = [(t, o, m, k, json.dumps(json.loads(v), sort_keys=True) if v[:1] == "{" else v) for t, o, m, k, v in as_json]
        whole = [(t, o, m, k, json.dumps(float(v)) if k == "double" else v) for t, o, m, k, v in expected_values(records)]
        assert sorted(as_json) == whole
    assert spark.table("purchases").count() == 6


def test_discovered_columns_of_an_empty_log(spark, tmp_path):
    table = VersionedTable(spark, "guilds", str(tmp_path))
    discovered.land_with_members(log_of(spark, [sword(1)]).limit(0), table, "guilds")
    assert discovered.member_values(table).count() == 0


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_backfill_then_follow_equals_one_landing(spark, scale):
    rows = backfill.backfill_then_follow(spark, data_dir(scale))
    log = read_log(spark, data_dir(scale), "realm_log")
    same_rows(rows.drop("loaded_by").collect(), landing.purchase_events(log).collect())
    handover = backfill.handover_offsets(log)
    assert all((r.loaded_by == "stream") == (r.log_offset >= handover[str(r.log_partition)]) for r in rows.collect())


def test_following_survives_restarts_late_records_and_new_partitions(spark, tmp_path):
    root = str(tmp_path / "tables")
    tmp_path.joinpath("realm_log.parquet").mkdir()
    history = log_of(spark, [sword(i) for i in range(6)]).union(log_of(spark, [sword(i) for i in range(4)], first=6, day=1)).union(log_of(spark, [sword(1)], partition=1))
    history.write.mode("append").parquet(str(tmp_path / "realm_log.parquet"))
    for batch in (log_of(spark, [sword(1)], first=10), log_of(spark, [sword(1)], first=1, partition=1), log_of(spark, [sword(1)], partition=2)):
        backfill.backfill_then_follow(spark, str(tmp_path), root, max_files_per_trigger=1)
        batch.write.mode("append").parquet(str(tmp_path / "realm_log.parquet"))
    rows = backfill.backfill_then_follow(spark, str(tmp_path), root).collect()
    assert Counter((r.log_partition, r.log_offset, r.loaded_by) for r in rows) == Counter(
        [(0, i, "batch" if i < 6 else "stream") for i in range(11)] + [(1, 0, "batch"), (1, 1, "stream"), (2, 0, "stream")])
