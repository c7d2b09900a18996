"""The live log without producer retries: appended once, and no memory of past messages in the stream."""

import datetime as dt
import os

from tavern.sources.log import LOG_SCHEMA
from tavern.streaming import aggregates

START = dt.datetime(2026, 3, 2)


def test_a_retry_in_a_later_batch_is_not_appended_again(spark, tmp_path):
    # Messages made up for the test: (offset, second, value).  The second file repeats an export copy and a retry
    # of the first, and one null value; the third brings an earlier offset of a message late.
    files = [[(1, 0, b"a"), (2, 1, b"b"), (3, 1, None), (4, 0, b"a")],
             [(2, 1, b"b"), (5, 1, b"b"), (6, 2, b"b"), (7, 1, None), (3, 1, None)],
             [(0, 0, b"a")]]
    root, seen = str(tmp_path / "out"), []
    for i, records in enumerate(files):
        rows = [(None, value, "game-events", 0, offset, START + dt.timedelta(seconds=second), 0) for offset, second, value in records]
        spark.createDataFrame(rows, LOG_SCHEMA).coalesce(1).write.mode("append").parquet(f"{tmp_path}/event_log.parquet")
        got = aggregates.stream_dedupe_retries(spark, str(tmp_path), root)
        appended = spark.read.option("recursiveFileLookup", "true").parquet(f"{root}/changes")
        seen.append((sorted(r.log_offset for r in got.collect()), appended.count()))
    assert seen == [([1, 2, 3], 3), ([1, 2, 3, 6, 7], 5), ([0, 2, 3, 6, 7], 6)]
    assert not os.path.exists(f"{root}/_checkpoint/state")
