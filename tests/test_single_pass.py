"""Jobs that go over their rows several times compute them once."""

import pytest
from pyspark.sql import functions as F

from tavern.operators.scan import add_buckets
from tavern.plans import landing, models, quality
from tavern.sources.log import read_log
from tests.conftest import data_dir


@pytest.fixture
def counted(spark):
    """A function that gives rows back unchanged, and a count of the rows computed."""
    count = spark.sparkContext.accumulator(0)

    def watched(rows):
        def passed(batches):
            for batch in batches:
                count.add(batch.num_rows)
                yield batch
        return rows.mapInArrow(passed, rows.schema)

    return watched, count


def test_buckets_are_cut_in_the_pass_that_counts(spark, counted):
    watched, count = counted
    rows = add_buckets(watched(spark.range(1000)), F.col("id"), rows_per_bucket=100)
    assert count.value == 1000
    sizes = [r["count"] for r in rows.groupBy("_bucket").count().collect()]
    assert len(sizes) == 10 and max(sizes) <= 110


def test_segments_compute_the_features_once(spark, counted, monkeypatch):
    watched, count = counted
    # Features made up for the test.
    features = spark.range(60).select(F.col("id").cast("string").alias("host"), *[(F.col("id") % (i + 2)).alias(c) for i, c in enumerate(models.FEATURES)])
    monkeypatch.setattr(models, "player_features", lambda spark, base_dir: watched(features))
    assert len(models.player_segments(spark, "").collect()) == 60
    assert count.value == 60


def test_quarantine_reads_the_log_once(spark, counted, monkeypatch):
    watched, count = counted
    base = data_dir("sf0.001")
    for module in (quality, landing):
        monkeypatch.setattr(module, "read_log", lambda spark, base_dir: watched(read_log(spark, base_dir)))
    assert quality.quarantine_bad_records(spark, base).count() > 0
    assert count.value == read_log(spark, base).count()
