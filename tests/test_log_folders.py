"""Logs stored as folders of part files, replayed batches and values with text after the object."""

from pyspark.sql import functions as F

from tavern.functions.events import document, is_object
from tavern.streaming import counters, landing
from tests.conftest import data_dir


def test_stream_reads_a_folder_of_part_files(spark, tmp_path):
    source = data_dir("sf0.001")
    spark.read.parquet(f"{source}/event_log.parquet").repartition(3).write.parquet(f"{tmp_path}/event_log.parquet")
    single = landing.land_purchases_stream(spark, source)
    split = landing.land_purchases_stream(spark, str(tmp_path))
    assert single.count() > 0
    assert split.count() == single.count()


def test_replayed_batch_is_published_once(spark, tmp_path):
    source = data_dir("sf0.001")
    batch = spark.read.parquet(f"{source}/request_log.parquet").limit(200)
    for _ in range(2):
        counters.process_batch(spark, source, str(tmp_path), batch, 0)
    published = spark.read.option("recursiveFileLookup", "true").parquet(f"{tmp_path}/log").count()
    assert published == counters.emitted_events(spark, str(tmp_path)).count() > 0


def test_text_after_an_object_is_not_an_event(spark):
    # Values made up for the test.
    rows = [('{"a":1}', True), (' {"a":1}\n', True), ('{"a":1} trailing', False), ('{"a":1}{"b":2}', False), ('{"a":1},{"b":2}', False),
            ('{"a":1,"a":2}', False), ("[]", False), ("null", False), ("", False)]
    df = spark.createDataFrame(rows, "text string, event boolean").withColumn("value", F.col("text").cast("binary"))
    for row in df.select("text", "event", F.coalesce(is_object(F.col("value"), document(F.col("value"))), F.lit(False)).alias("found")).collect():
        assert row.found == row.event, row.text
