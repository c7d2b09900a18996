"""Operators that read their input several times, while Spark splits it differently from pass to pass."""

from __future__ import annotations

from collections import Counter

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from tavern.llm import substring_dedup

SPLITS = "spark.sql.files.minPartitionNum"


def words(n, start):
    return " ".join(f"w{start + i}" for i in range(n))


@pytest.fixture
def docs(spark, tmp_path):
    """Twelve texts, each in two files."""
    rows = [(i, words(60, 1000 * (i % 12))) for i in range(24)]
    for i, row in enumerate(rows):
        spark.createDataFrame([row], "doc_id long, text string").coalesce(1).write.mode("append").parquet(str(tmp_path / "documents"))
    spark.conf.set(SPLITS, "1")
    yield spark.read.parquet(str(tmp_path / "documents"))
    spark.conf.unset(SPLITS)


@pytest.mark.parametrize("stage", [corpus_pipeline.drop_exact_copies, corpus_pipeline.drop_near_copies])
def test_pipeline_drops_the_copies(spark, docs, stage):
    kept = stage(spark, docs, "")
    spark.conf.set(SPLITS, "100")
    assert Counter(r.text for r in kept.collect()) == Counter(words(60, 1000 * i) for i in range(12))


def test_first_stage_keeps_columns_named_like_its_own(spark, docs, tmp_path):
    spark.createDataFrame([(1, 1, 0)], "doc_id long, quality int, toxic int").write.parquet(str(tmp_path / "labels.parquet"))
    rows = docs.withColumn("Score", F.lit(42.0)).withColumn("predicted", F.lit("x"))
    kept = corpus_pipeline.keep_good_text(spark, rows, str(tmp_path))
    assert kept.columns == rows.columns and all(r.Score == 42.0 and r.predicted == "x" for r in kept.collect())


def test_pipeline_drops_the_leaks(spark, docs, tmp_path):
    spark.createDataFrame([(1, words(60, 3000))], "item_id long, text string").write.parquet(str(tmp_path / "benchmark.parquet"))
    kept = corpus_pipeline.drop_benchmark_leaks(spark, docs, str(tmp_path))
    spark.conf.set(SPLITS, "100")
    assert sorted(r.doc_id for r in kept.collect()) == [i for i in range(24) if i % 12 != 3]


def test_repeated_passages_are_cut_where_they_stand(spark, docs):
    found = substring_dedup.without_repeats(docs)
    spark.conf.set(SPLITS, "100")
    assert {r.doc_id: r.n_removed for r in found.collect()} == {i: len(words(60, 1000 * (i % 12))) * (i >= 12) for i in range(24)}
