"""From raw documents to token ids, one filter after the other.

``run`` applies the stages in order.  Each stage reads what the one before kept
from Parquet, works on all of it, and all but the last return the columns of
``documents``.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tavern.llm.decontaminate import contaminated_words
from tavern.llm.exact_dedup import exact_duplicates
from tavern.llm.ngram_join import similar_documents
from tavern.llm.piece_encoding import encode_documents, read_pieces
from tavern.llm.quality import quality_scores
from tavern.session import job_dir

ROW = "__row"


def numbered(docs: DataFrame) -> DataFrame:
    """Documents with a number each, for identifiers may repeat or be null.

    They are written with their numbers: a number depends on how Spark splits
    the input, which can change between two passes.
    """
    path = job_dir(docs.sparkSession, "numbered-documents")
    rows = docs.withColumn(ROW, F.monotonically_increasing_id())
    rows.write.option("compression", "zstd").parquet(path)
    return docs.sparkSession.read.schema(rows.schema).parquet(path)


def without(docs: DataFrame, dropped: DataFrame) -> DataFrame:
    """Documents but for the dropped rows.

    The row numbers are written first: Spark then knows their size and moves
    them to the documents where they are few, without shuffling any text.
    """
    path = job_dir(docs.sparkSession, "dropped-rows")
    dropped.select(ROW).write.parquet(path)
    return docs.join(docs.sparkSession.read.schema(f"{ROW} long").parquet(path), ROW, "leftanti").drop(ROW)


def keep_good_text(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that the quality classifier rejects."""
    labels = spark.read.parquet(f"{sf_dir}/labels.parquet")
    # The classifier adds columns; those that documents have under the same names keep their values.
    own = {c: f"__own_{c}" for c in docs.columns if c.lower() in ("held_out", "score", "predicted")}
    good = quality_scores(docs.withColumnsRenamed(own), labels).where("predicted = 1")
    return good.select(*(F.col(f"`{own.get(c, c)}`").alias(c) for c in docs.columns))


def drop_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the smallest doc_id of each text."""
    rows = numbered(docs)
    return without(rows, exact_duplicates(rows, row_col=ROW).where("not kept"))


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group that shares 80 % of its five-word shingles."""
    rows = numbered(docs)
    return without(rows, similar_documents(rows, id_col=ROW).where(f"component_id <> {ROW}"))


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that hold a passage of a benchmark item."""
    rows = numbered(docs)
    items = spark.read.parquet(f"{sf_dir}/benchmark.parquet")
    return without(rows, contaminated_words(rows, items, id_col=ROW).where("contaminated"))


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Add token ids with the vocabulary in the folder that TOKENIZER_DIR names."""
    return encode_documents(docs, read_pieces(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")))


STAGES = [
    ("quality classifier", keep_good_text),
    ("exact dedup", drop_exact_copies),
    ("n-gram Jaccard join", drop_near_copies),
    ("benchmark decontamination", drop_benchmark_leaks),
    ("SentencePiece encoding", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to ``documents`` and return the encoded rest."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    folder = job_dir(spark, "corpus-pipeline")
    for number, (_, stage) in enumerate(STAGES):
        path = f"{folder}/{number}"
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
