"""Exact de-duplication by sorting contents.

Rows are range-partitioned by sampled splitters over the normalised bytes and
sorted within each partition (Spark's external sort), so equal texts are
neighbours.  Each row is then compared in full with the one before it.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tavern.session import job_dir

LEAD_BYTES = 48
ORDERED = "who struct<id: long, row: long>, copy string, lead binary, digest binary"
RUNS = "id long, row long, digest binary, run long, keep long, members long, first boolean, edge string"


def normalised(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Lower-case A-Z only; add the sort key: leading bytes, then the content's SHA-256."""
    for batch in batches:
        text = pc.ascii_lower(pc.fill_null(batch.column(1), ""))
        digest = pa.array([hashlib.sha256(t.as_buffer()).digest() for t in text], pa.binary())
        lead = pc.binary_slice(text.cast(pa.binary()), 0, LEAD_BYTES)
        yield pa.RecordBatch.from_arrays([batch.column(0), text, lead, digest], ["who", "copy", "lead", "digest"])


def neighbour_runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Runs of equal neighbours of one sorted partition.

    Only identifiers and digests of the open run are held, and one text.  The
    first and the last run may go on in other partitions, so their first row
    carries the text in ``edge``.
    """
    from pyspark import TaskContext
    run = (TaskContext.get().partitionId() << 33)
    text, ids, digest, opening = None, [], None, True

    def closed(edge: bool) -> pa.RecordBatch:
        held = pa.concat_arrays(ids)
        n = len(held)
        first = np.arange(n) == 0
        return pa.RecordBatch.from_arrays(
            [*held.flatten(), pa.array([digest] * n, pa.binary()), pa.array(np.full(n, run)),
             pa.array([held[0].as_py()["id"]] * n, pa.int64()), pa.array(np.full(n, n)), pa.array(first),
             pa.array([text if edge else None] + [None] * (n - 1), pa.string())],
            ["id", "row", "digest", "run", "keep", "members", "first", "edge"])

    for batch in batches:
        column, row_ids, digests = batch.column(1), batch.column(0), batch.column(3)
        if not len(column):
            continue
        same = np.zeros(len(column), bool)
        same[1:] = pc.equal(column[1:], column[:-1]).to_numpy(zero_copy_only=False)
        same[0] = text is not None and column[0].as_py() == text
        starts = np.flatnonzero(~same)
        if text is not None:
            stop = int(starts[0]) if len(starts) else len(column)
            ids += [row_ids[:stop]] if stop else []
            if not len(starts):
                continue
            yield closed(opening)
            opening = False
            run += 1
        # runs that begin and end inside this batch
        lengths = np.diff(starts)
        if opening and len(lengths):
            text, ids, digest = column[0].as_py(), [row_ids[:int(starts[1])]], digests[0].as_py()
            yield closed(True)
            opening, starts, lengths = False, starts[1:], lengths[1:]
            run += 1
        if len(lengths):
            low, high = int(starts[0]), int(starts[-1])
            of = np.repeat(np.arange(len(lengths)), lengths)
            head = pa.array(np.repeat(starts[:-1], lengths))
            first = np.zeros(high - low, bool)
            first[starts[:-1] - low] = True
            yield pa.RecordBatch.from_arrays(
                [*row_ids[low:high].flatten(), digests[low:high], pa.array(run + of), row_ids.take(head).flatten()[0],
                 pa.array(np.repeat(lengths, lengths)), pa.array(first), pa.nulls(high - low, pa.string())],
                ["id", "row", "digest", "run", "keep", "members", "first", "edge"])
            run += len(lengths)
        last = int(starts[-1])
        text, ids, digest = column[last].as_py(), [row_ids[last:]], digests[last].as_py()
    if text is not None:
        yield closed(True)


def exact_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                     keep: str = "smallest", row_col: str | None = None) -> DataFrame:
    """One row per document with the document that stands for its text.

    Texts are equal when identical after lower-casing A-Z; null counts as
    empty.  ``keep`` is ``smallest`` or ``largest`` identifier; a null
    identifier stays only when its text has no other.  Of fully repeated rows
    one stays.  Columns: ``id_col``, keep_id, group_size, kept, text_sha256, and
    ``row_col``, a number that tells rows with the same identifier apart.
    Other columns of ``docs`` are not read.  A large group of copies spreads
    over partitions, because the identifier is part of the range key.
    """
    if keep not in ("smallest", "largest"):
        raise ValueError("keep must be 'smallest' or 'largest'")
    spark = docs.sparkSession
    order = F.col("who.id").desc_nulls_last() if keep == "largest" else F.col("who.id").asc_nulls_last()
    row = F.col(row_col) if row_col else F.lit(None)
    narrow = docs.select(F.struct(F.col(id_col).cast("long").alias("id"), row.cast("long").alias("row")).alias("who"), F.col(text_col).cast("string").alias("copy"))
    keyed = narrow.mapInArrow(normalised, ORDERED)
    ordered = (keyed.repartitionByRange(F.col("lead"), F.col("digest"), order)
               .sortWithinPartitions("lead", "digest", "copy", order))
    path = job_dir(spark, "exact-dedup")
    ordered.mapInArrow(neighbour_runs, RUNS).write.parquet(path)
    runs = spark.read.schema(RUNS).parquet(path)
    # At most two runs per partition touch a partition's edge: joined by whole text, then broadcast.
    edges = runs.where("edge is not null").select("edge", "run", "keep", "members")
    joined = edges.groupBy("edge").agg(F.min("run").alias("root"), F.min_by("keep", "run").alias("edge_keep"),
                                       F.sum("members").alias("edge_members"))
    fixes = edges.select("edge", "run").join(joined, "edge").drop("edge")
    return (runs.drop("edge").join(F.broadcast(fixes), "run", "left")
            .select(F.col("id").alias(id_col), F.coalesce("edge_keep", F.when(F.col("root").isNull(), F.col("keep"))).alias("keep_id"),
                    F.coalesce("edge_members", "members").alias("group_size"),
                    (F.col("first") & (F.coalesce("root", "run") == F.col("run"))).alias("kept"),
                    F.lower(F.hex("digest")).alias("text_sha256"), *([F.col("row").alias(row_col)] if row_col else [])))


def document_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Copies among ``documents``; the largest doc_id of each text stays."""
    return exact_duplicates(spark.read.parquet(f"{data_dir}/documents.parquet"), keep="largest")
