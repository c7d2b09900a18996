"""Remove repeated passages: every byte inside a string that also starts earlier.

Strings are grouped by a sample of their text and compared by 64-bit hashes.
The sample is chosen by content, so that equal strings of the given length have
it at the same place inside them.  Strings whose sample occurs once in the
corpus cannot repeat and are not looked at again; runs of strings around a
sample are compared as a whole first, and one by one only where two different
runs share a sample.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tavern.llm.wordhash import mix, powers, prefix_sums, span_hashes, text_blocks
from tavern.session import job_dir, shuffles_freed

SAMPLE_BYTES = 40
PLACE_BITS = 28
CHOICE = np.uint64(0xD6E8FEB86659FD93)
# Smallest and largest size, as a power of two, of the filters that keep single strings out of the shuffles.
# They only save work: a filter that is too full lets more rows through, never fewer.
FILTER_BITS = (27, 29)
# Keys that are only counted for a filter are cut to 40 bits, which shuffle smaller.
COUNTED = np.uint64((1 << 40) - 1)
RUN = "bucket long, content long, id long, row long, start long, n long, settled boolean"
LAST = (1 << 63) - 1


def sampled_runs(data: np.ndarray, offsets: np.ndarray, length: int) -> dict[str, np.ndarray]:
    """Runs of consecutive string starts that share a sample position.

    The sample of a string is its piece of SAMPLE_BYTES with the smallest hash,
    the leftmost on a tie.
    """
    size = np.diff(offsets)
    if len(data) < length or size.max() < length:
        return {k: np.zeros(0, np.int64) for k in ("doc", "start", "n", "bucket", "content")}
    sums = prefix_sums(data)
    # The upper bits of one more product are random enough to choose by.
    value = (sums[SAMPLE_BYTES:] - sums[:-SAMPLE_BYTES]) * powers(len(sums))[1][:len(sums) - SAMPLE_BYTES] * CHOICE
    value &= ~np.uint64((1 << PLACE_BITS) - 1)
    value |= np.arange(len(value), dtype=np.uint64)
    width, window = 1, length - SAMPLE_BYTES + 1
    while width < window:  # sliding minimum by doubling
        step = min(width, window - width)
        value = np.minimum(value[:-step], value[step:])
        width += step
    # Starts whose string ends inside their document.
    room = np.maximum(size - length + 1, 0)
    doc = np.repeat(np.arange(len(size)), room)
    starts = np.arange(len(doc)) + np.repeat(offsets[:-1] - (np.cumsum(room) - room), room)
    sample = (value[starts] & np.uint64((1 << PLACE_BITS) - 1)).astype(np.int64)
    new = np.ones(len(starts), bool)
    new[1:] = (sample[1:] != sample[:-1]) | (doc[1:] != doc[:-1])
    first = np.flatnonzero(new)
    n = np.diff(np.append(first, len(starts)))
    start, sample = starts[first], sample[first]
    content = mix(span_hashes(sums, start, start + n - 1 + length) + (sample - start).astype(np.uint64))
    return {"doc": doc[first], "start": start, "n": n, "bucket": span_hashes(sums, sample, sample + SAMPLE_BYTES), "content": content, "sums": sums}


def filter_size(text_bytes: int) -> int:
    """Bits of a filter over the strings of that much text: one for 16 bytes, within FILTER_BITS."""
    low, high = FILTER_BITS
    return 1 << min(max((text_bytes >> 4).bit_length(), low), high)


def slots(values: np.ndarray, size: int) -> np.ndarray:
    return (mix(values.view(np.uint64)) % np.uint64(size)).astype(np.int64)


def place_keys(row: np.ndarray, start: np.ndarray) -> np.ndarray:
    """One hash per place in a text; row numbers may take all bits of a long."""
    return mix(row.view(np.uint64)) + start.view(np.uint64)


def bit_filter(keys: DataFrame, size: int) -> Broadcast:
    """A filter of ``size`` bits that holds every long in the one column of ``keys``, or every place (row, start)."""
    def marked(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            columns = [c.to_numpy() for c in batch.columns]
            place = slots(place_keys(*columns) if len(columns) == 2 else columns[0], size)
            yield pa.RecordBatch.from_arrays([pa.array(place >> 6), pa.array(np.left_shift(np.int64(1), place & 63))], ["word", "bit"])

    words = keys.mapInArrow(marked, "word long, bit long").groupBy("word").agg(F.expr("bit_or(bit)").alias("bits"))
    bits = np.zeros(size >> 6, np.int64)
    for batch in words.select("word", "bits").toArrow().to_batches():
        bits[batch.column(0).to_numpy()] = batch.column(1).to_numpy()
    return keys.sparkSession.sparkContext.broadcast(bits)


def passes(held: Broadcast, values: np.ndarray) -> np.ndarray:
    place = slots(values, len(held.value) << 6)
    return (held.value[place >> 6] >> (place & 63)) & 1 == 1


def placed(parts: list[tuple[np.ndarray, ...]], ids: np.ndarray, row: np.ndarray) -> pa.RecordBatch:
    """One record batch of (bucket, content, document index, start, n), with repeats inside it settled.

    Only the earliest of equal entries still has to be compared with the rest
    of the corpus, so a text that fills the table reaches the shuffle once per batch.
    Settled entries are never compared again and lose their bucket and content.
    """
    bucket, content, doc, start, n = (np.concatenate(x) for x in zip(*parts))
    order = np.lexsort((start, row[doc], ids[doc], content, bucket))
    bucket, content, doc, start, n = bucket[order], content[order], doc[order], start[order], n[order]
    settled = np.zeros(len(bucket), bool)
    settled[1:] = (bucket[1:] == bucket[:-1]) & (content[1:] == content[:-1])
    hashes = [pa.array(x.view(np.int64), mask=settled) for x in (bucket, content)]
    return pa.RecordBatch.from_arrays([*hashes, *(pa.array(x) for x in (ids[doc], row[doc], start, n, settled))],
                                      ["bucket", "content", "id", "row", "start", "n", "settled"])


def cleaned(batches: Iterator[pa.RecordBatch], length: int) -> Iterator[tuple[pa.Array, list, list, list, list, list]]:
    """Cut the marked strings out of each text."""
    for batch in batches:
        rows = []
        for text, starts, counts in zip(batch.column(1), batch.column(2), batch.column(3)):
            data = np.frombuffer(text.as_buffer() or b"", np.uint8) if text.is_valid else np.zeros(0, np.uint8)
            gone = np.zeros(len(data) + 1, np.int64)
            if starts.is_valid:
                first = starts.values.to_numpy()
                np.add.at(gone, first, 1)
                np.add.at(gone, first + counts.values.to_numpy() - 1 + length, -1)
            out = np.cumsum(gone)[:-1] > 0
            kept = data[~out].tobytes()
            rows.append((len(data), int(out.sum()), int((np.diff(np.concatenate([[0], out.astype(np.int8)])) == 1).sum()), hashlib.sha256(kept).hexdigest(), kept))
        yield (batch.column(0), *(list(c) for c in zip(*rows))) if rows else (batch.column(0), [], [], [], [], [])


def repeated_strings(rows: DataFrame, folder: str, length: int) -> tuple[DataFrame, Broadcast]:
    """Where strings of ``rows`` (id, text, row) start that also start earlier, and a filter of the rows that hold them.

    The first result is (row, start, n): ``n`` consecutive starts each.
    """
    spark = rows.sparkSession
    size = filter_size(rows.agg(F.sum(F.octet_length("text"))).first()[0] or 0)

    def buckets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for _, _, data, offsets in text_blocks(batch.column(0), lower=False):
                found, count = np.unique(sampled_runs(data, offsets, length)["bucket"].view(np.uint64) & COUNTED, return_counts=True)
                yield pa.RecordBatch.from_arrays([pa.array(found.view(np.int64)), pa.array(count)], ["bucket", "n"])

    repeated = rows.select("text").mapInArrow(buckets, "bucket long, n long").groupBy("bucket").agg(F.sum("n").alias("n")).where("n > 1").select("bucket")
    shared = bit_filter(repeated, size)

    def runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            parts = []
            for first, _, data, offsets in text_blocks(batch.column(1), lower=False):
                run = sampled_runs(data, offsets, length)
                on = np.flatnonzero(passes(shared, run["bucket"].view(np.uint64) & COUNTED))
                doc = run["doc"][on]
                parts.append((run["bucket"][on], run["content"][on], first + doc, run["start"][on] - offsets[doc], run["n"][on]))
            if parts:
                yield placed(parts, batch.column(0).to_numpy(), batch.column(2).to_numpy())

    place = F.struct("id", "row", "start")
    found = rows.mapInArrow(runs, RUN)
    # Of equal runs the first stays for now; all strings of the others start earlier in it.
    same, bucket = Window.partitionBy("bucket", "content"), Window.partitionBy("bucket")
    found.write.parquet(f"{folder}/found")
    found = spark.read.schema(RUN).parquet(f"{folder}/found")
    run = (found.where("not settled").withColumn("low", F.min("content").over(bucket)).withColumn("high", F.max("content").over(bucket))
           .withColumn("later", F.min(place).over(same) < place).select("row", "start", "n", "later", (F.col("low") < F.col("high")).alias("mixed")))
    schema = "row long, start long, n long, later boolean, mixed boolean"
    run.where("later or mixed").write.parquet(f"{folder}/runs")
    run = spark.read.schema(schema).parquet(f"{folder}/runs")
    later = found.where("settled").select("row", "start", "n").union(run.where("later").select("row", "start", "n"))

    # Different runs in one bucket can still share some strings: these are compared one by one.
    unsettled = run.where("mixed and not later").select("row", "start")
    open_runs = bit_filter(unsettled, size)

    def strings(batches: Iterator[pa.RecordBatch], wanted: Broadcast | None) -> Iterator[pa.RecordBatch]:
        """Without ``wanted`` the distinct strings of each block, else where the wanted ones stand."""
        for batch in batches:
            numbers, parts = batch.column(2).to_numpy(), []
            for first_row, _, data, offsets in text_blocks(batch.column(1), lower=False):
                found = sampled_runs(data, offsets, length)
                doc, start = found["doc"], found["start"]
                on = np.flatnonzero(passes(open_runs, place_keys(numbers[first_row + doc], start - offsets[doc]))) if len(doc) else doc
                if not len(on):
                    continue
                n = found["n"][on]
                ends = np.cumsum(n)
                at, doc = np.arange(ends[-1]) + np.repeat(start[on] - (ends - n), n), np.repeat(doc[on], n)
                hashed = span_hashes(found["sums"], at, at + length)
                if wanted is None:
                    hashed, count = np.unique(hashed & COUNTED, return_counts=True)
                    yield pa.RecordBatch.from_arrays([pa.array(hashed.view(np.int64)), pa.array(count)], ["content", "n"])
                    continue
                hit = passes(wanted, hashed & COUNTED)
                at, doc = at[hit], doc[hit]
                parts.append((np.zeros(len(at), np.uint64), hashed[hit], first_row + doc, at - offsets[doc], np.ones(len(at), np.int64)))
            if parts:
                yield placed(parts, batch.column(0).to_numpy(), numbers)

    count = rows.mapInArrow(lambda batches: strings(batches, None), "content long, n long").groupBy("content").agg(F.sum("n").alias("n"))
    double = bit_filter(count.where("n > 1").select("content"), size)
    rows.mapInArrow(lambda batches: strings(batches, double), RUN).write.parquet(f"{folder}/strings")
    string = spark.read.schema(RUN).parquet(f"{folder}/strings")
    (string.where("not settled").withColumn("later", F.min(place).over(Window.partitionBy("content")) < place).where("later")
     .select("row", "start").write.parquet(f"{folder}/again"))
    again = spark.read.schema("row long, start long").parquet(f"{folder}/again")
    cut = later.union(string.where("settled").select("row", "start", "n")).union(again.select("row", "start", F.lit(1).cast("long")))
    return cut, bit_filter(cut.select("row"), size)


def without_repeats(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", length: int = 100, with_text: bool = False) -> DataFrame:
    """One row per document: id, n_bytes, n_removed, n_spans, kept_sha256, and ``kept`` (the bytes) on request.

    A byte goes if it lies in a string of ``length`` bytes that also starts
    earlier: in a document with a smaller identifier, or before in the same
    one.  Strings are judged on the input.  Null and shorter texts lose
    nothing.  Of rows with the same identifier the one read first counts as
    earlier; null identifiers come last.  Other columns of ``docs`` are not read.
    """
    spark = docs.sparkSession
    folder = job_dir(spark, "substring-dedup")
    rows = docs.select(F.coalesce(F.col(id_col).cast("long"), F.lit(LAST)).alias("id"), F.col(text_col).cast("string").alias("text"), F.monotonically_increasing_id().alias("row"))
    # Row numbers depend on how Spark splits the input, which can change between two passes.
    rows.write.option("compression", "zstd").parquet(f"{folder}/rows")
    rows = spark.read.schema("id long, text string, row long").parquet(f"{folder}/rows")
    with shuffles_freed(spark):
        cut, losing = repeated_strings(rows, folder, length)

    # Only texts that lose something are moved to their cuts; the others are finished where they are read.
    columns = [id_col, "n_bytes", "n_removed", "n_spans", "kept_sha256"] + ["kept"] * with_text
    schema = f"`{id_col}` long, n_bytes long, n_removed long, n_spans long, kept_sha256 string" + ", kept binary" * with_text

    def finished(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for ids, size, removed, spans, digest, kept in cleaned(batches, length):
            found = [ids, pa.array(size, pa.int64()), pa.array(removed, pa.int64()), pa.array(spans, pa.int64()), pa.array(digest, pa.string())]
            yield pa.RecordBatch.from_arrays(found + [pa.array(kept, pa.binary())] * with_text, columns)

    def chosen(batches: Iterator[pa.RecordBatch], loses: bool) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.filter(pa.array(passes(losing, batch.column(2).to_numpy()) == loses))

    def untouched(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in chosen(batches, False):
            none = pa.nulls(len(batch), pa.list_(pa.int64()))
            yield from finished(iter([pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), none, none], ["id", "text", "starts", "counts"])]))

    texts = rows.select(F.nullif("id", F.lit(LAST)).alias("id"), "text", "row")
    cuts = cut.groupBy("row").agg(F.collect_list("start").alias("starts"), F.collect_list("n").alias("counts"))
    moved = texts.mapInArrow(lambda batches: chosen(batches, True), "id long, text string, row long").join(cuts, "row", "left")
    return texts.mapInArrow(untouched, schema).union(moved.select("id", "text", "starts", "counts").mapInArrow(finished, schema))


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Passages of 100 bytes and more that ``documents`` repeat."""
    return without_repeats(spark.read.parquet(f"{data_dir}/documents.parquet"))
