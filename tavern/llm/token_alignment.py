"""Alignment of two tokenizers over a corpus.

Every text is encoded twice and the encodings are stored.  Where tokens of both
end at the same byte, the text falls into groups; tokens whose bytes overlap are
linked.  The distinct pairs of linked ids get numbers from a minimal perfect
hash.  Each task counts links in a dense vector over these numbers, and the
vectors are summed up a tree.  A second pass aligns the stored encodings again
and looks up the count of each link, whose key is compared.
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tavern.llm.byte_pieces import byte_encoder
from tavern.llm.perfect_hash import PerfectHash
from tavern.llm.piece_encoding import read_pieces, spread
from tavern.session import job_dir

# Pairs whose keys and counts are held at one time (12 bytes each); more are looked up in several rounds.
TABLE_PAIRS = 4_000_000
# A key is the first tokenizer's id times this and the second one's id.
ID_LIMIT = 1 << 20
BLOCK_TOKENS = 1 << 18
SLICE, FAN_IN = 1 << 15, 64
ENCODED = "id long, row long, a binary, b binary"


class Spelling:
    """The bytes that each token of a vocabulary stands for."""

    def __init__(self, pieces: list[bytes]) -> None:
        self.flat = np.frombuffer(b"".join(pieces), np.uint8)
        self.length = np.array([len(p) for p in pieces])
        self.start = np.cumsum(self.length) - self.length

    def text(self, ids: np.ndarray) -> bytes:
        return self.flat[spread(self.start[ids], self.length[ids])].tobytes()


@lru_cache(2)
def piece_model(content: bytes) -> object:
    """One SentencePiece processor per worker process."""
    import sentencepiece
    return sentencepiece.SentencePieceProcessor(model_proto=content)


def packed(ids: list[np.ndarray]) -> pa.Array:
    """Lists of ids as one binary value each."""
    return pa.array([i.tobytes() for i in ids], pa.binary())


def unpacked(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """(all ids, ids per row) of a column that ``packed`` wrote."""
    cuts = np.frombuffer(column.buffers()[1], np.int32)[column.offset:column.offset + len(column) + 1]
    return np.frombuffer(column.buffers()[2] or b"", np.uint8)[cuts[0]:cuts[-1]].view(np.int32), np.diff(cuts) // 4


@lru_cache(4)
def decimals(limit: int) -> tuple[np.ndarray, np.ndarray]:
    """The digits of the numbers below ``limit``, left-aligned in 8 bytes, and how many there are."""
    written = np.array([b"%d" % i for i in range(limit)], "S8")
    return written.view(np.uint8).reshape(-1, 8), np.strings.str_len(written)


class Links:
    """Links and groups of a block of documents."""

    def __init__(self, a: np.ndarray, b: np.ndarray, count_a: np.ndarray, count_b: np.ndarray, lengths: tuple[np.ndarray, np.ndarray]) -> None:
        self.a, self.b, self.count_a, self.count_b = a.astype(np.int64), b.astype(np.int64), count_a, count_b
        self.end_a, end_b = np.cumsum(lengths[0][a]), np.cumsum(lengths[1][b])
        size = int(self.end_a[-1]) if len(a) else 0
        ends = np.zeros((2, size + 1), bool)
        ends[0, self.end_a] = ends[1, end_b] = True
        # Between two neighbouring ends exactly one token of each kind overlaps: that is a link.
        at = np.flatnonzero(ends[0] | ends[1])
        stop_a, stop_b = ends[0, at], ends[1, at]
        link_a, link_b = np.cumsum(stop_a) - stop_a, np.cumsum(stop_b) - stop_b
        self.keys = self.a[link_a] * ID_LIMIT + self.b[link_b]
        self.closed = stop_a & stop_b
        last = np.cumsum(count_a) - 1
        self.document = np.searchsorted(last, link_a)
        # The group that each token belongs to.
        group = np.cumsum(self.closed) - self.closed
        self.group_a, self.group_b = group[stop_a], group[stop_b]

    def per_document(self, values: np.ndarray) -> np.ndarray:
        """Sums over each document's links, exact for whole numbers."""
        total = np.concatenate([[0], np.cumsum(values, dtype=np.int64)])
        cuts = np.searchsorted(self.document, np.arange(len(self.count_a) + 1))
        return total[cuts[1:]] - total[cuts[:-1]]

    def written_groups(self) -> pa.Array:
        """Each document's groups as ``a1,a2|b1;a3|b2,b3``."""
        # In a document's text, a group's second ids follow its first ones.
        before_a = np.searchsorted(self.group_b, self.group_a)
        before_b = np.searchsorted(self.group_a, self.group_b, side="right")
        place = np.concatenate([np.arange(len(self.a)) + before_a, np.arange(len(self.b)) + before_b])
        ids, mark = np.empty(len(place), np.int64), np.full(len(place), ord(","), np.uint8)
        ids[place] = np.concatenate([self.a, self.b])
        last_a, last_b = np.append(np.diff(self.group_a) > 0, True)[:len(self.a)], np.append(np.diff(self.group_b) > 0, True)[:len(self.b)]
        mark[place[:len(self.a)][last_a]] = ord("|")
        mark[place[len(self.a):][last_b]] = ord(";")
        letters, digits = decimals(1 << int(ids.max(initial=0)).bit_length())
        text, digits = letters[ids], digits[ids]
        text[np.arange(len(ids)), digits] = mark
        text = text[np.arange(8) <= digits[:, None]]
        cuts = np.concatenate([[0], np.cumsum(digits + 1)])[np.concatenate([[0], np.cumsum(self.count_a + self.count_b)])]
        # The mark behind a document's last group goes.
        filled = self.count_a > 0
        text = np.delete(text, cuts[1:][filled] - 1)
        cuts = cuts - np.concatenate([[0], np.cumsum(filled)])
        return pa.Array.from_buffers(pa.large_string(), len(filled), [None, pa.py_buffer(cuts.astype(np.int64)), pa.py_buffer(text)]).cast(pa.string())


def link_blocks(batches: Iterator[pa.RecordBatch], lengths: tuple[np.ndarray, np.ndarray]) -> Iterator[tuple[pa.RecordBatch, Links]]:
    """Stored encodings in blocks of about ``BLOCK_TOKENS`` tokens; a longer document is a block of its own."""
    for batch in batches:
        (a, count_a), (b, count_b) = unpacked(batch.column(2)), unpacked(batch.column(3))
        total, first, at_a, at_b = np.cumsum(count_a + count_b), 0, 0, 0
        while first < len(batch):
            done = total[first - 1] if first else 0
            end = max(int(np.searchsorted(total, done + BLOCK_TOKENS, side="right")), first + 1)
            own_a, own_b = count_a[first:end], count_b[first:end]
            next_a, next_b = at_a + int(own_a.sum()), at_b + int(own_b.sum())
            yield batch.slice(first, end - first), Links(a[at_a:next_a], b[at_b:next_b], own_a, own_b, lengths)
            first, at_a, at_b = end, next_a, next_b


def tree_sum(vectors: DataFrame, parts: int) -> DataFrame:
    """Sum of rows (slice, part, counts) per slice, ``FAN_IN`` parts at a time."""
    def summed(table: pa.Table) -> pa.Table:
        total = sum(np.frombuffer(counts.as_buffer(), np.int64) for counts in table.column("counts"))
        return pa.table({"slice": table.column("slice")[:1], "part": pa.array([table.column("part")[0].as_py() // FAN_IN], pa.int32()),
                         "counts": pa.array([total.tobytes()], pa.binary())})

    while parts > 1:
        vectors = vectors.groupBy("slice", F.floor(F.col("part") / FAN_IN)).applyInArrow(summed, vectors.schema)
        parts = -(-parts // FAN_IN)
    return vectors


def count_links(encoded: DataFrame, index: PerfectHash, lengths: tuple[np.ndarray, np.ndarray]) -> np.ndarray:
    """Links of the whole corpus per pair, by the pair's number."""
    held = encoded.sparkSession.sparkContext.broadcast((index, lengths))

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark import TaskContext
        index, lengths = held.value
        counts = np.zeros(len(index.keys), np.int64)
        for _, links in link_blocks(batches, lengths):
            keys, times = np.unique(links.keys, return_counts=True)
            number = index.find(keys)
            counts[number[number >= 0]] += times[number >= 0]
        for first in range(0, len(counts), SLICE):
            part = counts[first:first + SLICE]
            if part.any():
                yield pa.RecordBatch.from_arrays([pa.array([first // SLICE], pa.int32()), pa.array([TaskContext.get().partitionId()], pa.int32()),
                                                  pa.array([part.tobytes()], pa.binary())], ["slice", "part", "counts"])

    vectors = encoded.mapInArrow(counted, "slice int, part int, counts binary")
    counts = np.zeros(len(index.keys), np.int64)
    for row in tree_sum(vectors, encoded.rdd.getNumPartitions()).toLocalIterator():
        part = np.frombuffer(row["counts"], np.int64)
        counts[row["slice"] * SLICE:row["slice"] * SLICE + len(part)] = part
    held.destroy()
    return counts


def looked_up(encoded: DataFrame, index: PerfectHash, counts: np.ndarray, lengths: tuple[np.ndarray, np.ndarray], describe: bool) -> DataFrame:
    """Per document the sum of its links' counts and how many have their second id's highest count."""
    second = index.keys % ID_LIMIT
    highest = np.zeros(int(second.max()) + 1 if len(second) else 0, np.int64)
    np.maximum.at(highest, second, counts)
    held = encoded.sparkSession.sparkContext.broadcast((index, counts, counts == highest[second], lengths))

    def found(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        index, counts, best, lengths = held.value
        for rows, links in link_blocks(batches, lengths):
            number = index.find(links.keys)
            known = number >= 0
            number = np.where(known, number, 0)
            sums = [links.per_document(known & best[number]), links.per_document(np.where(known, counts[number], 0))] if len(counts) else \
                [np.zeros(len(rows), np.int64)] * 2
            columns = [rows.column(1), *map(pa.array, sums)]
            if describe:
                described = (links.count_a, links.count_b, links.per_document(links.closed), links.per_document(np.ones(len(links.keys), bool)))
                columns += [rows.column(0), *(pa.array(c.astype(np.int64)) for c in described), links.written_groups()]
            yield pa.RecordBatch.from_arrays(columns, names)

    schema = "row long, n_best long, count_sum long" + (", id long, n_a long, n_b long, n_groups long, n_links long, groups string" if describe else "")
    names = [c.split()[0] for c in schema.split(", ")]
    return encoded.mapInArrow(found, schema)


def align_tokenizers(docs: DataFrame, byte_file: str, piece_file: str, id_col: str = "doc_id", text_col: str = "text",
                     table_pairs: int = TABLE_PAIRS) -> DataFrame:
    """How the tokens of a byte-level BPE and a SentencePiece vocabulary correspond in every document.

    Both encode the text behind one space, special tokens' strings as plain text.
    Columns: ``id_col``; n_a and n_b, tokens of each; n_groups, stretches between
    places where tokens of both end; n_links, pairs of overlapping tokens;
    count_sum, the sum over links of how often the corpus links the same two
    ids; n_best, links whose count is the highest of their second id, ties
    included; groups, ``a1,a2|b1;a3|b2,b3`` with the ids of each group.  Null and
    empty texts, and texts that a tokenizer does not give back exactly, have no
    tokens: zeros and empty groups.  There is one row per row of ``docs``;
    identifiers may be null or repeat, and other columns are not read.  Tasks
    hold the counts of about ``table_pairs`` pairs at a time, whatever the
    corpus.
    """
    spark = docs.sparkSession
    folder = job_dir(spark, "token-alignment")
    first, second = (open(path, "rb").read() for path in (byte_file, piece_file))
    known = byte_encoder(first, False).bytes
    spelling = (Spelling([known.get(i, b"") for i in range(max(known) + 1)]),
                Spelling([bytes([int(p[1:-1], 16)]) if kind == 6 else p.replace("▁", " ").encode() for p, _, kind in read_pieces(piece_file)]))
    lengths = spelling[0].length, spelling[1].length

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark import TaskContext
        row, none = TaskContext.get().partitionId() << 33, np.zeros(0, np.int32)
        by_bytes, by_pieces = byte_encoder(first, False), piece_model(second)
        for batch in batches:
            for start in range(0, len(batch), 100):
                rows, sides = batch.slice(start, 100), ([], [])
                texts = [t or "" for t in rows.column(1).to_pylist()]
                for text, own in zip(texts, by_pieces.encode(texts, num_threads=1)):
                    ids = (by_bytes.encode(" " + text).astype(np.int32), np.array(own, np.int32)) if text else (none, none)
                    whole = b" " + text.encode()
                    exact = all(s.text(i) == whole for s, i in zip(spelling, ids))
                    for side, i in zip(sides, ids):
                        side.append(i if exact else none)
                yield pa.RecordBatch.from_arrays([rows.column(0), pa.array(np.arange(row, row + len(rows))), *map(packed, sides)], ["id", "row", "a", "b"])
                row += len(rows)

    docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).cast("string").alias("text")).mapInArrow(encode, ENCODED) \
        .write.option("compression", "zstd").parquet(f"{folder}/encoded")
    encoded = spark.read.schema(ENCODED).parquet(f"{folder}/encoded")

    def distinct(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen = np.zeros(0, np.int64)
        for _, links in link_blocks(batches, lengths):
            seen = np.union1d(seen, links.keys)
            if len(seen) > TABLE_PAIRS:
                yield pa.RecordBatch.from_arrays([pa.array(seen)], ["key"])
                seen = seen[:0]
        yield pa.RecordBatch.from_arrays([pa.array(seen)], ["key"])

    encoded.mapInArrow(distinct, "key long").distinct().write.parquet(f"{folder}/pairs")
    pairs = spark.read.schema("key long").parquet(f"{folder}/pairs")
    # All pairs of one second id share a table, so that its highest count is known there.
    tables = max(-(-pairs.count() // table_pairs), 1)
    results = []
    for table in range(tables):
        keys = pairs.where(F.col("key") % ID_LIMIT % tables == table).toPandas()["key"].to_numpy()
        index = PerfectHash(keys)
        results.append(looked_up(encoded, index, count_links(encoded, index, lengths), lengths, table == 0))
    result = results[0]
    if tables > 1:
        for i, more in enumerate(results[1:]):
            more.write.parquet(f"{folder}/sums/table={i}")
        sums = (spark.read.schema("row long, n_best long, count_sum long").parquet(f"{folder}/sums").groupBy("row")
                .agg(F.sum("n_best").alias("more_best"), F.sum("count_sum").alias("more_sum")))
        result = result.join(sums, "row").withColumns({"n_best": F.expr("n_best + more_best"), "count_sum": F.expr("count_sum + more_sum")})
    return result.select(F.col("id").alias(id_col), "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups")


def document_alignments(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Alignment of two public tokenizers over ``documents``, with a digest in place of the groups."""
    folder = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    found = align_tokenizers(spark.read.parquet(f"{data_dir}/documents.parquet"), os.path.join(folder, "byte_bpe_50k.json"), os.path.join(folder, "piece_bpe_32k.model"))
    digest = F.when(F.col("groups") == "", "").otherwise(F.sha2(F.col("groups").cast("binary"), 256))
    return found.withColumn("groups_sha256", digest).drop("groups")
