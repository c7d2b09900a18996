"""Packing documents into training sequences by order-preserving dynamic programming.

The tokens of a partition's documents follow each other in their order.  A
window ends at a document's or a sentence's end, and the ends are chosen so that
padding and penalties for cut documents and sentences add up to the least.  The
cheapest way to reach a place comes from the cheapest start within one sequence
length before it, which a monotone queue keeps at its front.
"""

from __future__ import annotations

import os
from collections import deque
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tavern.llm.byte_pieces import byte_encoder

# Penalties in tokens of padding for a cut inside a document: at a sentence's end, and within a sentence.
CUT_DOCUMENT, CUT_SENTENCE = 2.0, 8.0
# A longer sentence can be cut after every so many of its tokens.  The step also bounds what a window can lose.
SENTENCE_STEP = 32
# Windows are chosen for about this many tokens at a time.
PLAN_TOKENS = 1 << 19
SENTENCE_ENDS = tuple(mark.encode() for mark in (".", "!", "?", "…", "。", "！", "？", "\n"))


def sentence_tables(pieces: dict[int, bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Per token id: whether a sentence can end with it, and whether one can begin with it."""
    size = max(pieces) + 2
    ends, begins = np.zeros(size, bool), np.zeros(size, bool)
    for i, piece in pieces.items():
        ends[i] = piece.rstrip(b"\"')]").endswith(SENTENCE_ENDS)
        begins[i] = piece[:1].isspace()
    return ends, begins


def cut_places(ids: np.ndarray, document_ends: np.ndarray, tables: tuple[np.ndarray, np.ndarray], length: int,
               last: bool) -> tuple[np.ndarray, np.ndarray]:
    """Ascending places where a window may end, from 0, and the penalty of each.

    Besides ends of documents and sentences these are places a full window behind
    one, and in long sentences one in ``SENTENCE_STEP``.  At the end of all input
    every place is one, so that the rest can be cut into lengths without padding.
    """
    penalty = np.full(len(ids) + 1, np.inf)
    ends, begins = tables
    penalty[1:-1][ends[ids[:-1]] & begins[ids[1:]]] = CUT_DOCUMENT
    penalty[document_ends] = 0
    penalty[0] = 0
    known = np.append(np.flatnonzero(penalty < np.inf), len(ids))
    steps = np.diff(known) // SENTENCE_STEP
    behind = np.arange(steps.sum()) - np.repeat(np.cumsum(steps) - steps, steps)
    inside = np.concatenate([np.repeat(known[:-1], steps) + behind * SENTENCE_STEP, known[known + length <= len(ids)] + length,
                             np.arange(max(len(ids) - 2 * length, 0), len(ids)) if last else known[:0]])
    penalty[inside] = np.minimum(penalty[inside], CUT_SENTENCE)
    places = np.flatnonzero(penalty < np.inf)
    return places, penalty[places]


def window_ends(places: np.ndarray, penalty: np.ndarray, length: int, last: bool) -> np.ndarray:
    """The chosen places, from 0 on.

    A window of n tokens costs ``length`` - n of padding, or none if n is a
    power of two.  If more tokens follow, the end is free to lie anywhere in the
    last ``length`` tokens; what is behind it belongs to the next plan.
    """
    # Pairs of places exactly a power of two apart; a whole length is what the queue finds.
    starts, ends = [], []
    for power in range(length.bit_length() - 1):
        before = np.searchsorted(places, places - (1 << power))
        at = np.flatnonzero(places[before] == places - (1 << power))
        starts.append(before[at])
        ends.append(at)
    starts, ends = np.concatenate(starts), np.concatenate(ends)
    sort = np.argsort(ends, kind="stable")
    exact, stop = starts[sort].tolist(), np.searchsorted(ends[sort], np.arange(len(places)), side="right").tolist()
    at, extra = places.tolist(), penalty.tolist()
    cost, back, queue, pair = [0.0], [0], deque([(0.0, 0, 0)]), stop[0]
    for j in range(1, len(at)):
        here = at[j]
        while queue[0][1] < here - length:
            queue.popleft()
        least, _, start = queue[0]
        least += length - here
        while pair < stop[j]:
            if cost[exact[pair]] < least:
                start = exact[pair]
                least = cost[start]
            pair += 1
        least += extra[j]
        cost.append(least)
        back.append(start)
        key = least + here
        while queue and queue[-1][0] >= key:
            queue.pop()
        queue.append((key, here, j))
    end = len(at) - 1
    if not last:
        near = int(np.searchsorted(places, places[-1] - length))
        end = near + int(np.argmin(np.array(cost[near:]) - places[near:] * 1e-9))
    chosen = [end]
    while chosen[-1]:
        chosen.append(back[chosen[-1]])
    return places[chosen[::-1]]


class Packer:
    """Takes documents one by one and gives back finished pieces."""

    def __init__(self, tables: tuple[np.ndarray, np.ndarray], length: int, first_sequence: int) -> None:
        self.tables, self.length, self.sequence = tables, length, first_sequence
        self.held: list[tuple[int | None, np.ndarray, int]] = []  # identifier, tokens left, tokens before them
        self.size = 0

    def add(self, name: int | None, ids: np.ndarray) -> None:
        self.held.append((name, ids, 0))
        self.size += len(ids)

    def pieces(self, last: bool) -> pa.RecordBatch:
        """Pieces of all chosen windows; the rest stays for the next plan."""
        ids = np.concatenate([h[1] for h in self.held])
        bounds = np.concatenate([[0], np.cumsum([len(h[1]) for h in self.held])])
        before = np.array([h[2] for h in self.held])
        whole = bounds[1:] - bounds[:-1] + before
        cuts = window_ends(*cut_places(ids, bounds[1:], self.tables, self.length, last), self.length, last)
        edges = np.union1d(cuts, bounds[bounds < cuts[-1]])
        start, size = edges[:-1], np.diff(edges)
        owner, window = np.searchsorted(bounds, start, side="right") - 1, np.searchsorted(cuts, start, side="right") - 1
        packed = pa.Array.from_buffers(pa.binary(), len(start), [None, pa.py_buffer((edges * 4).astype(np.int32)), pa.py_buffer(ids.astype("<u4"))])
        batch = pa.RecordBatch.from_arrays(
            [pa.array([self.held[i][0] for i in owner], pa.int64()), pa.array(start - bounds[owner] + before[owner]), pa.array(size), packed,
             pa.array(whole[owner]), pa.array(self.sequence + window), pa.array(start - cuts[window])],
            ["id", "start", "length", "ids", "doc_tokens", "sequence_id", "offset"])
        self.sequence += len(cuts) - 1
        rest = int(np.searchsorted(bounds, cuts[-1], side="right")) - 1
        self.held = [(name, tokens[max(cuts[-1] - low, 0):], done + max(int(cuts[-1] - low), 0))
                     for (name, tokens, done), low in zip(self.held[rest:], bounds[rest:])]
        self.size = len(ids) - int(cuts[-1])
        return batch


def pack_documents(docs: DataFrame, tokenizer_file: str, id_col: str = "doc_id", text_col: str = "text",
                   length: int = 1024, end_token: int = 0) -> DataFrame:
    """Sequences of at most ``length`` tokens, a power of two, that hold every token of every document once.

    A document is its text's tokens and then ``end_token``; a null or empty text
    is that token alone.  Columns, one row per piece of a document in a sequence:
    ``id_col``, start (the document's tokens before the piece), length, ids
    (little-endian 32-bit token ids), doc_tokens (of the whole document),
    sequence_id and offset (where the piece begins in its sequence).  Sequences
    are meant to be padded to ``length``, except those whose size is a power of
    two.  Each input partition is packed for itself, in its order, so the
    sequences depend on how Spark splits the input: write the result before
    reading it more than once.  Null and repeated identifiers are kept apart by
    row.  Other columns are not read.
    """
    if length < 2 or length & (length - 1):
        raise ValueError("length must be a power of two")
    with open(tokenizer_file, "rb") as file:
        content = file.read()

    def packed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark import TaskContext
        encoder = byte_encoder(content, True)
        packer = Packer(sentence_tables(encoder.bytes), length, TaskContext.get().partitionId() << 33)
        for batch in batches:
            for name, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                packer.add(name, np.append(encoder.encode(text.as_py() or ""), np.uint32(end_token)))
                if packer.size >= PLAN_TOKENS:
                    yield packer.pieces(False)
        if packer.size:
            yield packer.pieces(True)

    narrow = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).cast("string").alias("text"))
    schema = "id long, start long, length long, ids binary, doc_tokens long, sequence_id long, offset long"
    return narrow.mapInArrow(packed, schema).withColumnRenamed("id", id_col)


def document_sequences(spark: SparkSession, data_dir: str, tokenizer_file: str | None = None) -> DataFrame:
    """``documents`` in sequences of 1024 tokens, with a checksum in place of each piece's ids."""
    tokenizer_file = tokenizer_file or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    pieces = pack_documents(spark.read.parquet(f"{data_dir}/documents.parquet"), tokenizer_file)
    return pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")
