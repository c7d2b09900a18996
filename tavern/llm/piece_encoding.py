"""SentencePiece encoding and decoding by suffix-array matching.

All new words of a batch are concatenated and their suffixes sorted to the
length of the longest piece.  A binary search per piece gives the range of
suffixes that begin with it: every place where it occurs.  Sorted by position
these are the edges of a lattice over each word, which is then relaxed from
left to right.  For a merge-based (BPE) vocabulary, an edge extends a prefix if
the merge rules would keep its piece apart from the prefix's last piece; just
one edge into each position does, and the result is the library's own encoding.
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

MARK = "▁"
UNITS = re.compile(rf"{MARK}*[^{MARK}\n]+|{MARK}+|\n")
UNKNOWN = 0xFFFE
# New words are indexed in blocks of this many characters, and remembered up to this many words.
BLOCK_CHARS, REMEMBERED_WORDS = 400_000, 600_000
# Documents whose words are held as separate strings at one time.
SLICE_ROWS = 500


def read_pieces(path: str) -> list[tuple[str, float, int]]:
    """(piece, score, type) of a SentencePiece BPE model file with identity normalisation."""
    from sentencepiece import sentencepiece_model_pb2 as proto
    model = proto.ModelProto()
    with open(path, "rb") as file:
        model.ParseFromString(file.read())
    norm = model.normalizer_spec
    if model.trainer_spec.model_type != 2 or norm.precompiled_charsmap or norm.remove_extra_whitespaces or not norm.add_dummy_prefix:
        raise ValueError("needs a BPE model that keeps text as it is and adds a leading space")
    return [(p.piece, p.score, p.type) for p in model.pieces]


def spread(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Indexes start, start + 1, ... for each start and length, one after the other."""
    ends = np.cumsum(lengths)
    return np.arange(ends[-1] if len(ends) else 0) + np.repeat(starts - (ends - lengths), lengths)


def suffix_order(units: np.ndarray, depth: int) -> np.ndarray:
    """Suffix array of ``units``, sorted by the first ``depth`` units at least, by prefix doubling."""
    rank, width = units.astype(np.int64), 1
    while width < depth:
        after = np.zeros_like(rank)
        after[:-width] = rank[width:] + 1
        _, rank = np.unique(rank * (int(rank.max()) + 2 + len(rank)) + after if width > 1 else rank * 65_537 + after, return_inverse=True)
        width *= 2
    return np.argsort(rank)


class PieceEncoder:
    """Encodes and decodes columns of text with one vocabulary."""

    def __init__(self, pieces: list[tuple[str, float, int]]) -> None:
        self.ids = {p: i for i, (p, _, kind) in enumerate(pieces) if kind == 1}
        self.fallback = np.array([next(i for i, (p, _, kind) in enumerate(pieces) if kind == 6 and int(p[1:-1], 16) == b) for b in range(256)])
        spans = [p for p in self.ids if set(p) == {MARK}]
        self.widest_gap = max(map(len, spans))
        self.gaps = {len(p): self.ids[p] for p in spans}
        letters = sorted({c for p in self.ids for c in p})
        self.code = np.full(0x110000, UNKNOWN, np.uint16)
        self.code[[ord(c) for c in letters]] = np.arange(1, len(letters) + 1)
        # Merge rules: a piece's rank, the two pieces it is merged from, and what two neighbours merge into.
        order = sorted((p for p in self.ids if not (len(p) > 1 and set(p) == {MARK})), key=lambda p: (-pieces[self.ids[p]][1], self.ids[p]))
        n = len(pieces)
        self.rank, self.left, self.right = np.full(n, -1), np.full(n, -1), np.full(n, -1)
        rank = {p: i for i, p in enumerate(order)}
        pairs: dict[int, int] = {}
        for piece, place in rank.items():
            splits = [(piece[:k], piece[k:]) for k in range(1, len(piece)) if piece[:k] in rank and piece[k:] in rank]
            for a, b in splits:
                pairs[self.ids[a] * n + self.ids[b]] = place
            if len(piece) > 1 and splits:
                # The last merge is the split whose halves the rules keep apart until then.
                self.rank[self.ids[piece]] = place
                halves = self.last_merge(piece, rank)
                if halves:
                    self.left[self.ids[piece]], self.right[self.ids[piece]] = (self.ids[h] for h in halves)
        self.pair_keys = np.array(sorted(pairs))
        self.pair_ranks = np.array([pairs[k] for k in self.pair_keys])
        # Pieces that the rules never build cannot be edges.
        edges = [p for p in order if len(p) == 1 or self.left[self.ids[p]] >= 0]
        self.depth = max(map(len, edges))
        units = np.zeros((len(edges), self.depth), ">u2")
        for i, p in enumerate(edges):
            units[i, :len(p)] = self.code[[ord(c) for c in p]]
        self.low = units.view(f"S{2 * self.depth}").ravel()
        high = units.copy()
        high[units == 0] = 0xFFFF
        self.high = high.view(f"S{2 * self.depth}").ravel()
        self.edge_ids, self.edge_length = np.array([self.ids[p] for p in edges]), np.array([len(p) for p in edges])
        written = [bytes([int(p[1:-1], 16)]) if kind == 6 else p.replace(MARK, " ").encode() if kind == 1 else b"" for p, _, kind in pieces]
        self.piece_bytes = np.frombuffer(b"".join(written), np.uint8)
        self.byte_length = np.array([len(w) for w in written])
        self.byte_start = np.cumsum(self.byte_length) - self.byte_length
        self.forget()

    @staticmethod
    def last_merge(piece: str, rank: dict[str, int]) -> tuple[str, str] | None:
        parts = list(piece)
        while len(parts) > 2:
            best = min(range(len(parts) - 1), key=lambda i: (rank.get(parts[i] + parts[i + 1], len(rank)), i))
            if parts[best] + parts[best + 1] not in rank:
                return None
            parts[best:best + 2] = [parts[best] + parts[best + 1]]
        return parts[0], parts[1]

    def forget(self) -> None:
        self.known: dict[str, int] = {}
        self.flat, self.start, self.length = [], [], []
        self.size = 0

    def __getstate__(self) -> dict:
        return self.__dict__ | {"known": {}, "flat": [], "start": [], "length": [], "size": 0}

    def apart(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """Whether the merge rules leave piece ``a`` before piece ``b`` as they are.

        Both merge histories are undone from the end, latest merge first; at no
        moment may the two pieces at the border have had a better merge than
        their own next ones.  -1 stands for a character outside the vocabulary.
        """
        result = np.ones(len(a), bool)
        live = np.flatnonzero((a >= 0) & (b >= 0))
        a, b = a[live], b[live]
        next_a = np.full(len(a), 1 << 40)
        next_b = next_a.copy()
        while len(live):
            key = a * len(self.rank) + b
            at = np.minimum(np.searchsorted(self.pair_keys, key), len(self.pair_keys) - 1)
            joined = np.where(self.pair_keys[at] == key, self.pair_ranks[at], 1 << 41)
            crossing = (joined < next_a) & (joined <= next_b)
            result[live[crossing]] = False
            made_a, made_b = self.rank[a], self.rank[b]
            go = ~crossing & ((made_a >= 0) | (made_b >= 0))
            undo_b = made_b >= made_a
            next_a, next_b = np.where(undo_b, next_a, made_a)[go], np.where(undo_b, made_b, next_b)[go]
            a, b, live = np.where(undo_b, a, self.right[a])[go], np.where(undo_b, self.left[b], b)[go], live[go]
        return result

    def learn(self, words: list[str]) -> None:
        """Index a block of new words, match every piece and relax the lattice."""
        text = np.frombuffer("\0".join([*words, ""]).encode("utf-32-le", "surrogatepass"), np.uint32)
        units = self.code[text]
        lengths = np.array([len(w) for w in words])
        first = np.cumsum(lengths + 1) - lengths - 1
        units[first + lengths] = 0
        padded = np.concatenate([units, np.zeros(self.depth, np.uint16)]).astype(">u2")
        suffixes = np.ascontiguousarray(np.lib.stride_tricks.sliding_window_view(padded, self.depth)[:len(units)]).view(f"S{2 * self.depth}").ravel()
        order = suffix_order(units, self.depth)
        ranked = suffixes[order]
        low, high = np.searchsorted(ranked, self.low), np.searchsorted(ranked, self.high, side="right")
        count = high - low
        start = order[spread(low, count)]
        piece, size = np.repeat(self.edge_ids, count), np.repeat(self.edge_length, count)
        # Edges by the position they lead to, the longest first.
        end = start + size
        order = np.argsort(end * 64 + (63 - size))
        start, piece, end = start[order], piece[order], end[order]
        into = np.searchsorted(end, np.arange(len(units) + 1))
        last, back = np.full(len(units) + 1, -2), np.zeros(len(units) + 1, np.int64)
        last[first] = -1
        for step in range(1, int(lengths.max()) + 1):
            position = first[lengths >= step] + step
            edge = into[position]
            while len(position):
                there = edge < into[np.minimum(position + 1, len(units))]
                alone = position[~there]  # a character without a piece: written as bytes
                last[alone], back[alone] = -1, alone - 1
                position, edge = position[there], edge[there]
                fits = self.apart(last[start[edge]], piece[edge])
                last[position[fits]], back[position[fits]] = piece[edge[fits]], start[edge[fits]]
                position, edge = position[~fits], edge[~fits] + 1
        # Walk all words back from their ends.
        owner, at = np.arange(len(words)), first + lengths
        owners, places = [], []
        while len(owner):
            owners.append(owner)
            places.append(at)
            at = back[at]
            go = at > first[owner]
            owner, at = owner[go], at[go]
        owner, place = np.concatenate(owners), np.concatenate(places)
        order = np.lexsort((place, owner))
        owner, place = owner[order], place[order]
        token = last[place]
        raw = np.flatnonzero(token < 0)
        if len(raw):
            written = [chr(c).encode("utf-8", "replace") for c in text[place[raw] - 1]]
            repeat = np.ones(len(token), np.int64)
            repeat[raw] = [len(w) for w in written]
            put = np.repeat(token < 0, repeat)
            token, owner = np.repeat(token, repeat), np.repeat(owner, repeat)
            token[put] = self.fallback[np.frombuffer(b"".join(written), np.uint8)]
        self.store(words, token, np.bincount(owner, minlength=len(words)))

    def store(self, words: list[str], token: np.ndarray, count: np.ndarray) -> None:
        self.start.append(self.size + np.cumsum(count) - count)
        self.length.append(count)
        self.flat.append(token.astype(np.int32))
        self.size += len(token)
        for word in words:
            self.known[word] = len(self.known)

    def widened(self, word: str) -> list[int]:
        """Ids of a word after several spaces.

        Spaces merge with each other last, from the left, into the widest
        pieces; the word takes its own space first if the rules join them.
        """
        rest, ids = word.lstrip(MARK), []
        width = len(word) - len(rest)
        if rest:
            at = self.known[MARK + rest]
            start = self.start[0][at]
            ids = self.flat[0][start:start + self.length[0][at]].tolist()
            if ids[0] == self.gaps[1]:
                ids = ids[1:]
            else:
                width -= 1
        full, left = divmod(width, self.widest_gap)
        return [self.gaps[self.widest_gap]] * full + ([self.gaps[left]] if left else []) + ids

    def encode(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """(all ids, number of ids per text).  An empty text has none."""
        # A word is a run of spaces with what follows it up to the next space or line end.
        units = [UNITS.findall(MARK + text.replace(" ", MARK)) if text else [] for text in texts]
        distinct = dict.fromkeys(chain.from_iterable(units))
        if len(self.known) + len(distinct) > REMEMBERED_WORDS:
            self.forget()
        wide = [w for w in distinct if (w[:2] == MARK * 2 or w == MARK) and w not in self.known]
        new = [w for w in dict.fromkeys(chain((w for w in distinct if w[:2] != MARK * 2 and w != MARK), (MARK + w.lstrip(MARK) for w in wide if w.strip(MARK))))
               if w not in self.known]
        block, size = [], 0
        for word in new:
            block.append(word)
            size += len(word)
            if size > BLOCK_CHARS:
                self.learn(block)
                block, size = [], 0
        if block:
            self.learn(block)
        if wide:
            self.flat, self.start, self.length = ([np.concatenate(x)] if x else [] for x in (self.flat, self.start, self.length))
            ids = [self.widened(w) for w in wide]
            self.store(wide, np.array(list(chain.from_iterable(ids))), np.array([len(i) for i in ids]))
        if not self.flat:
            return np.zeros(0, np.int32), np.zeros(len(texts), np.int64)
        self.flat, self.start, self.length = ([np.concatenate(x)] for x in (self.flat, self.start, self.length))
        index = np.fromiter(map(self.known.__getitem__, chain.from_iterable(units)), np.int64)
        length = self.length[0][index]
        ids = self.flat[0][spread(self.start[0][index], length)]
        per_text = np.bincount(np.repeat(np.arange(len(texts)), [len(u) for u in units]), length, len(texts)).astype(np.int64)
        return ids, per_text

    def decode(self, ids: np.ndarray, per_text: np.ndarray) -> pa.Array:
        """Texts back from ids: pieces joined, marks as spaces, the added leading space removed."""
        length = self.byte_length[ids]
        data = self.piece_bytes[spread(self.byte_start[ids], length)]
        cuts = np.concatenate([[0], np.cumsum(length)])[np.concatenate([[0], np.cumsum(per_text)])]
        filled = per_text > 0
        data = np.delete(data, cuts[:-1][filled])
        cuts = cuts - np.concatenate([[0], np.cumsum(filled)])
        return pa.Array.from_buffers(pa.large_binary(), len(per_text), [None, pa.py_buffer(cuts.astype(np.int64)), pa.py_buffer(data)])


def encode_documents(docs: DataFrame, pieces: list[tuple[str, float, int]], text_col: str = "text") -> DataFrame:
    """All columns of ``docs`` plus token_ids, n_tokens and restored.

    ``restored`` tells whether decoding the ids gives the text back exactly; it
    does for every text without the mark character itself, which reads as a
    space.  Null and empty texts have no ids.  Columns of ``docs`` named like
    a result are replaced.
    """
    encoder = PieceEncoder(pieces)
    kept = docs.drop("token_ids", "n_tokens", "restored")
    names = kept.columns
    at = names.index(text_col)

    def encoded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first in range(0, len(batch), SLICE_ROWS):
                rows = batch.slice(first, SLICE_ROWS)
                texts = [t or "" for t in rows.column(at).to_pylist()]
                ids, count = encoder.encode(texts)
                same = pc.equal(encoder.decode(ids, count), pa.array([t.encode() for t in texts], pa.large_binary()))
                cuts = np.concatenate([[0], np.cumsum(count)]).astype(np.int32)
                yield pa.RecordBatch.from_arrays([*rows.columns, pa.ListArray.from_arrays(cuts, ids.astype(np.int32)), pa.array(count), same],
                                                 [*names, "token_ids", "n_tokens", "restored"])

    schema = kept.withColumns({"token_ids": F.array().cast("array<int>"), "n_tokens": F.lit(0).cast("long"), "restored": F.lit(True)}).schema
    return kept.mapInArrow(encoded, schema)


def document_pieces(spark: SparkSession, data_dir: str, model_file: str | None = None) -> DataFrame:
    """Token ids of every document; the model file defaults to the one in the folder TOKENIZER_DIR names."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text")
    model_file = model_file or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    return encode_documents(docs, read_pieces(model_file)).drop("text")
