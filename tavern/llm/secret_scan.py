"""Find credentials in text: fixed patterns plus a learned model of credential formats.

The patterns (named assignments, access keys, long hexadecimal runs) always
count.  Their values then serve as labelled credentials: a prefix tree of their
character classes is generalised by merging statistically compatible states
into a probabilistic automaton, and every other long token is reported when it
is as likely under that automaton as real credentials are.
"""

from __future__ import annotations

import hashlib
import math
import re
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tavern.llm.wordhash import prefix_sums, span_hashes, text_blocks
from tavern.session import job_dir

ASSIGN = re.compile(r"""(?:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.ASCII | re.IGNORECASE)
ACCESS = re.compile(r"AKIA[A-Z0-9]{14,}")
HEX = re.compile(r"[0-9a-f]{16,}")
# Length of the shortest credential, named or not.
SHORTEST = 12
TOKEN = re.compile(rf"[A-Za-z0-9+/_=-]{{{SHORTEST},}}")
KINDS = ["assign", "access", "hex", "format"]
WALKED = pa.schema([("state", pa.int64()), ("symbol", pa.string()), ("n", pa.int64())])
FOUND = "id long, n_assign long, n_access long, n_hex long, base string, tokens array<struct<start: int, token: string>>, known array<string>"
# Character classes of a credential, and the mark of its end in the prefix tree.
CLASSES, END = "0fzZ-", "$"
# A beginning shared by less than one in this many credentials is no state of its own.
RARE = 400
# Steps per unit in which likelihoods are counted.
LIKELIHOOD_STEPS = 10_000


def base_spans(text: str) -> tuple[list[tuple[int, int, int]], list[str]]:
    """Sorted (start, kind, end) of the fixed patterns, and the credentials themselves."""
    spans, known = [], []
    for m in ASSIGN.finditer(text):
        if len(m[1]) >= SHORTEST:
            spans.append((m.start(), 0, m.end()))
            known.append(m[1])
    for kind, pattern in ((1, ACCESS), (2, HEX)):
        for m in pattern.finditer(text):
            spans.append((m.start(), kind, m.end()))
            known.append(m[0])
    return sorted(spans), known


def joined(spans: list[tuple[int, int, int]]) -> str:
    return ",".join(f"{KINDS[kind]}:{start}:{end}" for start, kind, end in spans)


def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        rows = []
        for key, text in zip(batch.column(0), batch.column(1)):
            text = text.as_py() or ""
            spans, known = base_spans(text)
            tokens = [{"start": m.start(), "token": m[0]} for m in TOKEN.finditer(text)
                      if re.search("[0-9]", m[0]) and re.search("[A-Za-z]", m[0]) and not any(s < m.end() and m.start() < e for s, _, e in spans)]
            count = np.bincount([k for _, k, _ in spans], minlength=3).tolist()
            rows.append((key.as_py(), *count, joined(spans), tokens, known))
        columns = list(zip(*rows)) or [[]] * 7
        types = [pa.int64()] * 4 + [pa.string(), pa.list_(pa.struct([("start", pa.int32()), ("token", pa.string())])), pa.list_(pa.string())]
        yield pa.RecordBatch.from_arrays([pa.array(list(c), t) for c, t in zip(columns, types)],
                                         ["id", "n_assign", "n_access", "n_hex", "base", "tokens", "known"])


def classes(token: str) -> str:
    """Character classes: digit 0, hexadecimal letter f, other lower case z, upper case Z, symbol -."""
    return re.sub("[+/_.=-]", "-", re.sub("[A-Z]", "Z", re.sub("[g-z]", "z", re.sub("[a-f]", "f", re.sub("[0-9]", "0", token)))))


class FormatAutomaton:
    """Probabilistic automaton inferred from example strings by state merging."""

    def __init__(self, examples: list[str], alpha: float = 0.05) -> None:
        self.visits, self.moves = [0], [{}]  # per state; moves: symbol -> [count, next state]
        for example in examples:
            state = 0
            self.visits[0] += 1
            for symbol in example:
                move = self.moves[state].setdefault(symbol, [0, len(self.visits)])
                if move[1] == len(self.visits):
                    self.visits.append(0)
                    self.moves.append({})
                move[0] += 1
                state = move[1]
                self.visits[state] += 1
        self.slack = math.sqrt(0.5 * math.log(2 / alpha))
        self.merge()

    @classmethod
    def from_counts(cls, nodes: list[tuple[int, int, list[tuple[int | None, int | None]]]], least: int) -> FormatAutomaton:
        """From the nodes of a prefix tree: key (0 for the root), visits, and count and key of the next node for each of CLASSES.

        Nodes with fewer than ``least`` visits are left out: steps there lead back to the start,
        where merging puts states that say too little to differ from it.
        """
        model = cls([])
        keys = [0] + sorted(key for key, visits, _ in nodes if key and visits >= least)
        state, found = {key: i for i, key in enumerate(keys)}, {key: (visits, moves) for key, visits, moves in nodes}
        model.visits = [found[key][0] for key in keys]
        model.moves = [{symbol: [n, state.get(child, 0)] for symbol, (n, child) in zip(CLASSES, found[key][1]) if n} for key in keys]
        model.merge()
        return model

    def merge(self) -> None:
        """Merge compatible states of the tree, from the root on."""
        settled = [0]
        frontier = [(0, s) for s in sorted(self.moves[0])]
        while frontier:
            source, symbol = frontier.pop(0)
            state = self.moves[source][symbol][1]
            if state in settled:
                continue
            twin = next((s for s in settled if self.alike(s, state)), None)
            if twin is None:
                settled.append(state)
            else:
                self.moves[source][symbol][1] = twin
                self.fold(twin, state)
            frontier = [(s, c) for s in settled for c in sorted(self.moves[s]) if self.moves[s][c][1] not in settled]

    def alike(self, a: int, b: int) -> bool:
        """No symbol's frequency differs by more than chance allows, here or further on."""
        pairs = [(a, b)]
        while pairs:
            a, b = pairs.pop()
            n, m = self.visits[a], self.visits[b]
            bound = self.slack * (1 / math.sqrt(n) + 1 / math.sqrt(m))
            for symbol in self.moves[a].keys() | self.moves[b].keys():
                x, y = self.moves[a].get(symbol, (0, None)), self.moves[b].get(symbol, (0, None))
                if abs(x[0] / n - y[0] / m) > bound:
                    return False
                if x[0] and y[0] and y[1]:
                    pairs.append((x[1], y[1]))
        return True

    def fold(self, into: int, state: int) -> None:
        """Add a tree-shaped part to the automaton below ``into``."""
        pairs = [(into, state)]
        while pairs:
            a, b = pairs.pop()
            self.visits[a] += self.visits[b]
            for symbol, (count, target) in self.moves[b].items():
                if symbol in self.moves[a]:
                    self.moves[a][symbol][0] += count
                    if target:
                        pairs.append((self.moves[a][symbol][1], target))
                else:
                    self.moves[a][symbol] = [count, target]

    def steps(self, text: str) -> Iterator[tuple[int, str]]:
        """State and symbol of each step, and of the end."""
        state = 0
        for symbol in text:
            yield state, symbol
            state = self.moves[state].get(symbol, (0, 0))[1]
        yield state, END

    def recount(self, counts: list[tuple[int, str, int]]) -> None:
        """Replace all counts by those of (state, symbol) in ``counts``."""
        self.visits = [0] * len(self.visits)
        for state, symbol, n in counts:
            self.visits[state] += n
            if symbol != END:
                self.moves[state].setdefault(symbol, [0, 0])[0] = n

    def likelihood(self, text: str) -> float:
        """Mean log-probability per symbol; a step never seen costs as much as a one-in-a-thousand one."""
        state, total = 0, 0.0
        for symbol in text:
            count, target = self.moves[state].get(symbol, (0, 0))
            total += math.log(max(count / max(self.visits[state], 1), 1e-3))
            state = target
        return total / max(len(text), 1)


def tree_steps(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Steps of the prefix tree of credentials.  A node's key is the hash of its prefix, 0 for the root."""
    for batch in batches:
        for _, _, data, offsets in text_blocks(pa.array([classes(v) + END for v in batch.column(0).to_pylist()], pa.string()), lower=False):
            sums, at, start = prefix_sums(data), np.arange(len(data)), np.repeat(offsets[:-1], np.diff(offsets))
            child, first, n = np.unique(span_hashes(sums, start, at + 1), return_index=True, return_counts=True)
            node = span_hashes(sums, start[first], first)
            yield pa.RecordBatch.from_arrays([pa.array(node.view(np.int64)), pa.array(data[first].astype(np.int32)), pa.array(child.view(np.int64)), pa.array(n)],
                                             ["node", "symbol", "child", "n"])


def fitted(known: DataFrame) -> tuple[FormatAutomaton, float]:
    """The automaton of all credentials in the one column of ``known``, and the likelihood that 98 % of them reach.

    Spark counts the prefix tree, then the steps through the merged automaton,
    then the likelihoods.  What reaches this process is bounded by RARE and by
    the length of the credentials, not by their number.
    """
    total = known.count()
    if not total:
        return FormatAutomaton([]), math.inf
    least = -(-total // RARE)
    moves = [F.struct(F.sum(F.when(F.col("symbol") == ord(c), F.col("n"))), F.max(F.when(F.col("symbol") == ord(c), F.col("child")))) for c in CLASSES]
    nodes = (known.mapInArrow(tree_steps, "node long, symbol int, child long, n long").groupBy("node")
             .agg(F.sum("n").alias("visits"), F.array(*moves).alias("moves")).where(F.col("visits") >= least))
    automaton = FormatAutomaton.from_counts([tuple(row) for row in nodes.collect()], least)

    def walked(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            count = Counter(step for v in batch.column(0).to_pylist() for step in automaton.steps(classes(v)))
            yield pa.RecordBatch.from_pylist([{"state": s, "symbol": c, "n": n} for (s, c), n in count.items()], WALKED)

    counts = known.mapInArrow(walked, "state long, symbol string, n long").groupBy("state", "symbol").agg(F.sum("n"))
    automaton.recount([tuple(row) for row in counts.collect()])

    def rated(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values = [math.floor(automaton.likelihood(classes(v)) * LIKELIHOOD_STEPS) for v in batch.column(0).to_pylist()]
            yield pa.RecordBatch.from_arrays([pa.array(values, pa.int64())], ["likelihood"])

    rates = sorted(tuple(row) for row in known.mapInArrow(rated, "likelihood long").groupBy("likelihood").count().collect())
    reached = np.searchsorted(np.cumsum([n for _, n in rates]), 0.02 * (total - 1), side="right")
    return automaton, rates[reached][0] / LIKELIHOOD_STEPS


def secrets(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document with its credential spans.

    Columns: ``id_col``, n_assign, n_access, n_hex, base_sha256 (of the pattern
    spans as kind:start:end), spans (all spans; the learned ones have kind
    ``format``).  Positions count code points, ends are exclusive.  Null and
    empty texts have no spans.  Repeated rows each get a result; other columns
    of ``docs`` are not read.  The automaton is fitted to all distinct
    credentials that the patterns find; without any, nothing is added.
    """
    spark = docs.sparkSession
    path = job_dir(spark, "secret-scan")
    docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).cast("string").alias("text")).mapInArrow(scan, FOUND).write.parquet(path)
    found = spark.read.schema(FOUND).parquet(path)
    found.select(F.explode("known").alias("value")).distinct().write.parquet(f"{path}-known")
    automaton, limit = fitted(spark.read.schema("value string").parquet(f"{path}-known"))

    def judged(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            spans, digests = [], []
            for base, tokens in zip(batch.column("base").to_pylist(), batch.column("tokens").to_pylist()):
                new = [(t["start"], 3, t["start"] + len(t["token"])) for t in tokens if automaton.likelihood(classes(t["token"])) >= limit]
                old = [(int(s), KINDS.index(k), int(e)) for k, s, e in (x.split(":") for x in base.split(",") if x)]
                spans.append(joined(sorted(old + new)))
                digests.append(hashlib.sha256(base.encode()).hexdigest())
            yield pa.RecordBatch.from_arrays([*batch.columns[:4], pa.array(digests, pa.string()), pa.array(spans, pa.string())],
                                             [id_col, "n_assign", "n_access", "n_hex", "base_sha256", "spans"])

    return found.drop("known").mapInArrow(judged, f"`{id_col}` long, n_assign long, n_access long, n_hex long, base_sha256 string, spans string")


def document_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Credentials in every document."""
    return secrets(spark.read.parquet(f"{data_dir}/documents.parquet"))
