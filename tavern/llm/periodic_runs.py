"""Periodic runs of words, found with an enhanced suffix array.

The words of a block of documents are sorted as suffixes, document by document.
Every interval of suffixes with a common beginning of ``depth`` words splits in
two; for each suffix on the smaller side the inverse suffix array tells whether
the one ``depth`` words before or behind it lies on the other side.  Then a
passage of ``depth`` words stands there twice in a row and does not go on.  Such
a square is rotated to the left as far as the period holds, which gives the run,
and squares of the same run are merged.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tavern.llm.piece_encoding import spread
from tavern.llm.wordhash import text_blocks, words

# Documents are sorted together in blocks of this many bytes; a longer one is a block of its own.
BLOCK_BYTES = 1 << 20
RUN = pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())])


def word_numbers(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A number from 1 per distinct word."""
    letters = data[spread(starts, ends - starts)]
    cuts = np.concatenate([[0], np.cumsum(ends - starts)])
    column = pa.Array.from_buffers(pa.large_binary(), len(starts), [None, pa.py_buffer(cuts), pa.py_buffer(letters)])
    return column.dictionary_encode().indices.to_numpy().astype(np.int64) + 1


def prefix_ranks(units: np.ndarray) -> tuple[np.ndarray, list[np.ndarray]]:
    """(suffix array, ranks of all suffixes by their first 1, 2, 4, ... units).

    The ranks go on until all differ; the last are the inverse suffix array.
    Each document must end with a unit that stands nowhere else.
    """
    order = np.argsort(units, kind="stable")
    at, rank, levels, width = np.arange(len(units)), np.empty(len(units), np.int64), [], 1
    key = units[order]
    while True:
        # ``at`` are the places of the suffixes that were not alone in their group, group by group.
        new = np.ones(len(at), bool)
        new[1:] = key[1:] != key[:-1]
        first = np.flatnonzero(new)
        size = np.diff(np.append(first, len(at)))
        rank[order[at]] = np.repeat(at[first], size)
        levels.append(rank.astype(np.int32 if len(rank) < 1 << 31 else np.int64))
        at = at[np.repeat(size > 1, size)]
        if not len(at):
            return order, levels
        suffix = order[at]
        key = rank[suffix] * len(rank) + rank[suffix + width]
        sort = np.argsort(key)
        order[at], key = suffix[sort], key[sort]
        width *= 2


def common_prefixes(order: np.ndarray, levels: list[np.ndarray]) -> np.ndarray:
    """Units that each suffix shares with the one before it in the suffix array, and a 0 behind the last."""
    shared = np.zeros(len(order) + 1, np.int64)
    live = np.flatnonzero(levels[0][order[1:]] == levels[0][order[:-1]])
    a, b = order[live], order[live + 1]
    for level in range(len(levels) - 2, -1, -1):
        step = (levels[level][a] == levels[level][b]).astype(np.int64) << level
        a, b = a + step, b + step
    shared[live + 1] = a - order[live]
    return shared


def interval_sides(shared: np.ndarray, copies: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(low, middle, high) for every place where an interval of the suffix array splits.

    Suffixes from ``low`` to before ``middle`` and from there to before ``high``
    share exactly as many units as the two next to ``middle`` do.  Suffixes of
    which fewer than ``copies`` begin with the same unit are left out.
    """
    edges = np.flatnonzero(shared == 0)
    large = np.flatnonzero(np.diff(edges) >= copies)
    place = np.append(spread(edges[large], edges[large + 1] - edges[large]), len(shared) - 1)
    depths = shared[place].tolist()
    low, high = [0] * len(depths), [0] * len(depths)
    depth_held, held = [-1], [-1]
    for i, depth in enumerate(depths):
        while depth_held[-1] >= depth:
            depth_held.pop()
            high[held.pop()] = i
        low[i] = held[-1]
        depth_held.append(depth)
        held.append(i)
    split = np.flatnonzero(shared[place])
    low, high = np.array(low)[split], np.array(high)[split]
    # An interval ends before the next one begins, which need not be where its neighbour in ``place`` stands.
    return place[low], place[split], place[high - 1] + 1


def branching_squares(order: np.ndarray, levels: list[np.ndarray], shared: np.ndarray, copies: int) -> tuple[np.ndarray, np.ndarray]:
    """(start, period) of squares that do not go on to the right, found where ``copies`` suffixes begin alike."""
    low, middle, high = interval_sides(shared, copies)
    left = middle - low <= high - middle
    first, size = np.where(left, low, middle), np.where(left, middle - low, high - middle)
    other, end = np.where(left, middle, low), np.where(left, high, middle)
    suffix, period = order[spread(first, size)], np.repeat(shared[middle], size)
    other, end, place = np.repeat(other, size), np.repeat(end, size), levels[-1]
    found = []
    for partner, start in ((suffix + period, suffix), (suffix - period, suffix - period)):
        inside = (partner >= 0) & (partner < len(order))
        at = place[np.where(inside, partner, 0)]
        hit = inside & (at >= other) & (at < end)
        found.append((start[hit], period[hit]))
    return np.concatenate([f[0] for f in found]), np.concatenate([f[1] for f in found])


def runs_of(units: np.ndarray, least: int, copies: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(start, length, period) of all runs, in order of start and period."""
    order, levels = prefix_ranks(units)
    start, period = branching_squares(order, levels, common_prefixes(order, levels), copies)
    end = start + 2 * period
    for level in range(len(levels) - 2, -1, -1):
        before = start - (1 << level)
        same = before >= 0
        same[same] = levels[level][before[same]] == levels[level][before[same] + period[same]]
        start = np.where(same, before, start)
    long = end - start >= np.maximum(least, copies * period)
    start, end, period = start[long], end[long], period[long]
    # A run of period q also holds squares of 2q, 3q, ...
    sort = np.lexsort((period, end, start))
    start, end, period = start[sort], end[sort], period[sort]
    new = np.ones(len(start), bool)
    new[1:] = (start[1:] != start[:-1]) | (end[1:] != end[:-1])
    start, end, period = start[new], end[new], period[new]
    sort = np.lexsort((period, start))
    return start[sort], (end - start)[sort], period[sort]


def described(ids: pa.Array, data: np.ndarray, offsets: np.ndarray, least: int, copies: int) -> pa.RecordBatch:
    starts, ends, document = words(data, offsets)
    n, count = len(starts), np.bincount(document, minlength=len(ids))
    first = np.cumsum(count) - count
    # Each document's words, and behind them an end mark of its own; documents sort one after the other.
    number = word_numbers(data, starts, ends) if n else np.zeros(0, np.int64)
    units = np.empty(n + len(ids), np.int64)
    units[np.arange(n) + document] = number + document * (n + 2)
    marks = first + count + np.arange(len(ids))
    units[marks] = np.arange(len(ids)) * (n + 2)
    start, length, period = runs_of(units, least, copies)
    owner = np.searchsorted(marks, start)
    start = start - owner
    # Words behind a run's first period.
    change = np.zeros(n + 1, np.int64)
    np.add.at(change, start + period, 1)
    np.add.at(change, start + length, -1)
    kept = np.cumsum(change)[:n] == 0
    size = (ends - starts + 1)[kept]
    text = np.append(data, 0x20).astype(np.uint8)[spread(starts[kept], size)]
    text[np.cumsum(size) - 1] = 0x20
    per_text = np.bincount(document[kept], size, len(ids)).astype(np.int64)
    cuts = np.concatenate([[0], np.cumsum(per_text)])
    filled = per_text > 0
    text = np.delete(text, cuts[1:][filled] - 1)
    cuts = cuts - np.concatenate([[0], np.cumsum(filled)])
    collapsed = pa.Array.from_buffers(pa.large_string(), len(ids), [None, pa.py_buffer(cuts), pa.py_buffer(text)])
    runs = pa.StructArray.from_arrays([pa.array(start - first[owner]), pa.array(length), pa.array(period)], fields=list(RUN))
    lists = np.concatenate([[0], np.cumsum(np.bincount(owner, minlength=len(ids)))]).astype(np.int32)
    return pa.RecordBatch.from_arrays([ids, pa.array(count), pa.ListArray.from_arrays(lists, runs), collapsed.cast(pa.string())],
                                      ["id", "n_words", "runs", "collapsed"])


def periodic_runs(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", least: int = 6, copies: int = 4) -> DataFrame:
    """Runs of words in every document, and its text without their repetitions.

    Words are separated by ASCII white space and compared exactly.  A run is a
    stretch of at least ``least`` words that holds its smallest period
    ``copies`` times or more and that no neighbouring word continues.  Columns:
    ``id_col``, n_words, runs (start, length and period in words, ordered by
    start and period) and collapsed, the words joined by one space without those
    behind a run's first period.  Null, empty and blank texts have no words, no
    runs and an empty ``collapsed``.  Identifiers may be null or repeat: there
    is one row per row of ``docs``.  Other columns are not read.
    """
    if copies < 2:
        raise ValueError("a run repeats its period at least twice")

    def found(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, end, data, offsets in text_blocks(batch.column(1), lower=False, max_bytes=BLOCK_BYTES):
                yield described(batch.column(0)[first:end], data, offsets, least, copies)

    narrow = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).cast("string").alias("text"))
    schema = "id long, n_words long, runs array<struct<start: long, length: long, period: long>>, collapsed string"
    return narrow.mapInArrow(found, schema).withColumnRenamed("id", id_col)
