"""N-gram Jaccard self-join with partition-enumeration signatures.

Two sets whose Jaccard similarity reaches the threshold have close sizes and a
bounded symmetric difference ``k``.  Sizes are cut into bands; within a band
the shingle domain is hashed into groups of partitions, so many that in one
group similar sets hardly differ.  A signature is the content of an enumerated
subset of a group's partitions; similar sets share at least one, and only sets
that do are compared.  Comparison is exact.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tavern.llm.wordhash import mix, shingles, text_blocks
from tavern.operators.components import connected_components
from tavern.session import job_dir

SMALL_DIFFERENCE = 2
FILTER_BITS = 1 << 23


def difference_bound(total: int, percent: int) -> int:
    """Largest symmetric difference of a similar pair whose sizes add up to ``total``."""
    return total * (100 - percent) // (100 + percent)


def band_limits(percent: int, top: int = 1 << 40) -> np.ndarray:
    """Ascending band starts; a similar pair lies in one band or in two neighbouring ones."""
    limits = [1]
    while limits[-1] < top:
        limits.append(limits[-1] * 100 // percent + 1)
    return np.array(limits)


def partitions_for(k: int) -> tuple[int, int]:
    """(groups, partitions in a group) for differences up to ``k``.

    A signature is the content of two partitions of a group.  With more groups
    than half of ``k``, one of them holds at most one difference, which leaves
    two of its three partitions equal.  A few groups more make sure that a
    similar pair agrees on partitions that are not empty, whatever the hash.
    """
    if k <= SMALL_DIFFERENCE:
        return 1, k + 2
    return math.ceil(0.5175 * k) + 2, 3


def signatures(sets: list[np.ndarray], percent: int) -> tuple[np.ndarray, np.ndarray]:
    """(signature, index of its set) for every set.

    A round of signatures serves the similar pairs whose smaller set lies in
    one band; so a set signs for its own band and for the one below.
    """
    limits = band_limits(percent)
    out, of = [], []
    for i, values in enumerate(sets):
        if not len(values):
            continue
        band = int(np.searchsorted(limits, len(values), side="right"))
        for lower in range(max(band - 1, 1), band + 1):
            small = int(limits[lower]) - 1
            k = difference_bound(small + min(int(limits[lower + 1]) - 1, small * 100 // percent), percent)
            groups, size = partitions_for(k)
            n = groups * size
            salted = mix(values + np.uint64(lower))
            part = (salted >> np.uint64(32)) % np.uint64(n)
            held = np.zeros(n, np.uint64)
            np.add.at(held, part.astype(np.int64), mix(salted))
            number = np.arange(n, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15)
            content = mix(held + number + np.uint64(lower << 40)).reshape(groups, size)
            one, other = np.array(list(combinations(range(size), 2))).T
            tagged = content[:, one] ^ mix(content[:, other])
            empty = (held == 0).reshape(groups, size)
            empty = empty[:, one] & empty[:, other]
            # A similar pair agrees on this many signatures at least, so one of them is not empty.
            if empty.sum() < 2 * groups - k:
                tagged = tagged[~empty]
            tagged = tagged.ravel()
            out.append(tagged)
            of.append(np.full(len(tagged), i))
    if not out:
        return np.zeros(0, np.uint64), np.zeros(0, np.int64)
    return np.concatenate(out), np.concatenate(of)


def document_sets(batch: pa.RecordBatch, n: int) -> Iterator[tuple[int, int, list[np.ndarray], np.ndarray]]:
    """(first row, end row, shingle sets, one 64-bit key per set) block by block."""
    for first, end, data, offsets in text_blocks(batch.column(1)):
        of, values = shingles(data, offsets, n)
        cuts = np.searchsorted(of, np.arange(end - first + 1))
        keys = np.zeros(end - first, np.uint64)
        np.add.at(keys, of, mix(values + np.uint64(7)))
        yield first, end, [values[a:b] for a, b in zip(cuts[:-1], cuts[1:])], keys


def parities(values: np.ndarray, cells: int) -> np.ndarray:
    """Odd or even count of the set's shingles in each of ``cells`` cells, a power of two from 64, as longs."""
    held = np.bincount((mix(values + np.uint64(99)) & np.uint64(cells - 1)).astype(np.int64), minlength=cells) & 1
    return np.packbits(held.astype(np.uint8)).view(np.int64)


def sketch(values: np.ndarray) -> np.ndarray:
    """Parities over at least as many cells as the set has shingles: a 64th to a 32nd of its size."""
    return parities(values, max(64, 1 << (len(values) - 1).bit_length() if len(values) else 64))


def close_pairs(pairs: DataFrame, card: DataFrame, percent: int) -> DataFrame:
    """The pairs (a, b) that can still be similar by the sizes and sketches of their sets.

    Cells whose parities differ hold at least one shingle of the symmetric
    difference each, so their number never exceeds it.  Close sizes mean that
    one sketch is at most twice as long as the other, whose halves then fold
    into the shorter form.
    """
    sets = card.groupBy("key").agg(F.first(F.struct("n_shingles", "sketch")).alias("set"))
    both = (pairs.distinct().join(sets.select(F.col("key").alias("a"), F.col("set").alias("x")), "a")
            .join(sets.select(F.col("key").alias("b"), F.col("set").alias("y")), "b"))
    cells = F.least(F.size("x.sketch"), F.size("y.sketch"))

    def folded(name: str) -> Column:
        halves = F.zip_with(F.slice(name, 1, cells), F.slice(name, cells + 1, cells), lambda u, v: u.bitwiseXOR(v))
        return F.when(F.size(name) > cells, halves).otherwise(F.col(name))

    differing = F.aggregate(F.zip_with(folded("x.sketch"), folded("y.sketch"), lambda u, v: F.bit_count(u.bitwiseXOR(v))),
                            F.lit(0), lambda total, n: total + n)
    x, y = F.col("x.n_shingles"), F.col("y.n_shingles")
    return (both.where(F.least(x, y) * 100 >= F.greatest(x, y) * percent)
            .where(differing * (100 + percent) <= (x + y) * (100 - percent)).select("a", "b"))


def compared_sets(docs: DataFrame, card: DataFrame, pairs: DataFrame, words: int, path: str) -> DataFrame:
    """(key, shingles) of every set in ``pairs``.

    One document per set is hashed again.  A bit filter of fixed size picks
    them, so the text of the others is never moved.
    """
    keys = pairs.select(F.explode(F.array("a", "b")).alias("key")).distinct()
    chosen = keys.join(card.select("key", "id"), "key").groupBy("key").agg(F.min("id").alias("id"))
    slot = F.pmod(F.xxhash64(F.coalesce("id", F.lit(-1))), F.lit(FILTER_BITS))
    rows = (chosen.select(slot.alias("slot")).groupBy((F.col("slot") / 64).cast("int").alias("word"))
            .agg(F.expr("bit_or(shiftleft(1L, cast(slot % 64 as int)))").alias("bits")).toPandas())
    bits = np.zeros(FILTER_BITS // 64, np.int64)
    bits[rows["word"].to_numpy(int)] = rows["bits"].to_numpy(np.int64)
    held = docs.sparkSession.sparkContext.broadcast(np.unpackbits(bits.view(np.uint8), bitorder="little").astype(bool))

    def hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            batch = batch.filter(pa.array(held.value[batch.column(2).to_numpy()]))
            for _, _, found, keys in document_sets(batch, words):
                lengths = np.concatenate([[0], np.cumsum([len(s) for s in found])]).astype(np.int32)
                values = np.concatenate(found) if found else np.zeros(0, np.uint64)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(keys.view(np.int64)), pa.ListArray.from_arrays(lengths, values.view(np.int64))], ["key", "shingles"])

    schema = "key long, shingles array<long>"
    docs.select("id", "text", slot.alias("slot")).mapInArrow(hashed, schema).write.parquet(path)
    return docs.sparkSession.read.schema(schema).parquet(path)


def linked(pairs: DataFrame, docs: DataFrame, card: DataFrame, words: int, percent: int, folder: str) -> DataFrame:
    """The pairs (a, b) whose sets reach the threshold.

    Sketches settle most pairs; only the sets of the rest are built again and
    compared shingle by shingle.
    """
    spark, schema = docs.sparkSession, "a long, b long"
    close_pairs(pairs, card, percent).write.parquet(f"{folder}/close")
    close = spark.read.schema(schema).parquet(f"{folder}/close")
    sets = compared_sets(docs, card, close, words, f"{folder}/sets")
    common = F.size(F.array_intersect("x", "y"))
    (close.join(sets.select(F.col("key").alias("a"), F.col("shingles").alias("x")), "a")
     .join(sets.select(F.col("key").alias("b"), F.col("shingles").alias("y")), "b")
     .where(common * (100 + percent) >= percent * (F.size("x") + F.size("y")))
     .select("a", "b").distinct().write.parquet(f"{folder}/links"))
    return spark.read.schema(schema).parquet(f"{folder}/links")


def open_pairs(members: DataFrame, card: DataFrame, found: DataFrame, percent: int, folder: str) -> DataFrame:
    """Pairs that share a signature, are in different components, and can still be similar.

    Sizes and parities over 512 cells bound the difference of two sets, as in
    ``close_pairs``.  Pairs whose bound is too high are dropped inside the
    join, before they become rows.
    """
    placed = members.join(found.withColumnRenamed("node", "key"), "key", "left").select("signature", "key", F.coalesce("component", "key").alias("part"))
    placed.write.parquet(f"{folder}/placed")
    placed = members.sparkSession.read.schema("signature long, key long, part long").parquet(f"{folder}/placed")
    # Close sets share hundreds of signatures; of those with the same sets one is enough.
    is_open = (placed.groupBy("signature").agg(F.min("part").alias("low"), F.max("part").alias("high"), F.count("*").alias("sets"),
                                               F.bit_xor(F.xxhash64("key")).alias("one"), F.bit_xor(F.xxhash64("key", F.lit(1))).alias("other"))
               .where("low < high").groupBy("sets", "one", "other").agg(F.min("signature").alias("signature")))
    cells = (card.groupBy("key").agg(F.first(F.struct(F.col("n_shingles").alias("size"), *(F.col("parity")[i].alias(f"p{i}") for i in range(8)))).alias("set"))
             .select("key", "set.*"))
    left = placed.join(is_open, "signature", "leftsemi").join(cells, "key")
    differing = " + ".join(f"bit_count(x.p{i} ^ y.p{i})" for i in range(8))
    close = (f"least(x.size, y.size) * 100 >= greatest(x.size, y.size) * {percent} "
             f"and ({differing}) * {100 + percent} <= {100 - percent} * (x.size + y.size)")
    return (left.alias("x").join(left.alias("y"), F.expr(f"x.signature = y.signature and x.part < y.part and {close}"))
            .select(F.least("x.key", "y.key").alias("a"), F.greatest("x.key", "y.key").alias("b")))


def similar_documents(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                      words: int = 5, percent: int = 80) -> DataFrame:
    """Group documents linked by Jaccard similarity of at least ``percent`` / 100.

    A document's set holds its distinct ``words``-word shingles after
    lower-casing A-Z; a shorter one has its whole word sequence as only
    shingle.  Empty and null texts have an empty set and link to nothing.
    Columns: ``id_col``, n_shingles, component_id (smallest identifier
    reachable by links).  Repeated rows and copies share a group and are
    compared once.  Null identifiers are linked but never name a group unless
    it has no other.  Other columns of ``docs`` are not read.  ``percent`` is
    from 50 to 99.
    """
    if not 50 <= percent < 100:
        raise ValueError("percent must be from 50 to 99")
    spark = docs.sparkSession
    folder = job_dir(spark, "ngram-join")
    narrow = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).cast("string").alias("text"))

    def cards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, end, sets, keys in document_sets(batch, words):
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0)[first:end], pa.array([len(s) for s in sets], pa.int64()), pa.array(keys.view(np.int64)),
                     pa.array([parities(s, 512) for s in sets], pa.list_(pa.int64())),
                     pa.array([sketch(s) for s in sets], pa.list_(pa.int64()))],
                    ["id", "n_shingles", "key", "parity", "sketch"])

    def signed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for _, _, sets, keys in document_sets(batch, words):
                # Copies within a block sign once.
                _, once = np.unique(keys, return_index=True)
                signature, of = signatures([sets[i] for i in once], percent)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(signature.view(np.int64)), pa.array(keys[once][of].view(np.int64))], ["signature", "key"])

    schema = "id long, n_shingles long, key long, parity array<long>, sketch array<long>"
    narrow.mapInArrow(cards, schema).write.parquet(f"{folder}/cards")
    card = spark.read.schema(schema).parquet(f"{folder}/cards")

    # Signatures go straight into the shuffle; only shared ones are ever stored.
    (narrow.select("id", "text").mapInArrow(signed, "signature long, key long")
     .selectExpr("signature", "key", "min(key) over (partition by signature) as low", "max(key) over (partition by signature) as high")
     .where("low < high").select("signature", "key").distinct().write.parquet(f"{folder}/members"))
    members = spark.read.schema("signature long, key long").parquet(f"{folder}/members")

    # First compare every set with the most central one of each group: the one
    # that shares most signatures.  That links nearly all copies of a text.
    centred = members.join(members.groupBy("key").agg(F.count("*").alias("ties")), "key")
    centres = centred.groupBy("signature").agg(F.max(F.struct("ties", "key"))["key"].alias("centre"))
    stars = members.join(centres, "signature").where("key <> centre").selectExpr("least(key, centre) as a", "greatest(key, centre) as b")
    near = linked(stars, narrow, card, words, percent, f"{folder}/near")
    # Then compare all pairs that are still in different components.
    far = linked(open_pairs(members, card, connected_components(near), percent, folder), narrow, card, words, percent, f"{folder}/far")
    found = connected_components(near.union(far)) if far.limit(1).count() else connected_components(near)
    names = (card.join(found.withColumnRenamed("node", "key"), "key", "left")
             .select("id", "n_shingles", F.coalesce("component", "key").alias("part")))
    # A copy group may hold a third of all rows: its name is found map-side and joined back by key.
    named = names.where("n_shingles > 0").groupBy("part").agg(F.min("id").alias("component_id"))
    return (names.where("n_shingles > 0").join(named, "part").select(F.col("id").alias(id_col), "n_shingles", "component_id")
            .union(names.where("n_shingles = 0").select("id", "n_shingles", "id")))


def linked_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of ``documents`` that share 85 % of their four-word shingles, link by link."""
    return similar_documents(spark.read.parquet(f"{data_dir}/documents.parquet"), words=4, percent=85)
