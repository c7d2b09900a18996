"""Finding the most similar text of a list by edit distance.

Comparing every text with every entry grows with the product of both.  Most
texts are small misspellings, and those can be found by equal pieces: cut an
entry into ``limit + 1`` pieces, and a text within ``limit`` edits of it still
contains one of them unchanged, near the place it had.  So texts and entries
are joined on (entry length, piece number, piece), and only pairs that share a
piece are compared.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tavern.operators.joins import small_side

# Edits looked for by shared pieces, one round after the other.
INDEXED_LIMITS = (2, 5)


def _piece_start(length: Column, piece: Column, limit: int) -> Column:
    return F.floor(piece * length / F.lit(limit + 1)).cast("int")


def _entry_pieces(entries: DataFrame, entry: str, limit: int) -> DataFrame:
    """Entries with ``_length``, ``_piece`` and ``_part``; those too short to cut have one piece, number -1."""
    rows = entries.withColumn("_length", F.char_length(entry))
    numbers = F.when(F.col("_length") > limit, F.sequence(F.lit(0), F.lit(limit))).otherwise(F.array(F.lit(-1)))
    rows = rows.withColumn("_piece", F.explode(numbers))
    start = _piece_start(F.col("_length"), F.col("_piece"), limit)
    size = _piece_start(F.col("_length"), F.col("_piece") + 1, limit) - start
    return rows.withColumn("_part", F.when(F.col("_piece") < 0, F.lit("")).otherwise(F.substring(entry, start + 1, size)))


def _text_pieces(texts: DataFrame, text: str, limit: int) -> DataFrame:
    """Every (text, ``_length``, ``_piece``, ``_part``) under which an entry within ``limit`` edits can be found.

    With i pieces before it and ``limit - i`` after it, some piece has at most
    i edits on its left and the rest on its right, which bounds how far it moved.
    """
    size = F.char_length(text)
    rows = texts.select(text, F.explode(F.sequence(F.greatest(size - limit, F.lit(0)), size + limit)).alias("_length"))
    numbers = F.when(F.col("_length") > limit, F.sequence(F.lit(0), F.lit(limit))).otherwise(F.array(F.lit(-1)))
    rows = rows.withColumn("_piece", F.explode(numbers))
    longer = size - F.col("_length")
    left = F.greatest(-F.col("_piece"), longer - limit + F.col("_piece"))
    right = F.least(F.col("_piece"), longer + limit - F.col("_piece"))
    shifts = F.when(F.col("_piece") < 0, F.array(F.lit(0))).when(left <= right, F.sequence(left, right))
    rows = rows.withColumn("_shift", F.explode(shifts))
    start = _piece_start(F.col("_length"), F.col("_piece"), limit)
    width = _piece_start(F.col("_length"), F.col("_piece") + 1, limit) - start
    start = start + F.col("_shift")
    part = F.when(F.col("_piece") < 0, F.lit("")).when(
        (start >= 0) & (start + width <= size), F.substring(text, start + 1, width))
    return rows.select(text, "_length", "_piece", part.alias("_part")).filter(F.col("_part").isNotNull()).distinct()


def nearest_entries(texts: DataFrame, text: str, entries: DataFrame, entry: str, folder: str,
                    limits: Sequence[int] = INDEXED_LIMITS) -> DataFrame:
    """For each distinct text, all entries at the smallest edit distance: (``text``, ``entry``, ``distance``).

    Edits are insertions, deletions and replacements of one code point.  Each
    of ``limits`` is one round over the texts that are still open; its result
    is exact, as an entry within the limit cannot be missed.  Texts that
    resemble no entry at all are left for a last round, which compares them
    with the whole list.  Null texts and entries take no part.  ``folder`` is a
    new folder for the rounds' results.
    """
    open_texts = texts.select(text).filter(F.col(text).isNotNull()).distinct()
    entries = entries.select(entry).filter(F.col(entry).isNotNull()).distinct()
    spark, found = texts.sparkSession, []
    for number, limit in enumerate([*limits, None]):
        if limit is None:
            pairs = open_texts.join(small_side(entries)).withColumn("distance", F.levenshtein(text, entry))
        else:
            pairs = (_text_pieces(open_texts, text, limit)
                     .join(_entry_pieces(entries, entry, limit), ["_length", "_piece", "_part"])
                     .select(text, entry).distinct()
                     .withColumn("distance", F.levenshtein(text, entry, limit)).filter(F.col("distance") >= 0))
        # One row per text and task leaves the comparison: the entries at its smallest distance so far.
        best = pairs.groupBy(text).agg(F.min("distance").alias("_best"))
        pairs.join(best, text).filter(F.col("distance") == F.col("_best")).drop("_best").write.parquet(f"{folder}/{number}")
        found.append(spark.read.parquet(f"{folder}/{number}"))
        open_texts = open_texts.join(found[-1].select(text).distinct(), text, "left_anti")
        if open_texts.isEmpty():
            break
    result = found[0]
    for rows in found[1:]:
        result = result.unionByName(rows)
    return result
