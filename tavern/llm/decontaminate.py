"""Find benchmark passages in documents with a prefix-filtered set join.

A window is ``size`` consecutive words of an item, or the whole of a shorter
item.  A document holds a window only if it holds the window's rarest word, so
that word alone is the necessary prefix.  It is joined with the documents'
words; the window must then fit between the document's ends at the word's
position, and all of its words are compared.  Everything runs as built-in
column functions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tavern.session import job_dir

# Everything that is not a digit, an ASCII letter or a non-ASCII character.
GAP = r"[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
# Windows are broadcast up to this number, of at most a few hundred bytes each.
BROADCAST_WINDOWS = 200_000


def pieces(text: Column) -> Column:
    """Words of a text as written; the first and last element may be empty."""
    return F.split(F.coalesce(text, F.lit("")), GAP)


def word_count(parts: Column) -> Column:
    edges = (F.element_at(parts, 1) == "").cast("int") + ((F.size(parts) > 1) & (F.element_at(parts, -1) == "")).cast("int")
    return (F.size(parts) - edges).cast("long")


def item_windows(items: DataFrame, id_col: str, text_col: str, size: int) -> DataFrame:
    """Distinct windows: (window, words, items) with the window's words joined by one space."""
    words = F.filter(pieces(F.translate(F.col(text_col), UPPER, LOWER)), lambda w: w != "")
    cut = items.select(F.col(id_col).cast("string").alias("item"), words.alias("all")).where("size(all) > 0")
    starts = F.sequence(F.lit(1), F.greatest(F.size("all") - size + 1, F.lit(1)))
    return (cut.select("item", "all", F.explode(starts).alias("at"))
            .select("item", F.slice("all", F.col("at"), F.lit(size)).alias("words"))
            .groupBy("words").agg(F.collect_set("item").alias("items")))


def small(df: DataFrame, rows: int) -> DataFrame:
    return F.broadcast(df) if rows <= BROADCAST_WINDOWS else df


def contaminated_words(docs: DataFrame, items: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                       item_id: str = "item_id", item_text: str = "text", size: int = 10) -> DataFrame:
    """Per document: id, n_words, n_hit, n_items, items_sha256, contaminated.

    Words are runs of digits, letters and non-ASCII characters after
    lower-casing A-Z.  ``n_hit`` counts the words inside any occurrence of a
    window.  Null and empty texts have no words and are clean; items without
    words match nothing; an item without an identifier marks words but is not
    counted in ``n_items``.  Repeated rows each get their own result.  Other
    columns of either table are not read.
    """
    spark = docs.sparkSession
    folder = job_dir(spark, "decontaminate")
    # Splits are never empty lists; the outer explodes below only keep Spark from testing that by splitting twice.
    item_windows(items, item_id, item_text, size).write.parquet(f"{folder}/windows")
    windows = spark.read.schema("words array<string>, items array<string>").parquet(f"{folder}/windows")
    count = windows.count()

    text = docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("string").alias("text"))
    said = text.select("id", "text", pieces(F.col("text")).alias("parts"))
    vocabulary = windows.select(F.explode("words").alias("word")).select(F.lower("word").alias("word")).distinct()
    seen = (said.select(F.explode_outer("parts").alias("w")).select(F.lower("w").alias("word"))
            .join(small(vocabulary, count), "word").groupBy("word").agg(F.count("*").alias("n")))
    placed = (windows.select("words", "items", F.posexplode("words").alias("at", "w")).withColumn("word", F.lower("w"))
              .join(seen, "word").groupBy("words")
              .agg(F.min(F.struct("n", "word", "at")).alias("rarest"), F.count("*").alias("known"), F.first("items").alias("items"))
              # A window with a word that no document has cannot occur.
              .where("known = size(words)")
              .select(F.col("rarest.word").alias("word"), F.col("rarest.at").alias("at"), F.size("words").alias("length"),
                      F.array_join("words", " ").alias("window"), "items"))
    placed.write.parquet(f"{folder}/placed")
    placed = spark.read.schema("word string, at int, length int, window string, items array<string>").parquet(f"{folder}/placed")

    found = (said.select("id", "text", "parts", F.posexplode_outer("parts").alias("pos", "w"))
             .join(small(placed, count), F.lower("w") == F.col("word"))
             .where("pos >= at and pos - at + length <= size(parts)")
             .where(F.translate(F.array_join(F.slice("parts", F.col("pos") - F.col("at") + 1, F.col("length")), " "), UPPER, LOWER) == F.col("window"))
             .select("id", F.xxhash64("text").alias("h"), (F.col("pos") - F.col("at")).alias("start"), "length", "items"))
    covered = F.flatten(F.transform("spans", lambda s: F.sequence(s["start"], s["start"] + s["length"] - 1)))
    hits = (found.groupBy("id", "h").agg(F.collect_set(F.struct("start", "length")).alias("spans"), F.collect_set("items").alias("items"))
            .select("id", "h", F.size(F.array_distinct(covered)).cast("long").alias("n_hit"), F.sort_array(F.array_distinct(F.flatten("items"))).alias("items")))
    every = said.select("id", F.xxhash64("text").alias("h"), word_count(F.col("parts")).alias("n_words")).alias("d")
    listed = F.coalesce("items", F.array().cast("array<string>"))
    return (every.join(hits.alias("x"), F.expr("d.id <=> x.id and d.h = x.h"), "left")
            .select(F.col("d.id").alias(id_col), "n_words", F.coalesce("n_hit", F.lit(0).cast("long")).alias("n_hit"),
                    F.size(listed).cast("long").alias("n_items"), F.sha2(F.array_join(listed, ","), 256).alias("items_sha256"),
                    F.col("n_hit").isNotNull().alias("contaminated")))


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ten-word passages of ``benchmark`` in ``documents``."""
    return contaminated_words(spark.read.parquet(f"{data_dir}/documents.parquet"), spark.read.parquet(f"{data_dir}/benchmark.parquet"))
