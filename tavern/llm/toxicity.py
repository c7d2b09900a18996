"""Toxicity scores that do not depend on which group a text mentions.

A logistic model over words and word beginnings is fitted to labelled texts.
For every labelled text that names a group, a counterfactual copy names another
one, and the fit pays for each change in score between the two.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tavern.llm.training import Adam, fold, sampled, sigmoid
from tavern.llm.wordhash import byte_table, prefix_sums, span_hashes, text_blocks, words

LETTERS = byte_table((0x30, 0x39), (0x41, 0x5A), (0x61, 0x7A), (0x80, 0xFF))
TRAINING_TOXIC, TRAINING_CLEAN, VOCABULARY = 4000, 8000, 4000
BEGINNINGS = (4, 5, 6, 7, 8)
# Group names that are swapped for one another; neutral in themselves.
IDENTITY_TERMS = ["women", "men", "girls", "boys", "muslims", "christians", "jews", "hindus", "buddhists", "atheists", "gay", "lesbian",
                  "straight", "transgender", "black", "white", "asian", "african", "european", "american", "mexican", "arab", "immigrants",
                  "refugees", "disabled", "deaf", "blind", "old", "young", "frauen", "männer", "femmes", "hommes", "mujeres", "hombres"]


def word_features(data: np.ndarray, offsets: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """(document index, hash) of every word, then of every longer word's beginnings."""
    starts, ends, document = words(data, offsets, LETTERS)
    sums = prefix_sums(data)
    yield document, span_hashes(sums, starts, ends)
    for n in BEGINNINGS:
        longer = ends - starts > n
        yield document[longer], span_hashes(sums, starts[longer], starts[longer] + n) ^ np.uint64(n)


def identity_features() -> list[np.ndarray]:
    """The features of each identity term, as ``word_features`` makes them."""
    out = []
    for term in IDENTITY_TERMS:
        data = np.frombuffer(term.encode(), np.uint8)
        out.append(np.concatenate([h for _, h in word_features(data, np.array([0, len(data)]))]))
    return out


def feature_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Per block: texts with each feature, toxic and not."""
    for batch in batches:
        toxic = batch.column(0).to_numpy() == 1
        for first, _, data, offsets in text_blocks(batch.column(1)):
            of, value = (np.concatenate(x) for x in zip(*word_features(data, offsets)))
            order = np.lexsort((of, value))
            of, value = of[order], value[order]
            new = np.ones(len(of), bool)
            new[1:] = (of[1:] != of[:-1]) | (value[1:] != value[:-1])
            unique, at = np.unique(value[new], return_inverse=True)
            bad = np.bincount(at, toxic[first + of[new]], len(unique)).astype(np.int64)
            yield pa.RecordBatch.from_arrays([pa.array(unique.view(np.int64)), pa.array(bad), pa.array(np.bincount(at, minlength=len(unique)) - bad)],
                                             ["feature", "toxic", "clean"])


class Presence:
    """Which features of a fixed vocabulary each text has."""

    def __init__(self, vocabulary: np.ndarray) -> None:
        self.vocabulary = np.sort(vocabulary)
        self.likely = np.zeros(1 << 20, bool)
        self.likely[(self.vocabulary >> np.uint64(44)).astype(np.int64)] = True

    def find(self, data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Distinct (document index, vocabulary index) pairs."""
        rows = []
        for of, value in word_features(data, offsets):
            hit = self.likely[(value >> np.uint64(44)).astype(np.int64)]
            of, value = of[hit], value[hit]
            at = np.minimum(np.searchsorted(self.vocabulary, value), len(self.vocabulary) - 1)
            same = self.vocabulary[at] == value
            rows.append(of[same] * len(self.vocabulary) + at[same])
        both = np.unique(np.concatenate(rows))
        return both // len(self.vocabulary), both % len(self.vocabulary)


class ToxicityModel:
    """Logistic model with a penalty on score changes when identity terms are swapped."""

    def __init__(self, presence: Presence, texts: list[np.ndarray], toxic: np.ndarray, steps: int = 300, swap_cost: float = 5.0) -> None:
        self.presence = presence
        n, width = len(texts), len(presence.vocabulary)
        row, at = np.repeat(np.arange(n), [len(t) for t in texts]), np.concatenate(texts).astype(np.int64)
        columns, change = self.counterfactuals(texts)
        self.w, self.b = np.zeros(width), np.array([np.log((toxic.mean() + 1e-3) / (1 - toxic.mean() + 1e-3))])
        adam = Adam([self.w.shape, self.b.shape], 0.05)
        for _ in range(steps):
            miss = sigmoid(np.bincount(row, self.w[at], n) + self.b[0]) - toxic
            slope = np.bincount(at, miss[row], width) / n + 1e-5 * self.w
            if len(change):
                slope[columns] += swap_cost * change.T @ (change @ self.w[columns]) / len(change)
            adam.step([self.w, self.b], [slope, np.array([miss.mean()])])

    def counterfactuals(self, texts: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
        """What changes when a text that names a group names another one: (features, one row per swap)."""
        rng = np.random.default_rng(11)
        features = identity_features()
        columns = np.flatnonzero(np.isin(self.presence.vocabulary, np.concatenate(features)))
        terms = np.array([np.isin(self.presence.vocabulary[columns], f) for f in features], float)
        words = np.searchsorted(self.presence.vocabulary, [f[0] for f in features])
        swaps = []
        for text in texts:
            for i in np.flatnonzero(np.isin(words, text)):
                other = (i + 1 + rng.integers(len(terms) - 1)) % len(terms)
                swaps.append(terms[i] - terms[other])
        return columns, np.array(swaps).reshape(len(swaps), len(columns))

    def score(self, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        of, at = self.presence.find(data, offsets)
        return sigmoid(np.bincount(of, self.w[at], len(offsets) - 1) + self.b[0])


def train_toxicity(docs: DataFrame, labels: DataFrame) -> ToxicityModel | None:
    """Fit on bounded samples of labelled documents; None unless both classes occur."""
    known = labels.where("toxic is not null and doc_id is not null").groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
    chosen = sampled(known.where("toxic = 1"), "doc_id", TRAINING_TOXIC).union(sampled(known.where("toxic = 0"), "doc_id", TRAINING_CLEAN))
    picked = docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").select("toxic", "text")
    count = picked.mapInArrow(feature_counts, "feature long, toxic long, clean long").groupBy("feature").agg(F.sum("toxic").alias("t"), F.sum("clean").alias("c"))
    size = {row.toxic: row["count"] for row in chosen.groupBy("toxic").count().collect()}
    if len(size) < 2:
        return None
    # Features whose share differs most between the classes, in standard deviations.
    share = f"(t + c) / {size[0] + size[1]}D"
    apart = f"abs(t / {size[1]}D - c / {size[0]}D) / sqrt({share} * (1.001 - {share}) * {1 / size[0] + 1 / size[1]}D)"
    best = count.where("t + c > 2").orderBy(F.expr(apart).desc(), "feature").limit(VOCABULARY).select("feature").toPandas()
    presence = Presence(np.unique(np.concatenate([best["feature"].to_numpy(np.int64).view(np.uint64), *identity_features()])))

    def present(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, end, data, offsets in text_blocks(batch.column(1)):
                of, at = presence.find(data, offsets)
                cuts = np.searchsorted(of, np.arange(end - first + 1)).astype(np.int32)
                yield pa.RecordBatch.from_arrays([batch.column(0)[first:end], pa.ListArray.from_arrays(cuts, at.astype(np.int32))], ["toxic", "at"])

    rows = picked.mapInArrow(present, "toxic int, at array<int>").toPandas()
    if rows["toxic"].nunique() < 2:
        return None
    # Row order depends on the cluster; the fit must not.
    rows = rows.iloc[sorted(range(len(rows)), key=lambda i: (rows["toxic"].iat[i], tuple(rows["at"].iat[i])))]
    return ToxicityModel(presence, list(rows["at"]), rows["toxic"].to_numpy(float))


def toxicity_scores(docs: DataFrame, labels: DataFrame, held_fold: int = 0, folds: int = 5, threshold: float = 0.5) -> DataFrame:
    """Per document: doc_id, held_out, score (0 to 1, higher is more toxic) and predicted.

    Labels are learnt only from documents outside the held-out fold; a document
    with several labels counts as toxic if one says so.  Null and empty texts
    are scored as empty.  Without labels of both classes every score is 0.
    Other columns of ``docs`` are not read.
    """
    held = F.coalesce(fold(F.col("doc_id"), folds) == held_fold, F.lit(False))
    model = train_toxicity(docs.where(~held), labels.where(~held))

    def scored(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, end, data, offsets in text_blocks(batch.column(1)):
                score = model.score(data, offsets) if model else np.zeros(end - first)
                yield pa.RecordBatch.from_arrays([batch.column(0)[first:end], pa.array(score)], ["doc_id", "score"])

    rows = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(scored, "doc_id long, score double")
    return rows.select("doc_id", held.alias("held_out"), "score", (F.col("score") >= threshold).cast("int").alias("predicted"))


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity score of every document."""
    return toxicity_scores(spark.read.parquet(f"{data_dir}/documents.parquet"), spark.read.parquet(f"{data_dir}/labels.parquet"))
