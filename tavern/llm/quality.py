"""Text quality from trusted positives and unlabelled text.

Good documents are labelled; bad ones need not be.  A small network minimises
the non-negative unbiased positive-unlabelled risk: what unlabelled text costs
as negatives, less the share that positives among it cause, never below zero.
The share of positives is estimated first, from a plain positive-against-
unlabelled model.  Inputs are properties of the whole text only.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tavern.llm.training import Adam, fold, sampled, sigmoid
from tavern.llm.wordhash import byte_table, prefix_sums, span_hashes, text_blocks, words

TRAINING_POSITIVES, TRAINING_UNLABELLED, HIDDEN = 6000, 12000, 24
LETTERS = {"upper": byte_table((0x41, 0x5A)), "lower": byte_table((0x61, 0x7A)), "digit": byte_table((0x30, 0x39)),
           "space": byte_table((0x20, 0x20)), "line": byte_table((0x0A, 0x0A)), "wide": byte_table((0x80, 0xFF)),
           "control": byte_table((0, 8), (14, 31), (127, 127))}
SYMBOLS = [c for c in range(0x21, 0x7F) if not chr(c).isalnum()]


def text_features(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """One row of properties per text: character mix, word shapes, repetition and length."""
    n = len(offsets) - 1
    size = np.diff(offsets)
    of = np.repeat(np.arange(n), size)
    table = np.bincount(of * 256 + data, minlength=n * 256).reshape(n, 256).astype(float)
    per = np.maximum(size, 1)[:, None]
    kinds = np.stack([table[:, t].sum(1) for t in LETTERS.values()], 1) / per
    symbols = table[:, SYMBOLS] / per
    starts, ends, document = words(data, offsets)
    count = np.maximum(np.bincount(document, minlength=n), 1)
    length = (ends - starts).astype(float)
    mean = np.bincount(document, length, n) / count
    spread = np.sqrt(np.maximum(np.bincount(document, length**2, n) / count - mean**2, 0))
    hashed = span_hashes(prefix_sums(data), starts, ends)

    def distinct(values: np.ndarray, where: np.ndarray) -> np.ndarray:
        order = np.lexsort((values, where))
        v, w = values[order], where[order]
        new = np.ones(len(v), bool)
        new[1:] = (v[1:] != v[:-1]) | (w[1:] != w[:-1])
        return np.bincount(w[new], minlength=n) / np.maximum(np.bincount(where, minlength=n), 1)

    pair = document[1:] == document[:-1] if len(document) else np.zeros(0, bool)
    pairs = (hashed[1:] * np.uint64(3) + hashed[:-1])[pair] if len(hashed) else hashed
    ending = np.zeros(len(starts)) if not len(starts) else (~(LETTERS["lower"] | LETTERS["upper"] | LETTERS["wide"] | LETTERS["digit"])[data[ends - 1]]).astype(float)
    shape = np.stack([mean, spread, np.log1p(size), np.log1p(count), distinct(hashed, document),
                      distinct(pairs, document[1:][pair] if len(document) else document), np.bincount(document, ending, n) / count], 1)
    return np.concatenate([kinds, np.sqrt(symbols), shape], 1)


def features_of(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for first, end, data, offsets in text_blocks(batch.column(1), lower=False):
            yield pa.RecordBatch.from_arrays([batch.column(0)[first:end], pa.array(list(text_features(data, offsets)), pa.list_(pa.float64()))], ["positive", "x"])


class QualityModel:
    """Two-layer network over standardised text properties."""

    def __init__(self, positive: np.ndarray, unlabelled: np.ndarray, steps: int = 400) -> None:
        both = np.concatenate([positive, unlabelled])
        self.mean, self.scale = both.mean(0), both.std(0) + 1e-3
        p, u = self.standard(positive), self.standard(unlabelled)
        self.fit(p, u, None, steps // 2)
        self.prior = self.positive_share(self.logit(p), self.logit(u))
        self.fit(p, u, self.prior, steps)

    def standard(self, x: np.ndarray) -> np.ndarray:
        return np.clip((x - self.mean) / self.scale, -8, 8)

    def logit(self, x: np.ndarray) -> np.ndarray:
        w, b, v, c = self.weights
        return np.tanh(x @ w + b) @ v + c[0]

    @staticmethod
    def positive_share(positive: np.ndarray, unlabelled: np.ndarray) -> float:
        """Where positives are common but nothing else is, unlabelled text has only its share of them."""
        cuts = np.quantile(positive, np.linspace(0.05, 0.95, 91))
        have = np.array([(positive >= c).mean() for c in cuts])
        seen = np.array([(unlabelled >= c).mean() for c in cuts])
        noise = np.sqrt(1 / len(positive) + 1 / len(unlabelled))
        return float(np.clip(((seen + noise) / have).min(), 0.05, 0.98))

    def fit(self, p: np.ndarray, u: np.ndarray, prior: float | None, steps: int) -> None:
        rng = np.random.default_rng(7)
        d = p.shape[1]
        self.weights = [rng.normal(0, d**-0.5, (d, HIDDEN)), np.zeros(HIDDEN), rng.normal(0, HIDDEN**-0.5, HIDDEN), np.zeros(1)]
        adam = Adam([w.shape for w in self.weights], 0.01)
        for _ in range(steps):
            a, b = p[rng.integers(0, len(p), 1024)], u[rng.integers(0, len(u), 2048)]
            x = np.concatenate([a, b])
            hidden = np.tanh(x @ self.weights[0] + self.weights[1])
            score = sigmoid(hidden @ self.weights[2] + self.weights[3][0])
            sp, su = score[:len(a)], score[len(a):]
            if prior is None:
                slope = np.concatenate([(sp - 1) / len(a), su / len(b)])
            else:
                negative = -np.log(1 - su + 1e-9).mean() + prior * np.log(1 - sp + 1e-9).mean()
                if negative >= 0:
                    slope = np.concatenate([prior * (sp - 1 - sp) / len(a), su / len(b)])
                else:  # over-fitted: undo the part that went below zero
                    slope = np.concatenate([prior * sp / len(a), -su / len(b)])
            back = np.outer(slope, self.weights[2]) * (1 - hidden**2)
            slopes = [x.T @ back + 1e-4 * self.weights[0], back.sum(0), hidden.T @ slope + 1e-4 * self.weights[2], np.array([slope.sum()])]
            adam.step(self.weights, slopes)

    def score(self, x: np.ndarray) -> np.ndarray:
        return sigmoid(self.logit(self.standard(x)))


def train_quality(docs: DataFrame, labels: DataFrame, training: DataFrame | None = None) -> QualityModel | None:
    """Fit on bounded samples of labelled-good and of all documents; None without any labelled-good one.

    ``docs`` are the documents to learn from and ``labels`` has doc_id and quality.
    """
    good = sampled(labels.where("quality = 1 and doc_id is not null").select("doc_id").distinct(), "doc_id", TRAINING_POSITIVES)
    plain = sampled(docs.select("doc_id").where("doc_id is not null"), "doc_id", TRAINING_UNLABELLED)
    chosen = good.withColumn("positive", F.lit(1)).union(plain.withColumn("positive", F.lit(0)))
    picked = docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").select("positive", "text")
    rows = picked.mapInArrow(features_of, "positive int, x array<double>").toPandas()
    x, positive = np.array(rows["x"].tolist()), rows["positive"].to_numpy() == 1
    if not positive.any() or positive.all():
        return None
    # Row order depends on the cluster; the fit must not.
    order = np.lexsort((*x.T[::-1], positive))
    x, positive = x[order], positive[order]
    return QualityModel(x[positive], x[~positive])


def quality_scores(docs: DataFrame, labels: DataFrame, held_fold: int = 2, folds: int = 4, threshold: float = 0.7) -> DataFrame:
    """All columns of ``docs`` plus held_out, score (0 to 1, higher is better) and predicted.

    Labels are learnt only from documents outside the held-out fold.  Null and
    empty texts are scored as empty.  Without labelled-good documents every
    score is 1.  Columns of ``docs`` named like a result are replaced.
    """
    held = F.coalesce(fold(F.col("doc_id"), folds) == held_fold, F.lit(False))
    model = train_quality(docs.where(~held), labels.where(~held))
    kept = docs.drop("held_out", "score", "predicted")
    names = kept.columns
    at = names.index("text")

    def scored(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, end, data, offsets in text_blocks(batch.column(at), lower=False):
                score = model.score(text_features(data, offsets)) if model else np.ones(end - first)
                yield pa.RecordBatch.from_arrays([*batch.slice(first, end - first).columns, pa.array(score)], [*names, "score"])

    schema = kept.withColumn("score", F.lit(0.0)).schema
    return (kept.mapInArrow(scored, schema).withColumn("held_out", held)
            .withColumn("predicted", (F.col("score") >= threshold).cast("int")))


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality score of every document."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text")
    labels = spark.read.parquet(f"{data_dir}/labels.parquet")
    return quality_scores(docs, labels).select("doc_id", "held_out", "score", "predicted")
