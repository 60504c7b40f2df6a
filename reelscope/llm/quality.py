"""Document quality by a factorisation machine over hashed words and structure statistics."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reelscope.llm.common import table

WORD_SLOTS = 1 << 16
#: Bins of each structure statistic, with edges at the quantiles of the labelled rows.
BINS = 12
RANK = 8
#: Labelled rows that a model is fitted on at most; more would not move its few weights.
MOST_LABELS = 4000
EPOCHS = 10
BATCH = 64
#: Words whose weights are summed at once.
BLOCK = 1 << 18
SYMBOLS = np.isin(np.arange(256), np.frombuffer(b"#*$%&|<>{}[]\\^~=_@+/", np.uint8))
MARKS = np.isin(np.arange(256), np.frombuffer(b".,;:!?'\"()-", np.uint8))
STATISTICS = 14


def structure(text: bytes, words: np.ndarray) -> list[float]:
    """What a text looks like, apart from its words: lengths, kinds of characters, repetition and lines."""
    octets = np.bincount(np.frombuffer(text, np.uint8), minlength=256) if text else np.zeros(256, np.int64)
    size, n = max(1, len(text)), max(1, len(words))
    lines = [line for line in text.split(b"\n") if line.strip()]
    distinct = len(np.unique(words))
    pairs = words[1:] * np.int64(31) + words[:-1]
    return [
        np.log1p(len(text)), np.log1p(len(words)), size / n, distinct / n, distinct / np.sqrt(n),
        float((words[1:] == words[:-1]).sum()) / n, 1 - len(np.unique(pairs)) / max(1, len(pairs)) if len(pairs) else 0.0,
        octets[65:91].sum() / size, octets[48:58].sum() / size, octets[SYMBOLS].sum() / size, octets[MARKS].sum() / size,
        octets[33] / size, len(lines) / n, 1 - len(set(lines)) / max(1, len(lines)),
    ]


def _read(text: str | None) -> tuple[np.ndarray, list[float]]:
    """A text's word slots, one for each word, and its structure."""
    octets = (text or "").encode("utf-8", "surrogatepass")
    words = octets.lower().split()
    codes = np.fromiter(map(crc32, words), np.int64, len(words))
    return (codes % WORD_SLOTS).astype(np.int32), structure(octets, codes)


@dataclass
class FactorisationMachine:
    """Weights ``linear`` and factors ``hidden`` of word slots and statistic bins.

    A document's words share the value 1, and each of its statistic bins has the
    value 1.  All pairs of features interact through their factors; the sum over
    pairs is half the squared sum less the sum of squares.
    """

    edges: np.ndarray
    bias: float
    linear: np.ndarray
    hidden: np.ndarray

    def bins(self, statistics: np.ndarray) -> np.ndarray:
        """The slots of a text's statistics."""
        found = (statistics[:, :, None] > self.edges[None]).sum(axis=2)
        return WORD_SLOTS + np.arange(STATISTICS) * BINS + found

    def score(self, words: np.ndarray, statistics: list[float]) -> float:
        """The probability of good quality, in time linear in the words."""
        stats = self.bins(np.array([statistics]))[0]
        linear, total, squares = self.linear[stats].sum(), self.hidden[stats].sum(axis=0), (self.hidden[stats] ** 2).sum(axis=0)
        for start in range(0, len(words), BLOCK):
            block = words[start:start + BLOCK]
            own = self.hidden[block]
            linear += self.linear[block].sum() / len(words)
            total = total + own.sum(axis=0) / len(words)
            squares = squares + np.einsum("ij,ij->j", own, own) / len(words) ** 2
        return float(1 / (1 + np.exp(-np.clip(self.bias + linear + 0.5 * (total ** 2 - squares).sum(), -30, 30))))


def fit(rows: list[tuple[np.ndarray, list[float], int]], seed: int = 5) -> FactorisationMachine:
    """A machine fitted to (word slots, statistics, label 0 or 1) by adaptive gradient steps on the log loss."""
    rng = np.random.default_rng(seed)
    statistics = np.array([row[1] for row in rows]).reshape(-1, STATISTICS)
    edges = np.quantile(statistics, np.linspace(0, 1, BINS + 1)[1:-1], axis=0).T if len(rows) else np.zeros((STATISTICS, BINS - 1))
    size = WORD_SLOTS + STATISTICS * BINS
    labels = np.array([row[2] for row in rows], np.float64)
    share = (labels.sum() + 1) / (len(rows) + 2)
    model = FactorisationMachine(edges, float(np.log(share / (1 - share))), np.zeros(size), rng.normal(0, 0.02, (size, RANK)))
    if not len(rows):
        return model
    slots = model.bins(statistics)
    seen_linear, seen_hidden = np.full(size, 1e-6), np.full((size, RANK), 1e-6)
    for epoch in range(EPOCHS):
        order = rng.permutation(len(rows))
        for start in range(0, len(rows), BATCH):
            chosen = order[start:start + BATCH]
            parts = [np.concatenate([rows[i][0], slots[i]]) for i in chosen]
            sizes = np.array([len(part) for part in parts])
            values = np.concatenate([np.concatenate([np.full(len(rows[i][0]), 1 / max(1, len(rows[i][0]))), np.ones(STATISTICS)]) for i in chosen])
            index, of = np.concatenate(parts), np.repeat(np.arange(len(chosen)), sizes)
            begins = np.cumsum(sizes) - sizes
            own = model.hidden[index] * values[:, None]
            total = np.add.reduceat(own, begins)
            raw = model.bias + np.add.reduceat(model.linear[index] * values, begins) + 0.5 * (
                total ** 2 - np.add.reduceat(own ** 2, begins)).sum(axis=1)
            error = (1 / (1 + np.exp(-np.clip(raw, -30, 30))) - labels[chosen]) / len(chosen)
            by_value = error[of] * values
            touched, place = np.unique(index, return_inverse=True)
            step = np.bincount(place, by_value) + 1e-5 * model.linear[touched]
            seen_linear[touched] += step ** 2
            model.linear[touched] -= 0.1 * step / np.sqrt(seen_linear[touched])
            pull = by_value[:, None] * (total[of] - own)
            steps = np.stack([np.bincount(place, pull[:, k]) for k in range(RANK)], axis=1) + 1e-4 * model.hidden[touched]
            seen_hidden[touched] += steps ** 2
            model.hidden[touched] -= 0.03 * steps / np.sqrt(seen_hidden[touched])
            model.bias -= 0.1 * error.sum()
    return model


def train(documents: DataFrame, labels: DataFrame, most: int = MOST_LABELS, id_col: str = "doc_id", text_col: str = "text",
          label_col: str = "quality") -> FactorisationMachine:
    """Fit on at most ``most`` labelled documents, drawn by a hash of their id.

    Rows without a label, or without a document, are left out.  Without any rows the
    model gives every text the same score.
    """
    drawn = labels.where(F.col(label_col).isNotNull()).select(id_col, F.col(label_col).alias("label")).orderBy(
        F.xxhash64(id_col), id_col).limit(most)

    def features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            read = [_read(text.as_py()) for text in batch.column(0)]
            yield pa.RecordBatch.from_arrays(
                [pa.array([words.tobytes() for words, _ in read], pa.binary()), pa.array([s for _, s in read], pa.list_(pa.float64())),
                 batch.column(1).cast(pa.int32())], ["words", "statistics", "label"])

    rows = documents.select(id_col, text_col).join(F.broadcast(drawn), id_col).select(text_col, "label").mapInArrow(
        features, "words binary, statistics array<double>, label int").collect()
    found = [(np.frombuffer(row["words"], np.int32), list(row["statistics"]), int(row["label"] > 0)) for row in rows]
    return fit(sorted(found, key=lambda row: (row[1], row[0].tobytes())))


def score_column(spark: SparkSession, model: FactorisationMachine, text: Column) -> Column:
    """The score of a whole text; a null is scored as an empty one."""
    shared = spark.sparkContext.broadcast(model)

    @F.arrow_udf("double")
    def scored(texts: pa.Array) -> pa.Array:
        return pa.array([shared.value.score(*_read(one.as_py())) for one in texts], pa.float64())

    return scored(text)


def held_out(id_col: str) -> Column:
    """Whether a document is kept from training: one in five, by a checksum of its id."""
    return F.coalesce(F.crc32(F.col(id_col).cast("string")) % 5 == 0, F.lit(False))


def scored_documents(spark: SparkSession, data_dir: str, threshold: float = 0.3) -> DataFrame:
    """The quality score of every document and the verdict at ``threshold``."""
    documents, labels = table(spark, data_dir, "documents"), table(spark, data_dir, "labels")
    model = train(documents, labels.where(~held_out("doc_id")))
    found = documents.select("doc_id", score_column(spark, model, F.col("text")).alias("score"))
    return found.select(
        "doc_id", held_out("doc_id").alias("held_out"), "score", (F.col("score") >= threshold).cast("int").alias("predicted"))
