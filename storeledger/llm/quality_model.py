"""A quality classifier for documents: a linear model on naive Bayes features.

Features say which byte n-grams a text has and how much its words and n-grams
repeat, each scaled by how much commoner it is among good texts than among bad
ones (the log-count ratio). A linear hinge-loss model on them is fitted by dual
coordinate descent, and its margins are mapped to probabilities.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from storeledger.llm.hashing import word_hashes
from storeledger.llm.tables import read_table

#: Most labelled documents per class that a model is fitted on.
ROWS_PER_CLASS = 2000
LIKELY_GOOD = 0.3
_GRAMS = (2, 3, 4)
_BITS = 18
# The last features say how varied a text is: share of distinct words and of
# words unlike the one before, in tenths, for all texts (length 0) and for texts
# of about the same length.
_LENGTHS, _TENTHS = 24, 11
_VARIETY = (1 << _BITS) + np.arange(2 * _LENGTHS * _TENTHS).reshape(2, _LENGTHS, _TENTHS)
_FEATURES = int(_VARIETY.max()) + 1


def _variety(text: str) -> list[int]:
    words = word_hashes(text)
    if not len(words):
        return [int(_VARIETY[0, 0, 0])]
    length = min(len(words).bit_length(), _LENGTHS - 1)
    distinct = 10 * len(np.unique(words)) // len(words)
    changing = 10 * (1 + np.count_nonzero(words[1:] != words[:-1])) // len(words)
    return [int(_VARIETY[k, n, share]) for k, share in enumerate((distinct, changing)) for n in (0, length)]


def text_features(text: str) -> np.ndarray:
    """The distinct feature numbers of a text, ascending."""
    data = np.frombuffer(text.encode("utf-8", "surrogatepass"), np.uint8).astype(np.uint32)
    seen = np.zeros(1 << _BITS, dtype=bool)
    for n in _GRAMS:
        if len(data) >= n:
            grams = np.full(len(data) - n + 1, n, np.uint32)
            for i in range(n):
                grams = grams * np.uint32(0x01000193) ^ data[i : i + len(grams)]
            seen[(grams * np.uint32(0x9E3779B1)) >> np.uint32(32 - _BITS)] = True
    return np.append(np.flatnonzero(seen), _variety(text))


def _scales(features: np.ndarray) -> np.ndarray:
    """Weights that give the n-grams together, and each variety feature alone,
    the length 1, so that long texts do not count for more."""
    grams = np.count_nonzero(features < 1 << _BITS)
    return np.where(features < 1 << _BITS, max(1, grams) ** -0.5, 1.0)


@dataclass(frozen=True)
class QualityModel:
    """``weights`` per feature; a score is a logistic function of the margin."""

    weights: np.ndarray
    bias: float
    slope: float
    offset: float

    def margin(self, text: str) -> float:
        features = text_features(text)
        return float(self.weights[features] @ _scales(features) + self.bias)

    def score(self, text: str) -> float:
        return float(1 / (1 + np.exp(-np.clip(self.slope * self.margin(text) + self.offset, -30, 30))))


def fit(texts: list[str], labels: list[int], cost: float = 1.0, passes: int = 20, seed: int = 7) -> QualityModel:
    """Fit the model to texts with labels 0 and 1. With one class only, every
    score is that class's share, smoothed."""
    y = np.where(np.array(labels, dtype=int) > 0, 1.0, -1.0)
    good, bad = int((y > 0).sum()), int((y < 0).sum())
    if not good or not bad:
        share = (good + 1) / (good + bad + 2)
        return QualityModel(np.zeros(_FEATURES, np.float32), 0.0, 0.0, float(np.log(share / (1 - share))))
    rows = [text_features(t) for t in texts]
    counts = {1.0: np.ones(_FEATURES), -1.0: np.ones(_FEATURES)}
    for features, label in zip(rows, y, strict=True):
        counts[label][features] += 1
    ratio = np.log(counts[1.0] / counts[1.0].sum()) - np.log(counts[-1.0] / counts[-1.0].sum())

    # min ½|w|² + Σ C·max(0, 1 - y·wx), solved in one dual variable at a time;
    # both classes weigh the same in all.
    limit = {1.0: cost * len(y) / (2 * good), -1.0: cost * len(y) / (2 * bad)}
    values = [ratio[features] * _scales(features) for features in rows]
    norms = np.array([v @ v + 1 for v in values])
    weights, bias, dual = np.zeros(_FEATURES), 0.0, np.zeros(len(y))
    order = np.random.default_rng(seed)
    for _ in range(passes):
        for i in order.permutation(len(y)):
            gradient = y[i] * (weights[rows[i]] @ values[i] + bias) - 1
            moved = min(max(dual[i] - gradient / norms[i], 0.0), limit[y[i]]) - dual[i]
            if moved:
                dual[i] += moved
                weights[rows[i]] += moved * y[i] * values[i]
                bias += moved * y[i]
    margins = np.array([weights[r] @ v + bias for r, v in zip(rows, values, strict=True)])
    slope, offset = _logistic(margins, y)
    return QualityModel((weights * ratio).astype(np.float32), float(bias), slope, offset)


def _logistic(margins: np.ndarray, y: np.ndarray, steps: int = 50) -> tuple[float, float]:
    """Slope and offset that map margins to probabilities, by Newton's method;
    targets are kept off 0 and 1 so that separable classes have a solution."""
    good, bad = (y > 0).sum(), (y < 0).sum()
    target = np.where(y > 0, (good + 1) / (good + 2), 1 / (bad + 2))
    x, at = np.column_stack([margins, np.ones(len(y))]), np.zeros(2)
    for _ in range(steps):
        p = 1 / (1 + np.exp(-np.clip(x @ at, -30, 30)))
        hessian = (x * (p * (1 - p))[:, None]).T @ x + 1e-6 * np.eye(2)
        step = np.linalg.solve(hessian, x.T @ (target - p))
        at += np.clip(step, -2, 2)
        if np.abs(step).max() < 1e-6:
            break
    return float(at[0]), float(at[1])


def fit_quality_model(docs: DataFrame, labels: DataFrame, rows_per_class: int = ROWS_PER_CLASS) -> QualityModel:
    """Fit on ``docs`` (doc_id, text) by ``labels`` (doc_id, quality).

    At most ``rows_per_class`` documents of each class are used, chosen by a
    hash of their id, so the model is the same in every run; they are fitted in
    one task. Null labels are left out."""
    known = labels.where(F.col("quality").isin(0, 1) & F.col("doc_id").isNotNull()).select("doc_id", "quality")
    by_hash = [F.xxhash64("doc_id"), F.col("doc_id")]
    chosen = known.where("quality = 1").orderBy(*by_hash).limit(rows_per_class)
    chosen = chosen.union(known.where("quality = 0").orderBy(*by_hash).limit(rows_per_class))

    def fitted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = sorted(row for b in batches for row in zip(*(c.to_pylist() for c in b.columns), strict=True))
        model = fit([text for _, text, _ in rows], [label for _, _, label in rows])
        numbers = [[model.bias], [model.slope], [model.offset]]
        yield pa.RecordBatch.from_arrays(
            [pa.array([model.weights.tobytes()], pa.binary()), *(pa.array(n, pa.float64()) for n in numbers)],
            ["weights", "bias", "slope", "offset"],
        )

    # At most 2 * rows_per_class ids: small enough to send to every task.
    found = (
        docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
        .join(F.broadcast(chosen), "doc_id")
        .select("doc_id", "text", "quality")
        .repartition(1)
        .mapInArrow(fitted, "weights binary, bias double, slope double, offset double")
        .first()
    )
    if found is None:
        return fit([], [])
    return QualityModel(np.frombuffer(found[0], np.float32), *found[1:])


def score_documents(
    docs: DataFrame, model: QualityModel, id_col: str = "doc_id", text_col: str = "text", threshold: float = LIKELY_GOOD
) -> DataFrame:
    """``doc_id, score, predicted`` for every row of ``docs``: the probability
    that the text is good, and 1 where it reaches ``threshold``. A null text is
    an empty one. Other columns of ``docs`` are ignored."""

    def scored(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            scores = [model.score(t or "") for t in batch.column(1).to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(scores, pa.float64())], ["doc_id", "score"])

    return (
        docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text"))
        .mapInArrow(scored, "doc_id long, score double")
        .withColumn("predicted", (F.col("score") >= threshold).cast("int"))
    )


def held_out(doc_id: str = "doc_id", folds: int = 5) -> Column:
    """True for the fifth of all documents whose labels no model learns from."""
    return F.crc32(F.col(doc_id).cast("string").cast("binary")) % folds == 0


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """A quality score for every document, by a model of the labelled ones that
    are not held out."""
    docs = read_table(spark, folder, "documents")
    model = fit_quality_model(docs, read_table(spark, folder, "labels").where(~held_out()))
    return score_documents(docs, model).select("doc_id", held_out().alias("held_out"), "score", "predicted")
