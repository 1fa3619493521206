"""Quality scores of documents, learned from pairs by a Bradley-Terry model.

The model gives each document a strength, linear in its features, such that the better document of
a pair wins with the logistic probability of the difference.  So it learns from differences of
features of labelled pairs, all that there are.  The strength below which the labelled share of poor documents
lies, a quantile, becomes the threshold: there the score is 0.3.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panora.llm.packing import with_columns
from panora.sources.storage import run_folder, write_table

THRESHOLD = 0.3
#: Strengths are summed up in steps of this size, up to the widest; quantiles are exact to one in so many documents.
STEP, WIDEST, ACCURACY = 1 / 8, 32, 100_000
_SIGNS = bytes(b for b in range(33, 127) if not chr(b).isalnum())
_UPPER, _DIGITS = bytes(range(65, 91)), bytes(range(48, 58))


def features(text: str | None) -> list[float]:
    """What a text looks like: length, repetition, signs, capitals; all 0 for one without words."""
    data = (text or "").encode("utf-8", "replace")
    words = data.split()
    if not words:
        return [0.0] * 12
    n, size, counts = len(words), len(data), Counter(words)
    lines = [x for x in data.split(b"\n") if x.strip()]
    share = lambda chars: 1 - len(data.translate(None, chars)) / size
    top = counts.most_common(1)[0][1] / n
    repeats = sum(a == b for a, b in zip(words, words[1:])) / n
    signs = share(_SIGNS)
    return [
        math.log1p(n), size / n / 10, len(counts) / n, math.log1p(len(counts)) / math.log1p(n), top, repeats, signs, math.sqrt(signs),
        share(_UPPER), share(_DIGITS), 1 - len(set(lines)) / len(lines), math.log1p(size / len(lines)),
    ]


@dataclass
class QualityModel:
    """Weights of the scaled features, and the strength that the score 0.3 stands for."""

    middle: np.ndarray
    spread: np.ndarray
    weights: np.ndarray
    threshold: float = 0.0

    def scaled(self, rows: np.ndarray) -> np.ndarray:
        scaled = np.clip((rows - self.middle) / self.spread, -5, 5)
        return np.hstack([scaled, scaled**2])

    def strengths(self, rows: np.ndarray) -> np.ndarray:
        return self.scaled(rows) @ self.weights

    def scores(self, rows: np.ndarray) -> np.ndarray:
        odds = self.strengths(rows) - self.threshold + math.log(THRESHOLD / (1 - THRESHOLD))
        return 1 / (1 + np.exp(-np.clip(odds, -30, 30)))


def _sums_by_strength(rows: DataFrame, model: QualityModel) -> tuple[np.ndarray, np.ndarray]:
    """The good and the poor documents in groups of nearly equal strength.

    A group is the sum of its documents' (1, features) times itself: their number, the sums of
    their features, and those of all products of two features.
    """

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: dict[int, np.ndarray] = {}
        for batch in batches:
            scaled = model.scaled(batch.column(1).flatten().to_numpy().reshape(-1, 12))
            near = np.rint(np.clip(scaled @ model.weights, -WIDEST, WIDEST) / STEP).astype(np.int64)
            group = 2 * near + (batch.column(0).to_numpy() == 1)
            scaled = np.hstack([np.ones((len(scaled), 1)), scaled])
            for number in np.unique(group).tolist():
                own = scaled[group == number]
                sums[number] = sums.get(number, 0) + own.T @ own
        yield pa.record_batch([pa.array(list(sums), pa.int64()), pa.array([x.tobytes() for x in sums.values()], pa.binary())], names=["group", "sums"])

    total: dict[int, np.ndarray] = {}
    for row in rows.mapInArrow(add, "group long, sums binary").collect():
        total[row.group] = total.get(row.group, 0) + np.frombuffer(row.sums).reshape(25, 25)
    good, poor = (np.array([total[g] for g in sorted(total) if g % 2 == kind]) for kind in (1, 0))
    return good, poor


def fit(rows: DataFrame) -> QualityModel:
    """Weights that let good documents win their pairs, by Newton's method on the logistic loss.

    ``rows`` has ``quality`` and ``features`` of all labelled documents.  Every good one meets every
    poor one.  As a pair's loss depends on the two strengths alone, documents of nearly equal strength
    are summed up first, and then group meets group: the work grows with the documents, not the pairs.
    Without documents of both kinds nothing can be compared: all strengths are then equal.
    """
    each = [F.col("features")[i] for i in range(12)]
    known = rows.agg(
        F.count("*"), F.count_if(F.col("quality") == 1),
        F.array(*[F.percentile_approx(x, 0.5, ACCURACY) for x in each]), F.array(*[F.stddev_pop(x) for x in each]),
    ).first()
    n, n_good = known[:2]
    if n_good in (0, n):
        return QualityModel(np.zeros(12), np.ones(12), np.zeros(24))
    model = QualityModel(np.array(known[2]), np.array(known[3]) + 1e-9, np.zeros(24))
    for _ in range(25):
        good, poor = _sums_by_strength(rows, model)
        n_won, n_lost, won, lost = good[:, 0, 0], poor[:, 0, 0], good[:, 0, 1:], poor[:, 0, 1:]
        winner, loser = won @ model.weights / n_won, lost @ model.weights / n_lost
        wins = 1 / (1 + np.exp(-np.clip(winner[:, None] - loser, -30, 30)))
        curve = wins * (1 - wins)
        # how features change with strength inside a group
        won_drift, lost_drift = (x[:, 1:, 1:] @ model.weights - m[:, None] * x[:, 0, 1:] for x, m in ((good, winner), (poor, loser)))
        slope = ((1 - wins) @ n_lost) @ won - (curve @ n_lost) @ won_drift - (n_won @ (1 - wins)) @ lost - (n_won @ curve) @ lost_drift
        pairs = n_good * (n - n_good)
        slope = slope / pairs - 1e-3 * model.weights
        across = won.T @ curve @ lost
        within = np.tensordot(curve @ n_lost, good[:, 1:, 1:], 1) + np.tensordot(n_won @ curve, poor[:, 1:, 1:], 1)
        step = np.linalg.solve((within - across - across.T) / pairs + 1e-3 * np.eye(24), slope)
        model.weights = model.weights + step
        if np.abs(step).max() < 1e-4:
            break

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.record_batch([pa.array(model.strengths(batch.column(0).flatten().to_numpy().reshape(-1, 12)))], names=["strength"])

    strengths = rows.select("features").mapInArrow(measure, "strength double")
    poor = n - n_good
    around = strengths.agg(F.percentile_approx("strength", [(poor - 0.5) / n, (poor + 0.5) / n], ACCURACY)).first()[0]
    model.threshold = float(np.dot(around, [poor / n, n_good / n]))
    return model


def learn_quality(docs: DataFrame, labels: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> QualityModel:
    """A model from all labelled documents.

    Features are taken before the labels are looked up, as they are much smaller than texts, and stored,
    as learning reads them many times.
    """
    known = labels.where("quality is not null").select(F.col(id_column).alias("labelled"), F.col("quality").cast("int").alias("quality"))
    texts = docs.select(F.col(id_column).alias("labelled"), text_column)

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            own = pa.array([features(t.as_py()) for t in batch.column(1)], pa.list_(pa.float64()))
            yield pa.record_batch([batch.column(0), own], names=["labelled", "features"])

    kind = texts.schema["labelled"].dataType.simpleString()
    rows = texts.mapInArrow(measure, f"labelled {kind}, features array<double>").join(known, "labelled").select("quality", "features")
    return fit(write_table(rows, f"{run_folder(docs.sparkSession, 'quality')}/labelled"))


def score_quality(docs: DataFrame, model: QualityModel, text_column: str = "text") -> DataFrame:
    """``docs`` with ``score`` (0 to 1, better texts higher) and ``predicted`` (1 from 0.3 on).

    Null and empty texts are scored like any other, as texts without words.  Added columns
    replace columns of the same name.
    """
    schema = with_columns(docs, score="double", predicted="int")

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = model.scores(np.array([features(t.as_py()) for t in batch.column(text_column)]).reshape(-1, 12))
            new = {"score": pa.array(found), "predicted": pa.array((found >= THRESHOLD).astype(np.int32))}
            yield pa.record_batch([new[n] if n in new else batch.column(n) for n in schema.names], names=schema.names)

    return docs.mapInArrow(score, schema)
