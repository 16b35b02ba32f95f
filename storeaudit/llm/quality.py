"""Document quality scores learnt from preferences between pairs of documents.

A Bradley-Terry model says how likely one document is preferred to another: the
logistic function of the difference of their scores.  A score is a weighted sum of
measures of the text alone.  Weights are fitted on pairs of a good and a poor
labelled document; the cut between good and poor is a quantile of the scores.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from storeaudit.llm.staging import table

SAMPLE_ROWS = 40_000  # labelled documents the model is fitted on, at most
PAIRS = 200_000       # preference pairs drawn among them


def _byte_classes() -> np.ndarray:
    """One row per class of bytes, 1 where a byte belongs to it."""
    members = [range(65, 91), range(97, 123), range(48, 58), b" ", b"\n", b".,;:?'\"()-", b"\t\r", range(128, 256)]
    classes = np.zeros((len(members) + 1, 256))
    for row, of in zip(classes, members):
        row[list(of)] = 1
    classes[-1] = 1 - classes[:-1].sum(axis=0)  # other signs
    return classes


BYTE_CLASSES = _byte_classes()


def measures(text: str | None) -> np.ndarray:
    """Measures of a whole text: character classes, words, repetition and length."""
    raw = (text or "").encode(errors="replace")
    counts = np.bincount(np.frombuffer(raw, np.uint8), minlength=256)
    size = max(1, len(raw))
    share = counts[counts > 0] / size
    words, lines = raw.lower().split(), raw.split(b"\n")
    distinct = set(words)
    upper, signs = BYTE_CLASSES[0] @ counts, BYTE_CLASSES[-1] @ counts
    return np.array([
        *(BYTE_CLASSES @ counts / size),
        -(share * np.log(share)).sum(),
        np.log1p(len(words)),
        len(raw) / max(1, len(words)) / 10,
        len(distinct) / max(1, len(words)),
        len(set(lines)) / len(lines),
        len(distinct) / (1 + len(words)) ** 0.8,
        float(2 * signs > len(words)),
        float(upper > size / 4),
    ])


@dataclass(frozen=True)
class QualityModel:
    """Fitted weights; ``cut`` is the score between poor and good documents."""

    mean: np.ndarray
    spread: np.ndarray
    weights: np.ndarray
    cut: float

    def scores(self, rows: np.ndarray) -> np.ndarray:
        """Likelihood, 0 to 1, that each document beats one right at the cut."""
        z = ((rows - self.mean) / self.spread).clip(-8, 8) @ self.weights - self.cut
        return 1 / (1 + np.exp(-z.clip(-500, 500)))


def fit(rows: np.ndarray, good: np.ndarray, pairs: int = PAIRS, penalty: float = 1e-3) -> QualityModel:
    """Fit preferences of good over poor rows by Newton steps on the logistic loss of feature differences."""
    mean, spread = rows.mean(axis=0), rows.std(axis=0) + 1e-6
    z = ((rows - mean) / spread).clip(-8, 8)
    draw = np.random.default_rng(7)
    better, worse = np.flatnonzero(good), np.flatnonzero(~good)
    apart = z[draw.choice(better, pairs)] - z[draw.choice(worse, pairs)]
    weights = np.zeros(rows.shape[1])
    for _ in range(25):
        chance = 1 / (1 + np.exp(-(apart @ weights).clip(-500, 500)))
        slope = apart.T @ (1 - chance) / pairs - penalty * weights
        bend = (apart * (chance * (1 - chance))[:, None]).T @ apart / pairs + penalty * np.eye(len(weights))
        weights += np.linalg.solve(bend, slope)
    return QualityModel(mean, spread, weights, float(np.quantile(z @ weights, 1 - good.mean())))


def held_out(doc_id: str = "doc_id") -> Column:
    """True for the third of the documents whose labels are never learnt from."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string").cast("binary")) % 3 == 1, F.lit(False))


def learn(docs: DataFrame, labels: DataFrame, sample_rows: int = SAMPLE_ROWS) -> QualityModel | None:
    """Fit on at most ``sample_rows`` labelled documents that are not held out.

    None when the labels do not show both kinds.  Null labels and ids are left out.
    """
    sample = (labels.select(F.col("doc_id").alias("_id"), (F.col("quality") == 1).alias("_good"))
              .filter(F.col("quality").isNotNull() & F.col("_id").isNotNull() & ~held_out("_id"))
              .orderBy(F.xxhash64("_id"), "_id").limit(sample_rows))

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield pd.DataFrame({"good": batch["_good"], "row": [measures(t) for t in batch["text"]]})

    rows = (docs.select("doc_id", "text").join(F.broadcast(sample), F.col("doc_id") == F.col("_id"))
            .select("_good", "text").mapInPandas(run, "good boolean, row array<double>").toPandas())
    good = rows["good"].to_numpy(bool)
    if good.all() or not good.any():
        return None
    return fit(np.stack(rows["row"]), good)


def quality_score(model: QualityModel | None, text: str = "text") -> Column:
    """Score of a text column, 0 to 1; every text gets 1 when there was nothing to learn from."""

    @F.pandas_udf("double")
    def score(texts: pd.Series) -> pd.Series:
        if model is None or not len(texts):
            return pd.Series(np.ones(len(texts)))
        return pd.Series(model.scores(np.stack([measures(t) for t in texts])))

    return score(text)


def document_quality(spark: SparkSession, root: str) -> DataFrame:
    """Every document of the ``documents`` table scored by a model of ``labels.quality``.

    predicted is 1 from a score of 0.5 on.  Null and empty texts are scored like others.
    """
    docs = table(spark, root, "documents")
    score = quality_score(learn(docs, table(spark, root, "labels")))
    return docs.select("doc_id", held_out().alias("held_out"), score.alias("score")).withColumn(
        "predicted", (F.col("score") >= 0.5).cast("int"))
