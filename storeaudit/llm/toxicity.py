"""Toxicity of documents by a linear classifier over character runs.

Every run of three to five bytes is a feature that a text has or has not, so insults are
found inside longer or misspelt words and in any language.  A feature's value is its
naive Bayes log-count ratio: how much more often toxic texts hold it than others.  A
logistic regression on these values, fitted on labelled texts, gives the score.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from storeaudit.llm.quality import held_out
from storeaudit.llm.staging import table, written

SAMPLE_ROWS = 20_000   # labelled documents the model is fitted on, at most
RUNS = (3, 4, 5)       # bytes in a run
BUCKETS = 1 << 20      # runs are known by a hash of this many values
FEATURES = 512         # runs in the model: those whose ratio is surest to differ from none


def runs(text: str | None) -> np.ndarray:
    """Buckets of all runs of a text in lower case, with one blank at its ends and between words."""
    raw = np.frombuffer(b" %b " % b" ".join((text or "").lower().encode(errors="replace").split()), np.uint8).astype(np.uint32)
    found, code = [], raw
    for n in range(2, RUNS[-1] + 1):
        code = code[:-1] * np.uint32(0x01000193) + raw[n - 1:]
        if n in RUNS:
            found.append(((code ^ (code >> np.uint32(15))) * np.uint32(0x85EBCA6B)) >> np.uint32(12))
        if not len(code):
            break
    return np.concatenate(found) if found else raw[:0]


@dataclass(frozen=True)
class ToxicityModel:
    """The place of every bucket among the features (-1: none), their weights, and the score of a text without any."""

    places: np.ndarray
    weights: np.ndarray
    bias: float

    def held(self, text: str | None) -> np.ndarray:
        """Features that a text has."""
        found = self.places[runs(text)]
        return np.unique(found[found >= 0])

    def score(self, text: str | None) -> float:
        return float(1 / (1 + np.exp(-np.clip(self.bias + self.weights[self.held(text)].sum(), -500, 500))))


def log_count_ratios(sample: DataFrame, toxic: int, others: int) -> DataFrame:
    """(bucket, ratio) of the FEATURES runs whose ratio is largest against its own error."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros((2, BUCKETS), np.int64)
        for batch in batches:
            for label, text in zip(batch["toxic"].to_pylist(), batch["text"]):
                counts[int(label), np.unique(runs(text.as_py()))] += 1
        at = np.flatnonzero(counts.any(axis=0))
        yield pa.record_batch([at, counts[1, at], counts[0, at]], ["bucket", "p", "q"])

    p, q = F.col("p") + 1, F.col("q") + 1
    return (sample.select("toxic", "text").mapInArrow(count, "bucket bigint, p bigint, q bigint")
            .groupBy("bucket").agg(F.sum("p").alias("p"), F.sum("q").alias("q"))
            .withColumn("ratio", F.log(p / (toxic + 2)) - F.log(q / (others + 2)))
            .orderBy(F.desc(F.abs("ratio") / F.sqrt(1 / p + 1 / q)), "bucket").limit(FEATURES).select("bucket", "ratio"))


def fit(rows: np.ndarray, toxic: np.ndarray, penalty: float = 1e-4) -> np.ndarray:
    """Weights of a logistic regression by Newton steps; the last one is the constant and has no penalty."""
    rows = np.column_stack([rows, np.ones(len(rows), np.float32)])
    weights = np.zeros(rows.shape[1])
    costs = np.append(np.full(len(weights) - 1, penalty), 1e-9)
    for _ in range(15):
        chance = 1 / (1 + np.exp(-(rows @ weights).clip(-30, 30)))
        slope = rows.T @ (toxic - chance) / len(rows) - costs * weights
        bend = (rows * (chance * (1 - chance))[:, None].astype(np.float32)).T @ rows / len(rows) + np.diag(costs + 1e-9)
        weights += np.linalg.solve(bend, slope)
    return weights


def learn(docs: DataFrame, labels: DataFrame, sample_rows: int = SAMPLE_ROWS) -> ToxicityModel | None:
    """Fit on at most ``sample_rows`` labelled documents that are not held out.

    None when the labels do not show both kinds.  Null labels and ids are left out.
    """
    sample = (labels.select(F.col("doc_id").alias("_id"), (F.col("toxic") == 1).alias("_toxic"))
              .filter(F.col("toxic").isNotNull() & F.col("_id").isNotNull() & ~held_out("_id"))
              .orderBy(F.xxhash64("_id"), "_id").limit(sample_rows))
    sample = written(docs.select("doc_id", "text").join(F.broadcast(sample), F.col("doc_id") == F.col("_id"))
                     .select(F.col("_toxic").alias("toxic"), "text"), "labelled-texts")
    toxic, others = sample.agg(F.count_if("toxic"), F.count_if(~F.col("toxic"))).first()
    if not toxic or not others:
        return None
    features = log_count_ratios(sample, toxic, others).toPandas()
    places = np.full(BUCKETS, -1, np.int16)
    places[features["bucket"]] = np.arange(len(features))
    ratios = features["ratio"].to_numpy()
    model = ToxicityModel(places, ratios, 0.0)

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            bits = np.zeros((len(batch), len(ratios)), bool)
            for row, text in zip(bits, batch["text"]):
                row[model.held(text)] = True
            yield pd.DataFrame({"toxic": batch["toxic"], "bits": [row.tobytes() for row in np.packbits(bits, axis=1)]})

    rows = sample.mapInPandas(run, "toxic boolean, bits binary").toPandas()
    bits = np.frombuffer(b"".join(rows["bits"]), np.uint8).reshape(len(rows), -1)
    values = np.unpackbits(bits, axis=1, count=len(ratios)) * ratios.astype(np.float32)
    weights = fit(values, rows["toxic"].to_numpy(float))
    return ToxicityModel(places, weights[:-1] * ratios, float(weights[-1]))


def toxicity_score(model: ToxicityModel | None, text: str = "text") -> Column:
    """Score of a text column, 0 to 1; every text gets 0 when there was nothing to learn from."""

    @F.pandas_udf("double")
    def score(texts: pd.Series) -> pd.Series:
        return pd.Series([model.score(t) if model else 0.0 for t in texts], dtype=float)

    return score(text)


def document_toxicity(spark: SparkSession, root: str) -> DataFrame:
    """Every document of the ``documents`` table scored by a model of ``labels.toxic``.

    predicted is 1 from a score of 0.7 on, to leave doubtful texts alone.  Null and empty
    texts are scored like others.
    """
    docs = table(spark, root, "documents")
    score = toxicity_score(learn(docs, table(spark, root, "labels")))
    return docs.select("doc_id", held_out().alias("held_out"), score.alias("score")).withColumn(
        "predicted", (F.col("score") >= 0.7).cast("int"))
