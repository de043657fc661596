"""Toxicity of documents from character n-grams.

Which n-grams a text holds says how toxic it is. Each n-gram is weighed by how much more
often toxic documents hold it than others (the naive Bayes log-count ratio), and a
logistic model fitted on these weighted features balances them. N-grams whose ratio may
well be chance are left out, so that long texts gather no noise.

The model is fitted on a bounded sample of labelled documents; every document is scored
over its whole text. Case does not matter. NULL and empty texts hold no n-gram and get
the base rate that the model has learned. Without labelled documents of both kinds each
score is the share of toxic ones among them, or 0 without any. Repeated rows are scored
alike.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.linalg import Vectors, VectorUDT
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from matchlens.llm.labelled import MAX_FIT_ROWS, labelled_sample
from matchlens.workspace import materialize

LENGTHS = (3, 4, 5)
#: N-grams are told apart by so many bits of their hash.
HASH_BITS = 22
#: Standard errors that a ratio must differ from 0, and the most n-grams kept, the clearest first.
MIN_ERRORS = 4.0
MAX_FEATURES = 50_000
TOXIC_FROM = 0.7
PENALTY = 1e-4


def ngrams(text: str | None) -> np.ndarray:
    """The distinct n-grams of a text as hashes."""
    x = np.frombuffer(f" {text or ''} ".lower().encode("utf-32-le", "surrogatepass"), np.uint32).astype(np.uint64)
    found, h = [], x
    for n in range(2, max(LENGTHS) + 1):
        # The hash of n characters from that of the first n - 1.
        h = h[:-1] * np.uint64(0x9E3779B97F4A7C15) + x[n - 1 :] if len(x) >= n else h[:0]
        if n in LENGTHS:
            found.append((h ^ (h >> np.uint64(29))) * np.uint64(0xBF58476D1CE4E5B9) >> np.uint64(64 - HASH_BITS))
    return np.concatenate(found).astype(np.int64)


class Model(NamedTuple):
    """Weights of n-grams, by hash, ascending."""

    hashes: np.ndarray
    weights: np.ndarray
    intercept: float


def _counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """How many documents of each label hold each n-gram."""
    holding = np.zeros((2, 1 << HASH_BITS), np.int64)
    for batch in batches:
        for text, label in zip(batch.column(0), batch.column(1).to_pylist()):
            holding[label, np.unique(ngrams(text.as_py()))] += 1
    used = np.flatnonzero(holding.any(axis=0))
    yield pa.RecordBatch.from_arrays([pa.array(used), *map(pa.array, holding[:, used])], names=["hash", "clean", "toxic"])


def log_count_ratios(sample: DataFrame, n_clean: int, n_toxic: int) -> DataFrame:
    """``(hash, ratio)`` of the n-grams of ``sample(text, label)`` that clearly speak for one label."""
    counts = sample.select("text", "label").mapInArrow(_counted, "hash long, clean long, toxic long").groupBy("hash").agg(F.sum("clean").alias("clean"), F.sum("toxic").alias("toxic"))
    ratio = F.log((F.col("toxic") + 1) / (n_toxic + 2)) - F.log((F.col("clean") + 1) / (n_clean + 2))
    errors = F.abs("ratio") / F.sqrt(1 / (F.col("toxic") + 1) + 1 / (F.col("clean") + 1))
    return counts.withColumn("ratio", ratio).withColumn("errors", errors).where(F.col("errors") >= MIN_ERRORS).orderBy(F.desc("errors"), "hash").limit(MAX_FEATURES).select("hash", "ratio")


def fit(docs: DataFrame, labels: DataFrame, max_rows: int = MAX_FIT_ROWS) -> Model:
    """Fit the model on at most ``max_rows`` documents labelled ``toxic`` 0 or 1."""
    sample = materialize(labelled_sample(docs, labels, "toxic", max_rows), "labelled-texts")
    n, n_toxic = sample.agg(F.count("*"), F.coalesce(F.sum("label"), F.lit(0))).first()
    if not 0 < n_toxic < n:
        return Model(np.zeros(0, np.int64), np.zeros(0), np.inf if n_toxic else -np.inf)
    ratios = log_count_ratios(sample, n - n_toxic, n_toxic).toPandas().sort_values("hash")
    hashes, ratio = ratios["hash"].to_numpy(), ratios["ratio"].to_numpy()

    def held(texts: pa.Array) -> pa.Array:
        return pa.array([np.flatnonzero(np.isin(hashes, ngrams(x.as_py()))) for x in texts], pa.list_(pa.int64()))

    # One feature more than there are n-grams, always 0, so that a model without any can be fitted too.
    vector = F.udf(lambda held: Vectors.sparse(len(hashes) + 1, held, ratio[held]), VectorUDT())
    rows = materialize(sample.select(F.col("label").cast("double").alias("label"), F.arrow_udf(held, "array<long>")("text").alias("held")), "ngram-features")
    model = LogisticRegression(regParam=PENALTY, standardization=False).fit(rows.select("label", vector("held").alias("features")))
    return Model(hashes, model.coefficients.toArray()[:-1] * ratio, float(model.intercept))


def toxicity(text: Column, model: Model) -> Column:
    """The probability, from 0 to 1, that a text is toxic."""
    def scores(texts: pa.Array) -> pa.Array:
        weights = np.zeros(1 << HASH_BITS, np.float32)
        weights[model.hashes] = model.weights
        out = np.full(len(texts), model.intercept)
        for i, text in enumerate(texts):
            found = ngrams(text.as_py())
            out[i] += weights[np.unique(found[weights[found] != 0])].sum(dtype=np.float64)
        return pa.array(0.5 * (1 + np.tanh(out / 2)))

    return F.arrow_udf(scores, "double")(text)


def scored_documents(docs: DataFrame, model: Model, toxic_from: float = TOXIC_FROM) -> DataFrame:
    """``(doc_id, score, predicted)`` for every row of ``docs``."""
    return docs.select("doc_id", toxicity(F.col("text"), model).alias("score")).withColumn("predicted", (F.col("score") >= toxic_from).cast("int"))
