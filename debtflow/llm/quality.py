"""Quality classifier: random-indexing word vectors pooled per document, then a small neural network.

Every word bucket has a fixed sparse random index vector. A word's context
vector is the sum of its neighbours' index vectors over all documents, so words
used alike get alike vectors. A document is the mean of its words' context
vectors, their length and how alike neighbouring words are. A two-layer
network turns that into a probability, calibrated by one temperature.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from debtflow.llm.common import crc_fold, labelled_sample
from debtflow.llm.tokens import SPACES, Splitter, byte_classes, raw_text, slices

BUCKETS = 1 << 14
DIMENSIONS = 64
#: Entries of +1 or -1 in an index vector; two may fall on one place.
NONZERO = 8
SAMPLE_PER_LABEL = 3000
DIGITS = b"0123456789"
PUNCTUATION = bytes(c for c in range(33, 127) if not chr(c).isalnum())
HELD_OUT_FOLDS = 5
THRESHOLD = 0.3


class Network(NamedTuple):
    """Standardisation, weights of both layers, and the temperature that divides the logit."""

    mean: np.ndarray
    scale: np.ndarray
    hidden: np.ndarray
    hidden_bias: np.ndarray
    out: np.ndarray
    out_bias: float
    temperature: float


class QualityModel(NamedTuple):
    """Context vectors by word bucket and the network on top."""

    vectors: np.ndarray
    network: Network


def terms() -> Splitter:
    """Runs of letters, of digits and of punctuation, each a term of its own."""
    return Splitter(byte_classes(c0=SPACES, c2=DIGITS, c3=PUNCTUATION))


def index_vectors(seed: int = 7) -> np.ndarray:
    """Random index vector of each bucket: eight entries of +1 or -1, the rest 0."""
    rng = np.random.default_rng(seed)
    vectors = np.zeros((BUCKETS, DIMENSIONS), np.float32)
    places = rng.integers(0, DIMENSIONS, (BUCKETS, NONZERO))
    np.put_along_axis(vectors, places, rng.choice([-1.0, 1.0], (BUCKETS, NONZERO)).astype(np.float32), axis=1)
    return vectors


def _buckets(texts: pa.Array, splitter: Splitter) -> tuple[np.ndarray, np.ndarray]:
    runs = splitter.runs(*raw_text(texts))
    return (runs.hash % np.uint64(BUCKETS)).astype(np.int64), runs.first


def context_vectors(documents: DataFrame, window: int = 2) -> np.ndarray:
    """Unit context vectors of all buckets from every ``text``; zero for unseen buckets.

    Each task sums up its own texts, and Spark adds the sums of all tasks, one row for each bucket.
    """
    splitter = terms()
    columns = [f"d{i}" for i in range(DIMENSIONS)]

    def partial(batches):
        index = index_vectors()
        places = np.argsort(index == 0, axis=1, kind="stable")[:, :NONZERO]
        signs = np.take_along_axis(index, places, axis=1)
        sums = np.zeros(BUCKETS * DIMENSIONS)
        for batch in batches:
            for texts in slices(batch.column(0), 4 << 20):
                ids, first = _buckets(texts, splitter)
                text_of = np.repeat(np.arange(len(texts)), np.diff(first))
                for k in range(1, window + 1):
                    same = text_of[k:] == text_of[:-k]
                    before, after = ids[:-k][same], ids[k:][same]
                    for word, neighbour in ((before, after), (after, before)):
                        for i in range(NONZERO):
                            at = word * DIMENSIONS + places[neighbour, i]
                            sums += np.bincount(at, signs[neighbour, i], BUCKETS * DIMENSIONS)
        sums = sums.reshape(BUCKETS, DIMENSIONS).astype(np.int64)
        seen = np.flatnonzero(sums.any(axis=1))
        yield pa.RecordBatch.from_arrays([pa.array(seen), *map(pa.array, sums[seen].T)], ["bucket", *columns])

    parts = documents.select("text").mapInArrow(partial, ", ".join(f"{c} long" for c in ("bucket", *columns)))
    total = np.zeros((BUCKETS, DIMENSIONS))
    for row in parts.groupBy("bucket").agg(*[F.sum(c).alias(c) for c in columns]).collect():
        total[row.bucket] = row[1:]
    used = np.abs(total).sum(axis=1) > 0
    total[used] /= np.linalg.norm(total[used], axis=1, keepdims=True)
    if used.any():
        total[used] -= total[used].mean(axis=0)
    return total.astype(np.float32)


def pooled(texts: pa.Array, vectors: np.ndarray, splitter: Splitter) -> np.ndarray:
    """Features of each text: mean vector, its norm, likeness of neighbouring words, log length."""
    ids, first = _buckets(texts, splitter)
    n = np.diff(first)
    features = np.zeros((len(texts), DIMENSIONS + 3), np.float32)
    full = np.flatnonzero(n)
    if len(full):
        found = vectors[ids]
        alike = np.zeros(len(ids), np.float32)
        alike[1:] = np.einsum("ij,ij->i", found[1:], found[:-1])
        alike[first[:-1][full]] = 0
        features[full, :DIMENSIONS] = np.add.reduceat(found, first[:-1][full]) / n[full, None]
        features[full, DIMENSIONS + 1] = np.add.reduceat(alike, first[:-1][full]) / n[full]
        features[:, DIMENSIONS] = np.linalg.norm(features[:, :DIMENSIONS], axis=1)
        features[:, DIMENSIONS + 2] = np.log1p(n)
    return features


def logits(network: Network, x: np.ndarray) -> np.ndarray:
    """Network output before temperature and sigmoid."""
    hidden = np.tanh((x - network.mean) / network.scale @ network.hidden + network.hidden_bias)
    return hidden @ network.out + network.out_bias


def probability(network: Network, x: np.ndarray) -> np.ndarray:
    """Calibrated probability of label 1."""
    return 1 / (1 + np.exp(-np.clip(logits(network, x) / network.temperature, -30, 30)))


def fit_network(
    x: np.ndarray, y: np.ndarray, weight: np.ndarray, units: int = 24, steps: int = 1500, seed: int = 11
) -> Network:
    """Train with Adam on weighted log loss; a fifth of the rows only sets the temperature."""
    rng = np.random.default_rng(seed)
    order = rng.permutation(len(x))
    held, fit = order[: len(x) // 5], order[len(x) // 5 :]
    x = x.astype(np.float64)
    mean, scale = x[fit].mean(axis=0), x[fit].std(axis=0) + 1e-3
    z = (x - mean) / scale
    share = np.average(y[fit], weights=weight[fit])
    prior = np.log((share + 1e-3) / (1 - share + 1e-3))
    params = [rng.normal(0, x.shape[1] ** -0.5, (x.shape[1], units)), np.zeros(units), np.zeros(units), np.array(prior)]
    first, second = [np.zeros_like(p) for p in params], [np.zeros_like(p) for p in params]
    for step in range(1, steps + 1):
        rows = rng.choice(fit, min(256, len(fit)), replace=False)
        hidden = np.tanh(z[rows] @ params[0] + params[1])
        p = 1 / (1 + np.exp(-np.clip(hidden @ params[2] + params[3], -30, 30)))
        error = (p - y[rows]) * weight[rows] / weight[rows].sum()
        back = np.outer(error, params[2]) * (1 - hidden**2)
        grads = [z[rows].T @ back + 1e-4 * params[0], back.sum(axis=0), hidden.T @ error + 1e-4 * params[2], error.sum()]
        for i, g in enumerate(grads):
            first[i] = 0.9 * first[i] + 0.1 * g
            second[i] = 0.999 * second[i] + 0.001 * g * g
            params[i] = params[i] - 0.01 * (first[i] / (1 - 0.9**step)) / (np.sqrt(second[i] / (1 - 0.999**step)) + 1e-8)
    network = Network(mean, scale, params[0], params[1], params[2], float(params[3]), 1.0)
    if len(held) == 0:
        return network
    out = logits(network, x[held])

    def loss(t: float) -> float:
        return float(np.average(np.logaddexp(0, np.where(y[held] > 0, -out, out) / t), weights=weight[held]))

    return network._replace(temperature=min(np.geomspace(0.5, 8, 60), key=loss))


def train(documents: DataFrame, labels: DataFrame, label: str = "quality") -> QualityModel:
    """Sum up vectors over all documents, and fit the network on at most ``SAMPLE_PER_LABEL`` labelled ones of each label.

    Without any labelled text the model gives every document the same score.
    """
    sample = labelled_sample(documents, labels, label, SAMPLE_PER_LABEL)
    vectors, splitter = context_vectors(documents), terms()

    def features(batches):
        for batch in batches:
            x = [row.tobytes() for part in slices(batch.column(0)) for row in pooled(part, vectors, splitter)]
            known = [batch.column(i).cast(pa.float64()) for i in (1, 2)]
            yield pa.RecordBatch.from_arrays([pa.array(x, pa.binary()), *known], ["x", "label", "weight"])

    rows = sample.mapInArrow(features, "x binary, label double, weight double").collect()
    if not rows:
        empty = np.zeros((1, DIMENSIONS + 3))
        return QualityModel(vectors, fit_network(empty, np.zeros(1), np.ones(1), steps=0))
    rows.sort(key=lambda r: bytes(r.x))
    x = np.stack([np.frombuffer(r.x, np.float32) for r in rows])
    y, weight = np.array([r.label for r in rows]), np.array([r.weight for r in rows])
    return QualityModel(vectors, fit_network(x, y, weight))


def score(model: QualityModel, text: Column) -> Column:
    """Probability that a text is of good quality; null and empty texts get one, too."""
    splitter = terms()

    def scores(texts: pa.Array) -> pa.Array:
        return pa.array(
            np.concatenate([probability(model.network, pooled(p, model.vectors, splitter)) for p in slices(texts)]),
            pa.float64(),
        )

    scores.__annotations__ = {"texts": pa.Array, "return": pa.Array}
    return F.arrow_udf(scores, "double").asNondeterministic()(text)


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Quality score of every document, learnt from four fifths of the labelled documents."""
    documents = spark.read.parquet(f"{folder}/documents.parquet")
    labels = spark.read.parquet(f"{folder}/labels.parquet")
    held_out = crc_fold("doc_id", HELD_OUT_FOLDS) == 0
    model = train(documents.where(~held_out), labels.where(~held_out))
    return documents.select("doc_id", held_out.alias("held_out"), score(model, F.col("text")).alias("score")).withColumn(
        "predicted", (F.col("score") >= THRESHOLD).cast("int")
    )
