"""Language identification with string kernels.

Two texts are as alike as the character n-grams they share: for each length,
the number of n-grams present in both, divided by the geometric mean of the
numbers present in each; the blended kernel is the mean over the lengths. A
few landmark texts span the kernel's space (Nyström), and one ridge
regression per language on those coordinates tells it from the others.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from debtflow.llm.common import crc_fold, labelled_sample
from debtflow.llm.tokens import raw_text, slices

#: N-gram lengths in UTF-8 bytes, and buckets that n-grams of one length are hashed into.
LENGTHS = (2, 3, 4)
BUCKETS = 4096
LANDMARKS_PER_LANGUAGE = 24
SAMPLE_PER_LANGUAGE = 500
HELD_OUT_FOLDS = 5
UNDETERMINED = "und"


class LanguageModel(NamedTuple):
    """Languages in order, landmark n-grams (scaled), and ridge weights on the landmark kernel."""

    languages: list[str]
    landmarks: np.ndarray
    weights: np.ndarray
    sharpness: float


#: ASCII letters in lower case; digits and signs all count as one space.
FOLD = np.array([ord(chr(c).lower()) if c >= 128 or chr(c).isalpha() else 32 for c in range(128)] + list(range(128, 256)))


def spectrum(texts: pa.Array) -> np.ndarray:
    """Presence of every n-gram bucket in each text, scaled so that a dot product is the kernel."""
    data, offsets = raw_text(texts)
    data = FOLD[data].astype(np.uint32)
    present = np.zeros((len(texts), len(LENGTHS), BUCKETS), np.float32)
    text_of = np.repeat(np.arange(len(texts)), np.diff(offsets))
    code = np.zeros(len(data), np.uint32)
    for n in range(1, min(max(LENGTHS), len(data)) + 1):
        code = code[: len(data) - n + 1] * np.uint32(257) + data[n - 1 :]
        if n in LENGTHS:
            inside = text_of[: len(code)] == text_of[n - 1 :]
            bucket = (code * np.uint32(2654435761)) >> np.uint32(20)
            row = text_of[: len(code)] * len(LENGTHS) + LENGTHS.index(n)
            present.reshape(-1)[(row * BUCKETS + bucket)[inside]] = 1
    present /= np.sqrt(np.maximum(present.sum(axis=2, keepdims=True), 1) * len(LENGTHS))
    return present.reshape(len(texts), -1)


def train(documents: DataFrame) -> LanguageModel:
    """Fit on at most ``SAMPLE_PER_LANGUAGE`` texts of each non-null ``lang``."""
    letters = documents.where(F.col("text").rlike(r"\p{L}"))
    sample = labelled_sample(letters, letters, "lang", SAMPLE_PER_LANGUAGE)

    def spectra(batches):
        for batch in batches:
            packed = [np.packbits(x > 0).tobytes() for part in slices(batch.column(1)) for x in spectrum(part)]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(packed, pa.binary())], ["lang", "present"])

    lower = sample.select(F.col("label").cast("string"), F.lower("text"))
    rows = sorted((r.lang, bytes(r.present)) for r in lower.mapInArrow(spectra, "lang string, present binary").collect())
    if not rows:
        return LanguageModel([], np.zeros((1, len(LENGTHS) * BUCKETS), np.float32), np.zeros((1, 0)), 1.0)
    bits = np.stack([np.unpackbits(np.frombuffer(x, np.uint8)) for _, x in rows]).reshape(len(rows), len(LENGTHS), -1)
    x = (bits / np.sqrt(np.maximum(bits.sum(axis=2, keepdims=True), 1) * len(LENGTHS))).reshape(len(rows), -1)
    return fit([lang for lang, _ in rows], x.astype(np.float32))


def fit(langs: list[str], x: np.ndarray, ridge: float = 1e-2) -> LanguageModel:
    """Nyström landmarks and one-versus-rest kernel ridge regression on scaled spectra ``x``."""
    languages, found = np.unique(langs, return_inverse=True)
    rng = np.random.default_rng(5)
    of_each = [rng.permutation(np.flatnonzero(found == k))[:LANDMARKS_PER_LANGUAGE] for k in range(len(languages))]
    landmarks = x[np.concatenate(of_each)]
    size, vectors = np.linalg.eigh((landmarks @ landmarks.T).astype(np.float64))
    root = vectors / np.sqrt(np.maximum(size, 1e-6)) @ vectors.T
    features = (x @ landmarks.T) @ root
    target = 2.0 * (found[:, None] == np.arange(len(languages))) - 1
    share = 1 / np.bincount(found)[found][:, None]
    gram = features.T @ (features * share) + ridge * np.eye(len(landmarks))
    weights = root @ np.linalg.solve(gram, features.T @ (target * share))
    decision = (x @ landmarks.T) @ weights

    def loss(sharpness: float) -> float:
        return -float(np.mean(np.log(_softmax(decision * sharpness)[np.arange(len(x)), found] + 1e-12)))

    return LanguageModel(languages.tolist(), landmarks, weights, min(np.geomspace(0.5, 16, 30), key=loss))


def _softmax(z: np.ndarray) -> np.ndarray:
    e = np.exp(z - z.max(axis=1, keepdims=True))
    return e / e.sum(axis=1, keepdims=True)


def predict(model: LanguageModel, text: Column) -> Column:
    """Struct of ``lang`` and ``score`` (0 to 1).

    Texts that are null or have no letter are ``und`` with score 0, and so is
    everything when the model knows no language.
    """

    def predictions(texts: pa.Array) -> pa.Array:
        best, sure = [], []
        for part in slices(texts, 1 << 19):
            for k in range(0, len(part), 256):
                p = _softmax((spectrum(part.slice(k, 256)) @ model.landmarks.T) @ model.weights * model.sharpness)
                best.append(p.argmax(axis=1))
                sure.append(p.max(axis=1))
        if not best:
            return pa.array([], pa.struct([("lang", pa.string()), ("score", pa.float64())]))
        langs = pa.array(model.languages, pa.string()).take(pa.array(np.concatenate(best)))
        return pa.StructArray.from_arrays([langs, pa.array(np.concatenate(sure), pa.float64())], ["lang", "score"])

    undetermined = F.struct(F.lit(UNDETERMINED).alias("lang"), F.lit(0.0).alias("score"))
    if not model.languages:
        return undetermined
    predictions.__annotations__ = {"texts": pa.Array, "return": pa.Array}
    found = F.arrow_udf(predictions, "lang string, score double").asNondeterministic()(F.lower(text))
    return F.when(F.coalesce(text.rlike(r"\p{L}"), F.lit(False)), found).otherwise(undetermined)


def languages(spark: SparkSession, folder: str) -> DataFrame:
    """Predicted language of every document, learnt from four fifths of the documents that name one."""
    documents = spark.read.parquet(f"{folder}/documents.parquet")
    held_out = crc_fold("doc_id", HELD_OUT_FOLDS) == 0
    model = train(documents.where(~held_out))
    found = documents.select("doc_id", held_out.alias("held_out"), predict(model, F.col("text")).alias("found"))
    return found.select("doc_id", "held_out", F.col("found.lang").alias("lang_pred"), "found.score")
