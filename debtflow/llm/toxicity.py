"""Toxicity: a linear-chain conditional random field tags toxic words and scores documents.

Documents are labelled as a whole, so words are labelled first: a word (or its
first letters) that occurs far more often in toxic documents than chance
allows is a toxic word of those documents. The field learns from short windows
of such labelled words; each word's odds come from its hash and the hashes of
its first bytes, so new endings of a known stem are found too. Forward-backward
marginals give every word's probability. Their sum and maximum, calibrated on
the labelled documents, give the document's score, and words above one half
give the offending spans.

A null or empty text has no words and the score of a document without any toxic word.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from debtflow.llm.common import crc_fold, labelled_sample
from debtflow.llm.tokens import SPACES, Runs, Splitter, byte_classes, raw_text, slices, sums_by_text

BUCKETS = 1 << 18
#: Lengths in bytes of the word beginnings that count as features beside the whole word.
PREFIXES = (4, 5)
SAMPLE_PER_LABEL = 2500
WINDOW = 15
WINDOWS_PER_DOCUMENT = 6
#: Chance that a harmless feature passes as toxic, as a natural logarithm.
LOG_CHANCE = -13.0
HELD_OUT_FOLDS = 4
HELD_OUT = 2
THRESHOLD = 0.3


class ToxicityModel(NamedTuple):
    """Log-odds by feature bucket, log transition factors (from, to), and the calibration of document scores."""

    odds: np.ndarray
    transitions: np.ndarray
    calibration: np.ndarray


def words() -> Splitter:
    """Runs of letters and digits; ASCII letters count as lower case."""
    punctuation = bytes(c for c in range(33, 128) if not chr(c).isalnum())
    return Splitter(byte_classes(c0=SPACES + punctuation), np.array([ord(chr(c).lower()) if c < 128 else c for c in range(256)]))


def features(texts: pa.Array, splitter: Splitter) -> tuple[Runs, np.ndarray]:
    """Words of all texts and the feature buckets of each."""
    runs, beginnings = splitter.runs(*raw_text(texts), PREFIXES)
    return runs, np.stack([(h % np.uint64(BUCKETS)).astype(np.int32) for h in (runs.hash, *beginnings)], axis=1)


def _sweep(step, odds: np.ndarray, first: np.ndarray, fresh: float) -> np.ndarray:
    """Run a message recursion over one long chain, cut into lanes that advance together.

    Every lane starts from the end of the lane before; lanes are run again until
    those starts no longer change, which takes few rounds as a chain soon forgets.
    """
    n = len(odds)
    lanes = max(1, int(n**0.5))
    steps = -(-n // lanes)
    x, new = np.ones(lanes * steps), np.ones(lanes * steps, bool)
    x[:n], new[:n] = odds, first
    x, new = (np.ascontiguousarray(a.reshape(lanes, steps).T) for a in (x, new))
    start, out = np.full(lanes, fresh), np.empty((steps, lanes))
    for _ in range(lanes):
        message = start
        for t in range(steps):
            message = out[t] = step(message, x[t], new[t])
        ends = np.concatenate([[fresh], message[:-1]])
        if np.allclose(ends, start, rtol=1e-9, atol=1e-300):
            break
        start = ends
    return out.T.reshape(-1)[:n]


def marginals(model: ToxicityModel, odds: np.ndarray, first: np.ndarray) -> np.ndarray:
    """Probability that each word is toxic, by forward-backward; ``first`` marks the first word of a text."""
    if len(odds) == 0:
        return odds
    (f00, f01), (f10, f11) = np.exp(model.transitions)

    def forward(r: np.ndarray, x: np.ndarray, new: np.ndarray) -> np.ndarray:
        return x * np.where(new, f01 / f00, (f01 + f11 * r) / (f00 + f10 * r))

    def backward(m: np.ndarray, x: np.ndarray, last: np.ndarray) -> np.ndarray:
        m = np.where(last, 1.0, m)
        return (f10 + f11 * x * m) / (f00 + f01 * x * m)

    before = _sweep(forward, odds, first, 0.0)
    last = np.append(first[1:], True)
    # The message that reaches a word from its right was sent by the word after it.
    sent = _sweep(backward, odds[::-1], last[::-1], 1.0)[::-1]
    after = np.where(last, 1.0, np.append(sent[1:], 1.0))
    return before * after / (1 + before * after)


def _toxic_features(sample: DataFrame) -> np.ndarray:
    """Which feature buckets occur in toxic documents far more often than chance allows."""
    splitter = words()

    def partial(batches):
        counts = np.zeros((2, BUCKETS + 1), np.int32)
        for batch in batches:
            at = 0
            for texts in slices(batch.column(0)):
                runs, found = features(texts, splitter)
                for i, label in enumerate(batch.column(1).slice(at, len(texts)).to_pylist()):
                    counts[int(label > 0), np.unique(found[runs.first[i] : runs.first[i + 1]])] += 1
                    counts[int(label > 0), BUCKETS] += 1
                at += len(texts)
        yield pa.RecordBatch.from_arrays([pa.array([counts.tobytes()], pa.binary())], ["counts"])

    clean, toxic = sum(
        (np.frombuffer(r.counts, np.int32).reshape(2, -1).astype(float) for r in sample.mapInArrow(partial, "counts binary").toLocalIterator()),
        np.zeros((2, BUCKETS + 1)),
    )
    share = toxic[-1] / max(toxic[-1] + clean[-1], 1)
    if share in (0.0, 1.0):
        return np.zeros(BUCKETS, bool)
    toxic, clean = toxic[:-1], clean[:-1]
    p = np.clip(toxic / np.maximum(toxic + clean, 1), 1e-9, 1 - 1e-9)
    # Bound on the chance of so large a share among harmless features.
    log_chance = -(toxic * np.log(p / share) + clean * np.log((1 - p) / (1 - share)))
    return (log_chance < LOG_CHANCE) & (p / (1 - p) > 8 * share / (1 - share))


def _windows(sample: DataFrame, toxic: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Feature buckets and labels of word windows: around toxic words, and spread over every document."""
    splitter = words()

    def cut(batches):
        for batch in batches:
            at, found_windows = 0, []
            for texts in slices(batch.column(0)):
                runs, found = features(texts, splitter)
                labels = toxic[found].any(axis=1)
                for i, label in enumerate(batch.column(1).slice(at, len(texts)).to_pylist()):
                    a, b = runs.first[i], runs.first[i + 1] - WINDOW
                    if b < a:
                        continue
                    centres = a + np.flatnonzero(labels[a : b + WINDOW]) - WINDOW // 2 if label else np.zeros(0, int)
                    spread = np.linspace(a, b, WINDOWS_PER_DOCUMENT // 2).astype(int)
                    for start in np.unique(np.clip(np.concatenate([centres[: WINDOWS_PER_DOCUMENT // 2], spread]), a, b)):
                        inside = slice(start, start + WINDOW)
                        found_windows.append(np.column_stack([found[inside], labels[inside] & (label > 0)]).astype("<i4").tobytes())
                at += len(texts)
            yield pa.RecordBatch.from_arrays([pa.array(found_windows, pa.binary())], ["window"])

    rows = sorted(bytes(r.window) for r in sample.mapInArrow(cut, "window binary").toLocalIterator())
    both = np.frombuffer(b"".join(rows), "<i4").reshape(-1, WINDOW, len(PREFIXES) + 2)
    return both[:, :, :-1], both[:, :, -1]


def fit_field(buckets: np.ndarray, labels: np.ndarray, steps: int = 300) -> tuple[np.ndarray, np.ndarray]:
    """Feature odds and transitions that make the labels of the windows likeliest (AdaGrad)."""
    odds, transitions = np.zeros(BUCKETS), np.array([[0.0, -3.0], [0.0, -3.0]])
    speed, transition_speed = np.full(BUCKETS, 1e-8), np.full((2, 2), 1e-8)
    rng = np.random.default_rng(3)
    for _ in range(steps if len(buckets) else 0):
        rows = rng.integers(0, len(buckets), 512)
        x, y = buckets[rows], labels[rows]
        emission = np.stack([np.zeros(y.shape), odds[x].sum(axis=2)], axis=2)
        forward, backward = np.zeros(emission.shape), np.zeros(emission.shape)
        forward[:, 0] = emission[:, 0] + transitions[0]
        for t in range(1, WINDOW):
            forward[:, t] = emission[:, t] + np.logaddexp.reduce(forward[:, t - 1, :, None] + transitions, axis=1)
        for t in range(WINDOW - 2, -1, -1):
            backward[:, t] = np.logaddexp.reduce(transitions + (emission + backward)[:, t + 1, None, :], axis=2)
        total = np.logaddexp.reduce(forward[:, -1], axis=1)
        p = np.exp(forward + backward - total[:, None, None])[:, :, 1]
        pair = np.exp(
            forward[:, :-1, :, None] + transitions + (emission + backward)[:, 1:, None, :] - total[:, None, None, None]
        ).sum(axis=(0, 1))
        seen = np.zeros((2, 2))
        np.add.at(seen, (y[:, :-1].reshape(-1), y[:, 1:].reshape(-1)), 1)
        gradient = np.bincount(x.reshape(-1), np.repeat((p - y).reshape(-1), x.shape[2]), BUCKETS) + 1e-3 * odds
        speed += gradient**2
        odds -= 0.5 * gradient / np.sqrt(speed)
        step = (pair - seen) / len(rows) + 1e-3 * transitions
        transition_speed += step**2
        transitions = transitions - 0.1 * step / np.sqrt(transition_speed)
    return odds.astype(np.float32), transitions


def evidence(model: ToxicityModel, texts: pa.Array, splitter: Splitter) -> tuple[Runs, np.ndarray, np.ndarray]:
    """Words, their toxic probabilities, and per text a constant, the sum and the maximum of those."""
    runs, found = features(texts, splitter)
    first = np.zeros(len(runs.start), bool)
    filled = np.flatnonzero(np.diff(runs.first))
    first[runs.first[:-1][filled]] = True
    p = marginals(model, np.exp(np.clip(model.odds[found].sum(axis=1), -30, 30).astype(float)), first)
    summary = np.zeros((len(texts), 3))
    summary[:, 0] = 1
    summary[:, 1] = np.log1p(np.maximum(sums_by_text(p, runs.first), 0))
    if len(filled):
        summary[filled, 2] = np.maximum.reduceat(p, runs.first[:-1][filled])
    return runs, p, summary


def _calibrate(x: np.ndarray, y: np.ndarray, weight: np.ndarray) -> np.ndarray:
    """Logistic regression by Newton steps, with a small ridge."""
    w = np.zeros(x.shape[1])
    for _ in range(30):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        slope = x.T @ (weight * (p - y)) + 0.1 * w
        w = w - np.linalg.solve((x * (weight * p * (1 - p))[:, None]).T @ x + 0.1 * np.eye(len(w)), slope)
    return w


def train(documents: DataFrame, labels: DataFrame, label: str = "toxic") -> ToxicityModel:
    """Fit on at most ``SAMPLE_PER_LABEL`` labelled documents of each label; without any, all scores are one half."""
    sample = labelled_sample(documents, labels, label, SAMPLE_PER_LABEL)
    model = ToxicityModel(*fit_field(*_windows(sample, _toxic_features(sample))), np.zeros(3))
    splitter = words()

    def summaries(batches):
        for batch in batches:
            x = np.concatenate([evidence(model, texts, splitter)[2] for texts in slices(batch.column(0))])
            known = [batch.column(i).cast(pa.float64()) for i in (1, 2)]
            yield pa.RecordBatch.from_arrays([pa.array(x[:, 1]), pa.array(x[:, 2]), *known], ["total", "most", "label", "weight"])

    rows = sample.mapInArrow(summaries, "total double, most double, label double, weight double").toPandas()
    if rows.empty:
        return model
    x = np.column_stack([np.ones(len(rows)), rows.total, rows.most])
    return model._replace(calibration=_calibrate(x, rows.label.to_numpy(), rows.weight.to_numpy()))


def tag(model: ToxicityModel, text: Column) -> Column:
    """Struct of ``score`` (0 to 1) and ``spans``: code points of toxic words, end exclusive."""
    splitter = words()
    span = pa.struct([("start", pa.int64()), ("end", pa.int64())])
    kind = pa.struct([("score", pa.float64()), ("spans", pa.list_(span))])

    def tagged(texts: pa.Array) -> pa.Array:
        parts = []
        for part in slices(texts):
            runs, p, summary = evidence(model, part, splitter)
            data, offsets = raw_text(part)
            code_points = np.concatenate([[0], np.cumsum((data & 0xC0) != 0x80)])
            toxic = np.flatnonzero(p > 0.5)
            text_of = np.searchsorted(runs.first, toxic, side="right") - 1
            start, end = (code_points[x[toxic]] - code_points[offsets[text_of]] for x in (runs.start, runs.end))
            spans = pa.ListArray.from_arrays(
                pa.array(np.searchsorted(toxic, runs.first), pa.int32()),
                pa.StructArray.from_arrays([pa.array(start, pa.int64()), pa.array(end, pa.int64())], fields=list(span)),
            )
            score = 1 / (1 + np.exp(-np.clip(summary @ model.calibration, -30, 30)))
            parts.append(pa.StructArray.from_arrays([pa.array(score), spans], fields=list(kind)))
        return pa.concat_arrays(parts)

    tagged.__annotations__ = {"texts": pa.Array, "return": pa.Array}
    return F.arrow_udf(tagged, "score double, spans array<struct<start:long,end:long>>").asNondeterministic()(text)


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity score and offending spans of every document, learnt from three quarters of the labelled ones."""
    documents = spark.read.parquet(f"{folder}/documents.parquet")
    labels = spark.read.parquet(f"{folder}/labels.parquet")
    held_out = crc_fold("doc_id", HELD_OUT_FOLDS) == HELD_OUT
    model = train(documents.where(~held_out), labels.where(~held_out))
    found = documents.select("doc_id", held_out.alias("held_out"), tag(model, F.col("text")).alias("found"))
    predicted = (F.col("found.score") >= THRESHOLD).cast("int").alias("predicted")
    return found.select("doc_id", "held_out", "found.score", predicted, "found.spans")
