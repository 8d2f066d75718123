"""Secrets in texts: known formats by pattern, and random strings by character statistics.

Three patterns find assigned secrets, cloud access keys and long hexadecimal
strings. Any other long string is compared by two Markov models of characters,
one learnt from random strings and one from ordinary words, identifiers and
numbers; it is a secret when the log-likelihood ratio speaks for the random one.
The ordinary model also knows how paths, dates and rule lines are built, since
a corpus may hold none to learn from.

Spans count code points, end exclusive. A null or empty text has none.
"""

from __future__ import annotations

import re

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

ASSIGN = r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
ACCESS = r"AKIA[A-Z0-9]+"
HEX = r"[0-9a-f]+"
#: Kinds in the order used for spans that start at the same place.
KINDS = ("assign", "access", "hex", "random")
#: Strings that the character models judge, and how much likelier as random text a secret must be.
CANDIDATE = r"(?<![A-Za-z0-9+/_=-])[A-Za-z0-9+/_=-]{16,}"
LEAST_LOG_RATIO = np.log(1e4)
ALPHABET = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+/_=-"
#: Strings too short to be judged, whatever they hold, and longer ones of letters: what ordinary text is learnt from.
ORDINARY = r"(?<![A-Za-z0-9+/_=-])([A-Za-z0-9+/_=-]{8,15}|[A-Za-z][A-Za-z_-]{15,})(?![A-Za-z0-9+/_=-])"
#: Weight of a character's overall frequency among the pairs seen after another one.
PRIOR_PAIRS = 20
#: Upper case, lower case, digits and separators, and how often ordinary strings go from one (row) to another (column).
CLASSES = np.repeat([0, 1, 2, 3], [26, 26, 10, 5])
CLASS_STEPS = np.array([[0.5, 0.3, 0.1, 0.1], [0.02, 0.8, 0.05, 0.13], [0.04, 0.04, 0.72, 0.2], [0.1, 0.3, 0.3, 0.3]])
#: Share of ordinary pairs that follow only those steps, not the letters seen in the texts.
CLASS_SHARE = 0.2
#: Share of random pairs that are any two characters, as known secrets may all be of one format.
EVEN_SHARE = 0.5
SPAN = "struct<kind:string,start:int,end:int>"


def labelled_strings(documents: DataFrame) -> DataFrame:
    """``value, secret`` from all documents.

    What the patterns find is labelled secret; ``ORDINARY`` strings are not.
    """
    found = [
        F.regexp_extract_all("text", F.lit(f"(?i){ASSIGN}"), F.lit(2)),
        F.regexp_extract_all("text", F.lit(f"({ACCESS})"), F.lit(1)),
        F.regexp_extract_all("text", F.lit(r"\b([0-9a-f]{24,})\b"), F.lit(1)),
    ]
    secret = F.transform(F.filter(F.concat(*found), lambda x: F.length(x) >= 16), lambda x: F.struct(x.alias("value"), F.lit(True).alias("secret")))
    ordinary = F.transform(
        F.regexp_extract_all("text", F.lit(ORDINARY), F.lit(1)), lambda x: F.struct(x.alias("value"), F.lit(False).alias("secret"))
    )
    return documents.select(F.inline(F.concat(secret, ordinary)))


def class_model() -> np.ndarray:
    """Chance of each character after another one when only their classes count; separators mostly repeat."""
    chance = CLASS_STEPS[CLASSES][:, CLASSES] / np.bincount(CLASSES)[CLASSES]
    separators = np.flatnonzero(CLASSES == 3)
    chance[np.ix_(separators, separators)] *= 0.2
    chance[separators, separators] += 0.8 * CLASS_STEPS[3, 3]
    return chance


def train(samples: DataFrame) -> np.ndarray:
    """Log-likelihood ratio of every pair of characters from ``value, secret``.

    Without any secret among the samples, random strings are taken as uniform.
    """
    n = F.length("value")
    at = F.when(n > 1, F.sequence(F.lit(1), n - 1)).otherwise(F.array().cast("array<int>"))
    pairs = samples.select("secret", F.explode(F.transform(at, lambda i: F.substring("value", i, F.lit(2)))).alias("pair"))
    counts = np.zeros((2, len(ALPHABET), len(ALPHABET)))
    for row in pairs.where(F.length("pair") == 2).groupBy("secret", "pair").count().collect():
        a, b = (ALPHABET.find(c) for c in row.pair)
        if a >= 0 and b >= 0:
            counts[int(row.secret), a, b] += row["count"]
    # Rare pairs fall back on how frequent their second character is.
    single = counts.sum(axis=1, keepdims=True) + 1
    counts += PRIOR_PAIRS * single / single.sum(axis=2, keepdims=True)
    ordinary, random = counts / counts.sum(axis=2, keepdims=True)
    random = (1 - EVEN_SHARE) * random + EVEN_SHARE / len(ALPHABET)
    return np.log(random) - np.log((1 - CLASS_SHARE) * ordinary + CLASS_SHARE * class_model())


class Scanner:
    """Finds the spans of one text."""

    def __init__(self, ratios: np.ndarray):
        self.ratios = ratios
        # Only ASCII letters may stand in either case.
        self.assign = re.compile(re.sub(r"\([a-z|_?]+\)", lambda m: f"(?ai:{m[0]})", ASSIGN, count=1))
        self.access, self.hex, self.candidate = re.compile(ACCESS), re.compile(r"[0-9a-f]{24,}"), re.compile(CANDIDATE)
        self.place = {c: i for i, c in enumerate(ALPHABET)}

    def spans(self, text: str) -> list[tuple[str, int, int]]:
        """``(kind, start, end)`` of all secrets, in order."""
        found = [("assign", *m.span()) for m in self.assign.finditer(text) if len(m[2]) >= 6]
        if "AKIA" in text:
            found += [("access", *m.span()) for m in self.access.finditer(text) if len(m[0]) >= 20]
        found += [("hex", *m.span()) for m in self.hex.finditer(text)]
        # Spans of one kind are in order and apart, so each list is walked once along with the candidates.
        known = [[(start, end) for kind, start, end in found if kind == k] for k in KINDS[:3]]
        passed = [0] * len(known)
        for m in self.candidate.finditer(text):
            free = True
            for k, spans in enumerate(known):
                while passed[k] < len(spans) and spans[passed[k]][1] <= m.start():
                    passed[k] += 1
                free &= passed[k] == len(spans) or spans[passed[k]][0] >= m.end()
            if free:
                codes = np.array([self.place[c] for c in m[0]])
                if self.ratios[codes[:-1], codes[1:]].sum() > LEAST_LOG_RATIO:
                    found.append(("random", *m.span()))
        return sorted(found, key=lambda x: (x[1], KINDS.index(x[0])))

    def redact(self, text: str, mark: str) -> str:
        """The text with every secret, or run of overlapping ones, replaced by ``mark``."""
        parts, done = [], 0
        for _, start, end in self.spans(text):
            if start >= done:
                parts += [text[done:start], mark]
            done = max(done, end)
        return "".join([*parts, text[done:]])


def find(ratios: np.ndarray, text: Column) -> Column:
    """All secrets of a text as an array of ``kind, start, end``."""
    scanner = Scanner(ratios)
    kind = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32())]))

    def spans(texts: pa.Array) -> pa.Array:
        found = (scanner.spans(t.as_py() or "") for t in texts)
        return pa.array([[dict(zip(("kind", "start", "end"), s, strict=True)) for s in x] for x in found], kind)

    spans.__annotations__ = {"texts": pa.Array, "return": pa.Array}
    return F.arrow_udf(spans, f"array<{SPAN}>").asNondeterministic()(text)


def redacted(ratios: np.ndarray, text: Column, mark: str = "[secret]") -> Column:
    """The text without its secrets; null stays null."""
    scanner = Scanner(ratios)

    def clean(texts: pa.Array) -> pa.Array:
        return pa.array([None if t.as_py() is None else scanner.redact(t.as_py(), mark) for t in texts], pa.string())

    clean.__annotations__ = {"texts": pa.Array, "return": pa.Array}
    return F.arrow_udf(clean, "string").asNondeterministic()(text)


def _listed(spans: Column) -> Column:
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def secret_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Number of secrets of each known format, a digest of their places, and all spans of every document."""
    documents = spark.read.parquet(f"{folder}/documents.parquet")
    ratios = train(labelled_strings(documents))
    found = documents.select("doc_id", find(ratios, F.col("text")).alias("found"))

    def count(kind: str) -> Column:
        return F.size(F.filter("found", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    base = _listed(F.filter("found", lambda s: s["kind"] != KINDS[3]))
    return found.select("doc_id", *map(count, KINDS[:3]), F.sha2(base, 256).alias("base_sha256"), _listed(F.col("found")).alias("spans"))
