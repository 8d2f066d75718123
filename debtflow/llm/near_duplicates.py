"""N-gram Jaccard join: documents whose sets of five-word sequences overlap by 0.8 or more.

Exact copies are joined first by the hash of all their n-grams. Each different
text then gets MinHash bands; texts that share a band meet in a bucket, and
every such pair is verified on its full n-gram sets. Band and row counts follow
from the wanted recall at the threshold. Large buckets are compared block
against block, so no task holds a whole bucket, and pairs leave a task only as
link counts and as one edge per text to the first text of its group.

A text of one to four words is one n-gram; a text without words is like no
other. Rows without a ``doc_id`` are left out, repeated rows are copies.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from debtflow.llm.common import WINDOW, cut_lineage
from debtflow.llm.tokens import Splitter, mix, raw_text, slices, words

THRESHOLD = 0.8
RECALL = 0.999
MOST_HASHES = 128
#: Texts, and n-grams, of a bucket that are compared at once; larger buckets are cut into blocks.
BLOCK_TEXTS = 512
BLOCK_GRAMS = 1 << 20


def choose_bands(threshold: float, recall: float, most_hashes: int = MOST_HASHES) -> tuple[int, int]:
    """Bands and rows per band: the most rows for which pairs at ``threshold`` meet with chance ``recall``."""
    best = (most_hashes, 1)
    for rows in range(1, most_hashes + 1):
        bands = max(1, math.ceil(math.log(1 - recall) / math.log(1 - threshold**rows)))
        if bands * rows > most_hashes:
            return best
        best = (bands, rows)
    return best


def ngrams(texts: pa.Array, splitter: Splitter) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all n-grams, and where each text's begin (with a closing end)."""
    runs = splitter.runs(*raw_text(texts))
    count = np.diff(runs.first)
    place = np.arange(len(runs.hash)) - np.repeat(runs.first[:-1], count)
    left = np.repeat(count, count) - place
    with np.errstate(over="ignore"):
        grams = np.zeros(len(runs.hash), np.uint64)
        for k in range(min(WINDOW, len(grams))):
            inside = left[: len(grams) - k] > k
            grams[: len(grams) - k] += runs.hash[k:] * np.uint64(2 * k + 0x9E3779B97F4A7C15) * inside
    whole = (left >= WINDOW) | (place == 0)
    return mix(grams[whole]), np.concatenate([[0], np.cumsum(whole)])[runs.first]


def sketch(text: Column, threshold: float = THRESHOLD, recall: float = RECALL) -> Column:
    """Struct of ``copy`` (hash of all n-grams; null without any), ``n`` and the ``bands``' keys."""
    bands, rows = choose_bands(threshold, recall)
    factors = np.random.default_rng(17).integers(0, 2**63, (bands, rows), np.uint64) * np.uint64(2) + np.uint64(1)
    splitter = words()
    fields = [pa.field("copy", pa.int64()), pa.field("n", pa.int64()), pa.field("bands", pa.list_(pa.int64()))]

    def sketches(texts: pa.Array) -> pa.Array:
        parts = []
        for part in slices(texts):
            grams, first = ngrams(part, splitter)
            filled = np.flatnonzero(np.diff(first))
            starts, keys = first[:-1][filled], np.zeros((len(filled), bands), np.uint64)
            copy = np.zeros(len(part), np.uint64)
            with np.errstate(over="ignore"):
                if len(filled):
                    copy[filled] = np.add.reduceat(mix(grams), starts)
                    for band, row in np.ndindex(bands, rows):
                        least = np.minimum.reduceat(grams * factors[band, row], starts)
                        keys[:, band] = mix(keys[:, band] + least)
            empty = np.diff(first) == 0
            ends = np.concatenate([[0], np.cumsum(~empty) * bands])
            lists = pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(keys.reshape(-1).view(np.int64)))
            columns = [pa.array(copy.view(np.int64), mask=empty), pa.array(np.diff(first)), lists]
            parts.append(pa.StructArray.from_arrays(columns, fields=fields))
        return pa.concat_arrays(parts)

    sketches.__annotations__ = {"texts": pa.Array, "return": pa.Array}
    return F.arrow_udf(sketches, "copy long, n long, bands array<long>").asNondeterministic()(text)


def _gram_set(text: Column) -> Column:
    """The full n-gram set of a text as sorted 64-bit hashes."""
    splitter = words()

    def sets(texts: pa.Array) -> pa.Array:
        found = []
        for part in slices(texts):
            grams, first = ngrams(part, splitter)
            found += [np.unique(grams[a:b]).tobytes() for a, b in zip(first[:-1], first[1:], strict=True)]
        return pa.array(found, pa.binary())

    sets.__annotations__ = {"texts": pa.Array, "return": pa.Array}
    return F.arrow_udf(sets, "binary").asNondeterministic()(text)


def overlaps(sets: list[np.ndarray], columns: int = 4096) -> np.ndarray:
    """Number of n-grams that each pair of sets shares."""
    _, place, count = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    shared = np.cumsum(count > 1) - 1
    owner = np.repeat(np.arange(len(sets)), [len(s) for s in sets])
    kept = count[place] > 1
    owner, place = owner[kept], shared[place[kept]]
    order = np.argsort(place, kind="stable")
    owner, place = owner[order], place[order]
    total = np.zeros((len(sets), len(sets)), np.float32)
    for start in range(0, int(place[-1]) + 1 if len(place) else 0, columns):
        a, b = np.searchsorted(place, [start, start + columns])
        present = np.zeros((len(sets), columns), np.float32)
        present[owner[a:b], place[a:b] - start] = 1
        total += present @ present.T
    return total


def _links(threshold: float):
    """Function that verifies the pairs of one block of a bucket and sums up each text's links."""

    def links(table: pa.Table) -> pa.Table:
        column = {name: table.column(name).to_numpy() for name in ("text_id", "copies", "block", "band", "i", "j")}
        sets = [np.frombuffer(x, np.uint64) for x in table.column("grams").to_pylist()]
        keys = np.array(table.column("bands").to_pylist())
        shared, size = overlaps(sets), np.array([len(s) for s in sets])
        linked = shared >= threshold * (size[:, None] + size - shared) - 1e-6
        np.fill_diagonal(linked, False)
        if column["i"][0] != column["j"][0]:
            linked &= column["block"][:, None] != column["block"]
        # A pair counts in the first band it shares only.
        for band in range(column["band"][0]):
            linked &= keys[:, None, band] != keys[:, band]
        ids, root = column["text_id"], column["text_id"].copy()
        while True:
            least = np.minimum(root, np.where(linked, root, np.iinfo(np.int64).max).min(axis=1))
            if (least == root).all():
                break
            root = least
        some = linked.any(axis=1)
        result = {"text_id": ids, "root": root, "texts": linked.sum(axis=1), "documents": linked @ column["copies"]}
        return pa.table({k: pa.array(v[some], pa.int64()) for k, v in result.items()})

    return links


def components(edges: DataFrame) -> DataFrame:
    """``text_id, class_id``: the least id that each id of the edges ``a, b`` is connected to.

    Every round joins each id's neighbours to the least of them, first the larger
    ones, then the smaller ones, until only stars are left.
    """
    edges, before = cut_lineage(edges.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()), None
    while True:
        state = edges.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b"))).first()
        if state == before:
            return edges.select(F.col("a").alias("text_id"), F.col("b").alias("class_id"))
        before = state
        both = edges.union(edges.select("b", "a"))
        least = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("least"))
        large = both.join(least, "a").where("b > a").select(F.col("b").alias("a"), F.col("least").alias("b")).distinct()
        least = large.groupBy("a").agg(F.min("b").alias("least"))
        small = large.join(least, "a").where("b > least").select(F.col("b").alias("a"), F.col("least").alias("b"))
        edges = cut_lineage(small.union(least.select("a", "least")).distinct())


def join_similar(documents: DataFrame, threshold: float = THRESHOLD, recall: float = RECALL) -> DataFrame:
    """One row per document: ``doc_id``, ``class_id`` and ``n_links``.

    ``class_id`` is the least id among all documents connected by links,
    ``n_links`` the number of other documents at least ``threshold`` alike.
    """
    named = documents.select("doc_id", "text").where("doc_id is not null")
    sketches = cut_lineage(named.select("doc_id", sketch(F.col("text"), threshold, recall).alias("s")).select("doc_id", "s.*"))
    first = F.min(F.struct("doc_id", "n", "bands")).alias("first")
    different = sketches.where("copy is not null").groupBy("copy").agg(first, F.count("*").alias("copies"))
    texts = cut_lineage(different.select("copy", "copies", F.col("first.doc_id").alias("text_id"), "first.n", "first.bands"))

    banded = texts.select("text_id", "copies", "n", "bands", F.posexplode("bands").alias("band", "key"))
    member = F.xxhash64("text_id")
    buckets = banded.groupBy("band", "key").agg(
        F.count("*").alias("size"), F.sum("n").alias("grams"), F.bit_xor(member).alias("members")
    ).where("size > 1")
    # Buckets of the same texts in several bands are compared once, in the first band.
    once = buckets.groupBy("size", "members").agg(F.min(F.struct("band", "key", "grams")).alias("x"))
    blocks = F.greatest(F.ceil(F.col("size") / BLOCK_TEXTS), F.ceil(F.col("x.grams") / BLOCK_GRAMS)).cast("int")
    compared = once.select("x.band", "x.key", F.least(blocks, F.col("size")).cast("int").alias("blocks"))
    placed = banded.join(compared, ["band", "key"]).withColumn("block", F.pmod(member, F.col("blocks")).cast("int"))
    other = F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))
    tasks = placed.withColumn("other", other).select(
        "text_id", "copies", "bands", "band", "key", "block",
        F.least("block", "other").alias("i"), F.greatest("block", "other").alias("j"),
    )
    tasks = cut_lineage(tasks)
    wanted = tasks.select(F.col("text_id").alias("doc_id")).distinct()
    sets = named.dropDuplicates(["doc_id"]).join(wanted, "doc_id").select(F.col("doc_id").alias("text_id"), _gram_set(F.col("text")).alias("grams"))
    kind = "text_id long, root long, texts long, documents long"
    verified = cut_lineage(tasks.join(sets, "text_id").groupBy("band", "key", "i", "j").applyInArrow(_links(threshold), kind))

    classes = components(verified.select(F.col("text_id").alias("a"), F.col("root").alias("b")))
    links = verified.groupBy("text_id").agg(F.sum("documents").alias("linked"))
    known = texts.select("copy", "copies", "text_id").join(classes, "text_id", "left").join(links, "text_id", "left")
    return sketches.select("doc_id", "copy").join(known, "copy", "left").select(
        "doc_id",
        F.coalesce("class_id", "text_id", "doc_id").alias("class_id"),
        (F.coalesce("copies", F.lit(1)) - 1 + F.coalesce("linked", F.lit(0))).alias("n_links"),
    )


def near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Class and number of links of every document."""
    return join_similar(spark.read.parquet(f"{folder}/documents.parquet"))
