"""Mixing of sources to target weights by systematic sampling.

Every source gets a share of all words by its weight, up to a limit of copies
per document. Each of its documents then expects target / size copies.
Walking through the source in order of size, expected copies are added up
from one random offset per source, and a document is emitted once for every
whole number the sum passes. Neighbours in that order are about equally long,
so the words taken stay within about one long document of the target; of a
few evenly spaced offsets, each source uses the one that comes nearest.

A null text has no words; a null source is a source of its own, last in order.
Repeated rows are mixed as separate documents. The offset depends only on the
source's rows and a seed, so reruns agree.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from debtflow.llm.common import WORD, cut_lineage, running_position

#: Weights given to the sources in order of their names, again and again.
WEIGHTS = (5.0, 2.0, 1.0)
MOST_COPIES = 3
#: Evenly spaced offsets, from a random start, that each source chooses from.
OFFSETS = 16


def share_out(sizes: Sequence[float], weights: Sequence[float], most_copies: float = MOST_COPIES) -> list[float]:
    """Split the sum of ``sizes`` by weight; what exceeds ``most_copies`` times a size goes to the others."""
    targets, open_ones, rest = [0.0] * len(sizes), set(range(len(sizes))), float(sum(sizes))
    while open_ones:
        total = sum(weights[i] for i in open_ones)
        full = {i for i in open_ones if rest * weights[i] / total > most_copies * sizes[i]}
        for i in full or open_ones:
            targets[i] = most_copies * float(sizes[i]) if full else rest * weights[i] / total
        if not full:
            break
        rest -= sum(targets[i] for i in full)
        open_ones -= full
    return targets


def source_targets(sizes: DataFrame, weights: Sequence[float] = WEIGHTS, most_copies: float = MOST_COPIES) -> DataFrame:
    """``source, source_size, target`` from a table with ``source`` and ``size``; one row per source is collected."""
    found = sizes.groupBy("source").agg(F.sum("size").cast("long").alias("n")).collect()
    found.sort(key=lambda r: (r.source is None, r.source or ""))
    targets = share_out([r.n for r in found], [weights[i % len(weights)] for i in range(len(found))], most_copies)
    rows = [(r.source, r.n, t) for r, t in zip(found, targets, strict=True)]
    return sizes.sparkSession.createDataFrame(rows, "source string, source_size long, target double")


def count_copies(sizes: DataFrame, targets: DataFrame, seed: int = 1) -> DataFrame:
    """Add ``source_size``, ``target`` and ``copies``: how often the mix takes each row of ``sizes``."""
    named = targets.withColumnRenamed("source", "_source")
    # Eight classes per doubling of the size keep the coarse order; rows are sorted within each.
    bucket = F.floor(8 * F.log2(F.col("size") + F.lit(1.0))).cast("int")
    placed = running_position(
        sizes.withColumn("_bucket", bucket).withColumn("_one", F.lit(1)),
        ["source"], "_bucket", [F.col("size"), F.xxhash64("doc_id"), F.col("doc_id")], "_one", "_before",
    )
    placed = cut_lineage(placed.join(named, F.col("source").eqNullSafe(F.col("_source"))).drop("_source"))
    expected = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(0.0)

    def copies(offset: Column) -> Column:
        reached = F.floor((F.col("_before") + 1) * expected + offset)
        return (reached - F.floor(F.col("_before") * expected + offset)).cast("long")

    start = F.pmod(F.xxhash64(F.lit(seed), "source"), F.lit(1 << 20)) / float(1 << 20)
    tried = [F.pmod(start + k / OFFSETS, F.lit(1.0)) for k in range(OFFSETS)]
    misses = [
        F.struct(F.abs(F.sum(F.col("size") * copies(u)) - F.first("target")).alias("miss"), F.first(u).alias("offset"))
        for u in tried
    ]
    best = placed.groupBy("source").agg(F.array_min(F.array(*misses))["offset"].alias("_offset"))
    best = best.withColumnRenamed("source", "_source")
    return (
        placed.join(best, F.col("source").eqNullSafe(F.col("_source")))
        .withColumn("copies", copies(F.col("_offset")))
        .drop("_source", "_bucket", "_one", "_before", "_offset")
    )


def document_sizes(documents: DataFrame) -> DataFrame:
    """``doc_id, source, size`` in words of every document."""
    size = F.regexp_count(F.coalesce("text", F.lit("")), F.lit(WORD)).cast("long")
    return cut_lineage(documents.select("doc_id", "source", size.alias("size")))


def mixture(spark: SparkSession, folder: str) -> DataFrame:
    """Size, source target and words taken for every document when all sources are mixed."""
    sizes = document_sizes(spark.read.parquet(f"{folder}/documents.parquet"))
    mixed = count_copies(sizes, source_targets(sizes))
    return mixed.select("doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken"), "source")
