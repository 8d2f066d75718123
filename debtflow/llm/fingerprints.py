"""SimHash fingerprints of documents, and a search for all fingerprints within a Hamming radius.

The terms of a text are its sequences of five words, weighted by how often they
occur; a shorter text is one term. Every term votes on each of 64 bits with
its hash, and the majority sets the bit, so texts that share most terms get
fingerprints that differ in few bits. A text without words has fingerprint 0.

Near copies are searched for with ``PARTS`` such fingerprints of each text, from
different hashes: texts of similarity 0.8 differ in 15 % of the bits, and only
so many bits tell that apart from chance.

Only DataFrame functions are used. Rows that share a ``doc_id`` count as one document.
"""

from __future__ import annotations

import math
from functools import reduce
from itertools import combinations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from debtflow.llm.common import SPACE, cut_lineage, with_windows

BITS = 64
RADIUS = 3
#: Fingerprints are cut into this many blocks; within the radius, all but ``RADIUS`` of them agree.
BLOCKS = 6
#: Jaccard similarity of near copies, and fingerprints of 64 bits that are compared for it.
SIMILARITY = 0.8
PARTS = 4
#: Documents that the search is run for: every id divisible by this.
QUERY_EVERY = 100


def fingerprint(texts: DataFrame, keys: list[str]) -> DataFrame:
    """``keys``, ``part`` and ``fingerprint`` (long) of each row of ``texts``; the keys must tell rows apart.

    Column ``parts`` lists which fingerprints a row gets: 0 is from the terms' own hash.
    """
    words = texts.select(*keys, "parts", F.array_remove(F.split("text", f"{SPACE}+"), "").alias("words"))
    whole = F.when(F.size("words") > 0, F.array(F.xxhash64("words")))
    hashes = F.when(F.size("windows") > 0, F.col("windows")).otherwise(F.col("whole"))
    parted = with_windows(words.withColumn("whole", whole)).select(*keys, hashes.alias("terms"), F.explode("parts").alias("part"))
    term = F.when(F.col("part") == 0, F.col("term")).when(F.col("term").isNotNull(), F.xxhash64("term", "part"))
    terms = parted.select(*keys, "part", F.explode_outer("terms").alias("term")).withColumn("term", term)
    # Two counters share a long, so 32 sums count the votes for 64 bits.
    half = BITS // 2
    votes = [F.sum(F.shiftright("term", k).bitwiseAND(F.lit((1 << half) + 1))).alias(f"_v{k}") for k in range(half)]
    counted = terms.groupBy(*keys, "part").agg(F.count("term").alias("_n"), *votes)

    def bit(k: int) -> Column:
        pair = F.col(f"_v{k % half}")
        ayes = F.shiftright(pair, half) if k >= half else pair.bitwiseAND(F.lit((1 << half) - 1))
        return F.when(2 * ayes > F.col("_n"), F.shiftleft(F.lit(1).cast("long"), k)).otherwise(F.lit(0).cast("long"))

    return counted.select(*keys, "part", reduce(Column.bitwiseOR, map(bit, range(BITS))).alias("fingerprint"))


def likeness(a: Column, b: Column) -> Column:
    """Share of bits in which two fingerprints agree."""
    return 1 - F.bit_count(a.bitwiseXOR(b)) / float(BITS)


def within_radius(queries: DataFrame, prints: DataFrame, radius: int = RADIUS, blocks: int = BLOCKS) -> DataFrame:
    """All pairs ``query, fingerprint`` of different values at most ``radius`` bits apart.

    Both tables have a ``fingerprint`` column. Two fingerprints within the radius
    differ in at most ``radius`` blocks, so they agree in all the others: one table
    per choice of those others is joined on them, and matches are checked in full.
    """
    edges = [round(i * BITS / blocks) for i in range(blocks + 1)]
    masks = [sum(((1 << (edges[b + 1] - edges[b])) - 1) << edges[b] for b in kept) for kept in combinations(range(blocks), blocks - radius)]
    signed = [m - (1 << BITS) if m >> (BITS - 1) else m for m in masks]

    def tables(df: DataFrame, name: str) -> DataFrame:
        keys = [F.struct(F.lit(i).alias("t"), F.col("fingerprint").bitwiseAND(F.lit(m)).alias("k")) for i, m in enumerate(signed)]
        return df.select("fingerprint").distinct().select(F.col("fingerprint").alias(name), F.inline(F.array(*keys)))

    near = F.bit_count(F.col("query").bitwiseXOR(F.col("fingerprint"))).between(1, radius)
    return tables(queries, "query").join(tables(prints, "fingerprint"), ["t", "k"]).where(near).select("query", "fingerprint").distinct()


def near_radius(similarity: float = SIMILARITY, bits: int = BITS * PARTS) -> int:
    """Bits in which texts of equal length and this Jaccard similarity differ at most, in 99 of 100 cases."""
    share = math.acos(2 * similarity / (1 + similarity)) / math.pi
    return round(bits * share + 2.33 * math.sqrt(bits * share * (1 - share)))


def count_near(queries: DataFrame, prints: DataFrame) -> DataFrame:
    """``doc_id, n_near``: how many other documents have ``prints`` within ``near_radius`` of each query's.

    Both tables have ``doc_id`` and ``prints``, an array of ``PARTS`` fingerprints.
    Texts may differ in so many bits that no block of them need agree. So every
    query is compared with every different row of ``prints``, and no pair is missed.
    The queries go to all tasks, with 8 bytes for each fingerprint.
    """

    def different(df: DataFrame, name: str) -> DataFrame:
        parts = [F.coalesce(F.get("prints", F.lit(p)), F.lit(0)).alias(f"{name}{p}") for p in range(PARTS)]
        return df.groupBy(*parts).agg(F.count("*").alias("n"))

    differ = [F.bit_count(F.col(f"q{p}").bitwiseXOR(F.col(f"p{p}"))) for p in range(PARTS)]
    # Half of the fingerprints already rule out most pairs.
    half, apart = (reduce(Column.__add__, differ[:n]) for n in (PARTS // 2, PARTS))
    asked = F.broadcast(different(queries, "q").drop("n"))
    found = different(prints, "p").join(asked, (half <= near_radius()) & (apart <= near_radius()))
    names = [f"q{p}" for p in range(PARTS)]
    # Every query finds itself, too.
    counts = found.groupBy(*names).agg((F.sum("n") - 1).alias("n_near")).select(F.array(*names).alias("prints"), "n_near")
    return queries.join(counts, "prints").select("doc_id", "n_near")


def next_documents(documents: DataFrame) -> DataFrame:
    """``doc_id, next_id, n_chars``: the document after each one in descending order; the first follows the last."""
    ids = documents.groupBy("doc_id").agg(F.max(F.length("text")).cast("long").alias("n_chars"))
    # Written with its range partition, which is then a stable key to split the order by.
    ranged = cut_lineage(ids.repartitionByRange(F.desc("doc_id")).withColumn("part", F.spark_partition_id()))
    heads = ranged.groupBy("part").agg(F.max("doc_id").alias("head"))
    # One row per partition, so a single task can put them in order.
    along = Window.orderBy("part")
    every = along.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    after = heads.select("part", F.coalesce(F.lead("head").over(along), F.first("head").over(every)).alias("after"))
    inside = F.lead("doc_id").over(Window.partitionBy("part").orderBy(F.desc("doc_id")))
    return ranged.withColumn("inside", inside).join(F.broadcast(after), "part").select(
        "doc_id", F.coalesce("inside", "after").alias("next_id"), "n_chars"
    )


def with_edited(documents: DataFrame) -> DataFrame:
    """``doc_id, next_id, n_chars, text, edited``: the last third of each text replaced by the next one's beginning."""
    texts = documents.select("doc_id", F.coalesce("text", F.lit("")).alias("text")).dropDuplicates(["doc_id"])
    order = next_documents(texts).withColumn("cut", F.floor(F.col("n_chars") / 3).cast("int"))
    following = texts.select(F.col("doc_id").alias("next_id"), F.col("text").alias("next_text"))
    openings = order.join(following, "next_id").select(
        "doc_id", "next_id", "n_chars", "cut", F.expr("left(next_text, cut)").alias("opening")
    )
    return texts.join(openings, "doc_id").select(
        "doc_id", "next_id", "n_chars", "text", F.expr("concat(left(text, int(n_chars - cut)), opening)").alias("edited")
    )


def fingerprints(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprints of every document and of its edited text, and how alike neighbours are.

    ``n_near`` counts, for documents whose id is divisible by ``QUERY_EVERY``, the
    other documents that are near copies by their fingerprints; it is null for the rest.
    """
    pairs = with_edited(spark.read.parquet(f"{folder}/documents.parquet"))
    keys = ["doc_id", "next_id", "n_chars", "edited_sha256", "is_edited"]
    both = F.array(
        F.struct(F.lit(False).alias("is_edited"), F.col("text"), F.array(*map(F.lit, range(PARTS))).alias("parts")),
        F.struct(F.lit(True).alias("is_edited"), F.col("edited").alias("text"), F.array(F.lit(0)).alias("parts")),
    )
    texts = pairs.select(*keys[:2], "n_chars", F.sha2("edited", 256).alias("edited_sha256"), F.inline(both))
    marked = cut_lineage(fingerprint(texts, keys))
    own = marked.where(~F.col("is_edited") & (F.col("part") == 0)).drop("is_edited", "part")
    edited = marked.where("is_edited").select("doc_id", F.col("fingerprint").alias("edited_fingerprint"))
    following = own.select(F.col("doc_id").alias("next_id"), F.col("fingerprint").alias("next_fingerprint"))
    parts = F.transform(F.array_sort(F.collect_list(F.struct("part", "fingerprint"))), lambda x: x["fingerprint"])
    prints = cut_lineage(marked.where(~F.col("is_edited")).groupBy("doc_id").agg(parts.alias("prints")))
    near = count_near(prints.where(F.col("doc_id") % QUERY_EVERY == 0), prints)

    def shown(column: str) -> Column:
        return F.lpad(F.lower(F.hex(column)), BITS // 4, "0").alias(column)

    return own.join(edited, "doc_id").join(following, "next_id").join(near, "doc_id", "left").select(
        "doc_id", "n_chars", "edited_sha256", shown("fingerprint"), shown("edited_fingerprint"),
        likeness(F.col("fingerprint"), F.col("edited_fingerprint")).alias("near_edited"),
        likeness(F.col("fingerprint"), F.col("next_fingerprint")).alias("near_next"),
        "n_near",
    )
