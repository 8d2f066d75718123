"""Exact deduplication: of documents with equal texts, the one with the least id stays.

Texts are equal when they are identical once every run of white space is one
space; a null text counts as empty. Two Bloom filters find the texts that may
occur more than once: the first pass over the hashes sets bits, and bits that
are set again go to the second filter. In the second pass only rows whose bits
all lie in the second filter are shuffled and grouped; all others are unique
for certain and pass straight through.

The filter grows with the number of documents up to ``MOST_PAGES``. Beyond that
more unique rows take the way through the shuffle; the result stays exact.

Only DataFrame functions are used. Repeated rows count as copies of each other,
of which one stays; rows with an id stay before rows without one.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from debtflow.llm.common import cut_lineage

#: Bits of a filter page, as Spark's bitmap functions have them, and bits that each text sets in its page.
PAGE_BITS = 32768
BITS_PER_TEXT = 2
#: Filter bits for each document, and the most pages, of 4 KB each, that are broadcast (256 MB).
FILTER_BITS_PER_DOCUMENT = 16
MOST_PAGES = 1 << 16
#: Groups that hold more than one row in so many are fewer than this, so their list can be broadcast.
LARGE_GROUPS = 1000


def text_digest(text: Column) -> Column:
    """SHA-256, in lowercase hex, of the text with every run of white space as one space."""
    # Single spaces, which most runs are, stay as they are.
    runs = r"[\x09-\x0D][\x20\x09-\x0D]*|\x20[\x20\x09-\x0D]+"
    return F.sha2(F.regexp_replace(F.coalesce(text, F.lit("")), runs, " "), 256)


def _page(digest: Column, pages: int) -> Column:
    return F.pmod(F.xxhash64(digest), F.lit(pages)).cast("int")


def _bits(digest: Column) -> list[Column]:
    second = F.xxhash64(digest, F.lit(1))
    return [F.shiftrightunsigned(second, 15 * k).bitwiseAND(F.lit(PAGE_BITS - 1)) for k in range(BITS_PER_TEXT)]


def filter_pages(documents: int) -> int:
    """Pages of the filter for so many documents."""
    return min(MOST_PAGES, 1 + documents * FILTER_BITS_PER_DOCUMENT // PAGE_BITS)


def repeated_bits(digests: DataFrame, pages: int) -> DataFrame:
    """The second filter: ``page`` and a bitmap of the bits that ``text_sha256`` sets more than once."""
    digest = F.col("text_sha256")
    bits = digests.select(_page(digest, pages).alias("page"), F.explode(F.array(*_bits(digest))).alias("bit"))
    again = bits.groupBy("page", "bit").agg(F.count("*").alias("times")).where("times > 1")
    return again.repartition("page").groupBy("page").agg(F.bitmap_construct_agg("bit").alias("bitmap"))


def with_suspicion(rows: DataFrame, repeated: DataFrame, pages: int) -> DataFrame:
    """Add ``suspect``: whether ``text_sha256`` may occur more than once. False is certain."""

    def is_set(bit: Column) -> Column:
        byte = F.substring("bitmap", (F.shiftright(bit, 3) + 1).cast("int"), F.lit(1))
        value = F.conv(F.hex(byte), 16, 10).cast("int")
        return F.call_function("shiftright", value, bit.bitwiseAND(F.lit(7)).cast("int")).bitwiseAND(F.lit(1)) == 1

    every = reduce(Column.__and__, map(is_set, _bits(F.col("text_sha256"))))
    suspect = F.coalesce(every, F.lit(False))
    paged = rows.withColumn("page", _page(F.col("text_sha256"), pages))
    return paged.join(F.broadcast(repeated), "page", "left").withColumn("suspect", suspect).drop("page", "bitmap")


def mark_copies(documents: DataFrame) -> DataFrame:
    """One row per document: ``doc_id, keep_id, group_size, kept, text_sha256``."""
    digests = documents.select("doc_id", text_digest(F.col("text")).alias("text_sha256"))
    digests = cut_lineage(digests.withColumn("row", F.monotonically_increasing_id()))
    total = digests.count()
    pages = filter_pages(total)
    rows = with_suspicion(digests, repeated_bits(digests, pages), pages)
    unique = rows.where("not suspect").selectExpr("doc_id", "doc_id AS keep_id", "1L AS group_size", "true AS kept", "text_sha256")

    suspects = rows.where("suspect").drop("suspect")
    first = F.min(F.struct(F.col("doc_id").isNull(), "doc_id", "row"))
    groups = cut_lineage(suspects.groupBy("text_sha256").agg(first.alias("first"), F.count("*").alias("group_size")))
    large = F.broadcast(groups.where(F.col("group_size") * LARGE_GROUPS > total))
    small = groups.where(F.col("group_size") * LARGE_GROUPS <= total)
    of_large = suspects.join(large, "text_sha256")
    of_small = suspects.join(large, "text_sha256", "left_anti").join(small, "text_sha256")
    grouped = of_large.unionByName(of_small).select(
        "doc_id", F.col("first.doc_id").alias("keep_id"), "group_size", (F.col("row") == F.col("first.row")).alias("kept"), "text_sha256"
    )
    return unique.unionByName(grouped)


def drop_copies(documents: DataFrame) -> DataFrame:
    """The documents that stay, with all their columns; only rows that may have a copy are shuffled."""
    digest = text_digest(F.col("text"))
    digests = cut_lineage(documents.select(digest.alias("text_sha256")))
    pages = filter_pages(digests.count())
    rows = documents.select(F.struct(*documents.columns).alias("document"), digest.alias("text_sha256"))
    rows = with_suspicion(rows, repeated_bits(digests, pages), pages)
    # Equal texts can differ in white space, so the order needs the text to have one result.
    order = F.struct(F.col("document.doc_id").isNull(), "document.doc_id", F.xxhash64("document"))
    first = rows.where("suspect").groupBy("text_sha256").agg(F.min_by("document", order).alias("document"))
    return rows.where("not suspect").select("document.*").unionByName(first.select("document.*"))


def exact_copies(spark: SparkSession, folder: str) -> DataFrame:
    """For every document, which one of its group of equal texts stays, and the group's size."""
    return mark_copies(spark.read.parquet(f"{folder}/documents.parquet"))
