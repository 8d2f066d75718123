"""Quality rules: text statistics of each document and how often its lines recur on its host.

Lines are compared by the hash of their normalised form (trimmed, lower case).
A line that many different documents of one host carry is boilerplate and is
removed; a document that loses most of its characters that way is depleted
and rejected. How many are many grows with the host, so that ordinary short lines
do not become boilerplate on a large one. Whole copies of a document count once,
so a document that was copied often is not taken for boilerplate.

Only DataFrame functions are used. A null text has no words and no lines, a
null host is a host of its own, and repeated rows each get their own result.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from debtflow.llm.common import SPACE, WINDOW, array_from, cut_lineage, with_windows

#: A line is boilerplate when more different documents of a host than this, and more than this share of them, carry it.
MOST_DOCUMENTS_PER_LINE = 50
MOST_SHARE_OF_HOST = 0.01
#: A document is depleted when less than this share of the characters of its lines is left.
LEAST_SHARE_LEFT = 0.3
LEAST_WORDS = 10
MOST_PERCENT_REPEATED = 20
SYMBOLS = r"[#*$%&|<>]"


def _with_repeated_words(df: DataFrame) -> DataFrame:
    """Replace ``windows`` by ``n_repeat_words``: words in windows that the text holds twice or more.

    Sorting (hash, position) pairs puts equal windows side by side. A repeated
    window then covers the words up to the next repeated one, five at most.
    Texts without a repeated window, most of them, skip the sort.
    """
    placed = F.transform("windows", lambda h, i: F.struct(h.alias("hash"), i.alias("at")))
    repeats = F.size(F.array_distinct("windows")) < F.size("windows")
    none = F.array().cast("array<struct<hash:bigint,at:int>>")

    def repeated(window: Column, i: Column) -> Column:
        same = [window["hash"].eqNullSafe(F.get("placed", i + step)["hash"]) for step in (-1, 1)]
        return same[0] | same[1]

    covered = F.zip_with("at", array_from(F.col("at"), 2), lambda a, b: F.least(b - a, F.lit(WINDOW)))
    return (
        df.withColumn("placed", F.when(repeats, F.sort_array(placed)).otherwise(none))
        .withColumn("at", F.sort_array(F.transform(F.filter("placed", repeated), lambda w: w["at"])))
        .withColumn("n_repeat_words", F.aggregate(covered, F.lit(0).cast("long"), lambda n, c: n + c))
        .drop("windows", "placed", "at")
    )


def has_word(line: Column) -> Column:
    return line.rlike(r"[^\x20\x09-\x0D]")


def line_hash(line: Column) -> Column:
    """Hash of a line's normalised form."""
    return F.xxhash64(F.lower(F.trim(line)))


def text_statistics(documents: DataFrame) -> DataFrame:
    """One row per document: word, symbol and repetition counts, and its lines.

    ``lines`` holds the hash of each normalised line with a word, and its characters.
    """
    text = F.coalesce("text", F.lit(""))
    with_word = F.filter(F.split(text, "\n"), has_word)
    split = documents.select(
        "doc_id",
        F.xxhash64("text").alias("copy"),
        F.xxhash64("source").alias("host"),
        F.array_remove(F.split(text, f"{SPACE}+"), "").alias("words"),
        with_word.alias("text_lines"),
        F.regexp_count(text, F.lit(SYMBOLS)).cast("long").alias("n_symbols"),
    )

    def line(x: Column) -> Column:
        return F.struct(line_hash(x).alias("line"), F.length(x).alias("chars"))

    counted = split.select(
        "doc_id",
        "copy",
        "host",
        "words",
        F.size("words").cast("long").alias("n_words"),
        F.length(F.array_join("words", "")).cast("long").alias("word_chars"),
        "n_symbols",
        (F.size("text_lines") - F.size(F.array_distinct("text_lines"))).cast("long").alias("n_dup_lines"),
        F.transform("text_lines", line).alias("lines"),
    )
    return _with_repeated_words(with_windows(counted))


def boilerplate(
    lines: DataFrame, most_documents: int = MOST_DOCUMENTS_PER_LINE, most_share: float = MOST_SHARE_OF_HOST
) -> DataFrame:
    """``host, line`` of the lines that too many documents carry, from ``host, copy, line`` of all documents."""
    carriers = lines.select("host", "line", "copy").distinct().groupBy("host", "line").count()
    sizes = lines.select("host", "copy").distinct().groupBy("host").agg(F.count("*").alias("documents"))
    often = carriers.where(F.col("count") > most_documents).join(sizes, "host")
    return often.where(F.col("count") > most_share * F.col("documents")).select("host", "line")


def without_boilerplate(
    documents: DataFrame, most_documents: int = MOST_DOCUMENTS_PER_LINE, most_share: float = MOST_SHARE_OF_HOST
) -> DataFrame:
    """The documents with their columns, their texts without boilerplate lines; other texts stay as they are."""
    split = F.split("text", "\n")
    keyed = documents.withColumns({"_host": F.xxhash64("source"), "_copy": F.xxhash64("text")})
    found = F.explode(F.array_distinct(F.transform(F.filter(split, has_word), line_hash))).alias("line")
    lines = cut_lineage(keyed.select(F.col("_host").alias("host"), F.col("_copy").alias("copy"), found).distinct())
    removed = lines.join(boilerplate(lines, most_documents, most_share), ["host", "line"]).groupBy("host", "copy").agg(
        F.collect_list("line").alias("_removed")
    )
    removed = removed.withColumnsRenamed({"host": "_host", "copy": "_copy"})
    left = F.array_join(F.filter(split, lambda x: ~has_word(x) | ~F.array_contains("_removed", line_hash(x))), "\n")
    text = F.when(F.col("_removed").isNull(), F.col("text")).otherwise(left)
    return keyed.join(removed, ["_host", "_copy"], "left").withColumn("text", text).select(*documents.columns)


def judge(
    statistics: DataFrame,
    most_documents: int = MOST_DOCUMENTS_PER_LINE,
    least_share: float = LEAST_SHARE_LEFT,
    most_share: float = MOST_SHARE_OF_HOST,
) -> DataFrame:
    """Add ``share_left`` (characters outside boilerplate lines) and ``kept`` to :func:`text_statistics`."""
    rows = cut_lineage(statistics.withColumn("row", F.monotonically_increasing_id()))
    lines = rows.select("row", "host", "copy", F.explode("lines").alias("x")).select("row", "host", "copy", "x.line", "x.chars")
    lost = lines.join(boilerplate(lines, most_documents, most_share), ["host", "line"]).groupBy("row").agg(F.sum("chars").alias("lost"))
    total = F.aggregate("lines", F.lit(0).cast("long"), lambda n, x: n + x["chars"])
    left = 1 - F.coalesce(F.col("lost"), F.lit(0)) / F.greatest(total, F.lit(1))
    failed = (F.col("n_words") < LEAST_WORDS) | (
        100 * F.col("n_repeat_words") > MOST_PERCENT_REPEATED * F.col("n_words")
    )
    return (
        rows.join(lost, "row", "left")
        .withColumn("base_failed", failed)
        .withColumn("share_left", left)
        .withColumn("kept", ~failed & (left >= least_share))
        .drop("row", "host", "copy", "lines", "lost")
    )


def line_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Statistics and verdict for every document, with ``source`` as its host."""
    judged = judge(text_statistics(spark.read.parquet(f"{folder}/documents.parquet")))
    return judged.select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", "share_left"
    )
