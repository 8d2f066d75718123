"""Helpers shared by the text operators: samples, lineage cuts, ranks within skewed groups."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from debtflow.config import ensure_checkpoint_dir

#: Characters that separate words: space, tab, line feed, vertical tab, form feed, carriage return.
SPACE = r"[\x20\x09-\x0D]"
WORD = r"[^\x20\x09-\x0D]+"
#: Words that are compared together wherever texts are compared by word sequences.
WINDOW = 5


def cut_lineage(df: DataFrame) -> DataFrame:
    """Write ``df`` to the shared checkpoint folder and continue from the written copy."""
    ensure_checkpoint_dir(df.sparkSession)
    return df.checkpoint()


def crc_fold(doc_id: str, folds: int) -> Column:
    """Fold of a document: CRC-32 of its id as text, modulo ``folds``."""
    return F.crc32(F.col(doc_id).cast("string").cast("binary")) % folds


def array_from(array: Column, start: int) -> Column:
    """The array from its ``start``-th entry (from 1) on; empty when it is shorter."""
    return F.slice(array, start, F.greatest(F.size(array) - (start - 1), F.lit(0)))


def with_windows(df: DataFrame) -> DataFrame:
    """Replace ``words`` by ``windows``: the 64-bit hash of every five consecutive words."""

    def both(a: Column, b: Column) -> Column:
        return F.xxhash64(a, b)

    return (
        df.withColumn("hashes", F.transform("words", lambda w: F.xxhash64(w)))
        .withColumn("pairs", F.zip_with("hashes", array_from(F.col("hashes"), 2), both))
        .withColumn("fours", F.zip_with("pairs", array_from(F.col("pairs"), 3), both))
        .withColumn("fives", F.zip_with("fours", array_from(F.col("hashes"), WINDOW), both))
        .withColumn("windows", F.slice("fives", 1, F.greatest(F.size("hashes") - (WINDOW - 1), F.lit(0))))
        .drop("words", "hashes", "pairs", "fours", "fives")
    )


def labelled_sample(
    documents: DataFrame, labels: DataFrame, label: str, per_label: int, tasks: int = 8
) -> DataFrame:
    """Whole texts of at most ``per_label`` labelled documents of each label value.

    Takes those with the lowest hash of ``doc_id``, so reruns agree; rows
    without an id, text or label are left out. Of near copies, recognised by
    their highest three-word hash, mostly the one with the lowest hash stays, so
    that a copied document does not pass for many. Returns ``text, label, weight``, where ``weight`` is
    how many labelled documents one sampled row stands for.
    """
    known = labels.select("doc_id", F.col(label).alias("label")).dropna().dropDuplicates(["doc_id"])
    sizes = known.groupBy("label").agg(F.count("*").alias("n"))
    # One row per label value, so the sizes can be broadcast. Hashes below twice the wanted share hold the lowest ones, so only few ids are ranked.
    place = F.pmod(F.xxhash64("doc_id"), F.lit(1 << 32)) / float(1 << 32)
    few = known.withColumn("place", place).join(F.broadcast(sizes), "label").where(F.col("place") * F.col("n") <= 2 * per_label + 50)
    order = Window.partitionBy("label").orderBy("place", "doc_id")
    picked = few.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= per_label).select(
        "doc_id", "label", "place", F.greatest(F.col("n") / per_label, F.lit(1.0)).alias("weight")
    )
    texts = documents.select("doc_id", "text").where("text is not null")
    words = F.split("text", f"{SPACE}+")
    sampled = texts.join(F.broadcast(picked), "doc_id").withColumn("words", words)
    threes = F.transform("words", lambda w, i: F.xxhash64(w, F.get("words", i + 1), F.get("words", i + 2)))
    lowest = F.min_by(F.struct("text", "weight"), F.struct("place", "doc_id", "text")).alias("kept")
    different = sampled.groupBy("label", F.array_max(threes).alias("sketch")).agg(lowest)
    return cut_lineage(different.select("kept.text", "label", "kept.weight").repartition(tasks))


def running_position(
    df: DataFrame,
    group: list[str],
    bucket: str,
    order: list[Column],
    value: str,
    into: str,
    rows_per_shard: int = 2000,
) -> DataFrame:
    """Add ``into``: the sum of ``value`` over all earlier rows of the same ``group``.

    Rows are ordered by ``bucket`` (a coarse, null-free integer), then by hashed
    shard, then by ``order``. A bucket that holds many rows is split into as many
    shards as its size asks for, each summed on its own; only one total per shard
    is summed along the whole group. So a group may hold any share of the rows.
    """
    keys = [*group, bucket]
    tie = F.xxhash64(*[c for c in df.columns if c not in keys])
    sizes = df.groupBy(*keys).agg((1 + F.floor(F.count("*") / rows_per_shard)).alias("_shards"))
    sharded = _join_null_safe(df, sizes, keys).withColumn("_shard", F.pmod(tie, F.col("_shards")))
    inside = Window.partitionBy(*keys, "_shard").orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    along = Window.partitionBy(*group).orderBy(bucket, "_shard").rowsBetween(Window.unboundedPreceding, -1)
    totals = sharded.groupBy(*keys, "_shard").agg(F.sum(value).alias("_total"))
    bases = totals.withColumn("_base", F.coalesce(F.sum("_total").over(along), F.lit(0))).drop("_total")
    placed = sharded.withColumn("_inside", F.coalesce(F.sum(value).over(inside), F.lit(0)))
    return (
        _join_null_safe(placed, bases, [*keys, "_shard"])
        .withColumn(into, F.col("_base") + F.col("_inside"))
        .drop("_shards", "_shard", "_base", "_inside")
    )


def _join_null_safe(left: DataFrame, right: DataFrame, keys: list[str]) -> DataFrame:
    """Inner join on ``keys`` where null equals null; keeps the left side's key columns."""
    renamed = right.select(*[F.col(c).alias(f"_k_{c}" if c in keys else c) for c in right.columns])
    same = [left[c].eqNullSafe(renamed[f"_k_{c}"]) for c in keys]
    condition = same[0]
    for one in same[1:]:
        condition = condition & one
    return left.join(renamed, condition).drop(*[f"_k_{c}" for c in keys])
