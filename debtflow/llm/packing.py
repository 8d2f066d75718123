"""Packing of tokenized documents into fixed-length sequences by cutting-stock column generation.

A document longer than a sequence is cut into full sequences and one rest.
The lengths of all pieces form a histogram of size classes. A linear program
finds how often to use which pattern (how many pieces of each class share a
sequence); new patterns come from a knapsack over the classes, priced by the
program's dual values, until none improves it. Whole multiples of the patterns
are then given to the pieces by their rank within their class, and what
rounding leaves over is packed first-fit.

The histogram has ``CLASSES`` entries at most whatever the input's size, so only
it and the patterns pass through the driver.
"""

from __future__ import annotations

import os
from collections import Counter
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from debtflow.llm.common import cut_lineage, running_position
from debtflow.llm.encoding import WordEncoder
from debtflow.llm.tokens import slices

SEQUENCE_TOKENS = 4096
CLASSES = 256
END_ID = 2
TOKENIZER_FILE = "word_bpe_49k.json"


class Pattern(NamedTuple):
    """A way to fill a sequence: pieces by size class, and how many sequences are filled so."""

    pieces: dict[int, int]
    sequences: int


def best_pattern(sizes: np.ndarray, values: np.ndarray, room: int) -> tuple[float, np.ndarray]:
    """Most valuable multiset of pieces that fits ``room``, by dynamic programming."""
    best, choice = np.zeros(room + 1), np.full(room + 1, -1)
    for r in range(1, room + 1):
        fits = sizes <= r
        gain = np.where(fits, values + best[np.where(fits, r - sizes, 0)], -1)
        k = int(gain.argmax())
        best[r], choice[r] = (gain[k], k) if gain[k] > best[r - 1] else (best[r - 1], -1)
    counts, r = np.zeros(len(sizes)), room
    while r > 0:
        if choice[r] < 0:
            r -= 1
        else:
            counts[choice[r]] += 1
            r -= sizes[choice[r]]
    return float(best[room]), counts


def cutting_stock(demand: dict[int, int], room: int = CLASSES) -> list[Pattern]:
    """Patterns that pack ``demand`` (pieces by size in units) into few sequences of ``room`` units."""
    if not demand:
        return []
    sizes = np.array(sorted(demand))
    wanted = np.array([demand[s] for s in sizes.tolist()], float)
    columns = np.diag((room // sizes).astype(float))
    used = wanted / np.diag(columns)
    while True:
        prices = np.linalg.solve(columns.T, np.ones(len(sizes)))
        value, pattern = best_pattern(sizes, prices, room)
        if value <= 1 + 1e-7:
            break
        change = np.linalg.solve(columns, pattern)
        ratio = np.where(change > 1e-9, np.maximum(used, 0) / np.where(change > 1e-9, change, 1), np.inf)
        leaving = int(ratio.argmin())
        columns[:, leaving] = pattern
        used = np.linalg.solve(columns, wanted)
    times = np.floor(used + 1e-6)
    left = wanted - columns @ times
    while (left < 0).any():
        times[int(np.argmax((columns[left < 0] > 0).any(axis=0) * times))] -= 1
        left = wanted - columns @ times
    patterns = [
        Pattern({int(s): int(n) for s, n in zip(sizes, column, strict=True) if n}, int(t))
        for column, t in zip(columns.T, times, strict=True)
        if t
    ]
    rest = np.repeat(sizes, left.astype(int))[::-1].tolist()
    return patterns + [Pattern(dict(Counter(bin_)), 1) for bin_ in first_fit(rest, room)]


def first_fit(sizes: list[int], room: int) -> list[list[int]]:
    """Put each size into the first bin with room for it, in the order given."""
    bins: list[list[int]] = []
    free = np.zeros(len(sizes), int)
    for size in sizes:
        fits = free[: len(bins)] >= size
        k = int(fits.argmax()) if fits.any() else len(bins)
        if k == len(bins):
            bins.append([])
            free[k] = room
        bins[k].append(size)
        free[k] -= size
    return bins


def _slots(patterns: list[Pattern]) -> list[tuple[int, int, int, int, int]]:
    """Ranks of each class that a pattern takes: class, first and end rank, pieces a sequence, first sequence."""
    taken, rows, first = Counter(), [], 0
    for pattern in patterns:
        for size, n in pattern.pieces.items():
            rows.append((size, taken[size], taken[size] + n * pattern.sequences, n, first))
            taken[size] += n * pattern.sequences
        first += pattern.sequences
    return rows


def tokenized_pieces(documents: DataFrame, tokenizer_path: str, tokens: int = SEQUENCE_TOKENS) -> DataFrame:
    """Pieces of at most ``tokens`` ids: ``doc_id, start, length, doc_tokens`` and ``ids`` (32-bit, little-endian).

    Every document ends with id ``END_ID``, so an empty or null text is one piece of one id.
    """
    encoder, end = WordEncoder(tokenizer_path), np.array([END_ID], "<u4").tobytes()
    fields = ["doc_id", "start", "length", "doc_tokens", "ids"]

    def pieces(batches):
        for batch in batches:
            at = 0
            for texts in slices(batch.column(1)):
                rows = []
                for doc_id, ids in zip(batch.column(0).slice(at, len(texts)).to_pylist(), encoder.encode(texts.to_pylist()), strict=True):
                    ids += end
                    n = len(ids) // 4
                    rows += [(doc_id, k, min(tokens, n - k), n, ids[4 * k : 4 * (k + tokens)]) for k in range(0, n, tokens)]
                at += len(texts)
                types = [batch.column(0).type, pa.int64(), pa.int64(), pa.int64(), pa.binary()]
                columns = zip(*rows, strict=True) if rows else [[]] * len(fields)
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types, strict=True)], fields)

    kind = documents.schema["doc_id"].dataType.simpleString()
    schema = f"doc_id {kind}, start long, length long, doc_tokens long, ids binary"
    return documents.select("doc_id", "text").mapInArrow(pieces, schema)


def pack(pieces: DataFrame, tokens: int = SEQUENCE_TOKENS) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to pieces that have ``doc_id``, ``start`` and ``length``.

    ``pieces`` is read several times and should be a written table. Offsets in a
    sequence have no gaps. Repeated rows are packed as separate pieces.
    """
    unit = -(-tokens // CLASSES)
    sized = pieces.withColumn("_class", F.ceil(F.col("length") / unit).cast("int"))
    demand = {r["_class"]: r["count"] for r in sized.groupBy("_class").count().collect()}
    slots = pieces.sparkSession.createDataFrame(
        _slots(cutting_stock(demand, tokens // unit)), "_size int, _from long, _to long, _each long, _first long"
    )
    ranked = running_position(
        sized.withColumn("_bucket", F.lit(0)).withColumn("_one", F.lit(1)),
        ["_class"], "_bucket", [F.col("length"), F.xxhash64("doc_id", "start")], "_one", "_rank",
    )
    # There are no more slots than patterns times classes, whatever the number of pieces.
    placed = ranked.join(
        F.broadcast(slots),
        (F.col("_class") == F.col("_size")) & (F.col("_rank") >= F.col("_from")) & (F.col("_rank") < F.col("_to")),
    ).withColumn("sequence_id", F.expr("_first + (_rank - _from) div _each"))
    before = Window.partitionBy("sequence_id").orderBy(F.desc("_class"), "_rank").rowsBetween(Window.unboundedPreceding, -1)
    return placed.withColumn("offset", F.coalesce(F.sum("length").over(before), F.lit(0))).select(
        *pieces.columns, "sequence_id", "offset"
    )


def packed_documents(spark: SparkSession, folder: str, tokenizer_folder: str | None = None) -> DataFrame:
    """Where every piece of every document lies in the packed sequences."""
    path = os.path.join(tokenizer_folder or os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)
    pieces = tokenized_pieces(spark.read.parquet(f"{folder}/documents.parquet"), path)
    digest = pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens")
    return pack(cut_lineage(digest))
