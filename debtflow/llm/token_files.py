"""Token ids of a corpus in compressed files, in ascending order of ``doc_id``.

The files form a Parquet table, so any store that Spark reaches can hold it.
Each row is one block of whole documents, coded by :mod:`range_coder`, and can
be read alone:

* ``shard``, ``first``: part of the corpus (in order), and ids in that part before the block;
* ``doc_ids``, ``lengths``: the block's documents and how many ids each has;
* ``block``: the coded ids, with their checksum.

Every document ends with ``END_ID``, so an empty or null text has one id.
Repeated ids stay separate documents, next to each other; null ids come first.
"""

from __future__ import annotations

import os
import uuid

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from debtflow.config import ensure_checkpoint_dir
from debtflow.llm.encoding import WordEncoder
from debtflow.llm.range_coder import decode_block, encode_block
from debtflow.llm.tokens import slices

END_ID = 0
#: A block is closed at this many ids; only a longer document makes a larger one.
BLOCK_IDS = 1 << 20
TOKENIZER_FILE = "byte_bpe_50k.json"


def write_token_files(documents: DataFrame, path: str, tokenizer_path: str) -> None:
    """Tokenize ``text``, append ``END_ID`` to every document and write the files to ``path``."""
    encoder, end = WordEncoder(tokenizer_path), np.array([END_ID], "<u4").tobytes()
    kind = documents.schema["doc_id"].dataType.simpleString()

    def blocks(batches):
        shard, first = TaskContext.get().partitionId(), 0
        doc_ids, texts, held = [], [], 0

        def block() -> pa.RecordBatch:
            ids = np.frombuffer(b"".join(texts), "<u4")
            row = [shard, first, doc_ids, [len(t) // 4 for t in texts], encode_block(ids)]
            types = [pa.int32(), pa.int64(), pa.list_(id_type), pa.list_(pa.int64()), pa.binary()]
            names = ["shard", "first", "doc_ids", "lengths", "block"]
            return pa.RecordBatch.from_arrays([pa.array([x], t) for x, t in zip(row, types, strict=True)], names)

        for batch in batches:
            id_type, at = batch.column(0).type, 0
            for part in slices(batch.column(1)):
                for doc_id, ids in zip(batch.column(0).slice(at, len(part)).to_pylist(), encoder.encode(part.to_pylist()), strict=True):
                    doc_ids.append(doc_id)
                    texts.append(ids + end)
                    held += len(texts[-1]) // 4
                    if held >= BLOCK_IDS:
                        yield block()
                        first, doc_ids, texts, held = first + held, [], [], 0
                at += len(part)
        if texts:
            yield block()

    ordered = documents.select("doc_id", "text").repartitionByRange("doc_id").sortWithinPartitions("doc_id")
    schema = f"shard int, first long, doc_ids array<{kind}>, lengths array<long>, block binary"
    ordered.mapInArrow(blocks, schema).write.parquet(path)


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """``doc_id, start, n_tokens, ids`` of every document; ``start`` counts the ids of all documents before it.

    ``ids`` are little-endian unsigned 32-bit integers. A damaged block fails the job.
    """
    files = spark.read.parquet(path)
    sizes = files.groupBy("shard").agg(F.sum(F.aggregate("lengths", F.lit(0).cast("long"), lambda n, x: n + x)).alias("n"))
    # One row per written partition, so a single task can add them up.
    before = Window.orderBy("shard").rowsBetween(Window.unboundedPreceding, -1)
    bases = sizes.select("shard", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("base"))
    kind = files.schema["doc_ids"].dataType.elementType.simpleString()

    def documents(batches):
        for batch in batches:
            for row in range(batch.num_rows):
                first, doc_ids, lengths, block = (batch.column(k).slice(row, 1) for k in range(4))
                ends = np.cumsum(lengths.flatten().to_numpy())
                data = pa.py_buffer(decode_block(block[0].as_py()).tobytes())
                cuts = pa.array(np.concatenate([[0], 4 * ends]), pa.int64()).buffers()[1]
                ids = pa.Array.from_buffers(pa.large_binary(), len(ends), [None, cuts, data]).cast(pa.binary())
                starts = first[0].as_py() + np.concatenate([[0], ends[:-1]])
                yield pa.RecordBatch.from_arrays(
                    [doc_ids.flatten(), pa.array(starts), lengths.flatten(), ids], ["doc_id", "start", "n_tokens", "ids"]
                )

    placed = files.join(F.broadcast(bases), "shard").select((F.col("base") + F.col("first")).alias("first"), "doc_ids", "lengths", "block")
    return placed.mapInArrow(documents, f"doc_id {kind}, start long, n_tokens long, ids binary")


def token_digest(spark: SparkSession, folder: str, tokenizer_folder: str | None = None) -> DataFrame:
    """Write the token files of all documents to the checkpoint folder, read them back and sum up each document."""
    path = f"{ensure_checkpoint_dir(spark)}/token-files-{uuid.uuid4().hex}"
    tokenizer = os.path.join(tokenizer_folder or os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)
    write_token_files(spark.read.parquet(f"{folder}/documents.parquet"), path, tokenizer)
    return read_token_files(spark, path).select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))
