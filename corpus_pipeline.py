"""Turns raw documents into packed training sequences.

Toxic documents go, one document of each group of near duplicates stays,
secrets are blanked out, sources are mixed to their target weights, and what
is left is packed into sequences. Every stage takes the session, the documents
that the stage before kept, and the folder of input tables. All stages but the
last return documents with their columns unchanged.

Rows without a ``doc_id`` pass deduplication and mixing as they are; of rows
that share one, a single row stays.
"""

from __future__ import annotations

import os
import uuid

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from debtflow.config import ensure_checkpoint_dir
from debtflow.llm import mixing, near_duplicates, packing, secrets, toxicity
from debtflow.llm.common import cut_lineage


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the documents that score below ``toxicity.THRESHOLD``; learns from the labelled ones among them.

    Where even an empty text scores higher, the labels tell too little, and only documents with toxic words go.
    """
    model = toxicity.train(docs, spark.read.parquet(f"{sf_dir}/labels.parquet"))
    tagged = docs.withColumn("_found", toxicity.tag(model, F.col("text")))
    clean = F.col("_found.score") < toxicity.THRESHOLD
    if 1 / (1 + np.exp(-model.calibration[0])) >= toxicity.THRESHOLD:
        clean |= F.size("_found.spans") == 0
    return tagged.where(clean).drop("_found")


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the least id of each class of near duplicates."""
    first = near_duplicates.join_similar(docs).where("doc_id = class_id").select("doc_id").distinct()
    return docs.join(first, "doc_id", "left_semi").dropDuplicates(["doc_id"]).unionByName(docs.where("doc_id is null"))


def blank_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace every secret in the texts by a mark, and bring ``n_chars`` up to date."""
    ratios = secrets.train(secrets.labelled_strings(docs))
    clean = docs.withColumn("text", secrets.redacted(ratios, F.col("text")))
    return clean.withColumn("n_chars", F.length("text").cast("long")) if "n_chars" in docs.columns else clean


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Repeat or leave out documents so that each source gets its share of the words."""
    sizes = mixing.document_sizes(docs.where("doc_id is not null"))
    copies = mixing.count_copies(sizes, mixing.source_targets(sizes)).where("copies > 0").select("doc_id", "copies")
    times = docs.join(copies.select("doc_id", F.explode(F.sequence(F.lit(1), F.col("copies"))).alias("_copy")), "doc_id")
    return times.select(*docs.columns).unionByName(docs.where("doc_id is null"))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Where each piece of each document lies in the training sequences."""
    path = os.path.join(os.environ["TOKENIZER_DIR"], packing.TOKENIZER_FILE)
    pieces = packing.tokenized_pieces(docs, path).withColumn("ids_crc32", F.crc32("ids")).drop("ids")
    return packing.pack(cut_lineage(pieces))


STAGES = [
    ("toxicity", drop_toxic),
    ("near_duplicates", drop_near_duplicates),
    ("secrets", blank_secrets),
    ("mixing", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to ``documents``; each result is written to the checkpoint folder and read again."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    folder = f"{ensure_checkpoint_dir(spark)}/corpus-{uuid.uuid4().hex}"
    for name, stage in STAGES:
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{name}")
        docs = spark.read.parquet(f"{folder}/{name}")
    return docs
