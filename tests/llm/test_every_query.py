"""Every query gives one result per document on odd tables and none on empty ones."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from debtflow.llm import (
    fingerprints,
    language,
    line_rules,
    mixing,
    near_duplicates,
    packing,
    quality,
    secrets,
    token_files,
    toxicity,
)

QUERIES = [
    fingerprints.fingerprints,
    language.languages,
    line_rules.line_quality,
    mixing.mixture,
    near_duplicates.near_duplicates,
    packing.packed_documents,
    quality.quality_scores,
    secrets.secret_spans,
    token_files.token_digest,
    toxicity.toxicity_scores,
]


@pytest.mark.parametrize("query", QUERIES, ids=lambda q: q.__name__)
def test_odd_and_empty_tables(spark, odd_folder, empty_folder, query):
    ids = [r.doc_id for r in spark.read.parquet(f"{odd_folder}/documents.parquet").collect()]
    found = query(spark, odd_folder).collect()
    assert sorted({r.doc_id for r in found}) == sorted(ids)
    if query is not packing.packed_documents:
        assert len(found) == len(ids)
    for name in {"score", "predicted", "lang_pred", "kept", "class_id", "taken"} & set(found[0].asDict()):
        assert all(r[name] is not None for r in found)
    assert query(spark, empty_folder).collect() == []


def test_pipeline_drops_what_counts_as_toxic(spark, monkeypatch):
    docs = spark.createDataFrame([(1, 0.29), (2, 0.3), (3, 0.45), (4, 0.9)], "doc_id long, text double")
    monkeypatch.setattr(toxicity, "train", lambda *_: toxicity.ToxicityModel(None, None, [-4.0, 0.0, 0.0]))
    monkeypatch.setattr(toxicity, "tag", lambda _, score: F.struct(score.alias("score")))
    monkeypatch.setattr(type(spark.read), "parquet", lambda *_: None)
    assert [r.doc_id for r in corpus_pipeline.drop_toxic(spark, docs, "").collect()] == [1]


def test_pipeline_keeps_columns_and_one_of_each_group(spark, odd_folder, empty_folder):
    docs = spark.read.parquet(f"{odd_folder}/documents.parquet")
    kept = corpus_pipeline.drop_near_duplicates(spark, docs.union(docs.limit(3)), odd_folder)
    assert kept.columns == docs.columns
    ids = [r.doc_id for r in kept.collect()]
    assert len(ids) == len(set(ids)) == docs.count() - 9
    assert corpus_pipeline.run(spark, odd_folder).count() > 0
    assert corpus_pipeline.run(spark, empty_folder).count() == 0
