"""Trained operators on documents that they did not learn from."""

from __future__ import annotations

from debtflow.llm import language, quality, toxicity


def test_language(spark, data_root):
    folder = str(data_root / "sf0.01")
    truth = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "lang")
    found = language.languages(spark, folder).where("held_out").join(truth, "doc_id").toPandas()
    assert (found.lang == found.lang_pred).mean() > 0.95


def test_quality_and_toxicity(spark, data_root):
    folder = str(data_root / "sf0.1")
    labels = spark.read.parquet(f"{folder}/labels.parquet")
    for query, label in ((quality.quality_scores, "quality"), (toxicity.toxicity_scores, "toxic")):
        found = query(spark, folder).where("held_out").join(labels, "doc_id").toPandas()
        ranks, good = found.score.rank(), found[label] == 1
        pairs = good.sum() * (~good).sum()
        area = (ranks[good].sum() - good.sum() * (good.sum() + 1) / 2) / pairs
        assert area > 0.95, (label, area)
        assert (found.predicted == found[label]).mean() > 0.93
