"""Exact deduplication against grouping in plain Python."""

from __future__ import annotations

import hashlib
import re
from collections import defaultdict

from debtflow.llm import exact_copies

COLUMNS = "doc_id long, text string, page string, bitmap int"


def odd_texts() -> list[tuple]:
    texts = [None, "", " ", "a b", "a  b", "a\n\tb", "a\x0bb", "a\xa0b", " a b", "a b ", "x" * 200_000, "x" * 200_000, "\n"]
    # A third of all rows are copies of one text.
    rows = [(i, t, "p", 1) for i, t in enumerate(texts + ["often"] * 400 + [f"text {i}" for i in range(800)])]
    return [*rows, (5, "a b", "again", 2), (None, "a b", None, None), (None, "no id", None, None)]


def expected_groups(rows: list[tuple]) -> dict[str, list]:
    groups = defaultdict(list)
    for doc_id, text, *_ in rows:
        normal = re.sub(r"[\x20\x09-\x0D]+", " ", text or "")
        groups[hashlib.sha256(normal.encode()).hexdigest()].append(doc_id)
    return groups


def test_copies_match_plain_groups(spark):
    rows = odd_texts()
    documents = spark.createDataFrame(rows, COLUMNS).repartition(5)
    groups = expected_groups(rows)
    found = exact_copies.mark_copies(documents).collect()
    assert len(found) == len(rows)
    assert sum(r.kept for r in found) == len(groups)
    for r in found:
        ids = groups[r.text_sha256]
        assert r.doc_id in ids and r.group_size == len(ids)
        assert r.keep_id == min((i for i in ids if i is not None), default=None)
        assert not r.kept or r.doc_id == r.keep_id


def test_whole_rows_are_kept_once(spark):
    rows = odd_texts()
    documents = spark.createDataFrame(rows, COLUMNS)
    kept = exact_copies.drop_copies(documents)
    assert kept.columns == documents.columns
    ids = [min((i for i in ids if i is not None), default=None) for ids in expected_groups(rows).values()]
    assert sorted(map(str, ids)) == sorted(str(r.doc_id) for r in kept.collect())
    assert exact_copies.drop_copies(documents.where("false")).count() == 0
    assert exact_copies.mark_copies(documents.where("false")).count() == 0


def test_filter_spares_most_unique_texts_and_never_a_copy(spark):
    texts = spark.range(40_000).selectExpr("sha2(string(if(id < 38000, id, id - 500)), 256) AS text_sha256")
    pages = exact_copies.filter_pages(40_000)
    suspects = exact_copies.with_suspicion(texts, exact_copies.repeated_bits(texts, pages), pages).where("suspect")
    assert suspects.join(texts.groupBy("text_sha256").count().where("count > 1"), "text_sha256").count() == 1000
    assert suspects.count() < 2500


def test_full_filter_keeps_the_result(spark, monkeypatch):
    monkeypatch.setattr(exact_copies, "MOST_PAGES", 1)
    documents = spark.range(60_000).selectExpr("id AS doc_id", "string(id div 2) AS text")
    assert exact_copies.mark_copies(documents).where("kept and group_size = 2 and doc_id % 2 = 0").count() == 30_000
