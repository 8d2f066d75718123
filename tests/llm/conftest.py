"""Small document tables written for the tests."""

from __future__ import annotations

import random

import pytest

COLUMNS = "doc_id long, text string, lang string, source string, n_chars long, score double, copies int, size string"


def sentence(rng: random.Random, n: int) -> str:
    return " ".join("".join(rng.choices("abcdefghij", k=rng.randint(1, 6))) for _ in range(n))


def odd_rows() -> list[tuple]:
    """Null, empty, blank, very long, copied, nearly copied and repetitive texts."""
    rng = random.Random(4)
    base = [sentence(rng, 120) for _ in range(12)]
    texts = [None, "", " \n\t ", "x", "one two three", "Ünï çôdé ☃ 𝄞 words\nand  more   space \n\n", sentence(rng, 30_000)]
    texts += base + base[:4] + [t.replace(" ", "  ", 1) for t in base[4:6]] + [f"{t} tail" for t in base[6:9]]
    texts += ["same line here\n" * 30, "again and again and again and again and again and again " * 8]
    rows = [(i, t, None if i % 7 == 3 else "en", None if i % 5 == 2 else f"s{i % 3}") for i, t in enumerate(texts)]
    return [(*r, 0 if r[1] is None else len(r[1]), 0.5, 1, "big") for r in rows]


def write(spark, folder, rows: list[tuple], labels: list[tuple]) -> str:
    spark.createDataFrame(rows, COLUMNS).repartition(3).write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(f"{folder}/labels.parquet")
    return str(folder)


@pytest.fixture(scope="session")
def odd_folder(spark, tmp_path_factory) -> str:
    labels = [(i, i % 2, (i // 2) % 2) for i in range(20)] + [(3, None, None), (999, 1, 1), (5, 1, 0)]
    return write(spark, tmp_path_factory.mktemp("odd"), odd_rows(), labels)


@pytest.fixture(scope="session")
def empty_folder(spark, tmp_path_factory) -> str:
    return write(spark, tmp_path_factory.mktemp("empty"), [], [])
