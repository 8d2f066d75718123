"""Spelling variants against a search that tries every edit."""

from __future__ import annotations

import random
from collections import Counter

import pytest

from debtflow.llm import spelling


def edits(word: str, letters: set[str]) -> set[str]:
    splits = [(word[:i], word[i:]) for i in range(len(word) + 1)]
    found = {a + b[1:] for a, b in splits if b} | {a + c + b[1:] for a, b in splits if b for c in letters}
    return (found | {a + c + b for a, b in splits for c in letters}) - {word}


def expected_variants(counts: dict[str, int]) -> dict[str, tuple]:
    letters, forms, near = set("".join(counts)), {}, {}
    for word, n in counts.items():
        near[word] = edits(word, letters) & counts.keys()
        best = min(near[word], key=lambda w: (-counts[w], w), default=None)
        forms[word] = best if best is not None and counts[best] >= 10 * n else None

    def root(word: str) -> str:
        return word if forms[word] is None else root(forms[word])

    return {w: (w, forms[w], root(w), n, len(near[w]), counts.get(forms[w])) for w, n in counts.items()}


def made_up_counts() -> dict[str, int]:
    rng, counts = random.Random(3), Counter()
    for _ in range(150):
        word = "".join(rng.choices("abcdeéxz", k=rng.randint(7, 12)))
        counts[word] = n = 10 ** rng.randint(0, 5)
        for variant in rng.sample(sorted(edits(word, set("abcdeéxz"))), 8):
            counts[variant] = max(1, n // rng.choice((1, 9, 10, 200)))
    # Long words, words whose letter counts exceed a byte, equal counts, and other scripts.
    counts |= {"a" * 300: 40, "a" * 301: 4, "a" * 299 + "b": 4, "слово": 50, "слава": 5, "слови": 5, "x": 7}
    return dict(counts)


@pytest.mark.parametrize("cell_words,leaf_words", [(50_000, 128), (40, 4)])
def test_variants_match_every_edit(spark, monkeypatch, cell_words, leaf_words):
    monkeypatch.setattr(spelling, "CELL_WORDS", cell_words)
    monkeypatch.setattr(spelling, "LEAF_WORDS", leaf_words)
    counts = made_up_counts()
    table = spark.createDataFrame([*counts.items(), (None, 5), ("", 5)], "word string, n long")
    found = spelling.spelling_variants(table).collect()
    assert {r.word: tuple(r) for r in found} == expected_variants(counts)
    assert len(found) == len(counts)
    assert spelling.spelling_variants(table.where("false")).collect() == []


def test_words_are_counted_in_whole_texts(spark):
    rows = [(1, "Straße, STRASSE! straße×x"), (2, "ÉCOLE école" + " école" * 50_000), (3, None), (4, ""), (4, "école")]
    words = spelling.document_words(spark.createDataFrame(rows, "doc_id long, text string"), 5)
    found = {r.word: r.n for r in spelling.count_words(words, 5, 1).collect()}
    # Only A to Z are put in lower case.
    assert found == {"straße": 1, "strasse": 1, "straße×x": 1, "École": 1, "école": 50_002}
