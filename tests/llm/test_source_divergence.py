"""The audit of sources against shares and distances computed one by one."""

from __future__ import annotations

import random
import re
from collections import Counter, defaultdict

import pytest

from debtflow.llm import source_divergence

LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def expected_audit(rows: list[tuple], least: int, top: int) -> set[tuple]:
    counts, documents, found = defaultdict(Counter), defaultdict(Counter), set()
    for _, text, lang, source in rows:
        words = [w.translate(LOWER) for w in re.findall(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+", text or "")]
        counts[lang or "", source or ""].update(words)
        documents[lang or ""].update(set(words))
    for lang in documents:
        kept = [t for t, n in documents[lang].items() if n >= least]
        groups = {source: c for (of, source), c in counts.items() if of == lang}

        def shares(count: Counter, kept=kept) -> dict[str, int]:
            total = sum(count[t] for t in kept) + 5 * len(kept)
            return {t: 1 + 10**9 * (count[t] + 5) // total for t in kept}

        whole, each = shares(sum(groups.values(), Counter())), {s: shares(c) for s, c in groups.items()}
        for a in each:
            pairs = [(sum(abs(each[a][t] - each[b][t]) for t in kept), b) for b in each if b != a]
            typical = [(each[a][t] - whole[t], t) for t in kept if groups[a][t] and each[a][t] > whole[t]]
            for part, some in (("pair", pairs), ("term", typical)):
                ranked = sorted(some, key=lambda x: (-x[0], x[1].encode()))
                found |= {(lang, a, part, item, v, i + 1) for i, (v, item) in enumerate(ranked) if part == "pair" or i < top}
    return found


def made_up_rows() -> list[tuple]:
    rng = random.Random(6)
    words = [f"{a}{b}" for a in ("ab", "Ça", "x", "Z", "日本", "é") for b in "abcdefgh"]
    rows = []
    for i in range(600):
        source = None if i % 11 == 0 else f"s{min(i % 9, 5)}"
        some = words[: 10 + i % 9 * 4]
        rows.append((i, " 1,".join(rng.choices(some, k=rng.randint(1, 40))), (None, "en", "de")[i % 3], source))
    # Groups without a term, a language without a kept term, a repeated row and a long text.
    rows += [(700, None, "en", "silent"), (701, "12 34", "en", ""), (702, "seldom", "fr", "a"), (703, None, "fr", "b"), rows[5]]
    return [*rows, (704, "ab ba " * 60_000, "en", "s1")]


@pytest.mark.parametrize("part_postings,counted_bytes", [(1_000_000, 8 << 20), (20, 500)])
def test_audit_matches_plain_sums(spark, monkeypatch, part_postings, counted_bytes):
    monkeypatch.setattr(source_divergence, "PART_POSTINGS", part_postings)
    monkeypatch.setattr(source_divergence, "COUNTED_BYTES", counted_bytes)
    rows = made_up_rows()
    documents = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string")
    clashing = documents.selectExpr("*", "'a' AS term", "1 AS n", "2 AS peer").repartition(4)
    found = source_divergence.audit(clashing, least_documents=20, most_terms=7).collect()
    assert len(found) == len(set(found))
    assert set(map(tuple, found)) == expected_audit(rows, 20, 7)
    assert source_divergence.audit(documents.where("false")).collect() == []
