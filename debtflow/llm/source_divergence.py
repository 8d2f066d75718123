"""Source divergence audit: how the vocabularies of a language's sources differ, and by which terms.

A term is a run of letters; those in at least ``LEAST_DOCUMENTS`` documents of a
language are kept. Each group (language and source) gives every kept term a
smoothed share in parts per thousand million, terms that it lacks included.
The distance of two groups is the sum of their shares' differences.

All distances come from one sparse product, row by row (Gustavson's method):
each group runs through the postings of its terms and adds up a dense row with
one sum per peer. A row first assumes that the peer lacks the terms, so that its
share is the peer's baseline; postings then correct the terms that both have,
and terms that both lack are added at the end. Pairs of postings are never rows
of a table. The index is cut by term into parts of about ``PART_POSTINGS``, whose
rows are summed up.

Sums are whole numbers throughout. A null text, language or source counts as
empty; repeated rows count as further documents.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from debtflow.llm.common import cut_lineage
from debtflow.llm.tokens import raw_text, slices

LEAST_DOCUMENTS = 30
#: Occurrences added to each kept term's count, and the number of parts that shares are given in.
SMOOTHING = 5
SHARE_UNITS = 1_000_000_000
#: Terms reported for each group.
MOST_TERMS = 50
#: Text that is counted at once in a task, and postings in one part of the index.
COUNTED_BYTES = 8 << 20
PART_POSTINGS = 1_000_000


def terms(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Every run of letters, A to Z in lower case, and the position of its text.

    Letters are A to Z in either case and all characters beyond ASCII.
    """
    letters, lower = np.zeros(256, bool), np.arange(256, dtype=np.uint8)
    letters[[*range(65, 91), *range(97, 123), *range(128, 256)]] = True
    lower[65:91] += 32
    data, offsets = raw_text(texts)
    inside = letters[data]
    begins = inside.copy()
    begins[1:] &= ~inside[:-1]
    heads = offsets[:-1][offsets[:-1] < len(data)]
    begins[heads] = inside[heads]
    at = np.flatnonzero(begins)
    ends = np.append((np.cumsum(inside) - 1)[at], inside.sum())
    found = pa.LargeStringArray.from_buffers(len(at), pa.py_buffer(ends.astype(np.int64)), pa.py_buffer(lower[data[inside]]))
    return found, np.searchsorted(offsets, at, "right") - 1


def _term_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Occurrences of each term, and documents with it, by group in one stretch of text."""
    for batch in batches:
        done = 0
        for part in slices(batch.column("text"), COUNTED_BYTES):
            names = [batch.column(c).slice(done, len(part)).dictionary_encode() for c in ("lang", "source")]
            done += len(part)
            lang, source = (x.indices.to_numpy().astype(np.int64) for x in names)
            sources = len(names[1].dictionary)
            found, text = terms(part)
            coded = found.dictionary_encode()
            words = max(1, len(coded.dictionary))
            once, n = np.unique(text * words + coded.indices.to_numpy(), return_counts=True)
            group = (lang * sources + source)[once // words]
            keys, place, docs = np.unique(group * words + once % words, return_inverse=True, return_counts=True)
            total = np.zeros(len(keys), np.int64)
            np.add.at(total, place, n)
            group, term = keys // words, keys % words
            columns = [names[0].dictionary.take(pa.array(group // max(1, sources))), names[1].dictionary.take(pa.array(group % max(1, sources)))]
            columns += [coded.dictionary.take(pa.array(term)).cast(pa.string()), pa.array(total), pa.array(docs)]
            yield pa.RecordBatch.from_arrays(columns, ["lang", "source", "term", "n", "docs"])


def kept_terms(documents: DataFrame, least_documents: int = LEAST_DOCUMENTS) -> DataFrame:
    """``lang, source, term, n`` of every term in enough documents of its language."""
    counted = documents.select("lang", "source", "text").mapInArrow(_term_counts, "lang string, source string, term string, n long, docs long")
    # One shuffle by term serves both the sums by group and those by language.
    groups = counted.repartition("lang", "term").groupBy("lang", "source", "term").agg(F.sum("n").alias("n"), F.sum("docs").alias("docs"))
    everywhere = F.sum("docs").over(Window.partitionBy("lang", "term"))
    return groups.withColumn("docs", everywhere).where(F.col("docs") >= least_documents).drop("docs")


def with_share(df: DataFrame, count: str, name: str) -> DataFrame:
    """Add the smoothed share of a ``count``, given the group's ``total`` and the language's number of ``terms``."""
    share = f"1 + cast({SHARE_UNITS} as decimal(10)) * ({count} + {SMOOTHING}) div nullif(total + {SMOOTHING} * terms, 0)"
    return df.withColumn(name, F.expr(share))


def _rows_of_sums(postings: pa.Table, groups: pa.Table) -> pa.Table:
    """Each group's sums towards all peers over the terms of one part of the index."""
    base = np.zeros(len(groups), np.int64)
    base[groups.column("peer").to_numpy()] = groups.column("baseline").to_numpy()
    term = postings.column("term").combine_chunks().dictionary_encode()
    term = term.indices.to_numpy() if isinstance(term, pa.DictionaryArray) else term.combine_chunks().indices.to_numpy()
    order = np.argsort(term, kind="stable")
    peer, share = postings.column("peer").to_numpy()[order], postings.column("share").to_numpy()[order]
    first = np.searchsorted(term[order], np.arange(term.max(initial=-1) + 2))
    by_group = np.argsort(peer, kind="stable")
    bounds = np.searchsorted(peer[by_group], np.arange(len(base) + 1))
    own_term = term[order][by_group]
    present = np.flatnonzero(np.diff(bounds))
    found = []
    for i in present:
        mine, of_term = share[by_group[bounds[i] : bounds[i + 1]]], own_term[bounds[i] : bounds[i + 1]]
        # As if no peer had the terms: sums of |share - baseline| by way of sorted shares.
        ranked = np.sort(mine)
        sums = np.append(0, np.cumsum(ranked))
        below = np.searchsorted(ranked, base)
        row = base * (2 * below - len(mine)) + sums[-1] - 2 * sums[below] - len(mine) * np.abs(base[i] - base)
        # Each posting of the group's terms corrects its peer's sum; of two groups, the first does so.
        size = first[of_term + 1] - first[of_term]
        at = np.repeat(first[of_term] - (np.cumsum(size) - size), size) + np.arange(size.sum())
        a, b, j = np.repeat(mine, size), share[at], peer[at]
        both = np.abs(a - b) - np.abs(a - base[j]) - np.abs(base[i] - b) + np.abs(base[i] - base[j])
        np.add.at(row, j, np.where(j > i, both, 0))
        found.append(row)
    lang = pa.array([groups.column("lang")[0].as_py()] * len(present), pa.string()) if len(groups) else pa.array([], pa.string())
    return pa.table({"lang": lang, "peer": pa.array(present, pa.int32()), "sums": pa.array(found, pa.list_(pa.int64()))})


def distances(shares: DataFrame, groups: DataFrame) -> DataFrame:
    """``lang, a, b, value`` for every two peers ``a < b`` of a language.

    ``shares`` has ``lang, peer, term, share`` of the terms that a group has, and
    ``groups`` has ``lang, peer, baseline, terms``, with peers numbered from 0.
    """
    parts = 1 + shares.count() // PART_POSTINGS
    cut = shares.withColumn("part", F.pmod(F.xxhash64("term"), F.lit(parts)).cast("int"))
    # Named anew, as both tables may come from one.
    every = groups.toDF(*groups.columns).withColumn("part", F.explode(F.sequence(F.lit(0), F.lit(int(parts) - 1))))
    rows = cut.groupBy("lang", "part").cogroup(every.groupBy("lang", "part")).applyInArrow(_rows_of_sums, "lang string, peer int, sums array<long>")
    sums = rows.select("lang", "peer", F.posexplode("sums").alias("other", "value")).where("peer <> other")
    pair = [F.least("peer", "other").alias("a"), F.greatest("peer", "other").alias("b")]
    found = sums.groupBy("lang", *pair).agg(F.sum("value").alias("value"))
    one, two = (groups.select("lang", F.col("peer").alias(x), F.col("baseline").alias(f"base_{x}"), "terms") for x in "ab")
    # Peers meet in every pair of their language, which is what is returned.
    pairs = one.join(two.drop("terms"), "lang").where("a < b").join(found, ["lang", "a", "b"], "left")
    lacking = F.coalesce(F.col("terms") * F.abs(F.col("base_a") - F.col("base_b")), F.lit(0))
    return pairs.select("lang", "a", "b", (lacking + F.coalesce("value", F.lit(0))).alias("value"))


def audit(documents: DataFrame, least_documents: int = LEAST_DOCUMENTS, most_terms: int = MOST_TERMS) -> DataFrame:
    """``lang, source, part, item, value, rank``: each group's distance to its peers, and its most typical terms.

    Part ``pair`` ranks all other sources of the language by their distance, part ``term`` the
    kept terms whose share in the group exceeds that in the whole language, up to ``most_terms``.
    """
    named = documents.select(*[F.coalesce(c, F.lit("")).alias(c) for c in ("lang", "source", "text")])
    counts = cut_lineage(kept_terms(named, least_documents))
    in_language = counts.groupBy("lang", "term").agg(F.sum("n").alias("lang_n"))
    languages = in_language.groupBy("lang").agg(F.count("*").alias("terms"), F.sum("lang_n").alias("total"))
    totals = counts.groupBy("lang", "source").agg(F.sum("n").alias("total"))
    number = (F.row_number().over(Window.partitionBy("lang").orderBy("source")) - 1).alias("peer")
    groups = named.select("lang", "source").distinct().select("lang", "source", number)
    groups = groups.join(totals, ["lang", "source"], "left").join(languages.select("lang", "terms"), "lang", "left")
    groups = with_share(groups.fillna(0, ["total", "terms"]), "0", "baseline").fillna(0, ["baseline"])
    groups = cut_lineage(groups)
    shares = with_share(counts.join(groups, ["lang", "source"]), "n", "share")

    apart = distances(shares.select("lang", "peer", "term", "share"), groups.select("lang", "peer", "baseline", "terms"))
    sides = F.inline(F.array(F.struct(F.col("a").alias("peer"), F.col("b").alias("other")), F.struct(F.col("b").alias("peer"), F.col("a").alias("other"))))
    names = groups.select("lang", "peer", "source")
    pairs = apart.select("lang", "value", sides).join(names, ["lang", "peer"]).join(
        names.select("lang", F.col("peer").alias("other"), F.col("source").alias("item")), ["lang", "other"]
    )
    expected = with_share(in_language.join(languages, "lang"), "lang_n", "expected").select("lang", "term", "expected")
    typical = shares.join(expected, ["lang", "term"]).where("share > expected").select(
        "lang", "source", F.col("term").alias("item"), (F.col("share") - F.col("expected")).alias("value")
    )
    rank = F.row_number().over(Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item")).alias("rank")
    ranked = [
        rows.select("lang", "source", F.lit(part).alias("part"), "item", "value", rank)
        for part, rows in (("pair", pairs), ("term", typical))
    ]
    return ranked[0].unionByName(ranked[1].where(F.col("rank") <= most_terms))


def source_divergence(spark: SparkSession, folder: str) -> DataFrame:
    """Audit of all sources of ``documents``."""
    return audit(spark.read.parquet(f"{folder}/documents.parquet"))
