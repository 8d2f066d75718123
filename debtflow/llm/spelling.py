"""Spelling variants: words one letter apart from a far more frequent word.

Two words are near if one inserted, deleted or replaced letter turns one into
the other. Letters fall into ``GROUPS`` groups, and a word's frequency vector
counts its letters in each. Near words have vectors with a surplus of one at
most and a deficit of one at most. Words of one length are arranged in a trie by
successive counts; a depth-first search carries all words looked for at once
and drops each where its surplus or deficit is spent. What reaches a leaf is
verified letter by letter.

The trie is cut into cells by its first levels, so many that a cell holds about
``CELL_WORDS`` words at most. Cells are searched apart from each other, and each
word visits those cells that its near words can lie in. A cell returns sums for
each word, never pairs.

Any script works, and case makes a difference. Null and empty words are left out.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from debtflow.llm.common import cut_lineage

#: Letters of Western European words, as the inside of a regular expression's brackets.
LETTERS = r"A-Za-zÀ-ÿ"
#: Letters of one code point remainder form a group.
GROUPS = 12
#: A trie node with so many words or fewer is a leaf; a cell has about so many words at most.
LEAF_WORDS = 128
CELL_WORDS = 50_000
#: A near word is a word's form when it occurs at least so many times as often.
TIMES_AS_FREQUENT = 10
#: Letters of word pairs that are compared at once.
COMPARED_LETTERS = 1 << 22


def document_words(documents: DataFrame, least_letters: int = 1) -> DataFrame:
    """``doc_id, word``: every run of at least so many letters in the whole texts, A to Z in lower case."""
    runs = F.regexp_extract_all("text", F.lit(f"[{LETTERS}]{{{least_letters},}}"), F.lit(0))
    upper = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
    word = F.col("run")
    lowered = F.when(word.rlike("[A-Z]"), F.translate(word, upper, upper.lower())).otherwise(word)
    return documents.select("doc_id", F.explode(runs).alias("run")).select("doc_id", lowered.alias("word"))


def count_words(words: DataFrame, least_letters: int, least_count: int) -> DataFrame:
    """``word, n`` of the distinct words that have as many letters and occurrences."""
    long_enough = words.where(F.length("word") >= least_letters)
    return long_enough.groupBy("word").agg(F.count("*").alias("n")).where(F.col("n") >= least_count)


def _codes(words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Code points of all words one after the other, and each word's length."""
    text = "".join(words.to_pylist())
    return np.frombuffer(text.encode("utf-32-le", "surrogatepass"), np.uint32), pc.utf8_length(words).to_numpy()


def frequency_vectors(codes: np.ndarray, lengths: np.ndarray, groups: int = GROUPS) -> np.ndarray:
    """Letters of each group in each word, 255 at most."""
    owner = np.repeat(np.arange(len(lengths)), lengths)
    counts = np.bincount(owner * groups + codes % groups, minlength=len(lengths) * groups)
    return np.minimum(counts, 255).astype(np.uint8).reshape(len(lengths), groups)


def signatures(codes: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The frequency vector over 32 groups, each count up to 2 as so many set bits of one 64-bit number."""
    counts = np.minimum(frequency_vectors(codes, lengths, 32), 2).astype(np.uint64)
    ones = (np.uint64(1) << counts) - np.uint64(1)
    return np.bitwise_or.reduce(ones << (2 * np.arange(32, dtype=np.uint64)), axis=1)


def _vector(word: Column) -> Column:
    def vectors(words: pa.Array) -> pa.Array:
        return pa.array([x.tobytes() for x in frequency_vectors(*_codes(words))], pa.binary())

    vectors.__annotations__ = {"words": pa.Array, "return": pa.Array}
    return F.arrow_udf(vectors, "binary")(word)


def cell_levels(vectors: DataFrame, most_words: int = CELL_WORDS) -> int:
    """The fewest trie levels that cut the words, with ``length`` and ``vector``, into small enough cells."""
    level = F.explode(F.sequence(F.lit(0), F.lit(GROUPS))).alias("level")
    equal = vectors.groupBy("length", "vector").agg(F.count("*").alias("words"))
    cells = equal.select("length", "vector", "words", level).groupBy(
        "length", "level", F.expr("substring(vector, 1, level)").alias("cell")
    )
    largest = cells.agg(F.sum("words").alias("words")).groupBy("level").agg(F.max("words").alias("words")).collect()
    return min((r.level for r in largest if r.words <= most_words), default=GROUPS)


def visits(vector: bytes, length: int, levels: int) -> list[tuple[int, bytes, bool]]:
    """Cells, with their word length, in which a word is looked for; the first is its own.

    Of two words of one length, the one in the later cell visits the other;
    of two lengths, the longer word visits the shorter one.
    """
    own, fewer, moved = vector[:levels], [], []
    for i in range(levels):
        if own[i]:
            less = own[:i] + bytes([own[i] - 1]) + own[i + 1 :]
            fewer.append(less)
            moved += [less[:j] + bytes([less[j] + 1]) + less[j + 1 :] for j in range(i + 1, levels) if less[j] < 255]
    same = [(length, cell, cell == own) for cell in (own, *fewer, *moved)]
    return same + [(length - 1, cell, False) for cell in (own, *fewer)]


def _visited(levels: int):
    def rows(batches):
        for batch in batches:
            lengths, vectors = batch.column("length").to_pylist(), batch.column("vector").to_pylist()
            cells = {key: visits(key[0], key[1], levels) for key in set(zip(vectors, lengths, strict=True))}
            found = [cells[key] for key in zip(vectors, lengths, strict=True)]
            place = pa.array(np.repeat(np.arange(len(found)), [len(x) for x in found]))
            flat = [x for some in found for x in some]
            columns = [pa.array(values, kind) for values, kind in zip(zip(*flat, strict=True), (pa.int32(), pa.binary(), pa.bool_()), strict=True)] if flat else [pa.array([], k) for k in (pa.int32(), pa.binary(), pa.bool_())]
            yield pa.RecordBatch.from_arrays([*columns, batch.column("word").take(place), batch.column("n").take(place)], ["cell_length", "cell", "lives_here", "word", "n"])

    return rows


def candidates(homes: np.ndarray, seekers: np.ndarray, home_bits: np.ndarray, seeker_bits: np.ndarray, longer: bool):
    """Yields pairs of positions in ``seekers`` and ``homes`` whose letter counts are near enough.

    ``homes`` are sorted vectors, so a trie node is a range of them. A seeker may
    have one letter more than a home in one group and, unless seekers are
    ``longer``, one less in another. Signatures (``bits``) are compared at the leaves.
    """
    most_owed = 0 if longer else 1
    budget = np.ones(len(seekers), np.int8)
    nodes = [(0, len(homes), 0, np.arange(len(seekers)), budget, most_owed * budget)]
    while nodes:
        low, high, level, alive, surplus, deficit = nodes.pop()
        if high - low <= LEAF_WORDS or level == GROUPS:
            for start in range(low, high, LEAF_WORDS):
                there = home_bits[start : min(high, start + LEAF_WORDS)]
                here = seeker_bits[alive][:, None]
                near = (np.bitwise_count(here & ~there) <= 1) & (np.bitwise_count(there & ~here) <= most_owed)
                seeker, home = np.nonzero(near)
                yield alive[seeker], home + start
            continue
        counts = homes[low:high, level]
        wanted = seekers[alive, level].astype(np.int16)
        edges = [0, *(np.flatnonzero(np.diff(counts)) + 1), high - low]
        for a, b in zip(edges[:-1], edges[1:], strict=True):
            more = wanted - counts[a]
            left, owed = surplus - np.maximum(more, 0), deficit + np.minimum(more, 0)
            some = (left >= 0) & (owed >= 0)
            if some.any():
                nodes.append((low + a, low + b, level + 1, alive[some], left[some].astype(np.int8), owed[some].astype(np.int8)))


def one_letter_apart(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Whether rows of letters ``a`` turn into those of ``b``, as long or one shorter, by one edit."""
    if a.shape[1] == b.shape[1]:
        return (a != b).sum(axis=1) == 1
    width = b.shape[1]
    head = np.where((differ := a[:, :-1] != b).any(axis=1), differ.argmax(axis=1), width)
    tail = np.where((differ := a[:, 1:] != b).any(axis=1), width - differ[:, ::-1].argmax(axis=1), 0)
    return head >= tail


def _near_in_cell(table: pa.Table) -> pa.Table:
    """Number of near words, and the most frequent one, of each word that has some in this cell."""
    # In this order, a lower position means a better form.
    table = table.sort_by([("n", "descending"), ("word", "ascending")]).combine_chunks()
    words, length = table.column("word").combine_chunks(), table.column("cell_length")[0].as_py()
    at_home = table.column("lives_here").to_numpy()
    near, best = np.zeros(len(table), np.int64), np.full(len(table), len(table))
    if at_home.any():
        codes, lengths = _codes(words)
        start = np.cumsum(lengths) - lengths
        vectors, bits, longer = frequency_vectors(codes, lengths), signatures(codes, lengths), lengths > length
        home = np.flatnonzero(at_home)
        home = home[np.lexsort(vectors[home].T[::-1])]
        for extra in (0, 1):
            seekers = np.flatnonzero(longer == bool(extra))
            for seeker, found in candidates(vectors[home], vectors[seekers], bits[home], bits[seekers], bool(extra)):
                seeker, found = seekers[seeker], home[found]
                once = ~at_home[seeker] | (seeker < found)
                seeker, found = seeker[once], found[once]
                step = max(1, COMPARED_LETTERS // (length + extra))
                for k in range(0, len(seeker), step):
                    a, b = seeker[k : k + step], found[k : k + step]
                    same = one_letter_apart(codes[start[a, None] + np.arange(length + extra)], codes[start[b, None] + np.arange(length)])
                    for x, y in ((a[same], b[same]), (b[same], a[same])):
                        np.add.at(near, x, 1)
                        np.minimum.at(best, x, y)
    some = np.flatnonzero(near)
    form = table.take(pa.array(best[some]))
    return pa.table({"word": words.take(pa.array(some)), "n_near": near[some], "form": form.column("word"), "form_n": form.column("n")})


def near_words(counts: DataFrame) -> DataFrame:
    """``word, n_near, form, form_n``: how many words of ``word, n`` are near each, and the most frequent of them.

    Of equally frequent ones the first in code-point order counts. Words without a near word are left out.
    """
    vectors = cut_lineage(counts.select("word", "n", F.length("word").alias("length"), _vector(F.col("word")).alias("vector")))
    placed = vectors.mapInArrow(_visited(cell_levels(vectors)), "cell_length int, cell binary, lives_here boolean, word string, n long")
    found = placed.groupBy("cell_length", "cell").applyInArrow(_near_in_cell, "word string, n_near long, form string, form_n long")
    best = F.min(F.struct((-F.col("form_n")).alias("order"), "form")).alias("best")
    return found.groupBy("word").agg(F.sum("n_near").alias("n_near"), best).select(
        "word", "n_near", "best.form", (-F.col("best.order")).alias("form_n")
    )


def variant_roots(forms: DataFrame, most_frequent: int) -> DataFrame:
    """``word, root``: the last word that the forms of ``word, form`` lead to.

    Each form is ten times as frequent as its word, which bounds the steps; each round doubles them.
    """
    links = forms.select("word", F.col("form").alias("root"))
    steps = max(1, math.ceil(math.log(max(2, most_frequent), TIMES_AS_FREQUENT)))
    for _ in range(math.ceil(math.log2(steps))):
        links = cut_lineage(links)
        onward = links.select(F.col("word").alias("root"), F.col("root").alias("further"))
        links = links.join(onward, "root", "left").select("word", F.coalesce("further", "root").alias("root"))
    return links


def spelling_variants(counts: DataFrame) -> DataFrame:
    """``word, form, root, n, n_near, form_n`` for every row of ``word, n``, whose words must be distinct.

    ``form`` is the near word that is frequent enough, ``root`` the end of the chain of forms.
    """
    counts = cut_lineage(counts.select("word", "n").where("word <> ''"))
    is_form = F.col("form_n") >= TIMES_AS_FREQUENT * F.col("n")
    found = counts.join(near_words(counts), "word", "left").select(
        "word", "n", F.coalesce("n_near", F.lit(0)).alias("n_near"),
        F.when(is_form, F.col("form")).alias("form"), F.when(is_form, F.col("form_n")).alias("form_n"),
    )
    found = cut_lineage(found)
    roots = variant_roots(found.where("form is not null"), found.agg(F.max("n")).first()[0] or 1)
    return found.join(roots, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
