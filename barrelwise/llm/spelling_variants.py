"""Spelling variants: frequent words and the rarer ones that differ from them by one letter.

1. Words and their counts come from one aggregation over all texts.
2. Every word of the vocabulary is hashed so that the hash of an edited word follows from the
   hashes of its parts.  The hashes fill Bloom filters, one for each word length; each word sets all its
   bits in one 64-bit cell.  The filters are broadcast; their size is bounded.
3. Each word's edits (a letter removed, or replaced by a later one) are looked up there.  An
   inserted letter is a removed one seen from the other word, so both directions are found.
4. Only edits that the filters let through are shuffled to the vocabulary, by hash, and both words are
   compared letter by letter, which removes all false positives.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barrelwise.llm.shingles import mix
from barrelwise.llm.staging import stage

#: Letters a word may hold after A-Z became lower case: a-z and U+00C0 to U+00FF.
LETTERS = "".join(map(chr, [*range(ord("a"), ord("z") + 1), *range(0xC0, 0x100)]))
MOST_CELLS = 1 << 23  # 64 MB; beyond that the filters let more through, which costs time only
CELLS_PER_WORD = 0.5
LONGEST = 40  # words of this length or more share a filter
EDITS_AT_ONCE = 1 << 20

_STEP = np.uint64(0x9E3779B97F4A7C15 | 1)
_BACK = np.uint64(pow(int(_STEP), -1, 1 << 64))
_CODES = np.array([ord(c) for c in LETTERS], np.uint64)


def word_counts(docs: DataFrame, least_length: int, least_count: int) -> DataFrame:
    """``word`` and number of occurrences ``n`` of the frequent words in column ``text``."""
    upper = "".join(map(chr, range(ord("A"), ord("Z") + 1)))
    lower = F.translate("text", upper, upper.lower())
    return (docs.select(F.explode(F.split(lower, r"[^a-zÀ-ÿ]+")).alias("word"))
            .filter(F.length("word") >= least_length)
            .groupBy("word").agg(F.count("*").alias("n")).filter(F.col("n") >= least_count))


def _powers(length: int) -> np.ndarray:
    return np.cumprod(np.full(length + 1, _STEP), dtype=np.uint64) * _BACK


def _letter_values(codes: np.ndarray) -> np.ndarray:
    return mix(codes + np.uint64(1))


def _same_length(words: list[str]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Places and letter codes (one row for each word) of words of the same length."""
    sizes = np.array([len(w) for w in words])
    for size in np.unique(sizes):
        where = np.flatnonzero(sizes == size)
        data = "".join(words[i] for i in where).encode("utf-32-le")
        yield where, np.frombuffer(data, np.uint32).reshape(len(where), size).astype(np.uint64)


def word_hashes(words: list[str]) -> np.ndarray:
    """A 64-bit hash of each word: the sum of its letters' values, each weighed by its place."""
    out = np.zeros(len(words), np.uint64)
    for where, codes in _same_length(words):
        out[where] = (_letter_values(codes) * _powers(codes.shape[1])[:-1]).sum(axis=1, dtype=np.uint64)
    return out


def _cell_bits(hashes: np.ndarray) -> np.ndarray:
    """The four bits that a word sets in its cell."""
    mixed = mix(hashes)
    one = np.uint64(1)
    return (one << (mixed & np.uint64(63)) | one << (mixed >> np.uint64(6) & np.uint64(63))
            | one << (mixed >> np.uint64(12) & np.uint64(63)) | one << (mixed >> np.uint64(18) & np.uint64(63)))


def _cells(hashes: np.ndarray, size: int | np.ndarray) -> np.ndarray:
    """Index of each hash's cell in a filter of ``size`` cells."""
    return ((mix(hashes) >> np.uint64(32)) * np.asarray(size, np.uint64) >> np.uint64(32)).astype(np.int64)


def build_filters(words: DataFrame) -> dict[int, np.ndarray]:
    """Blocked Bloom filters of ``words`` (``word``, ``hash``), one for each length up to ``LONGEST``.

    The cells are filled by Spark; at most ``MOST_CELLS`` of them, and one for each length, reach the driver.
    """
    length = F.least(F.length("word"), F.lit(LONGEST))
    counts = {r["length"]: r["count"] for r in words.groupBy(length.alias("length")).count().collect()}
    share = min(CELLS_PER_WORD, MOST_CELLS / max(1, sum(counts.values())))
    sizes = {k: 1 + int(n * share) for k, n in counts.items()}

    @F.pandas_udf("cell long, bits long")
    def place(lengths: pd.Series, hashes: pd.Series) -> pd.DataFrame:
        values = hashes.to_numpy(np.int64).view(np.uint64)
        return pd.DataFrame({"cell": _cells(values, lengths.map(sizes).to_numpy()),
                             "bits": _cell_bits(values).view(np.int64)})

    filled = (words.select(length.alias("length"), place(length, "hash").alias("at"))
              .groupBy("length", "at.cell").agg(F.bit_or("at.bits").alias("bits")).toPandas())
    filters = {k: np.zeros(size, np.uint64) for k, size in sizes.items()}
    for k, rows in filled.groupby("length"):
        filters[k][rows["cell"].to_numpy()] = rows["bits"].to_numpy(np.int64).view(np.uint64)
    return filters


def _passing(hashes: np.ndarray, cells: np.ndarray | None) -> np.ndarray:
    """Which hashes a filter may hold."""
    if cells is None:
        return np.zeros(hashes.shape, bool)
    bits = _cell_bits(hashes)
    return cells[_cells(hashes, len(cells))] & bits == bits


def likely_edits(words: list[str], filters: dict[int, np.ndarray]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Places of words, and hashes of edits of theirs that the filters let through."""
    letters = _letter_values(_CODES)
    for where, codes in _same_length(words):
        length = codes.shape[1]
        powers = _powers(length)[:-1]
        same, shorter = (filters.get(min(n, LONGEST)) for n in (length, length - 1))
        # Very long words are edited in parts of their length, so arrays stay small.
        rows = max(1, EDITS_AT_ONCE // (length * len(letters)))
        columns = max(1, EDITS_AT_ONCE // len(letters))
        for at in range(0, len(where), rows):
            part, own = where[at:at + rows], codes[at:at + rows]
            values = _letter_values(own) * powers
            before = np.cumsum(values, axis=1, dtype=np.uint64)
            total = before[:, -1:]
            removed = before - values + (total - before) * _BACK
            row, _ = found = np.nonzero(_passing(removed, shorter))
            yield part[row], removed[found]
            for first in range(0, length, columns):
                some = slice(first, first + columns)
                edited = (total - values[:, some])[:, :, None] + letters * powers[some, None]
                later = _CODES > own[:, some, None]
                row, _, _ = found = np.nonzero(later & _passing(edited, same))
                yield part[row], edited[found]


def _differ_by_one(a: str, b: str) -> bool:
    """Whether one letter inserted, removed or replaced turns ``a`` into ``b``."""
    if len(a) < len(b):
        a, b = b, a
    if len(a) - len(b) > 1 or a == b:
        return False
    low, high = 0, len(b)  # finds the first difference by comparing halves
    while low < high:
        middle = (low + high + 1) // 2
        low, high = (middle, high) if a[low:middle] == b[low:middle] else (low, middle - 1)
    return a[low + 1:] == b[low + (len(a) == len(b)):]


def near_words(vocabulary: DataFrame) -> DataFrame:
    """Pairs of words of ``vocabulary`` (``word``) that are one edit apart, once each: ``a``, ``b``."""

    @F.pandas_udf("long")
    def hashed(words: pd.Series) -> pd.Series:
        return pd.Series(word_hashes(words.tolist()).view(np.int64))

    words = stage(vocabulary.select("word", hashed("word").alias("hash")), "word-hashes")
    filters = words.sparkSession.sparkContext.broadcast(build_filters(words))

    def probe(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            own = batch["hash"].to_numpy()
            for where, edits in likely_edits(batch["word"].tolist(), filters.value):
                yield pd.DataFrame({"own": own[where], "hash": edits.view(np.int64)})

    @F.pandas_udf("boolean")
    def near(a: pd.Series, b: pd.Series) -> pd.Series:
        return pd.Series([_differ_by_one(x, y) for x, y in zip(a, b, strict=True)], dtype=bool)

    # Looking up edits costs far more than reading words, so few bytes go to each task.
    parts = int(words.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    likely = words.repartition(parts, "hash").mapInPandas(probe, "own long, hash long").distinct()
    return (likely.join(words.withColumnRenamed("word", "b"), "hash").select("own", "b")
            .join(words.select(F.col("hash").alias("own"), F.col("word").alias("a")), "own")
            .filter(near("a", "b")).select("a", "b"))


def spelling_variants(docs: DataFrame, least_length: int = 7, least_count: int = 2,
                      times: int = 10) -> DataFrame:
    """Group the words of column ``text`` by the frequent word they are a variant of.

    Words are maximal runs of the letters A-Z, a-z and U+00C0 to U+00FF, with A-Z as lower case, of at
    least ``least_length`` letters and ``least_count`` occurrences (``n``).  A word's ``form`` is the
    most frequent word one letter away, if it occurs at least ``times`` as often (``form_n``); of equally
    frequent ones, the first in code-point order.  ``root`` is where following forms ends: the
    word itself if it has none.  ``n_near`` counts all words one letter away.  Null and empty texts
    have no words; other columns are ignored.
    """
    words = stage(word_counts(docs, least_length, least_count), "vocabulary")
    pairs = stage(near_words(words), "near-words")
    both = pairs.union(pairs.select("b", "a"))
    best = (both.join(words.select(F.col("word").alias("b"), F.col("n").alias("n_b")), "b")
            .groupBy(F.col("a").alias("word"))
            .agg(F.count("*").alias("n_near"), F.min(F.struct(-F.col("n_b"), "b")).alias("best")))
    enough = -F.col("best.col1") >= times * F.col("n")
    found = stage(words.join(best, "word", "left").select(
        "word", F.when(enough, F.col("best.b")).alias("form"), "n",
        F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"),
        F.when(enough, -F.col("best.col1")).alias("form_n")), "forms")

    # Each step doubles how far a word sees.  Counts grow at every form, so a few steps suffice.
    roots = found.filter("form is not null").select("word", F.col("form").alias("root"))
    while True:
        further = roots.select(F.col("word").alias("root"), F.col("root").alias("next"))
        moved = stage(roots.join(further, "root", "left"), "roots")
        roots = moved.select("word", F.coalesce("next", "root").alias("root"))
        if moved.filter("next is not null").isEmpty():
            break
    return found.join(roots, "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
