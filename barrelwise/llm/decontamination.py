"""Benchmark decontamination with built-in Spark functions only.

Benchmark items become windows of 13 consecutive words (a shorter item is one window).
Every word position of every document is hashed with the words after it and looked up
among the hashes of the windows.  Only what is found there meets the windows themselves,
whose words confirm a hit.
"""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from barrelwise.llm.staging import free_name, stage

WINDOW = 13
#: The hashes of up to this many windows are sent to every executor (some 150 MB); more are joined by a shuffle.
BROADCAST_WINDOWS = 2_000_000
_BETWEEN_WORDS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"


def normalised(text: Column) -> Column:
    """Text with A-Z in lower case and nothing else changed."""
    ascii_only = F.length(text) == F.octet_length(text)
    return F.when(ascii_only, F.lower(text)).otherwise(
        F.translate(text, string.ascii_uppercase, string.ascii_lowercase))


def words_of(text: Column) -> Column:
    """Words of a text: runs of a-z, 0-9 and characters outside ASCII; none for null."""
    found = F.array_remove(F.split(normalised(text), _BETWEEN_WORDS), "")
    return F.coalesce(found, F.array().cast("array<string>"))


def benchmark_windows(benchmark: DataFrame, window: int = WINDOW) -> DataFrame:
    """Windows (``gram``, its words; ``width`` and ``hash``), once for each item that holds them."""
    parts = int(benchmark.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    # Many windows come of a small file, which one task would read.
    items = (benchmark.select(F.col("item_id").cast("string").alias("item_id"), "text").repartition(parts, "item_id")
             .select("item_id", words_of(F.col("text")).alias("words")).filter(F.size("words") > 0))
    width = F.least(F.size("words"), F.lit(window))
    starts = F.explode(F.sequence(F.lit(1), F.size("words") - width + 1))
    return (items.select("item_id", "words", width.alias("width"), starts.alias("at"))
            .select("item_id", "width", F.slice("words", F.col("at"), F.col("width")).alias("gram"))
            .select("item_id", "width", F.array_join("gram", " ").alias("gram"), F.xxhash64("gram").alias("hash"))
            .distinct())


def _places_with(texts: DataFrame, hashes: DataFrame, widths: list[int], few: bool) -> DataFrame:
    """Where ``texts`` have words of one of the ``hashes``: ``at``, ``width``, ``hash`` and the words (``found``)."""
    words = texts.select("doc_id", "text_hash", words_of(F.col("text")).alias("words"))
    at = words.select("doc_id", "text_hash", "words", F.posexplode_outer("words").alias("at", "word"))
    gram = F.slice("words", F.col("at") + 1, F.col("width"))
    if len(widths) == 1:
        at = at.withColumn("width", F.lit(widths[0]))
    else:  # at most one width for each length up to the window
        at = at.withColumn("width", F.explode(F.array(*map(F.lit, widths)).cast("array<int>")))
    at = at.withColumn("hash", F.xxhash64(gram))
    if few:
        places = at.join(F.broadcast(hashes), "hash", "left_semi")
    else:  # only hashes and positions move, then each text with a hit once
        likely = (at.select("doc_id", "text_hash", "at", "width", "hash").join(hashes, "hash", "left_semi")
                  .groupBy(F.col("doc_id").alias("likely_id"), F.col("text_hash").alias("likely_hash"))
                  .agg(F.collect_set(F.struct("at", "width", "hash")).alias("places")))
        places = (texts.join(likely, F.col("doc_id").eqNullSafe(F.col("likely_id"))
                             & (F.col("text_hash") == F.col("likely_hash")))
                  .select("doc_id", "text_hash", words_of(F.col("text")).alias("words"), "places")
                  .select("doc_id", "text_hash", "words", F.inline("places")))
    return places.select("doc_id", "text_hash", "at", "width", "hash", F.array_join(gram, " ").alias("found"))


def _covered(hits: Column) -> Column:
    """Number of words inside any of the sorted spans (``start``, ``end``)."""
    none = F.struct(F.lit(0).alias("end"), F.lit(0).alias("n"))
    return F.aggregate(hits, none, lambda done, hit: F.struct(
        F.greatest(done["end"], hit["end"]).alias("end"),
        (done["n"] + F.greatest(F.lit(0), hit["end"] - F.greatest(done["end"], hit["start"])))
        .alias("n")), lambda done: done["n"])


def benchmark_hits(docs: DataFrame, benchmark: DataFrame, window: int = WINDOW) -> DataFrame:
    """Where each document repeats benchmark text.

    Returns a row for each row of ``docs``: ``doc_id``, ``text_hash``, ``n_words``,
    ``n_hit`` (words inside any occurrence of a window), ``items`` (sorted ids of the
    items whose windows occur) and ``spans`` (word positions, end exclusive).  Null or
    wordless texts have no words and no hits; items without an id count for ``n_hit`` only.
    """
    windows = stage(benchmark_windows(benchmark, window), "windows")
    widths = sorted(r["width"] for r in windows.select("width").distinct().collect())
    texts = docs.select("doc_id", F.xxhash64("text").alias("text_hash"), "text")
    counts = texts.select("doc_id", "text_hash", F.size(words_of(F.col("text"))).cast("long").alias("n_words"))
    hashes = windows.select("hash").distinct()
    places = _places_with(texts, hashes, widths, hashes.count() <= BROADCAST_WINDOWS)
    # Null-safe, or Spark would look for nulls in the words of every place before it looks up the hash.
    same = F.col("gram").eqNullSafe(F.col("found")) & (F.col("of") == F.col("width"))
    found = places.join(windows.withColumnRenamed("width", "of"), "hash").filter(same)
    span = F.struct(F.col("at").alias("start"), (F.col("at") + F.col("width")).alias("end"))
    # The words of a whole text stay behind: a text may have as many hits as words.
    hits = (found.select("doc_id", "text_hash", span.alias("span"), "item_id")
            .groupBy("doc_id", "text_hash")
            .agg(F.array_sort(F.collect_set("span")).alias("spans"),
                 F.array_sort(F.collect_set("item_id")).alias("items")))
    other = hits.withColumnsRenamed({"doc_id": "hit_id", "text_hash": "hit_hash"})
    joined = counts.join(other, F.col("doc_id").eqNullSafe(F.col("hit_id"))
                         & (F.col("text_hash") == F.col("hit_hash")), "left")
    return joined.select(
        "doc_id", "text_hash", "n_words",
        F.coalesce(_covered(F.col("spans")), F.lit(0)).cast("long").alias("n_hit"),
        F.coalesce("items", F.array().cast("array<string>")).alias("items"),
        F.coalesce("spans", F.array().cast("array<struct<start:int,end:int>>")).alias("spans"))


def is_contaminated(n_hit: Column, n_words: Column) -> Column:
    """At least one word in twenty repeats benchmark text."""
    return (n_hit > 0) & (20 * n_hit >= n_words)


def contamination_report(docs: DataFrame, benchmark: DataFrame, window: int = WINDOW) -> DataFrame:
    """Per document: words, hit words, items found (count and digest) and the verdict."""
    return benchmark_hits(docs, benchmark, window).select(
        "doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ",").cast("binary"), 256).alias("items_sha256"),
        is_contaminated(F.col("n_hit"), F.col("n_words")).alias("contaminated"))


def remove_contaminated(docs: DataFrame, benchmark: DataFrame, window: int = WINDOW) -> DataFrame:
    """``docs`` without the contaminated documents; all columns and other rows stay."""
    bad_id, bad_hash = free_name(docs, "bad_id"), free_name(docs, "bad_hash")
    bad = (benchmark_hits(docs, benchmark, window)
           .filter(is_contaminated(F.col("n_hit"), F.col("n_words")))
           .select(F.col("doc_id").alias(bad_id), F.col("text_hash").alias(bad_hash)).distinct())
    return docs.join(bad, docs["doc_id"].eqNullSafe(bad[bad_id])
                     & (F.xxhash64(docs["text"]) == bad[bad_hash]), "left_anti")


def remove_spans(docs: DataFrame, benchmark: DataFrame, window: int = WINDOW) -> DataFrame:
    """``docs`` with the repeated benchmark words cut out of ``text``; the rest is unchanged."""
    hit_id, hit_hash, spans = (free_name(docs, name) for name in ("hit_id", "hit_hash", "hit_spans"))
    hits = (benchmark_hits(docs, benchmark, window).filter("n_hit > 0")
            .select(F.col("doc_id").alias(hit_id), F.col("text_hash").alias(hit_hash), F.col("spans").alias(spans))
            .dropDuplicates([hit_id, hit_hash]))
    joined = docs.join(hits, docs["doc_id"].eqNullSafe(hits[hit_id])
                       & (F.xxhash64(docs["text"]) == hits[hit_hash]), "left")
    word = r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"
    between = r"[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]*"
    pieces = F.regexp_extract_all("text", F.lit(f"{between}{word}"), F.lit(0))
    kept = F.filter(pieces, lambda _, i: ~F.exists(spans, lambda s: (i >= s["start"]) & (i < s["end"])))
    tail = F.regexp_extract("text", f"({between})$", 1)
    text = F.when(F.col(spans).isNull(), F.col("text")).otherwise(
        F.concat(F.array_join(kept, ""), tail))
    return joined.withColumn("text", text).select(*docs.columns)
