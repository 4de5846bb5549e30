"""Near-duplicate documents by bottom-k sketches of their word shingles.

1. Every text becomes its set of hashed word shingles; equal sets are one node.
2. A node's sketch holds its k lowest hashes.  Two sets with Jaccard similarity s
   share none of the k lowest hashes of their union with probability (1 - s)^k, so
   inverted lists of sketch values propose every similar pair.
3. In short lists all pairs are candidates.  In long ones (large groups of copies, or a
   passage that many documents quote) only nodes whose sketches consist of such common
   values to the needed share take part: others would also share a rarer value.
   Of these, each first meets the most typical members of similar size.
4. The sketch of the union estimates the similarity and discards most candidates;
   the exact Jaccard similarity of the full sets decides.
5. Those links join most members of a long list into one group, within which further
   links change nothing.  Members of different groups still have to meet: lists of the
   rarest values of their full sets bring all similar ones together.  Each first meets the
   likeliest ones only; then those still in different groups meet all others.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from barrelwise.llm.components import connected_components
from barrelwise.llm.long_lists import by_run, meetings, runs
from barrelwise.llm.shingles import each_shingle_set, mix
from barrelwise.llm.staging import free_name, stage

SKETCH = 32
LONG_LIST = 16
LIST_SHARE = 1024  # members of a long list that are compared with as many others in one step
MEET_AT_MOST = (1, 16, 1 << 62)  # partners of a set in each list, round by round; in the end all
PARITY_WORDS = 16  # 64 bits each
SIZE_STEP = 1.12  # similar sets are at most two such steps apart for a similarity of 0.8


def _signed(hashes: np.ndarray) -> np.ndarray:
    """Unsigned hashes as signed numbers in the same order, so that Spark sorts them alike."""
    return (hashes ^ np.uint64(1 << 63)).view(np.int64)


def sketch_documents(docs: DataFrame, width: int, k: int = SKETCH) -> DataFrame:
    """Set size, set id and sketch of each text, beside the other columns of ``docs``.

    ``set_id`` is null for texts without words; it is a 64-bit hash of the full set.
    """

    @F.pandas_udf("n_shingles long, set_id long, sketch array<long>")
    def run(texts: pd.Series) -> pd.DataFrame:
        rows = []
        for hashes in each_shingle_set(texts.tolist(), width):
            set_id = mix(hashes.sum(dtype=np.uint64, keepdims=True) + np.uint64(len(hashes)))
            rows.append((len(hashes), int(set_id.view(np.int64)[0]) if len(hashes) else None,
                         _signed(hashes[:k])))
        return pd.DataFrame({"n_shingles": [r[0] for r in rows],
                             "set_id": pd.array([r[1] for r in rows], "Int64"),
                             "sketch": [r[2] for r in rows]})

    return docs.withColumn("found", run("text")).select(
        *[c for c in docs.columns if c != "text"], "found.*")


def _least_shared(size: Column, similarity: float, k: int) -> Column:
    """How many sketch values a set of ``size`` shares with any similar one.

    Of full sketches that is five standard deviations below the mean; sets whose similar
    ones all fit in a sketch share what the similarity demands.
    """
    sure = int(k * similarity - 5 * (k * similarity * (1 - similarity)) ** 0.5)
    return F.when(size > k * similarity, sure).otherwise(F.ceil(size * similarity))


def _candidates(nodes: DataFrame, similarity: float, k: int) -> tuple[DataFrame, DataFrame]:
    """Pairs of nodes (``a``, ``b``) that may be similar, and the members of long lists.

    Of the members (``set_id``), only the most typical ones are paired with the others.
    """
    entries = nodes.select("set_id", "n_shingles", F.explode("sketch").alias("value"))
    sizes = entries.groupBy("value").agg(F.count("*").alias("length")).filter("length > 1")
    lists = stage(entries.join(sizes, "value"), "lists")

    short = lists.filter(F.col("length") <= LONG_LIST).select("value", "set_id", "n_shingles")
    other = short.select("value", F.col("set_id").alias("b"), F.col("n_shingles").alias("n_b"))
    alike = (F.least("n_a", "n_b") >= similarity * F.greatest("n_a", "n_b"))
    pairs = (short.withColumnsRenamed({"set_id": "a", "n_shingles": "n_a"}).join(other, "value")
             .filter((F.col("a") < F.col("b")) & alike).select("a", "b"))

    common = (lists.filter(F.col("length") > LONG_LIST).groupBy("set_id")
              .agg(F.count("*").alias("common"), F.sum("length").alias("typical"),
                   F.first("n_shingles").alias("n"))
              .filter(F.col("common") >= _least_shared(F.col("n"), similarity, k)))
    band = F.floor(F.log(F.col("n").cast("double")) / float(np.log(SIZE_STEP))).cast("int")
    members = stage(lists.filter(F.col("length") > LONG_LIST).select("value", "set_id")
                    .join(common, "set_id").withColumn("band", band), "members")
    # A list has a centre for each size band, so no more of them than bands.
    centres = (members.groupBy("value", "band")
               .agg(F.max(F.struct("typical", "set_id"))["set_id"].alias("b"))
               .groupBy("value").agg(F.collect_list(F.struct("band", "b")).alias("centres")))
    near = F.filter("centres", lambda c: F.abs(c["band"] - F.col("band")) <= 2)["b"]
    # The lists of a node mostly have the same centres: each is met once.
    starred = (members.join(centres, "value").select(F.col("set_id").alias("a"), near.alias("near"))
               .groupBy("a").agg(F.array_distinct(F.flatten(F.collect_set("near"))).alias("near"))
               .select("a", F.explode("near").alias("b")).filter("a <> b")
               .select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")))
    return pairs.union(starred).distinct(), members.select("set_id").distinct()


def _rare_values(members: DataFrame, nodes: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Lists of the rarest values of ``members``, in which all similar ones meet; none is missed.

    A set shares at least ``percent`` % of its values with any similar one.  With the values of
    each set ordered from rare to common, two similar sets first meet so early that enough
    values follow in both.  So only the rarest values of each set need inverted lists.
    ``left`` counts the values from there on.
    """
    known = nodes.join(members, "set_id").select("set_id", F.col("n_shingles").alias("n"))
    held = sets.join(known, "set_id").select("set_id", "n", F.explode("values").alias("value"))
    shared = held.groupBy("value").agg(F.count("*").alias("holders")).filter("holders > 1")
    spare = F.size("rare") - F.ceil(F.col("n") * percent / 100).cast("int")
    early = (held.join(shared, "value").groupBy("set_id", "n")
             .agg(F.sort_array(F.collect_list(F.struct("holders", "value"))).alias("rare"))
             .filter(spare >= 0)  # others have too much text of their own
             .select("set_id", "n", (F.col("n") - F.size("rare")).alias("own"),
                     F.posexplode(F.slice("rare", F.lit(1), spare + 1)).alias("place", "rare")))
    return stage(early.select("set_id", "n", F.col("rare.value").alias("value"),
                              (F.col("n") - F.col("own") - F.col("place")).alias("left")), "rare-values")


def _closest(rows: pd.DataFrame, percent: int, most: int) -> tuple[list[tuple[int, int]], bool]:
    """For each set ``apart``, up to ``most`` sets of other groups that may be similar, the likeliest first.

    The flag tells whether any has more of them.
    """
    ids, groups, n, left = (rows[c].to_numpy() for c in ("set_id", "component", "n", "left"))
    bits = np.stack(rows["parity"].to_numpy()).view(np.uint64)
    pairs, more = [], False
    for one in np.flatnonzero(rows["apart"].to_numpy(bool)):
        both = n[one] + n
        fits = np.flatnonzero((groups != groups[one])
                              & ((100 + percent) * np.minimum(left[one], left) >= percent * both))
        # Each value that only one of the sets has changes one bit, so the bits never differ in more.
        differ = np.bitwise_count(bits[fits] ^ bits[one]).sum(axis=1, dtype=np.int64)
        near = (100 + percent) * differ <= (100 - percent) * both[fits]
        fits, differ = fits[near], differ[near]
        if len(fits) > most:
            fits, more = fits[np.argsort(differ, kind="stable")[:most]], True
        pairs.extend((min(ids[one], other), max(ids[one], other)) for other in ids[fits])
    return pairs, more


def _unmet(rare: DataFrame, groups: DataFrame, sets: DataFrame, percent: int, most: int) -> DataFrame:
    """Pairs of sets in different ``groups`` that may be similar; ``more`` where a list has further ones."""

    def compare(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for rows in runs(batches, ["value", "share", "other"]):
            pairs, more = _closest(rows, percent, most)
            ends = np.array(pairs, np.int64).reshape(-1, 2)
            yield pd.DataFrame({"a": ends[:, 0], "b": ends[:, 1], "more": more})

    apart = meetings(rare.join(groups, "set_id"), ["value"], "set_id", LIST_SHARE)
    with_bits = by_run(apart.join(sets.select("set_id", "parity"), "set_id"), "value", "share", "other")
    return with_bits.mapInPandas(compare, "a long, b long, more boolean").groupBy("a", "b").agg(
        F.max("more").alias("more"))


def _parity(hashes: np.ndarray) -> np.ndarray:
    """For each of a fixed number of bits, whether an odd number of values falls on it."""
    bits = PARITY_WORDS * 64
    odd = np.bincount((hashes % np.uint64(bits)).astype(np.int64), minlength=bits) & 1
    return np.packbits(odd.astype(bool)).view(np.int64)


def _may_be_similar(similarity: float, k: int) -> Column:
    """Whether the sketch of the union of ``sketch_a`` and ``sketch_b`` allows the similarity."""
    union = F.slice(F.array_sort(F.array_union("sketch_a", "sketch_b")), 1, k)
    shared = F.size(F.array_intersect(F.array_intersect("sketch_a", "sketch_b"), union))
    slack = 5 * (similarity * (1 - similarity) / k) ** 0.5
    return shared >= (similarity - slack) * F.size(union)


def _estimated(pairs: DataFrame, nodes: DataFrame, similarity: float, k: int) -> DataFrame:
    """Keep pairs whose union sketch does not rule out the similarity."""
    for end in ("a", "b"):
        pairs = pairs.join(nodes.select(F.col("set_id").alias(end),
                                        F.col("sketch").alias(f"sketch_{end}")), end)
    return pairs.filter(_may_be_similar(similarity, k)).select("a", "b")


def _full_sets(wanted: DataFrame, docs: DataFrame, nodes: DataFrame, width: int) -> DataFrame:
    """All values of the ``wanted`` sets (``set_id``), and their parity bits."""

    @F.pandas_udf("values array<long>, parity array<long>")
    def full_set(texts: pd.Series) -> pd.DataFrame:
        sets = list(each_shingle_set(texts.tolist(), width))
        return pd.DataFrame({"values": [h.view(np.int64) for h in sets],
                             "parity": [_parity(h) for h in sets]})

    texts = nodes.join(wanted, "set_id").select("set_id", "row_id")
    needed = docs.select("row_id", "text").join(texts, "row_id").dropDuplicates(["set_id"])
    return stage(needed.withColumn("full", full_set("text")).select("set_id", "full.*"), "sets")


def _verified(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Keep pairs whose full shingle sets are similar.

    Built-in functions take the sets pair by pair; Python would get thousands of pairs at once.
    """
    for end in ("a", "b"):
        pairs = pairs.join(sets.select(F.col("set_id").alias(end),
                                       F.col("values").alias(f"set_{end}")), end)
    both = F.size(F.array_intersect("set_a", "set_b"))
    return (pairs.select("a", "b", both.alias("both"), (F.size("set_a") + F.size("set_b")).alias("all"))
            .filter(100 * F.col("both") >= percent * (F.col("all") - F.col("both"))).select("a", "b"))


def _with_component(rows: DataFrame, node: str, components: DataFrame) -> DataFrame:
    """Add the ``component`` of column ``node``; a node without links is its own."""
    return (rows.join(components.withColumnRenamed("node", node), node, "left")
            .withColumn("component", F.coalesce("component", node)))


def row_key() -> Column:
    """Key of a row by its id and text."""
    return F.xxhash64("doc_id", "text")


def _linked_sets(docs: DataFrame, percent: int, width: int, k: int) -> tuple[DataFrame, DataFrame]:
    """The sketch of each row, and ``set_id``, lowest ``doc_id`` and ``component`` of each set."""
    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text",
                       row_key().alias("row_id"))
    sketched = stage(sketch_documents(rows, width, k), "sketches")
    nodes = stage(sketched.filter("set_id is not null").groupBy("set_id").agg(
        F.min("doc_id").alias("doc_id"), F.min("row_id").alias("row_id"),
        F.first("n_shingles").alias("n_shingles"), F.first("sketch").alias("sketch")), "nodes")
    similarity = percent / 100
    candidates, members = _candidates(nodes, similarity, k)
    likely = stage(_estimated(candidates, nodes, similarity, k), "pairs")
    ends = likely.select(F.explode(F.array("a", "b")).alias("set_id"))
    # One pass over the texts serves both rounds of comparisons.
    sets = _full_sets(ends.union(members).distinct(), rows, nodes, width)
    links = _verified(likely, sets, percent)
    groups = stage(_with_component(nodes.select("set_id"), "set_id", connected_components(links)),
                   "groups")
    if members.isEmpty():
        return sketched, nodes.select("set_id", "doc_id").join(groups, "set_id")
    rare = _rare_values(members, nodes, sets, percent)
    # The likeliest pairs first: their links join most groups, and what is joined need not meet.
    for most in MEET_AT_MOST:
        unmet = stage(_unmet(rare, groups, sets, percent, most), "unmet")
        if unmet.isEmpty():
            break
        more = _verified(unmet.select("a", "b"), sets, percent)
        for end in ("a", "b"):
            more = (more.join(groups.withColumnRenamed("set_id", end), end)
                    .drop(end).withColumnRenamed("component", end))
        joined = _with_component(groups.withColumnRenamed("component", "group"), "group",
                                 connected_components(more))
        groups = stage(joined.select("set_id", "component"), "groups")
        if unmet.filter("more").isEmpty():
            break
    return sketched, nodes.select("set_id", "doc_id").join(groups, "set_id")


def near_duplicate_groups(docs: DataFrame, percent: int = 80, width: int = 5,
                          k: int = SKETCH) -> DataFrame:
    """Group documents that are linked by near-duplicate texts.

    Two documents are linked when ``100 * intersection >= percent * union`` of their
    sets of ``width``-word shingles.  Returns a row for each row of ``docs``:
    ``doc_id``, ``n_shingles``, ``component_id`` (lowest ``doc_id`` of the group) and
    ``kept`` (whether this is that document).  Texts that are null or without words are
    linked with nothing.  Rows without a ``doc_id`` never name a group while another can.
    """
    sketched, named = _linked_sets(docs, percent, width, k)
    lowest = named.groupBy("component").agg(F.min("doc_id").alias("component_id"))
    of_set = named.join(lowest, "component").select("set_id", "component_id")
    component = F.coalesce("component_id", "doc_id")
    return (sketched.join(of_set, "set_id", "left")
            .select("doc_id", "n_shingles", component.alias("component_id"),
                    component.eqNullSafe(F.col("doc_id")).alias("kept")))


def without_near_duplicates(docs: DataFrame, percent: int = 80, width: int = 5,
                            k: int = SKETCH) -> DataFrame:
    """One row of each group of near duplicates: the one with the lowest ``doc_id``.

    Rows are told apart by id and text, so one text of a repeated id can go and another stay.
    Texts without words are no copies of each other; only rows that repeat an id go.
    """
    sketched, named = _linked_sets(docs, percent, width, k)
    first = F.min(F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", "row_id")).alias("first")
    of_set = sketched.filter("set_id is not null").groupBy("set_id").agg(first)
    chosen = (of_set.join(named.select("set_id", "component"), "set_id")
              .groupBy("component").agg(F.min("first")["row_id"].alias("row_id")).select("row_id"))
    words = F.coalesce(F.col("text").rlike(r"[^\x20\x09-\x0D]"), F.lit(False))
    key = free_name(docs, "row_id")
    kept = (docs.filter(words).withColumn(key, row_key())
            .join(chosen.withColumnRenamed("row_id", key), key, "left_semi")
            .dropDuplicates([key]).select(*docs.columns))
    wordless = docs.filter(~words)
    return (kept.unionByName(wordless.filter("doc_id is not null").dropDuplicates(["doc_id", "text"]))
            .unionByName(wordless.filter("doc_id is null")))
