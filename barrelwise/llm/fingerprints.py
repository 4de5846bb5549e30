"""Near-duplicate documents by SimHash fingerprints of 64 bits.

1. A fingerprint bit is set if it is set in over half the hashes of the text's word shingles.
2. Two fingerprints that differ in at most three bits agree in two of five parts.  So
   fingerprints are listed under each pair of their parts, about 26 bits.
3. Each list knows the distances of its members to fixed reference fingerprints.  Two members whose
   distances to any reference differ by more than three are further apart than that
   themselves; only the others are compared.
4. A member that is linked once need not be reached again, so a list gives fewer links than it has
   members.  Long lists are split.  Their shares have one member in common, and afterwards
   only members that are still apart from the list's largest group meet the other shares.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from barrelwise.llm.components import connected_components
from barrelwise.llm.long_lists import by_run, meetings, runs
from barrelwise.llm.staging import stage

SEED = 42
WORDS = 3
RADIUS = 3
#: First bit and width of the parts of a fingerprint.
PARTS = ((0, 13), (13, 13), (26, 13), (39, 13), (52, 12))
LIST_SHARE = 4096
HASHES_AT_ONCE = 1 << 18
_REFERENCES = np.random.default_rng(64).integers(0, 1 << 64, 16, dtype=np.uint64)


def _shingle_hashes(text: str, width: int) -> Iterator[list[int]]:
    """XXH64 of every run of ``width`` words, in parts of bounded size."""
    words = text.encode("utf-8", "surrogatepass").lower().split()  # splits at ASCII white space
    if not words:
        return
    line = b" ".join(words)
    starts = np.append(0, np.cumsum([len(w) + 1 for w in words])).tolist()
    last = max(1, len(words) - width + 1)
    width = min(width, len(words))
    for at in range(0, last, HASHES_AT_ONCE):
        ends = starts[at + width:min(last, at + HASHES_AT_ONCE) + width]
        yield [xxhash.xxh64_intdigest(line[a:b - 1], SEED) for a, b in zip(starts[at:], ends)]


def text_fingerprint(text: str | None, width: int = WORDS) -> int:
    """Fingerprint of one text; 0 for a text that is null or has no words."""
    ones, total = np.zeros(64, np.int64), 0
    for hashes in _shingle_hashes(text or "", width):
        found = np.array(hashes, ">u8").view(np.uint8).reshape(-1, 8)
        # Bits are added up as bytes, in groups too small to overflow.
        bits = np.unpackbits(found, axis=1)
        groups = np.add.reduceat(bits, np.arange(0, len(bits), 255), axis=0, dtype=np.uint8)
        ones += groups.sum(axis=0, dtype=np.int64)
        total += len(hashes)
    return int.from_bytes(np.packbits(2 * ones > total).tobytes(), "big")


def fingerprint(text: Column | str) -> Column:
    """Fingerprint of each text as a signed number with the same bits."""

    @F.pandas_udf("long")
    def run(texts: pd.Series) -> pd.Series:
        return pd.Series(np.array([text_fingerprint(t) for t in texts], np.uint64).view(np.int64))

    return run(text)


def reference_distances(values: np.ndarray) -> np.ndarray:
    """Number of bits in which each value differs from each reference fingerprint."""
    return np.bitwise_count(values[:, None] ^ _REFERENCES).astype(np.int8)


def _near(values: np.ndarray, table: np.ndarray, one: int, among: np.ndarray, radius: int) -> np.ndarray:
    """Which of the values at ``among`` differ from value ``one`` in at most ``radius`` bits."""
    close = (np.abs(table[among] - table[one]) <= radius).all(axis=1)
    close[close] = np.bitwise_count(values[among[close]] ^ values[one]) <= radius
    return close


def spanning_links(values: np.ndarray, radius: int = RADIUS) -> np.ndarray:
    """Links between near values that connect the same ones as all links would."""
    table, links = reference_distances(values), []
    left, reached = np.arange(len(values)), []
    while len(left):
        if not reached:
            reached, left = [left[0]], left[1:]
        one = reached.pop()
        close = _near(values, table, one, left, radius)
        found = left[close]
        links += [(values[one], values[other]) for other in found]
        reached.extend(found)
        left = left[~close]
    return np.array(links, np.uint64).reshape(-1, 2)


def joining_links(values: np.ndarray, groups: np.ndarray, apart: np.ndarray, radius: int = RADIUS) -> np.ndarray:
    """One link for each two ``groups`` joined by near values, of which one is ``apart``."""
    table, links = reference_distances(values), {}
    for one in np.flatnonzero(apart):
        others = np.flatnonzero(groups != groups[one])
        for other in others[_near(values, table, one, others, radius)]:
            links.setdefault(frozenset((groups[one], groups[other])), (values[one], values[other]))
    return np.array(list(links.values()), np.uint64).reshape(-1, 2)


def _links_frame(links: list[np.ndarray]) -> pd.DataFrame:
    found = np.concatenate([np.zeros((0, 2), np.uint64), *links]).view(np.int64)
    return pd.DataFrame({"a": found[:, 0], "b": found[:, 1]})


def _links_of_shares(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for rows in runs(batches, ["list", "bits", "share"]):
        values = rows["value"].to_numpy()
        if rows["shares"].iat[0] > 1:
            values = np.union1d(values, rows["centre"].to_numpy()[:1])
        yield _links_frame([spanning_links(values.view(np.uint64))])


def _links_between_shares(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for rows in runs(batches, ["list", "bits", "share", "other"]):
        yield _links_frame([joining_links(rows["value"].to_numpy().view(np.uint64),
                                          rows["component"].to_numpy(), rows["apart"].to_numpy(bool))])


def _listed(values: DataFrame, share: int) -> DataFrame:
    """Members of all lists with more than one, and the number of shares of each list."""
    def bits(first: int, width: int) -> Column:
        return F.shiftrightunsigned("value", first).bitwiseAND((1 << width) - 1)

    keys = [F.struct(F.lit(i).alias("list"), (F.shiftleft(bits(*p), 13) + bits(*q)).alias("bits"))
            for i, (p, q) in enumerate(combinations(PARTS, 2))]
    entries = values.select("value", F.explode(F.array(*keys)).alias("key")).select("value", "key.*")
    lists = (entries.groupBy("list", "bits").agg(F.count("*").alias("n"), F.min("value").alias("centre"))
             .filter("n > 1").withColumn("shares", F.ceil(F.col("n") / share)).drop("n"))
    return entries.join(lists, ["list", "bits"])


def near_fingerprints(values: DataFrame, list_share: int = LIST_SHARE) -> DataFrame:
    """``component`` of each distinct ``value`` that is linked with another (``node``).

    Values that differ in at most three bits are linked.  No task holds more than two shares of a list.
    """
    lists = stage(_listed(values, list_share), "fingerprint-lists")
    share = F.pmod(F.xxhash64("value"), "shares")
    links = by_run(lists.withColumn("share", share), "list", "bits", "share").mapInPandas(
        _links_of_shares, "a long, b long")
    groups = connected_components(links)

    long = lists.filter("shares > 1")
    if long.isEmpty():
        return groups
    members = stage(long.select("list", "bits", "value").join(groups.withColumnRenamed("node", "value"), "value", "left")
                    .withColumn("component", F.coalesce("component", "value")), "long-lists")
    more = meetings(members, ["list", "bits"], "value", list_share).mapInPandas(
        _links_between_shares, "a long, b long")
    return connected_components(groups.toDF("a", "b").union(more))


def fingerprint_groups(docs: DataFrame, list_share: int = LIST_SHARE) -> DataFrame:
    """Group documents whose fingerprints are linked, directly or in steps.

    ``docs`` has ``doc_id`` and ``text``; other columns are ignored.  Words are separated by ASCII white
    space, A-Z count as lower case, and repeated shingles count repeatedly; a text of fewer
    words than a shingle is one.  Texts that are null or without words have the fingerprint 0,
    which is linked like any other.  Returns a row for each row of ``docs``: ``doc_id``, ``fingerprint``
    (16 hexadecimal digits) and ``component_id`` (lowest ``doc_id`` of the group).  Rows without a
    ``doc_id`` never name a group while another can.
    """
    rows = stage(docs.select(F.col("doc_id").cast("long").alias("doc_id"), fingerprint("text").alias("value")),
                 "fingerprints")
    values = stage(rows.groupBy("value").agg(F.min("doc_id").alias("doc_id")), "fingerprint-values")
    groups = near_fingerprints(values.select("value"), list_share).withColumnRenamed("node", "value")
    known = stage(values.join(groups, "value", "left")
                  .withColumn("component", F.coalesce("component", "value")), "fingerprint-groups")
    lowest = known.groupBy("component").agg(F.min("doc_id").alias("component_id"))
    of_value = known.join(lowest, "component").select("value", "component_id")
    return rows.join(of_value, "value").select(
        "doc_id", F.lower(F.lpad(F.hex("value"), 16, "0")).alias("fingerprint"), "component_id")
