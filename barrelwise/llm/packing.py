"""Packing of tokenised documents into training sequences of a fixed length.

Each partition packs its pieces by best-fit decreasing.  Dual-feasible functions give a lower bound on
the sequences that its pieces need.  A partition that meets its bound is certified: nobody can pack
it better, so it is closed.  The others close only their sequences without a gap.  Their remaining pieces
go to fewer partitions, where they meet those of others, and are packed again, until all partitions are
certified, the bound for all pieces is met, or a round saves no sequence.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barrelwise.llm.staging import stage
from barrelwise.llm.tokens import encoder, read_tokenizer

CAPACITY = 4096
END_ID = 1
GROUP_PIECES = 50_000
ROUNDED_PARTS = 40
#: Ids travel through Python as text: numbers beside nulls would turn into inexact floats.
PIECES = "doc_id string, piece int, start long, length long, ids_crc32 long"


def token_pieces(docs: DataFrame, tokenizer_path: str, capacity: int = CAPACITY,
                 end_id: int = END_ID) -> DataFrame:
    """Tokenise whole texts and cut only those longer than ``capacity``.

    A document is its ids and the end id; a null text has none but the end id.
    Every piece but a document's last has ``capacity`` ids.
    """
    spec, end = read_tokenizer(tokenizer_path), np.array([end_id], "<u4").tobytes()

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for at in range(0, len(batch), 1024):
                part = batch.iloc[at:at + 1024]
                rows = []
                for doc, ids in zip(part["doc_id"], encoder(spec).encode(part["text"].tolist()),
                                    strict=True):
                    ids += end
                    for k, begin in enumerate(range(0, len(ids), 4 * capacity)):
                        cut = ids[begin:begin + 4 * capacity]
                        rows.append((doc, k, k * capacity, len(cut) // 4, zlib.crc32(cut)))
                yield pd.DataFrame(rows, columns=["doc_id", "piece", "start", "length", "ids_crc32"])

    return docs.select(F.col("doc_id").cast("string").alias("doc_id"), "text").mapInPandas(run, PIECES)


def best_fit_decreasing(lengths: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Bin and offset of each item, and the fill of each bin.

    Longest first, each item goes to the fullest bin that still holds it.  Bins
    are kept by free space; the bits of one integer say which spaces exist.
    """
    order = np.argsort(-lengths, kind="stable")
    bins, offsets = np.zeros(len(lengths), np.int64), np.zeros(len(lengths), np.int64)
    by_space: list[list[int]] = [[] for _ in range(capacity + 1)]
    spaces, fills = 0, []
    for item, length in zip(order.tolist(), lengths[order].tolist(), strict=True):
        fitting = spaces >> length
        if fitting:
            space = length + (fitting & -fitting).bit_length() - 1
            at = by_space[space].pop()
            if not by_space[space]:
                spaces ^= 1 << space
        else:
            space, at = capacity, len(fills)
            fills.append(0)
        bins[item], offsets[item] = at, fills[at]
        fills[at] += length
        if space > length:
            by_space[space - length].append(at)
            spaces |= 1 << (space - length)
    return bins, offsets, np.array(fills, np.int64)


def bins_needed(counts: np.ndarray, capacity: int) -> int:
    """Lower bound on the bins for ``counts[length]`` items of each length.

    A dual-feasible function counts lengths anew so that no bin can hold more than its capacity; any of them gives a
    bound, and the best counts.  One family has a threshold t up to half the capacity: items longer than
    capacity - t count as a whole bin and items shorter than t as nothing.  The other rounds: of k + 1 equal
    parts of a bin, an item counts those it fills as one k-th each, unless it fills them exactly.
    """
    lengths = np.arange(len(counts))
    mass = np.concatenate([[0], np.cumsum(counts * lengths)])
    items = np.concatenate([[0], np.cumsum(counts)])
    t = np.arange(capacity // 2 + 1)
    whole = items[-1] - items[capacity - t + 1]
    counted = whole * capacity + mass[capacity - t + 1] - mass[t]
    bound = int(-(-counted.max() // capacity))
    for k in range(1, ROUNDED_PARTS + 1):
        parts, rest = np.divmod((k + 1) * lengths, capacity)
        total = int((counts * np.where(rest == 0, k * lengths, parts * capacity)).sum())
        bound = max(bound, -(-total // (k * capacity)))
    return bound


def _pack(pieces: DataFrame, parts: int, number: int, capacity: int) -> DataFrame:
    """Pack each partition; ``final`` marks all sequences of a certified one, else those without a gap."""

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        part, base = TaskContext.get().partitionId(), 0
        held: list[pd.DataFrame] = []

        def packed() -> pd.DataFrame:
            nonlocal base
            group = pd.concat(held, ignore_index=True)
            lengths = group["length"].to_numpy(np.int64)
            bins, offsets, fills = best_fit_decreasing(lengths, capacity)
            need = bins_needed(np.bincount(lengths, minlength=capacity + 1), capacity)
            group["sequence_id"] = (number << 56) + (part << 32) + base + bins
            group["offset"] = offsets
            group["final"] = (fills == capacity)[bins] | (len(fills) <= need)
            base += len(fills)
            held.clear()
            return group

        for batch in batches:
            held.append(batch)
            if sum(map(len, held)) >= 4 * GROUP_PIECES:
                yield packed()
        if held:
            yield packed()

    # Rows are dealt by their content, so a task that runs again gets the same ones.
    dealt = pieces.repartition(parts, F.xxhash64("doc_id", "piece", "ids_crc32", F.lit(number)))
    return dealt.mapInPandas(run, PIECES + ", sequence_id long, offset long, final boolean")


def pack_pieces(pieces: DataFrame, capacity: int = CAPACITY) -> DataFrame:
    """Give every piece a sequence and its offset there.

    Returns the columns of ``pieces`` with ``sequence_id`` and ``offset``; the
    pieces of a sequence follow one another from 0 without a gap.
    """
    columns = [*pieces.columns, "sequence_id", "offset"]
    counts = np.zeros(capacity + 1, np.int64)
    for length, n in pieces.groupBy("length").count().collect():  # at most ``capacity`` rows
        counts[length] = n
    bound, left, closed, number, done = bins_needed(counts, capacity), pieces, [], 0, 0
    parts, before = max(1, -(-int(counts.sum()) // GROUP_PIECES)), None
    while True:
        packed = stage(_pack(left, parts, number, capacity), "packed")
        is_open = F.expr("not final")
        used, unsure, open_pieces = packed.agg(
            F.count_distinct("sequence_id"), F.count_distinct(F.when(is_open, F.col("sequence_id"))),
            F.count_if(is_open)).first()
        if before and used >= before[0]:  # nothing saved: the pieces stay where they were
            closed.append(before[1])
            break
        if parts == 1 or not open_pieces or done + used <= bound:
            closed.append(packed)
            break
        closed.append(packed.filter("final"))
        before = (unsure, packed.filter(is_open))
        done, left = done + used - unsure, before[1].select(*pieces.columns)
        number, parts = number + 1, min(parts - 1, max(1, -(-open_pieces // GROUP_PIECES)))
    out = closed[0].select(*columns)
    for part in closed[1:]:
        out = out.unionByName(part.select(*columns))
    return out


def pack_documents(docs: DataFrame, tokenizer_path: str, capacity: int = CAPACITY) -> DataFrame:
    """Tokenise ``docs`` (``doc_id``, ``text``) and pack them into sequences."""
    pieces = stage(token_pieces(docs, tokenizer_path, capacity), "pieces")
    return pack_pieces(pieces, capacity).withColumn("doc_id", F.col("doc_id").cast("long"))
