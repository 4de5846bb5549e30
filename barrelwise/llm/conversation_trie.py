"""Shared beginnings of conversations, as a trie of their turns.

Serving or training on conversations that begin alike repeats the same tokens.  The trie tells,
for every beginning, which conversations share it and how much text could be kept only once.

1. A turn becomes a digest of its role and text; a conversation is the path of its digests.
2. Paths are sorted over the whole cluster, so the members of every prefix stand side by side.
3. Blocks of the sorted paths are handled on their own.  The length of the prefix that two
   neighbours share goes into a sparse table of range minima.  With it, each prefix finds the
   first and last path that starts with it by binary search, whatever the others do.  The nodes of a
   block lie in depth-first order, so sums over a subtree are differences of running totals.
4. Only prefixes of the first and last path of a block can go on in the next one.  Their parts are
   added up; they are as many as two paths for each block.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import partial

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barrelwise.llm.staging import stage

ENTRY = 24  # bytes of a turn in a path: 16 of its digest, 8 with the length of its text
BLOCK_PATHS = 1 << 16
BLOCK_BYTES = 1 << 26
_NO_IDS = hashlib.sha256(b"").hexdigest()

_PARTS = ("id binary, parent binary, depth long, conv_id long, parent_conv_id long, n_convs long, "
          "n_children long, n_leaves long, saved_tokens long, ends_sha256 string, ids string, size long")
_COLUMNS = ["conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves",
            "saved_tokens", "ends_sha256"]


def conversation_paths(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """``conv_id`` and ``path`` of every conversation; see ``conversation_trie``.

    Texts are digested where they are read; only digests move.
    """
    role, text = F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))
    digest = F.substring(F.sha2(F.concat(F.octet_length(role), F.lit(":"), role, text), 256), 1, 32)
    size = F.lpad(F.hex(F.octet_length(text).cast("long")), 16, "0")
    keyed = turns.filter("conv_id is not null").select(
        F.col("conv_id").cast("long").alias("conv_id"),
        F.struct(F.col("turn").alias("turn"), F.concat(digest, size).alias("entry")).alias("turn"))
    if conversations is not None:
        listed = conversations.filter("conv_id is not null").select(
            F.col("conv_id").cast("long").alias("conv_id"),
            F.lit(None).cast(keyed.schema["turn"].dataType).alias("turn"))
        keyed = keyed.unionByName(listed)
    ordered = F.sort_array(F.collect_list("turn"))["entry"]  # leaves out nulls
    return keyed.groupBy("conv_id").agg(F.unhex(F.array_join(ordered, "")).alias("path"))


def _shared_turns(a: bytes, b: bytes) -> int:
    """Number of leading turns that two paths have in common."""
    least = min(len(a), len(b))
    if a[:ENTRY] != b[:ENTRY] or not least:
        return 0
    differ = np.frombuffer(a[:least], np.int64) != np.frombuffer(b[:least], np.int64)
    return int(differ.argmax()) * 8 // ENTRY if differ.any() else least // ENTRY


class RangeMinima:
    """Sparse table: minima of all ranges of ``values`` whose length is a power of two."""

    def __init__(self, values: np.ndarray):
        self.levels = [values]
        while 2 << len(self.levels) - 1 <= len(values):
            last, half = self.levels[-1], 1 << len(self.levels) - 1
            self.levels.append(np.minimum(last[:-half], last[half:]))

    def least(self, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        """Minimum of each range, the end exclusive; ranges are not empty."""
        out = np.empty(len(start), self.levels[0].dtype)
        level = np.frexp((end - start).astype(float))[1] - 1
        for k in np.unique(level):
            of = level == k
            out[of] = np.minimum(self.levels[k][start[of]], self.levels[k][end[of] - (1 << k)])
        return out

    def last_reached(self, place: np.ndarray, least: np.ndarray) -> np.ndarray:
        """For each place, the end of the run of values of at least ``least`` that follows it."""
        end = place + 1
        for k in range(len(self.levels) - 1, -1, -1):
            level = self.levels[k]
            inside = end < len(level)
            end = end + ((inside & (level[np.where(inside, end, 0)] >= least)) << k)
        return end

    def first_reached(self, place: np.ndarray, least: np.ndarray) -> np.ndarray:
        """For each place, the start of the run of values of at least ``least`` that ends at it."""
        start = place.copy()
        for k in range(len(self.levels) - 1, -1, -1):
            at = start - (1 << k) + 1
            inside = at > 0
            start = start - ((inside & (self.levels[k][np.where(inside, at, 0)] >= least)) << k)
        return start


def _prefix_ids(path: bytes) -> np.ndarray:
    """Digest of every prefix of a path, the empty one first."""
    whole = hashlib.blake2b(digest_size=16)
    ids = [whole.digest()]
    for at in range(0, len(path), ENTRY):
        whole.update(path[at:at + ENTRY])
        ids.append(whole.digest())
    return np.array(ids, object)


def _block_nodes(convs: np.ndarray, paths: list[bytes]) -> pd.DataFrame:
    """Nodes of the trie of one block, given in the order of path and id.

    Rows with an ``id`` may go on in other blocks: they count only what lies in this one, and
    of their subtree only nodes without an ``id``.
    """
    first = np.flatnonzero([True, *(a != b for a, b in zip(paths, paths[1:]))])
    last = np.append(first[1:], len(paths))
    own = [paths[i] for i in first]
    turns = np.array([len(p) // ENTRY for p in own])
    shared = np.array([-1, *(_shared_turns(a, b) for a, b in zip(own, own[1:]))])
    minima = RangeMinima(shared)

    # A path adds the prefixes that its predecessor does not have.
    begin = np.append(0, np.cumsum(turns - shared))
    place = np.repeat(np.arange(len(own)), turns - shared)
    depth = shared[place] + 1 + np.arange(len(place)) - begin[place]
    end = minima.last_reached(place, depth)
    above = minima.first_reached(place, depth - 1)
    parent = begin[above] + depth - 2 - shared[above]  # -1 for the root

    open_ends = (place == 0) | (end == len(own))
    n_convs = last[end - 1] - first[place]
    inner = ~open_ends & (depth > 0)
    children = np.bincount(parent[inner], minlength=len(place))
    sizes = np.frombuffer(b"".join(own) + bytes(ENTRY), ">i8")[2::3].astype(np.int64)
    size = np.where(depth > 0, sizes[np.append(0, np.cumsum(turns))[place] + depth - 1], 0)

    def below(values: np.ndarray) -> np.ndarray:
        total = np.append(0, np.cumsum(np.where(inner, values, 0)))
        return total[begin[end]] - total[:-1]

    conv = RangeMinima(np.minimum.reduceat(convs, first)).least(place, end)
    ids = np.full(len(place), None, object)
    ids[place == 0] = _prefix_ids(own[0])
    tail = end == len(own)
    ids[tail] = _prefix_ids(own[-1])[depth[tail]]
    held = [",".join(map(str, convs[a:b].tolist())) for a, b in zip(first, last)]
    ends, texts = np.full(len(place), _NO_IDS, object), np.full(len(place), None, object)
    at = begin[1:] - 1
    ends[at] = [hashlib.sha256(h.encode()).hexdigest() for h in held]
    texts[at] = held
    texts[~open_ends] = None
    return pd.DataFrame({
        "id": ids, "parent": np.where(parent >= 0, ids[parent], None), "depth": depth,
        "conv_id": conv, "parent_conv_id": pd.array(conv[parent], "Int64"), "n_convs": n_convs,
        "n_children": children, "n_leaves": below(children == 0),
        "saved_tokens": below((n_convs - 1) * size), "ends_sha256": ends, "ids": texts, "size": size})


def _blocks(batches: Iterator[pd.DataFrame], block_paths: int) -> Iterator[pd.DataFrame]:
    """Nodes of consecutive blocks of sorted paths; a block has a bounded size."""
    convs, paths, held = [], [], 0
    for batch in batches:
        for conv, path in zip(batch["conv_id"].tolist(), batch["path"], strict=True):
            convs.append(conv)
            paths.append(bytes(path))
            held += len(path)
            if len(paths) >= block_paths or held >= BLOCK_BYTES:
                yield _block_nodes(np.array(convs), paths)
                convs, paths, held = [], [], 0
    if paths:
        yield _block_nodes(np.array(convs), paths)


def _joined_nodes(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Finish the nodes that several blocks share, from the deepest to the root."""
    held = list(batches)
    if not held:
        return
    rows = pd.concat(held).sort_values("depth", ascending=False, ignore_index=True)
    index = {bytes(key): i for i, key in enumerate(rows["id"])}
    above = [-1 if key is None else index[bytes(key)] for key in rows["parent"]]
    saved = ((rows["n_convs"] - 1) * rows["size"]).tolist()
    children, leaves = rows["n_children"].tolist(), [0] * len(rows)
    for i, parent in enumerate(above):
        leaves[i] += children[i] == 0
        if parent >= 0:
            children[parent] += 1
            leaves[parent] += leaves[i]
            saved[parent] += saved[i]
    conv = rows["conv_id"].tolist()
    yield rows.assign(n_children=children, n_leaves=rows["n_leaves"] + leaves,
                      saved_tokens=rows["saved_tokens"] + saved,
                      parent_conv_id=pd.array([None if p < 0 else conv[p] for p in above], "Int64"))


def _digest_runs(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """SHA-256 of the comma-joined ``ids`` of each ``id``, whose rows follow each other."""
    current, digest = None, None
    for batch in batches:
        done = []
        for key, ids in zip(batch["id"], batch["ids"], strict=True):
            if current != bytes(key):
                if digest:
                    done.append((current, digest.hexdigest()))
                current, digest = bytes(key), hashlib.sha256(ids.encode())
            else:
                digest.update(f",{ids}".encode())
        yield pd.DataFrame(done, columns=["id", "ends"])
    if digest:
        yield pd.DataFrame([(current, digest.hexdigest())], columns=["id", "ends"])


def conversation_trie(turns: DataFrame, conversations: DataFrame | None = None,
                      block_paths: int = BLOCK_PATHS) -> DataFrame:
    """One row for each distinct beginning of a conversation, the empty one included.

    ``turns`` has ``conv_id``, ``turn``, ``role`` and ``text``; other columns are ignored.  Turns are
    ordered by ``turn``, null first; those of the same ``turn`` in a fixed order of their contents.
    Repeated rows are turns of their own, a null role or text is empty, and rows without a
    ``conv_id`` belong to no conversation.  ``conversations`` may list further ``conv_id``, which
    then count as conversations without turns.  Without conversations there are no rows.

    Returns ``conv_id`` (smallest member), ``depth`` (turns), ``parent_conv_id`` (that of the beginning
    one turn shorter), ``n_convs`` (members), ``n_children``, ``n_leaves`` (childless nodes of the
    subtree, which includes its top), ``saved_tokens`` (UTF-8 bytes of text in the subtree that
    keeping each node once would save) and ``ends_sha256`` (of the members that end here: their
    ids in ascending order, comma-joined).  ``block_paths`` bounds what a task holds at once.
    """
    paths = stage(conversation_paths(turns, conversations), "conversation-paths")
    # Equal conversations are dealt by id, so many copies of one spread over partitions.
    parts = stage(paths.repartitionByRange("path", "conv_id").sortWithinPartitions("path", "conv_id")
                  .mapInPandas(partial(_blocks, block_paths=block_paths), _PARTS), "trie-parts")
    open_parts = parts.filter("id is not null")
    summed = open_parts.groupBy("id").agg(
        F.first("parent").alias("parent"), F.first("depth").alias("depth"),
        F.min("conv_id").alias("conv_id"), F.first("size").alias("size"),
        *[F.sum(c).alias(c) for c in ("n_convs", "n_children", "n_leaves", "saved_tokens")])
    joined = summed.coalesce(1).mapInPandas(
        _joined_nodes, "id binary, parent binary, depth long, conv_id long, size long, n_convs long, "
                       "n_children long, n_leaves long, saved_tokens long, parent_conv_id long")
    ends = (open_parts.filter("ids is not null").select("id", "ids")
            .withColumn("first", F.substring_index("ids", ",", 1).cast("long"))
            .repartition("id").sortWithinPartitions("id", "first").select("id", "ids")
            .mapInPandas(_digest_runs, "id binary, ends string"))
    shared = stage(joined.join(ends, "id", "left").withColumn(
        "ends_sha256", F.coalesce("ends", F.lit(_NO_IDS))), "trie-shared")

    inner = parts.filter("id is null")
    below_shared = (inner.filter("parent is not null").drop("parent_conv_id")
                    .join(shared.select(F.col("id").alias("parent"),
                                        F.col("conv_id").alias("parent_conv_id")), "parent"))
    return (inner.filter("parent is null").select(*_COLUMNS)
            .unionByName(below_shared.select(*_COLUMNS)).unionByName(shared.select(*_COLUMNS)))
