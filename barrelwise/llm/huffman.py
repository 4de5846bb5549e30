"""Canonical length-limited Huffman codes over token ids, for whole numpy arrays."""

from __future__ import annotations

import numpy as np

MAX_BITS = 20  # code plus bit offset must fit a 32-bit window
STRIDE = 64    # ids between two checkpoints


def code_lengths(counts: np.ndarray, max_bits: int = MAX_BITS) -> np.ndarray:
    """Optimal code length of each symbol under ``max_bits`` (package-merge); 0 if unused."""
    lengths = np.zeros(len(counts), np.uint8)
    used = np.flatnonzero(counts)
    if len(used) < 2:
        lengths[used] = 1
        return lengths
    if len(used) > 1 << max_bits:
        raise ValueError(f"{len(used)} symbols need codes of over {max_bits} bits")
    order = used[np.argsort(counts[used], kind="stable")]
    weights = counts[order].astype(np.int64)
    is_leaf = []  # per level, in order of weight: a symbol, or a package of two items below
    packages = np.zeros(0, np.int64)
    for _ in range(max_bits):
        merged = np.concatenate([weights, packages])
        rank = np.argsort(merged, kind="stable")
        is_leaf.append(rank < len(weights))
        items = merged[rank]
        packages = items[: len(items) // 2 * 2].reshape(-1, 2).sum(axis=1)
    take = 2 * len(used) - 2
    for level in reversed(is_leaf):
        leaves = int(level[:take].sum())
        lengths[order[:leaves]] += 1
        take = 2 * (take - leaves)
    return lengths


def canonical_codes(lengths: np.ndarray) -> np.ndarray:
    """Codes that follow from the lengths alone: shorter first, then by symbol."""
    codes = np.zeros(len(lengths), np.uint32)
    order = np.lexsort((np.arange(len(lengths)), lengths))
    order = order[lengths[order] > 0]
    if len(order):
        top = int(lengths.max())
        steps = np.left_shift(1, top - lengths[order].astype(np.int64))
        starts = np.concatenate([[0], np.cumsum(steps)[:-1]])
        codes[order] = starts >> (top - lengths[order].astype(np.int64))
    return codes


class Codec:
    """Encodes and decodes many id sequences at once with one code."""

    def __init__(self, lengths: np.ndarray):
        self.lengths = lengths.astype(np.int64)
        self.codes = canonical_codes(lengths).astype(np.uint64)
        self.top = max(1, int(lengths.max(initial=0)))
        order = np.lexsort((np.arange(len(lengths)), lengths))
        order = order[lengths[order] > 0]
        spans = np.left_shift(1, self.top - self.lengths[order])
        table = np.zeros(1 << self.top, np.uint32)  # every window of ``top`` bits to its symbol
        table[: spans.sum()] = np.repeat(order, spans)
        self.table = table

    def encode(self, ids: np.ndarray, sizes: np.ndarray) -> tuple[list[bytes], list[bytes]]:
        """Payload and checkpoints of each sequence in ``ids`` (``sizes`` ids each).

        A payload starts at a byte; its checkpoints are the bit offsets of every
        ``STRIDE``-th id as little-endian unsigned 32-bit integers.
        """
        bits = self.lengths[ids]
        ends = np.concatenate([[0], np.cumsum(bits)])
        first = np.concatenate([[0], np.cumsum(sizes)])
        taken = (ends[first[1:]] - ends[first[:-1]] + 7) // 8
        at_byte = np.concatenate([[0], np.cumsum(taken)])
        offset = ends[:-1] - np.repeat(ends[first[:-1]], sizes)
        place = np.repeat(at_byte[:-1] * 8, sizes) + offset
        window = self.codes[ids] << (32 - bits - (place & 7)).astype(np.uint64)
        byte = place >> 3
        total = int(at_byte[-1]) + 4
        out = np.zeros(total, np.float64)
        for k in range(4):  # bits of different ids never overlap, so sums equal bitwise or
            part = (window >> np.uint64(24 - 8 * k)) & np.uint64(255)
            out += np.bincount(byte + k, weights=part, minlength=total)
        data = out.astype(np.uint8).tobytes()
        number = np.arange(len(ids)) - np.repeat(first[:-1], sizes)
        marked = number % STRIDE == 0
        marks = offset[marked].astype("<u4")
        cut = np.concatenate([[0], np.cumsum(-(-np.asarray(sizes) // STRIDE))])
        return ([data[a:b] for a, b in zip(at_byte[:-1], at_byte[1:], strict=True)],
                [marks[a:b].tobytes() for a, b in zip(cut[:-1], cut[1:], strict=True)])

    def decode(self, payload: bytes, starts: np.ndarray, counts: np.ndarray) -> np.ndarray:
        """Ids of a block: all runs advance together, each from its own bit offset.

        ``starts`` holds the bit offsets of the runs and ``counts`` the ids in each.
        """
        data = np.frombuffer(payload + b"\0\0\0\0", np.uint8).astype(np.uint32)
        window = (data[:-3] << 24) | (data[1:-2] << 16) | (data[2:-1] << 8) | data[3:]
        out = np.zeros(int(counts.sum()), "<u4")
        order = np.argsort(-counts, kind="stable")  # runs that end early drop off the end
        at, left = starts[order].astype(np.int64), counts[order]
        to = np.concatenate([[0], np.cumsum(counts)[:-1]])[order]
        shift = np.uint32(32 - self.top)
        for k in range(int(counts.max(initial=0))):
            live = int(np.searchsorted(-left, -k, side="left"))
            at, to, left = at[:live], to[:live], left[:live]
            found = self.table[(window[at >> 3] << (at & 7).astype(np.uint32)) >> shift]
            out[to + k] = found
            at = at + self.lengths[found]
        return out
