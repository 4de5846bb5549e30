"""Hashed word shingles of many texts at once."""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np

#: Characters of text hashed at once; that takes some hundred bytes of memory for each.
AT_ONCE = 1 << 18
_SEED = np.random.default_rng(20240229)
_BYTE = _SEED.integers(1, 1 << 63, 256, dtype=np.uint64)
_PLACE = _SEED.integers(1, 1 << 63, 16, dtype=np.uint64) | np.uint64(1)
_SPACES = np.zeros(256, bool)
_SPACES[[9, 10, 11, 12, 13, 32]] = True


def mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values so that their order is as good as random (splitmix64)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _word_hashes(data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hash and start of every word: runs of bytes other than ASCII white space."""
    space = _SPACES[data]
    edge = np.flatnonzero(np.diff(space.view(np.int8), prepend=1, append=1))
    starts, ends = edge[::2], edge[1::2]
    if not len(starts):
        return np.zeros(0, np.uint64), starts
    # Every byte is scrambled with its place in the word; a word is their sum.
    place = np.arange(len(data), dtype=np.uint64)
    begin = np.zeros(len(data), np.uint64)
    begin[starts] = np.diff(starts, prepend=0).astype(np.uint64)
    place -= np.cumsum(begin)
    scrambled = mix(_BYTE[data] + place * np.uint64(0x9E3779B97F4A7C15))
    total = np.concatenate([np.zeros(1, np.uint64), np.cumsum(scrambled)])
    return mix(total[ends] - total[starts]), starts


def shingle_sets(texts: Sequence[str | None], width: int) -> list[np.ndarray]:
    """Sorted distinct 64-bit hashes of the ``width``-word shingles of each text.

    Letters A-Z count as lower case.  A text of fewer words has all of them as its
    one shingle; one without words, or null, has none.
    """
    raw = [(t or "").encode("utf-8", "surrogatepass").lower() for t in texts]
    words, starts = _word_hashes(np.frombuffer(b" ".join(raw) + b" ", np.uint8))
    sizes = np.array([len(r) + 1 for r in raw], np.int64)
    cuts = np.searchsorted(starts, np.concatenate([[0], np.cumsum(sizes)]))
    out = []
    joined = np.zeros(max(0, len(words) - width + 1), np.uint64)
    for k in range(width):
        joined += words[k:k + len(joined)] * _PLACE[k]
    joined = mix(joined)
    for a, b in zip(cuts[:-1], cuts[1:], strict=True):
        if b - a >= width:
            out.append(np.unique(joined[a:b - width + 1]))
        elif b > a:
            short = (words[a:b] * _PLACE[:b - a]).sum(dtype=np.uint64, keepdims=True)
            out.append(mix(short + np.uint64(b - a)))
        else:
            out.append(np.zeros(0, np.uint64))
    return out


def each_shingle_set(texts: Sequence[str | None], width: int) -> Iterator[np.ndarray]:
    """``shingle_sets`` one after another, in memory that does not grow with the number of texts."""
    first, held = 0, 0
    for at, text in enumerate(texts):
        if held and held + len(text or "") > AT_ONCE:
            yield from shingle_sets(texts[first:at], width)
            first, held = at, 0
        held += len(text or "") + 1
    yield from shingle_sets(texts[first:], width)
