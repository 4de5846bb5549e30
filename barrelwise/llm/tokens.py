"""Fast exact tokenisation of whole texts with the ``tokenizers`` library.

Byte-pair encoders cut a text into words before they merge anything, and a new
word always begins at a space that stands between two visible characters.  A
text is therefore encoded as the parts between such spaces, with words apart from
the marks and line ends after them, and parts seen before come from a cache.
Texts for which this does not surely hold (runs of white space, characters outside
ASCII and the accented Latin-1 letters, names of special tokens) are encoded whole.
"""

from __future__ import annotations

import itertools
import os
from array import array
from collections.abc import Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

CACHE_ENTRIES = 800_000
WORDS_AT_ONCE = 256
#: Characters that a part may hold: line feed, printable ASCII, accented Latin-1 letters.
_PLAIN = bytes([10, *range(32, 127), *(c for c in range(0xC0, 0x100) if c not in (0xD7, 0xF7))])
#: Begins a part that has no space before it: the first of a text, or one cut off the part before.
_JOINED = "\0"
_LETTER, _MARKS = "[A-Za-z\u00c0-\u00d6\u00d8-\u00f6\u00f8-\u00ff]", "[.,;:!?*#$%&|]"
#: Where parts are cut further: around the end of a line, and before the marks after a word.
_CUTS = ((f"({_LETTER})({_MARKS}*\n)({_LETTER})", rf"\1 {_JOINED}\2 {_JOINED}\3"),
         (f"({_LETTER})({_MARKS}+)( |$)", rf"\1 {_JOINED}\2\3"))
#: How byte-level vocabularies write a space.
_SPACE = "\u0120"


def read_tokenizer(path: str) -> str:
    """Text of a tokenizer's JSON file, to be shipped to the executors."""
    with open(path, encoding="utf-8") as file:
        return file.read()


def largest_id(spec: str) -> int:
    """The largest id that a tokenizer gives."""
    from tokenizers import Tokenizer

    return max(Tokenizer.from_str(spec).get_vocab(with_added_tokens=True).values(), default=0)


def default_tokenizer_path(name: str) -> str:
    """Path of a tokenizer file in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def _is_plain(text: str) -> bool:
    try:
        data = text.encode("latin-1")
    except UnicodeEncodeError:
        return False
    return not (data.translate(None, _PLAIN) or b"  " in data or b" \n" in data
                or b"\n " in data or data[:1] in (b" ", b"\n") or data[-1:] == b" ")


class TextEncoder:
    """Encodes texts to packed ids; equal to encoding every text whole."""

    def __init__(self, spec: str):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_str(spec)
        # Texts that name special tokens are encoded whole, as the names may hold several parts.
        self.whole = Tokenizer.from_str(spec)
        self.tokenizer.encode_special_tokens = True  # spares a search for names that are not there
        self.special = [t.content for t in self.tokenizer.get_added_tokens_decoder().values()]
        self.first_marks = {name[0] for name in self.special}
        self.cache: dict[str, bytes] = {}
        # Tokens tell where a word ends by a suffix, or where one begins by the sign for its space.
        self.suffix = getattr(self.tokenizer.model, "end_of_word_suffix", None)
        vocabulary = self.tokenizer.get_vocab(with_added_tokens=True)
        self.is_edge = np.zeros(max(vocabulary.values(), default=0) + 1, bool)
        self.is_edge[[i for token, i in vocabulary.items()
                      if (token.endswith(self.suffix) if self.suffix else token[:1] == _SPACE)]] = True

    def _names_special(self, text: str) -> bool:
        return (any(mark in text for mark in self.first_marks)
                and any(name in text for name in self.special))

    def _encode(self, texts: Sequence[str]) -> list[bytes]:
        found = self.tokenizer.encode_batch_fast(list(texts), add_special_tokens=False)
        return [array("I", e.ids).tobytes() for e in found]

    def _encode_named(self, texts: Sequence[str]) -> list[bytes]:
        """Ids of texts that name special tokens."""
        return [array("I", self.whole.encode(t, add_special_tokens=False).ids).tobytes() for t in texts]

    def _encode_words(self, words: Sequence[str]) -> list[bytes]:
        """Ids of words of letters, each after one space; many are encoded as one text."""
        out: list[bytes] = []
        for at in range(0, len(words), WORDS_AT_ONCE):
            some = words[at:at + WORDS_AT_ONCE]
            ids = self._encode([" " + " ".join(some)])[0]
            edges = np.flatnonzero(self.is_edge[np.frombuffer(ids, "<u4")])
            if len(edges) != len(some):  # the tokens don't show where words meet
                out.extend(self._encode([" " + word for word in some]))
                continue
            cuts = (4 * (edges + 1)).tolist() if self.suffix else [*(4 * edges[1:]).tolist(), len(ids)]
            out.extend(map(ids.__getitem__, map(slice, [0, *cuts[:-1]], cuts)))
        return out

    def _learn(self, parts: Sequence[str]) -> list[bytes]:
        """Ids of distinct parts that are not in the cache."""
        words = [p for p in parts if p.isalpha()]
        others = [p for p in parts if not p.isalpha()]
        known = dict(zip(words, self._encode_words(words), strict=True))
        known.update(zip(others, self._encode([p[1:] if p[0] == _JOINED else " " + p for p in others]),
                         strict=True))
        if len(self.cache) < CACHE_ENTRIES:  # frequent parts come early
            self.cache.update(known)
        return [known[part] for part in parts]

    def _encode_parts(self, texts: Sequence[str]) -> list[bytes]:
        """Ids of plain texts: every distinct part is looked up once."""
        cut = pa.array([_JOINED + t for t in texts], pa.large_string())
        for pattern, parts in _CUTS:
            cut = pc.replace_substring_regex(cut, pattern, parts)
        parts = pc.split_pattern(cut, " ")
        coded = parts.values.dictionary_encode()
        distinct = coded.dictionary.to_numpy(zero_copy_only=False).tolist()
        found = list(map(self.cache.get, distinct))
        gaps = [i for i, ids in enumerate(found) if ids is None]
        for i, ids in zip(gaps, self._learn([distinct[i] for i in gaps]), strict=True):
            found[i] = ids
        joined = pa.array(found, pa.large_binary()).take(coded.indices)
        _, offsets, data = joined.buffers()
        ends = np.frombuffer(offsets, np.int64)[parts.offsets.to_numpy()].tolist()
        ids = memoryview(data or b"")
        return [ids[a:b].tobytes() for a, b in itertools.pairwise(ends)]

    def encode(self, texts: Sequence[str | None], group: int = 1024) -> list[bytes]:
        """Little-endian unsigned 32-bit ids of each text; a null text has none."""
        out: list[bytes] = []
        for at in range(0, len(texts), group):
            some = [t or "" for t in texts[at:at + group]]
            ways = [self._encode_named if self._names_special(t) else
                    self._encode_parts if _is_plain(t) else self._encode for t in some]
            ids = [b""] * len(some)
            for way in set(ways):
                where = [i for i, w in enumerate(ways) if w == way]
                for i, found in zip(where, way([some[i] for i in where]), strict=True):
                    ids[i] = found
            out.extend(ids)
        return out


_ENCODERS: dict[int, TextEncoder] = {}


def encoder(spec: str) -> TextEncoder:
    """The encoder of this Python worker for a tokenizer; its cache outlives a task."""
    key = hash(spec)
    if key not in _ENCODERS:
        _ENCODERS.clear()
        _ENCODERS[key] = TextEncoder(spec)
    return _ENCODERS[key]
