"""Secrets in texts: passwords, keys and tokens.

One Aho-Corasick pass finds keywords: the words that introduce a secret, the prefixes of
known keys, and all runs of four hexadecimal digits.  Regular expressions run only
anchored at these hits.  Tokens of formats that carry a checksum count only if it is right.
"""

from __future__ import annotations

import itertools
import re
import zlib
from functools import lru_cache

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from barrelwise.llm.spans import Span, count_kind, digest, find_spans, only, written

#: ``assign``: a value given to a password, token or key.  ``access``: a cloud access key id.
#: ``hex``: a long hexadecimal string.  The others end in a checksum of what comes before.
BASE_KINDS = ("assign", "access", "hex")
KINDS = (*BASE_KINDS, "github", "npm")
_NAMES = ("password", "passwd", "secret", "token", "apikey", "api_key")
_ASSIGN = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?"""
                     r"""([A-Za-z0-9+/_.=-]++)""", re.ASCII | re.IGNORECASE)
_PATTERNS = {"assign": _ASSIGN, "access": re.compile(r"AKIA[A-Z0-9]++"),
             "hex": re.compile(r"[0-9a-f]++"),
             "github": re.compile(r"gh[pousr]_[A-Za-z0-9]{36}(?![A-Za-z0-9])"),
             "npm": re.compile(r"npm_[A-Za-z0-9]{36}(?![A-Za-z0-9])")}
_DIGITS = "0123456789ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz"


def _checksum_fits(token: str) -> bool:
    """The last six characters are the base-62 CRC-32 of the thirty before them."""
    number, written_sum = zlib.crc32(token[-36:-6].encode()), ""
    for _ in range(6):
        number, digit = divmod(number, 62)
        written_sum = _DIGITS[digit] + written_sum
    return token[-6:] == written_sum


def _accepted(kind: str, match: re.Match) -> bool:
    length = match.end() - match.start()
    if kind == "assign":
        return len(match[2]) >= 6
    if kind in ("github", "npm"):
        return _checksum_fits(match[0])
    return length >= (20 if kind == "access" else 24)


@lru_cache(maxsize=1)
def _automaton():
    import ahocorasick

    automaton = ahocorasick.Automaton()
    for name in _NAMES:
        for letters in itertools.product(*({c, c.upper()} for c in name)):
            automaton.add_word("".join(letters), ("assign", len(name)))
    for four in itertools.product("0123456789abcdef", repeat=4):
        automaton.add_word("".join(four), ("hex", 4))
    automaton.add_word("AKIA", ("access", 4))
    for letter in "pousr":
        automaton.add_word(f"gh{letter}_", ("github", 4))
    automaton.add_word("npm_", ("npm", 4))
    automaton.make_automaton()
    return automaton


def secrets_in(text: str) -> list[Span]:
    """Secrets of one text by start, then kind; spans of one kind never overlap.

    A match that is too short or has a wrong checksum is dropped, and the search for its
    kind goes on behind it.
    """
    found, ends = [], dict.fromkeys(KINDS, 0)
    for last, (kind, length) in _automaton().iter(text):
        start = last - length + 1
        # The first four digits of a hexadecimal run are its first hit, so it begins there.
        if start >= ends[kind] and (match := _PATTERNS[kind].match(text, start)):
            ends[kind] = match.end()
            if _accepted(kind, match):
                found.append((kind, start, match.end()))
    return sorted(found, key=lambda s: (s[1], KINDS.index(s[0])))


def find_secrets(text: Column) -> Column:
    """Column of the secrets in each text; a null text has none."""
    return find_spans(lambda: secrets_in, text)


def secret_report(docs: DataFrame) -> DataFrame:
    """Per document: number of secrets of each base kind, their digest, and all spans."""
    spans = docs.select("doc_id", find_secrets(F.col("text")).alias("found"))
    found = F.col("found")
    return spans.select(
        "doc_id", *[count_kind(found, k).alias(f"n_{k}") for k in BASE_KINDS],
        digest(only(found, BASE_KINDS)).alias("base_sha256"), written(found).alias("spans"))
