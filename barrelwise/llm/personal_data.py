"""Personal data in texts by a semi-Markov conditional random field.

Only stretches around digits and ``@`` can hold an entity.  In each, candidate segments of
up to eight tokens are scored as wholes (shape, number of digits, checksum, the word
before), and dynamic programming over segment ends picks the best set of segments that do not
overlap, with their types.  The weights are learned from generated labelled lines.  Data in a
form with a fixed definition are segments by that definition and always kept.
"""

from __future__ import annotations

import math
import random
import re
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from barrelwise.llm.spans import Span, count_kind, digest, find_spans, only, written

KINDS = ("email", "ip", "card", "phone")
ALL_KINDS = (*KINDS, *(f"likely_{k}" for k in KINDS))
MAX_TOKENS = 8
_LOCAL = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-"
_DOMAIN = re.compile(r"[A-Za-z0-9-]++(\.[A-Za-z0-9-]++)++")
_IP = re.compile(r"(?<![0-9])[0-9]++(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)")
_CARD = re.compile(r"[0-9]([\x20-]?[0-9])++")
_PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")
_LIKELY = re.compile(r"[0-9@]")
#: A stretch: tokens with a digit or ``@`` and what single marks connect to them.
_FOLLOWS = re.compile(r"\S*+(?:\x20\(?[0-9@+]\S*+)*+")
_BEFORE = re.compile(r"[\s@()]")
_TOKEN = re.compile(r"[^\s()]+|[()]")


def _digits(text: str) -> str:
    return "".join(c for c in text if "0" <= c <= "9")


def luhn(digits: str) -> bool:
    """Whether a card number's check digit is right."""
    total = sum(map(int, digits[-1::-2]))
    return (total + sum(sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])) % 10 == 0


def defined_entities(text: str) -> list[Span]:
    """Entities in a form with a fixed definition, leftmost and not overlapping per kind.

    E-mail addresses, dotted IPv4 addresses, card numbers of 16 to 19 digits with a right
    check digit, and phone numbers of 8 to 15 digits that start with a plus sign.
    """
    found, done, at = [], 0, text.find("@")
    while at >= 0:
        name = text[done:at]
        length = len(name) - len(name.rstrip(_LOCAL))
        match = _DOMAIN.match(text, at + 1) if length else None
        if match:
            found.append(("email", at - length, match.end()))
        done = match.end() if match else at + 1
        at = text.find("@", done)
    for match in _IP.finditer(text):
        if all(len(p) <= 3 and int(p or 0) <= 255
               for p in (part.lstrip("0") for part in match[0].split("."))):
            found.append(("ip", *match.span()))
    for match in _CARD.finditer(text):
        if match.end() - match.start() >= 16:
            digits = _digits(match[0])
            if 16 <= len(digits) <= 19 and luhn(digits):
                found.append(("card", *match.span()))
    for match in _PHONE.finditer(text):
        if 8 <= len(_digits(match[0])) <= 15:
            found.append(("phone", *match.span()))
    return found


def _features(text: str, start: int, end: int, before: str) -> list[str]:
    """What a whole segment looks like."""
    span = text[start:end]
    digits = _digits(span)
    shape = re.sub(r"9+", "9", re.sub(r"[a-z]+", "a", re.sub(r"\d", "9", span.lower())))
    found = ["any", f"digits{min(len(digits), 20)}", f"shape{shape[:16]}",
             f"groups{len(re.findall('[0-9]+', span))}", f"before{before}"]
    if "@" in span:
        found.append("at")
    elif re.search("[^\\W\\d_]", span):
        found.append("letters")
    if len(digits) >= 13 and luhn(digits):
        found.append("check")
    if span.count("(") != span.count(")"):
        found.append("open")
    return found


def _segments(text: str, start: int, end: int) -> tuple[list[tuple[int, int]], list[list]]:
    """Tokens of a stretch, and for each token the segments that end with it."""
    tokens = [(start + m.start(), start + m.end()) for m in _TOKEN.finditer(text[start:end])]
    word = re.search(r"([^\W\d_]{1,12})\W{0,3}$", text[max(0, start - 16):start])
    before = word[1].lower() if word and word[1].lower() in _CONTEXT else ""
    ends = []
    for j, (_, b) in enumerate(tokens):
        stop = b
        while stop > tokens[j][0] + 1 and text[stop - 1] in ".,;:!?*#$%&|\"'":
            stop -= 1
        ends.append([(i, tokens[i][0], stop, _features(text, tokens[i][0], stop, before if i == 0 else "-"))
                     for i in range(max(0, j - MAX_TOKENS + 1), j + 1)])
    return tokens, ends


_CONTEXT = ("call", "phone", "tel", "mobile", "fax", "card", "visa", "ip", "host", "server", "mail",
            "email", "contact", "order", "invoice", "page", "version", "total", "room")


class EntityModel:
    """Weights of (feature, kind); a token outside every segment scores zero."""

    def __init__(self, weights: dict[tuple[str, str], float] | None = None):
        self.weights = weights or {}

    def _score(self, features: list[str], kind: str) -> float:
        return sum(self.weights.get((f, kind), 0.0) for f in features)

    def decode(self, text: str, start: int, end: int) -> list[Span]:
        """Best segmentation of a stretch."""
        tokens, ends = _segments(text, start, end)
        best: list[tuple[float, tuple | None]] = [(0.0, None)]
        for j in range(len(tokens)):
            choice = (best[j][0], None)
            for i, a, b, features in ends[j]:
                for kind in KINDS:
                    score = best[i][0] + self._score(features, kind)
                    if score > choice[0]:
                        choice = (score, (i, kind, a, b))
            best.append(choice)
        found, j = [], len(tokens)
        while j:
            if best[j][1]:
                i, kind, a, b = best[j][1]
                found.append((kind, a, b))
                j = i
            else:
                j -= 1
        return found[::-1]

    def learn(self, text: str, gold: set[Span], rate: float) -> None:
        """One step up the log-likelihood of the right segmentation of a line."""
        tokens, ends = _segments(text, 0, len(text))
        n = len(tokens)
        parts = [(i, j + 1, (kind, a, b), f, self._score(f, kind))
                 for j in range(n) for i, a, b, f in ends[j] for kind in KINDS]
        forward, backward = [0.0] + [-math.inf] * n, [-math.inf] * n + [0.0]
        into, out = [[] for _ in range(n + 1)], [[] for _ in range(n + 1)]
        for part in parts:
            into[part[1]].append(part)
            out[part[0]].append(part)
        for j in range(1, n + 1):
            forward[j] = _log_sum([forward[j - 1], *(forward[p[0]] + p[4] for p in into[j])])
        for i in range(n - 1, -1, -1):
            backward[i] = _log_sum([backward[i + 1], *(backward[p[1]] + p[4] for p in out[i])])
        for i, j, span, features, score in parts:
            expected = math.exp(forward[i] + score + backward[j] - forward[n])
            step = rate * ((span in gold) - expected)
            if abs(step) > 1e-6:
                for feature in features:
                    key = (feature, span[0])
                    self.weights[key] = self.weights.get(key, 0.0) * (1 - 1e-4) + step


def _log_sum(values: list[float]) -> float:
    top = max(values)
    return top + math.log(sum(math.exp(v - top) for v in values))


def _made_up_line(rng: random.Random) -> tuple[str, set[Span]]:
    """A labelled line for training; nothing in it is real."""

    def number(n: int) -> str:
        return "".join(rng.choice("0123456789") for _ in range(n))

    kind = rng.choice(["email", "ip", "card", "phone", "phone", None, None, None])
    before = rng.choice(_CONTEXT + ("",) * 6)
    if kind == "email":
        entity = f"{rng.choice(['ann', 'bo.li', 'c'])}{number(2)}@{rng.choice(['mail', 'post'])}.example"
    elif kind == "ip":
        entity = ".".join(str(rng.randrange(256)) for _ in range(4))
    elif kind == "card":
        digits = number(15)
        digits += next(d for d in "0123456789" if luhn(digits + d))
        mark = rng.choice(["", " ", "-"])
        entity = mark.join(digits[i:i + 4] for i in range(0, 16, 4))
    elif kind == "phone":
        entity = rng.choice(["+1 ({}) {}-{}", "({}) {}-{}", "{}-{}-{}", "+44 {} {} {}"]).format(
            number(3), number(3), number(4))
    else:
        before = rng.choice(["order", "invoice", "page", "version", "total", "room", "", ""])
        digits = number(16)
        while luhn(digits):
            digits = number(16)
        entity = rng.choice([digits, number(4), number(2), f"{number(1)}.{number(1)}", number(8),
                             f"{number(4)}-{number(2)}-{number(2)}", f"{number(2)}:{number(2)}",
                             f"{number(1)},{number(3)}.{number(2)}", f"{number(12)}", "@",
                             *("".join(rng.choice("0123456789abcdef=") for _ in range(n))
                               for n in (8, 18, 27, 40)),
                             "password=" + "".join(rng.choice("0123456789abcdef") for _ in range(18)),
                             f"AKIA{number(6)}X{number(8)}Y"])
    line = f"{before} {entity}".strip() + rng.choice(["", ".", ","])
    at = line.rindex(entity)
    return line, {(kind, at, at + len(entity))} if kind else set()


def train_entities(lines: int = 1500, epochs: int = 4, seed: int = 7) -> EntityModel:
    """A model from generated lines; the same every time."""
    rng = random.Random(seed)
    data, model = [_made_up_line(rng) for _ in range(lines)], EntityModel()
    for epoch in range(epochs):
        for line, gold in data:
            model.learn(line, gold, 0.3 / (1 + epoch))
    return model


def stretches(text: str) -> Iterator[tuple[int, int]]:
    """Start and end of all stretches; every character is looked at a fixed number of times."""
    done, likely = 0, _LIKELY.search(text)
    while likely:
        start = likely.start() - len(_BEFORE.split(text[done:likely.start()])[-1])
        if start > done and text[start - 1] == "(":
            start -= 1
        done = _FOLLOWS.match(text, likely.end()).end()
        yield start, done
        likely = _LIKELY.search(text, done)


def entities_in(text: str, model: EntityModel) -> list[Span]:
    """Entities of one text by kind, then start.

    Segments that the model picks are added, as ``likely_`` kinds, where they touch no
    entity with a fixed definition.
    """
    if not _LIKELY.search(text):
        return []
    found = defined_entities(text)
    taken = sorted((a, b) for _, a, b in found)
    for start, end in stretches(text):
        for kind, a, b in model.decode(text, start, end):
            if not any(x < b and a < y for x, y in taken):
                found.append((f"likely_{kind}", a, b))
    return sorted(found, key=lambda s: (ALL_KINDS.index(s[0]), s[1]))


def find_entities(text: Column, model: EntityModel) -> Column:
    """Column of the personal data in each text; a null text has none."""
    return find_spans(lambda: lambda t: entities_in(t, model), text)


def personal_data_report(docs: DataFrame) -> DataFrame:
    """Per document: number of entities of each defined kind, their digest, and all spans."""
    model = train_entities()
    spans = docs.select("doc_id", find_entities(F.col("text"), model).alias("found"))
    found = F.col("found")
    return spans.select(
        "doc_id", *[count_kind(found, k).alias(f"n_{k}") for k in KINDS],
        digest(only(found, KINDS)).alias("base_sha256"), written(found).alias("spans"))


def masked(text: str, spans: list[Span]) -> str:
    """The text with each entity replaced by its kind, as in ``[EMAIL]``."""
    out, done = [], 0
    for kind, a, b in sorted(spans, key=lambda s: (s[1], -s[2])):
        if a >= done:
            out += [text[done:a], f"[{kind.removeprefix('likely_').upper()}]"]
        done = max(done, b)
    return "".join([*out, text[done:]])


def mask_personal_data(docs: DataFrame) -> DataFrame:
    """``docs`` with personal data in ``text`` replaced by its kind.

    Of entities that overlap, the first names the replacement.  Null texts stay null.
    """
    model = train_entities()

    @F.pandas_udf("string")
    def run(texts: pd.Series) -> pd.Series:
        return texts.map(lambda t: t if t is None else masked(t, entities_in(t, model)))

    return docs.withColumn("text", run("text"))
