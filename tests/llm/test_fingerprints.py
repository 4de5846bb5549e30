"""Fingerprints and their groups against plain versions that compare everything."""

from __future__ import annotations

import random
import re

import numpy as np
import pytest
import xxhash

from barrelwise.llm import fingerprints as fp


def plain_fingerprint(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    shingles = [" ".join(words[i:i + 3]) for i in range(max(1, len(words) - 2))] if words else []
    hashes = [xxhash.xxh64(s.encode("utf-8"), seed=42).intdigest() for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def plain_groups(values):
    """Lowest value of each group of values that differ in at most three bits, in steps."""
    group = {v: v for v in values}
    changed = True
    while changed:
        changed = False
        for a in values:
            for b in values:
                if (a ^ b).bit_count() <= 3 and group[a] != group[b]:
                    group[a] = group[b] = min(group[a], group[b])
                    changed = True
    return group


@pytest.mark.parametrize("text", [None, "", " \n", "One", "One two", "A b C d  e\x1cf\tG É é", "a b c " * 700])
def test_fingerprint_by_its_definition(text):
    assert fp.text_fingerprint(text) == plain_fingerprint(text)


def test_spark_hashes_shingles_alike(spark):
    text = "Größe one two three four five six seven eight nine"
    df = spark.createDataFrame([(text.split(" ", 3)[0] + " one two",)], "s string")
    assert df.selectExpr("xxhash64(s)").first()[0] % 2 ** 64 == xxhash.xxh64_intdigest("Größe one two", 42)


@pytest.mark.parametrize("share", [4096, 16, 3])
def test_groups_equal_comparing_all(spark, share):
    # Made-up fingerprints: clusters around a few centres, some of them close to each other.
    pick = random.Random(share)
    centres = [pick.getrandbits(64) for _ in range(4)]
    centres.append(centres[0] ^ 0b1111110000)
    values = {0, 7, 2 ** 64 - 1, *centres}
    for _ in range(150):
        value = pick.choice(centres)
        for _ in range(pick.randrange(1, 7)):
            value ^= 1 << pick.choice([2, 5, 11, 30, 31, 45, 60, 63])
        values.add(value)
    rows = [(v - (v >> 63 << 64),) for v in values]
    found = dict(fp.near_fingerprints(spark.createDataFrame(rows, "value long"), share).collect())
    expected = plain_groups(sorted(values))
    groups = {}
    for v in values:
        signed = v - (v >> 63 << 64)
        groups.setdefault(found.get(signed, signed), set()).add(v)
    wanted = {}
    for v, g in expected.items():
        wanted.setdefault(g, set()).add(v)
    assert sorted(map(sorted, groups.values())) == sorted(map(sorted, wanted.values()))


def test_a_tight_group_gives_few_links():
    values = np.array([a << 40 | b for a in range(40) for b in range(40)], np.uint64)
    assert len(fp.spanning_links(values)) == len(values) - 1


def test_documents(spark):
    text = " ".join(f"word{i}" for i in range(400))
    rows = [(5, text, 1), (2, text.upper(), 1), (9, text + " more", 1), (4, None, 1), (3, " ", 1), (3, "", 1),
            (None, text, 1), (8, "something else altogether", 1)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, value int")
    found = fp.fingerprint_groups(docs).collect()
    assert len(found) == len(rows)
    assert {(r["doc_id"], r["component_id"]) for r in found} == {
        (5, 2), (2, 2), (9, 2), (None, 2), (4, 3), (3, 3), (8, 8)}
    assert {r["fingerprint"] for r in found if r["doc_id"] == 8} == {
        f"{plain_fingerprint('something else altogether'):016x}"}


def test_no_documents(spark):
    assert fp.fingerprint_groups(spark.createDataFrame([], "doc_id long, text string")).collect() == []
