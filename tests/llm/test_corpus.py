"""Deduplication, decontamination, packing, token files, search and licences on small tables."""

from __future__ import annotations

import itertools
import os
import random
import re
import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from barrelwise.llm import (decontamination, huffman, licenses, near_duplicates, packing, token_files,
                            tokens, top_k)
from barrelwise.llm import shingles as hashed
from barrelwise.llm.components import connected_components


def docs(spark, texts, ids=None):
    rows = [(i if ids is None else ids[i], t, i) for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, "doc_id long, text string, value long").repartition(3)


def made_up(rng, n, words=400):
    return " ".join(f"w{w}" for w in rng.integers(0, words, n))


@pytest.fixture(scope="module")
def byte_tokenizer():
    return tokens.default_tokenizer_path("byte_bpe_50k.json")


def test_cached_encoding_equals_whole_encoding(byte_tokenizer):
    texts = ["", "a", "  a b", " x", "a\n", "it's, don't. 'S", "a  b", "ÀB!! c.", "x\t y", "日本 語",
             "a.b,c. d", "x .. y", " ", "12 345, 6.", "a| |b |", "<|endoftext|> x", "x <|endoftext|>y z"] * 2
    for name in ("byte_bpe_50k.json", "word_bpe_49k.json"):
        path = tokens.default_tokenizer_path(name)
        encoder, library = tokens.TextEncoder(tokens.read_tokenizer(path)), Tokenizer.from_file(path)
        plain = [library.encode(t, add_special_tokens=False).ids for t in texts]
        assert [np.frombuffer(ids, "<u4").tolist() for ids in encoder.encode(texts, group=5)] == plain
    assert encoder.encode([None]) == [b""]


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_new_words_are_encoded_together(name, monkeypatch):
    path, pick = tokens.default_tokenizer_path(name), random.Random(4)
    encoder, library = tokens.TextEncoder(tokens.read_tokenizer(path)), Tokenizer.from_file(path)
    texts = ["".join(pick.choices("abstÉß'.,!-7 \n", [9, 9, 9, 9, 1, 1, 1, 2, 2, 1, 1, 1, 7, 2], k=60))
             for _ in range(3000)]  # made up of whatever may end a word
    plain = [library.encode(t, add_special_tokens=False).ids for t in texts]
    assert [np.frombuffer(ids, "<u4").tolist() for ids in encoder.encode(texts)] == plain
    asked, encode = [], encoder._encode
    monkeypatch.setattr(encoder, "_encode", lambda some: asked.extend(some) or encode(some))
    words = ["".join(pick.choices("efgh", k=12)) for _ in range(2000)]
    text = "x " + ", ".join(words) + ".\n" + "! ".join(words)
    assert np.frombuffer(encoder.encode([text])[0], "<u4").tolist() == library.encode(
        text, add_special_tokens=False).ids
    assert len(asked) < 20  # texts handed to the library for 2,000 new words, each with two marks


def test_huffman_round_trip_within_the_limit():
    rng = np.random.default_rng(0)
    ids = np.minimum(rng.geometric(0.3, 20_000), 900).astype("<u4")
    lengths = huffman.code_lengths(np.bincount(ids, minlength=1000) + (np.arange(1000) < 300), 10)
    assert lengths.max() <= 10 and (2.0 ** -lengths[lengths > 0].astype(float)).sum() == 1
    codec = huffman.Codec(lengths)
    payload, marks = codec.encode(ids, np.array([1, 0, 64, 65, 19_870]))
    for data, mark, part in zip(payload, marks, np.split(ids, [1, 1, 65, 130]), strict=True):
        starts = np.frombuffer(mark, "<u4")
        counts = np.full(len(starts), huffman.STRIDE)
        if len(counts):
            counts[-1] = len(part) - huffman.STRIDE * (len(counts) - 1)
        assert (codec.decode(data, starts, counts) == part).all()


def test_token_files_hold_ids_above_two_bytes(spark, byte_tokenizer, tmp_path):
    docs = spark.createDataFrame([(2, "some words"), (1, None)], "doc_id long, text string")
    ids = {}
    for end in (0, 70_000):
        token_files.write_token_files(docs, str(tmp_path / str(end)), byte_tokenizer, end)
        rows = token_files.read_token_files(spark, str(tmp_path / str(end))).collect()
        ids[end] = {r.doc_id: np.frombuffer(r.ids, "<u4").tolist() for r in rows}
    assert ids[70_000] == {doc: [*found[:-1], 70_000] for doc, found in ids[0].items()}
    assert ids[0][1] == [0] and len(ids[0][2]) > 2


def test_token_files_hold_all_ids_in_order(spark, byte_tokenizer, tmp_path):
    texts = ["b a", None, "", "long text " * 3000, "twice", "twice"]
    table = docs(spark, texts, [2**60 + 1, 5, 7, 1, 9, 9]).unionByName(docs(spark, ["no id"], [None]))
    got = token_files.token_index(table, byte_tokenizer, str(tmp_path / "files")).collect()
    encoder = tokens.TextEncoder(tokens.read_tokenizer(byte_tokenizer))
    order = [(None, "no id"), (1, texts[3]), (5, ""), (7, ""), (9, "twice"), (9, "twice"), (2**60 + 1, "b a")]
    expected, start = [], 0
    for doc_id, text in order:
        ids = encoder._encode([text])[0] + bytes(4)
        expected.append((doc_id, start, len(ids) // 4, zlib.crc32(ids)))
        start += len(ids) // 4
    assert sorted(map(tuple, got), key=lambda r: r[1]) == expected


def shingles(text, width):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]+", lambda m: m[0].lower(), text or ""))
    return {tuple(words[i:i + width]) for i in range(max(1, len(words) - width + 1))} if words else set()


def edited(rng, text, share):
    words = text.split()
    for i in rng.choice(len(words), int(share * len(words)), replace=False):
        words[i] = f"new{rng.integers(1 << 40)}"
    return " ".join(words)


def groups_by_all_pairs(sets):
    group = list(range(len(sets)))
    for _ in sets:
        for i, a in enumerate(sets):
            for j in range(i):
                if a and 100 * len(a & sets[j]) >= 80 * len(a | sets[j]):
                    group[i] = group[j] = min(group[i], group[j])
    return group


def test_near_duplicates_made_of_common_passages_are_found(spark):
    rng = np.random.default_rng(8)
    passages = [made_up(rng, 60, 5000) for _ in range(12)]
    texts = []
    for _ in range(40):  # every passage is common, and so is nearly every sketch value
        text = " ".join(passages[i] for i in rng.permutation(12)[:5])
        texts += [text + " " + made_up(rng, 4, 9000) for _ in range(2)]
    texts += [" ".join(passages[0].split()[:n]) for n in range(12, 60, 3)]  # cut at many lengths
    group = groups_by_all_pairs([shingles(t, 4) for t in texts])
    assert len(set(group)) > 30
    got = near_duplicates.near_duplicate_groups(docs(spark, texts), 80, 4).collect()
    assert {r["doc_id"]: r["component_id"] for r in got} == dict(enumerate(group))


def test_near_duplicate_groups_equal_all_pairs(spark):
    rng = np.random.default_rng(3)
    base, quote = made_up(rng, 200), made_up(rng, 60)
    texts = [base, *(edited(rng, base, s) for s in rng.uniform(0, 0.05, 60)), base.upper(), base,
             *(f"{made_up(rng, 100)} {quote}" for _ in range(40)), "a b", "A  b", "a b c", None, "", " \n",
             *(edited(rng, t, 0.02) for t in [made_up(rng, 150)] * 3)]
    sets = [shingles(t, 4) for t in texts]
    group = groups_by_all_pairs(sets)
    got = {r["doc_id"]: r for r in near_duplicates.near_duplicate_groups(docs(spark, texts), 80, 4).collect()}
    assert [got[i]["component_id"] for i in range(len(texts))] == group
    assert [got[i]["n_shingles"] for i in range(len(texts))] == [len(s) for s in sets]
    assert all(r["kept"] == (r["component_id"] == i) for i, r in got.items())


def near_the_limit(count):
    """Made-up copies of one text; each differs in two words of its own, so two copies are about 80 % alike."""
    pick, out = random.Random(7), []
    for i in range(count):
        words = [f"w{k}" for k in range(75)]
        for place in pick.sample(range(3, 70, 4), 2):
            words[place] = f"x{i}-{place}" if pick.random() < 0.8 else f"y{place}"
        out.append(" ".join(words))
    return out


def all_pairs_groups(texts, width):
    sets = [{tuple(t.split()[i:i + width]) for i in range(len(t.split()) - width + 1)} for t in texts]
    group = list(range(len(texts)))
    for a, b in itertools.combinations(range(len(texts)), 2):
        both = len(sets[a] & sets[b])
        if group[a] != group[b] and 100 * both >= 80 * (len(sets[a]) + len(sets[b]) - both):
            old, new = max(group[a], group[b]), min(group[a], group[b])
            group = [new if g == old else g for g in group]
    return group


def test_pairs_of_a_large_group_grow_in_proportion(spark, monkeypatch):
    found, real = {}, near_duplicates.stage

    def counted(df, name, *rest):
        out = real(df, name, *rest)
        if name in ("pairs", "unmet"):
            found[name] = found.get(name, 0) + out.count()
        return out

    monkeypatch.setattr(near_duplicates, "stage", counted)
    totals = []
    for count in (200, 400):
        found.clear()
        texts = near_the_limit(count)
        got = near_duplicates.near_duplicate_groups(docs(spark, texts), 80, 4).orderBy("doc_id").collect()
        assert [r["component_id"] - got[0]["doc_id"] for r in got] == all_pairs_groups(texts, 4)
        totals.append(sum(found.values()))
    assert totals[1] < 3 * totals[0]


def test_texts_that_extend_a_short_one_are_linked(spark):
    rng = np.random.default_rng(9)
    texts = []
    for size in rng.choice([40, 44, 48, 52, 56, 60], 1500):  # of 50 to 75 shingles
        words = [f"w{w}" for w in rng.integers(0, 1 << 40, size * 5 // 4 + 3)]
        texts += [" ".join(words), " ".join(words[:size + 3])]
    got = near_duplicates.near_duplicate_groups(docs(spark, texts), 80, 4).collect()
    assert [r["doc_id"] for r in got if r["component_id"] != r["doc_id"] // 2 * 2] == []


def test_one_row_of_each_group_stays(spark):
    rng = np.random.default_rng(10)
    one, two, three = (made_up(rng, 60, 5000) for _ in range(3))
    rows = [(1, one), (2, one), (2, two), (2, two), (None, three), (None, three), (None, three + " end"),
            (4, ""), (4, ""), (None, None), (None, None)]
    table = docs(spark, [t for _, t in rows], [i for i, _ in rows])
    kept = near_duplicates.without_near_duplicates(table)
    got = [(r["doc_id"], r["text"]) for r in kept.collect()]
    assert kept.columns == table.columns and len(got) == 6
    assert {(1, one), (2, two), (4, "")} < set(got) and got.count((None, None)) == 2
    assert sum(i is None and bool(t) for i, t in got) == 1


def test_components_of_chains_and_stars(spark):
    links = [(i, i + 1) for i in range(40)] + [(100, i) for i in range(101, 160)] + [(7, 7), (1, 0)]
    found = connected_components(spark.createDataFrame(links, "a long, b long")).collect()
    names = {r["node"]: r["component"] for r in found}
    assert len({names[i] for i in range(41)}) == 1 and len({names[i] for i in range(100, 160)}) == 1
    assert names[0] != names[100]
    assert connected_components(spark.createDataFrame([], "a long, b long")).count() == 0


def test_contamination_and_removal(spark):
    rng = np.random.default_rng(4)
    item, short = made_up(rng, 20), "only three words"
    texts = [f"{made_up(rng, 30)}. {item.upper()}, end", f"x {made_up(rng, 300)} Only-three  words",
             made_up(rng, 50), None, "", " ".join(item.split()[:12])]
    benchmark = spark.createDataFrame([(10, item), (9, item), (2, short), (3, ""), (4, None)],
                                      "item_id long, text string")
    table = docs(spark, texts)
    got = {r["doc_id"]: r for r in decontamination.contamination_report(table, benchmark).collect()}
    assert [(got[i]["n_words"], got[i]["n_hit"], got[i]["n_items"], got[i]["contaminated"])
            for i in range(6)] == [(51, 20, 2, True), (304, 3, 1, False), (50, 0, 0, False),
                                   (0, 0, 0, False), (0, 0, 0, False), (12, 0, 0, False)]
    kept = decontamination.remove_contaminated(table, benchmark)
    assert kept.columns == table.columns
    assert sorted(r["doc_id"] for r in kept.collect()) == [1, 2, 3, 4, 5]
    cut = {r["doc_id"]: r["text"] for r in decontamination.remove_spans(table, benchmark).collect()}
    assert cut[0].endswith(" end") and "W" not in cut[0] and cut[2] == texts[2]
    nothing = decontamination.contamination_report(table, benchmark.limit(0))
    assert nothing.filter("n_hit > 0").count() == 0 and nothing.count() == 6


@pytest.mark.parametrize("job", [decontamination.remove_contaminated, decontamination.contamination_report])
def test_hits_move_without_the_texts_around_them(spark, capsys, job):
    item = " ".join(f"w{i}" for i in range(20))
    benchmark = spark.createDataFrame([(1, item)], "item_id long, text string")
    job(docs(spark, [item, "a b"]), benchmark).explain("formatted")
    inputs = re.findall(r"\) ObjectHashAggregate\s*\nInput \[\d+\]: (.*)", capsys.readouterr().out)
    assert inputs and not [i for i in inputs if re.search(r"\b(words|text)#", i)]


def test_a_large_benchmark_moves_no_word_lists(spark, capsys, monkeypatch):
    monkeypatch.setattr(decontamination, "BROADCAST_WINDOWS", 0)
    benchmark = spark.createDataFrame([(1, " ".join(f"w{i}" for i in range(20)))], "item_id long, text string")
    decontamination.contamination_report(docs(spark, ["a b"]), benchmark).explain("formatted")
    moved = re.findall(r"\) (?:Broadcast)?Exchange\s*\nInput \[\d+\]: (.*)", capsys.readouterr().out)
    assert moved and not [m for m in moved if re.search(r"\bwords#", m)]


def test_full_sets_are_compared_pair_by_pair(spark, capsys):
    pairs = spark.createDataFrame([(1, 2), (1, 3)], "a long, b long")
    sets = spark.createDataFrame([(1, list(range(9))), (2, list(range(1, 10))), (3, list(range(2, 11)))],
                                 "set_id long, values array<long>")
    found = near_duplicates._verified(pairs, sets, 80)
    found.explain()
    assert "ArrowEvalPython" not in capsys.readouterr().out
    assert found.collect() == [(1, 2)]


def test_shingle_sets_do_not_depend_on_what_is_hashed_at_once(monkeypatch):
    rng = np.random.default_rng(6)
    texts = [made_up(rng, 30), None, "", "one two", made_up(rng, 60), "x"]
    monkeypatch.setattr(hashed, "AT_ONCE", 100)
    found = list(hashed.each_shingle_set(texts, 4))
    assert [f.tolist() for f in found] == [s.tolist() for s in hashed.shingle_sets(texts, 4)]
    assert not list(hashed.each_shingle_set([], 4))


def check_packing(rows, capacity):
    by_sequence = {}
    for r in rows:
        by_sequence.setdefault(r["sequence_id"], []).append((r["offset"], r["length"]))
    for places in by_sequence.values():
        at = 0
        for offset, length in sorted(places):
            assert offset == at
            at += length
        assert at <= capacity
    return len(by_sequence)


def test_packing_keeps_all_pieces_near_the_bound(spark, monkeypatch):
    monkeypatch.setattr(packing, "GROUP_PIECES", 300)
    rng = np.random.default_rng(5)
    lengths = np.minimum(1000, rng.lognormal(5.5, 1, 3000).astype(int) + 1)
    pieces = spark.createDataFrame([(str(i), 0, 0, int(n), i) for i, n in enumerate(lengths)], packing.PIECES)
    rows = packing.pack_pieces(pieces, 1000).collect()
    assert sorted(r["ids_crc32"] for r in rows) == list(range(3000))
    bound = packing.bins_needed(np.bincount(lengths, minlength=1001), 1000)
    assert bound <= check_packing(rows, 1000) <= 1.01 * bound + 1


def test_bound_never_exceeds_a_packing():
    rng = np.random.default_rng(6)
    for _ in range(200):
        lengths = rng.integers(1, 51, rng.integers(1, 40))
        _, _, fills = packing.best_fit_decreasing(lengths, 50)
        assert packing.bins_needed(np.bincount(lengths, minlength=51), 50) <= len(fills)
        assert fills.sum() == lengths.sum() and fills.max() <= 50
    assert packing.bins_needed(np.bincount([26] * 7, minlength=51), 50) == 7


def fewest_bins(lengths, capacity, spaces=()):
    """The best of all packings, by trying every place for every item."""
    if not lengths:
        return len(spaces)
    item, rest = lengths[0], lengths[1:]
    found = [fewest_bins(rest, capacity, (*spaces, capacity - item))]
    for i, space in enumerate(spaces):
        if space >= item and space not in spaces[:i]:
            found.append(fewest_bins(rest, capacity, (*spaces[:i], space - item, *spaces[i + 1:])))
    return min(found)


def test_certified_packings_are_the_best():
    rng, certified = np.random.default_rng(8), 0
    for _ in range(150):
        lengths = rng.integers(3, 21, rng.integers(1, 8))
        best = fewest_bins(lengths.tolist(), 20)
        used = len(packing.best_fit_decreasing(lengths, 20)[2])
        bound = packing.bins_needed(np.bincount(lengths, minlength=21), 20)
        assert bound <= best <= used
        certified += bound == used
    assert certified > 130


@pytest.mark.parametrize("length,rounds", [(1000, 1), (1366, 1)])
def test_equal_pieces_are_certified_at_once(spark, monkeypatch, length, rounds):
    monkeypatch.setattr(packing, "GROUP_PIECES", 300)
    staged, real = [], packing.stage
    monkeypatch.setattr(packing, "stage", lambda df, name: staged.append(name) or real(df, name))
    pieces = spark.createDataFrame([(str(i), 0, 0, length, i) for i in range(3000)], packing.PIECES)
    rows = packing.pack_pieces(pieces, 4096).collect()
    assert len(rows) == 3000 and len(staged) == rounds
    fits = 4096 // length
    assert 3000 / fits <= check_packing(rows, 4096) <= 3000 / fits + 10


def test_documents_are_cut_only_when_too_long(spark):
    table = docs(spark, [None, "", "one two", "word " * 100], [3, None, 2**60 + 1, 4])
    rows = packing.pack_documents(table, tokens.default_tokenizer_path("word_bpe_49k.json"), 40).collect()
    got = sorted((str(r["doc_id"]), r["piece"], r["start"], r["length"]) for r in rows)
    assert got == [(str(2**60 + 1), 0, 0, 3), ("3", 0, 0, 1), ("4", 0, 0, 40), ("4", 1, 40, 40),
                   ("4", 2, 80, 21), ("None", 0, 0, 1)]
    check_packing(rows, 40)


def test_nearest_vectors_equal_a_full_search(spark):
    rng = np.random.default_rng(7)
    vectors = [[float(x) for x in rng.normal(0, 0.2, 16)] for _ in range(300)]
    vectors[10:14] = [vectors[10]] * 4
    rows = [*enumerate(vectors), (400, None), (450, [float("nan")] * 16), (401, [None, 1.0])]
    got = top_k.nearest_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<float>")).collect()
    x = np.floor(256 * np.array(vectors, np.float32).astype(float))
    expected = []
    for q in range(0, 300, 50):
        scores = x @ x[q]
        best = [i for i in np.lexsort((np.arange(300), -scores)) if i != q][:5]
        expected += [(q, k + 1, i, int(scores[i])) for k, i in enumerate(best)]
    assert sorted(map(tuple, got)) == expected


def test_scores_too_large_for_doubles_are_exact():
    pick = random.Random(3)
    shard = np.array([[float(pick.randrange(-10 ** 8, 10 ** 8)) for _ in range(5)] for _ in range(40)])
    shard[7] = 256e30
    ids = np.arange(40)
    found = top_k.best_in_shard(shard[:8], ids[:8], shard, ids, 3)
    for q in range(8):
        scores = [max(-top_k.LARGEST, min(top_k.LARGEST, sum(int(a) * int(b) for a, b in zip(shard[q], v)))) for v in shard]
        best = sorted((i for i in range(40) if i != q), key=lambda i: (-scores[i], i))[:3]
        assert [(v, s) for n, v, s in found if n == q] == [(i, scores[i]) for i in best]


def plain_contamination(text, items):
    """Words inside any window of an item, and the items found, by comparing all positions."""
    def words(t):
        return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), t or ""))

    own, hit, found = words(text), set(), set()
    for item, passage in items:
        other = words(passage)
        width = min(13, len(other))
        windows = {tuple(other[i:i + width]) for i in range(len(other) - width + 1)} if other else set()
        for i in range(len(own) - width + 1):
            if tuple(own[i:i + width]) in windows:
                hit |= set(range(i, i + width))
                found.add(item)
    return len(own), len(hit), sorted(found)


@pytest.mark.parametrize("broadcast", [1_000_000, 0])
def test_contamination_equals_comparing_all_positions(spark, monkeypatch, broadcast):
    monkeypatch.setattr(decontamination, "BROADCAST_WINDOWS", broadcast)
    pick = random.Random(9)
    items = [(f"i{i}", " ".join(pick.choices(["a", "B", "c"], k=pick.choice([0, 2, 12, 13, 20])))) for i in range(12)]
    texts = [" ".join(pick.choices(["a", "b", "C", "d"], k=pick.randrange(80))) for _ in range(30)]
    texts += [None, "", texts[0], items[-1][1] + " d " + items[-2][1]]
    got = decontamination.benchmark_hits(docs(spark, texts), spark.createDataFrame(items, "item_id string, text string"))
    assert {r["doc_id"]: (r["n_words"], r["n_hit"], r["items"]) for r in got.collect()} == {
        i: plain_contamination(t, items) for i, t in enumerate(texts)}


def test_columns_of_any_name_stay_as_they_are(spark):
    passage = " ".join(f"w{i}" for i in range(20))
    table = spark.createDataFrame([(1, f"start {passage} end", 5, 6, 7), (2, "other words", 5, 6, 7)],
                                  "doc_id long, text string, spans int, row_id int, bad_id int")
    items = spark.createDataFrame([("i", passage)], "item_id string, text string")
    assert sorted(decontamination.remove_spans(table, items).collect()) == [
        (1, "start end", 5, 6, 7), (2, "other words", 5, 6, 7)]
    assert decontamination.remove_contaminated(table, items).collect() == [(2, "other words", 5, 6, 7)]
    assert sorted(near_duplicates.without_near_duplicates(table).collect()) == sorted(table.collect())


def test_licences_are_recognised_and_inherited(spark):
    files = [("a/LICENSE", "Released under the MIT License."), ("a/b/x.py", "code"),
             ("a/b/LICENSE", "Licensed under the Apache License, Version 2.0.\nmore"), ("a/c/y.py", None),
             ("a/c/z.py", "code\nLicensed under CC BY-NC 4.0."), ("y.py", "a licence of some other kind"),
             ("a/c/z.py", "code"), (None, "x")]
    got = {r["path"]: (r["license"], r["found_in"]) for r in licenses.license_report(
        spark.createDataFrame(files, "path string, text string")).collect()}
    assert got == {"a/LICENSE": ("MIT", "a/LICENSE"), "a/b/x.py": ("Apache-2.0", "a/b"),
                   "a/b/LICENSE": ("Apache-2.0", "a/b/LICENSE"), "a/c/y.py": ("MIT", "a"),
                   "a/c/z.py": ("CC-BY-NC-4.0", "a/c/z.py"), "y.py": (None, None)}


def test_wrapped_headers_and_whole_licence_files_are_recognised(spark):
    gnu = """#!/usr/bin/env python
# Copyright (C) 2020  Somebody
#
# This program is free software: you can redistribute it and/or modify
# it under the terms of the GNU General Public License as published by
# the Free Software Foundation, either version 3 of the License, or
# (at your option) any later version.
#
# This program is distributed in the hope that it will be useful,
# but WITHOUT ANY WARRANTY; without even the implied warranty of
# MERCHANTABILITY or FITNESS FOR A PARTICULAR PURPOSE.  See the
# GNU General Public License for more details.

import os
"""
    mozilla = """/* This Source Code Form is subject to the terms of the Mozilla Public
 * License, v. 2.0. If a copy of the MPL was not distributed with this
 * file, You can obtain one at https://mozilla.org/MPL/2.0/. */
int x;
"""
    texts = os.path.join(os.path.dirname(licenses.__file__), "license_texts")
    files = [("gnu.py", gnu), ("old.py", gnu.replace("version 3", "version 2")), ("mozilla.c", mozilla)]
    for name in os.listdir(texts):
        with open(os.path.join(texts, name), encoding="utf-8") as file:
            files += [(f"{name[:-4]}/COPYING", "Copyright 2020 Somebody\n\n" + file.read()), (f"{name[:-4]}/x", "x")]
    got = {r["path"]: r["license"] for r in licenses.license_report(
        spark.createDataFrame(files, "path string, text string")).collect()}
    assert (got.pop("gnu.py"), got.pop("old.py"), got.pop("mozilla.c")) == ("GPL-3.0", "GPL-2.0", "MPL-2.0")
    assert got == {path: path.split("/")[0] for path in got} and len(got) == len(files) - 3


def test_words_of_many_files_weigh_less_in_notices(spark):
    files = [("a.py", "Released under the MIT License zebra")]
    others = [(f"{i}.py", "released under the sea") for i in range(20)]
    alone, among = (licenses.recognised_notices(spark.createDataFrame(rows, "path string, text string"))
                    .collect() for rows in (files, files + others))
    assert [r["license"] for r in alone + among] == ["MIT", "MIT"]
    assert alone[0]["similarity"] != among[0]["similarity"]


def test_pipeline_stages_keep_the_columns(spark, data_root):
    import corpus_pipeline

    folder = os.path.join(data_root, "odd")
    table = spark.read.parquet(f"{folder}/documents.parquet")
    for _, function in corpus_pipeline.STAGES[:-1]:
        result = function(spark, table, folder)
        assert result.columns == table.columns
        assert 0 < result.count() <= table.count()
    assert table.filter(F.lit(False)).count() == 0


def test_empty_tables(spark, byte_tokenizer, tmp_path):
    none = docs(spark, ["x"]).filter(F.lit(False))
    assert near_duplicates.near_duplicate_groups(none).count() == 0
    assert token_files.token_index(none, byte_tokenizer, str(tmp_path / "none")).count() == 0
    assert packing.pack_documents(none, byte_tokenizer).count() == 0
    vectors = spark.createDataFrame([], "vec_id long, embedding array<float>")
    assert top_k.nearest_vectors(vectors).count() == 0
