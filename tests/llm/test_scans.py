"""Secrets, personal data, main text and quality.  All texts and credentials are made up."""

from __future__ import annotations

import hashlib
import re
import time
import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F

from barrelwise.llm import main_text, personal_data, quality, secret_scan

ODD = [None, "", " ", "word", "É " * 4000]


def docs(spark, texts):
    """Documents with a column whose name the jobs use themselves."""
    rows = [(i, t, "x") for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, "doc_id long, text string, found string").repartition(2)


def collected(df, key="doc_id"):
    return {r[key]: r for r in df.collect()}


def plain_secrets(text):
    found = [("assign", *m.span()) for m in re.finditer(
        r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        text, re.ASCII | re.IGNORECASE) if len(m[2]) >= 6]
    found += [("access", *m.span()) for m in re.finditer("AKIA[A-Z0-9]+", text) if len(m[0]) >= 20]
    found += [("hex", *m.span()) for m in re.finditer("[0-9a-f]+", text) if len(m[0]) >= 24]
    return sorted(found, key=lambda s: (s[1], secret_scan.KINDS.index(s[0])))


def test_secrets_equal_a_plain_search():
    rng = np.random.default_rng(1)
    parts = ["password", "TOKEN", "api_key", "secret", "=", ": ", " ", '"', "AKIA", "ABCDEFGH12345678",
             "0123456789abcdef", "deadbeef", "é", "x", "passwd"]
    for _ in range(3000):
        text = "".join(rng.choice(parts, 9))
        found = [s for s in secret_scan.secrets_in(text) if s[0] in secret_scan.BASE_KINDS]
        assert found == plain_secrets(text), text


def test_tokens_with_a_checksum_count_only_if_it_fits():
    body, digits = "Ab3" * 10, secret_scan._DIGITS
    number, last = zlib.crc32(body.encode()), ""
    for _ in range(6):
        number, d = divmod(number, 62)
        last = digits[d] + last
    right = f"see ghp_{body}{last}."
    assert secret_scan.secrets_in(right) == [("github", 4, 44)]
    assert secret_scan.secrets_in(right.replace("ghp_A", "ghp_B")) == []


def test_secret_report(spark):
    got = collected(secret_scan.secret_report(docs(spark, [*ODD, "é token=abcdef1 end"])))
    empty = hashlib.sha256(b"").hexdigest()
    assert all(got[i]["base_sha256"] == empty and got[i]["spans"] == "" for i in range(len(ODD)))
    row = got[len(ODD)]
    assert (row["n_assign"], row["n_hex"], row["spans"]) == (1, 0, "assign:2:15")
    assert row["base_sha256"] == hashlib.sha256(b"assign:2:15").hexdigest()


def plain_entities(text):
    found = [("email", *m.span()) for m in re.finditer(
        r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", text)]
    found += [("ip", *m.span()) for m in re.finditer(r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", text)
              if all(int(p) <= 255 for p in m[0].split("."))]
    for kind, pattern, low, high in (("card", r"[0-9]([\x20-]?[0-9])+", 16, 19),
                                     ("phone", r"\+[0-9][\x20().0-9-]+[0-9]", 8, 15)):
        for m in re.finditer(pattern, text):
            digits = re.sub("[^0-9]", "", m[0])
            if low <= len(digits) <= high and (kind == "phone" or personal_data.luhn(digits)):
                found.append((kind, *m.span()))
    return found


def test_defined_entities_equal_a_plain_search():
    rng = np.random.default_rng(2)
    parts = ["@", "a.b", ".", "+", "1", "12", "255.", "1.2.3.4", "(", "-", " ", "+1 (555) ", "4000",
             "0000 ", "5-", "@x.com", "é", "%"]
    for _ in range(3000):
        text = "".join(rng.choice(parts, 12))
        assert personal_data.defined_entities(text) == plain_entities(text), text


def test_model_adds_entities_in_other_forms_and_leaves_numbers_alone():
    model = personal_data.train_entities()
    text = "call (555) 123-4567 now"
    assert personal_data.entities_in(text, model) == [("likely_phone", 5, 19)]
    for text in ("order 2024-01-02", "page 12 of 20", "total 1,234.56", "password=0a1b2c3d4e5f6a7b8c"):
        assert personal_data.entities_in(text, model) == []


def test_personal_data_report_and_mask(spark):
    table = docs(spark, [*ODD, "to a.b@mail.example, 10.0.0.1 end"])
    got = collected(personal_data.personal_data_report(table))
    assert all(got[i]["spans"] == "" for i in range(len(ODD)))
    assert got[5]["spans"] == "email:3:19,ip:21:29" and got[5]["n_email"] == 1
    hidden = collected(personal_data.mask_personal_data(table))
    assert hidden[5]["text"] == "to [EMAIL], [IP] end"
    assert [hidden[i]["text"] for i in range(len(ODD))] == ODD


PAGE = """<html><head><title>T</title><style>p{}</style></head><body>
<nav><ul><li><a href="#">Home</a></li><li><a href="#">News</a></li></ul></nav>
<div class="ad">Buy this now</div><article><h1>A &amp; B</h1><p><b>First
  line</b> goes on.<p>Second<br>part<script>var t="</p>";</script></p></article>
<section class="comments"><div class="comment"><p>I disagree</p></div></section>
<footer>&copy; someone</footer></body></html>"""


def test_main_text(spark):
    rows = [(1, "u", PAGE, "x"), (2, None, None, "x"), (3, "u", "", "x"), (4, "u", "<p", "x"), (1, "u", PAGE, "x")]
    got = main_text.page_texts(spark.createDataFrame(
        rows, "page_id long, url string, html string, text string")).collect()
    texts = sorted((r["page_id"], r["text"], r["n_chars"]) for r in got)
    text = "A & B First line goes on. Second part"
    assert texts[:2] == [(1, text, len(text))] * 2
    assert texts[2:4] == [(2, "", 0), (3, "", 0)] and len(texts) == 5


def test_subheadings_and_references_of_an_article_are_kept():
    page = """<html><body><nav class="menu"><ul><li><a href="#">Home</a></li><li><a href="#">News</a></li></ul></nav>
<article><h1>Oil prices</h1><p>Prices rose on Monday as stocks fell.</p><h3>Why</h3><p>Refineries bought more.</p>
<h4>What comes next week</h4><p><a href="#">The full report of the agency</a> (pdf)</p><h2>References</h2>
<ol><li><a href="#">Weekly report</a></li><li><a href="#">Stocks of crude oil and products</a></li></ol></article>
<aside><h3>Popular</h3><p>Some other story</p></aside><footer>someone</footer></body></html>"""
    model = main_text.ContentModel().fit(main_text.labelled_pages())
    assert main_text.extract_main_text(page, model) == (
        "Oil prices Prices rose on Monday as stocks fell. Why Refineries bought more. What comes next week "
        "The full report of the agency (pdf) References Weekly report Stocks of crude oil and products")


LONG = "This made-up paragraph of an article goes on for as long as those of ordinary news pages do. " * 4


@pytest.mark.parametrize("page,kept", [
    (f"<div class=wrap><p>{LONG}</p><p>{LONG}</p></div>", [LONG, LONG]),
    ("<main><section><h2>Part</h2><p>The first part has little text.</p></section>"
     "<div><p>The second is in a plain box.</p></div></main>",
     ["Part", "The first part has little text.", "The second is in a plain box."]),
    (f"<body><div id=col7><h1>On oil</h1><div class=x><p>{LONG}</p><section><h3>Next</h3><p>{LONG}</p></section></div>"
     "</div><div class=menu><ul><li><a href=#>Home</a></li></ul></div><footer>someone</footer></body>",
     ["On oil", LONG, "Next", LONG])])
def test_articles_in_layouts_of_other_sites_are_whole(page, kept):
    model = main_text.ContentModel().fit(main_text.labelled_pages())
    assert main_text.extract_main_text(page, model) == " ".join(" ".join(kept).split())


def test_long_texts_take_time_in_proportion():
    model = personal_data.train_entities(50, 1)
    started = time.perf_counter()
    assert personal_data.defined_entities("a" * 1_000_000 + "1") == []
    assert list(personal_data.stretches("a" * 1_000_000 + "1 +4 b")) == [(0, 1_000_004)]
    personal_data.entities_in("a" * 1_000_000 + "1", model)
    main_text.PageTree("<div>" * 20_000 + "</b></i></x>" * 20_000)
    assert time.perf_counter() - started < 20  # hours, if each start were tried anew


def test_stretches_begin_after_breaks_and_join_over_spaces():
    assert [("(a b@c (+1 2) x y"[a:b]) for a, b in personal_data.stretches("(a b@c (+1 2) x y")] == ["b@c (+1 2)"]
    assert list(personal_data.stretches("ab(c1 d")) == [(2, 5)]


def test_marginals_equal_enumeration():
    model = main_text.ContentModel().fit(main_text.labelled_pages(60))
    tree = main_text.PageTree("<div><p>one two</p><ul><li>a</li></ul></div><footer>x</footer>")
    n, total, on = len(tree.tags), 0.0, np.zeros(len(tree.tags))
    for labels in np.ndindex(*([1] + [2] * (n - 1))):
        weight = sum(model.edges[labels[tree.parents[i]]][labels[i]] + sum(
            model.clues[c][labels[i]] for c in tree.looks(i) if c in model.clues) for i in range(1, n))
        total += np.exp(weight)
        on += np.exp(weight) * np.array(labels)
    assert model.marginals(tree) == pytest.approx(list(on / total), abs=1e-9)


def test_quality_is_learned_and_covers_the_whole_text(spark):
    rng = np.random.default_rng(0)
    good = [" ".join(rng.choice(["the", "oil", "price", "rose"], 60)) for _ in range(150)]
    bad = [" ".join(w + "###" for w in t.split()) for t in good]
    table = docs(spark, [*good, *bad, None, "", good[0] * 30 + bad[0] * 30])
    labels = spark.createDataFrame([(i, int(i < 150), 0) for i in range(300)] + [(None, 1, 0), (3, None, 0)],
                                   "doc_id long, quality int, toxic int")
    got = collected(quality.score_documents(table, labels))
    unseen = [i for i in range(300) if got[i]["held_out"]]
    assert {i for i in range(300) if zlib.crc32(str(i).encode()) % 4 == 2} == set(unseen)
    right = [got[i]["predicted"] == (i < 150) for i in unseen]
    assert np.mean(right) >= 0.95
    assert all(0 <= got[i]["score"] <= 1 for i in (300, 301))
    assert got[302]["score"] < got[0]["score"]


def test_network_equals_a_plain_sliding_filter():
    network = quality.QualityNetwork(4)
    tables, out = network.weights["tables"].astype(float), network.weights["out"]

    def plain(text):
        chunks = max(1, -(-len(text) // quality.CHUNK))
        data = text.ljust(chunks * quality.CHUNK + quality.WIDTH, b"\0")
        best = [[max(0.0, max(sum(tables[j][data[i + j]][f] for j in range(quality.WIDTH))
                              for i in range(k * quality.CHUNK, (k + 1) * quality.CHUNK)))
                 for f in range(quality.FILTERS)] for k in range(chunks)]
        pooled = np.concatenate([np.max(best, axis=0), np.mean(best, axis=0)])
        return 1 / (1 + np.exp(-pooled @ out))

    texts = [b"", b"short", bytes(range(256)) + b"a", b"some words " * 60]
    assert network.probabilities(texts) == pytest.approx([plain(t) for t in texts], abs=1e-5)


def test_gradients_match_differences():
    network = quality.QualityNetwork()
    texts, labels = [b"abc def" * 60, b"xyz"], np.array([1.0, 0.0], np.float32)
    slope = network._gradients(texts, labels)

    def loss():
        p = network.probabilities(texts)
        return -np.mean(labels * np.log(p) + (1 - labels) * np.log(1 - p))

    for name, at in (("out", 3), ("out", 20), ("bias", 2), ("level", 0)):
        kept = network.weights[name][at]
        network.weights[name][at] = kept + 1e-2
        high = loss()
        network.weights[name][at] = kept - 1e-2
        low = loss()
        network.weights[name][at] = kept
        assert slope[name][at] == pytest.approx((high - low) / 2e-2, abs=2e-3)


def test_empty_tables(spark):
    none = docs(spark, ["x"]).filter(F.lit(False))
    assert secret_scan.secret_report(none).count() == 0
    assert personal_data.personal_data_report(none).count() == 0
    labels = spark.createDataFrame([], "doc_id long, quality int, toxic int")
    assert quality.score_documents(none, labels).count() == 0
