"""Quality rules, language-model scores, toxicity, languages and web pages."""

from __future__ import annotations

import math
import random
import re
import time
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.llm.conftest import sentence
from watchlens.llm import byte_cnn, lattice, quality_rules, toxic_spans
from watchlens.llm.html_layout import extract_text, visible_text

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def metrics(text):
    words = WORD.findall(text or "")
    windows = Counter(zip(words, words[1:], words[2:]))
    covered = {i + k for i, w in enumerate(zip(words, words[1:], words[2:])) if windows[w] > 1 for k in range(3)}
    lines = [line for line in (text or "").split("\n") if WORD.search(line)]
    return (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text or "")),
            len(lines) - len(set(lines)), len(covered))


def test_quality_metrics_equal_brute_force(spark, odd_rows, no_docs):
    rows = [(i, text) for i, (_, text, *_) in enumerate(odd_rows)]
    rows += [(100, "a b c a b c"), (101, "# a\n# a\n\nb"), (102, "a a a a a"), (103, "x y z w " * 40)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    found = {r.doc_id: r for r in quality_rules.quality_report(docs).collect()}
    for i, text in rows:
        r = found[i]
        assert (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) == metrics(text)
        assert r.base_failed == (r.n_words < 50 or 100 * r.n_repeat_words > 50 * r.n_words)
        assert not (r.base_failed and r.kept)
    assert quality_rules.quality_report(no_docs).count() == 0


def test_long_documents_are_kept(spark):
    words = F.transform(F.sequence(F.lit(1), F.lit(500_001)), lambda i: F.concat(F.lit("the w"), i.cast("string")))
    docs = spark.range(1).select(F.col("id").alias("doc_id"), F.concat_ws(" ", words).alias("text"))
    assert [(r.n_words, r.kept) for r in quality_rules.quality_report(docs).collect()] == [(1_000_002, True)]


def test_lattice_sums_over_all_segmentations():
    weights = lattice._normalised({b" ": 1, b" a": 1, b" ab": 2, b"a": 1, b"b": 3, b"ab": 2, b"\n": 4})
    order, pieces = lattice.piece_table(weights)

    def total(rest: bytes) -> float:
        return 1.0 if not rest else sum(
            w * total(rest[len(p):]) for p, w in weights.items() if rest.startswith(p))

    words = [b"a", b"ab", b"abab", b"aab"]
    assert np.allclose(10 ** lattice.word_logs(words, pieces), [total(b" " + w + b"\n") for w in words])
    expected = dict(zip(order, lattice.expected_pieces(words, pieces)))
    assert expected[b"\n"] == pytest.approx(len(words))


def test_word_model_beside_the_lattice(odd_docs, odd_rows, no_docs):
    docs = odd_docs.withColumn("learn", F.coalesce(F.col("doc_id") % 4 != 0, F.lit(True)))
    found = lattice.score_texts(docs, F.col("learn"), rounds=1).collect()
    tokens = [(i, (t or "").encode().lower().split() + [b"\n"]) for i, t, *_ in odd_rows]
    counts = Counter(w for i, words in tokens if i is None or i % 4 for w in words)
    total, distinct = sum(counts.values()), len(counts)
    want = sorted(sum(math.log10((counts[w] + 0.1) / (total + 0.1 * (distinct + 1))) for w in words)
                  for _, words in tokens)
    assert np.allclose(sorted(r.base_score for r in found), want)
    assert all(r.train_tokens == total and math.isfinite(r.score) and r.score < 0 for r in found)
    assert lattice.score_texts(no_docs, F.lit(True), rounds=1).count() == 0


def test_token_places_are_those_of_the_written_text():
    text = "\u0130\u0130 one \u0130x two"  # the capital I with a dot gets a second character in lower case
    assert [text[start:end] for start, end in toxic_spans.token_places(text)][-2:] == ["x", "two"]
    assert len(toxic_spans.token_places(text)) == len(toxic_spans.TOKEN.findall(text.lower()))
    assert toxic_spans.token_places("One two") == [(0, 3), (4, 7)]


def test_toxic_words_are_found_and_marked(spark, odd_docs, no_docs):
    rng = random.Random(4)
    rows = []
    for i in range(400):  # "grumbo" and "flarn" are made-up insults
        text, toxic = sentence(rng, 40), i % 4 == 0
        rows.append((i, f"{text} Grumbo, {rng.choice(['flarn', 'grumbo'])} {text}" if toxic else text, int(toxic)))
    table = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    field = toxic_spans.learn_field(table, table.where("doc_id < 300"))
    scored = {r.doc_id: r for r in toxic_spans.score_toxicity(table, field).collect()}
    for i, text, toxic in rows[300:]:
        assert (scored[i].score >= 0.5) == bool(toxic)
        marked = {text[s.start:s.end].lower() for s in scored[i].spans}
        assert marked <= {"grumbo", "flarn"} and bool(marked) == bool(toxic)
    assert toxic_spans.drop_toxic(odd_docs, field).count() == odd_docs.count()
    assert toxic_spans.score_toxicity(no_docs, field).count() == 0
    unlearnt = toxic_spans.learn_field(no_docs, table.limit(0))
    assert unlearnt.words == {}
    assert toxic_spans.drop_toxic(odd_docs, unlearnt).count() == odd_docs.count()
    assert toxic_spans.score_toxicity(odd_docs, unlearnt).where("size(spans) > 0").count() == 0


def test_chain_marginals_equal_enumeration():
    rng = np.random.default_rng(1)
    emit, moves = rng.normal(size=(4, 1)), rng.normal(size=(2, 2))
    weight = np.zeros(4)
    total = 0.0
    for path in np.ndindex(2, 2, 2, 2):
        p = math.exp(sum(emit[t, 0] * s for t, s in enumerate(path))
                     + sum(moves[a, b] for a, b in zip(path, path[1:])))
        total += p
        weight += p * np.array(path)
    found, _ = toxic_spans.chain_marginals(emit, moves, np.array([4]))
    assert np.allclose(found[:, 0], weight / total)


def test_languages_on_held_out_texts(spark, odd_docs, no_docs):
    rng = random.Random(6)
    alphabets = {"aa": "abcde", "bb": "defgh", "cc": "ijéèê"}  # made-up languages
    rows = [(i, " ".join("".join(rng.choices(letters, k=4)) for _ in range(rng.randint(5, 200))), lang)
            for i in range(300) for lang, letters in [rng.choice(list(alphabets.items()))]]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    network = byte_cnn.learn_languages(docs.where("doc_id < 200"))
    found = {r.doc_id: r for r in byte_cnn.identify_languages(docs, network).collect()}
    assert np.mean([found[i].lang_pred == lang for i, _, lang in rows[200:]]) > 0.95
    odd = byte_cnn.identify_languages(odd_docs, network).collect()
    assert len(odd) == odd_docs.count()
    assert {r.lang_pred for r in odd if r.doc_id in (20, 21, 22, 23)} == {"und"}
    assert byte_cnn.learn_languages(no_docs) is None
    assert byte_cnn.identify_languages(docs.limit(3), None).where("lang_pred = 'und'").count() == 3


@pytest.mark.parametrize(("html", "text"), [
    (None, ""), ("", ""), ("plain", "plain"), ("<p>a<p>b <b>c</b>d", "a\n\nb cd"),
    ("<ul><li>x<li>y<ol><li>q</ol></ul>", "- x\n- y\n  1. q"),
    ("<table><tr><td>1<td>two<tr><td>three<td>4</table>", "1      two\nthree  4"),
    ("<html><head><title>T</title><body><p>text", "text"), ("<head><meta name=a>text", "text"),
    ("<table><td>a</td></table>", "a"), ("<table><form><tr><td>a</td></tr></form></table>", "a"),
    ("<table>x<tr>y<td>a</td><b>z</b></tr></table>w", "xyz\n\na\n\nw"),
    ("<table><colgroup><col><center><tr><td>a<td>b</center></table>", "a  b"),
    ("<table><tr><td>a<table><td>b</table>c</table>", "a\n\nb\n\nc"),
    ("<table><tr><table><td>b</table></table>", "b"), ("<table><caption>c<td>a</table>", "c\na"),
    ("<head><title>t</title></head>a<script>x</script><style>y</style>b", "ab"),
    ("a<div style='display: none'>no</div><p hidden>no</p>b", "ab"),
    ("e<br>f&amp;g", "e\nf&g"), ("</div></p>a<", "a<"), ("<pre>k\n  l</pre>", "k\n  l"),
    ("<pre>\nx\n<b>y</b>\n  <i>z</i> <i>w</i>\n\n</pre>v", "x\ny\n  z w\n\nv"),
    ("<table><tr><th colspan=2>both<th>c<tr><td>1<td>2<td>3</table>", "both  c\n1  2  3"),
    ("<table><tr><th rowspan=2>aa<th>b<tr><td>1<tr><td>2<td>3</table>", "aa  b\n    1\n2   3"),
    ("<div style='visibility:hidden'>a<p style='visibility: visible'>b</p><ul><li>c</ul></div>", "b"),
    ("<ol start=3><li>a<li value=7>b<li>c</ol>", "3. a\n7. b\n8. c"), ("<ol start=x><li>a</ol>", "1. a"),
    ("a<![foo]>b<![if !IE]>c<![endif]>d<![CDATA[e]]>f<!x>g", "abcdfg"),
])
def test_visible_text(html, text):
    assert visible_text(html) == text


def test_deep_pages_do_not_exhaust_the_stack(spark):
    for tags in ("<div>", "<p><table><td><div>", "<table><tr><td>", "<b>", "<ul><li>", "<span><p>"):
        started = time.monotonic()
        assert visible_text(tags * 20_000 + "deep").endswith("deep")
        assert time.monotonic() - started < 10  # a search through all open tags takes minutes
    pages = spark.createDataFrame([(1, None, None), (2, "u", "<p>x")], "page_id long, url string, html string")
    assert [r.text for r in extract_text(pages).orderBy("page_id").collect()] == ["", "x"]


def test_any_page_gives_its_words():
    rng = random.Random(8)
    tags = "p div table tr td th tbody ul ol li pre b head body caption form select option dl dt dd".split()
    for _ in range(2000):
        words = [f"w{i}" for i in range(rng.randint(1, 12))]
        html = "".join(rng.choice(["<{}>", "</{}>", "<{}><![x]>"]).format(rng.choice(tags)) * rng.randint(0, 2)
                       + rng.choice(["", " ", "\n"]) + f"{word}<i></i>" for word in words)
        assert sorted(re.findall(r"w\d+", visible_text(html))) == sorted(words), html


def test_pages_with_odd_rows(spark):
    rows = [(1, "u", "<p>x", "own"), (1, "u", "<p>x", "own"), (None, None, "", None)]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string, text string")
    found = extract_text(pages)
    assert sorted(found.collect(), key=str) == sorted([(1, "u", "x"), (1, "u", "x"), (None, None, "")], key=str)
    assert extract_text(pages.limit(0)).count() == 0
