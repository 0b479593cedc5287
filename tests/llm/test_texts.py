"""Operators that look at one text at a time, and the models learned from many."""

import math
import os
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from cohortkit.llm import bilinear, bpe, html_text, language, licences, quality

WORD = re.compile(r"[^\x20\x09-\x0D]+")
RANKS = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")


def test_tokens_decode_to_the_same_bytes(spark, documents, texts):
    rows = bpe.with_tokens(documents, bpe.Tokenizer(spark, RANKS)).collect()
    assert {r.doc_id: bytes(r.decoded) for r in rows} == {i: (t or "").encode() for i, t in texts.items()}


@pytest.mark.parametrize("text", ["it's   a  test\n\n of\tcuts ", " " * 3000 + "word" + " " * 2000, "<|endoftext|> é 12"])
def test_cut_texts_have_the_ids_of_whole_ones(text):
    with open(RANKS, "rb") as ranks:
        encoder = bpe._encoding(ranks.read(), bpe.SPLIT_PATTERN)
    whole = encoder.encode_ordinary(text)
    assert np.concatenate(bpe.encode_text(encoder, text)).tolist() == whole
    assert [i for piece in bpe.pieces(text, 3) for i in encoder.encode_ordinary(piece)] == whole


def test_quality_counts_match_python(documents, texts):
    found = {r.doc_id: r for r in quality.quality_verdicts(documents).collect()}
    for i, text in texts.items():
        own = WORD.findall(text or "")
        runs = Counter(tuple(own[k : k + 5]) for k in range(len(own) - 4))
        repeated = {k + j for k in range(len(own) - 4) if runs[tuple(own[k : k + 5])] > 1 for j in range(5)}
        filled = [line for line in (text or "").split("\n") if WORD.search(line)]
        row = found[i]
        assert (row.n_words, row.word_chars, row.n_dup_lines, row.n_repeat_words) == (len(own), sum(map(len, own)), len(filled) - len(set(filled)), len(repeated))
        assert row.base_failed == (len(own) < 10 or 5 * len(repeated) > len(own))


def test_languages_without_stop_words_are_not_rejected_for_lacking_them(spark):
    # Made-up sentences of a language with a list, of two without one, and a list of words in the first.
    rows = [
        (1, "The cat is on the roof and it looks at the birds that fly by.", "en", True),
        (2, "Кошка сидит на крыше дома и смотрит на птиц, которые летают рядом с ней.", None, True),
        (3, "Kot siedzi teraz wysoko nad dachem domu i patrzy cicho na ptaki obok niego.", "pl", True),
        (4, "cat roof house bird tree stone river cloud paper table window garden", "en", False),
        (5, "cat roof house bird tree stone river cloud paper table window garden", None, False),
    ]
    documents = spark.createDataFrame([r[:3] for r in rows], "doc_id long, text string, lang string")
    assert {r.doc_id: r.kept for r in quality.quality_verdicts(documents).collect()} == {r[0]: r[3] for r in rows}
    assert quality.quality_verdicts(documents.drop("lang")).where("kept").count() == 2


def test_licences_are_found_in_lines_and_wrapped_terms(spark, documents):
    mit = licences.TEMPLATES["MIT"][-1]
    wrapped = "\n".join(mit[i : i + 80] for i in range(0, len(mit), 80))
    rows = [(1, "Some code.\nLICENSED under the Apache License, version 2.0\nmore"), (2, f"Title\n\n{wrapped}\n\nend"), (3, "The licence of a driver is a card."), (4, None)]
    found = licences.find_licences(spark.createDataFrame(rows, "doc_id long, text string")).select("doc_id", "licence").collect()
    assert {tuple(r) for r in found} == {(1, "Apache-2.0"), (2, "MIT")}
    assert licences.find_licences(documents).count() == 0


def test_licences_are_found_in_terms_with_empty_lines(spark):
    def parted(text, *starts):
        for start in starts:
            text = text.replace(f" {start}", f"\n\n{start}")
        return text

    forms = {name: known[-1] for name, known in licences.TEMPLATES.items()}
    rows = [("MIT", parted(forms["MIT"], "The above copyright", "THE SOFTWARE IS")), ("Apache-2.0", parted(forms["Apache-2.0"], "http://", "Unless required"))]
    rows += [(name, parted(forms[name], "This program is distributed")) for name in ("GPL-3.0", "GPL-2.0", "LGPL-3.0", "LGPL-2.1", "AGPL-3.0")]
    found = licences.find_licences(spark.createDataFrame(rows, "name string, text string")).select("name", "licence").collect()
    assert sorted(map(tuple, found)) == sorted((name, name) for name, _ in rows)


def test_main_text_leaves_out_what_surrounds_an_article():
    page = """<html><head><title>t</title><script>if (a < b) x("<p>no</p>")</script></head><body class="has-sidebar">
    <header><h1>Site</h1></header><ul id="menu"><li><a href=a>One</a><li><a href=b>Two</a></ul>
    <div class="content"><h2>Title &amp; more</h2><p>First <b>part</b> with&nbsp;a <a href=x>link</a>.<p>Second<br>part.
    <div class="cookie-notice">We use cookies</div><form>Your mail</form></div>
    <section class="comments"><article class="comment"><p>A reader's comment that is longer than the article, by far, it seems.</p></article></section>
    <footer>&copy; us</footer></body></html>"""
    assert html_text.main_text(page) == "Title & more\nFirst part with a link.\nSecond part."
    assert [html_text.main_text(x) for x in (None, "", "<script>x", "plain &lt; text")] == ["", "", "", "plain < text"]


@pytest.mark.parametrize("section", ["<![foo[x]]>", "<![if IE]>", "<![endif]>", "<!-- > ", "<!x>"])
def test_unknown_declarations_are_comments(section):
    assert html_text.main_text(f"<p>some words here</p>{section}<p>and more words</p>").startswith("some words here")


def test_many_open_elements_take_no_longer_each():
    assert html_text.main_text("<div>" * 100_000 + "<p>the only words") == "the only words"


def test_all_parts_of_an_article_are_kept():
    prose = "Many words, which are all about the same thing. " * 9
    page = f"<body><section><p>{prose}</p></section><section><p>A short end.</p></section></body>"
    assert html_text.main_text(page).split("\n") == [prose.strip(), "A short end."]
    sources = "<ul><li><a href=a>First source</a></li><li><a href=b>Second source</a></li></ul>"
    page = f"<body>{sources}<article><p>{prose}</p><p class='search-result'>Found.</p><p class='advert'>Buy.</p>{sources}</article></body>"
    assert html_text.main_text(page).split("\n") == [prose.strip(), "Found.", "First source", "Second source"]


def test_comments_are_left_out_however_they_are_marked_up():
    """Made-up pages with more text in the readers' comments than in the article."""
    said = "<p>A reader's comment that goes on for a while, and then some more.</p>"
    plain = f"<body><div><p>A short article.</p></div><div id=comments>{said * 40}</div></body>"
    articles = f"<body><article><p>A short article.</p></article><section id=comments>{f'<article>{said}</article>' * 5}</section></body>"
    teasers = f"<body><article><p>A short article.</p></article><div class=sidebar>{f'<article>{said}</article>' * 5}</div></body>"
    assert [html_text.main_text(page) for page in (plain, articles, teasers)] == ["A short article."] * 3
    assert html_text.main_text("<body><div class=widget><article><p>A short article.</p></article></div></body>") == "A short article."


def test_languages_of_held_out_documents(spark, data_root):
    documents = spark.read.parquet(f"{data_root}/sf0.01/documents.parquet")
    found = language.language_predictions(documents).join(documents, "doc_id").where("held_out")
    assert found.agg(F.avg((F.col("lang") == F.col("lang_pred")).cast("int"))).first()[0] > 0.97


def test_texts_without_letters_have_no_language(documents, texts, no_documents):
    found = {r.doc_id: (r.found.lang, r.found.rejected) for r in documents.withColumn("found", language.identify(language.train(documents), "text")).collect()}
    assert {i for i, (lang, _) in found.items() if lang == "und"} == {7, 8, 9}
    assert language.train(no_documents) is None
    assert {r[0].lang for r in documents.select(language.identify(None, "text")).collect()} == {"und"}


def test_scores_follow_counts_and_beat_them_on_held_out_texts(spark, data_root):
    documents = spark.read.parquet(f"{data_root}/sf0.001/documents.parquet").withColumn("training", F.col("doc_id") % 4 != 0)
    rows = documents.select("doc_id", "text", "training").collect()
    tokens = {r.doc_id: [*WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), r.text)), None] for r in rows}
    counts = Counter(t for r in rows if r.training for t in tokens[r.doc_id])
    total = sum(counts.values())
    found = {r.doc_id: r for r in bilinear.score_texts(documents).collect()}
    for i, own in tokens.items():
        base = sum(math.log10((counts[t] + 0.5) / (total + 0.5 * (len(counts) + 1))) for t in own)
        assert (found[i].n_tokens, found[i].n_known) == (len(own), sum(t in counts for t in own))
        assert found[i].base_score == pytest.approx(base)
    held = [found[r.doc_id] for r in rows if not r.training]
    assert sum(r.score for r in held) > sum(r.base_score for r in held)


def test_class_probabilities_add_up_to_one():
    draw = np.random.default_rng(1)
    shape = (bilinear.CLASSES, bilinear.WIDTH)
    weights = bilinear.Weights(draw.normal(size=shape), draw.normal(size=shape), draw.normal(size=(2, bilinear.WIDTH)), draw.normal(size=bilinear.CLASSES))
    logs = bilinear.log_probabilities(weights, np.arange(20), np.arange(20)[::-1])
    assert np.allclose((10.0**logs).sum(axis=1), 1, atol=1e-4)


def test_models_of_odd_and_no_texts(documents, no_documents):
    scored = bilinear.score_texts(documents.withColumn("training", F.lit(False))).collect()
    assert len(scored) == documents.count() and all(r.n_known == 0 and math.isfinite(r.score) for r in scored)
    assert bilinear.score_texts(no_documents.withColumn("training", F.lit(True))).count() == 0
    assert quality.quality_verdicts(no_documents).count() == 0
