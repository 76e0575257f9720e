"""Main text and language of web pages made up for the tests."""

from __future__ import annotations

import random

import pytest
from made_up_text import prose

from pulsebands.llm.language_id import fit_trigrams, identify_languages
from pulsebands.llm.main_text import extract_main_text, main_text

TEXT = "Lorem ipsum, dolor sit amet, consectetur adipiscing elit, sed do. " * 4


@pytest.mark.parametrize(
    ("html", "text"),
    [
        (None, ""),
        ("", ""),
        ("<html><body></body></html>", ""),
        ("plain text &amp; more", "plain text & more"),
        ("<p>a < b &lt; c <b>x</b>y<br>z", "a < b < c xy z"),
        ('<nav><a href="/">Home</a></nav><article><h1>T</h1><p>Short.</article><footer>f</footer>', "T Short."),
        ("<article><p>one\n  two&nbsp;three<p><b>four<p>five</article><p>six", "one two three four five"),
        ('<article><script>var t="</p>";</script><p title="a>b">x</p><!-- <p>y</p> --><form>q</form></article>', "x"),
        ("<main><section><h2>A</h2><p>one</p></section><section><p>two</p></section></main>", "A one two"),
        ("<article><p>cut off in a <b>tag</b> &am", "cut off in a tag &am"),
    ],
)
def test_small_pages(html, text):
    assert main_text(html) == (text,)


def test_the_best_container_wins_over_other_parts():
    page = f"""<body class="has-sidebar"><header><h1>Site</h1></header><div id="menu"><a href=x>m</a></div>
      <div class="cookie-notice">We use cookies</div><div class="wrap"><div class="content"><h1>Title</h1><p>{TEXT}</p><p>short</p>
      <ul><li>one<li>two</ul></div><div class="sidebar"><p>{TEXT}</p></div>
      <div id="comments"><article><p>{TEXT}{TEXT}{TEXT}</p></article></div></div><footer>f</footer>"""
    assert main_text(page) == (f"Title {TEXT.strip()} short one two",)


@pytest.mark.parametrize("tag", ["div class='site has-sidebar'", "form action='/'", "div role=form"])
def test_a_wrapper_around_the_article_stays(tag):
    menu = "<ul class=menu>" + "<li><a href=x>entry</a>" * 40 + "</ul>"
    page = f"<body><{tag}>{menu}<div><p>{TEXT}</p><p>{TEXT}</p></div><div class=sidebar><p>{TEXT}</p></div></{tag.split()[0]}>"
    assert main_text(page) == (f"{TEXT.strip()} {TEXT.strip()}",)


def test_an_article_at_the_top_level_stays_whole():
    page = f"<p>{TEXT}</p>loose<blockquote>quoted</blockquote><pre>code</pre><ul><li>one<li>two</ul><p>{TEXT}</p>"
    assert main_text(page) == (f"{TEXT.strip()} loose quoted code one two {TEXT.strip()}",)


CLUTTER = (
    "<div class='site-footer'><p>f</p></div>",
    "<div id=cookie-banner><p>We use cookies</p></div>",
    "<div class='ad-slot'>Buy now</div>",
    "<ul class='nav-menu'><li><a href=x>entry</a></ul>",
    f"<div id=comments class=comments-area><ol class=comment-list><li><p>{TEXT}{TEXT}{TEXT}</p></ol></div>",
)


@pytest.mark.parametrize(
    "page",
    [
        f"<html><head><title>t</title><meta charset=utf-8><body><p>{TEXT}</p>{{}}",
        f"<html><head><title>t</title><p>{TEXT}</p>{{}}",
        f"<main><div class='content has-sidebar'><p>{TEXT}</p></div>{{}}</main>",
        f"<article><div class='elementor-widget'><p>{TEXT}</p></div>{{}}</article>",
        f"<article><div class='widget'><p>{TEXT}</p></div>{{}}</article>",
        f"<article class='post comments-open'><p>{TEXT}</p>{{}}</article>",
        f"<div class='post no-comments'><p>{TEXT}</p>{{}}</div>",
    ],
)
def test_names_that_only_mention_a_page_part(page):
    assert main_text(page.format("")) == (TEXT.strip(),)
    assert main_text(page.format("".join(CLUTTER))) == (TEXT.strip(),)


def test_an_article_spread_over_several_boxes_stays_whole():
    boxes = "".join(f"<div class='elementor-widget'><p>{k} {TEXT}</p></div>" for k in range(4))
    assert main_text(f"<body><div>{boxes}</div>{CLUTTER[0]}") == (" ".join(f"{k} {TEXT.strip()}" for k in range(4)),)


@pytest.mark.parametrize("seed", range(60))
def test_made_up_articles_come_back_exactly(seed):
    rng = random.Random(seed)
    blocks, markup = [], []
    for k in range(rng.randrange(3, 9)):
        text = " ".join(prose(seed * 10 + k, rng.randrange(30, 90)).split())
        tag = rng.choice(("p", "p", "p", "blockquote", "h2"))
        blocks.append(text)
        words = text.replace(" ", rng.choice((" ", "\n  ", " <b></b>")), 3)
        markup.append(f"<{tag}>{words}" + f"</{tag}>" * (tag != "p" or rng.random() < 0.5))
    clutter = [rng.choice(CLUTTER) for _ in range(3)]
    wrapper = rng.choice(("article", "main", "div", "div class=post"))
    page = f"{clutter[0]}<{wrapper}>{''.join(markup)}</{wrapper.split()[0]}>{clutter[1]}{clutter[2]}"
    assert main_text(rng.choice(("", "<!doctype html><html><head><title>t</title></head><body>")) + page) == (" ".join(blocks),)


def test_deeply_nested_and_long_pages():
    assert main_text("<div>" * 20_000 + "x") == ("x",)
    assert len(main_text("<p>" + "word " * 200_000)[0]) == 999_999


LANGUAGES = {
    "en": "the house and the garden are near the river where children play with their friends every day",
    "de": "das haus und der garten liegen am fluss wo die kinder jeden tag mit ihren freunden spielen",
    "fr": "la maison et le jardin sont près de la rivière où les enfants jouent chaque jour avec leurs amis",
}


def test_languages_from_text_and_from_other_evidence(spark):
    labelled = [(text, language) for language, text in LANGUAGES.items()] + [(None, "en"), ("x", None)]
    pages = []
    for language, text in LANGUAGES.items():
        words = text.split()
        for k in range(12):  # other words order than in the labelled texts
            body = " ".join(words[k % 7 :] + words[: k % 7])
            pages.append((f"https://www.{language}-site.example/{k}", f'<html lang="{language}-XX"><p>{body}</p>', language, 0))
    pages += [("http://blog.de-site.example/x", "<p>123</p>", "de", 0), ("http://www.fr-site.example", None, "fr", 0)]
    pages += [(None, f"<html lang=en><p>{LANGUAGES['de']}</p>", "de", 0), (None, None, None, None)]
    table = spark.createDataFrame(pages, "url string, html string, expected string, host int")
    labels = spark.createDataFrame(labelled, "text string, lang string")
    found = identify_languages(table, labels).collect()
    assert len(found) == len(pages)
    assert all(r.language == r.expected for r in found if r.expected)
    assert all(0 < r.probability <= 1 for r in found)
    assert identify_languages(table.where("false"), labels).count() == 0
    with pytest.raises(ValueError, match="no labelled text"):
        identify_languages(table, labels.where("false"))


def test_rare_languages_and_copies_in_the_labelled_texts(spark):
    rows = [(prose(k, 9), "en") for k in range(200)] + [(LANGUAGES["de"], "de")]
    labelled = spark.createDataFrame(rows, "text string, lang string")
    languages, weights = fit_trigrams(labelled, 5)
    assert languages == ["de", "en"]
    copied = labelled.unionAll(labelled).unionAll(labelled)
    assert (fit_trigrams(copied, 5)[1] == weights).all()


def test_extraction_keeps_other_columns(spark):
    table = spark.createDataFrame([(1, None, "old"), (2, f"<p>{prose(1, 5)}", None)], "page_id int, html string, text string")
    assert {r.page_id: r.text for r in extract_main_text(table).collect()} == {1: "", 2: prose(1, 5)}
