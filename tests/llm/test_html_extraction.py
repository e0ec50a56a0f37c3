"""HTML extraction tests. All inline pages are synthetic, and some are intentionally malformed."""

import html
import random
import re
from itertools import combinations, product

import pytest

from playmart.llm import corpus, queries
from playmart.llm.html_blocks import parse_page
from playmart.llm.html_extraction import (
    BlockClassifier,
    extract_main_text,
    main_text,
    train_block_classifier,
)
from playmart.llm.min_cut import solve_min_cut
from tests.llm.made_up import make_df, collect_sorted_by, prose

ARTICLE = ["The title", prose(1), "Short.", "A heading", "one", "two", prose(2, 25)]
BODY = "<h1>{}</h1><p>{}</p><p>{}<h2>{}</h2><ul><li>{}<li>{}</ul><p>{}</p>".format(
    *ARTICLE
)
LINKS = (
    "<ul>"
    + "".join(f'<li><a href="/{n}">Section {n}</a></li>' for n in range(5))
    + "</ul>"
)
OTHER = f"<p>{prose(3, 40)}</p>"

LAYOUTS = {
    "semantic": f"""<header><h1>Site</h1>{OTHER}<nav>{LINKS}</nav></header><main><article>{BODY}
        <footer>{OTHER}</footer></article></main><aside>{OTHER}</aside><footer>{OTHER}</footer>""",
    "named divisions": f"""<div id="top">{OTHER}</div><div class="cookieNotice">{OTHER}</div>
        <div class="page has-sidebar"><div class="post">{BODY}</div>
        <div class="side-bar">{OTHER}</div></div><div id="footer">{OTHER}</div>""",
    "unnamed divisions": f"""<div>{LINKS}</div><div>{OTHER}</div><div><div>{BODY}</div>
        <div>{OTHER}{LINKS}</div></div><div>All of it is ours.</div>""",
    "table": f"<table><tr><td>{LINKS}<td>{BODY}<td>{OTHER}<tr><td colspan=3>Imprint</table>",
    "long comments": f"""<article>{BODY}</article>
        <section id="comments">{f"<article>{OTHER * 3}</article>" * 9}</section>""",
    "unnamed comments": f"<div>{BODY}</div>{f'<div><b>Ann</b>{OTHER}</div>' * 30}",
    "nested comments": f"<article>{BODY}<section><article>{OTHER}</article></section></article>",
    "site heading": f"<div><h1>Site</h1>{LINKS}</div><div>{BODY}</div>",
    "title apart": "<div><div>"
    + BODY.replace("</h1>", "</h1></div><div>")
    + "</div></div>",
    "sections": f"<section>{BODY.replace('<h2>', '</section><section><h2>')}</section>{LINKS}",
    "teasers": f"<main><article>{BODY}</article><article><h2>Next</h2>{OTHER}</article></main>",
    "inserts": "<article>"
    + BODY.replace(
        "<h2>", f"<div class='ad'>{OTHER}</div><form>{OTHER}<input></form><h2>"
    )
    + f"{LINKS}<div hidden>{OTHER}</div></article>",
    "own header": "<article><header>"
    + BODY.replace("</h1>", "</h1></header>")
    + "</article>",
    "page in a form": f"<form><div class='menu'>{LINKS}</div><div>{BODY}</div></form>",
    "unclosed menu": f"<nav>{LINKS}<article>{BODY}</article><footer>{OTHER}",
}


def blocks(source):
    return [block.text for block in parse_page(source).blocks]


@pytest.fixture(scope="module")
def trained(spark, sample_dir):
    return train_block_classifier(corpus.read_table(spark, sample_dir, "pages"))


@pytest.mark.parametrize("seed", range(40))
def test_min_cut_cost_matches_brute_force(seed):
    rng = random.Random(seed)
    terminals = [rng.randint(-9, 9) for _ in range(8)]
    edges = [
        (a, b, rng.randrange(7))
        for a, b in combinations(range(8), 2)
        if rng.random() < 0.4
    ]

    def compute_cost(labels):
        unary_cost = sum(
            -terminal for terminal, label in zip(terminals, labels) if label
        )
        return unary_cost + sum(
            capacity for a, b, capacity in edges if labels[a] != labels[b]
        )

    assert compute_cost(solve_min_cut(terminals, edges)) == min(
        map(compute_cost, product([False, True], repeat=8))
    )


@pytest.mark.parametrize("layout", LAYOUTS)
def test_extracts_article_without_boilerplate(trained, layout):
    page = (
        f"<html><head><title>T</title></head><body class='menu-open'>{LAYOUTS[layout]}"
    )
    assert main_text(page, BlockClassifier()).split("\n\n") == ARTICLE
    assert main_text(page, trained).split("\n\n") == ARTICLE


def test_link_block_is_dropped_alone_but_kept_between_content_blocks():
    link = "<p><a href='/source'>Read the whole report here.</a></p>"
    assert main_text(f"<article>{link}</article>", BlockClassifier()) == ""
    page_with_content = f"<article>{OTHER}{link}{OTHER}</article>"
    assert "whole report" in main_text(page_with_content, BlockClassifier())


@pytest.mark.parametrize(
    ("source", "expected"),
    [
        (
            "<p> a&amp;b &lt;i&gt;\n&#233;&#xE9;&nbsp;&amp;amp; </p>",
            ["a&b <i> éé &amp;"],
        ),
        ("<p>un<b>bro</b>ken<br>line<br> <br>next", ["unbroken line", "next"]),
        (
            "<script>x = '</p><p>no'</script><STYLE>p{}</STYLE >yes<!-- <p>no -->",
            ["yes"],
        ),
        ("<p title='a > b' data-x=it's>1 < 2 <3</p>", ["1 < 2 <3"]),
        ("<b><p>mis</b>nested</p></div></span>after", ["misnested", "after"]),
        (
            "<p>a <span style='display: none'>b</span><svg><text>c</text></svg><svg/>d",
            ["a d"],
        ),
        ("<p>cut <a href='/x", ["cut"]),
        ("<p>open<!-- comment", ["open"]),
        (f"&#{'9' * 5000};&#xD800;&#0;", ["\ufffd" * 3]),
    ],
    ids=range(9),
)
def test_parses_markup_like_a_browser(source, expected):
    assert blocks(source) == expected


def test_handles_fuzzed_markup():
    rng = random.Random(0)
    fragments = re.findall("<[^>]*>|[^<]+", "".join(LAYOUTS.values())) + [
        *"<>&\"'=/",
        "<!--",
        "<br>",
    ]
    for _ in range(500):
        text = main_text("".join(rng.choices(fragments, k=30)), BlockClassifier())
        assert text == text.strip()


def test_extracts_long_and_deeply_nested_pages_without_truncation(spark):
    paragraphs = [prose(n, 12) for n in range(20_000)]
    sources = ["<article><p>" + "<p>".join(paragraphs), "<div><b>" * 30_000 + prose(0)]
    sources.append("<a " * 10**5)
    actual = collect_sorted_by(
        extract_main_text(make_df(spark, enumerate(sources), "n int, html string")), "n"
    )
    assert [row["text"] for row in actual] == ["\n\n".join(paragraphs), prose(0), ""]


def test_training_on_unlabeled_pages_returns_default_classifier(spark, trained):
    unlabeled_df = make_df(spark, [(LAYOUTS["table"],), (None,)], "html string")
    assert train_block_classifier(unlabeled_df) == BlockClassifier() != trained


def test_extracts_articles_from_sample_pages(spark, sample_dir):
    expected = []
    for page in collect_sorted_by(
        corpus.read_table(spark, sample_dir, "pages"), "page_id"
    ):
        parts = re.split(
            "</?p>|</h1>", re.search("(?s)<article>(.*)</article>", page["html"])[1]
        )
        paragraphs = (
            " ".join(html.unescape(re.sub("<[^>]*>", "", part)).split())
            for part in parts
        )
        expected.append("\n\n".join(filter(None, paragraphs)))
    actual = collect_sorted_by(queries.page_texts(spark, sample_dir), "page_id")
    assert [(row["text"], row["n_chars"]) for row in actual] == [
        (t, len(t)) for t in expected
    ]
