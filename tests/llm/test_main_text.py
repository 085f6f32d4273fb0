"""Test min-cut labelling and main text extraction from HTML. All pages are synthetic."""

from itertools import product

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tallyboard.llm.main_text import (
    DEFAULT_WEIGHTS,
    PairwisePenalties,
    extract_main_text,
    fit_block_weights,
    main_text,
)
from tallyboard.llm.min_cut import label_by_min_cut
from tests.llm.sites import made_up_page
from tests.llm.support import random_words
from tests.support.compare import collect_sorted_tuples

WEIGHTS = np.array(list(DEFAULT_WEIGHTS.values()))
ONE, TWO, OTHER = (" ".join(random_words(seed, 40)) + "." for seed in range(3))
BODY = f"<p>{ONE}</p><p>Yes</p><p>{TWO}</p>"
TEXT = f"{ONE} Yes {TWO}"
LINKS = "".join(f'<li><a href="/{n}">Section {n}</a>' for n in range(6))

PAGES = {
    "semantic": (
        f"<header><h1>Site</h1><nav><ul>{LINKS}</ul></nav></header><main><article><h1>Title</h1>"
        f"{BODY}</article><section id=comments><article><p>{OTHER * 9}</article></section></main>"
        f"<aside><p>{OTHER}</aside><footer>{OTHER}</footer>",
        f"Title {TEXT}",
    ),
    "named divs": (
        f'<div class="cookieNotice"><p>{OTHER}</div><div id=content><div class=post>{BODY}</div>'
        f'<div class="comment-list"><p>{OTHER}</div></div><div class="sidebar"><p>{OTHER}</div>',
        TEXT,
    ),
    "nameless divs": (
        f"<div><ul>{LINKS}</ul></div><div><h2>Title</h2>{BODY}</div><div>&copy; 2026 Site</div>",
        f"Title {TEXT}",
    ),
    "nameless sidebar, notice and comments": (
        f"<div>We use cookies.</div><div><div><h1>Title</h1>{BODY}</div><div><p>{OTHER}</div></div>"
        f"<div><h3>12 Comments</h3>{f'<div><p>{OTHER}</div>' * 12}</div>",
        f"Title {TEXT}",
    ),
    "nameless sections": (
        f"<div><h1>Title</h1>{f'<section>{BODY}</section>' * 3}</div><div><p>{OTHER}</div>",
        f"Title {TEXT} {TEXT} {TEXT}",
    ),
    "teasers and nameless comments in the main part": (
        f"<main><article>{BODY * 3}</article><article><p>{OTHER}</article><div><p>{OTHER}</main>",
        f"{TEXT} {TEXT} {TEXT}",
    ),
    "site name as a second headline": (
        f"<div><h1>The long name of this made-up site</h1></div><article><h1>Title</h1>{BODY}",
        f"Title {TEXT}",
    ),
    "article split into equal parts": (
        f"<div class=k1><h1>Title</h1>{BODY * 2}</div><div class=k2><p>{OTHER}</div>"
        f"<div class=k1><p>{ONE}</div>",
        f"Title {TEXT} {TEXT} {ONE}",
    ),
    "named parts, each of them small": (
        f"<div class=story-part><p>{ONE}</div>" * 6 + f"<div><p>{OTHER}</div>",
        " ".join([ONE] * 6),
    ),
    "table layout": (
        f"<table><tr><td><ul>{LINKS}</ul><td>{ONE}<br><br>{TWO}<tr><td><a href=x>Contact</a>",
        f"{ONE} {TWO}",
    ),
    "furniture inside the article": (
        f"<article><header><h1>Title</h1><p>By Someone</header><p>{ONE}<div class=ad>{OTHER}</div>"
        f"<p>Yes<form><label>{OTHER}<input></form><p hidden>x<p style='display: none'>x<p>{TWO}",
        f"Title {TEXT}",
    ),
    "misleading wrappers": (
        f'<body class="sidebar"><form><div class="nav-open"><h1>Title</h1>{BODY}</div></form>',
        f"Title {TEXT}",
    ),
    "links, lists and code in the article": (
        f"<article><p>{ONE}<p><a href=x>See this</a><ul><li>a<li>b</ul>"
        "<pre>x <span class=comment># y</span></pre></article>",
        f"{ONE} See this a b x # y",
    ),
    "references and inline markup": (
        "<ARTICLE><P title='a > b'>un<b>bro</b>ken &lt;p&gt; &amp;amp;\n&#233;&#x1F600; 1 < 2 &am",
        "unbroken <p> &amp; é😀 1 < 2 &am",
    ),
    "scripts and comments": (
        '<title>T</title><article><script>x="</p><p>no"</script>a<!-- <p>no --><style>p{}</style>b'
        "<svg/>c<svg><text>no</text></svg><script>never closed",
        "abc",
    ),
    "stray end tags": (
        f"</div></p><article><b><p>{ONE}</b></span></p>{TWO}",
        f"{ONE} {TWO}",
    ),
    **{
        f"a section about {anchor}": (
            f'<article><h1>Title</h1><p>{ONE}</p><section id="{anchor}"><p>{TWO}</p></section>',
            f"Title {ONE} {TWO}",
        )
        for anchor in ("discussion", "side-effects", "related-work", "cookies")
    },
    "a heading with an anchor": (
        f'<article><p>{ONE}<h2 id="binary-search">Binary search</h2><p>{TWO}',
        f"{ONE} Binary search {TWO}",
    ),
    "named phrases": (
        '<article><p>The court applied <span class="legal-term">habeas corpus</span> to the case.'
        f'<p>{ONE} <em class="notice">Mind</em> this.</p><span class="ad">{OTHER}</span><p>{TWO}',
        f"The court applied habeas corpus to the case. {ONE} Mind this. {TWO}",
    ),
    **{
        f"all within {wrapper}": (
            f"<header><h1>Site</h1></header><nav><ul>{LINKS}</ul></nav><{wrapper}><h2>Title</h2>"
            f"{BODY}<aside>{OTHER}</aside></{wrapper.split()[0]}><footer>{OTHER}</footer>",
            f"Title {TEXT}",
        )
        for wrapper in (
            'article class="post comments-open"',
            "div id=content-sidebar-wrap",
            "form",
        )
    },
    "an opening paragraph in the article's header": (
        f"<article><header><h1>Title</h1><p>{OTHER}</p></header>{BODY}</article>",
        f"Title {OTHER} {TEXT}",
    ),
    "names in another language": (
        f'<main><h1>Title</h1><p>{ONE}<div class="werbung"><p>{OTHER}</div><p>{TWO}'
        f'<div class="kommentare"><p>{OTHER}</div></main>',
        f"Title {ONE} {TWO}",
    ),
    "unknown names within and after the text": (
        f"<main><h1>Title</h1>{BODY}<div class=huomio><p>{OTHER}</div>{BODY}"
        "<div class=highlight><pre>x = 1</pre></div></main>",
        f"Title {TEXT} {OTHER} {TEXT} x = 1",
    ),
    "a marked wrapper of the only article": (
        f"<div class='wrap sidebar-right'><article class=share-ready><h2>Title</h2>{BODY}",
        f"Title {TEXT}",
    ),
    "comments with a title, longer than the article": (
        f"<div><h2>Title</h2>{BODY}</div><div id=comments><h2>Your views</h2><p>{OTHER * 9}</div>",
        f"Title {TEXT}",
    ),
    "plain text": (ONE, ONE),
    "only furniture": (f"<nav><ul>{LINKS}</ul></nav><footer>{OTHER}</footer>", ""),
    "very deep and long": (
        "<article>" + "<div><p>Text." * 20_000,
        " ".join(["Text."] * 20_000),
    ),
}


@pytest.mark.parametrize("name", PAGES)
def test_main_text(name):
    html, expected = PAGES[name]
    assert main_text(html, WEIGHTS) == expected


@pytest.mark.parametrize(
    "container",
    ["article", "main", "div id=content", "div class=post", "div class=text", "div"],
)
def test_removes_marked_boilerplate_even_when_longer_than_article(container):
    bodies = [
        ["Short one."],
        [ONE, "Yes", TWO],
        [ONE[:-1], "No"],
        [ONE, "All rights reserved."],
    ]
    class_names = ["advert", "notice", "promo-free-trial", "cookie-law-info", "share"]
    inner_blocks = [f"<p class={name}>{OTHER[:-1]}</p>" for name in class_names]
    inner_blocks += [
        f"<div class=related><h3>Read on</h3><p>{OTHER}</div>",
        f"<form><p>{OTHER}</form>",
    ]
    trailing_blocks = [
        f"<section class=comments><h2>What readers say</h2>{f'<p>{OTHER}' * 9}</section>",
        f"<section id=discussion>{f'<div><b>Ann</b><p>{OTHER}</div>' * 5}</section>",
        f"<div class=sidebar><h3>About</h3><p>{OTHER}</div><section id=related>{OTHER}</section>",
    ]
    for (first, *rest), inner, trailing, title_tag in product(
        bodies, inner_blocks, trailing_blocks, ["h1", "h2", ""]
    ):
        body = (
            f"<{title_tag}>Title</{title_tag}>" * bool(title_tag)
            + f"<p>{first}</p>{inner}"
        )
        body += "".join(f"<p>{line}</p>" for line in rest)
        html = (
            f"<header><h1>Site</h1><nav><ul>{LINKS}</ul></nav></header>"
            f"<{container}>{body}</{container.split()[0]}>{trailing}<footer>{OTHER}</footer>"
        )
        assert main_text(html, WEIGHTS) == " ".join(
            ["Title"] * bool(title_tag) + [first, *rest]
        ), html


def test_default_weights_match_fit_on_synthetic_sites(spark):
    examples = spark.createDataFrame(
        map(made_up_page, range(2000)), "html string, text string"
    )
    fitted = fit_block_weights(examples, prior=dict.fromkeys(DEFAULT_WEIGHTS, 0.0))
    assert fitted == pytest.approx(DEFAULT_WEIGHTS, abs=0.01)


def test_pairwise_penalties_reduce_errors_on_held_out_sites():
    pages = list(map(made_up_page, range(5000, 6000)))
    errors, errors_without_penalties = (
        sum(main_text(html, WEIGHTS, penalties) != text for html, text in pages)
        for penalties in (PairwisePenalties(), PairwisePenalties(0, 0))
    )
    assert errors < 0.1 * len(pages) and errors_without_penalties > 2 * errors


def test_ambiguous_block_takes_label_of_neighbours():
    link = "<p><a href=x>the same linked words</a>"
    between_paragraphs = main_text(f"<div><p>{ONE}{link}<p>{TWO}</div>", WEIGHTS)
    among_links = main_text(f"<div><p>{ONE}<p>{TWO}{link * 4}</div>", WEIGHTS)
    assert (between_paragraphs, among_links) == (
        f"{ONE} the same linked words {TWO}",
        f"{ONE} {TWO}",
    )


@settings(deadline=None)
@given(
    st.lists(
        st.sampled_from("<,>,</,/>,p,li,td,a,svg,div,nav,=,', ,hidden,id=ad".split(","))
    )
)
def test_malformed_html_does_not_raise(fragments):
    main_text("".join(fragments), WEIGHTS)


@given(
    st.lists(st.integers(-9, 9), min_size=7, max_size=7),
    st.lists(
        st.tuples(st.integers(0, 6), st.integers(0, 6), st.integers(0, 6)), max_size=14
    ),
)
def test_min_cut_finds_minimum_cost_labelling(unary_scores, edges):
    def cost(labels) -> tuple[int, int]:
        unary_cost = sum(
            abs(x)
            for x, label in zip(unary_scores, labels, strict=True)
            if label != (x > 0)
        )
        return unary_cost + sum(c for a, b, c in edges if labels[a] != labels[b]), sum(
            labels
        )

    min_cost = min(map(cost, product([False, True], repeat=7)))
    assert cost(label_by_min_cut(unary_scores, edges)) == min_cost


def test_handles_edge_case_rows_and_column_name_collisions(spark):
    rows = [(None, None, 1), (1, "", 1), (2, BODY, 1), (2, BODY, 1)]
    pages = spark.createDataFrame(rows, "page_id long, html string, text int")
    assert collect_sorted_tuples(extract_main_text(pages).drop("html")) == [
        (None, ""),
        (1, ""),
        *[(2, TEXT)] * 2,
    ]
    assert extract_main_text(pages.limit(0)).count() == 0


def test_fitted_weights_extract_held_out_pages_of_an_unusual_site(spark):
    def make_page(seed: int) -> tuple[int, str, str]:
        lines = random_words(seed, 6)
        boilerplate = " ".join(random_words(-seed, 40))
        content = "".join(f"<div>{line}</div>" for line in lines)
        return (
            seed,
            f"<div>{content}</div><div><p>{boilerplate}.</div>",
            " ".join(lines),
        )

    pages = spark.createDataFrame(
        list(map(make_page, range(80))), "n int, html string, text string"
    )
    held_out = pages.filter("n >= 60").withColumn("wanted", F.col("text"))
    weights = fit_block_weights(pages.filter("n < 60"))
    assert extract_main_text(held_out).filter("text = wanted").count() == 0
    assert (
        extract_main_text(held_out, weights=weights).filter("text = wanted").count()
        == 20
    )
    assert fit_block_weights(pages.limit(0)) == DEFAULT_WEIGHTS
