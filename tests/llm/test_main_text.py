"""Tests for main text extraction. All pages, sites and reader comments are synthetic."""

import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from shotspark.llm import main_text
from shotspark.llm.corpus import read_corpus_table
from shotspark.llm.html_blocks import FRAME, extract_blocks
from shotspark.llm.main_text import (
    TemplateRule,
    extract_main_text,
    count_pages_per_token,
)
from shotspark.llm.queries import page_texts
from shotspark.llm.ragged import Ragged
from shotspark.llm.words import Words
from tests.comparing import assert_rows
from tests.llm.corpora import random_text, table

PAGES_SCHEMA = "page_id bigint, url string, html string"
SEMANTIC_HTML_TEMPLATE = """<!DOCTYPE html><html><head><title>Title</title><style>p{{margin:0}}</style></head>
<body class="has-sidebar"><header><h1>Site</h1></header><nav><a href="/">Home</a></nav>
<div id="cookie-notice">We use cookies</div><script>var end = "</p>";</script><main>
<article><header><h1>{title}</h1><span>By {title}</span></header>{body}<div class="ad">Buy</div>
<form><label>Mail</label></form><section class="comments"><article><p>{title}?</p></article>
</section></article><div>More {title}</div></main><aside>Aside</aside><footer>&copy;</footer>"""


def make_nonsemantic_site(host, num_pages):
    """Yield pages without semantic markup, whose boilerplate is detectable only by repetition."""
    for n in range(num_pages):
        article_id = min(n, num_pages - 2)
        paragraphs = [
            random_text(f"{host}{article_id}-{part}", 30) for part in range(3)
        ]
        paragraphs += [random_text("a quote that a few articles share", 20)] * (
            n % 10 == 0
        )
        menu, advert, legal = (
            random_text(host, 8),
            random_text(f"advert {n % 8}", 12),
            random_text("legal", 15),
        )
        body = "".join(f"<p>{text}" for text in [*paragraphs, legal])
        html = f"<div>{menu}</div><center>{advert}</center><div>{body}</div><div>{legal} {n}</div>"
        yield n, f"https://{host.upper() if n % 2 else host}:80/{n}", html, "\n\n".join(
            paragraphs
        )


def make_semantic_site(num_pages):
    for n in range(num_pages):
        title = random_text(f"title {n // 2}", 6)
        text = random_text(f"text {n // 2}", 40)
        body = f"<p>{text}</p><p>Tell all your friends about this page.</p>"
        html = SEMANTIC_HTML_TEMPLATE.format(title=title, body=body)
        yield 100 + n, f"http://marked.test/{n}", html, f"{title}\n\n{text}"


@pytest.mark.parametrize("shard_bytes", [2**20, 4_000])
def test_removes_boilerplate_and_keeps_articles_at_any_shard_size(spark, shard_bytes):
    long_text = random_text("long", 100_000)
    menu_text = random_text("one.test", 8)
    pages = [
        *make_nonsemantic_site("one.test", 24),
        *make_nonsemantic_site("two.test", 16),
        *make_semantic_site(6),
    ]
    pages += [
        (200, None, f"<p>{menu_text}", menu_text),
        (201, None, f"<p>{menu_text}<p>b", f"{menu_text}\n\nb"),
    ]
    pages += [(202, "http://null.test", None, ""), (203, "not a url", "", "")]
    pages += [
        (
            None,
            "http://long.test",
            SEMANTIC_HTML_TEMPLATE.format(title="T", body=long_text),
            f"T\n\n{long_text}",
        )
    ] * 2
    rule = TemplateRule(article_notices=True, shard_bytes=shard_bytes)
    result_df = extract_main_text(
        table(spark, [page[:3] for page in pages], PAGES_SCHEMA), rule
    )
    assert_rows(
        result_df.drop("n_shared"),
        [(page_id, url, text) for page_id, url, _, text in pages],
    )


def plain_page(n, before="", after=""):
    text = random_text(f"story {n}", 60)
    html = f"<div>{before}</div><section><p>{text}</section><center>{after}</center>"
    return n, f"http://large.test/{n}", html, text


def assert_texts(spark, pages, rule=TemplateRule()):
    result_df = extract_main_text(
        table(spark, [page[:3] for page in pages], PAGES_SCHEMA), rule
    )
    assert_rows(
        result_df.drop("n_shared"),
        [(page_id, url, text) for page_id, url, _, text in pages],
    )


def test_removes_boilerplate_from_small_section_of_large_host(spark):
    section_pages = [
        plain_page(n, random_text("menu", 8), random_text(f"advert {n % 3}", 12))
        for n in range(15)
    ]
    assert_texts(spark, [*section_pages, *map(plain_page, range(15, 2_000))])


@pytest.mark.parametrize("shard_bytes", [2**20, 3_500])
def test_boilerplate_must_appear_on_at_least_two_pages(spark, shard_bytes):
    pages = [plain_page(n, random_text(f"menu {n // 2}", 8)) for n in range(280)]
    for n in range(280, 300):
        note = random_text(f"note {n}", 8)
        *page, text = plain_page(n, note, note)
        pages.append((*page, f"{note}\n\n{text}\n\n{note}"))
    assert_texts(spark, pages, TemplateRule(shard_bytes=shard_bytes))


@settings(max_examples=200, deadline=None, database=None)
@given(st.lists(st.text("abc", max_size=14), min_size=1, max_size=6), st.integers(1, 4))
def test_suffix_array_page_counts_match_brute_force(pages, width):
    ngrams_by_page = [
        [page[i : i + width] for i in range(len(page) - width + 1)] for page in pages
    ]
    page_counts = Counter(ngram for ngrams in ngrams_by_page for ngram in set(ngrams))
    expected = [
        max(
            (page_counts[ngram] for ngram in ngrams[max(i - width + 1, 0) : i + 1]),
            default=1,
        )
        for page, ngrams in zip(pages, ngrams_by_page, strict=True)
        for i in range(len(page))
    ]
    words = Words.split(Ragged.of_texts(pa.array([" ".join(page) for page in pages])))
    assert count_pages_per_token(words, width).tolist() == expected


def test_nonsemantic_pages_require_suffix_array(spark, data_dir, tmp_path, monkeypatch):
    pages = []
    for page in read_corpus_table(spark, str(data_dir / "sf0.01"), "pages").take(40):
        article_html = re.sub("(?s).*</h1>|</article>.*", "", page.html)
        html = f"<div>{random_text('menu', 9)}</div><div>{article_html}</div><div>{random_text('legal', 12)}</div>"
        text = "\n\n".join(block.text for block in extract_blocks(article_html))
        pages.append((page.page_id, "http://plain.test/", html, text))
    table(spark, [page[:3] for page in pages], PAGES_SCHEMA).write.parquet(
        f"{tmp_path}/pages.parquet"
    )

    def count_correct_extractions():
        text_by_page_id = dict(
            page_texts(spark, str(tmp_path)).select("page_id", "text").collect()
        )
        return sum(text_by_page_id[page[0]] == page[3] for page in pages)

    assert count_correct_extractions() == len(pages)
    monkeypatch.setattr(
        main_text, "permuted_lcp", lambda symbols, order: np.zeros_like(order)
    )
    assert count_correct_extractions() == 0


@pytest.mark.parametrize(
    ("tag", "asked", "stays"),
    [("div", False, False), ("article", True, False), ("article", False, True)],
)
def test_layout_wide_notice_is_handled_consistently_across_hosts(
    spark, tag, asked, stays
):
    def make_page(host, n, layout_html, notice=""):
        text = random_text(f"{host} {n}", 50)
        expected = f"{text}\n\n{notice}" if notice and stays else text
        return (
            n,
            f"http://{host}.test/",
            f"{layout_html}<{tag}><p>{text}<p>{notice}</{tag}>",
            expected,
        )

    notice = random_text("notice", 10)
    menu = "<nav>Home</nav>"
    pages = [
        make_page(size, n, menu, notice)
        for size in (2, 4, 5, 2_000)
        for n in range(size)
    ]
    pages += [make_page("mixed", n, menu) for n in range(50)]
    pages += [
        make_page("mixed", n, "<aside>Sport</aside>", notice) for n in range(50, 54)
    ]
    assert_texts(spark, pages, TemplateRule(article_notices=asked))


def test_keeps_article_despite_misleading_wrappers_and_teasers(spark):
    article = random_text("story", 40)
    extra_text = random_text("more", 20)
    comment_thread = f"<article><p>{random_text('thread', 60)}</article>" * 9
    full_text = f"{article}\n\n{extra_text}"
    cases = {
        f"<div class='layout sidebar-right'><article><p>{article}</article><p class=ad>Buy": article,
        f"<div class=widget><article><p>{article}</article></div><div class=widget>{extra_text}": article,
        f"<form><div><p>{article}<p>{extra_text}</div><label>Mail</label></form>": full_text,
        f"<article class='post comments-open'><p>{article}</article>": article,
        f"<article><p>{article}<section id=discussion><p>{extra_text}</section></article>": full_text,
        f"<article><p>{article}<h2 id=related-work>{extra_text}</h2></article>": full_text,
        f"<article><p>{article}<p><span class=hljs-comment>{extra_text}</span></article>": full_text,
        f"<article><p>{article}<pre><span class=comment>{extra_text}</span></pre></article>": full_text,
        f"<article><p>{article}<section><h2>Comments</h2><p>Wow</section><p>{extra_text}": full_text,
        f"<article><p>{article}<h2>Comments</h2><h3>Al</h3><p>Wow<h2>{extra_text}</h2></article>": full_text,
        f"<main><p>{article}</main><article><p>{random_text('teaser', 9)}</article>": article,
        f"<title-bar></title-bar><article><p>{article}</article>": article,
        f"<article><p>&#{'1' * 5_000};{article}</article>": f"\ufffd{article}",
        f"<div><p>{article}</div><div id=comments>{comment_thread}</div>": article,
        f"<nav>{article}</nav><article></article><div class=ad>{extra_text}</div>": "",
        f"<article><p>Brief</p><div class=ad>{article}</div></article>": "Brief",
        "<main><p>one side</main><article><p>too even</article>": "too even",
    }
    assert_texts(
        spark, [(n, f"http://{n}.test/", *case) for n, case in enumerate(cases.items())]
    )


def test_empty_input_returns_no_pages(spark):
    assert_rows(extract_main_text(table(spark, [], PAGES_SCHEMA)), [])


@pytest.mark.parametrize(
    ("html", "blocks"),
    [
        (
            "<p>a &amp;\n b&#233;&nbsp;<b>c</b>d<br>e<p><i>f<br><p>g",
            ["a & bé cd e", "f", "g"],
        ),
        (
            "<div>a<br> <br>b<ul><li>c<li>d</ul>e</span></div>",
            ["a", "b", "c", "d", "e"],
        ),
        ("<p title='x>y'>a<!-- <p>b --><![if c]><span hidden>d</span> < e", ["a < e"]),
        ("<p class='ad'>a<p>b<span class='share-button'>c</span>", ["b"]),
        (
            "<div><a href='/'>Home</a> | <a href='/a'>About</a></div><p>See <a>it</a>",
            ["See it"],
        ),
        ("<form><main><p>a</p><h3>2 Comments</h3><p>b</p></main></form>", ["a"]),
        ("<div>" * 5_000 + "deep", ["deep"]),
    ],
    ids=["inline", "nested", "unseen", "classes", "links", "comments", "deep"],
)
def test_extracts_content_blocks_from_html(html, blocks):
    assert [
        block.text for block in extract_blocks(html) if block.place != FRAME
    ] == blocks
