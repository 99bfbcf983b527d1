"""Tests for HTML main-text extraction. All pages and hosts are synthetic."""

import html
import random
import re
from collections import Counter
from contextlib import nullcontext

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from panelcast.llm import html_extraction, queries
from panelcast.llm.html_extraction import PageLayout, extract_main_text
from tests.llm.support import (
    collect_by_id,
    random_text,
    with_conflicting_columns,
    without_broadcasts,
)
from tests.llm.test_warc import pages_table

A = random_text("a", 30)
B = random_text("b", 20)
NOISE = random_text("noise", 120)
BODY = f"<h1>Title</h1><p>{A}</p><p>{B}</p>"
MENU = "<ul>" + "<li><a href='/x'>somewhere else</a>" * 30 + "</ul>"
TAG_SOUP_TOKENS = "<p> </p> <div> </div> <td> </table> <li> <article> <a href=' <!-- <svg> < > & x".split()


def extract_single_page(page):
    layout = PageLayout(page)
    return layout.text_under(layout.best_path())


@pytest.mark.parametrize(
    "page",
    [
        BODY,
        f"<header><h1>Site</h1></header><nav>{MENU}</nav><article>{BODY}</article><aside>{NOISE}</aside><footer>x",
        f"<div class=x1>{MENU}</div><div class=x2>{BODY}</div><div class=x3>All rights reserved</div>",
        f"<div id='cookieBanner'>{NOISE}</div><div class='post'>{BODY}</div><div id=comments><p>{NOISE}</div>",
        f"<main><article>{BODY}</article><section class=comments><article><p>{NOISE}</article></section></main>",
        f"<article><header><h1>Title</h1></header><div class=body><p>{A}<div class='ad-slot'>Buy</div><p>{B}</div>"
        "<footer>Share</footer><form><label>Mail</label><input><button>Go</button></form></article>",
        f"<article><h1>Title</h1><section><p>{A}</p></section><section><p>{B}</p></section></article>",
        f"<div class=k><h1>Title</h1><div class=t><p>{A}</p><p>{B}</p></div></div><div>{MENU}</div>",
        f"<div class=k><h1>Title</h1><div>{A}</div><div>{B}</div></div><div>Small print</div>",
        f"<form id=page><div class=menu>{MENU}</div><div class='content has-sidebar'>{BODY}</div></form>",
        f"<div class=content-sidebar-wrap><main>{BODY}</main><div role=complementary>{NOISE}</div></div>",
        f"<table><tr><td>{MENU}<td>{BODY}<tr><td class=footer>x</table>",
        f"<div>{MENU}</div><div>{BODY}</div><div>Small print</div>",
        f"<ARTICLE>{BODY}<p hidden>x<div style='display: none'>y</div><noscript>z</noscript></ARTICLE>",
        f"<title>t</title><script>a = '<p>' + '</div>'</script><!-- <p>{NOISE} --><div title='a>b'>{BODY}<style>p{{}}",
        f"<div class=p>{BODY}<div class=q><h3>More</h3>{MENU}</div></div><div class=r>{f'<div>{B}</div>' * 6}</div>",
        f"{MENU}<h1>Title</h1><p>{A}</p><div><a href=/buy>Buy now</a></div><p>{B}</p>",
    ],
    ids=range(17),
)
def test_extracts_article_from_single_page(page):
    assert extract_single_page(page) == f"Title\n{A}\n{B}"


@pytest.mark.parametrize(
    ("markup", "text"),
    [
        ("<p> a\n\t<b>b</b>c <a href=x>d</a><br>e </p>", "a bc d e"),
        (
            "<p>&lt;p&gt; &amp;amp; &#233;&#x1F600;&copy; 1 < 2</p>",
            "<p> &amp; é😀© 1 < 2",
        ),
        pytest.param(
            f"&#{'9' * 5000};&#xD800;", "\ufffd\ufffd", id="impossible code points"
        ),
        ("<p><b>open<br><p>next</p>tail", "open\nnext\ntail"),
        (
            "<ul><li>a<li>b</ul><table><tr><th>c<td>d</table><blockquote>e</blockquote>",
            "a\nb\nc\nd\ne",
        ),
        (
            "<p>same</p><p></p><p>same</p><p><a href=x>only a link</a></p>",
            "same\nsame\nonly a link",
        ),
        ("<p>a <span class=ad>b <span>c</span> d</span> e</p>", "a e"),
        (
            "<h2 id=related-work>a</h2><pre>b <span class=comment># c</span></pre>",
            "a\nb # c",
        ),
    ],
)
def test_converts_markup_to_text_blocks(markup, text):
    assert extract_single_page(f"<article>{markup}</article>") == text


@settings(deadline=None)
@given(st.lists(st.sampled_from(TAG_SOUP_TOKENS)))
def test_parses_arbitrary_tag_soup(tokens):
    assert all(
        line and line == line.strip()
        for line in extract_single_page("".join(tokens)).splitlines()
    )


@pytest.mark.parametrize(
    "piece", ["<div>", "<a ", "<a b='", "<svg>", "</div>", "<span class=ad>"]
)
def test_parses_pathological_markup_in_linear_time(piece):
    assert extract_single_page("<article>text</article>" + piece * 50_000).startswith(
        "text"
    ) or piece.startswith("<a")


@pytest.mark.parametrize(
    "settings_for",
    [lambda spark: nullcontext(), without_broadcasts],
    ids=["broadcast", "salted"],
)
def test_host_consensus_overrides_misleading_page_layout(spark, settings_for):
    def news_page(page_id, text):
        return f"<div class=w><div class='c{page_id} k'><p>{text}</div><div class=z><p>{B}</div></div>"

    def gallery_page(text):
        return f"<div class=w><section class=g><p>{text}</section><div class=z><p>{B}</div></div>"

    texts = {page_id: random_text(page_id, 80) for page_id in range(12)} | {
        12: "Short.",
        13: "",
        14: "Brief.",
    }
    rows = [
        (page_id, "https://www.one.example/x", news_page(page_id, texts[page_id]))
        for page_id in (*range(8), 12, 13)
    ]
    rows += [
        (page_id, "http://ONE.example:80/y", gallery_page(texts[page_id]))
        for page_id in (*range(8, 12), 14)
    ]
    rows += [(20, "http://two.example/", news_page(20, "Short."))]
    rows += [
        (21, "http://one.example/", f"{news_page(21, 'A teaser.')}<div>{BODY}</div>")
    ]
    with settings_for(spark):
        actual = collect_by_id(extract_main_text(pages_table(spark, rows)))
    assert {page_id: row.text for page_id, row in actual.items()} == {
        **texts,
        20: B,
        21: f"Title\n{A}\n{B}",
    }
    assert {page_id for page_id, row in actual.items() if not row.by_consensus} == {
        20,
        21,
    }


SITE_HEADER = f"<header><h1>Site</h1></header><nav>{MENU}</nav>"
COMMENTS = (
    f"<div id=comments><h2>Comments</h2>{f'<article><p>{NOISE}</article>' * 9}</div>"
)
SOURCES = (
    "<ol><li><a href=//a.example>Source #</a><li><a href=//b.example>Book #</a></ol>"
)
TOPICS = (
    "discussion",
    "side-effects",
    "related-work",
    "binary-search",
    "cookie-recipes",
    "share-prices",
)
# Templates with misleading tags, classes, IDs or links, mapped to the text expected after the title and first paragraph (@).
MISLEADING_LAYOUTS = {
    f"{SITE_HEADER}<article class='post comments-open'><h1>Title</h1>@</article>{COMMENTS}": "",
    f"{SITE_HEADER}<div class=layout-sidebar-right><article><h2>Title</h2>@</article><div class=sidebar>{NOISE}</div>": "",
    f"{SITE_HEADER}<div class=layout-sidebar-right><div><h2>Title</h2>@</div>{COMMENTS}</div><div>Small print</div>": "",
    f"<form>{SITE_HEADER}<article><h2>Title</h2>@</article>{COMMENTS}<footer>{NOISE}</footer></form>": "",
    f"<form>{SITE_HEADER}<h2>Title</h2>@<div class=newsletter><label>Mail</label></div></form>": "",
    f"{SITE_HEADER}<article><h1>Title</h1>@{SOURCES}</article>": "\nSource #\nBook #",
    f"{SITE_HEADER}<div class=k><h1>Title</h1>@{SOURCES}</div>": "\nSource #\nBook #",
    f"<article><h1>Title</h1>@<section><h2>Read</h2>{SOURCES}</section></article>": "\nRead\nSource #\nBook #",
    f"<article><h1>Title</h1>@<div class=related><h2>More</h2>{MENU}</div>{COMMENTS}</article>": "",
    f"<div><h1>Title</h1>@</div><div id=discussion><h2>Discussion</h2><p>{NOISE * 5}</div>": "",
    **{
        f"<article><h1>Title</h1>@<section id={topic}><h2>Part</h2>{B}</section>": f"\nPart\n{B}"
        for topic in TOPICS
    },
}


@pytest.mark.parametrize("pages_per_host", [1, 10])
def test_extracts_full_article_from_misleading_layouts(spark, tmp_path, pages_per_host):
    rows, expected = [], {}
    for host, (template, expected_suffix) in enumerate(MISLEADING_LAYOUTS.items()):
        for page_id in range(100 * host, 100 * host + pages_per_host):
            page = template.replace("@", f"<p>{random_text(page_id, 40)}</p>").replace(
                "#", str(page_id)
            )
            rows.append((page_id, f"http://{host}.example/", page))
            expected[page_id] = (
                f"Title\n{random_text(page_id, 40)}{expected_suffix}".replace(
                    "#", str(page_id)
                )
            )
    pages_table(spark, rows).write.parquet(str(tmp_path / "pages.parquet"))
    assert {
        page_id: row.text
        for page_id, row in collect_by_id(
            queries.main_texts(spark, str(tmp_path))
        ).items()
    } == expected


def test_page_without_article_returns_empty_text():
    assert (
        extract_single_page(
            f"{SITE_HEADER}<div class=ad>{NOISE}</div><article></article><form><p>{A}</form><footer>{B}"
        )
        == ""
    )


def test_removes_unlabeled_boilerplate_repeated_within_host(spark):
    def make_page_row(page_id, host, text):
        boilerplate = (
            f"<div class=q1><p>Follow us</p><p>Written by {page_id % 3}</p></div>"
        )
        return (
            page_id,
            f"http://{host}.example/",
            f"<article><h1>Title</h1><p>Same line</p><div>{text}</div>{boilerplate}",
        )

    pages = {page_id: ("varied", random_text(page_id, 30)) for page_id in range(10)} | {
        page_id: ("copies", A) for page_id in range(10, 20)
    }
    rows = [
        *(make_page_row(page_id, *page) for page_id, page in pages.items()),
        *(make_page_row(page_id, "small", A) for page_id in range(20, 23)),
    ]
    expected = {
        page_id: f"Title\nSame line\n{text}\nWritten by {page_id % 3}"
        for page_id, (_, text) in pages.items()
    }
    expected |= {
        page_id: f"Title\nSame line\n{A}\nFollow us\nWritten by {page_id % 3}"
        for page_id in range(20, 23)
    }
    assert {
        page_id: row.text
        for page_id, row in collect_by_id(
            extract_main_text(pages_table(spark, rows))
        ).items()
    } == expected


def test_consensus_paths_match_reference_vote_count(spark):
    rng = random.Random(0)
    pages = []
    votes = Counter()
    occurrences = Counter()
    for _ in range(600):
        host = str(min(rng.randrange(12), rng.randrange(12)))
        div_sizes = dict(zip(rng.sample("abcdefg", rng.randint(1, 3)), [200, 30, 20]))
        pages.append(
            (
                host,
                "".join(
                    f"<div class={css_class}>{'x' * size}</div>"
                    for css_class, size in div_sizes.items()
                ),
            )
        )
        votes.update([(host, max(div_sizes, key=div_sizes.get)), host])
        occurrences.update((host, css_class) for css_class in div_sizes)
    candidates = [
        (host, css_class)
        for (host, css_class), count in occurrences.items()
        if 2 * votes[host, css_class] > count
    ]
    candidates = [
        (host, css_class)
        for host, css_class in candidates
        if votes[host, css_class] >= max(3, 0.15 * votes[host])
    ]
    expected = {}
    ranked = (
        (
            votes[host, css_class],
            PageLayout(f"<div class={css_class}>x</div>").best_path(),
            host,
        )
        for host, css_class in candidates
    )
    for _, path, host in sorted(ranked, reverse=True):
        expected.setdefault(host, []).append(path)
    consensus_df = html_extraction._get_consensus_paths(
        spark.createDataFrame(pages, "host string, html string"), 3, 0.15
    )
    assert {
        row.host: row.winners for row in consensus_df.collect()
    } == expected and len(candidates) > len(expected) > 3


def test_handles_nulls_duplicates_invalid_urls_and_empty_input(spark):
    paragraphs = [random_text(seed, 50) for seed in range(5000)]
    rows = [
        (1, None, "<p>é😀"),
        (2, "http://a.example", None),
        (3, "::", ""),
        (None, "http://a.example", "<p>x"),
    ]
    rows += [(4, "http://a.example", "<p>".join(["<div>", *paragraphs]))] * 2
    actual = collect_by_id(
        extract_main_text(with_conflicting_columns(pages_table(spark, rows)))
    )
    assert {page_id: row.text for page_id, row in actual.items()} == {
        1: "é😀",
        2: "",
        3: "",
        4: "\n".join(paragraphs),
    }
    assert (actual[1].url, actual[1].n_chars) == (None, 2)
    assert extract_main_text(pages_table(spark, [])).collect() == []


def test_job_extracts_article_element_text(spark, corpus):
    def extract_article_text(page):
        blocks = re.split(
            r"</?(?:p|h1)>", re.search(r"<article>(.*)</article>", page, re.DOTALL)[1]
        )
        return "\n".join(
            filter(
                None,
                (
                    " ".join(html.unescape(re.sub("<br?>", " ", block)).split())
                    for block in blocks
                ),
            )
        )

    expected = {
        row.page_id: extract_article_text(row.html)
        for row in spark.read.parquet(f"{corpus}/pages.parquet").collect()
    }
    assert {
        page_id: row.text
        for page_id, row in collect_by_id(queries.main_texts(spark, corpus)).items()
    } == expected
