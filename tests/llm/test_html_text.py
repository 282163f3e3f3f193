"""Test main text extraction from HTML. All pages are synthetic, and some are intentionally malformed."""

import re
from html import unescape

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from hypothesis import given
from hypothesis import strategies as st

from rosterflow.llm import jobs
from rosterflow.llm.html_text import extract_main_text, find_dense_text_ranges
from tests.llm.samples import read_column_by_key

ARTICLE_TEXT = (
    "The river rose overnight and the town woke to find its bridges gone. " * 4
    + "Nobody was hurt."
)
NAV_LINKS_HTML = "".join(f"<li><a href='/{n}'>Section number {n}</a>" for n in range(8))
SOURCE_LIST_HTML = (
    "<ul>"
    + "".join(f"<li><a href='/{n}'>Source {n}</a></li>" for n in range(4))
    + "</ul>"
)
SOURCE_LIST_TEXT = "\n\n".join(f"Source {n}" for n in range(4))
CASES = {
    **{
        f"links amid short paragraphs of {tag}": (
            f"<{tag}><h1>Flood</h1><p>In short.</p>{SOURCE_LIST_HTML}<p>{ARTICLE_TEXT}</p>{SOURCE_LIST_HTML}<p>The end.</p></{tag}><p>© 2031",
            f"Flood\n\nIn short.\n\n{SOURCE_LIST_TEXT}\n\n{ARTICLE_TEXT}\n\n{SOURCE_LIST_TEXT}\n\nThe end.",
        )
        for tag in ("article", "div")
    },
    "sections named in part like furniture": (
        f"<article><p>{ARTICLE_TEXT}</p><h2 id=market-share>Share</h2><section id=social-impact><p>Large.</p></section>"
        "<div class=ad-leaderboard>Buy now</div><div class=share-buttons><p>Tell a friend</p></div>"
        "<section id=related-work><ul><li>An earlier flood</ul></section></article>",
        f"{ARTICLE_TEXT}\n\nShare\n\nLarge.\n\nAn earlier flood",
    ),
    "article open for comments": (
        "<article class='post comments-open'>Bare<p>Text</article>",
        "Bare\n\nText",
    ),
    "division in a wrapper": (
        f"<div class=content-sidebar-wrap><div>{ARTICLE_TEXT}</div><div class=sidebar>{ARTICLE_TEXT}</div></div><div>© 2031</div>",
        ARTICLE_TEXT,
    ),
    "division in a form": (
        f"<form><nav>Menu</nav><div><p>{ARTICLE_TEXT}</p></div><div><p>© 2031</p></div></form>",
        ARTICLE_TEXT,
    ),
    "only a form": (
        "<form><p>Your name<input></p><p>Your password<input></p></form>",
        "",
    ),
    "form amid a plain story": (
        f"<p>{ARTICLE_TEXT}</p><form><p>Sign up</p></form><p>{ARTICLE_TEXT}</p>",
        f"{ARTICLE_TEXT}\n\n{ARTICLE_TEXT}",
    ),
    "caption between surges": (
        f"<p>{ARTICLE_TEXT}<figure><p>A map</figure><p>{ARTICLE_TEXT}",
        f"{ARTICLE_TEXT}\n\nA map\n\n{ARTICLE_TEXT}",
    ),
    "button amid words": (
        "<article><p>Read <button>Share</button>on</p></article>",
        "Read on",
    ),
    "nothing": (None, ""),
    "only markup": (
        "<html><head><title>T</title></head><body><nav>Home</nav></body></html>",
        "",
    ),
    "no markup": ("just  text", "just text"),
    "plain layout": (
        f"<div><div>Daily News</div><div><ul>{NAV_LINKS_HTML}</ul></div></div>"
        f"<div><div><h1>Flood</h1><p>{ARTICLE_TEXT}</p><p>Yes.</p><p>{ARTICLE_TEXT}</p></div></div>"
        "<div><div>All rights reserved, 2031.</div></div>",
        f"Flood\n\n{ARTICLE_TEXT}\n\nYes.\n\n{ARTICLE_TEXT}",
    ),
    "two surges": (
        f"<p>{ARTICLE_TEXT}</p><ul>{NAV_LINKS_HTML}</ul><p>{ARTICLE_TEXT}</p>",
        f"{ARTICLE_TEXT}\n\n{ARTICLE_TEXT}",
    ),
    "paragraphs as divisions": (
        f"<div>{ARTICLE_TEXT}</div><div>End.</div>",
        f"{ARTICLE_TEXT}\n\nEnd.",
    ),
    "furniture": (
        f"<body class='sidebar'><header>Site</header><div id=cookie-notice>{ARTICLE_TEXT}</div><div class='has-sidebar'>"
        "<article><header><h1>Title</h1></header><p>One.</p><div class='ad top'><div>Buy</div>now</div><p>Two.</p>"
        f"<form><p>Sign up</form><section class='comments'><article><p>{ARTICLE_TEXT}</article></section><p hidden>No</p>"
        f"</article><aside>{ARTICLE_TEXT}</aside></div><footer>{ARTICLE_TEXT}</footer>",
        "Title\n\nOne.\n\nTwo.",
    ),
    "references and white space": (
        "<article><p>A &amp;lt; b&eacute;&#x41; <b>bo</b>ld\n\t <a href='x>y'>link</a><br>1 < 2 &lt;p&gt;</article>",
        "A &lt; béA bold link 1 < 2 <p>",
    ),
    "scripts and comments": (
        '<P>a<SCRIPT>var t="</p>";</SCRIPT><!-- <p>no --> b<style>p{}</style><p>c',
        "a b\n\nc",
    ),
    "linked heading": (
        f"<article><h1><a href=/>Title</a></h1><p>Text<ul>{NAV_LINKS_HTML}</ul></article>",
        "Title\n\nText",
    ),
    "page inside a form": ("<form><nav>Menu</nav><main><p>Text</main></form>", "Text"),
    "article inside a form": (
        "<form><nav>Menu</nav><article><h1>Title</h1><p>Text</article></form>",
        "Title\n\nText",
    ),
    "wrapper named like furniture": (
        f"<div>Daily News</div><div class='content-sidebar-wrap'><article><h1>Flood</h1><p>{ARTICLE_TEXT}</p>"
        f"<div class=ad>Buy</div></article><div id=comments><article><p>{ARTICLE_TEXT}</article></div><div>Tags</div></div>",
        f"Flood\n\n{ARTICLE_TEXT}",
    ),
    "teaser beside a plain story": (
        f"<p>{ARTICLE_TEXT}</p><aside><article><h1>Next</h1><p>More</article></aside>",
        ARTICLE_TEXT,
    ),
    "only reader comments": (
        f"<h1></h1><div id=comments><article><p>{ARTICLE_TEXT}</article></div>",
        "",
    ),
    "never closed": ("<article></div><p>kept<script>lost", "kept"),
    "huge reference": (f"<p>&#{'9' * 5000}; &#{'0' * 5000}65;", "\ufffd A"),
    "deep and long": (
        "<article>" + "<div><b>word</i> " * 30_000,
        "\n\n".join(["word"] * 30_000),
    ),
    "endless tag": ("<p>text" + "<a b='" * 50_000, "text"),
}


@pytest.fixture(scope="module")
def extracted(spark) -> dict:
    rows = [(None, name, html, "extra", 0) for name, (html, _) in CASES.items()] * 2
    pages = spark.createDataFrame(
        rows, "page_id long, url string, html string, text string, n_chars int"
    )
    result_df = extract_main_text(pages)
    assert result_df.count() == len(rows)
    return {row.url: (row.text, row.n_chars) for row in result_df.collect()}


@pytest.mark.parametrize("case", CASES)
def test_extracts_main_text(extracted, case):
    assert extracted[case] == (CASES[case][1], len(CASES[case][1]))


@given(
    st.lists(st.sampled_from([0] * 6 + [1, 1, 2, 30, 90, 400]), max_size=40),
    st.integers(1, 4),
)
def test_dense_text_ranges_match_naive_sliding_window(weights, window):
    def is_connected(line_a: int, line_b: int) -> bool:
        return all(
            sum(weights[line : line + window])
            for line in range(min(line_a, line_b), max(line_a, line_b) + 1)
        )

    window_sums = {
        line: sum(weights[line : line + window])
        for line, weight in enumerate(weights)
        if weight > 1
    }
    peaks = [
        line
        for line, total in window_sums.items()
        if total >= 200 or 2 * total >= max(window_sums.values())
    ]
    text_lines = [
        line
        for line in window_sums
        if peaks[0] < line < peaks[-1]
        or any(is_connected(line, peak) for peak in peaks)
    ]
    expected = {
        line
        for first in text_lines
        for last in text_lines
        if is_connected(first, last)
        for line in range(first, last + 1)
    }
    assert [
        line
        for line_range in find_dense_text_ranges(weights, window, 200)
        for line in line_range
    ] == sorted(expected)


def article(html: str) -> str:
    blocks = re.split(
        "</?(?:p|h1)>", re.search("<article>(.*)</article>", html, re.DOTALL)[1]
    )
    return "\n\n".join(
        filter(
            None,
            (
                " ".join(unescape(re.sub("<.*?>", "", block)).split())
                for block in blocks
            ),
        )
    )


def test_extracts_all_article_blocks_from_corpus_pages(spark, corpus):
    expected = {
        page_id: article(html)
        for page_id, html in read_column_by_key(
            corpus, "pages", "page_id", "html"
        ).items()
    }
    assert {
        row.page_id: row.text for row in jobs.page_texts(spark, corpus).collect()
    } == expected


def test_removes_boilerplate_by_text_density_without_semantic_markup(
    spark, corpus, tmp_path
):
    pages = read_column_by_key(corpus, "pages", "page_id", "html")
    generic_html = [
        re.sub(r"<(/?)(nav|article|footer|div class=\"ad\")>", r"<\1div>", html)
        for html in pages.values()
    ]
    pq.write_table(
        pa.table({"page_id": list(pages), "url": generic_html, "html": generic_html}),
        tmp_path / "pages.parquet",
    )
    exact_matches = [
        row.text == article(pages[row.page_id])
        for row in jobs.page_texts(spark, str(tmp_path)).collect()
    ]
    assert sum(exact_matches) > 0.95 * len(pages)


def test_empty_input_returns_no_rows(spark):
    assert (
        extract_main_text(
            spark.createDataFrame([], "page_id long, url string, html string")
        ).collect()
        == []
    )
