"""Test HTML line extraction, alignment and diff-based boilerplate removal on synthetic sites."""

import html
import random
import re
from functools import cache

import pytest

from panewise.llm.alignment import common_subsequence
from panewise.llm.html_lines import extract_page_lines
from panewise.llm.page_text import extract_main_text, select_main_lines
from panewise.llm.queries import page_main_text
from tests.comparing import records, rows_of

PAGE_SCHEMA = "page_id bigint, url string, html string"


def make_html_page(*lines: str) -> str:
    return "".join(f"<div>{line}</div>" for line in lines)


@pytest.mark.parametrize(
    ("page", "expected"),
    {
        "<p> a\n <b>b</b>c &amp;lt;&nbsp;&#233;<br>d<P>e": ["a bc &lt; é", "d", "e"],
        '<title>t</title><script>"</p>"</script><!-- <p>x -->a < b<a title="1>2">c': [
            "a < bc"
        ],
        "<nav><ul><li>x<li>y</ul></nav></div>a<p class='ad top'>x<p>b<footer>x": [
            "a",
            "b",
        ],
        "<header>x</header>y<article><header><h1>a</h1></header>b<button>x</button>c": [
            "a",
            "bc",
        ],
        '<article>a<div id="comments"><article>x</article></div><aside>x</aside>b': [
            "a",
            "b",
        ],
        '<body class="has-sidebar"><form><main>a</main>x</form>b<a href="': ["a", "b"],
        f"&#{'9' * 5_000};": ["�"],
    }.items(),
    ids=range(7),
)
def test_extracts_main_lines_from_html(page, expected):
    assert select_main_lines(extract_page_lines(page)) == expected


def test_alignment_is_longest_common_subsequence():
    @cache
    def lcs_length(a: str, b: str) -> int:
        if not a or not b:
            return 0
        if a[0] == b[0]:
            return 1 + lcs_length(a[1:], b[1:])
        return max(lcs_length(a[1:], b), lcs_length(a, b[1:]))

    rng = random.Random(0)
    for _ in range(100):
        left, right = (
            "".join(rng.choices("aaabcd", k=rng.randrange(50))) for _ in range(2)
        )
        indices, right_iter = common_subsequence(left, right), iter(right)
        assert indices == sorted(set(indices)) and all(
            left[i] in right_iter for i in indices
        )
        assert len(indices) == lcs_length(left, right)


def test_removes_lines_shared_with_nearest_page_on_same_host(corpus):
    many_lines = [f"line {i}" for i in range(20_000)]
    pages = [
        (1, "http://a.example/blog/1", make_html_page("Blog", "one", "Bye"), "one"),
        (
            2,
            "https://WWW.a.example/blog/2#top",
            make_html_page("Blog", "two", "Bye"),
            "two",
        ),
        (
            2,
            "https://WWW.a.example/blog/2#top",
            make_html_page("Blog", "two", "Bye"),
            "two",
        ),
        (
            3,
            "http://a.example/shop/1",
            make_html_page("Shop", "Bye", "three", "Cart"),
            "Bye\nthree",
        ),
        (
            None,
            "http://a.example/shop/2",
            make_html_page("Shop", "four", "Cart"),
            "four",
        ),
        (
            5,
            "http://a.example/shop/2?copy",
            make_html_page("Shop", "four", "Cart"),
            "four",
        ),
        (
            6,
            "http://a.example/shop/3",
            make_html_page("Shop", *many_lines, "Cart"),
            "\n".join(many_lines),
        ),
        (7, "http://b.example/blog/1", make_html_page("Blog", "alone"), "Blog\nalone"),
        (8, "http://c.example/1", "Menu<article><p>quote<p>x</article>", "quote\nx"),
        (9, "http://c.example/2", "Menu<article><p>quote<p>y</article>", "quote\ny"),
        (10, None, make_html_page("Blog", "nowhere"), "Blog\nnowhere"),
        (11, "http://a.example/blog/11", None, ""),
        (12, "no address", "", ""),
    ]
    result_df = extract_main_text(
        corpus([page[:3] for page in pages], PAGE_SCHEMA)
    ).filter("lines = 'lines'")
    assert rows_of(result_df.select("page_id", "text")) == rows_of(
        (p[0], p[3]) for p in pages
    )


def test_partner_selection_skips_any_number_of_duplicates(corpus):
    def make_row(url: str, *lines: str) -> tuple:
        return None, f"http://{url}", make_html_page("Menu", *lines, "Footer")

    pages = [make_row(f"a.example/a?utm={n}", "story") for n in range(5)]
    pages += [make_row("a.example/a?utm=2", "update"), make_row("a.example/b", "other")]
    pages += [
        make_row(f"b.example/a?utm={n}", "story", *["advert"] * abs(n - 3))
        for n in range(7)
    ]
    pages += [make_row("b.example/0", "far"), make_row("b.example/ab", "near")]
    pages += [make_row(f"c.example/a?utm={n}", "story") for n in range(3)]
    result_df = extract_main_text(corpus(pages, PAGE_SCHEMA)).select(
        "url", "text", "partner_path"
    )
    assert set(rows_of(result_df)) >= {
        ("http://a.example/a?utm=2", "update", "/a?utm=1"),
        ("http://b.example/a?utm=3", "story", "/ab"),
        *(
            (f"http://c.example/a?utm={n}", "Menu\nstory\nFooter", None)
            for n in range(3)
        ),
    }
    texts_df = result_df.filter("url LIKE 'http://a.%'").select("text")
    assert rows_of(texts_df) == [("other",), *[("story",)] * 5, ("update",)]


def test_diffs_pages_with_trust_markup_disabled(corpus):
    pages = [
        (n, f"http://a.example/{n}", f"<article>same</article><nav>{n}</nav>")
        for n in (1, 2)
    ]
    result_df = extract_main_text(corpus(pages, PAGE_SCHEMA), trust_markup=False)
    assert rows_of(result_df.select("text", "partner_path")) == [
        ("1", "/2"),
        ("2", "/1"),
    ]


def test_empty_input_returns_no_rows(corpus):
    assert extract_main_text(corpus([], PAGE_SCHEMA)).isEmpty()


def test_page_main_text_on_sample_data(spark, sample_dir):
    def extract_article(page: str) -> str:
        blocks = re.split(
            "</?(?:h1|p|br)>", re.search("<article>(.*)</article>", page, re.S)[1]
        )
        texts = (html.unescape(block.replace("<b>", "")).split() for block in blocks)
        return "\n".join(" ".join(words) for words in texts if words)

    expected = [
        (row["page_id"], extract_article(row["html"]))
        for row in records(sample_dir, "pages")
    ]
    result_df = page_main_text(spark, sample_dir).select("page_id", "text", "n_chars")
    assert rows_of(result_df) == rows_of(
        (page_id, text, len(text)) for page_id, text in expected
    )
