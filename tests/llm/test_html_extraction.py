"""Tests for main-text extraction on synthetic websites."""

import random

import pytest

from tallymart.llm.html_blocks import parse_blocks
from tallymart.llm.html_extraction import extract_main_text
from tallymart.sources.literals import create_literal_df
from tests.compare import assert_same_rows
from tests.llm.corpus import generate_words, with_conflicting_columns


def run_extraction(spark, rows):
    pages_df = with_conflicting_columns(
        create_literal_df(
            spark, rows, "page_id long, url string, html string"
        ).repartition(3)
    )
    return extract_main_text(pages_df)


@pytest.mark.parametrize(
    ("page", "expected"),
    [
        ("<P>a <b>b</b>c<br>d\n\t e&nbsp;&amp;lt;&#233;<p>f", ["a bc d e &lt;é", "f"]),
        (
            '<title>t</title><script>x = "</p><p>y"</script><style>p{}</style><!-- <p>no -->yes',
            ["yes"],
        ),
        ("<p title='a > b'>1 < 2</i></div>", ["1 < 2"]),
        (
            '<p class="ad">buy<p>text <span class="shareButton">share</span>goes on',
            ["text goes on"],
        ),
        (
            "<header>site</header><article><header><h1>title</h1></header><footer>tags</footer></article>",
            ["title"],
        ),
        (
            '<div class="has-sidebar download"><ul><li hidden>a<li>b</ul><div id="comments"><p>c</div></div>',
            ["b"],
        ),
        ("<form><main>text</main>search</form><script>never closed", ["text"]),
        ("<div>" * 20_000 + "deep" + "</p>" * 20_000 + "<a " * 20_000, ["deep"]),
    ],
    ids=lambda value: str(value)[:24],
)
def test_parse_blocks_handles_malformed_html(page, expected):
    assert [
        block.text for block in parse_blocks(page) if not block.is_marked_aside
    ] == expected


def test_removes_unmarked_boilerplate_repeated_within_host(spark):
    rng = random.Random(8)
    quote = "A line that a few articles quote from each other."
    cookie_notice = "This site stores small files on your device."
    donation_prompt = "Support our work with a small monthly gift."
    articles = [
        ["Summary", " ".join(generate_words(rng, 40)), *[quote] * (page_id < 2)]
        for page_id in range(6)
    ]
    articles += [articles[3]] * 30

    def render_page(blocks):
        body = "".join(f"<p>{block}</p>" for block in [*blocks, donation_prompt])
        return f"<div><div>Home</div><div>News</div><div>About us</div></div><div>{body}</div><div>{cookie_notice}</div>"

    rows = [
        (page_id, f"https://Site.example/{page_id}", render_page(blocks))
        for page_id, blocks in enumerate(articles)
    ]
    rows.append(
        (
            99,
            "https://other.example/",
            f"<div><p>{'own words ' * 9}end</div><div>{cookie_notice}</div>",
        )
    )
    expected = [
        (page_id, "\n\n".join(blocks), 5, 0) for page_id, blocks in enumerate(articles)
    ]
    expected.append((99, f"{'own words ' * 9}end\n\n{cookie_notice}", 0, 0))
    assert_same_rows(
        run_extraction(spark, rows).select(
            "page_id", "text", "n_covered_blocks", "n_marked_blocks"
        ),
        expected,
    )


def test_handles_edge_case_rows(spark):
    paragraphs = [f"paragraph {i}" for i in range(30_000)]
    single_article_html = "<nav>menu</nav><div>teaser</div><article><h1>A</h1><p>B</article><footer>legal</footer>"
    cases = [
        *[(1, "http://a.example/", single_article_html, "A\n\nB")] * 2,
        (None, None, "plain text", "plain text"),
        (None, "no url", None, ""),
        (2, "", "", ""),
        (2, "http://b.example", "<p>".join(paragraphs), "\n\n".join(paragraphs)),
    ]
    result_df = run_extraction(spark, [case[:3] for case in cases]).select(
        "page_id", "url", "text"
    )
    assert_same_rows(
        result_df, [(page_id, url, text) for page_id, url, _, text in cases]
    )


def test_handles_empty_input(spark):
    assert run_extraction(spark, []).isEmpty()
