"""Main text of invented pages whose articles are known."""

from __future__ import annotations

import random

import pytest

from hirelens.llm.main_text import extracted, main_text

from tests.llm.conftest import prose

MENU = "<nav><ul><li><a href='/a'>Home</a></li><li><a href='/b'>News</a></li></ul></nav>"
END = '<footer>&copy; Example, all rights</footer></body></html>'


def page(body: str, head: str = "<title>T</title><style>p{}</style><script>var a = '</p><p>';</script>") -> str:
    return f"<!DOCTYPE html><html lang=en><head>{head}</head><body>{body}{END}"


def article(seed: int) -> tuple[str, str]:
    """Markup of a heading and paragraphs, some left open, and the text they show."""
    rng = random.Random(seed)
    blocks = [" ".join(prose(seed * 100 + i, rng.randint(1, 60)).split()) for i in range(rng.randint(1, 8))]
    markup = f"<h1>{blocks[0]}</h1>" + "".join(
        rng.choice(["<p>{}</p>\n", "<p>{}", "<p><b>{}<br>", "<div><p> {}\n</p></div>"]).format(b) for b in blocks[1:])
    return markup, "\n".join(blocks)


@pytest.mark.parametrize("seed", range(12))
def test_articles_lose_what_surrounds_them(seed):
    markup, text = article(seed)
    extra = " ".join(prose(seed + 5000, 80).split())
    around = [
        MENU + f"<!-- <p>{extra} --><div class=ad>{extra}</div><article>{markup}</article>",
        f"<header><h1>Site</h1>{MENU}</header><aside>{extra}</aside><main>{markup}</main>",
        f"<div id='cookie-notice'><p>{extra}</p></div><article>{markup}<div class='share'>{extra}</div></article>",
        f"<article>{markup}<form action=x><label>{extra}<textarea>{extra}</textarea></form></article>",
        f"<article>{markup}</article><section id=comments><article class=comment><p>{extra}</article></section>",
        f"<div class='page has-sidebar'><article>{markup}</article><div class='sidebar'>{extra}</div></div>",
        f"<article>{markup}<ul><li><a href=1>{extra}</a><li><a href=2>More</a><li><a href=3>Next</a></ul></article>",
    ]
    for body in around:
        assert main_text(page(body)) == text


def test_pages_without_named_parts_are_scored():
    paragraphs = [" ".join(prose(i, 50).split()) for i in range(4)]
    story = "".join(f"<p>{p}</p>" for p in paragraphs)
    links = "".join(f"<p><a href={i}>{' '.join(prose(90 + i, 12).split())}</a></p>" for i in range(9))
    found = main_text(page(f"<div><div>{links}</div><div><h2>Title</h2><div>{story}</div></div></div>"))
    assert found == "\n".join(["Title", *paragraphs])


@pytest.mark.parametrize("html, text", [
    ("", ""), ("plain  text", "plain text"), ("<p>a &amp; b&nbsp;&nbsp;c &#8364;", "a & b c €"), ("<p>a<b>b</b> c<br>d</p>e", "ab c d\ne"),
    ("<article><p>kept</p><p>cut <a href='x", "kept\ncut"), ("<p title='a>b'>x</p><!-- open <p>y", "x"), ("a < b and <3", "a < b and <3"),
    ("<nav>menu</nav>", ""), ("<ul><li>one<li>two</ul>", "one\ntwo"), ("<p>x</p><script>if (a < b) '<p>no</p>'", "x"),
    ("<table><tr><td>a<td>b<tr><td>c</table>", "a\nb\nc"), ("<p hidden>no</p><p>yes</p>", "yes"), ("</p></div><p>x</b></p>", "x"),
])
def test_odd_markup(html, text):
    assert main_text(html) == text


def test_long_and_deep_pages_take_linear_time():
    assert main_text("<div>" * 50_000 + "deep") == "deep"
    assert main_text("<p>word " * 50_000).count("\n") == 49_999
    assert main_text("<!--" * 100_000) == ""
    assert main_text("<a b='" * 100_000) == ""


def test_every_page_has_a_row(spark):
    rows = [(1, "u", page("<article><p>One.</article>"), "x"), (1, "u", page("<article><p>One.</article>"), "x"),
            (2, None, None, None), (None, "v", "", "y")]
    schema = "page_id long, url string, html string, text string"
    found = extracted(spark.createDataFrame(rows, schema))
    assert sorted(map(tuple, found.collect()), key=str) == sorted(
        [(1, "u", "One.", 4), (1, "u", "One.", 4), (2, None, "", 0), (None, "v", "", 0)], key=str)
    assert extracted(spark.createDataFrame([], schema)).count() == 0
