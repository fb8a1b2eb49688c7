"""Main text of pages: made-up layouts, broken markup, and articles whose marks are hidden."""

from __future__ import annotations

import random
import re
import time

import pytest

from tierline.llm.main_text import Weights, extract, learn, main_text

PLAIN = Weights({}, {})


@pytest.mark.parametrize(
    "page, text",
    [
        ("", ""),
        ("<p></p>", ""),
        ("just words", "just words"),
        ("<article><p>One &amp; two<br>three</p><p> four\n five</p></article>", "One & two three\nfour five"),
        ("<article><p>a<b>b</b>c &lt;p&gt; x < y</p></article>", "abc <p> x < y"),
        ("<nav><a href='/'>Home</a></nav><p>The story is told here.</p><footer>(c) us</footer>", "The story is told here."),
        ("<main><div class='cookie-notice'>We use cookies</div><p>Story</p><form>Name <input></form></main>", "Story"),
        ("<article><p>Story one</p><aside>More</aside><p>Story two</p></article>", "Story one\nStory two"),
        ("<p>A long story about words.</p><section id=comments><p>I like this story a lot, really</p></section>", "A long story about words."),
        ("<article><p>Never closed<p>Second <!-- a <b> comment --> part<script>var a='</p>'</script></article>", "Never closed\nSecond part"),
        ('<article><p title="a > b">Quoted</p></article><p class="ad">Buy<div>this', "Quoted"),
        ("<header><h1>Site</h1></header><article><header><h1>Title</h1></header><p>Text</p></article>", "Title\nText"),
        ("<article><ul><li>first entry<li>second entry</ul></article>", "first entry\nsecond entry"),
        ("<p>Text <!-- never closed <p>lost</p>", "Text"),
    ],
)
def test_layouts(page, text):
    assert main_text(page, PLAIN) == text


def _page(rng: random.Random, mark: str) -> tuple[str, str]:
    words = lambda n: " ".join("".join(rng.choices("abcdefgh", k=5)) for _ in range(n))
    links = "".join(f"<li><a href='/{i}'>{words(1)}</a></li>" for i in range(rng.randint(3, 15)))
    blocks = [words(rng.randint(1, 60)) for _ in range(rng.randint(1, 8))]
    body = "".join(f"<p>{b}</p>" for b in blocks)
    return f"<body><div><ul>{links}</ul></div><{mark}>{body}</{mark}><div><ul>{links}</ul></div></body>", "\n".join(blocks)


def test_articles_are_found_without_their_marks(spark):
    rng = random.Random(3)
    marked = [_page(rng, "article") for _ in range(200)]
    rows = [(i, "u", page) for i, (page, _) in enumerate(marked)]
    weights = learn(spark.createDataFrame(rows, "page_id bigint, url string, html string"))
    assert weights.words["p"] > 0 > weights.tags["a"]
    assert all(main_text(page, weights) == text for page, text in marked)
    hidden = [_page(rng, "div") for _ in range(200)]
    assert sum(main_text(page, weights) == text for page, text in hidden) >= 190


def test_odd_rows_and_clashing_columns(spark):
    rows = [(1, "a", None, 5), (1, "a", None, 5), (None, None, "<p>x y</p>", 6), (3, "b", "<article>é😀</article>", None)]
    pages = spark.createDataFrame(rows, "page_id bigint, url string, html string, n_chars int")
    got = sorted(map(tuple, extract(pages, learn(pages)).collect()), key=str)
    assert got == [(1, "a", "", 0), (1, "a", "", 0), (3, "b", "é😀", 2), (None, None, "x y", 3)]
    assert extract(pages.limit(0), learn(pages.limit(0))).count() == 0


@pytest.mark.parametrize("part", ["<!--", '<a href="', "<b>", "<p>", "<div></p>", "<script>", "x<", "&", "<b><hr>"])
def test_broken_pages_take_linear_time(part):
    start = time.perf_counter()
    main_text(part * 100_000, PLAIN)
    assert time.perf_counter() - start < 10
