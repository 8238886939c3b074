"""Main text of pages made up for the tests, and the linear scan against all stretches."""

from __future__ import annotations

import random
import time

import pytest

from widewright.llm import main_text as pages
from widewright.llm.main_text import Weights, extract_main_text, main_text, train_weights

WEIGHTS = Weights(0.9, {"li": -1.8, "a": -1.8, "ul": -1.8, "div": -1.2, "p": 0.0, "b": 0.0, "br": 0.0, "h1": 0.0, "i": 0.0})

BODY = "One two three four five six seven eight nine ten eleven twelve."


@pytest.mark.parametrize("source, want", [
    ("", ""),
    ("   \n ", ""),
    ("just words &amp; signs, 1 < 2", "just words & signs, 1 < 2"),
    ("<article><h1>A&nbsp;title</h1><p>First\n  line<br>second <b>bo</b>ld</p></article>", "A title First line second bold"),
    ("<title>T</title><nav><a href=x>Home</a></nav><main><p>Text</p></main><footer>Foot</footer>", "Text"),
    # A list at the end of a marked article stays, an advert or a form within it goes.
    ("<article><p>Text</p><div class='ad-box'>Buy now</div><form>Name <input></form><ul><li><a>one</a><li><a>two</a></ul></article>", "Text one two"),
    # Comments may be longer than the article, and marked as articles themselves.
    (f"<main><article><p>Short.</p></article><section id=comments><article class=comment>{BODY * 5}</article></section></main>", "Short."),
    ("<article><header><h1>Title</h1></header><p>Text</p><footer>Tags</footer></article>", "Title Text"),
    # No marks: the stretch is found by its words and tags.
    (f"<div><ul><li><a>Home</a></li><li><a>News</a></li></ul></div><div id=x><p>{BODY}</p><p>{BODY}</p></div><div><a>More</a><a>Less</a></div>",
     f"{BODY} {BODY}"),
    (f"<div class=cookie-notice>We use cookies {BODY}</div><div class='page has-sidebar'><p>{BODY}</p><aside>Side</aside><p>End of the text.</p></div>",
     f"{BODY} End of the text."),
    ("<article><p>a<!-- no --><script>if (a < b) '</p>'</script><style>p{}</style>b</p><p hidden>c</p></article>", "ab"),
    ("<article><p>open <p>elements <b>and <i>no ends", "open elements and no ends"),
    ("<article><p class=ad>Buy<p>Text</article>", "Text"),
    ('<article><p title="a > b">quoted</p><p title="open>rest</p></article>', "quoted rest"),
    ("<ARTICLE><P>&lt;p&gt; &#233;&eacute; &unknown;</P></ARTICLE>", "<p> éé &unknown;"),
    ("<article><table><tr><td>a<td>b<tr><td>c</table></article>", "a b c"),
])
def test_pages(source, want):
    assert main_text(source, WEIGHTS) == want


def test_scan_equals_all_stretches():
    rng = random.Random(4)
    for _ in range(300):
        n = rng.randrange(1, 9)
        scores, gaps = [rng.choice([0, 1, 3, 5]) for _ in range(n)], [-rng.choice([0, 1, 4, 9]) for _ in range(n)]

        def total(start, stop):
            return sum(scores[start:stop]) + sum(gaps[start + 1:stop])

        best = max(total(i, j) for i in range(n) for j in range(i + 1, n + 1))
        found = pages._best_stretch(scores, gaps)
        assert best <= 0 or total(*found) == best


@pytest.mark.parametrize("source", [
    "<b>" * 200_000 + "x", "<p><b>" * 100_000, "<div class=a>" * 50_000 + "x" + "</div>" * 50_000, "<!-- " * 100_000, "<" * 300_000,
    "<a '" * 100_000, "</b>" * 200_000, "<i>a</b></i>" * 50_000, "<script>" * 100_000, "word " * 400_000,
])
def test_time_grows_with_the_length(source):
    start = time.perf_counter()
    main_text(source, WEIGHTS)
    pages._count(source)
    assert time.perf_counter() - start < 20


def page(i):
    return (f"<html><body><div class='menu{i}'><ul><li><a>Home</a></ul></div><div class=zone>Buy this thing now {i}</div>"
            f"<article><h1>Title {i}</h1><p>{BODY}</p></article></body></html>")


def test_weights_are_learned_from_marked_pages(spark):
    rows = [(i, page(i), "kept") for i in range(60)]
    # The same layout without the mark, an empty and a missing page.
    rows += [(60, page(60).replace("article>", "div>"), "kept"), (61, "", None), (62, None, None)]
    df = spark.createDataFrame(rows, "id long, html string, `my.text` string").repartition(3)
    weights = train_weights(df)
    assert weights.word > 0 and weights.tags["a"] < 0 and "zone" in weights.dull_names
    got = {r.id: r for r in extract_main_text(df, weights).collect()}
    assert [got[i].text for i in range(61)] == [f"Title {i} {BODY}" for i in range(61)]
    assert got[61].text == got[62].text == "" and got[3]["my.text"] == "kept" and got[62].html is None
    assert train_weights(df.where("id > 60")) == Weights()
    assert extract_main_text(df.limit(0)).collect() == []
