"""Article texts of small pages, all made up for the test."""

import pytest

from pyspark.sql import functions as F

from paymart.llm.main_text import article_text, main_text

_AROUND = """<!DOCTYPE html><html><head><title>Site &amp; more</title><style>p{}</style><script>var t="</p>";</script></head><body>
<header><h1>The Site</h1></header><nav><ul><li><a href=/>Home</a><li><a href=/n>News</a></ul></nav>
<div class="cookie-notice">We use cookies for very many and quite long reasons that nobody reads.</div><!-- ad --><div class="ad">Buy!</div>
%s<aside>Also read this long story about something else entirely.</aside><form><label>Mail</label><input><button>Go</button></form>
<section id="comments"><article><p>First! A long comment by a reader who has much to say about this.</p></article></section>
<footer>&copy; Site</footer></body></html>"""


@pytest.mark.parametrize("article, text", [
    ("<article><h1>A  title</h1><p><b>Bold &lt;text&gt;<br><p>One\n two&nbsp;three.</p><p>Y.</p></article>", "A title Bold <text> One two three. Y."),
    ("<main><p>Be<i>gin</i></p><div class='promo'>Buy</div><ul><li>a<li>b</ul><table><tr><td>1<td>2</table></main>", "Begin a b 1 2"),
    ("<article><header><h2>Head</h2></header><p>a &amp;amp; b</p><p hidden>x</p></article>", "Head a &amp; b"),
    ("<article><p>End tag missing", "End tag missing"),
    ("<article></article>", ""),
])
def test_articles(article, text):
    page = _AROUND % article if "</" in article[-12:] else _AROUND.split("%s")[0] + article
    assert article_text(page) == text


def test_pages_without_article_elements():
    body = "<h2>A title</h2><p>A long first sentence of the text, with many words in it.</p><p>Short.</p><p>And a long last sentence, again of many words.</p>"
    links = "<div>" + "".join(f"<a href=/{i}>Go {i}</a> <i>|</i> " for i in range(9)) + "</div>"
    want = "A title A long first sentence of the text, with many words in it. Short. And a long last sentence, again of many words."
    assert article_text(f"<body>{links}<div>{body}</div>{links}</body>") == want
    assert article_text(f"{links}{body}{links}") == want
    assert article_text("just text") == "just text"


@pytest.mark.parametrize("odd", [None, "", " \n", "<", "<a href='", "<!-- never closed <p>x</p>", "<![if x]>", "</", "&", "<p>"])
def test_broken_pages_give_a_text(odd):
    assert article_text(odd) in ("", odd)
    assert article_text((odd or "") * 50_000) is not None


def test_column_of_pages(spark):
    rows = [(1, "<article>é 1</article>"), (1, "<article>é 1</article>"), (2, None), (None, "<p>" + "word " * 300_000)]
    pages = spark.createDataFrame(rows, "text int, html string")
    found = pages.select("text", main_text(F.col("html")).alias("found")).collect()
    assert sorted((r.found for r in found), key=len) == ["", "é 1", "é 1", ("word " * 300_000).strip()]
    assert pages.where("false").select(main_text(F.col("html"))).count() == 0
