"""Page text outside any block, and behind elements that are never closed. All pages are made up for the test."""

from __future__ import annotations

from orderlens.llm import page_content

MARKED = (
    "<html><body><nav><a href=x>menu</a></nav><div>top</div><article><h1>One</h1><p>some text here<p>more of it</article>"
    "<footer>foot</footer></body></html>"
)
PAGES = {
    "plain text, no tags": "plain text, no tags",
    "one <b>bold</b> word<br>and more": "one bold word and more",
    "<body><nav>menu</nav>loose text<p>a paragraph</p>more<footer>foot</footer>": "loose text\na paragraph\nmore",
    "<article><svg><path d=x><p>first<button>go<p>second</article>": "first\nsecond",
    "<article><p>first<button><div>go</div></button><p>second</article>": "first\nsecond",
    "<article><p>first<noscript><button>go<p>off</noscript><p>second</article>": "first\nsecond",
}


def test_loose_text_is_judged_like_a_paragraph(spark):
    learned = spark.createDataFrame([(i, MARKED) for i in range(20)], "page_id long, html string")
    model = page_content.train(learned)
    assert {html: page_content.main_text(html, model) for html in PAGES} == PAGES
