"""Lists, tables and the like in articles, and forms in them. All pages are made up for the test."""

from __future__ import annotations

from orderlens.llm import page_content

TEXT = "Some long paragraph with text, more text and yet more text."
MARKED = (
    "<html><body><nav><ul><li><a href=x>menu</a><li><a href=y>more menu</a></ul></nav><div><a href=x>top</a></div><article><h1>One</h1>"
    f"<p>{TEXT}<p>more of it</article><footer>foot</footer></body></html>"
)
INSIDE = (
    f"<h1>Title</h1><p>{TEXT}</p><ol><li>an item</li>{{}}</ol><pre>some\n  code</pre><table><tr><th>head<td>cell &lt; 1</table>"
    "<details><summary>Answer</summary>told here</details><form><p>A long paragraph in a form that asks for your name</p><label>Name</label></form>"
    "<div class='comments'><ul><li>A reader wrote this long comment here</ul></div><blockquote>quoted</blockquote>"
)
EXPECTED = f"Title\n{TEXT}\nan item\n{{}}some code\nhead\ncell < 1\nAnswer\ntold here\nquoted"


def test_articles_keep_all_but_forms_and_comments(spark):
    model = page_content.train(spark.createDataFrame([(i, MARKED) for i in range(50)], "page_id long, html string"))
    linked = INSIDE.format("<li><a href=x>a linked item</a></li>")
    for tag in ("article", "main"):
        page = f"<body><nav><a href=x>menu</a></nav><{tag}>{linked}</{tag}><footer>foot</footer>"
        assert page_content.main_text(page, model) == EXPECTED.format("a linked item\n")
    page = f"<body class='sidebar'><header>top</header><div id=page><div>{INSIDE.format('')}</div><aside>ad</aside></div><footer>foot</footer>"
    assert page_content.main_text(page, model) == EXPECTED.format("")


def test_no_pages(spark):
    none = spark.createDataFrame([], "page_id long, html string")
    assert page_content.extract_content(none, page_content.train(none)).count() == 0
