import time

import pytest

from retailscope.llm.html_text import LABELLED_BLOCKS, extract_main_text, is_main, main_text, train_tree

TREE = train_tree()


def test_tree_agrees_with_its_table():
    assert all(is_main(TREE, row[:-1]) == row[-1] for row in LABELLED_BLOCKS)


def test_article_without_furniture():
    page = """<!DOCTYPE html><html><head><title>No</title><style>p{}</style><script>var a = "</p><p>no";</script></head>
    <body><header><h2>Site name</h2></header><nav><ul><li><a href=/>Home</a><li><a href=/x>News</a></ul></nav>
    <div class="cookie-notice">This site uses cookies to make your visit better, please accept them all.</div>
    <article><header><h1>Title</h1></header><p>A first   paragraph &amp; <a href="a>b">a link</a>&nbsp;in
    it.<p>One.<br>Two&#33;</p><!-- <p>hidden</p> --><div class="advert">Buy this now, it is good and it is cheap.</div>
    <table><tr><td>cell</table><aside>Something else to read after this one.</aside><p>a < b</p></article>
    <section id="comments"><p>I liked this text a lot, and I will come back to read more of it.</p></section>
    <form>Your name <input></form><footer>&copy; 2026</footer></body></html>"""
    assert main_text(page, TREE) == "Title\nA first paragraph & a link in it.\nOne. Two!\ncell\na < b"


def test_page_without_article_element():
    long = "This paragraph has enough words to be a part of the text that people came to read on this page today."
    page = f"<div><a href=1>One</a></div><div><a href=2>Two</a></div><div><p>{long}</p><p>Short one.</p><p>{long}</p></div><div><a href=3>Next</a></div>"
    assert main_text(page, TREE) == f"{long}\nShort one.\n{long}"


def test_marks_around_the_whole_article():
    text = "This paragraph has enough words to be a part of the text that people came to read on this page today."
    body = f"<p>{text}</p><p>{text}</p>"
    side = "<div class=sidebar><p>Some more pages that you may like.</p></div>"
    for page in (
        f"<div class='has-sidebar'><article>{body}</article>{side}</div>",
        f"<article class='post category-advertising'>{body}</article>{side}",
        f"<form action=page.aspx><div>{body}</div>{side}</form>",
    ):
        assert main_text(page, TREE) == f"{text}\n{text}"
    comments = f"<div class=comments><article>{body * 3}</article></div>"
    assert main_text(f"<article>{body * 2}</article>{comments}", TREE) == "\n".join([text] * 4)


def test_text_after_a_self_closed_icon():
    page = "<article><p>Before <svg class='a>b' width=\"9\" /> after.</p><math/><p>Next.</p><svg><text>no</text></svg><p>Last.</p></article>"
    assert main_text(page, TREE) == "Before after.\nNext.\nLast."


@pytest.mark.parametrize("outer", ["article", "main"])
def test_names_inside_an_article_drop_none_of_it(outer):
    parts = """<h2 id="related-work">Related work</h2><section id="search"><p>How to search.</p><p>More on it.</p></section>
    <p class="warning">Mind the gap.</p><ul><li id="form">The form of it</ul><div class="privacy-policy">A policy.</div>"""
    kept = "Related work\nHow to search.\nMore on it.\nMind the gap.\nThe form of it\nA policy."
    comments = "<section id=comments><p>I liked this text a lot, and I will come back to read more.</p></section>"
    assert main_text(f"<nav><a href=/>Home</a></nav><{outer}>{parts}{comments}</{outer}>", TREE) == kept


def test_quotes_count_only_as_values():
    assert main_text("<article><p class=it's>One.</p><p title = 'a>b' x=\"'>\">Two, it's.</p></article>", TREE) == "One.\nTwo, it's."


@pytest.mark.parametrize("piece", ["<p ", "<p '\">", "<p a='\">", "<div>", "</script ", "<svg ", "<a b=\"", "<!-", "<", "</", "<script>", "= '", "<p =  "])
def test_time_grows_with_length_alone(piece):
    start = time.process_time()
    main_text("<article>" + piece * (1_000_000 // len(piece)) + "</ul></div>" * 20_000, TREE)
    assert time.process_time() - start < 30


def test_rows_stay_whole(spark):
    article = "<article>" + "<p>word</p>" * 20_000
    rows = [(1, "u", article), (1, "u", article), (2, None, None), (None, "v", ""), (3, "w", "<"), (4, "x", "<!-- open"), (5, "y", "<p class='" + "<p " * 9999)]
    df = spark.createDataFrame(rows, "page_id long, url string, html string").selectExpr("*", "'?' AS text")
    out = extract_main_text(df).collect()
    assert [(r.page_id, r.url) for r in out] == [r[:2] for r in rows]
    assert out[0].text == "\n".join(["word"] * 20_000) and out[0].n_chars == 99_999
    assert [r.text for r in out[2:4]] == ["", ""]
    assert extract_main_text(df.limit(0)).count() == 0
