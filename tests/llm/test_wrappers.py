import html
import os
import re

from tagwave.llm import wrappers
from tagwave.sources.tables import table_path

PAGE = """<!doctype html><html><head><title>T</title></head><body><nav><a href="/">Home</a></nav><div class="cookie-notice">OK?</div>
<article><header><h1>A &amp; B</h1></header>%s<aside>More</aside><div class="comments"><p>First!</p></div></article>
<form><p>Mail</p></form><footer>&copy; us</footer></body></html>"""


def test_wrapper_widens_to_optional_and_repeated_tokens():
    outlines = ["<div><p>#</p></div>", "<div><h1>#</h1><p>#</p></div>"]
    found = wrappers.infer(outlines)
    assert [t.text for t in found if t.optional] == ["div/h1", "div/h1#", "/div/h1"]
    assert wrappers.fold("<ul><li>#</li><li>#</li><li>#</li></ul>") == "<ul><li>#</li></ul>"
    assert any(t.repeated for t in wrappers.align([wrappers.Token("#"), wrappers.Token("<hr>")], ["#", "<hr>", "#", "<hr>"]))


def test_side_content_goes_and_text_stays(spark):
    rows = [(1, "https://a.example/1", PAGE % "<p>One <b>bold</b>\n  word&#33;<p>Two<br>lines<script>var x='</p>'</script>"),
            (2, "https://a.example/2", PAGE % "<ul><li>x</li><li>y</li></ul>"), (3, None, None), (4, "no url", ""),
            (5, "https://b.example/", "<div>plain <i>text</i></div><div id=sidebar>no</div><p>end"), (5, None, "only text")]
    pages = spark.createDataFrame([(*r, "t") for r in rows], "page_id long, url string, html string, text string")
    found = sorted((r.page_id, r.text) for r in wrappers.extract(pages).collect())
    assert found == [(1, "A & B\nOne bold word!\nTwo lines"), (2, "A & B\nx\ny"), (3, ""), (4, ""),
                     (5, "only text"), (5, "plain text\nend")]
    assert wrappers.extract(pages.limit(0)).count() == 0


def test_elements_within_their_own_kind_keep_their_text(spark):
    bodies = ["<div><div><p>text</p></div></div>", "<div><div>x</div><p>y</p></div>", "<ul><li>a<ul><li>b</li><li>c</li></ul></li></ul>",
              "<blockquote><blockquote>old</blockquote>new</blockquote>"]
    rows = [(i, f"https://{i}.example/", f"<html><body>{b}</body></html>") for i, b in enumerate(bodies)]
    found = wrappers.extract(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()
    assert [r.text for r in sorted(found)] == ["text", "x\ny", "a\nb\nc", "old\nnew"]
    assert wrappers.fold("<div><div>#</div><div>#</div></div>") == "<div><div>#</div></div>"


def test_pages_without_an_article_keep_their_text_beside_others_with_one(spark):
    bodies = ["<p>around</p><article><p>story</p></article>", "<nav>menu</nav><p>plain</p>"]
    rows = [(2 * i + j, url, b) for i, url in enumerate(["https://a.example/", None]) for j, b in enumerate(bodies)]
    found = wrappers.extract(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()
    assert [r.text for r in sorted(found, key=lambda r: r.page_id)] == ["story", "plain"] * 2


def test_ordinary_pages_keep_their_text(spark):
    found = {"<html><head><title>T</title><body><p>text</p>": "text", '<body class="has-sidebar"><p>text</p>': "text",
             '<article class="post no-comments"><p>text</p>': "text", '<h1>Head</h1><div class="content"><p>a</p></div>': "Head\na",
             "<h1>Head</h1><main><p>a</p></main><p>b</p>": "Head\na", '<div class="entry-meta">x</div><p>long text</p>': "x\nlong text",
             "<body><div class=comments><p>no</p></div><p>yes": "yes", "<head><meta charset=utf-8><p>text": "text"}
    rows = [(i, f"https://{i}.example/", page) for i, page in enumerate(found)]
    texts = wrappers.extract(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()
    assert [r.text for r in sorted(texts)] == list(found.values())


def test_what_all_pages_of_a_host_say_is_its_template(spark):
    page = "<div>Best stories in town</div><p>Story number %d is about a %s.</p><div>Call us any time</div>"
    rows = [(i, "https://a.example/x", page % (i, word * 4)) for i, word in enumerate(["cat", "dog", "cow", "hen"])]
    rows += [(9, "https://b.example/x", page % (9, "fox"))]                    # one page tells nothing of its template
    rows += [(20 + i, "https://c.example/x", "<p>A copied page.</p><p>All of it.</p>") for i in range(5)]
    texts = {r.page_id: r.text for r in wrappers.extract(
        spark.createDataFrame(rows, "page_id long, url string, html string").repartition(3)).collect()}
    assert texts[1] == "Story number 1 is about a dogdogdogdog."
    assert texts[9].startswith("Best stories in town\n") and texts[22] == "A copied page.\nAll of it."


def test_pages_give_their_article(spark):
    pages = spark.read.parquet(table_path(os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01"), "pages"))
    texts = {r.page_id: r.text for r in wrappers.extract(pages).collect()}
    for r in pages.collect():
        article = re.search(r"<article>(.*?)</article>", r.html, re.DOTALL)[1]
        blocks = [" ".join(html.unescape(re.sub(r"<[^>]*>", "", b)).split()) for b in re.split(r"</?(?:p|h1)>", article)]
        assert texts[r.page_id] == "\n".join(b for b in blocks if b)
