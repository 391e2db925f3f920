import tracemalloc

from ledgertide.llm.html_text import Page, extract_pages, main_text

# Invented pages of two hosts.
PAGE = """<!DOCTYPE html><html><head><title>T</title><style>p{{}}</style><script>var t="</p>";</script></head><body>
<nav><ul><li><a href="/">Home</a></li></ul></nav><!-- <p>hidden</p> --><div class="ad">{ad}</div>
<article class="post-{n}"><h1>Title &amp; more</h1><p><b>First&nbsp; <i>line</i><br><p>Second   para{n}<form>name</form>
<div class="comments"><p>a reader says</p></div></article><div class="other">{side}</div><footer>(c)</footer></body></html>"""


def page(n, ad="Buy now", side="short"):
    return PAGE.format(n=n, ad=ad, side=side)


def test_one_page():
    assert main_text(page(1), None) == "Title & more\nFirst line\nSecond para1"
    assert main_text("<p>a &lt; b<p>c", None) == "a < b\nc"
    assert main_text("plain", None) == "plain" and main_text(None, None) == "" == main_text("<script>x", None)
    assert [block[1:] for block in Page("<p title='a > b'>x</p><p cla").blocks] == [("x", 0)]


def test_no_part_of_an_article_is_lost():
    long = "a long paragraph of the article " * 9
    article = f"<h1>Title</h1><p>Intro</p><section><h2>One</h2><p>{long}</p></section><section><p>Two</p></section><p>End</p>"
    want = f"Title\nIntro\nOne\n{long.strip()}\nTwo\nEnd"
    nav = "<div class='nav'><a href='/'>Home</a></div>"
    comments = f"<div class='comments'><p>{long * 4}</p></div><div class='comment-list'><p>me too</p></div>"
    for start, end in [
        ("<body class='has-sidebar'><article>", "</article>"),
        ("<body class='comments-open'><main><article class='post comments-open'>", "</article></main>"),
        ("<div class='page has-sidebar'><div id='content'>", "</div></div>"),
        ("<main class='with-ads'>", "</main>"),
    ]:
        assert main_text(nav + start + article + comments + end + "<div class='site-footer'>(c) us</div>", None) == want


def test_very_deep_pages_need_little_memory():
    tracemalloc.start()
    assert main_text("<div class='a'><p>x" * 50_000, None).count("x") == 50_000
    assert tracemalloc.get_traced_memory()[1] < 100 << 20
    tracemalloc.stop()


def test_pages_of_a_host_outvote_an_odd_one(spark):
    url = "http://a.example/{}"
    rows = [(i, url.format(i), page(i), "r", "h") for i in range(4)]
    rows += [(9, url.format(9), page(9, side="a very long side text " * 9), "r", "h")]
    rows += [(10, None, None, "r", "h"), (11, "x", "", "r", "h"), (None, "http://b.example", "<div>only</div>", "r", "h")]
    pages = spark.createDataFrame(rows + rows[:1], "page_id int, url string, html string, row string, host string")
    got = extract_pages(pages)
    assert got.columns == [*pages.columns, "main_text"]
    texts = {r.page_id: r.main_text for r in got.collect()}
    assert got.count() == 9 and texts[10] == texts[11] == "" and texts[None] == "only"
    assert all(texts[i] == f"Title & more\nFirst line\nSecond para{i}" for i in (0, 1, 2, 3, 9))
    assert extract_pages(pages.where("false")).count() == 0
