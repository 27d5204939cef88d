"""Main text of pages; all pages here are made up for the tests."""

import re
from html import unescape

import pytest

from spendlens.llm.pages import main_text, page_blocks, page_texts


@pytest.mark.parametrize(
    ("html", "text"),
    [
        (None, ""),
        ("", ""),
        ("plain &lt; text", "plain < text"),
        ("<p>one\n two&nbsp;<b>th</b>ree<p>four<br>five", "one two three\nfour five"),
        ("<ul><li>a<li>b</ul>c", "a\nb\nc"),
        ('<body class="has-sidebar"><nav>menu</nav><div id="cookie-notice">notice</div><p>text</p></body>', "text"),
        ("<header>site</header><article><header><h1>Title</h1></header><p>text</p></article><footer>end</footer>", "Title\ntext"),
        ('<p>text</p><section class="userComments"><article><p>reply</p></article></section>', "text"),
        ("<p>a</p><script>if (a<b) '</p>'</script><style>p{}</style><!-- <p>no</p> --><p>b</p>", "a\nb"),
        ("<p>a</p><script>never closed <p>b</p>", "a"),
        ("<p hidden>no</p><p title='class=\"ad\"'>yes</p>", "yes"),
        ("a <b", "a"),
        ('<div class="site-content has-sidebar"><article><h1>T</h1><p>text</p></article><div class="sidebar">Ads and <a>links</a></div></div>', "T\ntext"),
        ('<div class="page menu-closed"><article><p>text</p></article></div>', "text"),
        ('<article class="post related-news"><p>text</p></article><div class="related"><article><p>more</p></article></div>', "text"),
        ("<form><div><h1>T</h1><p>text</p></div></form>", "T\ntext"),
        ('<div class="content social-on"><p>A text without an article element.</p></div><form>Search here</form>', "A text without an article element."),
        ('<div class="has-comments"><h1>T</h1><p>text</p><div id="comments"><p>a much longer reply to the text</p></div></div>', "T\ntext"),
    ],
)
def test_blocks_of_one_page(html, text):
    assert "\n".join(t for _, t in page_blocks(html)[0]) == text


def test_hostile_markup_takes_linear_time():
    for piece in ("<a", "<div>", '<a "', "<b>", "<b>x</i>", "<script>", "<!--", "<ul><li>", "<div class=ad>x"):
        page_blocks(piece * 20_000)


def test_branches_that_a_site_repeats_are_removed(spark):
    page = "<div><p>Read our daily letter</p></div><section><p>Story number {0} of {0}</p></section>"
    rows = [(i, f"https://a.example/{i}", page.format(i), "kept") for i in range(40)]
    rows += [(100 + i, f"https://b.example/{i}", page.format(i), None) for i in range(3)] + [(None, None, None, None)]
    found = main_text(spark.createDataFrame(rows, "page_id int, url string, html string, page_salt string")).collect()
    texts = {r.page_id: r.text for r in found}
    assert len(found) == len(rows)
    assert all(texts[i] == f"Story number {i} of {i}" for i in range(40))
    assert texts[101] == "Read our daily letter\nStory number 1 of 1"
    assert texts[None] == ""


def test_copies_of_a_page_keep_their_text(spark):
    pages = {
        "marked": ["<div><p>Read our daily letter</p></div><article><h1>Bread</h1><p>Bake it.</p></article>"] * 30,
        "plain": [f"<h1>Soup {i % 10}</h1><p>Boil it {i % 10} times.</p>" for i in range(300)],
    }
    rows = [(f"https://{host}.example/{i}", html) for host, own in pages.items() for i, html in enumerate(own)]
    texts = {r.url: r.text for r in main_text(spark.createDataFrame(rows, "url string, html string")).collect()}
    assert all(texts[f"https://marked.example/{i}"].endswith("Bread\nBake it.") for i in range(30))
    assert all(texts[f"https://plain.example/{i}"] == f"Soup {i % 10}\nBoil it {i % 10} times." for i in range(300))


def test_headings_that_recur_stay_whatever_the_size_of_the_host(spark):
    inside = "<main><h2>Ingredients</h2><p>Item {0}</p></main>"
    outside = "<h2>{1}</h2><p>Item {0}</p>"
    headings = ["Ingredients", "Method", "Notes", "Storage"]
    rows = [(f"https://{n}.example/{i}", inside.format(i)) for n in (10, 600) for i in range(n)]
    rows += [(f"https://plain{n}.example/{i}", outside.format(i, headings[i % 4])) for n in (10, 600) for i in range(n)]
    texts = {r.url: r.text for r in main_text(spark.createDataFrame(rows, "url string, html string")).collect()}
    for n in (10, 600):
        assert all(texts[f"https://{n}.example/{i}"] == f"Ingredients\nItem {i}" for i in range(n))
        assert all(texts[f"https://plain{n}.example/{i}"] == f"{headings[i % 4]}\nItem {i}" for i in range(n))


def test_articles_of_the_pages_table(spark, data_root):
    folder = f"{data_root}/sf0.01"
    found = {r.page_id: r for r in page_texts(spark, folder).collect()}
    for r in spark.read.parquet(f"{folder}/pages.parquet").collect():
        article = re.search(r"<article>(.*?)</article>", r.html, re.DOTALL)[1]
        blocks = [" ".join(unescape(re.sub("<[^>]+>", " " if "<br>" in b else "", b)).split()) for b in re.split(r"</?(?:h1|p)>", article)]
        assert found[r.page_id].text == "\n".join(b for b in blocks if b)
        assert found[r.page_id].n_chars == len(found[r.page_id].text)
