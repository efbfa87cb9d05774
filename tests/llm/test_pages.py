import html
import re

import pytest

from shopstream.llm import page_text

PROSE = "The river had risen in the night and the ferry could not cross before noon, so they waited at the inn."

# The pages are made up for the test.
MARKED = f"""<!DOCTYPE html><html><head><title>News &lt;p&gt;</title><style>p {{ color: red }}</style></head>
<body class="has-sidebar"><!-- <p>old</p> --><header class=top><a href="/">Home</a></header>
<div id="cookieNotice"><p>{PROSE} We use cookies.</p></div>
<main><article class="post"><header><h1>High  water</h1></header>
<p title="a > b">{PROSE}<p>No.<br>Never&nbsp;mind &amp the <b>ra<i>in</b></i> &#8211; 1 &lt; 2 < 3
<div class="ad-slot">{PROSE} Buy now.</div><p><a href=x>{PROSE}</a></p>
<script>if (a < b) document.write("</p><p>no</p>")</script><ul><li>{PROSE}</ul>
<section id=comments><article><p>{PROSE} I agree!</p></article></section></article></main>
<aside><p>{PROSE} Read more.</p></aside><form><p>{PROSE} Sign up.</p></form>
<footer>&copy; The paper</footer></body></html> <scr"""

UNMARKED = f"""<div><a href=1>News</a></div><div><a href=2>Sport</a></div><div><a href=3>Weather</a></div>
<div><h1>High water</h1></div><div>{PROSE}</div><div>{PROSE} {PROSE}</div><div>{PROSE}</div>
<div><a href=4>Old news</a></div><div><a href=5>Older news</a></div><div><a href=6>Imprint</a></div>"""


@pytest.fixture
def extract(spark):
    def run(*pages):
        rows = [(i, "u", page, "clash", 1.0) for i, page in enumerate(pages)]
        table = spark.createDataFrame(rows, "page_id long, url string, html string, text string, label double")
        return {row.page_id: row.text for row in page_text.extract_pages(table).collect()}
    return run


def test_articles_are_kept_and_the_page_around_them_is_not(extract):
    texts = extract(MARKED, UNMARKED, f"<form id=aspnetForm><div><article><p>{PROSE}</p></article></div></form>",
                    PROSE, f"<p>{PROSE}<!-- never closed <p>{PROSE}")
    assert texts[0].split("\n\n") == ["High water", PROSE, "No. Never mind & the rain – 1 < 2 < 3", PROSE, PROSE]
    assert texts[1].split("\n\n") == ["High water", PROSE, f"{PROSE} {PROSE}", PROSE]
    assert texts[2] == texts[3] == texts[4] == PROSE


def test_odd_pages(extract):
    assert extract(None, "", "   ", "</", "<p", "<nav>a</nav>", "<script>x", "<p></p>") == dict.fromkeys(range(8), "")
    assert extract() == {}


def test_long_and_broken_pages_take_linear_time():
    paragraphs = f"<p>{PROSE}</p>" * 50_000
    assert len(page_text.page_blocks(f"<article>{paragraphs}")) == 50_000
    for piece in ("<a", '<a b="', "<!--", "<p ='", "<div>", "</b", "<script ", "&amp"):
        page_text.page_blocks(piece * 30_000)
        page_text.page_blocks(piece * 30_000 + ">")


def test_tree_repeats_its_examples(spark):
    labelled = page_text.labelled_blocks(spark)
    is_main = page_text.learn_main_text(labelled)
    wrong = labelled.where(is_main(labelled) != (labelled["label"] == 1)).count()
    assert wrong == 0 and labelled.count() < 200


def test_whole_articles_of_sample_pages(spark, sf001):
    pages = spark.read.parquet(f"{sf001}/pages.parquet")
    rows = page_text.extract_pages(pages).join(pages.select("page_id", "html"), "page_id").collect()
    assert len(rows) == pages.count()
    for row in rows:
        article = re.search("<article>(.*)</article>", row.html, re.DOTALL)[1]
        blocks = [" ".join(html.unescape(re.sub("<br>|</?b>", "", block)).split())
                  for block in re.split("</?(?:h1|p)>", article)]
        assert row.text == "\n\n".join(filter(None, blocks))
