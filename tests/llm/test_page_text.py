import tracemalloc

import numpy as np
import pytest

from tessera.llm.page_text import blocks_of, extract_text, made_up_page, train_labeller, vectors

# An invented page.
PAGE = """<!DOCTYPE html><html><head><title>T</title><style>p{a:b}</style><script>var t="</p>";</script></head><body class=x>
<header><p>The Site</p></header><nav><ul><li><a href=/>Home</a><li><a href=/n>News</a></ul></nav><!-- <p>no</p> -->
<div class="cookie-notice">We use cookies on this site. <button>Fine</button></div>
<article><h1>A &amp; B</h1><p><b>First   par<i>agraph</i>,
with text.<br>And more of it, as it goes on.<p>Second paragraph &lt;here&gt;, which is long enough to be read.</p>
<div class="ad">Buy now</div><p>Last words.</p></article>
<section class="comments"><p>Nice article, thanks for it.</p><form><textarea>say</textarea></form></section><footer>&copy; Site</footer></body></html>"""
TEXT = "A & B\n\nFirst paragraph, with text. And more of it, as it goes on.\n\nSecond paragraph <here>, which is long enough to be read.\n\nLast words."


@pytest.fixture(scope="module")
def labeller():
    return train_labeller()


def test_held_out_pages_are_labelled(labeller):
    rng = np.random.default_rng(77)
    pages = [made_up_page(rng) for _ in range(100)]
    scores = labeller.score(vectors([b for b, _ in pages]), np.array([len(b) for b, _ in pages]))
    assert ((scores > 0.5) == np.concatenate([y for _, y in pages])).mean() > 0.97


def test_main_text_of_pages(spark, labeller):
    pages = [(1, PAGE), (2, None), (3, ""), (4, "<p"), (5, "<nav><a>x</a></nav>"), (6, PAGE), (7, PAGE.replace("Last words.", "word " * 200_000))]
    rows = extract_text(spark.createDataFrame([(*p, 9) for p in pages], "page_id int, html string, text int"), labeller).orderBy("page_id").collect()
    assert rows[0].text == rows[5].text == TEXT and rows[0].n_chars == len(TEXT)
    assert [r.text for r in rows[1:3]] == ["", ""] and rows[4].text == "" and rows[6].n_chars == len(TEXT) - 11 + 999_999
    assert extract_text(spark.createDataFrame([], "page_id int, html string"), labeller).count() == 0


def test_blocks_keep_their_surroundings():
    found = blocks_of("<div class='Side-bar x1'><p>a<b>b</b> <a>c</a></div></p>tail")
    assert found == [(("div", ".side", ".bar", ".x", "p"), "ab c", 0.25), ((), "tail", 0.0)]


def test_a_head_without_end_tag_ends_where_the_body_begins(spark, labeller):
    start = "<html><head><meta charset=utf-8><title>T</title>\n<noscript><img src=x>no</noscript><style>p{a:b}</style>\n"
    for body in ("<body><p>text</p>", "<p>text</p>", "<b>text</b>", "text"):
        assert [text for _, text, _ in blocks_of(start + body)] == ["text"]
    open_head = PAGE.replace("</head>", "")
    assert blocks_of(open_head) == blocks_of(PAGE)
    assert extract_text(spark.createDataFrame([(1, open_head)], "page_id int, html string"), labeller).first().text == TEXT


NEWS = "The council voted on Tuesday to widen the old bridge, which carries most of the traffic into town. "
# An invented page whose class names say nothing.
PLAIN = f"""<html><body><div class="zork"><a href=/>Start</a></div><div class="plim"><ul><li><a href=/a>World</a><li><a href=/b>Sport</a><li><a href=/c>Money</a></ul></div>
<div class="blorb"><h1>Bridge to be widened</h1><p>{NEWS * 3}</p><p>{NEWS * 2}</p><h2>What comes next</h2><p>{NEWS * 4}</p><p>{NEWS}</p></div>
<div class="quib"><ul><li><a href=/1>Ten cakes to bake this week</a><li><a href=/2>Rain is on its way</a></ul></div>
<div class="replies"><h3>3 replies</h3><p>Anna: I drive there every day and it is awful.</p><p>Ben: About time!</p></div>
<div class="fin"><p>&copy; 2026 The Town Post. All rights reserved.</p></div></body></html>"""


def test_pages_with_unfamiliar_names(labeller):
    rng = np.random.default_rng(78)
    pages = [made_up_page(rng, unfamiliar=1) for _ in range(100)]
    assert (labeller.main_text([b for b, _ in pages]) == np.concatenate([y for _, y in pages])).mean() > 0.9
    blocks = blocks_of(PLAIN)
    kept = [text for (_, text, _), main in zip(blocks, labeller.main_text([blocks]), strict=True) if main]
    assert kept == ["Bridge to be widened", *((NEWS * n).strip() for n in (3, 2)), "What comes next", *((NEWS * n).strip() for n in (4, 1))]


def test_deep_pages_take_little_memory(labeller):
    tracemalloc.start()
    blocks = blocks_of("<div><section>a" * 20_000 + "</b></p>" * 20_000)
    assert len(blocks) == 20_000 and len(labeller.main_text([blocks])) == 20_000
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert peak < 100_000_000
