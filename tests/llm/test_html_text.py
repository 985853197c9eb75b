"""Reading of markup and training of the page labeller. All pages are made up for the tests."""

import random
import time

from panelcraft.llm.html_text import BlockReader, blocks, extract, learn, main_text


def _prose(seed, words):
    rng = random.Random(seed)
    return " ".join("".join(rng.choices("ba be bi bo du ka ke ki".split(), k=rng.randint(1, 4))) for _ in range(words))


def _texts(page):
    return [text for text, *_ in blocks(page)]


def test_quotes_count_only_after_an_equals_sign():
    assert _texts("<p class=a title=it's>Hello world</p><p>don't stop</p>") == ["Hello world", "don't stop"]
    assert _texts('<a title="5" tall">text one') == ["text one"]
    assert _texts('<p title="a > b">one</p><p title = \'c>"\'>two</p><p x=">three') == ["one", "two", "three"]
    assert _texts("one<p>two<a href=") == ["one", "two"]


def test_left_out_end_tags():
    page = "<table><tr><td>a<td>b<table><tr><td>c</table>d<tr><td>e</table><dl><dt>f<dd>g<dt>h</dl><ul><li>i<ul><li>j</ul><li>k</ul>"
    assert [(text, len(path)) for text, path, _ in blocks(page)] == [
        ("a", 3), ("b", 3), ("c", 6), ("d", 3), ("e", 3), ("f", 2), ("g", 2), ("h", 2), ("i", 2), ("j", 4), ("k", 2)]


def test_time_grows_with_the_page():
    start = time.time()
    for page in ("<table>" + "<tr><td>cell" * 10_000, "<a x='1' " * 20_000, "<script " * 20_000, "<!x" * 20_000, "<div>x" * 3000):
        BlockReader()(blocks(page))
    assert time.time() - start < 10


def test_all_words_of_a_block_count():
    same = _prose(1, 40)
    one, two = (BlockReader()(blocks(f"<p>{same} {end}</p>")) for end in ("first", "second"))
    assert one != two


def test_pages_of_any_length_train(spark):
    """Only long pages train; then a page of very many blocks is read."""
    pages = [(i, f"<nav><li>{_prose(i, 1)}</li></nav><article>" + "".join(f"<p>{_prose(100 * i + k, 20 + 80 * (k % 12))}</p>" for k in range(120))
              + "</article><footer>(c) me</footer>") for i in range(4)]
    assert min(len(p) for _, p in pages) > 200_000
    frame = spark.createDataFrame(pages, "page_id long, html string")
    model = learn(frame)
    got = {r["page_id"]: r["text"] for r in extract(frame, model, keep=("page_id",)).collect()}
    assert all(got[i] == "\n\n".join(_texts(p)[1:-1]) for i, p in pages)
    many = "<nav><li>menu</li></nav><article>" + "<p>" + "</p><p>".join([_prose(7, 30)] * 10_000) + "</p></article>"
    assert main_text(many, model, BlockReader()).count(_prose(7, 30)) == 10_000
