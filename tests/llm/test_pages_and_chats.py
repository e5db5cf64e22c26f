"""WARC round trips, main text of made-up pages, and collapsed chat logs."""

from __future__ import annotations

import hashlib
import os

import pytest

from visit_analytics.llm import chat, warc, wrappers


def test_archives_return_every_page(spark, scratch_dir):
    big = "x" * 99 + "é"
    tricky = "WARC/1.1\r\nContent-Length: 5\r\n\r\nabc\r\n\r\n" * 5
    pages = {1: big, 2: None, 3: "", 4: tricky, 5: big, 6: "short", 7: "short", 8: tricky, 9: big}
    urls = {k: f"https://host.example/{k} a\nb" if k % 2 else None for k in pages}
    df = spark.createDataFrame([(k, urls[k], h, "extra") for k, h in pages.items()], "page_id long, url string, html string, digest string")
    folder = os.path.join(scratch_dir, "archives")
    warc.write_archives(df, folder)
    rows = warc.assemble_captures(warc.read_records(spark, folder)).collect()
    found = {int(r.metadata.header.split()[1]): r for r in rows}
    ids = {r.record_id: page for page, r in found.items()}
    assert found.keys() == pages.keys()
    for page, r in found.items():
        payload = (pages[page] or "").encode()
        assert bytes(r.response.payload) == payload and r.response.payload_bytes == len(payload)
        assert r.response.payload_digest == hashlib.sha256(payload).hexdigest()
        assert r.request.header.startswith("GET /")
    assert {p: ids[r.response.refers_to] for p, r in found.items() if r.response.record_type == "revisit"} == {5: 1, 9: 1, 8: 4}


PAGE = """<!doctype html><html><head><title>No</title><style>p{{}}</style><script>var a="<p>no</p>"</script></head><body>
<header class=top>Site</header><div><ul><li><a href="/">Home</a></li><li><a href='/n'>News</a></li></ul></div>
<div class="cookie-notice">We use cookies</div>{main}<aside>More</aside><form><p>Mail</p></form>
<div id="comments"><article><p>First!</p></article></div><footer>&copy; Us</footer></body></html>"""


def test_main_text(spark):
    article = "<article><h1>A &amp; B</h1><p>One <b>bo</b>ld\n word<br>next<p>Two &lt;3<div class=ad>Buy</div></article>"
    plain = "<div><h2>Title</h2><p>Text with a <a href=x>link</a></p></div>"
    pages = {
        1: (PAGE.format(main=article), "A & B One bold word next Two <3"),
        2: (PAGE.format(main=plain), "Title Text with a link"),
        3: (None, ""), 4: ("", ""), 5: ("just text < 5", "just text < 5"),
        6: ("<article><p>breaks off</p><p>her", "breaks off her"), 7: ("<article><p>in a tag</p", "in a tag"),
    }
    df = spark.createDataFrame([(k, "http://a.example/" if k < 6 else None, h) for k, (h, _) in pages.items()], "page_id long, url string, html string")
    assert {r.page_id: r.text for r in wrappers.extract_main_text(df).collect()} == {k: t for k, (_, t) in pages.items()}


def test_menus_inside_articles_go(spark):
    links = lambda k: "".join(f"<li><a href=/{n}>Go {n}</a></li>" for n in range(2 + k))
    page = "<main><ul>{}</ul><h1>Title {}</h1><p>Text {} with a <a href=x>link</a> of its own</p><ol><li>One<li><a href=y>Two</a></ol></main>"
    df = spark.createDataFrame([(k, "http://a.example/", page.format(links(k), k, k)) for k in range(3)], "page_id long, url string, html string")
    found = {r.page_id: r.text for r in wrappers.extract_main_text(df).collect()}
    assert found == {k: f"Title {k} Text {k} with a link of its own One Two" for k in range(3)}


@pytest.mark.parametrize("html, text", [
    ('<article class="post comments-open"><p>All of it</p></article>', "All of it"),
    ('<body class="home no-cookies has-widget"><article><p>All of it</p></article></body>', "All of it"),
    ("<p>Skip</p><form action=x><input><p>Name</p><main><p>All of it</p><form>Mail</form></main></form>", "All of it"),
    ('<article><p>All</p><p class="share-price">of it</p><p class="share-box">Share</p></article>', "All of it"),
    ('<article><p>All</p></article><article class="comment"><p>First!</p></article>', "All"),
])
def test_names_tell_furniture_only_where_they_name_it(html, text):
    assert wrappers.main_text(html, set(), set()) == text


def test_lists_of_sources_stay_and_unnamed_furniture_goes(spark):
    sources = lambda k: "".join(f"<li><a href=/{k}/{n}>Source {k}.{n}</a></li>" for n in range(2 + k))
    listed = "<article><p>What article {0} has to say</p><ul>{1}</ul></article>"
    bare = "<div><div><a href=/>Home</a></div><div><a href=/n>News</a></div></div><div><p>What page {0} has to say</p></div><div>All rights reserved</div>"
    rows = [(k, "http://a.example/", listed.format(k, sources(k))) for k in range(4)]
    rows += [(10 + k, "http://b.example/", bare.format(k)) for k in range(4)]
    # Copies of one page only: nothing shows what its template is.
    rows += [(20 + k, "http://c.example/", bare.format(7)) for k in range(4)]
    df = spark.createDataFrame(rows, "page_id long, url string, html string")
    found = {r.page_id: r.text for r in wrappers.extract_main_text(df).collect()}
    assert {found[k] for k in range(20, 24)} == {"What page 7 has to say All rights reserved"}
    for k in range(4):
        assert found[k] == " ".join([f"What article {k} has to say"] + [f"Source {k}.{n}" for n in range(2 + k)])
        assert found[10 + k] == f"What page {k} has to say"


def test_no_pages_have_no_texts(spark):
    assert wrappers.extract_main_text(spark.createDataFrame([], "page_id long, url string, html string")).count() == 0


def test_alignment_makes_repeated_and_optional_groups():
    one = wrappers.stream_of("<ul><li>a</li></ul><h2>t</h2>")
    many = wrappers.stream_of("<ul><li>a</li><li>b</li><li>c</li></ul>")
    wrapper = wrappers.align(one, many)
    assert ("+", ("<li", "#", ">li")) in wrapper and ("?", ("<h2", "#", ">h2")) in wrapper
    assert wrappers.align(wrapper, many) == wrapper


def test_snapshots_collapse(spark):
    # Made-up chats: 2 is a snapshot of 1, 3 equals 1, 4 differs in its first role.
    turns = [(1, 0, "user", "hi"), (1, 1, "assistant", "yes"), (1, 2, "user", None), (2, 0, "user", "hi"),
             (2, 1, "assistant", "yes"), (2, 1, "assistant", "yes"), (3, 0, "user", "hi"), (3, 1, "assistant", "yes"),
             (3, 2, "user", None), (4, 0, None, "hi"), (5, None, "user", "")]
    df = spark.createDataFrame(turns, "conv_id long, turn long, role string, text string")
    rows = {r.conv_id: r for r in chat.format_conversations(df).collect()}
    assert {k: (r.n_turns, r.n_snapshots) for k, r in rows.items()} == {1: (3, 2), 4: (1, 1), 5: (1, 1)}
    assert rows[4].text == "<|im_start|>\nhi<|im_end|>\n"
    assert chat.format_conversations(df.limit(0)).count() == 0
