"""Main text and address verdicts of small pages made up for the tests."""

from __future__ import annotations

import time

import pytest

from pedalflow.llm.main_text import extract, extract_main_text
from pedalflow.llm.url_templates import judge_urls

PAGE = """<html><head><title>T</title><script>"</p>"</script></head><body><div id="top">Site</div><div class="story"><p>Fish &amp;
 <i>ch</i>ips {0}<p>Share this<div class="comments">No</div></div><aside>No</aside><div>Imprint</div></body></html>"""


def pages(spark, *rows):
    return spark.createDataFrame([(*r, 0) for r in rows], "page_id long, url string, html string, text int")


def test_content_is_what_varies(spark):
    rows = [(k, f"http://a.com/{k}", PAGE.format(f"number {k}")) for k in range(9)]
    rows += [(20, None, None), (21, "http://b.com", ""), (22, "x", "<article><h1>A</h1><p>b<br>c<footer>no</footer>"),
             (23, "http://long.com", "<main>" + "<p>word</p>" * 20_000)]
    found = {r["page_id"]: r for r in extract_main_text(pages(spark, *rows)).collect()}
    assert [found[k]["text"] for k in range(9)] == [f"Fish & chips number {k}" for k in range(9)]
    assert [found[k]["text"] for k in (20, 21, 22)] == ["", "", "A b c"] and found[23]["n_chars"] == 20_000 * 5 - 1


def test_other_purposes_are_left_out():
    page = ("<header>no</header><article><header><h1>Yes</h1></header><div class='ad'>no</div><p>and</p><form>no</form>"
            "<!-- <p>no --><section id='comments'>no</section><p>yes &lt;b&gt;</p></article><footer>no</footer>")
    assert extract(page) == "Yes and yes <b>"


@pytest.mark.parametrize("page", [
    '<main class="overflow-hidden">{}</main>', '<main style="overflow:hidden">{}</main>', '<main aria-hidden="false">{}</main>',
    '<div class="content has-sidebar"><article>{}</article></div>', '<div class="no-sidebar">{}</div>',
    '<form id="page"><nav>no</nav><div>{}</div></form>', '<div class="modal"><article>{}</article></div>'])
def test_harmless_attributes_keep_the_article(page):
    assert extract(page.format('<h2 id="related-work">Related work</h2><p>and more')) == "Related work and more"


@pytest.mark.parametrize("attribute", [
    "hidden", 'hidden=""', "aria-hidden=true", 'style="color:red; display: none"', 'class="x site-footer"', 'id="relatedPosts"',
    'class="share-buttons"', "role=navigation"])
def test_hidden_and_named_parts_are_left_out(attribute):
    assert extract(f"<article><p>Yes</p><div {attribute}><p>no</p></div></article>") == "Yes"
    assert extract(f"<p>Yes, a longer text</p><div {attribute}><p>no</p></div>") == "Yes, a longer text"


@pytest.mark.parametrize("element", ['<span class="ad">x</span>', '<a class="share" href="#">x <b>y</b></a>',
                                     '<span class="ad">x <span>y</span> z</span>', '<span class="ad">x <i>y</span></i>'])
def test_text_after_inline_elements_stays(element):
    assert extract(f"<p>Hello {element} brave <span>new</span> world</p><p>and more</p>") == "Hello brave new world and more"


def test_two_layouts_of_a_host_in_any_order(spark):
    one = "<body><div id='top'>Site</div><div class='story'><p>Text {0} here</p><div class='box{0}'>Always</div></div></body>"
    two = "<body><table class='frame'><tr><td>Old site</td></tr></table><div class='old'><section><p>Other {0}</p><p>Also {0}</p></section></div></body>"
    rows = [(k, f"http://a.com/{k}", (one if k % 3 else two).format(k)) for k in range(40)]
    expected = {k: f"Text {k} here" if k % 3 else f"Other {k} Also {k}" for k in range(40)}
    for order in (rows, rows[::-1], rows[7:] + rows[:7]):
        assert {r["page_id"]: r["text"] for r in extract_main_text(pages(spark, *order)).collect()} == expected


def test_long_pages_of_one_host(spark):
    page = lambda k: "<div class='x'>" + "".join(f"<h2>{k} {n}</h2><p>word {k} {n}</p>" for n in range(20_000)) + "</div>"
    start = time.monotonic()
    found = extract_main_text(pages(spark, (1, "http://a.com/1", page(1)), (2, "http://a.com/2", page(2)))).collect()
    assert time.monotonic() - start < 60 and all(len(r["text"].split()) == 100_000 for r in found)


def test_deep_and_unclosed_markup():
    assert extract("<div>" * 5000 + "deep").strip() == "deep"
    start = time.monotonic()
    extract("<a '" * 10_000)
    assert time.monotonic() - start < 5


def test_rules_and_learned_templates(spark):
    rules = (("block", "com", "/spam/"), ("allow", "com", "/news/"), ("allow", "x.com", "/spam/ok"))
    rows = [(k, f"http://A.x.com/{part}/{k}?q#f", None) for k, part in enumerate(["spam", "news"] * 30)]
    rows += [(100, "https://x.com/spam/ok/1", None), (101, None, None), (102, "no address", None), (103, "http://e.net", None),
             (104, "http://xx.com/spam", None)]
    found = {r["page_id"]: r for r in judge_urls(pages(spark, *rows), rules).collect()}
    assert (found[0]["host"], found[0]["path"], found[0]["rule"], found[0]["verdict"]) == ("a.x.com", "/spam/0", "com/spam/", "block")
    assert found[1]["verdict"] == "allow" and found[100]["rule"] == "x.com/spam/ok"
    assert all((found[k]["host"], found[k]["path"], found[k]["rule"]) == ("", "", None) for k in (101, 102))
    assert found[103]["path"] == "" and found[104]["rule"] is None and len(found) == len(rows)


def test_unlabelled_pages_of_blocked_hosts(spark):
    rows = [(k, f"http://bad.com/{'spam' if k < 60 else 'other'}/{k}", None) for k in range(80)]
    rows += [(100 + k, f"http://good{k}.com/news/1", None) for k in range(80)]
    found = judge_urls(pages(spark, *rows), (("block", "com", "/spam/"), ("allow", "com", "/news/"))).collect()
    assert {r["verdict"] for r in found if r["host"] == "bad.com"} == {"block"}
    assert {r["verdict"] for r in found if r["host"] != "bad.com"} == {"allow"}
