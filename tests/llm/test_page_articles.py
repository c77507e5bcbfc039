"""Wrappers of made-up sites, and the articles cut out by them."""

from __future__ import annotations

from martkit.llm import page_articles as articles
from martkit.llm.page_articles import aligned, article_text, expression, merged, page_articles, page_wrapper


def wrapper(*pages):
    out = page_wrapper(pages[0])
    for page in pages[1:]:
        out = merged(out, page_wrapper(page))
    return expression(out)


def test_mismatches_become_slots_options_and_groups():
    assert wrapper("<div>a</div>", "<div>a</div>") == "<div>=</div>"
    assert wrapper("<div>a</div>", "<div>b</div>") == "<div>#</div>"
    assert wrapper("<h1>x</h1><p>a</p>", "<h1>x</h1><ul></ul><p>a</p>") == "<h1>=</h1>(<ul></ul>)?<p>=</p>"
    assert wrapper("<p>a<p>b") == "(<p>#</p>)+"
    assert wrapper("<p>a</p>", "<p>a</p><p>a</p>") == "(<p>=</p>)+"
    assert wrapper("<h2>a</h2><p>b</p>", "<p>c</p><h2>d</h2>") == "((<h2>#</h2>)?(<p>#</p>)?)+"
    assert wrapper("<p>a</p>", "<h2>a</h2>").count("?") == 2


def test_every_name_stands_once():
    shapes = ["<h1>a</h1><p>b</p><ul><li>c</ul>", "<ul><li>d<li>e</ul><h1>f</h1>", "<table><tr><td>1<tr><td>2</table><p>x", "<p>g</p><hr><h1>h</h1><p>i</p>"]
    for first in shapes:
        for second in shapes:
            parts = aligned(page_wrapper(first)["parts"], page_wrapper(second)["parts"])
            labels = [label for part in parts for label in part["of"]]
            assert sorted(set(labels)) == sorted(labels)
            # a wrapper that has seen a page learns nothing from seeing it again
            both = merged(page_wrapper(first), page_wrapper(second))
            assert expression(merged(merged(both, page_wrapper(second)), page_wrapper(first))) == expression(merged(both, both))


def page(body, n):
    return f"""<!DOCTYPE html><html><head><title>T &lt;p&gt;</title><style>p{{}}</style><script>var t = "</p><article>";</script></head><body>
    <nav><a href="/">Home {n}</a></nav><!-- <p>not this</p> --><div class="cookie-notice">We use cookies</div>{body}<footer>&copy; {n}</footer></body>"""


def test_article_elements(spark, monkeypatch):
    monkeypatch.setattr(articles, "MERGED_AT_ONCE", 2)
    body = "<article><h1>Fish &amp; chips {n}</h1><p><b>One\n  two<br>three<p>{n} <a href=x>link</a>ed</b>&nbsp;&#233;<div id='commentList'><p>First!</div><aside>Ad</aside>end</article>"
    rows = [(n, f"http://site{n % 2}.example/{n}", page(body.replace("{n}", str(n)), n), "clash") for n in range(40)]
    rows += [(100, None, None, ""), (101, "no url", "", ""), (102, "http://site1.example/", "plain text", ""), (103, "http://site9.example", "<p>a &lt;b&gt; c" * 20_000, "")]
    rows += [rows[0]]
    df = spark.createDataFrame(rows, "page_id long, url string, html string, text string").repartition(7)
    got = page_articles(df).collect()
    found = {r.page_id: r for r in got}
    assert len(got) == len(rows)
    for n in range(40):
        assert found[n].text == f"Fish & chips {n}\nOne two three\n{n} linked é\nend"
        assert found[n].n_chars == len(found[n].text) and found[n].url == rows[n][1]
    assert [found[n].text for n in (100, 101, 102)] == ["", "", "plain text"]
    assert found[103].text == "\n".join(["a <b> c"] * 20_000)
    assert page_articles(df.limit(0)).count() == 0


def test_host_without_article_elements(spark):
    body = "<div class=top><div>Our site</div></div><div><section><h2>Story {n}</h2><p>Text {n} of some length.</p><p>More of {n}, as long again.</p></section></div>"
    df = spark.createDataFrame([(n, "http://a.example/", page(body.replace("{n}", str(n)), n)) for n in range(5)], "page_id long, url string, html string")
    for r in page_articles(df).collect():
        n = r.page_id
        assert r.text == f"Story {n}\nText {n} of some length.\nMore of {n}, as long again."


def test_broken_markup():
    deep = "<div>" * 3000 + "<article>in" + "</div>" * 3000
    assert article_text("<article>a < b <i title=\"x>y\">c</i> <b class='>d</b> e", ["/article"], "") .startswith("a < b c")
    assert article_text(deep, ["/none"], "") == "in"
    assert expression(page_wrapper(deep)).count("<div>") == articles.DEPTH
    assert article_text("<article><!-- open <p>gone", ["/article"], "") == ""
