"""Texts of small made-up pages, whose article is known."""

from seqalert.llm.page_wrapper import TOKEN, aligned, extracted, parse, wrapper_of

PAGE = """<!DOCTYPE html><html><head><title>T{n}</title><style>p{{}}</style><script>"</p>"</script></head><body>
<header><h1>Site</h1></header><nav><ul><li><a href="/">Home {n}</a></ul></nav><div class="ad">Buy {n}</div>
<div id="cookie-notice">We use cookies</div>{open}<h1>Title&nbsp;{n} &amp; more</h1><p>One <b>bo</b>ld<br>word {n}
<p>Two  &lt;tag&gt;</p><aside>See {n}</aside><form>Name</form><div class="comments"><p>First!</p></div>{close}
<footer>&copy; {n}</footer></body></html>"""


def text(n):
    return f"Title {n} & more One bold word {n} Two <tag>"


def test_articles_of_several_hosts(spark):
    rows = [(n, f"http://a.org/{n}", PAGE.format(n=n, open="<article>", close="</article>"), "x") for n in range(8)]
    # No article element: the wrapper's constant text tells the template apart.
    rows += [(n, f"http://b.org/{n}", PAGE.format(n=n, open="<div><p class='tip'>Press any key</p>", close="</div>"), "x")
             for n in range(8, 16)]
    rows += [(16, None, None, "x"), (17, "http://a.org/", "", None), (18, "http://c.org", "plain <b>te</b>xt &am", "x"),
             (18, "http://c.org", "plain <b>te</b>xt &am", "x"), (19, "http://d.org", "<div>" * 5000 + "deep", "x")]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string, text string")
    got = [(r.page_id, r.text, r.n_chars) for r in extracted(pages).collect()]
    want = {n: text(n) for n in range(16)} | {16: "", 17: "", 18: "plain text &am", 19: "deep"}
    assert sorted(got) == sorted((r[0], want[r[0]], len(want[r[0]])) for r in rows)
    assert extracted(pages.limit(0)).count() == 0


def test_alignment_finds_optional_repeated_and_slots():
    a, b = (wrapper_of(parse(h)) for h in ("<h1>A</h1><p>x</p><p>y</p><hr>same", "<h1>B</h1><p>z</p>same"))
    both = aligned(a, b)
    assert both == aligned(b, a)
    assert both["text"] == "same" and both["parts"]["h1"]["text"] is None
    assert both["parts"]["p"]["repeated"] and both["parts"]["hr"]["pages"] < both["pages"]


def test_elements_around_the_article_are_not_furniture(spark):
    around = [("<form id='aspnet'><article>", "</article><input value='x'></form>"),
              ("<div class='content no-sidebar'><article>", "</article></div>"),
              ("<article class='post share'>", "</article><div class='related'><article>Next</article></div>"),
              ("<article><form>", "</form></article>"), ("<div id='page' class='comments-open has-header'><main>", "</main></div>"),
              ("<form>", "</form>"), ("<div class='notice'>", "</div>")]
    body = "<h1>Title {n}</h1><p>" + "Word {n} of a longer text. " * 9 + "</p><div class='share'>Tell</div><nav>Up</nav>"
    rows = [(10 * k + n, f"http://h{k}.org/{n}", f"<nav>Home</nav>{a}{body.format(n=n)}{b}<footer>End</footer>")
            for k, (a, b) in enumerate(around) for n in range(8)]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string")
    assert {r.page_id: r.text for r in extracted(pages).collect()} == {
        i: f"Title {i % 10} " + " ".join([f"Word {i % 10} of a longer text."] * 9) for i, *_ in rows}


def test_long_template_text_and_many_labels(spark):
    terms = "All rights are reserved by the owner of this site. " * 20
    rare = "".join(f"<div class='{a}{b}'></div>" for a in "abcdefghijklmnopq" for b in "abcdefghijklmnopq")
    rows = [(n, f"http://b.org/{n}", f"{rare}<div>Story {n}</div><section>{terms}</section>") for n in range(8)]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string")
    assert {r.page_id: r.text for r in extracted(pages).collect()} == {n: f"Story {n}" for n in range(8)}


def test_long_attributes_leave_nothing_in_the_text():
    tag = TOKEN.match('<img alt="' + "leaked> " * 5000 + '">text')
    assert tag.string[tag.end():] == "text"
