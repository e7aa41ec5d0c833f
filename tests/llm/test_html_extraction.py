from rushhour.llm.html_extraction import extract_text, page_blocks

# Made-up pages.
PAGE = """<!DOCTYPE html><html><head><title>T</title><style>p{}</style><script>var t="</p><p>x";</script></head><body>
<nav><ul><li><a href="/">Home</a></li></ul></nav><!-- <p>no</p> --><div class="ad">Buy</div><article><h1>A &amp; B</h1>
<p><b>One
 two&nbsp;three<br>four<p>Five &lt;six&gt; <i>se</i>ven</p><form><input><p>mail</p></form><div class="newsletter-box">News</div><aside>side</aside>
<section id="comments"><article class="comment"><p>First!</p></article></section><p>Last</article><footer>&copy; x</footer></body></html>"""


def test_article_blocks():
    assert page_blocks(PAGE)[0] == ["A & B", "One two three four", "Five <six> seven", "Last"]
    assert page_blocks(None) == page_blocks("") == ([], [])


def test_articles_inside_named_boxes_stay():
    article = '<article><div class="post-header"><h1>A</h1></div><p>one</p><div class="site-footer">x</div></article>'
    for name in ("has-sidebar", "no-sidebar", "sidebar"):
        assert page_blocks(f'<body><div class="{name}">{article}</div></body>')[0] == ["A", "one"]
    teaser = '<div class="related-posts"><article><p>teaser</p></article></div>'
    assert page_blocks(f"<body>{teaser}{article}{teaser}</body>")[0] == ["A", "one"]


def test_head_without_end_tag():
    assert page_blocks("<html><head><title>T</title><meta charset=utf-8>\n<body><main><p>one</main>") == (["one"], [])
    assert page_blocks("<head><title>T</title><p>one") == page_blocks("<title>T</title><p>one") == page_blocks("<head><title>T</title>one") == ([], ["one"])


def test_pages(spark):
    plain = "<html><body><div>Welcome to the site</div><p>{}</p></body></html>"
    rows = [(1, "http://a.org/1", PAGE, 1), (2, "http://b.org/1", plain.format("one"), 2), (3, "http://b.org/2", plain.format("two"), 3),
            (4, "http://c.org/2", plain.format("two"), 4), (5, None, None, 5), (6, "x", "", 6), (7, "x", "<p>" * 3000 + "deep", 7), (7, "x", "<p>" * 3000 + "deep", 8)]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string, text int")
    got = sorted((r["page_id"], r["text"]) for r in extract_text(pages).collect())
    want = ["A & B\nOne two three four\nFive <six> seven\nLast", "one", "two", "Welcome to the site\ntwo", "", "", "deep", "deep"]
    assert got == list(zip([1, 2, 3, 4, 5, 6, 7, 7], want))
    assert extract_text(pages.limit(0)).count() == 0


def test_an_article_under_several_addresses_keeps_its_text(spark):
    menu, text = "<div>All the news</div>", "<p>The first paragraph of a story.</p><p>And the second one, a little longer.</p>"
    pages = [menu + text, menu + text, text, menu + text + "<div>7 views</div>", menu + "<p>Another story altogether.</p>", menu + "<p>The last story of today.</p>"]
    rows = [(i, f"http://a.org/{i}", f"<body>{html}</body>") for i, html in enumerate(pages)]
    got = {r["page_id"]: r["text"] for r in extract_text(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    story = "The first paragraph of a story.\nAnd the second one, a little longer."
    assert got == {0: story, 1: story, 2: story, 3: story + "\n7 views", 4: "Another story altogether.", 5: "The last story of today."}


def test_elements_end_without_end_tags():
    assert page_blocks('<article><p class="promo">Ad<p>Real text</article>')[0] == ["Real text"]
    assert page_blocks('<article><ul><li class="share">Tweet<li>One<ul><li>Two</ul><li>Three</ul>Four</article>')[0] == ["One", "Two", "Three", "Four"]
    table = '<table><tr><td class="ads">x<td>a<tr class="promo"><td>y<td>z<tr><td>b<table><tr><td>c</table><td>d</table>'
    assert page_blocks(f"<main>{table}<dl><dt>e<dd class=notice>f<dt>g</dl></main>")[0] == ["a", "b", "c", "d", "e", "g"]
    assert page_blocks("<main><p class=banner>Ad<div>Real <b>text</div><select><option>x<option>y</select></main>")[0] == ["Real text"]


def test_pages_that_only_mention_an_article_keep_their_text(spark):
    pages = ["<!-- <main> --><p>one</p>", "<script>var a = '<article >'</script><p>two</p>", "<main></main><p>three</p>", '<main><nav>x</nav></main><p title="<main >">four</p>']
    rows = spark.createDataFrame([(i, f"http://h{i}.org/", html) for i, html in enumerate(pages)], "page_id long, url string, html string")
    assert {r["page_id"]: r["text"] for r in extract_text(rows).collect()} == {0: "one", 1: "two", 2: "three", 3: "four"}
