from cartwheel.llm.extract import LABELLED, Tree, extract, main_text

#: Pages made up for the test, with their main text.
PAGES = [
    ("""<html><head><title>T</title><style>p{}</style><script>var a="<p>no</p>";</script></head><body class="with-sidebar">
     <header><h2>Site name</h2></header><nav><ul><li><a href="/a">Home</a></li><li><a href="/b">News</a></li></ul></nav>
     <article><header><h1>The  headline</h1></header><p>First &amp; longest<br>paragraph, with a <a href="x">link</a>.<p>Yes.
     <div class="ad">Buy this very good thing now</div><p>Last one.</p>
     <section id="comments"><p>I do not agree with any of this at all, says a reader.</p></section></article>
     <aside>Most read stories of the week</aside><form>Your name <button>Send</button></form>
     <div class="cookie-notice">We use cookies.</div><!-- <p>hidden</p> --><footer>&copy; 2024</footer></body></html>""",
     "The headline\nFirst & longest paragraph, with a link.\nYes.\nLast one."),
    ("", ""), (None, ""), ("no markup at all, just a line that is long enough to be read as text", None),
    ("<article><p>cut off in a <b title='x", "cut off in a"), ("<article>a < b &lt;i&gt; c<p>" + "word " * 50_000, "a < b <i> c\n" + "word " * 49_999 + "word"),
    ("<nav><a>Home</a></nav>", ""), ("<article><p></p></article>", ""),
]


def test_pages_without_their_surroundings(spark):
    pages = spark.createDataFrame([(i, None, p) for i, (p, _) in enumerate(PAGES)] * 2, "page_id long, url string, html string")
    rows = extract(pages.selectExpr("*", "1 AS text", "1 AS id")).collect()
    assert len(rows) == 2 * len(PAGES)
    for r in rows:
        page, text = PAGES[r.id]
        assert r.text == (page if text is None else text)
    assert extract(pages.where("false")).count() == 0


def test_tree_knows_its_table_and_plain_pages():
    tree = Tree.fit(LABELLED)
    assert all(tree.predict(tuple(row[:-1])) == row[-1] for row in LABELLED)
    long = "This is a long paragraph of plain text that has no links in it and goes on for quite a while. " * 2
    page = f"<div><a>Home</a></div><div><a>News</a></div><div>{long}</div><div>{long}</div><div><a>Imprint</a></div>"
    assert main_text(page, tree) == "\n".join([long.strip()] * 2)


def test_names_of_elements_around_the_page_or_an_article():
    tree = Tree.fit(LABELLED)
    long = "This is a long paragraph of plain text that has no links in it and goes on for quite a while. " * 2
    body = f"<div>{long}</div><div>{long}</div>"
    want = "\n".join([long.strip()] * 2)
    menu, note = "<nav><a>Home</a><a>News</a></nav>", "<div class='cookie-notice'>We use cookies on this site.</div>"
    for name in ("class='layout has-sidebar'", "id='search-results'"):
        assert main_text(f"<div {name}>{menu}{body}{note}</div>", tree) == want
        assert main_text(f"{menu}<div {name}><article>{body}{note}</article></div><div>{long * 3}</div>", tree).startswith(want)
    comments = f"<section id='comments'><article class='comment'><p>{long}</p></article><p>{long}</p></section>"
    assert main_text(f"<div class='has-sidebar'><article>{body}{comments}</article></div>", tree) == want


def test_names_that_only_hold_a_word_of_an_aside():
    tree = Tree.fit(LABELLED)
    long = "This is a long paragraph of plain text that has no links in it and goes on for quite a while."
    page = f"""<article><div class="article-header"><h1>The headline</h1></div><p>{long}</p>
        <p class="share-price">Shares rose by two per cent.</p><section id="search-algorithms"><h2>Search</h2><p>{long}</p></section>
        <div class="share-buttons">Tell your friends about it</div><div id="ad-slot-3">Buy this very good thing now</div>
        <div class="newsletter-signup"><p>Get the news every morning.</p></div>
        <ul class="comment-list"><li>I do not agree with any of this at all, says a reader.</li></ul></article>"""
    assert main_text(page, tree) == f"The headline\n{long}\nShares rose by two per cent.\nSearch\n{long}"
