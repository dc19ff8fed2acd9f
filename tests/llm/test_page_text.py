"""Main text of made-up pages in several templates, malformed ones among them."""

import os
import re
import time

from lossaudit.llm import page_text

# Made up for the tests: host, html, expected text.
PAGES = [
    ("a.com", "<html><head><title>T</title></head><body><nav><li><a href=x>Home</a></nav><div class='ad'>Buy</div><article><h1>A &amp; B</h1>"
     "<p><b>one\n two<br>three<p>four&nbsp;five</article><footer>&copy; 1</footer></body></html>", "A & B\none two three\nfour five"),
    ("a.com", "<body><article><p>x<script>var t='</p>';</script>y<aside>side</aside>z</p></article><article class='comment'>no</article>", "xy\nz"),
    ("b.com", "<body class='has-sidebar'><div id='page-12'><div class='site-header'>Logo</div><div class='content'><header><h1>Head</h1></header>"
     "<p>The long text of this page, in a plain container.</p><ul><li>first<li>second</ul></div><div class='sidebar-left'>other</div>"
     "<div id='comments'><p>I think that this comment is longer than the whole article, and yet it must not appear.</p></div></div>"
     "<div class='cookie-notice'>We use cookies</div><form>Name <input></form></body>", None),
    ("c.com", "just text, no markup", "just text, no markup"),
    ("c.com", "", ""), ("c.com", None, ""), (None, "<p>no address</p>", "no address"),
    ("d.com", "<main><table><tr><td>1<td>2<tr><td>3</table><pre>a   b</pre><hr>end<!-- gone <p> --></main>", "1\n2\n3\na b\nend"),
    ("d.com", '<main><a title="a>b" href=\'x\'>kept</a> 1 &lt; 2 < 3</main>', "kept 1 < 2 < 3"),
    ("e.com", "<article>" + "<div>" * 20000 + "deep" + "</b>" * 20000, "deep"),
]


def test_pages_in_several_templates(spark):
    rows = [(i, f"http://www.{h}/p/{i}" if h else None, html, "old") for i, (h, html, _) in enumerate(PAGES)]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string, text string")
    got = {r.page_id: r.text for r in page_text.extract_text(pages).collect()}
    for i, (_, html, want) in enumerate(PAGES):
        if want is not None:
            assert got[i] == want, html[:200]
    assert "comment" not in got[2] and "cookies" not in got[2] and "Logo" not in got[2]
    assert got[2] == "The long text of this page, in a plain container.\nfirst\nsecond" or got[2].startswith("Head\n")
    assert page_text.extract_text(pages.limit(0)).columns == ["page_id", "url", "html", "text"]


def test_host_majority_overrules_a_misleading_page(spark):
    usual = "<body><div class='story'><p>{}</p></div><div class='extra{}'><p>{}</p></div>"
    rows = [(i, "http://h.org/", usual.format("long text " * 30, i, "short")) for i in range(5)]
    rows.append((9, "http://h.org/", usual.format("brief", 9, "a list of other things " * 30)))
    pages = spark.createDataFrame(rows * 2, "page_id long, url string, html string")
    assert [r.path for r in page_text.host_paths(pages).collect()] == ["body/div.story"]
    got = [r.text for r in page_text.extract_text(pages).collect() if r.page_id == 9]
    assert got == ["brief", "brief"]


def test_long_and_unclosed_markup_ends_soon():
    began = time.time()
    for html in ("<p>" * 50000, "<a title='" * 20000, "<" * 50000, "<div class='x'>" * 30000, "<!--" * 50000, "<li><b>" * 30000):
        page_text.parse(html).text(None)
    assert time.time() - began < 30


def test_given_pages_keep_their_article(spark):
    path = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01", "pages.parquet")
    for row in page_text.extract_text(spark.read.parquet(path)).collect():
        article = re.search(r"<article>(.*?)(</article>|$)", row.html, re.DOTALL)[1]
        want = [" ".join(page_text.unescape(re.sub(r"<br>|</?b>", " ", x)).split()) for x in re.split(r"</?(?:p|h1)>", article)]
        assert row.text.split("\n") == [x for x in want if x]


def test_title_and_lead_around_a_long_text_stay():
    # Pages made up for the test.
    body, links = f"<div class=body><p>{'long text ' * 200}</p></div>", "<ul><li><a href=x>Other page</a><li><a href=y>And another</a></ul>"
    long = ("long text " * 200).strip()
    for html, want in [
        (f"<body><div class=post><h1>Title</h1><p>Lead</p>{body}</div>{links}", f"Title\nLead\n{long}"),
        (f"<body><div class=post><div class=top><h1><a href=x>Title</a></h1></div><div class=lead>Lead</div>{body}<p>End</p></div>", f"Title\nLead\n{long}\nEnd"),
        (f"<body><h1>Title</h1><figure><figcaption>Caption</figcaption></figure>{body}", f"Title\nCaption\n{long}"),
        (f"<body><div class=all>{links}{body}</div>", long),
        (f"<body><div class=top><h1>Name of the site</h1></div>{body}", long),
    ]:
        page = page_text.parse(html)
        assert page.text(page.paths[page.best()]) == page.text(None) == want, html[:150]


def test_ids_made_from_headings_keep_their_text():
    # A page made up for the test.
    html = ("<body><article><h2 id='related-work'>Related work</h2><p id='skip-lists'>Skip lists</p><section id='search-trees'><h2>Search trees</h2>"
            "<p>Text with <a href=x>a link</a></p><section id='more-related'><a href=x>Other page</a></section></section><div class='section level2' id='how-to-login'>Login</div>"
            "<section id='related'><h2>Related</h2><ul><li><a href=x>Other page</a></ul></section><section class='comments'>no</section>"
            "<div id='comments'>no</div><h2 class='ad'>no</h2></article>")
    assert page_text.parse(html).text(None) == "Related work\nSkip lists\nSearch trees\nText with a link\nLogin"


def test_no_name_or_form_hides_an_article():
    # Pages made up for the test.
    long, menu = "A long text about many things. " * 20, "<ul class='nav-menu'><li><a href=x>Home</a><li><a href=y>More</a></ul>"
    article, want = f"<h1>Title</h1><p>{long}</p>", f"Title\n{long.strip()}"
    form = "<form class='newsletter'>Your name <input><button>Send</button></form>"
    for wrapper in ("form id='aspnetForm'", "div class='nav-closed'", "div class='sidebar-right-layout'", "div class='overlay-container'", "div id='search-page'"):
        tag = wrapper.split()[0]
        for inner in (f"<article>{article}{form}</article>", f"<div class='text'>{article}</div>{form}", f"<main><form><article>{article}</article></form></main>"):
            page = page_text.parse(f"<body><{wrapper}>{menu}{inner}<div class='cookie-notice'>We use cookies</div></{tag}></body>")
            assert page.text(page.paths[page.best()]) == page.text(None) == want, (wrapper, inner[:60])
    parts = "<p class='search-algorithm'>Binary search</p><div class='recommended-dosage'>Two a day</div><p>Since <math><mi>a</mi><mo>=</mo><mi>b</mi></math> holds</p>"
    assert page_text.parse(f"<article>{parts}<div class='related-posts'>no</div></article>").text(None) == "Binary search\nTwo a day\nSince a=b holds"


def test_long_menus_and_comments_still_go():
    # Pages made up for the test: what surrounds the article is longer than the article.
    other = "Somebody wrote this here. " * 50
    for name in ("comments", "comment-list", "ad-slot"):
        assert page_text.parse(f"<div class='post'><p>Short text</p></div><div class='{name}'>{other}</div>").text(None) == "Short text"
    for name in ("sidebar", "site-footer", "related-posts"):
        assert page_text.parse(f"<article><p>Short text</p></article><div class='{name}'><article>{other}</article></div>".replace(
            "<article>Some", "<div>Some")).text(None) == "Short text"


def test_deep_containers_keep_paths_of_their_own():
    deep = "".join(f"<div class='level{'x' * i}'>" for i in range(30))
    page = page_text.parse(f"<div class='a'>{deep}<p>one</p>{'</div>' * 31}<div class='b'>{deep}<p>two</p>")
    assert len(set(page.paths)) == len(page.paths) and max(map(len, page.paths)) < 600
