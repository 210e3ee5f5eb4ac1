"""Main text of pages; the pages are made up for the test."""

from __future__ import annotations

from isotherm.llm import pages
from isotherm.llm.pages import extract_main_text, main_text

PAGE = """<!DOCTYPE html><html><head><title>T</title><style>p{margin:0}</style><script>var t="</p>";</script></head><body>
<header><h1>Site</h1></header><nav><ul><li><a href="/a">Menu</a></li></ul></nav><div class="cookie-notice">We use cookies on
this long-winded website to do a great many things that nobody reads about.</div><!-- ad --><div class="ad">Buy a large
amount of this now</div><article><header><h1>A &amp; B</h1></header><p>First <b>bold</b>er &lt;text&gt;<br>with
  white   space.<p>Short.</p><form><button>Send</button></form><div>In a division &eacute;&#233;.</div>
<aside>Aside</aside><ul><li>One<li>Two</ul></article><div id="comments"><article>I disagree with all of this, at length, and
write it down here.</article></div><footer>&copy; Someone</footer></body></html>"""


def test_article_without_other_parts():
    assert main_text(PAGE).split("\n\n") == [
        "A & B",
        "First bolder <text> with white space.",
        "Short.",
        "In a division éé.",
        "One",
        "Two",
    ]


def test_regions_by_text_to_tag_ratio():
    links = "".join(f'<a href="/{i}"><i>go</i></a> ' for i in range(30))
    page = f"<body><div>{links}</div><div><h2>Title</h2><p>{TEXT}</p><p>Yes.</p><p>{TEXT}</p></div><div>{links}</div></body>"
    assert main_text(page) == f"Title\n\n{TEXT}\n\nYes.\n\n{TEXT}"


TEXT = "A paragraph with a good number of words that tell something about the matter at hand."


def test_pages_without_article_keep_headings_and_lose_long_sidebars():
    links = "".join(f'<div><a href="/{i}"><i>go</i></a></div>' for i in range(8))
    sidebar = f'<div class="sidebar">{"".join(f"<p>Aside {i}. {TEXT}</p>" for i in range(6))}</div>'
    body = f'<div class="title"><h1>Title</h1></div><div><p>{TEXT}</p><p>Yes.</p><p>{TEXT}</p></div>'
    expected = f"Title\n\n{TEXT}\n\nYes.\n\n{TEXT}"
    for page in (sidebar + links + body, links + body + sidebar, body + sidebar + links):
        assert main_text(f"<body>{page}</body>") == expected


def test_ratio_decides_what_is_content(monkeypatch):
    menu = "".join(f'<div><a href="/{i}"><b>go to {i}</b></a></div>' for i in range(12))
    teasers = "".join(f'<article><a href="/t{i}"><img src="i"><b>More</b></a></article>' for i in range(4))
    cases = {
        f"<body>{menu}<div><p>{TEXT}</p></div></body>": TEXT,
        f"<body><article><p>{TEXT}</p></article>{teasers}</body>": TEXT,
        f'<body>{menu}<form class="widget"><p>{TEXT}</p><p>{TEXT}</p></form></body>': f"{TEXT}\n\n{TEXT}",
    }
    assert [main_text(page) for page in cases] == list(cases.values())
    monkeypatch.setattr(pages, "smoothed_ratios", lambda lines: pages.np.ones(len(lines)))
    assert all(main_text(page) != text for page, text in cases.items())


def test_wrappers_named_after_other_parts_keep_the_article():
    article = '<article><div class="entry-header"><h1>Title</h1></div><p>What the article says, at some length.</p></article>'
    rest = '<div class="sidebar">Links</div><div class="comment-list"><article>A comment.</article></div>'
    for start, end in [
        ('<div class="content has-sidebar">', "</div>"),
        ('<div id="page" class="header-fixed">', "</div>"),
        ('<div class="container widget">', "</div>"),
        ('<form action="/"><div class="main overlay">', "</div></form>"),
    ]:
        page = f"<body>{start}{article}{rest}{end}</body>"
        assert main_text(page) == "Title\n\nWhat the article says, at some length."


def test_odd_pages(spark):
    odd = [None, "", "just text", "<p>a<p", "</div></p>x", "<![foo[ x ]]><p>b</p>", "<nav>only menu</nav>", "&#0; &bogus; <p>" + "w " * 100_000]
    rows = spark.createDataFrame([(i, h, "x") for i, h in enumerate(odd)], "page_id long, html string, main_text string")
    got = {r.page_id: r.main_text for r in extract_main_text(rows).select("document.page_id", "main_text").collect()}
    assert [got[i] for i in range(7)] == ["", "", "just text", "a", "x", "b", ""]
    assert len(got[7]) > 199_000
    assert extract_main_text(rows.limit(0)).collect() == []
