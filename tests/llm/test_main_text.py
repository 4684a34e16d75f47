"""Articles of small made-up pages."""

import time

from feedlake.llm.main_text import extract_main_text, main_text

LONG = "This sentence is part of the running text, which is longer than what stands around it. " * 3


def test_article_without_its_surroundings():
    page = f"""<!DOCTYPE html><html><head><title>T</title><style>p{{}}</style><script>var a = "</p><b>";</script></head>
    <body><nav><a href="/">Home</a></nav><div class="ad">Buy this now, it is cheap and good.</div>
    <article><h1>Caf&eacute; &amp;\n bar</h1><p>{LONG}<a href="x">link</a><p><b>Short.<br>line<div>&#8364; 5</div>
    <form><input value="a>b">Search</form></article>
    <section id="comments"><p>{LONG * 3}</p></section><footer>&copy; us</footer></body></html>"""
    assert main_text(page) == f"Café & bar\n\n{LONG}link\n\nShort. line\n\n€ 5"


def test_page_without_semantic_elements():
    page = f'<div id=menu><a href=1>{LONG}</a></div><div><div><p>{LONG}</p><p>Short.</p><p>{LONG}</p></div></div>'
    assert main_text(page) == f"{LONG.strip()}\n\nShort.\n\n{LONG.strip()}"


def test_headers_of_the_page_and_of_the_article():
    page = f"""<header><p>{LONG}</p></header><main><article><header class="entry-header"><h1>Title</h1></header>
    <p>{LONG}</p></article><article><p class="share-header">Share this</p></article></main>"""
    assert main_text(page) == f"Title\n\n{LONG.strip()}"


def test_wrappers_named_like_side_parts():
    side = f'<div class="sidebar"><p>{LONG[:80]}</p></div>'
    for start, end in (('<div class="content has-sidebar">', "</div>"), ("<div id='social-science'>", "</div>"),
                       ("<form><div class=menu>", "</div></form>"), ("<main><div class=social>", "</div></main>")):
        assert main_text(f"{start}{side}<div><p>{LONG}</p><p>{LONG}</p></div>{end}") == f"{LONG.strip()}\n\n{LONG.strip()}"
    page = f"<form><article><p>{LONG}</p></article><aside><article><p>{LONG * 3}</p></article></aside></form>"
    assert main_text(page) == LONG.strip()


def test_names_alone_remove_no_heading_table_or_paragraph():
    inner = f"""<h2 id="related-work">Related work</h2><p class="side-effects">{LONG}</p><h2 id="side-effects">Effects</h2>
    <table class="market-share"><tr><td>12 percent</td></tr></table>"""
    want = f"Related work\n\n{LONG.strip()}\n\nEffects\n\n12 percent"
    assert main_text(f"<nav>Menu</nav><article>{inner}</article>") == want
    assert main_text(f"<nav>Menu</nav><div>{inner}</div>") == want


def test_headline_and_end_beside_the_densest_part():
    page = f"""<div class="menu"><a href=1>One</a></div><h1>Headline</h1><div><p>{LONG}</p><p>{LONG}</p></div><p>The end.</p>
    <p><a href=2>Next page of this site</a></p>"""
    assert main_text(page) == f"Headline\n\n{LONG.strip()}\n\n{LONG.strip()}\n\nThe end."


def test_many_unclosed_tags_end_in_time():
    start = time.process_time()
    for piece in ("<i>", "<i>x</b>", "<b><div></div>", "<p><div><i>", "<header>", "<li><i>", "<table><td>"):
        assert main_text(piece * 100_000 + "deep").endswith("deep") or piece == "<header>"
    assert time.process_time() - start < 60


def test_drawing_closed_in_its_own_tag():
    assert main_text(f'<svg class="icon" /><p>{LONG}</p><svg><text>drawn</text></svg>') == LONG.strip()


def test_odd_sources():
    assert [main_text(x) for x in (None, "", "<", "<p>", "<!--", "<script>x")] == ["", "", "<", "", "", ""]
    assert main_text("plain text") == "plain text"
    main_text("<div " + 'a="' * 50_000)  # unclosed quotes end in time
    assert main_text("<i>" * 3000 + "deep") == "deep"
    assert main_text("<article><p>" + "word " * 50_000) == ("word " * 50_000).strip()


def test_rows_keep_other_columns(spark):
    df = spark.createDataFrame([(1, "<p>a</p>", "old"), (1, "<p>a</p>", "old"), (None, None, None)],
                               "page_id long, html string, text string")
    got = extract_main_text(df).collect()
    assert sorted(map(tuple, got), key=str) == [(1, "a"), (1, "a"), (None, "")]
    assert extract_main_text(df.limit(0)).count() == 0
